"""Business time expressions. Timestamps are timezone-naive, so session and system time zones have no effect."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, functions as F

from boxtally import rules

# Hours to subtract from a stored timestamp to get business time, by market.
Offsets = Mapping[str, int]


def timestamp_ntz_lit(value: datetime | date) -> Column:
    """Build a ``timestamp_ntz`` literal (midnight for a date). ``lit`` would apply the local time zone."""
    if getattr(value, "tzinfo", None) is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {value}")
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def on_date(day: date) -> Column:
    """Build a date literal."""
    return F.expr(f"DATE '{day.isoformat()}'")


def us_offset_interval() -> Column:
    """Return the interval to subtract from a stored timestamp to get US business time."""
    return F.expr(f"INTERVAL {rules.US_LAG_HOURS} HOURS")


def to_us_business_day(timestamp_col: str) -> Column:
    """Convert a stored timestamp to its US business day."""
    return (F.col(timestamp_col) - us_offset_interval()).cast("date")


def to_us_business_month(timestamp_col: str) -> Column:
    """Convert a stored timestamp to the first day of its US business month."""
    return truncate_to_month(to_us_business_day(timestamp_col))


def market_offset_interval(offsets: Offsets = rules.DAY_OFFSET_HOURS) -> Column:
    """Return the interval to subtract from a stored timestamp to get business time in the row's ``market``."""
    offset_sql = "INTERVAL 0 HOURS"
    for market, hours in offsets.items():
        if hours:
            offset_sql = (
                f"IF(market = '{market}', INTERVAL {hours} HOURS, {offset_sql})"
            )
    return F.expr(offset_sql)


def business_time(
    timestamp_col: str = "created_at", offsets: Offsets = rules.DAY_OFFSET_HOURS
) -> Column:
    """Convert a stored timestamp to business time in the row's ``market``."""
    return F.col(timestamp_col) - market_offset_interval(offsets)


def business_day(
    timestamp_col: str = "created_at", offsets: Offsets = rules.DAY_OFFSET_HOURS
) -> Column:
    """Convert a stored timestamp to its business day in the row's ``market``."""
    return business_time(timestamp_col, offsets).cast("date")


def business_day_cutoff(
    day: Column, offsets: Offsets = rules.DAY_OFFSET_HOURS
) -> Column:
    """Return the cutoff of a business day in the row's ``market``, expressed in stored time."""
    cutoff_interval = F.expr(f"INTERVAL 1 DAY {rules.CLOSE_DELAY_MINUTES} MINUTES")
    return day.cast("timestamp_ntz") + cutoff_interval + market_offset_interval(offsets)


def truncate_to_month(column: Column | str) -> Column:
    """Truncate a date or naive timestamp to the first day of its month."""
    return F.trunc(F.to_date(column), "month")


def whole_days_between(start: Column, end: Column) -> Column:
    """Count the full 24-hour periods between two naive timestamps, unaffected by daylight saving time."""
    return F.extract(F.lit("DAY"), end - start)


def to_epoch_seconds(column: Column) -> Column:
    """Convert a date or naive timestamp to whole seconds since 1970-01-01 00:00:00."""
    return (column.cast("timestamp_ntz") - timestamp_ntz_lit(date(1970, 1, 1))).cast(
        "long"
    )
