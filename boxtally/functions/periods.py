"""Reporting periods: full business days or months, relative to a reporting time."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, functions as F

from boxtally import rules
from boxtally.functions.clock import Offsets

CURRENT_PERIOD = "current"
CALENDAR_PERIODS = ("today", "yesterday", "this_month", "last_month")
PERIODS = (CURRENT_PERIOD, *CALENDAR_PERIODS)

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of business days from ``first`` to ``last``. None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self):
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    def hold(self, date_col: str) -> Column:
        """Check whether a date column falls within the range."""
        conditions = [f"{date_col} IS NOT NULL"]
        if self.first:
            conditions.append(f"{date_col} >= DATE '{self.first}'")
        if self.last:
            conditions.append(f"{date_col} <= DATE '{self.last}'")
        return F.expr(" AND ".join(conditions))

    def hold_stored(
        self, timestamp_col: str, offsets: Offsets = rules.DAY_OFFSET_HOURS
    ) -> Column:
        """Check whether a stored timestamp falls within the range, in the business time of the row's ``market``.

        The offset is applied to the bounds rather than the column to allow predicate pushdown.
        """

        def range_sql(start_offset: int, end_offset: int) -> str:
            conditions = [f"{timestamp_col} IS NOT NULL"]
            if self.first:
                conditions.append(
                    f"{timestamp_col} >= TIMESTAMP_NTZ '{self.first}' + INTERVAL {start_offset} HOURS"
                )
            if self.last:
                conditions.append(
                    f"{timestamp_col} < TIMESTAMP_NTZ '{self.last + ONE_DAY}' + INTERVAL {end_offset} HOURS"
                )
            return " AND ".join(conditions)

        market_condition = range_sql(0, 0)
        for market, hours in offsets.items():
            if hours:
                market_condition = f"IF(market = '{market}', {range_sql(hours, hours)}, {market_condition})"
        offset_hours = [0, *offsets.values()]
        return F.expr(
            f"{range_sql(min(offset_hours), max(offset_hours))} AND {market_condition}"
        )


ALL_DATES = DateRange()


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def get_month_range(day: date, month_offset: int = 0) -> DateRange:
    """Return the date range of the month ``month_offset`` months after the month of ``day``."""
    return DateRange(
        month_start(day, month_offset), month_start(day, month_offset + 1) - ONE_DAY
    )


def get_period_ranges(
    as_of: datetime, periods: Iterable[str] = CALENDAR_PERIODS
) -> dict[str, DateRange]:
    """Return the date range of each calendar period. Ranges cover full periods, so they can extend past ``as_of``."""
    today = as_of.date()
    period_ranges = {
        "today": DateRange(today, today),
        "yesterday": DateRange(today - ONE_DAY, today - ONE_DAY),
        "this_month": get_month_range(today),
        "last_month": get_month_range(today, -1),
    }
    return {period: period_ranges[period] for period in periods}


def get_bounding_range(date_ranges: Iterable[DateRange]) -> DateRange:
    """Return the smallest range that covers all the given ranges, which must be bounded."""
    start_dates, end_dates = zip(
        *((date_range.first, date_range.last) for date_range in date_ranges),
        strict=True,
    )
    return DateRange(min(start_dates), max(end_dates))


def matching_period_names(
    date_col: str, period_ranges: Mapping[str, DateRange]
) -> Column:
    """Build an array with one element per period: its name if it contains the date, otherwise null."""
    return F.array(
        *[
            F.when(date_range.hold(date_col), name)
            for name, date_range in period_ranges.items()
        ]
    )


def buckets(date_col: str, *grains: str) -> Column:
    """Generate one ``(grain, bucket_start)`` row per grain (day, week, month or year) of a date column."""
    starts = {
        grain: date_col if grain == "day" else f"trunc({date_col}, '{grain}')"
        for grain in grains
    }
    structs = ", ".join(
        f"struct('{grain}' AS grain, {start} AS bucket_start)"
        for grain, start in starts.items()
    )
    return F.expr(f"inline(array({structs}))")


def month_label(column: str) -> Column:
    """Format a date or timestamp column as year and unpadded month, such as ``2024-1``."""
    return F.expr(f"concat(year({column}), '-', month({column}))")
