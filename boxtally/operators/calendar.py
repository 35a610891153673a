"""Assign rows to business days and reporting periods. Inputs must have ``market`` and ``created_at`` columns."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from boxtally.functions.clock import Offsets, business_day
from boxtally.functions.periods import (
    ALL_DATES,
    CALENDAR_PERIODS,
    DateRange,
    buckets,
    get_bounding_range,
    get_period_ranges,
    matching_period_names,
)
from boxtally.rules import DAY_OFFSET_HOURS


def filter_by_business_days(
    df: DataFrame, days: DateRange = ALL_DATES, offsets: Offsets = DAY_OFFSET_HOURS
) -> DataFrame:
    """Filter to rows created within ``days`` and add their ``business_day``."""
    return df.filter(days.hold_stored("created_at", offsets)).withColumn(
        "business_day", business_day(offsets=offsets)
    )


def explode_periods(
    df: DataFrame,
    as_of: datetime,
    periods: Iterable[str] = CALENDAR_PERIODS,
    offsets: Offsets = DAY_OFFSET_HOURS,
) -> DataFrame:
    """Explode each row into one row per ``period`` it was created in: at most one day and one month."""
    period_ranges = get_period_ranges(as_of, periods)
    filtered_df = filter_by_business_days(
        df, get_bounding_range(period_ranges.values()), offsets
    )
    return filtered_df.withColumn(
        "period", F.explode(matching_period_names("business_day", period_ranges))
    ).filter("period IS NOT NULL")


def explode_day_and_month_buckets(
    df: DataFrame, days: DateRange = ALL_DATES, offsets: Offsets = DAY_OFFSET_HOURS
) -> DataFrame:
    """Explode each row created within ``days`` into one row per ``grain`` (day and month), with its ``bucket_start``."""
    return filter_by_business_days(df, days, offsets).select(
        "*", buckets("business_day", "day", "month")
    )
