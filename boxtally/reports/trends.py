"""Time series of the period metrics. All window functions run over aggregated time buckets, not source rows."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from boxtally.functions.clock import (
    business_time,
    to_epoch_seconds,
    truncate_to_month,
    on_date,
)
from boxtally.functions.periods import DateRange
from boxtally.functions.ratios import change_columns
from boxtally.metrics.series import SERIES_COLUMNS, SERIES_KEY, series
from boxtally.metrics.values import compute_daily_values, build_period_facts
from boxtally.operators.calendar import filter_by_business_days
from boxtally.operators.frames import create_literal_df, stack
from boxtally.operators.sequences import fill_gaps
from boxtally.operators.tally import running_count, tally
from boxtally.rules import DEFAULT_AS_OF
from boxtally.sources.shop import Shop

TICK_MINUTES = 5
TICKS_PER_DAY = 24 * 60 // TICK_MINUTES


def daily_points(daily_values: DataFrame, last_day: date) -> DataFrame:
    """Return each series' daily ``value`` from its first positive value through ``last_day``, zero-filling gaps.

    ``daily_values`` holds the positive values, either freshly computed or read from the stored daily history.
    """
    values_to_date = daily_values.filter(DateRange(last=last_day).hold("business_day"))
    return fill_gaps(
        values_to_date,
        SERIES_KEY,
        "business_day",
        through=on_date(last_day),
        zero=["value"],
    )


def _compute_daily_points(shop: Shop, last_day: date) -> DataFrame:
    return daily_points(compute_daily_values(shop, DateRange(last=last_day)), last_day)


def format_chart_points(points: DataFrame) -> DataFrame:
    """Convert ``daily_points`` output to the schema expected by the chart tiles."""
    headline = F.max_by("value", "business_day").over(Window.partitionBy(*SERIES_KEY))
    return points.select(
        *SERIES_KEY,
        to_epoch_seconds(F.col("business_day")).alias("x"),
        F.col("value").alias("y"),
        headline.alias("headline"),
    )


def metric_series(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the chart tile points: ``x`` in epoch seconds, ``y``, and the latest ``y`` as ``headline``."""
    return format_chart_points(
        _compute_daily_points(Shop(spark, source_dir), as_of.date())
    )


def _median(values: Column, length: int) -> Column:
    sorted_values = F.sort_array(values)
    return (
        F.get(sorted_values, (length - 1) // 2) + F.get(sorted_values, length // 2)
    ) / 2


def detect_anomalies(
    points: DataFrame, history_days: int, threshold: float
) -> DataFrame:
    """Return the ``daily_points`` that deviate from the trailing median by at least ``threshold`` times the spread.

    The spread is the median absolute deviation (MAD), floored at 1, so earlier spikes do not mask later ones.
    """
    trailing_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("business_day")
        .rowsBetween(-history_days, -1)
    )
    abs_deviations = F.expr("transform(earlier, one -> abs(one - baseline))")
    return (
        points.withColumn("earlier", F.collect_list("value").over(trailing_window))
        .filter(F.size("earlier") == history_days)
        .withColumn("baseline", _median(F.col("earlier"), history_days))
        .withColumn(
            "spread", F.greatest(_median(abs_deviations, history_days), F.lit(1.0))
        )
        .withColumn("score", F.expr("(value - baseline) / spread"))
        .filter(F.abs("score") >= threshold)
        .drop("earlier")
    )


def kpi_anomalies(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    history_days: int = 28,
    threshold: float = 5,
) -> DataFrame:
    """Find the days on which a metric spiked or dropped relative to its recent baseline."""
    return detect_anomalies(
        _compute_daily_points(Shop(spark, source_dir), as_of.date()),
        history_days,
        threshold,
    )


def week_over_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate each metric by week (Monday to Sunday), with its change from the previous calendar week."""
    facts = filter_by_business_days(
        build_period_facts(Shop(spark, source_dir))
    ).withColumn("week", F.trunc("business_day", "week"))
    weekly = tally(facts, [*SERIES_KEY, "week"]).filter("value > 0")
    # Also emit each value as the next week's previous value, so that week gets a row even with no activity.
    expanded = weekly.selectExpr(
        *SERIES_KEY,
        "stack(2, week, value, 0L, week + 7, 0L, value) AS (week_start, own, before)",
    )
    comparison = expanded.groupBy(*SERIES_KEY, "week_start").agg(
        F.sum("own").alias("value"), F.sum("before").alias("previous_value")
    )
    return comparison.withColumns(change_columns("value", "previous_value"))


def month_to_date_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each metric's month-to-date value at the end of every day, to compare pacing across months."""
    facts = filter_by_business_days(
        build_period_facts(Shop(spark, source_dir))
    ).withColumn("month", truncate_to_month("business_day"))
    keys = [*SERIES_KEY, "month"]
    curve = fill_gaps(
        running_count(facts, keys, "business_day"),
        keys,
        "business_day",
        through=F.last_day("month"),
    )
    return curve.filter("value > 0").drop("month")


def intraday_ticks(
    spark: SparkSession, source_dir: str, day: date = DEFAULT_AS_OF.date()
) -> DataFrame:
    """Compute each "today" tile's value at five-minute intervals for one business day, based on ``created_at``."""
    event_time = business_time()
    tick = (
        F.floor((F.hour(event_time) * 60 + F.minute(event_time)) / TICK_MINUTES).cast(
            "int"
        )
        + 1
    )
    facts = filter_by_business_days(
        build_period_facts(Shop(spark, source_dir), days=DateRange(day, day))
    ).withColumn("tick", tick)
    seed_schema = {**SERIES_COLUMNS, "tick": "int", "weight": "bigint"}
    seed_rows = create_literal_df(
        spark, seed_schema, [(*key, 1, 0) for key in series()]
    )
    running_counts = running_count(stack([facts, seed_rows]), SERIES_KEY, "tick")
    all_ticks = fill_gaps(
        running_counts, SERIES_KEY, "tick", through=F.lit(TICKS_PER_DAY)
    )
    return all_ticks.selectExpr(
        *SERIES_KEY, f"tick * {TICK_MINUTES} AS tick_minute", "value"
    )
