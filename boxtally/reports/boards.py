"""Dashboard layouts and reports.

The layout functions take KPI rows, which ``plans.serving`` supplies from the published table. The reports
compute only the values they need from the extracts, so they can run for any ``as_of`` or with different rules.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from boxtally.functions.periods import CALENDAR_PERIODS, CURRENT_PERIOD
from boxtally.functions.ratios import attainment, change_columns
from boxtally.metrics.series import LIVE_METRIC, PERIOD_METRICS, SERIES_KEY
from boxtally.metrics.values import KPI_KEY, compute_kpi_values
from boxtally.operators.frames import create_literal_df, stack
from boxtally.rules import DEFAULT_AS_OF, TARGETS
from boxtally.settings import read_settings
from boxtally.sources.shop import Shop

RECENT_PERIODS = ("today", "yesterday", "this_month")


def _value_for_period(period: str) -> Column:
    return F.expr(f"max(IF(period = '{period}', value, NULL))")


def board_layout(kpis: DataFrame) -> DataFrame:
    """Pivot KPIs to one row per market, segment and metric, with a column per period."""
    period_cols = [
        _value_for_period(period).alias(period) for period in CALENDAR_PERIODS
    ]
    return kpis.groupBy(*SERIES_KEY).agg(
        _value_for_period(CURRENT_PERIOD).alias("current_value"), *period_cols
    )


def summary_layout(kpis: DataFrame) -> DataFrame:
    """Return one row per segment that has a live subscriber count, with recent orders for the US segments."""
    filtered_df = kpis.filter(
        f"metric = '{LIVE_METRIC}' OR (metric = 'orders' AND market = 'us')"
    )
    order_count_cols = [
        _value_for_period(period).alias(f"orders_{period}") for period in RECENT_PERIODS
    ]
    return (
        filtered_df.groupBy("market", "segment")
        .agg(_value_for_period(CURRENT_PERIOD).alias(LIVE_METRIC), *order_count_cols)
        .filter(F.isnotnull(LIVE_METRIC))
    )


def with_targets(kpis: DataFrame, targets: Mapping[tuple, int]) -> DataFrame:
    """Add a ``target`` column to the KPI rows, null where no target is defined."""
    schema = {**dict.fromkeys(KPI_KEY, "string"), "target": "bigint"}
    targets_df = create_literal_df(
        kpis.sparkSession, schema, [(*key, target) for key, target in targets.items()]
    )
    return kpis.join(F.broadcast(targets_df), list(KPI_KEY), "left")


def dial_layout(kpis: DataFrame, targets: Mapping[tuple, int] = TARGETS) -> DataFrame:
    """Return live subscribers and this month's orders, each with its target and attainment ratio."""
    filtered_df = kpis.filter(
        f"metric = '{LIVE_METRIC}' OR (metric = 'orders' AND period = 'this_month')"
    )
    attainment_ratio = attainment("value", "target").alias("attainment")
    return with_targets(filtered_df, targets).select(
        *KPI_KEY, "value", "target", attainment_ratio
    )


def change_layout(kpis: DataFrame) -> DataFrame:
    """Return day-over-day and month-over-month comparisons, with percentage change and trend arrow."""
    unpivot_expr = (
        "stack(2, 'today', today, yesterday, 'this_month', this_month, last_month)"
    )
    comparison_df = board_layout(kpis.filter(f"metric != '{LIVE_METRIC}'")).selectExpr(
        *SERIES_KEY, f"{unpivot_expr} AS (period, value, previous_value)"
    )
    return comparison_df.withColumns(change_columns("value", "previous_value"))


def market_board(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    settings_file: str | None = None,
) -> DataFrame:
    """Compute every segment's dashboard, with metrics as rows and periods as columns."""
    return board_layout(
        compute_kpi_values(
            Shop(spark, source_dir, read_settings(spark, settings_file)), as_of
        )
    )


def cross_market_summary(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    settings_file: str | None = None,
) -> DataFrame:
    """Summarize live subscribers for all five segments and recent orders for the two US segments."""
    shop = Shop(spark, source_dir, read_settings(spark, settings_file))
    us_orders_df = compute_kpi_values(shop, as_of, "us", "orders", RECENT_PERIODS)
    return summary_layout(
        compute_kpi_values(shop, as_of, metrics=LIVE_METRIC).unionByName(us_orders_df)
    )


def target_attainment(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    settings_file: str | None = None,
) -> DataFrame:
    """Compute target attainment for live subscribers and this month's orders."""
    shop = Shop(spark, source_dir, read_settings(spark, settings_file))
    kpis_df = compute_kpi_values(
        shop,
        as_of,
        metrics=[LIVE_METRIC, "orders"],
        periods=[CURRENT_PERIOD, "this_month"],
    )
    return dial_layout(kpis_df, shop.settings.targets)


def period_change(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    settings_file: str | None = None,
) -> DataFrame:
    """Compute the day-over-day and month-over-month change for each period metric."""
    shop = Shop(spark, source_dir, read_settings(spark, settings_file))
    return change_layout(compute_kpi_values(shop, as_of, metrics=PERIOD_METRICS))


def rule_change_impact(
    spark: SparkSession,
    source_dir: str,
    settings_file: str,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compare every KPI under the default rules and the rules in a settings file, without publishing.

    Only values that a changed rule can affect are computed twice.
    """
    settings = read_settings(spark, settings_file)
    default_shop = Shop(spark, source_dir)
    override_shop = Shop(spark, source_dir, settings)
    baseline_df = compute_kpi_values(default_shop, as_of).selectExpr(
        *KPI_KEY, "value AS default_value", "bigint(NULL) AS value"
    )
    affected_dfs = [
        compute_kpi_values(override_shop, as_of, market, metrics)
        for market, metrics in settings.moved_metrics().items()
    ]
    comparison_df = (
        stack([baseline_df, *affected_dfs])
        .groupBy(*KPI_KEY)
        .agg(
            F.max("default_value").alias("default_value"),
            F.expr("coalesce(max(value), max(default_value)) AS value"),
        )
    )
    return with_targets(
        comparison_df.withColumn("difference", F.expr("value - default_value")),
        settings.targets,
    )
