"""Daily and monthly backfills of every period metric, and restatement for late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally import rules
from boxtally.folders import materialize, resolve_output_folder
from boxtally.functions.clock import business_day_cutoff, truncate_to_month
from boxtally.functions.periods import DateRange, get_month_range
from boxtally.metrics.series import NEW_SUBS, SERIES_COLUMNS, SERIES_KEY
from boxtally.metrics.values import compute_daily_values, build_period_facts
from boxtally.operators.calendar import (
    explode_day_and_month_buckets,
    filter_by_business_days,
)
from boxtally.operators.frames import stack
from boxtally.operators.tally import tally
from boxtally.settings import read_settings
from boxtally.sinks.tables import VersionedTable
from boxtally.sources.shop import Shop

DAY_KEY = (*SERIES_KEY, "business_day")
DAILY_COLUMNS = {**SERIES_COLUMNS, "business_day": "date", "value": "bigint"}
MONTHLY_COLUMNS = {
    **SERIES_COLUMNS,
    "month_start": "date",
    "value": "bigint",
    "sum_of_days": "bigint",
}


def daily_kpi_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Backfill ``daily_history`` for a range of business days (all by default) and return the table.

    Only positive values are stored, so a row whose value drops to 0 is deleted. Days outside the range are unchanged.
    """
    date_range = DateRange(first_day, last_day)
    shop = Shop(spark, source_dir, read_settings(spark, settings_file), output_dir)
    history_table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/daily_history",
        DAILY_COLUMNS,
    )
    return history_table.replace_where(
        date_range.hold("business_day"), compute_daily_values(shop, date_range)
    )


def monthly_values(shop: Shop, date_range: DateRange) -> DataFrame:
    """Compute each month's ``value`` and its ``sum_of_days``, which can be higher for distinct and net counts."""
    facts_df = explode_day_and_month_buckets(
        build_period_facts(shop, days=date_range), offsets=shop.offsets
    )
    return (
        tally(facts_df, [*SERIES_KEY, "grain", "bucket_start"])
        .filter("value > 0")
        .groupBy(*SERIES_KEY, truncate_to_month("bucket_start").alias("month_start"))
        .agg(
            F.expr("sum(IF(grain = 'month', value, 0)) AS value"),
            F.expr("sum(IF(grain = 'day', value, 0)) AS sum_of_days"),
        )
    )


def monthly_kpi_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Backfill ``monthly_history`` for a date range, expanded to whole months, and return the table."""
    date_range = DateRange(
        first_day and get_month_range(first_day).first,
        last_day and get_month_range(last_day).last,
    )
    history_table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/monthly_history",
        MONTHLY_COLUMNS,
    )
    values_df = monthly_values(
        Shop(spark, source_dir, read_settings(spark, settings_file), output_dir),
        date_range,
    )
    return history_table.replace_where(date_range.hold("month_start"), values_df)


def closed_and_final_values(facts_df: DataFrame) -> DataFrame:
    """Compute each day's ``closed_value`` from facts loaded before its cutoff, and ``final_value`` from all facts."""
    is_on_time = F.col("loaded_at") < business_day_cutoff(F.col("business_day"))
    views = F.when(is_on_time, F.expr("array('closed', 'final')")).otherwise(
        F.expr("array('final')")
    )
    counts_by_view_df = tally(
        filter_by_business_days(facts_df).withColumn("view", F.explode(views)),
        [*DAY_KEY, "view"],
    )
    return counts_by_view_df.groupBy(*DAY_KEY).agg(
        F.expr("sum(IF(view = 'closed', value, 0)) AS closed_value"),
        F.expr("sum(IF(view = 'final', value, 0)) AS final_value"),
    )


def late_row_restatement(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate the days whose value changed after the daily close, and return the corrections.

    Covers only metrics whose rows have a load timestamp. Writes two versions of ``closed_days``: the
    values as of each close, then the same values with the corrections upserted.
    """
    shop = Shop(spark, source_dir)
    fact_dfs = [
        build_period_facts(shop, metrics=["cancels", "list_joins"]),
        build_period_facts(shop, rules.EU_MARKETS, NEW_SUBS),
    ]
    values_df = materialize(closed_and_final_values(stack(fact_dfs)))
    corrections_df = values_df.filter("closed_value != final_value")

    closed_days_table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/closed_days", DAILY_COLUMNS
    )
    closed_days_table.write(values_df.selectExpr(*DAY_KEY, "closed_value AS value"))
    closed_days_table.upsert(
        corrections_df.selectExpr(*DAY_KEY, "final_value AS value"), DAY_KEY
    )
    return corrections_df
