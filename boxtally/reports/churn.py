"""Tenure, survival and cancellation reason reports for recurring US subscriptions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from boxtally.functions.clock import (
    on_date,
    to_us_business_day,
    to_us_business_month,
    timestamp_ntz_lit,
    whole_days_between,
)
from boxtally.functions.ratios import share_of_total
from boxtally.metrics import us
from boxtally.operators.sequences import fill_gaps
from boxtally.rules import DEFAULT_AS_OF
from boxtally.sources.shop import Shop

TENURE_QUANTILES = {"p25_days": 0.25, "p50_days": 0.5, "p90_days": 0.9}

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _subscription_spans(shop: Shop) -> DataFrame:
    return us.with_segment(
        us.build_recurring_intervals(shop.us_subscriptions, shop.actions),
        shop.us_profiles,
    )


def open_subscriptions_us(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count started, ended and open subscriptions per segment and day, through the ``as_of`` date."""
    last_day = on_date(as_of.date())
    events = _subscription_spans(Shop(spark, source_dir)).selectExpr(
        "segment", "stack(2, started_at, true, ended_at, false) AS (moved_at, is_start)"
    )
    daily_counts = (
        events.groupBy("segment", to_us_business_day("moved_at").alias("business_day"))
        .agg(
            F.count_if("is_start").alias("started"),
            F.expr("count_if(NOT is_start) AS ended"),
        )
        .filter(F.col("business_day") <= last_day)
    )
    cumulative_window = Window.partitionBy("segment").orderBy("business_day")
    open_counts = daily_counts.withColumn(
        "open_subs", F.sum(F.expr("started - ended")).over(cumulative_window)
    )
    return fill_gaps(
        open_counts,
        ["segment"],
        "business_day",
        through=last_day,
        zero=["started", "ended"],
    )


def survival_us(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the Kaplan-Meier curve of tenure in days. Subscriptions open at ``as_of`` are right-censored."""
    cutoff = timestamp_ntz_lit(as_of)
    tenure = whole_days_between(F.col("started_at"), F.least(F.col("ended_at"), cutoff))
    tenure_counts = (
        _subscription_spans(Shop(spark, source_dir))
        .filter(F.col("started_at") < cutoff)
        .groupBy("segment", tenure.alias("tenure_days"))
        .agg(
            F.count("*").alias("observed"),
            F.count_if(F.col("ended_at") < cutoff).alias("ended"),
        )
    )
    segment_window = Window.partitionBy("segment")
    survival = F.product(F.expr("1 - ended / at_risk")).over(
        segment_window.orderBy("tenure_days")
    )
    return (
        tenure_counts.withColumn(
            "at_risk",
            F.sum("observed").over(segment_window.orderBy(F.desc("tenure_days"))),
        )
        .filter("ended > 0")
        .select(
            "segment", "tenure_days", "at_risk", "ended", survival.alias("survival")
        )
    )


def approx_tenure_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate quantiles of tenure in days per segment and cancellation month."""
    ended = _subscription_spans(Shop(spark, source_dir)).filter("ended_at IS NOT NULL")
    tenure = whole_days_between(F.col("started_at"), F.col("ended_at"))
    monthly = ended.groupBy(
        "segment", to_us_business_month("ended_at").alias("month_start")
    ).agg(
        F.count("*").alias("ended"),
        F.percentile_approx(
            tenure, list(TENURE_QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("days"),
    )
    return monthly.withColumns(
        {name: F.col("days")[i] for i, name in enumerate(TENURE_QUANTILES)}
    ).drop("days")


def cancellation_reasons_us(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count cancellations by segment, month and reason, including reasons excluded from the dashboards.

    Each subscription is deduplicated to its latest reason per month. Ties go to the lowest code, nulls last.
    """
    shop = Shop(spark, source_dir)
    precedence = "struct(created_at, -CAST(cancellation_reason AS bigint))"
    latest_reasons = (
        shop.actions.filter("market = 'us' AND created_at IS NOT NULL")
        .groupBy(
            "subscription_id", to_us_business_month("created_at").alias("month_start")
        )
        .agg(
            F.expr(f"max_by(cancellation_reason, {precedence}) AS cancellation_reason")
        )
    )
    return (
        us.with_owner_segment(latest_reasons, shop.us_subscriptions, shop.us_profiles)
        .groupBy("segment", "month_start", "cancellation_reason")
        .agg(F.count("*").alias("subscriptions"))
        .withColumn("share", share_of_total("subscriptions", "segment", "month_start"))
    )
