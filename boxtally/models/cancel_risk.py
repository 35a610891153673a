"""Predict which open recurring US subscriptions are likely to cancel in the coming month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally import rules
from boxtally.folders import materialize, resolve_output_folder
from boxtally.functions.clock import on_date, timestamp_ntz_lit
from boxtally.functions.periods import month_start
from boxtally.metrics import us
from boxtally.models.classifier import train_and_score
from boxtally.operators.joins import lookup_join
from boxtally.sources.shop import Shop

FEATURES = ("vertical", "tenure", "shopping")


def build_labeled_examples(shop: Shop, cutoffs: Sequence[date]) -> DataFrame:
    """Build point-in-time features for the subscriptions open at each ``cutoff``.

    The ``cancelled`` label marks a cancellation within the following month. To avoid data leakage, no
    current-state columns are read, and features use only rows created before their cutoff.
    """
    first_cancellations = (
        us.filter_cancellations(shop.actions)
        .groupBy("subscription_id")
        .agg(F.expr("date(min(created_at)) AS cancelled_on"))
    )
    order_count_exprs = [
        F.count_if(F.col("created_at") < timestamp_ntz_lit(cutoff))
        for cutoff in cutoffs
    ]
    order_counts = (
        shop.orders.filter("market = 'us'")
        .groupBy("customer_id")
        .agg(F.array(*order_count_exprs).alias("orders"))
    )
    profiles = shop.us_profiles.selectExpr(
        "id AS profile_id", "customer_id", "subscription_vertical_id"
    )
    subscriptions = (
        us.with_join_keys(shop.us_subscriptions)
        .filter(us.is_recurring())
        .selectExpr("subscription_id", "profile_id", "date(created_at) AS started_on")
        .join(first_cancellations, "subscription_id", "left")
        .join(profiles, "profile_id", "left")
    )
    return (
        lookup_join(subscriptions, order_counts, ["customer_id"], "left")
        .select(
            "*",
            F.posexplode(F.array(*map(on_date, cutoffs))).alias("position", "cutoff"),
        )
        .filter(
            "started_on < cutoff AND (cancelled_on IS NULL OR cancelled_on >= cutoff)"
        )
        .selectExpr(
            "cutoff",
            "subscription_id",
            "coalesce(cancelled_on < add_months(cutoff, 1), false) AS cancelled",
            "CAST(subscription_vertical_id AS string) AS vertical",
            "log1p(datediff(cutoff, started_on) DIV 14) AS tenure",
            "log1p(log1p(coalesce(orders[position], 0))) AS shopping",
        )
    )


def cancel_risk_us(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    month: date = month_start(rules.DEFAULT_AS_OF, -1),
    training_months: int = 3,
) -> DataFrame:
    """Return the predicted ``risk`` and actual ``cancelled`` label of each subscription open at the start of ``month``.

    The model is trained on snapshots from the start of each of the preceding ``training_months``.
    This limits only the labelled examples; their features use all prior history.
    """
    if training_months < 1:
        raise ValueError(f"training_months must be at least 1, got {training_months}")
    cutoffs = [
        month_start(month, -months_back) for months_back in range(training_months + 1)
    ]
    examples = materialize(build_labeled_examples(Shop(spark, source_dir), cutoffs))
    is_holdout = F.col("cutoff") == on_date(cutoffs[0])
    scored = train_and_score(
        examples.filter(~is_holdout),
        examples.filter(is_holdout),
        FEATURES,
        outcome="cancelled",
        score="risk",
        folder=f"{resolve_output_folder(spark, output_dir)}/cancel_risk",
    )
    return scored.select("subscription_id", "risk", "cancelled")
