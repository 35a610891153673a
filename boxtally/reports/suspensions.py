"""European suspensions and reactivations, per billing profile or order."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally.metrics import eu, fr
from boxtally.operators.frames import stack
from boxtally.operators.joins import lookup_join
from boxtally.operators.sequences import find_negative_intervals, running_totals
from boxtally.sources.shop import Shop

# Salt each billing profile's boxes for a month across this many window partitions to limit skew.
BOX_SALT_BUCKETS = 1024


def net_action(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the all-time net action score of each Spanish or UK billing profile and each French order."""
    shop = Shop(spark, source_dir)
    profile_actions = eu.score_actions(shop.actions).withColumnRenamed(
        "profile_id", "subject_id"
    )
    order_actions = fr.scored_actions(shop.actions, shop.fr_lines).withColumnRenamed(
        "order_id", "subject_id"
    )
    return (
        stack([profile_actions, order_actions])
        .filter("subject_id IS NOT NULL")
        .groupBy("market", "subject_id")
        .agg(
            F.sum("score").alias("net"),
            F.expr("count_if(score < 0) AS suspensions"),
            F.expr("count_if(score > 0) AS reactivations"),
            F.max("created_at").alias("last_action_at"),
        )
    )


def _dated_actions(shop: Shop) -> DataFrame:
    return eu.score_actions(shop.actions).filter(
        "profile_id IS NOT NULL AND created_at IS NOT NULL"
    )


def suspension_spells_eu(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the suspension intervals of each Spanish or UK billing profile. The last may be open-ended."""
    intervals = find_negative_intervals(
        _dated_actions(Shop(spark, source_dir)), eu.PROFILE_KEY, "created_at", "score"
    )
    return intervals.select("market", "profile_id", "started_at", "ended_at")


def boxes_while_suspended_eu(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find boxes sent to recurring subscribers whose billing profile was suspended at the start of the box month.

    Boxes and actions are unioned into one timeline per profile. A running total gives the net score for each
    box, which avoids joining boxes to actions. The net score cannot be negative before the first day with a
    negative score, so only boxes after that day are included in the timeline.
    """
    shop = Shop(spark, source_dir)
    # Sort each day's actions after all of its salted boxes, since only actions from earlier days apply.
    daily_scores = (
        _dated_actions(shop)
        .filter(
            "market IS NOT NULL"
        )  # Match the lookup join's filter so both branches reuse one scan.
        .groupBy(*eu.PROFILE_KEY, F.to_date("created_at").alias("day"))
        .agg(F.sum("score").alias("score"), F.lit(BOX_SALT_BUCKETS).alias("slot"))
    )
    first_negative_days = (
        daily_scores.filter("score < 0")
        .groupBy(*eu.PROFILE_KEY)
        .agg(F.min("day").alias("first_fall"))
    )
    recurring = eu.filter_markets(shop.eu_subscriptions).filter(
        "duration < 0 AND recurring_profile_id IS NOT NULL"
    )
    recurring = recurring.selectExpr(
        *eu.SUBSCRIPTION_KEY, "recurring_profile_id AS profile_id"
    )
    # Force sort-merge joins: box files compress so well that Spark would otherwise broadcast millions of rows.
    candidate_subs = lookup_join(
        recurring, first_negative_days.hint("merge"), eu.PROFILE_KEY
    ).hint("merge")
    sent_boxes = (
        shop.eu_boxes.filter(eu.is_sent() & F.isnotnull("box_month"))
        .groupBy(*eu.SUBSCRIPTION_KEY, F.col("box_month").alias("day"))
        .agg(F.count("*").alias("boxes"))
        .join(candidate_subs, eu.SUBSCRIPTION_KEY)
        .filter("day > first_fall")
        .selectExpr(
            "*",
            "0L AS score",
            f"pmod(hash(subscription_id), {BOX_SALT_BUCKETS}) AS slot",
        )
    )
    block_id = F.expr(f"unix_date(day) * {BOX_SALT_BUCKETS + 1}L + slot")
    timeline = running_totals(
        stack([sent_boxes, daily_scores]),
        eu.PROFILE_KEY,
        block_id,
        "subscription_id",
        {"net": "score"},
    )
    sent_while_suspended = timeline.filter("boxes > 0 AND net < 0")
    return sent_while_suspended.selectExpr(
        "market", "subscription_id", "day AS box_month", "net", "boxes"
    )
