"""Detail rows and intermediate counts for the US dashboard tiles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally import rules
from boxtally.arguments import choose
from boxtally.functions.codes import is_true
from boxtally.metrics import us
from boxtally.operators.calendar import explode_periods
from boxtally.operators.frames import create_literal_df, stack
from boxtally.sources.shop import Shop


def us_subscription_periods(
    spark: SparkSession, source_dir: str, as_of: datetime = rules.DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per subscription and reporting period it falls in, using US business time."""
    subscriptions_df = us.with_join_keys(Shop(spark, source_dir).us_subscriptions)
    return explode_periods(subscriptions_df, as_of).select(
        "subscription_id", "period", "business_day", "created_at"
    )


def _with_eligibility_flags(shop: Shop) -> DataFrame:
    """Return each subscription with the eligibility flags that do not depend on its profile's other subscriptions."""
    profiles_df = shop.us_profiles.select(
        F.col("id").alias("profile_id"),
        us.vertical_to_segment(),
        F.lit(True).alias("is_owned"),
    )
    subscriptions_df = us.with_priority(
        us.with_join_keys(shop.us_subscriptions), shop.lookups, "left"
    )
    conditions = {
        "is_gift": us.is_gift(),
        "is_billed": us.is_billed(),
        "is_running_gift": us.is_running_gift(),
        "is_switched_on": us.is_switched_on(),
        "has_profile": F.col("is_owned"),
        "has_segment": F.isnotnull("segment"),
        "has_priority": F.col("is_ranked"),
    }
    flags = [is_true(condition).alias(name) for name, condition in conditions.items()]
    return subscriptions_df.join(profiles_df, "profile_id", "left").select(
        "subscription_id", "subscription_type", *flags
    )


def us_subscription_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each subscription with every flag used by the live subscriber count and the resulting ``is_live``."""
    shop = Shop(spark, source_dir)
    per_profile_df = us.select_live_per_profile(
        shop.us_subscriptions, shop.us_profiles, shop.lookups
    )
    top_ranked_df = per_profile_df.selectExpr("inline(firsts)").selectExpr(
        "subscription_id", "true AS ranks_first"
    )
    flagged_df = (
        _with_eligibility_flags(shop)
        .drop("subscription_type")
        .join(top_ranked_df, "subscription_id", "left")
        .fillna(False)
    )
    return flagged_df.withColumn(
        "is_live", F.expr("ranks_first AND is_switched_on AND has_segment")
    )


def us_eligibility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label each subscription with its first failed eligibility check, or ``eligible`` (live if it ranks first)."""
    eligibility = (
        F.when(F.isnull("subscription_type"), "no_type")
        .when(F.expr("NOT has_profile"), "no_profile")
        .when(F.expr("NOT has_priority"), "no_priority")
        .when(F.expr("NOT is_switched_on"), "switched_off")
        .when(F.expr("is_gift AND NOT is_running_gift"), "gift_not_running")
        .when(us.is_recurring() & F.expr("NOT is_billed"), "not_billed")
        .when(F.expr("NOT has_segment"), "no_segment")
        .otherwise("eligible")
    )
    return _with_eligibility_flags(Shop(spark, source_dir)).select(
        "subscription_id", eligibility.alias("verdict")
    )


def us_ranked_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the subscriptions whose type has a ``priority``; only these can be live."""
    shop = Shop(spark, source_dir)
    ranked_df = us.with_priority(us.with_join_keys(shop.us_subscriptions), shop.lookups)
    return ranked_df.select(
        "subscription_id",
        "profile_id",
        "subscription_type",
        "priority",
        "boxes_remaining",
    )


def us_segment_subscriptions(
    spark: SparkSession, source_dir: str, segment: str = "women"
) -> DataFrame:
    """Return all subscriptions in the given segment."""
    choose("segment", segment, list(rules.US_VERTICAL_SEGMENTS.values()))
    shop = Shop(spark, source_dir)
    segmented_df = us.with_segment(
        us.with_join_keys(shop.us_subscriptions), shop.us_profiles
    )
    return segmented_df.filter(F.col("segment") == segment).select(
        "subscription_id", "profile_id", "subscription_type"
    )


def us_subscription_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count subscriptions per segment, type and active status."""
    shop = Shop(spark, source_dir)
    return (
        us.with_segment(us.with_join_keys(shop.us_subscriptions), shop.us_profiles)
        .groupBy("segment", "subscription_type", F.expr("is_active <=> 1 AS active"))
        .agg(F.count("*").alias("subscriptions"))
    )


def us_live_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count live subscribers per segment, split into gift and self-purchased."""
    shop = Shop(spark, source_dir)
    segments_df = create_literal_df(
        spark, {"segment": "string"}, zip(rules.US_VERTICAL_SEGMENTS.values())
    )
    return (
        stack(
            [
                us.live_roster(shop.us_subscriptions, shop.us_profiles, shop.lookups),
                segments_df,
            ]
        )
        .groupBy("segment")
        .agg(
            F.count_if(us.is_gift()).alias("live_gift"),
            F.count_if(~us.is_gift()).alias("live_self"),
        )
    )


def us_store_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order items used to classify an order as women's, men's or mixed."""
    return us.filter_store_items(Shop(spark, source_dir).order_items).select(
        "order_id", "sku", "store_id", "price"
    )


def us_counted_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cancellations counted on the dashboards, with their subscription's profile and segment."""
    shop = Shop(spark, source_dir)
    segmented_df = us.with_owner_segment(
        us.filter_cancellations(shop.actions), shop.us_subscriptions, shop.us_profiles
    )
    return segmented_df.filter("created_at IS NOT NULL").select(
        "segment", "profile_id", "subscription_id", "created_at"
    )


def us_waitlist_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count sign-ups and distinct non-null emails per tracked waitlist, including sign-ups with no timestamp."""
    shop = Shop(spark, source_dir)
    return (
        us.sign_ups(shop.us_invitations, shop.lookups)
        .groupBy("waitlist_id", "segment")
        .agg(F.count("*").alias("sign_ups"), F.count_distinct("email").alias("people"))
    )
