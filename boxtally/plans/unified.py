"""A unified subscriptions table for analysts, combining the three market schemas."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally import rules
from boxtally.folders import resolve_output_folder
from boxtally.functions.clock import business_day
from boxtally.metrics import eu, fr, us
from boxtally.metrics.values import live_subscriptions
from boxtally.operators.frames import stack
from boxtally.sinks.tables import publish
from boxtally.sources.shop import Shop

FLAGS = ["is_recurring", "is_gift", "is_live"]


def _us_subscriptions(shop: Shop) -> DataFrame:
    segments_df = shop.us_profiles.select(
        F.col("id").alias("profile_id"), us.vertical_to_segment()
    )
    subscriptions_df = us.with_join_keys(shop.us_subscriptions).join(
        segments_df, "profile_id", "left"
    )
    return subscriptions_df.select(
        "market",
        "subscription_id",
        "segment",
        us.is_recurring().alias("is_recurring"),
        us.is_gift().alias("is_gift"),
        "created_at",
    )


def _eu_subscriptions(shop: Shop) -> DataFrame:
    return eu.classify_new_subs(
        shop.eu_subscriptions, eu.count_order_gift_cards(shop.eu_giftcards)
    ).selectExpr(
        "market",
        "subscription_id",
        f"'{rules.EUROPEAN_SEGMENT}' AS segment",
        "duration < 0 AS is_recurring",
        "new_gift > 0 AS is_gift",
        "created_at",
    )


def _fr_subscriptions(shop: Shop) -> DataFrame:
    order_lines_df = fr.filter_subscription_lines(shop.fr_lines).join(
        fr.get_all_orders(shop.orders), "order_id", "left"
    )
    return order_lines_df.selectExpr(
        "'fr' AS market",
        "id AS subscription_id",
        f"'{rules.EUROPEAN_SEGMENT}' AS segment",
        "quantity < 0 AS is_recurring",
        "gift_card_id != 0 AS is_gift",
        "created_at",
    )


def all_subscriptions(shop: Shop) -> DataFrame:
    """Return the subscriptions of all markets, regardless of status. Null flags default to false."""
    subscriptions_df = stack(
        [_us_subscriptions(shop), _eu_subscriptions(shop), _fr_subscriptions(shop)]
    )
    live_df = live_subscriptions(shop).selectExpr(
        "market", "subscription_id", "true AS is_live"
    )
    return (
        subscriptions_df.join(live_df, ["subscription_id", "market"], "left")
        .select(
            "market",
            "subscription_id",
            "segment",
            *FLAGS,
            business_day().alias("started_on"),
        )
        .fillna(False, FLAGS)
    )


def unified_subscriptions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the ``subscriptions`` table and return it. Readers see the old version until the write completes."""
    return publish(
        all_subscriptions(Shop(spark, source_dir)),
        f"{resolve_output_folder(spark, output_dir)}/subscriptions",
    )
