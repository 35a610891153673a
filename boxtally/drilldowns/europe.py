"""Detail rows and intermediate counts for the Spanish, UK and French dashboard tiles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally.functions.codes import is_true
from boxtally.metrics import eu, fr
from boxtally.operators.calendar import explode_periods
from boxtally.operators.joins import lookup_join
from boxtally.reports.suspensions import net_action
from boxtally.rules import DEFAULT_AS_OF
from boxtally.sources.shop import Shop


def eu_subscription_periods(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per Spanish or UK subscription and reporting period it falls in."""
    subscriptions_df = eu.filter_markets(Shop(spark, source_dir).eu_subscriptions)
    return explode_periods(subscriptions_df, as_of).select(
        "market", "subscription_id", "period", "created_at"
    )


def eu_recurring_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each recurring subscription with its billing profile's ``net`` balance, or null if it has no actions."""
    shop = Shop(spark, source_dir)
    recurring_df = eu.filter_markets(shop.eu_subscriptions).filter("duration < 0")
    keyed_df = recurring_df.selectExpr(
        "market", "subscription_id", "recurring_profile_id AS profile_id"
    )
    return lookup_join(
        keyed_df, eu.compute_profile_balances(shop.actions), eu.PROFILE_KEY, "left"
    )


def eu_unsuspended(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the recurring subscriptions that were never suspended or have been reactivated."""
    return eu_recurring_balances(spark, source_dir).filter("net IS NULL OR net >= 0")


def eu_unsent_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the subscriptions with no shipped boxes."""
    shop = Shop(spark, source_dir)
    shipped_keys_df = (
        shop.eu_boxes.filter(eu.is_sent()).select(*eu.SUBSCRIPTION_KEY).distinct()
    )
    unshipped_df = eu.filter_markets(shop.eu_subscriptions).join(
        shipped_keys_df, eu.SUBSCRIPTION_KEY, "left_anti"
    )
    return unshipped_df.select("market", "subscription_id", "duration", "created_at")


def eu_gift_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each subscription's gift card flag and its contribution to the new gift and new self counts."""
    shop = Shop(spark, source_dir)
    classified_df = eu.classify_new_subs(
        shop.eu_subscriptions, eu.count_order_gift_cards(shop.eu_giftcards)
    )
    return classified_df.selectExpr(
        "market", "subscription_id", "new_gift > 0 AS is_gift", "new_gift", "new_self"
    )


def eu_product_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order items that qualify an order as a shop order."""
    return eu.filter_product_items(Shop(spark, source_dir).order_items).select(
        "market", "order_id", "sku"
    )


def eu_counted_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the orders counted on the Spanish and UK dashboards, across all dates."""
    shop = Shop(spark, source_dir)
    orders_df = eu.filter_valid_orders(shop.orders).join(
        eu.get_product_order_keys(shop.order_items), eu.ORDER_KEY, "left_semi"
    )
    return orders_df.filter("created_at IS NOT NULL").select(
        "market", "order_id", "customer_id", "created_at"
    )


def eu_payment_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count boxes per market and payment status, flagging the statuses that the fixed-term rules treat as paid."""
    status = F.lower("payment_status").alias("payment_status")
    boxes_df = Shop(spark, source_dir).eu_boxes
    return boxes_df.groupBy(
        "market", status, is_true(eu.is_paid()).alias("is_paid")
    ).agg(F.count("*").alias("boxes"))


def eu_box_editions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count boxes per market and edition (the SKU's YYYYMM suffix), and how many are dated in a different month."""
    edition = F.expr(
        "try_cast(regexp_extract(box_sku, '-([0-9]{6})$') AS int) AS edition"
    )
    return (
        Shop(spark, source_dir)
        .eu_boxes.select("market", edition, "box_month")
        .groupBy("market", "edition")
        .agg(
            F.count("*").alias("boxes"),
            F.expr(
                "count_if(edition != year(box_month) * 100 + month(box_month)) AS misdated"
            ),
        )
    )


def balance_signs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count suspended and unsuspended profiles or orders per European market, based on their all-time balance."""
    balances_df = net_action(spark, source_dir)
    return balances_df.groupBy("market", F.expr("net < 0 AS is_suspended")).agg(
        F.count("*").alias("subjects")
    )


def fr_current_box_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rows for the current French box, flagging qualifying payments; empty if no box is open."""
    shop = Shop(spark, source_dir)
    current_df = shop.fr_line_boxes.filter(
        F.col("box_id") == fr.current_box_id(shop.lookups)
    )
    return current_df.select(
        F.col("order_detail_id").alias("line_id"),
        "box_id",
        is_true(fr.is_taken()).alias("is_taken"),
    )


def fr_box_uptake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the units taken and sent for every box in the French catalogue, defaulting to 0."""
    shop = Shop(spark, source_dir)
    catalogue_df = (
        shop.lookups.filter("kind = 'box' AND box_id IS NOT NULL")
        .select("box_id")
        .distinct()
    )
    counts_df = shop.fr_line_boxes.groupBy("box_id").agg(
        F.count_if(fr.is_taken()).alias("taken"), F.count_if(fr.is_sent()).alias("sent")
    )
    return catalogue_df.join(counts_df, "box_id", "left").fillna(0)
