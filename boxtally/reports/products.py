"""Top-selling products and product co-occurrence reports. SKUs are lowercased before comparison."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally import rules
from boxtally.functions.codes import code_in
from boxtally.functions.periods import get_bounding_range, get_period_ranges
from boxtally.metrics import itemised
from boxtally.metrics.sales import is_paid_physical_item, is_successful_order
from boxtally.operators.calendar import explode_periods, filter_by_business_days
from boxtally.operators.joins import lookup_join, bloom_prefilter
from boxtally.operators.partners import top_cooccurring_items
from boxtally.operators.sequences import top_n_per_key
from boxtally.sources.shop import Shop


def _sold_orders(shop: Shop) -> DataFrame:
    successful_orders = shop.orders.filter(
        code_in("market", itemised.MARKETS) & is_successful_order()
    )
    return successful_orders.selectExpr("market", "entity_id AS order_id", "created_at")


def _paid_products(shop: Shop) -> DataFrame:
    paid_items = shop.order_items.filter(is_paid_physical_item() & F.isnotnull("sku"))
    return paid_items.selectExpr("market", "order_id", "lower(sku) AS sku")


def top_products(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = rules.DEFAULT_AS_OF,
    places: int = 10,
) -> DataFrame:
    """Return the top ``places`` products by order count for each market and period."""
    shop = Shop(spark, source_dir)
    orders = filter_by_business_days(
        _sold_orders(shop), get_bounding_range(get_period_ranges(as_of).values())
    )
    join_keys = ["order_id", "market"]
    order_skus = lookup_join(
        bloom_prefilter(_paid_products(shop), orders, join_keys), orders, join_keys
    ).distinct()
    counts = (
        explode_periods(order_skus, as_of)
        .groupBy("market", "period", "sku")
        .agg(F.count("*").alias("order_count"))
    )
    top_skus = top_n_per_key(
        counts, ["market", "period"], [F.desc("order_count"), "sku"], places
    )
    return top_skus.select("market", "period", "place", "sku", "order_count")


def product_pairs(spark: SparkSession, source_dir: str, places: int = 3) -> DataFrame:
    """Return each product's top co-purchased products, with confidence (the share of its orders containing both)."""
    shop = Shop(spark, source_dir)
    basket_items = _paid_products(shop).selectExpr(
        "market AS scope", "order_id AS basket", "sku AS item"
    )
    baskets = _sold_orders(shop).selectExpr("market AS scope", "order_id AS basket")
    return top_cooccurring_items(basket_items, baskets, places).selectExpr(
        "scope AS market",
        "item AS sku",
        "place",
        "partner AS partner_sku",
        "together AS orders_together",
        "together / held AS confidence",
    )


def approx_frequent_skus(
    spark: SparkSession, source_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find SKUs with at least ``min_share`` of a market's order items, using one fixed-size sketch per market.

    The sketch error is at most ``3.5 / max_items_tracked`` of the rows, here 7% of ``min_share``. The threshold
    is set 10% below ``min_share``, so this error cannot cause false negatives.
    """
    max_items_tracked = math.ceil(50 / min_share)
    threshold = 0.9 * min_share
    items = Shop(spark, source_dir).order_items.filter("sku IS NOT NULL")
    top_k_by_market = items.groupBy("market").agg(
        F.expr(
            f"approx_top_k(lower(sku), {math.ceil(2 / min_share)}, {max_items_tracked}) AS frequent"
        ),
        F.count("*").alias("market_rows"),
    )
    estimates = top_k_by_market.selectExpr(
        "market", "inline(frequent) AS (sku, estimate)", "market_rows"
    )
    return estimates.filter(F.col("estimate") >= threshold * F.col("market_rows"))
