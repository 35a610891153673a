"""US shop order breakdowns by store combination, time zone and subscriber state."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally import rules
from boxtally.folders import materialize
from boxtally.functions.clock import to_us_business_day, to_us_business_month
from boxtally.functions.codes import decode
from boxtally.metrics import us
from boxtally.operators.frames import stack
from boxtally.operators.sequences import hour_block, running_totals
from boxtally.sources.shop import Shop

SIGNATURE_SEGMENTS = {
    f"{rules.US_WOMEN_STORE}": "women",
    f"{rules.US_MEN_STORE}": "men",
    f"{rules.US_WOMEN_STORE},{rules.US_MEN_STORE}": "mixed",
}


def dated_orders(shop: Shop) -> DataFrame:
    """Return women's, men's and mixed orders that have a timestamp, with ``customer_id`` and ``revenue``."""
    return us.classify_orders(shop.orders, us.baskets(shop.order_items)).filter(
        "created_at IS NOT NULL"
    )


def basket_signature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each successful US order with its set of store IDs, including sets not shown on any dashboard."""
    shop = Shop(spark, source_dir)
    store_ids = F.sort_array(F.collect_set("store_id")).cast("array<string>")
    return (
        us.filter_store_items(shop.order_items)
        .groupBy("order_id")
        .agg(
            F.array_join(store_ids, ",").alias("signature"),
            F.count("*").alias("item_rows"),
        )
        .join(us.filter_successful_orders(shop.orders), "order_id")
        .select(
            "order_id",
            "signature",
            decode("signature", SIGNATURE_SEGMENTS).alias("segment"),
            "item_rows",
        )
    )


def daylight_saving_gap(
    spark: SparkSession, source_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Compare daily order counts under the fixed five-hour offset and local time, treating timestamps as UTC."""
    local_day = F.convert_timezone(F.lit("UTC"), F.lit(zone), "created_at").cast("date")
    day_pair_counts = (
        dated_orders(Shop(spark, source_dir))
        .groupBy(
            to_us_business_day("created_at").alias("fixed_day"),
            local_day.alias("local_day"),
        )
        .count()
    )
    unpivoted = day_pair_counts.selectExpr(
        "*", "stack(2, fixed_day, true, local_day, false) AS (business_day, is_fixed)"
    )
    return unpivoted.groupBy("business_day").agg(
        F.expr("sum(IF(is_fixed, count, 0)) AS fixed_orders"),
        F.expr("sum(IF(is_fixed, 0, count)) AS local_orders"),
        F.expr(
            "sum(IF(is_fixed AND fixed_day != local_day, count, 0)) AS moved_orders"
        ),
    )


def orders_by_subscriber_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate monthly orders and revenue by buyer state: guest, subscriber, former subscriber or non-subscriber.

    Orders and subscription start and end events are unioned into one timeline per customer. Running totals give
    the buyer's state at order time, which avoids joining orders to subscriptions. Guest orders skip this step.
    """
    shop = Shop(spark, source_dir)
    customers = shop.us_profiles.filter("customer_id IS NOT NULL").selectExpr(
        "id AS profile_id", "customer_id"
    )
    subscription_events = (
        us.build_recurring_intervals(shop.us_subscriptions, shop.actions)
        .join(customers, "profile_id")
        .selectExpr(
            "customer_id",
            "stack(2, started_at, 'start', ended_at, 'end') AS (created_at, event)",
        )
        .filter("created_at IS NOT NULL")
    )
    order_events = dated_orders(shop).selectExpr(
        "customer_id", "created_at", "'order' AS event", "revenue"
    )
    event_counts = (
        stack([subscription_events, order_events])
        .groupBy("customer_id", "created_at")
        .agg(
            F.expr("count_if(event = 'start') AS starts"),
            F.expr("count_if(event = 'end') AS ends"),
            F.expr("count_if(event = 'order') AS orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    event_counts = materialize(event_counts)
    total_columns = {"started": "starts", "ended": "ends"}
    customer_events = event_counts.filter("customer_id IS NOT NULL")
    timeline = running_totals(
        customer_events,
        ["customer_id"],
        hour_block("created_at"),
        "created_at",
        total_columns,
    )
    buyer_state = """
        CASE WHEN customer_id IS NULL THEN 'guest'
             WHEN started > ended THEN 'subscriber'
             WHEN started > 0 THEN 'former'
             ELSE 'non_subscriber'
        END AS buyer_state"""
    return (
        stack(
            [timeline.filter("orders > 0"), event_counts.filter("customer_id IS NULL")]
        )
        .groupBy(
            to_us_business_month("created_at").alias("month_start"), F.expr(buyer_state)
        )
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("revenue").cast("decimal(22,4)").alias("revenue"),
        )
    )
