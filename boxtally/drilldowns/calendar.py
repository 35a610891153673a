"""Drilldowns that map orders to the business calendar."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally.functions.clock import business_time, business_day_cutoff
from boxtally.functions.periods import month_label
from boxtally.metrics import fr
from boxtally.operators.calendar import filter_by_business_days
from boxtally.sources.shop import Shop


def orders_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders in any state per market and business day, adding the business year and month."""
    daily_df = (
        filter_by_business_days(Shop(spark, source_dir).orders)
        .groupBy("market", "business_day")
        .agg(F.count("*").alias("placed"))
    )
    return daily_df.withColumns(
        {
            "business_year": F.year("business_day"),
            "business_month": F.month("business_day"),
        }
    )


def order_clock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the business time, business day cutoff and comparison dates of each order with a timestamp."""
    day = F.col("business_day")
    return filter_by_business_days(Shop(spark, source_dir).orders).select(
        "market",
        F.col("entity_id").alias("order_id"),
        business_time().alias("business_time"),
        business_day_cutoff(day).alias("closes_at"),
        F.date_sub(day, 1).alias("day_before"),
        F.add_months(day, -1).alias("month_before"),
    )


def fr_orders_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count valid French orders per month, using the same month labels as the offer report."""
    orders_df = fr.filter_valid_orders(Shop(spark, source_dir).orders).filter(
        "created_at IS NOT NULL"
    )
    return orders_df.groupBy(month_label("created_at").alias("month_label")).agg(
        F.count("*").alias("order_count")
    )
