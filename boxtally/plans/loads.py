"""Ingestion of changed orders and action dumps. A refresh using the same output directory reads the ingested data."""

from pyspark.sql import DataFrame, SparkSession

from boxtally.sources.action_dumps import ActionLog
from boxtally.sources.extracts import read_extract
from boxtally.sources.order_copy import OrderCopy
from boxtally.sources.schemas import TABLES


def load_actions(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load new JSON Lines dumps of the action logs, quarantining invalid rows."""
    action_log = ActionLog(spark, f"{output_dir}/subscription_actions")
    action_log.load(input_dir)
    return action_log.outcomes()


def merge_orders(
    spark: SparkSession, input_dir: str, output_dir: str, batch: int
) -> DataFrame:
    """Initialize the orders replica (batch 0), or merge a batch of changed orders into it."""
    replica = OrderCopy(spark, f"{output_dir}/shop_orders")
    orders_df = read_extract(spark, input_dir, TABLES["shop_orders"])
    if batch == 0:
        replica.start(orders_df)
    else:
        replica.merge(orders_df, batch)
    return replica.read()
