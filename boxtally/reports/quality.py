"""Data quality checks for source problems that the metrics would silently ignore."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally.folders import materialize, resolve_output_folder
from boxtally.functions.ratios import share_of_total
from boxtally.operators.frames import create_literal_df, stack
from boxtally.sinks.tables import publish
from boxtally.sources.shop import Shop

# Maps each foreign key column to its parent column and the market it applies to (None for all markets).
FOREIGN_KEYS = {
    "shop_order_items.order_id": ("shop_orders.entity_id", None),
    "eu_subscriptions.order_id": ("shop_orders.entity_id", None),
    "eu_giftcards.order_id": ("shop_orders.entity_id", None),
    "fr_lines.order_id": ("shop_orders.entity_id", None),
    "eu_boxes.subscription_id": ("eu_subscriptions.subscription_id", None),
    "us_subscriptions.customer_subscription_profile_id": ("us_profiles.id", None),
    "fr_line_boxes.order_detail_id": ("fr_lines.id", None),
    "subscription_actions.subscription_id": ("us_subscriptions.id", "us"),
    "subscription_actions.order_detail_id": ("fr_lines.id", "fr"),
}

STATUS_COLUMNS = (
    "shop_orders.status",
    "shop_order_items.product_type",
    "eu_boxes.payment_status",
    "eu_boxes.shipping_status",
    "fr_lines.line_type",
    "fr_lines.sub_active",
    "subscription_actions.action_name",
)


def _column_values(
    shop: Shop, source_column: str, market: str | None = None
) -> DataFrame:
    """Select a ``table.column`` as ``value``, with its ``market`` (the table name prefix for single-market tables)."""
    table, column = source_column.split(".")
    df = shop.table(table)
    market_expr = (
        "market" if "market" in df.columns else f"'{table.split('_')[0]}' AS market"
    )
    values = df.selectExpr(f"{column} AS value", market_expr)
    return values.filter(f"market = '{market}'") if market else values


def _check_foreign_keys(shop: Shop, parent: str) -> DataFrame:
    """Count rows for each foreign key referencing ``parent``. ``missing_id`` is set only for orphaned rows.

    Parent and child rows are unioned and grouped together, so hot keys are partially aggregated before the shuffle.
    """
    foreign_keys = [
        (fk, market)
        for fk, (target, market) in FOREIGN_KEYS.items()
        if target == parent
    ]
    child_dfs = [
        _column_values(shop, *fk_spec).withColumn("source", F.lit(i))
        for i, fk_spec in enumerate(foreign_keys)
    ]
    count_columns = [f"rows_{i}" for i in range(len(foreign_keys))]
    counts_by_id = (
        stack([_column_values(shop, parent), *child_dfs])
        .groupBy("value", "market")
        .agg(
            F.expr("bool_or(source IS NULL) AS has_parent"),
            *[
                F.expr(f"count_if(source = {i}) AS {column}")
                for i, column in enumerate(count_columns)
            ],
        )
    )
    results = counts_by_id.groupBy(
        "market",
        F.expr("value IS NULL AS is_null"),
        F.expr("IF(has_parent, NULL, value) AS missing_id"),
    ).agg(*[F.sum(column).alias(column) for column in count_columns])
    map_entries = ", ".join(
        f"'{fk}', {column}"
        for (fk, _), column in zip(foreign_keys, count_columns, strict=True)
    )
    return results.selectExpr(
        f"explode(map({map_entries})) AS (link, row_count)",
        "market",
        "is_null",
        "missing_id",
    )


def source_integrity_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count null and orphaned rows per foreign key, and write the missing parent IDs to ``dangling_ids``."""
    shop = Shop(spark, source_dir)
    parents = dict.fromkeys(parent for parent, _ in FOREIGN_KEYS.values())
    results = materialize(
        stack(_check_foreign_keys(shop, parent) for parent in parents).filter(
            "row_count > 0"
        )
    )
    dangling_ids = results.filter("missing_id IS NOT NULL").select(
        "link", "market", "missing_id", "row_count"
    )
    publish(dangling_ids, f"{resolve_output_folder(spark, output_dir)}/dangling_ids")

    zero_counts = create_literal_df(
        spark,
        {"link": "string", "row_count": "bigint"},
        [(fk, 0) for fk in FOREIGN_KEYS],
    )
    return (
        stack([results, zero_counts])
        .groupBy("link")
        .agg(
            F.sum("row_count").alias("child_rows"),
            F.expr("sum(IF(is_null, row_count, 0)) AS null_rows"),
            F.expr("sum(IF(missing_id IS NOT NULL, row_count, 0)) AS orphan_rows"),
        )
    )


def status_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile status values per column and market (count, case variants, share) to reveal new or misspelt ones."""
    shop = Shop(spark, source_dir)
    statuses = stack(
        _column_values(shop, column).withColumn("source_column", F.lit(column))
        for column in STATUS_COLUMNS
    )
    return (
        statuses.groupBy("source_column", "market", "value")
        .count()
        .groupBy("source_column", "market", F.lower("value").alias("status_text"))
        .agg(F.sum("count").alias("row_count"), F.count("value").alias("spellings"))
        .withColumn("share", share_of_total("row_count", "source_column", "market"))
    )
