"""Readers for source tables in Parquet extracts or the Spark catalog.

Schemas are always validated first, because Spark would silently read a missing column as null.
"""

from collections.abc import Collection, Hashable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from boxtally import rules
from boxtally.arguments import choose
from boxtally.columns import Columns, validate_schema, to_ddl
from boxtally.folders import Folder
from boxtally.operators.frames import stack
from boxtally.sources.schemas import TABLES

# Tables stored separately per market, and the markets that have them.
MARKETS_BY_TABLE = {
    "shop_orders": rules.MARKETS,
    "shop_order_items": ("us", *rules.EU_MARKETS),
    "subscription_actions": rules.MARKETS,
    "eu_subscriptions": rules.EU_MARKETS,
    "eu_boxes": rules.EU_MARKETS,
    "eu_giftcards": rules.EU_MARKETS,
}


def extract_path(base_dir: str, table: str, market: str | None = None) -> str:
    """Return the path of a table's extract, under the market's subdirectory if ``market`` is given."""
    return (
        f"{base_dir}/{market}/{table}.parquet"
        if market
        else f"{base_dir}/{table}.parquet"
    )


def market_copy_columns(table: str) -> Columns:
    """Return a table's per-market schema, which omits the ``market`` column."""
    return {name: dtype for name, dtype in TABLES[table].items() if name != "market"}


@lru_cache(maxsize=256)
def _stored_schema(spark: SparkSession, path: str, edition: Hashable) -> StructType:
    """Infer the Parquet schema. Inference runs a Spark job, so the result is cached until ``edition`` changes."""
    return spark.read.parquet(path).schema


def read_extract(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    extract = Folder(spark, path)
    file_names = frozenset(extract.names())
    if not file_names:
        raise FileNotFoundError(f"there is no extract at {path}")
    # Object stores have no directory modification time, so the cache key also includes the file names.
    validate_schema(
        path,
        _stored_schema(spark, path, edition=(extract.changed_at(), hash(file_names))),
        columns,
    )
    return spark.read.schema(to_ddl(columns)).parquet(path)


def read_market_copies(
    spark: SparkSession, base_dir: str, table: str, markets: Collection[str]
) -> DataFrame:
    """Union a table's per-market extracts, adding a ``market`` column.

    Only the requested markets are read, and a downstream filter on ``market`` prunes the other scans.
    """
    choose("table", table, MARKETS_BY_TABLE)
    dfs_by_market = {
        market: read_extract(
            spark, extract_path(base_dir, table, market), market_copy_columns(table)
        )
        for market in choose("market", markets, MARKETS_BY_TABLE[table])
    }
    return stack(
        df.select(F.lit(market).alias("market"), "*")
        for market, df in dfs_by_market.items()
    )


def read_catalog_table(
    spark: SparkSession, table_name: str, columns: Columns
) -> DataFrame:
    """Read a catalog table of any format, preserving its bucketing."""
    if not spark.catalog.tableExists(table_name):
        raise FileNotFoundError(f"the catalog has no table {table_name}")
    spark.catalog.refreshTable(table_name)
    df = spark.table(table_name)
    validate_schema(table_name, df.schema, columns)
    return df.select(*columns)
