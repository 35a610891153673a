"""Import of per-market source tables into the canonical extracts that every job reads.

Source tables are stored at ``<market>/<table>.parquet`` and have no market column. A TOML file can override
the default table and column names, with one entry per market and extract or side table:

    [fr.shop_orders]
    table = "commandes"                 # or "catalog:<database>.<table>"
    columns = { entity_id = "numero" }  # target column = source column
    absent = ["status"]                 # columns missing from the source, filled with null
"""

import tomllib
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally import rules
from boxtally.arguments import choose
from boxtally.columns import Columns, conform_to_schema
from boxtally.folders import Folder
from boxtally.operators.frames import stack
from boxtally.session import run_concurrently
from boxtally.sinks.tables import publish
from boxtally.sources.extracts import (
    MARKETS_BY_TABLE,
    market_copy_columns,
    extract_path,
    read_catalog_table,
    read_extract,
)
from boxtally.sources.schemas import EXTRACTS
from boxtally.sources.shop import CATALOG_PREFIX
from boxtally.sources.side_records import with_side_records

SIDE_TABLES = {
    "us_billing_records": {"id": "bigint", "billing_status": "int"},
    "us_gift_records": {"id": "bigint", "gift_status": "int"},
}
ADDED_COLUMNS = ("market", "billing_status", "gift_status")
SOURCE_COLUMNS: dict[str, Columns] = {
    name: {
        column: dtype
        for column, dtype in columns.items()
        if column not in ADDED_COLUMNS
    }
    for name, columns in EXTRACTS.items()
} | SIDE_TABLES

# Market-specific action log columns.
ACTION_COLUMNS = {
    "us": ("subscription_id", "cancellation_reason"),
    "es": ("profile_id", "action_name"),
    "uk": ("profile_id", "action_name"),
    "fr": ("order_detail_id", "action_value"),
}
# Default target -> source column mappings, for columns whose names differ.
DEFAULT_COLUMN_MAPPINGS = {
    ("us", "us_billing_records"): {"id": "rebillable_id"},
    ("us", "us_gift_records"): {"id": "gift_id"},
    ("es", "subscription_actions"): {"action_name": "action"},
    ("uk", "subscription_actions"): {"action_name": "action"},
    ("fr", "subscription_actions"): {
        "action_value": "action",
        "created_at": "timestamp",
    },
    ("fr", "shop_orders"): {
        "entity_id": "id",
        "customer_id": "user_id",
        "created_at": "date",
    },
}


@dataclass(frozen=True)
class Source:
    """A market's source table: its name, target-to-source ``columns`` mapping and ``absent`` target columns."""

    table: str
    columns: Mapping[str, str] = field(default_factory=dict)
    absent: Collection[str] = ()


Sources = dict[tuple[str, str], Source]


def _markets_for_table(name: str) -> Collection[str]:
    """Return a table's valid markets: all if its extract has a market column, otherwise the one in its name prefix."""
    return rules.MARKETS if "market" in EXTRACTS.get(name, ()) else (name[:2],)


def default_sources() -> Sources:
    """Return the default source config for each market and extract or side table."""
    sources = {
        (market, name): Source(name, DEFAULT_COLUMN_MAPPINGS.get((market, name), {}))
        for name in SOURCE_COLUMNS
        for market in MARKETS_BY_TABLE.get(name, _markets_for_table(name))
    }
    for market, market_cols in ACTION_COLUMNS.items():
        absent_cols = set().union(*ACTION_COLUMNS.values()).difference(market_cols)
        sources[market, "subscription_actions"] = replace(
            sources[market, "subscription_actions"], absent=absent_cols
        )
    return sources


def parse_sources(text: str) -> Sources:
    """Parse TOML source configs and merge them over the defaults. Raise ``ValueError`` for any unknown name."""
    sources = default_sources()
    for market, entries in tomllib.loads(text).items():
        for name, entry in entries.items():
            choose("table", name, SOURCE_COLUMNS)
            choose(f"market of {name}", market, _markets_for_table(name))
            for key in entry:
                choose("entry", key, ["table", "columns", "absent"])
            default = sources.get((market, name), Source(name))
            source = replace(
                default,
                **entry | {"columns": {**default.columns, **entry.get("columns", {})}},
            )
            for column in (*source.columns, *source.absent):
                choose(f"column of {name}", column, SOURCE_COLUMNS[name])
            sources[market, name] = source
    return sources


def import_sources(
    spark: SparkSession, input_dir: str, output_dir: str, names_file: str | None = None
) -> DataFrame:
    """Write the twelve extracts from the per-market source tables and return their row and null counts.

    ``output_dir`` can then be used as the source directory for any job. All sources are validated before anything
    is written, and duplicate subscription IDs in a side table raise an error. A rerun publishes new
    versions that supersede the previous ones.
    """
    sources = (
        parse_sources(Folder(spark, names_file).read_text())
        if names_file
        else default_sources()
    )

    def read_all_markets(name: str) -> DataFrame:
        return stack(
            _read(spark, input_dir, *key, source)
            for key, source in sources.items()
            if key[1] == name
        )

    tables = dict(
        zip(
            SOURCE_COLUMNS,
            run_concurrently(spark, read_all_markets, list(SOURCE_COLUMNS)),
            strict=True,
        )
    )
    side_dfs = [
        _require_unique_subscriptions(name, tables[name].drop("market"))
        for name in SIDE_TABLES
    ]
    tables["us_subscriptions"] = with_side_records(
        tables["us_subscriptions"], *side_dfs, keep_strays=True
    )

    def publish_and_profile(name: str) -> DataFrame:
        return _profile_columns(
            name,
            publish(
                conform_to_schema(tables[name], EXTRACTS[name]), f"{output_dir}/{name}"
            ),
        )

    return stack(run_concurrently(spark, publish_and_profile, list(EXTRACTS)))


def _read(
    spark: SparkSession, input_dir: str, market: str, name: str, source: Source
) -> DataFrame:
    target_schema = SOURCE_COLUMNS[name]
    column_map = {
        col: source.columns.get(col, col).lower()
        for col in target_schema
        if col not in source.absent
    }
    source_schema = {
        source_col: target_schema[col] for col, source_col in column_map.items()
    }
    if source.table.startswith(CATALOG_PREFIX):
        df = read_catalog_table(
            spark, source.table.removeprefix(CATALOG_PREFIX), source_schema
        )
    else:
        df = read_extract(
            spark, extract_path(input_dir, source.table, market), source_schema
        )
    cast_exprs = [
        f"CAST({column_map.get(col, 'NULL')} AS {dtype}) AS {col}"
        for col, dtype in target_schema.items()
    ]
    return df.selectExpr(f"'{market}' AS market", *cast_exprs)


def _require_unique_subscriptions(name: str, df: DataFrame) -> DataFrame:
    if (
        duplicate := df.filter("id IS NOT NULL")
        .groupBy("id")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"{name} has {duplicate['count']} rows for subscription {duplicate.id}"
        )
    return df


def _profile_columns(name: str, df: DataFrame) -> DataFrame:
    market = F.col("market") if "market" in df.columns else F.lit(name[:2])
    null_counts = [
        F.count_if(F.isnull(column)).alias(column)
        for column in market_copy_columns(name)
    ]
    counts_df = df.groupBy(market.alias("market")).agg(
        F.count("*").alias("row_count"), *null_counts
    )
    profile_df = counts_df.unpivot(
        ["market", "row_count"],
        list(market_copy_columns(name)),
        "column_name",
        "null_rows",
    )
    return profile_df.select(
        F.lit(name).alias("table_name"),
        "market",
        "column_name",
        "row_count",
        "null_rows",
    )
