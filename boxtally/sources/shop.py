"""Shared access to the shop's source tables for all jobs and reports."""

from pyspark.sql import DataFrame, SparkSession

from boxtally.columns import validate_schema
from boxtally.folders import Folder
from boxtally.settings import DEFAULTS, Settings
from boxtally.sinks.tables import is_published, read_published
from boxtally.sources.action_dumps import ActionLog
from boxtally.sources.extracts import (
    MARKETS_BY_TABLE,
    extract_path,
    read_catalog_table,
    read_extract,
    read_market_copies,
)
from boxtally.sources.order_copy import OrderCopy
from boxtally.sources.schemas import TABLES

CATALOG_PREFIX = "catalog:"


def _table(name: str) -> property:
    return property(lambda shop: shop.table(name))


class Shop:
    """Source tables from a directory or a ``catalog:<database>`` source, along with the active settings.

    A directory stores each table as ``<table>.parquet``, falling back to per-market ``<market>/<table>.parquet``.
    Ingestion job output under ``<table>``, in ``loads_dir`` or the source directory, takes precedence over both.
    Each table's files are listed and its schema validated on first access, so a job requires only the tables
    it reads, and all of its steps see the same files.
    """

    orders = _table("shop_orders")
    order_items = _table("shop_order_items")
    us_profiles = _table("us_profiles")
    us_subscriptions = _table("us_subscriptions")
    us_invitations = _table("us_invitations")
    eu_subscriptions = _table("eu_subscriptions")
    eu_boxes = _table("eu_boxes")
    eu_giftcards = _table("eu_giftcards")
    fr_lines = _table("fr_lines")
    fr_line_boxes = _table("fr_line_boxes")
    actions = _table("subscription_actions")
    lookups = _table("shop_lookups")

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        settings: Settings = DEFAULTS,
        loads_dir: str | None = None,
    ):
        self.spark = spark
        self.source = str(source)
        self.settings = settings
        self.offsets = settings.day_offset_hours
        self.loads_dir = loads_dir
        self._opened: dict[str, DataFrame] = {}

    def reopened(self) -> "Shop":
        """Return a new ``Shop`` with the same configuration that sees the latest table contents."""
        return Shop(self.spark, self.source, self.settings, self.loads_dir)

    def table(self, name: str) -> DataFrame:
        """Return the table with the given extract name."""
        if name in self._opened:
            return self._opened[name]
        return self._opened.setdefault(name, self._open(name))

    def _loaded(self, base_dir: str, name: str) -> DataFrame | None:
        """Read an ingested table (order copy, accepted actions or imported extract), or return None if absent."""
        table_dir = Folder(self.spark, f"{base_dir}/{name}")
        if not table_dir.has(""):
            return None
        if table_dir.has("full"):
            df = OrderCopy(self.spark, table_dir.path).read()
        elif table_dir.has("_checkpoint"):
            df = ActionLog(self.spark, table_dir.path).accepted.read()
        elif is_published(self.spark, table_dir.path):
            df = read_published(self.spark, table_dir.path)
        else:
            return None
        validate_schema(table_dir.path, df.schema, TABLES[name])
        return df.select(*TABLES[name])

    def _open(self, name: str) -> DataFrame:
        in_catalog = self.source.startswith(CATALOG_PREFIX)
        for base_dir in filter(None, [self.loads_dir, not in_catalog and self.source]):
            if (df := self._loaded(base_dir, name)) is not None:
                return df
        if in_catalog:
            return read_catalog_table(
                self.spark,
                f"{self.source.removeprefix(CATALOG_PREFIX)}.{name}",
                TABLES[name],
            )
        try:
            return read_extract(
                self.spark, extract_path(self.source, name), TABLES[name]
            )
        except FileNotFoundError:
            markets = MARKETS_BY_TABLE.get(name, ())
            if not any(map(Folder(self.spark, self.source).has, markets)):
                raise
        return read_market_copies(self.spark, self.source, name, markets)
