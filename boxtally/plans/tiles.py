"""Publish KPI values as events consumed by dashboard tiles."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from boxtally import rules
from boxtally.functions.codes import code_in, decode
from boxtally.metrics.series import LIVE_METRIC, NEW_SUBS
from boxtally.reports.boards import with_targets
from boxtally.sinks.lease import LEASE_WAIT_SECONDS, lease
from boxtally.sinks.tables import BatchLog, VersionedTable

# Components of the tile IDs that the dashboards expect.
METRIC_PREFIXES = {
    "live_subs": "sub",
    "new_self": "sub_delta",
    "new_gift": "sub_delta",
    "orders": "orders",
    "cancels": "cancel",
    "list_joins": "list_joins",
}
MARKET_SEGMENT_CODES = {
    "us women": "us_w",
    "us men": "us_m",
    "us mixed": "us_mixed",
    "es women": "es_w",
    "uk women": "uk_w",
    "fr women": "fr",
}
PERIOD_SUFFIXES = {
    "today": "today",
    "yesterday": "yday",
    "this_month": "month",
    "last_month": "lmonth",
}
NEW_SUBS_SUFFIXES = {**PERIOD_SUFFIXES, "today": "tday"}

PAYLOAD_COLUMNS = {
    "current_value": "bigint",
    "num1": "bigint",
    "num2": "bigint",
    "max_value": "bigint",
}
EVENT_COLUMNS = {"tile_id": "string", **PAYLOAD_COLUMNS, "as_of": "timestamp_ntz"}


def _tile_id() -> Column:
    is_new_subs = code_in("metric", NEW_SUBS)
    suffix = F.when(is_new_subs, decode("period", NEW_SUBS_SUFFIXES)).otherwise(
        decode("period", PERIOD_SUFFIXES)
    )
    return F.concat_ws(
        "_",
        decode("metric", METRIC_PREFIXES),
        decode("concat(market, ' ', segment)", MARKET_SEGMENT_CODES),
        suffix,
    )


def tile_events(
    kpis_df: DataFrame, targets: Mapping[tuple, int] = rules.TARGETS
) -> DataFrame:
    """Build one event per tile and ``as_of`` from KPI rows.

    Self-purchased and gift subscriptions share a tile. A target becomes its dial's ``max_value``; targets for
    live subscribers are dashboard captions and are not sent.
    """
    dial_targets = {
        key: target for key, target in targets.items() if key[2] != LIVE_METRIC
    }
    metric, value = F.col("metric"), F.col("value")
    return (
        with_targets(kpis_df, dial_targets)
        .groupBy(_tile_id().alias("tile_id"), "as_of")
        .agg(
            F.max(F.when(~metric.isin(*NEW_SUBS), value)).alias("current_value"),
            F.max(F.when(metric == "new_self", value)).alias("num1"),
            F.max(F.when(metric == "new_gift", value)).alias("num2"),
            F.max("target").alias("max_value"),
        )
    )


class TileFeed:
    """Maintains the append-only ``tile_events`` log and the ``tiles`` table with the latest payload per tile."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self._leases = f"{output_dir}/_leases"
        self._log = BatchLog(spark, f"{output_dir}/tile_events", EVENT_COLUMNS)
        self._latest = VersionedTable(spark, f"{output_dir}/tiles", EVENT_COLUMNS)

    def events(self) -> DataFrame:
        """Return all published events."""
        return self._log.read()

    def latest(self) -> DataFrame:
        """Return the payload with the latest ``as_of`` for each tile."""
        return self._latest.read().drop("as_of")

    def publish(
        self, kpis_df: DataFrame, targets: Mapping[tuple, int] = rules.TARGETS
    ) -> None:
        """Publish tile events from KPI rows, skipping any that duplicate or predate the tile's latest event."""
        with lease(self.spark, self._leases, ["tiles"], wait=LEASE_WAIT_SECONDS):
            self._apply_log()
            current_df = self._latest.read().select(
                F.struct(*EVENT_COLUMNS).alias("shown")
            )
            is_duplicate_or_stale = (
                F.col("shown") == F.struct(*EVENT_COLUMNS)
            ) | F.expr("shown.as_of > as_of")
            new_events_df = tile_events(kpis_df, targets).join(
                current_df,
                F.expr("shown.tile_id = tile_id") & is_duplicate_or_stale,
                "left_anti",
            )
            self._log.append(new_events_df, self._log.last_number() + 1)
            self._apply_log()

    def _apply_log(self) -> None:
        """Upsert unapplied log batches into ``tiles``. A failure between the two writes leaves it one batch behind."""
        last_applied_batch = self._latest.last_number()
        last_logged_batch = self._log.last_number()
        if last_applied_batch < last_logged_batch:
            new_events_df = self._log.read(after=last_applied_batch)
            self._latest.write(
                self._latest.read()
                .join(new_events_df, "tile_id", "left_anti")
                .unionByName(new_events_df),
                last_logged_batch,
            )
