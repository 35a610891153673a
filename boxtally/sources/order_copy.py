"""A replica of the orders table, updated incrementally from batches of changed rows."""

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally.sinks.lease import LEASE_WAIT_SECONDS, lease
from boxtally.sinks.tables import BatchLog, VersionedTable
from boxtally.sources.schemas import TABLES

log = logging.getLogger(__name__)

KEY = ["entity_id", "market"]
COLUMNS = {"market": "string", **TABLES["shop_orders"], "last_batch": "int"}
# Spark cannot push TIMESTAMP_NTZ filters down to Parquet, so also store ``updated_at`` as an epoch day.
STORED_COLUMNS = {**COLUMNS, "updated_day": "int"}
# Used when ``updated_at`` is null. A null day is reserved for files that lack the column, which are always scanned.
NULL_DAY_SENTINEL = -(2**31)


def _with_updated_day(orders_df: DataFrame) -> DataFrame:
    return orders_df.withColumn(
        "updated_day",
        F.expr(f"coalesce(unix_date(date(updated_at)), {NULL_DAY_SENTINEL})"),
    )


def get_latest_versions(orders_df: DataFrame) -> DataFrame:
    """Return the latest row for each order, breaking ties on the other columns so retries are deterministic."""
    tiebreak_cols = [
        column for column in orders_df.columns if column not in (*KEY, "updated_at")
    ]
    latest_df = orders_df.groupBy(*KEY).agg(
        F.max(F.struct("updated_at", *tiebreak_cols)).alias("newest")
    )
    return latest_df.select(*KEY, "newest.*")


def _filter_since_earliest_change(
    stored_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Return stored rows updated at or after the earliest change, or all rows if any change has a null timestamp."""
    # Collect the timestamp as a string, because Python's datetime only supports years 1 to 9999.
    [min_updated_at] = changes_df.agg(
        F.expr("string(min(struct(updated_at)).updated_at)")
    ).first()
    if not min_updated_at:
        return stored_df
    bound = f"TIMESTAMP_NTZ '{min_updated_at}'"
    return stored_df.filter(
        f"updated_at >= {bound} AND (updated_day IS NULL OR updated_day >= unix_date(date({bound})))"
    )


def effective_changes(changes_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the latest change for each order if it is newer than every stored version of that order.

    Versions older than the entire batch cannot supersede any change, so the scan prunes them by ``updated_day``.
    The remaining rows are semi-joined to the changed orders, which Spark broadcasts if the batch is small.
    """
    latest_df = get_latest_versions(changes_df)
    matched_df = (
        _filter_since_earliest_change(stored_df, changes_df)
        .join(latest_df, KEY, "left_semi")
        .selectExpr(
            "market AS stored_market",
            "entity_id AS stored_id",
            "updated_at AS stored_at",
        )
    )
    is_stale = "entity_id = stored_id AND market = stored_market AND (updated_at IS NULL OR updated_at <= stored_at)"
    return latest_df.join(matched_df, F.expr(is_stale), "left_anti")


class OrderCopy:
    """A merge-on-read replica of the orders table: a full snapshot plus a delta for each subsequent batch.

    Changes are scattered across the table, so an in-place merge would rewrite most of it every time. Instead, a
    merge appends only its delta, in one atomic write that also commits the batch. After ``fold_after``
    batches, the deltas are compacted into a new snapshot to keep reads cheap.
    """

    def __init__(self, spark: SparkSession, folder: str, fold_after: int = 48):
        self.spark = spark
        self._leases = f"{folder}/_leases"
        self._full = VersionedTable(spark, f"{folder}/full", STORED_COLUMNS, keep=2)
        self._changes = BatchLog(spark, f"{folder}/changes", STORED_COLUMNS)
        self._fold_after = fold_after

    def done_batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order. The initial snapshot is batch 0."""
        return [0, *self._changes.batches()] if self._full.last_number() >= 0 else []

    def start(self, orders_df: DataFrame) -> None:
        """Write the initial snapshot unless one already exists. ``orders_df`` must have one row per order."""
        with lease(self.spark, self._leases, ["write"], wait=LEASE_WAIT_SECONDS):
            if not self.done_batches():
                self._full.write(
                    _with_updated_day(orders_df).withColumn("last_batch", F.lit(0)),
                    version=0,
                )

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert orders, replacing an existing row only if ``updated_at`` is strictly later (nulls sort first).

        Committed batches are skipped, so it is safe to replay all batches after an interruption.
        """
        with lease(self.spark, self._leases, ["write"], wait=LEASE_WAIT_SECONDS):
            committed_ids = self.done_batches()
            if batch_id in committed_ids:
                log.info("batch %d is merged already", batch_id)
                return
            if not committed_ids or batch_id < committed_ids[-1]:
                raise ValueError(
                    f"batch {batch_id} cannot follow the batches that are done: {committed_ids}"
                )

            delta_df = effective_changes(
                changes_df, self._full.read().unionByName(self._recent_changes())
            )
            self._changes.append(
                _with_updated_day(delta_df).withColumn("last_batch", F.lit(batch_id)),
                batch_id,
            )

            snapshot_version = self._full.last_number()
            if (
                sum(number > snapshot_version for number in [*committed_ids, batch_id])
                >= self._fold_after
            ):
                self._full.write(_with_updated_day(self.read()), version=batch_id)

    def read(self) -> DataFrame:
        """Return the current row for each order, with ``last_batch`` identifying the batch that last wrote it."""
        if self._full.last_number() < 0:
            raise FileNotFoundError(f"there is no starting copy at {self._full.path}")
        changes_df = self._recent_changes().select(*COLUMNS)
        unchanged_df = (
            self._full.read().select(*COLUMNS).join(changes_df, KEY, "left_anti")
        )
        return unchanged_df.unionByName(get_latest_versions(changes_df)).select(
            *COLUMNS
        )

    def _recent_changes(self) -> DataFrame:
        return self._changes.read(after=self._full.last_number())
