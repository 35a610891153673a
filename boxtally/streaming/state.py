"""State management for computing deltas from a stream and applying them to running totals exactly once.

All stored state is tagged with its batch ID, so a batch replayed after a restart skips completed writes
and emits the same deltas. Nothing depends on wall-clock time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally.columns import Columns
from boxtally.operators.frames import stack
from boxtally.operators.joins import bloom_prefilter
from boxtally.sinks.tables import BatchLog, VersionedTable

# The first deduplication pass spreads each key across at most this many tasks.
SALT_BUCKETS = 64

# Maps a micro-batch and its batch ID to the deltas to add to the totals.
ChangesFn = Callable[[DataFrame, int], DataFrame]


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key once, in the batch where it first appears. Seen keys are tracked in Spark's state store."""
    salted = stream.select(*keys, (F.spark_partition_id() % SALT_BUCKETS).alias("salt"))
    return salted.dropDuplicates().drop("salt").dropDuplicates()


class PendingRows:
    """Buffer for streamed rows that depend on lookup tables whose matching records may arrive later.

    ``resolve_rows`` takes rows with ``columns`` and adds ``resolved_columns`` and ``is_known`` from the current
    lookup tables. Unresolved rows are retried in every batch, with no timeout. If ``revisable`` is set, resolved
    rows are re-evaluated too, because the lookup tables do not indicate which of their rows are new.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        resolved_columns: Columns,
        resolve_rows: Callable[[DataFrame], DataFrame],
        revisable: bool = False,
    ):
        self._columns = list(columns)
        state_columns = {"is_known": "boolean", "is_open": "boolean", "sign": "bigint"}
        self._table = VersionedTable(
            spark, path, {**columns, **resolved_columns, **state_columns}, keep=2
        )
        self._judge = resolve_rows
        self._revisable = revisable

    def revise(self, new_rows: DataFrame, batch_id: int) -> DataFrame:
        """Return new and pending rows that resolve (``sign`` 1), plus retractions of their previous results (-1)."""
        if self._table.last_number() < batch_id:
            pending = self._table.read().filter("is_open")
            candidates = stack([new_rows, pending]).select(*self._columns)
            is_open = F.expr(f"is_known IS NOT TRUE OR {self._revisable}")
            evaluated = self._judge(candidates).withColumns(
                {"is_open": is_open, "sign": F.lit(1)}
            )
            retractions = pending.filter("is_known").withColumns(
                {"is_open": F.lit(False), "sign": F.lit(-1)}
            )
            self._table.write(stack([evaluated, retractions]), version=batch_id)
        return self._table.read().filter("is_known")


class Balances:
    """A running sum per key, stored as a snapshot plus a log of deltas from subsequent batches.

    A batch writes only the affected keys and shuffles little else. If the keys include ``bucket_start``, it skips
    buckets older than its own oldest. Deltas are compacted into the snapshot every ``fold_after`` batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Columns, fold_after: int = 48
    ):
        self._keys = list(keys)
        self._full = VersionedTable(
            spark, f"{path}/full", {**keys, "amount": "bigint"}, keep=2
        )
        self._moves = BatchLog(
            spark, f"{path}/moves", {**keys, "amount": "bigint", "before": "bigint"}
        )
        self._fold_after = fold_after

    def move(self, amounts: DataFrame, batch_id: int) -> DataFrame:
        """Add each row's ``amount`` and return the ``before`` and ``after`` balances for every affected key."""
        if self._moves.last_number() < batch_id:
            bucket_keys = [key for key in self._keys if key == "bucket_start"]
            if batch_id - self._full.last_number() > self._fold_after:
                compacted = (
                    self._stored()
                    .groupBy(*self._keys)
                    .agg(F.sum("amount").alias("amount"))
                )
                self._full.write(
                    compacted.filter("amount != 0").sortWithinPartitions(
                        *bucket_keys, *self._keys
                    ),
                    batch_id - 1,
                )
            state_df = self._stored()
            for bucket_key in bucket_keys:
                state_df = state_df.filter(
                    F.col(bucket_key) >= amounts.agg(F.min(bucket_key)).scalar()
                )
            prior_amounts = bloom_prefilter(
                state_df, amounts, self._keys
            ).withColumnRenamed("amount", "before")
            sum_exprs = F.sum("amount").alias("amount"), F.expr(
                "coalesce(sum(before), 0) AS before"
            )
            deltas = (
                stack([amounts, prior_amounts]).groupBy(*self._keys).agg(*sum_exprs)
            )
            self._moves.append(deltas.filter("amount IS NOT NULL"), batch_id)
        return self._moves.read(after=batch_id - 1).withColumn(
            "after", F.expr("before + amount")
        )

    def _stored(self) -> DataFrame:
        return self._full.read().unionByName(
            self._moves.read(after=self._full.last_number()).drop("before")
        )


def add_to_totals(
    totals: VersionedTable,
    keys: Sequence[str],
    compute_changes: ChangesFn,
    keep_zeros: bool,
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that adds each batch's deltas to the table's non-key columns, per key.

    Batch n writes version n + 1. Unless ``keep_zeros`` is set, rows whose counts are all 0 are dropped.
    """
    count_columns = [column for column in totals.columns if column not in keys]
    sum_exprs = [
        F.expr(f"coalesce(sum({column}), 0) AS {column}") for column in count_columns
    ]
    keep_condition = " OR ".join(
        [str(keep_zeros), *(f"{column} != 0" for column in count_columns)]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only if every row is consumed, which a replay or a join to an empty table would skip.
        batch_df.persist()
        try:
            batch_df.count()
            if batch_id >= totals.last_number():
                updated_totals = (
                    stack([totals.read(), compute_changes(batch_df, batch_id)])
                    .groupBy(*keys)
                    .agg(*sum_exprs)
                )
                totals.write(
                    updated_totals.filter(keep_condition), version=batch_id + 1
                )
        finally:
            batch_df.unpersist()

    return process_batch
