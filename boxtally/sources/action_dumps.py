"""Ingestion of JSON Lines action log dumps into a typed table."""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from boxtally.operators.frames import stack
from boxtally.sinks.tables import BatchLog
from boxtally.sources.schemas import TABLES
from boxtally.streaming.jobs import file_stream, start

COLUMNS = TABLES["subscription_actions"]

# Maximum files per micro-batch, so an interrupted backlog load reprocesses at most one batch.
FILES_PER_BATCH = 1000

# The ID column that identifies an action's subject in each market.
SUBJECT_COLUMNS = {
    "us": "subscription_id",
    "es": "profile_id",
    "uk": "profile_id",
    "fr": "order_detail_id",
}


def rejection_reason() -> Column:
    """Return the reason code of the first failed validation check, or null for a valid row."""
    market = F.col("market")
    subject_id = F.coalesce(
        *[
            F.when(market == name, F.col(column))
            for name, column in SUBJECT_COLUMNS.items()
        ]
    )
    return (
        F.when(F.isnotnull("unparsed_line"), "unparseable")
        .when(market.isNull() | ~market.isin(*SUBJECT_COLUMNS), "unknown_market")
        .when(subject_id.isNull(), "no_subject")
        .when(F.isnull("created_at"), "no_time")
        .when(F.expr("created_at > loaded_at"), "future_time")
    )


class ActionLog:
    """Ingested actions: valid rows in ``accepted``, and invalid rows in ``quarantine`` with a rejection reason."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.accepted = BatchLog(spark, f"{output_dir}/accepted", COLUMNS)
        diagnostic_columns = {
            "reason": "string",
            "unparsed_line": "string",
            "dump_file": "string",
        }
        self.quarantine = BatchLog(
            spark, f"{output_dir}/quarantine", {**COLUMNS, **diagnostic_columns}
        )
        self._checkpoint = f"{output_dir}/_checkpoint"

    def load(self, dump_dir: str) -> None:
        """Incrementally load new files from ``dump_dir``. The streaming checkpoint tracks processed files."""
        reader = file_stream(
            self.spark, {**COLUMNS, "unparsed_line": "string"}, FILES_PER_BATCH
        )
        raw_df = reader.json(dump_dir, columnNameOfCorruptRecord="unparsed_line")
        annotated_df = raw_df.withColumns(
            {"reason": rejection_reason(), "dump_file": F.col("_metadata.file_path")}
        )
        start(
            annotated_df.writeStream.foreachBatch(self._store),
            self._checkpoint,
            every=None,
        ).awaitTermination()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.accepted.append(batch_df.filter("reason IS NULL"), batch_id)
            self.quarantine.append(batch_df.filter("reason IS NOT NULL"), batch_id)
        finally:
            batch_df.unpersist()

    def outcomes(self) -> DataFrame:
        """Count rows, remarks and remark characters per market and outcome, for reconciliation with the source."""
        loaded_df = stack([self.accepted.read(), self.quarantine.read()])
        return loaded_df.groupBy(
            "market", F.expr("coalesce(reason, 'accepted') AS outcome")
        ).agg(
            F.count("*").alias("row_count"),
            F.count("remark").alias("remarks"),
            F.expr("coalesce(sum(length(remark)), 0) AS remark_chars"),
        )
