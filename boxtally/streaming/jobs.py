"""Shared helpers for reading file streams and managing the streaming query lifecycle."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from boxtally.columns import Columns, to_ddl
from boxtally.sources.schemas import TABLES


def file_stream(
    spark: SparkSession, columns: Columns, files_per_batch: int
) -> DataStreamReader:
    """Return a stream reader that processes each file in a directory once, oldest first.

    ``maxFileAge`` is raised because by default Spark skips files over a week older than the newest one seen.
    """
    return spark.readStream.schema(to_ddl(columns)).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_table_stream(
    spark: SparkSession, table: str, input_dir: str, files_per_batch: int = 100
) -> DataFrame:
    """Stream a source table's Parquet files as they land in ``input_dir``."""
    return file_stream(spark, TABLES[table], files_per_batch).parquet(input_dir)


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger and every run, even with no new files. No rows are added."""
    heartbeats = (
        stream.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return stream.unionByName(
        heartbeats.filter("value < 0").select(), allowMissingColumns=True
    )


def start(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. ``"5 minutes"``), or with ``availableNow`` if unset.

    The query captures the current session configuration. Its number of state partitions is fixed by the
    value of ``spark.sql.shuffle.partitions`` on its first run.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()


@dataclass
class StreamJob:
    """Handle to a started streaming job. Call ``result()`` at any time to read its current result table."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the result."""
        try:
            self.query.awaitTermination()
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        """Stop the query. Restarting the job with the same directory resumes from its checkpoint."""
        self.query.stop()
