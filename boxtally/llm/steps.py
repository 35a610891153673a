"""Spark execution helpers for the corpus operators: bounded Arrow batches and checkpoints in shared storage."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxtally.folders import materialize
from boxtally.session import using_settings

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Size of the Arrow batches sent to Python workers, and of the text slices processed by the vectorized code.
BATCH_BYTES = 4 << 20
SLICE_BYTES = 256 << 10
ROW_BYTES = 1 << 10

Batch = pa.RecordBatch


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so it survives executor loss, and clean up its shuffle files."""
    with using_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, unless the user has already configured it."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sanitize_text(text: Column | str) -> Column:
    """Make text safe to decode in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_doc_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text``, dropping rows with a null id."""
    return docs_df.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices that divide ``texts`` into chunks of about ``target_bytes``. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    chunk_ids = (np.cumsum(sizes) - sizes) // target_bytes
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    ):
        yield slice(start, stop)


def map_batches(
    df: DataFrame, func: Callable[[Batch], dict], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to small Arrow batches. It must return a dict of equal-length arrays matching ``schema_ddl``."""
    limit_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(schema_ddl)
    has_text = "text" in df.columns

    def process_batches(batches: Iterator[Batch]) -> Iterator[Batch]:
        for batch in filter(len, batches):
            for chunk in iter_slices(batch["text"]) if has_text else [slice(None)]:
                yield pa.record_batch(func(batch[chunk]), schema=schema)

    return df.mapInArrow(process_batches, schema_ddl)


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition by ``keys`` with a fixed partition count, since Spark underestimates a group's cost from its size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], dict], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must choose ``keys`` that keep group sizes bounded."""
    schema = arrow_schema(schema_ddl)
    return (
        spread(df, keys)
        .groupBy(*keys)
        .applyInArrow(lambda group: pa.table(func(group), schema=schema), schema_ddl)
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], dict],
    schema_ddl: str,
) -> DataFrame:
    """Like ``map_groups``, but cogroup two DataFrames. ``left_df`` must already be repartitioned with ``spread``."""
    schema = arrow_schema(schema_ddl)
    cogroups = left_df.groupBy(*keys).cogroup(spread(right_df, keys).groupBy(*keys))
    return cogroups.applyInArrow(
        lambda left, right: pa.table(func(left, right), schema=schema), schema_ddl
    )
