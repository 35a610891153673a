"""Exact duplicate detection using an extendible hash index on shared storage (Fagin et al., 1979).

The directory maps the leading bits of a text's hash key to a bucket, and doubles whenever a bucket at the global
depth exceeds its capacity. Each bucket is a key range handled by one task, which chains the texts of a key and
compares their bytes, so a hash collision never merges distinct texts. Splitting cannot fix skew caused by
copies of a single text. Such a bucket gets overflow pages, each with its own task, and only the first copy
on each page (the head) is compared again.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from boxtally.llm.arrays import counts_to_offsets, get_run_lengths, find_run_starts
from boxtally.llm.steps import (
    Batch,
    arrow_schema,
    limit_arrow_batch_size,
    checkpoint,
    get_shuffle_partitions,
)
from boxtally.operators.joins import lookup_join

# The directory never has more than 2 ** MAX_DEPTH slots, which bounds the data collected and broadcast.
MAX_DEPTH = 21
# Extra directory doublings allowed beyond those needed for uniformly distributed keys.
SPARE_DEPTH = 3
# Per-entry overhead in a task, in bytes, excluding the text.
ENTRY_BYTES = 256
ENTRY_SCHEMA = "key bigint, doc_id bigint, head_id bigint, text binary"


@dataclass(frozen=True)
class HashDirectory:
    """Maps each of ``2 ** depth`` slots to its bucket's first page and page count."""

    depth: int
    first_page: np.ndarray
    pages: np.ndarray

    @property
    def page_count(self) -> int:
        return int(self.first_page[-1] + self.pages[-1])


def grow_directory(prefix_sizes: np.ndarray, capacity: int) -> HashDirectory:
    """Split buckets until each fits ``capacity``. ``prefix_sizes`` holds the bytes per key prefix at maximum depth."""
    depth, local_depth = 0, np.zeros(1, np.int64)
    while 1 << depth < len(prefix_sizes):
        needs_split = (local_depth == depth) & (
            prefix_sizes.reshape(1 << depth, -1).sum(axis=1) > capacity
        )
        if not needs_split.any():
            break
        depth = depth + 1
        local_depth = np.repeat(local_depth + needs_split, 2)

    unused_bits = depth - local_depth
    bucket_starts = find_run_starts(np.arange(1 << depth) >> unused_bits << unused_bits)
    bucket_sizes = np.add.reduceat(
        prefix_sizes.reshape(1 << depth, -1).sum(axis=1), bucket_starts
    )
    num_pages = np.maximum(1, -(-bucket_sizes // capacity))
    num_slots = get_run_lengths(bucket_starts, 1 << depth)
    return HashDirectory(
        depth,
        np.repeat(counts_to_offsets(num_pages)[:-1], num_slots),
        np.repeat(num_pages, num_slots),
    )


def find_exact_duplicates(
    docs: DataFrame,
    bucket_bytes: int = 256 << 20,
    hash_fn: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Group identical texts and mark the largest ``doc_id`` in each group as kept.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size`` and ``kept``. No indexing task receives
    much more than ``bucket_bytes``. ``hash_fn`` may be any 64-bit hash of the text's bytes; the result does
    not depend on it.

    Null text is treated as empty, and texts of any length are compared in full. Rows with a null ID are
    dropped and other columns are ignored. An ID identifies one text, so duplicate rows count once. Empty
    input yields an empty result.
    """
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id)", "binary(coalesce(text, '')) AS text"
    )
    keyed = texts.withColumn("key", hash_fn(F.col("text")).cast("long"))
    index = checkpoint(
        _build_index_entries(keyed, _plan_directory(keyed, bucket_bytes))
    )

    overflow = index.filter("text IS NOT NULL").select(
        "key", "doc_id", "text", F.lit(False).alias("overflows")
    )
    heads = _assign_head_ids(overflow.repartition("key")).selectExpr(
        "doc_id AS head_id", "head_id AS keep_id"
    )
    members = lookup_join(
        index.select("doc_id", "head_id"), checkpoint(heads), ["head_id"], "left"
    )
    members = members.selectExpr("doc_id", "coalesce(keep_id, head_id) AS keep_id")

    duplicate_counts = (
        members.filter("doc_id != keep_id")
        .groupBy("keep_id")
        .agg(F.count("*").alias("dropped"))
    )
    return lookup_join(members, duplicate_counts, ["keep_id"], "left").selectExpr(
        "doc_id",
        "keep_id",
        "1 + coalesce(dropped, 0) AS group_size",
        "doc_id = keep_id AS kept",
    )


def _key_prefix(bits: int) -> Column:
    return F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")


def _plan_directory(keyed: DataFrame, bucket_bytes: int) -> HashDirectory:
    size_expr = F.sum(F.octet_length("text") + F.lit(ENTRY_BYTES).cast("long")).alias(
        "load"
    )
    histogram = checkpoint(
        keyed.groupBy(_key_prefix(MAX_DEPTH).alias("prefix")).agg(size_expr)
    )
    total_bytes = histogram.agg(F.sum("load")).first()[0] or 0
    capacity = max(
        1,
        min(
            bucket_bytes, 2 * total_bytes // get_shuffle_partitions(keyed.sparkSession)
        ),
    )
    depth = min(MAX_DEPTH, (total_bytes // capacity).bit_length() + SPARE_DEPTH)
    prefixes, sums = (
        histogram.groupBy(F.shiftright("prefix", MAX_DEPTH - depth))
        .sum("load")
        .toArrow()
        .columns
    )
    prefix_sizes = np.zeros(1 << depth, np.int64)
    prefix_sizes[prefixes.to_numpy()] = sums.to_numpy()
    return grow_directory(prefix_sizes, capacity)


def _build_index_entries(keyed: DataFrame, directory: HashDirectory) -> DataFrame:
    """Build the index entries with one partition, and therefore one file, per page."""
    slots = {
        "slot": np.arange(1 << directory.depth),
        "first_page": directory.first_page,
        "pages": directory.pages,
    }
    slot_lookup = checkpoint(keyed.sparkSession.createDataFrame(pa.table(slots)))
    joined = keyed.withColumn("slot", _key_prefix(directory.depth)).join(
        F.broadcast(slot_lookup), "slot", "left"
    )
    paged = joined.selectExpr(
        "key",
        "doc_id",
        "text",
        "pages > 1 AS overflows",
        "int(first_page + pmod(xxhash64(doc_id), pages)) AS page",
    )
    return _assign_head_ids(
        paged.repartitionById(directory.page_count, "page").drop("page")
    )


def _assign_head_ids(df: DataFrame) -> DataFrame:
    """Assign each row the ``head_id`` of its text within the partition. Only overflow page heads keep their text."""
    schema = arrow_schema(ENTRY_SCHEMA)

    def index_partition(batches: Iterator[Batch]) -> Iterator[Batch]:
        chain: list[tuple[bytes, int]] = []
        last_key = last_id = None
        for batch in batches:
            entries = []
            for key, doc_id, text, overflows in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            ):
                if key != last_key:
                    chain = []
                elif doc_id == last_id:
                    continue
                last_key, last_id = key, doc_id
                head_id = next(
                    (head_id for head_text, head_id in chain if head_text == text), None
                )
                if head_id is None:
                    chain.append((text, doc_id))
                    entries.append((key, doc_id, doc_id, text if overflows else None))
                else:
                    entries.append((key, doc_id, head_id, None))
            if entries:
                yield pa.record_batch(
                    list(map(list, zip(*entries, strict=True))), schema=schema
                )

    limit_arrow_batch_size(df.sparkSession)
    return df.sortWithinPartitions("key", F.desc("doc_id")).mapInArrow(
        index_partition, ENTRY_SCHEMA
    )
