"""Distributed row indexing and tree traversal, without loading a whole group or tree into one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from boxtally.llm.arrays import counts_to_offsets
from boxtally.llm.steps import checkpoint, get_shuffle_partitions

# Maximum number of siblings sorted in one window partition.
SIBLING_BLOCK = 4096
# Number of pointers each node follows per round of list ranking.
HOPS = 4


def with_row_index(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a zero-based row index over the total order ``order_by``. Collects only one count per range partition."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sorted_df = df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
    # The lower 33 bits of the id hold the row's offset within its partition; the upper bits hold the partition id.
    with_ids = checkpoint(sorted_df.withColumn(name, F.monotonically_increasing_id()))
    partition_id = F.shiftright(name, 33).cast("int")
    row_counts = dict(with_ids.groupBy(partition_id).count().take(num_partitions))
    offsets = counts_to_offsets([row_counts.get(i, 0) for i in range(num_partitions)])
    return with_ids.withColumn(
        name, F.lit(offsets.tolist())[partition_id] + F.col(name) % (1 << 33)
    )


def compute_preorder(nodes: DataFrame) -> DataFrame:
    """Return the preorder ``position`` of each ``node`` within its tree, visiting children in id order.

    ``nodes`` has the columns ``node`` (non-negative), ``parent`` (null for a root) and ``size`` (the tree's size).
    The traversal is an Euler tour: stop ``2 * node`` enters a node and ``2 * node + 1`` exits it. Each stop points
    to its predecessor, and pointer jumping counts the entry stops before it. The number of rounds is logarithmic
    in a tree's size regardless of its shape, and finished trees are excluded from later rounds.
    """
    children = nodes.filter("parent IS NOT NULL").withColumn(
        "block", F.expr(f"node div {SIBLING_BLOCK}")
    )
    blocks = children.groupBy("parent", "block").agg(F.max("node").alias("last"))
    prev_block_last = blocks.withColumn(
        "last", F.lag("last").over(Window.partitionBy("parent").orderBy("block"))
    )
    prev_in_block = F.lag("node").over(
        Window.partitionBy("parent", "block").orderBy("node")
    )
    siblings = children.join(prev_block_last, ["parent", "block"]).withColumn(
        "elder", F.coalesce(prev_in_block, "last")
    )
    last_children = blocks.groupBy(F.col("parent").alias("node")).agg(
        F.max("last").alias("youngest")
    )

    roots = nodes.filter("parent IS NULL").selectExpr(
        "2 * node AS stop", "bigint(NULL) AS back", "0L AS count", "size"
    )
    entries = siblings.selectExpr(
        "2 * node", "coalesce(2 * elder + 1, 2 * parent)", "1L", "size"
    )
    exits = children.join(last_children, "node", "left")
    exits = exits.selectExpr(
        "2 * node + 1", "coalesce(2 * youngest + 1, 2 * node)", "0L", "size"
    )

    stops = checkpoint(roots.union(entries).union(exits))
    span = 1
    ranked = stops.limit(0)
    while not stops.isEmpty():
        targets = stops.selectExpr("stop AS target", "back AS further", "count AS more")
        for _ in range(HOPS - 1):
            # Stops that have reached the start get a unique, non-matching join key to avoid skew on null.
            stops = stops.join(
                targets, F.expr("coalesce(back, -1 - stop) = target"), "left"
            )
            stops = stops.selectExpr(
                "stop", "further AS back", "count + coalesce(more, 0) AS count", "size"
            )
        stops, span = checkpoint(stops), span * HOPS
        ranked = ranked.union(stops.filter(2 * F.col("size") <= span))
        stops = stops.filter(2 * F.col("size") > span)
    return ranked.filter("stop % 2 = 0").selectExpr(
        "stop div 2 AS node", "count AS position"
    )
