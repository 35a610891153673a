"""Exact top-N item co-occurrence, computed in bounded chunks regardless of basket size.

Input rows have ``scope``, ``basket`` and ``item`` columns; baskets and items match within a scope. Each item
is also paired with itself, which gives its basket count at no extra cost.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from boxtally.folders import materialize
from boxtally.operators.joins import lookup_join
from boxtally.operators.sequences import top_n_per_key

BASKET_KEY = ["basket", "scope"]
ITEM_KEY = ["item", "scope"]
EQUIVALENCE_KEY = ["fingerprint", "reach", "scope"]


def top_cooccurring_items(
    basket_items: DataFrame, baskets: DataFrame, top_n: int, chunk_size: int = 512
) -> DataFrame:
    """Return each item's ``top_n`` co-occurring items, ranked by shared basket count (``together``), then by name.

    The input is filtered to the keys in ``baskets`` and deduplicated. ``held`` is the number of baskets containing
    the item. Each basket is split into chunks of about ``chunk_size`` items; most fit in a single chunk.
    """
    basket_items = materialize(
        lookup_join(basket_items, baskets, BASKET_KEY, "left_semi").distinct()
    )
    redundant_items = materialize(_find_redundant_items(basket_items, top_n))
    chunk_pairs = _build_chunk_pairs(
        lookup_join(basket_items, redundant_items, ITEM_KEY, "left_anti"), chunk_size
    )
    item_pairs = chunk_pairs.withColumn("item", F.explode("mine")).withColumn(
        "partner", F.explode("theirs")
    )
    top_pairs = materialize(
        _best(
            item_pairs.groupBy(*ITEM_KEY, "partner").agg(
                F.count("*").alias("together")
            ),
            top_n,
        )
    )
    inferred_pairs = lookup_join(
        redundant_items,
        top_pairs.withColumnRenamed("item", "stand_in"),
        ["stand_in", "scope"],
    )
    return top_pairs.unionByName(inferred_pairs.drop("stand_in"))


def _fingerprint() -> Column:
    """Aggregate a set of baskets to an order-independent hash. Collisions are possible, so matches must be verified."""
    return F.expr("bit_xor(xxhash64(basket))")


def _find_redundant_items(basket_items: DataFrame, top_n: int) -> DataFrame:
    """Find items that can skip pair generation, each with a representative (``stand_in``) whose results it shares.

    Items with identical basket sets always tie, so only the first ``top_n + 1`` of an equivalence class can rank
    in the top N, and the last of those has the same results as all later ones. Fingerprint matches are verified
    by counting: sets of the same size are equal if and only if their union also has that size.
    """
    items = materialize(
        basket_items.groupBy(*ITEM_KEY).agg(
            F.count("*").alias("reach"), _fingerprint().alias("fingerprint")
        )
    )
    representatives = top_n_per_key(items, EQUIVALENCE_KEY, ["item"], top_n + 1).filter(
        F.col("place") == top_n + 1
    )
    candidates = lookup_join(
        items,
        representatives.selectExpr(*EQUIVALENCE_KEY, "item AS stand_in"),
        EQUIVALENCE_KEY,
    )
    union_sizes = (
        lookup_join(basket_items, candidates, ITEM_KEY)
        .groupBy(*EQUIVALENCE_KEY)
        .agg(F.count_distinct("basket").alias("baskets"))
    )
    verified = lookup_join(
        candidates, union_sizes.filter("baskets = reach"), EQUIVALENCE_KEY, "left_semi"
    )
    return verified.filter("item > stand_in").select(*ITEM_KEY, "stand_in")


def _build_chunk_pairs(basket_items: DataFrame, chunk_size: int) -> DataFrame:
    """Build one row (``mine``, ``theirs``) per ordered pair of a basket's chunks, to split large baskets across tasks."""
    chunk_counts = basket_items.groupBy(*BASKET_KEY).agg(
        F.ceil(F.count("*") / chunk_size).cast("int").alias("chunks")
    )
    chunked = (
        lookup_join(basket_items, chunk_counts.filter("chunks > 1"), BASKET_KEY, "left")
        .fillna({"chunks": 1})
        .selectExpr(
            "*",
            "pmod(hash(item), chunks) AS own",
            "explode(sequence(0, chunks - 1)) AS other",
        )
        .selectExpr(
            *BASKET_KEY,
            "item",
            "own",
            "least(own, other) AS x",
            "greatest(own, other) AS y",
        )
    )
    # Chunk pairs are small but expensive to process, so set the partition count to stop AQE coalescing them by size.
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    item_lists = [
        F.expr(f"collect_list(IF(own = {chunk}, item, NULL)) AS in_{chunk}")
        for chunk in "xy"
    ]
    chunk_pairs = (
        chunked.repartition(num_partitions, *BASKET_KEY, "x", "y")
        .groupBy(*BASKET_KEY, "x", "y")
        .agg(*item_lists)
    )
    return chunk_pairs.selectExpr(
        "scope", "stack(2, in_x, in_y, IF(x != y, in_y, NULL), in_x) AS (mine, theirs)"
    )


def _best(pair_counts: DataFrame, top_n: int) -> DataFrame:
    self_pair_first_order = [F.expr("item != partner"), F.desc("together"), "partner"]
    ranked = top_n_per_key(pair_counts, ITEM_KEY, self_pair_first_order, top_n + 1)
    basket_count = F.max("together").over(Window.partitionBy(*ITEM_KEY))
    return ranked.withColumns(
        {"held": basket_count, "place": F.col("place") - 1}
    ).filter("item != partner")
