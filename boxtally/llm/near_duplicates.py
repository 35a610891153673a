"""Cluster near-duplicate documents using DartMinHash signatures and LSH banding.

1. Each document is a set of word shingles weighted by frequency. Exact duplicates have the same signature and
   are reduced to one representative.
2. Documents that match in a band share a bucket, whose most central document is its leader. The members of all
   of a leader's buckets form its candidate group. Candidate pairs are never materialized.
3. Each document is first assigned only to its most central leader. Each group is split into chunks of bounded
   size. A task computes exact similarities for one chunk plus its leader, and emits only enough edges to
   connect the similar documents. This produces the initial clusters.
4. In each group that step 3 did not fully cover, members outside the leader's cluster are unmatched. They are
   compared with every chunk of the group, unless too much of their text is unique to reach the threshold.

Any two documents in a bucket are therefore compared, or known to be connected or too dissimilar. Cost is linear
in the size of a large near-duplicate group; only unmatched members cost more.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from boxtally.llm.arrays import (
    draw,
    expand_runs,
    build_list_array,
    counts_to_offsets,
    get_run_lengths,
    find_run_starts,
)
from boxtally.llm.darts import compute_dart_signatures
from boxtally.llm.steps import (
    Batch,
    checkpoint,
    select_doc_texts,
    map_batches,
    map_groups,
)
from boxtally.llm.words import sequence_hashes, split_words
from boxtally.operators.components import label_connected_components, relabel
from boxtally.operators.joins import lookup_join

# Approximate maximum shingles per chunk, and the number of columns of its matrix multiplied at a time.
CHUNK_SHINGLES = 500_000
MATRIX_COLUMNS = 4096
SALT = "xxhash64(doc_id, leader)"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are near duplicates if the weighted Jaccard similarity of their ``shingle_words``-word shingles
    is at least ``threshold``. A shingle's weight is its frequency, or 1 if ``count_repeats`` is false. A pair with
    similarity ``s`` is missed with probability ``(1 - s ** band_rows) ** bands``: by default 3 in a million at
    0.8, and less than 1 in 10 ** 12 at 0.9. ``chunk_docs`` only affects performance.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    count_repeats: bool = True
    bands: int = 32
    band_rows: int = 5
    chunk_docs: int = 256

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must lie above 0 and not above 1")
        if min(self.shingle_words, self.bands, self.band_rows, self.chunk_docs) < 1:
            raise ValueError(
                "shingle_words, bands, band_rows and chunk_docs must be positive"
            )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, hash and weight of each text's distinct shingles. A short text is one shingle."""
        words = split_words(texts)
        # Pad between texts with zeros so a short text's shingle does not extend into the next text.
        padded = np.insert(
            words.hashes(), np.repeat(words.first[1:], self.shingle_words), 0
        )
        counts = np.maximum(words.counts - self.shingle_words + 1, 1)
        doc_idx, positions = expand_runs(counts)
        hashes = sequence_hashes(padded, self.shingle_words)[
            words.first[doc_idx] + doc_idx * self.shingle_words + positions
        ]
        for doc_hashes in np.split(hashes, counts_to_offsets(counts)[1:-1]):
            doc_hashes.sort()
        starts = find_run_starts(doc_idx, hashes)
        weights = (
            get_run_lengths(starts, len(hashes))
            if self.count_repeats
            else np.ones(len(starts), np.int64)
        )
        return doc_idx[starts], hashes[starts], weights

    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Expand shingles into one hash per unit of weight, reducing weighted overlap to set intersection."""
        doc_idx, hashes, weights = self.shingles(texts)
        shingle_idx, occurrence_idx = expand_runs(weights)
        return doc_idx[shingle_idx], draw(hashes[shingle_idx], occurrence_idx)

    def sketch(self, batch: Batch) -> dict:
        """Compute each document's total shingle weight and its LSH bucket for every band."""
        doc_idx, hashes, weights = self.shingles(batch["text"])
        num_hashes = self.bands * self.band_rows
        signatures = draw(
            compute_dart_signatures(doc_idx, hashes, weights, len(batch), num_hashes),
            np.arange(num_hashes),
        )
        buckets = signatures.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "weight": np.bincount(doc_idx, weights).astype(np.int64),
            "buckets": build_list_array(
                np.arange(len(buckets)) // self.bands, len(batch), buckets
            ),
        }

    def link(self, tile: pa.Table) -> dict:
        """Compute exact similarities within a tile and link each document to the smallest id in its component."""
        ids, row_idx = np.unique(tile["doc_id"].to_numpy(), return_index=True)
        doc_idx, unit_hashes = self.units(tile["text"].take(row_idx).combine_chunks())
        weights = np.bincount(doc_idx)
        overlaps = _count_pairwise_overlaps(doc_idx, unit_hashes, len(ids))
        np.fill_diagonal(overlaps, weights)
        roots = _label_connected_components(
            overlaps / (weights[:, None] + weights - overlaps) >= self.threshold
        )
        non_root_idx = np.flatnonzero(roots != np.arange(len(ids)))
        return {"a": ids[roots[non_root_idx]], "b": ids[non_root_idx]}


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster transitively connected near duplicates and mark the smallest id in each cluster as kept.

    Returns one row per document: ``doc_id``, ``class_id`` (the kept id), ``class_size`` and ``kept``.

    Texts are split on ASCII whitespace and compared without normalization or truncation. A text shorter than a
    shingle counts as one shingle, so all null, empty and blank texts form one cluster. The similarity threshold
    is inclusive. Rows with a null id are dropped and other columns are ignored. Each id is assumed to identify
    one text, so duplicate rows count once. Empty input yields an empty result.
    """
    texts = select_doc_texts(docs)
    sketch_schema = "doc_id bigint, digest binary, weight bigint, buckets array<bigint>"
    with_digest = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    sketches = checkpoint(map_batches(with_digest, likeness.sketch, sketch_schema))
    representatives = sketches.groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = lookup_join(
        sketches.select("doc_id", "digest"), representatives, ["digest"]
    )
    nodes = checkpoint(nodes.groupBy("doc_id").agg(F.min("node").alias("node")))
    distinct_sketches = sketches.join(
        nodes.filter("doc_id != node"), "doc_id", "left_anti"
    )

    groups = checkpoint(_build_candidate_groups(distinct_sketches, likeness))
    candidates = checkpoint(
        texts.join(groups.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    initial_clusters = checkpoint(
        label_connected_components(
            _compare(_build_initial_tiles(groups), candidates, likeness)
        )
    )
    edges = _compare(
        _build_unmatched_tiles(
            _get_unresolved_groups(groups, initial_clusters, candidates, likeness)
        ),
        candidates,
        likeness,
    )
    merged_clusters = label_connected_components(
        relabel(relabel(edges, "a", initial_clusters), "b", initial_clusters)
    )

    labelled = relabel(
        relabel(nodes, "node", initial_clusters), "node", merged_clusters
    )
    members = checkpoint(labelled.withColumnRenamed("node", "component"))
    clusters = members.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    return lookup_join(members, clusters, ["component"]).selectExpr(
        "doc_id", "class_id", "class_size", "doc_id = class_id AS kept"
    )


def _build_candidate_groups(
    sketches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return one row per ``leader`` and group member, including the leader itself.

    ``share`` is the fraction of a chunk the member occupies. ``first`` marks a follower's most central leader.
    """
    entries = sketches.select("doc_id", "weight", F.explode("buckets").alias("bucket"))
    collisions = checkpoint(
        lookup_join(
            entries, entries.groupBy("bucket").count().filter("count > 1"), ["bucket"]
        )
    )
    # An original has more bucket collisions than any of its edited copies, and is the document they all match.
    ranks = collisions.groupBy("doc_id").agg(F.expr("(sum(count), doc_id) AS rank"))
    leaders = (
        collisions.join(ranks, "doc_id")
        .groupBy("bucket")
        .agg(F.max("rank").alias("rank"))
    )
    grouped_by_doc = lookup_join(collisions, leaders, ["bucket"]).groupBy(
        "doc_id", "weight"
    )
    doc_leaders = grouped_by_doc.agg(
        F.sort_array(F.collect_set("rank"), asc=False).alias("ranks")
    )
    return doc_leaders.selectExpr(
        "doc_id", "weight", "posexplode(ranks.doc_id) AS (place, leader)"
    ).selectExpr(
        "leader",
        "doc_id",
        "weight",
        f"greatest(1d / {likeness.chunk_docs}, weight / {CHUNK_SHINGLES}) AS share",
        "place = 0 AND doc_id != leader AS first",
    )


def _build_initial_tiles(groups: DataFrame) -> DataFrame:
    """Assign each document to one chunk of its most central leader, and replicate the leader to all its chunks."""
    followers = groups.filter("first")
    chunk_counts = followers.groupBy("leader").agg(
        F.ceil(F.sum("share")).alias("chunks")
    )
    salted = lookup_join(followers, chunk_counts, ["leader"]).selectExpr(
        "leader", "doc_id", f"pmod({SALT}, chunks) AS tile"
    )
    return salted.union(
        chunk_counts.selectExpr("leader", "leader", "explode(sequence(0, chunks - 1))")
    )


def _get_unresolved_groups(
    groups: DataFrame, clusters: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return members that could still add an edge to their group; those in the leader's cluster are ``settled``."""
    labelled = groups.withColumns(
        {"own_class": F.col("doc_id"), "leader_class": F.col("leader")}
    )
    labelled = relabel(
        relabel(labelled, "own_class", clusters), "leader_class", clusters
    )
    labelled = checkpoint(
        labelled.withColumn("settled", F.expr("own_class = leader_class"))
    )
    group_stats = labelled.groupBy("leader").agg(
        F.expr("sum(share) > 1 AS is_crowded"),
        F.expr(
            "NOT every(settled) AND (sum(share) > 1 OR NOT every(first OR doc_id = leader)) AS is_open"
        ),
        F.min("weight").alias("lightest"),
    )
    members = checkpoint(
        lookup_join(labelled, group_stats.filter("is_open"), ["leader"])
    )
    unique_weights = _compute_unique_weights(
        texts.join(members.filter("is_crowded"), "doc_id", "left_semi"), likeness
    )
    # Upper bound: a member shares all of its non-unique weight with the group's lowest-weight member.
    max_similarity = F.expr("(weight - own) / greatest(weight, lightest + own)")
    with_weights = members.join(unique_weights, "doc_id", "left").fillna({"own": 0})
    return checkpoint(
        with_weights.filter(
            ~F.col("is_crowded") | (max_similarity >= likeness.threshold)
        )
    )


def _build_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each chunk of a group's unmatched members with every chunk of that group."""
    chunk_counts = members.groupBy("leader").agg(
        F.expr("ceil(sum(IF(settled, 0, share))) AS stray_chunks"),
        F.expr("ceil(sum(IF(settled, share, 0))) AS settled_chunks"),
    )
    chunked = lookup_join(
        members, chunk_counts.filter("stray_chunks > 0"), ["leader"]
    ).selectExpr(
        "leader",
        "doc_id",
        "stray_chunks",
        f"IF(settled, stray_chunks + pmod({SALT}, settled_chunks), pmod({SALT}, stray_chunks)) AS chunk",
        "explode(sequence(0, stray_chunks + IF(settled, 0, settled_chunks) - 1)) AS other",
    )
    return chunked.selectExpr(
        "leader",
        "doc_id",
        "greatest(chunk, other) * stray_chunks + least(chunk, other) AS tile",
    )


def _compute_unique_weights(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compute the shingle weight that each document shares with no other document, as column ``own``."""

    def explode_units(batch: Batch) -> dict:
        doc_idx, hashes = likeness.units(batch["text"])
        return {"unit": hashes.view(np.int64), "doc_id": batch["doc_id"].take(doc_idx)}

    doc_freqs = (
        map_batches(texts, explode_units, "unit bigint, doc_id bigint")
        .groupBy("unit")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
    )
    return (
        doc_freqs.filter("holders = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
    )


def _compare(
    tiles: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    return map_groups(
        tiles.join(texts, "doc_id"),
        ["leader", "tile"],
        likeness.link,
        "a bigint, b bigint",
    )


def _count_pairwise_overlaps(
    doc_idx: np.ndarray, unit_hashes: np.ndarray, count: int
) -> np.ndarray:
    """Count the hashes shared by each pair of distinct documents. Hashes found in only one document are skipped."""
    order = np.argsort(unit_hashes)
    doc_freqs = get_run_lengths(find_run_starts(unit_hashes[order]), len(unit_hashes))
    doc_idx = doc_idx[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    offsets = counts_to_offsets(doc_freqs)
    overlaps = np.zeros((count, count))
    for start in range(0, len(doc_freqs), MATRIX_COLUMNS):
        stop = min(start + MATRIX_COLUMNS, len(doc_freqs))
        entries = slice(offsets[start], offsets[stop])
        matrix = np.zeros((count, stop - start), np.float32)
        matrix[doc_idx[entries], columns[entries] - start] = 1
        overlaps += matrix @ matrix.T
    return overlaps


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest node index in its connected component."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, len(roots)).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
