"""Exact top-k search by inner product, on a pivot-distance index (iDistance; Jagadish and others, 2005).

Each vector is keyed by its nearest pivot and its distance to it. That distance cuts a pivot's vectors into
rings, and sorts the pages of a ring, so a stretch of a page is a finer annulus. By the triangle inequality a query
``q`` is at least the gap between their pivot distances away from a vector ``x``, and
``2 q.x = |q|² + |x|² - |q - x|²`` turns that into a ceiling on the score. A query first searches its home, the
most promising ring of its own pivot. It then goes only to the rings, and within a page only to the annuli,
whose ceiling still reaches its k-th best score.

Queries travel in blocks and are joined to pages on the ring, so neither side is broadcast or collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from boxtally.llm.arrays import (
    expand_runs,
    flatten,
    build_list_array,
    get_run_lengths,
    find_run_starts,
)
from boxtally.llm.steps import Batch, checkpoint, map_batches, spread
from boxtally.operators.sequences import top_n_per_key

NO_SCORE = np.iinfo(np.int64).min
# Doubles hold whole numbers exactly below the first bound. Scores fit 64 bits below the second.
FLOAT64_EXACT_LIMIT = 2.0**52
MAX_SQUARED_NORM = 2.0**62
# Ceilings are raised by this share of the squared norms involved, far more than rounding can lower them.
ROUNDING_MARGIN = 1e-6
ANNULUS_ROWS = 256
# A block of queries is shuffled once for this many pages of a ring.
SHELF_PAGES = 32
# A pivot has a ring per shelf up to this many, and then fuller rings. This bounds what is collected and broadcast.
MAX_RINGS = 64
KMEANS_ITERATIONS = 8
QUERY_SCHEMA = "query_id bigint, vector array<bigint>"
MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """``floor(scale * x)`` for each component. One that is null, not finite or beyond 64 bits becomes null."""

    def whole(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, whole)


@dataclass(frozen=True)
class RingDirectory:
    """The pivots, and per ring its id, its page count, and its range of distances and largest squared norm."""

    pivots: np.ndarray
    ids: np.ndarray
    page_counts: np.ndarray
    extents: np.ndarray

    def ceilings(self, vectors: np.ndarray) -> np.ndarray:
        """The highest score that each vector could have in each ring."""
        pivot = self.ids // MAX_RINGS
        distances = _distances(vectors, self.pivots)[:, pivot]
        pivot_norms = _squared_norms(self.pivots)[pivot]
        return _score_upper_bounds(
            _squared_norms(vectors)[:, None], distances, *self.extents, pivot_norms
        )

    def find_homes(self, batch: Batch) -> dict:
        """Add each query's ``home``, which is -1 if its pivot has no vectors."""
        vectors = _to_matrix(batch["vector"], 1)
        is_own = (
            self.ids // MAX_RINGS
            == _distances(vectors, self.pivots).argmin(axis=1)[:, None]
        )
        promise = np.insert(
            np.where(is_own, self.ceilings(vectors), -np.inf), 0, -np.inf, axis=1
        )
        home = np.append(-1, self.ids)[promise.argmax(axis=1)]
        return {"query_id": batch["query_id"], "vector": batch["vector"], "home": home}

    def route(self, batch: Batch, at_home: bool) -> dict:
        """Add each query's ``visits``: its home, or all other rings that could reach its ``floor``."""
        floors = batch["floor"].fill_null(NO_SCORE).to_numpy()
        reachable = self.ceilings(_to_matrix(batch["vector"], 1)) >= floors[:, None]
        query, ring = np.nonzero(
            reachable & ((self.ids == batch["home"].to_numpy()[:, None]) == at_home)
        )
        visits = build_list_array(
            query, len(batch), {"ring": self.ids[ring], "pages": self.page_counts[ring]}
        )
        return {
            **{name: batch[name] for name in ("query_id", "vector", "floor")},
            "visits": visits,
        }

    def scan(self, batch: Batch, k: int, skip_own: bool) -> dict:
        """The matches of rows that each hold a page and a block of queries."""
        found = [
            _scan_page(
                self.pivots[ring.as_py() // MAX_RINGS],
                members.values,
                block.values,
                k,
                skip_own,
            )
            for ring, members, block in zip(
                batch["ring"], batch["members"], batch["queries"], strict=True
            )
        ]
        return dict(
            zip(
                ("query_id", "vec_id", "score"),
                np.concatenate(found, axis=1),
                strict=True,
            )
        )


@dataclass(frozen=True)
class PivotIndex:
    """The directory of rings, and their pages in the shared folder."""

    rings: RingDirectory
    pages: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        skip_own: bool = True,
        block_rows: int = 512,
    ) -> DataFrame:
        """The ``k`` highest inner products of each ``(query_id, vector)``, or all if there are fewer.

        Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``.
        With ``skip_own`` a query does not find the vector of its own id. Queries are usable under the
        same rules as indexed vectors; without any, or on an empty index, the result is empty.
        """
        if k < 1:
            raise ValueError("k must be positive")
        # Homes are stored, so that rounding cannot make the two visits disagree about a near tie.
        usable = _filter_valid_vectors(queries, "query_id").distinct()
        queries = checkpoint(
            map_batches(usable, self.rings.find_homes, f"{QUERY_SCHEMA}, home bigint")
        )
        blocks = -(-queries.count() // block_rows) or 1

        def best(matches: DataFrame) -> DataFrame:
            return top_n_per_key(matches, ["query_id"], [F.desc("score"), "vec_id"], k)

        unbounded = queries.withColumn("floor", F.lit(None).cast("long"))
        near = checkpoint(best(self._visit(unbounded, True, blocks, k, skip_own)))
        floors = near.filter(F.col("place") == k).selectExpr(
            "query_id", "score AS floor"
        )
        far = self._visit(
            queries.join(floors, "query_id", "left"), False, blocks, k, skip_own
        )
        return best(near.drop("place").unionByName(far)).selectExpr(
            "query_id", "place AS rank", "vec_id", "score"
        )

    def _visit(
        self, queries: DataFrame, at_home: bool, blocks: int, k: int, skip_own: bool
    ) -> DataFrame:
        """Matches that reach each query's ``floor``, in its home or in all other rings that can hold one."""
        columns = f"{QUERY_SCHEMA}, floor bigint, visits array<struct<ring: bigint, pages: bigint>>"
        packed = (
            map_batches(queries, partial(self.rings.route, at_home=at_home), columns)
            .selectExpr("query_id", "vector", "floor", "inline(visits)")
            .groupBy("ring", "pages", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
            .agg(
                F.collect_list(F.struct("query_id", "vector", "floor")).alias("queries")
            )
            .selectExpr(
                "ring",
                f"explode(sequence(0, (pages - 1) div {SHELF_PAGES})) AS shelf",
                "queries",
            )
        )
        shelved = self.pages.withColumn("shelf", F.expr(f"page div {SHELF_PAGES}"))
        visited = spread(packed, ["ring", "shelf"]).join(shelved, ["ring", "shelf"])
        return map_batches(
            visited, partial(self.rings.scan, k=k, skip_own=skip_own), MATCH_SCHEMA
        )


def build_index(
    vectors: DataFrame, pivots: int = 64, sample_rows: int = 4096, page_rows: int = 2048
) -> PivotIndex:
    """Index every ``(vec_id, vector)`` of whole numbers. The pivots are fitted on at most ``sample_rows`` of them.

    A row takes no part if its id or vector is null, a component is null, or its squared norm is 2 ** 62 or
    more. Shorter vectors count as padded with zeros. A repeated row counts once, and other columns are
    ignored. A ring with more than ``page_rows`` vectors, such as many copies of one, gets several pages.
    """
    vectors = _filter_valid_vectors(vectors, "vec_id")
    sample = (
        vectors.orderBy(F.xxhash64("vec_id"), "vector")
        .limit(sample_rows)
        .toArrow()["vector"]
    )
    centres = _fit_pivots(_to_matrix(sample.combine_chunks(), 1), pivots)

    def key(batch: Batch) -> dict:
        matrix = _to_matrix(batch["vector"], centres.shape[1])
        distances = _distances(matrix, centres)
        keys = {
            "pivot": distances.argmin(axis=1),
            "distance": distances.min(axis=1),
            "norm": _squared_norms(matrix),
        }
        return {"vec_id": batch["vec_id"], "vector": batch["vector"], **keys}

    columns = "vec_id bigint, vector array<bigint>, pivot bigint, distance double, norm double"
    ringed = _with_rings(
        checkpoint(map_batches(vectors, key, columns)), page_rows * SHELF_PAGES
    )
    bounds = [
        F.min("distance").alias("inner"),
        F.max("distance").alias("outer"),
        F.max("norm").alias("norm"),
    ]
    directory = checkpoint(
        ringed.groupBy("ring").agg(
            F.ceil(F.count("*") / page_rows).alias("pages"), *bounds
        )
    )
    ids, page_counts, *extents = (
        column.to_numpy() for column in directory.toArrow().sort_by("ring").columns
    )

    sized = ringed.join(F.broadcast(directory.select("ring", "pages")), "ring")
    members = F.sort_array(
        F.collect_set(F.struct("distance", "vec_id", "vector"))
    ).alias("members")
    pages = sized.groupBy("ring", F.expr("pmod(xxhash64(vec_id), pages) AS page")).agg(
        members
    )
    return PivotIndex(
        RingDirectory(centres, ids, page_counts, np.array(extents)), checkpoint(pages)
    )


def _with_rings(keyed: DataFrame, ring_rows: int) -> DataFrame:
    """Add each vector's ``ring``. The rings of a pivot follow each other in distance and are about equally full."""
    rings = F.least(F.ceil(F.count("*") / ring_rows), F.lit(MAX_RINGS)).alias("rings")
    cuts = F.percentile_approx(
        "distance", [step / MAX_RINGS for step in range(1, MAX_RINGS)], 1000
    ).alias("cuts")
    placed = keyed.join(
        F.broadcast(checkpoint(keyed.groupBy("pivot").agg(rings, cuts))), "pivot"
    )
    within_pivot = f"size(filter(cuts, cut -> cut < distance)) * rings div {MAX_RINGS}"
    return placed.withColumn("ring", F.expr(f"pivot * {MAX_RINGS} + {within_pivot}"))


def _filter_valid_vectors(rows: DataFrame, id_column: str) -> DataFrame:
    rows = rows.select(
        F.col(id_column).cast("long"), F.col("vector").cast("array<bigint>")
    )
    norm = F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    return rows.filter(F.col(id_column).isNotNull() & (norm < MAX_SQUARED_NORM))


def _to_matrix(vectors: pa.ListArray, least_width: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=least_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = flatten(vectors)[
        1
    ].to_numpy()
    return matrix


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=np.float64).sum(axis=1)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products. Components that only one side has meet zeros."""
    width = min(left.shape[1], right.shape[1])
    return left[:, :width] @ right[:, :width].T


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        _squared_norms(vectors)[:, None]
        + _squared_norms(pivots)
        - 2 * _inner_products(vectors.astype(float), pivots)
    )
    return np.sqrt(np.maximum(squared, 0))


def _fit_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """A few steps of k-means from distinct sample vectors; the origin if there are none."""
    if not len(sample):
        return np.zeros((1, 1))
    pivots = sample[
        np.sort(np.unique(sample, axis=0, return_index=True)[1])[:count]
    ].astype(float)
    for _ in range(KMEANS_ITERATIONS):
        nearest = _distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def _score_upper_bounds(
    query_norms, distances, inner, outer, norms, pivot_norms
) -> np.ndarray:
    """The highest possible score in annuli from ``inner`` to ``outer`` whose squared norms reach ``norms``."""
    gap = np.maximum(0, np.maximum(inner - distances, distances - outer))
    return (query_norms + norms - gap**2) / 2 + ROUNDING_MARGIN * (
        query_norms + norms + pivot_norms
    )


def _iter_best_first(
    ceilings: np.ndarray, floors: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Annuli with the queries that visit them: best first for each query, until none reaches its rising floor."""
    queries = np.arange(len(ceilings))
    for annuli in np.argsort(-ceilings, axis=1).T:
        queries = queries[ceilings[queries, annuli[queries]] >= floors[queries]]
        for annulus in np.unique(annuli[queries]):
            yield annulus, queries[annuli[queries] == annulus]


def _scan_page(
    pivot: np.ndarray,
    page: pa.StructArray,
    block: pa.StructArray,
    k: int,
    skip_own: bool,
) -> np.ndarray:
    """The best ``k`` of one page for each query of one block, as rows of query ids, vector ids and scores."""
    vec_ids = page.field("vec_id").to_numpy()
    radii = page.field("distance").to_numpy()
    query_ids = block.field("query_id").to_numpy()
    floors = block.field("floor").fill_null(NO_SCORE).to_numpy().copy()
    vectors = _to_matrix(page.field("vector"), 1)
    queries = _to_matrix(block.field("vector"), 1)
    norms = _squared_norms(vectors)
    query_norms = _squared_norms(queries)
    if max(norms.max(), query_norms.max()) < FLOAT64_EXACT_LIMIT:
        vectors = vectors.astype(float)
        queries = queries.astype(float)

    starts = np.arange(0, len(radii), ANNULUS_ROWS)
    extents = (
        radii[starts],
        np.maximum.reduceat(radii, starts),
        np.maximum.reduceat(norms, starts),
    )
    ceilings = _score_upper_bounds(
        query_norms[:, None], _distances(queries, pivot[None]), *extents, pivot @ pivot
    )

    best = np.full((len(queries), k), NO_SCORE)
    found = [np.zeros((3, 0), np.int64)]
    for annulus, visitors in _iter_best_first(ceilings, floors):
        rows = slice(starts[annulus], starts[annulus] + ANNULUS_ROWS)
        scores = _inner_products(queries[visitors], vectors[rows]).astype(np.int64)
        if skip_own:
            scores[query_ids[visitors, None] == vec_ids[rows]] = NO_SCORE
        best[visitors] = np.partition(np.hstack([best[visitors], scores]), -k, axis=1)[
            :, -k:
        ]
        floors[visitors] = np.maximum(floors[visitors], best[visitors, 0])
        query, row = np.nonzero(
            (scores >= floors[visitors, None]) & (scores > NO_SCORE)
        )
        found.append(
            np.stack(
                [query_ids[visitors[query]], vec_ids[rows][row], scores[query, row]]
            )
        )

    found = np.concatenate(found, axis=1)
    found = found[:, np.lexsort((found[1], -found[2], found[0]))]
    _, place = expand_runs(get_run_lengths(find_run_starts(found[0]), found.shape[1]))
    return found[:, place < k]
