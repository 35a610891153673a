import math

import numpy as np
import pytest

from boxtally.llm import vector_search
from boxtally.llm.vector_search import build_index, quantize
from tests.compare import collect_sorted
from tests.llm.corpora import make_df


def brute_force_knn(vectors: dict, query_ids, k: int):
    expected = []
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_k = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return expected


def search(spark, rows, query_ids, k=5, **index_options):
    vectors = make_df(spark, "vec_id bigint, vector array<bigint>", rows)
    queries = vectors.filter(vectors.vec_id.isin(*query_ids)).withColumnRenamed(
        "vec_id", "query_id"
    )
    return collect_sorted(
        build_index(vectors, **index_options).search(queries, k, block_rows=16)
    )


@pytest.mark.parametrize("width", [2, 24])
def test_matches_brute_force_with_unequal_norms_ties_and_skew(
    spark, chance, width, monkeypatch
):
    monkeypatch.setattr(vector_search, "ANNULUS_ROWS", 8)
    monkeypatch.setattr(vector_search, "SHELF_PAGES", 2)
    centroids = [[chance.randint(-200, 200) for _ in range(width)] for _ in range(8)]
    rows = [
        [x + chance.randint(-25, 25) for x in chance.choice(centroids)]
        for _ in range(800)
    ]
    rows += [centroids[0]] * 400 + [[0] * width] * 3
    chance.shuffle(rows)
    vectors = dict(enumerate(rows, -100))
    query_ids = [*range(-100, 1100, 23), rows.index([0] * width) - 100]
    actual = search(
        spark, vectors.items(), query_ids, pivots=12, sample_rows=100, page_rows=100
    )
    assert actual == brute_force_knn(vectors, set(query_ids), 5)


@pytest.mark.parametrize("max_rings", [64, 12])
def test_rings_do_not_overlap_and_most_can_be_pruned(spark, monkeypatch, max_rings):
    monkeypatch.setattr(vector_search, "SHELF_PAGES", 1)
    monkeypatch.setattr(vector_search, "MAX_RINGS", max_rings)
    circle = {
        step: [round(10_000 * trig_fn(step / 320)) for trig_fn in (math.cos, math.sin)]
        for step in range(2000)
    }
    vectors = make_df(spark, "vec_id bigint, vector array<bigint>", circle.items())
    index = build_index(vectors, pivots=2, page_rows=50)
    actual = collect_sorted(
        index.search(
            vectors.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
        )
    )
    assert actual == brute_force_knn(circle, range(0, 2000, 50), 5)

    inner, outer, _ = index.rings.extents
    assert (
        (outer[:-1] < inner[1:]) | (np.diff(index.rings.ids // max_rings) > 0)
    ).all()
    queries, thresholds = zip(
        *(
            (circle[query_id], [score])
            for query_id, rank, _, score in actual
            if rank == 5
        )
    )
    assert np.mean(index.rings.ceilings(np.array(queries)) >= thresholds) < 0.1


def test_handles_dirty_rows_and_fewer_than_k_candidates(spark):
    valid_vectors = {1: [2**30 + 1, 3], 2: [2**30 - 1], 3: [], 4: [-1, 5, 7]}
    dirty_rows = [
        (1, valid_vectors[1]),
        (5, None),
        (6, [1, None]),
        (7, [2**40]),
        (None, [1, 1]),
    ]
    assert search(
        spark, [*valid_vectors.items(), *dirty_rows], range(8)
    ) == brute_force_knn(valid_vectors, valid_vectors, 5)


def test_handles_empty_input(spark):
    assert search(spark, [], [0]) == []
    index = build_index(make_df(spark, "vec_id bigint, vector array<bigint>", []))
    assert (
        collect_sorted(
            index.search(
                make_df(spark, "query_id bigint, vector array<bigint>", [(0, [1, 2])])
            )
        )
        == []
    )


def test_best_first_search_stops_when_upper_bound_is_below_threshold():
    upper_bounds = np.array([[9.0, 30.0, 20.0], [5.0, 1.0, 2.0]])
    thresholds = np.array([0, 4])
    visits = []
    for annulus, queries in vector_search._iter_best_first(upper_bounds, thresholds):
        visits += [(query, annulus) for query in queries]
        thresholds[queries] += 10
    assert sorted(visits) == [(0, 1), (0, 2), (1, 0)]


def test_quantize_rounds_down_and_nulls_non_finite_or_out_of_range_values(spark):
    vectors = make_df(
        spark,
        "embedding array<float>",
        [([0.5, -0.001, 1e-9, math.nan, -math.inf, 1e30, None],)],
    )
    assert vectors.select(quantize("embedding")).first()[0] == [
        128,
        -1,
        0,
        None,
        None,
        None,
        None,
    ]
