from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from boxtally.llm import near_duplicates
from boxtally.llm.arrays import mix64
from boxtally.llm.darts import NO_DART, compute_dart_signatures
from boxtally.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from tests.compare import collect_sorted
from tests.llm.corpora import documents, replace_random_words, make_df, random_words


def brute_force_near_duplicates(texts, count_repeats=True):
    shingle_counts = []
    for text in texts:
        words = (text or "").split()
        shingles = [
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        ]
        shingle_counts.append(Counter(shingles if count_repeats else set(shingles)))
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_counts), 2):
        if (
            labels[i] != labels[j]
            and 5 * (left & right).total() >= 4 * (left | right).total()
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, label, labels.count(label), doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def test_signature_match_rate_approximates_weighted_jaccard():
    weights = np.random.default_rng(3).uniform(0, 4, (2, 40))
    elements = np.tile(mix64(np.arange(40, dtype=np.uint64)), 2)
    left, right, empty = compute_dart_signatures(
        np.repeat([0, 1], 40), elements, weights.ravel(), 3, 8000
    )
    assert np.mean(left == right) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.02
    )
    assert NO_DART not in left and set(empty) == {NO_DART}
    assert (
        compute_dart_signatures(np.zeros(40, int), elements[:40], weights[0], 1, 8000)[
            0
        ]
        == left
    ).all()


@pytest.mark.parametrize("chunk_docs", [256, 6])
def test_clusters_match_brute_force_regardless_of_chunk_size(spark, chance, chunk_docs):
    base = random_words(chance, 120)
    passage = random_words(chance, 60)
    long_doc = random_words(chance, 60_000)
    word_lists = [
        replace_random_words(chance, base, chance.randint(1, 4)) for _ in range(70)
    ]
    word_lists += [
        passage + random_words(chance, chance.randint(4, 30)) for _ in range(50)
    ]
    word_lists += word_lists[60:80] + [random_words(chance, 150)]
    for _ in range(12):
        word_lists.append(replace_random_words(chance, word_lists[-1], 3))
    word_lists += [
        ["la"] * 100,
        ["la"] * 90,
        ["la"] * 30,
        ["one"],
        ["one", "two"],
        ["one", "two"],
    ]
    texts = [*map(" ".join, word_lists), None, "", " \n"]
    chance.shuffle(texts)
    expected = brute_force_near_duplicates(texts) + [
        (len(texts) + n, len(texts), 2, n == 0) for n in range(2)
    ]
    texts += [" ".join(long_doc), " ".join(replace_random_words(chance, long_doc, 300))]
    assert (
        collect_sorted(
            cluster_near_duplicates(
                documents(spark, texts), SimilarityConfig(chunk_docs=chunk_docs)
            )
        )
        == expected
    )


def test_variants_similar_only_to_original_need_one_comparison_each(
    spark, chance, monkeypatch
):
    original = random_words(chance, 300)
    row_counts = []
    real_compare = near_duplicates._compare

    def compare_spy(tiles, *args):
        row_counts.append(tiles.count())
        return real_compare(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    texts = [
        " ".join(replace_random_words(chance, original, 6 * (i != 700)))
        for i in range(1500)
    ]
    clusters = cluster_near_duplicates(
        documents(spark, texts), SimilarityConfig(chunk_docs=50)
    )
    assert collect_sorted(clusters.select("class_id", "class_size").distinct()) == [
        (0, 1500)
    ]
    assert sum(row_counts) < 1.1 * len(texts)


def test_threshold_is_inclusive_and_duplicate_rows_count_once(spark, chance):
    words = random_words(chance, 54)
    other_words = random_words(chance, 55)
    texts = [
        words,
        words[:44],
        other_words,
        other_words[:44],
        ["la"] * 100,
        ["la"] * 30,
    ]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    docs = make_df(
        spark, "doc_id bigint, text string", [*rows, *rows[:2], (None, rows[0][1])]
    )
    actual = collect_sorted(
        cluster_near_duplicates(docs, SimilarityConfig(count_repeats=False))
    )
    assert actual == brute_force_near_duplicates(
        [text for _, text in rows], count_repeats=False
    )
    assert [class_id for _, class_id, *_ in actual] == [0, 0, 2, 3, 4, 4]


def test_handles_empty_input(spark):
    assert collect_sorted(cluster_near_duplicates(documents(spark, []))) == []
