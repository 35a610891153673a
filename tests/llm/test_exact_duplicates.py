from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import octet_length, xxhash64

from boxtally.llm.exact_duplicates import find_exact_duplicates, grow_directory
from tests.compare import collect_sorted
from tests.llm.corpora import documents, make_df


def brute_force_exact_duplicates(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text or ""].append(doc_id)
    return sorted(
        (member_id, max(ids), len(ids), member_id == max(ids))
        for ids in groups.values()
        for member_id in ids
    )


@pytest.mark.parametrize(
    "key", [xxhash64, lambda text: octet_length(text) % 2], ids=["hashed", "colliding"]
)
def test_groups_match_brute_force_with_hot_key_on_overflow_pages(spark, chance, key):
    long_text = "x" * 30_000
    texts = [f"text {chance.randrange(150)}" for _ in range(300)] + ["hot " * 50] * 200
    texts += [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "é",
        "é",
        long_text,
        long_text + "y",
        long_text + "z",
        long_text,
    ]
    chance.shuffle(texts)
    assert collect_sorted(
        find_exact_duplicates(documents(spark, texts), 20_000, key)
    ) == brute_force_exact_duplicates(texts)


def test_distinguishes_long_texts_differing_in_last_byte(spark):
    texts = ["x" * 6_000_000 + suffix for suffix in "aba"]
    assert collect_sorted(
        find_exact_duplicates(documents(spark, texts))
    ) == brute_force_exact_duplicates(texts)


def test_hash_directory_doubles_only_on_bucket_overflow():
    directory = grow_directory(np.array([1, 1, 1, 1, 4, 4, 35, 2]), capacity=10)
    assert directory.depth == 3
    assert directory.first_page.tolist() == [0, 0, 0, 0, 1, 1, 2, 6]
    assert directory.pages.tolist() == [1, 1, 1, 1, 1, 1, 4, 1]
    assert grow_directory(np.array([1, 1, 1, 1]), capacity=10).depth == 0


def test_counts_duplicate_rows_once_and_ignores_null_ids(spark):
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [(1, "a"), (1, "a"), (2, "a"), (2, "a"), (None, "a")],
    )
    assert collect_sorted(find_exact_duplicates(docs)) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(find_exact_duplicates(documents(spark, []))) == []
