import re

import numpy as np
import pytest

from boxtally.llm import substrings
from boxtally.llm.substrings import remove_repeats
from tests.compare import collect_sorted
from tests.llm.corpora import documents, replace_random_words, make_df, random_words


def brute_force_remove_repeats(texts, length):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        words, removed = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(words) - length + 1):
            window = tuple(words[start : start + length])
            if window in seen:
                removed.update(range(start, start + length))
            seen.add(window)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results.append((doc_id, len(words), len(removed), deduped_text))
    return results


def run_remove_repeats(spark, texts, *args):
    return collect_sorted(
        remove_repeats(documents(spark, texts), *args),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )


def test_matches_brute_force_on_duplicates_edits_and_edge_cases(spark, chance):
    base = random_words(chance, 400)
    passage = random_words(chance, 20)
    variant = replace_random_words(chance, base, 12)
    word_lists = [
        base,
        variant,
        replace_random_words(chance, variant, 12),
        base,
        passage,
        passage[:19],
        [*passage[1:], "x"],
    ]
    word_lists += [
        [*random_words(chance, n % 70), *passage, *random_words(chance, n % 3)]
        for n in range(90)
    ]
    word_lists += [
        ["la"] * 200,
        ["la", "di"] * 100,
        random_words(chance, 150_000) + base,
        ["é" * 5000, *passage],
    ]
    texts = [
        *map(" ".join, word_lists),
        None,
        "",
        " \t\n",
        "\r\n\x0b".join(passage),
        "\xa0".join(passage),
    ]
    assert run_remove_repeats(spark, texts) == brute_force_remove_repeats(texts, 20)


@pytest.mark.parametrize(("length", "anchor"), [(9, 2), (6, 6)])
def test_handles_false_positive_anchors_from_small_vocabulary(
    spark, chance, length, anchor
):
    texts = [
        " ".join(random_words(chance, chance.randrange(200), vocabulary=3))
        for _ in range(60)
    ]
    assert run_remove_repeats(
        spark, texts, length, anchor
    ) == brute_force_remove_repeats(texts, length)


def test_anchor_hash_collisions_do_not_affect_results(spark, chance, monkeypatch):
    monkeypatch.setattr(
        substrings, "sequence_hashes", lambda hashes, length: np.zeros_like(hashes)
    )
    base = random_words(chance, 90)
    texts = [
        " ".join(words)
        for words in (
            random_words(chance, 50),
            base,
            replace_random_words(chance, base, 2),
            random_words(chance, 50),
        )
    ]
    assert run_remove_repeats(spark, texts) == brute_force_remove_repeats(texts, 20)


def test_repeats_are_maximal_and_exclude_duplicate_rows(spark, chance):
    passage = random_words(chance, 150)
    first = " ".join(passage)
    later = " ".join([*random_words(chance, 7), *passage, *random_words(chance, 5)])
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [(-5, first), (-5, first), (8, later), (8, later), (None, first)],
    )
    assert (
        collect_sorted(remove_repeats(docs), "doc_id", "repeats")
        == [(-5, [])] * 2 + [(8, [(7, 157, -5)])] * 2
    )


def test_handles_empty_input(spark):
    assert run_remove_repeats(spark, []) == []
