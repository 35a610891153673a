"""Test the generic operators against brute-force results on random data with a skewed key."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise, permutations

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from boxtally.operators.components import label_connected_components
from boxtally.operators.frames import create_literal_df
from boxtally.operators.joins import forward_asof_join, lookup_join, bloom_prefilter
from boxtally.operators.partners import top_cooccurring_items
from boxtally.operators.sequences import (
    distinct_steps,
    fill_gaps,
    find_negative_intervals,
    running_totals,
)
from boxtally.operators.tally import running_count, tally
from tests.compare import collect_sorted


@pytest.fixture
def chance():
    return random.Random(7)


def numbers(spark, columns: str, data):
    return create_literal_df(
        spark, dict.fromkeys(columns.split(), "bigint"), data
    ).repartition(3)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_with_null_keys(spark, how):
    fact_df = numbers(spark, "key n", [(1, 1), (1, 2), (0, 3), (None, 4), (5, 5)])
    lookup_df = numbers(spark, "key found", [(1, 10), (0, 20), (None, 30), (4, 40)])
    expected = collect_sorted(fact_df.join(lookup_df, "key", how))
    assert collect_sorted(lookup_join(fact_df, lookup_df, ["key"], how)) == expected
    assert (
        collect_sorted(
            lookup_join(fact_df, lookup_df, ["key"], how, spread_nulls_by="n")
        )
        == expected
    )


@pytest.mark.parametrize(("strictly", "first"), [(False, 5), (True, 6)])
def test_forward_asof_join_matches_first_following_event(spark, strictly, first):
    anchors_df = numbers(spark, "key since", [(1, 5), (2, 5), (3, 5)])
    events_df = numbers(
        spark, "key seen", [(1, 4), (1, 5), (1, 6), (1, None), (2, 1), (4, 9)]
    )
    result_df = forward_asof_join(
        anchors_df, events_df, ["key"], "since", "seen", strictly
    )
    assert collect_sorted(result_df) == [(1, 5, first), (2, 5, None), (3, 5, None)]


def test_running_count_matches_full_recount_at_every_step(spark, chance):
    data = [
        (
            chance.choice("ab"),
            chance.choice([None, *"xyz"]),
            chance.randrange(5),
            chance.choice([-1, 1]),
        )
    ] * 2
    data += [
        (
            chance.choice("ab"),
            chance.choice([None, *"xyz"]),
            n % 5,
            chance.choice([-1, 1]),
        )
        for n in range(150)
    ]
    facts_df = create_literal_df(
        spark,
        {"key": "string", "subject": "string", "step": "int", "weight": "bigint"},
        data,
    )
    exploded_df = facts_df.withColumn("step", explode(sequence("step", lit(4))))
    assert collect_sorted(running_count(facts_df, ["key"], "step")) == collect_sorted(
        tally(exploded_df, ["key", "step"])
    )


def test_running_totals_carry_across_blocks(spark, chance):
    data = [
        (chance.choice([1, 1, 1, None, *range(2, 9)]), position, chance.randint(-3, 3))
        for position in range(400)
    ]
    totals_by_key, expected = Counter(), []
    for key, position, value in data:
        totals_by_key[key] += value
        expected.append((position, totals_by_key[key]))
    deltas_df = numbers(spark, "key place value", data)
    totals_df = running_totals(
        deltas_df, ["key"], expr("place DIV 16"), "place", {"total": "value"}
    )
    assert collect_sorted(totals_df, "place", "total") == expected


def test_find_negative_intervals_handles_frequent_sign_changes(spark, chance):
    start = datetime(2024, 1, 1, 20)
    data = [
        (
            chance.choice([1, 1, 1, 2, 3]),
            start + timedelta(minutes=chance.randrange(600)),
            chance.choice([-1, 1]),
        )
        for _ in range(900)
    ]
    data += [(4, start + timedelta(minutes=25 * n), (-1) ** (n + 1)) for n in range(41)]
    deltas = Counter()
    for key, timestamp, score in data:
        deltas[key, timestamp] += score
    balances, expected = Counter(), []
    for (key, timestamp), delta in sorted(deltas.items()):
        if balances[key] >= 0 > balances[key] + delta:
            expected.append((key, timestamp, None))
        elif balances[key] < 0 <= balances[key] + delta:
            expected[-1] = (*expected[-1][:2], timestamp)
        balances[key] += delta
    actions_df = create_literal_df(
        spark, {"key": "int", "time": "timestamp_ntz", "score": "int"}, data
    )
    assert (
        collect_sorted(find_negative_intervals(actions_df, ["key"], "time", "score"))
        == expected
    )


def test_fill_gaps_forward_fills_or_zero_fills_columns(spark):
    sparse_df = numbers(
        spark, "key step flow stock", [(1, 1, 5, 5), (1, 3, 2, 7), (2, 4, 1, 1)]
    )
    assert collect_sorted(
        fill_gaps(sparse_df, ["key"], "step", through=lit(4), zero=["flow"])
    ) == [
        (1, 1, 5, 5),
        (1, 2, 0, 5),
        (1, 3, 2, 7),
        (1, 4, 0, 7),
        (2, 4, 1, 1),
    ]


def test_distinct_steps_include_first_previous_and_next_step(spark):
    steps_df = numbers(
        spark, "key step", [(1, 7), (1, 2), (1, 7), (1, None), (1, 4), (2, None)]
    )
    assert collect_sorted(distinct_steps(steps_df, ["key"], "step")) == [
        (1, 2, 2, None, 4),
        (1, 4, 2, 2, 7),
        (1, 7, 2, 4, None),
    ]


def test_connected_components_of_long_chains_and_star_graph(spark, chance):
    nodes = chance.sample(range(-(10**12), 10**12), 900)
    groups = [nodes[:500], nodes[500:700], nodes[700:702], nodes[702:]]
    edges = [edge for group in groups[:3] for edge in pairwise(group)] + [
        (node, nodes[-1]) for node in groups[3]
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted(
        label_connected_components(numbers(spark, "a b", edges * 2))
    ):
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, groups)
    )


def make_basket_keys(spark, count: int):
    return spark.range(count).selectExpr("'shop' AS scope", "id AS basket")


def make_basket_items(spark, baskets):
    data = [
        ("shop", basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    return create_literal_df(
        spark, {"scope": "string", "basket": "bigint", "item": "string"}, data
    ).repartition(3)


@pytest.mark.parametrize("chunk_size", [1000, 6])
def test_top_cooccurring_items_are_exact_for_any_chunk_size(spark, chance, chunk_size):
    items = [f"item{n:03}" for n in range(120)]
    baskets = [chance.sample(items[20:60], chance.randint(1, 5)) for _ in range(150)]
    baskets += [chance.sample(items[:90], size) for size in (8, 8, 12, 20, 20, 70)] + [
        items,
        items[10:],
    ]
    baskets += [baskets[-5]] * 3 + [items]

    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    ranked = defaultdict(list)
    for (item, partner), pair_count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        ranked[item].append((partner, pair_count, item_counts[item]))
    expected = [
        (item, rank, *entry)
        for item in sorted(ranked)
        for rank, entry in enumerate(ranked[item][:3], 1)
    ]

    excluded_baskets = [items[30:33], items[:50]]
    basket_items_df = make_basket_items(
        spark, [basket + basket[:2] for basket in baskets] + excluded_baskets
    )
    result_df = top_cooccurring_items(
        basket_items_df, make_basket_keys(spark, len(baskets)), 3, chunk_size
    )
    assert (
        collect_sorted(result_df, "item", "place", "partner", "together", "held")
        == expected
    )


def test_top_cooccurring_items_avoids_pair_explosion_for_huge_basket(spark):
    huge_basket_df = spark.range(60_000).selectExpr(
        "'shop' AS scope", "0L AS basket", "format_string('%05d', id) AS item"
    )
    basket_items_df = huge_basket_df.unionByName(
        make_basket_items(spark, [[], ["00007", "59999"]])
    )
    result_df = top_cooccurring_items(
        basket_items_df, make_basket_keys(spark, 2), 3
    ).cache()
    assert result_df.count() == 3 * 60_000
    assert collect_sorted(
        result_df.filter("item IN ('00001', '59999')"),
        "item",
        "place",
        "partner",
        "together",
    ) == [
        *[("00001", 1, "00000", 1), ("00001", 2, "00002", 1), ("00001", 3, "00003", 1)],
        *[("59999", 1, "00007", 2), ("59999", 2, "00000", 1), ("59999", 3, "00001", 1)],
    ]
    result_df.unpersist()


def test_fingerprint_collisions_do_not_merge_distinct_large_baskets(spark, monkeypatch):
    monkeypatch.setattr("boxtally.operators.partners._fingerprint", lambda: lit(0))
    sizes = {"z": 520, "a": 69, "b": 69}
    shared, first_only, second_only = (
        [f"{prefix}{n:03}" for n in range(size)] for prefix, size in sizes.items()
    )
    result_df = top_cooccurring_items(
        make_basket_items(spark, [shared + first_only, shared + second_only]),
        make_basket_keys(spark, 2),
        1,
    )
    top_by_item = {
        item: rest
        for item, *rest in collect_sorted(result_df, "item", "partner", "together")
    }
    assert top_by_item.keys() == {*shared, *first_only, *second_only}
    assert (top_by_item["a068"], top_by_item["b068"], top_by_item["z519"]) == (
        ["a000", 1],
        ["b000", 1],
        ["z000", 2],
    )


@pytest.mark.parametrize(("words", "most"), [(1, 20_000), (256, 1200)])
def test_bloom_prefilter_has_no_false_negatives(spark, words, most):
    input_df = spark.range(-10_000, 10_000)
    filtered_df = bloom_prefilter(
        input_df, input_df.filter("id % 20 = 0"), ["id"], words
    )
    assert (
        filtered_df.filter("id % 20 = 0").count() == 1000
        and filtered_df.count() <= most
    )
