"""Many-to-one joins that are robust to skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from boxtally.operators.frames import stack

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size. Selective up to 30 million keys.
BLOOM_FILTER_WORDS = 1 << 22
# Adjacent words packed into each broadcast row. One row per word would take several times the filter's own size.
BLOOM_WORDS_PER_ROW = 32


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Perform ``df.join(lookup_df, join_keys, how)`` so that adaptive query execution can always split skewed keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. A join to an aggregate on the same key meets neither condition,
    so a key with a third of the rows would stay in one task. Null-safe equality hashes differently
    from grouping, which forces separate shuffles for the join.

    Null keys still never match. If the first key is often null, set ``spread_nulls_by`` to an ID
    column to salt those rows across partitions instead of sending them all to one.
    """
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in join_keys)
    right_keys = {key: f"lookup_{key}" for key in join_keys}
    left_keys = (
        [f"coalesce({join_keys[0]}, {spread_nulls_by})", *join_keys[1:]]
        if spread_nulls_by
        else join_keys
    )
    keys_match = " AND ".join(
        f"{left_key} <=> {right_key}"
        for left_key, right_key in zip(left_keys, right_keys.values(), strict=True)
    )
    right_df = lookup_df.filter(keys_not_null).withColumnsRenamed(right_keys)
    return df.join(right_df, F.expr(f"{keys_match} AND {keys_not_null}"), how).drop(
        *right_keys.values()
    )


def bloom_prefilter(
    df: DataFrame,
    keys_df: DataFrame,
    join_keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Drop most rows whose ``join_keys`` are not in ``keys_df`` before any shuffle. An exact join must follow.

    Each key in ``keys_df`` sets three bits in one word of a Bloom filter. Only non-zero words are broadcast,
    packed into rows with a bitmask of their positions, so even a full filter takes just over 40 MB.
    There are no false negatives. The false positive rate rises when the key count exceeds the filter's capacity.
    """
    key_hash = f"xxhash64({', '.join(join_keys)})"
    word_index = f"pmod({key_hash}, {num_words})"
    row_index = f"{word_index} DIV {BLOOM_WORDS_PER_ROW}"
    word_flag = f"shiftleft(1L, int({word_index} % {BLOOM_WORDS_PER_ROW}))"
    key_bits = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned({key_hash}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )

    word_aggs = ", ".join(
        f"bit_or(IF(flag = {1 << position}L, bits, 0L))"
        for position in range(BLOOM_WORDS_PER_ROW)
    )
    bloom_filter = (
        keys_df.selectExpr(
            f"{row_index} AS filter_row", f"{word_flag} AS flag", f"{key_bits} AS bits"
        )
        .groupBy("filter_row")
        .agg(
            F.bit_or("flag").alias("filter_mask"),
            F.expr(f"array_remove(array({word_aggs}), 0L) AS filter_words"),
        )
    )
    stored_word = f"get(filter_words, bit_count(filter_mask & ({word_flag} - 1)))"
    might_contain = f"{row_index} = filter_row AND filter_mask & {word_flag} != 0 AND ({key_bits}) & ~{stored_word} = 0"
    return df.join(F.broadcast(bloom_filter), F.expr(might_contain), "left_semi")


def forward_asof_join(
    left_df: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    since: str,
    at: str,
    strictly: bool = False,
) -> DataFrame:
    """Add to each left row the timestamp ``at`` of the earliest matching event at or after its ``since`` timestamp.

    ``left_df`` must have one row per key. ``strictly`` excludes equal timestamps. The timestamp is null if no
    event matches. Matches are partially aggregated, so a key's events never have to be shuffled to a single task.
    """
    time_condition = f"{at} {'>' if strictly else '>='} {since}"
    matches = lookup_join(events.select(*join_keys, at), left_df, join_keys).filter(
        time_condition
    )
    return stack([left_df, matches]).groupBy(*left_df.columns).agg(F.min(at).alias(at))
