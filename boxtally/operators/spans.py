"""Operations on spans: rows valid from the date ``since`` (inclusive) to the date ``until`` (exclusive).

Rows are pre-aggregated before the shuffle by key, so window size scales with the number of days rather than
with a hot key's row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from boxtally.operators.frames import stack
from boxtally.operators.joins import lookup_join

OPEN_END_DATE = "DATE '9999-12-31'"

# A key's versions up to this number are too few to skew a task, so they skip pre-aggregation.
SMALL_KEY_MAX_VERSIONS = 1000


def _with_span_end(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    next_start = F.lead("since").over(Window.partitionBy(*keys).orderBy("since"))
    return df.withColumn("until", F.coalesce(next_start, F.expr(OPEN_END_DATE)))


def _any_nonzero(amount_cols: Sequence[str]) -> str:
    return " OR ".join(f"bigint({column}) != 0" for column in amount_cols)


def build_version_spans(
    change_log_df: DataFrame, key: str, arrival_day: Column
) -> DataFrame:
    """Convert a change log into spans covering the days on which each version was the highest at end of day.

    Deletes produce no row, nor do versions that arrive after a higher one. The log is shuffled once, by key.
    Only versions beyond ``SMALL_KEY_MAX_VERSIONS`` take an earlier shuffle, which keeps one per key and day.
    """
    value_cols = [
        column
        for column in change_log_df.columns
        if column not in (key, "version", "changed_at")
    ]
    dated_df = change_log_df.select(
        key, arrival_day.alias("since"), "version", *value_cols
    )
    is_low_version = F.col("version").between(0, SMALL_KEY_MAX_VERSIONS)
    overflow_df = dated_df.filter(~is_low_version | F.isnull("version"))
    daily_latest_df = overflow_df.groupBy(key, "since").agg(
        F.max(F.struct("version", *value_cols)).alias("row")
    )
    versions_df = stack(
        [dated_df.filter(is_low_version), daily_latest_df.select(key, "since", "row.*")]
    )

    # Sort each day's highest version first so that the day's other versions are filtered out.
    window = Window.partitionBy(key).orderBy(
        "since", *map(F.desc, ("version", *value_cols))
    )
    running_max_df = versions_df.withColumn(
        "highest",
        F.max("version").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    effective_df = running_max_df.filter("highest IS NULL OR version > highest")
    return (
        _with_span_end(effective_df, [key])
        .filter("NOT is_deleted")
        .select(key, "since", "until", "version", *value_cols)
    )


def join_overlapping_spans(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join spans on ``keys`` and clip them to their overlap. ``right_df`` must have at most one span per key and day."""
    renamed_right_df = right_df.withColumnsRenamed(
        {"since": "their_since", "until": "their_until"}
    )
    overlap_bounds = {
        "since": F.greatest("since", "their_since"),
        "until": F.least("until", "their_until"),
    }
    joined_df = lookup_join(left_df, renamed_right_df, keys).withColumns(overlap_bounds)
    return joined_df.filter("since < until").drop("their_since", "their_until")


def sums_over_time(
    spans_df: DataFrame, keys: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    """Return consecutive spans per key, summing each amount over the rows valid in that span. Nulls count as 0.

    A new span starts whenever a sum changes. Rows and days that change no sum are dropped before the next shuffle.
    """
    nonzero_df = spans_df.filter(_any_nonzero(amount_cols))
    boundaries_df = nonzero_df.selectExpr(
        *keys, *amount_cols, "stack(2, since, 1L, until, -1L) AS (since, sign)"
    )
    delta_exprs = [
        F.expr(f"sum(sign * coalesce(bigint({column}), 0)) AS {column}")
        for column in amount_cols
    ]
    deltas_df = (
        boundaries_df.filter(f"since < {OPEN_END_DATE}")
        .groupBy(*keys, "since")
        .agg(*delta_exprs)
        .filter(_any_nonzero(amount_cols))
    )
    window = Window.partitionBy(*keys).orderBy("since")
    return _with_span_end(
        deltas_df.withColumns(
            {column: F.sum(column).over(window) for column in amount_cols}
        ),
        keys,
    )


def minima_over_time(
    spans_df: DataFrame,
    keys: Sequence[str],
    value_exprs: Mapping[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Return spans per key with the minimum of each value over the rows valid in that span.

    A row is split only at the span boundaries of its own key. Rows with identical spans are pre-aggregated.
    A single shuffle by key is then used both to find the boundaries and to compute the minima between them.
    Splitting multiplies the rows after that shuffle, so set ``num_partitions`` for large tables: otherwise
    adaptive query execution coalesces partitions based on their size before the split.
    """
    min_exprs = [F.min(name).alias(name) for name in value_exprs]
    non_null_keys_df = spans_df.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    )
    aggregated_df = (
        non_null_keys_df.withColumns(dict(value_exprs))
        .groupBy(*keys, "since", "until")
        .agg(*min_exprs)
    )
    partitioned_df = (
        aggregated_df.repartition(num_partitions, *keys)
        if num_partitions
        else aggregated_df
    )
    starts, ends = (
        F.collect_set(boundary).over(Window.partitionBy(*keys))
        for boundary in ("since", "until")
    )
    split_spans_df = (
        partitioned_df.withColumn("cuts", F.sort_array(F.array_union(starts, ends)))
        .withColumn("cuts", F.expr("filter(cuts, day -> day BETWEEN since AND until)"))
        .selectExpr(
            *keys,
            *value_exprs,
            "inline(arrays_zip(cuts, slice(cuts, 2, size(cuts)))) AS (since, until)",
        )
    )
    return (
        split_spans_df.filter("until IS NOT NULL")
        .groupBy(*keys, "since", "until")
        .agg(*min_exprs)
    )
