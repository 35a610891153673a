"""Ordered per-key operations: running totals, interval detection, gap filling and top-N."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: str,
    totals: Mapping[str, str],
) -> DataFrame:
    """Add running totals per key without moving all of a key's rows into one window partition.

    ``totals`` maps each output column to the non-null column it sums. Rows are ordered by ``block``, which
    is added as a column, and then by ``order``, which must have no ties. Totals are computed within each
    block, then offset by the sum of the preceding blocks, taken from their last rows. A window partition
    therefore holds either one block or one row per block.
    """
    rows = rows.withColumn("block", block)
    block_window = Window.partitionBy(*keys, "block")
    ordered_block_window = block_window.orderBy(order)
    # Only the last rows of a key's blocks share a partition. All other rows stay partitioned by block.
    block_end_window = Window.partitionBy(
        *keys, F.when(~F.col("ends_block"), F.col("block"))
    ).orderBy("block")

    block_totals = {
        total: F.sum(value).over(ordered_block_window)
        for total, value in totals.items()
    }
    block_offsets = {
        f"{total}_carried": F.when(
            F.col("ends_block"), F.sum(total).over(block_end_window) - F.col(total)
        )
        for total in totals
    }
    final_totals = {
        total: F.col(total) + F.max(f"{total}_carried").over(block_window)
        for total in totals
    }
    return (
        rows.withColumns(
            {
                **block_totals,
                "ends_block": F.lead("block").over(ordered_block_window).isNull(),
            }
        )
        .withColumns(block_offsets)
        .withColumns(final_totals)
        .drop("ends_block", *block_offsets)
    )


def hour_block(time_col: str) -> Column:
    """Return an hourly bucket to use as the ``running_totals`` block when rows are unique per key and timestamp."""
    return F.unix_date(F.to_date(time_col)).cast("long") * 24 + F.hour(time_col)


def find_negative_intervals(
    rows: DataFrame, keys: Sequence[str], time_col: str, score_col: str
) -> DataFrame:
    """Return the intervals in which a key's running score is negative, as ``started_at`` and ``ended_at``.

    Rows with the same timestamp are summed first, and an open interval has a null ``ended_at``. Starts and
    ends alternate, so they are paired within each hour; only the unmatched ones, at most two per hour, are
    paired across the whole key.
    """
    deltas_df = rows.groupBy(*keys, time_col).agg(F.sum(score_col).alias("step"))
    balances_df = running_totals(
        deltas_df, keys, hour_block(time_col), time_col, {"balance": "step"}
    )
    crossings_df = balances_df.filter(
        "(balance < 0) != (balance - step < 0)"
    ).withColumn("starts", F.expr("balance < 0"))

    block_window = Window.partitionBy(*keys, "block").orderBy(time_col)
    paired_time = F.when(
        F.col("starts"), F.lead(time_col).over(block_window)
    ).otherwise(F.lag(time_col).over(block_window))
    return (
        crossings_df.withColumn(
            "paired_in", F.when(paired_time.isNotNull(), F.col("block"))
        )
        .withColumn(
            "ended_at",
            F.lead(time_col).over(
                Window.partitionBy(*keys, "paired_in").orderBy(time_col)
            ),
        )
        .filter("starts")
        .select(*keys, F.col(time_col).alias("started_at"), "ended_at")
    )


def fill_gaps(
    rows: DataFrame,
    keys: Sequence[str],
    step_col: str,
    through: Column,
    zero: Sequence[str] = (),
) -> DataFrame:
    """Repeat each row for the days (or whole numbers) missing after it, up to ``through``.

    ``rows`` has one row per key and step, none after ``through``. Columns in ``zero`` are 0 in the added
    rows; the others keep their last value.
    """
    last_step = F.coalesce(
        F.lead(step_col).over(Window.partitionBy(*keys).orderBy(step_col)) - 1, through
    )
    filled_df = rows.withColumn("last_step", last_step).select(
        "*",
        F.posexplode(F.sequence(step_col, "last_step")).alias(
            "steps_after", "filled_step"
        ),
    )
    zero_filled_cols = {
        column: F.expr(f"IF(steps_after = 0, {column}, 0)") for column in zero
    }
    return filled_df.withColumns(
        {step_col: F.col("filled_step"), **zero_filled_cols}
    ).select(*rows.columns)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked in ``place``. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def distinct_steps(rows: DataFrame, keys: Sequence[str], step_col: str) -> DataFrame:
    """Return one row per key and step, with the key's ``first_step``, ``previous_step`` and ``next_step``.

    Steps are calendar units, so each key has few distinct steps regardless of its row count. Using
    ``collect_set`` takes one shuffle, whereas deduplicating and then applying a window would take two.
    """
    steps_df = rows.groupBy(*keys).agg(
        F.sort_array(F.collect_set(step_col)).alias("steps")
    )
    return steps_df.selectExpr(
        "*", f"posexplode(steps) AS (position, {step_col})"
    ).selectExpr(
        *keys,
        step_col,
        "steps[0] AS first_step",
        "get(steps, position - 1) AS previous_step",
        "get(steps, position + 1) AS next_step",
    )
