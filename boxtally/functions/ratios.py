"""Ratio expressions for the dashboards: percentage change, target attainment and share of total."""

from pyspark.sql import Column, Window, functions as F


def change_columns(value_col: str, previous_col: str) -> dict[str, Column]:
    """Build ``change_pct`` (rounded half up, then unsigned) and ``direction``; both null if the previous value is 0."""
    current = F.col(value_col)
    previous = F.col(previous_col)
    percent = F.try_divide(current - previous, previous) * 100
    floored = F.floor(percent)
    return {
        "change_pct": F.abs(
            F.when(percent - floored >= 0.5, floored + 1).otherwise(floored)
        ),
        "direction": F.when(
            previous != 0, F.when(current > previous, "up").otherwise("down")
        ),
    }


def attainment(value_col: str, target_col: str) -> Column:
    """Return a value as a fraction of its target, clamped to [0, 1]; null unless the target is positive."""
    return F.when(
        F.col(target_col) > 0,
        F.greatest(
            F.lit(0.0), F.least(F.lit(1.0), F.try_divide(value_col, target_col))
        ),
    )


def share_of_total(count_col: str, *group_cols: str) -> Column:
    """Return a count as a fraction of its group's total. Intended for rows that are already aggregated."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))
