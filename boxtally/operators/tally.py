"""Shared aggregation logic for plain, distinct and net counts.

A *fact* is a row with a ``weight`` and an optional ``subject``. Facts without a subject are summed
directly. Facts with one are first summed per subject, and each subject with a positive sum counts once.
This gives a distinct count when all weights are 1, and a net count when weights are signed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def count_contribution(balance: Column) -> Column:
    """Return the summed weight if ``subject`` is null; otherwise 1 if the sum is positive and 0 if not."""
    return F.when(F.isnull("subject"), balance).otherwise((balance > 0).cast("long"))


def tally(facts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count per key as ``value``. Both stages use partial aggregation before the shuffle."""
    if "subject" not in facts_df.columns:
        return facts_df.groupBy(*keys).agg(F.sum("weight").alias("value"))
    balances_df = facts_df.groupBy(*keys, "subject").agg(
        F.sum("weight").alias("weight")
    )
    return balances_df.groupBy(*keys).agg(
        F.sum(count_contribution(F.col("weight"))).alias("value")
    )


def running_count(facts_df: DataFrame, keys: Sequence[str], step_col: str) -> DataFrame:
    """Return the cumulative count per key as ``value``, at each step that has a fact.

    Facts are not duplicated for later steps: each subject contributes a delta only when it enters or leaves
    the count. Steps are calendar units, and each window partition holds at most one row per step.
    """
    if "subject" not in facts_df.columns:
        facts_df = facts_df.withColumn("subject", F.lit(None).cast("string"))
    step_weights_df = facts_df.groupBy(*keys, "subject", step_col).agg(
        F.sum("weight").alias("weight")
    )
    balances_df = step_weights_df.withColumn(
        "balance",
        F.sum("weight").over(Window.partitionBy("subject", *keys).orderBy(step_col)),
    )
    delta = count_contribution(F.col("balance")) - count_contribution(
        F.col("balance") - F.col("weight")
    )
    deltas_df = balances_df.groupBy(*keys, step_col).agg(F.sum(delta).alias("change"))
    return deltas_df.select(
        *keys,
        step_col,
        F.sum("change").over(Window.partitionBy(*keys).orderBy(step_col)).alias("value")
    )
