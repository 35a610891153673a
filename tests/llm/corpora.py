"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally.llm.steps import arrow_schema

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """seed start block key bucket slot page digest weight leader node cell rate doc probability sampled kept
    keep_id class_id count grade slots pivot distance host shard blocks position parent matches token_ids""".split()


def make_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    schema = arrow_schema(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    extra_columns = {
        name: F.lit("other") for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def random_words(
    rng: random.Random, num_words: int, vocabulary: int = 100_000
) -> list[str]:
    """Generate random words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    edit_indices = set(rng.sample(range(len(words)), num_edits))
    return [
        f"e{rng.randrange(10**9)}" if index in edit_indices else word
        for index, word in enumerate(words)
    ]
