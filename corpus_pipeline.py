"""From raw documents to the token ids of a training mixture.

python corpus_pipeline.py <corpus folder> <new output folder>
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from boxtally.llm import corpus
from boxtally.llm.steps import checkpoint
from boxtally.session import build_session

STAGES = [
    ("quality_filter", corpus.keep_clean),
    ("exact_dedup", corpus.drop_exact_duplicates),
    ("near_dedup", corpus.drop_near_duplicates),
    ("source_mixing", corpus.mix_sources),
    ("byte_pair_encoding", corpus.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, checkpointing each stage's output to the shared directory."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
