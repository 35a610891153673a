"""Reports and pipeline stages that apply the operators to a corpus directory with our standard settings.

The directory has ``<table>.parquet`` for ``documents``, ``labels``, ``embeddings``, ``pages`` and ``conversations``.
Reports take ``(spark, corpus_dir)``. Stages take ``(spark, docs, corpus_dir)`` and can be chained.
"""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from boxtally.llm.arrays import build_binary_array, counts_to_offsets
from boxtally.llm.byte_pairs import BytePairCodec
from boxtally.llm.exact_duplicates import find_exact_duplicates
from boxtally.llm.licenses import scan_licenses
from boxtally.llm.main_text import extract_main_text
from boxtally.llm.mixing import Dimension, Mixture, infer_topic, word_count
from boxtally.llm.near_duplicates import cluster_near_duplicates
from boxtally.llm.quality import OrdinalModel, fit_ordinal, is_selected
from boxtally.llm.steps import checkpoint, sanitize_text
from boxtally.llm.substrings import remove_repeats
from boxtally.llm.threads import render_chats, thread_messages
from boxtally.llm.vector_search import build_index, quantize

RANKS_FILE = "byte_bpe_50k.tiktoken"
JUNK, TOXIC, CLEAN = 0, 1, 2
# Documents have no topic column, so it is inferred from these substrings. Text with no match is "general".
TOPIC_MARKERS = {
    "legal": ("License", "rights reserved"),
    "technical": ("=", "://"),
    "contact": ("@",),
}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def quality_model(spark: SparkSession, corpus_dir: str) -> OrdinalModel:
    """Fit an ordinal model of junk < toxic < clean, skipping labels whose grade is undetermined due to nulls."""
    grade = f"CASE WHEN quality = 0 THEN {JUNK} WHEN toxic = 1 THEN {TOXIC} WHEN quality > toxic THEN {CLEAN} END"
    labels = read_table(spark, corpus_dir, "labels").selectExpr(
        "doc_id", f"{grade} AS grade"
    )
    return fit_ordinal(read_table(spark, corpus_dir, "documents"), labels)


def training_mixture() -> Mixture:
    """Build a mixture of half of all words, nearly balancing sources and mildly boosting rare languages and topics."""
    dimensions = {
        "source": Dimension("source", smoothing=0.3),
        "lang": Dimension("lang", smoothing=0.8),
        "topic": Dimension(infer_topic("text", TOPIC_MARKERS), smoothing=0.95),
    }
    return Mixture(dimensions, word_count("text"), token_share=0.5)


def byte_pair_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the BPE codec from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return BytePairCodec(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANKS_FILE}"
    )


def license_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the coverage and spans of each match."""
    scanned = scan_licenses(read_table(spark, corpus_dir, "documents"))
    return scanned.select(
        "doc_id",
        F.array_sort(F.array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def near_duplicate_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, corpus_dir, "documents"))


def repeated_passage_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's count of words that duplicate an earlier passage, and a hash of the remaining text."""
    deduplicated = remove_repeats(read_table(spark, corpus_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def token_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token IDs and decoded bytes."""
    round_trip = byte_pair_codec(spark, tokenizer_dir).round_trip("text").alias("trip")
    encoded = (
        read_table(spark, corpus_dir, "documents")
        .select("doc_id", round_trip)
        .select("doc_id", "trip.*")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _hash_token_ids("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _hash_token_ids(ids_col: str) -> Column:
    def hash_rows(rows: pa.Array) -> pa.Array:
        packed = build_binary_array(
            rows.flatten().to_numpy().astype("<u4"),
            4 * counts_to_offsets(rows.value_lengths().to_numpy()),
        )
        return pa.array(
            [hashlib.sha256(row).hexdigest() for row in packed.to_pylist()], pa.string()
        )

    return F.arrow_udf(hash_rows, "string")(ids_col)


def nearest_embeddings(
    spark: SparkSession, corpus_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for each one whose ID is a multiple of ``query_every``."""
    vectors = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % query_every == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return build_index(vectors).search(queries, k)


def exact_duplicate_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document with the ID of its retained copy and a hash of its text."""
    docs = read_table(spark, corpus_dir, "documents")
    digests = docs.selectExpr("doc_id", "sha2(coalesce(text, ''), 256) AS text_sha256")
    return find_exact_duplicates(docs).join(digests, "doc_id")


def quality_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and whether it is kept."""
    assessment = (
        quality_model(spark, corpus_dir).assess("text", CLEAN).alias("assessment")
    )
    scored = read_table(spark, corpus_dir, "documents").select("doc_id", assessment)
    return scored.select(
        "doc_id", "assessment.*", is_selected(F.col("assessment")).alias("kept")
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's main text, with counts of removed blocks by reason."""
    extracted = extract_main_text(read_table(spark, corpus_dir, "pages"))
    length = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", length, "n_blocks", "n_repeated", "n_marked"
    )


def mixture_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's source, language, topic, calibrated sampling probability and whether it is sampled."""
    decisions = training_mixture().draw(read_table(spark, corpus_dir, "documents"))
    return decisions.select(
        "doc.doc_id", "cell.*", "n_tokens", "probability", "sampled"
    )


def chat_transcripts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each conversation in reply order with quoted text removed, as messages and as a single transcript."""
    return render_chats(thread_messages(read_table(spark, corpus_dir, "conversations")))


def keep_clean(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep rows with at least a 0.5 probability of being clean, according to a model fit on the corpus labels.

    Only the full text is scored: null is treated as empty, and duplicate rows are kept or dropped together. All
    columns are preserved, and empty input yields an empty result.
    """
    return quality_model(spark, corpus_dir).select(docs, CLEAN)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Deduplicate rows by their full text, keeping the largest ID. Null text is treated as empty.

    Duplicate rows collapse to one, and rows with a null ID are dropped. All columns are preserved, and empty
    input yields an empty result.
    """
    return _filter_kept_docs(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Null and blank texts form one cluster.

    Duplicate rows collapse to one, and rows with a null ID are dropped. All columns are preserved, and empty
    input yields an empty result.
    """
    return _filter_kept_docs(docs, cluster_near_duplicates(docs))


def _filter_kept_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply keep/drop decisions by ID. Only rows with a duplicate ID need to be grouped for deduplication."""
    docs = docs.filter("doc_id IS NOT NULL")
    dropped_ids = checkpoint(decisions.filter("NOT kept").select("doc_id"))
    dup_ids = checkpoint(
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id")
        .subtract(dropped_ids)
    )
    excluded_ids = dropped_ids.union(dup_ids)
    unique_docs = docs.join(
        excluded_ids, docs.doc_id == excluded_ids.doc_id, "left_anti"
    )
    if dup_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(dup_ids, docs.doc_id == dup_ids.doc_id, "left_semi").dropDuplicates(
            ["doc_id"]
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Sample rows for the training mixture, based on the word counts of their full texts.

    A null source or language is its own category, null text has no words, and duplicate rows are kept or dropped
    together. All columns are preserved, and empty input yields an empty result.
    """
    return training_mixture().sample(docs)


def tokenize(
    spark: SparkSession,
    docs: DataFrame,
    corpus_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize rows, returning ``doc_id``, ``lang``, ``source``, ``token_ids``, ``n_tokens`` and ``decodes_back``.

    Texts are not truncated, and null or empty text has no tokens. Every input row yields an output row, including
    duplicates and rows with nulls. Other columns are dropped, and empty input yields an empty result.
    """
    round_trip = byte_pair_codec(spark, tokenizer_dir).round_trip("text").alias("trip")
    return docs.select(
        "doc_id", "lang", "source", sanitize_text("text").alias("text"), round_trip
    ).selectExpr(
        "doc_id",
        "lang",
        "source",
        "trip.ids AS token_ids",
        "bigint(size(trip.ids)) AS n_tokens",
        "trip.decoded = binary(text) AS decodes_back",
    )
