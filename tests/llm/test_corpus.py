"""Test corpus reports against their SQL definitions, and the pipeline stages end to end."""

import duckdb
import pytest

from boxtally.definitions import get_definition_sql
from boxtally.llm import corpus
from boxtally.llm.licenses import scan_licenses
from boxtally.llm.steps import checkpoint
from boxtally.llm.substrings import remove_repeats
from tests.compare import collect_sorted
from tests.llm.corpora import replace_random_words, make_df, random_words

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FILTERS = (
    corpus.keep_clean,
    corpus.drop_exact_duplicates,
    corpus.drop_near_duplicates,
    corpus.mix_sources,
)


@pytest.mark.parametrize(
    "report",
    [
        corpus.exact_duplicate_report,
        corpus.repeated_passage_report,
        corpus.nearest_embeddings,
    ],
)
def test_report_matches_sql_definition(spark, data_dir, report):
    corpus_dir = data_dir / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(str(corpus_dir / f"{table}.parquet")).create_view(
                table
            )
        expected = connection.sql(get_definition_sql(report.__name__))
        assert collect_sorted(
            report(spark, str(corpus_dir)), *expected.columns
        ) == sorted(expected.fetchall())


def test_each_stage_processes_previous_stage_output(spark, data_dir, chance):
    corpus_dir = str(data_dir / "sf0.01")
    labelled = corpus.read_table(spark, corpus_dir, "documents").join(
        corpus.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    candidates = labelled.filter("lang = 'en' AND n_chars > 1500").orderBy("doc_id")
    clean, low_quality, toxic = (
        candidates.filter(condition).first().text
        for condition in ("quality > toxic", "quality = 0", "toxic = 1")
    )
    words = clean.split()
    texts = [
        low_quality,
        toxic,
        clean,
        clean,
        " ".join(replace_random_words(chance, words, 2)),
    ]
    texts += [" ".join(chance.sample(words, len(words))) for _ in range(40)]
    texts += [" ".join(chance.choices(words, k=50_000))]
    rows = [
        (doc_id, text, ["en", None][doc_id % 2], None, None)
        for doc_id, text in enumerate(texts)
    ]
    docs = make_df(spark, COLUMNS, [*rows, rows[7]])

    expected_schema, ids_by_stage = docs.dtypes, []
    for stage in FILTERS:
        docs = checkpoint(stage(spark, docs, corpus_dir))
        assert docs.dtypes == expected_schema
        ids_by_stage.append([doc_id for (doc_id,) in collect_sorted(docs, "doc_id")])
    assert ids_by_stage[:3] == [
        sorted([*range(2, 46), 7]),
        list(range(3, 46)),
        [3, *range(5, 46)],
    ]
    assert set() < set(ids_by_stage[3]) < set(ids_by_stage[2])

    decoded = corpus.byte_pair_codec(spark).decode("token_ids")
    tokens = corpus.tokenize(spark, docs, corpus_dir).select(
        "doc_id", decoded, "decodes_back"
    )
    assert collect_sorted(tokens) == [
        (doc_id, texts[doc_id].encode(), True) for doc_id in ids_by_stage[3]
    ]


@pytest.mark.parametrize("stage", [*FILTERS, corpus.tokenize])
def test_stage_handles_nulls_and_empty_input(spark, data_dir, stage):
    corpus_dir = str(data_dir / "sf0.001")
    assert stage(spark, make_df(spark, COLUMNS, []), corpus_dir).count() == 0
    null_docs = make_df(
        spark,
        COLUMNS,
        [(None,) * 5, (1, None, None, None, None), (2, "", None, None, None)],
    )
    expected_ids = {
        corpus.drop_exact_duplicates: {2},
        corpus.drop_near_duplicates: {1},
        corpus.tokenize: {None, 1, 2},
    }
    actual_ids = {
        doc_id
        for (doc_id,) in collect_sorted(stage(spark, null_docs, corpus_dir), "doc_id")
    }
    assert (
        actual_ids == expected_ids[stage]
        if stage in expected_ids
        else actual_ids <= {None, 1, 2}
    )


def test_handles_invalid_utf8_and_duplicate_doc_ids(spark, chance):
    words = random_words(chance, 300)
    rows = [
        (doc_id, " ".join(text), None, None, None)
        for doc_id in (1, 2)
        for text in (words, words[250:])
    ]
    # Each text is deliberately corrupted: it ends in the first byte of a three-byte character.
    docs = make_df(spark, COLUMNS, rows).selectExpr(
        "doc_id", "lang", "source", "text || string(x'E2') AS text"
    )
    assert collect_sorted(remove_repeats(docs), "doc_id", "n_words") == [
        (1, 50),
        (1, 300),
        (2, 50),
        (2, 300),
    ]
    assert collect_sorted(scan_licenses(docs), "matches") == [([],)] * 4
    assert (
        collect_sorted(corpus.tokenize(spark, docs, ""), "decodes_back")
        == [(True,)] * 4
    )
