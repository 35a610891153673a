import re

import pytest
from pyspark.sql.functions import col, expr, lit

from boxtally.llm import corpus
from boxtally.llm.mixing import Dimension, Mixture, infer_topic, word_count
from tests.compare import collect_sorted
from tests.llm.corpora import make_df

COLUMNS = "doc_id bigint, text string, lang string, source string"


def compute_shares(df, group_col: str, tokens_expr: str) -> dict:
    totals = dict(df.groupBy(group_col).agg(expr(f"sum({tokens_expr})")).collect())
    return {name: total / sum(totals.values()) for name, total in totals.items()}


def test_sample_matches_three_correlated_target_marginals(spark):
    docs = spark.range(120_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "IF(id % 7 < 3 OR id % 10 < 2, 'en', 'fr') AS lang",
        "IF(id % 3 = 0 OR id % 7 = 0, 'law', 'art') AS topic",
        "20 + id % 13 * 10 AS size",
    )
    source_shares = {"web": 0.3, "books": 0.5, None: 0.2}
    lang_shares = {"en": 0.7, "fr": 0.3}
    dimensions = {
        "source": Dimension("source", {**source_shares, "absent": 5}),
        "lang": Dimension("lang", lang_shares),
        "topic": Dimension("topic", smoothing=0),
    }
    result = Mixture(dimensions, col("size"), token_share=0.3).draw(docs)
    for name, targets in {
        "source": source_shares,
        "lang": lang_shares,
        "topic": {"law": 0.5, "art": 0.5},
    }.items():
        assert compute_shares(
            result, f"cell.{name}", "n_tokens * probability"
        ) == pytest.approx(targets, abs=1e-3)
        assert compute_shares(
            result.where("sampled"), f"cell.{name}", "n_tokens"
        ) == pytest.approx(targets, abs=0.01)
    assert compute_shares(result, "sampled", "n_tokens")[True] == pytest.approx(
        0.3, abs=0.01
    )


def test_undersized_source_is_fully_sampled_and_unlisted_source_is_excluded(spark):
    docs = spark.range(1000).selectExpr(
        "id AS doc_id", "IF(id < 50, 'rare', IF(id < 900, 'web', 'spam')) AS source"
    )
    cells = Mixture(
        {"source": Dimension("source", {"rare": 1, "web": 1})}, lit(1)
    ).calibrate(docs)
    assert dict(collect_sorted(cells, "cell.source", "probability")) == pytest.approx(
        {"rare": 1, "web": 250 / 850, "spam": 0}
    )


def test_preserves_columns_and_samples_duplicate_rows_together(spark):
    texts = [None, "", "one", "a License " * 100_000]
    rows = [
        (n, texts[n % 3], [None, "en"][n % 2], [None, "web"][n % 5 > 0])
        for n in range(200)
    ]
    docs = make_df(spark, COLUMNS, [*rows, *rows, (None, texts[3], "en", "web")])
    sample = corpus.training_mixture().sample(docs)
    assert sample.columns == docs.columns
    counts = [
        count
        for doc_id, count in collect_sorted(sample.groupBy("doc_id").count())
        if doc_id is not None
    ]
    assert set(counts) == {2}
    assert not re.search(
        "Python|Arrow|Pandas", sample._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_empty_and_zero_token_input(spark):
    assert corpus.training_mixture().sample(make_df(spark, COLUMNS, [])).count() == 0
    result = corpus.training_mixture().draw(
        make_df(spark, COLUMNS, [(1, None, None, None)])
    )
    assert collect_sorted(result, "n_tokens", "probability") == [(0, 0.5)]


def test_counts_words_and_infers_topics(spark):
    texts = make_df(
        spark, "text string", [(None,), (" a\tb\n\nc ",), ("x=1 by law",), ("x=1",)]
    )
    result = texts.select(
        word_count("text"),
        infer_topic("text", {"law": ["law", "court"], "code": ["="]}),
    )
    assert collect_sorted(result) == [
        (0, "general"),
        (1, "code"),
        (3, "general"),
        (3, "law"),
    ]
