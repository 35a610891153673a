import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from boxtally.llm import corpus
from boxtally.llm.quality import OrdinalModel, fit_ordinal
from tests.compare import collect_sorted
from tests.llm.corpora import documents, make_df, random_words


def test_predicts_held_out_grades_on_sample_corpus(spark, data_dir):
    docs, labels = (
        corpus.read_table(spark, data_dir / "sf0.1", name)
        for name in ("documents", "labels")
    )
    ratings = labels.selectExpr("doc_id", "IF(quality = 0, 0, 2 - toxic) AS grade")
    model = fit_ordinal(docs, ratings.filter("doc_id % 2 = 0"))
    held_out = docs.join(ratings.filter("doc_id % 2 = 1"), "doc_id").withColumn(
        "a", model.assess("text", corpus.CLEAN)
    )
    summary = held_out.groupBy("grade").agg(
        avg("a.expected_grade"), expr("avg(int(a.tail_probability >= 0.5))")
    )
    _, expected_grades, pass_rates = zip(*collect_sorted(summary), strict=True)
    assert expected_grades == pytest.approx((0, 1, 2), abs=0.1)
    assert pass_rates[0] < 0.03 and pass_rates[1] < 0.03 and pass_rates[2] > 0.995


def test_five_grade_ordinal_model_predicts_after_save_and_load(spark, chance, output):
    grades = [chance.choice([1, 2, 3, 4, 5]) for _ in range(900)]
    texts = [
        " ".join(
            ["fine"] * 3 * grade + ["poor"] * 3 * (5 - grade) + random_words(chance, 40)
        )
        for grade in grades
    ]
    docs = documents(spark, texts)
    dirty_ratings = [(0, 5), (1, None), (None, 1), (9999, 1)]
    fit_ordinal(
        docs,
        make_df(
            spark,
            "doc_id bigint, grade int",
            [*enumerate(grades[:600]), *dirty_ratings],
        ),
    ).save(spark, output)
    model = OrdinalModel.load(spark, output)
    assert (
        model.grades.tolist() == [1, 2, 3, 4, 5]
        and (np.diff(model.thresholds) > 0).all()
    )

    predictions = [
        result
        for _, result in collect_sorted(docs.select("doc_id", model.assess("text", 4)))
    ][600:]
    assert (
        np.mean(
            np.abs(
                [result.expected_grade for result in predictions]
                - np.array(grades[600:])
            )
        )
        < 0.3
    )
    assert (
        np.mean(
            [
                (result.tail_probability >= 0.5) == (g >= 4)
                for result, g in zip(predictions, grades[600:])
            ]
        )
        > 0.95
    )

    best_text = texts[grades.index(5)]
    edge_case_docs = documents(
        spark, [None, "", best_text, best_text, f"{best_text} " * 20_000, "poor " * 9]
    )
    (_, null_result), (_, empty_result), *_ = collect_sorted(
        edge_case_docs.select("doc_id", model.assess("text", 4))
    )
    assert null_result == empty_result and 1 <= null_result.expected_grade <= 5
    selected = model.select(edge_case_docs.filter("doc_id > 1"), 4)
    assert selected.columns == edge_case_docs.columns and collect_sorted(
        selected, "doc_id"
    ) == [(2,), (3,), (4,)]


@pytest.mark.parametrize("bound", [{"max_rows": 1}, {"max_features": 3}])
def test_training_sample_is_capped_and_single_grade_model_predicts_constant(
    spark, bound
):
    docs = documents(spark, ["a", "b", "c"])
    model = fit_ordinal(
        docs,
        make_df(spark, "doc_id bigint, grade int", [(0, 1), (1, 2), (2, 3)]),
        **bound,
    )
    (grade,) = model.grades
    assert collect_sorted(docs.select(model.assess("text", grade)).distinct()) == [
        ((grade, 1.0),)
    ]


def test_model_fit_without_ratings_keeps_all_documents(spark):
    model = fit_ordinal(
        documents(spark, []), make_df(spark, "doc_id bigint, grade int", [])
    )
    assert model.select(documents(spark, ["a", None]), 1).count() == 2
    assert model.select(documents(spark, []), 1).count() == 0
