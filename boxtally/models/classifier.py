"""Train, save and evaluate a probabilistic binary classifier."""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window, functions as F

from boxtally.folders import Folder, materialize
from boxtally.operators.frames import create_literal_df, stack
from boxtally.sinks.tables import publish

log = logging.getLogger(__name__)

HASHED_FEATURES = 2**12
SCORE_BINS = 10_000


def fit(
    examples: DataFrame, feature_cols: Sequence[str], outcome: str
) -> PipelineModel:
    """Fit a logistic regression. String features are categorical; numeric features are used as is.

    Duplicate examples are aggregated into one weighted row, so iteration cost does not grow with the raw row
    count. One null-feature example per class keeps the fit defined when the data is empty or has a single class.
    """
    weighted_examples = examples.groupBy(
        *feature_cols, F.col(outcome).cast("double").alias("label")
    ).count()
    prior = create_literal_df(
        examples.sparkSession,
        {"label": "double", "count": "bigint"},
        [(0.0, 1), (1.0, 1)],
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LogisticRegression(weightCol="count", regParam=0.005, tol=1e-5)
    return Pipeline(stages=[hasher, regression]).fit(
        materialize(stack([weighted_examples, prior]))
    )


def predict(model_path: str, df: DataFrame, score: str) -> DataFrame:
    """Load a saved model and add its positive-class probability as the column named by ``score``."""
    predictions = PipelineModel.load(model_path).transform(df)
    return predictions.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(score)
    )


def quality(scored: DataFrame, score: str, outcome: str) -> DataFrame:
    """Return one row of evaluation metrics: ``examples``, ``outcome_share``, ``mean_score`` and ROC ``auc``."""
    bins = scored.groupBy(F.floor(F.col(score) * SCORE_BINS).alias("bin")).agg(
        F.count_if(outcome).alias("hits"),
        F.count_if(~F.col(outcome)).alias("misses"),
        F.sum(score).alias("scores"),
    )
    # An unpartitioned window is safe here because there is only one row per bin.
    negatives_below = F.sum("misses").over(Window.orderBy("bin")) - F.col("misses") / 2
    return bins.withColumn("outranked", negatives_below).selectExpr(
        "coalesce(sum(hits + misses), 0) AS examples",
        "try_divide(sum(hits), sum(hits + misses)) AS outcome_share",
        "try_divide(sum(scores), sum(hits + misses)) AS mean_score",
        "try_divide(try_divide(sum(hits * outranked), sum(hits)), sum(misses)) AS auc",
    )


def train_and_score(
    train_df: DataFrame,
    holdout_df: DataFrame,
    feature_cols: Sequence[str],
    outcome: str,
    score: str,
    folder: str,
) -> DataFrame:
    """Fit and save a model, then return ``holdout_df`` scored with the saved model.

    Writes the model and the ``scores`` and ``quality`` tables to ``folder``. ``quality`` records the model path.
    """
    model_path = f"{folder}/{Folder(train_df.sparkSession, folder).new_name('model')}"
    fit(train_df, feature_cols, outcome).save(model_path)
    log.info("saved the model to %s", model_path)
    scored = publish(
        predict(model_path, holdout_df, score).drop(*feature_cols), f"{folder}/scores"
    )
    publish(
        quality(scored, score, outcome).withColumn("model_path", F.lit(model_path)),
        f"{folder}/quality",
    )
    return scored
