"""Predict which new waitlist joiners are likely to subscribe, so that they can be invited first."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally.folders import materialize, resolve_output_folder
from boxtally.functions.clock import timestamp_ntz_lit
from boxtally.functions.periods import month_start
from boxtally.models.classifier import train_and_score
from boxtally.reports.waitlists import CONVERSION_DAYS, joiner_outcomes
from boxtally.rules import DEFAULT_AS_OF
from boxtally.sources.shop import Shop

# The only features available at the time of a joiner's first sign-up.
FEATURES = {
    "waitlist": "segment",
    "domain": "regexp_extract(email, '@([^@]*)$')",
    "hour": "CAST(hour(joined_at) AS string)",
    "weekday": "CAST(weekday(joined_at) AS string)",
}


def waitlist_conversion_score(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    month: date = month_start(DEFAULT_AS_OF, -2),
) -> DataFrame:
    """Return the predicted ``score`` and actual ``converted`` label of everyone who first joined in ``month``.

    The model is trained only on joiners whose 30-day conversion window had closed by the start of that month.
    """
    start_date = month_start(month)
    end_date = month_start(month, 1)
    joined_at = F.col("joined_at")
    joiners = joiner_outcomes(Shop(spark, source_dir)).filter(
        joined_at < timestamp_ntz_lit(end_date)
    )
    examples = materialize(joiners).withColumns(
        {name: F.expr(feature_expr) for name, feature_expr in FEATURES.items()}
    )
    scored = train_and_score(
        examples.filter(
            joined_at <= timestamp_ntz_lit(start_date - timedelta(days=CONVERSION_DAYS))
        ),
        examples.filter(joined_at >= timestamp_ntz_lit(start_date)),
        list(FEATURES),
        outcome="converted",
        score="score",
        folder=f"{resolve_output_folder(spark, output_dir)}/waitlist_score",
    )
    return scored.select("segment", "email", "score", "converted")
