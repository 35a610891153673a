"""Dashboard series definitions and the common fact schema they are aggregated from."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, functions as F

from boxtally import rules

LIVE_METRIC = "live_subs"
NEW_SUBS = ("new_self", "new_gift")
PERIOD_METRICS = (*NEW_SUBS, "orders", "cancels", "list_joins")
METRICS = (LIVE_METRIC, *PERIOD_METRICS)

SERIES_COLUMNS = {"market": "string", "segment": "string", "metric": "string"}
SERIES_KEY = tuple(SERIES_COLUMNS)

_EUROPEAN_DASHBOARD_METRICS = (LIVE_METRIC, *NEW_SUBS, "orders", "cancels")
DASHBOARD_METRICS = {
    ("us", "women"): METRICS,
    ("us", "men"): METRICS,
    ("us", "mixed"): ("orders",),
    ("es", rules.EUROPEAN_SEGMENT): _EUROPEAN_DASHBOARD_METRICS,
    ("uk", rules.EUROPEAN_SEGMENT): _EUROPEAN_DASHBOARD_METRICS,
    ("fr", rules.EUROPEAN_SEGMENT): _EUROPEAN_DASHBOARD_METRICS,
}


def series(
    markets: Collection[str] = rules.MARKETS, metrics: Collection[str] = PERIOD_METRICS
) -> list[tuple]:
    """Return the ``(market, segment, metric)`` tuples shown on the dashboards for the given markets and metrics."""
    return [
        (market, segment, metric)
        for (market, segment), dashboard_metrics in DASHBOARD_METRICS.items()
        for metric in dashboard_metrics
        if market in markets and metric in metrics
    ]


def to_facts(
    df: DataFrame,
    metric: Column | str,
    weight: Column | int = 1,
    subject: str | None = None,
) -> DataFrame:
    """Project rows onto the fact schema for a metric, to be aggregated by ``operators.tally``.

    ``df`` must have ``market`` and ``created_at``. ``segment`` defaults to the European segment if absent, and
    ``loaded_at`` is passed through if present. Rows whose ``subject`` column is null are grouped as one subject.
    """
    input_columns = df.columns
    fact_columns = [
        "market",
        (
            "segment"
            if "segment" in input_columns
            else F.lit(rules.EUROPEAN_SEGMENT).alias("segment")
        ),
        F.lit(metric).alias("metric"),
        "created_at",
        F.lit(weight).cast("long").alias("weight"),
    ]
    if "loaded_at" in input_columns:
        fact_columns.append("loaded_at")
    if subject:
        fact_columns.append(
            F.expr(f"coalesce(CAST({subject} AS string), '') AS subject")
        )
    return df.select(*fact_columns)
