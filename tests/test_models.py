"""Tests for model holdout performance, data leakage, and handling of sparse or messy input."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from boxtally.metrics.series import SERIES_COLUMNS
from boxtally.models.cancel_risk import cancel_risk_us
from boxtally.models.forecast import forecast_month, kpi_forecast
from boxtally.models.shoppers import RFM_COLUMNS, cluster_customers, shopper_segments
from boxtally.models.waitlist_score import waitlist_conversion_score
from boxtally.operators.frames import create_literal_df
from boxtally.rules import DEFAULT_AS_OF
from boxtally.sinks.tables import read_published
from tests.compare import collect_sorted, sql_rows
from tests.shops import generate_dirty_tables

OPEN_IN_DECEMBER_SQL = """
    SELECT s.id, coalesce(min(a.created_at) < DATE '2024-01-01', false)
    FROM us_subscriptions s
    LEFT JOIN (FROM subscription_actions WHERE market = 'us' AND cancellation_reason != 209) a
        ON a.subscription_id = s.id
    WHERE s.subscription_type = 3 AND s.created_at < DATE '2023-12-01'
    GROUP BY s.id
    HAVING coalesce(min(a.created_at) >= DATE '2023-12-01', true)
    ORDER BY s.id"""

NOVEMBER_JOINERS_SQL = """
    SELECT segment, email, converted FROM $joiner_outcomes
    WHERE date_trunc('month', joined_at) = DATE '2023-11-01' ORDER BY ALL"""

RFM_SQL = """
    SELECT customer_id, DATE '2024-01-15' - max(CAST(created_at - INTERVAL 5 HOUR AS DATE)), count(*), sum(revenue)
    FROM $us_order_stores
    WHERE segment IS NOT NULL AND customer_id IS NOT NULL AND created_at < TIMESTAMP '2024-01-16 05:00:00'
    GROUP BY ALL ORDER BY ALL"""


def area_under_curve(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.array(labels)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def before(cutoff: datetime, records: list[dict]) -> list[dict]:
    return [
        record
        for record in records
        if record["created_at"] and record["created_at"] < cutoff
    ]


def test_cancel_risk_on_holdout_month(spark, large_shop, output):
    ids, risks, cancelled = zip(
        *collect_sorted(cancel_risk_us(spark, large_shop, output)), strict=True
    )
    assert list(zip(ids, cancelled, strict=True)) == sql_rows(
        large_shop, OPEN_IN_DECEMBER_SQL
    )
    assert area_under_curve(risks, cancelled) >= 0.58
    assert np.mean(risks) == pytest.approx(np.mean(cancelled), abs=0.03)

    quality_row = read_published(spark, f"{output}/cancel_risk/quality").first()
    assert quality_row.auc == pytest.approx(
        area_under_curve(risks, cancelled), abs=0.001
    )
    assert PipelineModel.load(quality_row.model_path).stages


def test_cancel_risk_ignores_data_on_or_after_cutoff(spark, messy_shop, make_shop):
    tables = generate_dirty_tables(seed=1)
    cutoff = datetime(2023, 12, 1)
    nulled_state = dict.fromkeys(
        ["status", "is_active", "boxes_remaining", "billing_status", "gift_status"]
    )
    pre_cutoff_shop = make_shop(
        us_profiles=tables["us_profiles"],
        us_subscriptions=[
            record | nulled_state
            for record in before(cutoff, tables["us_subscriptions"])
        ],
        shop_orders=[
            record | {"status": None, "updated_at": None}
            for record in before(cutoff, tables["shop_orders"])
        ],
        subscription_actions=before(cutoff, tables["subscription_actions"]),
    )
    scored_df = cancel_risk_us(spark, messy_shop)
    assert collect_sorted(scored_df, "subscription_id", "cancelled") == sql_rows(
        messy_shop, OPEN_IN_DECEMBER_SQL
    )
    pre_cutoff_risks = dict(
        collect_sorted(
            cancel_risk_us(spark, pre_cutoff_shop), "subscription_id", "risk"
        )
    )
    assert dict(collect_sorted(scored_df, "subscription_id", "risk")) == pytest.approx(
        pre_cutoff_risks
    )


def test_cancel_risk_without_any_history(spark, make_shop):
    shop = make_shop(
        us_subscriptions=[{"id": 1, "subscription_type": 3, "created_at": "2023-11-30"}]
    )
    assert collect_sorted(cancel_risk_us(spark, shop)) == [
        (1, pytest.approx(0.5), False)
    ]


def test_waitlist_score_on_holdout_month(spark, large_shop):
    segments, emails, scores, converted = zip(
        *collect_sorted(waitlist_conversion_score(spark, large_shop)), strict=True
    )
    assert list(zip(segments, emails, converted, strict=True)) == sql_rows(
        large_shop, NOVEMBER_JOINERS_SQL
    )
    assert area_under_curve(scores, converted) >= 0.6
    assert np.mean(scores) == pytest.approx(np.mean(converted), abs=0.08)


def test_waitlist_score_ignores_subscriptions_on_or_after_cutoff(
    spark, messy_shop, make_shop
):
    tables = generate_dirty_tables(seed=1)
    tables["us_subscriptions"] = before(
        datetime(2023, 11, 1), tables["us_subscriptions"]
    )
    scored_df = waitlist_conversion_score(spark, messy_shop)
    assert collect_sorted(scored_df, "segment", "email", "converted") == sql_rows(
        messy_shop, NOVEMBER_JOINERS_SQL
    )
    pre_cutoff_rows = collect_sorted(
        waitlist_conversion_score(spark, make_shop(**tables))
    )
    assert [row[2] for row in collect_sorted(scored_df)] == pytest.approx(
        [row[2] for row in pre_cutoff_rows]
    )


def test_forecast_outperforms_prior_year_mean_baseline(spark, large_shop, output):
    daily_values = {
        tuple(key): value
        for *key, value in sql_rows(large_shop, "FROM $daily_kpi_backfill")
    }
    totals_sql = """SELECT market, segment, metric, sum(value)
                FROM $daily_kpi_backfill WHERE year(business_day) = 2023 GROUP BY ALL"""
    prior_year_means = {
        tuple(key): total / 365 for *key, total in sql_rows(large_shop, totals_sql)
    }
    forecasts = collect_sorted(kpi_forecast(spark, large_shop, output))
    assert len(forecasts) == 23 * 31

    forecast_error = baseline_error = 0
    for *key, day, forecast, actual in forecasts:
        assert forecast >= 0
        assert actual == (
            daily_values.get((*key, day), 0) if day <= DEFAULT_AS_OF.date() else None
        )
        if actual is not None:
            forecast_error += abs(forecast - actual)
            baseline_error += abs(prior_year_means[tuple(key)] - actual)
    assert forecast_error < 0.75 * baseline_error

    error_rows = read_published(spark, f"{output}/forecast_errors").collect()
    assert sum(
        row.mean_absolute_error * row.days for row in error_rows
    ) == pytest.approx(forecast_error)


def test_forecast_ignores_target_month_actuals(spark):
    def collect_forecasts(*points: tuple) -> list[tuple]:
        columns = {**SERIES_COLUMNS, "business_day": "date", "value": "bigint"}
        daily_df = create_literal_df(
            spark, columns, [("fr", "women", "orders", *point) for point in points]
        )
        return collect_sorted(forecast_month(daily_df, DEFAULT_AS_OF).drop("actual"))

    december_points = [(date(2023, 12, day), 10) for day in range(1, 32)]
    pre_cutoff_forecasts = collect_forecasts(*december_points)
    assert (
        collect_forecasts(*december_points, (date(2024, 1, 1), 9999))
        == pre_cutoff_forecasts
    )
    assert {row[:3] for row in pre_cutoff_forecasts if row[4] != 0} == {
        ("fr", "women", "orders")
    }


def test_shopper_clusters_are_compact_and_centroids_are_written(
    spark, large_shop, output
):
    assignments = collect_sorted(shopper_segments(spark, large_shop, output))
    assert [row[:4] for row in assignments] == sql_rows(large_shop, RFM_SQL)

    log_rfm = np.log1p(np.array([row[1:4] for row in assignments], dtype=float))
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = np.array([row[4] for row in assignments])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.5 * (features**2).sum()
    )

    cluster_rows = collect_sorted(
        read_published(spark, f"{output}/shopper_clusters"),
        "cluster_id",
        "customers",
        "centre",
    )
    assert [size for _, size, _ in cluster_rows] == np.bincount(labels).tolist()
    assert np.allclose([centroid for _, _, centroid in cluster_rows], centroids)


@pytest.mark.parametrize("shop", ["messy_shop", "empty_shop"])
def test_shopper_segments_on_messy_and_empty_tables(spark, request, shop):
    source_dir = request.getfixturevalue(shop)
    assignments = collect_sorted(shopper_segments(spark, source_dir))
    assert [row[:4] for row in assignments] == sql_rows(source_dir, RFM_SQL)
    assert all(0 <= row[4] < 5 for row in assignments)


def test_identical_shoppers_share_cluster_with_fewer_distinct_points_than_clusters(
    spark,
):
    rfm_df = create_literal_df(
        spark,
        dict.fromkeys(RFM_COLUMNS, "bigint"),
        [(3, 1, 10)] * 3 + [(3, 1, 500)] * 2,
    )
    segments = collect_sorted(
        cluster_customers(rfm_df, clusters=5).select("spend", "cluster_id").distinct()
    )
    assert len(segments) == len({label for _, label in segments}) == 2
