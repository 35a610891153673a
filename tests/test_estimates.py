"""Check that approximate aggregations stay within their stated error bounds."""

from datetime import date

import pytest

from boxtally.reports.churn import TENURE_QUANTILES, approx_tenure_quantiles
from boxtally.reports.products import approx_frequent_skus
from boxtally.reports.waitlists import (
    SKETCH_PRECISION,
    approx_list_joins,
    daily_sketches,
    estimate_joiners,
)
from boxtally.sinks.tables import read_published
from tests.compare import collect_sorted, sql_rows
from tests.shops import WAITLISTS


@pytest.fixture(params=["large_shop", "messy_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_joiner_estimates_are_accurate_and_stored_sketches_contain_no_emails(
    spark, shop, output
):
    exact = sql_rows(
        shop,
        """SELECT segment, grain, CAST(date_trunc(grain, business_day) AS DATE), count(DISTINCT email)
           FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM $us_list_joins) GROUP BY ALL ORDER BY ALL""",
    )
    estimates = collect_sorted(approx_list_joins(spark, shop, output))
    assert estimates == [
        (*key, pytest.approx(count, rel=0.05, abs=2)) for *key, count in exact
    ]

    sketches_df = read_published(spark, f"{output}/joiner_sketches")
    assert not any(
        b".example" in sketch for (sketch,) in collect_sorted(sketches_df, "sketch")
    )


def test_incremental_sketch_update_does_not_need_earlier_source_rows(
    spark, make_shop, output
):
    def make_shop_with_signups(day: date, *fake_emails: str) -> str:
        invitations = [
            {"email": email, "waitlist_id": 11, "created_at": f"{day} 12:00"}
            for email in fake_emails
        ]
        return make_shop(shop_lookups=WAITLISTS, us_invitations=invitations)

    monday = date(2024, 1, 1)
    tuesday = date(2024, 1, 2)
    approx_list_joins(spark, make_shop_with_signups(monday, "ana", ""), output)
    estimates_df = approx_list_joins(
        spark, make_shop_with_signups(tuesday, "ANA", "bo"), output, tuesday, tuesday
    )
    assert collect_sorted(estimates_df, "grain", "estimate") == [
        ("day", 2),
        ("day", 2),
        ("month", 3),
        ("year", 3),
    ]


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    # Synthetic users, each of whom signs up on two of four days.
    signups_df = spark.range(800_000).selectExpr(
        "'women' AS segment",
        "DATE '2024-01-01' + INT(id DIV 200000) AS business_day",
        "STRING(id % 400000) AS email",
    )
    sketches_df = daily_sketches(signups_df)
    assert (
        max(len(sketch) for (sketch,) in collect_sorted(sketches_df, "sketch"))
        < 2**SKETCH_PRECISION + 100
    )
    for grain, estimate in collect_sorted(
        estimate_joiners(sketches_df), "grain", "estimate"
    ):
        assert estimate == pytest.approx(
            200_000 if grain == "day" else 400_000, rel=0.05
        )


def test_tenure_quantiles_are_within_rank_error_bound(spark, shop):
    exact = sql_rows(
        shop,
        """SELECT segment, CAST(date_trunc('month', ended_at - INTERVAL 5 HOUR) AS DATE),
                  list_sort(list(date_sub('day', started_at, ended_at)))
           FROM $us_recurring_spans WHERE segment IS NOT NULL AND ended_at IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    for (*key, tenures), actual in zip(
        exact, collect_sorted(approx_tenure_quantiles(spark, shop)), strict=True
    ):
        size = len(tenures)
        assert actual[:3] == (*key, size)
        for quantile, days in zip(TENURE_QUANTILES.values(), actual[3:], strict=True):
            allowed = [
                tenure
                for rank, tenure in enumerate(tenures, 1)
                if abs(rank - quantile * size) <= 0.01 * size + 1
            ]
            assert days in allowed


def assert_frequent_skus_are_found(spark, shop):
    exact = sql_rows(
        shop,
        """SELECT market, lower(sku), count(*), sum(count(*)) OVER (PARTITION BY market)
           FROM shop_order_items WHERE sku IS NOT NULL GROUP BY 1, 2""",
    )
    estimates = {
        (market, sku): counts
        for market, sku, *counts in collect_sorted(approx_frequent_skus(spark, shop))
    }
    for market, sku, count, total in exact:
        if (market, sku) in estimates:
            assert estimates.pop((market, sku)) == [
                pytest.approx(count, abs=0.001 * total),
                total,
            ]
            assert count >= 0.004 * total
        else:
            assert count < 0.005 * total
    assert not estimates


def test_frequent_skus(spark, shop):
    assert_frequent_skus_are_found(spark, shop)


def test_frequent_skus_when_cardinality_exceeds_sketch_capacity(spark, make_shop):
    repeated_skus = [""] * 5 + ["Hit"] * 3 + ["HIT"] * 3 + ["miss"] * 3
    skus = [
        sku
        for batch in range(100)
        for sku in repeated_skus + [f"{batch}-{n}" for n in range(986)]
    ]
    assert_frequent_skus_are_found(
        spark,
        make_shop(shop_order_items=[{"market": "us", "sku": sku} for sku in skus]),
    )
