"""Test the refresh lifecycle of the KPI table and the tile feed."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from boxtally.columns import SchemaError
from boxtally.folders import get_shared_folder
from boxtally.metrics.values import KPI_KEY, compute_kpi_values
from boxtally.operators.frames import create_literal_df
from boxtally.plans import refresh
from boxtally.plans.tiles import TileFeed
from boxtally.sinks.lease import AlreadyRunning, lease
from boxtally.sources.shop import Shop
from tests.compare import collect_sorted
from tests.costs import costs
from tests.shops import TODAY, YESTERDAY, rows

SUNDAY = datetime(2024, 1, 14, 12)
MONDAY = datetime(2024, 1, 15, 12)


@pytest.fixture
def shop(make_shop):
    """Create a shop with two ES suspensions on Sunday and one UK suspension on Monday."""
    suspensions = [("es", 1, YESTERDAY), ("es", 2, YESTERDAY), ("uk", 1, TODAY)]
    return make_shop(
        subscription_actions=rows(
            "market profile_id created_at", *suspensions, action_name="SUSPEND"
        )
    )


def cancels(kpi_df, market: str) -> dict[str, tuple]:
    cancel_rows = collect_sorted(
        kpi_df.filter(f"market = '{market}' AND metric = 'cancels'"),
        "period",
        "value",
        "as_of",
    )
    return {period: (value, as_of) for period, value, as_of in cancel_rows}


def test_each_tier_replaces_only_its_own_periods_and_markets(spark, shop, output):
    refresh.refresh(spark, shop, output, refresh.TIERS, SUNDAY, ["es", "uk"])

    kpi_df = refresh.tick(spark, shop, output, MONDAY, ["es"])
    assert cancels(kpi_df, "es") == {
        "today": (0, MONDAY),
        "this_month": (2, MONDAY),
        "yesterday": (0, SUNDAY),
        "last_month": (0, SUNDAY),
    }
    assert cancels(kpi_df, "uk")["today"] == (0, SUNDAY)

    assert cancels(refresh.close_day(spark, shop, output, MONDAY, ["es"]), "es")[
        "yesterday"
    ] == (2, MONDAY)

    february = datetime(2024, 2, 1, 0, 1)
    kpi_df = refresh.close_month(spark, shop, output, february, ["es"])
    assert cancels(kpi_df, "es")["last_month"] == (2, february)
    assert cancels(kpi_df, "es")["this_month"] == (2, MONDAY)
    assert kpi_df.count() == 34


def test_refresh_is_idempotent(spark, shop, output):
    first_result = collect_sorted(
        refresh.refresh_eu(spark, shop, output, "tick", MONDAY, "uk")
    )
    assert (
        collect_sorted(refresh.refresh_eu(spark, shop, output, "tick", MONDAY, "uk"))
        == first_result
    )


def test_stale_tick_overwrites_newer_values_only_when_forced(spark, shop, output):
    refresh.tick(spark, shop, output, MONDAY, ["es"])
    assert cancels(refresh.tick(spark, shop, output, SUNDAY, ["es"]), "es")[
        "today"
    ] == (0, MONDAY)
    forced_df = refresh.refresh(spark, shop, output, "tick", SUNDAY, ["es"], force=True)
    assert cancels(forced_df, "es")["today"] == (2, SUNDAY)


def test_refresh_cleans_up_intermediate_results_after_publishing(spark, shop, output):
    dirs_before = set(Path(get_shared_folder(spark)).glob("boxtally/step-*"))
    kpi_df = refresh.close_day(spark, shop, output, MONDAY, ["es"])
    assert (
        set(Path(get_shared_folder(spark)).glob("boxtally/step-*")) == dirs_before
        and kpi_df.count() == 4
    )


def test_concurrent_tick_for_same_market_is_rejected(spark, shop, output):
    with lease(spark, f"{output}/_leases", ["es-tick"]):
        with pytest.raises(AlreadyRunning):
            refresh.tick(spark, shop, output, MONDAY)
        assert collect_sorted(
            refresh.tick(spark, shop, output, MONDAY, ["uk"])
            .select("market")
            .distinct()
        ) == [("uk",)]


def test_restart_recovers_from_interrupted_tick_and_missed_closes(spark, shop, output):
    refresh.kpi_snapshot(spark, shop, output, SUNDAY)
    refresh.tick(spark, shop, output, MONDAY, ["fr"])
    refresh.tick(spark, shop, output, MONDAY, ["es"])
    # Simulate the ES tick crashing after writing its rows but before committing them.
    max(Path(output, "kpi").glob("*/_SUCCESS")).unlink()
    rows_after_crash = collect_sorted(refresh.read_kpis(spark, output))
    assert len(rows_after_crash) == len({row[:4] for row in rows_after_crash}) == 97
    assert {row[0] for row in rows_after_crash if row[5] == MONDAY} == {"fr"}

    restart_time = datetime(2024, 2, 2, 8)
    kpi_df = refresh.restart(spark, shop, output, restart_time)
    assert collect_sorted(kpi_df.groupBy("as_of").count()) == [(restart_time, 97)]
    assert cancels(kpi_df, "es")["last_month"] == (2, restart_time)


@pytest.mark.parametrize(
    ("job", "choice"),
    [
        (refresh.refresh_us, {"tiers": "weekly"}),
        (refresh.refresh_fr, {"tiers": []}),
        (refresh.refresh_eu, {"markets": "fr"}),
    ],
)
def test_unknown_tier_or_market_is_rejected_before_reading(spark, output, job, choice):
    with pytest.raises(ValueError, match="choose from"):
        job(spark, "/no/such/folder", output, **choice)
    assert not Path(output).exists()


def test_invalid_source_schema_fails_all_markets_before_writing(spark, shop, output):
    pq.write_table(pa.table({"id": ["1"], "order_id": [1]}), f"{shop}/fr_lines.parquet")
    with pytest.raises(
        SchemaError, match="id is string, expected bigint; line_type is missing"
    ):
        refresh.kpi_snapshot(spark, shop, output)
    assert refresh.read_kpis(spark, output).isEmpty()


def test_orders_and_actions_excluded_from_all_metrics_are_read_once(
    spark, make_shop, output
):
    keys = [(market, n) for market in ("us", "es", "fr") for n in range(500)]
    canceled_order = {"status": "canceled", "status_id": 2, "created_at": YESTERDAY}
    ignored_action = {
        "cancellation_reason": 209,
        "action_name": "NOTE",
        "created_at": YESTERDAY,
    }
    shop = make_shop(
        shop_orders=rows("market entity_id", *keys, **canceled_order),
        subscription_actions=rows("market profile_id", *keys, **ignored_action),
    )
    with costs(spark) as run_metrics:
        kpi_df = refresh.close_day(spark, shop, output, MONDAY)
    assert 0 < run_metrics["rows_read"] < 2 * len(keys) + 100
    assert collect_sorted(kpi_df.select("value").distinct()) == [(0,)]


def test_refresh_matches_full_computation_with_nulls_and_duplicates(
    spark, messy_shop, output
):
    expected_df = compute_kpi_values(Shop(spark, messy_shop), MONDAY)
    assert collect_sorted(
        refresh.kpi_snapshot(spark, messy_shop, output, MONDAY), *KPI_KEY, "value"
    ) == collect_sorted(expected_df)


def make_kpi_df(spark, as_of: datetime, value: int):
    data = [
        ("fr", "women", "live_subs", "current", value, as_of),
        ("us", "men", "new_self", "today", value, as_of),
        ("us", "men", "new_gift", "today", value + 1, as_of),
        ("es", "women", "orders", "this_month", value, as_of),
        ("uk", "women", "cancels", "last_month", value, as_of),
    ]
    return create_literal_df(spark, refresh.KPI_COLUMNS, data)


def test_tiles_keep_latest_payload_across_repeated_and_out_of_order_runs(spark, output):
    feed = TileFeed(spark, output)
    for as_of, value in [
        (SUNDAY, 1),
        (MONDAY, 3),
        (MONDAY, 5),
        (MONDAY, 5),
        (SUNDAY, 1),
    ]:
        feed.publish(make_kpi_df(spark, as_of, value))
    assert collect_sorted(feed.latest()) == [
        ("cancel_uk_w_lmonth", 5, None, None, None),
        ("orders_es_w_month", 5, None, None, 245),
        ("sub_delta_us_m_tday", None, 5, 6, None),
        ("sub_fr", 5, None, None, None),
    ]
    assert feed.events().count() == 3 * 4


def test_crash_between_log_and_tile_writes_does_not_lose_or_duplicate_events(
    spark, output
):
    feed = TileFeed(spark, output)
    feed.publish(make_kpi_df(spark, SUNDAY, 1))
    max(Path(output, "tiles").glob("*/_SUCCESS")).unlink()
    feed.publish(make_kpi_df(spark, SUNDAY, 1))
    assert feed.events().count() == feed.latest().count() == 4
