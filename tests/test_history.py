"""Tests for jobs that maintain history tables and other analytics tables."""

from datetime import date, datetime

from boxtally.metrics.values import compute_kpi_values
from boxtally.plans import history
from boxtally.plans.unified import unified_subscriptions
from boxtally.reports.live_history import live_subs_history
from boxtally.reports.quality import source_integrity_report
from boxtally.rules import DEFAULT_AS_OF
from boxtally.sinks.tables import read_published
from boxtally.sources.shop import Shop
from tests.compare import collect_sorted
from tests.shops import PRIORITIES, rows


def suspensions(*days: str) -> list[dict]:
    return rows(
        "profile_id created_at", *enumerate(days), market="es", action_name="SUSPEND"
    )


def test_daily_backfill_overwrites_date_range_and_removes_stale_rows(
    spark, make_shop, output
):
    initial_shop = make_shop(
        subscription_actions=suspensions(
            "2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"
        )
    )
    updated_shop = make_shop(
        subscription_actions=suspensions("2024-01-03", "2024-01-03", "2024-01-09")
    )
    history.daily_kpi_backfill(spark, initial_shop, output)
    daily_df = history.daily_kpi_backfill(
        spark, updated_shop, output, date(2024, 1, 2), date(2024, 1, 3)
    )
    assert [
        (day.day, value)
        for day, value in collect_sorted(daily_df, "business_day", "value")
    ] == [(1, 1), (3, 2), (4, 1)]


def test_monthly_backfill_overwrites_whole_month_and_preserves_others(
    spark, make_shop, output
):
    initial_shop = make_shop(
        subscription_actions=suspensions("2023-12-31", "2024-01-01")
    )
    updated_shop = make_shop(
        subscription_actions=suspensions("2024-01-01", "2024-01-31", "2024-02-01")
    )
    history.monthly_kpi_backfill(spark, initial_shop, output)
    monthly_df = history.monthly_kpi_backfill(
        spark, updated_shop, output, date(2024, 1, 10), date(2024, 1, 10)
    )
    assert collect_sorted(monthly_df, "month_start", "value") == [
        (date(2023, 12, 1), 1),
        (date(2024, 1, 1), 2),
    ]


def test_late_arriving_rows_restate_closed_days_up_or_down(spark, make_shop, output):
    actions = rows(
        "profile_id action_name created_at loaded_at",
        (1, "SUSPEND", "2024-01-01 23:59", "2024-01-02 00:00:59"),
        (2, "SUSPEND", "2024-01-02 23:59", "2024-01-03 00:01"),
        (3, "SUSPEND", "2024-01-03 10:00", "2024-01-03 10:00"),
        (3, "reactivate", "2024-01-03 11:00", "2024-01-09 00:00"),
        market="es",
    )
    corrections_df = history.late_row_restatement(
        spark, make_shop(subscription_actions=actions), output
    )
    assert collect_sorted(
        corrections_df, "business_day", "closed_value", "final_value"
    ) == [
        (date(2024, 1, 2), 0, 1),
        (date(2024, 1, 3), 1, 0),
    ]
    corrected_rows = collect_sorted(
        read_published(spark, f"{output}/closed_days"), "business_day", "value"
    )
    assert [(day.day, value) for day, value in corrected_rows] == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]


def test_rerun_overwrites_unified_table(spark, make_shop, output):
    unified_subscriptions(spark, make_shop(us_subscriptions=[{"id": 1}]), output)
    unified_subscriptions(
        spark, make_shop(fr_lines=[{"id": 2, "line_type": "Sub"}]), output
    )
    assert collect_sorted(read_published(spark, f"{output}/subscriptions")) == [
        ("fr", 2, "women", False, False, False, None)
    ]


def test_dangling_ids_are_written_with_foreign_key_and_market(spark, make_shop, output):
    shop = make_shop(
        shop_orders=rows("market entity_id", ("es", 1)),
        shop_order_items=rows(
            "market order_id", ("es", 1), ("uk", 1), ("uk", 1), ("uk", None)
        ),
    )
    report_df = source_integrity_report(spark, shop, output)
    assert collect_sorted(report_df.filter("child_rows > 0")) == [
        ("shop_order_items.order_id", 4, 1, 2)
    ]
    assert collect_sorted(read_published(spark, f"{output}/dangling_ids")) == [
        ("shop_order_items.order_id", "uk", 1, 2)
    ]


def find_change_points(points: list[tuple]) -> dict[str, list[tuple]]:
    """Return each market's (day, count) pairs where the count differs from the previous day."""
    changes, previous_counts = {}, {}
    for market, day, count in points:
        if count != previous_counts.get(market, 0):
            changes.setdefault(market, []).append((str(day), count))
        previous_counts[market] = count
    return changes


def test_live_history_uses_versions_available_as_of_each_day(spark, make_shop):
    not_deleted = {"is_deleted": False}
    shop = make_shop(
        shop_lookups=PRIORITIES,
        us_profiles=rows("id", (1,), subscription_vertical_id=1),
        us_subscription_changes=rows(
            "id version status is_deleted changed_at",
            (2, 1, 1, False, "2024-01-02 04:59"),
            (1, 2, 0, False, "2024-01-04 05:00"),
            (1, 1, 1, False, "2024-01-06 12:00"),
            (1, 3, 0, True, "2024-01-08 12:00"),
            customer_subscription_profile_id=1,
            subscription_type=3,
            billing_status=1,
        ),
        eu_subscriptions=rows(
            "subscription_id duration recurring_profile_id loaded_at",
            (1, -1, 1, "2024-01-03"),
            market="es",
        ),
        subscription_actions=rows(
            "action_name loaded_at",
            ("SUSPEND", "2024-01-05"),
            ("reactivate", "2024-01-07"),
            market="es",
            profile_id=1,
        ),
        shop_orders=rows("entity_id market status_id", (1, "fr", 1)),
        fr_line_changes=rows(
            "id order_id quantity sub_active changed_at",
            (1, 1, -1, "YES", "2024-01-01"),
            version=1,
            **not_deleted,
        ),
        box_changes=rows(
            "row_id market subscription_id box_sku payment_status order_detail_id box_id sub_payment_status_id",
            (1, "es", 1, "B0", "paid_at", None, None, None),
            (2, "fr", None, None, None, 1, 7, 1),
            version=1,
            changed_at="2024-01-02",
            **not_deleted,
        ),
        shop_lookup_changes=[
            *rows(
                "row_id config_value changed_at",
                *[(1, "b0", "2024-01-01"), (2, "B1", "2024-01-10")],
                **{
                    "kind": "config",
                    "market": "es",
                    "config_path": "box/current_sku",
                    "version": 1,
                    **not_deleted,
                },
            ),
            *rows(
                "row_id box_id version stock changed_at",
                *[
                    (3, 7, 1, 5, "2024-01-01"),
                    (3, 7, 2, 0, "2024-01-09"),
                    (3, 7, 3, 5, "2024-01-12"),
                ],
                (4, 8, 1, 5, "2024-01-01"),
                **{
                    "kind": "box",
                    "market": "fr",
                    "shipping_status_id": 1,
                    **not_deleted,
                },
            ),
        ],
    )
    assert find_change_points(
        collect_sorted(
            live_subs_history(spark, shop), "market", "business_day", "value"
        )
    ) == {
        "us": [("2024-01-01", 1), ("2024-01-04", 0), ("2024-01-08", 1)],
        "es": [
            ("2024-01-03", 1),
            ("2024-01-05", 0),
            ("2024-01-07", 1),
            ("2024-01-10", 0),
        ],
        "fr": [("2024-01-02", 1), ("2024-01-09", 0), ("2024-01-12", 1)],
    }


def test_live_history_has_no_gaps_and_final_count_matches_kpi(spark, sample_shop):
    after_all_changes = datetime(2024, 3, 1)
    points = collect_sorted(live_subs_history(spark, sample_shop, after_all_changes))
    kpi_df = compute_kpi_values(
        Shop(spark, sample_shop), DEFAULT_AS_OF, metrics="live_subs"
    )
    for market, segment, value in collect_sorted(kpi_df, "market", "segment", "value"):
        days, counts = zip(
            *(point[2:] for point in points if point[:2] == (market, segment)),
            strict=True,
        )
        assert (
            len(set(days)) == len(days) == (after_all_changes.date() - days[0]).days + 1
        )
        assert counts[0] > 0 and counts[-1] == value
