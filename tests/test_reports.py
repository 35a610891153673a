"""Test report edge cases on small inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta

from boxtally.drilldowns import us
from boxtally.metrics.headline import live_subs_us
from boxtally.reports import (
    boxes,
    churn,
    orders,
    people,
    products,
    rosters,
    signups,
    suspensions,
    trends,
    waitlists,
)
from tests.compare import collect_sorted
from tests.shops import PRIORITIES, TODAY, WAITLISTS, rows

WOMEN_PROFILE_ROWS = rows(
    "id customer_id email subscription_vertical_id", (1, 1, "ana", 1)
)
PAID_PRODUCT = {"product_type": "simple", "price": 5}
JANUARY = date(2024, 1, 1)
DECEMBER = date(2023, 12, 1)


def january(day: int) -> date:
    return date(2024, 1, day)


def spanish_actions(*actions: tuple) -> list[dict]:
    return rows("profile_id action_name created_at", *actions, market="es")


def us_subscriptions(*subscriptions: tuple) -> list[dict]:
    return rows(
        "id subscription_type created_at",
        *subscriptions,
        customer_subscription_profile_id=1,
    )


def us_cancellations(*cancellations: tuple) -> list[dict]:
    return rows(
        "subscription_id cancellation_reason created_at", *cancellations, market="us"
    )


def test_anomaly_requires_28_days_of_history_and_score_of_5(spark, make_shop):
    daily_counts = [2] * 27 + [50, 7, 6]
    start = datetime(2024, 1, 15) - timedelta(days=len(daily_counts) - 1)
    actions = [
        (n, "SUSPEND", start + timedelta(days=day))
        for day, count in enumerate(daily_counts)
        for n in range(count)
    ]
    anomalies_df = trends.kpi_anomalies(
        spark, make_shop(subscription_actions=spanish_actions(*actions))
    )
    assert collect_sorted(anomalies_df) == [
        ("es", "women", "cancels", january(14), 7, 2.0, 1.0, 5.0)
    ]


def test_week_over_week_nets_actions_per_week_and_includes_empty_weeks(
    spark, make_shop
):
    actions = [
        (1, "SUSPEND", "2024-01-01"),
        (1, "reactivate", "2024-01-07 23:59"),
        (2, "SUSPEND", "2024-01-02"),
    ]
    shop = make_shop(
        subscription_actions=spanish_actions(*actions, (3, "SUSPEND", "2024-01-08"))
    )
    assert collect_sorted(
        trends.week_over_week(spark, shop).drop("market", "segment", "metric")
    ) == [
        (january(1), 1, 0, None, None),
        (january(8), 1, 1, 0, "down"),
        (january(15), 0, 1, 100, "down"),
    ]


def test_month_to_date_curve_can_decrease_and_extends_to_month_end(spark, make_shop):
    actions = [
        (1, "SUSPEND", "2024-01-26"),
        (1, "reactivate", "2024-01-28"),
        (2, "SUSPEND", "2024-01-30"),
    ]
    curve_df = trends.month_to_date_curve(
        spark, make_shop(subscription_actions=spanish_actions(*actions))
    )
    assert collect_sorted(curve_df, "business_day", "value") == [
        (january(day), 1) for day in (26, 27, 30, 31)
    ]


def test_event_on_tick_boundary_is_counted_at_next_tick(spark, make_shop):
    actions = spanish_actions(
        (1, "SUSPEND", "2024-01-15 00:05"), (1, "reactivate", "2024-01-15 00:19:59")
    )
    ticks = collect_sorted(
        trends.intraday_ticks(spark, make_shop(subscription_actions=actions)),
        "tick_minute",
        "value",
    )
    assert len(ticks) == 6624 and [tick for tick in ticks if tick[1]] == [
        (10, 1),
        (15, 1),
    ]


def test_cancellation_reasons_use_latest_per_month_and_break_ties_by_lowest_code(
    spark, make_shop
):
    cancellations = [
        (1, 201, "2024-01-01 04:59"),
        (1, 202, "2024-01-02"),
        (2, None, TODAY),
    ]
    cancellations += [(1, reason, TODAY) for reason in (None, 209, 205)]
    subscriptions = us_subscriptions((1, 3, None), (2, 3, None))
    shop = make_shop(
        us_profiles=WOMEN_PROFILE_ROWS,
        us_subscriptions=subscriptions,
        subscription_actions=us_cancellations(*cancellations),
    )
    assert collect_sorted(
        churn.cancellation_reasons_us(spark, shop).drop("segment")
    ) == [
        (DECEMBER, 201, 1, 1.0),
        (JANUARY, None, 1, 0.5),
        (JANUARY, 205, 1, 0.5),
    ]


def test_top_products_count_distinct_orders_and_break_ties_by_sku(spark, make_shop):
    order_rows = rows(
        "entity_id status",
        (1, "COMPLETE"),
        (2, "processing"),
        (3, "pending"),
        market="uk",
        created_at=TODAY,
    )
    items = rows(
        "order_id sku",
        *[(1, "b")] * 3,
        (1, "C"),
        (2, "c"),
        (2, "a"),
        (3, "b"),
        market="uk",
        **PAID_PRODUCT,
    )
    top_products_df = products.top_products(
        spark, make_shop(shop_orders=order_rows, shop_order_items=items), places=2
    )
    assert collect_sorted(
        top_products_df.filter("period = 'today'"), "place", "sku", "order_count"
    ) == [(1, "c", 2), (2, "a", 1)]


def test_term_pivot_ignores_unlisted_terms_and_null_gift_card(spark, make_shop):
    order_rows = rows(
        "entity_id customer_id",
        (1, 2),
        (2, 1),
        (3, None),
        market="fr",
        status_id=3,
        created_at=TODAY,
    )
    terms = [
        (1, 3, 9),
        (1, -1, 9),
        (1, -12, 0),
        (1, 2, 0),
        (1, 3, None),
        (2, 3, 0),
        (3, 3, 0),
    ]
    lines = rows(
        "id order_id quantity gift_card_id",
        *((n, *term) for n, term in enumerate(terms)),
        line_type="Sub",
    )
    (month_row,) = signups.term_pivot(
        spark, make_shop(shop_orders=order_rows, fr_lines=lines)
    ).collect()
    populated_cells = {
        name: value for name, value in month_row.asDict().items() if value
    }
    assert populated_cells == {
        "month_label": "2024-1",
        "gift_3": 1,
        "recurring_year": 1,
        "new_gift": 1,
        "new_self": 1,
    }


def test_unstarted_subscription_has_full_term_remaining_and_is_included_in_rollup(
    spark, make_shop
):
    box_rows = [
        (1, "paid_at", "waiting"),
        *[(2, "paid_other", "shipped")] * 2,
        (2, "unpaid", "shipped"),
    ]
    shop = make_shop(
        eu_subscriptions=rows("subscription_id", (1,), (2,), market="es", duration=6),
        eu_boxes=rows(
            "subscription_id payment_status shipping_status", *box_rows, market="es"
        ),
    )
    assert collect_sorted(rosters.remaining_term(spark, shop)) == [
        ("es", 6, 4, 1, 4),
        ("es", 6, 6, 1, 6),
    ]
    assert collect_sorted(rosters.subtotal_rollup(spark, shop)) == [
        *[
            ("market", "es", None, 2),
            ("market", "fr", None, 0),
            ("market", "uk", None, 0),
        ],
        *[("term", "es", 6, 2), ("total", "all", None, 2)],
    ]


def test_subscription_ends_at_first_qualifying_cancellation_since_start(
    spark, make_shop
):
    subscriptions = us_subscriptions(
        (1, 3, "2024-01-12 12:00"),
        (2, 3, "2024-01-12 12:00"),
        (3, 3, "2024-01-15 04:00"),
    )
    cancellations = [
        (1, 201, "2024-01-11"),
        (1, 209, "2024-01-12 13:00"),
        (1, 201, "2024-01-14 11:59"),
        (1, 201, TODAY),
    ]
    order_rows = [
        (1, 1, "2024-01-12 11:59"),
        (2, 1, "2024-01-12 12:00"),
        (3, None, TODAY),
        (4, 1, "2024-01-14 11:59"),
    ]
    tables = {
        "us_profiles": WOMEN_PROFILE_ROWS,
        "subscription_actions": us_cancellations(*cancellations),
        "shop_orders": rows(
            "entity_id customer_id created_at",
            *order_rows,
            market="us",
            status="complete",
        ),
        "shop_order_items": rows(
            "order_id",
            (1,),
            (2,),
            (2,),
            (3,),
            (4,),
            market="us",
            store_id=1,
            **PAID_PRODUCT,
        ),
    }
    shop = make_shop(us_subscriptions=subscriptions, **tables)
    assert collect_sorted(churn.survival_us(spark, shop)) == [("women", 1, 2, 1, 0.5)]
    assert collect_sorted(churn.open_subscriptions_us(spark, shop).drop("segment")) == [
        *[(january(12), 2, 0, 2), (january(13), 0, 0, 2)],
        *[(january(14), 1, 1, 2), (january(15), 0, 0, 2)],
    ]
    by_state_df = orders.orders_by_subscriber_state(
        spark, make_shop(us_subscriptions=subscriptions[:1], **tables)
    )
    assert collect_sorted(by_state_df.drop("month_start")) == [
        *[("former", 1, 5), ("guest", 1, 5)],
        *[("non_subscriber", 1, 5), ("subscriber", 1, 10)],
    ]


def test_simultaneous_actions_are_netted_and_month_start_cutoff_is_exclusive(
    spark, make_shop
):
    actions = [
        ("SUSPEND", "2023-11-05"),
        ("reactivate", "2023-11-05"),
        ("SUSPEND", "2023-12-01"),
    ]
    actions += [("reactivate", "2024-01-01"), ("SUSPEND", None)]
    box_rows = rows(
        "box_month",
        (DECEMBER,),
        (JANUARY,),
        (JANUARY,),
        subscription_id=1,
        shipping_status="shipped",
    )
    shop = make_shop(
        subscription_actions=spanish_actions(*((1, *action) for action in actions)),
        eu_subscriptions=rows(
            "subscription_id market duration recurring_profile_id", (1, "es", -1, 1)
        ),
        eu_boxes=[{**box, "market": "es"} for box in box_rows],
    )
    new_year = datetime(2024, 1, 1)
    assert collect_sorted(suspensions.suspension_spells_eu(spark, shop)) == [
        ("es", 1, datetime(2023, 12, 1), new_year)
    ]
    assert collect_sorted(suspensions.boxes_while_suspended_eu(spark, shop)) == [
        ("es", 1, JANUARY, -1, 2)
    ]
    assert collect_sorted(suspensions.net_action(spark, shop)) == [
        ("es", 1, -1, 3, 2, new_year)
    ]


def test_subscriber_counts_as_returning_after_skipped_box(spark, make_shop):
    eu_box_rows = [
        (1, "2023-11-01"),
        (1, "2024-01-01"),
        (1, "2024-02-01"),
        (2, "2023-11-01"),
        (2, "2023-11-01"),
    ]
    fr_box_rows = [(1, 1, 1), (1, 3, 7), (1, 4, 1), (2, 1, 1), (2, 3, 1)]
    shop = make_shop(
        eu_boxes=rows(
            "subscription_id box_month",
            *eu_box_rows,
            market="uk",
            payment_status="PAID",
        ),
        fr_line_boxes=rows(
            "order_detail_id box_id sub_payment_status_id", *fr_box_rows
        ),
    )
    assert collect_sorted(
        boxes.cohort_retention_eu(spark, shop), "age", "paying", "retention"
    ) == [(0, 2, 1.0), (2, 1, 0.5)]
    movement = collect_sorted(boxes.subscriber_movement_fr(spark, shop))
    assert movement == [(1, 2, 2, 0, 0, 0), (3, 1, 0, 1, 0, 1), (4, 1, 0, 0, 1, 1)]


def test_conversions_have_strict_bounds(spark, make_shop):
    shop = make_shop(
        us_profiles=WOMEN_PROFILE_ROWS
        + rows("id email subscription_vertical_id", (2, "ben", 1)),
        us_subscriptions=[
            *us_subscriptions(
                (1, 4, "2024-01-02"), (2, 3, "2024-01-02"), (3, 3, "2024-01-04 23:59")
            ),
            *rows(
                "id customer_subscription_profile_id subscription_type created_at",
                (4, 2, 3, "2024-02-01"),
            ),
        ],
        shop_lookups=WAITLISTS,
        us_invitations=rows(
            "email",
            ("ANA",),
            ("ana",),
            ("ben",),
            waitlist_id=11,
            created_at="2024-01-02",
        ),
    )
    assert collect_sorted(signups.gift_conversion_us(spark, shop)) == [
        ("women", JANUARY, 1, 1, 2.0)
    ]
    assert collect_sorted(waitlists.waitlist_conversion(spark, shop)) == [
        ("women", JANUARY, 2, 1, 0.5)
    ]
    rolling_counts = collect_sorted(
        waitlists.rolling_list_joins(spark, shop).drop("segment")
    )
    assert rolling_counts == [(january(day), 2 * (day <= 7), 2) for day in range(1, 31)]


def test_store_ids_sort_numerically_and_dst_shifts_order_date(spark, make_shop):
    order_rows = [(1, "2023-07-02 04:30"), (2, "2024-01-02 04:30"), (3, TODAY)]
    shop = make_shop(
        shop_orders=rows(
            "entity_id created_at", *order_rows, market="us", status="complete"
        ),
        shop_order_items=rows(
            "order_id store_id",
            (1, 4),
            (1, 1),
            (2, 4),
            (3, 10),
            (3, 4),
            market="us",
            **PAID_PRODUCT,
        ),
    )
    signatures = collect_sorted(orders.basket_signature(spark, shop))
    assert signatures == [
        (1, "1,4", "mixed", 2),
        (2, "4", "men", 1),
        (3, "4,10", None, 2),
    ]
    gaps = collect_sorted(orders.daylight_saving_gap(spark, shop))
    assert gaps == [
        (date(2023, 7, 1), 1, 0, 1),
        (date(2023, 7, 2), 0, 1, 0),
        (january(1), 1, 1, 0),
    ]


def test_flags_and_eligibility_reconcile_with_live_subscription_count(spark, make_shop):
    subscriptions = [
        (1, 1, 3, 0),
        (2, 1, 3, 1),
        (3, 1, 4, 1),
        (4, 1, 5, 1),
        (5, 9, 3, 1),
        (6, 3, 3, 1),
    ]
    columns = "id customer_subscription_profile_id subscription_type status"
    shop = make_shop(
        shop_lookups=PRIORITIES,
        us_profiles=rows("id subscription_vertical_id", (1, 1), (3, 3)),
        us_subscriptions=rows(columns, *subscriptions, billing_status=1, gift_status=2),
    )
    statuses = [status for _, status in collect_sorted(us.us_eligibility(spark, shop))]
    assert statuses == [
        "switched_off",
        "eligible",
        "eligible",
        "no_priority",
        "no_profile",
        "no_segment",
    ]
    flags_df = us.us_subscription_flags(spark, shop)
    assert collect_sorted(
        flags_df,
        "subscription_id",
        "has_profile",
        "has_priority",
        "ranks_first",
        "is_live",
    ) == [
        *[
            (1, True, True, True, False),
            (2, True, True, False, False),
            (3, True, True, True, True),
        ],
        *[
            (4, True, False, False, False),
            (5, False, True, False, False),
            (6, True, True, True, False),
        ],
    ]
    assert collect_sorted(live_subs_us(spark, shop), "segment", "value") == [
        ("men", 0),
        ("women", 1),
    ]
    assert collect_sorted(us.us_live_split(spark, shop)) == [
        ("men", 0, 0),
        ("women", 1, 0),
    ]


def test_waitlist_reach_includes_signups_with_null_timestamp_or_email(spark, make_shop):
    invitations = rows(
        "email created_at",
        ("ana", TODAY),
        ("ANA", TODAY),
        ("ben", None),
        (None, TODAY),
        waitlist_id=11,
    )
    shop = make_shop(shop_lookups=WAITLISTS, us_invitations=invitations)
    assert collect_sorted(us.us_waitlist_reach(spark, shop)) == [(11, "women", 4, 2)]


def test_linked_profiles_handles_long_chain_and_skewed_email(spark, make_shop):
    chained_profiles = [
        (n * 7919 % 1000, n // 2, f"link{(n + 1) // 2}") for n in range(1000)
    ]
    same_email_profiles = [
        (n, None, "Nobody" if n % 2 else "nobody") for n in range(1000, 3000)
    ]
    profiles = rows(
        "id customer_id email",
        *chained_profiles,
        *same_email_profiles,
        (3000, None, ""),
        (3001, None, ""),
    )
    groups_df = (
        people.linked_profiles(spark, make_shop(us_profiles=profiles))
        .groupBy("group_id", "group_size")
        .count()
    )
    assert collect_sorted(groups_df) == [
        (0, 1000, 1000),
        (1000, 2000, 2000),
        (3000, 1, 1),
        (3001, 1, 1),
    ]
