"""Check metric business rules against hand-calculated results."""

import pytest

from boxtally.metrics import headline
from boxtally.metrics.eu import ConfigError
from boxtally.metrics.values import compute_kpi_values
from boxtally.reports import rosters
from boxtally.rules import DEFAULT_AS_OF
from boxtally.sources.shop import Shop
from tests.compare import collect_sorted
from tests.shops import ES_CONFIG, PRIORITIES, TODAY, WAITLISTS, YESTERDAY, rows


def collect_positive_counts(kpi_df, period: str, *columns: str) -> list[tuple]:
    return collect_sorted(
        kpi_df.filter(f"period = '{period}' AND value > 0"), *columns, "value"
    )


def women(*profile_ids: int) -> list[dict]:
    return [
        {"id": profile_id, "subscription_vertical_id": 1} for profile_id in profile_ids
    ]


def test_us_orders_are_segmented_by_stores_of_paid_items(spark, make_shop):
    statuses = [
        "complete",
        "Processing",
        "complete",
        "complete",
        "pending",
        "complete",
        "complete ",
    ]
    shop = make_shop(
        shop_orders=rows(
            "entity_id status", *enumerate(statuses, 1), market="us", created_at=TODAY
        ),
        shop_order_items=rows(
            "order_id product_type price store_id",
            *[(1, "simple", 10, 1), (1, "SIMPLE", 5, 1)],
            *[(2, "simple", 10, 4), (2, "configurable", 10, 1)],
            *[(3, "simple", 0, 1), (3, "simple", 10, 4)],
            *[(4, "simple", 10, 10), (4, "simple", 10, 4)],
            *[
                (5, "simple", 10, 1),
                (6, "virtual", 10, 1),
                (6, "simple", 10, None),
                (7, "simple", 10, 1),
            ],
            market="us",
        ),
    )
    assert collect_positive_counts(
        headline.orders_us(spark, shop), "today", "segment"
    ) == [("men", 1), ("mixed", 1), ("women", 1)]


def test_us_status_filter_applies_after_ranking_unless_one_per_profile(
    spark, make_shop
):
    shop = make_shop(
        shop_lookups=PRIORITIES,
        us_profiles=women(1, 2, 3, 4, 5),
        us_subscriptions=rows(
            "id customer_subscription_profile_id subscription_type status billing_status gift_status boxes_remaining",
            *[(1, 1, 3, 1, 1, None, 5), (2, 1, 3, 1, 1, None, 2)],
            *[(3, 2, 3, 1, 1, None, 1), (4, 2, 4, 1, None, 2, 3)],
            *[(5, 3, 3, 0, 1, None, 1), (6, 3, 3, 1, 1, None, 4)],
            *[(7, 4, 1, 1, None, None, 0), (8, 4, 4, 1, None, 1, 0)],
            *[(9, 5, 3, None, 1, None, 1), (10, 99, 3, 1, 1, None, 1)],
        ),
    )
    assert collect_positive_counts(
        headline.live_subs_us(spark, shop), "current", "segment"
    ) == [("women", 4)]
    assert collect_positive_counts(
        headline.live_subs_us(spark, shop, one_per_profile=True), "current", "segment"
    ) == [("women", 5)]
    assert collect_sorted(rosters.best_per_profile(spark, shop), "subscription_id") == [
        (2,),
        (4,),
        (6,),
        (7,),
        (9,),
    ]
    gap_df = (
        rosters.live_rule_gap_us(spark, shop)
        .filter("segment = 'women'")
        .drop("segment")
    )
    assert collect_sorted(gap_df) == [(False, 3, 4, 1, 2), (True, 1, 1, 0, 0)]


def test_us_new_subscriptions_must_still_be_active(spark, make_shop):
    subscriptions = rows(
        "id subscription_type is_active",
        *[(1, 3, 1), (2, 3, 1), (3, 4, 1), (4, 4, 0), (5, 1, 1)],
        customer_subscription_profile_id=1,
        created_at=TODAY,
    )
    kpi_df = headline.new_subs_us(
        spark, make_shop(us_profiles=women(1), us_subscriptions=subscriptions)
    )
    assert collect_positive_counts(kpi_df, "today", "metric") == [
        ("new_gift", 1),
        ("new_self", 2),
    ]


def test_us_subscription_cancelled_twice_counts_once_per_month(spark, make_shop):
    shop = make_shop(
        us_profiles=women(1),
        us_subscriptions=rows(
            "id", (1,), (2,), (3,), customer_subscription_profile_id=1
        ),
        subscription_actions=rows(
            "subscription_id cancellation_reason created_at",
            *[
                (1, 201, TODAY),
                (1, 202, YESTERDAY),
                (2, 209, TODAY),
                (3, None, TODAY),
                (4, 201, TODAY),
            ],
            market="us",
        ),
    )
    kpi_df = headline.cancels_us(spark, shop).filter("value > 0")
    assert collect_sorted(kpi_df, "period", "value") == [
        ("this_month", 1),
        ("today", 1),
        ("yesterday", 1),
    ]


def test_email_deduplication_ignores_case_but_not_accents_or_whitespace(
    spark, make_shop
):
    # Synthetic email addresses.
    emails = ["ñu@a.example", "ÑU@a.example", "nu@a.example", "nu@a.example ", "", None]
    invitations = [
        {"email": email, "waitlist_id": 11, "created_at": TODAY} for email in emails
    ]
    untracked = {"email": "bo@a.example", "waitlist_id": 12, "created_at": TODAY}
    kpi_df = headline.list_joins_us(
        spark,
        make_shop(shop_lookups=WAITLISTS, us_invitations=[*invitations, untracked]),
    )
    assert collect_positive_counts(kpi_df, "today", "segment") == [("women", 4)]


SPANISH_TABLES = {
    "eu_subscriptions": rows(
        "subscription_id duration", *enumerate([-1] * 5 + [3] * 5, 1), market="es"
    ),
    "eu_boxes": rows(
        "subscription_id box_sku payment_status shipping_status",
        *[(1, "b0", "paid_at", "waiting"), (2, "B0", "paid_at", "waiting")],
        (3, "B1", "paid_at_time_of_order", "waiting"),
        *[
            (4, "B0", "paid_at", "waiting"),
            (4, "B0", "paid_at", "waiting"),
            (4, "B1", "paid_at", "waiting"),
        ],
        (5, "B0", "paid_other", "waiting"),
        *[(6, "B0", "paid_other", "shipped")] * 2,
        *[(7, "B0", "paid_at", "shipped")] * 3,
        (8, "B0", "paid_at", "waiting"),
        *[(9, "B0", "paid_at", "waiting")] * 3,
        *[(10, "B0", "pending", "shipped"), (10, "B1", "paid_at", "waiting")],
        market="es",
    ),
    "subscription_actions": rows(
        "market profile_id action_name",
        *[("es", 2, "SUSPEND"), ("es", 3, "SUSPEND"), ("es", 3, "reactivate")],
        *[("es", 6, "SUSPEND"), ("uk", 1, "SUSPEND")],
    ),
}
for subscription in SPANISH_TABLES["eu_subscriptions"]:
    subscription["recurring_profile_id"] = subscription["subscription_id"]


def test_spanish_cohorts(spark, make_shop):
    roster_df = rosters.live_roster_eu(
        spark, make_shop(shop_lookups=ES_CONFIG, **SPANISH_TABLES)
    )
    assert collect_sorted(roster_df, "subscription_id", "cohort", "boxes") == [
        (1, "recurring_current", 0),
        (3, "recurring_next", 0),
        (4, "recurring_current", 0),
        (6, "fixed_in_progress", 2),
        (8, "fixed_not_started", 1),
    ]


def test_only_fixed_term_subscriptions_are_live_without_box_config(spark, make_shop):
    assert collect_positive_counts(
        headline.live_subs_eu(spark, make_shop(**SPANISH_TABLES)), "current", "market"
    ) == [("es", 2)]


def test_duplicate_box_config_fails_only_affected_market(spark, make_shop):
    duplicate_config = {
        "kind": "config",
        "market": "es",
        "config_path": "BOX/current_sku",
        "config_value": None,
    }
    shop = make_shop(shop_lookups=[*ES_CONFIG, duplicate_config])
    with pytest.raises(
        ConfigError, match="es has several config rows for box/current_sku"
    ):
        headline.live_subs_eu(spark, shop)
    assert (
        compute_kpi_values(Shop(spark, shop), DEFAULT_AS_OF, "uk", "live_subs").count()
        == 1
    )


def test_subscription_counts_once_per_matching_gift_card_row(spark, make_shop):
    shop = make_shop(
        eu_subscriptions=rows(
            "subscription_id order_id",
            (1, 1),
            (2, 2),
            (3, None),
            market="es",
            created_at=TODAY,
        ),
        eu_giftcards=rows(
            "market order_id giftcard_id",
            ("es", 1, 7),
            ("es", 1, 7),
            ("es", 1, None),
            ("uk", 2, 8),
            ("es", None, 9),
        ),
    )
    assert collect_positive_counts(
        headline.new_subs_eu(spark, shop), "today", "metric"
    ) == [("new_gift", 2), ("new_self", 3)]


def test_subscription_sku_is_excluded_from_products_only_in_its_own_market(
    spark, make_shop
):
    items = [
        (1, "uk-JBX-1"),
        (2, "ES-JBX-1"),
        (3, "GIFTCARD-1"),
        (3, "PRD-1"),
        (3, "PRD-2"),
        (4, None),
        (5, ""),
    ]
    shop = make_shop(
        shop_orders=rows(
            "entity_id",
            *[(n,) for n in range(1, 7)],
            market="uk",
            status="closed",
            created_at=TODAY,
        ),
        shop_order_items=rows("order_id sku", *items, market="uk"),
    )
    assert collect_positive_counts(
        headline.orders_eu(spark, shop), "today", "market"
    ) == [("uk", 3)]


def test_reactivations_offset_suspensions_within_each_period(spark, make_shop):
    actions = rows(
        "profile_id action_name created_at",
        (1, "SUSPEND", TODAY),
        *[(2, "SUSPEND", YESTERDAY), (2, "reactivate", TODAY)],
        *[(3, "SUSPEND", "2023-12-31"), (3, "reactivate", "2024-01-02")],
        *[(None, "suspend", YESTERDAY), (None, "SUSPEND", TODAY)],
        (5, "update", TODAY),
        market="es",
    )
    kpi_df = headline.cancels_eu(spark, make_shop(subscription_actions=actions)).filter(
        "market = 'es'"
    )
    assert dict(collect_sorted(kpi_df, "period", "value")) == {
        "today": 2,
        "yesterday": 2,
        "this_month": 2,
        "last_month": 1,
    }


@pytest.mark.parametrize(("stock", "live_lines"), [(5, [1, 4, 6]), (0, [4, 6])])
def test_french_cohorts_with_and_without_current_box(
    spark, make_shop, stock, live_lines
):
    terms = [
        (-1, "YES"),
        (-1, "YES"),
        (-1, "YES"),
        (3, "NO"),
        (3, "NO"),
        (3, "yes"),
        (3, "YES"),
        (1, "YES"),
    ]
    boxes = [
        (2, 1, 1),
        (2, 7, 1),
        (3, 1, 1),
        (1, 1, 4),
        (2, 1, 1),
        (2, 1, 1),
        (2, 1, 3),
        (1, 1, 5),
    ]
    shop = make_shop(
        shop_lookups=rows(
            "box_id stock",
            (1, 0),
            (2, stock),
            (3, stock),
            kind="box",
            market="fr",
            shipping_status_id=2,
        ),
        shop_orders=rows("entity_id market status_id", (1, "fr", 1)),
        fr_lines=rows(
            "id quantity sub_active",
            *[(n, *term) for n, term in enumerate(terms, 1)],
            order_id=1,
        ),
        fr_line_boxes=rows(
            "order_detail_id box_id sub_payment_status_id shipping_status_id",
            *[(n, *box) for n, box in enumerate(boxes, 1)],
        ),
    )
    assert collect_sorted(rosters.live_roster_fr(spark, shop), "line_id") == [
        (line_id,) for line_id in live_lines
    ]


def test_french_house_account_counts_for_orders_but_not_new_subscriptions(
    spark, make_shop
):
    shop = make_shop(
        shop_orders=rows(
            "entity_id customer_id",
            (1, 1),
            (2, 2),
            (3, None),
            market="fr",
            status_id=3,
            created_at=TODAY,
        ),
        fr_lines=rows(
            "order_id line_type quantity gift_card_id",
            *[
                (2, "SUB", 3, 7),
                (2, "sub", -1, 0),
                (2, "SUB", -1, 7),
                (2, "SUB", 2, 0),
                (2, "SUB", 3, None),
            ],
            *[(1, "SUB", 3, 0), (3, "SUB", 3, 0), (1, "PROD", 1, 0), (1, "PROD", 1, 0)],
        ),
    )
    assert collect_positive_counts(
        headline.new_subs_fr(spark, shop), "today", "metric"
    ) == [("new_gift", 1), ("new_self", 1)]
    assert collect_positive_counts(headline.orders_fr(spark, shop), "today") == [(1,)]


def test_french_actions_are_netted_per_order_not_per_line(spark, make_shop):
    actions = rows(
        "order_detail_id action_value",
        (1, -1),
        (2, 1),
        (3, -1),
        (9, -1),
        market="fr",
        created_at=TODAY,
    )
    shop = make_shop(
        fr_lines=rows("id order_id", (1, 1), (2, 1), (3, 2)),
        subscription_actions=actions,
    )
    assert collect_positive_counts(headline.cancels_fr(spark, shop), "today") == [(1,)]


def test_kpi_subset_matches_filtered_full_result(spark, messy_shop):
    shop = Shop(spark, messy_shop)
    subset_df = compute_kpi_values(
        shop,
        DEFAULT_AS_OF,
        ["uk", "fr"],
        ["new_gift", "live_subs"],
        ["current", "last_month"],
    )
    predicate = "market IN ('uk', 'fr') AND metric IN ('new_gift', 'live_subs') AND period IN ('current', 'last_month')"
    assert collect_sorted(subset_df) == collect_sorted(
        compute_kpi_values(shop, DEFAULT_AS_OF).filter(predicate)
    )


@pytest.mark.parametrize(
    "choice",
    [{"markets": "de"}, {"metrics": "revenue"}, {"periods": "week"}, {"markets": []}],
)
def test_unknown_names_are_rejected_before_reading(spark, choice):
    with pytest.raises(ValueError, match="choose from"):
        compute_kpi_values(Shop(spark, "/no/such/folder"), DEFAULT_AS_OF, **choice)
