"""Test overriding business rules with a settings file."""

from pathlib import Path

import pytest

from boxtally.plans import refresh, serving
from boxtally.reports.boards import rule_change_impact
from boxtally.settings import DEFAULTS, parse_settings
from tests.compare import collect_sorted
from tests.shops import TODAY, WAITLISTS, rows

OVERRIDES_TOML = """
[us]
day_offset_hours = 8
[fr]
self_terms = [-3]
gift_terms = []
[es]
current_sku_path = "Box/Previous_SKU"
[uk]
day_offset_hours = -1
targets.women.orders.this_month = 60
"""


def test_overrides_apply_per_market_in_impact_report_and_refresh(
    spark, make_shop, tmp_path, output
):
    settings_file = tmp_path / "settings.toml"
    settings_file.write_text(OVERRIDES_TOML)
    eu_markets = [("es",), ("uk",)]
    previous_sku_rows = rows(
        "market",
        *eu_markets,
        kind="config",
        config_path="box/previous_sku",
        config_value="A",
    )
    shop = make_shop(
        shop_lookups=[*WAITLISTS, *previous_sku_rows],
        us_invitations=rows(
            "email waitlist_id created_at", ("ana", 11, "2024-01-15 07:59")
        ),
        shop_orders=rows(
            "entity_id market status_id customer_id created_at", (1, "fr", 1, 2, TODAY)
        ),
        fr_lines=rows(
            "id quantity gift_card_id",
            (1, -3, 0),
            (2, 3, 9),
            order_id=1,
            line_type="SUB",
        ),
        eu_subscriptions=rows(
            "market",
            *eu_markets,
            subscription_id=1,
            duration=-1,
            created_at="2023-11-30 23:00",
        ),
        eu_boxes=rows(
            "market",
            *eu_markets,
            subscription_id=1,
            box_sku="A",
            payment_status="paid_at",
        ),
    )
    impact = collect_sorted(rule_change_impact(spark, shop, str(settings_file)))
    assert (
        len(impact) == 97
        and ("uk", "women", "orders", "this_month", 0, 0, 0, 60) in impact
    )
    assert [
        (market, metric, period, delta)
        for market, _, metric, period, _, _, delta, _ in impact
        if delta
    ] == [
        ("es", "live_subs", "current", 1),
        *[("fr", "new_gift", "this_month", -1), ("fr", "new_gift", "today", -1)],
        *[("fr", "new_self", "this_month", 1), ("fr", "new_self", "today", 1)],
        ("uk", "new_self", "last_month", 1),
        *[("us", "list_joins", "today", -1), ("us", "list_joins", "yesterday", 1)],
    ]

    published_df = refresh.kpi_snapshot(
        spark, shop, output, settings_file=str(settings_file)
    )
    assert collect_sorted(published_df.drop("as_of")) == [
        (*row[:4], row[5]) for row in impact
    ]
    assert ("uk", 60) in collect_sorted(
        serving.board(spark, output, "targets", str(settings_file)), "market", "target"
    )
    tiles_df = serving.publish_tiles(spark, output, str(settings_file))
    assert ("orders_uk_w_month", 60) in collect_sorted(tiles_df, "tile_id", "max_value")


def test_empty_settings_return_defaults():
    assert (
        parse_settings("") == parse_settings("[us]") == DEFAULTS
        and DEFAULTS.moved_metrics() == {}
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[de]", "unknown market 'de'"),
        ("us.day_offset = 8", "unknown us setting"),
        ("us.self_terms = [1]", "unknown us setting"),
        ("us = 8", "unknown us setting"),
        ("us.day_offset_hours = '8'", "whole numbers"),
        ("us.day_offset_hours = true", "whole numbers"),
        ("fr.gift_terms = 2", "a list of terms"),
        ("fr.gift_terms = [2.5]", "whole numbers"),
        ("es.next_sku_path = 1", "a text"),
        ("uk.targets.men.orders.today = 1", "no value on the boards"),
        ("uk.targets = 60", "no value on the boards"),
    ],
)
def test_invalid_settings_are_rejected_before_any_table_is_read(
    spark, tmp_path, output, text, complaint
):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        refresh.kpi_snapshot(
            spark, "/no/such/folder", output, settings_file=f"{tmp_path}/settings.toml"
        )
    assert not Path(output).exists()
