"""Order counts for all markets with item-level order data, computed in a single pass over the items."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, functions as F

from boxtally import rules
from boxtally.functions.codes import code_in
from boxtally.metrics import eu, us
from boxtally.metrics.sales import is_successful_order
from boxtally.metrics.series import to_facts

MARKETS = ("us", *rules.EU_MARKETS)


def _select_market_rule(
    markets: Collection[str], us_rule: Column, eu_rule: Column
) -> Column:
    """Select the rule for each row's market. A rule unused by ``markets`` is omitted, so its columns are not read."""
    if "us" not in markets:
        return eu_rule
    return (
        us_rule
        if len(markets) == 1
        else F.when(F.expr("market = 'us'"), us_rule).otherwise(eu_rule)
    )


def valid_orders(orders: DataFrame, markets: Collection[str] = MARKETS) -> DataFrame:
    """Return orders whose status is valid for their market, keyed by ``order_id``."""
    valid_df = orders.filter(
        code_in("market", markets)
        & _select_market_rule(markets, is_successful_order(), eu.is_valid_order())
    )
    return valid_df.selectExpr("market", "entity_id AS order_id", "created_at")


def get_order_segments(
    items: DataFrame, markets: Collection[str] = MARKETS
) -> DataFrame:
    """Derive each order's dashboard ``segment`` from its items, dropping orders that have no segment."""
    eligible_items = items.filter(
        code_in("market", markets)
        & _select_market_rule(markets, us.is_store_item(), eu.is_product_item())
    )
    segment = _select_market_rule(
        markets, us.basket_segment(), F.lit(rules.EUROPEAN_SEGMENT)
    )
    return (
        eligible_items.groupBy(*eu.ORDER_KEY)
        .agg(segment.alias("segment"))
        .filter("segment IS NOT NULL")
    )


def build_order_facts(
    orders: DataFrame, items: DataFrame, markets: Collection[str] = MARKETS
) -> DataFrame:
    """Build one fact per order that has a segment. ``orders`` is the output of ``valid_orders``."""
    # The id is unique within a market, so single-market tables bucketed by it can join without a shuffle.
    join_keys = eu.ORDER_KEY if len(markets) > 1 else ["order_id"]
    return to_facts(
        orders.join(
            get_order_segments(items, markets).select(*join_keys, "segment"), join_keys
        ),
        "orders",
    )
