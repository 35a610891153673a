"""Compute KPI values for any selection of markets, metrics and periods in a single Spark plan."""

from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally.arguments import choose
from boxtally.functions.codes import code_in
from boxtally.functions.periods import (
    ALL_DATES,
    CURRENT_PERIOD,
    PERIODS,
    DateRange,
    get_bounding_range,
    get_period_ranges,
)
from boxtally.metrics import eu, fr, itemised, us
from boxtally.metrics.series import (
    LIVE_METRIC,
    METRICS,
    NEW_SUBS,
    PERIOD_METRICS,
    SERIES_COLUMNS,
    SERIES_KEY,
    series,
)
from boxtally.operators.calendar import explode_periods, filter_by_business_days
from boxtally.operators.frames import create_literal_df, stack
from boxtally.operators.joins import bloom_prefilter
from boxtally.operators.tally import tally
from boxtally.rules import EU_MARKETS, EUROPEAN_SEGMENT, MARKETS
from boxtally.sources.shop import Shop

KPI_KEY = (*SERIES_KEY, "period")


class FactScope(NamedTuple):
    """The markets and business days to build facts for."""

    shop: Shop
    markets: Sequence[str]
    days: DateRange

    def details(
        self, detail_df: DataFrame, parent_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Prefilter undated detail rows, such as order items, by their parent's date to reduce shuffle size."""
        if self.days.first is None:
            return detail_df
        return bloom_prefilter(
            detail_df,
            parent_df.filter(self.days.hold_stored("created_at", self.shop.offsets)),
            join_keys,
        )


def _build_itemised_order_facts(scope: FactScope) -> DataFrame:
    valid_orders = itemised.valid_orders(scope.shop.orders, scope.markets)
    return itemised.build_order_facts(
        valid_orders,
        scope.details(scope.shop.order_items, valid_orders, eu.ORDER_KEY),
        scope.markets,
    )


def _build_us_new_sub_facts(scope: FactScope) -> DataFrame:
    return us.new_sub_facts(scope.shop.us_subscriptions, scope.shop.us_profiles)


def _build_us_cancel_facts(scope: FactScope) -> DataFrame:
    return us.cancel_facts(
        scope.shop.actions, scope.shop.us_subscriptions, scope.shop.us_profiles
    )


def _build_us_list_join_facts(scope: FactScope) -> DataFrame:
    return us.build_list_join_facts(scope.shop.us_invitations, scope.shop.lookups)


def _build_eu_new_sub_facts(scope: FactScope) -> DataFrame:
    subscriptions = eu.filter_markets(scope.shop.eu_subscriptions, scope.markets)
    gift_cards = scope.details(scope.shop.eu_giftcards, subscriptions, eu.ORDER_KEY)
    return eu.build_new_sub_facts(subscriptions, eu.count_order_gift_cards(gift_cards))


def _build_eu_cancel_facts(scope: FactScope) -> DataFrame:
    return eu.build_cancel_facts(eu.filter_markets(scope.shop.actions, scope.markets))


def _build_fr_sale_facts(scope: FactScope) -> DataFrame:
    valid_orders = fr.filter_valid_orders(scope.shop.orders)
    return fr.build_sale_facts(
        valid_orders,
        scope.details(scope.shop.fr_lines, valid_orders, ["order_id"]),
        scope.shop.settings,
    )


def _build_fr_cancel_facts(scope: FactScope) -> DataFrame:
    line_actions = fr.score_line_actions(scope.shop.actions).withColumnRenamed(
        "line_id", "id"
    )
    return fr.cancel_facts(
        scope.shop.actions, scope.details(scope.shop.fr_lines, line_actions, ["id"])
    )


class FactSource(NamedTuple):
    """A fact builder and the markets and metrics it covers."""

    markets: Collection[str]
    metrics: Collection[str]
    facts: Callable[[FactScope], DataFrame]


FACT_SOURCES = (
    FactSource(itemised.MARKETS, ["orders"], _build_itemised_order_facts),
    FactSource(["us"], NEW_SUBS, _build_us_new_sub_facts),
    FactSource(["us"], ["cancels"], _build_us_cancel_facts),
    FactSource(["us"], ["list_joins"], _build_us_list_join_facts),
    FactSource(EU_MARKETS, NEW_SUBS, _build_eu_new_sub_facts),
    FactSource(EU_MARKETS, ["cancels"], _build_eu_cancel_facts),
    FactSource(["fr"], [*NEW_SUBS, "orders"], _build_fr_sale_facts),
    FactSource(["fr"], ["cancels"], _build_fr_cancel_facts),
)


def build_period_facts(
    shop: Shop,
    markets: Collection[str] = MARKETS,
    metrics: Collection[str] = PERIOD_METRICS,
    days: DateRange = ALL_DATES,
) -> DataFrame:
    """Build facts for the given markets, metrics and days, reading only the required tables."""
    fact_dfs = []
    for source in FACT_SOURCES:
        selected_markets = [market for market in source.markets if market in markets]
        selected_metrics = [metric for metric in source.metrics if metric in metrics]
        if selected_markets and selected_metrics:
            facts = source.facts(FactScope(shop, selected_markets, days))
            needs_metric_filter = len(selected_metrics) < len(source.metrics)
            fact_dfs.append(
                facts.filter(code_in("metric", selected_metrics))
                if needs_metric_filter
                else facts
            )
    return stack(fact_dfs).filter(days.hold_stored("created_at", shop.offsets))


def get_eu_live_subscriptions(
    shop: Shop, markets: Collection[str] = EU_MARKETS
) -> DataFrame:
    """Return the live Spanish and UK subscriptions."""
    skus = eu.read_box_skus(shop.lookups, markets, shop.settings)
    return eu.get_live_subscriptions(
        eu.filter_markets(shop.eu_subscriptions, markets),
        shop.eu_boxes,
        shop.actions,
        skus,
    )


def get_fr_live_subscriptions(shop: Shop) -> DataFrame:
    """Return the live French subscription lines."""
    return fr.live_roster(
        shop.fr_lines, shop.fr_line_boxes, shop.orders, fr.current_box_id(shop.lookups)
    )


def live_subscriptions(shop: Shop, markets: Collection[str] = MARKETS) -> DataFrame:
    """Return ``market``, ``segment`` and ``subscription_id`` for every live subscription in the given markets."""
    european_segment = F.lit(EUROPEAN_SEGMENT).alias("segment")
    live_dfs = []
    if "us" in markets:
        us_live_df = us.live_roster(
            shop.us_subscriptions, shop.us_profiles, shop.lookups
        )
        live_dfs.append(us_live_df.select("market", "segment", "subscription_id"))
    if any(market in markets for market in EU_MARKETS):
        live_dfs.append(
            get_eu_live_subscriptions(shop, markets).select(
                "market", european_segment, "subscription_id"
            )
        )
    if "fr" in markets:
        live_dfs.append(
            get_fr_live_subscriptions(shop).select(
                "market", european_segment, F.col("line_id").alias("subscription_id")
            )
        )
    return stack(live_dfs)


def build_live_facts(live_df: DataFrame) -> DataFrame:
    """Build one current-period fact per live subscription."""
    return live_df.selectExpr(
        "market",
        "segment",
        f"'{LIVE_METRIC}' AS metric",
        f"'{CURRENT_PERIOD}' AS period",
        "1L AS weight",
    )


def build_zero_facts(
    spark: SparkSession,
    markets: Collection[str],
    metrics: Collection[str],
    periods: Collection[str],
) -> DataFrame:
    """Build one zero-weight fact per dashboard value, so missing values aggregate to 0 without a join."""
    zero_rows = [
        (market, segment, metric, period, 0)
        for market, segment, metric in series(markets, metrics)
        for period in periods
        if (metric == LIVE_METRIC) == (period == CURRENT_PERIOD)
    ]
    return create_literal_df(
        spark, {**SERIES_COLUMNS, "period": "string", "weight": "bigint"}, zero_rows
    )


def compute_kpi_values(
    shop: Shop,
    as_of: datetime,
    markets: str | Collection[str] = MARKETS,
    metrics: str | Collection[str] = METRICS,
    periods: str | Collection[str] = PERIODS,
) -> DataFrame:
    """Compute ``value`` per market, segment, metric and period, defaulting to 0.

    ``as_of`` only sets the period boundaries. It does not filter out later rows, and statuses reflect current state.
    """
    markets = choose("market", markets, MARKETS)
    metrics = choose("metric", metrics, METRICS)
    periods = choose("period", periods, PERIODS)
    fact_dfs = [build_zero_facts(shop.spark, markets, metrics, periods)]
    if LIVE_METRIC in metrics and CURRENT_PERIOD in periods:
        fact_dfs.append(build_live_facts(live_subscriptions(shop, markets)))
    calendar_periods = [period for period in periods if period != CURRENT_PERIOD]
    if calendar_periods and series(markets, set(metrics) - {LIVE_METRIC}):
        facts = build_period_facts(
            shop,
            markets,
            metrics,
            get_bounding_range(get_period_ranges(as_of, calendar_periods).values()),
        )
        fact_dfs.append(explode_periods(facts, as_of, calendar_periods, shop.offsets))
    return tally(stack(fact_dfs), KPI_KEY)


def compute_daily_values(shop: Shop, days: DateRange = ALL_DATES) -> DataFrame:
    """Compute ``value`` per series and ``business_day``, keeping only positive values."""
    facts = filter_by_business_days(
        build_period_facts(shop, days=days), offsets=shop.offsets
    )
    return tally(facts, [*SERIES_KEY, "business_day"]).filter("value > 0")
