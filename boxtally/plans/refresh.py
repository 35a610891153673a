"""Jobs that refresh the KPI table by tier.

Schedule ``tick`` every five minutes, ``daily`` at 00:01 and ``monthly`` at 00:01 on the first of the month.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally import rules
from boxtally.arguments import choose
from boxtally.folders import resolve_output_folder, passing_steps
from boxtally.functions.clock import timestamp_ntz_lit
from boxtally.functions.codes import code_in, text_in
from boxtally.functions.periods import (
    CURRENT_PERIOD,
    DateRange,
    get_bounding_range,
    get_period_ranges,
)
from boxtally.metrics import eu
from boxtally.metrics.sales import is_successful_order
from boxtally.metrics.series import SERIES_COLUMNS
from boxtally.metrics.values import KPI_KEY, compute_kpi_values, build_period_facts
from boxtally.operators.frames import stack
from boxtally.rules import DEFAULT_AS_OF, EU_MARKETS, MARKETS
from boxtally.session import run_concurrently
from boxtally.settings import read_settings
from boxtally.sinks.lease import LEASE_WAIT_SECONDS, lease
from boxtally.sinks.tables import VersionedTable
from boxtally.sources.shop import Shop

log = logging.getLogger(__name__)

TIER_PERIODS = {
    "tick": ("current", "today", "this_month"),
    "daily": ("yesterday",),
    "monthly": ("last_month",),
}
TIERS = tuple(TIER_PERIODS)

KPI_COLUMNS = {
    **SERIES_COLUMNS,
    "period": "string",
    "value": "bigint",
    "as_of": "timestamp_ntz",
}

Materialize = Callable[[DataFrame], DataFrame]


def _kpi_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/kpi", KPI_COLUMNS)


def read_kpis(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the KPI table: ``value`` per market, segment, metric and period, with the ``as_of`` of its refresh."""
    return _kpi_table(spark, output_dir).read()


def refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tiers: str | Collection[str] = "tick",
    as_of: datetime = DEFAULT_AS_OF,
    markets: str | Collection[str] = MARKETS,
    settings_file: str | None = None,
    wait: float = 0,
    force: bool = False,
) -> DataFrame:
    """Recompute the given tiers and markets, upsert them into the KPI table, and return the full table.

    Orders and actions ingested into ``output_dir`` are read from there. Rows for other markets and tiers are
    unchanged. Rows with a later ``as_of`` are also kept, unless ``force`` is set. The update is atomic, so an
    interrupted run publishes nothing. If another run holds the lease for any of these markets and tiers,
    raises ``AlreadyRunning`` after ``wait`` seconds.
    """
    tiers = choose("tier", tiers, TIERS)
    markets = choose("market", markets, MARKETS)
    periods = [period for tier in tiers for period in TIER_PERIODS[tier]]
    shop = Shop(
        spark, source_dir, read_settings(spark, settings_file), loads_dir=output_dir
    )
    output_dir = resolve_output_folder(spark, output_dir)
    lease_keys = [f"{market}-{tier}" for market in markets for tier in tiers]
    with lease(spark, f"{output_dir}/_leases", lease_keys, wait), passing_steps(
        spark
    ) as materialize:
        # Materialize the results first so that the KPI table is locked only for the upsert.
        updates_df = stack(
            run_concurrently(
                spark,
                materialize,
                _build_kpi_plans(shop, as_of, markets, periods, materialize),
            )
        )
        kpis_df = _kpi_table(spark, output_dir).update(
            lambda existing_df: _upsert_latest(existing_df, updates_df, force)
        )
    log.info(
        "refreshed %s for %s as of %s", ", ".join(tiers), ", ".join(markets), as_of
    )
    return kpis_df


def _build_kpi_plans(
    shop: Shop,
    as_of: datetime,
    markets: Collection[str],
    periods: Collection[str],
    materialize: Materialize,
) -> list[DataFrame]:
    """Build one plan for live subscribers, if requested, and one for calendar periods. Markets share scans in each."""
    as_of_lit = timestamp_ntz_lit(as_of)
    calendar_periods = [period for period in periods if period != CURRENT_PERIOD]
    # Building the plans validates the sources, so an invalid source fails the run before anything is written.
    live_plans = (
        [compute_kpi_values(shop, as_of, markets, periods=CURRENT_PERIOD)]
        if CURRENT_PERIOD in periods
        else []
    )
    build_period_facts(shop, markets)

    filtered_shop = _filter_shop(
        shop,
        markets,
        get_bounding_range(get_period_ranges(as_of, calendar_periods).values()),
        materialize,
    )
    return [
        plan.withColumn("as_of", as_of_lit)
        for plan in (
            *live_plans,
            compute_kpi_values(filtered_shop, as_of, markets, periods=calendar_periods),
        )
    ]


class _FilteredShop(Shop):
    """A ``Shop`` that overrides some tables with pre-filtered DataFrames."""

    def __init__(self, base_shop: Shop, filtered_tables: Mapping[str, DataFrame]):
        super().__init__(
            base_shop.spark, base_shop.source, base_shop.settings, base_shop.loads_dir
        )
        self._whole = base_shop
        self._parts = filtered_tables

    def table(self, name: str) -> DataFrame:
        return self._parts[name] if name in self._parts else self._whole.table(name)


def _filter_countable_orders(orders_df: DataFrame) -> DataFrame:
    """Keep orders whose status counts in their market. Only the French rules need ``customer_id``."""
    is_us = F.expr("market = 'us'")
    is_fr = F.expr("market = 'fr'")
    is_valid_in_fr = is_fr & code_in("status_id", rules.FR_VALID_ORDER_STATUSES)
    countable_df = orders_df.filter(
        (is_us & is_successful_order()) | eu.is_valid_order() | is_valid_in_fr
    )
    return countable_df.withColumn(
        "customer_id", F.when(is_fr, F.col("customer_id"))
    ).drop("updated_at")


def _filter_cancellation_actions(actions_df: DataFrame) -> DataFrame:
    """Keep actions that affect their market's cancellations. ``loaded_at`` is nulled because no period uses it."""
    is_us_cancellation = F.expr(
        f"market = 'us' AND cancellation_reason != {rules.US_IGNORED_CANCEL_REASON}"
    )
    is_scored_eu_action = code_in("market", EU_MARKETS) & text_in(
        "action_name", *rules.EU_ACTION_SCORES
    )
    is_scored_fr_action = F.expr("market = 'fr' AND action_value IS NOT NULL")
    relevant_df = actions_df.filter(
        is_us_cancellation | is_scored_eu_action | is_scored_fr_action
    )
    return relevant_df.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz")).drop(
        "remark"
    )


def _filter_shop(
    shop: Shop,
    markets: Collection[str],
    date_range: DateRange,
    materialize: Materialize,
) -> Shop:
    """Return a shop with orders and actions filtered to the given markets and dates, materialized for reuse.

    They are read up to four times, so rows and values that no period uses are pruned. The metric rules
    reapply their own filters downstream.
    """
    tables = {"shop_orders": _filter_countable_orders(shop.orders)}
    # US-only and Spain/UK-only runs read the actions just once, so there is no need to materialize them.
    if not (set(markets) == {"us"} or set(markets) <= set(EU_MARKETS)):
        tables["subscription_actions"] = _filter_cancellation_actions(shop.actions)
    is_in_scope = code_in("market", markets) & date_range.hold_stored(
        "created_at", shop.offsets
    )
    filtered_dfs = run_concurrently(
        shop.spark, materialize, [df.filter(is_in_scope) for df in tables.values()]
    )
    return _FilteredShop(shop, dict(zip(tables, filtered_dfs, strict=True)))


def _upsert_latest(
    existing_df: DataFrame, updates_df: DataFrame, force: bool
) -> DataFrame:
    """Keep the row with the latest ``as_of`` per key. Updates take precedence on ties, or always with ``force``."""
    combined_df = stack(
        [
            existing_df.withColumn("is_fresh", F.lit(False)),
            updates_df.withColumn("is_fresh", F.lit(True)),
        ]
    )
    precedence = ("is_fresh", "as_of") if force else ("as_of", "is_fresh")
    latest_df = combined_df.groupBy(*KPI_KEY).agg(
        F.max(F.struct(*precedence, "value")).alias("winner")
    )
    return latest_df.select(*KPI_KEY, "winner.*")


def kpi_snapshot(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    settings_file: str | None = None,
) -> DataFrame:
    """Run the initial full refresh: publish all metrics, markets and periods with a single ``as_of``."""
    return refresh(spark, source_dir, output_dir, TIERS, as_of, MARKETS, settings_file)


def restart(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    as_of: datetime,
    settings_file: str | None = None,
) -> DataFrame:
    """Recover from an outage: wait for a killed run's leases to expire, then run a full refresh.

    The table holds only the latest periods, so this also catches up on any missed daily or monthly closes.
    """
    return refresh(
        spark,
        source_dir,
        output_dir,
        TIERS,
        as_of,
        MARKETS,
        settings_file,
        wait=LEASE_WAIT_SECONDS,
    )


def tick(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    as_of: datetime,
    markets: Collection[str] = MARKETS,
    settings_file: str | None = None,
) -> DataFrame:
    """Update live subscribers and today's and this month's values."""
    return refresh(spark, source_dir, output_dir, "tick", as_of, markets, settings_file)


def close_day(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    as_of: datetime,
    markets: Collection[str] = MARKETS,
    settings_file: str | None = None,
) -> DataFrame:
    """Publish the values for the day before ``as_of``."""
    return refresh(
        spark, source_dir, output_dir, "daily", as_of, markets, settings_file
    )


def close_month(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    as_of: datetime,
    markets: Collection[str] = MARKETS,
    settings_file: str | None = None,
) -> DataFrame:
    """Publish the values for the month before ``as_of``."""
    return refresh(
        spark, source_dir, output_dir, "monthly", as_of, markets, settings_file
    )


def _refresh_when_available(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    tiers: str | Collection[str],
    as_of: datetime,
    markets: Collection[str],
    settings_file: str | None = None,
) -> DataFrame:
    output_dir = resolve_output_folder(spark, output_dir)
    for tier in choose("tier", tiers, TIERS):
        kpis_df = refresh(
            spark, source_dir, output_dir, tier, as_of, markets, settings_file
        )
    return kpis_df


def refresh_us(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tiers: str | Collection[str] = TIERS,
    as_of: datetime = DEFAULT_AS_OF,
    settings_file: str | None = None,
) -> DataFrame:
    """Refresh one or more tiers sequentially for the US."""
    return _refresh_when_available(
        spark, source_dir, output_dir, tiers, as_of, ["us"], settings_file
    )


def refresh_eu(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tiers: str | Collection[str] = TIERS,
    as_of: datetime = DEFAULT_AS_OF,
    markets: str | Collection[str] = EU_MARKETS,
    settings_file: str | None = None,
) -> DataFrame:
    """Refresh one or more tiers sequentially for Spain, the UK or both."""
    markets = choose("market", markets, EU_MARKETS)
    return _refresh_when_available(
        spark, source_dir, output_dir, tiers, as_of, markets, settings_file
    )


def refresh_fr(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tiers: str | Collection[str] = TIERS,
    as_of: datetime = DEFAULT_AS_OF,
    settings_file: str | None = None,
) -> DataFrame:
    """Refresh one or more tiers sequentially for France."""
    return _refresh_when_available(
        spark, source_dir, output_dir, tiers, as_of, ["fr"], settings_file
    )
