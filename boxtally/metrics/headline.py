"""Compute individual headline metrics directly from the source extracts.

Every function returns ``market, segment, metric, period, value``, with a value of 0 where no rows qualify.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boxtally.functions.periods import CURRENT_PERIOD
from boxtally.metrics import us
from boxtally.metrics.series import LIVE_METRIC, NEW_SUBS
from boxtally.metrics.values import (
    KPI_KEY,
    compute_kpi_values,
    build_live_facts,
    build_zero_facts,
)
from boxtally.operators.frames import stack
from boxtally.operators.tally import tally
from boxtally.rules import DEFAULT_AS_OF, EU_MARKETS
from boxtally.sources.shop import Shop


def live_subs_us(
    spark: SparkSession, source_dir: str, one_per_profile: bool = False
) -> DataFrame:
    """Count live US subscribers in the women's and men's segments.

    The dashboards count a profile up to three times. ``one_per_profile`` counts each eligible profile once instead.
    """
    shop = Shop(spark, source_dir)
    if not one_per_profile:
        return compute_kpi_values(shop, DEFAULT_AS_OF, "us", LIVE_METRIC)
    live_per_profile = us.select_live_per_profile(
        shop.us_subscriptions, shop.us_profiles, shop.lookups
    )
    profiles = live_per_profile.filter("eligible > 0 AND segment IS NOT NULL")
    return tally(
        stack(
            [
                build_zero_facts(spark, ["us"], [LIVE_METRIC], [CURRENT_PERIOD]),
                build_live_facts(profiles),
            ]
        ),
        KPI_KEY,
    )


def new_subs_us(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count new self-purchased and gift US subscriptions that are still active."""
    return compute_kpi_values(Shop(spark, source_dir), as_of, "us", NEW_SUBS)


def orders_us(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count US shop orders, segmented as women's, men's or mixed by the stores of their items."""
    return compute_kpi_values(Shop(spark, source_dir), as_of, "us", "orders")


def cancels_us(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count distinct US subscriptions cancelled in each period."""
    return compute_kpi_values(Shop(spark, source_dir), as_of, "us", "cancels")


def list_joins_us(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count distinct email addresses that joined the tracked US waitlists."""
    return compute_kpi_values(Shop(spark, source_dir), as_of, "us", "list_joins")


def live_subs_eu(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count live recurring and fixed-term subscribers in Spain and the UK."""
    return compute_kpi_values(
        Shop(spark, source_dir), DEFAULT_AS_OF, EU_MARKETS, LIVE_METRIC
    )


def new_subs_eu(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count new Spanish and UK subscriptions. Each counts as a gift once per gift card on its order."""
    return compute_kpi_values(Shop(spark, source_dir), as_of, EU_MARKETS, NEW_SUBS)


def orders_eu(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count Spanish and UK orders that contain a shop product, not just subscriptions or gift cards."""
    return compute_kpi_values(Shop(spark, source_dir), as_of, EU_MARKETS, "orders")


def cancels_eu(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count Spanish and UK billing profiles with more suspensions than reactivations within each period."""
    return compute_kpi_values(Shop(spark, source_dir), as_of, EU_MARKETS, "cancels")


def live_subs_fr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count live recurring and fixed-term subscribers in France."""
    return compute_kpi_values(Shop(spark, source_dir), DEFAULT_AS_OF, "fr", LIVE_METRIC)


def new_subs_fr(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count new self-purchased and gift French subscriptions, excluding the house account."""
    return compute_kpi_values(Shop(spark, source_dir), as_of, "fr", NEW_SUBS)


def orders_fr(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count French orders that contain a shop product."""
    return compute_kpi_values(Shop(spark, source_dir), as_of, "fr", "orders")


def cancels_fr(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count French orders whose subscription actions net to a suspension within each period."""
    return compute_kpi_values(Shop(spark, source_dir), as_of, "fr", "cancels")
