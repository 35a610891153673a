"""Subscription-level detail and cohort breakdowns for the live-subscriber tiles."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally import rules
from boxtally.metrics import eu, fr, us
from boxtally.metrics.values import get_eu_live_subscriptions, get_fr_live_subscriptions
from boxtally.operators.frames import create_literal_df, stack
from boxtally.sources.shop import Shop


def best_per_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top-ranked eligible live subscription for each US profile."""
    shop = Shop(spark, source_dir)
    selections = us.select_live_per_profile(
        shop.us_subscriptions, shop.us_profiles, shop.lookups
    ).filter("eligible > 0")
    return selections.select(
        "profile_id",
        "vertical_id",
        "best.subscription_id",
        "best.subscription_type",
        "eligible",
    )


def live_rule_gap_us(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the published US count with the one-per-profile count, by segment and gift flag."""
    shop = Shop(spark, source_dir)
    selections = us.select_live_per_profile(
        shop.us_subscriptions, shop.us_profiles, shop.lookups
    ).filter("segment IS NOT NULL")
    is_gift = f"subscription_type = {rules.US_GIFT_TYPE}"
    # Positions 0 to 2 come from the published rule; position 3 comes from the one-per-profile rule.
    exploded = selections.selectExpr(
        "segment", "best", "posexplode(array_append(firsts, best)) AS (position, pick)"
    )
    flagged = exploded.filter("pick.switched_on").selectExpr(
        "segment",
        f"pick.{is_gift} AS is_gift",
        "position < 3 AS is_published",
        "pick = best AS is_best",
    )
    all_groups = [
        (segment, gift)
        for segment in rules.US_VERTICAL_SEGMENTS.values()
        for gift in (False, True)
    ]
    return (
        stack(
            [
                flagged,
                create_literal_df(
                    spark, {"segment": "string", "is_gift": "boolean"}, all_groups
                ),
            ]
        )
        .groupBy("segment", "is_gift")
        .agg(
            F.expr("count_if(is_published) AS published"),
            F.expr("count_if(NOT is_published) AS per_profile"),
            F.expr("count_if(is_published AND is_best) AS in_both"),
        )
        .withColumn("only_published", F.expr("published - in_both"))
        .withColumn("only_per_profile", F.expr("per_profile - in_both"))
        .drop("in_both")
    )


def live_roster_eu(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per live Spanish or UK subscription, with the cohort that qualifies it."""
    return get_eu_live_subscriptions(Shop(spark, source_dir))


def live_roster_fr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per live French order line, with the cohort that qualifies it."""
    return get_fr_live_subscriptions(Shop(spark, source_dir)).select(
        "line_id", "order_id", "quantity", "cohort", "boxes"
    )


def _filter_cohort(roster: DataFrame, cohort: str) -> DataFrame:
    return roster.filter(F.col("cohort") == cohort).drop("cohort")


def eu_recurring_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return Spanish and UK recurring subscriptions that are debited for the current box and not suspended."""
    return _filter_cohort(live_roster_eu(spark, source_dir), "recurring_current")


def eu_recurring_next(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return Spanish and UK recurring subscriptions that are debited only for the next box and not suspended."""
    return _filter_cohort(live_roster_eu(spark, source_dir), "recurring_next")


def eu_fixed_in_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return Spanish and UK fixed-term subscriptions with some, but not all, paid boxes sent."""
    return _filter_cohort(_eu_fixed_terms(Shop(spark, source_dir)), "fixed_in_progress")


def eu_fixed_not_started(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return Spanish and UK fixed-term subscriptions with no boxes sent and some, but not all, paid."""
    return _filter_cohort(_eu_fixed_terms(Shop(spark, source_dir)), "fixed_not_started")


def fr_recurring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return active recurring French lines that include the current box."""
    return _filter_cohort(live_roster_fr(spark, source_dir), "recurring")


def fr_fixed_in_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return French fixed-term lines with some, but not all, boxes sent."""
    return _filter_cohort(live_roster_fr(spark, source_dir), "fixed_in_progress")


def fr_fixed_not_started(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return active French fixed-term lines with no boxes sent and some, but not all, pending shipment."""
    return _filter_cohort(live_roster_fr(spark, source_dir), "fixed_not_started")


def _eu_fixed_terms(shop: Shop) -> DataFrame:
    """Build the Spanish and UK fixed-term cohorts. Settings and suspensions do not apply, so they are not read."""
    return eu.build_box_cohorts(
        shop.eu_subscriptions.filter("duration > 0"), shop.eu_boxes, eu.NO_BOX_SKUS
    ).drop("profile_id")


def _european_roster(eu_roster: DataFrame, fr_roster: DataFrame) -> DataFrame:
    return stack(
        [
            eu_roster.selectExpr(
                "market", "subscription_id", "duration AS term", "cohort", "boxes"
            ),
            fr_roster.selectExpr(
                "market",
                "line_id AS subscription_id",
                "quantity AS term",
                "cohort",
                "boxes",
            ),
        ]
    )


def cohort_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union all seven European cohorts. They are disjoint, so no deduplication is needed."""
    shop = Shop(spark, source_dir)
    return _european_roster(
        get_eu_live_subscriptions(shop), get_fr_live_subscriptions(shop)
    )


def subtotal_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count European live subscribers by term, with a subtotal per market and a grand total."""
    all_markets = create_literal_df(
        spark, {"market": "string"}, [(market,) for market in (*rules.EU_MARKETS, "fr")]
    )
    term_counts = cohort_union(spark, source_dir).groupBy("market", "term").count()
    rolled_up = (
        stack([term_counts, all_markets])
        .rollup("market", "term")
        .agg(
            F.grouping_id().alias("level"),
            F.expr("coalesce(sum(count), 0) AS live_subs"),
        )
    )
    return rolled_up.filter("level > 0 OR live_subs > 0").selectExpr(
        "CASE level WHEN 0 THEN 'term' WHEN 1 THEN 'market' ELSE 'total' END AS grain",
        "coalesce(market, 'all') AS market",
        "term",
        "live_subs",
    )


def remaining_term(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the boxes still owed on live European fixed-term subscriptions, by market, term and boxes remaining."""
    shop = Shop(spark, source_dir)
    fr_fixed_terms = fr.live_roster(
        shop.fr_lines.filter("quantity > 0"),
        shop.fr_line_boxes,
        shop.orders,
        F.lit(None),
    )
    boxes_left = F.expr(
        "CAST(term - IF(cohort = 'fixed_in_progress', boxes, 0) AS int) AS boxes_left"
    )
    return (
        _european_roster(_eu_fixed_terms(shop), fr_fixed_terms)
        .groupBy("market", "term", boxes_left)
        .agg(F.count("*").alias("subscriptions"))
        .withColumn("boxes_owed", F.expr("subscriptions * boxes_left"))
    )
