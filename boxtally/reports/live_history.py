"""Reconstruct the exact daily history of the published live-subscriber count from the change logs.

Instead of computing a snapshot per day, convert each row version to a date span, apply the published rules
to the spans between a subscription's (or profile's) changes, and aggregate only the span starts and ends.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally import rules
from boxtally.folders import materialize
from boxtally.functions.clock import on_date, to_us_business_day
from boxtally.functions.codes import decode
from boxtally.metrics import eu, fr, us
from boxtally.operators.frames import stack
from boxtally.operators.sequences import fill_gaps
from boxtally.operators.spans import (
    OPEN_END_DATE,
    minima_over_time,
    join_overlapping_spans,
    sums_over_time,
    build_version_spans,
)
from boxtally.session import shuffle_partitions
from boxtally.sources.shop import Shop

SEGMENT_KEY = ["market", "segment"]
SPAN_COLUMNS = ["since", "until"]


def live_subs_history(
    spark: SparkSession, source_dir: str, as_of: datetime = rules.DEFAULT_AS_OF
) -> DataFrame:
    """Count live subscribers per market and segment at the end of each business day, from the first positive count.

    Each day reflects the row versions replicated to the reporting copy, and the European subscriptions and actions
    loaded, by the end of that day. Profiles, orders and type priorities have no change log and use current values.
    """
    shop = Shop(spark, source_dir)
    last_day = on_date(as_of.date())
    boxes, lookups = (
        materialize(_read_version_spans(shop, table, "row_id"))
        for table in ("box_changes", "shop_lookup_changes")
    )
    european_spans = stack(
        [_eu_spans(shop, boxes, lookups), _fr_spans(shop, boxes, lookups)]
    )
    live_spans = stack(
        [
            _us_spans(shop),
            european_spans.withColumn("segment", F.lit(rules.EUROPEAN_SEGMENT)),
        ]
    )
    counts = sums_over_time(
        live_spans.withColumn("value", F.lit(1)), SEGMENT_KEY, ["value"]
    ).filter(F.col("since") <= last_day)
    return fill_gaps(
        counts.selectExpr(*SEGMENT_KEY, "since AS business_day", "value"),
        SEGMENT_KEY,
        "business_day",
        last_day,
    )


def _read_version_spans(shop: Shop, table: str, key: str) -> DataFrame:
    return build_version_spans(shop.table(table), key, F.to_date("changed_at"))


def _us_spans(shop: Shop) -> DataFrame:
    versions = build_version_spans(
        shop.table("us_subscription_changes"), "id", to_us_business_day("changed_at")
    )
    # Keep each rank in one pool so it is shuffled only once, then take the overall minimum across the three pools.
    ranks = us.ranks_by_pool()
    ranks["overall"] = F.when(
        ranks["billed"].isNull() & ranks["gift"].isNull(), ranks["overall"]
    )
    ranked = us.with_priority(us.with_join_keys(versions), shop.lookups)
    min_ranks = minima_over_time(
        ranked, ["profile_id"], ranks, shuffle_partitions(shop.spark)
    )
    pool_ranks = us.with_segment(
        min_ranks.withColumn("overall", F.least(*ranks)), shop.us_profiles
    )
    live_spans = pool_ranks.select(
        "segment", *SPAN_COLUMNS, F.inline(us.firsts())
    ).filter("switched_on")
    return live_spans.selectExpr("'us' AS market", "segment", *SPAN_COLUMNS)


def _eu_spans(shop: Shop, boxes: DataFrame, lookups: DataFrame) -> DataFrame:
    boxes = eu.filter_markets(boxes)
    load_span = {"since": F.to_date("loaded_at"), "until": F.expr(OPEN_END_DATE)}
    subscriptions = eu.filter_markets(shop.eu_subscriptions).withColumns(load_span)
    box_flags = {
        "sent": eu.is_sent(),
        "paid": eu.is_paid(),
        "paid_and_sent": eu.is_paid() & eu.is_sent(),
    }

    row_id_desc = {
        "row": F.struct(F.bitwise_not("row_id").alias("order"), "config_value")
    }
    configs = eu.get_box_configs(lookups, rules.EU_MARKETS, shop.settings)
    skus = minima_over_time(
        configs, ["config_path", "market"], row_id_desc
    ).withColumns(
        {
            "sku": F.col("row.config_value"),
            "has_current": F.col("config_path")
            == decode("market", shop.settings.current_sku_path),
            "has_next": F.col("config_path")
            == decode("market", shop.settings.next_sku_path),
        }
    )
    debits = boxes.filter(eu.is_debited()).withColumn("sku", F.lower("box_sku"))
    # Safe to broadcast: like the current French box below, each setting has at most one span per day.
    matched_debits = join_overlapping_spans(
        debits, F.broadcast(skus), ["sku", "market"]
    )

    balances = sums_over_time(
        eu.score_actions(shop.actions).withColumns(load_span), eu.PROFILE_KEY, ["score"]
    )
    recurring = subscriptions.filter("duration < 0").withColumnRenamed(
        "recurring_profile_id", "profile_id"
    )
    suspended = join_overlapping_spans(
        recurring.drop("duration"), balances.filter("score < 0"), eu.PROFILE_KEY
    )

    input_spans = stack(
        [subscriptions, boxes.withColumns(box_flags), matched_debits, suspended]
    )
    counts = sums_over_time(
        input_spans,
        eu.SUBSCRIPTION_KEY,
        ["duration", *box_flags, "has_current", "has_next", "score"],
    )
    cohort_flags = {name: F.col(name) > 0 for name in ("has_current", "has_next")}
    return eu.assign_cohorts(
        counts.filter("score = 0").withColumns(cohort_flags)
    ).select("market", *SPAN_COLUMNS)


def _fr_spans(shop: Shop, boxes: DataFrame, lookups: DataFrame) -> DataFrame:
    # A line is live while recurring or while it has some but not all of its boxes, which requires a term of at least two.
    line_versions = _read_version_spans(shop, "fr_line_changes", "id").filter(
        "quantity < 0 OR quantity > 1"
    )
    lines = line_versions.join(
        fr.filter_valid_orders(shop.orders), "order_id", "left_semi"
    )
    boxes = boxes.filter("market = 'fr'").withColumnRenamed("order_detail_id", "id")
    open_boxes = lookups.filter(fr.is_open_box()).withColumn("market", F.lit("fr"))
    current_box = F.broadcast(
        minima_over_time(open_boxes, ["market"], {"box_id": F.col("box_id")})
    )
    input_spans = [
        lines.withColumn("active", fr.is_active()),
        boxes.withColumns({"sent": fr.is_sent(), "waiting": fr.is_pending_shipment()}),
        join_overlapping_spans(
            boxes.filter(fr.is_taken()), current_box, ["box_id", "market"]
        ).withColumn("takes_current", F.lit(True)),
    ]
    counts = sums_over_time(
        stack(input_spans),
        ["id"],
        ["quantity", "active", "sent", "waiting", "takes_current"],
    )
    cohort_flags = {name: F.col(name) > 0 for name in ("active", "takes_current")}
    return fr.in_cohorts(counts.withColumns(cohort_flags)).selectExpr(
        "'fr' AS market", *SPAN_COLUMNS
    )
