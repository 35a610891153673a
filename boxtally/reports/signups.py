"""New subscription reports: French offers, gift card overcounting and gift-to-subscriber conversion."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally import rules
from boxtally.folders import materialize
from boxtally.functions.clock import (
    truncate_to_month,
    to_us_business_month,
    whole_days_between,
)
from boxtally.functions.periods import month_label
from boxtally.metrics import eu, fr, us
from boxtally.operators.joins import forward_asof_join
from boxtally.sources.shop import Shop

OFFER_FAMILIES = {
    "new_gift": list(rules.FR_GIFT_OFFERS.values()),
    "new_self": list(rules.FR_SELF_OFFERS.values()),
}


def term_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new French subscriptions per month, pivoted by offer, with gift and self-purchase totals."""
    shop = Shop(spark, source_dir)
    new_subs = fr.new_subs(shop.fr_lines, shop.orders).filter("created_at IS NOT NULL")
    offer_counts = [
        F.expr(f"count_if(offer = '{offer}') AS {offer}")
        for offer in chain(*OFFER_FAMILIES.values())
    ]
    totals = {
        family: F.expr(" + ".join(offers)) for family, offers in OFFER_FAMILIES.items()
    }
    return (
        new_subs.groupBy(month_label("created_at").alias("month_label"))
        .agg(*offer_counts)
        .withColumns(totals)
    )


def offer_family_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpivot the gift and self-purchase totals of ``term_pivot`` to one row per month and metric."""
    return term_pivot(spark, source_dir).unpivot(
        "month_label", list(OFFER_FAMILIES), "metric", "value"
    )


def gift_overcount_eu(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the monthly overcount in published new gifts caused by orders with multiple gift cards."""
    shop = Shop(spark, source_dir)
    new_subs = eu.classify_new_subs(
        shop.eu_subscriptions, eu.count_order_gift_cards(shop.eu_giftcards)
    ).filter("created_at IS NOT NULL")
    monthly = new_subs.groupBy(
        "market", truncate_to_month("created_at").alias("month_start")
    ).agg(
        F.count("*").alias("subscriptions"),
        F.expr("count_if(new_gift > 0) AS gift_subscriptions"),
        F.sum("new_gift").alias("published_gifts"),
    )
    return monthly.withColumn(
        "overcount", F.expr("published_gifts - gift_subscriptions")
    )


def gift_conversion_us(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report conversions to recurring and mean days to convert for US profiles that began with a gift, by gift month."""
    shop = Shop(spark, source_dir)
    subscriptions = us.with_join_keys(shop.us_subscriptions).filter(
        "created_at IS NOT NULL"
    )
    first_subs = subscriptions.groupBy("profile_id").agg(
        F.expr("min(struct(created_at, subscription_id, subscription_type)) AS opener")
    )
    gift_profiles = us.with_segment(
        first_subs.filter(f"opener.subscription_type = {rules.US_GIFT_TYPE}"),
        shop.us_profiles,
    )
    outcomes = forward_asof_join(
        materialize(
            gift_profiles.selectExpr(
                "profile_id", "segment", "opener.created_at AS gifted_at"
            )
        ),
        subscriptions.filter(us.is_recurring()).withColumnRenamed(
            "created_at", "converted_at"
        ),
        ["profile_id"],
        since="gifted_at",
        at="converted_at",
        strictly=True,
    )
    return outcomes.groupBy(
        "segment", to_us_business_month("gifted_at").alias("month_start")
    ).agg(
        F.count("*").alias("profiles"),
        F.count("converted_at").alias("converted"),
        F.avg(whole_days_between(F.col("gifted_at"), F.col("converted_at"))).alias(
            "mean_days"
        ),
    )
