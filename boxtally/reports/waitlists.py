"""US waitlist reports: sign-up counts and conversion to subscriptions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from boxtally.folders import resolve_output_folder
from boxtally.functions.clock import to_us_business_month
from boxtally.functions.codes import code_in
from boxtally.functions.periods import ALL_DATES, DateRange, buckets
from boxtally.metrics import us
from boxtally.operators.calendar import filter_by_business_days
from boxtally.operators.joins import forward_asof_join
from boxtally.operators.sequences import distinct_steps, fill_gaps
from boxtally.sinks.tables import VersionedTable
from boxtally.sources.shop import Shop

ROLLING_DAYS = (7, 30)
CONVERSION_DAYS = 30

# 2 ** 14 registers: at most about 16 kB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14


def _joins_by_day(shop: Shop, date_range: DateRange = ALL_DATES) -> DataFrame:
    return filter_by_business_days(
        us.list_joins(shop.us_invitations, shop.lookups), date_range
    )


def rolling_list_joins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return exact rolling 7-day and 30-day distinct counts of sign-up emails per segment and day.

    To avoid exploding each sign-up across its window, emit a +1 delta on the sign-up day and a -1 delta when it
    expires or the same email signs up again. The cumulative sum of the deltas is the distinct count.
    """
    signup_days_df = distinct_steps(
        _joins_by_day(Shop(spark, source_dir)), ["email", "segment"], "business_day"
    )
    stack_args = ", ".join(
        f"{days}, business_day, 1, {days}, least(business_day + {days}, next_step), -1"
        for days in ROLLING_DAYS
    )
    deltas_df = (
        signup_days_df.selectExpr(
            "segment",
            f"stack({2 * len(ROLLING_DAYS)}, {stack_args}) AS (days, changed_on, change)",
        )
        .groupBy("segment", F.col("changed_on").alias("business_day"))
        .agg(
            *[
                F.expr(f"sum(IF(days = {days}, change, 0)) AS joins_{days}d")
                for days in ROLLING_DAYS
            ]
        )
    )
    window = Window.partitionBy("segment").orderBy("business_day")
    counts_df = deltas_df.withColumns(
        {
            f"joins_{days}d": F.sum(f"joins_{days}d").over(window)
            for days in ROLLING_DAYS
        }
    )
    daily_df = fill_gaps(
        counts_df, ["segment"], "business_day", through=F.col("business_day")
    )
    return daily_df.filter(f"joins_{max(ROLLING_DAYS)}d > 0")


def daily_sketches(signups_df: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of emails per segment and day. Sketches contain no email addresses.

    Emails are hashed first because the sketch would otherwise ignore empty strings.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("email"), SKETCH_PRECISION)
    return signups_df.groupBy("segment", "business_day").agg(sketch.alias("sketch"))


def estimate_joiners(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct sign-up emails per day, month and year by merging the output of ``daily_sketches``."""
    bucketed_df = sketches_df.select(
        "*", buckets("business_day", "day", "month", "year")
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return bucketed_df.groupBy("segment", "grain", "bucket_start").agg(
        estimate.alias("estimate")
    )


def approx_list_joins(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Refresh ``joiner_sketches`` for a date range (default: all dates) and return estimates for the whole table."""
    date_range = DateRange(first_day, last_day)
    sketches_df = daily_sketches(_joins_by_day(Shop(spark, source_dir), date_range))
    table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/joiner_sketches",
        dict(sketches_df.dtypes),
    )
    return estimate_joiners(
        table.replace_where(date_range.hold("business_day"), sketches_df)
    )


def joiner_outcomes(shop: Shop) -> DataFrame:
    """Return the first sign-up (``joined_at``) per segment and email, and whether it ``converted`` within 30 days."""
    join_keys = ["email", "segment"]
    signups_df = us.list_joins(shop.us_invitations, shop.lookups).filter("email != ''")
    first_signups_df = signups_df.groupBy(*join_keys).agg(
        F.min("created_at").alias("joined_at")
    )
    new_subs_df = us.with_join_keys(shop.us_subscriptions).filter(
        code_in("subscription_type", us.NEW_SUB_METRICS)
    )
    sub_starts_df = us.with_segment(new_subs_df, shop.us_profiles, "email").selectExpr(
        "segment", "lower(email) AS email", "created_at AS subscribed_at"
    )
    converted_expr = f"coalesce(subscribed_at - joined_at < INTERVAL {CONVERSION_DAYS} DAYS, false) AS converted"
    outcomes_df = forward_asof_join(
        first_signups_df,
        sub_starts_df,
        join_keys,
        since="joined_at",
        at="subscribed_at",
    )
    return outcomes_df.selectExpr(*join_keys, "joined_at", converted_expr)


def waitlist_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the share of each monthly sign-up cohort that subscribes in the same segment within 30 days."""
    outcomes_df = joiner_outcomes(Shop(spark, source_dir))
    monthly_df = outcomes_df.groupBy(
        "segment", to_us_business_month("joined_at").alias("month_start")
    ).agg(F.count("*").alias("joiners"), F.count_if("converted").alias("converted"))
    return monthly_df.withColumn("conversion", F.expr("converted / joiners"))
