"""Reports on subscriber retention between boxes and stock demand for upcoming boxes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from boxtally import rules
from boxtally.functions.clock import truncate_to_month, on_date
from boxtally.functions.periods import month_start
from boxtally.metrics import eu, fr
from boxtally.operators.frames import create_literal_df, stack
from boxtally.operators.sequences import distinct_steps
from boxtally.sources.shop import Shop


def current_box(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stock, pending shipments and shortfall per open French box. The lowest box ID is the current box."""
    shop = Shop(spark, source_dir)
    stock_df = (
        fr.filter_open_boxes(shop.lookups)
        .groupBy("box_id")
        .agg(F.max("stock").alias("stock"))
    )
    pending_df = (
        shop.fr_line_boxes.filter(fr.is_pending_shipment() & fr.is_taken())
        .groupBy("box_id")
        .agg(F.count("*").alias("to_send"))
    )
    return (
        stock_df.join(pending_df, "box_id", "left")
        .fillna(0, ["to_send"])
        .withColumn("is_current", F.col("box_id") == fr.current_box_id(shop.lookups))
        .selectExpr(
            "box_id",
            "is_current",
            "stock",
            "to_send",
            "greatest(to_send - stock, 0) AS shortfall",
        )
    )


def subscriber_movement_fr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new, retained and reactivated order lines per French box, and those churned since the previous box."""
    line_boxes_df = Shop(spark, source_dir).fr_line_boxes.filter(
        fr.is_taken() & F.isnotnull("order_detail_id")
    )
    transitions_df = (
        distinct_steps(line_boxes_df, ["order_detail_id"], "box_id")
        .groupBy("box_id", "previous_step")
        .count()
    )
    # Among the previous boxes of a box's lines, only the highest ID can be the immediately preceding box.
    by_box_df = transitions_df.groupBy("box_id").agg(
        F.sum("count").alias("takers"),
        F.expr("sum(IF(previous_step IS NULL, count, 0)) AS new_lines"),
        F.expr("max(struct(previous_step AS box_id, count)) AS nearest"),
    )
    # An unpartitioned window is safe here: there is one row per box and one box per month.
    box_window = Window.orderBy("box_id")
    is_from_previous_box = F.col("nearest.box_id") == F.lag("box_id").over(box_window)
    return (
        by_box_df.withColumn(
            "kept_lines",
            F.when(is_from_previous_box, F.col("nearest.count")).otherwise(0),
        )
        .withColumn("returned_lines", F.expr("takers - new_lines - kept_lines"))
        .withColumn(
            "lost_lines",
            F.lag("takers", default=0).over(box_window) - F.col("kept_lines"),
        )
        .drop("nearest")
    )


def paying_months(boxes_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per Spanish or UK subscription and paid ``month``, through the month of ``as_of``.

    ``age`` is the number of months since ``cohort_month``; ``pays_next`` is true if the next month was also paid.
    """
    is_before_cutoff = F.col("box_month") < on_date(month_start(as_of, 1))
    paid_df = eu.filter_markets(boxes_df).filter(
        eu.is_paid() & is_before_cutoff & F.isnotnull("subscription_id")
    )
    return distinct_steps(
        paid_df.withColumn("month", truncate_to_month("box_month")),
        eu.SUBSCRIPTION_KEY,
        "month",
    ).selectExpr(
        "market",
        "month",
        "first_step AS cohort_month",
        "(year(month) - year(first_step)) * 12 + month(month) - month(first_step) AS age",
        "next_step <=> add_months(month, 1) AS pays_next",
    )


def cohort_retention_eu(
    spark: SparkSession, source_dir: str, as_of: datetime = rules.DEFAULT_AS_OF
) -> DataFrame:
    """Compute the paid retention rate at each age for monthly cohorts of Spanish and UK subscriptions."""
    cohort_keys = ["market", "cohort_month"]
    return (
        paying_months(Shop(spark, source_dir).eu_boxes, as_of)
        .groupBy(*cohort_keys, "age")
        .agg(F.count("*").alias("paying"))
        .withColumn(
            "cohort_size",
            F.min_by("paying", "age").over(Window.partitionBy(*cohort_keys)),
        )
        .withColumn("retention", F.expr("paying / cohort_size"))
    )


def box_demand_projection(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = rules.DEFAULT_AS_OF,
    months: int = 12,
) -> DataFrame:
    """Forecast how many of this month's paying Spanish and UK subscriptions will pay in each upcoming month.

    Applies the historical month-to-month retention rate for each subscription age, using 0 for ages with no
    history. Assumes no new or reactivated subscriptions.
    """
    is_past = F.col("month") < on_date(month_start(as_of))
    by_age_df = (
        paying_months(Shop(spark, source_dir).eu_boxes, as_of)
        .groupBy("market", "age")
        .agg(
            F.try_divide(F.count_if("pays_next"), F.count_if(is_past)).alias("keep"),
            F.count_if(~is_past).alias("paying_now"),
        )
    )
    retention_rates = F.map_from_entries(
        F.collect_list(F.struct("age", "keep")).over(Window.partitionBy("market"))
    )
    expected_subs_expr = (
        "aggregate(sequence(age, age + months_ahead - 1), CAST(paying_now AS double),"
        " (paying, step) -> paying * coalesce(try_element_at(rates, step), 0))"
    )
    horizon = range(1, months + 1)
    projected_df = (
        by_age_df.withColumn("rates", retention_rates)
        .withColumn("months_ahead", F.explode(F.lit(list(horizon))))
        .selectExpr("market", "months_ahead", f"{expected_subs_expr} AS expected_subs")
    )
    zero_rows = [
        (market, months_ahead, 0.0)
        for market in rules.EU_MARKETS
        for months_ahead in horizon
    ]
    zero_filled_df = stack(
        [projected_df, create_literal_df(spark, dict(projected_df.dtypes), zero_rows)]
    )
    return zero_filled_df.groupBy("market", "months_ahead").agg(
        F.sum("expected_subs").alias("expected_subs")
    )
