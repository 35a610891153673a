"""Test physical plan properties that only matter, or only appear, at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from boxtally.metrics import headline
from boxtally.metrics.values import compute_kpi_values
from boxtally.operators.joins import lookup_join, bloom_prefilter
from boxtally.reports import (
    boards,
    churn,
    orders,
    products,
    suspensions,
    trends,
    waitlists,
)
from boxtally.rules import DEFAULT_AS_OF, MARKETS
from boxtally.sources.shop import Shop
from tests.compare import collect_sorted
from tests.shops import YESTERDAY, rows

JANUARY = date(2024, 1, 1)
NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "5000",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_file_scans(df, table: str) -> list[str]:
    return [
        line
        for line in get_executed_plan(df).splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure(NO_BROADCASTS)


@pytest.mark.parametrize(
    ("metric", "table"),
    [
        (headline.new_subs_us, "us_subscriptions"),
        (headline.orders_us, "shop_orders"),
        (headline.cancels_us, "subscription_actions"),
        (headline.list_joins_us, "us_invitations"),
        (headline.new_subs_eu, "eu_subscriptions"),
        (headline.orders_eu, "shop_orders"),
        (headline.cancels_eu, "subscription_actions"),
        (headline.new_subs_fr, "shop_orders"),
        (headline.orders_fr, "shop_orders"),
        (headline.cancels_fr, "subscription_actions"),
    ],
)
def test_all_periods_share_one_scan_with_date_filter_pushdown(
    spark, sample_shop, metric, table
):
    metric_df = metric(spark, sample_shop)
    bloom_filter_count = len(
        re.findall("BroadcastHashJoin.*filter_word", get_executed_plan(metric_df))
    )
    assert len(find_file_scans(metric_df, table)) == 1 + bloom_filter_count <= 2
    for scan in find_file_scans(metric_df, table):
        assert "GreaterThanOrEqual(created_at,2023-12-01" in scan
        assert "LessThan(created_at,2024-02-01" in scan


def shuffled_rows(node) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    write_metric = node.metrics().get("shuffleRecordsWritten")
    node_rows = (
        write_metric.get().value()
        if write_metric.isDefined() and node.nodeName() == "Exchange"
        else 0
    )
    return node_rows + sum(
        shuffled_rows(node.children().apply(i)) for i in range(node.children().size())
    )


def test_daily_close_shuffle_size_is_stable_with_10x_order_history(
    spark, make_shop, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})

    def run_daily_close(old_order_count: int) -> tuple[list, int]:
        order_dates = list(
            enumerate([YESTERDAY] * 100 + ["2023-05-05"] * old_order_count)
        )
        order_ids = [(order_id,) for order_id, _ in order_dates]
        order_fields = {"status": "complete", "status_id": 1}
        item_fields = {
            "sku": "PRD",
            "product_type": "simple",
            "price": 5,
            "store_id": 1,
        }
        shop = make_shop(
            shop_orders=[
                row
                for market in MARKETS
                for row in rows(
                    "entity_id created_at", *order_dates, market=market, **order_fields
                )
            ],
            shop_order_items=[
                row
                for market in MARKETS
                for row in rows("order_id", *order_ids, market=market, **item_fields)
            ],
            eu_giftcards=rows("order_id", *order_ids, market="es"),
            fr_lines=[
                {"id": order_id, "order_id": order_id, "line_type": "PROD"}
                for order_id, _ in order_dates
            ],
        )
        kpi_df = compute_kpi_values(
            Shop(spark, shop), DEFAULT_AS_OF, periods="yesterday"
        )
        return collect_sorted(kpi_df), shuffled_rows(
            kpi_df._jdf.queryExecution().executedPlan()
        )

    (baseline_kpis, baseline_shuffled), (scaled_kpis, scaled_shuffled) = (
        run_daily_close(1000),
        run_daily_close(10_000),
    )
    assert baseline_kpis == scaled_kpis and sum(row[-1] for row in baseline_kpis) == 400
    assert 400 < baseline_shuffled <= scaled_shuffled < 1.02 * baseline_shuffled


def test_market_board_prunes_free_text_columns_and_scans_box_tables_once(
    spark, sample_shop
):
    board_df = boards.market_board(spark, sample_shop)
    assert not re.search("item_note|remark", get_executed_plan(board_df))
    assert (
        len(find_file_scans(board_df, "eu_boxes"))
        == len(find_file_scans(board_df, "fr_line_boxes"))
        == 1
    )
    assert len(find_file_scans(board_df, "shop_order_items")) == 1


def test_only_lookups_and_bloom_filters_are_always_broadcast(spark, sample_shop):
    broadcast_joins = re.findall(
        "BroadcastHashJoin.*",
        get_executed_plan(boards.market_board(spark, sample_shop)),
    )
    join_keys = sorted(
        re.search("filter_word|subscription_type|waitlist_id|$", join)[0]
        for join in broadcast_joins
    )
    assert join_keys == [*["filter_word"] * 4, "subscription_type", "waitlist_id"]


def broadcast_bytes(node) -> int:
    """Return the total size in bytes of all broadcasts in an executed plan."""
    node_bytes = (
        node.metrics().apply("dataSize").value()
        if node.nodeName() == "BroadcastExchange"
        else 0
    )
    return node_bytes + sum(
        broadcast_bytes(node.children().apply(i)) for i in range(node.children().size())
    )


def test_bloom_filter_of_millions_of_keys_is_small_with_few_false_positives(
    spark, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    filtered_df = bloom_prefilter(
        spark.range(-100_000, 100_000), spark.range(8_000_000), ["id"]
    )
    counts_df = filtered_df.agg(expr("count_if(id >= 0)"), expr("count_if(id < 0)"))
    [(true_positives, false_positives)] = collect_sorted(counts_df)
    assert true_positives == 100_000 and false_positives < 500
    assert (
        0 < broadcast_bytes(counts_df._jdf.queryExecution().executedPlan()) < 80_000_000
    )


@pytest.mark.parametrize(
    "report",
    [
        boards.market_board,
        trends.month_to_date_curve,
        trends.intraday_ticks,
        churn.survival_us,
        waitlists.rolling_list_joins,
        waitlists.waitlist_conversion,
        suspensions.boxes_while_suspended_eu,
        orders.orders_by_subscriber_state,
    ],
)
def test_reports_avoid_cartesian_joins_nested_loops_and_python_execution(
    spark, sample_shop, report
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|ExistingRDD",
        get_executed_plan(report(spark, sample_shop)),
    )


def test_boxes_and_subscriptions_are_not_auto_broadcast(spark, messy_shop, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert "Broadcast" not in get_executed_plan(
        suspensions.boxes_while_suspended_eu(spark, messy_shop)
    )


def test_boxes_before_first_suspension_are_excluded_from_timeline(
    spark, make_shop, monkeypatch
):
    actions = [(1, "2023-12-31 23:59:59"), (2, "2024-01-01"), (1, "2024-01-05")]
    id_pairs = [(n, n) for n in (1, 2, 3)]
    shop = make_shop(
        subscription_actions=rows(
            "profile_id created_at", *actions, market="es", action_name="SUSPEND"
        ),
        eu_subscriptions=rows(
            "subscription_id recurring_profile_id", *id_pairs, market="es", duration=-1
        ),
        eu_boxes=rows(
            "subscription_id",
            (1,),
            (2,),
            (3,),
            market="es",
            box_month=JANUARY,
            shipping_status="shipped",
        ),
    )
    original_running_totals = suspensions.running_totals
    captured_ids = []

    def spy_running_totals(timeline_df, *args):
        captured_ids.extend(
            collect_sorted(timeline_df.filter("boxes > 0"), "subscription_id")
        )
        return original_running_totals(timeline_df, *args)

    monkeypatch.setattr(suspensions, "running_totals", spy_running_totals)
    assert collect_sorted(suspensions.boxes_while_suspended_eu(spark, shop)) == [
        ("es", 1, JANUARY, -1, 1)
    ]
    assert captured_ids == [(1,)]


def test_bucketed_catalog_tables_are_joined_without_a_shuffle(spark, messy_shop):
    shop = Shop(spark, messy_shop)
    spark.sql("CREATE DATABASE bucketed")
    shop.orders.write.bucketBy(8, "entity_id").saveAsTable("bucketed.shop_orders")
    shop.order_items.write.bucketBy(8, "order_id").saveAsTable(
        "bucketed.shop_order_items"
    )
    metric_df = headline.orders_us(spark, "catalog:bucketed")
    totals_exchange, bloom_filter_exchange = re.findall(
        " Exchange .*", get_executed_plan(metric_df)
    )
    assert "period" in totals_exchange and "order_id" not in bloom_filter_exchange
    assert collect_sorted(metric_df) == collect_sorted(
        headline.orders_us(spark, messy_shop)
    )


def test_top_products_applies_rank_limit_before_shuffle(spark, sample_shop):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(products.top_products(spark, sample_shop)),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_splits_skewed_partition_when_joined_to_aggregate(
    spark, configure, how
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(90_000).groupBy(expr("id DIV 2 AS key")).count()

    def uses_skew_join(joined_df) -> bool:
        aggregated_df = (
            joined_df.groupBy("key")
            .agg(F.max("payload"), F.max("count"))
            .agg(F.max(struct("*")))
        )
        aggregated_df.collect()
        return "skew=true" in get_executed_plan(aggregated_df)

    assert uses_skew_join(lookup_join(skewed_df, lookup_df, ["key"], how))
    assert not uses_skew_join(skewed_df.join(lookup_df, "key", how))
