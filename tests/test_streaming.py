"""Test that streaming jobs match the batch definitions, however input is split across micro-batches and runs."""

import os
import time
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from boxtally.operators.frames import create_literal_df
from boxtally.sinks.tables import VersionedTable, read_published
from boxtally.sources.schemas import TABLES
from boxtally.sources.shop import Shop
from boxtally.streaming import counts
from boxtally.streaming.daily_close import close_list_join_days
from boxtally.streaming.jobs import read_table_stream
from boxtally.streaming.state import Balances, PendingRows
from tests.compare import collect_sorted, sql_rows
from tests.shops import ES_CONFIG, TODAY, WAITLISTS, rows, write_table


class StreamHarness:
    """Writes one input file per micro-batch and runs a streaming job until all available input is processed."""

    def __init__(self, spark, tmp_path: Path, job, table: str, source_dir: str):
        self.shop = Shop(spark, source_dir)
        self.job = job
        self.table = table
        self.arrivals = tmp_path / "arrivals"
        self.job_dir = tmp_path / "job"
        self.arrivals.mkdir()
        self.clock = int(time.time()) - 1000

    def deliver(self, *batches: list[dict]) -> None:
        for records in batches:
            self.clock += 1
            staging_path = self.arrivals / "_incoming"
            write_table(staging_path, self.table, records)
            os.utime(staging_path, (self.clock, self.clock))
            staging_path.rename(self.arrivals / f"{self.clock}.parquet")

    def start(self, every: str | None = None):
        stream = read_table_stream(
            self.shop.spark, self.table, str(self.arrivals), files_per_batch=1
        )
        return self.job(stream, self.shop, str(self.job_dir), every)

    def run(self, *batches: list[dict]):
        self.deliver(*batches)
        return self.start().finish()


@pytest.fixture
def feed(spark, tmp_path):
    return lambda job, table, source_dir: StreamHarness(
        spark, tmp_path, job, table, source_dir
    )


BATCH_HISTORY_SQL = """
    SELECT market, segment, metric, 'day' AS grain, business_day AS bucket_start, value FROM $daily_kpi_backfill
    UNION ALL
    SELECT market, segment, metric, 'month', month_start, value FROM $monthly_kpi_backfill WHERE value > 0"""


@pytest.mark.parametrize(
    ("job", "table", "count", "series"),
    [
        (
            counts.count_new_subs_eu,
            "eu_subscriptions",
            "new_gift",
            "metric = 'new_gift' AND market IN ('es', 'uk')",
        ),
        (counts.count_orders, "shop_orders", "order_count", "metric = 'orders'"),
        (
            counts.count_cancels_us,
            "subscription_actions",
            "cancels",
            "metric = 'cancels' AND market = 'us'",
        ),
        (
            counts.count_list_joins,
            "us_invitations",
            "list_joins",
            "metric = 'list_joins'",
        ),
        (
            counts.count_net_cancels,
            "subscription_actions",
            "cancels",
            "metric = 'cancels' AND market != 'us'",
        ),
    ],
)
def test_counts_match_batch_history_after_crash_recovery(
    feed, messy_shop, monkeypatch, job, table, count, series
):
    records = pq.read_table(f"{messy_shop}/{table}.parquet").to_pylist()
    harness = feed(job, table, messy_shop)
    original_write = VersionedTable.write

    def crash_after_second_batch_write(target_table, df, version):
        original_write(target_table, df, version)
        if version == 2 and target_table.path.endswith("result"):
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "write", crash_after_second_batch_write)
        harness.run(records[0::3], records[1::3])
    result = harness.run(records[2::3])

    keys = [
        column
        for column in ("market", "segment", "grain", "bucket_start")
        if column in result.columns
    ]
    expected = sql_rows(
        messy_shop,
        f"SELECT {', '.join(keys)}, value FROM ({BATCH_HISTORY_SQL}) WHERE {series}",
    )
    assert expected and collect_sorted(
        result.filter(f"{count} > 0"), *keys, count
    ) == sorted(expected)


def actions(*events: tuple) -> list[dict]:
    return rows(
        "profile_id action_name",
        *events,
        market="es",
        created_at=TODAY,
        loaded_at=TODAY,
    )


def test_later_reactivation_decrements_published_count(feed, empty_shop):
    harness = feed(counts.count_net_cancels, "subscription_actions", empty_shop)
    result = harness.run(actions((1, "SUSPEND"), (None, "SUSPEND")))
    assert collect_sorted(result, "grain", "cancels") == [("day", 2), ("month", 2)]
    result = harness.run(
        actions((1, "reactivate")),
        actions((None, "reactivate"), (1, "reactivate"), (1, "SUSPEND")),
    )
    assert collect_sorted(result, "grain", "cancels") == [("day", 0), ("month", 0)]


def test_balances_are_preserved_across_compaction_and_batch_replay(spark, output):
    balances = Balances(spark, output, {"key": "string"}, fold_after=2)

    def apply_deltas(batch_id: int, *deltas: tuple) -> list[tuple]:
        updated = balances.move(
            create_literal_df(spark, {"key": "string", "amount": "bigint"}, deltas),
            batch_id,
        )
        return collect_sorted(updated, "key", "before", "after")

    assert apply_deltas(0, ("a", -1), ("a", -1), (None, 5)) == [
        (None, 0, 5),
        ("a", 0, -2),
    ]
    assert apply_deltas(1, ("a", 1)) == apply_deltas(1, ("a", 1)) == [("a", -2, -1)]
    assert apply_deltas(2, (None, 1)) == [(None, 5, 6)]
    assert apply_deltas(3, ("a", 1), (None, 1)) == [(None, 6, 7), ("a", -1, 0)]


def test_subscriptions_sharing_a_profile_change_status_together(feed, make_shop):
    shop = make_shop(
        shop_lookups=ES_CONFIG,
        eu_subscriptions=rows(
            "subscription_id recurring_profile_id",
            (1, 1),
            (2, 1),
            (3, None),
            market="es",
            duration=-1,
        ),
        eu_boxes=rows(
            "subscription_id",
            (1,),
            (2,),
            (3,),
            market="es",
            box_sku="B0",
            payment_status="paid_at",
        ),
    )
    harness = feed(counts.count_live_subs_eu, "subscription_actions", shop)
    assert collect_sorted(harness.run()) == [("es", 3, 0), ("uk", 0, 0)]
    suspensions = actions((1, "SUSPEND"), (1, "SUSPEND"), (None, "SUSPEND"))
    assert collect_sorted(harness.run(suspensions)) == [("es", 1, 2), ("uk", 0, 0)]
    assert collect_sorted(
        harness.run(actions((1, "reactivate")), actions((1, "reactivate")))
    ) == [("es", 3, 0), ("uk", 0, 0)]

    harness.shop = Shop(harness.shop.spark, make_shop())
    with pytest.raises(ValueError, match="subscriptions have changed"):
        harness.run()


@pytest.mark.parametrize("job", [counts.count_cancels_us, counts.count_live_subs_eu])
def test_state_is_saved_when_no_subscriptions_exist(feed, empty_shop, job):
    cancellation = {
        "market": "us",
        "subscription_id": 1,
        "cancellation_reason": 201,
        "created_at": TODAY,
    }
    batch = [cancellation, *actions((1, "SUSPEND"))]
    result = feed(job, "subscription_actions", empty_shop).run(batch, batch, batch)
    assert all(row[-1] == 0 for row in collect_sorted(result))


def test_supports_rocksdb_state_store(feed, make_shop, configure):
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    configure({"spark.sql.streaming.stateStore.providerClass": provider})
    harness = feed(
        counts.count_list_joins, "us_invitations", make_shop(shop_lookups=WAITLISTS)
    )
    result = harness.run(
        sign_ups(("ana", TODAY, TODAY), ("ben", TODAY, TODAY)),
        sign_ups(("ANA", TODAY, TODAY)),
    )
    assert collect_sorted(result, "grain", "list_joins") == [("day", 2), ("month", 2)]


def replace_extract(source_dir: str, table: str, records: list[dict]) -> None:
    write_table(Path(source_dir, "_incoming"), table, records)
    Path(source_dir, "_incoming").rename(Path(source_dir, f"{table}.parquet"))


def today(result, *columns: str) -> list[tuple]:
    return collect_sorted(result.filter("grain = 'day'"), *columns)


def test_running_job_counts_order_once_regardless_of_when_items_arrive(feed, make_shop):
    items = rows(
        "order_id store_id",
        (1, 1),
        (2, 4),
        (1, 4),
        market="us",
        product_type="simple",
        price=5,
    )
    orders = rows(
        "entity_id", (1,), (2,), market="us", status="complete", created_at=TODAY
    )
    harness = feed(counts.count_orders, "shop_orders", shop := make_shop())
    items_table = VersionedTable(
        harness.shop.spark, f"{shop}/shop_order_items", TABLES["shop_order_items"]
    )

    def publish_items(count: int) -> None:
        records = [tuple(map(item.get, items_table.columns)) for item in items[:count]]
        items_table.write(
            create_literal_df(harness.shop.spark, items_table.columns, records)
        )

    def wait_for(expected: list[tuple]) -> None:
        deadline = time.monotonic() + 120
        while today(job.result(), "segment", "order_count") != expected:
            assert job.query.isActive and time.monotonic() < deadline
            time.sleep(0.3)

    publish_items(0)
    job = harness.start(every="100 milliseconds")
    try:
        publish_items(1)
        harness.deliver(orders)
        wait_for([("women", 1)])
        publish_items(3)
        wait_for([("men", 1), ("mixed", 1)])
    finally:
        job.stop()
    assert today(harness.run(), "segment", "order_count") == [("men", 1), ("mixed", 1)]


def test_late_gift_card_reclassifies_subscription_after_crash_recovery(
    feed, make_shop, monkeypatch
):
    gift_cards = rows("giftcard_id order_id", (1, 1), (2, 2), market="uk")
    harness = feed(
        counts.count_new_subs_eu,
        "eu_subscriptions",
        shop := make_shop(eu_giftcards=gift_cards[:1]),
    )
    subscriptions = rows(
        "subscription_id order_id",
        (1, 1),
        (2, 2),
        (3, 3),
        market="uk",
        created_at=TODAY,
    )
    assert today(harness.run(subscriptions), "new_self", "new_gift") == [(2, 1)]

    replace_extract(shop, "eu_giftcards", gift_cards)
    original_write = VersionedTable.write

    def crash_after_pending_rows_write(table, df, version):
        original_write(table, df, version)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "write", crash_after_pending_rows_write)
        harness.run()
    assert today(harness.run(), "new_self", "new_gift") == [(1, 2)]


@pytest.fixture
def distant_batches(monkeypatch):
    """Scale batch IDs so that pending rows age by 1,000 batches per micro-batch."""
    original_revise = PendingRows.revise
    monkeypatch.setattr(
        PendingRows,
        "revise",
        lambda self, batch_df, batch_id: original_revise(
            self, batch_df, 1000 * batch_id
        ),
    )


def test_gift_card_reclassifies_subscription_regardless_of_delay(
    feed, make_shop, distant_batches
):
    harness = feed(counts.count_new_subs_eu, "eu_subscriptions", shop := make_shop())
    subscriptions = rows(
        "subscription_id order_id", (1, 1), (2, 2), market="uk", created_at=TODAY
    )
    assert today(
        harness.run(subscriptions[:1], subscriptions[1:]), "new_self", "new_gift"
    ) == [(2, 0)]
    replace_extract(
        shop, "eu_giftcards", rows("giftcard_id order_id", (1, 1), market="uk")
    )
    assert today(harness.run(), "new_self", "new_gift") == [(1, 1)]


def test_additional_item_updates_order_segment_regardless_of_delay(
    feed, make_shop, distant_batches
):
    items = rows(
        "order_id store_id",
        (1, 1),
        (2, 1),
        (1, 4),
        market="us",
        product_type="simple",
        price=5,
    )
    orders = rows(
        "entity_id", (1,), (2,), market="us", status="complete", created_at=TODAY
    )
    harness = feed(
        counts.count_orders,
        "shop_orders",
        shop := make_shop(shop_order_items=items[:2]),
    )
    assert today(harness.run(orders[:1], orders[1:]), "segment", "order_count") == [
        ("women", 2)
    ]
    replace_extract(shop, "shop_order_items", items)
    assert today(harness.run(), "segment", "order_count") == [
        ("mixed", 1),
        ("women", 1),
    ]


def test_order_batch_broadcasts_one_key_filter(feed, make_shop, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shop = make_shop(
        shop_order_items=rows(
            "order_id store_id", (1, 1), market="us", product_type="simple", price=5
        ),
        fr_lines=rows("id order_id", (1, 1), line_type="PROD"),
    )
    orders = rows(
        "market",
        ("us",),
        ("fr",),
        entity_id=1,
        status="complete",
        status_id=1,
        created_at=TODAY,
    )
    original_write = VersionedTable.write
    broadcast_counts = []

    def count_broadcasts(table, df, version):
        if table.path.endswith("open_rows"):
            df.collect()
            final_plan = (
                df._jdf.queryExecution()
                .executedPlan()
                .toString()
                .split("\n+- == Initial Plan")[0]
            )
            broadcast_counts.append(final_plan.count("- BroadcastExchange"))
        return original_write(table, df, version)

    monkeypatch.setattr(VersionedTable, "write", count_broadcasts)
    result = feed(counts.count_orders, "shop_orders", shop).run(orders)
    assert today(result, "market", "order_count") == [("fr", 1), ("us", 1)]
    assert set(broadcast_counts) == {1}


def test_french_actions_are_buffered_as_daily_totals_until_order_line_arrives(
    spark, feed, make_shop
):
    order_lines = rows("id order_id", (1, 1), (2, 2))
    harness = feed(
        counts.count_net_cancels,
        "subscription_actions",
        shop := make_shop(fr_lines=order_lines[:1]),
    )
    events = rows(
        "order_detail_id",
        (1,),
        *[(2,)] * 5000,
        market="fr",
        action_value=-1,
        created_at=TODAY,
    )
    assert today(harness.run(events), "cancels") == [(1,)]
    assert collect_sorted(
        read_published(spark, f"{harness.job_dir}/open_rows"), "line_id", "amount"
    ) == [(1, -1), (2, -5000)]
    replace_extract(shop, "fr_lines", order_lines)
    assert today(harness.run(), "cancels") == today(harness.run(), "cancels") == [(2,)]


def test_combined_job_maintains_both_distinct_counts_and_handles_late_subscriptions(
    spark, feed, make_shop, tmp_path
):
    def start_combined_job(action_stream, *args):
        return counts.count_distinct_us(
            action_stream,
            read_table_stream(spark, "us_invitations", f"{tmp_path}/joins"),
            *args,
        )

    subscriptions = rows("id customer_subscription_profile_id", (1, 1), (2, 1))
    profiles = rows("id subscription_vertical_id", (1, 1))
    shop = make_shop(
        shop_lookups=WAITLISTS, us_profiles=profiles, us_subscriptions=subscriptions[:1]
    )
    harness = feed(start_combined_job, "subscription_actions", shop)
    cancellations = rows(
        "subscription_id",
        (1,),
        (2,),
        market="us",
        cancellation_reason=201,
        created_at=TODAY,
    )
    invitations = sign_ups(
        ("ana", TODAY, TODAY), ("ben", TODAY, TODAY), ("cy", TODAY, TODAY)
    )

    write_table(tmp_path / "joins" / "first.parquet", "us_invitations", invitations[:2])
    assert today(harness.run(cancellations), "cancels", "list_joins") == [(1, 2)]
    write_table(
        tmp_path / "joins" / "second.parquet", "us_invitations", invitations[1:]
    )
    replace_extract(shop, "us_subscriptions", subscriptions)
    assert today(harness.run(cancellations), "cancels", "list_joins") == [(2, 3)]


def sign_ups(*events: tuple) -> list[dict]:
    """Build synthetic waitlist sign-up records from (email, created_at, loaded_at) tuples."""
    return rows("email created_at loaded_at", *events, waitlist_id=11)


def test_daily_close_finalizes_counts_and_quarantines_late_rows(spark, feed, make_shop):
    harness = feed(
        close_list_join_days, "us_invitations", make_shop(shop_lookups=WAITLISTS)
    )
    rows_before_close = sign_ups(
        ("ana", "2024-01-10 12:00", "2024-01-10 12:00"),
        ("ahead", "2024-01-20 12:00", "2024-01-10 13:00"),
        ("ANA", "2024-01-11 04:00", "2024-01-11 04:00"),
        ("", "2024-01-11 04:59", "2024-01-11 05:00:59.999999"),
    )
    assert collect_sorted(harness.run(rows_before_close)) == []

    closed_counts = [("women", date(2024, 1, 10), 2)]
    assert (
        collect_sorted(harness.run(sign_ups((None, None, "2024-01-11 05:01"))))
        == closed_counts
    )

    rows_after_close = sign_ups(
        ("late", "2024-01-10 12:00", "2024-01-11 05:01"),
        ("open", "2024-01-21 06:00", "2024-01-21 06:00"),
    )
    assert collect_sorted(harness.run(rows_after_close)) == [
        *closed_counts,
        ("women", date(2024, 1, 20), 1),
    ]
    assert (
        collect_sorted(
            harness.run(sign_ups(("mislaid", "2024-01-10 12:00", "2024-01-10 12:00")))
        )[:1]
        == closed_counts
    )
    assert collect_sorted(
        read_published(spark, f"{harness.job_dir}/late_rows"), "email"
    ) == [("late",), ("mislaid",)]
