import json
import os
import random
import uuid
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from boxtally.columns import SchemaError
from boxtally.operators.frames import create_literal_df
from boxtally.sinks.tables import BatchLog
from boxtally.sources.action_dumps import ActionLog
from boxtally.sources.extracts import read_extract, read_market_copies
from boxtally.sources.order_copy import OrderCopy
from boxtally.sources.schemas import TABLES
from boxtally.sources.shop import Shop
from boxtally.sources.side_records import with_side_records
from tests.compare import collect_sorted
from tests.costs import costs


def test_extract_schema_is_revalidated_after_file_changes(spark, tmp_path):
    path = tmp_path / "table.parquet"
    pq.write_table(pa.table({"id": [1], "extra": ["ignored"]}), path)
    os.utime(path, (1, 1))
    assert collect_sorted(read_extract(spark, str(path), {"id": "bigint"})) == [(1,)]
    pq.write_table(pa.table({"other": [1]}), path)
    with pytest.raises(SchemaError, match="id is missing"):
        read_extract(spark, str(path), {"id": "bigint"})


def test_reads_extract_partitioned_by_market(spark, messy_shop, tmp_path):
    boxes = Shop(spark, messy_shop).eu_boxes
    boxes.write.partitionBy("market").parquet(f"{tmp_path}/eu_boxes.parquet")
    assert collect_sorted(
        Shop(spark, tmp_path).eu_boxes, *boxes.columns
    ) == collect_sorted(boxes)


def test_market_copies_scope_ids_by_market_and_read_only_requested_markets(
    spark, tmp_path
):
    def write_market_copy(market: str, order_id: int | None) -> None:
        (tmp_path / market).mkdir()
        gift_cards = pa.table(
            {"giftcard_id": [1], "order_id": pa.array([order_id], pa.int64())}
        )
        pq.write_table(gift_cards, tmp_path / market / "eu_giftcards.parquet")

    write_market_copy("es", 5)
    assert collect_sorted(
        read_market_copies(spark, tmp_path, "eu_giftcards", ["es", "es"])
    ) == [("es", 1, 5)]
    with pytest.raises(FileNotFoundError, match="uk/eu_giftcards"):
        Shop(spark, tmp_path).table("eu_giftcards")
    write_market_copy("uk", None)
    assert collect_sorted(Shop(spark, tmp_path).eu_giftcards) == [
        ("es", 1, 5),
        ("uk", 1, None),
    ]
    with pytest.raises(ValueError, match="unknown market 'fr'"):
        read_market_copies(spark, "/no/such/folder", "eu_giftcards", ["es", "fr"])


def test_side_records_join_only_to_matching_subscription_type(spark):
    subscriptions = create_literal_df(
        spark,
        {"id": "bigint", "subscription_type": "int"},
        [(1, 3), (2, 4), (3, 1), (4, 3)],
    )
    billing = create_literal_df(
        spark, {"id": "bigint", "billing_status": "int"}, [(1, 1), (2, 1), (3, 1)]
    )
    gifts = create_literal_df(
        spark, {"id": "bigint", "gift_status": "int"}, [(1, 5), (2, 5)]
    )
    assert collect_sorted(with_side_records(subscriptions, billing, gifts)) == [
        (1, 3, 1, None),
        (2, 4, None, 5),
        (3, 1, None, None),
        (4, 3, None, None),
    ]


VISIT_COLUMNS = {"id": "bigint", "pages": "int", "seen_at": "timestamp_ntz"}
VISITS = [
    (None, 1, None),
    (-(2**63), None, datetime(2023, 11, 5, 1, 30)),
    *((2**53 + n, n % 3, datetime(2024, 1, 15, 0, 0, 0, n)) for n in range(400)),
    (2**63 - 1, 2, datetime(2024, 2, 29, 23, 59, 59, 999999)),
]


def write_dump(path: Path, *lines: dict | str) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "".join(
            f"{json.dumps(line) if isinstance(line, dict) else line}\n"
            for line in lines
        )
    )


def test_dump_load_is_idempotent_and_quarantines_invalid_lines(spark, tmp_path, output):
    # The remarks and malformed lines are synthetic test data.
    remark = ' said "no",\r\n🎁 '
    valid = {
        "market": "us",
        "subscription_id": 1,
        "created_at": "2024-01-01 10:00:00",
        "loaded_at": "2024-01-01T10:00",
    }
    write_dump(
        tmp_path / "dumps" / "monday.json",
        *[{**valid, "remark": remark}, {**valid, "remark": ""}, valid, valid],
        *[
            {**valid, "market": "US", "created_at": None},
            {**valid, "market": None},
            {**valid, "market": "fr"},
        ],
        *[
            {**valid, "created_at": None},
            {**valid, "created_at": "2024-01-01 10:00:00.000001"},
        ],
        *['{"market": "us", "subscr', {**valid, "subscription_id": "seven"}],
    )
    log = ActionLog(spark, output)
    log.load(f"{tmp_path}/dumps")
    log.load(f"{tmp_path}/dumps")
    assert collect_sorted(log.accepted.read(), "remark") == [
        (None,),
        (None,),
        ("",),
        (remark,),
    ]
    assert dict(collect_sorted(log.quarantine.read().groupBy("reason").count())) == {
        "unknown_market": 2,
        "no_subject": 1,
        "no_time": 1,
        "future_time": 1,
        "unparseable": 2,
    }
    assert ('{"market": "us", "subscr',) in collect_sorted(
        log.quarantine.read(), "unparsed_line"
    )

    write_dump(tmp_path / "dumps" / "last_year.json", valid)
    os.utime(tmp_path / "dumps" / "last_year.json", (1e9, 1e9))
    log.load(f"{tmp_path}/dumps")
    assert collect_sorted(log.outcomes().filter("outcome = 'accepted'")) == [
        ("us", "accepted", 5, 2, len(remark))
    ]


def order_versions(spark, versions):
    """Build an orders DataFrame from (market, order ID, status, day of last update) tuples."""
    records = [
        (order_id, market, None, status, None, None, day and datetime(2024, 1, day))
        for market, order_id, status, day in versions
    ]
    return create_literal_df(spark, TABLES["shop_orders"], records)


@pytest.mark.parametrize("fold_after", [2, 48])
def test_order_copy_matches_sequential_upserts(spark, output, fold_after):
    rng = random.Random(3)
    expected = {
        ("es", order_id): ("start", day, 0)
        for order_id, day in [(1, 3), (2, None), (3, 9)]
    }
    replica = OrderCopy(spark, output, fold_after)
    replica.start(
        order_versions(
            spark, [(*key, status, day) for key, (status, day, _) in expected.items()]
        )
    )
    for batch_id in range(1, 6):
        days = [None, *range(1, 2 * batch_id + 2)]
        changes = [
            (rng.choice(["es", "uk"]), rng.randint(1, 5), rng.choice(days))
            for _ in range(8)
        ]
        versions = [
            (market, order_id, f"{batch_id}/{day}", day)
            for market, order_id, day in changes
        ]
        replica.merge(order_versions(spark, versions), batch_id)
        for market, order_id, day in changes:
            if (market, order_id) not in expected or (day or 0) > (
                expected[market, order_id][1] or 0
            ):
                expected[market, order_id] = (f"{batch_id}/{day}", day, batch_id)
    actual = collect_sorted(
        replica.read(), "market", "entity_id", "status", "last_batch"
    )
    assert actual == sorted(
        (*key, status, batch_id) for key, (status, _, batch_id) in expected.items()
    )


def test_all_batches_can_be_replayed_after_crash(spark, output, monkeypatch):
    def load_batches() -> OrderCopy:
        replica = OrderCopy(spark, output)
        replica.start(order_versions(spark, [("es", 1, "pending", 1)]))
        replica.merge(order_versions(spark, [("es", 1, "complete", 2)]), 1)
        replica.merge(order_versions(spark, [("uk", 1, "pending", 2)]), 3)
        return replica

    original_append = BatchLog.append

    def crash_before_last_commit(log, changes, batch):
        original_append(log, changes, batch)
        if batch == 3:
            next(Path(log.path).glob("*3-*/_SUCCESS")).unlink()
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchLog, "append", crash_before_last_commit)
        load_batches()
    assert OrderCopy(spark, output).done_batches() == [0, 1]

    replica = load_batches()
    assert collect_sorted(replica.read(), "market", "status", "last_batch") == [
        ("es", "complete", 1),
        ("uk", "pending", 3),
    ]
    with pytest.raises(ValueError, match="batch 2 cannot follow"):
        replica.merge(order_versions(spark, []), 2)


@pytest.mark.parametrize("fold_after", [1, 48])
def test_merge_does_not_scan_data_older_than_batch(spark, output, fold_after):
    replica = OrderCopy(spark, output, fold_after)
    replica.start(
        order_versions(
            spark,
            [
                ("es", order_id, "start", [None, 1, 2][order_id % 3])
                for order_id in range(600)
            ],
        )
    )
    replica.merge(
        order_versions(
            spark, [("es", order_id, "first", 3) for order_id in range(300)]
        ),
        1,
    )
    with costs(spark) as metrics:
        OrderCopy(spark, output).merge(
            order_versions(spark, [("es", 1, "second", 4)]), 2
        )
    assert metrics["rows_read"] < 10
    assert dict(collect_sorted(replica.read().groupBy("status").count())) == {
        "start": 300,
        "first": 299,
        "second": 1,
    }


def test_merge_ignores_stale_changes_when_snapshot_has_no_day_column(spark, output):
    snapshot = order_versions(
        spark,
        [("es", 1, "start", 9), ("es", 2, "start", None), ("es", None, "start", 9)],
    )
    snapshot.selectExpr("*", "0 AS last_batch").write.parquet(
        f"{output}/full/00000000-0"
    )
    replica = OrderCopy(spark, output)
    replica.merge(
        order_versions(
            spark, [("es", order_id, "changed", 5) for order_id in (1, 2, 2, None)]
        ),
        1,
    )
    expected = [(None, "changed"), (None, "start"), (1, "start"), (2, "changed")]
    assert collect_sorted(replica.read(), "entity_id", "status") == expected
    assert replica.read().columns == [
        "market",
        *snapshot.drop("market").columns,
        "last_batch",
    ]
