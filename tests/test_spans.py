"""Tests for date span operators and their shuffle volume when replaying change logs."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from boxtally.definitions import get_definition_sql
from boxtally.operators.frames import create_literal_df
from boxtally.operators.spans import (
    SMALL_KEY_MAX_VERSIONS,
    minima_over_time,
    sums_over_time,
    build_version_spans,
)
from boxtally.reports.live_history import live_subs_history
from tests.compare import assert_matches_sql, collect_sorted
from tests.costs import costs
from tests.shops import PRIORITIES, rows

OPEN_END_DATE = date.max
LOG_COLUMNS = {
    "id": "bigint",
    "version": "int",
    "changed_at": "date",
    "is_deleted": "boolean",
    "note": "string",
}
SPAN_COLUMNS = {"key": "int", "since": "date", "until": "date", "amount": "int"}


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def collect_version_spans(log) -> list[tuple]:
    return collect_sorted(
        build_version_spans(log, "id", col("changed_at")),
        "id",
        "since",
        "until",
        "note",
    )


@pytest.mark.parametrize(
    "base", [0, -3, SMALL_KEY_MAX_VERSIONS - 2, 10 * SMALL_KEY_MAX_VERSIONS]
)
def test_spans_use_highest_version_as_of_each_day(spark, base):
    changes = [
        (1, 1, "a"),
        (2, 2, "b"),
        (3, 2, "c"),
        (3, 2, "c"),
        (3, 2, None),
        (3, 3, "again"),
        (2, 4, "late"),
    ]
    log = [
        (1, base + version, day(change_day), False, note)
        for version, change_day, note in changes
    ]
    log += [
        (1, base + 4, day(5), True, "deleted"),
        (1, base + 5, day(6), False, "back"),
    ]
    expected = [
        (1, day(1), day(2), "a"),
        (1, day(2), day(5), "c"),
        (1, day(6), OPEN_END_DATE, "back"),
    ]
    assert collect_version_spans(create_literal_df(spark, LOG_COLUMNS, log)) == expected


def test_null_versions_apply_only_until_first_non_null_version(spark):
    changes = [
        (None, 1, "a"),
        (None, 1, "b"),
        (None, 2, "c"),
        (None, 3, "d"),
        (1, 3, "e"),
        (None, 4, "f"),
    ]
    log = create_literal_df(
        spark,
        LOG_COLUMNS,
        [
            (None, version, day(change_day), False, note)
            for version, change_day, note in changes
        ],
    )
    assert collect_version_spans(log) == [
        (None, day(1), day(2), "b"),
        (None, day(2), day(3), "c"),
        (None, day(3), OPEN_END_DATE, "e"),
    ]
    assert collect_version_spans(log.limit(0)) == []


@pytest.mark.parametrize(
    ("key", "version", "most"),
    [("-id", "1", 20_000), ("0L", "id", SMALL_KEY_MAX_VERSIONS + 100)],
)
def test_log_is_shuffled_once_and_skewed_key_is_preaggregated(
    spark, key, version, most
):
    column_exprs = [
        f"{key} AS id",
        f"int({version}) AS version",
        f"DATE '{day(1)}' + int(id % 5) AS changed_at",
    ]
    log = spark.range(20_000, numPartitions=4).selectExpr(
        *column_exprs, "false AS is_deleted", "'a' AS note"
    )
    with costs(spark) as metrics:
        assert collect_version_spans(log)
    assert 0 < metrics["rows_shuffled"] <= most


def test_new_span_starts_only_when_sum_changes(spark):
    spans = [
        (None, day(1), day(3), 2),
        (None, day(3), day(5), 2),
        (None, day(2), OPEN_END_DATE, None),
        (1, day(1), OPEN_END_DATE, 0),
    ]
    sums = sums_over_time(
        create_literal_df(spark, SPAN_COLUMNS, spans), ["key"], ["amount"]
    )
    assert collect_sorted(sums, *SPAN_COLUMNS) == [
        (None, day(1), day(5), 2),
        (None, day(5), OPEN_END_DATE, 0),
    ]


@pytest.mark.parametrize("partitions", [None, 5])
def test_minima_ignore_null_keys_and_values(spark, partitions):
    spans = [
        (1, day(1), day(5), 7),
        *[(1, day(2), day(3), 4)] * 2,
        (1, day(3), OPEN_END_DATE, None),
        (None, day(1), OPEN_END_DATE, 1),
    ]
    minima = minima_over_time(
        create_literal_df(spark, SPAN_COLUMNS, spans),
        ["key"],
        {"amount": col("amount")},
        partitions,
    )
    expected = [
        (1, day(1), day(2), 7),
        (1, day(2), day(3), 4),
        (1, day(3), day(5), 7),
        (1, day(5), OPEN_END_DATE, None),
    ]
    assert collect_sorted(minima, *SPAN_COLUMNS) == expected
    assert partitions in (None, minima.rdd.getNumPartitions())


def test_live_history_shuffles_each_us_version_three_times(spark, make_shop):
    subscription_ids = range(1000)
    changes = [
        (i, i // 2, [1, 3, 3, 4, 1][i % 5], f"2024-01-0{1 + i % 3}")
        for i in subscription_ids
    ]
    active_fields = {
        "version": 1,
        "is_deleted": False,
        "status": 1,
        "billing_status": 1,
        "gift_status": 2,
    }
    shop = make_shop(
        us_subscription_changes=rows(
            "id customer_subscription_profile_id subscription_type changed_at",
            *changes,
            **active_fields,
        ),
        us_profiles=rows(
            "id",
            *((profile_id,) for profile_id in range(500)),
            subscription_vertical_id=1,
        ),
        shop_lookups=PRIORITIES,
    )
    with costs(spark) as metrics:
        assert_matches_sql(
            live_subs_history(spark, shop),
            shop,
            get_definition_sql("live_subs_history"),
        )
    assert metrics["rows_shuffled"] < 3.6 * len(changes)
