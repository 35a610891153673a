from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit

from boxtally.functions import clock, codes, periods, ratios
from boxtally.operators.calendar import explode_periods
from boxtally.operators.frames import create_literal_df
from boxtally.rules import DEFAULT_AS_OF
from tests.compare import collect_sorted


def evaluate(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("stored", "in_france", "in_the_us"),
    [
        ("2023-12-01 04:59:59", ["last_month"], []),
        ("2024-01-01 04:59:59", ["this_month"], ["last_month"]),
        ("2024-01-01 05:00:00", ["this_month"], ["this_month"]),
        ("2024-01-15 04:59:59", ["this_month", "today"], ["this_month", "yesterday"]),
        ("2024-01-15 05:00:00", ["this_month", "today"], ["this_month", "today"]),
        ("2024-02-01 00:00:00", [], ["this_month"]),
        ("2023-01-15 12:00:00", [], []),
        (None, [], []),
    ],
)
def test_period_boundaries_in_fr_and_us_business_time(
    spark, stored, in_france, in_the_us
):
    df = create_literal_df(
        spark,
        {"market": "string", "created_at": "timestamp_ntz"},
        [("fr", stored), ("us", stored)],
    )
    expected = [("fr", period) for period in in_france] + [
        ("us", period) for period in in_the_us
    ]
    assert (
        collect_sorted(explode_periods(df, DEFAULT_AS_OF), "market", "period")
        == expected
    )


def test_yesterday_is_in_last_month_on_first_day_of_month():
    ranges = periods.get_period_ranges(datetime(2024, 3, 1, 0, 1))
    assert ranges["yesterday"] == periods.DateRange(
        date(2024, 2, 29), date(2024, 2, 29)
    )
    assert ranges["last_month"] == periods.DateRange(
        date(2024, 2, 1), date(2024, 2, 29)
    )


def test_date_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        periods.DateRange(date(2024, 1, 2), date(2024, 1, 1))


def test_timestamp_in_session_timezone_dst_gap_is_preserved(spark):
    gap_time = datetime(2023, 3, 12, 2, 30)
    assert evaluate(spark, clock.timestamp_ntz_lit(gap_time)) == gap_time
    assert (
        evaluate(spark, clock.to_epoch_seconds(clock.timestamp_ntz_lit(gap_time)))
        == gap_time.replace(tzinfo=UTC).timestamp()
    )


def test_timezone_aware_datetime_is_rejected():
    with pytest.raises(ValueError, match="without a zone"):
        clock.timestamp_ntz_lit(datetime(2024, 1, 15, tzinfo=UTC))


@pytest.mark.parametrize(
    ("end", "days"), [("2023-03-12 11:59:59.999999", 0), ("2023-03-12 12:00", 1)]
)
def test_whole_days_ignore_daylight_saving(spark, end, days):
    start = clock.timestamp_ntz_lit(datetime(2023, 3, 11, 12))
    assert (
        evaluate(
            spark,
            clock.whole_days_between(
                start, clock.timestamp_ntz_lit(datetime.fromisoformat(end))
            ),
        )
        == days
    )


def test_percent_change_rounds_half_up_and_labels_no_change_as_down(spark):
    df = create_literal_df(
        spark,
        {"value": "bigint", "before": "bigint"},
        [(9, 8), (7, 8), (8, 8), (5, 0), (0, 3)],
    )
    assert collect_sorted(df.withColumns(ratios.change_columns("value", "before"))) == [
        (0, 3, 100, "down"),
        (5, 0, None, None),
        (7, 8, 12, "down"),
        (8, 8, 0, "down"),
        (9, 8, 13, "up"),
    ]


def test_attainment_is_capped_at_one_and_null_for_missing_or_zero_target(spark):
    df = create_literal_df(
        spark,
        {"value": "bigint", "target": "bigint"},
        [(49, 245), (60, 55), (70, None), (80, 0)],
    )
    actual = collect_sorted(df.select("value", ratios.attainment("value", "target")))
    assert actual == [(49, 0.2), (60, 1.0), (70, None), (80, None)]


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash", "'); --", "${spark.app.name}", "", "🎁\n"]
)
def test_decode_preserves_special_characters(spark, text):
    assert evaluate(spark, codes.decode("id", {0: text}) == lit(text))
