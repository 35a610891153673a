import json

import pytest

from boxtally import cli
from boxtally.plans.serving import board
from boxtally.plans.tiles import TileFeed
from boxtally.sinks.lease import lease
from boxtally.sinks.tables import read_published
from tests.compare import collect_sorted
from tests.shops import TODAY, rows, write_table

AS_OF = "--as-of 2024-01-15T12:00"


def run(command: str) -> int:
    return cli.main(command.split())


def test_help_lists_jobs_and_reports(capsys):
    with pytest.raises(SystemExit):
        run("--help")
    assert {"tick", "close_day", "market_board", "stream", "cancel_risk_us"} <= set(
        capsys.readouterr().out.split()
    )


def test_job_requires_as_of_argument(capsys):
    with pytest.raises(SystemExit):
        run("kpi_snapshot --source-dir in --output-dir out")
    assert "--as-of" in capsys.readouterr().err


def test_refresh_then_publish_tiles(spark, messy_shop, output):
    assert run(f"read_published --path {output}/kpi") == cli.EXIT_BAD_INPUT
    assert (
        run(
            f"refresh --source-dir {messy_shop} --output-dir {output} {AS_OF} --markets fr --tiers daily"
        )
        == 0
    )
    assert run(f"read_published --path {output}/kpi") == 0
    assert run(f"publish_tiles --output-dir {output} --show 0") == 0
    tiles = collect_sorted(TileFeed(spark, output).latest(), "tile_id")
    assert tiles == [("cancel_fr_yday",), ("orders_fr_yday",), ("sub_delta_fr_yday",)]


def test_report_is_printed_and_saved(spark, messy_shop, output, capsys):
    assert run(f"cancels_fr --source-dir {messy_shop} {AS_OF} --save {output}") == 0
    assert "last_month" in capsys.readouterr().out
    assert spark.read.parquet(output).count() == 4


def test_exit_code_distinguishes_bad_input_from_concurrent_run(
    spark, messy_shop, output, capsys, monkeypatch
):
    tick_command = (
        f"tick --source-dir {messy_shop} --output-dir {output} {AS_OF} --markets"
    )
    assert run(f"{tick_command} de") == cli.EXIT_BAD_INPUT
    assert "unknown market 'de'" in capsys.readouterr().err
    with lease(spark, f"{output}/_leases", ["fr-tick"]):
        assert run(f"{tick_command} fr") == cli.EXIT_ALREADY_RUNNING
    monkeypatch.delenv("BOXTALLY_JDBC_URL", raising=False)
    assert (
        run(f"extract_table --table us_profiles --key id --output-dir {output}")
        == cli.EXIT_BAD_INPUT
    )


def test_orders_are_merged_and_streamed_from_directory(
    spark, make_shop, tmp_path, capsys
):
    order = {"entity_id": 4711, "market": "fr", "status_id": 1, "created_at": TODAY}
    write_table(tmp_path / "new" / "orders.parquet", "shop_orders", [order])
    assert (
        run(
            f"merge_orders --input-dir {tmp_path}/new --output-dir {tmp_path}/copy --batch 0"
        )
        == 0
    )
    assert "4711" in capsys.readouterr().out

    shop = make_shop(fr_lines=[{"id": 1, "order_id": 4711, "line_type": "PROD"}])
    assert (
        run(
            f"stream --job orders --input-dir {tmp_path}/new --source-dir {shop} --output-dir {tmp_path}/job"
        )
        == 0
    )
    assert "2024-01-15" in capsys.readouterr().out


def test_load_actions_prints_outcomes(spark, tmp_path, output, capsys):
    (tmp_path / "dumps").mkdir()
    (tmp_path / "dumps" / "actions.json").write_text(
        '{"market": "es", "profile_id": 1}\n'
    )
    assert run(f"load_actions --input-dir {tmp_path}/dumps --output-dir {output}") == 0
    assert "no_time" in capsys.readouterr().out


def test_incremental_loads_feed_tick_and_board_reads_only_kpi_table(
    spark, make_shop, tmp_path, output
):
    shop = make_shop(fr_lines=rows("id order_id", (1, 1), (2, 2), line_type="PROD"))
    (tmp_path / "dumps").mkdir()
    for batch, orders in enumerate(
        [[(1, 2, "2024-01-14")], [(1, 1, TODAY), (2, 1, TODAY)]]
    ):
        records = rows(
            "entity_id status_id updated_at", *orders, market="fr", created_at=TODAY
        )
        write_table(
            tmp_path / f"batch{batch}" / "orders.parquet", "shop_orders", records
        )
        assert (
            run(
                f"merge_orders --input-dir {tmp_path}/batch{batch} --output-dir {output} --batch {batch}"
            )
            == 0
        )
        action = {
            "market": "fr",
            "order_detail_id": batch + 1,
            "action_value": -1,
            "created_at": "2024-01-15T10:00:00",
        }
        (tmp_path / "dumps" / f"{batch}.json").write_text(json.dumps(action))
        assert (
            run(f"load_actions --input-dir {tmp_path}/dumps --output-dir {output}") == 0
        )
    assert (
        run(f"tick --source-dir {shop} --output-dir {output} {AS_OF} --markets fr") == 0
    )
    assert run(f"board --output-dir {output} --save {tmp_path}/board") == 0

    board_df = spark.read.parquet(f"{tmp_path}/board").filter("today > 0")
    assert collect_sorted(board_df, "metric", "today") == [
        ("cancels", 2),
        ("orders", 2),
    ]
    assert read_published(spark, f"{output}/subscription_actions/accepted").count() == 2
    for layout in ("market", "summary", "targets", "change"):
        assert {
            file.split("/")[-3] for file in board(spark, output, layout).inputFiles()
        } == {"kpi"}

    assert run(f"daily_kpi_backfill --source-dir {shop} --output-dir {output}") == 0
    assert run(f"chart --output-dir {output} {AS_OF} --save {tmp_path}/chart") == 0
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/chart"), "metric", "headline"
    ) == [("cancels", 2), ("orders", 2)]
