import os
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from boxtally.folders import Folder, materialize, get_shared_folder
from boxtally.operators.frames import create_literal_df
from boxtally.session import run_concurrently
from boxtally.sinks.lease import AlreadyRunning, lease
from boxtally.sinks.tables import BatchLog, VersionedTable, read_published
from tests.compare import collect_sorted

COLUMNS = {"key": "string", "value": "bigint"}
SPARK_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def values(spark):
    return lambda **pairs: create_literal_df(spark, COLUMNS, pairs.items())


@pytest.fixture
def failing(spark):
    """Return a DataFrame whose last task fails after the other tasks have written their rows."""
    return spark.range(4, numPartitions=4).selectExpr(
        "'a' AS key", "IF(id < 3, id, raise_error('stopped')) AS value"
    )


def test_concurrent_upserts_are_all_applied(spark, output, values):
    run_concurrently(
        spark,
        lambda key: VersionedTable(spark, output, COLUMNS).upsert(
            values(**{key: 1}), ["key"]
        ),
        "abc",
    )
    assert collect_sorted(read_published(spark, output)) == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
    ]


def test_failed_write_is_not_visible_to_readers(spark, output, values, failing):
    table = VersionedTable(spark, output, COLUMNS)
    table.write(values(a=1))
    with pytest.raises(SPARK_ERRORS, match="stopped"):
        table.write(failing)
    assert collect_sorted(read_published(spark, output)) == [("a", 1)]
    assert collect_sorted(table.upsert(values(b=2), ["key"])) == [("a", 1), ("b", 2)]


def test_replace_where_deletes_matching_rows_missing_from_source(spark, output, values):
    table = VersionedTable(spark, output, COLUMNS)
    table.write(values(a=1, b=2, c=3))
    assert collect_sorted(table.replace_where(expr("key >= 'b'"), values(c=4))) == [
        ("a", 1),
        ("c", 4),
    ]
    assert collect_sorted(table.replace_where(lit(True), values())) == []


def test_writer_deletes_only_its_own_old_versions(spark, output, values):
    VersionedTable(spark, output, COLUMNS).write(values(a=0))
    table = VersionedTable(spark, output, COLUMNS, keep=2)
    for value in (1, 2, 3):
        table.write(values(a=value))
    assert sorted(
        int(name.split("-")[0]) for name in os.listdir(output) if "-" in name
    ) == [0, 2, 3]


def test_current_version_is_resolved_without_directory_listing(
    spark, output, values, monkeypatch
):
    VersionedTable(spark, output, COLUMNS).write(values(a=0))
    with monkeypatch.context() as patch:
        patch.delattr(Folder, "names")
        VersionedTable(spark, output, COLUMNS).write(values(a=1))
        assert collect_sorted(read_published(spark, output)) == [("a", 1)]
    # Simulate a crash that left the _head pointer partially written.
    Path(output, "_head").write_text("0000")
    assert collect_sorted(read_published(spark, output)) == [("a", 1)]


def test_reading_unpublished_table_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        read_published(spark, output)


def test_batch_log_append_is_idempotent(spark, output, values, failing):
    log = BatchLog(spark, output, COLUMNS)
    log.append(values(a=1), 0)
    with pytest.raises(SPARK_ERRORS, match="stopped"):
        log.append(failing, 1)
    log.append(values(b=2), 1)
    log.append(values(b=2), 1)
    assert log.batches() == [0, 1]
    assert (
        collect_sorted(log.read())
        == collect_sorted(read_published(spark, output))
        == [("a", 1), ("b", 2)]
    )
    assert collect_sorted(log.read(after=0)) == [("b", 2)]


def test_folder_refuses_to_delete_paths_it_did_not_create(spark, tmp_path):
    (tmp_path / "theirs").touch()
    with pytest.raises(ValueError, match="not made by this run"):
        Folder(spark, tmp_path).discard("theirs")
    assert (tmp_path / "theirs").exists()


def test_materialize_writes_to_shared_folder(spark, values):
    materialized_df = materialize(values(a=1))
    assert collect_sorted(materialized_df) == [("a", 1)]
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_lease_locks_only_its_own_resources_and_only_while_held(spark, output):
    with lease(spark, output, ["us-tick", "fr-tick"]):
        with pytest.raises(AlreadyRunning, match="fr-tick"), lease(
            spark, output, ["es-tick", "fr-tick"]
        ):
            pass
        with lease(spark, output, ["es-tick", "us-daily"]):
            pass
    with lease(spark, output, ["us-tick"]):
        pass
    assert os.listdir(output) == []


def test_lease_is_renewed_while_held(spark, output):
    with lease(spark, output, ["tick"], lapse=2):
        time.sleep(2.5)
        with pytest.raises(AlreadyRunning), lease(spark, output, ["tick"], lapse=2):
            pass


def test_stale_lease_from_killed_run_expires(spark, output):
    stale_lease = Path(output) / "tick-0123abcd"
    stale_lease.parent.mkdir()
    stale_lease.touch()
    with lease(spark, output, ["tick"], wait=30, lapse=1):
        assert time.time() - stale_lease.stat().st_mtime >= 0.99
