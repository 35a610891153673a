"""Parquet output tables: append-only batch logs and versioned snapshots.

Each write goes to a new numbered directory and is committed by Spark's ``_SUCCESS`` marker. Data is never
overwritten in place, so partial writes are invisible and files are not replaced while being read.
"""

import re
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from itertools import takewhile

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession

from boxtally.columns import Columns, conform_to_schema, to_ddl
from boxtally.folders import Folder
from boxtally.operators.frames import create_empty_df
from boxtally.sinks.lease import LEASE_WAIT_SECONDS, lease

_WRITE_NAME_PATTERN = re.compile(r"(\d+)-[0-9a-f]+")
# Metadata files: a pointer to the last started write and the commit before it, and a marker for batch logs.
_HEAD = "_head"
_LOG_MARKER = "_log"


def _complete_writes(
    folder: Folder, names: Sequence[str] | None = None
) -> Iterator[tuple[int, str]]:
    """Yield (number, path) for each committed write in descending order, optionally limited to ``names``."""
    matches = filter(
        None,
        map(_WRITE_NAME_PATTERN.fullmatch, folder.names() if names is None else names),
    )
    for number, name in sorted(
        ((int(match[1]), match[0]) for match in matches), reverse=True
    ):
        if folder.has(f"{name}/_SUCCESS"):
            yield number, f"{folder.path}/{name}"


def _latest_write(folder: Folder) -> tuple[int, str] | None:
    """Return the latest committed write, listing the directory only if the head file is missing or being rewritten."""
    try:
        head_entries = folder.read_text(_HEAD).split()
    except (FileNotFoundError, Py4JJavaError):
        head_entries = []
    return next(_complete_writes(folder, head_entries), None) or next(
        _complete_writes(folder), None
    )


class _Table:
    def __init__(self, spark: SparkSession, path: str, columns: Columns):
        self.spark = spark
        self.path = path
        self.columns = columns
        self._folder = Folder(spark, path)

    def last_number(self) -> int:
        """Return the sequence number of the latest committed write, or -1 if there is none."""
        latest = _latest_write(self._folder)
        return latest[0] if latest else -1

    def _read(self, *paths: str) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.columns)
        return self.spark.read.schema(to_ddl(self.columns)).parquet(*paths)

    def _write(self, df: DataFrame, number: int) -> str:
        dir_name = self._folder.new_name(f"{number:08d}")
        latest = _latest_write(self._folder)
        self._folder.write_text(
            _HEAD, f"{dir_name} {latest[1].rpartition('/')[2] if latest else ''}"
        )
        writer = conform_to_schema(df, self.columns).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{dir_name}")
        return dir_name


class BatchLog(_Table):
    """An append-only table of numbered batches, each committed atomically."""

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(dict(_complete_writes(self._folder)))

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping it if the same or a later batch ID is already committed."""
        last_batch_id = self.last_number()
        if last_batch_id < 0:
            self._folder.touch(_LOG_MARKER)
        if batch_id > last_batch_id:
            self._write(df, batch_id)

    def read(self, after: int = -1) -> DataFrame:
        """Read the batches with an ID greater than ``after`` (default: all batches)."""
        return self._read(
            *dict(
                takewhile(
                    lambda commit: commit[0] > after, _complete_writes(self._folder)
                )
            ).values()
        )


class VersionedTable(_Table):
    """A table stored as full snapshots, where the highest committed version is current.

    A long-running writer retains its last ``keep`` versions and deletes its older ones. Versions from earlier
    runs are retained as history.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Columns, keep: int = 24
    ):
        super().__init__(spark, path, columns)
        self._keep = keep
        self._written: deque[str] = deque()

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if there is none."""
        latest = _latest_write(self._folder)
        return self._read(latest[1]) if latest else self._read()

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the next (or the given) version and return a DataFrame over the written files."""
        dir_name = self._write(
            df, self.last_number() + 1 if version is None else version
        )
        self._written.append(dir_name)
        if len(self._written) > self._keep:
            self._folder.discard(self._written.popleft())
        return self._read(f"{self.path}/{dir_name}")

    def replace_where(self, condition: Column, df: DataFrame) -> DataFrame:
        """Replace the rows matching ``condition`` with ``df`` and return the updated table."""
        return self.update(
            lambda existing_df: existing_df.filter(~condition).unionByName(df)
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert ``df`` on ``keys`` and return the updated table."""
        return self.update(
            lambda existing_df: existing_df.join(
                df, list(keys), "left_anti"
            ).unionByName(df)
        )

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` and write the result as a new version. This is a full rewrite, best for small tables.

        A lease serializes concurrent writers to prevent lost updates.
        """
        with lease(
            self.spark, f"{self.path}/_leases", ["update"], wait=LEASE_WAIT_SECONDS
        ):
            return self.write(transform(self.read()))


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and return a DataFrame over the written files."""
    return VersionedTable(df.sparkSession, path, dict(df.dtypes)).write(df)


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has a committed write."""
    return _latest_write(Folder(spark, path)) is not None


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a versioned table, or all batches of a batch log."""
    folder = Folder(spark, path)
    latest = _latest_write(folder)
    if latest is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return spark.read.parquet(
        *dict(
            _complete_writes(folder) if folder.has(_LOG_MARKER) else [latest]
        ).values()
    )
