"""Hadoop file system helpers and temporary storage in the cluster's shared folder."""

import os
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "BOXTALLY_WORK_DIR"


class Folder:
    """A folder on any Hadoop file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether an entry exists at this relative path."""
        return self._files.exists(self._entry(name))

    def changed_at(self, name: str = "") -> float | None:
        """Return the modification time of an entry, or of the path itself, in epoch seconds; None if missing."""
        try:
            return (
                self._files.getFileStatus(self._entry(name)).getModificationTime()
                / 1000
            )
        except Py4JJavaError:
            if self.has(name):
                raise
            return None

    def names(self) -> list[str]:
        """List the entry names in the folder, or just the file name if the path is a file."""
        if not self.has(""):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._entry(""))
        )
        # Fetching a single string over Py4J is much faster than fetching one JVM object per entry.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def new_name(self, prefix: str) -> str:
        """Reserve a name that is unique across runs. ``discard`` only deletes entries named this way."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def touch(self, name: str) -> None:
        """Write an empty file, overwriting any existing one and updating its modification time."""
        self._files.create(self._entry(name), True).close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        stream = self._files.create(self._entry(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str = "") -> str:
        """Read a small text file in the folder, or the path itself if no name is given."""
        if not self.has(name):
            raise FileNotFoundError(
                f"there is no file at {self._entry(name).toString()}"
            )
        stream = self._files.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def discard(self, name: str, on_exit: bool = False) -> None:
        """Delete an entry reserved by this instance's ``new_name``, immediately or on application exit."""
        if name not in self._made:
            raise ValueError(f"{self.path}/{name} was not made by this run")
        self._made.remove(name)
        if on_exit:
            self._files.deleteOnExit(self._entry(name))
        else:
            self._files.delete(self._entry(name), True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It may be unset only in local mode, which falls back to BOXTALLY_WORK_DIR and then to the Spark
    warehouse directory.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return str(
        output_dir
        or f"{get_shared_folder(spark)}/boxtally/run-{int(time.time())}-{uuid.uuid4().hex}"
    )


def _get_checkpoint_folder(spark: SparkSession) -> Folder:
    return Folder(spark, f"{get_shared_folder(spark)}/boxtally")


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame as Parquet in the shared folder and read it back.

    This truncates the lineage and survives executor loss. The files are deleted on application exit.
    """
    checkpoint_folder = _get_checkpoint_folder(df.sparkSession)
    name = checkpoint_folder.new_name("step")
    try:
        return _store(df, f"{checkpoint_folder.path}/{name}")
    finally:
        checkpoint_folder.discard(name, on_exit=True)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` variant whose files are deleted when the block exits, for jobs that run repeatedly."""
    checkpoint_folder = _get_checkpoint_folder(spark)
    names = []

    def checkpoint(df: DataFrame) -> DataFrame:
        names.append(name := checkpoint_folder.new_name("step"))
        return _store(df, f"{checkpoint_folder.path}/{name}")

    try:
        yield checkpoint
    finally:
        for name in names:
            checkpoint_folder.discard(name)
