"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickwright.session import overridden
from tickwright.sources import files
from tickwright.sources.dataset import write_parquet

# Workbench tables are large, so compress them with zstd and clean up upstream shuffle files.
_BULK_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "2",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_folders_made: list[str] = []


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local master may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickwright-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique, empty scratch directory that is deleted when the application exits."""
    path = f"{get_scratch_root(spark)}/tickwright-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _folders_made.append(path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics,
    so a join broadcasts the data only if it is below the threshold and shuffles it otherwise. The
    table is deleted when the application exits, or earlier by :func:`cleaned_up`.
    """
    return _write_and_read_back(rows, create_scratch_dir(rows.sparkSession, label))


class Workbench:
    """Context manager that tracks a job's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> "Workbench":
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._folders:
            _delete_scratch_dir(self._spark, self._folders.pop())

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """:func:`materialize` an intermediate result that is deleted when the context exits."""
        self._folders.append(create_scratch_dir(self._spark, label))
        with overridden(self._spark, _BULK_SETTINGS):
            return _write_and_read_back(rows, self._folders[-1])

    def deliver(self, rows: DataFrame, label: str) -> DataFrame:
        """:func:`materialize` the job's result, which stays readable after the context exits."""
        with overridden(self._spark, _BULK_SETTINGS):
            return materialize(rows, label)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cleaned_up(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this process created within the context.

    DataFrames are lazy and may read those directories, so consume them inside the ``with`` block.
    """
    initial_count = len(_folders_made)
    try:
        yield
    finally:
        while len(_folders_made) > initial_count:
            _delete_scratch_dir(spark, _folders_made[-1])


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _delete_scratch_dir(spark: SparkSession, path: str) -> None:
    """Delete a directory created by :func:`create_scratch_dir`; raise for any other path."""
    _folders_made.remove(path)
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
