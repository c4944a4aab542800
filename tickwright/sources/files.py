"""File utilities for any Hadoop-compatible file system: HDFS, object stores, local disk."""

import json
import re
import uuid
from collections.abc import Callable
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` resolves to the local file system (the ``file`` scheme)."""
    fs, _ = get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def matching(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths under ``directory`` that match a glob pattern, relative to ``directory``."""
    fs, glob_path = get_fs_and_path(spark, f"{literal_glob(directory)}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (status.getPath().toString() for status in fs.globStatus(glob_path) or [])
    return ["/".join(path.split("/")[-depth:]) for path in matches]


def get_max_file_number(spark: SparkSession, directory: str) -> int | None:
    """Return the highest numeric file name prefix in ``directory`` (e.g. a batch ID), if any."""
    file_names = matching(spark, directory, "[0-9]*")
    return max((int(name.partition(".")[0]) for name in file_names), default=None)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file on the driver."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def create_json_atomically(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file, failing if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/draft-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(content).encode())
    publish(spark, temp_path, path)


def publish(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a fully written file or directory to its final ``path``, which must not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    if not fs.rename(get_fs_and_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"could not rename {temp_path} to {path}")


def read_or_create_json(
    spark: SparkSession, path: str, default_factory: Callable[[], Any]
) -> Any:
    """Read a small JSON file, first creating it from ``default_factory()`` if it is missing."""
    if not exists(spark, path):
        create_json_atomically(spark, path, default_factory())
    return read_json(spark, path)
