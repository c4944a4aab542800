"""A partitioned Parquet store with atomic appends and overwrites.

Overwriting a partition in place deletes it before its replacement is complete, so a failed upsert
can lose existing rows. Instead, every write is a regular partitioned write to a new subdirectory,
and becomes visible only once it is committed to a small manifest::

    <path>/write=<id>/<column>=<value>/part-*.parquet
    <path>/_manifests/<n>.json

Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Collection
from itertools import chain, count
from posixpath import dirname
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tickwright.sources import files
from tickwright.sources.dataset import compute_checksums, create_empty_df, write_parquet
from tickwright.sources.scratch import cached

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The directory count that triggers compaction, and the name suffix added per compaction level.
_FAN_IN, _MERGED = 8, "m"

CombineFn = Callable[[DataFrame], DataFrame]
# Maps each partition to its data directories, relative to the store's root.
_PartitionPaths = dict[str, list[str]]


class _Manifest(NamedTuple):
    number: int
    contents: _PartitionPaths
    progress: Any


class PartitionedStore:
    """A Parquet dataset partitioned by one column: a date, an integer or a simple string.

    Partitions are identified by their value as a string, such as ``"2025-07-18"``, which must not
    need escaping in a path. With ``rebalance``, writes shuffle the data so that a small partition
    produces one file and a large one is split across tasks.
    """

    def __init__(
        self,
        path: str,
        schema: StructType,
        partition_column: str,
        rebalance: bool = True,
    ) -> None:
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_column = partition_column
        self.rebalance = rebalance
        self._folders_made: set[str] = set()
        self._manifests_made: list[str] = []

    def partitions(self, spark: SparkSession) -> list[str]:
        """List the non-empty partitions from the manifest, without scanning any data."""
        return sorted(self._manifest(spark).contents)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in ``rows``."""
        partition_value = coalesce(
            col(self.partition_column).cast("string"), lit(_NULL_PARTITION)
        )
        partitions_df = (
            rows.select(self.partition_column).distinct().select(partition_value)
        )
        return [row[0] for row in partitions_df.collect()]

    def progress(self, spark: SparkSession) -> Any:
        """Return the writer's last committed input progress, or ``None`` if there is none yet."""
        return self._manifest(spark).progress

    def read(
        self, spark: SparkSession, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default) without listing other partitions' files."""
        return self._scan(spark, self._folders(spark, partitions))

    def append(
        self, rows: DataFrame, progress: Any = None, emptying: Collection[str] = ()
    ) -> None:
        """Atomically truncate the ``emptying`` partitions, append rows and record ``progress``."""
        manifest, new_paths = self._write(rows)
        if new_paths or emptying or progress is not None:
            retained_paths = _exclude_partitions(manifest.contents, emptying)
            updated_paths = {
                name: retained_paths.get(name, []) + paths
                for name, paths in new_paths.items()
            }
            self._commit(
                rows.sparkSession, manifest, retained_paths | updated_paths, progress
            )

    def extend(
        self,
        rows: DataFrame,
        combine_fn: CombineFn = lambda rows: rows,
        progress: Any = None,
    ) -> None:
        """:meth:`append` a micro-batch, then compact to limit the number of directories.

        Compaction is tiered: eight directories at one level of a partition are rewritten as one at
        the next level, which keeps write amplification low. ``combine_fn`` may reduce the rows
        being compacted.
        """
        spark = rows.sparkSession
        # Readers have had a full batch interval to finish with files superseded by compaction.
        self.prune(spark)
        self.append(rows, progress)
        for level in count():
            contents = self._manifest(spark).contents
            to_compact = {
                name: level_paths
                for name, paths in contents.items()
                if len(
                    level_paths := [
                        path for path in paths if _get_compaction_level(path) == level
                    ]
                )
                >= _FAN_IN
            }
            if not to_compact:
                return
            source_df = self._scan(
                spark, [f"{self.path}/{path}" for path in chain(*to_compact.values())]
            )
            manifest, new_paths = self._write(combine_fn(source_df), level + 1)
            for name, level_paths in to_compact.items():
                contents[name] = [
                    path for path in contents[name] if path not in level_paths
                ] + new_paths[name]
            self._commit(spark, manifest, contents)

    def replace(self, rows: DataFrame, progress: Any = None) -> None:
        """Atomically overwrite the partitions present in ``rows`` and record ``progress``."""
        manifest, new_paths = self._write(rows)
        self._commit(
            rows.sparkSession, manifest, manifest.contents | new_paths, progress
        )

    def replace_all(self, rows: DataFrame) -> None:
        """Atomically overwrite the entire store with ``rows``.

        If the data is unchanged, the new files are discarded, so a rerun uses no extra storage.
        """
        spark, (manifest, new_paths) = rows.sparkSession, self._write(rows)
        new_df = self._scan(
            spark, [f"{self.path}/{path}" for path in chain(*new_paths.values())]
        )
        if not manifest.contents or compute_checksums(new_df) != compute_checksums(
            self.read(spark)
        ):
            self._commit(spark, manifest, new_paths)
        self.prune(spark)

    def merge(
        self, rows: DataFrame, combine_fn: CombineFn, progress: Any = None
    ) -> None:
        """Overwrite the affected partitions with ``combine_fn`` applied to existing and new rows.

        ``rows`` must already be combined, because ``combine_fn`` is skipped for an empty store.
        """
        if not self.partitions(rows.sparkSession):
            self.replace(rows, progress)
            return
        with cached(rows):
            existing_df = self.read(rows.sparkSession, self.partitions_of(rows))
            self.replace(combine_fn(existing_df.unionByName(rows)), progress)

    def superseded(self, spark: SparkSession) -> list[str]:
        """List unreferenced directories: overwritten, compacted, or orphaned by a failed write."""
        all_paths = files.matching(
            spark, self.path, f"write=*/{self.partition_column}=*"
        )
        return sorted(
            {f"{self.path}/{path}" for path in all_paths} - set(self._folders(spark))
        )

    def prune(self, spark: SparkSession) -> None:
        """Delete the superseded directories written by this instance.

        Directories from earlier runs are left for the store's owner to clean up.
        """
        active_paths = self._folders(spark)
        for path in self._folders_made - {*active_paths, *map(dirname, active_paths)}:
            fs, hadoop_path = files.get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
            self._folders_made.remove(path)

    def _folders(
        self, spark: SparkSession, partitions: Collection[str] | None = None
    ) -> list[str]:
        contents = self._manifest(spark).contents
        selected = (
            contents.keys() if partitions is None else contents.keys() & partitions
        )
        return [
            f"{self.path}/{path}"
            for name in sorted(selected)
            for path in contents[name]
        ]

    def _scan(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(files.literal_glob, paths)).select(
            *self.schema.names
        )

    def _write(
        self, rows: DataFrame, level: int = 0
    ) -> tuple[_Manifest, _PartitionPaths]:
        """Write rows without committing; return the current manifest and the new paths."""
        spark = rows.sparkSession
        column = self.partition_column
        manifest = self._manifest(spark)
        write_dir = f"write=w{uuid.uuid4().hex[:16]}{_MERGED * level}"
        rows = rows.select(*self.schema.names)
        if self.rebalance or level:
            rows = rows.hint("rebalance", column)
        write_parquet(rows, f"{self.path}/{write_dir}", [column])
        paths = files.matching(spark, self.path, f"{write_dir}/{column}=*")
        if not paths:
            fs, hadoop_path = files.get_fs_and_path(spark, f"{self.path}/{write_dir}")
            fs.delete(hadoop_path, True)
            return manifest, {}
        self._folders_made.update(f"{self.path}/{path}" for path in (write_dir, *paths))
        return manifest, {path.rpartition("=")[2]: [path] for path in paths}

    def _manifest(self, spark: SparkSession) -> _Manifest:
        version = files.get_max_file_number(spark, f"{self.path}/_manifests")
        if version is None:
            return _Manifest(0, {}, None)
        return _Manifest(
            **files.read_json(spark, f"{self.path}/_manifests/{version}.json")
        )

    def _commit(
        self,
        spark: SparkSession,
        previous: _Manifest,
        contents: _PartitionPaths,
        progress: Any = None,
    ) -> None:
        """Commit the next manifest version, failing if another writer committed it first."""
        manifest = _Manifest(
            previous.number + 1,
            contents,
            previous.progress if progress is None else progress,
        )
        path = f"{self.path}/_manifests/{manifest.number}.json"
        files.create_json_atomically(spark, path, manifest._asdict())
        self._manifests_made.append(path)
        # Retain the previous manifest, which a reader may have just listed. Delete older ones.
        if len(self._manifests_made) > 2:
            fs, hadoop_path = files.get_fs_and_path(spark, self._manifests_made.pop(0))
            fs.delete(hadoop_path, False)


def _get_compaction_level(partition_path: str) -> int:
    return dirname(partition_path).count(_MERGED)


def _exclude_partitions(
    contents: _PartitionPaths, partitions: Collection[str]
) -> _PartitionPaths:
    return {name: paths for name, paths in contents.items() if name not in partitions}
