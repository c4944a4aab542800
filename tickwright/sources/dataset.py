"""Plain Parquet table I/O. A dataset is a directory with one ``<name>.parquet`` per table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from tickwright import schemas
from tickwright.session import WRITE_SETTINGS, overridden
from tickwright.sources import files

TABLES = {
    "tick_messages": schemas.MESSAGE,
    "feed_ticks": schemas.FEED_TICK,
    "tick_archive": schemas.ARCHIVED_TICK,
    "bar_archive": schemas.ARCHIVED_BAR,
    "stock_summary": schemas.BAR,
    "stock_alerts": schemas.ALERT,
    "bar_history": schemas.BAR,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream a Parquet directory or file. Spark accepts a single file only as a glob pattern."""
    if files.is_file(spark, path):
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{files.literal_glob(parent_dir)}{separator}{{{files.literal_glob(filename)}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet directory, creating it if needed."""
    with overridden(df.sparkSession, WRITE_SETTINGS):
        df.write.mode("append").partitionBy(*partition_by).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can eliminate joins against it."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).filter(lit(False))


def compute_checksums(df: DataFrame, *partition_cols: str) -> set[tuple]:
    """Return the row count and hash sum per partition, or overall if no columns are given."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(28)")
    return set(
        map(
            tuple,
            df.groupBy(*partition_cols).agg(count("*"), F.sum(row_hash)).collect(),
        )
    )
