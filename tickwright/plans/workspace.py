"""Working tables for plans that write data, isolated from the input dataset."""

from pyspark.sql import SparkSession

from tickwright.sources.dataset import read_table
from tickwright.sources.scratch import create_scratch_dir
from tickwright.sources.tables import ALERTS, SUMMARY, ParquetTable

_TABLE_SPECS = {"stock_summary": SUMMARY, "stock_alerts": ALERTS}


def resolve_work_path(spark: SparkSession, work_dir: str | None, name: str) -> str:
    """Return a path under ``work_dir``, or a new scratch directory if it is not set."""
    return f"{work_dir}/{name}" if work_dir else create_scratch_dir(spark, name)


def create_work_table(
    spark: SparkSession, work_dir: str | None, name: str
) -> ParquetTable:
    """Return a ``stock_summary`` or ``stock_alerts`` working table, empty on first use."""
    return ParquetTable(resolve_work_path(spark, work_dir, name), _TABLE_SPECS[name])


def create_working_copy(
    spark: SparkSession, data_dir: str, work_dir: str | None, name: str
) -> ParquetTable:
    """Return a ``stock_summary`` or ``stock_alerts`` table, seeded from the dataset if empty."""
    table = create_work_table(spark, work_dir, name)
    if not table.folder.partitions(spark):
        no_rebalance_table = ParquetTable(
            table.folder.path, table.layout, rebalance=False
        )
        no_rebalance_table.append(read_table(spark, data_dir, name))
    return table
