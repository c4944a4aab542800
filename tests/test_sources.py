"""Tests for partitioned stores, scratch storage and topics."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from tests.builders import MARKET_OPEN, FileStreamSource, make_df, to_epoch_millis
from tests.comparison import assert_rows, collect_sorted_rows
from tickwright import schemas
from tickwright.sources import files
from tickwright.sources.folders import PartitionedStore
from tickwright.sources.scratch import (
    Workbench,
    cleaned_up,
    materialize,
    create_scratch_dir,
    get_scratch_root,
)
from tickwright.sources.topics import ParquetTopic, KafkaTopic
from tickwright.streaming.control import await_termination
from tickwright.streaming.sinks import start_parquet_sink

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset long, timestamp timestamp"
)
NUMBERS_SCHEMA = schemas.build_schema(part=schemas.INT, value=schemas.INT)


@pytest.fixture
def numbers(spark):
    return lambda *rows: make_df(spark, NUMBERS_SCHEMA, rows)


@pytest.fixture
def folder(tmp_path):
    return PartitionedStore(str(tmp_path / "odd [name]"), NUMBERS_SCHEMA, "part")


def test_writes_change_only_target_partitions(spark, folder, numbers):
    folder.append(numbers((1, 10), (2, 20), (3, 30), (None, 0)), progress="first")
    folder.append(numbers((1, 11)), emptying=["3"])
    folder.replace(numbers((2, 21)))
    assert_rows(folder.read(spark), [(1, 10), (1, 11), (2, 21), (None, 0)])
    assert_rows(
        folder.read(spark, folder.partitions_of(numbers((None, 9)))), [(None, 0)]
    )
    assert folder.progress(spark) == "first"
    folder.replace_all(numbers((4, 40)))
    assert_rows(folder.read(spark), [(4, 40)])


def test_failed_write_leaves_rows_and_progress_unchanged(spark, folder, numbers):
    folder.replace(numbers((1, 10), (1, 11)), progress=0)
    failing_expr = when(col("value") == 11, raise_error("lost")).otherwise(0)
    with pytest.raises(PySparkException, match="lost"):
        folder.replace(folder.read(spark).withColumn("value", failing_expr), progress=1)
    assert_rows(folder.read(spark), [(1, 10), (1, 11)])
    assert folder.progress(spark) == 0


def test_prune_preserves_files_from_earlier_run(spark, folder, numbers):
    folder.replace(numbers((1, 10)))
    reopened_store = PartitionedStore(folder.path, NUMBERS_SCHEMA, "part")
    reopened_store.replace(numbers((1, 11), (2, 20)))
    previously_superseded = folder.superseded(spark)
    reopened_store.replace(numbers((1, 12)))
    reopened_store.prune(spark)
    assert folder.superseded(spark) == previously_superseded != []
    assert_rows(folder.read(spark), [(1, 12), (2, 20)])


def test_scratch_tables_are_removed_from_checkpoint_dir_on_context_exit(spark, numbers):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dir = Path(create_scratch_dir(spark, "older"))
    with cleaned_up(spark):
        assert_rows(materialize(numbers((1, 10)), "numbers"), [(1, 10)])
        assert list(root.glob("*-numbers-*"))
    assert existing_dir.exists() and not list(root.glob("*-numbers-*"))


def test_workbench_removes_intermediates_and_keeps_result_on_failure(spark, numbers):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    with pytest.raises(ZeroDivisionError), Workbench(spark) as workbench:
        result_df = workbench.deliver(
            workbench.store(numbers((1, 10)), "interim"), "result"
        )
        raise ZeroDivisionError
    assert not list(root.glob("*-interim-*"))
    assert_rows(result_df, [(1, 10)])


def test_scratch_dirs_are_marked_for_deletion_on_exit(spark):
    fs, path = files.get_fs_and_path(spark, create_scratch_dir(spark, "replay"))
    assert fs.cancelDeleteOnExit(path)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_published_messages_have_unique_offsets_per_partition(spark, tmp_path):
    topic = ParquetTopic(str(tmp_path / "topic"))
    messages_df = make_df(
        spark, "msg_key binary, msg_value binary", [(None, b"{}")] * 9
    ).repartition(2)
    for _ in range(2):
        topic.publish(messages_df)
    assert (
        len(set(collect_sorted_rows(topic.read(spark), "partition_id", "msg_offset")))
        == 18
    )


def test_kafka_read_options_set_start_position_and_tolerate_data_loss():
    topic = KafkaTopic("broker.example.com:9092", options={"maxOffsetsPerTrigger": "5"})
    assert topic.read_options("latest") == {
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "subscribe": "stock-ticks",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "1000000",
        "maxOffsetsPerTrigger": "5",
    }
    assert topic.read_options(MARKET_OPEN)["startingTimestamp"] == str(
        to_epoch_millis(MARKET_OPEN)
    )


def test_kafka_read_maps_records_to_message_schema(spark):
    records_df = make_df(spark, KAFKA_RECORD_SCHEMA, [(b"A", b"{}", 3, 7, MARKET_OPEN)])
    stub_spark = SimpleNamespace(
        read=SimpleNamespace(load=lambda **options: records_df)
    )
    messages_df = KafkaTopic("broker.example.com:9092").read(stub_spark)
    assert messages_df.schema == schemas.MESSAGE
    assert_rows(messages_df, [(3, 7, b"A", b"{}", MARKET_OPEN)])


def test_kafka_stream_uses_topic_read_options(spark, tmp_path, settings):
    source = FileStreamSource(spark, tmp_path, StructType.fromDDL(KAFKA_RECORD_SCHEMA))
    captured_options = {}
    stub_reader = SimpleNamespace(
        load=lambda **options: captured_options.update(options) or source.stream()
    )
    topic = KafkaTopic("broker.example.com:9092")
    stream_df = topic.stream(
        SimpleNamespace(readStream=stub_reader), settings.checkpoint, "earliest"
    )
    source.deliver([(b"A", b"{}", 3, 7, MARKET_OPEN)])
    await_termination(
        start_parquet_sink(stream_df, str(tmp_path / "received"), settings)
    )
    assert captured_options == {"format": "kafka", **topic.read_options("earliest")}
    assert_rows(
        spark.read.parquet(str(tmp_path / "received")),
        [(3, 7, b"A", b"{}", MARKET_OPEN)],
    )


def test_kafka_publish_writes_key_and_value_columns(spark, monkeypatch):
    captured = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: captured.extend([writer._df, options]),
    )
    messages_df = make_df(spark, schemas.MESSAGE, [(3, 7, b"A", b"{}", MARKET_OPEN)])
    KafkaTopic("broker.example.com:9092", "ticks").publish(messages_df)
    records_df, options = captured
    assert records_df.toArrow().to_pylist() == [{"key": b"A", "value": b"{}"}]
    assert options == {
        "format": "kafka",
        "mode": "append",
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "topic": "ticks",
    }
