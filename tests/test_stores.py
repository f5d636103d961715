"""Tests for stores and connectors."""

import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from rollcall.schema import COUNT_LOG, TOPIC_RECORD
from rollcall.sources.topic import FolderTopic, as_topic_records, origin_headers
from rollcall.stores.batch_table import BatchTable
from rollcall.stores.dated_table import DatePartitionedTable
from rollcall.stores.merge_table import MergeTable
from rollcall.stores.scratch import materialize, release, new_scratch_path
from rollcall.streaming.subscription import RecordStore
from tests.support import to_sorted_tuples

PAIR_SCHEMA = "key string, value int"


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), PAIR_SCHEMA).coalesce(1)


def test_committed_batch_is_immutable(spark, tmp_path, pairs):
    table = BatchTable(spark, str(tmp_path / "table"), PAIR_SCHEMA)
    assert table.read().count() == 0
    table.append(pairs(("a", 1)), 0)
    table.append(pairs(("a", 2)), 0)
    table.append(pairs(("b", 3)), 10)
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 3)]
    assert to_sorted_tuples(table.read_newest(before=10)) == [("a", 1)]


def test_failed_batch_is_not_committed_and_can_be_retried(spark, tmp_path, pairs):
    table = BatchTable(spark, str(tmp_path), PAIR_SCHEMA)
    with pytest.raises(Exception, match="lost executor"):
        table.append(pairs(("a", 1)).filter(F.raise_error("lost executor").isNull()), 0)
    assert table.batch_ids() == []
    table.append(pairs(("a", 1)), 0)
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path))) == [("a", 1, 0)]


def test_discard_own_batches_preserves_previous_runs(spark, tmp_path, pairs):
    BatchTable(spark, str(tmp_path), PAIR_SCHEMA).append(pairs(("earlier run", 0)), 0)
    table = BatchTable(spark, str(tmp_path), PAIR_SCHEMA)
    for batch_id in range(3):
        table.append(pairs(("this run", batch_id)), batch_id)
    table.discard_own_batches(before=2)
    assert to_sorted_tuples(table.read()) == [("earlier run", 0), ("this run", 2)]


def test_merge_is_consistent_across_compactions_and_replays(spark, tmp_path, pairs):
    table = MergeTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"], compact_every=2)
    batches = [
        {"a": 1, None: 1},
        {"b": 2},
        {"a": 0},
        {None: 4},
        {"c": 5},
        {"a": 6},
        {"b": 0},
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        table.merge(pairs(*changes.items()), batch_id, delete_if=F.col("value") == 0)
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert dict(table.read().collect()) == expected

    table.merge(pairs(("replayed", 1)), 6)
    assert to_sorted_tuples(table.read()) == [("a", 6), ("c", 5), (None, 4)]
    keys_df = pairs(("b", 0), (None, 0)).select("key")
    assert to_sorted_tuples(table.read(before=6, matching=keys_df)) == [
        ("b", 2),
        (None, 4),
    ]
    snapshots = sorted(path.name for path in (tmp_path / "snapshots").iterdir())
    assert snapshots == ["batch=3", "batch=5"]


def test_key_lookup_prunes_buckets(spark, tmp_path, pairs):
    table = MergeTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"], bucket_rows=10)
    table.load(
        spark.range(300).selectExpr("string(nullif(id, 0)) AS key", "int(id) AS value")
    )
    table.merge(pairs(("7", -7)), 0)
    matched_df = table.read(
        matching=pairs(("7", 0), (None, 0), ("absent", 0)).select("key")
    )
    assert to_sorted_tuples(matched_df) == [("7", -7), (None, 0)]
    assert 1 <= sum("snapshots" in path for path in matched_df.inputFiles()) <= 3


def test_release_deletes_only_materialized_tables(spark, tmp_path, pairs):
    pairs(("a", 1)).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    scratch_df = materialize(pairs(("b", 2)))
    files = [
        Path(df.inputFiles()[0].removeprefix("file:")) for df in (source_df, scratch_df)
    ]
    release(source_df, scratch_df)
    assert [path.exists() for path in files] == [True, False]


def test_reload_overwrites_only_matching_date_partition(spark, tmp_path):
    schema = StructType.fromDDL("day date, value int")
    day1 = dt.date(2024, 1, 1)
    day2 = dt.date(2024, 1, 2)
    table = DatePartitionedTable(spark, str(tmp_path), schema, "day")
    table.load(spark.createDataFrame([(day1, 1), (day2, 2), (day2, 3)], schema))
    table.load(spark.createDataFrame([(day2, 4)], schema))
    assert to_sorted_tuples(table.read()) == [(day1, 1), (day2, 4)]


def test_folder_topic_limits_records_per_trigger_and_assigns_unique_offsets(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path), segment_records=5)
    records_df = spark.range(20, numPartitions=2).select(
        F.lit(b"{}").alias("value"),
        F.current_timestamp().alias("timestamp"),
        origin_headers("id"),
    )
    for batch_id in (0, 1, 1):
        topic.append(records_df, batch_id)
    stored_df = RecordStore(spark).catch_up(topic.subscribe(max_records=22))
    assert to_sorted_tuples(stored_df.groupBy("batch_id").count()) == [(0, 20), (1, 20)]
    assert stored_df.select("partition_id", "record_offset").distinct().count() == 40
    with pytest.raises(ValueError, match="at least 5"):
        topic.subscribe(max_records=4)


# Dummy servers and credentials for testing.
CONNECTIONS_TOML = """
[kafka]
servers = "broker.example:9092"
client_options = { "sasl.jaas.config" = "made-up-secret" }
[mongodb]
uri = "mongodb://someone:made-up-secret@documents.example"
database = "rsvps"
"""


def test_kafka_rows_convert_to_topic_record_schema(spark):
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    records_df = as_topic_records(
        spark.createDataFrame([(None, b"{}", "t", 2, 7, None, 0)], schema)
    )
    assert records_df.schema == TOPIC_RECORD
    assert to_sorted_tuples(records_df) == [(7, 2, "t", None, b"{}", None, 0)]


def test_scratch_path_on_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    mock_spark = SimpleNamespace(sparkContext=context, conf=conf)
    assert new_scratch_path(mock_spark, "job").startswith(
        "hdfs:///shared/rollcall-app/job-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "job")
