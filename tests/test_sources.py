"""Tests for table storage, Kafka topics and the shared folder."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetsignals.ingest.records import encode
from fleetsignals.schemas import (
    ALERT_RECORDS,
    BIGINT,
    POSTED_RECORDS,
    RECORDS,
    REQUESTS,
    STRING,
    struct,
)
from fleetsignals.sources.tables import (
    AppendTable,
    VersionedTable,
    read_versioned_table,
)
from fleetsignals.sources.topics import (
    KafkaCluster,
    KafkaTopic,
    from_kafka_rows,
    record_key,
    to_kafka_rows,
)
from fleetsignals.sources.workspace import materialize, shared_folder
from tests.support.rows import (
    assert_same_rows,
    timestamp_at,
    make_df,
    make_reading,
    collect_rows,
)

PAIRS_SCHEMA = struct(key=BIGINT, text=STRING)


def collect_pairs(table):
    return sorted(map(tuple, table.read().collect()))


def test_append_is_idempotent_per_batch_id(spark, folder):
    table = AppendTable(folder, PAIRS_SCHEMA)
    assert collect_pairs(table) == []
    for batch_id, row in [(0, (1, "a")), (0, (1, "again")), (1, (2, "b"))]:
        table.append(spark.createDataFrame([row], PAIRS_SCHEMA), batch_id)
    assert collect_pairs(table) == [(1, "a"), (2, "b")]


def test_failed_write_leaves_table_unchanged(spark, folder):
    append_table = AppendTable(folder / "appended", PAIRS_SCHEMA)
    versioned_table = VersionedTable(folder / "versioned", PAIRS_SCHEMA)
    versioned_table.replace(spark.createDataFrame([(1, "a")], PAIRS_SCHEMA))
    failing_df = spark.range(8).selectExpr(
        "id AS key", "if(id = 7, raise_error('lost'), 'b') AS text"
    )
    with pytest.raises(PySparkException):
        append_table.append(failing_df, 0)
    with pytest.raises(PySparkException):
        versioned_table.replace(failing_df)
    assert (collect_pairs(append_table), collect_pairs(versioned_table)) == (
        [],
        [(1, "a")],
    )


def test_partitions_are_replaced_upserted_and_cleared_independently(spark, folder):
    table = VersionedTable(folder, PAIRS_SCHEMA, F.col("key") % 3)
    table.replace(
        spark.createDataFrame([(0, "a"), (1, "b"), (2, "c"), (4, "d")], PAIRS_SCHEMA)
    )
    original_files = table.read(["0"]).inputFiles()
    table.upsert(spark.createDataFrame([(1, "B"), (7, "e")], PAIRS_SCHEMA), ["key"])
    table.replace_partitions(spark.createDataFrame([], PAIRS_SCHEMA), ["2"], label=5)
    assert collect_pairs(table) == [(0, "a"), (1, "B"), (4, "d"), (7, "e")]
    assert table.read(["0"]).inputFiles() == original_files
    assert (table.holds_batch(5), table.holds_batch(6), table.superseded()) == (
        True,
        False,
        [],
    )

    table.replace(spark.createDataFrame([(9, "z")], PAIRS_SCHEMA))
    assert collect_rows(read_versioned_table(folder)) == [{"key": 9, "text": "z"}]
    assert [Path(version).exists() for version in table.superseded()] == [True] * 3


def test_publish_rejects_filesystem_without_atomic_renames(folder, monkeypatch):
    filesystem = SimpleNamespace(
        getUri=lambda: SimpleNamespace(getScheme=lambda: "s3a")
    )
    monkeypatch.setattr(
        type(folder), "_resolved", property(lambda path: (filesystem, path.uri))
    )
    with pytest.raises(ValueError, match="without atomic renames"):
        folder.draft().publish_as(folder / "batch-0")


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def make_unconfigured_session(master):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_unconfigured_session(master))


@pytest.mark.parametrize("master", ["local[*]", "local-cluster[2,1,1024]"])
def test_shared_folder_defaults_to_temp_dir_in_local_mode(master):
    assert Path(shared_folder(make_unconfigured_session(master)).uri).is_dir()


def to_kafka_source_rows(sink_df, topic="t", partition=0, offset=0):
    """Add the metadata columns of Spark's Kafka source to Kafka sink rows."""
    metadata_columns = {
        "topic": F.lit(topic),
        "partition": F.lit(partition),
        "offset": F.lit(offset).cast("bigint"),
    }
    return sink_df.withColumns(
        {**metadata_columns, "timestamp": F.lit(timestamp_at(99))}
    )


def test_kafka_round_trip_preserves_record_position(spark):
    rows = [
        {
            "request_id": 2**40,
            "pos": 3,
            "ingest_time": timestamp_at(0.001),
            "record_key": None,
            "record_value": b"\xff",
        }
    ]
    consumed_df = to_kafka_source_rows(
        to_kafka_rows(make_df(spark, rows, POSTED_RECORDS))
    )
    assert_same_rows(from_kafka_rows(consumed_df, ["t"], POSTED_RECORDS), rows)


def test_external_producer_records_get_kafka_timestamp_and_unique_ids(spark):
    schema = (
        "key binary, value binary, headers array<struct<key: string, value: binary>>"
    )
    external_df = spark.createDataFrame([(None, b"{}", None)], schema)
    positions = [("a", 0, 5), ("a", 1, 5), ("b", 0, 5), ("a", 0, 6)]
    records = [
        collect_rows(
            from_kafka_rows(
                to_kafka_source_rows(external_df, *p), ["a", "b"], ALERT_RECORDS
            )
        )[0]
        for p in positions
    ]
    ids = [record["record_id"] for record in records]
    assert ids == sorted(set(ids))
    assert [(record["topic"], record["ingest_time"]) for record in records] == [
        (p[0], timestamp_at(99)) for p in positions
    ]
    assert (
        from_kafka_rows(to_kafka_source_rows(external_df), ["t"], REQUESTS).first().body
        == "{}"
    )


def test_append_in_order_uses_one_producer_per_key_per_write(spark, monkeypatch):
    rows = [
        make_reading(hours * 3_600_000, vehicle=vehicle)
        for hours in range(60, 0, -7)
        for vehicle in "abc"
    ]
    topic = KafkaTopic(spark, KafkaCluster("broker.example:9092"), ["t"], RECORDS)
    writes = []
    partition_id = F.spark_partition_id().alias("task")
    monkeypatch.setattr(
        topic,
        "append",
        lambda records, batch: writes.append(
            collect_rows(records.select("*", partition_id))
        ),
    )
    topic.append_in_order(
        make_df(spark, rows), record_key(F.col("vehicle_id")), encode, "all"
    )

    assert [
        len({(record["record_key"], record["task"]) for record in write})
        for write in writes
    ] == [3, 3, 3]
    ingest_times = [
        record["ingest_time"]
        for write in writes
        for record in write
        if record["record_key"] == b"a"
    ]
    assert ingest_times == sorted(row["ingest_time"] for row in rows[::3])


def test_kafka_options(spark, monkeypatch):
    # The host and credentials are dummy test values.
    monkeypatch.setenv("BROKER_USER", "someone")
    monkeypatch.setenv("BROKER_PASSWORD", 'with "quotes"')
    cluster = KafkaCluster(
        "broker.example:9092", "BROKER_USER", "BROKER_PASSWORD", {"linger.ms": "5"}
    )
    alert_topics = KafkaTopic(
        spark, cluster, ["crash_alerts", "engine_alerts"], ALERT_RECORDS
    )
    source_options = alert_topics.source_options()
    sink_options = KafkaTopic(spark, cluster, ["t"], POSTED_RECORDS).sink_options()
    assert (source_options["subscribe"], source_options["kafka.security.protocol"]) == (
        "crash_alerts,engine_alerts",
        "SASL_SSL",
    )
    assert source_options["kafka.sasl.jaas.config"].endswith(
        r'username="someone" password="with \"quotes\"";'
    )
    assert (
        sink_options["topic"],
        sink_options["kafka.acks"],
        sink_options["kafka.linger.ms"],
    ) == ("t", "all", "5")
    assert (
        source_options["startingOffsets"],
        alert_topics.source_options("latest")["startingOffsets"],
    ) == ("earliest", "latest")
    assert int(source_options["maxOffsetsPerTrigger"]) > 0
    assert "quotes" not in repr(cluster)
    with pytest.raises(ValueError, match="only one topic"):
        alert_topics.sink_options()
