"""Kafka-backed and Parquet-backed topics of keyed records, with a common interface."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from fleetsignals.functions.strict_json import decode_utf8
from fleetsignals.functions.times import utc_date
from fleetsignals.schemas import TIMESTAMP
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.tables import AppendTable, VersionedTable
from fleetsignals.sources.workspace import workspace

# Producer settings: wait for all in-sync replicas, make retries idempotent, batch for 50 ms.
PRODUCER_SETTINGS = {"acks": "all", "enable.idempotence": "true", "linger.ms": "50"}
# Serializes each row to a record, preserving row order.
Encoder = Callable[[DataFrame], DataFrame]

_ARRIVAL_ORDER = ("ingest_time", "record_id")
_MAX_PARTITIONS = 1 << 16
_MAX_TOPICS = 1 << 4


@dataclass(frozen=True)
class KafkaCluster:
    """Connection settings for a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    Setting the names of the username and password environment variables enables SASL over TLS. ``settings`` holds
    additional Kafka client properties. ``max_records_per_batch`` caps the micro-batch size when reading a backlog.
    """

    bootstrap_servers: str
    username_variable: str | None = None
    password_variable: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)
    max_records_per_batch: int | None = 10_000_000

    def __post_init__(self) -> None:
        if (self.username_variable is None) != (self.password_variable is None):
            raise ValueError(
                "name both username_variable and password_variable, or neither"
            )

    def options(self, defaults: Mapping[str, str] | None = None) -> dict[str, str]:
        """Return the client properties as options for Spark's Kafka source and sink."""
        properties = {"bootstrap.servers": self.bootstrap_servers, **(defaults or {})}
        if self.username_variable is not None:
            username, password = (
                json.dumps(os.environ[env_var], ensure_ascii=False)
                for env_var in (self.username_variable, self.password_variable)
            )
            properties |= {
                "security.protocol": "SASL_SSL",
                "sasl.mechanism": "PLAIN",
                "sasl.jaas.config": "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f"username={username} password={password};",
            }
        return {
            f"kafka.{name}": value
            for name, value in {**properties, **self.settings}.items()
        }


class FolderTopic(AppendTable):
    """A topic stored as Parquet files, with exactly-once writes."""

    def append_in_order(
        self, df: DataFrame, key: Column, encode: Encoder, batch_id: int | str
    ) -> None:
        """Encode and append ``df``, preserving per-key arrival order by file name and then row position.

        Range partitioning spreads a hot key over consecutive files instead of sending it to a single task.
        """
        sort_cols = (key, *_ARRIVAL_ORDER)
        self.append(
            encode(df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)),
            batch_id,
        )


class KafkaTopic:
    """A Kafka topic, or several topics read together, with at-least-once writes.

    Columns other than the key and value are sent as record headers. This preserves each record's id and timestamp, so
    consumers can drop duplicates caused by retries.
    """

    def __init__(
        self,
        spark: SparkSession,
        cluster: KafkaCluster,
        names: Sequence[str],
        schema: StructType,
    ) -> None:
        if not 1 <= len(names) <= _MAX_TOPICS:
            raise ValueError(f"name between 1 and {_MAX_TOPICS} topics")
        self.schema = schema
        self._spark = spark
        self._cluster = cluster
        self._names = tuple(names)

    def read(self) -> DataFrame:
        """Read the topic's current records as a batch DataFrame."""
        kafka_df = (
            self._spark.read.format("kafka").options(**self.source_options()).load()
        )
        return from_kafka_rows(kafka_df, self._names, self.schema)

    def read_stream(self, starting_offsets: str = "earliest") -> DataFrame:
        """Stream records from the ``earliest`` or ``latest`` offsets, or resume from a checkpoint."""
        kafka_df = (
            self._spark.readStream.format("kafka")
            .options(**self.source_options(starting_offsets))
            .load()
        )
        return from_kafka_rows(kafka_df, self._names, self.schema)

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes ``stream_df`` to the topic."""
        kafka_df = to_kafka_rows(stream_df.select(*self.schema.names))
        return kafka_df.writeStream.format("kafka").options(**self.sink_options())

    def append(self, df: DataFrame, batch_id: int | str) -> None:
        """Publish ``df``. Kafka does not track batch ids, so a retried batch is published again."""
        kafka_df = to_kafka_rows(df.select(*self.schema.names))
        kafka_df.write.format("kafka").options(**self.sink_options()).save()

    def append_in_order(
        self, df: DataFrame, key: Column, encode: Encoder, batch_id: int | str
    ) -> None:
        """Encode and publish ``df``, preserving per-key arrival order.

        Kafka guarantees ordering only per producer, so a key cannot be split across tasks. Publishing one day at a time
        bounds the sort size for a hot key. Records with a null key need no ordering and are spread across all tasks.
        """
        staging_table = VersionedTable(
            workspace(self._spark, "days"), df.schema, utc_date("ingest_time")
        )
        staging_table.replace(df)
        for day in staging_table.partitions():
            partitioned_df = staging_table.read([day]).repartition(
                key, F.when(key.isNull(), F.col("record_id"))
            )
            self.append(
                encode(partitioned_df.sortWithinPartitions(*_ARRIVAL_ORDER)), batch_id
            )

    def source_options(self, starting_offsets: str = "earliest") -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        options = {
            "subscribe": ",".join(self._names),
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
        }
        if self._cluster.max_records_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(self._cluster.max_records_per_batch)
        return {**self._cluster.options(), **options}

    def sink_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        if len(self._names) > 1:
            raise ValueError("records can be published to only one topic")
        return {**self._cluster.options(PRODUCER_SETTINGS), "topic": self._names[0]}


Topic = FolderTopic | KafkaTopic


@dataclass(frozen=True)
class Topics:
    """A deployment's topics, stored in ``kafka`` if it is set and under ``folder`` otherwise.

    Topics are looked up by logical name. ``renamed`` maps logical names to deployment-specific names.
    """

    folder: SharedPath
    kafka: KafkaCluster | None = None
    renamed: Mapping[str, str] = field(default_factory=dict)

    def name(self, logical_name: str) -> str:
        """Resolve a logical topic name to its name in this deployment."""
        return self.renamed.get(logical_name, logical_name)

    def open(self, logical_name: str, schema: StructType) -> Topic:
        """Return the topic with the given logical name."""
        if self.kafka is not None:
            return KafkaTopic(
                self.folder.spark, self.kafka, [self.name(logical_name)], schema
            )
        return FolderTopic(self.folder / self.name(logical_name), schema)


def record_key(vehicle_id: Column) -> Column:
    """Encode a vehicle id as a UTF-8 record key, or null if the id is empty."""
    return F.when(vehicle_id != "", vehicle_id).cast("binary")


def keyed_record(vehicle_id: Column, value: Column) -> tuple[Column, Column]:
    """Build the ``record_key`` and ``record_value`` columns for a vehicle's JSON payload."""
    return record_key(vehicle_id).alias("record_key"), value.cast("binary").alias(
        "record_value"
    )


def to_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert records to the schema expected by Spark's Kafka sink."""

    def build_header(column: StructField) -> Column:
        value = (
            F.unix_micros(column.name)
            if column.dataType == TIMESTAMP
            else F.col(column.name)
        )
        return F.struct(
            F.lit(column.name).alias("key"),
            value.cast("string").cast("binary").alias("value"),
        )

    header_fields = [
        column
        for column in df.schema
        if column.name not in ("record_key", "record_value")
    ]
    return df.select(
        F.col("record_key").alias("key"),
        F.col("record_value").alias("value"),
        F.array(*map(build_header, header_fields)).alias("headers"),
    )


def from_kafka_rows(
    kafka_df: DataFrame, topics: Sequence[str], schema: StructType
) -> DataFrame:
    """Convert rows from Spark's Kafka source to records matching ``schema``.

    Records from external producers have no headers. They fall back to the Kafka timestamp and an id derived from the
    offset, topic and partition, so ids are unique and increase within a partition.
    """
    topic_index = F.array_position(F.lit(list(topics)), F.col("topic")) - 1
    log_position = (
        F.col("offset") * _MAX_TOPICS + topic_index
    ) * _MAX_PARTITIONS + F.col("partition")
    source_cols = {
        "topic": F.col("topic"),
        "topic_partition": F.col("partition"),
        "record_key": F.col("key"),
        "record_value": F.col("value"),
        "body": decode_utf8(F.col("value")),
    }
    fallbacks = {
        "record_id": log_position,
        "request_id": log_position,
        "ingest_time": F.col("timestamp"),
    }

    def extract_column(column: StructField) -> Column:
        if column.name in source_cols:
            return source_cols[column.name]
        matching_headers = F.filter(
            "headers", lambda header: header["key"] == column.name
        )
        text = F.get(matching_headers, 0)["value"].cast("string")
        is_timestamp = column.dataType == TIMESTAMP
        value = (
            F.timestamp_micros(text.try_cast("bigint"))
            if is_timestamp
            else text.try_cast(column.dataType)
        )
        return F.coalesce(value, fallbacks.get(column.name, F.lit(None)))

    return kafka_df.select(
        *[extract_column(column).alias(column.name) for column in schema]
    )
