"""Tables with idempotent writes, which can be retried after a failure without duplicating rows.

Spark writes to a hidden staging directory, which is then renamed into place. Files are never overwritten or deleted,
so readers never see a partial write. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fleetsignals.functions.strict_json import MICROSECOND_FORMAT
from fleetsignals.session import max_batch_bytes
from fleetsignals.sources.paths import SharedPath

_STREAM_LOG = "_spark_metadata"
_MANIFEST = "_manifest.json"
_PART = "part"
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": MICROSECOND_FORMAT,
        "timeZone": "UTC",
    },
}


class AppendTable:
    """An append-only table, written either by a single streaming query or in named batches."""

    def __init__(self, path: SharedPath, schema: StructType) -> None:
        self.path = path
        self.schema = schema

    def read(self, batch_id: int | str | None = None) -> DataFrame:
        """Read the whole table, or a single batch if ``batch_id`` is given."""
        path = (
            self.path.make_folder() if batch_id is None else self.batch_folder(batch_id)
        )
        return self.path.spark.read.schema(self.schema).parquet(
            path.uri, recursiveFileLookup=True
        )

    def read_batches(self, batch_ids: Iterable[int | str]) -> DataFrame:
        """Read the given batches."""
        return _load(
            self.path.spark,
            [self.batch_folder(batch_id).uri for batch_id in batch_ids],
            self.schema,
            format="parquet",
        )

    def read_stream(self) -> DataFrame:
        """Stream the table's existing and new rows. A backlog is read in micro-batches, oldest file first."""
        spark = self.path.spark
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", max_batch_bytes(spark)
        )
        return reader.parquet(self.path.make_folder().uri, recursiveFileLookup=True)

    def batch_folder(self, batch_id: int | str) -> SharedPath:
        """Return the directory for the given batch."""
        return self.path / f"batch-{batch_id}"

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each row of ``stream`` exactly once."""
        return (
            stream.select(*self.schema.names)
            .writeStream.format("parquet")
            .option("path", self.path.uri)
        )

    def append(self, df: DataFrame, batch_id: int | str) -> None:
        """Append ``df`` as batch ``batch_id``, skipping the write if that batch already exists."""
        if (self.path / _STREAM_LOG).exists():
            raise ValueError(
                f"{self.path.uri} is the sink of a stream and takes no named batches"
            )
        batch_dir = self.batch_folder(batch_id)
        if batch_dir.exists():
            return
        staging_dir = self.path.draft()
        df.select(*self.schema.names).write.parquet(staging_dir.uri)
        staging_dir.publish_as(batch_dir)


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. ``holders`` maps each partition to the version that contains its files."""

    version: int = 0
    holders: dict[str, int] = field(default_factory=dict)
    label: int | str | None = None
    schema: dict | None = None
    file_format: str = "parquet"

    @classmethod
    def latest(cls, table_path: SharedPath) -> _Manifest:
        if versions := _list_versions(table_path):
            return cls(
                **json.loads(
                    (_version_folder(table_path, max(versions)) / _MANIFEST).read_text()
                )
            )
        return cls()


class VersionedTable:
    """A table that is overwritten, in full or by partition, by committing a new version.

    ``partition`` is the partition expression, such as a date or a bucket number. It must be non-null and have low
    cardinality; its string values are the partition names. Partitions unaffected by a write keep their files.
    ``rebalance`` adds a shuffle to produce fewer, evenly sized files, which helps when a write touches many partitions.
    """

    def __init__(
        self,
        path: SharedPath,
        schema: StructType,
        partition: Column | None = None,
        rebalance: bool = False,
        file_format: str = "parquet",
    ) -> None:
        self.path = path
        self.schema = schema
        self._rebalance = rebalance
        self._options = {"format": file_format, **_FORMAT_OPTIONS[file_format]}
        self._partition = None if partition is None else partition.cast("string")

    @property
    def label(self) -> int | str | None:
        """The label of the latest commit, which writers use to detect work that is already committed."""
        return _Manifest.latest(self.path).label

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether the latest commit is labelled with this micro-batch ID or a later one."""
        label = self.label
        return isinstance(label, int) and label >= batch_id

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest version, optionally restricted to the given partitions."""
        paths = [
            self._partition_folder(version, name).uri
            for name, version in _Manifest.latest(self.path).holders.items()
            if partitions is None or name in partitions
        ]
        return _load(self.path.spark, paths, self.schema, **self._options)

    def partitions(self) -> list[str]:
        """Return the sorted partition names of the latest version."""
        return sorted(_Manifest.latest(self.path).holders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted names of the partitions present in ``df``."""
        if self._partition is None:
            return [""]
        return sorted(
            name for (name,) in df.select(self._partition).distinct().collect()
        )

    def replace(self, df: DataFrame, label: int | str | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        self._commit(df, {}, label)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str] = (),
        label: int | str | None = None,
    ) -> list[str]:
        """Drop ``partitions``, overwrite the partitions present in ``df``, and return the names of those written."""
        retained = {
            name: ver
            for name, ver in _Manifest.latest(self.path).holders.items()
            if name not in partitions
        }
        return self._commit(df, retained, label)

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert ``df`` on ``key_columns``, rewriting only the partitions present in ``df``. Null keys never match."""
        if affected_partitions := self.partitions_of(df):
            unchanged = self.read(affected_partitions).join(
                df, list(key_columns), "left_anti"
            )
            self.replace_partitions(unchanged.unionByName(df))

    def superseded(self) -> list[str]:
        """Return the version directories that the latest version no longer references, for retention cleanup."""
        manifest = _Manifest.latest(self.path)
        live = {manifest.version, *manifest.holders.values()}
        return [
            _version_folder(self.path, version).uri
            for version in _list_versions(self.path)
            if version not in live
        ]

    def _commit(
        self, df: DataFrame, retained: dict[str, int], label: int | str | None
    ) -> list[str]:
        version = max(_list_versions(self.path), default=0) + 1
        staging_dir = self.path.draft()
        written_partitions = self._write(df.select(*self.schema.names), staging_dir)
        schema_and_format = self.schema.jsonValue(), self._options["format"]
        manifest = _Manifest(
            version,
            retained | dict.fromkeys(written_partitions, version),
            label,
            *schema_and_format,
        )
        (staging_dir / _MANIFEST).write_text(json.dumps(asdict(manifest)))
        staging_dir.publish_as(_version_folder(self.path, version))
        return written_partitions

    def _write(self, df: DataFrame, output_dir: SharedPath) -> list[str]:
        if self._partition is None:
            df.write.save(output_dir.uri, **self._options)
            return [""]
        df = df.withColumn(_PART, self._partition)
        if self._rebalance:
            df = df.hint("rebalance", _PART)
        df.write.save(output_dir.uri, partitionBy=_PART, **self._options)
        return [
            name.partition("=")[2]
            for name in output_dir.names()
            if name.startswith(f"{_PART}=")
        ]

    def _partition_folder(self, version: int, name: str) -> SharedPath:
        version_dir = _version_folder(self.path, version)
        return version_dir / f"{_PART}={name}" if name else version_dir


def store(df: DataFrame, path: SharedPath, file_format: str = "parquet") -> DataFrame:
    """Overwrite the versioned table at ``path`` with ``df`` and read it back."""
    table = VersionedTable(path, df.schema, file_format=file_format)
    table.replace(df)
    return table.read()


def read_versioned_table(path: SharedPath) -> DataFrame:
    """Read the latest version of the table at ``path``, using the schema in its manifest."""
    manifest = _Manifest.latest(path)
    if manifest.schema is None:
        raise FileNotFoundError(f"no versioned table at {path.uri}")
    return VersionedTable(
        path, StructType.fromJson(manifest.schema), file_format=manifest.file_format
    ).read()


def _load(
    spark: SparkSession, paths: list[str], schema: StructType, **options: str
) -> DataFrame:
    if not paths:
        null_columns = [
            F.lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        return spark.range(0).select(*null_columns).limit(0)
    return spark.read.load(paths, schema=schema, **options)


def _list_versions(table_path: SharedPath) -> list[int]:
    return [
        int(name.partition("-")[2])
        for name in table_path.names()
        if name.startswith("version-")
    ]


def _version_folder(table_path: SharedPath, version: int) -> SharedPath:
    return table_path / f"version-{version:09d}"
