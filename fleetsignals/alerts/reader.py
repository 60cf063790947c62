"""A named alert feed consumer that starts at the latest offset and then resumes without missing alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsignals.alerts.feed import RECORD_FEED, build_feed_from_records
from fleetsignals.detection.signals import CRASH, ENGINE
from fleetsignals.schemas import ALERT_RECORDS, INT, KEY_AND_VALUE, struct
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.tables import AppendTable
from fleetsignals.sources.topics import KafkaTopic, Topics
from fleetsignals.streaming.pipeline import Pipeline

DELIVERED = struct(RECORD_FEED, reader_run=INT)

_STAGE = "feed_reader"


def read_alert_topics(topics: Topics, starting_offsets: str = "latest") -> DataFrame:
    """Read both alert topics as a single stream, with canonical topic names.

    A new Kafka consumer starts at the ``latest`` or ``earliest`` offset. For file-based topics, a record's timestamp is
    its file's modification time.
    """
    names = (CRASH.alert_table, ENGINE.alert_table)
    if topics.kafka is not None:
        source = KafkaTopic(
            topics.folder.spark,
            topics.kafka,
            [topics.name(name) for name in names],
            ALERT_RECORDS,
        )
        canonical_topic = F.when(
            F.col("topic") == topics.name(names[0]), names[0]
        ).otherwise(names[1])
        return source.read_stream(starting_offsets).withColumn("topic", canonical_topic)
    log_position = F.xxhash64("_metadata.file_path", "_metadata.row_index"), F.col(
        "_metadata.file_modification_time"
    )
    crash, engine = (
        topics.open(name, KEY_AND_VALUE)
        .read_stream()
        .select(*log_position, F.lit(name), "record_value")
        for name in names
    )
    return crash.union(engine).toDF(*ALERT_RECORDS.names)


class FeedReader:
    """Writes a stream of alert records to the ``feed`` table. Each reader is identified by its ``folder``."""

    def __init__(self, folder: SharedPath, records: DataFrame) -> None:
        self.feed = AppendTable(folder / "feed", DELIVERED)
        self._folder = folder
        self._records = records
        self._runs = folder / "runs"

    def join(self) -> None:
        """Initialize the reader by skipping the current backlog. No-op if it is already initialized.

        Kafka sources fetch the latest offsets. File sources advance the checkpoint by discarding micro-batches.
        """
        if not self._runs.exists():
            noop_writer = self._records.writeStream.foreachBatch(
                lambda batch, batch_id: None
            )
            Pipeline(self._folder, {_STAGE: noop_writer}).drain()
            self._runs.make_folder()

    def next_run(self) -> Pipeline:
        """Return a pipeline that resumes from the checkpoint and tags each alert with the new run number."""
        self.join()
        run_number = len(self._runs.names()) + 1
        (self._runs / str(run_number)).make_folder()
        alerts = build_feed_from_records(self._records).withColumn(
            "reader_run", F.lit(run_number)
        )
        return Pipeline(
            self._folder, {_STAGE: alerts.writeStream.foreachBatch(self.feed.append)}
        )
