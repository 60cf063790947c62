"""The end-to-end pipeline, from ingest requests to the alert feed.

::

                                  +-> crash_signals  -> model -> crash_alerts  -+
    requests -> vehicle_telemetry +                                             +-> alert_feed
                                  +-> engine_signals -> model -> engine_alerts -+
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fleetsignals.alerts.feed import FEED, build_feed_from_alerts
from fleetsignals.branches import CrashBranch, EngineBranch
from fleetsignals.detection.crash import CrashRule
from fleetsignals.detection.engine import EngineRule
from fleetsignals.detection.signals import CRASH, ENGINE
from fleetsignals.ingest.devices import build_device_ingestor
from fleetsignals.ingest.records import RecordIngestor
from fleetsignals.ingest.requests import (
    REJECTED_REQUESTS,
    TELEMETRY_TOPIC,
    RequestIngestor,
)
from fleetsignals.schemas import (
    INT,
    LOG_POSITION,
    POSTED_RECORDS,
    RECORDS,
    REQUEST_POSITION,
    REQUESTS,
    event_fields,
    struct,
)
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.tables import AppendTable
from fleetsignals.sources.topics import KafkaCluster, Topics
from fleetsignals.sources.workspace import workspace
from fleetsignals.streaming.clock import RECORD_CLOCK, Clock, clock_named
from fleetsignals.streaming.pipeline import Pipeline
from fleetsignals.streaming.settling import (
    PARTITION_COLUMN,
    InputAdapter,
    WatermarkStage,
)
from fleetsignals.triage.hosted import model_from_settings, get_session_model
from fleetsignals.triage.models import Model

REQUESTS_TOPIC = "ingest_requests"
DEVICES_TOPIC = "device_records"
TOPICS_FOLDER = "topics"

_SOURCES = {REQUESTS_TOPIC: REQUESTS, TELEMETRY_TOPIC: RECORDS, DEVICES_TOPIC: RECORDS}
_TOPICS = (
    *_SOURCES,
    CRASH.signal_table,
    ENGINE.signal_table,
    CRASH.alert_table,
    ENGINE.alert_table,
)


@dataclass(frozen=True)
class AppConfig:
    """Application configuration.

    ``work_dir`` holds tables and checkpoints; restarting with the same directory resumes. ``source`` is the input
    topic: ``ingest_requests`` for request bodies, ``vehicle_telemetry`` for events from external producers, or
    ``device_records`` for dongle payloads. Topics use the ``kafka`` cluster if set, and otherwise directories under
    ``work_dir/topics``. ``topic_names`` overrides the default topic names. ``publish`` also writes each stage's
    output to a topic. If ``atomic_requests`` is false, the valid events of a partly invalid request are accepted.
    ``model`` defaults to the model in the session configuration.
    """

    work_dir: str | None = None
    crash_rule: CrashRule = CrashRule()
    engine_rule: EngineRule = EngineRule()
    clock: Clock = RECORD_CLOCK
    model: Model | None = None
    kafka: KafkaCluster | None = None
    atomic_requests: bool = True
    publish: bool = False
    source: str = REQUESTS_TOPIC
    topic_names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.source not in _SOURCES:
            raise ValueError(
                f"source must be one of {list(_SOURCES)}, not {self.source!r}"
            )
        if unknown := self.topic_names.keys() - _TOPICS:
            raise ValueError(
                f"only the topics {list(_TOPICS)} can be renamed, not {sorted(unknown)}"
            )

    def topics(self, base_dir: SharedPath) -> Topics:
        """Return the topics of the application whose working directory is ``base_dir``."""
        return Topics(base_dir / TOPICS_FOLDER, self.kafka, self.topic_names)

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> AppConfig:
        """Build a configuration from parsed JSON, where ``clock`` is a column name and durations are in seconds."""

        def parse_durations(values: Mapping[str, Any], *keys: str) -> dict[str, Any]:
            return {
                name: timedelta(seconds=value) if name in keys else value
                for name, value in values.items()
            }

        builders = {
            "crash_rule": lambda values: CrashRule(
                **parse_durations(values, "max_gap")
            ),
            "engine_rule": lambda values: EngineRule(
                **parse_durations(values, "window", "slide")
            ),
            "clock": clock_named,
            "model": model_from_settings,
            "kafka": lambda values: KafkaCluster(**values),
        }
        return cls(
            **{
                name: builders[name](v) if name in builders else v
                for name, v in settings.items()
            }
        )


class Application:
    """The application's stages and tables. ``pipeline`` starts and stops all stages.

    Input is read from the ``source`` topic unless ``stream`` supplies its rows. A single stage ingests the input,
    decodes it once and runs both detectors. Downstream stages read persisted tables and can run in any order.
    """

    def __init__(
        self, spark: SparkSession, config: AppConfig, stream: DataFrame | None = None
    ) -> None:
        base_dir = workspace(spark, "application", config.work_dir)
        topics = config.topics(base_dir)
        model = config.model or get_session_model(spark)
        self.source = topics.open(config.source, _SOURCES[config.source])
        self.crash = CrashBranch(base_dir, config.crash_rule)
        self.engine = EngineBranch(base_dir, config.engine_rule)
        self.feed = AppendTable(base_dir / "alert_feed", FEED)

        feed = build_feed_from_alerts(
            self.crash.alerts.read_stream(), self.engine.alerts.read_stream()
        )
        sinks = {"alert_feed": self.feed.sink(feed)}
        if config.publish:
            sinks |= self.crash.publishing_stages(
                topics
            ) | self.engine.publishing_stages(topics)

        clock = config.clock
        fields = event_fields({*self.crash.inputs(clock), *self.engine.inputs(clock)})
        if config.source == REQUESTS_TOPIC:
            clock = replace(clock, tiebreak=("request_id", "pos"))
            records = replace(topics, kafka=None).open(TELEMETRY_TOPIC, POSTED_RECORDS)
            self.quarantine = AppendTable(
                base_dir / "refused_requests", REJECTED_REQUESTS
            )
            request_ingestor = RequestIngestor(
                records, self.quarantine, config.atomic_requests, fields
            )
            input_adapter = InputAdapter(
                request_ingestor.store, struct(REQUEST_POSITION, fields)
            )
            if config.publish and config.kafka is not None:
                sinks["publish_telemetry"] = topics.open(
                    TELEMETRY_TOPIC, POSTED_RECORDS
                ).sink(records.read_stream())
        else:
            ingestor = (
                build_device_ingestor(base_dir)
                if config.source == DEVICES_TOPIC
                else RecordIngestor(base_dir)
            )
            self.quarantine = ingestor.quarantine
            input_adapter = InputAdapter(ingestor.store, struct(LOG_POSITION, fields))

        if stream is None:
            stream = topics.open(
                config.source, struct(self.source.schema, **{PARTITION_COLUMN: INT})
            ).read_stream()
        outputs = self.crash.outputs(clock) + self.engine.outputs(clock)
        detection = WatermarkStage(
            base_dir / "detection", stream, outputs, clock, input_adapter
        )
        triage = self.crash.triage_stages(model) | self.engine.triage_stages(model)
        self.pipeline = Pipeline(base_dir, {"detection": detection}, triage, sinks)
