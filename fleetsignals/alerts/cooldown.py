"""Alert throttling: one notification per vehicle and kind in each cooldown period, unless severity increases."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetsignals.alerts.feed import SEVERITIES, UNKNOWN, build_feed_from_records
from fleetsignals.functions.times import to_micros, shift_time
from fleetsignals.operators.throttle import LAST_PASSED, with_last_passed
from fleetsignals.operators.timeline import Timeline
from fleetsignals.schemas import BIGINT, LOG_POSITION, STRING, struct
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.tables import AppendTable, VersionedTable
from fleetsignals.sources.workspace import cached
from fleetsignals.streaming.clock import LATENESS
from fleetsignals.streaming.redeliveries import RedeliveryDeduplicator

COOLDOWN_PERIOD = timedelta(seconds=60)
NOTIFY = "notify"
ESCALATE = "escalate"
SUPPRESS = "suppress"

ALERTS = struct(LOG_POSITION, kind=STRING, vehicle_id=STRING, severity=STRING)
DECISIONS = struct(ALERTS, decision=STRING, covered_by=BIGINT)

_COOLDOWN_PERIODS_PER_SLICE = 15


def apply_cooldown(
    alerts: DataFrame, quiet_time: timedelta = COOLDOWN_PERIOD
) -> DataFrame:
    """Add a ``decision`` to each alert, and ``covered_by`` to suppressed ones. The input must be deduplicated.

    Alerts with an unknown vehicle ID are unrelated to each other, so they always notify.
    """
    timeline = Timeline(
        keys=("vehicle_id", "kind"), slice=_COOLDOWN_PERIODS_PER_SLICE * quiet_time
    )
    rank = F.array_position(F.lit(list(SEVERITIES)), F.col("severity"))
    last_sent = F.col(LAST_PASSED)
    in_cooldown = F.unix_micros("ingest_time") - last_sent["time"] < to_micros(
        quiet_time
    )
    decision = F.when(in_cooldown & (rank > last_sent["rank"]), ESCALATE).when(
        in_cooldown, SUPPRESS
    )
    is_unknown_vehicle = F.col("vehicle_id") == UNKNOWN
    return (
        with_last_passed(
            alerts.filter(~is_unknown_vehicle),
            timeline,
            rank,
            len(SEVERITIES),
            quiet_time,
        )
        .unionByName(alerts.filter(is_unknown_vehicle), allowMissingColumns=True)
        .withColumn("decision", decision.otherwise(NOTIFY))
        .withColumn(
            "covered_by", F.when(F.col("decision") == SUPPRESS, last_sent["id"])
        )
        .drop(LAST_PASSED)
    )


class Cooldown:
    """Applies the cooldown to an alert stream and writes the results to the ``decisions`` table.

    The only cooldown state kept between micro-batches is ``recent``: sent alerts whose cooldown may still be active.
    """

    def __init__(
        self, folder: SharedPath, quiet_time: timedelta = COOLDOWN_PERIOD
    ) -> None:
        self.decisions = AppendTable(folder / "decisions", DECISIONS)
        self.recent = VersionedTable(folder / "recently_sent", ALERTS)
        self._quiet_time = quiet_time
        self._redeliveries = RedeliveryDeduplicator(folder)

    def sink(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that makes one cooldown decision per parseable alert record, in arrival order."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            feed = build_feed_from_records(
                self._redeliveries.first_deliveries(batch, batch_id)
            )
            with cached(
                feed.filter(~F.col("unparseable")).select(*ALERTS.names)
            ) as alerts:
                self.merge(alerts, batch_id)

        return records.writeStream.foreachBatch(process_batch)

    def merge(self, alerts: DataFrame, batch_id: int) -> None:
        """Write decisions for a micro-batch of deduplicated alerts and update the state. Idempotent on replay."""
        recent = self.recent.read()
        combined = recent.withColumn("is_new", F.lit(False)).unionByName(
            alerts.withColumn("is_new", F.lit(True))
        )
        self.decisions.append(
            apply_cooldown(combined, self._quiet_time).filter("is_new"), batch_id
        )

        sent = recent.union(
            self.decisions.read(batch_id)
            .filter(F.col("decision") != SUPPRESS)
            .select(*ALERTS.names)
        )
        retention_cutoff = sent.select(
            shift_time(F.max("ingest_time"), -self._quiet_time - LATENESS)
        ).scalar()
        last_sent = (
            sent.filter(F.col("ingest_time") >= retention_cutoff)
            .groupBy("vehicle_id", "kind")
            .agg(F.max(F.struct("ingest_time", "record_id", "severity")).alias("last"))
        )
        self.recent.replace(last_sent.select("vehicle_id", "kind", "last.*"))
