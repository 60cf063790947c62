"""Persist model responses to avoid paying for inference on the same signal twice."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fleetsignals.detection.signals import SignalKind
from fleetsignals.schemas import INT, STRING, struct
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.tables import AppendTable
from fleetsignals.sources.workspace import materialize
from fleetsignals.triage.agent import (
    ANSWERED,
    get_model_parallelism,
    triage_signals,
    create_triage_agent,
)
from fleetsignals.triage.models import Model

# A failure loses at most one chunk of responses.
SIGNALS_PER_CHUNK = 50_000

_TRIAGE_RESULT_SCHEMA = struct(
    status=STRING,
    attempts=INT,
    alert_json=STRING,
    agent_error=STRING,
    model=STRING,
    agent=STRING,
)


class TriageResultStore:
    """A ``table`` of signals with the given schema, each stored with its triage result.

    The ``model`` column holds the provider name. ``agent`` identifies the exact model and its instructions, so one
    agent's responses are never reused for another.
    """

    def __init__(
        self,
        path: SharedPath,
        signals: StructType,
        kind: SignalKind,
        null_text: str | None = None,
    ) -> None:
        self.table = AppendTable(path, struct(signals, _TRIAGE_RESULT_SCHEMA))
        self._kind = kind
        self._null_text = null_text

    def given_by(self, model: Model) -> DataFrame:
        """Return the stored results for ``model``."""
        return self.table.read().filter(F.col("agent") == self._agent(model))

    def ask(self, signals: DataFrame, model: Model, batch_id: int | str) -> DataFrame:
        """Triage materialized ``signals`` at the model's parallelism, committing each chunk, and return the results.

        Retrying a ``batch_id`` calls the model only for uncommitted chunks.
        """
        num_signals = signals.count()
        num_chunks = math.ceil(num_signals / SIGNALS_PER_CHUNK)
        num_tasks = min(num_signals, get_model_parallelism(signals.sparkSession, model))
        chunk_names = [f"{batch_id}-{chunk}" for chunk in range(num_chunks)]
        lineage_cols = {"model": F.lit(model.name), "agent": F.lit(self._agent(model))}
        for chunk, name in enumerate(chunk_names):
            chunk_df = signals.filter(
                F.pmod(F.xxhash64(*signals.columns), num_chunks) == chunk
            ).repartition(num_tasks)
            self.table.append(
                triage_signals(
                    chunk_df, self._kind, model, self._null_text
                ).withColumns(lineage_cols),
                name,
            )
        return self.table.read_batches(chunk_names)

    def complete(self, signals: DataFrame, model: Model) -> DataFrame:
        """Return a result for each of the distinct ``signals``, calling ``model`` only for those not yet answered."""
        input_df = materialize(signals)
        answered = self.given_by(model).filter(F.col("status") == ANSWERED)
        join_conditions = [
            input_df[name].eqNullSafe(answered[name]) for name in input_df.columns
        ]
        unanswered = materialize(input_df.join(answered, join_conditions, "left_anti"))
        return answered.join(input_df, join_conditions, "left_semi").union(
            self.ask(unanswered, model, uuid.uuid4().hex)
        )

    def stages(self, signals: DataFrame, model: Model) -> dict[str, DataStreamWriter]:
        """Return a stage that triages a stream from the beginning with ``model``. Each model tracks its own offsets."""
        stage_name = f"{self._kind.name.lower()}_{self._agent(model)}"

        def triage_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.ask(batch_df, model, f"{stage_name}-{batch_id}")

        return {stage_name: signals.writeStream.foreachBatch(triage_batch)}

    def _agent(self, model: Model) -> str:
        return create_triage_agent(self._kind, model).identity
