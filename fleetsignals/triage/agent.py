"""Run model inference on each row, with bounded retries."""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsignals.detection.signals import CRASH, ENGINE, SignalKind
from fleetsignals.schemas import INT, STRING, struct
from fleetsignals.session import register_pickle_by_value, task_slots
from fleetsignals.triage.models import Client, Model, Request
from fleetsignals.triage.prompts import INSTRUCTIONS, build_signal_prompt

ANSWERED = "answered"
FAILED = "failed"
SKIPPED = "skipped"
OUTCOME_SCHEMA = struct(
    status=STRING, attempts=INT, agent_output=STRING, agent_error=STRING
)


class Outcome(NamedTuple):
    """The inference result for one row."""

    status: str
    attempts: int
    agent_output: str | None = None
    agent_error: str | None = None


@dataclass(frozen=True)
class Agent:
    """A model with a fixed system prompt. Stateless across rows."""

    model: Model
    instructions: str
    max_attempts: int = 3

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError("an agent needs at least one attempt")

    @property
    def identity(self) -> str:
        """A short hash of the model identity and the instructions."""
        return hashlib.sha256(
            json.dumps([*self.model.identity, self.instructions]).encode()
        ).hexdigest()[:16]

    def ask(
        self,
        client: Client,
        prompt: str | None,
        vehicle_id: str | None,
        request_id: str | None = None,
    ) -> Outcome:
        """Send one prompt to the model. Failures are returned in the outcome, so they do not affect other rows."""
        if prompt is None:
            return Outcome(SKIPPED, 0)
        request = Request(self.instructions, prompt, vehicle_id, request_id)
        for attempt in range(1, self.max_attempts + 1):
            try:
                return Outcome(ANSWERED, attempt, _sanitize_response(client(request)))
            except Exception as error:
                failure = Outcome(
                    FAILED,
                    attempt,
                    agent_error=_sanitize_response(f"{type(error).__name__}: {error}"),
                )
            if attempt < self.max_attempts and self.model.retry_pause_s:
                time.sleep(self.model.retry_pause_s * 2 ** (attempt - 1))
        return failure


def create_triage_agent(kind: SignalKind, model: Model) -> Agent:
    """Create the agent that triages signals of the given kind."""
    return Agent(model, INSTRUCTIONS[kind.name])


def run_agent(
    df: DataFrame,
    agent: Agent,
    prompt: Column,
    vehicle_id: Column,
    request_id: Column | None = None,
) -> DataFrame:
    """Run the agent on each row of a batch or streaming DataFrame and add the ``OUTCOME_SCHEMA`` columns.

    Only the three column arguments are serialized to Python. Every action calls the model again, so store the result.
    """
    request_id = F.lit(None) if request_id is None else request_id
    outcome = _make_agent_udf(agent)(prompt, vehicle_id, request_id.cast("string"))
    return df.withColumn("_outcome", outcome).select(*df.columns, "_outcome.*")


def triage_signals(
    signals: DataFrame, kind: SignalKind, model: Model, null_text: str | None = None
) -> DataFrame:
    """Add the model's raw response as ``alert_json``, along with ``status``, ``attempts`` and ``agent_error``.

    Signals with a missing value are skipped, unless ``null_text`` is given as a placeholder. The ``record_id`` column,
    if present, is used as the request ID.
    """
    agent = create_triage_agent(kind, model)
    request_id = F.col("record_id") if "record_id" in signals.columns else None
    triaged = run_agent(
        signals,
        agent,
        build_signal_prompt(kind, null_text),
        F.col("vehicle_id"),
        request_id,
    )
    return triaged.withColumnRenamed("agent_output", "alert_json")


def get_model_parallelism(spark: SparkSession, model: Model) -> int:
    """Return the number of inference tasks. Signals are small but calls are slow, so data size is a poor guide."""
    return model.tasks or task_slots(spark)


def register_agent(spark: SparkSession, name: str, agent: Agent) -> None:
    """Register the agent as the SQL function ``name(prompt, vehicle_id)``.

    As a UDF, it returns an ``OUTCOME_SCHEMA`` struct and makes each batch's calls concurrently. For ad hoc prompts, it
    is also registered as a UDTF, ``FROM signals, LATERAL name(prompt, vehicle_id)``, which Spark calls row by row.
    """
    spark.udf.register(name, _make_agent_udf(agent))

    @F.udtf(returnType=OUTCOME_SCHEMA)
    class AgentFunction:
        def __init__(self) -> None:
            self._client = agent.model.connect()

        def eval(self, prompt: str | None, vehicle_id: str | None) -> Iterator[tuple]:
            yield tuple(agent.ask(self._client, prompt, vehicle_id))

    spark.udtf.register(name, AgentFunction)


def register_triage_agents(spark: SparkSession, model: Model) -> None:
    """Register the ``crash_agent`` and ``engine_agent`` SQL functions."""
    for kind in (CRASH, ENGINE):
        register_agent(
            spark, f"{kind.name.lower()}_agent", create_triage_agent(kind, model)
        )


def _make_agent_udf(agent: Agent) -> Callable[..., Column]:
    """Wrap the agent in a pandas UDF that passes its input columns to ``Agent.ask``."""
    register_pickle_by_value()

    @F.pandas_udf(OUTCOME_SCHEMA)
    def predict_batches(
        batches: Iterator[tuple[pd.Series, ...]],
    ) -> Iterator[pd.DataFrame]:
        predict = partial(agent.ask, agent.model.connect())
        with ThreadPoolExecutor(agent.model.concurrency) as pool:
            map_fn = pool.map if agent.model.concurrency > 1 else map
            for columns in batches:
                yield pd.DataFrame(
                    list(map_fn(predict, *columns)), columns=list(Outcome._fields)
                )

    return predict_batches.asNondeterministic()


def _sanitize_response(text: str) -> str:
    """Validate that the response is a string, and escape lone surrogates, which UTF-8 cannot encode."""
    if not isinstance(text, str):
        raise TypeError(f"the model returned {type(text).__name__} instead of text")
    return text.encode(errors="backslashreplace").decode()
