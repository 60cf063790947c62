"""The language model interface and offline implementations."""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple


class Request(NamedTuple):
    """A single model request. ``request_id``, if set, stays the same across retries."""

    instructions: str
    prompt: str
    vehicle_id: str | None = None
    request_id: str | None = None


Client = Callable[[Request], str]


class Model(ABC):
    """A picklable model configuration from which each task creates its own client."""

    name = "custom"
    # Number of tasks that call the model (0 for as many as can run), concurrent calls per task, and the delay
    # before the first retry.
    tasks = 0
    concurrency = 1
    retry_pause_s = 0.0

    @property
    def identity(self) -> tuple[str | None, ...]:
        """The key that identifies which model produced a response. Override it if one class covers several models."""
        return (self.name, type(self).__qualname__)

    @abstractmethod
    def connect(self) -> Client:
        """Create a client that returns a response or raises. It must be thread-safe if ``concurrency`` > 1."""


class StubModel(Model):
    """Assigns a severity by applying fixed thresholds to the measures in the prompt, for dry runs and offline use."""

    name = "stand_in"

    # Anchored at the end so that text inside the vehicle id cannot be parsed as a measure.
    _CRASH = re.compile(r" speed_delta=(\S+) accel_mag=(\S+) reason=(\S+)\Z")
    _ENGINE = re.compile(r" stddev_load=(\S+) load_range=(\S+) reason=(\S+)\Z")

    def connect(self) -> Client:
        return self._answer

    def _answer(self, request: Request) -> str:
        if match := self._CRASH.search(request.prompt):
            checks = self._crash_tests(_parse_number(match[1]), _parse_number(match[2]))
        elif match := self._ENGINE.search(request.prompt):
            checks = self._engine_tests(
                _parse_number(match[1]), _parse_number(match[2])
            )
        else:
            raise ValueError(
                "the prompt describes neither a crash signal nor an engine signal"
            )
        severity = next((level for level, is_met in checks.items() if is_met), "LOW")
        action = "escalate" if severity in ("CRITICAL", "HIGH") else "monitor"
        verdict = {
            "severity": severity,
            "explanation": match[3],
            "recommended_action": action,
        }
        return json.dumps(verdict, separators=(",", ":"))

    def _crash_tests(self, delta: float, accel: float) -> dict[str, bool]:
        return {
            "CRITICAL": delta <= -40 and accel >= 25,
            "HIGH": delta <= -80,
            "MEDIUM": delta <= -40,
        }

    def _engine_tests(self, stddev: float, load_range: float) -> dict[str, bool]:
        return {
            "CRITICAL": load_range > 80,
            "HIGH": stddev > 15 and load_range > 40,
            "MEDIUM": load_range > 40,
        }


class IntensityStubModel(StubModel):
    """A second stub for simulating a model change. Assigns severity by acceleration, or by half the load range."""

    name = "intensity_stand_in"

    def _crash_tests(self, delta: float, accel: float) -> dict[str, bool]:
        return self._by_intensity(accel)

    def _engine_tests(self, stddev: float, load_range: float) -> dict[str, bool]:
        return self._by_intensity(load_range / 2)

    @staticmethod
    def _by_intensity(intensity: float) -> dict[str, bool]:
        return {
            "CRITICAL": intensity > 45,
            "HIGH": intensity > 30,
            "MEDIUM": intensity > 20,
        }


@dataclass(frozen=True)
class FaultInjectingModel(Model):
    """Simulates outages by failing the first ``request_id % period`` attempts of each request."""

    model: Model
    period: int = 5

    name = "unreliable"

    @property
    def identity(self) -> tuple[str | None, ...]:
        return self.model.identity

    def connect(self) -> Client:
        client = self.model.connect()
        attempts: Counter[str | None] = Counter()

        def call_with_faults(request: Request) -> str:
            attempts[request.request_id] += 1
            if (
                attempts[request.request_id]
                <= int(request.request_id or 0) % self.period
            ):
                raise ConnectionError(
                    f"rehearsed outage on call {attempts[request.request_id]}"
                )
            del attempts[request.request_id]
            return client(request)

        return call_with_faults


def _parse_number(text: str) -> float:
    """Parse ``text`` as a float. Placeholders become NaN, which fails every threshold check."""
    try:
        return float(text)
    except ValueError:
        return float("nan")
