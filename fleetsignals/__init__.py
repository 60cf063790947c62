"""Crash and engine-fault detection, triage and fleet analytics over vehicle telemetry, on Apache Spark."""

__version__ = "0.1.0"
