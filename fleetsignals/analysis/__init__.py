"""Batch analyses of stored telemetry and detected signals."""
