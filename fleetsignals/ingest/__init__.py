"""Telemetry ingestion and export: POST requests, serialized records and dongle payloads."""
