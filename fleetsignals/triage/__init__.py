"""Triage signals with a language model."""
