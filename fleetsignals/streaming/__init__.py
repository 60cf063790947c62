"""Structured Streaming building blocks: clocks, pipelines of checkpointed stages and replays."""
