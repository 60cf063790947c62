"""Tests for invariants shared by all jobs."""

from __future__ import annotations

from pathlib import Path

import pytest

from fleetsignals.cli import discover_jobs


@pytest.mark.parametrize("job", list(discover_jobs().values()))
def test_empty_input_returns_empty_result_and_preserves_session_state(
    spark, empty_dir, job
):
    original_conf = spark.conf.getAll
    assert job(spark, empty_dir).collect() == []
    assert spark.streams.active == []
    assert spark.conf.getAll == original_conf


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"| `{name}` |" not in readme] == []
