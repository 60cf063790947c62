"""Test each pipeline stage on the output of the previous stage."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import corpus_pipeline
from fleetsignals.llm import jobs
from tests.llm.support import expected_contamination, near_duplicates, read_column_map


def test_each_stage_output_feeds_next_stage(spark, sample_dir, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        def run_stage(session, docs, data_dir):
            assert docs.dtypes == jobs.read_table(session, data_dir, "documents").dtypes
            stage_inputs.append(docs.select("doc_id", "text").collect())
            return stage(session, docs, data_dir)

        return run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    manifest = sorted(corpus_pipeline.run(spark, sample_dir).collect())
    raw, filtered, deduped, decontaminated, mixed = map(dict, stage_inputs)

    labels = read_column_map(sample_dir, "labels", value="quality")
    confusion = Counter((label, doc_id in filtered) for doc_id, label in labels.items())
    assert (
        confusion[1, True] > 20 * confusion[1, False]
        and confusion[0, False] > 2 * confusion[0, True]
    )
    assert deduped.keys() == {
        doc_id
        for doc_id, (*_, is_kept) in near_duplicates(filtered, 5, 80).items()
        if is_kept
    }
    hits = expected_contamination(
        deduped, read_column_map(sample_dir, "benchmark", "item_id").items()
    )
    assert decontaminated.keys() == {
        doc_id for doc_id, (_, n_hit, _) in hits.items() if n_hit == 0
    }
    assert (
        mixed.items()
        < decontaminated.items()
        < deduped.items()
        < filtered.items()
        < raw.items()
    )

    assert [row.doc_id for row in manifest] == sorted(
        doc_id for doc_id, _ in stage_inputs[-1]
    )
    assert len(manifest) > len(mixed)
    assert [row.start for row in manifest] == list(
        accumulate((row.n_tokens for row in manifest[:-1]), initial=0)
    )
