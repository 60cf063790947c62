"""Replace personal data (PII) with realistic surrogates while preserving referential integrity.

Across the whole corpus, an entity always maps to the same surrogate, no two entities share a surrogate, and no
surrogate equals a real value in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsignals.llm.batches import as_strings, split_batches, map_batches
from fleetsignals.llm.documents import deduplicate_by_doc_id, materialize_lookup
from fleetsignals.llm.personal_data import NAME_KINDS, find_mentions
from fleetsignals.llm.surrogates import generate_surrogate, match_formatting
from fleetsignals.sources.workspace import materialize

_MENTION_SCHEMA = "doc_id long, start long, end long, kind string, value string"
_RESULT_SCHEMA = "doc_id long, text string, n_replaced long, spans array<struct<kind: string, start: long, end: long>>"


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Return each document's ``doc_id``, pseudonymized ``text``, ``n_replaced`` and surrogate ``spans`` in that text.

    Replaces names, email and IP addresses, and phone, card, account and social security numbers. Surrogates preserve
    the original's kind, script, format and, for names, gender. Check digits are valid. The output is deterministic for
    a given corpus and ``key``; keep the key secret. The real values remain in the shared folder, so it needs the same
    access controls as the corpus.

    Texts without personal data, including empty and null ones, are returned unchanged. Long texts are not truncated.
    On a surrogate collision, the entity that sorts first takes precedence. Null and duplicate ids are handled by
    ``deduplicate_by_doc_id``, other columns are ignored, and empty input produces an empty result.
    """
    if not key:
        raise ValueError("surrogates need a key")
    texts = deduplicate_by_doc_id(
        documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    )
    mentions = materialize(map_batches(texts, _detect, _MENTION_SCHEMA))
    surrogates = assign_surrogates(mentions.select("kind", "value"), key)
    edit = F.struct("start", "end", "kind", "surrogate")
    edits = (
        mentions.join(surrogates, ["kind", "value"])
        .groupBy("doc_id")
        .agg(F.collect_list(edit).alias("edits"))
    )
    edits = materialize_lookup(edits, 2 * F.octet_length(F.to_json("edits")))
    return map_batches(
        texts.join(edits, "doc_id", "left"), _rewrite_batches, _RESULT_SCHEMA
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and ``value``.

    Each pass generates a candidate for every pending entity. Only entities whose candidate collides with a real value,
    is already assigned, or loses a tie-break are retried, so each pass is much smaller than the previous one.
    """
    real_values = pending = materialize(entities.distinct())
    assignments: list[DataFrame] = []
    for attempt in count():
        candidates = _generate_candidates(pending, key, attempt).withColumn(
            "pool", _surrogate_pool()
        )
        reserved = reduce(
            DataFrame.union,
            [df.select("kind", "surrogate") for df in assignments],
            real_values,
        )
        available = candidates.join(
            reserved.select(_surrogate_pool(), "value").toDF("pool", "surrogate"),
            ["pool", "surrogate"],
            "left_anti",
        )
        accepted = available.groupBy("pool", "surrogate").agg(
            F.min(F.struct("kind", "value")).alias("entity")
        )
        assignments.append(materialize(accepted.select("entity.*", "surrogate")))
        pending = materialize(
            pending.join(assignments[-1], ["kind", "value"], "left_anti")
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)


def _surrogate_pool() -> Column:
    """Return the pool within which a surrogate must be unique. Kinds whose values could be confused share a pool."""
    return F.when(F.col("kind").isin(*NAME_KINDS), "name").otherwise(F.col("kind"))


def _generate_candidates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            kinds, values = batch["kind"].to_pylist(), batch["value"].to_pylist()
            yield kinds, values, [
                generate_surrogate(key, kind, value, attempt)
                for kind, value in zip(kinds, values)
            ]

    return map_batches(
        entities, generate_batches, "kind string, value string, surrogate string"
    )


def _detect(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    for chunk in split_batches(batches, "text"):
        documents = zip(chunk["doc_id"].to_pylist(), as_strings(chunk["text"]))
        if mentions := [
            (doc_id, *mention)
            for doc_id, text in documents
            for mention in find_mentions(text)
        ]:
            yield zip(*mentions)


def _rewrite_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for chunk in split_batches(batches, "text"):
        edit_mask = chunk["edits"].is_valid()
        rows_to_edit = chunk.filter(edit_mask)
        results = list(
            map(
                _apply_edits,
                as_strings(rows_to_edit["text"]),
                rows_to_edit["edits"].to_pylist(),
            )
        )
        texts = pc.replace_with_mask(
            chunk["text"],
            edit_mask,
            pa.array([text for text, _ in results], chunk["text"].type),
        )
        new_spans = (spans for _, spans in results)
        spans = [
            next(new_spans) if has_edits else [] for has_edits in edit_mask.to_pylist()
        ]
        yield chunk["doc_id"], texts, list(map(len, spans)), spans


def _apply_edits(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with its mentions replaced, and the spans of the replacements in the new text."""
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, surrogate in sorted(tuple(edit.values()) for edit in edits):
        replacement = match_formatting(text[start:end], kind, surrogate)
        parts += [text[cursor:start], replacement]
        spans.append((kind, start + shift, start + shift + len(replacement)))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
