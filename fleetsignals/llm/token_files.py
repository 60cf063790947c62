"""Read and write a tokenized corpus as frequency-ranked token ids in a variable-byte encoding.

A token folder holds two Parquet tables, written with Spark's standard commit protocol:

- ``vocabulary`` maps each ``rank`` to its ``token_id`` and ``count``. Rank 0 is the most frequent token in the
  corpus, so the 256 most frequent tokens take one byte each.
- ``shards`` has one row per document, in ascending ``doc_id`` order within and across files. ``start`` is the
  document's token offset in the corpus and ``n_tokens`` is its token count. ``control`` and ``data`` hold its token
  ranks, encoded with ``stream_vbyte``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsignals.llm import stream_vbyte
from fleetsignals.llm.batches import (
    as_bytes,
    split_batches,
    map_batches,
    lengths_to_offsets,
)
from fleetsignals.llm.stream_vbyte import GROUP_SIZE
from fleetsignals.llm.tokenizing import WordCachingEncoder
from fleetsignals.sources.workspace import checkpoint_rows, store

DOCUMENTS_PER_SHARD = 50_000

_BLOCK_SCHEMA = "shard int, start long, doc_ids array<long>, n_tokens array<long>, size long, ids binary, counts map<long, long>"
_SHARD_SCHEMA = "doc_id long, start long, n_tokens long, control binary, data binary"
_VOCABULARY_SCHEMA = "rank long, token_id long, count long"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> None:
    """Tokenize each document without truncation, append ``end_id``, and write the result to a new ``folder``.

    ``tokenizer_file`` is a JSON file in the ``tokenizers`` library's format. It is read only on the driver.

    Rows are not deduplicated, so documents upsampled by a data mix stay repeated. Null ids sort last, and ties on id
    are broken by a hash of the text. A null or empty text yields only ``end_id``. Equally frequent tokens are ranked
    by id. Other columns are ignored, and empty input produces empty files.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    n_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(texts.count() / documents_per_shard),
    )
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    blocks = checkpoint_rows(
        _tokenize_blocks(
            sorted_texts.withColumn("shard", F.spark_partition_id()),
            tokenizer_json,
            end_id,
        )
    )

    # Safe to collect on the driver: at most one row per vocabulary token, and one per shard.
    counts = (
        blocks.select(F.explode("counts"))
        .groupBy("key")
        .sum("value")
        .toDF("token_id", "count")
        .toArrow()
    )
    shard_sizes = dict(sorted(blocks.groupBy("shard").sum("size").collect()))

    ranked = counts.sort_by([("count", "descending"), ("token_id", "ascending")])
    vocabulary = spark.createDataFrame(
        ranked.add_column(0, "rank", [np.arange(len(ranked))]), _VOCABULARY_SCHEMA
    )
    vocabulary.coalesce(1).write.parquet(f"{folder}/vocabulary")
    shard_starts = dict(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))
    store(
        _encode_blocks(blocks, ranked["token_id"].to_pylist(), shard_starts),
        f"{folder}/shards",
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""
    vocabulary = (
        spark.read.schema(_VOCABULARY_SCHEMA)
        .parquet(f"{folder}/vocabulary")
        .toArrow()
        .sort_by("rank")
    )
    rank_to_id = vocabulary["token_id"].to_numpy().astype("<u4")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in split_batches(batches, "data"):
            controls = as_bytes(chunk["control"])
            ids = rank_to_id.take(
                stream_vbyte.decode(
                    b"".join(controls), b"".join(as_bytes(chunk["data"]))
                )
            )
            starts = accumulate(
                (GROUP_SIZE * len(control) for control in controls), initial=0
            )
            packed_ids = [
                ids[start : start + count].tobytes()
                for start, count in zip(starts, chunk["n_tokens"].to_pylist())
            ]
            yield chunk["doc_id"], chunk["start"], chunk["n_tokens"], packed_ids

    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    return map_batches(
        shards, decode_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize_blocks(
    sorted_texts: DataFrame, tokenizer_json: str, end_id: int
) -> DataFrame:
    """Tokenize consecutive documents into blocks with compressed ids, token counts and an offset within the shard."""
    tokenizer_broadcast = sorted_texts.sparkSession.sparkContext.broadcast(
        tokenizer_json
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder, start = None, 0
        for chunk in split_batches(batches, "text"):
            encoder = encoder or WordCachingEncoder(tokenizer_broadcast.value)
            ids, offsets = encoder.encode(as_bytes(chunk["text"]))
            ids = np.insert(ids, offsets[1:], end_id)
            counts = np.bincount(ids)
            seen_ids = np.flatnonzero(counts)
            compressed = pa.compress(ids.view(np.uint8), "zstd", asbytes=True)
            header = (
                chunk["shard"][0].as_py(),
                start,
                chunk["doc_id"].to_pylist(),
                np.diff(offsets) + 1,
                len(ids),
            )
            yield [
                [field]
                for field in (
                    *header,
                    compressed,
                    list(zip(seen_ids.tolist(), counts[seen_ids].tolist())),
                )
            ]
            start += len(ids)

    return map_batches(sorted_texts, tokenize_batches, _BLOCK_SCHEMA)


def _encode_blocks(
    blocks: DataFrame, rank_to_id: list[int], shard_starts: dict[int, int]
) -> DataFrame:
    id_to_rank = np.zeros(max(rank_to_id, default=0) + 1, np.uint32)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block in (
            batch[row : row + 1].to_pylist()[0]
            for batch in batches
            for row in range(batch.num_rows)
        ):
            ids = np.frombuffer(
                pa.decompress(block["ids"], 4 * block["size"], "zstd"), np.uint32
            )
            n_tokens = np.array(block["n_tokens"])
            offsets = lengths_to_offsets(n_tokens)
            padding = -n_tokens % GROUP_SIZE
            # Pad each document to a control byte boundary so that it can be decoded independently.
            control, data = stream_vbyte.encode(
                np.insert(id_to_rank.take(ids), np.repeat(offsets[1:], padding), 0)
            )
            control_offsets = lengths_to_offsets(n_tokens + padding) // GROUP_SIZE
            data_offsets = lengths_to_offsets(stream_vbyte.data_lengths(control))[
                control_offsets
            ]
            starts = shard_starts[block["shard"]] + block["start"] + offsets[:-1]
            yield block["doc_ids"], starts, n_tokens, _split_at_offsets(
                control, control_offsets
            ), _split_at_offsets(data, data_offsets)

    return map_batches(blocks.drop("counts"), encode_batches, _SHARD_SCHEMA)


def _split_at_offsets(stream: bytes, offsets: np.ndarray) -> list[bytes]:
    return [stream[start:end] for start, end in pairwise(offsets.tolist())]
