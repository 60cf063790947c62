"""Test that tasks and idle workers use little memory outside the executor heap."""

from __future__ import annotations

import tracemalloc
from contextlib import closing
from pathlib import Path

from pyspark.sql import functions as F

from fleetsignals.llm.batches import map_batches
from fleetsignals.llm.tokenizing import WordCachingEncoder
from fleetsignals.sources.workspace import materialize
from tests.llm.support import generate_text
from tests.llm.test_token_files import tokenizer_file

MB = 2**20


def test_materialize_sends_small_batches_to_python(spark):
    texts = spark.range(0, 1000, 1, 1).select(
        F.repeat(F.md5(F.col("id").cast("string")), 320).alias("text")
    )
    batch_sizes = map_batches(
        texts,
        lambda batches: ([[b.num_rows], [b.nbytes]] for b in batches),
        "rows long, bytes long",
    )
    n_rows, max_batch_bytes = (
        materialize(batch_sizes).agg(F.sum("rows"), F.max("bytes")).first()
    )
    assert n_rows == 1000 and max_batch_bytes < 3 * MB


def test_wide_rows_are_split_across_parquet_pages(spark):
    wide_rows = spark.range(0, 8, 1, 1).select(
        F.repeat(F.md5(F.col("id").cast("string")), MB // 16).alias("text")
    )
    (file,) = materialize(wide_rows).inputFiles()
    apache = spark._jvm.org.apache
    parquet_reader = apache.parquet.hadoop.ParquetFileReader.open(
        spark._jsc.hadoopConfiguration(), apache.hadoop.fs.Path(file)
    )
    with closing(parquet_reader) as reader:
        assert (
            reader.readOffsetIndex(
                reader.getRowGroups()[0].getColumns()[0]
            ).getPageCount()
            >= 4
        )


def test_long_text_is_fully_encoded_with_bounded_memory():
    encoder = WordCachingEncoder(Path(tokenizer_file()).read_text(encoding="utf-8"))
    passage = f" {generate_text(1, 500)}".encode()
    passage_token_ids = encoder.encode([passage])[0].tolist()
    text = passage * 1000
    tracemalloc.start()
    try:
        token_ids, offsets = encoder.encode([b"", text, b""])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert token_ids.tolist() == passage_token_ids * 1000 and offsets.tolist() == [
        0,
        0,
        len(token_ids),
        len(token_ids),
    ]
    assert peak_bytes < 40 * MB
