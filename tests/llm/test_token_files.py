"""Tests that compare token files with direct tokenizer output and round-trip the Stream VByte encoding."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from fleetsignals.llm import jobs, stream_vbyte, token_files
from fleetsignals.llm.batches import map_batches
from fleetsignals.llm.token_files import read_token_files, write_token_files
from fleetsignals.llm.tokenizing import WordCachingEncoder
from fleetsignals.sources.workspace import materialize
from tests.llm.support import collect_by_id, make_corpus, generate_text, read_column_map

TEXT_FRAGMENTS = [
    *"ab Z.,'s1\n\t\xa0\x85é́Σς中𝄞　\0",
    "  ",
    "'re",
    "<|endoftext|>",
    "the",
    "...",
]


def tokenizer_file(name: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(
    scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json", "uncuttable"]
)
def encoders(request):
    if request.param == "uncuttable":
        tokenizer = Tokenizer.from_file(tokenizer_file())
        tokenizer.normalizer = normalizers.Replace(" ", "")
    else:
        tokenizer = Tokenizer.from_file(tokenizer_file(request.param))
    return tokenizer, WordCachingEncoder(tokenizer.to_str(), max_cached_ids=500)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_caching_encoder_matches_full_text_tokenization(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 2**16 - 1, 2**16, 2**24 - 1, 2**24])
    )
)
def test_stream_vbyte_round_trip(values):
    decoded = stream_vbyte.decode(*stream_vbyte.encode(np.array(values, np.uint32)))
    assert decoded.tolist() == values + [0] * (-len(values) % 4)


def test_layout_of_control_and_data_bytes():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert (control, data) == (bytes([0b11_10_01_00]), bytes(range(1, 11)))
    with pytest.raises(ValueError, match="describe 10 data bytes"):
        stream_vbyte.decode(control, data[:-1])


def test_job_manifest_matches_tokenizer_output(spark, sample_dir):
    texts = dict(sorted(read_column_map(sample_dir, "documents").items()))
    encodings = Tokenizer.from_file(tokenizer_file()).encode_batch(
        [t or "" for t in texts.values()], add_special_tokens=False
    )
    ids = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(zlib.crc32, ids)
    )
    assert collect_by_id(jobs.token_manifest(spark, sample_dir)) == {
        row[0]: row for row in expected
    }


def test_shards_are_sorted_by_doc_id_and_vocabulary_by_frequency(spark, tmp_path):
    texts = {
        (doc_id * 37) % 101 - 50: generate_text(doc_id, doc_id % 20)
        for doc_id in range(101)
    }
    write_token_files(
        make_corpus(spark, texts),
        str(tmp_path),
        tokenizer_file(),
        end_id=1,
        documents_per_shard=10,
    )

    files = sorted(Path(tmp_path, "shards").glob("part-*"))
    assert len(files) > 5
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == sorted(texts)
    ids = np.frombuffer(
        b"".join(row.ids for row in read_token_files(spark, str(tmp_path)).collect()),
        "<u4",
    )
    expected_vocabulary = sorted(
        Counter(ids.tolist()).items(), key=lambda entry: (-entry[1], entry[0])
    )
    vocabulary = pq.read_table(tmp_path / "vocabulary").sort_by("rank").to_pydict()
    assert list(zip(vocabulary["token_id"], vocabulary["count"])) == expected_vocabulary


def test_export_processes_shards_in_bounded_batches(spark, monkeypatch):
    def map_batches_with_size_check(df, func, schema):
        def check_batch_size(batch):
            if batch.nbytes > 4 * 2**20:
                raise ValueError(f"a batch of {batch.nbytes} bytes")
            return batch

        return map_batches(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(token_files, "map_batches", map_batches_with_size_check)
    words = generate_text(1, 2000)
    text = F.concat(
        F.lit(" "), F.array_join(F.shuffle(F.split(F.lit(words), " ")), " ")
    )
    documents = materialize(
        spark.range(3000).select(F.col("id").alias("doc_id"), text.alias("text"))
    )

    n_tokens = (
        len(
            Tokenizer.from_file(tokenizer_file()).encode(
                f" {words}", add_special_tokens=False
            )
        )
        + 1
    )
    manifest_rows = sorted(row[:3] for row in jobs.export_tokens(documents).collect())
    assert manifest_rows == [
        (doc_id, doc_id * n_tokens, n_tokens) for doc_id in range(3000)
    ]
