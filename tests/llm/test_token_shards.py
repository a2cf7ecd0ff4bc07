"""Test token shards against the tokenizers library, and PFOR block encoding with round trips."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallycart.errors import JobError, OutputExistsError
from tallycart.llm import pfor, queries, tokenizing
from tallycart.llm.batches import TextBuffer
from tallycart.llm.token_shards import (
    Segment,
    read_token_shards,
    shard_name,
    write_token_shards,
)
from tallycart.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    make_document,
    make_documents,
    generate_text,
    read_parquet_rows,
)
from tests.support import configured, sort_rows, collect_sorted_rows

END_TOKEN_ID = queries.END_ID
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'.,|1asé漢\x1c\x85\xa0\u2003\u3000",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return Encoder(Path(path).read_text(encoding="utf-8"))


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(TextBuffer.of(pa.array(texts, pa.string())))
    return [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:])[:-1]]


def expected_documents(rows, library_ids):
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    )
    token_arrays = [
        np.array([*library_ids(row[1]), END_TOKEN_ID], "<u4") for row in sorted_rows
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return [
        (row[0], offset, len(token_ids), token_ids.tobytes())
        for row, token_ids, offset in zip(
            sorted_rows, token_arrays, offsets, strict=False
        )
    ]


@settings(deadline=None)
@given(
    st.lists(st.one_of(st.integers(0, 9), st.integers(0, 2**32 - 1)), max_size=60),
    st.integers(1, 9),
    st.sampled_from([0.1, 50, 90, 100]),
    st.integers(0, 300),
    st.integers(0, 600),
)
def test_pfor_round_trips_any_range(pattern, repeats, percentile, start, stop):
    values = pattern * repeats
    packed = pfor.encode(np.array(values, np.uint32), percentile)
    assert pfor.decode(packed).tolist() == values
    assert pfor.decode(packed, start, stop).tolist() == values[start:stop]


def test_pfor_subtracts_minimum_and_excludes_outliers_from_bit_width():
    values = 1_000_000 + np.arange(12_800, dtype=np.uint32) % 8
    values[5::128] = 4_000_000_000
    assert 8 * len(pfor.encode(values)) / len(values) < 4.5
    assert 8 * len(pfor.encode(values, percentile=100)) / len(values) > 32


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)))
def test_splitting_texts_preserves_token_ids(encoder, library_ids, texts):
    assert encode_texts(encoder, texts) == [library_ids(text) for text in texts]


def test_cache_eviction_preserves_token_ids(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 100)
    for seed in range(3):
        assert encode_texts(encoder, [generate_text(50, seed)]) == [
            library_ids(generate_text(50, seed))
        ]


def test_other_tokenizer_types_encode_unsplit_texts():
    tokenizer_json = Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    text = "Two  Words\n and more"
    assert encode_texts(Encoder(tokenizer_json), [text]) == [
        Tokenizer.from_str(tokenizer_json).encode(text, None, False, False).ids
    ]


def test_edge_cases_round_trip_in_order_with_and_without_spark(
    spark, tmp_path, path, library_ids
):
    output_dir = tmp_path / "with space"
    rows = EDGE_CASE_ROWS + make_documents(
        generate_text(30, seed) for seed in range(40)
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_shards(
            make_corpus_df(spark, rows[::-1]), str(output_dir), path, END_TOKEN_ID
        )
    expected = expected_documents(rows, library_ids)
    assert collect_sorted_rows(read_token_shards(spark, str(output_dir))) == sort_rows(
        expected
    )

    index = pq.read_table(output_dir / "index").sort_by("start").to_pylist()
    assert [entry["shard"] for entry in index] == sorted(
        entry["shard"] for entry in index
    ) and len(index) > 1
    segments = [
        Segment.parse(
            (output_dir / shard_name(entry["shard"])).read_bytes()[entry["offset"] :]
        )
        for entry in index
    ]
    stored_tokens = [
        segment.token_ids(doc_index).tobytes()
        for segment in segments
        for doc_index in range(len(segment.documents))
    ]
    assert stored_tokens == [row[3] for row in expected]


def test_null_id_documents_are_distributed_across_shards_in_text_order(
    spark, tmp_path, path, library_ids
):
    output_dir = tmp_path / "tokens"
    rows = [make_document(None, generate_text(20, seed)) for seed in range(400)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_shards(
            make_corpus_df(spark, rows), str(output_dir), path, END_TOKEN_ID
        )
    assert (
        max(pq.read_table(output_dir / "index")["n_documents"].to_pylist())
        < len(rows) / 4
    )
    assert collect_sorted_rows(
        read_token_shards(spark, str(output_dir))
    ) == expected_documents(rows, library_ids)


def test_empty_corpus_writes_complete_output_that_cannot_be_overwritten(
    spark, tmp_path, path
):
    output_dir = str(tmp_path / "tokens")
    with pytest.raises(JobError, match="no complete"):
        read_token_shards(spark, output_dir)
    write_token_shards(make_corpus_df(spark, []), output_dir, path, END_TOKEN_ID)
    assert collect_sorted_rows(read_token_shards(spark, output_dir)) == []
    with pytest.raises(OutputExistsError):
        write_token_shards(make_corpus_df(spark, []), output_dir, path, END_TOKEN_ID)


def test_query_matches_tokenizers_library(spark, small_shop, library_ids):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_documents(read_parquet_rows(small_shop), library_ids)
    ]
    assert collect_sorted_rows(queries.token_shards(spark, small_shop)) == expected
