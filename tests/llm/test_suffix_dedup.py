"""Test repeated passage removal against a brute-force count of every byte window."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tallycart.llm import queries
from tallycart.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    make_documents,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows


def reference_suffix_dedup(rows, width):
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    for row, text in zip(rows, texts, strict=True):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if window_counts[text[start : start + width]] > 1:
                duplicate_mask[start : start + width] = b"\1" * width
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        yield row[0], len(text), spans, bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )


def run_suffix_dedup(spark, rows, *options):
    result = remove_repeated_passages(make_corpus_df(spark, rows), *options).collect()
    return Counter(
        (doc_id, size, tuple(map(tuple, spans)), bytes(retained_bytes))
        for doc_id, size, spans, retained_bytes in result
    )


def test_edge_cases_and_passages_at_length_threshold(spark):
    passage = generate_text(99, "passage")[:200]
    split_passage = generate_text(99, "tail")[:250]
    overlapping_texts = [
        f"1{passage}2",
        f"3{passage}4",
        f"5{passage[:199]}6",
        split_passage,
        f"7{split_passage[:125]}",
        f"{split_passage[125:]}8",
    ]
    rows = EDGE_CASE_ROWS + make_documents(
        [*overlapping_texts, EDGE_CASE_ROWS[-3][1][32_600:33_000]]
    )
    result = run_suffix_dedup(spark, rows)
    assert result == Counter(reference_suffix_dedup(rows, 200))
    assert (0, 202, ((1, 201),), b"12") in result
    assert {doc_id for doc_id, _, spans, _ in result if spans} == {
        0,
        1,
        6,
        1007,
        1009,
        1010,
        1011,
    }


@pytest.mark.parametrize(("width", "max_bucket_runs"), [(1, 99), (13, 9999), (19, 12)])
def test_dense_overlaps_in_normal_and_oversized_buckets(
    large_scale_spark, width, max_bucket_runs
):
    rng = random.Random(width)
    rows = make_documents(
        ["q", *("".join(rng.choices("aabé", k=rng.randrange(300))) for _ in range(40))]
    )
    assert run_suffix_dedup(large_scale_spark, rows, width, max_bucket_runs) == Counter(
        reference_suffix_dedup(rows, width)
    )


def test_removes_passage_shared_by_many_documents(spark):
    rows = make_documents(
        f"{generate_text(40, seed)} {generate_text(60, 'shared')} {generate_text(40, -seed)}"
        for seed in range(1, 60)
    )
    assert run_suffix_dedup(spark, rows, 200, 20) == Counter(
        reference_suffix_dedup(rows, 200)
    )


def test_empty_corpus(spark):
    assert not run_suffix_dedup(spark, [])


def test_query_matches_reference(spark, small_shop):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_suffix_dedup(
            read_parquet_rows(small_shop), 200
        )
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, small_shop)) == sorted(
        expected
    )
