"""Test benchmark contamination detection against a brute-force sliding-window lookup."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from tallycart.definitions import load_sql_definition
from tallycart.llm import queries
from tallycart.llm.decontamination import find_benchmark_passages
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_ROWS,
    make_corpus_df,
    make_documents,
    tokenize_words,
    generate_text,
)
from tests.support import sort_rows, collect_sorted_rows


def reference_contamination(rows, benchmark_items, window_size):
    item_ids_by_window = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_window[tuple(words[start : start + window_size])].add(item_id)
    for doc_id, text, *_ in rows:
        words, matched_ids = tokenize_words(text), set()
        match_mask = bytearray(len(words))
        for size in set(map(len, item_ids_by_window)):
            for start in range(len(words) - size + 1):
                if (window := tuple(words[start : start + size])) in item_ids_by_window:
                    match_mask[start : start + size] = b"\1" * size
                    matched_ids |= item_ids_by_window[window] - {None}
        yield doc_id, len(words), tuple(
            match.span() for match in re.finditer(b"\1+", match_mask)
        ), tuple(sorted(matched_ids))


def run_decontamination(spark, rows, benchmark_items, *options):
    result = find_benchmark_passages(
        make_corpus_df(spark, rows),
        make_corpus_df(spark, benchmark_items, BENCHMARK_SCHEMA),
        *options,
    ).collect()
    return Counter(
        (doc_id, n_words, tuple(map(tuple, spans)), tuple(item_ids))
        for doc_id, n_words, spans, item_ids in result
    )


def test_handles_edge_case_rows_short_items_and_overlap_threshold(spark):
    question = tokenize_words(generate_text(30, "question"))
    benchmark_items = [
        *[(1, " ".join(question))] * 2,
        (2, "ONE!"),
        (3, None),
        (4, "..."),
        (5, "école"),
        (5, "12, 34"),
        (None, EDGE_CASE_ROWS[0][1]),
        (10, " ".join(tokenize_words(EDGE_CASE_ROWS[-3][1])[-10:])),
        (11, "la " * 11 + generate_text(70, "repeated row")),
    ]
    ten_words = ",\n".join(question[7:17]).upper()
    nine_words = " ".join(question[7:16])
    rows = EDGE_CASE_ROWS + make_documents(
        [f"x {ten_words} y", nine_words, question[16]]
    )
    result = run_decontamination(spark, rows, benchmark_items)
    assert result == Counter(reference_contamination(rows, benchmark_items, 10))
    assert {(0, 12, ((1, 11),), (1,)), (1, 9, (), ())} <= result.keys()


@pytest.mark.parametrize(("width", "gram"), [(10, 1), (10, 6), (7, 7)])
def test_finds_all_shared_windows_with_many_hash_ties(large_scale_spark, width, gram):
    rng = random.Random(gram)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(6, 40))) for _ in range(90)]
    rows = make_documents(texts[8:])
    benchmark_items = list(enumerate(texts[:8]))
    assert run_decontamination(
        large_scale_spark, rows, benchmark_items, width, gram
    ) == Counter(reference_contamination(rows, benchmark_items, width))


def test_handles_empty_corpus_or_benchmark(spark):
    assert not run_decontamination(spark, [], [(1, "a b")])
    assert run_decontamination(spark, make_documents(["a b"]), []) == {
        (0, 2, (), ()): 1
    }


def test_query_matches_sql_definition(spark, medium_shop):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{medium_shop}/{table}.parquet").create_view(table)
    expected = sort_rows(
        connection.execute(load_sql_definition("benchmark_overlap")).fetchall()
    )
    assert (
        collect_sorted_rows(queries.benchmark_overlap(spark, medium_shop)) == expected
    )
    assert any(contaminated for *_, contaminated in expected)
