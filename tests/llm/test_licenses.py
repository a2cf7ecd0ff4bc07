"""Test license scanning against a naive phrase search and on notices with synthetic edits."""

import pytest

from tallycart.llm import queries
from tallycart.llm.license_texts import NOTICES, Template
from tallycart.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    make_document,
    make_documents,
    tokenize_words,
    generate_text,
    read_parquet_rows,
    write_corpus,
)
from tests.support import sort_rows, collect_sorted_rows

PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
MIT = tokenize_words(next(notice.text for notice in NOTICES if notice.label == "mit"))


def reference_license_matches(rows):
    for doc_id, text, *_ in rows:
        words = tokenize_words(text)
        occurrences = [
            (start, label)
            for label, phrase in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in occurrences]
        labels = ",".join(sorted({label for _, label in occurrences}))
        yield doc_id, len(words), len(occurrences), min(starts, default=None), max(
            starts, default=None
        ), labels


def matches(spark, texts, **options):
    rows = sorted(
        scan_licenses(make_corpus_df(spark, make_documents(texts)), **options).collect()
    )
    return [
        [
            (m.label, m.first_word, m.last_word, round(m.score, 2), m.exact)
            for m in row.matches
        ]
        for row in rows
    ]


def test_query_finds_all_matches_in_sample_and_edge_case_rows(
    spark, medium_shop, tmp_path
):
    texts = [
        "CC BY-NC cc by nc\ncc_by_NC",
        "under the MIT the mit license; under the mit; apache license version 20; cc by ncé",
        "under the mit under the MIT license under the mit license the mit license",
        f"{generate_text(30_000, 1)} Apache License, Version 2.0",
    ]
    rows = [
        *read_parquet_rows(medium_shop),
        *EDGE_CASE_ROWS,
        *make_documents(texts),
        *[make_document(None, texts[0])] * 2,
    ]
    result = collect_sorted_rows(
        queries.license_notices(spark, write_corpus(tmp_path, rows))
    )
    assert [row[:6] for row in result] == sort_rows(reference_license_matches(rows))
    for *_, base_labels, labels, score in result:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert score == bool(labels)
    assert {"gpl-3", "all-rights-reserved"} <= {row[6] for row in result}


def test_merges_neighbouring_diagonals_into_one_span(spark):
    n = len(MIT)
    edited_notices = [
        ["x", *MIT],
        [*MIT[:9], "kind", "new", *MIT[9:]],
        [*MIT[:9], *MIT[10:18], "also", *MIT[18:]],
        [*MIT[:14], *["far"] * 9, *MIT[14:]],
        [*MIT[14:], *MIT[:14]],
        [*MIT[:9], *MIT[10:]] * 2,
    ]
    assert matches(spark, map(" ".join, edited_notices)) == [
        [("mit", 1, n, 1.0, True)],
        [("mit", 0, n + 1, round(n / (n + 2), 2), False)],
        [("mit", 0, n - 1, round(1 - 1 / n, 2), False)],
        [],
        [],
        [
            ("mit", 0, n - 2, round(1 - 1 / n, 2), False),
            ("mit", n - 1, 2 * n - 3, round(1 - 1 / n, 2), False),
        ],
    ]


def test_custom_templates_allow_overlapping_matches(spark):
    result = matches(
        spark, ["a b a b a b"], templates=[Template("own", "A b a B")], gram_words=2
    )
    assert result == [[("own", 0, 3, 1.0, True), ("own", 2, 5, 1.0, True)]]
    with pytest.raises(ValueError, match="3 words"):
        matches(spark, [], templates=[Template("short", "two words")])


def test_handles_empty_corpus(spark):
    assert matches(spark, []) == []
