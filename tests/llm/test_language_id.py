"""Test forward-backward against brute-force enumeration, and language ID on held-out and code-switched text."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tallycart.llm import queries
from tallycart.llm.crf import forward_backward
from tallycart.llm.language_id import identify_languages, train_language_model
from tests.llm.corpora import (
    LANGUAGES,
    EDGE_CASE_ROWS,
    make_corpus_df,
    make_document,
    make_documents,
    generate_text,
    read_parquet_rows,
    write_corpus,
)
from tests.support import sort_rows, collect_sorted_rows

LABELLED_DOCS = [
    make_document(n, generate_text(80, n, lang), lang)
    for n, lang in enumerate([*LANGUAGES] * 15)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_corpus_df(spark, LABELLED_DOCS + EDGE_CASE_ROWS), steps=40
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1, 3])
    emissions = rng.random((lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    posteriors = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for word_indices in np.split(np.arange(len(emissions)), lengths.cumsum()[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(word_indices))]
        weights = np.array(
            [
                emissions[word_indices, p].prod()
                * np.exp(transitions[p[:-1], p[1:]].sum())
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            posteriors[word_indices, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    for actual, expected in zip(
        forward_backward(emissions, lengths, transitions),
        (posteriors, transition_counts),
        strict=True,
    ):
        assert actual == pytest.approx(expected)


def test_model_favours_self_transitions(model):
    assert model.languages == sorted(LANGUAGES)
    assert model.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_segments_code_switched_text_at_language_boundaries(spark, model):
    segments = [
        (lang, generate_text(size, "unseen", lang).strip(",."))
        for lang, size in [("en", 12), ("ru", 40), ("de", 8)]
    ]
    text = " ".join(segment for _, segment in segments)
    (row,) = identify_languages(
        make_corpus_df(spark, make_documents([text])), model
    ).collect()
    assert [
        (span.lang, text.encode()[span.start : span.end].decode()) for span in row.spans
    ] == segments
    assert (row.lang_pred, row.score) == ("ru", pytest.approx(40 / 60, abs=0.02))


def test_handles_edge_case_rows(spark, model):
    rows = identify_languages(make_corpus_df(spark, EDGE_CASE_ROWS), model).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert sort_rows((row.doc_id, row.lang_pred == "und") for row in rows) == sort_rows(
        expected
    )
    assert all(
        (
            (row.score, row.spans) == (0, [])
            if row.lang_pred == "und"
            else 0.33 < row.score <= 1
        )
        for row in rows
    )


def test_classifies_long_text_without_truncation(spark, model):
    text = f"{generate_text(9_000, 1, 'de')} {generate_text(11_000, 1, 'en')}"
    assert (
        identify_languages(make_corpus_df(spark, make_documents([text])), model)
        .first()
        .lang_pred
        == "en"
    )


def test_handles_empty_or_unlabelled_corpus(spark, model):
    assert identify_languages(make_corpus_df(spark, []), model).isEmpty()
    unlabelled_df = make_corpus_df(
        spark, [make_document(1, "words", None), make_document(2, "123")]
    )
    assert train_language_model(unlabelled_df) is None
    assert collect_sorted_rows(identify_languages(unlabelled_df, None)) == [
        (1, "und", 0.0, []),
        (2, "und", 0.0, []),
    ]


def test_held_out_documents_are_classified_accurately_without_label_leakage(
    spark, medium_shop, tmp_path
):
    rows = sorted(read_parquet_rows(medium_shop))
    predictions = collect_sorted_rows(queries.document_languages(spark, medium_shop))
    assert [row[:2] for row in predictions] == [
        (row[0], is_held_out(row[0])) for row in rows
    ]
    assert (
        np.mean(
            [
                prediction[2] == row[2]
                for prediction, row in zip(predictions, rows, strict=True)
                if prediction[1]
            ]
        )
        >= 0.97
    )

    relabelled_rows = [
        make_document(doc_id, text, "xx" if is_held_out(doc_id) else lang)
        for doc_id, text, lang, *_ in rows
    ]
    assert (
        collect_sorted_rows(
            queries.document_languages(
                spark, write_corpus(tmp_path, relabelled_rows[::-1])
            )
        )
        == predictions
    )
