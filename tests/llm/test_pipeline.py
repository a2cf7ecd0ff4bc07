"""Test the pipeline stages on known-bad documents, edge-case rows and empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from tallycart.llm.corpus import DOCUMENT_COLUMNS
from tallycart.llm.token_shards import read_token_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    make_document,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows

QUESTION = generate_text(30, "question")
CLEAN_DOCS = [
    make_document(n, generate_text(120, n), source=f"s{n % 3}") for n in range(30)
]
BAD_DOCS = [
    make_document(50, generate_text(120, "junk").replace(" ", "$$$ ")),
    make_document(51, "too short"),
    make_document(52, CLEAN_DOCS[0][1]),
    make_document(53, CLEAN_DOCS[1][1].replace(" ", "\n", 3).capitalize()),
    make_document(54, f"{generate_text(100, 'leak')} {QUESTION}"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        BAD_DOCS + CLEAN_DOCS,
        [(1, QUESTION), (2, EDGE_CASE_ROWS[2][1])],
    )


def test_drops_bad_documents_and_writes_mixed_shards(spark, data_dir, tmp_path):
    shards_dir = str(tmp_path / "shards")
    written_rows = collect_sorted_rows(corpus_pipeline.run(spark, data_dir, shards_dir))
    assert {row[0] for row in written_rows} <= set(range(30))
    # The first source is capped at twice its ten documents; the other two split the remaining 25 by weights 1 and 2.
    assert Counter(row[0] % 3 for row in written_rows) == {0: 20, 1: 8, 2: 17}
    assert collect_sorted_rows(
        read_token_shards(spark, shards_dir).drop("token_ids")
    ) == [row[:3] for row in written_rows]


@pytest.mark.parametrize(
    ("stage", "gone"),
    [
        (
            corpus_pipeline.filter_quality,
            [None, 1001, 1002, 1003, 1004, 1005, 1006, 1010, 1011],
        ),
        (corpus_pipeline.deduplicate, [None, 1002, 1003, 1007, 1007]),
        (corpus_pipeline.decontaminate, [None]),
    ],
)
def test_filtering_stages_drop_expected_edge_case_rows(spark, data_dir, stage, gone):
    filtered_df = stage(
        spark, make_corpus_df(spark, EDGE_CASE_ROWS + CLEAN_DOCS), data_dir
    )
    assert filtered_df.columns == DOCUMENT_COLUMNS
    dropped_counts = Counter(EDGE_CASE_ROWS + CLEAN_DOCS)
    dropped_counts.subtract(collect_sorted_rows(filtered_df))
    assert not -dropped_counts
    assert Counter(row[0] for row in dropped_counts.elements()) == Counter(gone)


def test_mix_and_tokenize_handle_edge_case_rows(spark, data_dir):
    mixed_df = corpus_pipeline.mix(
        spark, make_corpus_df(spark, EDGE_CASE_ROWS), data_dir
    )
    assert mixed_df.columns == DOCUMENT_COLUMNS
    assert (
        Counter()
        < Counter(collect_sorted_rows(mixed_df))
        <= Counter(2 * [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()])
    )
    assert corpus_pipeline.tokenize(
        spark, make_corpus_df(spark, EDGE_CASE_ROWS), data_dir
    ).count() == len(EDGE_CASE_ROWS)


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [])))
        == []
    )
