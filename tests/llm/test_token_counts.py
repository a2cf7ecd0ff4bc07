"""Test trie-based Viterbi token counting against a per-pre-token reference and the tokenizers Unigram model."""

import math
import random
import re
from functools import cache

import pyarrow as pa
import pytest
from tokenizers.models import Unigram

from tallycart.llm import queries
from tallycart.llm.token_counts import (
    FALLBACK_PENALTY,
    PrefixTrie,
    count_tokens,
    load_sentencepiece_scores,
)
from tallycart.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    make_documents,
    read_parquet_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows


def pretokenize(text):
    return re.findall(r" *[^ \n]*\n| *[^ \n]+| +", f" {text}") if text else []


def reference_token_counts(rows, scores):
    piece_scores = {
        bytes([byte]): min(scores.values()) - FALLBACK_PENALTY for byte in range(256)
    }
    piece_scores |= {piece.encode(): score for piece, score in scores.items()}
    max_piece_length = max(map(len, piece_scores))

    @cache
    def run_viterbi(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            starts = [
                start
                for start in range(max(0, end - max_piece_length), end)
                if word[start:end] in piece_scores
            ]
            best.append(
                max(
                    (best[start][0] + piece_scores[word[start:end]], best[start][1] - 1)
                    for start in starts
                )
            )
        return best[-1]

    for doc_id, text, *_ in rows:
        word_results = [run_viterbi(word.encode()) for word in pretokenize(text)]
        yield doc_id, len(word_results), -sum(
            negated_count for _, negated_count in word_results
        ), float(sum(score for score, _ in word_results))


def test_trie_shares_nodes_for_common_prefixes():
    trie = PrefixTrie.of(pa.array([b"there", b"the", b"then", b"a"]))
    assert len(trie.parents) == len(
        {"", "a", "t", "th", "the", "ther", "there", "then"}
    )
    assert trie.parents[trie.terminals[2]] == trie.terminals[1]


def test_edge_cases_score_ties_and_byte_fallback(spark):
    rng = random.Random(1)
    scores = {
        "".join(rng.choices(" abé", k=size)): -rng.randint(size, size + 1)
        for size in [1, 2, 3, 4] * 20
    }
    rows = EDGE_CASE_ROWS + make_documents(
        "".join(rng.choices("aaaabbbbéé c\n", k=4_000)) for _ in range(60)
    )
    assert_same_rows(
        collect_sorted_rows(count_tokens(make_corpus_df(spark, rows), scores)),
        reference_token_counts(rows, scores),
    )


def test_prefers_most_likely_segmentation_over_longest_match(spark):
    scores = {" ab": -9.0, " a": -1.0, "b": -1.0, "c": -1.0}
    assert collect_sorted_rows(
        count_tokens(make_corpus_df(spark, make_documents(["abc"])), scores)
    ) == [(0, 1, 3, -3.0)]


def test_empty_corpus(spark):
    assert (
        collect_sorted_rows(count_tokens(make_corpus_df(spark, []), {"a": -1.0})) == []
    )


def test_query_matches_tokenizers_unigram_model(spark, small_shop):
    scores = load_sentencepiece_scores(resolve_tokenizer_path(queries.PIECE_MODEL))
    fallback_pieces = [(f"<0x{byte:02X}>", min(scores.values())) for byte in range(256)]
    model = Unigram([("<unk>", 0.0), *fallback_pieces, *scores.items()], 0, True)
    expected = [
        (
            doc_id,
            len(pretokenize(text)),
            sum(len(model.tokenize(word)) for word in pretokenize(text)),
        )
        for doc_id, text, *_ in sorted(read_parquet_rows(small_shop))
    ]
    assert (
        collect_sorted_rows(
            queries.unigram_token_counts(spark, small_shop).drop("log_prob")
        )
        == expected
    )
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
