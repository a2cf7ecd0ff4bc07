"""Token counting under a unigram model (Kudo, ACL 2018), using dynamic programming over a prefix trie.

The forward score of a prefix (the score of its best segmentation) does not depend on the suffix. Each task therefore
builds a trie from the distinct pre-tokens in a batch of documents and computes one score per node, shared by all
pre-tokens with that prefix. Terminal nodes store the token counts, which are summed per document. No shuffle is
needed; only the vocabulary is sent to the tasks.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallycart.llm.batches import (
    SPACE,
    TextSegments,
    TextBuffer,
    changes,
    segment_sums,
    iter_text_batches,
)
from tallycart.llm.corpus import select_text_columns

# Byte fallback: an out-of-vocabulary byte is one token, scored this many nats below the rarest piece.
FALLBACK_PENALTY = 10.0

# Scores are fixed-point integers in units of 2^-20 nats, so sums and tie comparisons are exact.
_UNITS_PER_NAT = 1 << 20
_NO_PIECE = np.iinfo(np.int64).min
_BATCH_BYTES = 8 << 20
_NODES_PER_STEP = 1 << 16
# SentencePiece represents a space as U+2581.
_SPACE_MARK = "▁"


def load_sentencepiece_scores(model_path: str) -> dict[str, float]:
    """Load the log probability of each non-special piece in a SentencePiece model.

    Unigram models store log probabilities. BPE models only store ranks, which are converted using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(piece_id)
        for piece_id in ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


def count_tokens(docs_df: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Count the tokens in the most likely segmentation of each ``text``, given the pieces' log probabilities.

    Each text is prefixed with a space and split into pre-tokens before each run of spaces and after each line feed.
    Pieces never cross pre-token boundaries. Ties go to the segmentation with the fewest tokens. Returns one row per
    input row with ``doc_id``, ``n_pretokens``, ``n_tokens`` and the segmentation's ``log_prob``.

    Null and empty texts have zero tokens. Texts and words are never truncated. Rows with null or duplicate ids are
    counted normally, empty input produces empty output, and other columns are ignored.
    """
    vocabulary = Vocabulary.of(scores)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches, _BATCH_BYTES):
            pretokens = _pretokenize(texts)
            unique_pretokens, inverse_indices = pretokens.distinct()
            trie = PrefixTrie.of(unique_pretokens)
            best_scores, token_counts = forward_scores(trie, vocabulary)
            terminals = trie.terminals[inverse_indices]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_pretokens": np.diff(pretokens.first),
                    "n_tokens": segment_sums(
                        token_counts[terminals], pretokens.first, np.int64
                    ),
                    "log_prob": segment_sums(
                        best_scores[terminals], pretokens.first, np.int64
                    )
                    / _UNITS_PER_NAT,
                }
            )

    prefixed_text = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).otherwise(
        ""
    )
    texts_df = select_text_columns(docs_df).withColumn("text", prefixed_text)
    return texts_df.mapInArrow(
        count_partition_tokens,
        "doc_id long, n_pretokens long, n_tokens long, log_prob double",
    )


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of byte strings. Node 0 is the root; nodes at depth ``d`` are ``levels[d]`` to ``levels[d + 1] - 1``."""

    parents: np.ndarray
    last_bytes: np.ndarray
    levels: list[int]
    terminals: np.ndarray

    @staticmethod
    def of(strings: pa.Array) -> PrefixTrie:
        """Build the trie level by level in sorted order. ``terminals`` maps each string to its terminal node."""
        texts = TextBuffer.of(strings)
        lengths = np.diff(texts.offsets)
        nodes = np.zeros(len(texts), np.int64)
        parents = np.zeros(len(texts.data) + 1, np.int32)
        last_bytes = np.zeros(len(texts.data) + 1, np.uint8)
        levels = [0, 1]
        active_indices = pc.sort_indices(strings).to_numpy().astype(np.int64)
        for depth in range(lengths.max(initial=0)):
            active_indices = active_indices[lengths[active_indices] > depth]
            parent_nodes = nodes[active_indices]
            next_bytes = texts.data[texts.offsets[active_indices] + depth]
            is_new = changes(parent_nodes, next_bytes)
            nodes[active_indices] = levels[-1] - 1 + np.cumsum(is_new)
            level = slice(levels[-1], int(nodes[active_indices[-1]]) + 1)
            parents[level], last_bytes[level] = parent_nodes[is_new], next_bytes[is_new]
            levels.append(level.stop)
        return PrefixTrie(
            parents[: levels[-1]], last_bytes[: levels[-1]], levels, nodes
        )


@dataclass(frozen=True)
class Vocabulary:
    """A trie of byte-reversed vocabulary pieces, used for suffix matching."""

    edges: pd.Index
    scores: np.ndarray

    @staticmethod
    def of(scores: Mapping[str, float]) -> Vocabulary:
        fallback_score = min(scores.values(), default=0.0) - FALLBACK_PENALTY
        piece_scores = {bytes([byte]): fallback_score for byte in range(256)}
        piece_scores |= {
            piece.encode()[::-1]: score for piece, score in scores.items() if piece
        }
        trie = PrefixTrie.of(pa.array(list(piece_scores), pa.binary()))
        scaled_scores = np.full(len(trie.parents), _NO_PIECE)
        scaled_scores[trie.terminals] = [
            round(score * _UNITS_PER_NAT) for score in piece_scores.values()
        ]
        return Vocabulary(
            pd.Index(trie.parents[1:].astype(np.int64) * 256 + trie.last_bytes[1:]),
            scaled_scores,
        )

    def endings(
        self, trie: PrefixTrie, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end node, start node and score of every piece ending at one of ``nodes``, sorted by end node."""
        matches = []
        start_nodes = nodes
        states = np.zeros(len(nodes), np.int64)
        while len(nodes):
            states = (
                self.edges.get_indexer(states * 256 + trie.last_bytes[start_nodes]) + 1
            )
            start_nodes = trie.parents[start_nodes]
            scores = self.scores[states]
            is_piece = scores != _NO_PIECE
            matches.append((nodes[is_piece], start_nodes[is_piece], scores[is_piece]))
            is_active = (states > 0) & (start_nodes > 0)
            nodes = nodes[is_active]
            start_nodes = start_nodes[is_active]
            states = states[is_active]
        end_nodes, start_nodes, scores = map(np.concatenate, zip(*matches, strict=True))
        order = np.argsort(end_nodes, kind="stable")
        return end_nodes[order], start_nodes[order], scores[order]


def forward_scores(
    trie: PrefixTrie, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the score and token count of the best (Viterbi) segmentation of each node's prefix."""
    n_nodes = len(trie.parents)
    best_scores = np.zeros(n_nodes, np.int64)
    token_counts = np.zeros(n_nodes, np.int64)
    for low in range(1, n_nodes, _NODES_PER_STEP):
        high = min(low + _NODES_PER_STEP, n_nodes)
        end_nodes, start_nodes, scores = vocabulary.endings(trie, np.arange(low, high))
        piece_offsets = np.searchsorted(end_nodes, np.arange(low, high + 1))
        inner_levels = trie.levels[
            bisect_right(trie.levels, low) : bisect_left(trie.levels, high)
        ]
        for start, stop in pairwise([low, *inner_levels, high]):
            pieces = slice(piece_offsets[start - low], piece_offsets[stop - low])
            node_offsets = piece_offsets[start - low : stop - low] - pieces.start
            candidate_scores = best_scores[start_nodes[pieces]] + scores[pieces]
            best_scores[start:stop] = np.maximum.reduceat(
                candidate_scores, node_offsets
            )
            counts = np.where(
                candidate_scores == best_scores[end_nodes[pieces]],
                token_counts[start_nodes[pieces]] + 1,
                n_nodes,
            )
            token_counts[start:stop] = np.minimum.reduceat(counts, node_offsets)
    return best_scores, token_counts


def _pretokenize(texts: TextBuffer) -> TextSegments:
    is_space = texts.data == SPACE
    return texts.cut((is_space[1:] & ~is_space[:-1]) | (texts.data[:-1] == ord("\n")))
