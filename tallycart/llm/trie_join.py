"""Find all pairs of 64-bit fingerprints within a Hamming distance using a binary trie self-join.

The join traverses node pairs, tracks the Hamming distance between their paths, and prunes a pair once it exceeds the
error budget. Spark expands the top of the trie, eight levels per step, until a pair's subtrees fit in one task, which
traverses the rest locally. Skewed regions of the trie are expanded further before being assigned to tasks.

The trie is nearly complete near the root, so allowing the full budget there would generate too many candidate pairs.
However, a matching pair cannot use more than half the budget in both halves. Following the bidirectional trie join
(Wang, Feng and Li, VLDB 2010), one trie indexes the high half first and another the low half, each with a reduced
budget for that half. Together they find every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycart.llm.batches import (
    group_start_mask,
    lengths_to_offsets,
    align_batches_to_groups,
)
from tallycart.session import get_shuffle_partitions
from tallycart.storage.scratch import materialize

MAX_PAIR_LEAVES = 100_000

_BITS, _HALF, _STRIDE = 64, 32, 8
_PAIRS_PER_STEP = 1 << 17
# A node pair is keyed by the smaller of its two paths (``path``) and the XOR of both (``flips``).
_NODE_PAIR_KEY = ["swapped", "depth", "path", "flips"]


def find_hamming_pairs(
    fingerprints_df: DataFrame,
    max_distance: int,
    max_pair_leaves: int = MAX_PAIR_LEAVES,
) -> DataFrame:
    """Return the pairs ``a < b`` among distinct ``fingerprint`` values that differ in at most ``max_distance`` bits."""
    is_swapped = F.explode(F.lit([False, True] if max_distance else [False]))
    leaves_df = fingerprints_df.select(
        "fingerprint", is_swapped.alias("swapped")
    ).select(
        "swapped",
        _to_trie_order(F.col("fingerprint")).alias("leaf"),
        F.lit(0).cast("long").alias("flips"),
    )
    ready_dfs, n_leaves = [], fingerprints_df.count()
    for depth in range(_STRIDE, _BITS + 1, _STRIDE):
        leaves_df = _descend(leaves_df, depth, max_distance)
        if n_leaves >> depth > max_pair_leaves:
            # Skip the count: the average node at this depth already exceeds the limit.
            continue
        leaf_counts_df = leaves_df.groupBy(*_NODE_PAIR_KEY).count()
        oversized_df = materialize(
            leaf_counts_df.filter(F.col("count") > max(max_pair_leaves, 2)).select(
                *_NODE_PAIR_KEY
            )
        )
        if oversized_df.isEmpty():
            ready_dfs.append(leaves_df)
            break
        ready_dfs.append(leaves_df.join(oversized_df, _NODE_PAIR_KEY, "left_anti"))
        leaves_df = materialize(
            leaves_df.join(oversized_df, _NODE_PAIR_KEY, "left_semi")
        )

    def find_partition_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, _NODE_PAIR_KEY):
            for a, b in _traverse_node_pairs(
                batch["leaf"].to_numpy().view(np.uint64),
                _build_root_pairs(batch, max_distance),
                max_distance,
            ):
                pair_columns = {"a": batch["leaf"].take(a), "b": batch["leaf"].take(b)}
                yield pa.record_batch(
                    {"swapped": batch["swapped"].take(a)} | pair_columns
                )

    n_partitions = get_shuffle_partitions(fingerprints_df.sparkSession)
    candidates_df = reduce(DataFrame.unionByName, ready_dfs).repartition(
        n_partitions, *_NODE_PAIR_KEY
    )
    matches_df = candidates_df.sortWithinPartitions(*_NODE_PAIR_KEY, "leaf").mapInArrow(
        find_partition_matches, "swapped boolean, a long, b long"
    )
    a = _to_trie_order(F.col("a"))
    b = _to_trie_order(F.col("b"))
    return matches_df.select(
        F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
    ).distinct()


def _first_half_budgets(max_distance: int) -> tuple[int, int]:
    """Return the first-half error budgets for the unswapped and swapped tries."""
    return max_distance // 2, max_distance - max_distance // 2 - 1


def _to_trie_order(bits: Column) -> Column:
    """Swap the high and low 32 bits for rows in the swapped trie. This operation is its own inverse."""
    swapped_bits = F.shiftleft(bits, _HALF).bitwiseOR(F.shiftrightunsigned(bits, _HALF))
    return F.when(F.col("swapped"), swapped_bits).otherwise(bits)


def _descend(leaves_df: DataFrame, depth: int, max_distance: int) -> DataFrame:
    """Explode each leaf into the descendant node pairs at ``depth`` that contain it and are within the error budget."""
    unswapped_budget, swapped_budget = (
        _first_half_budgets(max_distance)
        if depth <= _HALF
        else (max_distance, max_distance)
    )
    suffix_bits = _BITS - depth
    flip_masks = F.lit(
        [mask for mask in range(1 << _STRIDE) if mask.bit_count() <= unswapped_budget]
    ).cast("array<long>")
    prefix = F.shiftleft(F.shiftright("leaf", suffix_bits), suffix_bits)
    return (
        leaves_df.withColumn("turn", F.explode(flip_masks))
        .withColumn("flips", F.col("flips").bitwiseOR(F.shiftleft("turn", suffix_bits)))
        .filter(
            F.bit_count("flips")
            <= F.when(F.col("swapped"), swapped_budget).otherwise(unswapped_budget)
        )
        .withColumns(
            {
                "depth": F.lit(depth),
                "path": F.least(prefix, prefix.bitwiseXOR(F.col("flips"))),
            }
        )
        .select(*_NODE_PAIR_KEY, "leaf")
    )


def _build_root_pairs(batch: pa.RecordBatch, max_distance: int) -> np.ndarray:
    """Build the root pairs for ``_traverse_node_pairs`` from a sorted batch. Self-pairs use the same row range twice."""
    starts = np.flatnonzero(group_start_mask(batch, _NODE_PAIR_KEY))
    ends = np.append(starts[1:], batch.num_rows)
    leaf, path, flips = (batch[name].to_numpy() for name in ("leaf", "path", "flips"))
    splits = starts + np.add.reduceat(
        (leaf ^ path) & flips == 0, starts, dtype=np.int64
    )
    budgets = np.take(
        _first_half_budgets(max_distance),
        batch["swapped"].to_numpy(zero_copy_only=False)[starts],
    )
    pairs = np.stack(
        [
            starts,
            splits,
            np.where(flips[starts], splits, starts),
            ends,
            np.zeros_like(starts),
            budgets,
        ]
    )
    return pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3])].astype(np.int32)


def _traverse_node_pairs(
    leaves: np.ndarray, root_pairs: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of matching leaf pairs under ``root_pairs``.

    A node is a range of the sorted ``leaves``. Each column of a pairs array holds both ranges, the accumulated error
    count and the first-half budget. Traversal is depth-first in vectorized chunks, which bounds memory use regardless
    of trie density.
    """
    stack = [(0, root_pairs)]
    while stack:
        depth, pairs = stack.pop()
        # When both nodes hold a single leaf there are no more branches, so compare the remaining bits directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = pairs[0, is_leaf_pair]
        b = pairs[2, is_leaf_pair]
        is_match = (a != b) & (np.bitwise_count(leaves[a] ^ leaves[b]) <= max_distance)
        if is_match.any():
            yield a[is_match], b[is_match]
        if is_leaf_pair.all():
            continue

        a_start, a_end, b_start, b_end, errors, budgets = pairs[:, ~is_leaf_pair]
        zero_counts = lengths_to_offsets(
            leaves & np.uint64(1 << (_BITS - 1 - depth)) == 0
        ).astype(np.int32)
        a_split = a_start + zero_counts[a_end] - zero_counts[a_start]
        b_split = b_start + zero_counts[b_end] - zero_counts[b_start]
        children = np.hstack(
            [
                np.stack([a_start, a_split, b_start, b_split, errors, budgets]),
                np.stack([a_split, a_end, b_split, b_end, errors, budgets]),
                np.stack([a_start, a_split, b_split, b_end, errors + 1, budgets]),
                np.stack([a_split, a_end, b_start, b_split, errors + 1, budgets])[
                    :, a_start != b_start
                ],
            ]
        )
        within_budget = children[4] <= (children[5] if depth < _HALF else max_distance)
        children = children[
            :, (children[0] < children[1]) & (children[2] < children[3]) & within_budget
        ]
        for start in range(0, children.shape[1], _PAIRS_PER_STEP):
            stack.append((depth + 1, children[:, start : start + _PAIRS_PER_STEP]))
