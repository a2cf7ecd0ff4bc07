"""Cluster near-duplicate documents with SimHash (Charikar, STOC 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so a heavily duplicated
document is a single trie leaf, and each leaf has a bounded number of neighbours within the Hamming distance threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallycart.llm.batches import (
    TextBuffer,
    build_byte_lookup,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    iter_text_batches,
)
from tallycart.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_documents_by_key,
    select_text_columns,
    with_row_key,
)
from tallycart.llm.groups import find_group_representatives
from tallycart.llm.trie_join import find_hamming_pairs
from tallycart.llm.words import SPACED_WORD_PATTERN
from tallycart.plans.joins import lookup_join
from tallycart.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Matches the seed of Spark's ``xxhash64`` so that fingerprints can be reproduced in SQL.
SEED = 42

_BATCH_BYTES = 1 << 19
_WORD_BYTES = build_byte_lookup(SPACED_WORD_PATTERN)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Link documents whose fingerprints differ in at most ``max_distance`` bits, and label the connected components.

    Words are split on whitespace and ASCII letters are lowercased. A fingerprint bit is set if it is set in more than
    half of the XXH64 hashes of the word shingles; a text shorter than ``shingle_words`` is a single shingle. Returns
    one row per input row with ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its component.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Texts are never truncated. Rows with
    null or duplicate ids are clustered by their own text; a component with only null ids has a null ``component_id``.
    Empty input produces empty output, and other columns are ignored.
    """
    fingerprints, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    component_id = F.when(~F.col("leader.no_id"), F.col("leader.row_id"))
    members = lookup_join(fingerprints, materialize(groups), ["fingerprint"])
    return members.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the document columns of exactly one minimum-id row from each group in ``near_duplicate_groups``."""
    _, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    return select_documents_by_key(
        docs, groups.filter("leads").select("leader.*", F.lit(1).alias("copies"))
    )


def simhash(texts: TextBuffer, shingle_words: int) -> np.ndarray:
    """Compute the SimHash fingerprint of each text as a signed 64-bit integer."""
    words = texts.words(_WORD_BYTES)
    n_words = np.diff(words.first)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(words.first[:-1], n_shingles)
    ends = starts + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    shingles = words.slices(words.offsets[starts], words.offsets[ends] - 1)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(starts)
    )

    # Count two bit positions per iteration, one in each half of a 64-bit sum.
    shingle_offsets = lengths_to_offsets(n_shingles)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(32):
        bit_counts = segment_sums(
            (hashes.view(np.int64) >> bit) & 0x1_0000_0001, shingle_offsets, np.int64
        )
        fingerprints |= (2 * (bit_counts & 0xFFFF_FFFF) > n_shingles).astype(
            np.int64
        ) << bit
        fingerprints |= (2 * (bit_counts >> 32) > n_shingles).astype(np.int64) << (
            bit + 32
        )
    return fingerprints


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprint of each row and the group assignment of each distinct fingerprint.

    ``leader`` is the group's representative row, and ``leads`` marks the fingerprint of that row.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingles need at least one word, and the distance must be from 0 to 63"
        )

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches, _BATCH_BYTES):
            yield batch.drop_columns(["text"]).append_column(
                "fingerprint", pa.array(simhash(texts, shingle_words))
            )

    schema = f"doc_id long, {ROW_KEY_SCHEMA}, fingerprint long"
    fingerprints = materialize(
        with_row_key(select_text_columns(docs)).mapInArrow(compute_fingerprints, schema)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), *ROW_KEY)
    nodes = materialize(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min(sort_key).alias("first")
        )
    )
    edges = find_hamming_pairs(
        nodes.select(F.col("node").alias("fingerprint")), max_distance
    )
    groups = nodes.join(
        find_group_representatives(nodes, edges), "node", "left"
    ).withColumn("leader", F.coalesce("leader", "first"))
    is_representative = F.col("leader") == F.col("first")
    return fingerprints, groups.select(
        F.col("node").alias("fingerprint"), "leader", is_representative.alias("leads")
    )
