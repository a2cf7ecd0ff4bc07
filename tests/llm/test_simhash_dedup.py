"""Test SimHash fingerprints, the trie join and duplicate groups against a pure Python reference."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallycart.llm import queries
from tallycart.llm.simhash_dedup import drop_near_duplicates, near_duplicate_groups
from tallycart.llm.trie_join import find_hamming_pairs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    find_connected_components,
    make_corpus_df,
    ascii_lower,
    make_documents,
    generate_text,
    spaced_words,
    read_parquet_rows,
)
from tests.support import configured, make_df, sort_rows, collect_sorted_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = spaced_words(ascii_lower(text))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_duplicate_groups(rows):
    """Yield each group's (doc_id, fingerprint) pairs and its minimum non-null doc_id."""
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    for group in find_connected_components(
        {fingerprint for _, fingerprint in fingerprints},
        lambda a, b: (a ^ b).bit_count() <= 2,
    ):
        members = [member for member in fingerprints if member[1] in group]
        yield members, min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )


@pytest.mark.parametrize(
    ("distance", "max_pair_leaves"), [(0, 999), (1, 999), (2, 999), (3, 999), (2, 1)]
)
def test_trie_join_matches_brute_force_pairs(spark, distance, max_pair_leaves):
    rng = random.Random(distance)
    fingerprints = [
        *range(40),
        2**64 - 1,
        2**63,
        *(rng.getrandbits(64) for _ in range(10)),
    ]
    for _ in range(500):
        fingerprints.append(rng.choice(fingerprints) ^ 1 << rng.randrange(64))
    expected_pairs = [
        sorted([to_signed_int64(a), to_signed_int64(b)])
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= distance
    ]
    fingerprints_df = make_df(
        spark,
        "fingerprint long",
        [(to_signed_int64(fingerprint),) for fingerprint in set(fingerprints)],
    )
    assert collect_sorted_rows(
        find_hamming_pairs(fingerprints_df, distance, max_pair_leaves)
    ) == sort_rows(expected_pairs)


def test_deduplicates_edge_cases_and_transitive_near_duplicates(large_scale_spark):
    words = generate_text(1500, "chain").split()
    rows = EDGE_CASE_ROWS + make_documents(
        [
            "one",
            "two  WORDS",
            "Two\nwords",
            *(" ".join(words[start:]) for start in range(60)),
        ]
    )
    groups = list(reference_duplicate_groups(rows))
    assert any(
        (a ^ b).bit_count() > 2
        for members, _ in groups
        for (_, a), (_, b) in combinations(members, 2)
    )

    expected = [
        (doc_id, to_signed_int64(fingerprint), min_doc_id)
        for members, min_doc_id in groups
        for doc_id, fingerprint in members
    ]
    assert collect_sorted_rows(
        near_duplicate_groups(make_corpus_df(large_scale_spark, rows))
    ) == sort_rows(expected)
    deduplicated_rows = collect_sorted_rows(
        drop_near_duplicates(make_corpus_df(large_scale_spark, rows))
    )
    assert [row[:1] for row in deduplicated_rows] == sort_rows(
        (min_doc_id,) for _, min_doc_id in groups
    )
    assert set(deduplicated_rows) <= set(rows)


def test_heavily_duplicated_document_does_not_skew_partitions(large_scale_spark):
    rows = make_documents(
        generate_text(30, "copied" if i % 2 else i) for i in range(600)
    )
    with configured(large_scale_spark, {"spark.sql.adaptive.enabled": "false"}):
        groups_df = near_duplicate_groups(
            make_corpus_df(large_scale_spark, rows).repartition(8, "doc_id")
        )
        partition_assignments = collect_sorted_rows(
            groups_df.select("component_id", F.spark_partition_id())
        )
    duplicates_per_partition = Counter(
        partition_id
        for component_id, partition_id in partition_assignments
        if component_id == 1
    )
    assert (
        duplicates_per_partition.total() == 300
        and max(duplicates_per_partition.values()) < 200
    )


def test_empty_corpus(spark):
    assert collect_sorted_rows(near_duplicate_groups(make_corpus_df(spark, []))) == []


def test_query_matches_reference(spark, medium_shop):
    groups = reference_duplicate_groups(read_parquet_rows(medium_shop))
    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for members, min_doc_id in groups
        for doc_id, fingerprint in members
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, medium_shop)) == sorted(
        expected
    )
