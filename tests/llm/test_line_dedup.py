"""Test line deduplication against a brute-force all-pairs comparison."""

import math
import random
import re
import string
from collections import Counter
from functools import cache
from itertools import pairwise

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallycart.llm import line_dedup, queries
from tallycart.llm.line_dedup import (
    DEFAULT_MATCH_CONFIG,
    LineMatchConfig,
    deduplicate_lines,
)
from tallycart.plans.passes import MIN_PASS_BYTES_SETTING
from tallycart.plans.skew import MIN_HOT_ROWS_SETTING, TASK_ROWS_SETTING
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    find_connected_components,
    make_corpus_df,
    make_documents,
    generate_text,
    read_parquet_rows,
)
from tests.support import configured, make_df, with_read_counter, collect_sorted_rows

SEPARATORS = re.compile(
    rf"[\x00-\x20{re.escape(string.punctuation)}\x7F-\xA0«»\u2000-\u206f]+"
)


def normal(line):
    return SEPARATORS.sub(" ", line.lower()).strip(" ")


@cache
def fingerprint(line):
    hashes = [xxh64_intdigest(word.encode(), 42) for word in set(line.split(" "))]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@cache
def trigrams(line):
    counts = Counter(line[start : start + 3] for start in range(len(line) - 2))
    return {
        f"{trigram}{occurrence}"
        for trigram, count in counts.items()
        for occurrence in range(count)
    }


def lcs_length(a, b):
    """Return the length of the longest common subsequence using Hyyrö's bit-parallel algorithm."""
    char_masks = Counter()
    full_mask = (1 << len(a)) - 1
    for position, character in enumerate(a):
        char_masks[character] |= 1 << position
    row = full_mask
    for character in b:
        matches = row & char_masks[character]
        row = (row + matches | row - matches) & full_mask
    return len(a) - row.bit_count()


def are_similar(a, b):
    """Return whether edit similarity is at least 0.8. Each edit removes at most one common character and three trigrams."""
    max_length = max(len(a), len(b))
    max_edits = max_length // 5
    return (
        abs(len(a) - len(b)) <= max_edits
        and len(trigrams(a) & trigrams(b)) >= max_length - 2 - 3 * max_edits
        and lcs_length(a, b) >= max_length - max_edits
        and duckdb.execute("SELECT levenshtein(?, ?)", remap_to_ascii(a, b)).fetchone()[
            0
        ]
        <= max_edits
    )


def spark_murmur3_hash(data, seed):
    """Compute Spark's Murmur3 hash for each row of a byte matrix."""
    n_bytes, state = data.shape[1], seed
    for block in (
        *data[:, : n_bytes // 4 * 4].copy().view("<u4").T,
        *data[:, n_bytes // 4 * 4 :].astype("u4").T,
    ):
        block = block * 0xCC9E2D51
        state = state ^ (block << 15 | block >> 17) * 0x1B873593
        state = (state << 13 | state >> 19) * 5 + 0xE6546B64
    state = state ^ n_bytes
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor
    return state


@cache
def bands(line):
    seeds = spark_murmur3_hash(np.arange(96, dtype="<u4")[:, None].view("i1"), 42)
    padded = f" {line} ".encode("utf-16be")
    band_keys = set()
    for ngram_size in {
        min(max(length.bit_length() - 1, 4), 8)
        for length in (len(line), math.ceil(len(line) / 0.8))
    }:
        ngrams = np.lib.stride_tricks.sliding_window_view(
            np.frombuffer(padded, "i1"), 2 * ngram_size
        )[::2]
        ngrams = spark_murmur3_hash(ngrams, 42)
        n_partitions = 2 ** max(ngram_size - 5, 0)
        hashes = spark_murmur3_hash(ngrams[:, None].view("i1"), seeds[:, None]).view(
            "i4"
        )
        for band in range(24):
            if (
                partition_mask := ngrams % n_partitions == band // 3 % n_partitions
            ).any():
                band_keys.add(tuple(hashes[band::24, partition_mask].min(axis=1)))
    return band_keys


def are_candidates(a, b, config):
    """Return whether two similar lines share a blocking key and pass the SimHash Hamming distance filter."""
    block_bounds = [64 * block // config.blocks for block in range(config.blocks + 1)]
    differing_bits = fingerprint(a) ^ fingerprint(b)
    return differing_bits.bit_count() <= config.screen_distance and (
        sum(
            differing_bits % (1 << high) >> low > 0
            for low, high in pairwise(block_bounds)
        )
        <= config.max_distance
        or max(len(a), len(b)) <= 14
        or not bands(a).isdisjoint(bands(b))
    )


def reference_line_dedup(rows, config=None):
    """Yield the expected deduplicated rows. Without ``config``, lines are matched on edit similarity alone."""

    def is_match(a, b):
        return are_similar(a, b) and (config is None or are_candidates(a, b, config))

    lines_by_doc = {
        doc_id: text.split("\n") if text else [] for doc_id, text, *_ in sorted(rows)
    }
    normalized_lines = {
        normal(line) for lines in lines_by_doc.values() for line in lines
    } - {""}
    cluster_by_line = {
        member: min(cluster)
        for cluster in find_connected_components(normalized_lines, is_match)
        for member in cluster
    }
    seen_clusters = set()
    for doc_id, lines in lines_by_doc.items():
        removed_indices = []
        for index, line in enumerate(lines):
            if normal(line) and cluster_by_line[normal(line)] in seen_clusters:
                removed_indices.append(index)
            seen_clusters.add(cluster_by_line.get(normal(line)))
        yield doc_id, len(lines), removed_indices, "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )


def remap_to_ascii(*lines):
    """Map each distinct character to an ASCII character, since DuckDB measures edit distance in bytes."""
    translation_table = {
        ord(character): 1 + index for index, character in enumerate(set("".join(lines)))
    }
    return [line.translate(translation_table) for line in lines]


def test_removes_duplicates_differing_in_case_punctuation_or_one_word(spark):
    notice = generate_text(400, "notice")
    texts = [
        f"Home | About\n\n{notice}\nfirst",
        f"second\n---\n  HOME — about!\r\n---\n{notice} extra\n",
        "first\nfirst",
    ]
    assert collect_sorted_rows(
        deduplicate_lines(make_corpus_df(spark, make_documents(texts)[::-1]))
    ) == [
        (0, 4, [], texts[0]),
        (1, 6, [2, 4], "second\n---\n---\n"),
        (2, 2, [0, 1], ""),
    ]


def test_number_masking_deduplicates_lines_differing_only_in_numbers(spark):
    texts = [
        "Page 1 of 9\nPosted 2021-03-04",
        "Posted 1999-12-31\nPage 12 of 340\nPage one of two",
    ]
    deduplicated_df = deduplicate_lines(
        make_corpus_df(spark, make_documents(texts)), LineMatchConfig(mask_numbers=True)
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (0, 2, [], texts[0]),
        (1, 3, [0, 1], "Page one of two"),
    ]


@pytest.mark.parametrize(
    "matching",
    [
        DEFAULT_MATCH_CONFIG,
        LineMatchConfig(blocks=7, max_distance=6, screen_distance=20),
    ],
)
def test_chained_edits_and_shuffled_words_match_all_pairs_reference(
    large_scale_spark, matching
):
    rng = random.Random(1)
    lines = [generate_text(size, size, "de").split() for size in (4, 15, 40, 60)]
    for i in range(240):
        words = list(rng.choice(lines))
        words[rng.randrange(len(words))] = f"w{i}"
        lines.append(rng.sample(words, len(words)) if i % 9 == 0 else words)
    rng.shuffle(lines)
    rows = make_documents(
        "\n".join(map(" ".join, lines[start::40])) for start in range(40)
    )
    expected = list(reference_line_dedup(rows, matching))
    assert (
        collect_sorted_rows(
            deduplicate_lines(make_corpus_df(large_scale_spark, rows), matching)
        )
        == expected
    )
    assert sum(len(removed_indices) for _, _, removed_indices, _ in expected) > 40


def test_near_duplicate_recall_is_high_across_line_lengths(spark):
    # The lines and their near-duplicates are synthetic.
    rng, pairs = random.Random(2), []
    sizes = (5, 10, 30, 100)
    for size in sizes:
        for i in range(60):
            words = normal(generate_text(size, f"{size}-{i}")).split()
            edit_positions = rng.sample(range(size), max(1, size // 10))
            variant = (
                generate_text(1, rng.random()) if position in edit_positions else word
                for position, word in enumerate(words)
            )
            pairs.append((" ".join(words), normal(" ".join(variant))))
    pairs = [
        (line, variant)
        for line, variant in pairs
        if line != variant and are_similar(line, variant)
    ]
    deduplicated_df = deduplicate_lines(
        make_corpus_df(spark, make_documents(map("\n".join, pairs)))
    )
    removed_by_doc = dict(
        collect_sorted_rows(deduplicated_df.select("doc_id", "removed_lines"))
    )
    for size in sizes:
        detected = [
            removed_by_doc[doc_id] == [1]
            for doc_id, (line, _) in enumerate(pairs)
            if len(line.split()) == size
        ]
        assert len(detected) >= 20
        assert sum(detected) >= 0.9 * len(detected)


def test_short_lines_match_all_pairs_reference(spark):
    rng = random.Random(3)
    rows = make_documents(
        "".join(rng.choices("aé漢", k=rng.randint(3, 14))) for _ in range(400)
    )
    expected = list(reference_line_dedup(rows))
    assert (
        collect_sorted_rows(deduplicate_lines(make_corpus_df(spark, rows))) == expected
    )
    assert sum(bool(text) for *_, text in expected) < len({row[1] for row in rows}) - 40


def test_large_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verified = line_dedup._verified

    def verified_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", verified_spy)
    rows = make_documents(
        f"{generate_text(150, 'template')} visitor{i}" for i in range(1000)
    )
    assert (
        deduplicate_lines(make_corpus_df(spark, rows)).filter("text <> ''").count() == 1
    )
    assert sum(pair_counts) < 20 * len(rows)


def test_multi_pass_shuffle_of_keys_and_texts_preserves_all_matches(spark, monkeypatch):
    call_counts = Counter()

    def count_calls(name):
        step = getattr(line_dedup, name)
        monkeypatch.setattr(
            line_dedup, name, lambda *args: call_counts.update([name]) or step(*args)
        )

    step_names = ("_gram_keys", "_in_shared_buckets", "_compared")
    for name in step_names:
        count_calls(name)
    lines = [generate_text(60, seed) for seed in range(40)]
    rows = make_documents(lines + [f"{line} new" for line in lines[:12]])
    with configured(spark, {MIN_PASS_BYTES_SETTING: "1"}):
        result = collect_sorted_rows(deduplicate_lines(make_corpus_df(spark, rows)))
    assert result == list(reference_line_dedup(rows))
    assert sum(len(removed_indices) for _, _, removed_indices, _ in result) == 12
    assert all(call_counts[name] >= 3 for name in step_names)


def test_scans_input_once_for_detection_and_once_for_removal(spark):
    lines = [generate_text(60, seed) for seed in range(10)]
    rows = make_documents(lines + [f"{line} new\nshort" for line in lines[:4]])
    docs_df, rows_read = with_read_counter(make_corpus_df(spark, rows))
    assert collect_sorted_rows(deduplicate_lines(docs_df)) == list(
        reference_line_dedup(rows)
    )
    assert rows_read.value == 2 * len(rows)


def test_skips_pairs_in_same_connected_component(spark):
    members = [(7, 5, 0, node, "", "") for node in (1, 2, 3, 4)]
    members_df = make_df(
        spark,
        "bucket long, members long, a long, b long, line_a string, line_b string",
        members,
    )
    components_df = make_df(
        spark, "node long, component long", [(0, 0), (1, 0), (2, 2), (3, 2)]
    )
    pairs_df = (
        line_dedup._find_unconnected_pairs(members_df, components_df)
        .select("a", "b")
        .distinct()
    )
    assert collect_sorted_rows(pairs_df) == [(1, 2), (1, 3), (1, 4), (2, 4), (3, 4)]


def test_splits_skewed_buckets_without_losing_matches(spark, monkeypatch):
    max_bucket_sizes = []
    original_in_shared_buckets = line_dedup._in_shared_buckets

    def in_shared_buckets_spy(keyed_df, shuffle_pass):
        max_bucket_sizes.append(
            keyed_df.groupBy("bucket").count().agg(F.max("count")).first()[0] or 0
        )
        return original_in_shared_buckets(keyed_df, shuffle_pass)

    monkeypatch.setattr(line_dedup, "_in_shared_buckets", in_shared_buckets_spy)
    rows = make_documents(
        f"{generate_text(150, 'template')} visitor{i}" for i in range(2000)
    )
    with configured(spark, {MIN_HOT_ROWS_SETTING: "2", TASK_ROWS_SETTING: "1"}):
        assert (
            deduplicate_lines(make_corpus_df(spark, rows)).filter("text <> ''").count()
            == 1
        )
    assert max(max_bucket_sizes) < len(rows) / 2


def test_normalizes_single_and_consecutive_separators(spark):
    characters = map(chr, (*range(0x100), *range(0x1FFE, 0x2072)))
    lines = [
        f"{char}a{char}b {char}c{char} d{char}{char}e f{char}" for char in characters
    ]
    cases_df = make_df(
        spark, "line string, expected string", [(line, normal(line)) for line in lines]
    )
    assert (
        collect_sorted_rows(
            cases_df.filter(
                DEFAULT_MATCH_CONFIG.normalized(F.col("line")) != F.col("expected")
            )
        )
        == []
    )


def test_affix_filter_prunes_dissimilar_pairs_without_false_negatives(spark):
    cases = []
    for i in range(30):
        body, affix_a, affix_b = (
            normal(generate_text(size, f"{i}-{size}", "de")) for size in (60, 50, 52)
        )
        for a, b in (
            (f"{affix_a} {body}", f"{affix_b} {body}"),
            (f"{body} {affix_a}", f"{body} {affix_b}"),
        ):
            cases.append((a, b, max(len(a), len(b)) // 5, False))
        for a, b in ((affix_a[:i] + body, body), (body, body + affix_a[:i])):
            cases.append((a, b, i, True))
    result_df = make_df(
        spark, "a string, b string, allowed int, similar boolean", cases
    ).select(
        "similar",
        line_dedup._affixes_within_distance(F.col("a"), F.col("b"), F.col("allowed")),
    )
    outcome_counts = Counter(collect_sorted_rows(result_df))
    assert outcome_counts[True, False] == 0
    assert outcome_counts[False, False] > 30


def test_bounds_are_consistent_with_exact_edit_distance(spark):
    # The lines and their edited variants are synthetic.
    rng, cases = random.Random(4), []
    for seed in range(300):
        line = variant = normal(generate_text(rng.choice((2, 10, 40, 120)), seed, "de"))
        for _ in range(rng.randint(1, 8)):
            start = rng.randint(0, len(variant))
            insertion = rng.choice(("", "漢", " und ", line[:14]))
            variant = (
                normal(
                    variant[:start] + insertion + variant[start + rng.randrange(9) :]
                )
                or "x"
            )
        distance = duckdb.execute(
            "SELECT levenshtein(?, ?)", remap_to_ascii(line, variant)
        ).fetchone()[0]
        cases += [
            (line, variant, distance + slack, slack >= 0)
            for slack in (-1, 0, 100)
            if distance
        ]
    a = F.split("a", " ")
    b = F.split("b", " ")
    max_edits = F.col("allowed")
    result_df = make_df(
        spark, "a string, b string, allowed int, expected boolean", cases
    ).select(
        "expected",
        line_dedup._within_edit_distance(a, b, max_edits),
        line_dedup._edit_distance_upper_bound(a, b) <= max_edits,
    )
    outcome_counts = Counter(collect_sorted_rows(result_df))
    assert set(outcome_counts) <= {
        (False, False, False),
        (True, True, False),
        (True, True, True),
    }
    assert outcome_counts[True, True, True] > 200


def test_deduplicates_long_lines_on_both_sides_of_plan_length_threshold(spark):
    line = " ".join(f"w{i:04d}" for i in range(5_000))
    longer_line = generate_text(40_000, "long")
    texts = [line, f"new {line}", longer_line, f"{longer_line} new"]
    result_df = deduplicate_lines(make_corpus_df(spark, make_documents(texts))).select(
        "doc_id", "removed_lines"
    )
    assert collect_sorted_rows(result_df) == [(0, []), (1, [0]), (2, []), (3, [0])]


def test_handles_edge_case_rows(spark):
    result = collect_sorted_rows(
        deduplicate_lines(make_corpus_df(spark, EDGE_CASE_ROWS))
    )
    assert [row for row in result if row[2]] == [(1007, 1, [0], "")] * 2
    assert {(row[0], row[3]) for row in result if not row[2]} == {
        (row[0], row[1] or "") for row in EDGE_CASE_ROWS
    }
    assert len(result) == len(EDGE_CASE_ROWS)


def test_handles_empty_corpus(spark):
    assert collect_sorted_rows(deduplicate_lines(make_corpus_df(spark, []))) == []


def test_query_matches_all_pairs_reference(spark, small_shop):
    reference_rows = reference_line_dedup(
        read_parquet_rows(small_shop), DEFAULT_MATCH_CONFIG
    )
    expected = [
        (doc_id, n_lines, len(removed_indices), text)
        for doc_id, n_lines, removed_indices, text in reference_rows
    ]
    assert collect_sorted_rows(queries.repeated_lines(spark, small_shop)) == expected

    normalized_lines = {
        normal(line)
        for _, text, *_ in read_parquet_rows(small_shop)
        for line in (text or "").split("\n")
    } - {""}

    def get_removed_lines(deduplicated_rows):
        return normalized_lines - {
            normal(line) for *_, text in deduplicated_rows for line in text.split("\n")
        }

    removable_lines = get_removed_lines(
        reference_line_dedup(read_parquet_rows(small_shop))
    )
    assert get_removed_lines(expected) <= removable_lines
    assert len(get_removed_lines(expected)) >= 0.9 * len(removable_lines) > 0
