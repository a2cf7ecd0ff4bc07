"""Test source mixing targets against exact rational arithmetic, and check the properties of dependent rounding."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from tallycart.llm import queries
from tallycart.llm.mixing import mix_sources, plan_mixture
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    make_document,
    spaced_words,
    read_parquet_rows,
)
from tests.support import make_df, collect_sorted_rows


def reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sources, cycle([3, 1, 2]))), {}
    while True:
        budget_per_weight = (
            Fraction(3, 2) * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped = {
            source: 2 * source_sizes[source]
            for source in weights
            if budget_per_weight * weights[source] > 2 * source_sizes[source]
        }
        if not capped:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        targets, weights = targets | capped, {
            source: weights[source] for source in weights.keys() - capped.keys()
        }


def assert_meets_targets(plan, rows):
    sizes_by_source = defaultdict(list)
    for _, text, _, source, _ in rows:
        sizes_by_source[source].append(len(spaced_words(text)))
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (r[0], len(spaced_words(r[1]))) for r in rows
    )
    for source, target in reference_targets(
        {source: sum(sizes) for source, sizes in sizes_by_source.items()}
    ).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (sum(sizes_by_source[source]), pytest.approx(target))
            for row in source_rows
        )
        assert all(
            (
                abs(row.copies - target / row.source_size) < 1
                if row.size
                else not row.copies
            )
            for row in source_rows
        )
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= max(sizes_by_source[source]) / 2 + 1e-6
        )


def make_random_documents(count):
    rng = random.Random(count)
    sources = ["hot"] * 7 + ["B", "a", "～", "\U0001f600", None]
    return [
        make_document(n, "w " * rng.choice([1, 2, 30]), source=rng.choice(sources))
        for n in range(count)
    ]


def test_query_meets_source_targets(spark, medium_shop):
    plan = queries.source_mixture(spark, medium_shop).collect()
    assert_meets_targets(plan, read_parquet_rows(medium_shop))
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in plan)


def test_samples_edge_case_rows_according_to_plan(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *make_random_documents(50),
        make_document(99, None, source="wordless"),
    ]
    plan = plan_mixture(make_corpus_df(spark, rows), **queries.MIXTURE).collect()
    assert_meets_targets(plan, rows)
    mixed_rows = collect_sorted_rows(
        mix_sources(make_corpus_df(spark, rows), **queries.MIXTURE)
    )
    assert Counter(row[0] for row in mixed_rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    assert set(mixed_rows) <= set(rows)


def test_deep_rounding_tree_has_no_size_bias_and_is_order_independent(
    large_scale_spark,
):
    rows = make_random_documents(6000)
    plans = [
        plan_mixture(
            make_corpus_df(large_scale_spark, ordered_rows),
            **queries.MIXTURE,
            fan_in=16
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    ]
    assert Counter(plans[0]) == Counter(plans[1])
    assert_meets_targets(plans[0], rows)
    for size in (1, 30):
        hot_rows = [row for row in plans[0] if (row.source, row.size) == ("hot", size)]
        sampling_rate = hot_rows[0].target / hot_rows[0].source_size
        assert 0.1 < sampling_rate % 1 < 0.9
        assert sum(row.copies for row in hot_rows) / len(hot_rows) == pytest.approx(
            sampling_rate, abs=0.06
        )


def test_accepts_weights_as_dataframe(spark):
    rows = [
        make_document(n, "w", source=["a", None, "unlisted"][n % 3]) for n in range(120)
    ]
    weights_df = make_df(
        spark, "source string, weight double", [("a", 0.25), (None, 0.75)]
    )
    plan_df = plan_mixture(make_corpus_df(spark, rows), weights_df, total_share=0.5)
    assert collect_sorted_rows(plan_df.groupBy("source").sum("copies")) == [
        ("a", 15),
        ("unlisted", 0),
        (None, 45),
    ]


def test_handles_empty_corpus(spark):
    assert collect_sorted_rows(plan_mixture(make_corpus_df(spark, []), [1])) == []
