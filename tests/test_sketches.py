"""Tests comparing sketch estimates with exact results, using edge cases and enough rows to saturate the sketches."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tallycart.operators.catalog import get_latest_products
from tallycart.sketches import audiences, distributions
from tallycart.sketches import similar_users as similarity
from tallycart.sketches.similar_users import find_similar_users
from tallycart.sources import tables
from tests.support import assert_same_rows, collect_sorted_rows

# Generates IDs with a long-tailed distribution: a few dominate and most are rare.
_LONG_TAIL_EXPR = "CAST(pow(1e6, pmod(xxhash64(id, {seed}), 100000) / 1e5) AS BIGINT)"


@pytest.fixture(scope="module")
def activity(spark, odd_shop):
    synthetic_df = spark.range(0, 200_000, 1, 5).selectExpr(
        _LONG_TAIL_EXPR.format(seed=1) + " AS user_id",
        _LONG_TAIL_EXPR.format(seed=2) + " AS product_id",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_dt_interval(id % 14) AS activity_ts",
    )
    return synthetic_df.union(
        tables.activity(spark, odd_shop).select(*synthetic_df.columns)
    )


@pytest.fixture(scope="module")
def transactions(spark, odd_shop):
    synthetic_df = spark.range(0, 200_000, 1, 5).selectExpr(
        "pmod(xxhash64(id), 150000) AS user_id",
        "CAST(id % 3 AS STRING) AS category",
        f"CAST({_LONG_TAIL_EXPR.format(seed=3)} / 100 - 5 AS DECIMAL(18,2)) AS revenue",
    )
    return synthetic_df.union(
        tables.transactions(spark, odd_shop).select(*synthetic_df.columns)
    )


def test_category_reach(spark, odd_shop, activity):
    products_df = get_latest_products(tables.catalog_entries(spark, odd_shop))
    category_by_product = dict(
        collect_sorted_rows(products_df.select("product_id", "category"))
    )
    visitors = defaultdict(list)
    for user, product, ts in collect_sorted_rows(
        activity.dropna(subset=["user_id", "activity_ts"])
    ):
        for period in ("all", str(ts.date() - timedelta(days=ts.weekday()))):
            visitors[category_by_product.get(product, ""), period].append(user)

    estimates = collect_sorted_rows(
        audiences.estimate_category_reach(
            audiences.build_weekly_reach_sketches(activity, products_df)
        )
    )
    assert [row[:2] for row in estimates] == sorted(visitors)
    for category, period, interactions, estimated_users in estimates:
        assert interactions == len(visitors[category, period])
        assert estimated_users == pytest.approx(
            len(set(visitors[category, period])), rel=0.05, abs=3
        )


def test_buyer_overlap(transactions):
    buyers = defaultdict(set)
    for user, category, _ in collect_sorted_rows(transactions.dropna(subset="user_id")):
        buyers[category or ""].add(user)

    estimates = collect_sorted_rows(audiences.estimate_buyer_overlap(transactions))
    assert [row[:2] for row in estimates] == list(combinations(sorted(buyers), 2))
    for category_a, category_b, estimated_union, estimated_intersection in estimates:
        exact_union = len(buyers[category_a] | buyers[category_b])
        assert (estimated_union, estimated_intersection) == pytest.approx(
            (exact_union, len(buyers[category_a] & buyers[category_b])),
            abs=max(3, 0.05 * exact_union),
        )
        assert 0 <= estimated_intersection <= estimated_union


def test_revenue_quantiles(transactions):
    revenues = defaultdict(list)
    for revenue, category in collect_sorted_rows(
        transactions.dropna(subset="revenue").select("revenue", "category")
    ):
        revenues[category or ""].append(revenue)

    estimates = collect_sorted_rows(
        distributions.estimate_revenue_quantiles(transactions)
    )
    assert [row[:2] for row in estimates] == [
        (name, pct) for name in sorted(revenues) for pct in (25, 50, 75, 90, 99)
    ]
    for category, pct, purchases, revenue in estimates:
        min_rank = bisect_left(revenues[category], revenue) + 1
        max_rank = bisect_right(revenues[category], revenue)
        tolerance = 0.005 * purchases + 1
        assert purchases == len(revenues[category])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= purchases * pct / 100 <= max_rank + tolerance
        )


@pytest.mark.parametrize("dimension", ["user", "product"])
def test_heavy_hitters(activity, dimension):
    counts = Counter(
        entity
        for (entity,) in collect_sorted_rows(
            activity.select(f"{dimension}_id").dropna()
        )
    )
    total = counts.total()
    reported = {
        row[1]: row[2:]
        for row in collect_sorted_rows(distributions.find_heavy_hitters(activity))
        if row[0] == dimension
    }
    assert (
        set(reported)
        >= {entity for entity, count in counts.items() if count >= 0.002 * total}
        != set()
    )
    for entity, (estimate, reported_total) in reported.items():
        assert (
            0.001 * total
            <= counts[entity]
            <= estimate
            <= counts[entity] + 0.0005 * total
        )
        assert reported_total == total


@pytest.mark.parametrize(("min_percent", "min_products"), [(50, 5), (30, 1), (100, 2)])
def test_similar_users_match_brute_force_jaccard(spark, min_percent, min_products):
    views_df = spark.range(1500).selectExpr(
        "pmod(xxhash64(id), 300) AS user_id",
        "IF(id % 3 = 0, 0, user_id % 7 * 5 + pmod(hash(id), 9)) AS product_id",
    )
    # Add product sets of varying size, up to about 1,000, with Jaccard similarities near the thresholds.
    large_sets_df = spark.range(120).selectExpr(
        "-1 - id AS user_id", "explode(sequence(0, int(9 * pow(1.045, id))))"
    )
    views_df = views_df.union(large_sets_df.filter("pmod(hash(user_id, col), 4) > 0"))
    user_products = defaultdict(set)
    for user, product in collect_sorted_rows(views_df):
        user_products[user].add(product)
    expected = [
        (
            a,
            b,
            len(user_products[a] & user_products[b]),
            len(user_products[a] & user_products[b])
            / len(user_products[a] | user_products[b]),
        )
        for a, b in combinations(
            [
                user
                for user in user_products
                if len(user_products[user]) >= min_products
            ],
            2,
        )
        if 100 * len(user_products[a] & user_products[b])
        >= min_percent * len(user_products[a] | user_products[b])
    ]
    assert expected
    assert_same_rows(
        collect_sorted_rows(find_similar_users(views_df, min_percent, min_products)),
        expected,
    )


def test_prunes_user_pairs_sharing_only_popular_products(spark):
    # An all-pairs comparison of these users would produce five billion rows.
    base_id_expr = "greatest(id, 1)"
    views_df = spark.range(100_000).selectExpr(
        "id AS user_id",
        f"explode(array(-1, -2, -3, 2 * {base_id_expr}, 2 * {base_id_expr} + 1))",
    )
    assert collect_sorted_rows(
        find_similar_users(views_df.withColumnRenamed("col", "product_id"))
    ) == [(0, 1, 5, 1.0)]


def test_candidate_pairs_stay_bounded_for_small_catalog(spark, monkeypatch):
    candidate_counts = []
    original_count_shared = similarity._count_shared

    def spy_count_shared(candidates_df, product_lists_df):
        candidate_counts.append(candidates_df.count())
        return original_count_shared(candidates_df, product_lists_df)

    monkeypatch.setattr(similarity, "_count_shared", spy_count_shared)
    views_df = spark.range(6 * 40_000).selectExpr(
        "id DIV 6 AS user_id", "pmod(xxhash64(id), 1000) AS product_id"
    )
    assert find_similar_users(views_df).count() < 20
    # Using a single prefix product as the join key would produce ten million candidate pairs.
    assert candidate_counts[0] < 200_000
