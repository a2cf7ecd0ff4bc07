"""Tests for skew handling: results match the standard operations, and hot keys are spread across partitions."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallycart.operators import bundles, queries
from tallycart.operators.baskets import find_shared_baskets
from tallycart.plans.joins import make_hot_keys_provider, lookup_join
from tallycart.plans.ordered import (
    LastNonNullBefore,
    SumBefore,
    scan_in_slices,
    scan_whole_groups,
    with_row_number,
)
from tallycart.plans.pairs import JoinSide, tiled_join
from tallycart.plans.ranking import top_k, top_k_per_group
from tallycart.plans.skew import find_hot_keys
from tests.support import configured, make_df, with_read_counter, collect_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_df(spark):
    """Build a DataFrame split into equal thirds: key 0, a null key, and 100 other keys."""
    return spark.range(0, 3000, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 100 + 1 END AS key"
    )


def get_max_partition_share(df):
    partition_sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_hot_keys_include_null_key(spark, large_scale_spark):
    skewed_df = make_skewed_df(large_scale_spark)
    hot_keys = find_hot_keys(skewed_df, ["key"])
    assert collect_sorted_rows(hot_keys.only(skewed_df).groupBy("key").count()) == [
        (0, 1000),
        (None, 1000),
    ]
    assert find_hot_keys(hot_keys.without(skewed_df), ["key"]) is None
    assert find_hot_keys(make_skewed_df(spark), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(large_scale_spark, how):
    skewed_df = make_skewed_df(large_scale_spark)
    lookup_df = large_scale_spark.range(50).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        lookup_join(skewed_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


def test_lookup_join_spreads_duplicate_rows_across_partitions(large_scale_spark):
    skewed_df = make_skewed_df(large_scale_spark).drop("id")
    lookup_df = large_scale_spark.range(50).toDF("key")
    with configured(large_scale_spark, NO_COALESCE_CONF):
        assert get_max_partition_share(skewed_df.join(lookup_df, "key", "left")) > 1 / 3
        assert (
            get_max_partition_share(lookup_join(skewed_df, lookup_df, ["key"], "left"))
            < 1 / 8
        )


def test_nested_lookup_joins_evaluate_inputs_once(large_scale_spark):
    skewed_df, skewed_rows_read = with_read_counter(make_skewed_df(large_scale_spark))
    lookup_df, lookup_rows_read = with_read_counter(
        large_scale_spark.range(50).toDF("key")
    )
    joined_df = lookup_join(skewed_df.distinct(), lookup_df.distinct(), ["key"], "left")
    assert (
        lookup_join(
            joined_df, large_scale_spark.range(50).toDF("key"), ["key"], "left"
        ).count()
        == 3000
    )
    assert (skewed_rows_read.value, lookup_rows_read.value) == (3000, 50)


def test_hot_keys_provider_caches_result(large_scale_spark):
    skewed_df = make_skewed_df(large_scale_spark)
    lookup_df = large_scale_spark.range(1).toDF("key")
    provider = make_hot_keys_provider(skewed_df, ["key"])
    assert [
        lookup_join(skewed_df, lookup_df, ["key"], hot_keys=provider).count()
        for _ in range(2)
    ] == [1000, 1000]
    assert (provider.cache_info().misses, provider.cache_info().hits) == (1, 1)


def test_itemset_extension_scans_each_level_once(large_scale_spark, monkeypatch):
    scans = []
    original_extend_sets = bundles._extend_sets

    def spy_extend_sets(level_df, frequent):
        instrumented_df, rows_read = with_read_counter(level_df)
        scans.append((rows_read, level_df.count()))
        return original_extend_sets(instrumented_df, frequent)

    monkeypatch.setattr(bundles, "_extend_sets", spy_extend_sets)
    transactions_df = large_scale_spark.range(12).selectExpr(
        "id % 3 AS user_id",
        "id DIV 3 AS product_id",
        "TIMESTAMP_NTZ '2024-01-01 09:00:00' AS transaction_ts",
    )
    assert bundles.find_frequent_itemsets(transactions_df).count() == 6 + 4 + 1
    assert [rows_read.value / row_count for rows_read, row_count in scans] == [1, 1]


def test_row_numbering_splits_hot_key_across_partitions(large_scale_spark):
    with configured(large_scale_spark, NO_COALESCE_CONF):
        numbered_df = with_row_number(
            make_skewed_df(large_scale_spark), ["key"], ["id"], "position"
        )
        assert get_max_partition_share(numbered_df) < 1 / 3
    assert collect_sorted_rows(numbered_df.filter("key IS NULL")) == [
        (3 * n + 2, None, n + 1) for n in range(1000)
    ]


@pytest.mark.parametrize("group_by", [[], ["key"]])
def test_scan_carries_state_across_slice_boundaries(spark, group_by):
    sparse_col = F.when(F.col("id") % 1100 == 0, F.col("id"))
    aggregates = {
        "rows": SumBefore(F.lit(1)),
        "total": SumBefore(sparse_col),
        "last": LastNonNullBefore(sparse_col),
    }
    with configured(spark, NO_COALESCE_CONF):
        sliced_df = scan_in_slices(
            make_skewed_df(spark), group_by, [F.desc("id")], **aggregates
        )
    assert collect_sorted_rows(sliced_df) == collect_sorted_rows(
        scan_whole_groups(make_skewed_df(spark), group_by, [F.desc("id")], **aggregates)
    )


def test_tiled_join_returns_each_match_once(spark):
    left_df = spark.range(40).selectExpr(
        "id AS a", "id DIV 35 AS key", "IF(id < 35, 35, 5) AS n_a", "18 AS n_b"
    )
    right_df = left_df.filter("a % 2 = 0").withColumnRenamed("a", "b")
    with configured(spark, NO_COALESCE_CONF):
        joined_df = tiled_join(
            JoinSide(left_df, "a", "n_a"),
            JoinSide(right_df, "b", "n_b"),
            ["key"],
            tile_side=4,
        )
        assert get_max_partition_share(joined_df) < 1 / 3
    assert collect_sorted_rows(joined_df.select("a", "b")) == collect_sorted_rows(
        left_df.join(right_df, "key").select("a", "b")
    )


def test_top_k_breaks_ties_by_lowest_id_with_nulls_last(spark):
    scores_df = make_df(
        spark,
        "id long, score long, team int",
        [(None, 5, 0), (9, 5, 0), (2, 5, 0), (1, 4, 0), (7, 6, 1)],
    )
    assert collect_sorted_rows(
        top_k(scores_df, "score", "id", 4, "rank").select("rank", "id")
    ) == [(1, 7), (2, 2), (3, 9), (4, None)]
    per_team_df = top_k_per_group(scores_df, ["team"], "score", "id", 2, "rank").select(
        "team", "rank", "id"
    )
    assert collect_sorted_rows(per_team_df) == [(0, 1, 2), (0, 2, 9), (1, 1, 7)]
    with pytest.raises(ValueError, match="at least 1"):
        top_k(scores_df, "score", "id", 0, "rank")


class TestBulkOrders:
    @staticmethod
    def listed_pairs(spark, baskets, **options):
        items = [
            (user, date(2024, 1, 1), product)
            for user, basket in enumerate(baskets)
            for product in basket
        ]
        shared_df = find_shared_baskets(
            make_df(spark, "user_id long, day date, product_id long", items), **options
        )
        return Counter(
            tuple(sorted(pair))
            for pair in collect_sorted_rows(shared_df.select("rare_id", "common_id"))
        )

    def test_repeated_pair_counts_are_exact(self, large_scale_spark):
        rng = random.Random(1)
        baskets = [
            {0, *rng.sample(range(150), size)}
            for size in [1, 2, 2, 3, 5, 8, 20, 20, 60] * 3
        ]
        baskets += [set(range(140, 170))] * 4
        expected = Counter(
            pair for basket in baskets for pair in combinations(sorted(basket), 2)
        )
        pair_counts = self.listed_pairs(large_scale_spark, baskets, ordinary_basket=4)
        assert {pair: n for pair, n in pair_counts.items() if n > 1} == {
            pair: n for pair, n in expected.items() if n > 1
        }

    def test_bulk_order_avoids_full_pair_expansion(self, spark):
        bulk_order = range(3000)
        small_baskets = [(product, -1 - product % 1000) for product in bulk_order]
        pair_counts = self.listed_pairs(spark, [bulk_order, (5, 6), *small_baskets])
        assert pair_counts[5, 6] == 2
        assert pair_counts.total() == len(small_baskets) + 2


class TestReportPlans:
    def test_engagement_ranking_prunes_columns_and_avoids_global_sort(
        self, spark, small_shop, capsys
    ):
        plan = get_query_plan(queries.top_engaged_users(spark, small_shop), capsys)
        assert "ReadSchema: struct<user_id:bigint>" in plan
        assert "TakeOrderedAndProject" in plan

    def test_conversion_avoids_joins_and_pushes_down_filter(
        self, spark, small_shop, capsys
    ):
        plan = get_query_plan(queries.category_conversion(spark, small_shop), capsys)
        assert "Join" not in plan
        assert "PushedFilters: [IsNotNull(revenue)]" in plan

    def test_top_products_are_pruned_before_shuffle(
        self, large_scale_spark, small_shop, capsys
    ):
        plan = get_query_plan(
            queries.top_products_per_category(large_scale_spark, small_shop), capsys
        )
        assert "row_number(), 3, Partial" in plan
        assert "Broadcast" not in plan
