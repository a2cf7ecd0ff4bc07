"""Tests for the models: accuracy on a time-based holdout, data leakage, and edge cases."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallycart.definitions import load_sql_definition
from tallycart.functions.clock import day_start
from tallycart.graph.communities import detect_browsing_communities
from tallycart.models import (
    categories,
    churn,
    demand,
    embeddings,
    propensity,
    queries,
    recommendations,
    segments,
    value,
)
from tallycart.operators.navigation import count_co_views
from tallycart.operators.queries import latest_products
from tallycart.sources.tables import activity, transactions
from tests.support import (
    assert_same_rows,
    make_df,
    sort_rows,
    collect_sorted_rows,
    execute_sql,
)

ODD_SHOP_CUTOFF = date(2024, 4, 1)


def compute_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def filter_before_cutoff(df, timestamp_col):
    return df.where(F.col(timestamp_col) < day_start(ODD_SHOP_CUTOFF))


def group_products_by_user(df):
    products_by_user = defaultdict(set)
    for user, product in collect_sorted_rows(
        df.select("user_id", "product_id").dropna()
    ):
        products_by_user[user].add(product)
    return products_by_user


class TestRecommendations:
    def test_outperforms_popularity_baseline(self, spark, medium_shop):
        activity_df = activity(spark, medium_shop)
        is_past = F.col("activity_ts") < day_start(date(2024, 4, 17))
        train = group_products_by_user(activity_df.where(is_past))
        holdout = group_products_by_user(activity_df.where(~is_past))
        user_counts = Counter(
            product for products in train.values() for product in products
        )
        popular_products = sorted(
            user_counts, key=lambda product: (-user_counts[product], product)
        )
        baseline_hits = sum(
            len(
                holdout[user].intersection(
                    [product for product in popular_products if product not in seen][
                        :10
                    ]
                )
            )
            for user, seen in train.items()
        )
        recommended = collect_sorted_rows(
            queries.product_recommendations(spark, medium_shop)
        )
        assert (
            sum(product in holdout[user] for user, _, product, _ in recommended)
            > baseline_hits
        )

    def test_returns_top_k_unseen_products_per_user_without_leakage(
        self, large_scale_spark, odd_shop
    ):
        activity_df = activity(large_scale_spark, odd_shop)
        train = group_products_by_user(filter_before_cutoff(activity_df, "activity_ts"))
        recommended = collect_sorted_rows(
            recommendations.recommend_products(activity_df, ODD_SHOP_CUTOFF, k=3)
        )
        for user, seen in train.items():
            candidates = set().union(*train.values()) - seen
            user_rows = [row for row in recommended if row[0] == user]
            assert [row[1] for row in user_rows] == [1, 2, 3][: len(candidates)]
            assert len({row[2] for row in user_rows} & candidates) == len(user_rows)
            assert user_rows == sorted(user_rows, key=lambda row: -row[3])
        history_result_df = recommendations.recommend_products(
            filter_before_cutoff(activity_df, "activity_ts"), ODD_SHOP_CUTOFF, k=3
        )
        assert collect_sorted_rows(history_result_df) == recommended

    def test_top_k_matches_brute_force_scoring(self, spark, small_shop):
        history_df = filter_before_cutoff(activity(spark, small_shop), "activity_ts")
        communities = dict(
            collect_sorted_rows(detect_browsing_communities(count_co_views(history_df)))
        )
        views = collect_sorted_rows(history_df.select("user_id", "product_id").dropna())
        seen = group_products_by_user(history_df)
        popularity = Counter(
            product for products in seen.values() for product in products
        )
        community_popularity = Counter(
            communities.setdefault(product, product)
            for product in popularity.elements()
        )
        user_community_views = Counter(
            (user, communities[product]) for user, product in views
        )
        user_views = Counter(user for user, _ in views)

        def compute_score(user, product):
            affinity_weight = (
                user_community_views[user, communities[product]]
                / user_views[user]
                / community_popularity[communities[product]]
            )
            global_weight = (1 - recommendations.LOYALTY) / popularity.total()
            return popularity[product] * (
                recommendations.LOYALTY * affinity_weight + global_weight
            )

        scores_by_user = {
            user: sorted(
                (
                    compute_score(user, product)
                    for product in popularity.keys() - seen[user]
                ),
                reverse=True,
            )
            for user in seen
        }
        expected = [
            (user, *ranked)
            for user, scores in scores_by_user.items()
            for ranked in enumerate(scores[:3], 1)
        ]
        recommended_df = recommendations.recommend_products(
            history_df, ODD_SHOP_CUTOFF, k=3
        )
        assert_same_rows(
            collect_sorted_rows(recommended_df.drop("product_id")), expected
        )

    def test_hub_product_does_not_merge_unit_weight_communities(self, spark):
        triangles = [
            (base_id + a, base_id + b, 1)
            for base_id in (10, 20, 30)
            for a, b in [(0, 1), (1, 2), (0, 2)]
        ]
        edges = triangles + [
            (0, base_id + offset, 1) for base_id in (10, 20, 30) for offset in range(3)
        ]
        edges += [(b, a, weight) for a, b, weight in edges]
        symmetric_edges_df = make_df(
            spark, "product_id long, neighbour_id long, moves long", edges
        )
        communities = dict(
            collect_sorted_rows(
                detect_browsing_communities(symmetric_edges_df).where("product_id > 0")
            )
        )
        assert (
            len(set(communities.values()))
            == len(
                {
                    (product // 10, community)
                    for product, community in communities.items()
                }
            )
            == 3
        )


class TestCustomerValue:
    def test_ranks_buyers_better_than_past_revenue_baseline(self, spark, medium_shop):
        buyers_pdf = (
            queries.customer_value_forecast(spark, medium_shop).toPandas().astype(float)
        )
        rank_correlation = buyers_pdf.rank().corr().actual
        assert rank_correlation.forecast > rank_correlation.past_revenue
        assert 0.5 < buyers_pdf.forecast.sum() / buyers_pdf.actual.sum() < 2

    def test_forecast_ignores_post_cutoff_data(self, spark, odd_shop):
        transactions_df = transactions(spark, odd_shop)
        activity_df = activity(spark, odd_shop)
        full_result_df = value.forecast_customer_value(
            transactions_df, activity_df, ODD_SHOP_CUTOFF
        )
        history_dfs = filter_before_cutoff(
            transactions_df, "transaction_ts"
        ), filter_before_cutoff(activity_df, "activity_ts")
        history_result_df = value.forecast_customer_value(*history_dfs, ODD_SHOP_CUTOFF)
        assert_same_rows(
            collect_sorted_rows(history_result_df.drop("actual")),
            collect_sorted_rows(full_result_df.drop("actual")),
        )
        assert all(
            0 <= forecast < float("inf")
            for *_, forecast in collect_sorted_rows(full_result_df)
        )

    def test_windows_span_four_weeks_before_and_after_cutoff(self, spark, empty_shop):
        boundaries = [
            datetime(2024, 4, 1) + timedelta(days=days, seconds=offset)
            for days in (-28, 0, 28)
            for offset in (-1, 0)
        ]
        sales = [
            (1, Decimal(2**n), ts) for n, ts in enumerate([*boundaries, None])
        ] + [(2, Decimal(1), boundaries[3])]
        sales = make_df(
            spark,
            "user_id long, revenue decimal(18,2), transaction_ts timestamp_ntz",
            sales,
        )
        buyers_df = value.forecast_customer_value(
            sales, activity(spark, empty_shop), ODD_SHOP_CUTOFF
        )
        assert collect_sorted_rows(buyers_df.drop("forecast")) == [
            (1, 1 + 2 + 4, 2 + 4, 8 + 16)
        ]


class TestCartPropensity:
    def test_separates_purchased_from_abandoned_carts(self, spark, medium_shop):
        carts_pdf = queries.cart_purchase_propensity(spark, medium_shop).toPandas()
        assert compute_auc(carts_pdf.bought, carts_pdf.probability) >= 0.6
        assert carts_pdf.probability.mean() == pytest.approx(
            carts_pdf.bought.mean(), abs=0.08
        )

    def test_labels_match_sql_and_probabilities_ignore_post_cutoff_purchases(
        self, spark, odd_shop
    ):
        activity_df = activity(spark, odd_shop)
        transactions_df = transactions(spark, odd_shop)
        full_result_df = propensity.predict_cart_purchase_propensity(
            activity_df, transactions_df, ODD_SHOP_CUTOFF
        )
        outcomes = execute_sql(
            load_sql_definition("cart_outcomes"), odd_shop
        ).fetchall()
        expected = [
            (*row[:3], row[3] is not None)
            for row in outcomes
            if row[2].date() >= ODD_SHOP_CUTOFF
        ]
        assert collect_sorted_rows(full_result_df.drop("probability")) == sort_rows(
            expected
        )
        history_result_df = propensity.predict_cart_purchase_propensity(
            activity_df,
            filter_before_cutoff(transactions_df, "transaction_ts"),
            ODD_SHOP_CUTOFF,
        )
        assert_same_rows(
            collect_sorted_rows(history_result_df.drop("bought")),
            collect_sorted_rows(full_result_df.drop("bought")),
        )


class TestChurn:
    def test_separates_churned_from_retained_users(self, spark, medium_shop):
        users_pdf = queries.user_churn_risk(spark, medium_shop).toPandas()
        assert compute_auc(users_pdf.churned, users_pdf.risk) >= 0.78
        assert users_pdf.risk.mean() == pytest.approx(users_pdf.churned.mean(), abs=0.1)

    def test_risk_ignores_post_cutoff_activity(self, spark, small_shop):
        activity_df = activity(spark, small_shop)
        full_result_df = churn.user_churn_risk(activity_df, ODD_SHOP_CUTOFF)
        history_result_df = churn.user_churn_risk(
            filter_before_cutoff(activity_df, "activity_ts"), ODD_SHOP_CUTOFF
        )
        assert_same_rows(
            collect_sorted_rows(history_result_df.drop("churned")),
            collect_sorted_rows(full_result_df.drop("churned")),
        )

    def test_inactivity_window_spans_four_weeks_from_cutoff(self, spark):
        start = datetime(2024, 4, 1)
        end = datetime(2024, 4, 29)
        one_second = timedelta(seconds=1)
        boundary_visits = [
            (1, start),
            (2, end - one_second),
            (3, end),
            (4, None),
            (5, start),
            (None, start - one_second),
        ]
        visits = [
            *boundary_visits,
            *((user, start - one_second) for user in range(1, 5)),
        ]
        users_df = churn.user_churn_risk(
            make_df(spark, "user_id long, activity_ts timestamp_ntz", visits),
            ODD_SHOP_CUTOFF,
        )
        assert collect_sorted_rows(users_df) == [
            (user, start - one_second, user > 2, 0.5) for user in range(1, 5)
        ]


class TestSegments:
    def test_clusters_are_compact_and_users_map_to_nearest_centroid(
        self, spark, medium_shop
    ):
        users_pdf = queries.user_segments(spark, medium_shop).toPandas()
        log_features = np.log1p(
            users_pdf[list(segments.FEATURE_COLUMNS)].astype(float).clip(lower=0)
        )
        scaled_features = (log_features - log_features.mean()) / log_features.std(
            ddof=0
        )
        centroids = scaled_features.groupby(users_pdf.segment).mean()
        distances = (
            (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2)
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        assert (distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
        assert (
            distances[users_pdf.index, users_pdf.segment].sum()
            <= 0.25 * (scaled_features.to_numpy() ** 2).sum()
        )

    def test_features_match_user_profiles(self, spark, odd_shop):
        profiles_sql = f"SELECT user_id, {', '.join(segments.FEATURE_COLUMNS)} FROM ({load_sql_definition('user_profiles')})"
        users_df = queries.user_segments(spark, odd_shop).drop("segment")
        assert collect_sorted_rows(users_df) == sort_rows(
            execute_sql(profiles_sql, odd_shop).fetchall()
        )

    @pytest.mark.parametrize("kinds", [1, 3, 5])
    def test_assigns_one_segment_per_distinct_profile_on_imbalanced_data(
        self, spark, empty_shop, kinds
    ):
        visits = [*range(500), *(user for user in range(kinds) for _ in range(user))]
        users_df = segments.segment_users(
            make_df(spark, "user_id long", zip(visits)), transactions(spark, empty_shop)
        )
        assert collect_sorted_rows(
            users_df.select("interactions", "segment").distinct()
        ) == [(n + 1, n) for n in range(kinds)]


class TestDemand:
    def test_outperforms_mean_and_seasonal_naive_baselines(self, spark, medium_shop):
        cutoff = datetime(2024, 4, 17)
        week = timedelta(weeks=1)
        sales = collect_sorted_rows(
            transactions(spark, medium_shop).select("category", "transaction_ts")
        )
        hourly_sales = Counter(
            (category or "", ts.replace(minute=0, second=0))
            for category, ts in sales
            if ts
        )
        recent_sales = Counter(
            category
            for category, hour in hourly_sales.elements()
            if cutoff - 8 * week <= hour < cutoff
        )

        forecasts = collect_sorted_rows(
            queries.hourly_demand_forecast(spark, medium_shop)
        )
        assert len(forecasts) == 336 * len(
            {category for category, hour in hourly_sales if hour < cutoff}
        )
        assert all(
            actual == hourly_sales[category, hour]
            for category, hour, actual, _ in forecasts
        )
        squared_error = sum(
            (forecast - actual) ** 2 for *_, actual, forecast in forecasts
        )
        assert squared_error < sum(
            (recent_sales[category] / (56 * 24) - actual) ** 2
            for category, _, actual, _ in forecasts
        )
        assert squared_error <= sum(
            (hourly_sales[category, cutoff - week + (hour - cutoff) % week] - actual)
            ** 2
            for category, hour, actual, _ in forecasts
        )

    def test_forecast_ignores_post_cutoff_purchases(self, spark, odd_shop):
        transactions_df = transactions(spark, odd_shop)
        full_result, history_result = (
            collect_sorted_rows(
                demand.forecast_hourly_demand(df, ODD_SHOP_CUTOFF).drop("actual")
            )
            for df in (
                transactions_df,
                filter_before_cutoff(transactions_df, "transaction_ts"),
            )
        )
        assert history_result == full_result
        assert all(0 <= forecast < float("inf") for *_, forecast in full_result)


class TestCategories:
    def test_predictions_match_most_listed_categories(self, spark, medium_shop):
        products_pdf = (
            queries.infer_product_category(spark, medium_shop)
            .where("users >= 5")
            .toPandas()
        )
        listed_pdf = products_pdf.dropna(subset="listed_category")
        assert products_pdf.predicted_category.notna().mean() >= 0.95
        assert (
            listed_pdf.predicted_category == listed_pdf.listed_category
        ).mean() >= 0.8

    def test_own_label_does_not_leak_into_prediction(self, large_scale_spark, odd_shop):
        activity_df = activity(large_scale_spark, odd_shop)
        unique_category = F.col("product_id").cast("string")
        catalog_df = latest_products(large_scale_spark, odd_shop).withColumn(
            "category", unique_category
        )
        predictions = collect_sorted_rows(
            categories.infer_product_category(activity_df, catalog_df)
        )
        user_counts = Counter(
            product
            for seen in group_products_by_user(activity_df).values()
            for product in seen
        )
        assert [row[:2] for row in predictions] == sorted(user_counts.items())
        assert all(
            predicted not in (None, str(product))
            for product, *_, predicted in predictions
        )


class TestEmbeddings:
    def test_nearest_neighbours_mostly_share_category(self, spark, medium_shop):
        embeddings_df = queries.product_embeddings(spark, medium_shop)
        products_pdf = embeddings_df.join(
            latest_products(spark, medium_shop), "product_id", "left"
        ).toPandas()
        matrix = np.stack(products_pdf.embedding)
        nearest_indices = (matrix @ matrix.T - 2 * np.eye(len(matrix))).argmax(axis=1)
        assert (
            products_pdf.category.to_numpy()
            == products_pdf.category.to_numpy()[nearest_indices]
        ).mean() >= 0.8

        similar_df = embeddings.find_similar_products(
            embeddings_df, int(products_pdf.product_id[0]), k=3
        )
        assert collect_sorted_rows(similar_df)[0][:2] == (
            1,
            products_pdf.product_id[nearest_indices[0]],
        )
        assert embeddings.find_similar_products(embeddings_df, -1).isEmpty()

    def test_every_product_has_unit_vector_even_without_transitions(
        self, spark, odd_shop
    ):
        activity_df = activity(spark, odd_shop).unionByName(
            make_df(spark, "product_id long", [(99,)]), allowMissingColumns=True
        )
        vectors = dict(embeddings.product_embeddings(activity_df).collect())
        assert sorted(vectors) == [
            product
            for (product,) in collect_sorted_rows(
                activity_df.select("product_id").dropna().distinct()
            )
        ]
        assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(
            1, abs=1e-5
        )
