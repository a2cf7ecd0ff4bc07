"""Tests for the iterative graph algorithms, checked against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from tallycart.graph import families
from tallycart.graph.browsing import product_pagerank, purchase_path_probability
from tallycart.graph.components import connected_components
from tallycart.graph.propagation import propagate
from tallycart.sources.tables import ACTIVITY_SCHEMA, activity
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def get_step_transitions(rows, activity_types):
    """Yield each distinct step as (type, product), paired with the user's next step if it occurs within 30 minutes."""
    distinct_steps = {
        (user, ts, log_id, product, step_type)
        for log_id, user, step_type, product, ts, _ in rows
        if step_type in activity_types
    }
    steps = sorted(step for step in distinct_steps if None not in step)
    for (user, ts, _, product, step_type), next_step in zip(
        steps, [*steps[1:], None], strict=True
    ):
        same_session = (
            next_step
            and next_step[0] == user
            and next_step[1] - ts <= timedelta(minutes=30)
        )
        yield (step_type, product), (
            (next_step[4], next_step[3]) if same_session else (None, None)
        )


def plain_pagerank(rows, iterations):
    views = list(get_step_transitions(rows, {"Browse"}))
    products = {product for (_, product), _ in views}
    edges = [(src, dst) for (_, src), (_, dst) in views if dst not in (None, src)]
    out_degree = Counter(src for src, _ in edges)
    scores = dict.fromkeys(products, 1 / len(products))
    for _ in range(iterations):
        dangling_mass = sum(
            score for product, score in scores.items() if not out_degree[product]
        )
        contributions = dict.fromkeys(products, dangling_mass / len(products))
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            product: 0.15 / len(products) + 0.85 * contributions[product]
            for product in products
        }
    return [(product, out_degree[product], score) for product, score in scores.items()]


def plain_purchase_chances(rows, iterations):
    transitions = defaultdict(list)
    for (step_type, product), next_step in get_step_transitions(
        rows, {"Browse", "Purchase"}
    ):
        if step_type == "Browse":
            transitions[product].append(next_step)
    history = [dict.fromkeys(transitions, 0.0)]
    for _ in range(iterations):
        previous = history[-1]
        history.append(
            {
                product: sum(
                    previous[dst] if step_type == "Browse" else step_type == "Purchase"
                    for step_type, dst in next_steps
                )
                / len(next_steps)
                for product, next_steps in transitions.items()
            }
        )
    return [
        (product, len(transitions[product]), history[1][product], history[-1][product])
        for product in transitions
    ]


SCORING_CASES = [
    (product_pagerank, plain_pagerank),
    (purchase_path_probability, plain_purchase_chances),
]


@pytest.mark.parametrize(("score", "plain"), SCORING_CASES)
def test_scores_match_reference(spark, small_shop, score, plain):
    activity_df = activity(spark, small_shop)
    assert_same_rows(
        collect_sorted_rows(score(activity_df)),
        plain(collect_sorted_rows(activity_df), 20),
    )


@pytest.mark.parametrize(("score", "plain"), SCORING_CASES)
def test_scores_match_reference_with_hubs_and_dangling_nodes(
    large_scale_spark, odd_shop, score, plain
):
    noon = datetime(2024, 5, 1, 12)
    dangling_rows = [
        (1, 90, "Browse", 10, noon),
        (2, 90, "Browse", 77, noon),
        (3, 91, "Browse", 78, noon),
    ]
    dangling_df = make_df(
        large_scale_spark,
        ACTIVITY_SCHEMA,
        [(*row, date(2024, 5, 1)) for row in dangling_rows],
    )
    activity_df = activity(large_scale_spark, odd_shop).union(dangling_df)
    assert_same_rows(
        collect_sorted_rows(score(activity_df, iterations=7)),
        plain(collect_sorted_rows(activity_df), 7),
    )


def test_purchase_is_attributed_to_preceding_views(spark):
    path = [("Browse", 1), ("Browse", 2), ("Purchase", 9), ("Browse", 3)]
    rows = [
        (n, 5, *step, datetime(2024, 1, 1, 9, n), date(2024, 1, 1))
        for n, step in enumerate(path)
    ]
    probabilities_df = purchase_path_probability(
        make_df(spark, ACTIVITY_SCHEMA, rows), iterations=3
    )
    assert collect_sorted_rows(probabilities_df) == [
        (1, 1, 0.0, 1.0),
        (2, 1, 1.0, 1.0),
        (3, 1, 0.0, 0.0),
    ]


def test_connected_components_with_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((200, leaf) for leaf in range(201, 260)),
        (260, 260),
    ]
    components_df = connected_components(
        spark.range(262).toDF("node"), make_df(spark, "a long, b long", edges)
    )
    members = defaultdict(list)
    for node, component in collect_sorted_rows(components_df):
        members[component].append(node)
    assert sorted(members.values()) == [
        list(range(200)),
        list(range(200, 260)),
        [260],
        [261],
    ]


def test_pagerank_handles_int64_boundary_ids(spark):
    ids = [-(2**63), 1 - 2**63, 2**63 - 1]
    rows = [
        (n, 5, "Browse", product, datetime(2024, 1, 1, 9, n), date(2024, 1, 1))
        for n, product in enumerate(ids)
    ]
    scores_df = product_pagerank(make_df(spark, ACTIVITY_SCHEMA, rows), iterations=2)
    assert_same_rows(collect_sorted_rows(scores_df), plain_pagerank(rows, 2))


def test_propagate_cleans_up_intermediate_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "tallycart.storage.scratch.shared_folder", lambda _: str(tmp_path)
    )
    nodes_df = make_df(spark, "node long, base double, value double", [(1, 1.0, 0.0)])
    self_loop_df = make_df(
        spark, "source long, target long, weight double", [(1, 1, 1.0)]
    )
    assert collect_sorted_rows(propagate(nodes_df, self_loop_df, steps=6)) == [(1, 6.0)]
    assert len(list(tmp_path.iterdir())) == 1


def test_identical_bulk_orders_form_one_family_without_pair_expansion(
    spark, monkeypatch
):
    input_counts = []
    original_repeated_pairs = families.repeated_pairs

    def spy_repeated_pairs(items_df, min_percent):
        input_counts.append(items_df.count())
        return original_repeated_pairs(items_df, min_percent)

    monkeypatch.setattr(families, "repeated_pairs", spy_repeated_pairs)
    orders_df = spark.range(10_000).selectExpr(
        "id % 2 AS user_id",
        "id DIV 2 AS product_id",
        "TIMESTAMP_NTZ '2024-01-01 09:00:00' AS transaction_ts",
    )
    assert collect_sorted_rows(families.product_families(orders_df)) == [
        (product, 0, 5000) for product in range(5000)
    ]
    assert input_counts == [2]
