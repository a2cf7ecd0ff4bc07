"""Tests that rows per task stay bounded and results are unchanged when the input outgrows the shuffle partitions."""

import pytest
from pyspark.sql import functions as F

from tallycart.plans import ordered
from tallycart.plans.skew import (
    MIN_HOT_ROWS_SETTING,
    TASK_ROWS_SETTING,
    measure_key_skew,
)
from tallycart.queries import QUERIES
from tests.support import assert_same_rows, configured, collect_sorted_rows

TASK_ROWS = 250
FEW_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "2"}
SMALL_TASKS_CONF = FEW_PARTITIONS_CONF | {
    TASK_ROWS_SETTING: str(TASK_ROWS),
    MIN_HOT_ROWS_SETTING: "10",
}
SCANNING_QUERIES = [
    "last_touch_attribution",
    "purchase_path_probability",
    "user_peak_rates",
    "user_sessions",
    "category_step_funnel",
    "infer_product_category",
    "product_embeddings",
    "product_pagerank",
    "next_viewed_products",
]


@pytest.fixture(scope="module")
def busy_shop(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("busy-shop")
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-01 09:00:00' + id * INTERVAL 1 SECOND"
    load_day_expr = "DATE '2024-01-01' AS load_day"
    amount_expr = "CAST(5 AS decimal(18,2))"
    common_exprs = [
        "id % 500 AS user_id",
        "pmod(xxhash64(id), 12) AS product_id",
        load_day_expr,
    ]
    activity_type_expr = "CASE id % 7 WHEN 0 THEN 'AddToCart' WHEN 1 THEN 'Purchase' ELSE 'Browse' END AS activity_type"
    transaction_exprs = [
        "id AS transaction_id",
        "'toys' AS category",
        "1 AS quantity",
        f"{amount_expr} AS revenue",
    ]
    catalog_exprs = [
        "id AS entry_no",
        "id AS product_id",
        "'toy' AS product_name",
        "string(id % 3) AS category",
    ]
    tables = {
        "user_activity": spark.range(6000).selectExpr(
            "id AS log_id",
            activity_type_expr,
            f"{timestamp_expr} AS activity_ts",
            *common_exprs,
        ),
        "shop_transactions": spark.range(0, 6000, 9).selectExpr(
            *transaction_exprs, f"{timestamp_expr} AS transaction_ts", *common_exprs
        ),
        "product_catalog": spark.range(12).selectExpr(
            *catalog_exprs, f"{amount_expr} AS price", load_day_expr
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def track_scan_task_sizes(monkeypatch):
    """Patch scan_whole_groups and return a list that records the row count of each scan's largest task."""
    task_sizes = []
    original_scan = ordered.scan_whole_groups

    def spy(df, *args, **kwargs):
        partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
        task_sizes.append(
            max(partition_ids.value_counts().field("counts").to_pylist(), default=0)
        )
        return original_scan(df, *args, **kwargs)

    monkeypatch.setattr(ordered, "scan_whole_groups", spy)
    return task_sizes


def collect_flattened_rows(df):
    """Collect sorted rows, flattening array columns into individual values."""
    return [
        [
            element
            for value in row
            for element in (value if type(value) is list else [value])
        ]
        for row in collect_sorted_rows(df)
    ]


@pytest.mark.parametrize("name", SCANNING_QUERIES)
def test_large_input_is_scanned_in_bounded_tasks(spark, busy_shop, monkeypatch, name):
    with configured(spark, FEW_PARTITIONS_CONF):
        expected = collect_flattened_rows(QUERIES[name](spark, busy_shop))
    task_sizes = track_scan_task_sizes(monkeypatch)
    with configured(spark, SMALL_TASKS_CONF):
        assert_same_rows(
            collect_flattened_rows(QUERIES[name](spark, busy_shop)), expected
        )
    # Allow headroom: hash partitioning is uneven, and a query may emit two rows per input row.
    assert 0 < max(task_sizes) <= 4 * TASK_ROWS


def test_key_exceeding_task_size_is_split_despite_small_share_of_rows(
    spark, monkeypatch
):
    df = spark.range(8000).selectExpr("id", "IF(id < 1500, 0, id) AS key")
    task_sizes = track_scan_task_sizes(monkeypatch)
    with configured(spark, SMALL_TASKS_CONF):
        skew_stats = measure_key_skew(df, ["key"])
        numbered_rows = collect_sorted_rows(
            ordered.with_row_number(df, ["key"], ["id"], "position")
        )
    assert (skew_stats.ordinary_rows, skew_stats.hot_rows) == (6500, 1500)
    assert numbered_rows == [
        (n, 0, n + 1) if n < 1500 else (n, n, 1) for n in range(8000)
    ]
    assert max(task_sizes) <= 2 * TASK_ROWS
