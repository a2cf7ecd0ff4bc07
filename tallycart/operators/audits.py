"""Data quality checks to run before relying on the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.measures import (
    MONEY_TOTAL_TYPE,
    sum_revenue,
    coalesce_zero,
    safe_divide,
    row_count,
    sum_columns,
)
from tallycart.operators.conversion import build_funnel_events, aggregate_funnel
from tallycart.operators.facts import (
    PURCHASE,
    USER_PRODUCT_KEY,
    get_latest_transactions,
    has_activity_type,
    all_not_null,
    drop_incomplete_events,
)
from tallycart.plans.joins import lookup_join
from tallycart.plans.ordered import with_row_number
from tallycart.storage.scratch import materialize


def profile_load_quality(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count nulls, late-arriving rows and duplicate ids in each daily load of both fact tables.

    An id counts as new in the first load that contains it; every other row with that id is a duplicate. A row is late
    if its load date is after its event date.
    """
    return _profile_loads(
        activity, "user_activity", "log_id", "activity_ts"
    ).unionByName(
        _profile_loads(
            transactions, "shop_transactions", "transaction_id", "transaction_ts"
        )
    )


def audit_catalog_coverage(
    activity: DataFrame, transactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Return products that reports drop or misclassify, one row per product and ``finding``, with the affected totals.

    A product is ``unlisted`` if it has no catalogue entry and ``unsold`` if it has no purchases. ``split_category``
    means it was sold under multiple categories, and ``category_mismatch`` under a category other than its listed one.
    """
    sale_category = F.when(F.col("purchases") > 0, F.col("category"))
    product_stats = (
        aggregate_funnel(build_funnel_events(activity, transactions))
        .filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(
            *sum_columns("interactions", "purchases"),
            sum_revenue("total_revenue"),
            F.min(sale_category).alias("lowest"),
            F.max(sale_category).alias("highest"),
        )
    )
    listed_category = F.col("category")
    min_category = F.col("lowest")
    max_category = F.col("highest")
    findings = F.array(
        F.when(listed_category.isNull(), "unlisted"),
        F.when(min_category.isNull(), "unsold"),
        F.when(min_category != max_category, "split_category"),
        F.when(
            (min_category != listed_category) | (max_category != listed_category),
            "category_mismatch",
        ),
    )
    return (
        product_stats.join(
            products.select("product_id", "category"), "product_id", "full"
        )
        .select(
            "product_id",
            F.explode(findings).alias("finding"),
            *(
                coalesce_zero(measure).alias(measure)
                for measure in ("interactions", "purchases", "total_revenue")
            ),
        )
        .filter(all_not_null("finding"))
    )


def reconcile_purchase_log(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each user, product and date whose purchase count differs between the activity log and transactions.

    ``logged`` counts distinct purchase events in the log; ``booked`` counts the latest version of each transaction.
    """
    logged = (
        drop_incomplete_events(activity, "activity_ts")
        .filter(has_activity_type(PURCHASE))
        .select(
            *USER_PRODUCT_KEY, F.to_date("activity_ts").alias("purchase_date"), "log_id"
        )
        .distinct()
    )
    booked = drop_incomplete_events(
        get_latest_transactions(transactions), "transaction_ts"
    ).select(
        *USER_PRODUCT_KEY,
        F.to_date("transaction_ts").alias("purchase_date"),
        "transaction_id",
    )
    status = F.when(F.col("booked") == 0, "log_only").when(
        F.col("logged") == 0, "transaction_only"
    )
    return (
        logged.unionByName(booked, allowMissingColumns=True)
        .groupBy(*USER_PRODUCT_KEY, "purchase_date")
        .agg(
            F.count("log_id").alias("logged"), F.count("transaction_id").alias("booked")
        )
        .filter("logged <> booked")
        .withColumn("status", status.otherwise("count_differs"))
    )


def compute_list_price_gap(transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare the latest version of each transaction with the ``list_price`` effective on its sale date.

    ``list_value`` is quantity times list price, and ``price_gap`` is ``list_value`` minus revenue, so discounts are
    positive. Each is null if any of its inputs is missing.
    """
    # A product's price history has at most one entry per calendar day.
    price_history = (
        catalog.groupBy("product_id", "load_day")
        .agg(F.max_by("price", "entry_no").alias("price"))
        .groupBy("product_id")
        .agg(F.collect_list(F.struct("load_day", "price")).alias("prices"))
    )
    sales = get_latest_transactions(transactions).select(
        "transaction_id",
        "product_id",
        "quantity",
        "revenue",
        F.to_date("transaction_ts").alias("sale_date"),
    )
    effective_entry = F.array_max(
        F.filter("prices", lambda entry: entry["load_day"] <= F.col("sale_date"))
    )
    list_value = F.col("quantity") * F.col("list_price")
    return (
        lookup_join(sales, price_history, ["product_id"], "left")
        .withColumn("list_price", effective_entry["price"])
        .select(
            "transaction_id",
            "product_id",
            "revenue",
            "list_price",
            list_value.cast(MONEY_TOTAL_TYPE).alias("list_value"),
            (list_value - F.col("revenue")).cast(MONEY_TOTAL_TYPE).alias("price_gap"),
        )
    )


def find_revenue_outliers(transactions: DataFrame, factor: int = 10) -> DataFrame:
    """Return transactions whose revenue exceeds ``factor`` times the median of their product's positive revenues.

    Uses the latest version of each transaction. The median is exact, taking the lower middle value for even counts.
    """
    sales = materialize(
        get_latest_transactions(transactions)
        .filter("product_id IS NOT NULL AND revenue > 0")
        .select("transaction_id", "product_id", "quantity", "revenue")
    )
    # A product can have outliers only if its maximum revenue exceeds factor times its minimum.
    median_positions = (
        sales.groupBy("product_id")
        .agg(
            F.ceil(F.count("*") / 2).alias("position"),
            (F.max("revenue") > factor * F.min("revenue")).alias("wide"),
        )
        .filter("wide")
    )
    medians = (
        with_row_number(
            sales, ["product_id"], ["revenue", "transaction_id"], "position"
        )
        .join(median_positions, ["product_id", "position"], "left_semi")
        .select("product_id", F.col("revenue").alias("median_revenue"))
    )
    return (
        lookup_join(sales, medians, ["product_id"])
        .filter(F.col("revenue") > factor * F.col("median_revenue"))
        .select(
            *sales.columns,
            "median_revenue",
            safe_divide("revenue", "median_revenue").alias("ratio"),
        )
    )


def _profile_loads(
    df: DataFrame, source: str, id_col: str, timestamp_col: str
) -> DataFrame:
    delay_days = F.datediff("load_day", F.to_date(timestamp_col))
    metrics = {
        "null_users": F.count_if(F.isnull("user_id")),
        "null_products": F.count_if(F.isnull("product_id")),
        "null_times": F.count_if(F.isnull(timestamp_col)),
        "late_rows": F.count_if(delay_days > 0),
        "max_delay_days": F.max(delay_days),
    }
    load_stats = df.groupBy("load_day").agg(
        row_count("n_rows"), *(expr.alias(name) for name, expr in metrics.items())
    )
    first_seen = df.groupBy(id_col).agg(F.min("load_day").alias("load_day"))
    new_id_counts = first_seen.groupBy("load_day").agg(row_count("new_ids"))
    return load_stats.join(new_id_counts, "load_day", "left").select(
        F.lit(source).alias("source"),
        "load_day",
        "n_rows",
        coalesce_zero("new_ids").alias("new_ids"),
        (F.col("n_rows") - coalesce_zero("new_ids")).alias("repeated_rows"),
        *metrics,
    )
