"""Erase long-inactive users while preserving all revenue.

The job takes full snapshots of both fact tables, so that files arriving mid-run cannot affect the audit, applies the
erasure to those snapshots and publishes the result. The snapshots are deleted before publishing, so no version of the
job's files references an expired user. The input directory is never modified; its owner is responsible for deleting it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.functions.measures import sum_revenue, row_count
from tallycart.operators.facts import all_not_null
from tallycart.plans.joins import lookup_join
from tallycart.sources import tables
from tallycart.storage.files import is_published, publishing
from tallycart.storage.scratch import materialize, temporary_results

AUDIT_FOLDER = "erasure_audit"

# Maps each fact table to its reader and event timestamp column.
_FACT_TABLES = {
    "user_activity": (tables.activity, "activity_ts"),
    "shop_transactions": (tables.transactions, "transaction_ts"),
}
_LOAD_KEY = ["source", "load_day"]


@dataclass(frozen=True)
class ErasureResult:
    """The data directory containing the tables after erasure, and an ``audit`` of the changes per load."""

    folder: str
    audit: DataFrame


def erase_inactive_users(
    spark: SparkSession, data_dir: str, output: str, cutoff: date
) -> ErasureResult:
    """Copy the fact tables, dropping activity and anonymizing transactions of users last seen before ``cutoff``.

    Rows with a null timestamp fall back to their load day. The job is idempotent: rerunning it after an interruption
    gives the same result, and published output is left unchanged.
    """
    if not is_published(spark, output):
        with publishing(spark, output) as staging_dir, temporary_results():
            snapshots = {
                name: materialize(reader(spark, data_dir))
                for name, (reader, _) in _FACT_TABLES.items()
            }
            expired_users = materialize(find_expired_users(snapshots, cutoff))
            activity, transactions = snapshots.values()
            retained_activity = lookup_join(
                activity, expired_users, ["user_id"], "left_anti"
            )
            flagged_transactions = lookup_join(
                transactions,
                expired_users.withColumn("expired", F.lit(True)),
                ["user_id"],
                "left",
            )
            anonymized_transactions = flagged_transactions.withColumn(
                "user_id", F.when(F.isnull("expired"), F.col("user_id"))
            )
            for (name, before), after in zip(
                snapshots.items(),
                (retained_activity, anonymized_transactions),
                strict=True,
            ):
                after.select(*before.columns).write.parquet(
                    f"{staging_dir}/{name}.parquet"
                )
            output_tables = {
                name: reader(spark, staging_dir)
                for name, (reader, _) in _FACT_TABLES.items()
            }
            _audit(_union_facts(snapshots), _union_facts(output_tables)).write.parquet(
                f"{staging_dir}/{AUDIT_FOLDER}"
            )
    return ErasureResult(output, spark.read.parquet(f"{output}/{AUDIT_FOLDER}"))


def find_expired_users(facts: dict[str, DataFrame], cutoff: date) -> DataFrame:
    """Return the users whose latest row across both fact tables is before ``cutoff``."""
    last_seen = (
        _union_facts(facts)
        .filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(F.max("day").alias("last_day"))
    )
    return last_seen.filter(F.col("last_day") < cutoff).select("user_id")


def _union_facts(facts: dict[str, DataFrame]) -> DataFrame:
    activity, transactions = (
        facts[name].withColumns(
            {
                "source": F.lit(name),
                "day": F.coalesce(F.to_date(timestamp_col), "load_day"),
            }
        )
        for name, (_, timestamp_col) in _FACT_TABLES.items()
    )
    return activity.unionByName(transactions, allowMissingColumns=True)


def _audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the input and output tables per load. A row counts as erased if it was deleted or anonymized."""
    before_stats = before.groupBy(*_LOAD_KEY).agg(
        row_count("rows_before"), F.count("user_id").alias("named_before")
    )
    after_stats = after.groupBy(*_LOAD_KEY).agg(
        row_count("rows_after"),
        F.count_if(F.isnull("user_id")).alias("anonymous_after"),
        F.count_distinct("user_id").alias("users_after"),
        sum_revenue().alias("revenue_after"),
    )
    erased_count = (
        F.col("named_before") - F.col("rows_after") + F.col("anonymous_after")
    )
    joined = before_stats.join(after_stats, _LOAD_KEY, "left").fillna(0)
    return joined.select(
        *_LOAD_KEY,
        "rows_before",
        erased_count.alias("rows_erased"),
        *after_stats.columns[len(_LOAD_KEY) :],
    )
