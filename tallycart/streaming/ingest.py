"""Streams that fill tables with clean rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.clock import week_start
from tallycart.functions.measures import sum_revenue
from tallycart.plans.joins import anti_join_rows, ensure_materialized
from tallycart.sources.admission import ACCEPTED, REVENUE_RULE
from tallycart.sources.csv_files import TRANSACTIONS_LAYOUT, parse_lines
from tallycart.storage.scratch import materialize
from tallycart.storage.store import StoreTransaction, Snapshot, Table
from tallycart.streaming.job import StreamJob

INGESTED_TRANSACTIONS = Table(
    "transactions",
    "file_name string, transaction_id string, user_id string, category string, product_id string, quantity int, "
    "revenue decimal(18,2), transaction_ts timestamp_ntz",
)
QUARANTINE = Table("quarantine", "file_name string, line string, reject_reason string")
# Records without a time are filed by ranges of their id, which take turns over a fixed number of partitions.
_UNTIMED_PARTITIONS, _UNTIMED_RANGE_BITS = 64, 24
ACTIVITY_RECORDS = Table(
    "activity_records",
    "log_id bigint, user_id bigint, activity_type string, product_id bigint, activity_ts timestamp_ntz",
    partition=lambda: F.coalesce(
        week_start("activity_ts").cast("string"),
        F.format_string(
            "untimed-%d",
            F.pmod(F.shiftright("log_id", _UNTIMED_RANGE_BITS), _UNTIMED_PARTITIONS),
        ),
    ),
)
_DEDUP_KEY = ("log_id", "user_id", "activity_type", "product_id", "activity_ts")


def transaction_file_ingest(lines: DataFrame) -> StreamJob:
    """Append transaction lines with a valid amount to ``INGESTED`` and the others to ``QUARANTINE``, in one commit."""

    def append(change: StoreTransaction, batch: DataFrame) -> None:
        judged = (
            parse_lines(batch, TRANSACTIONS_LAYOUT)
            .filter("NOT is_header")
            .withColumn("outcome", REVENUE_RULE.outcome())
        )
        is_admitted = F.col("outcome") == ACCEPTED
        judged = materialize(
            judged.withColumn("line", F.when(~is_admitted, F.col("line")))
        )
        change.append(INGESTED_TRANSACTIONS, judged.filter(is_admitted))
        change.append(
            QUARANTINE,
            judged.filter(~is_admitted).withColumnRenamed("outcome", "reject_reason"),
        )

    return StreamJob(lines, "append", append)


def summarize_ingestion(stored: Snapshot) -> DataFrame:
    """Per ingested file: admitted and quarantined lines, admitted lines without a time, and the admitted revenue."""
    lines = stored.read(INGESTED_TRANSACTIONS).unionByName(
        stored.read(QUARANTINE), allowMissingColumns=True
    )
    is_admitted = F.isnull("reject_reason")
    return lines.groupBy("file_name").agg(
        F.count_if(is_admitted).alias("admitted"),
        F.count_if(~is_admitted).alias("quarantined"),
        F.count_if(is_admitted & F.isnull("transaction_ts")).alias("untimed"),
        sum_revenue(),
    )


def activity_dedup(activity: DataFrame) -> StreamJob:
    """Append each record to ``ACTIVITY_RECORDS`` once, however long after its first copy another one comes.

    Copies agree in everything but their load day, nulls included. They therefore agree in their time, and a batch is
    compared only with the stored records of its own ids in the weeks that it falls into. ``dropDuplicates`` would keep
    a second copy of the whole table as state.
    """

    def append_new(change: StoreTransaction, batch: DataFrame) -> None:
        weeks, id_range = change.search_area(ACTIVITY_RECORDS, batch, "log_id")
        # Once written, the matches have a known size. If they are few, the batch is not shuffled to meet them.
        before = ensure_materialized(
            change.read_matching(ACTIVITY_RECORDS, batch, ["log_id"], weeks, id_range)
        )
        change.append(ACTIVITY_RECORDS, anti_join_rows(batch.distinct(), before))

    return StreamJob(activity.select(*_DEDUP_KEY), "append", append_new)
