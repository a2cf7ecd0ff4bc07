"""The most active products of every sliding period, revised whenever a late row falls into it.

A windowed streaming count without a watermark would keep a state row for every product and period for ever, which is
more rows than the log has. This job adds each batch's counts per step to a table. Counts only rise, so the leaders of a
changed period are among its old leaders and the batch's products, and only these are ranked.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.clock import week_start, weeks_between
from tallycart.functions.measures import row_count, sum_columns
from tallycart.operators.facts import all_not_null
from tallycart.plans.ranking import top_k_per_group
from tallycart.storage.scratch import materialize
from tallycart.storage.store import StoreTransaction, Table, collect_partition_stats
from tallycart.streaming.job import StreamJob

STEP_COUNTS = Table(
    "step_counts",
    "step_start timestamp_ntz, product_id bigint, interactions bigint",
    partition=lambda: week_start("step_start"),
    fold=lambda rows: rows.groupBy("step_start", "product_id").agg(
        *sum_columns("interactions")
    ),
)
TRENDING_PRODUCTS = Table(
    "trending_products",
    "period_start timestamp_ntz, product_rank int, product_id bigint, interactions bigint",
    partition=lambda: week_start("period_start"),
    summary=True,
)


def trending_products(
    activity: DataFrame, k: int = 10, period_hours: int = 24, step_hours: int = 6
) -> StreamJob:
    """Keep the ``k`` most active products of every period in ``TRENDING_PRODUCTS``; the lowest id wins a tie.

    A period of ``period_hours`` starts every ``step_hours``, in step with midnight on 1 January 1970.
    """
    if period_hours % step_hours:
        raise ValueError("a period must be a whole number of steps")
    time = F.col("step_start")
    step = timedelta(hours=step_hours)
    overhang = timedelta(hours=period_hours - step_hours)
    period_starts = F.array(
        *(time - number * step for number in range(period_hours // step_hours))
    )

    def leaders(totals: DataFrame) -> DataFrame:
        return top_k_per_group(
            totals, ["period_start"], "interactions", "product_id", k, "product_rank"
        )

    def publish(change: StoreTransaction, batch: DataFrame) -> None:
        counts = materialize(
            batch.groupBy(time, "product_id").agg(row_count("interactions"))
        )
        steps = counts.select(time).distinct()
        periods = steps.select(F.explode(period_starts).alias("period_start"))
        weeks = collect_partition_stats(
            steps, F.explode(weeks_between(time - overhang, time + overhang))
        )
        totals = (
            counts.unionByName(
                change.read_matching(STEP_COUNTS, counts, ["product_id"], weeks)
            )
            # Shuffled before they are copied into their periods, the counts move only once.
            .repartition("product_id")
            .withColumn("period_start", F.explode(period_starts))
            # The calendar bounds the periods.
            .join(F.broadcast(periods), "period_start", "left_semi")
            .groupBy("period_start", "product_id")
            .agg(*sum_columns("interactions"))
        )
        before = change.read(TRENDING_PRODUCTS, weeks).join(
            periods, "period_start", "left_semi"
        )
        contenders = before.unionByName(leaders(totals)).groupBy(
            "period_start", "product_id"
        )
        ranked = materialize(
            leaders(contenders.agg(F.max("interactions").alias("interactions")))
        )
        change.upsert(TRENDING_PRODUCTS, ranked, ["period_start"])
        change.append(STEP_COUNTS, counts)

    stepped = activity.filter(all_not_null("product_id", "activity_ts")).select(
        F.window("activity_ts", f"{step_hours} hours")["start"].alias("step_start"),
        "product_id",
    )
    return StreamJob(stepped, "append", publish)
