"""Many-to-many joins of candidates that the caller has already pruned."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycart.session import get_shuffle_partitions

TILE_SIZE = 500


@dataclass(frozen=True)
class JoinSide:
    """One input of ``tiled_join``.

    ``member`` names the column that identifies a row within a join key. ``size`` names a column holding an upper bound
    on the key's row count, which must be present in both inputs.
    """

    rows: DataFrame
    member: str
    size: str


def tiled_join(
    left: JoinSide, right: JoinSide, key: Sequence[str], tile_side: int = TILE_SIZE
) -> DataFrame:
    """Inner join on ``key``, salting both sides to spread a large group's matches across tasks in square tiles.

    Groups with at most ``tile_side`` rows on each side are joined without replication.
    """

    def count_buckets(side: JoinSide) -> Column:
        return F.ceil(F.col(side.size) / tile_side).cast("int")

    def assign_bucket(side: JoinSide) -> Column:
        return F.pmod(F.hash(side.member), count_buckets(side))

    def explode_buckets(side: JoinSide) -> Column:
        return F.explode(F.sequence(F.lit(0), count_buckets(side) - 1))

    salted_left = left.rows.withColumn("_row", assign_bucket(left)).withColumn(
        "_column", explode_buckets(right)
    )
    salted_right = right.rows.withColumn("_column", assign_bucket(right)).withColumn(
        "_row", explode_buckets(left)
    )
    # Set the partition count explicitly: Spark would size tasks by their input, a poor predictor of join output.
    tile_key = [*key, "_row", "_column"]
    num_tasks = get_shuffle_partitions(salted_left.sparkSession)
    salted_right = salted_right.drop(left.size, right.size).repartition(
        num_tasks, *tile_key
    )
    return (
        salted_left.repartition(num_tasks, *tile_key)
        .join(salted_right.hint("shuffle_merge"), tile_key)
        .drop("_row", "_column")
    )
