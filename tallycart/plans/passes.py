"""Multi-pass execution that limits peak disk usage for steps that shuffle several times their input size."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.storage.scratch import materialize_with_cleanup

# A step that shuffles fewer bytes than this always runs in a single pass.
MIN_PASS_BYTES_SETTING = "spark.tallycart.pass.minBytes"
DEFAULT_MIN_PASS_BYTES = 128 << 20


@dataclass(frozen=True)
class PassBucket:
    """The hash bucket of keys processed by one of ``count`` passes."""

    number: int
    count: int

    def holds(self, *key: str) -> Column:
        # Shuffles use a different hash function, so a bucket's keys are still distributed across all tasks.
        return F.pmod(F.xxhash64(*key), F.lit(self.count)) == self.number


@dataclass(frozen=True)
class PassPlanner:
    """Splits steps into passes that shuffle about ``pass_bytes`` each."""

    spark: SparkSession
    pass_bytes: int

    def run(
        self, shuffle_bytes: int, step: Callable[[PassBucket], DataFrame]
    ) -> DataFrame:
        """Run ``step`` once per bucket and union the results.

        Each pass's shuffle files and scratch tables are deleted before the next pass starts.
        """
        min_bytes = int(
            self.spark.conf.get(MIN_PASS_BYTES_SETTING, str(DEFAULT_MIN_PASS_BYTES))
        )
        num_passes = max(
            1, math.ceil(shuffle_bytes / max(self.pass_bytes, min_bytes, 1))
        )
        results = [
            materialize_with_cleanup(
                self.spark, partial(step, PassBucket(i, num_passes))
            )
            for i in range(num_passes)
        ]
        return reduce(lambda acc, df: acc.unionByName(df), results)
