"""Spark session setup tuned for these jobs. The settings do not affect query results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_START_UP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording Python call sites makes every column expression several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and batches repeat the same stages; these settings let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

# Defaults that apply unless overridden by the caller or the cluster configuration.
RECOMMENDED_SETTINGS = {
    # Shuffled ids compress to a few bytes per row, so Spark's 1 MB minimum partition size would leave cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Sketches are grouped by category and week. At the default of 128 groups per task, Spark would fall back to
    # sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # The streaming reports keep a counter per user or product, and that state may not fit in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    app_name: str = "tallycart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one passed to spark-submit is used."""
    settings = {**_START_UP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    submitted_conf = spark.sparkContext.getConf()
    for name, value in RECOMMENDED_SETTINGS.items():
        if name not in settings and not submitted_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
