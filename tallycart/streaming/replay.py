"""Rebuild a streaming output table by replaying unmodified historical data through its job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.sources.lines import restore_files, stream_lines
from tallycart.sources.tables import build_file_stream_reader
from tallycart.storage.store import Snapshot, TableStore
from tallycart.streaming.job import StreamJob


@dataclass(frozen=True)
class TableFeed:
    """A table replayed as Parquet files in ``load_day`` order."""

    rows: DataFrame

    def instalments(self, num_batches: int) -> list[DataFrame]:
        load_day = F.col("load_day")
        min_day, max_day = self.rows.agg(F.min(load_day), F.max(load_day)).first()
        if min_day is None:
            return [self.rows] * num_batches
        num_days = (max_day - min_day).days + 1
        boundaries = [
            min_day + timedelta(days=num_days * i // num_batches)
            for i in range(num_batches + 1)
        ]
        return [
            self.rows.filter((load_day >= start) & (load_day < end))
            for start, end in pairwise(boundaries)
        ]

    def deliver(self, batch_df: DataFrame, landing_dir: str) -> None:
        batch_df.write.mode("append").parquet(landing_dir)

    def stream(self, landing_dir: str) -> DataFrame:
        return (
            build_file_stream_reader(self.rows.sparkSession)
            .schema(self.rows.schema)
            .parquet(landing_dir)
        )


@dataclass(frozen=True)
class FileFeed:
    """A line archive replayed as complete text files, in no particular order."""

    rows: DataFrame

    def instalments(self, num_batches: int) -> list[DataFrame]:
        return [
            self.rows.filter(F.pmod(F.hash("file_name"), num_batches) == i)
            for i in range(num_batches)
        ]

    def deliver(self, batch_df: DataFrame, landing_dir: str) -> None:
        restore_files(batch_df, landing_dir, keep_order=False)

    def stream(self, landing_dir: str) -> DataFrame:
        return stream_lines(self.rows.sparkSession, landing_dir, in_parts=True)


Feed = TableFeed | FileFeed


def replay(
    job_factory: Callable[..., StreamJob],
    feeds: Sequence[Feed],
    work_dir: str,
    num_batches: int = 2,
) -> Snapshot:
    """Replay the feeds in batches and return the final snapshot. ``job_factory`` takes one stream per feed.

    The job stops after each batch and resumes from its checkpoint for the next, like a scheduled job.
    """
    feeds_by_dir = {f"{work_dir}/inbox-{i}": feed for i, feed in enumerate(feeds)}
    store = TableStore(feeds[0].rows.sparkSession, f"{work_dir}/store")
    for batch_dfs in zip(
        *(feed.instalments(num_batches) for feed in feeds), strict=True
    ):
        for (landing_dir, feed), batch_df in zip(
            feeds_by_dir.items(), batch_dfs, strict=True
        ):
            feed.deliver(batch_df, landing_dir)
        job_factory(
            *(feed.stream(landing_dir) for landing_dir, feed in feeds_by_dir.items())
        ).run(store.folder)
    return store.snapshot()
