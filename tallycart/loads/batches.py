"""Apply daily loads to a table store with exactly-once semantics."""

from __future__ import annotations

import logging
import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.errors import LoadConflictError
from tallycart.storage.store import MergeFunction, TableStore

logger = logging.getLogger(__name__)


def apply_loads(
    store: TableStore, loads_df: DataFrame, merge: MergeFunction, batches: int = 1
) -> list[str]:
    """Merge pending load days, oldest first, in up to ``batches`` commits and return the merged days.

    A load consists of all rows with the same ``load_day``. Each commit checkpoints the applied days with their row
    counts and checksums. Reruns are idempotent: they skip applied loads and resume from the first pending batch. If a
    load's rows have changed since it was merged, ``LoadConflictError`` is raised and nothing is merged. Late-arriving
    rows must be delivered under a later load day.
    """
    if batches < 1:
        raise ValueError(f"batches must be at least 1, not {batches}")
    applied = store.snapshot().progress or {}
    incoming = _compute_load_checksums(loads_df)
    for day in sorted(incoming.keys() & applied.keys()):
        if incoming[day] != applied[day]:
            raise LoadConflictError(
                f"the load of {day} has changed since it was merged into {store.folder}: it had "
                f"{applied[day]['rows']} rows and now has {incoming[day]['rows']}; deliver changes under a later day"
            )
    pending_days = sorted(incoming.keys() - applied.keys())
    days_per_batch = max(1, math.ceil(len(pending_days) / batches))
    for start in range(0, len(pending_days), days_per_batch):
        batch_days = pending_days[start : start + days_per_batch]
        applied = applied | {day: incoming[day] for day in batch_days}
        with store.change(progress=applied) as change:
            merge(
                change,
                loads_df.filter(
                    F.col("load_day").isin(
                        [date.fromisoformat(day) for day in batch_days]
                    )
                ),
            )
        logger.info(
            "merged the loads from %s to %s into %s",
            batch_days[0],
            batch_days[-1],
            store.folder,
        )
    return pending_days


def _compute_load_checksums(loads_df: DataFrame) -> dict[str, dict[str, int]]:
    """Return the row count and checksum of each load day. With one row per day, the result is safe to collect."""
    checksum_expr = F.sum(F.hash(*loads_df.columns))
    daily_stats = (
        loads_df.groupBy("load_day").agg(F.count("*"), checksum_expr).collect()
    )
    return {
        day.isoformat(): {"rows": n_rows, "checksum": checksum}
        for day, n_rows, checksum in daily_stats
    }
