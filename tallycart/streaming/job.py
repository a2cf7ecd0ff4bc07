"""Write a stream to a store with exactly-once micro-batch commits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallycart.errors import JobError
from tallycart.storage.store import MergeFunction, TableStore


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its output mode, and the ``merge`` function that applies each micro-batch to a store."""

    stream: DataFrame
    output_mode: str
    merge: MergeFunction

    def start(self, store_path: str, every: str | None = None) -> StreamingQuery:
        """Start or resume the job with trigger interval ``every``. If omitted, process the available data and stop.

        The checkpoint is kept inside the store so that the two cannot be separated by accident.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            store = TableStore(batch_df.sparkSession, store_path)
            last_batch_id = store.snapshot().progress
            if last_batch_id == batch_id:
                # The job stopped after the store committed but before Spark did. Only Spark's state needs updating.
                batch_df.write.format("noop").mode("append").save()
                return
            if batch_id != (0 if last_batch_id is None else last_batch_id + 1):
                raise JobError(
                    f"{store_path} holds batch {last_batch_id}, but its checkpoint offers batch {batch_id}"
                )
            with store.change(progress=batch_id) as txn:
                self.merge(txn, batch_df)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{store_path}/checkpoint")
            .foreachBatch(commit_batch)
            .trigger(**trigger)
            .start()
        )

    def run(self, store_path: str, every: str | None = None) -> None:
        """Start the job and block until it terminates."""
        self.start(store_path, every).awaitTermination()
