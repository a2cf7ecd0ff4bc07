"""Exact substring deduplication of a corpus, using a depth-limited radix sort of its suffixes.

Whether a window of ``min_bytes`` repeats depends only on that many leading bytes of its suffix, so suffixes are sorted
only to that depth, most significant digit first. Singleton groups are pruned immediately. The groups that remain at
full depth are exactly the repeated windows.

1. The first digit is the window's *anchor* (minimizer): the substring with the minimum hash among those a third of the
   window's length. Equal windows have equal anchors, just as they have equal prefixes, but anchors are evenly
   distributed and adjacent suffixes usually share one. Suffixes are therefore shuffled in *runs*, one narrow row per
   roughly ``min_bytes / 3`` suffixes, and most runs fall into singleton buckets.
2. Runs with identical bytes, identified by two 64-bit hashes, would stay together through all passes. They are marked
   as repeated and deduplicated before sorting, which prevents skew from heavily duplicated documents.
3. Runs are joined with their bytes, partitioned by bucket and sorted eight bytes per pass. A bucket too large for one
   task uses the rest of the window as a single final digit and is grouped with a distributed aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.llm.batches import (
    TextBuffer,
    changes,
    group_start_mask,
    list_array,
    lengths_to_offsets,
    iter_text_batches,
    align_batches_to_groups,
)
from tallycart.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    deduplicate_by_row_key,
    select_text_columns,
    with_row_key,
)
from tallycart.llm.suffix_sort import split_runs_by_anchor, find_repeated_suffixes
from tallycart.session import get_shuffle_partitions
from tallycart.storage.scratch import materialize, release

# About a million suffixes and five megabytes of text at the default depth.
MAX_BUCKET_RUNS = 16_384

_BATCH_BYTES = 4 << 20
_RUN_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, start int, suffixes int, repeats int, bucket long, digest long"
)
_RANGE_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, suffixes int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_CONTENT_KEY = ["bucket", "digest"]


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, max_bucket_runs: int = MAX_BUCKET_RUNS
) -> DataFrame:
    """Remove from each ``text`` all substrings of at least ``min_bytes`` that occur more than once in the corpus.

    All occurrences are removed, including overlapping ones within a text, and matches never cross document boundaries.
    Returns one row per input row with ``doc_id``, ``n_bytes``, ``removed`` (maximal UTF-8 byte ranges, end exclusive)
    and ``kept`` (the remaining bytes; binary, since a range may split a character). ``max_bucket_runs`` affects only
    the execution plan, not the result.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Texts of any length are
    searched in full. Null and duplicate ids get no special handling, so duplicate rows count as repeats of each other.
    Empty input produces empty output, and other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be at least 1, not {min_bytes}")
    texts = with_row_key(select_text_columns(docs)).withColumn(
        "text", F.col("text").cast("binary")
    )
    runs = _find_candidate_runs(texts, min_bytes)
    distinct_runs = materialize(
        runs.groupBy(*_CONTENT_KEY).agg(
            F.sum("repeats").alias("copies"),
            *(F.first(name).alias(name) for name in (*ROW_KEY, "start", "suffixes")),
        )
    )
    duplicate_runs = runs.join(
        distinct_runs.filter("copies > 1"), _CONTENT_KEY, "left_semi"
    )
    unresolved_runs = materialize(
        _with_run_text(
            _find_unresolved_runs(distinct_runs, max_bucket_runs), texts, min_bytes
        )
    )
    repeated = (
        duplicate_runs.select(
            *ROW_KEY, "start", (F.col("suffixes") * F.col("repeats")).alias("suffixes")
        )
        .unionByName(
            _find_repeats_local(unresolved_runs.filter("NOT crowded"), min_bytes)
        )
        .unionByName(
            _find_repeats_distributed(unresolved_runs.filter("crowded"), min_bytes)
        )
    )
    ranges = materialize(
        repeated.groupBy(*ROW_KEY).agg(
            F.collect_list(F.struct("start", "suffixes")).alias("ranges")
        )
    )
    release(runs, distinct_runs, unresolved_runs)
    texts_with_ranges = texts.join(ranges, ROW_KEY, "left").select(
        "doc_id", "text", "ranges"
    )
    return texts_with_ranges.mapInArrow(
        partial(_remove_repeated_spans, depth=min_bytes), _RESULT_SCHEMA
    )


def _find_candidate_runs(texts: DataFrame, depth: int) -> DataFrame:
    """Split texts into runs and drop those in singleton anchor buckets. This is the first radix pass."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, buffer in iter_text_batches(batches, _BATCH_BYTES):
            run_columns = split_runs_by_anchor(buffer, depth)
            row_indices = run_columns.pop("text")
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in ROW_KEY} | run_columns
            )

    runs = materialize(
        texts.select(*ROW_KEY, "text").mapInArrow(find_runs, _RUN_SCHEMA)
    )
    shared_buckets = materialize(
        runs.groupBy("bucket")
        .agg(F.sum("repeats").alias("runs"))
        .filter("runs > 1")
        .select("bucket")
    )
    candidate_runs = materialize(runs.join(shared_buckets, "bucket", "left_semi"))
    release(runs, shared_buckets)
    return candidate_runs


def _find_unresolved_runs(distinct_runs: DataFrame, max_bucket_runs: int) -> DataFrame:
    """Return the distinct runs of buckets containing an unduplicated run, flagging oversized buckets as ``crowded``."""
    bucket_stats = distinct_runs.groupBy("bucket").agg(
        F.count("*").alias("runs"), F.min("copies").alias("fewest")
    )
    buckets = bucket_stats.filter("fewest = 1").select(
        "bucket", (F.col("runs") > max_bucket_runs).alias("crowded")
    )
    return distinct_runs.join(materialize(buckets), "bucket")


def _with_run_text(runs: DataFrame, texts: DataFrame, depth: int) -> DataFrame:
    """Add to each run the ``text`` slice that covers the first ``depth`` bytes of all its suffixes."""
    run = F.struct("bucket", "crowded", "start", "suffixes")
    runs_by_doc = runs.groupBy(*ROW_KEY).agg(F.collect_list(run).alias("runs"))
    source_texts = deduplicate_by_row_key(texts.join(runs_by_doc, ROW_KEY))
    run_text = F.substring("text", F.col("start") + 1, F.col("suffixes") + depth - 1)
    return source_texts.select(*ROW_KEY, "text", F.inline("runs")).withColumn(
        "text", run_text
    )


def _find_repeats_local(runs: DataFrame, depth: int) -> DataFrame:
    """Find ranges of repeated suffixes in buckets small enough to sort in a single task."""

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, ["bucket"]):
            buffer = TextBuffer.of(batch["text"])
            positions = find_repeated_suffixes(
                buffer,
                np.cumsum(group_start_mask(batch, ["bucket"]), dtype=np.int32),
                depth,
            )
            row_indices = np.searchsorted(buffer.offsets, positions, "right") - 1
            first_indices = np.flatnonzero(
                changes(row_indices, positions - np.arange(len(positions)))
            )
            row_indices = row_indices[first_indices]
            starts = (
                batch["start"].to_numpy()[row_indices]
                + positions[first_indices]
                - buffer.offsets[row_indices]
            )
            counts = np.diff(first_indices, append=len(positions))
            range_columns = {
                "start": starts.astype(np.int32),
                "suffixes": counts.astype(np.int32),
            }
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in ROW_KEY}
                | range_columns
            )

    n_partitions = get_shuffle_partitions(runs.sparkSession)
    partitioned = runs.select(*ROW_KEY, "bucket", "start", "text").repartition(
        n_partitions, "bucket"
    )
    return partitioned.sortWithinPartitions("bucket").mapInArrow(
        sort_buckets, _RANGE_SCHEMA
    )


def _find_repeats_distributed(runs: DataFrame, depth: int) -> DataFrame:
    """Find repeated suffixes in buckets of any size, returning one row per suffix."""
    suffixes = runs.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("suffixes") - 1))
    ).select(
        *ROW_KEY,
        (F.col("start") + F.col("step")).alias("start"),
        F.unhex(F.sha2(F.substring("text", F.col("step") + 1, depth), 224)).alias(
            "digit"
        ),
    )
    duplicate_hashes = materialize(
        suffixes.groupBy("digit").count().filter("count > 1").select("digit")
    )
    return suffixes.join(duplicate_hashes, "digit", "left_semi").select(
        *ROW_KEY, "start", F.lit(1).alias("suffixes")
    )


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Merge each text's overlapping or adjacent repeated windows into spans and remove them."""
    for batch, texts in iter_text_batches(batches, _BATCH_BYTES):
        ranges = batch["ranges"].flatten()
        row_indices = np.repeat(
            np.arange(len(texts)), batch["ranges"].value_lengths().fill_null(0)
        )
        starts = texts.offsets[row_indices] + ranges.field("start").to_numpy()
        order = np.argsort(starts)
        starts = starts[order]
        ends = np.maximum.accumulate(
            starts + ranges.field("suffixes").to_numpy()[order] + depth - 1
        )
        is_span_start = changes(row_indices)
        is_span_start[1:] |= starts[1:] > ends[:-1]
        row_indices = row_indices[is_span_start]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]

        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        span_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
        cleaned = TextBuffer(
            texts.data[keep_mask],
            texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
        )
        text_starts = texts.offsets[row_indices]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(texts.offsets),
                "removed": list_array(span_offsets, spans),
                "kept": cleaned.to_arrow().cast(pa.binary()),
            }
        )
