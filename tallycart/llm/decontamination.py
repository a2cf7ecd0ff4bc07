"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Each sliding window is fingerprinted by its minimum word k-gram hash. The fingerprint depends only on the window's
contents, so a window shared by a document and a test item has the same fingerprint in both, and no shared span of at
least one window is missed. Training fingerprints are joined to test fingerprints, each candidate is expanded to the
windows that produced it, and those are compared word for word, so hash collisions cannot cause false positives.

The corpus is scanned once and never shuffled. A size-capped bitmap of the test fingerprints filters out nearly all
training fingerprints map-side. The benchmark itself may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycart.llm.batches import (
    TextSegments,
    build_byte_lookup,
    changes,
    list_array,
    concat_ranges,
    iter_text_batches,
)
from tallycart.llm.corpus import (
    DOCUMENT_COLUMNS,
    ROW_KEY,
    select_text_columns,
    text_or_empty,
    with_row_key,
)
from tallycart.llm.hashing import SpanHasher, sliding_window_argmin
from tallycart.llm.words import PLAIN_WORD_PATTERN
from tallycart.storage.scratch import materialize, release

WINDOW_WORDS = 10
GRAM_WORDS = 6

# The bitmap has about this many bits per test fingerprint, but never more than 2^28 bits (32 MB).
_BITS_PER_FINGERPRINT = 4096
_MAX_ADDRESS_BITS = 28

_BATCH_BYTES = 1 << 19
_WORD_BYTES = build_byte_lookup(PLAIN_WORD_PATTERN)
_FINGERPRINTS_SCHEMA = "marks array<struct<fingerprint: long, first_word: long, width: int, passage: string>>"


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Find where ``window_words`` consecutive words of a test item (``item_id``, ``text``) occur in a document.

    A shorter item counts as one window. Words are runs of letters and digits, with ASCII letters lowercased. Returns
    one row per input row with ``doc_id``, ``n_words``, ``spans`` (maximal ranges of matched words, zero-based and
    end-exclusive) and ``item_ids`` (distinct and sorted). ``gram_words`` affects the candidate count, not the result.

    Null and empty texts have no words, in both documents and items. Texts are never truncated. Rows with a null or
    duplicate id are matched on their own text. Items sharing an id count as one item; an item with a null id
    contributes to ``spans`` but not ``item_ids``. Empty ``items`` yields no matches, empty ``docs`` yields no rows, and
    other columns are ignored.
    """
    scanned, matches = _find_matches(docs, items, window_words, gram_words)
    item_ids = (
        matches.items()
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    joined = scanned.join(_merge_spans(matches.occurrences), ROW_KEY, "left").join(
        item_ids, ROW_KEY, "left"
    )
    array_columns = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    )
    return joined.select("doc_id", "n_words", *array_columns)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return the ``DOCUMENT_COLUMNS`` of the rows for which ``find_benchmark_passages`` finds no match."""
    _, matches = _find_matches(docs, items, window_words, gram_words)
    contaminated = materialize(matches.occurrences.select(*ROW_KEY).distinct())
    return (
        with_row_key(docs.select(*DOCUMENT_COLUMNS))
        .join(contaminated, ROW_KEY, "left_anti")
        .drop(*ROW_KEY)
    )


@dataclass(frozen=True)
class _BenchmarkMatches:
    """Occurrences of test windows in documents, and the mapping from windows to test items."""

    occurrences: DataFrame
    test_windows: DataFrame

    def items(self) -> DataFrame:
        return (
            self.occurrences.select(*ROW_KEY, "window")
            .distinct()
            .join(self.test_windows, "window")
        )


@dataclass(frozen=True)
class _BitmapFilter:
    """A single-hash Bloom filter over fingerprints. False positives are possible, false negatives are not."""

    address_bits: int
    cells: np.ndarray

    @staticmethod
    def of(fingerprints: DataFrame) -> _BitmapFilter:
        address_bits = min(
            _MAX_ADDRESS_BITS,
            (_BITS_PER_FINGERPRINT * (fingerprints.count() + 1)).bit_length(),
        )
        addresses = fingerprints.select(
            F.shiftrightunsigned("fingerprint", 64 - address_bits).alias("address")
        )
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (F.col("address") % 64).cast("int")
        )
        nonzero_cells = (
            addresses.groupBy(F.shiftright("address", 6).alias("cell"))
            .agg(F.bit_or(mask).alias("bits"))
            .toArrow()
        )
        cells = np.zeros(1 << (address_bits - 6), np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return _BitmapFilter(address_bits, cells)

    def admits(self, fingerprints: np.ndarray) -> np.ndarray:
        addresses = (fingerprints >> np.uint64(64 - self.address_bits)).view(np.int64)
        return (self.cells[addresses >> 6] >> (addresses & 63)) & 1 == 1


def _find_matches(
    docs: DataFrame, items: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, _BenchmarkMatches]:
    """Return the scanned documents with their ``n_words``, and the verified matches."""
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and k-grams need at least one word")
    winnowed_items = _winnow(
        items.select("item_id", text_or_empty().alias("text")),
        range(1, window_words + 1),
        gram_words,
    )
    test_windows = materialize(
        _explode_windows(winnowed_items.select("item_id", F.inline("marks")))
        .drop("start")
        .distinct()
    )
    test_fingerprints = materialize(
        test_windows.select("fingerprint", "width").distinct()
    )
    widths = sorted(
        width for (width,) in test_fingerprints.select("width").distinct().collect()
    )

    keyed = with_row_key(select_text_columns(docs))
    scanned = materialize(
        _winnow(
            keyed,
            widths or [window_words],
            gram_words,
            _BitmapFilter.of(test_fingerprints),
        )
    )
    candidates = scanned.select(*ROW_KEY, F.inline("marks")).join(
        test_fingerprints, ["fingerprint", "width"], "left_semi"
    )
    occurrences = materialize(
        _explode_windows(candidates)
        .join(test_windows, "window", "left_semi")
        .drop("fingerprint")
    )
    release(test_fingerprints)
    return scanned, _BenchmarkMatches(occurrences, test_windows)


def _winnow(
    texts: DataFrame,
    widths: Sequence[int],
    gram_words: int,
    bitmap: _BitmapFilter | None = None,
) -> DataFrame:
    """Replace ``text`` with ``n_words`` and ``marks``: each fingerprint and the passage covered by its windows.

    Documents are winnowed at every width and their fingerprints are filtered by ``bitmap``. Test items, passed without
    a bitmap, are winnowed only at the largest width that fits their word count.
    """
    passthrough_schema = texts.drop("text").schema

    def winnow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text_buffer in iter_text_batches(batches, _BATCH_BYTES):
            words = text_buffer.words(_WORD_BYTES)
            n_words = np.diff(words.first)
            hasher = SpanHasher(words.data)
            results = []
            for width in widths:
                n_windows = np.maximum(n_words - width + 1, 0)
                if bitmap is None:
                    n_windows[np.minimum(n_words, widths[-1]) != width] = 0
                results.append(
                    _select_fingerprints(
                        words, hasher, n_windows, width, min(gram_words, width), bitmap
                    )
                )
            text_indices = np.concatenate([text_indices for text_indices, _ in results])
            order = np.argsort(text_indices, kind="stable")
            fingerprints = pa.concat_arrays(
                [fingerprints for _, fingerprints in results]
            ).take(order)
            fingerprints = list_array(
                np.searchsorted(text_indices[order], np.arange(len(text_buffer) + 1)),
                fingerprints,
            )
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_schema.names}
                | {"n_words": n_words, "marks": fingerprints}
            )

    return texts.mapInArrow(
        winnow_batches,
        f"{passthrough_schema.toDDL()}, n_words long, {_FINGERPRINTS_SCHEMA}",
    )


def _select_fingerprints(
    words: TextSegments,
    hasher: SpanHasher,
    n_windows: np.ndarray,
    width: int,
    gram_words: int,
    bitmap: _BitmapFilter | None,
) -> tuple[np.ndarray, pa.Array]:
    """Return the source text indices and fingerprint structs for windows of the given width."""
    hashes = hasher(words.offsets[:-gram_words], words.offsets[gram_words:])
    window_starts = concat_ranges(words.first[:-1], n_windows)
    argmins = sliding_window_argmin(hashes, width - gram_words + 1)[window_starts]
    is_run_start = changes(argmins)
    fingerprints = hashes[argmins[is_run_start]]
    starts = window_starts[is_run_start]
    ends = window_starts[np.roll(is_run_start, -1)] + width
    if bitmap is not None:
        is_candidate = bitmap.admits(fingerprints)
        fingerprints = fingerprints[is_candidate]
        starts = starts[is_candidate]
        ends = ends[is_candidate]
    text_indices = np.searchsorted(words.first, starts, "right") - 1
    passages = words.slices(words.offsets[starts], words.offsets[ends] - 1)
    fields = {
        "fingerprint": fingerprints.view(np.int64),
        "first_word": starts - words.first[text_indices],
        "width": np.full(len(starts), width, np.int32),
        "passage": pa.array(passages, pa.binary()).view(pa.string()),
    }
    return text_indices, pa.record_batch(fields).to_struct_array()


def _explode_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint's passage into one row per window, with its ``start`` and its text as ``window``."""
    words = F.split("passage", " ")
    exploded = fingerprints.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.size(words) - F.col("width")))
    )
    window_text = F.array_join(F.slice(words, F.col("step") + 1, F.col("width")), " ")
    windows = exploded.withColumns(
        {"start": F.col("first_word") + F.col("step"), "window": window_text}
    )
    return windows.drop("passage", "first_word", "step")


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into ``spans``."""
    intervals = occurrences.select(
        *ROW_KEY, "start", (F.col("start") + F.col("width")).alias("end")
    ).distinct()
    by_position = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn("opens", F.col("start") > prev_max_end)
    with_span_id = flagged.withColumn("span", F.count_if("opens").over(by_position))
    spans = with_span_id.groupBy(*ROW_KEY, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
