"""Task-local passes of the depth-limited suffix sort. See ``suffix_dedup`` for the full algorithm."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

from tallycart.llm.batches import TextBuffer, changes, concat_ranges
from tallycart.llm.hashing import SpanHasher, sliding_window_argmin

DIGIT_BYTES = 8
_SUFFIXES_PER_STEP = 1 << 15


def split_runs_by_anchor(texts: TextBuffer, depth: int) -> dict[str, np.ndarray]:
    """Split the suffixes of at least ``depth`` bytes into consecutive runs that share an anchor (minimizer).

    Returns the columns ``text`` (the text index), ``start``, ``suffixes``, ``bucket`` (a hash of the anchor),
    ``digest`` (a hash of all bytes the run covers) and ``repeats``. Periodic text produces consecutive identical runs,
    which are collapsed into one row and counted in ``repeats``.
    """
    anchor_bytes = max(1, depth // 3)
    suffix_counts = np.maximum(np.diff(texts.offsets) - depth + 1, 0)
    start_limits = texts.offsets[:-1] + suffix_counts
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    anchor_offsets = np.zeros(len(texts.data), np.min_scalar_type(depth))
    for chunk_start in range(0, len(texts.data) - depth + 1, _SUFFIXES_PER_STEP):
        chunk = texts.data[chunk_start : chunk_start + _SUFFIXES_PER_STEP + depth]
        hashes = SpanHasher(chunk)(
            slice(None, -anchor_bytes), slice(anchor_bytes, None)
        )
        anchors = sliding_window_argmin(hashes, depth - anchor_bytes + 1)
        is_boundary[chunk_start + 1 : chunk_start + len(anchors)] = (
            anchors[1:] != anchors[:-1]
        )
        anchor_offsets[chunk_start : chunk_start + len(anchors)] = anchors - np.arange(
            len(anchors)
        )
    is_boundary[texts.offsets] = is_boundary[start_limits] = True

    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < start_limits[text_indices]
    starts = boundaries[:-1][in_bounds]
    run_lengths = np.diff(boundaries)[in_bounds]
    text_indices = text_indices[in_bounds]
    digests = _compute_digests(texts, starts, run_lengths + depth - 1)
    first_indices = np.flatnonzero(changes(text_indices, digests))
    return {
        "text": text_indices[first_indices],
        "start": (starts - texts.offsets[text_indices])[first_indices].astype(np.int32),
        "suffixes": run_lengths[first_indices].astype(np.int32),
        "repeats": np.diff(first_indices, append=len(starts)).astype(np.int32),
        "bucket": _compute_digests(
            texts,
            starts[first_indices] + anchor_offsets[starts[first_indices]],
            anchor_bytes,
        ),
        "digest": digests[first_indices],
    }


def find_repeated_suffixes(
    runs: TextBuffer, bucket_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return the sorted positions of suffixes in ``runs`` whose first ``depth`` bytes repeat within the same bucket.

    ``bucket_ids`` holds the bucket of each run and must be in ascending order. Each pass sorts every group by its next
    eight bytes, splits the group where they differ, and prunes singletons.
    """
    suffix_counts = np.diff(runs.offsets) - depth + 1
    positions = concat_ranges(runs.offsets[:-1], suffix_counts)
    is_group_start = changes(np.repeat(bucket_ids, suffix_counts))
    padded = np.append(runs.data, np.zeros(DIGIT_BYTES, np.uint8))
    digit_view = np.ndarray(len(runs.data), ">u8", padded, strides=1)
    for offset in range(0, depth, DIGIT_BYTES):
        digits = digit_view[offset:][positions] >> np.uint64(
            8 * max(0, offset + DIGIT_BYTES - depth)
        )
        split_mask = changes(digits) & ~is_group_start
        if split_mask.any():
            group_ids = np.cumsum(is_group_start, dtype=np.int32)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[split_mask]] = True
            indices_to_sort = np.flatnonzero(needs_sort[group_ids])
            order = indices_to_sort[
                np.lexsort((digits[indices_to_sort], group_ids[indices_to_sort]))
            ]
            positions[indices_to_sort], digits[indices_to_sort] = (
                positions[order],
                digits[order],
            )
            is_group_start |= changes(digits)
        is_candidate = ~(is_group_start & np.append(is_group_start[1:], True))
        positions = positions[is_candidate]
        is_group_start = is_group_start[is_candidate]
    return np.sort(positions)


def _compute_digests(
    texts: TextBuffer, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    hashes = map(xxh3_64_intdigest, texts.slices(starts, starts + lengths))
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)
