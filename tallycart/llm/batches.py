"""Vectorized text processing on Arrow batches, using flat NumPy arrays to avoid a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = ord(" ")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets in a contiguous buffer, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous row in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Sum the rows between consecutive offsets, returning 0 for empty segments. The offsets must span all rows."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_byte_lookup(pattern: str) -> bytes:
    """Build a byte lookup table for ``TextBuffer.marks`` from a regex, which must treat all non-ASCII bytes alike."""
    return bytes(bool(re.fullmatch(pattern, chr(byte))) for byte in range(256))


@dataclass(frozen=True)
class TextBuffer:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> TextBuffer:
        """Return a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return TextBuffer(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Iterate over the byte slices ``data[start:end]``."""
        return map(
            self.data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
        )

    def marks(self, byte_lookup: bytes) -> np.ndarray:
        """Return a mask of the bytes that match a lookup table from ``build_byte_lookup``."""
        return np.frombuffer(self.data.tobytes().translate(byte_lookup), bool)

    def cut(self, split_mask: np.ndarray) -> TextSegments:
        """Split the strings between bytes ``i`` and ``i + 1`` where ``split_mask[i]`` is true. No segment is empty."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[self.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return TextSegments(
            self.data, offsets, np.searchsorted(offsets, self.offsets), offsets[:-1]
        )

    def words(self, word_lookup: bytes) -> TextSegments:
        """Extract runs of bytes matching ``word_lookup``, lowercasing ASCII letters and appending a space to each."""
        is_word_byte = self.marks(word_lookup)
        boundaries = self.cut(is_word_byte[1:] != is_word_byte[:-1]).offsets
        word_indices = np.flatnonzero(is_word_byte[boundaries[:-1]])
        starts = boundaries[word_indices]
        ends = boundaries[word_indices + 1]
        offsets = lengths_to_offsets(ends - starts + 1)
        is_content = np.ones(offsets[-1], bool)
        is_content[offsets[1:] - 1] = False
        data = np.full(offsets[-1], SPACE, np.uint8)
        data[is_content] = np.frombuffer(self.data.tobytes().lower(), np.uint8)[
            is_word_byte
        ]
        return TextSegments(
            data, offsets, np.searchsorted(starts, self.offsets), starts
        )


@dataclass(frozen=True)
class TextSegments(TextBuffer):
    """Segmented texts. Text ``t`` has segments ``first[t]`` to ``first[t + 1] - 1``, at source offsets ``origins``."""

    first: np.ndarray
    origins: np.ndarray

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the segments, returning the distinct values and each segment's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, TextBuffer]]:
    """Yield batch slices with their ``text`` buffers. Each slice has a single row or at most ``max_bytes`` of text."""
    for batch in batches:
        offsets = TextBuffer.of(batch["text"]).offsets
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            )
            chunk = batch.slice(start, end - start)
            yield chunk, TextBuffer.of(chunk["text"])
            start = end


def group_start_mask(batch: pa.RecordBatch, key_columns: Sequence[str]) -> np.ndarray:
    """Return a mask selecting the first row of each group in a batch sorted by ``key_columns``."""
    return changes(
        *(batch[name].to_numpy(zero_copy_only=False) for name in key_columns)
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key_columns`` so that no group spans batches. The caller must bound the group size."""
    pending_group: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending_group, batch])
        last_group_start = int(
            np.flatnonzero(group_start_mask(combined, key_columns))[-1]
        )
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending_group = [combined.slice(last_group_start)]
    yield from pending_group
