"""Patched frame-of-reference coding of unsigned 32-bit integers (Zukowski, Héman, Nes and Boncz, ICDE 2006).

Values are split into blocks of 128. Each block stores the differences from its minimum, bit-packed at the width needed
for a given percentile of them. Larger differences keep their low bits in place and store their high bits in an
exception list.

All numbers are little-endian, and the sections are contiguous, with no padding:

=========  ==========================================================================================================
header     number of values (u64), bytes per entry of ``highs`` (u8)
index      per block, plus an end sentinel: minimum, plane offset and exception offset (u32 each)
planes     16 bytes each. Plane ``p`` holds bit ``p`` of a block's 128 differences; bit width equals plane count
slots      per exception, its position in the block (u8)
highs      per exception, its difference shifted right by the block's bit width
=========  ==========================================================================================================
"""

from __future__ import annotations

import math
import struct

import numpy as np

from tallycart.llm.batches import lengths_to_offsets

BLOCK_SIZE = 128
DEFAULT_PERCENTILE = 90.0

_BIT_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_FORMAT = "<QB"


def encode(values: np.ndarray, percentile: float = DEFAULT_PERCENTILE) -> bytes:
    """Encode the values, choosing bit widths so that at least ``percentile`` percent of each block needs no exception."""
    padded = np.pad(
        values.astype(np.uint32, copy=False), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    minima = padded.min(axis=1)
    differences = padded - minima[:, None]
    percentile_values = np.sort(differences, axis=1)[
        :, math.ceil(BLOCK_SIZE * percentile / 100) - 1
    ]
    widths = np.frexp(percentile_values)[1].astype(np.uint32)

    plane_offsets = lengths_to_offsets(widths)
    planes = np.empty((plane_offsets[-1], _BIT_PLANE_BYTES), np.uint8)
    for bit in range(widths.max(initial=0)):
        if bit % 8 == 0:
            octets = (differences >> bit).astype(np.uint8)
        active_blocks = np.flatnonzero(widths > bit)
        plane = np.packbits(octets & (1 << bit % 8), bitorder="little").reshape(
            -1, _BIT_PLANE_BYTES
        )
        planes[plane_offsets[active_blocks] + bit] = plane[active_blocks]

    overflow = (differences >> widths[:, None]).ravel()
    exception_indices = np.flatnonzero(overflow > 0)
    high_bits = overflow[exception_indices]
    high_bits = high_bits.astype(
        np.min_scalar_type(high_bits.max(initial=0)).newbyteorder("<")
    )
    exception_offsets = np.searchsorted(
        exception_indices, BLOCK_SIZE * np.arange(len(minima) + 1)
    )
    index = np.column_stack(
        [np.append(minima, 0), plane_offsets, exception_offsets]
    ).astype("<u4")
    sections = (
        index,
        planes,
        (exception_indices % BLOCK_SIZE).astype(np.uint8),
        high_bits,
    )
    return struct.pack(_HEADER_FORMAT, len(values), high_bits.itemsize) + b"".join(
        section.tobytes() for section in sections
    )


def decode(
    packed: bytes | memoryview, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the values in the slice ``[start:stop]``, unpacking only the blocks that contain them."""
    count, high_bytes = struct.unpack_from(_HEADER_FORMAT, packed)
    start, stop, _ = slice(start, stop).indices(count)
    if start >= stop:
        return np.zeros(0, np.uint32)
    body = np.frombuffer(packed, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    index = np.frombuffer(body, "<u4", 3 * (math.ceil(count / BLOCK_SIZE) + 1)).reshape(
        -1, 3
    )
    n_planes, n_exceptions = index[-1, 1:].tolist()
    _, planes, slots, high_bits = np.split(
        body, np.cumsum([index.nbytes, n_planes * _BIT_PLANE_BYTES, n_exceptions])
    )
    planes = planes.reshape(-1, _BIT_PLANE_BYTES)
    high_bits = high_bits.view(f"<u{high_bytes}")

    minima, plane_offsets, exception_offsets = index[
        start // BLOCK_SIZE : math.ceil(stop / BLOCK_SIZE) + 1
    ].T
    widths = np.diff(plane_offsets)
    differences = np.zeros((len(widths), BLOCK_SIZE), np.uint32)
    for low_bit in range(0, widths.max(), 8):
        octets = np.zeros(differences.size, np.uint8)
        for bit in range(low_bit, low_bit + 8):
            active_blocks = np.flatnonzero(widths > bit)
            plane = np.zeros((len(widths), _BIT_PLANE_BYTES), np.uint8)
            plane[active_blocks] = planes[plane_offsets[active_blocks] + bit]
            octets |= np.unpackbits(plane, bitorder="little") * (1 << bit % 8)
        differences |= octets.reshape(-1, BLOCK_SIZE).astype(np.uint32) << low_bit

    exception_slice = slice(exception_offsets[0], exception_offsets[-1])
    exception_blocks = np.repeat(np.arange(len(widths)), np.diff(exception_offsets))
    differences[exception_blocks, slots[exception_slice]] |= (
        high_bits[exception_slice].astype(np.uint32) << widths[exception_blocks]
    )
    return (differences + minima[:-1, None]).ravel()[start % BLOCK_SIZE :][
        : stop - start
    ]
