"""Patched frame-of-reference (PFOR) encoding of blocks of 128 unsigned 32-bit integers (after Zukowski et al., 2006).

Block layout, little-endian throughout:

    header       the minimum (4 bytes), then bit width, number of exceptions and bytes per patch (1 byte each)
    bit planes   16 bytes per bit of the width, least significant first: that bit of every (value - minimum)
    exceptions   for each value exceeding the width: its index (1 byte) and its bits above the width (the patch)
"""

from __future__ import annotations

import math

import numpy as np

from tickmart.llm.arrays import lengths_to_offsets

BLOCK_SIZE = 128
HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _span_indices(starts: np.ndarray, length: int) -> np.ndarray:
    return starts[:, None] + np.arange(length)


def _bit_plane_indices(starts: np.ndarray, bit: int) -> np.ndarray:
    return _span_indices(starts + HEADER.itemsize + bit * _PLANE_BYTES, _PLANE_BYTES)


def _locate_exceptions(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block index, byte offset and patch size of every exception, in order."""
    block_ids = np.repeat(np.arange(len(headers)), headers["exceptions"])
    ordinals = (
        np.arange(len(block_ids)) - lengths_to_offsets(headers["exceptions"])[block_ids]
    )
    exception_starts = (
        starts + HEADER.itemsize + headers["width"].astype(np.int64) * _PLANE_BYTES
    )
    patch_bytes = headers["patch_bytes"][block_ids]
    return (
        block_ids,
        exception_starts[block_ids] + ordinals * (1 + patch_bytes),
        patch_bytes,
    )


def pack(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode full blocks of ``values`` and return the bytes and the size of each block.

    Each block's bit width is chosen to fit ``percentile`` percent of its values.
    """
    rows = values.astype(np.uint32).reshape(-1, BLOCK_SIZE)
    sorted_rows = np.sort(rows, axis=1)
    headers = np.empty(len(rows), HEADER)
    headers["minimum"] = sorted_rows[:, 0]
    headers["width"] = _bit_lengths(
        sorted_rows[:, math.ceil((BLOCK_SIZE - 1) * percentile / 100)]
        - sorted_rows[:, 0]
    )
    residuals = rows - sorted_rows[:, :1]
    patches = residuals >> headers["width"][:, None]
    headers["exceptions"] = np.count_nonzero(patches, axis=1)
    headers["patch_bytes"] = (_bit_lengths(patches.max(axis=1)) + 7) // 8

    widths = headers["width"].astype(np.int64)
    n_exceptions = headers["exceptions"].astype(np.int64)
    sizes = (
        HEADER.itemsize
        + widths * _PLANE_BYTES
        + n_exceptions * (1 + headers["patch_bytes"])
    )
    starts = lengths_to_offsets(sizes)[:-1]
    data = np.empty(sizes.sum(), np.uint8)
    data[_span_indices(starts, HEADER.itemsize)] = headers.view(np.uint8).reshape(
        -1, HEADER.itemsize
    )
    for bit in range(widths.max(initial=0)):
        if bit % 8 == 0:
            low_bytes = (residuals >> bit).astype(np.uint8)
        planes = np.packbits(low_bytes & 1 << bit % 8, bitorder="little").reshape(
            -1, _PLANE_BYTES
        )
        data[_bit_plane_indices(starts[widths > bit], bit)] = planes[widths > bit]
    _, offsets, patch_bytes = _locate_exceptions(headers, starts)
    exception_indices = np.flatnonzero(patches)
    data[offsets] = exception_indices % BLOCK_SIZE
    for byte in range(patch_bytes.max(initial=0)):
        data[offsets[patch_bytes > byte] + 1 + byte] = (
            patches.ravel()[exception_indices[patch_bytes > byte]] >> 8 * byte
        )
    return data, sizes


def unpack(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks that begin at the byte offsets ``starts``."""
    headers = data[_span_indices(starts, HEADER.itemsize)].ravel().view(HEADER)
    widths = headers["width"]
    rows = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    max_width = int(widths.max(initial=0))
    for shift in range(0, max_width, 8):
        low_bytes = np.zeros(rows.size, np.uint8)
        for bit in reversed(range(shift, min(shift + 8, max_width))):
            planes = np.zeros((len(starts), _PLANE_BYTES), np.uint8)
            planes[widths > bit] = data[_bit_plane_indices(starts[widths > bit], bit)]
            low_bytes += low_bytes + np.unpackbits(planes, bitorder="little")
        rows |= low_bytes.reshape(rows.shape).astype(np.uint32) << shift
    block_ids, offsets, patch_bytes = _locate_exceptions(headers, starts)
    patches = np.zeros(len(block_ids), np.uint32)
    for byte in range(patch_bytes.max(initial=0)):
        patches[patch_bytes > byte] |= (
            data[offsets[patch_bytes > byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    rows[block_ids, data[offsets]] |= patches << widths[block_ids]
    return (rows + headers["minimum"][:, None]).ravel()
