"""Split texts into segments by winnowing, so identical byte windows get identical anchors.

A window's anchor is the minimum hash of its n-grams, so it depends only on the window's contents.
Adjacent windows usually share an anchor, and a run of such windows forms a segment.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickbars.llm.arrays import (
    to_binary_column,
    run_start_mask,
    sizes_to_offsets,
    concat_ranges,
)

# Cap the segment size, since an anchor can repeat indefinitely in periodic text.
_MAX_WINDOWS = 64
# Hash this many windows at a time so the hashes stay in the CPU cache.
_TILE_SIZE = 2**15
_WORD_BYTES = 8
# The golden ratio as a 64-bit fraction, the usual odd multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Each segment spans ``windows`` windows of text ``row``, from global byte offset ``start``."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def select(self, indexer: np.ndarray | slice) -> "Segments":
        return Segments(*(column[indexer] for column in self))

    def contents(self, data: np.ndarray, width: int) -> pa.Array:
        """Return the bytes covered by each segment's windows."""
        sizes = self.windows + width - 1
        return to_binary_column(
            data[concat_ranges(self.start, sizes)], sizes_to_offsets(sizes)
        )

    def single_windows(self, data: np.ndarray, width: int) -> "Segments":
        """Return one segment per window, anchored by a hash of the whole window."""
        start = concat_ranges(self.start, self.windows)
        words = _words(data)
        anchor = np.zeros(len(start), np.uint64)
        for shift in (*range(0, width - _WORD_BYTES, _WORD_BYTES), width - _WORD_BYTES):
            anchor = _mix_bits(anchor ^ words[start + shift])
        return Segments(
            np.repeat(self.row, self.windows), start, np.ones_like(start), anchor
        )


def build_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> Segments:
    """Build segments that cover every ``width``-byte window of each text exactly once."""
    n_windows = len(data) - width + 1
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for tile_start in range(0, n_windows, _TILE_SIZE):
        overlap = min(tile_start, 1)
        min_hashes = _min_window_hashes(
            data[tile_start - overlap : tile_start + _TILE_SIZE + width - 1], width
        )
        is_start = run_start_mask(min_hashes)[overlap:]
        min_hashes = min_hashes[overlap:]
        in_tile = slice(
            *np.searchsorted(offsets, [tile_start, tile_start + len(min_hashes)])
        )
        is_start[offsets[in_tile] - tile_start] = True
        positions = np.flatnonzero(is_start)
        starts.append(positions + tile_start)
        anchors.append(min_hashes[positions])

    start = np.concatenate(starts)
    row = np.searchsorted(offsets, start, "right") - 1
    stop = np.minimum(np.append(start[1:], n_windows), offsets[row + 1] - width + 1)
    n_segments = np.maximum(-((start - stop) // _MAX_WINDOWS), 0)
    run_idx = np.repeat(np.arange(len(start)), n_segments)
    start = start[run_idx] + _MAX_WINDOWS * concat_ranges(
        np.zeros_like(n_segments), n_segments
    )
    windows = np.minimum(stop[run_idx] - start, _MAX_WINDOWS)
    return Segments(
        row[run_idx], start, windows, _mix_bits(np.concatenate(anchors))[run_idx]
    )


def _min_window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimum n-gram hash, where n is about half the window width."""
    gram_size = _WORD_BYTES * max(width // (2 * _WORD_BYTES), 1)
    words = _words(data).copy()
    n_grams = len(data) - gram_size + 1
    hashes = words[:n_grams] * _HASH_MULTIPLIER
    for shift in range(_WORD_BYTES, gram_size, _WORD_BYTES):
        hashes ^= hashes >> 32
        hashes += words[shift : shift + n_grams]
        hashes *= _HASH_MULTIPLIER
    span, grams_per_window = 1, width - gram_size + 1
    while span < grams_per_window:
        step = min(span, grams_per_window - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _words(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian 64-bit word at every byte offset."""
    return np.ndarray(max(len(data) - _WORD_BYTES + 1, 0), "<u8", data, strides=1)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ values >> 32) * _HASH_MULTIPLIER
    return values ^ values >> 32
