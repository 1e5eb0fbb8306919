"""Memoize an expensive function so it runs per distinct word rather than per occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tickbars.llm.arrays import to_binary_column, flatten_bytes, slice_by_bytes

SPACE = 0x20
# Lookup table marking the non-alphanumeric ASCII bytes.
SEPARATORS = np.array(
    [value < 128 and not chr(value).isalnum() for value in range(256)]
)
_CACHE_BYTES = 96 * 2**20
# Memory overhead of a dict entry and its key and value objects, excluding their payload.
_ENTRY_BYTES = 130


def between(boundary_table: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a splitter that marks a boundary between bytes a and b if ``boundary_table[a, b]``."""
    pair_lookup = boundary_table.T.ravel()

    def find_boundaries(data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = pair_lookup.take(
            np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=1)
        )
        return is_boundary

    return find_boundaries


def nowhere(data: np.ndarray) -> np.ndarray:
    """Mark no word boundaries, so texts are not split."""
    return np.zeros(len(data), bool)


class WordCache:
    """Applies a cached transform to each word and concatenates the results per text.

    ``transform`` maps a list of uncached words to one ``bytes`` each. ``find_boundaries`` marks the
    first byte of each word. Splitting, deduplication and concatenation all run in NumPy and Arrow.
    """

    def __init__(
        self,
        transform: Callable[[list[str]], list[bytes]],
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        max_bytes: int = _CACHE_BYTES,
    ):
        self._translate = transform
        self._cuts = find_boundaries
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks = [
            self._apply(texts[batch_slice]) for batch_slice in slice_by_bytes(texts)
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    def _apply(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.append(self._cuts(data), True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_column(data, word_offsets).dictionary_encode()
        transformed = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        output_bytes, offsets = flatten_bytes(
            pa.array(transformed, pa.binary()).take(words.indices)
        )
        return to_binary_column(
            output_bytes, offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        results = list(map(self._known.get, words))
        miss_indices = [i for i, value in enumerate(results) if value is None]
        for i, value in zip(
            miss_indices, self._translate([words[i].decode() for i in miss_indices])
        ):
            results[i] = self._known[words[i]] = value
            self._bytes += len(words[i]) + len(value) + _ENTRY_BYTES
        # Evict the newest entries first, since frequent words tend to be cached early.
        while self._bytes > self._max_bytes:
            word, value = self._known.popitem()
            self._bytes -= len(word) + len(value) + _ENTRY_BYTES
        return results
