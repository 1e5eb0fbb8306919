"""Extract terms (lowercased words and their stems) from text as 63-bit hashes."""

import struct
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tickbars.llm.arrays import (
    flatten_values,
    to_list_column,
    parent_indices,
    cache_per_worker,
    slice_by_bytes,
)
from tickbars.llm.word_cache import SEPARATORS, WordCache, between

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_TERM_REGEX = regex.compile(TERM_PATTERN)
# Stemming just strips trailing characters, which keeps it language-agnostic.
_LONGEST_ENDING, _SHORTEST_STEM = 4, 3
# Term density is the count per 200 words, smoothed by padding the text with 100 neutral words.
_PER_WORDS, _PADDING_WORDS = 200, 100
_ANY_WORD = -1
# Hashing a word is cheap, so this cache can be smaller than a tokenizer's.
_CACHE_BYTES = 32 * 2**20


def distinct_terms(spark: SparkSession, text: Column) -> Column:
    """Return an array column of the distinct term hashes in the text."""
    get_cache = cache_per_worker(spark, partial(_build_word_cache, _pack_term_hashes))

    def extract_terms(texts: pa.Array) -> list[np.ndarray]:
        hashes, offsets = flatten_values(get_cache()(texts), np.int64)
        return list(map(np.unique, np.split(hashes, offsets[1:-1])))

    @arrow_udf("array<long>")
    def terms(texts: pa.Array) -> pa.Array:
        arrays = [
            hashes
            for rows in slice_by_bytes(texts)
            for hashes in extract_terms(texts[rows])
        ]
        return pa.array(arrays, pa.list_(pa.int64()))

    return terms(text)


def term_densities(spark: SparkSession, text: Column, terms: Sequence[int]) -> Column:
    """Return an array of (``term``, ``density``) for terms present; ``term`` indexes ``terms``."""
    numbers = {term: index for index, term in enumerate(terms)}
    get_cache = cache_per_worker(
        spark, partial(_build_word_cache, partial(_pack_term_indices, numbers))
    )

    def compute_densities(texts: pa.Array) -> pa.Array:
        term_ids, offsets = flatten_values(get_cache()(texts), np.int32)
        row_idx = parent_indices(offsets)
        is_word = term_ids == _ANY_WORD
        n_words = np.bincount(row_idx[is_word], minlength=len(texts))
        keys, counts = np.unique(
            row_idx[~is_word] << 32 | term_ids[~is_word], return_counts=True
        )
        density = counts * _PER_WORDS / (n_words[keys >> 32] + _PADDING_WORDS)
        entries = pa.StructArray.from_arrays(
            [keys.astype(np.int32), density], ["term", "density"]
        )
        return to_list_column(
            entries, np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
        )

    @arrow_udf("array<struct<term int, density double>>")
    def densities(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_densities(texts[rows]) for rows in slice_by_bytes(texts)]
        )

    return densities(text)


def _build_word_cache(translate: Callable[[list[str]], bytes]) -> WordCache:
    def translate_batch(fragments: list[str]) -> list[bytes]:
        return [
            translate(_TERM_REGEX.findall(fragment.lower())) for fragment in fragments
        ]

    return WordCache(
        translate_batch, between(~SEPARATORS[:, None] & SEPARATORS), _CACHE_BYTES
    )


def _hash_terms(words: list[str]) -> list[int]:
    stems = [
        word[:size] + "-"
        for word in words
        for size in range(max(len(word) - _LONGEST_ENDING, _SHORTEST_STEM), len(word))
    ]
    return [xxhash.xxh3_64_intdigest(term.encode()) >> 1 for term in words + stems]


def _pack_term_hashes(words: list[str]) -> bytes:
    hashes = _hash_terms(words)
    return struct.pack(f"<{len(hashes)}q", *hashes)


def _pack_term_indices(numbers: dict[int, int], words: list[str]) -> bytes:
    term_ids = [numbers[term] for term in _hash_terms(words) if term in numbers] + [
        _ANY_WORD
    ] * len(words)
    return struct.pack(f"<{len(term_ids)}i", *term_ids)
