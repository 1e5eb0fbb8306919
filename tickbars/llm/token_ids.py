"""Encode text as token ids with the ``tokenizers`` library, caching results per distinct word."""

import itertools
import os
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickbars.llm.arrays import (
    ID_TYPE,
    to_binary_column,
    flatten_values,
    sizes_to_offsets,
    cache_per_worker,
)
from tickbars.llm.vocabularies import read_vocabulary
from tickbars.llm.word_cache import SPACE, WordCache, nowhere

_WORDS_PER_BATCH = 4096
# All ordered triples of these are concatenated into the probe text that validates a splitter.
_PROBE_PARTS = (
    " ",
    "\n",
    "\t",
    "\u00a0",
    "a",
    "Bc",
    "é",
    "中",
    "\u0301",
    "12",
    ".",
    ",",
    "!",
    "'s",
)
_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


class TextEncoder:
    """Encode texts like ``Tokenizer.encode(text, add_special_tokens=False)`` and append ``end_id``.

    Texts are never truncated or padded. If tokenization depends on context beyond a single word,
    texts are encoded without splitting.
    """

    def __init__(self, tokenizer_json: bytes, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        splitters = (_boundaries_around_words, _boundaries_after_words, nowhere)
        splitter = next(
            fn for fn in splitters if _preserves_tokenization(tokenizer, fn)
        )
        self._words = WordCache(partial(_encode_words, tokenizer), splitter)
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        ids, offsets = flatten_values(self._words(texts), ID_TYPE)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], TextEncoder]:
    """Return a function that tasks call to get the per-worker encoder for a tokenizer file."""
    return cache_per_worker(spark, TextEncoder, read_vocabulary(path), end_id)


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    encoded = []
    for start in range(0, len(words), _WORDS_PER_BATCH):
        batch = words[start : start + _WORDS_PER_BATCH]
        id_lists = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        ids = np.fromiter(itertools.chain.from_iterable(id_lists), ID_TYPE)
        column = to_binary_column(ids, sizes_to_offsets(list(map(len, id_lists))))
        encoded.extend(column.to_numpy(zero_copy_only=False))
    return encoded


def _boundaries_after_words(data: np.ndarray) -> np.ndarray:
    """Mark a boundary before each space, unless the preceding character may also be whitespace."""
    return (data == SPACE) & _follows_non_whitespace(data)


def _boundaries_around_words(data: np.ndarray) -> np.ndarray:
    """Split after words, around single newlines, and between an ASCII letter and punctuation."""
    follows_non_space = _follows_non_whitespace(data)
    is_newline = data == ord("\n")
    is_boundary = ((data == SPACE) | is_newline) & follows_non_space
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:] |= (is_newline & follows_non_space)[:-1] & is_letter[1:]
    is_boundary[1:] |= is_letter[:-1] & _PUNCTUATION.take(data[1:])
    return is_boundary


def _follows_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions whose preceding character is definitely not whitespace.

    In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    """
    mask = np.zeros(len(data), bool)
    mask[1:] = data[:-1] > SPACE
    mask[2:] &= data[:-2] != 0xC2
    mask[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return mask


def _preserves_tokenization(
    tokenizer: Tokenizer, splitter: Callable[[np.ndarray], np.ndarray]
) -> bool:
    """Check whether ``splitter`` preserves the tokenizer's special tokens and pre-tokens."""

    def split_text(text: str) -> list[str]:
        data = np.frombuffer(text.encode(), np.uint8)
        return [
            str(part, "utf-8")
            for part in np.split(data, np.flatnonzero(splitter(data)))
        ]

    def pre_tokenize(text: str) -> list[str]:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        if tokenizer.pre_tokenizer is None:
            return [text]
        return [
            pre_token for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    for added_token in tokenizer.get_added_tokens_decoder().values():
        if len(split_text(added_token.content + " " * added_token.rstrip)) > 1:
            return False
    probe = "".join(
        itertools.chain.from_iterable(itertools.product(_PROBE_PARTS, repeat=3))
    )
    return pre_tokenize(probe) == [
        tok for part in split_text(probe) for tok in pre_tokenize(part)
    ]
