"""Count tokens under a unigram vocabulary (Kudo, 2018) without materializing them.

The forward pass over a pre-token depends only on the prefix read so far. Each task therefore
inserts its distinct pre-tokens into a trie and computes forward scores once per node, sharing them
across all pre-tokens with that prefix. A pre-token's terminal node stores its token count, and a
document's count is the sum over its pre-tokens. Texts are never shuffled.
"""

import math
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.arrays import (
    flatten_values,
    parent_indices,
    cache_per_worker,
    slice_by_bytes,
)
from tickbars.llm.documents import unicode_text
from tickbars.llm.piece_model import UNIGRAM, PieceModel
from tickbars.llm.vocabularies import read_vocabulary
from tickbars.llm.word_cache import WordCache

_TERMINAL_DTYPE = np.dtype([("log_probability", "<f8"), ("n_tokens", "<i4")])
# An out-of-vocabulary character scores this much below the rarest piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
# Reset the trie after this many nodes. Pre-tokens are sorted, so little prefix reuse is lost.
_MAX_NODES = 2**14
_PIECE_END_KEY = ""


def count_tokens(
    docs: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``n_pre_tokens``, ``n_tokens`` and ``log_probability`` per row.

    Text is split into pre-tokens at space and punctuation boundaries that no piece can span. The
    last two columns describe the most probable segmentation under ``piece_log_probabilities``,
    with ties broken by the longer last piece. BOS and EOS tokens are not counted. Out-of-vocabulary
    characters count as one token per byte if the model has byte fallback; otherwise each
    consecutive run counts as one token.

    Null or empty text has a count of 0, and texts are never truncated. Every input row produces an
    output row regardless of its id, including duplicates. Empty input produces empty output.
    """
    get_reader = cache_per_worker(
        docs.sparkSession, _build_terminal_reader, read_vocabulary(model_path)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                terminals, offsets = get_reader()(batch["text"][rows])
                row_idx, n_rows = parent_indices(offsets), len(offsets) - 1
                sums = {
                    name: np.bincount(row_idx, terminals[name], n_rows)
                    for name in _TERMINAL_DTYPE.names
                }
                yield pa.record_batch(
                    {
                        "kept": batch["kept"][rows],
                        "n_pre_tokens": np.diff(offsets),
                        "n_tokens": sums["n_tokens"].astype(np.int64),
                        "log_probability": sums["log_probability"].astype(np.float64),
                    }
                )

    texts_df = docs.select(F.struct(*keep).alias("kept"), unicode_text().alias("text"))
    schema = texts_df.select("kept").schema.toDDL()
    counts_df = texts_df.mapInArrow(
        count_partition,
        f"{schema}, n_pre_tokens long, n_tokens long, log_probability double",
    )
    return counts_df.select("kept.*", *counts_df.columns[1:])


def aggregate_token_counts(
    docs: DataFrame, model_path: str, by: Sequence[str]
) -> DataFrame:
    """Count documents, pre-tokens and tokens grouped by ``by``, for weighting a training mix."""
    sums = [F.sum(name).alias(name) for name in ("n_pre_tokens", "n_tokens")]
    counts_df = count_tokens(docs, model_path, keep=by)
    return counts_df.groupBy(*by).agg(F.count("*").alias("n_documents"), *sums)


def piece_log_probabilities(model: PieceModel) -> dict[str, float]:
    """Return a unigram model's scores, or rank-based Zipf estimates for a BPE vocabulary.

    With Zipf estimates, token counts only approximate those of the model's own encoder.
    """
    if model.model_type == UNIGRAM:
        return {piece: model.scores[piece_id] for piece, piece_id in model.ids.items()}
    harmonic = sum(1 / rank for rank in range(1, len(model.ids) + 1))
    return {
        piece: -math.log(rank * harmonic) for rank, piece in enumerate(model.ids, 1)
    }


class PreTokenTrie:
    """A trie of pre-tokens that caches the Viterbi forward state for each prefix.

    Each node is (children, score, token count, ends with unknown, matches). A match is a candidate
    piece that started at an earlier node and may still be completed. It holds its vocabulary trie
    state and the score and token count at its start.
    """

    def __init__(self, log_probabilities: dict[str, float], spells_bytes: bool):
        self._vocabulary: dict = {}
        for piece, score in log_probabilities.items():
            state = self._vocabulary
            for character in piece:
                state = state.setdefault(character, {})
            state[_PIECE_END_KEY] = score
        self._characters = {piece for piece in log_probabilities if len(piece) == 1}
        self._unknown_score = (
            min(log_probabilities.values(), default=0.0) - _UNKNOWN_PENALTY
        )
        self._spells_bytes = spells_bytes
        self._root = ({}, 0.0, 0, False, [(self._vocabulary, 0.0, 0)])
        self.nodes_computed = 0

    def insert(self, pre_token: str) -> tuple[float, int]:
        """Insert a pre-token and return its best score and token count, reusing cached prefixes."""
        node = self._root
        for character in pre_token:
            child = node[0].get(character)
            if child is None:
                child = node[0][character] = self._step(node, character)
                self.nodes_computed += 1
                if self.nodes_computed % _MAX_NODES == 0:
                    self._root[0].clear()
            node = child
        return node[1], node[2]

    def _step(self, parent: tuple, character: str) -> tuple:
        _, parent_score, parent_count, after_unknown, open_matches = parent
        best_score = -math.inf
        count = 0
        is_unknown = False
        matches = []
        for state, start_score, start_count in open_matches:
            if (state := state.get(character)) is not None:
                matches.append((state, start_score, start_count))
                score = state.get(_PIECE_END_KEY)
                if score is not None and start_score + score > best_score:
                    best_score = start_score + score
                    count = start_count + 1
        if (
            character not in self._characters
            and parent_score + self._unknown_score > best_score
        ):
            n_tokens = (
                len(character.encode())
                if self._spells_bytes
                else int(not after_unknown)
            )
            best_score = parent_score + self._unknown_score
            count = parent_count + n_tokens
            is_unknown = True
        matches.append((self._vocabulary, best_score, count))
        return {}, best_score, count, is_unknown, matches


def _build_terminal_reader(content: bytes):
    """Build a function mapping texts to their pre-tokens' terminal values and per-text offsets."""
    model = PieceModel(content)
    trie = PreTokenTrie(piece_log_probabilities(model), bool(model.byte_ids))

    def insert_all(pre_tokens: list[str]) -> list[bytes]:
        terminals = {
            word: struct.pack("<di", *trie.insert(word)) for word in sorted(pre_tokens)
        }
        return [terminals[word] for word in pre_tokens]

    cache = WordCache(insert_all, model.cuts)
    return lambda texts: flatten_values(cache(model.prepare(texts)), _TERMINAL_DTYPE)
