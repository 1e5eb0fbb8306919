import functools
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    to_multiset,
    frame,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.llm.piece_files import build_model_proto
from tickbars.llm import queries
from tickbars.llm.piece_model import UNIGRAM, PieceModel
from tickbars.llm.token_counts import (
    PreTokenTrie,
    count_tokens,
    piece_log_probabilities,
    aggregate_token_counts,
)
from tickbars.llm.vocabularies import read_vocabulary, vocabulary_path


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def viterbi(path):
    """Return a reference Viterbi function that computes a full text's best score and token count."""
    scores = piece_log_probabilities(PieceModel(read_vocabulary(path)))
    unknown_score = min(scores.values()) - 10

    @functools.cache
    def run_viterbi(text):
        text = " " + text.replace("▁", " ") if text else ""
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            candidates = [
                (best[start][0] + scores[text[start:end]], best[start][1] + 1)
                for start in range(max(end - 16, 0), end)
                if text[start:end] in scores
            ]
            if text[end - 1] not in scores:
                candidates.append(
                    (
                        best[-1][0] + unknown_score,
                        best[-1][1] + len(text[end - 1].encode()),
                    )
                )
            best.append(max(candidates, key=lambda candidate: candidate[0]))
        return best[-1]

    return run_viterbi


def assert_counts(counts_df, rows, viterbi):
    actual = (
        (row.doc_id, row.n_tokens, round(row.log_probability, 2))
        for row in counts_df.collect()
    )
    expected = (
        (doc_id, viterbi(text)[1], round(viterbi(text)[0], 2)) for doc_id, text in rows
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_query_matches_full_text_viterbi(spark, data_dir, recorded, viterbi):
    assert_counts(queries.unigram_token_counts(spark, data_dir), recorded, viterbi)


def test_handles_edge_case_rows(spark, path, viterbi):
    counts_df = count_tokens(
        with_conflicting_columns(frame(spark, make_edge_case_rows())), path
    )
    assert_counts(counts_df, make_edge_case_rows(), viterbi)


def test_empty_input(spark, path):
    assert count_tokens(frame(spark, []), path).collect() == []


def test_unigram_counts_match_sentencepiece(spark, tmp_path):
    rng = random.Random(0)
    pieces = ["▁", "a", "b", "▁a", "ab", "ba", "bb", "▁ab", "aba", "abab", "bac", "a."]
    model_proto = build_model_proto(
        {piece: -rng.uniform(1, 9) for piece in pieces}, UNIGRAM
    )
    (tmp_path / "unigram.model").write_bytes(model_proto)
    rows = [(n, "".join(rng.choices("aaabbb c.", k=n % 40))) for n in range(400)]
    processor = SentencePieceProcessor(model_proto=model_proto)
    counts_df = count_tokens(frame(spark, rows), str(tmp_path / "unigram.model"))
    assert to_multiset(counts_df.select("doc_id", "n_tokens")) == to_multiset(
        (doc_id, len(processor.encode(text))) for doc_id, text in rows
    )


def test_totals_approximate_bpe_token_counts(spark, data_dir, recorded, path):
    docs = queries.read_table(spark, data_dir, "documents")
    totals = aggregate_token_counts(docs, path, ["lang"]).collect()
    encoded = SentencePieceProcessor(model_file=path).encode(
        [text for _, text in recorded]
    )
    assert sum(row.n_documents for row in totals) == len(recorded)
    assert sum(row.n_tokens for row in totals) == pytest.approx(
        sum(map(len, encoded)), rel=0.06
    )


def test_shared_prefix_is_computed_once():
    trie = PreTokenTrie({"a": -1.0, "b": -1.0, "ab": -1.5}, spells_bytes=False)
    terminals = [trie.insert(word) for word in ("abab", "aba", "abb", "ab")]
    assert terminals == [(-3.0, 2), (-2.5, 2), (-2.5, 2), (-1.5, 1)]
    assert trie.nodes_computed == 5
