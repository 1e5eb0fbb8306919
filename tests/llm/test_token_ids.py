import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tickbars.llm.queries import FILE_TOKENIZER, PACKING_TOKENIZER
from tickbars.llm.token_ids import TextEncoder
from tickbars.llm.vocabularies import TOKENIZER_DIR_ENV_VAR, vocabulary_path
from tickbars.llm.word_cache import SEPARATORS, WordCache, between

EDGE_CASE_TEXT_STRATEGY = st.text(" \n\r\t \u0085 　\x1caBsé中́.,'!1Σ<|>") | st.text()


def assert_matches_tokenizer(tokenizer, encoder, texts):
    ids, offsets = encoder(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]


@pytest.mark.parametrize("name", [FILE_TOKENIZER, PACKING_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    encoder = TextEncoder(tokenizer.to_str().encode(), end_id=7)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY))
    def check(texts):
        assert_matches_tokenizer(tokenizer, encoder, texts)

    check()


@pytest.mark.parametrize("options", [{"use_regex": False}, {"add_prefix_space": True}])
def test_split_sensitive_tokenizer_falls_back_to_coarser_splits(options):
    tokenizer = Tokenizer.from_file(vocabulary_path(FILE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(**options)
    encoder = TextEncoder(tokenizer.to_str().encode(), end_id=7)
    assert_matches_tokenizer(
        tokenizer, encoder, [*EDGE_CASE_TEXTS[1:], generate_text(0, 100)]
    )


def test_words_are_encoded_once_unless_cache_overflows():
    texts = pa.array([generate_text(seed, 500) for seed in range(3)])
    for max_bytes, expect_recompute in ((2**20, False), (2000, True)):
        seen = []

        def encode_words(words):
            seen.extend(words)
            return [word.upper().encode() for word in words]

        cache = WordCache(
            encode_words, between(~SEPARATORS[:, None] & SEPARATORS), max_bytes
        )
        for _ in range(2):
            assert cache(texts).to_pylist() == [
                text.upper().encode() for text in texts.to_pylist()
            ]
        assert (len(seen) > len(set(seen))) == expect_recompute


def test_unset_tokenizer_dir_error_names_env_var(monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(ValueError, match=TOKENIZER_DIR_ENV_VAR):
        vocabulary_path(FILE_TOKENIZER)
