"""Tests that the tokenizers produce exactly the same token IDs as their reference libraries."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgercast.errors import ConfigurationError
from ledgercast.llm.tables import BYTE_LEVEL_FILE, SENTENCE_PIECE_FILE, tokenizer_path
from ledgercast.llm.text import split_into_pieces
from ledgercast.llm.tokenizing import ByteLevelTokenizer, SentencePieceTokenizer
from tests.llm.builders import EDGE_CASE_FRAGMENTS, random_edge_case_text, random_text

rng = random.Random(0)
TEXTS = [
    random_edge_case_text(rng, rng.randrange(30)).replace("S", "▁") for _ in range(3000)
]
TEXTS += [
    None,
    "",
    " ",
    "a ",
    "a  ",
    "▁ a",
    "=" * 5000,
    " " * 5000,
    random_text(rng, 120_000) + random_edge_case_text(rng, 300_000),
]
TEXTS += [
    f"a{c}'s 1{c} \n\n{c}  b"
    for c in map(chr, [*range(0x3100), *range(0xE000, 0x32400, 11)])
]


def encode_texts(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(["sliced off", *texts], pa.string())[1:])
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize(
    ("special_tokens", "add_space"), [(True, False), (False, True)]
)
def test_byte_level_ids_match_reference(byte_level_ids, special_tokens, add_space):
    tokenizer = ByteLevelTokenizer.read(
        tokenizer_path(BYTE_LEVEL_FILE), special_tokens, add_space
    )
    expected = [
        byte_level_ids(text and " " * add_space + text, special_tokens)
        for text in TEXTS
    ]
    assert encode_texts(tokenizer, TEXTS) == expected
    assert encode_texts(tokenizer, []) == [] and encode_texts(tokenizer, [None]) == [[]]


def test_sentence_piece_ids_match_reference(sentence_pieces):
    tokenizer = SentencePieceTokenizer.read(tokenizer_path(SENTENCE_PIECE_FILE))
    assert encode_texts(tokenizer, TEXTS) == [
        sentence_pieces.encode(text or "") for text in TEXTS
    ]
    assert encode_texts(tokenizer, []) == [] and encode_texts(tokenizer, [None]) == [[]]


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ConfigurationError):
        ByteLevelTokenizer.read(tokenizer_path("word_bpe_49k.json"))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
    ),
    st.booleans(),
)
def test_splitting_is_lossless_and_whitespace_splits_preserve_tokens(
    byte_level_ids, texts, split_anywhere
):
    pieces, offsets = split_into_pieces(pa.array(texts, pa.string()), 4, split_anywhere)
    for text, (start, stop) in zip(texts, pairwise(offsets), strict=True):
        text_pieces = pieces[start:stop].to_pylist()
        assert text_pieces and "".join(text_pieces) == (text or "")
        if split_anywhere:
            assert all(len(piece.encode()) <= 8 for piece in text_pieces)
        else:
            assert [
                token_id for piece in text_pieces for token_id in byte_level_ids(piece)
            ] == byte_level_ids(text)
