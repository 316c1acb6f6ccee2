import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgercast.errors import ConfigurationError
from ledgercast.llm.bpe import decode, encode
from ledgercast.llm.tables import read_vocabulary
from ledgercast.llm.vocabulary import (
    SPLIT_PATTERN,
    Vocabulary,
    merge_bytes,
    split_pretokens,
)
from tests.llm.builders import (
    EDGE_CASE_FRAGMENTS,
    DOCUMENT_SCHEMA,
    random_edge_case_text,
    sort_rows,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def ranks(vocabulary):
    return vocabulary.ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from([*EDGE_CASE_FRAGMENTS, "l"])).map("".join),
        max_size=5,
    )
)
def test_pretokens_match_split_pattern(texts):
    pretokens, offsets = split_pretokens(pa.array(texts, pa.string()))
    actual = [
        [pretoken.decode() for pretoken in pretokens[a:b].to_pylist()]
        for a, b in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text or "") for text in texts]


def test_merges_match_tiktoken_including_overlapping_equal_pairs(
    vocabulary, ranks, library
):
    rng = random.Random(0)
    for alphabet in ("a", "ab", "etaonh", "-=", "01", "éñ漢"):
        words = [
            "".join(rng.choices(alphabet, k=rng.randrange(1, 90))) for _ in range(100)
        ]
        ids, offsets = vocabulary.encode(pa.array(words))
        for word, start, stop in zip(words, offsets, offsets[1:]):
            assert (
                merge_bytes(word.encode(), ranks)
                == ids[start:stop].tolist()
                == library.encode_ordinary(word)
            )


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, library):
    rng = random.Random(0)
    rows = [
        (n, random_edge_case_text(rng, 60) + random_text(rng, 50)) for n in range(80)
    ]
    rows += [
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (90, None),
        (91, ""),
        (92, random_text(rng, 150_000)),
    ]
    rows += [
        (93, "z" * 30_000),
        (
            94,
            " ".join(
                f"a{chr(code_point)}1" for code_point in range(0xE000, 0x32400, 7)
            ),
        ),
    ]
    encoded_df = encode(
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA)),
        vocabulary,
        block_bytes=100_000,
    )
    actual = encoded_df.select(
        "doc_id", "token_ids", decode("token_ids", vocabulary), "block"
    ).collect()
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode(), "extra")
        for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_encode_handles_empty_table_and_null_text(spark, vocabulary, rows):
    assert sort_rows(
        encode(spark.createDataFrame(rows, DOCUMENT_SCHEMA), vocabulary).collect()
    ) == [(1, [])] * len(rows)


def test_handles_large_ids_invalid_utf8_and_unknown_ids(spark):
    vocabulary = Vocabulary.of(
        {bytes([byte]): byte for byte in range(256)} | {b"ab": 70_000}
    )
    # Synthetic text whose last byte is invalid UTF-8.
    [row] = encode(
        spark.sql("SELECT 1L AS doc_id, string(X'616263FF') AS text"), vocabulary
    ).collect()
    assert row.token_ids == [70_000, *"c�".encode()]
    ids_df = spark.createDataFrame(
        zip([[70_000, 99], [], None, [300], [-1], [10**6], [None]]), "ids ARRAY<INT>"
    )
    assert [row[0] for row in ids_df.select(decode("ids", vocabulary)).collect()] == [
        b"abc",
        b"",
        *[None] * 5,
    ]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ConfigurationError):
        Vocabulary.of({b"a": 0})
