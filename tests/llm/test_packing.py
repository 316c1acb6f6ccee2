import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgercast import runtime
from ledgercast.llm import queries
from ledgercast.llm.packing import assemble_sequences, pack_documents, plan_sequences
from ledgercast.llm.vocabulary import Vocabulary
from tests.llm.builders import DOCUMENT_SCHEMA, random_text, with_conflicting_columns
from tests.support import connect

# One token per byte, so a text's token count equals its length in bytes.
BYTE_VOCABULARY = Vocabulary.of({bytes([byte]): byte for byte in range(256)})


def check_sequence_lengths(pieces, capacity):
    """Assert that sequences have consecutive IDs, have no gaps and fit the capacity; return their lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return list(sequence_lengths.values())


def assert_each_token_packed_once(pieces, rows):
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, token_id)
        for piece in pieces
        for position, token_id in enumerate(
            np.frombuffer(piece.ids, "<u4", piece.length).tolist(), piece.start
        )
    )
    encoded_docs = [(doc_id, (text or "").encode() + b"\0") for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    )


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(0, 7), max_size=5))
def test_each_sequence_is_optimally_filled_from_remaining_pieces(counts):
    remaining = Counter(counts)
    for pieces, repeats in plan_sequences(counts, 30, max_slack=30):
        for _ in range(repeats):
            subset_sums = map(
                sum,
                product(
                    *(
                        range(0, min(length * n, 30) + 1, length)
                        for length, n in remaining.items()
                    )
                ),
            )
            assert sum(length * n for length, n in pieces.items()) == max(
                total for total in subset_sums if total <= 30
            )
            remaining.subtract(pieces)
            assert min(remaining.values()) >= 0
    assert not any(remaining.values())


def test_plan_size_stays_bounded_for_trillions_of_pieces():
    rng = random.Random(0)
    patterns = plan_sequences(
        {length: rng.randrange(10**12 // length) for length in range(1, 1025)},
        1024,
        1024,
    )
    assert len(patterns) < 3000


@pytest.mark.parametrize("max_slack", [0, 0.1, 1])
def test_packs_all_tokens_of_edge_case_rows_with_skewed_lengths(
    spark, monkeypatch, max_slack
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 10**6 * max_slack)
    rng = random.Random(0)
    rows = [(n, random_text(rng, rng.randrange(40))) for n in range(200)] + [
        (n, "x" * 39) for n in range(200, 300)
    ]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "no id"),
        (-3, "twice"),
        (-3, "twice"),
        (-4, "y" * 63),
        (-5, "é" * 50_000),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).selectExpr("*", "1 AS length", "2 AS part")
    pieces = pack_documents(
        docs, BYTE_VOCABULARY, capacity=64, max_slack=max_slack
    ).collect()
    assert_each_token_packed_once(pieces, rows)
    assert min(check_sequence_lengths(pieces, 64)[:-1]) >= 64 * (1 - max_slack)
    assert all(piece.start % 64 == 0 for piece in pieces) == (max_slack == 1)


def test_packs_tighter_than_first_fit_decreasing(spark):
    lengths = [4, 4, 3, 3, 3, 3] * 50
    docs = spark.createDataFrame(
        [(n, "x" * (length - 1)) for n, length in enumerate(lengths)], DOCUMENT_SCHEMA
    )
    pieces = pack_documents(docs, BYTE_VOCABULARY, capacity=10, max_slack=1).collect()
    assert (
        len(pieces) == len(lengths) and check_sequence_lengths(pieces, 10) == [10] * 100
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    docs = spark.createDataFrame(
        [(1, "abcdefgh"), (2, "ijklmno"), (3, "pqrstuv"), (4, "w")], DOCUMENT_SCHEMA
    )
    sequences = assemble_sequences(
        pack_documents(docs, BYTE_VOCABULARY, 10, separator=1, max_slack=1),
        10,
        padding=2,
    )
    actual = [
        (bytes(row.token_ids), row.doc_ids, row.lengths)
        for row in sequences.orderBy("sequence_id").collect()
    ]
    assert actual == [
        (b"ijklmno\1w\1", [2, 4], [8, 2]),
        (b"abcdefgh\1\2", [1], [9]),
        (b"pqrstuv\1", [3], [8]),
    ]


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_documents(spark.createDataFrame([], DOCUMENT_SCHEMA), BYTE_VOCABULARY)
        ).collect()
        == []
    )


def test_query_packs_reference_token_ids_with_little_padding(
    spark, data_root, byte_level_ids
):
    pieces = (
        queries.packed_sequences(spark, data_root / "sf0.01")
        .orderBy("doc_id", "start")
        .collect()
    )
    texts = (
        connect(data_root / "sf0.01")
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    ids_by_doc = {
        n: np.array([*byte_level_ids(text, True), 0], "<u4") for n, text in texts
    }
    packed_counts = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        token_ids = ids_by_doc[doc_id]
        assert (start, checksum, doc_tokens) == (
            packed_counts[doc_id],
            zlib.crc32(token_ids[start : start + length]),
            len(token_ids),
        )
        packed_counts[doc_id] += length
    assert (
        packed_counts
        == {doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()}
        and np.mean(check_sequence_lengths(pieces, 1024)) > 1022
    )
