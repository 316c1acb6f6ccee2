"""Tests that blocks stay small even when duplicates of one row, including its id, make up much of the corpus."""

import random

import pytest

from ledgercast.llm import bpe
from ledgercast.llm.blocks import Blocks
from ledgercast.llm.jaccard import jaccard_join
from ledgercast.llm.vocabulary import Vocabulary
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    sort_rows,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_jaccard import brute_force_jaccard
from tests.llm.test_substrings import assert_matches_brute_force

BLOCK_BYTES = 10_000

rng = random.Random(0)
PASSAGE = random_text(rng, 30)
DUPLICATE_PASSAGE_ROWS = [
    (None, None),
    (None, PASSAGE),
    (5, f"{PASSAGE} {random_text(rng, 20)}"),
    (7, random_text(rng, 20)),
]
ROWS = [
    (1, PASSAGE),
    (5, "another text"),
    (None, ""),
    (9, DUPLICATE_PASSAGE_ROWS[2][1]),
    *DUPLICATE_PASSAGE_ROWS * 50,
]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(ROWS, DOCUMENT_SCHEMA)


def test_deduplicates_rows_only_if_they_would_overflow_a_block(docs):
    assert Blocks.of(docs, BLOCK_BYTES).rows.count() == len(set(ROWS))
    assert Blocks.of(docs, 10 * BLOCK_BYTES).rows.count() == len(ROWS)


def test_substring_dedup_applies_to_every_duplicate_row(spark):
    assert_matches_brute_force(spark, ROWS, 13, block_bytes=BLOCK_BYTES)


def test_jaccard_join_links_duplicate_rows_with_no_other_matches(docs):
    assert sort_rows(
        jaccard_join(docs, block_bytes=BLOCK_BYTES).collect()
    ) == brute_force_jaccard(ROWS, 0.8, 5)


def test_encodes_every_duplicate_row_and_preserves_its_columns(spark):
    vocabulary = Vocabulary.of({bytes([byte]): byte for byte in range(256)})
    docs = spark.createDataFrame(
        [(*row, n) for n, row in enumerate(ROWS)], f"{DOCUMENT_SCHEMA}, row_key INT"
    )
    actual = (
        bpe.encode(with_conflicting_columns(docs), vocabulary, BLOCK_BYTES)
        .orderBy("row_key")
        .collect()
    )
    expected = [
        (doc_id, list((text or "").encode()), n, "extra")
        for n, (doc_id, text) in enumerate(ROWS)
    ]
    assert [
        (row.doc_id, row.token_ids, row.row_key, row.row) for row in actual
    ] == expected


def test_task_count_scales_with_text_size(docs, monkeypatch):
    default_tasks = Blocks.of(docs, 1_000).tasks
    monkeypatch.setattr("ledgercast.llm.blocks.TASK_BYTES", 5_000)
    blocks = Blocks.of(docs, 1_000)
    n_partitions = blocks.each(
        blocks.rows, "block", lambda _: {}, "n INT"
    ).rdd.getNumPartitions()
    assert (
        default_tasks < n_partitions == blocks.tasks
        and 4 <= blocks.count / n_partitions <= 5
    )
