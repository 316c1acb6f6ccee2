"""Tests that relaying bounds the number of messages each task receives without changing results."""

import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from ledgercast.llm import blocks, bpe
from ledgercast.llm.arrays import mix64
from ledgercast.llm.blocks import Blocks, KeyLookup
from ledgercast.llm.census import read_key_frequencies, count_key_frequencies
from ledgercast.llm.jaccard import jaccard_join
from ledgercast.llm.tables import read_vocabulary
from ledgercast.llm.vocabulary import SPLIT_PATTERN
from tests.llm.builders import DOCUMENT_SCHEMA, perturb_text, sort_rows, random_text
from tests.llm.test_jaccard import brute_force_jaccard
from tests.llm.test_substrings import assert_matches_brute_force

BLOCK_BYTES = 4_000

rng = random.Random(0)
FOOTER = random_text(rng, 15)
ORIGINALS = [f"{random_text(rng, 80)} {FOOTER}" for _ in range(40)]
ROWS = [
    (n, perturb_text(rng, rng.choice(ORIGINALS), rng.randrange(4))) for n in range(120)
]
ROWS += [(None, FOOTER), (200, None), (201, ""), ROWS[0]]


@pytest.fixture(autouse=True)
def always_relayed(monkeypatch):
    monkeypatch.setattr(blocks, "MAX_DIRECT_BLOCKS", 1)


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(ROWS, DOCUMENT_SCHEMA)


def test_task_fan_in_is_bounded_by_sqrt_of_block_count(spark):
    doc_blocks = Blocks.of(
        spark.range(2_000).selectExpr("id AS doc_id", "'' AS text"),
        20 * blocks.BYTES_PER_ROW,
    )
    assert doc_blocks.count == 100

    def request_all_buckets(_, span):
        return {"bucket": np.arange(0, 100, span), "span": np.full(100 // span, span)}

    def merge_requests(requests):
        first_bucket = requests["bucket"][0].as_py()
        span = requests["span"][0].as_py()
        return {
            "bucket": np.arange(first_bucket, first_bucket + span),
            "span": [1] * span,
        }

    def compute_max_fan_in(requests, responses=None):
        downstream_max = 0 if responses is None else max(responses["most"].to_pylist())
        return {"most": [max(len(requests), downstream_max)] * len(requests)}

    responses_df = doc_blocks.consult(
        KeyLookup(
            "span INT",
            "most INT",
            request_all_buckets,
            compute_max_fan_in,
            merge_requests,
            compute_max_fan_in,
        )
    )
    assert tuple(responses_df.selectExpr("count(*)", "max(most)").first()) == (
        100 * 10,
        10,
    )


def test_key_frequencies_return_level_and_min_tag_per_key(spark):
    doc_blocks = Blocks.of(
        spark.range(600).selectExpr("id AS doc_id", "'' AS text"),
        20 * blocks.BYTES_PER_ROW,
    )
    n_blocks = doc_blocks.count
    keys = np.array([0 if n % 3 == 1 else int(n**0.9) for n in range(600)])

    def get_tagged_keys(block):
        ids = block["doc_id"].to_numpy()
        return mix64(keys[ids]), ids.astype(np.uint32) + 7

    def read_frequencies(block, responses):
        return {
            "doc_id": block["doc_id"],
            **read_key_frequencies(
                get_tagged_keys(block)[0], responses, n_blocks
            )._asdict(),
        }

    result_df = doc_blocks.meet(
        count_key_frequencies(doc_blocks, get_tagged_keys),
        read_frequencies,
        "doc_id BIGINT, levels INT, tags BIGINT",
    )
    key_counts = Counter(keys.tolist())
    expected = [
        (
            n,
            (key_counts[key] - 1).bit_length(),
            keys.tolist().index(key) + 7 if key_counts[key] > 1 else 0,
        )
        for n, key in enumerate(keys.tolist())
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_substring_dedup_matches_brute_force(spark):
    assert_matches_brute_force(
        spark, ROWS, 13, block_bytes=BLOCK_BYTES, copies_per_shard=16
    )


def test_jaccard_join_matches_brute_force(docs):
    assert sort_rows(
        jaccard_join(docs, block_bytes=BLOCK_BYTES).collect()
    ) == brute_force_jaccard(ROWS, 0.8, 5)


def test_token_ids_match_tiktoken(docs):
    vocabulary = read_vocabulary()
    ranks = vocabulary.ranks()
    reference_tokenizer = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [
        (doc_id, reference_tokenizer.encode_ordinary(text or ""))
        for doc_id, text in ROWS
    ]
    assert sort_rows(bpe.encode(docs, vocabulary, BLOCK_BYTES).collect()) == sort_rows(
        expected
    )
