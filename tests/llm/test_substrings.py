import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from ledgercast.llm import blocks
from ledgercast.llm.arrays import lengths_to_offsets
from ledgercast.llm.fm_index import FmIndex, WaveletTree
from ledgercast.llm.substrings import remove_repeated_passages
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    perturb_text,
    sort_rows,
    random_text,
    with_conflicting_columns,
    words_of,
)


def brute_force_dedup(rows, width):
    first_doc_by_ngram = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        words = words_of(text)
        for i in range(len(words) - width + 1):
            first_doc_by_ngram.setdefault(tuple(words[i : i + width]), doc_id)
    for doc_id, text in rows:
        words, removed = words_of(text), set()
        for i in range(len(words) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[tuple(words[i : i + width])] < doc_id
            ):
                removed.update(range(i, i + width))
        yield doc_id, len(words), sorted(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def assert_matches_brute_force(spark, rows, width, **options):
    result_rows = remove_repeated_passages(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), width, **options
    ).collect()
    removed = [
        [i for interval in row.removed for i in range(*interval)] for row in result_rows
    ]
    assert [row.n_removed for row in result_rows] == list(map(len, removed))
    actual = [
        (row.doc_id, row.n_words, positions, words_of(row.text))
        for row, positions in zip(result_rows, removed)
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, width))


def test_wavelet_tree_ranks_match_brute_force_and_size_is_near_entropy():
    counts = np.sort(4000 // np.arange(1, 300) ** 2 + 1)
    rng = np.random.default_rng(0)
    sequence = rng.permutation(np.repeat(np.arange(len(counts)), counts))
    tree = WaveletTree(sequence, counts)
    symbols = rng.choice(sequence, 500)
    positions = rng.integers(0, len(sequence) + 1, (1, 500))
    expected = [
        (sequence < s).sum() + (sequence[:p] == s).sum()
        for s, p in zip(symbols, positions[0])
    ]
    assert tree.sorted_places(symbols, positions)[0].tolist() == expected
    assert tree.n_bits < -(counts * np.log2(counts / len(sequence))).sum() + len(
        sequence
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.text("abc", min_size=1, max_size=25)),
        min_size=1,
        max_size=7,
    )
)
def test_matching_statistics_equal_brute_force_search_over_lower_doc_ids(passages):
    doc_ids, texts = zip(*passages)
    _, symbols = np.unique(list("".join(texts)), return_inverse=True)
    index_args = symbols, lengths_to_offsets([*map(len, texts)]), np.array(doc_ids)

    def get_longest_match_length(suffix, doc_id):
        return sum(
            any(
                suffix[: n + 1] in text
                for other_id, text in passages
                if other_id < doc_id
            )
            for n in range(len(suffix))
        )

    expected = [
        get_longest_match_length(text[i:], doc_id)
        for doc_id, text in passages
        for i in range(len(text))
    ]
    assert FmIndex(*index_args).matching_statistics(*index_args).tolist() == expected


@pytest.mark.parametrize(
    ("width", "vocabulary", "copies_per_shard"),
    [(13, 500, 256), (13, 2, 2), (4, 9, 4), (1, 900, 2)],
)
def test_dedup_matches_brute_force_with_and_without_sharding_frequent_anchors(
    spark, width, vocabulary, copies_per_shard
):
    rng = random.Random(width)
    texts, passage = [
        random_text(rng, rng.randrange(1, 400), vocabulary) for _ in range(25)
    ], random_text(rng, 60, vocabulary)
    texts += [perturb_text(rng, rng.choice(texts), rng.randrange(6)) for _ in range(30)]
    texts += [
        f"{random_text(rng, rng.randrange(9))} {perturb_text(rng, passage, 1)} {random_text(rng, 5)}"
        for _ in range(40)
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    assert_matches_brute_force(
        spark, rows, width, block_bytes=12_000, copies_per_shard=copies_per_shard
    )


def test_handles_edge_case_rows_and_long_texts(spark):
    rng = random.Random(1)
    short_text = random_text(rng, 13)
    long_text = random_text(rng, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, short_text),
        (4, short_text),
        (4, short_text),
        (4, f"{short_text} more"),
        (5, short_text),
    ]
    rows += [
        (6, short_text.rpartition(" ")[0]),
        (7, short_text.upper()),
        (8, long_text),
        (9, f"new {long_text[-300:]}"),
        (10, long_text),
    ]
    rows += [(11, "same " * 5000), (12, "same " * 14), (2**63 - 1, "x" * 100_000)]
    assert_matches_brute_force(spark, rows, 13)


def test_task_retries_do_not_change_results(spark, monkeypatch):
    original_fn = blocks._opened

    def fail_first_attempt(rows):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for this test")
        return original_fn(rows.take(np.random.default_rng().permutation(len(rows))))

    monkeypatch.setattr(blocks, "_opened", fail_first_attempt)
    rng = random.Random(2)
    assert_matches_brute_force(
        spark, [(n // 2, random_text(rng, 40, 3)) for n in range(60)], 7
    )


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [
        (1, " a b\tc "),
        (2, "x\ty a b c\nz"),
        (3, "a b c\n\ny  z"),
        (4, "w\na b c"),
        (5, "a b c"),
        (6, None),
    ]
    actual = (
        remove_repeated_passages(
            with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA)), 3
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        " a b\tc ",
        "x\ty\nz",
        "y  z",
        "w",
        "",
        None,
    ]
    assert (
        actual[0].n_words,
        actual[0].block,
        actual[0].row,
        actual[0]["odd.`name"],
    ) == (3, "extra", "extra", "extra")


def test_shuffles_text_once_and_empty_input_returns_no_rows(spark):
    deduped_df = remove_repeated_passages(
        spark.createDataFrame([(1, "a b"), (2, "a b")], DOCUMENT_SCHEMA), 2
    )
    deduped_df.collect()
    assert (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )
    assert (
        remove_repeated_passages(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect()
        == []
    )
