import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from ledgercast import runtime
from ledgercast.llm import alignment, queries
from ledgercast.llm.alignment import LINK_KINDS, Aligner, align_tokens, count_links
from ledgercast.llm.sparse import Csr
from ledgercast.llm.tables import (
    BYTE_LEVEL_FILE,
    SENTENCE_PIECE_FILE,
    read_vocabulary,
    tokenizer_path,
)
from ledgercast.llm.tokenizing import ByteLevelTokenizer, SentencePieceTokenizer
from ledgercast.llm.vocabulary import Vocabulary
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    random_edge_case_text,
    sort_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import connect

rng = random.Random(0)
ROWS = [
    (n, random_edge_case_text(rng, 40) + " unbelievably tokenized") for n in range(60)
]
ROWS += [
    (60, None),
    (61, ""),
    (62, " "),
    (63, "the sign ▁ reads as a space"),
    (None, "no id"),
    *[(64, "twice")] * 2,
]
ROWS += [(65, random_text(rng, 40_000))]


@pytest.fixture(scope="module")
def tokenizers():
    byte_level = ByteLevelTokenizer.read(
        tokenizer_path(BYTE_LEVEL_FILE), add_space=True
    )
    return byte_level, SentencePieceTokenizer.read(tokenizer_path(SENTENCE_PIECE_FILE))


@pytest.fixture(scope="module")
def plain_alignment(byte_level_ids, sentence_pieces):
    """Return a reference aligner that derives the six alignment lists from both libraries' token byte ranges."""
    a_bytes = read_vocabulary().tokens.to_pylist()
    pieces = sentence_pieces.id_to_piece(list(range(sentence_pieces.get_piece_size())))
    b_bytes = [
        (
            bytes([int(p[3:5], 16)])
            if p.startswith("<0x")
            else p.replace("▁", " ").encode()
        )
        for p in pieces
    ]

    def align(text, kind):
        a, b = (
            (byte_level_ids(f" {text}"), sentence_pieces.encode(text))
            if text
            else ([], [])
        )
        token_bytes = [a_bytes[id_] for id_ in a], [b_bytes[id_] for id_ in b]
        if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
            return [[]] * 6
        a_offsets, b_offsets = (
            [0, *accumulate(map(len, tokens))] for tokens in token_bytes
        )
        shared = set(a_offsets) & set(b_offsets)
        a_ends, b_ends = (
            [i for i, offset in enumerate(side) if offset in shared]
            for side in (a_offsets, b_offsets)
        )
        groups = zip(pairwise(a_ends), pairwise(b_ends))
        links = [
            link
            for a_span, b_span in groups
            for link in product(range(*a_span), range(*b_span))
        ]
        if kind == "overlap":
            links = [
                (i, j)
                for i, j in links
                if max(a_offsets[i], b_offsets[j])
                < min(a_offsets[i + 1], b_offsets[j + 1])
            ]
        if kind == "end":
            links = [(i, j) for i, j in links if a_offsets[i + 1] == b_offsets[j + 1]]
        return [
            a,
            b,
            a_ends[1:],
            b_ends[1:],
            [i for i, _ in links],
            [j for _, j in links],
        ]

    return align


def reference_statistics(alignments):
    links = [
        [(a[i], b[j]) for i, j in zip(a_indices, b_indices)]
        for a, b, _, _, a_indices, b_indices in alignments
    ]
    counts = Counter(pair for doc_links in links for pair in doc_links)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    is_best = {pair: count == max_counts[pair[1]] for pair, count in counts.items()}
    doc_stats = [
        (
            *map(len, lists[:3]),
            len(doc_links),
            sum(map(is_best.get, doc_links)),
            sum(map(counts.get, doc_links)),
        )
        for lists, doc_links in zip(alignments, links)
    ]
    return doc_stats, [(*pair, count, is_best[pair]) for pair, count in counts.items()]


def test_sparse_matmul_and_transpose_match_dense():
    np_rng = np.random.default_rng(0)

    def to_sparse(dense):
        rows, columns = (axis[::-1] for axis in np.nonzero(dense))
        return Csr.summing(rows, columns, dense[rows, columns], dense.shape)

    for density in (0, 0.1, 0.9):
        a, b = (
            np_rng.integers(1, 9, shape) * (np_rng.random(shape) < density)
            for shape in ((13, 7), (11, 7))
        )
        actual, dense = to_sparse(a) @ to_sparse(b).transposed(), np.zeros((13, 11))
        dense[actual.rows(), actual.columns] = actual.values
        assert np.array_equal(dense, a @ b.T) and len(
            actual.values
        ) == np.count_nonzero(dense)


@pytest.mark.parametrize("kind", LINK_KINDS)
def test_groups_and_links_match_byte_range_reference(
    spark, tokenizers, plain_alignment, kind
):
    actual = align_tokens(
        with_conflicting_columns(spark.createDataFrame(ROWS, DOCUMENT_SCHEMA)),
        Aligner(*tokenizers, kind),
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *plain_alignment(text, kind)) for doc_id, text in ROWS
    )


def test_aligns_texts_across_multiple_slices(tokenizers, plain_alignment):
    texts = [random_text(rng, 30_000) + "▁" * (n == 4) for n in range(7)]
    slices = [
        result for _, result in Aligner(*tokenizers, "end").align(pa.array(texts))
    ]
    by_text = [
        list(row)
        for result in slices
        for row in zip(*(lists.to_pylist() for lists in result))
    ]
    assert len(slices) > 1 and by_text == [
        plain_alignment(text, "end") for text in texts
    ]


def test_group_can_exceed_bytes_per_sparse_product():
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    aligner = Aligner(
        *(Vocabulary.of(byte_ranks | {pair: 256}) for pair in (b"ab", b"ba")),
        "end",
        leading_space=False,
    )
    [(_, actual)] = aligner.align(pa.array(["c" + "ab" * 100_000]))
    assert [lists.to_pylist() for lists in actual[2:4]] == [
        [[1, 100_001]],
        [[1, 100_002]],
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_broadcast_and_salted_joins_agree_on_counts_and_tied_best_links(
    spark, tokenizers, plain_alignment, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 0)
        monkeypatch.setattr(alignment, "LINKS_PER_PART", 20)
    actual = count_links(
        with_conflicting_columns(spark.createDataFrame(ROWS, DOCUMENT_SCHEMA)),
        Aligner(*tokenizers),
    )
    doc_stats, pair_stats = reference_statistics(
        [plain_alignment(text, "overlap") for _, text in ROWS]
    )
    assert sort_rows(actual.documents.collect()) == sort_rows(
        (row[0], *stats) for row, stats in zip(ROWS, doc_stats)
    )
    assert sort_rows(actual.pairs.collect()) == sort_rows(pair_stats)
    assert (
        max(Counter(b_id for _, b_id, _, is_best in pair_stats if is_best).values()) > 1
    )


@pytest.mark.parametrize("table", ["sample", "odd", "empty"])
def test_query_returns_statistics_and_group_digest(
    spark, data_root, tmp_path, plain_alignment, table
):
    sample = (
        connect(data_root / "sf0.001")
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    rows = {"sample": sample, "odd": ROWS, "empty": []}[table]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def hash_groups(a, b, a_ends, b_ends, *_):
        spans = (a, pairwise([0, *a_ends])), (b, pairwise([0, *b_ends]))
        sides = (
            [",".join(map(str, ids[start:stop])) for start, stop in groups]
            for ids, groups in spans
        )
        return (
            hashlib.sha256(";".join(map("|".join, zip(*sides))).encode()).hexdigest()
            if a
            else ""
        )

    alignments = [plain_alignment(text, "end") for _, text in rows]
    expected = [
        (row[0], *stats, hash_groups(*lists))
        for row, stats, lists in zip(
            rows, reference_statistics(alignments)[0], alignments
        )
    ]
    assert sort_rows(queries.token_alignments(spark, tmp_path).collect()) == sort_rows(
        expected
    )
