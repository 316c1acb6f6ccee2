import random
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext

from ledgercast.errors import ConfigurationError
from ledgercast.llm import queries
from ledgercast.llm.token_files import count_tokens, list_token_files, write_token_files
from ledgercast.llm.vocabulary import Vocabulary
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    random_edge_case_text,
    sort_rows,
    random_text,
    with_conflicting_columns,
)

SEPARATOR = 0x0101


def iter_document_spans(tokens):
    start, position = 0, 0
    for i, token in enumerate(tokens):
        if token == SEPARATOR:
            yield position, start, i - start, True
            start, position = i + 1, position + 1
    if start < len(tokens):
        yield position, start, len(tokens) - start, False


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u2", 1 << 22)]
)
def test_merges_document_spans_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    files = {
        "mixed": np.random.default_rng(0)
        .choice([SEPARATOR, 1, 256, 9], 400, p=[0.1, 0.3, 0.3, 0.3])
        .tolist(),
        "one long": [5] * 300 + [SEPARATOR],
        "unterminated": [5] * 20,
        "only separators": [SEPARATOR] * 15,
        "empty": [],
    }
    for name, tokens in files.items():
        (tmp_path / f"{name}.bin").write_bytes(
            np.array(tokens, dtype).tobytes() + b"\x01" * (name == "mixed")
        )
    (tmp_path / "notes.txt").write_text("no tokens")
    files_df = list_token_files(spark, tmp_path)
    invalid_df = spark.createDataFrame(
        [(None, 8), ("file:/nowhere", None)], "path STRING, length BIGINT"
    )
    result_rows = count_tokens(
        with_conflicting_columns(files_df.union(files_df).union(invalid_df)),
        SEPARATOR,
        dtype,
        block_tokens,
    ).collect()
    actual = [
        (row.path.rpartition("/")[2].replace("%20", " "), *row[1:])
        for row in result_rows
    ]
    expected = [
        (f"{name}.bin", *span)
        for name, tokens in files.items()
        for span in iter_document_spans(tokens)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_directory_returns_no_rows_and_out_of_range_separator_raises(
    spark, tmp_path
):
    assert count_tokens(list_token_files(spark, tmp_path), SEPARATOR).collect() == []
    with pytest.raises(ConfigurationError):
        count_tokens(list_token_files(spark, tmp_path), 100_257)


def test_writes_token_ids_and_excludes_failed_attempts_from_manifest(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this failure is made up for the test")

    vocabulary = Vocabulary.of({bytes([byte]): byte for byte in range(256)})
    texts = ["one", None, "", "é two"]
    docs = (
        spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
        .coalesce(1)
        .mapInArrow(fail_first_attempt, DOCUMENT_SCHEMA)
    )
    manifest = write_token_files(
        docs, vocabulary, tmp_path / "tokens", SEPARATOR, ">u4"
    ).collect()
    [path] = {Path(row.path.removeprefix("file:")) for row in manifest}
    assert np.fromfile(path, ">u4").tolist() == [
        token_id for text in texts for token_id in (*(text or "").encode(), SEPARATOR)
    ]
    assert [(row.doc_id, row.position) for row in manifest] == [
        (n, n) for n in range(4)
    ]
    for output_dir, dtype in (
        (tmp_path / "tokens", "<u2"),
        (tmp_path / "narrow", "u1"),
    ):
        with pytest.raises(ConfigurationError):
            write_token_files(docs, vocabulary, output_dir, SEPARATOR, dtype)


@pytest.mark.parametrize("filled", [True, False])
def test_query_counts_tokens_for_edge_case_rows_and_empty_input(
    spark, tmp_path, byte_level_ids, filled
):
    rng = random.Random(0)
    rows = [(n, random_edge_case_text(rng, 40)) for n in range(30)] + [
        (1, "twice"),
        (1, "twice"),
        (None, "no id"),
        (40, None),
    ]
    rows = [*rows, (41, ""), (42, random_text(rng, 150_000))] * filled
    with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.document_token_counts(spark, tmp_path).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, len(byte_level_ids(text)), True) for doc_id, text in rows
    )
