"""Tests for the corpus pipeline. All documents, including the toxic term, are synthetic."""

import random

import pytest

import corpus_pipeline
from ledgercast.llm import bpe
from ledgercast.llm.tables import DOCUMENT_COLUMNS, read_vocabulary
from tests.llm.builders import (
    perturb_text,
    sort_rows,
    random_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

rng = random.Random(0)
PASSAGE = random_text(rng, 60)
CLEAN_TEXTS = {n: random_text(rng, 150) for n in range(100)} | {
    100: f"{random_text(rng, 90)} {PASSAGE}"
}
TOXIC_TEXTS = {n: f"{random_text(rng, 150)} snerk snerk" for n in range(200, 230)}
DUPLICATE_TEXTS = {
    300: CLEAN_TEXTS[0],
    301: perturb_text(rng, CLEAN_TEXTS[1], 2).upper(),
}
UNIQUE_PREFIX = random_text(rng, 80)
TEXTS = (
    CLEAN_TEXTS
    | TOXIC_TEXTS
    | DUPLICATE_TEXTS
    | {400: f"{UNIQUE_PREFIX} {PASSAGE}", 401: PASSAGE}
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [(n, text, "en", "web", len(text)) for n, text in TEXTS.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(n, int(n in TOXIC_TEXTS)) for n in TEXTS if n % 10]
    spark.createDataFrame(labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_removes_toxic_and_duplicate_content_and_preserves_clean_documents(
    spark, folder
):
    encoded_df = corpus_pipeline.run(spark, folder)
    decoded_df = encoded_df.select(
        "doc_id", bpe.decode("token_ids", read_vocabulary()).cast("string")
    )
    assert sort_rows(decoded_df.collect()) == sort_rows(
        (CLEAN_TEXTS | {400: UNIQUE_PREFIX}).items()
    )


def test_mixing_upsamples_and_downsamples_sources(spark, folder):
    docs = spark.createDataFrame(
        [(n, "three words each", "en", "ab"[n >= 60], 16) for n in range(90)], SCHEMA
    )
    copy_counts_df = (
        corpus_pipeline.mix_to_weights(spark, docs, folder)
        .groupBy("source", "doc_id")
        .count()
    )
    assert sort_rows(copy_counts_df.groupBy("source", "count").count().collect()) == [
        ("a", 1, 30),
        ("b", 2, 30),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, folder, name, stage):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", None, 0),
        (None, "no id", "en", None, 5),
    ]
    rows += [
        (3, random_text(rng, 50_000), "en", None, None),
        (4, "twice", "en", None, 5),
        (4, "twice", "en", None, 5),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    result_df = stage(spark, docs, folder)
    if name == "byte_bpe":
        expected = [(doc_id, bool(text)) for doc_id, text, *_ in rows]
        assert sort_rows(
            result_df.selectExpr("doc_id", "n_tokens > 0").collect()
        ) == sort_rows(expected)
    else:
        assert result_df.columns == list(DOCUMENT_COLUMNS)
        assert sort_rows(result_df.collect()) == sort_rows(
            set(rows) if name == "ngram_jaccard_join" else rows
        )
    assert stage(spark, docs.limit(0), folder).collect() == []
