"""Tests for the built-in queries on the sample tables."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from ledgercast.llm import queries, queries_sql
from ledgercast.llm.tables import read_vocabulary
from ledgercast.llm.vocabulary import SPLIT_PATTERN
from tests.support import assert_same_table, connect


@pytest.fixture
def ask(spark, data_root):
    """Return a function that runs SQL over the sample tables and a query's output, registered as ``result``."""

    def run_sql(query, sql):
        connection = connect(data_root / "sf0.01")
        connection.register("result", query(spark, str(data_root / "sf0.01")).toArrow())
        return connection.sql(sql).fetchall()

    return run_sql


@pytest.mark.parametrize(
    "name",
    [
        "repeated_passages",
        "near_duplicate_documents",
        "near_duplicate_embeddings",
        "embedding_clusters",
    ],
)
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    expected = (
        connect(data_dir).sql(getattr(queries_sql, name.upper())).to_arrow_table()
    )
    assert_same_table(getattr(queries, name)(spark, data_dir).toArrow(), expected)


def test_neighbours_have_high_recall(ask):
    sql = """SELECT count(result.rank) / count(*) FROM (
        SELECT q.vec_id AS query_id, c.vec_id FROM embeddings q JOIN embeddings c ON q.vec_id != c.vec_id
        WHERE q.vec_id % 50 = 0
        QUALIFY rank() OVER (PARTITION BY q.vec_id ORDER BY list_cosine_distance(q.embedding, c.embedding)) <= 5
    ) LEFT JOIN result USING (query_id, vec_id)"""
    assert ask(queries.similar_vectors, sql)[0][0] >= 0.9


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "recall"),
    [
        (queries.toxicity_scores, "toxic", 1, 3, 0.7),
        (queries.quality_scores, "quality", 0, 5, 0.9),
    ],
)
def test_classifiers_meet_accuracy_and_per_class_recall_on_held_out_documents(
    ask, query, label, fold, folds, recall
):
    rows = ask(
        query,
        f"SELECT doc_id, held_out, predicted, {label} FROM result LEFT JOIN labels USING (doc_id)",
    )
    assert len(rows) == 1000 and all(
        row[1] == (zlib.crc32(b"%d" % row[0]) % folds == fold) for row in rows
    )
    eval_pairs = np.array([row[2:] for row in rows if row[1] and row[3] is not None])
    assert (eval_pairs[:, 0] == eval_pairs[:, 1]).mean() >= 0.95
    assert all(
        (eval_pairs[eval_pairs[:, 1] == value, 0] == value).mean() >= recall
        for value in (0, 1)
    )


def test_language_identification_is_accurate_on_held_out_documents(ask):
    sql = "SELECT avg((lang = lang_pred)::INT) FROM result JOIN documents USING (doc_id) WHERE held_out"
    assert ask(queries.document_languages, sql)[0][0] >= 0.98


def test_token_digests_match_tiktoken(ask):
    ranks = read_vocabulary().ranks()
    reference_tokenizer = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    sql = """SELECT text, n_tokens, ids_sha256, decoded_sha256 = sha256(text)
        FROM documents LEFT JOIN result USING (doc_id)"""
    for text, *actual in ask(queries.token_round_trip, sql):
        ids = np.array(reference_tokenizer.encode_ordinary(text), "<u4")
        assert actual == [len(ids), hashlib.sha256(ids).hexdigest(), True]


def test_source_mix_meets_targets_within_tolerance(ask):
    sql = "SELECT sum(taken), max(target), sum(size), bool_and(taken <= 3 * size) FROM result GROUP BY source"
    sampled_sizes, targets, sizes, within_limit = zip(*ask(queries.source_mix, sql))
    assert (
        sampled_sizes == pytest.approx(targets, rel=0.02)
        and sum(targets) == pytest.approx(sum(sizes))
        and all(within_limit)
    )


def test_links_embeddings_at_or_above_threshold_only_within_same_label(spark, tmp_path):
    # The second vector has a norm of exactly 100, so its cosine similarity to the first is exactly 0.93.
    axis = [1.0, 0, 0, 0, 0]
    at_threshold = [93.0, 35, 10, 5, 1]
    just_below = [93.0, -35, -10, -5, -2]
    vectors = [axis, at_threshold, just_below, axis, axis, axis, [9.0, 0, 0, 0, 1]]
    table = pa.table(
        {"vec_id": range(7), "embedding": vectors, "label": [0, 0, 0, 1, None, None, 1]}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    actual = (
        queries.near_duplicate_embeddings(spark, tmp_path).orderBy("vec_id").collect()
    )
    assert [row[1:3] for row in actual] == [
        (1, 0),
        (1, 0),
        (0, 2),
        (1, 3),
        (0, 4),
        (0, 5),
        (1, 3),
    ]


@pytest.mark.parametrize(
    "query",
    [queries.toxicity_scores, queries.quality_scores, queries.document_languages],
)
def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path, query):
    before = query(spark, data_root / "sf0.001").toArrow()
    connection = connect(data_root / "sf0.001")
    connection.register("before", before)
    held_out = "doc_id IN (SELECT doc_id FROM before WHERE held_out)"
    replacements = {
        "documents": f"if({held_out}, 'xx', lang) AS lang, 'other' AS source",
        "labels": f"if({held_out}, 1 - toxic, toxic) AS toxic, if({held_out}, 1 - quality, quality) AS quality",
    }
    for table, column_exprs in replacements.items():
        connection.sql(f"SELECT * REPLACE ({column_exprs}) FROM {table}").write_parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert_same_table(query(spark, tmp_path).toArrow(), before)
