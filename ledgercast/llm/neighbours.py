"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH (Andoni et al., 2015).

Each hash table applies a pseudo-random rotation (three rounds of sign flips and a fast Hadamard transform) and hashes
the vector to its nearest signed axis. Larger corpora concatenate several such hashes to keep bucket sizes stable.
A query also probes the buckets of its next-nearest axes, and the candidates are reranked by exact similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.llm.arrays import ranges, run_offsets
from ledgercast.llm.frames import (
    Rows,
    make_split_count_joiner,
    map_batches,
    map_cogroups,
    require,
)
from ledgercast.llm.vectors import (
    hash_columns,
    batch_indices_by_length,
    is_valid_vector,
    to_scaled_matrix,
    to_normalized_matrix,
)
from ledgercast.runtime import broadcast_if_small, materialize

ROTATION_ROUNDS = 3
MIN_AXES = 16
SCORES_AT_A_TIME = 1 << 20

# A query with too few candidates is retried with 2 ** WIDENING_BITS times the coverage. Once the probe count reaches
# MANY_PROBES, retries use coarser buckets instead, so the probe list stays short regardless of index size.
WIDENING_BITS = 3
MANY_PROBES = 256

_BUCKET = ["length", "bucket"]


@dataclass(frozen=True)
class CrossPolytopeLsh:
    """An LSH family of ``tables`` hash tables, each with ``2 ** bits`` buckets but at least one per signed axis."""

    tables: int
    bits: int
    seed: int = 0

    def n_buckets(self, length: int) -> int:
        """Return the number of buckets per table for vectors of this length."""
        return max(1 << self.bits, 2 * _padded_dimension(length))

    def probe(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Return the top ``probes`` buckets for each vector and table, starting with the vector's own bucket."""
        return np.stack(
            [self._probe_table(vectors, table, probes) for table in range(self.tables)],
            axis=1,
        )

    def _probe_table(self, vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        padded_dim = _padded_dimension(vectors.shape[1])
        padded = np.pad(
            vectors.T.astype(np.float32), ((0, padded_dim - vectors.shape[1]), (0, 0))
        )
        rng = np.random.default_rng([self.seed, table])
        bits_per_hash = padded_dim.bit_length()
        buckets = np.full((len(vectors), 1), table)
        scores = np.zeros((len(vectors), 1), np.float32)
        for bits_left in range(max(self.bits, bits_per_hash), 0, -bits_per_hash):
            bits = min(bits_left, bits_per_hash)
            rotated = rotate_randomly(padded, rng)[: 1 << bits - 1].T
            axes, axis_scores = _top_k_per_row(np.hstack((rotated, -rotated)), probes)
            candidate_buckets = (
                buckets[:, :, None] << bits | axes[:, None, :]
            ).reshape(len(vectors), -1)
            top_idx, scores = _top_k_per_row(
                (scores[:, :, None] + axis_scores[:, None, :]).reshape(
                    len(vectors), -1
                ),
                probes,
            )
            buckets = np.take_along_axis(candidate_buckets, top_idx, axis=1)
        return buckets


def rotate_randomly(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply a pseudo-random rotation to column vectors in ``O(d log d)`` each. ``d`` must be a power of two."""
    dim, n_vectors = columns.shape
    for _ in range(ROTATION_ROUNDS):
        columns = columns * (rng.choice([-1, 1], (dim, 1)) / math.sqrt(dim)).astype(
            columns.dtype
        )
        for level in range(dim.bit_length() - 1):
            halves = columns.reshape(1 << level, 2, -1)
            columns = np.stack(
                (halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]), axis=1
            )
        columns = columns.reshape(dim, n_vectors)
    return columns


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.98,
    tables: int = 8,
    bucket_rows: int = 512,
    tuning_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score`` (double-precision cosine similarity). Ties go to
    the smaller id. A query never matches its own id or a vector of a different dimension, and returns fewer than ``k``
    rows only if there are no more eligible vectors. Every vector is indexed; the probe count is tuned to the minimum
    that reaches the target ``recall`` on a sample of at most ``tuning_queries`` queries. Queries with fewer than ``k``
    results are retried with a progressively wider search.

    Rows with a null id and vectors that are null, empty, zero or non-finite are dropped. Duplicate ids are deduplicated
    by keeping the highest score. Other columns are ignored, and empty input returns no rows.
    """
    require(
        min(k, tables, bucket_rows, tuning_queries) >= 1 and 0 < recall <= 1,
        "counts and recall must be positive",
    )
    valid_queries = materialize(_filter_valid_vectors(queries))
    # Among identical vectors, only the first k other than the query itself can ever be returned.
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy(hash_columns("embedding")).orderBy("vec_id")
    )
    corpus = materialize(
        _filter_valid_vectors(vectors)
        .withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= k + 1)
        .drop("copy")
    )
    family = CrossPolytopeLsh(
        tables, (corpus.count() // bucket_rows).bit_length(), seed
    )
    tile_rows = 8 * bucket_rows

    sample = materialize(
        valid_queries.orderBy(F.xxhash64(F.lit(seed), "vec_id", "embedding")).limit(
            tuning_queries
        )
    )
    ground_truth = _search_buckets(
        _build_single_bucket_entries(corpus),
        _build_single_bucket_entries(sample),
        k,
        tile_rows,
    )
    return _search_with_widening_probes(
        corpus,
        valid_queries,
        family,
        _tune_probe_count(family, sample, corpus, ground_truth, recall),
        k,
        tile_rows,
    )


def _search_with_widening_probes(
    corpus: DataFrame,
    pending_queries: DataFrame,
    family: CrossPolytopeLsh,
    probes: int,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Search the index, widening and retrying until every query has ``k`` results or all buckets have been probed."""
    index, results = _hashed(corpus, family, 1), []
    while True:
        query_entries = _hashed(pending_queries, family, probes)
        matches = materialize(
            _search_buckets(
                _filter_probed_buckets(index, query_entries) if results else index,
                query_entries,
                k,
                tile_rows,
            )
        )
        completed_ids = matches.where(F.col("rank") == k).select("query_id")
        pending_queries = materialize(
            pending_queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        min_dim, max_dim = pending_queries.selectExpr(
            "min(size(embedding))", "max(size(embedding))"
        ).first()
        if max_dim is None or probes >= family.n_buckets(max_dim):
            return reduce(DataFrame.union, results, matches)
        results.append(matches.join(completed_ids, "query_id", "left_semi"))
        coarser_family = replace(family, bits=max(family.bits - WIDENING_BITS, 0))
        if probes >= MANY_PROBES and coarser_family.n_buckets(
            min_dim
        ) < family.n_buckets(min_dim):
            family = coarser_family
            index = _hashed(
                corpus.where(F.size("embedding").between(min_dim, max_dim)),
                coarser_family,
                1,
            )
        else:
            probes <<= WIDENING_BITS


def _padded_dimension(length: int) -> int:
    return max(MIN_AXES, 1 << (length - 1).bit_length())


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where(is_valid_vector()).select(
        F.col("vec_id").cast("long"), "embedding"
    )


def _build_index_entries(vectors: DataFrame, bucket: str) -> DataFrame:
    return vectors.selectExpr(
        "vec_id", "embedding", "size(embedding) AS length", f"{bucket} AS bucket"
    )


def _build_single_bucket_entries(vectors: DataFrame) -> DataFrame:
    return _build_index_entries(vectors, "explode(array(0L))")


def _filter_probed_buckets(index: DataFrame, query_entries: DataFrame) -> DataFrame:
    """Filter the index to the probed buckets, which keeps the shuffle small when there are few queries."""
    probed_buckets = materialize(query_entries.select(*_BUCKET).distinct())
    return index.join(
        broadcast_if_small(probed_buckets, probed_buckets.count()), _BUCKET, "left_semi"
    )


def _hashed(vectors: DataFrame, family: CrossPolytopeLsh, probes: int) -> DataFrame:
    """Hash each vector to ``probes`` buckets per table and return one row per vector and bucket."""

    def add_buckets(batch: pa.RecordBatch) -> Iterator[Rows]:
        for indices in batch_indices_by_length(
            batch["embedding"], _vectors_per_batch(probes)
        ):
            ids, embeddings = batch.take(indices).columns
            buckets = family.probe(to_normalized_matrix(embeddings), probes).reshape(
                len(indices), -1
            )
            yield {"vec_id": ids, "embedding": embeddings, "buckets": list(buckets)}

    schema = f"vec_id BIGINT, embedding {dict(vectors.dtypes)['embedding']}, buckets ARRAY<BIGINT>"
    return _build_index_entries(
        materialize(map_batches(vectors, add_buckets, schema)), "explode(buckets)"
    )


def _vectors_per_batch(probes: int) -> int:
    return max(1, min(1024, SCORES_AT_A_TIME // probes**2))


def _tune_probe_count(
    family: CrossPolytopeLsh,
    sample: DataFrame,
    corpus: DataFrame,
    ground_truth: DataFrame,
    recall: float,
) -> int:
    """Return the minimum number of probes per table that reaches the target ``recall`` on the sample."""
    true_pairs = materialize(ground_truth.select("query_id", "vec_id"))
    pairs = corpus.join(
        broadcast_if_small(true_pairs, true_pairs.count()), "vec_id"
    ).dropDuplicates(["query_id", "vec_id"])
    pairs = pairs.join(sample.toDF("query_id", "query"), "query_id").where(
        "size(query) = size(embedding)"
    )
    pairs = pairs.select("query", "embedding").toArrow()
    required_probes = np.full(pairs.num_rows, np.inf)
    probes = 1
    while np.isfinite(required_probes).sum() < recall * len(required_probes):
        probes *= 4
        for indices in batch_indices_by_length(
            pairs["query"], _vectors_per_batch(probes)
        ):
            queries, neighbours = (
                to_normalized_matrix(column.take(indices)) for column in pairs.columns
            )
            hits = (family.probe(queries, probes) == family.probe(neighbours, 1)).any(
                axis=1
            )
            required_probes[indices] = np.where(
                hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf
            )
    return (
        int(np.sort(required_probes)[math.ceil(recall * len(required_probes)) - 1])
        if len(required_probes)
        else 1
    )


def _search_buckets(
    index: DataFrame, query_entries: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return each query's top ``k`` matches in its buckets. Skewed buckets are split into tiles of bounded size."""
    entries = index.select(*_BUCKET, F.lit(True).alias("is_filed")).union(
        query_entries.select(*_BUCKET, F.lit(False))
    )
    split_counts = entries.groupBy(*_BUCKET).agg(
        F.ceil(F.greatest(F.count_if("is_filed"), F.lit(1)) / tile_rows).alias(
            "n_columns"
        ),
        F.ceil(F.greatest(F.count_if(~F.col("is_filed")), F.lit(1)) / tile_rows).alias(
            "n_rows"
        ),
    )
    with_split_counts = make_split_count_joiner(split_counts, _BUCKET)

    def assign_tiles(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        salt_expr = f"pmod(xxhash64(vec_id, embedding), n_{salt_axis}s) AS {salt_axis}"
        replica_expr = f"explode(sequence(0L, n_{replica_axis}s - 1)) AS {replica_axis}"
        return with_split_counts(df).selectExpr(*df.columns, salt_expr, replica_expr)

    tiled_dfs = assign_tiles(query_entries, "row", "column"), assign_tiles(
        index, "column", "row"
    )
    schema = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    candidates = map_cogroups(
        *tiled_dfs, [*_BUCKET, "row", "column"], partial(_rerank, k=k), schema
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _rerank(queries: pa.Table, corpus: pa.Table, k: int) -> Rows:
    """Return each query's top candidates within one tile.

    Candidates are selected with a matrix product. Its rounding varies between tiles, so they are rescored pairwise.
    """
    if not queries.num_rows or not corpus.num_rows:
        return {}
    query_ids = queries["vec_id"].to_numpy()
    corpus_ids = corpus["vec_id"].to_numpy()
    query_matrix = to_scaled_matrix(queries["embedding"])
    corpus_matrix = to_scaled_matrix(corpus["embedding"])
    query_norms = np.linalg.norm(query_matrix, axis=1)
    corpus_norms = np.linalg.norm(corpus_matrix, axis=1)
    n_candidates = min(
        len(corpus_ids), k + len(corpus_ids) - len(np.unique(corpus_ids))
    )
    batch_size = max(1, SCORES_AT_A_TIME // len(corpus_ids))
    results = []
    for start in range(0, len(query_ids), batch_size):
        batch_slice = slice(start, start + batch_size)
        approx_scores = query_matrix[batch_slice] @ corpus_matrix.T / corpus_norms
        approx_scores[query_ids[batch_slice, None] == corpus_ids] = -np.inf
        rows, columns = np.nonzero(
            approx_scores
            > np.partition(approx_scores, -n_candidates, axis=1)[:, [-n_candidates]]
            - 1e-9
        )
        rows, scores = rows + start, np.empty(len(rows))
        for chunk in np.array_split(
            np.arange(len(rows)),
            1 + len(rows) * corpus_matrix.shape[1] // SCORES_AT_A_TIME,
        ):
            scores[chunk] = (
                query_matrix[rows[chunk]] * corpus_matrix[columns[chunk]]
            ).sum(axis=1)
        scores /= query_norms[rows] * corpus_norms[columns]
        top_idx = np.lexsort((corpus_ids[columns], -scores, rows))[
            ranges(0, np.diff(run_offsets(rows))) < n_candidates
        ]
        results.append(
            (query_ids[rows[top_idx]], corpus_ids[columns[top_idx]], scores[top_idx])
        )
    return dict(
        zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
    )


def _top_k_per_row(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``k`` largest entries in each row, in descending order."""
    indices = (
        values.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-values, axis=1, kind="stable")[:, :k]
    )
    return indices, np.take_along_axis(values, indices, axis=1)
