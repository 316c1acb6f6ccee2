"""Queries that run the operators with production settings on the ``documents``, ``labels`` and ``embeddings`` tables."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm import bpe
from ledgercast.llm.alignment import Aligner, Alignment, count_links, to_flat_positions
from ledgercast.llm.arrays import pack_ragged, unpack_ragged
from ledgercast.llm.clustering import cluster_vectors
from ledgercast.llm.embedding_dedup import find_near_duplicate_vectors
from ledgercast.llm.frames import Rows
from ledgercast.llm.jaccard import jaccard_join
from ledgercast.llm.language import fit_languages, identify_languages
from ledgercast.llm.mixing import mix_sources
from ledgercast.llm.neighbours import nearest_neighbours
from ledgercast.llm.packing import pack_documents
from ledgercast.llm.quality import fit_quality, score_quality
from ledgercast.llm.substrings import remove_repeated_passages
from ledgercast.llm.tables import (
    BYTE_LEVEL_FILE,
    SENTENCE_PIECE_FILE,
    read_corpus_table,
    read_documents,
    read_vocabulary,
    tokenizer_path,
)
from ledgercast.llm.token_files import count_tokens, write_token_files
from ledgercast.llm.tokenizing import ByteLevelTokenizer, SentencePieceTokenizer
from ledgercast.llm.toxicity import FactorizationMachine, fit_toxicity, score_toxicity
from ledgercast.operators.ordering import with_row_numbers
from ledgercast.runtime import broadcast_if_small, new_scratch_path

TOXIC_FROM = 0.7
GOOD_FROM = 0.3
N_CLUSTERS = 16

# The fold that each model holds out for evaluation, as (fold index, number of folds).
TOXICITY_FOLD = (1, 3)
QUALITY_FOLD = (0, 5)
LANGUAGE_FOLD = (2, 4)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word spans seen in an earlier document; return word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, folder).select("doc_id", "text"), min_words=13
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D]\s*| \s+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag whether it was held out from training."""
    scored = score_toxicity(
        read_documents(spark, folder), toxicity_model(spark, folder)
    )
    return _scores_to_predictions(scored, TOXICITY_FOLD, TOXIC_FROM)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for quality. Training uses only the positive labels; negative labels are ignored."""
    docs = read_documents(spark, folder)
    is_train = ~_is_held_out(*QUALITY_FOLD)
    trusted = read_corpus_table(spark, folder, "labels").where("quality = 1")
    model = fit_quality(docs.where(is_train), trusted.where(is_train))
    return _scores_to_predictions(score_quality(docs, model), QUALITY_FOLD, GOOD_FROM)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    docs = read_documents(spark, folder)
    held_out = _is_held_out(*LANGUAGE_FOLD)
    predictions = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 over five-word shingles."""
    return jaccard_join(
        read_documents(spark, folder), threshold=0.8, shingle_words=5, count_links=False
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label at a cosine similarity threshold of 0.93."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, folder, "embeddings"), threshold=0.93, within=["label"]
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix, with at most three copies each."""
    docs = read_documents(spark, folder)
    mix_plan = mix_sources(docs, cyclic_weights(docs), share=1.0, max_repeats=3)
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    vocabulary = read_vocabulary()

    def compute_digests(token_lists: pa.ListArray) -> Rows:
        return {
            "n_tokens": token_lists.value_lengths(),
            "ids_sha256": [
                sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in token_lists
            ],
            "decoded_sha256": [
                sha256(text).hexdigest()
                for text in vocabulary.decode(token_lists).to_pylist()
            ],
        }

    docs = read_documents(spark, folder).select("doc_id", "text")
    return bpe.encode_and_summarize(
        docs,
        vocabulary,
        compute_digests,
        "n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Export the documents as flat token files and count tokens per document by scanning the files for separators.

    Every input row is returned, with 0 tokens if its text is null or empty. Empty input returns no rows.
    """
    vocabulary = read_vocabulary()
    output_path = new_scratch_path(spark, "token-files")
    format_options = {
        "separator": int(vocabulary.free_id),
        "dtype": vocabulary.free_id.dtype.str,
    }
    manifest = write_token_files(
        read_documents(spark, folder), vocabulary, output_path, **format_options
    )
    token_counts = count_tokens(manifest, **format_options).join(
        manifest.select("path", "position", "doc_id"), ["path", "position"]
    )
    return token_counts.select("doc_id", "n_tokens", "terminated")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences; return each piece's position and a checksum of its ids."""
    tokenizer = ByteLevelTokenizer.read(
        tokenizer_path(BYTE_LEVEL_FILE), special_tokens=True
    )
    pieces = pack_documents(
        read_documents(spark, folder), tokenizer, capacity=1024, separator=0
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign embeddings to 16 clusters with three k-means iterations, and report inertia and centroid digests."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    assignments, clusters = cluster_vectors(
        vectors, dimensions=64, k=N_CLUSTERS, rounds=3, scale=64, seed=1
    )
    [inertia] = assignments.select(F.try_sum("distance")).first()
    cluster_stats = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(inertia).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    joined = assignments.join(
        broadcast_if_small(cluster_stats, N_CLUSTERS), "cluster", "left"
    )
    return joined.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's byte-level/SentencePiece alignment groups and the frequency of their final token pairs."""
    byte_level = ByteLevelTokenizer.read(
        tokenizer_path(BYTE_LEVEL_FILE), add_space=True
    )
    sentence_piece = SentencePieceTokenizer.read(tokenizer_path(SENTENCE_PIECE_FILE))
    id_strings = pa.array(
        f"{id_}{delimiter}"
        for id_ in range(max(len(byte_level.tokens), len(sentence_piece.tokens)))
        for delimiter in ",|;"
    )

    def compute_digests(alignment: Alignment) -> Rows:
        texts = _format_alignment_groups(alignment, id_strings).to_pylist()
        return {
            "groups_sha256": [
                sha256(memoryview(text)[:-1]).hexdigest() if text else ""
                for text in texts
            ]
        }

    link_counts = count_links(
        read_documents(spark, folder),
        Aligner(byte_level, sentence_piece, links="end"),
        compute_digests,
        "groups_sha256 STRING",
    )
    return link_counts.documents.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def toxicity_model(spark: SparkSession, folder: str) -> FactorizationMachine:
    labels = read_corpus_table(spark, folder, "labels").where(
        ~_is_held_out(*TOXICITY_FOLD)
    )
    return fit_toxicity(
        read_corpus_table(spark, folder, "documents"),
        labels.selectExpr("doc_id", "toxic AS label"),
    )


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources in code point order, with nulls last."""
    numbered = with_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    return numbered.selectExpr("source", "(row_no - 1) % 3 + 1 AS weight")


def _format_alignment_groups(alignment: Alignment, id_strings: pa.Array) -> pa.Array:
    """Format each text's groups as ``a1,a2|b1;a3|b2,b3;``. ``id_strings`` holds every id with each of the three delimiters."""
    a_ids, b_ids = alignment.a_ids, alignment.b_ids
    a_ends = to_flat_positions(alignment.a_ends, a_ids)
    b_ends = to_flat_positions(alignment.b_ends, b_ids)
    a_sizes = np.diff(a_ends, prepend=0)
    b_sizes = np.diff(b_ends, prepend=0)
    ends = a_ends + b_ends
    is_b = np.repeat(
        np.tile([False, True], len(ends)), np.column_stack((a_sizes, b_sizes)).ravel()
    )
    lookup_indices = np.empty(len(is_b), np.int32)
    lookup_indices[~is_b], lookup_indices[is_b] = (
        3 * a_ids.values.to_numpy(),
        3 * b_ids.values.to_numpy(),
    )
    lookup_indices[ends - b_sizes - 1] += 1
    lookup_indices[ends - 1] += 2
    data, offsets = unpack_ragged(id_strings.take(lookup_indices))
    return pack_ragged(
        data, offsets[a_ids.offsets.to_numpy() + b_ids.offsets.to_numpy()]
    )


def _is_held_out(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def _scores_to_predictions(
    scored: DataFrame, fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(*fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
