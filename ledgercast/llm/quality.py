"""A quality classifier trained without negative labels, by non-negative positive-unlabelled learning (Kiryo et al., 2017).

Unlabelled text is positive (high quality) with some probability, the class *prior*, and negative otherwise. The risk on
negatives is therefore the risk on unlabelled text minus the prior-weighted risk on trusted text. A flexible model can
overfit and drive that estimate below zero; whenever it does, training takes a gradient ascent step instead.

The model combines two feature sets. Hashed words and character n-grams feed a linear model, and surface features, such
as text length and symbol ratio, feed a small neural network.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgercast.llm.arrays import (
    mix64,
    offsets_to_list_indices,
    pack_ragged,
    run_offsets,
    sums,
    unpack_ragged,
)
from ledgercast.llm.frames import bounded_sample, map_texts, require
from ledgercast.llm.learning import Adam, sigmoid
from ledgercast.llm.text import (
    LETTER,
    NUMBER,
    SYMBOL,
    Characters,
    hash_ngrams,
    hash_spans,
    ngram_starts,
    split_words,
    split_into_pieces,
    iter_text_slices,
)
from ledgercast.runtime import broadcast_if_small

N_SIGNALS = 14
NGRAM_LENGTHS = (1, 2, 3)
HIDDEN_UNITS = 32
TRAINING_STEPS = 400
BATCH_ROWS = 128
LEARNING_RATE = 0.03
WEIGHT_PENALTY = 1.0
NGRAM_PENALTY = 0.5
PRIOR_FOLDS = 3

# Each bucket stores the square root of its relative n-gram frequency, quantized to a byte where this value means 1.
_UINT8_MAX = 255

# Divisor for the quantized values, so that all buckets combined have about the same variance as the surface features.
NGRAM_SCALE = 64


@dataclass(frozen=True)
class QualityModel:
    """Weights and standardization statistics for ``text_features``, and the class prior used in training."""

    prior: float
    means: np.ndarray
    spreads: np.ndarray
    gram_means: np.ndarray
    inner_weights: np.ndarray
    inner_bias: np.ndarray
    outer_weights: np.ndarray
    outer_bias: np.ndarray
    gram_weights: np.ndarray

    def layers(
        self, features: np.ndarray, dtype: type = np.float64
    ) -> tuple[np.ndarray, ...]:
        """Run a forward pass and return the standardized signals, n-gram inputs, hidden activations and scores."""
        signals = (features["signals"] - self.means) / self.spreads
        ngrams = features["grams"].astype(dtype)
        weights = self.gram_weights
        hidden = np.maximum(signals @ self.inner_weights + self.inner_bias, 0)
        ngram_logits = (
            ngrams @ weights.astype(dtype) / NGRAM_SCALE - self.gram_means @ weights
        )
        return (
            signals,
            ngrams,
            hidden,
            sigmoid(hidden @ self.outer_weights + ngram_logits + self.outer_bias),
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        features = text_features(texts, len(self.gram_weights) // 2)
        return np.where(
            features["signals"][:, 0] > 0, self.layers(features)[-1].round(12), 0
        )


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    max_rows: int = 20_000,
    n_buckets: int = 1024,
    seed: int = 0,
) -> QualityModel:
    """Fit a model with documents whose ``doc_id`` is in ``trusted`` as positives and all ``docs`` as unlabelled data.

    Each set is sampled to at most ``max_rows`` documents, and the driver collects slightly more than ``2 * n_buckets``
    bytes per document, regardless of its length. If omitted, ``prior`` (the fraction of high-quality text in ``docs``)
    is estimated from the same two samples. Rows with a null id are dropped, rows and trusted ids are deduplicated, and
    other columns are ignored. With no trusted documents, every text that contains a word scores 0.5.
    """
    require(min(max_rows, n_buckets) >= 1, "max_rows and n_buckets must be positive")
    require(prior is None or 0 < prior < 1, "the prior must lie between 0 and 1")

    def encode_features(texts: pa.Array) -> pa.Array:
        features = text_features(texts, n_buckets)
        return pack_ragged(
            features.view(np.uint8), features.itemsize * np.arange(len(texts) + 1)
        )

    def sample_features(ids: DataFrame, sample_seed: int) -> np.ndarray:
        ids = broadcast_if_small(bounded_sample(ids, max_rows, sample_seed), max_rows)
        rows = docs.join(ids, "doc_id", "left_semi").select(
            "doc_id", map_texts(encode_features, "BINARY").alias("features")
        )
        rows = rows.distinct().orderBy("doc_id", "features").limit(max_rows).toArrow()
        return unpack_ragged(rows["features"], _feature_dtype(n_buckets))[0]

    positives = sample_features(trusted.select("doc_id").distinct(), seed)
    unlabelled = sample_features(docs.select("doc_id"), seed + 1)
    rng = np.random.default_rng(seed)
    return train(
        positives, unlabelled, prior or estimate_prior(positives, unlabelled, rng), rng
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score`` (0 to 1), computed on each row's full ``text``. Null texts and texts with no words score 0."""
    return docs.withColumn("score", map_texts(model.score, "DOUBLE"))


def text_features(texts: pa.Array, n_buckets: int) -> np.ndarray:
    """Return one record per text: ``signals`` and ``grams`` (``n_buckets`` hash buckets each for words and n-grams).

    Signals are surface features for length, repetition and composition; the first is 0 if and only if the text has no
    words. Long texts are processed in chunks, so whether a word occurs only once is determined per chunk.
    """
    chunks, chunk_offsets = split_into_pieces(texts, anywhere=True)
    text_indices = offsets_to_list_indices(chunk_offsets)
    counts = np.zeros((len(texts), N_SIGNALS + 2 * n_buckets), np.int64)
    for batch_slice in iter_text_slices(chunks):
        chunk_counts = np.hstack(
            (
                _count_surface_features(chunks[batch_slice]),
                *_count_ngrams(chunks[batch_slice], n_buckets),
            )
        )
        starts = run_offsets(text_indices[batch_slice])[:-1]
        counts[text_indices[batch_slice][starts]] += (
            np.add.reduceat(chunk_counts, starts)
            if len(starts) < len(chunk_counts)
            else chunk_counts
        )

    n_words, n_characters, word_bytes, word_counts, char_counts, ngrams = np.hsplit(
        counts, [1, 2, 3, 8, N_SIGNALS]
    )
    length_features = (
        np.log1p(n_words),
        1 / np.sqrt(n_words + 1),
        np.log1p(word_bytes / (n_words + 1)),
    )
    features = np.empty(len(texts), _feature_dtype(n_buckets))
    features["signals"] = np.hstack(
        (
            *length_features,
            word_counts / (n_words + 1),
            char_counts / (n_characters + 1),
        )
    )
    frequencies = np.hstack(
        [
            block / np.maximum(block.sum(axis=1, keepdims=True), 1)
            for block in np.hsplit(ngrams, 2)
        ]
    )
    features["grams"] = np.rint(_UINT8_MAX * np.sqrt(frequencies))
    return features


def _feature_dtype(n_buckets: int) -> np.dtype:
    return np.dtype(
        [("signals", np.float64, N_SIGNALS), ("grams", np.uint8, 2 * n_buckets)]
    )


def _count_surface_features(texts: pa.Array) -> np.ndarray:
    """Return per-text counts of words, characters, word bytes, five word categories and six character categories."""
    data, words = split_words(texts)
    code_points, char_classes, offsets, _ = Characters.of(texts)
    lengths = words.stops - words.starts
    keys = (
        offsets_to_list_indices(words.offsets).astype(np.uint64) << 44
        | hash_spans(data, words.starts, words.stops) >> 20
    )
    counts = np.diff(run_offsets(np.sort(keys)))
    occurs_once = np.repeat(counts, counts) == 1
    repeats_previous = np.diff(keys, prepend=~keys[:1]) == 0
    is_upper = (code_points >= ord("A")) & (code_points <= ord("Z"))
    is_punct = (code_points == ord(".")) | (code_points == ord(","))

    word_features = (
        lengths,
        occurs_once,
        repeats_previous,
        lengths == 1,
        lengths <= 3,
        lengths > 20,
    )
    char_features = (
        char_classes == LETTER,
        char_classes == NUMBER,
        char_classes == SYMBOL,
        is_upper,
        is_punct,
        code_points == ord("\n"),
    )
    totals = [
        *(sums(feature, words.offsets) for feature in word_features),
        *(sums(feature, offsets) for feature in char_features),
    ]
    return np.column_stack([np.diff(words.offsets), np.diff(offsets), *totals])


def _count_ngrams(texts: pa.Array, n_buckets: int) -> list[np.ndarray]:
    """Count lowercased words and, separately, character n-grams of all ``NGRAM_LENGTHS`` per text and hash bucket."""
    lowercased = pc.utf8_lower(texts)
    (data, words), (code_points, _, char_offsets, _) = split_words(
        lowercased
    ), Characters.of(lowercased)

    def count_by_bucket(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        flat_indices = offsets_to_list_indices(offsets) * n_buckets + (
            (hashes >> 32) * n_buckets >> 32
        ).view(np.int64)
        return np.bincount(flat_indices, minlength=len(texts) * n_buckets).reshape(
            len(texts), n_buckets
        )

    def count_char_ngrams(length: int) -> np.ndarray:
        starts, offsets = ngram_starts(char_offsets, length)
        return count_by_bucket(hash_ngrams(code_points, length)[starts], offsets)

    return [
        count_by_bucket(hash_spans(data, words.starts, words.stops), words.offsets),
        sum(map(count_char_ngrams, NGRAM_LENGTHS)),
    ]


def risk_gradients(
    model: QualityModel, batch: np.ndarray, n_positives: int, balance: float
) -> list[np.ndarray]:
    """Compute the gradients of the sigmoid-loss risk, with positives weighted by ``balance`` times the prior.

    Positive rows must come first in ``batch``. If the estimated risk on the negative class is below zero, return the
    gradients that push it back towards zero instead.
    """
    (signals, ngrams, hidden, scores), sizes = model.layers(batch, np.float32), [
        n_positives,
        len(batch) - n_positives,
    ]
    pos_weights, neg_weights = (
        np.repeat(np.divide(coeffs, sizes), sizes)
        for coeffs in ([model.prior, 0], [-model.prior, 1])
    )
    logit_grads = (
        (
            neg_weights - balance * pos_weights
            if neg_weights @ scores >= 0
            else -neg_weights
        )
        * scores
        * (1 - scores)
    )
    hidden_grads = logit_grads[:, None] * model.outer_weights * (hidden > 0)
    ngram_grads = (
        logit_grads.astype(np.float32) @ ngrams / NGRAM_SCALE
        - logit_grads.sum() * model.gram_means
    )
    return [
        signals.T @ hidden_grads,
        hidden_grads.sum(axis=0),
        logit_grads @ hidden,
        logit_grads.sum(keepdims=True),
        ngram_grads,
    ]


def train(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    rng: np.random.Generator,
) -> QualityModel:
    """Train a model on positive and unlabelled features by minimizing the non-negative risk."""
    reference = unlabelled if len(unlabelled) else np.zeros(1, unlabelled.dtype)
    feature_stats = (
        reference["signals"].mean(axis=0),
        reference["signals"].std(axis=0) + 1e-3,
        reference["grams"].mean(axis=0) / NGRAM_SCALE,
    )
    hidden_weights = rng.normal(0, N_SIGNALS**-0.5, (N_SIGNALS, HIDDEN_UNITS))
    output_weights = np.zeros(HIDDEN_UNITS)
    parameters = [
        hidden_weights,
        np.zeros(HIDDEN_UNITS),
        output_weights,
        np.zeros(1),
        np.zeros(reference["grams"].shape[1]),
    ]
    model = QualityModel(prior, *feature_stats, *parameters)
    if not len(positives) or not len(unlabelled):
        return model

    # Hidden activations grow with distance from the mean, so negative initial weights give outliers low scores.
    output_weights -= 0.05
    optimizer = Adam(parameters, LEARNING_RATE, TRAINING_STEPS)
    batch = np.empty(2 * BATCH_ROWS, reference.dtype)
    weight_decays = np.array(
        [WEIGHT_PENALTY, 0, WEIGHT_PENALTY, 0, NGRAM_PENALTY]
    ) / len(positives)
    for step in range(TRAINING_STEPS):
        for rows, half_batch in zip((positives, unlabelled), np.split(batch, 2)):
            rows.take(
                rng.integers(len(rows), size=BATCH_ROWS), out=half_batch, mode="clip"
            )
        # Start with balanced class weights, or the loss would saturate by always predicting the majority class.
        balance = np.interp(step / TRAINING_STEPS, [0.4, 0.6], [(1 - prior) / prior, 1])
        gradients = zip(
            risk_gradients(model, batch, BATCH_ROWS, balance), weight_decays, parameters
        )
        optimizer.step(
            [gradient + decay * parameter for gradient, decay, parameter in gradients]
        )
    return model


def estimate_prior(
    positives: np.ndarray, unlabelled: np.ndarray, rng: np.random.Generator
) -> float:
    """Estimate the fraction of positives among the unlabelled rows with best-bin estimation (Garg et al., 2021).

    Above a score threshold that only positives reach, the fraction of unlabelled rows equals the prior times the
    fraction of trusted rows. Scores are out-of-fold, and the threshold with the lowest upper confidence bound is used.
    Overestimating the prior lets a whole category of low-quality text pass, so two standard errors are subtracted.
    """
    if min(len(positives), len(unlabelled)) < PRIOR_FOLDS:
        return 0.5
    samples = positives, unlabelled
    # A trusted text may also be in the unlabelled sample, so assign folds by content hash to avoid leakage.
    folds = [
        mix64(rows["signals"].sum(axis=1).view(np.uint64)) % PRIOR_FOLDS
        for rows in samples
    ]
    scores = [[], []]
    for fold in range(PRIOR_FOLDS):
        model = train(
            positives[folds[0] != fold], unlabelled[folds[1] != fold], 0.5, rng
        )
        for rows, row_folds, sample_scores in zip(samples, folds, scores):
            sample_scores.extend(model.layers(rows[row_folds == fold])[-1])
    positive_tail, unlabelled_tail = (
        1 - np.searchsorted(np.sort(sample_scores), scores[0]) / len(sample_scores)
        for sample_scores in scores
    )
    confidence_margin = math.sqrt(math.log(40) / 2) * sum(
        len(rows) ** -0.5 for rows in samples
    )
    best_idx = np.argmin((unlabelled_tail + confidence_margin) / positive_tail)
    prior = min(unlabelled_tail[best_idx] / positive_tail[best_idx], 1)
    return float(
        np.clip(
            prior - 2 * math.sqrt(prior * (1 - prior) / len(unlabelled)), 0.01, 0.99
        )
    )
