"""Toxicity scoring with a factorization machine over hashed term features (Rendle, 2010).

Each term has a linear weight and a latent factor vector, and each pair of terms contributes the dot product of their
factors. This lets the model learn that an insult and a group mention are toxic together even if neither is alone.

All terms are hashed into buckets without filtering; L1 regularization keeps uninformative ones at zero. Tasks aggregate
the loss and gradient over sparse rows. Linear weights are fitted first. Because zero factors are a saddle point, the
factors are then initialized from the pairs most correlated with the residuals, and all parameters are fitted jointly.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.arrays import ArrowColumn, mix64, offsets_to_list_indices
from ledgercast.llm.examples import Chunk, Examples
from ledgercast.llm.frames import bounded_sample, map_texts, require, sanitized_text
from ledgercast.llm.learning import minimize_with_l1, sigmoid
from ledgercast.llm.sparse import Csr
from ledgercast.llm.text import (
    LETTER,
    NUMBER,
    Characters,
    hash_spans,
    find_true_runs,
    split_into_pieces,
    iter_text_slices,
)
from ledgercast.runtime import broadcast_if_small, materialize

# Word prefixes of these lengths are used as terms alongside whole words, so inflected forms share parameters.
STEM_LENGTHS = range(3, 9)

# Term counts are capped at this value to keep scores comparable between long and short texts.
SATURATION = 3

# Maximum passes over the training data per fit, and the number of passes used to search for term interactions.
FIT_PASSES = 20
SEARCH_PASSES = 6

WEIGHT_PENALTY = 0.3
SQUARED_WEIGHT_PENALTY = 1.0
FACTOR_PENALTY = 0.1

# Candidate norms for the largest initial factor vector.
START_LENGTHS = (0.1, 0.2, 0.4, 0.8, 1.6)


@dataclass(frozen=True)
class FactorizationMachine:
    """A logistic model over ``n_buckets`` hash buckets. Only ``buckets`` with a nonzero weight or factor are stored."""

    n_buckets: int
    bias: float
    buckets: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(cls, bias: float, coefs: np.ndarray) -> "FactorizationMachine":
        """Build a model from a dense matrix with the bucket weights in row 0, followed by one row per factor."""
        active = np.flatnonzero(coefs.any(axis=0))
        return cls(
            coefs.shape[1], float(bias), active, coefs[0, active], coefs[1:, active].T
        )

    def margins(self, features: Csr) -> np.ndarray:
        """Return the log odds of each row. The feature columns must match the model's stored buckets."""
        return self.bias + features.times(self.weights) + self.pair_sums(features)

    def pair_sums(self, features: Csr) -> np.ndarray:
        """Sum each row's pairwise interactions, computed as (square of sum - sum of squares) / 2."""
        sum_of_squares = features.squared().times((self.factors**2).sum(axis=1))
        return (
            sum(features.times(factor) ** 2 for factor in self.factors.T)
            - sum_of_squares
        ) / 2

    def own_columns(
        self, features: Csr, buckets: np.ndarray | slice = slice(None)
    ) -> Csr:
        """Reindex the feature columns from ``buckets`` (all buckets by default) to the model's stored buckets."""
        bucket_to_column = np.full(self.n_buckets, -1, np.int32)
        bucket_to_column[self.buckets] = np.arange(len(self.buckets))
        return features.renumbered(bucket_to_column[buckets], len(self.buckets))

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            self.margins(self.own_columns(term_values(texts, self.n_buckets)))
        ).round(12)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    n_buckets: int = 1 << 18,
    rank: int = 4,
    seed: int = 0,
) -> FactorizationMachine:
    """Train on the full ``text`` of the documents whose ``doc_id`` has a ``label`` of 0 or 1.

    At most ``max_rows`` labels are sampled. The texts stay on the executors, and only per-bucket aggregates are
    collected. ``rank`` is the number of factors per bucket; 0 gives a linear model. The result is independent of
    row order and partitioning.

    Rows with a null id or any other label are dropped, (text, label) pairs are deduplicated, and other columns are
    ignored. With no training examples, the model scores every text as 0.5.
    """
    require(
        min(max_rows, n_buckets) >= 1 and rank >= 0,
        "max_rows and n_buckets must be positive, rank not negative",
    )
    labels = labels.select("doc_id", F.col("label").try_cast("double")).where(
        "label IN (0, 1)"
    )
    labels = broadcast_if_small(bounded_sample(labels, max_rows, seed), max_rows)
    labelled_df = (
        docs.select("doc_id", "text")
        .join(labels, "doc_id")
        .select(sanitized_text(), "label")
    )
    labelled_df = materialize(labelled_df.distinct())
    if labelled_df.isEmpty():
        return FactorizationMachine.of(0, np.zeros((1, n_buckets)))

    examples = Examples.of(
        labelled_df, partial(term_values, n_buckets=n_buckets), n_buckets
    )
    training = _TrainingData(examples, *examples.total(_count_texts, None, 2))
    bias, coefs = training.solve(
        np.log((training.n_texts[1] + 1) / (training.n_texts[0] + 1)),
        np.zeros((1, n_buckets)),
    )
    if (
        rank
        and (
            factors := training.starting_factors(
                FactorizationMachine.of(bias, coefs), rank, seed
            )
        ).any()
    ):
        bias, coefs = training.solve(bias, np.vstack((coefs, factors)))
    return FactorizationMachine.of(bias, coefs)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add or replace ``score``, from 0 to 1, based on each row's full ``text``. Null is scored as an empty string."""
    return docs.withColumn("score", map_texts(model.score, "DOUBLE"))


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of every term occurrence in the lowercased texts."""
    characters = Characters.of(pc.utf8_lower(texts))
    words = find_true_runs(
        (characters.kinds == LETTER) | (characters.kinds == NUMBER), characters.offsets
    )
    byte_offsets = characters.byte_positions()
    text_indices = offsets_to_list_indices(words.offsets)
    rows = [text_indices]
    hashes = [
        hash_spans(
            characters.data, byte_offsets[words.starts], byte_offsets[words.stops]
        )
    ]
    starts = words.starts
    lengths = words.stops - words.starts
    prefix_hashes = np.zeros(len(text_indices), np.uint64)
    for length in range(1, max(STEM_LENGTHS) + 1):
        eligible = np.flatnonzero(lengths >= length)
        starts = starts[eligible]
        lengths = lengths[eligible]
        text_indices = text_indices[eligible]
        prefix_hashes = mix64(
            prefix_hashes[eligible] + characters.points[starts + length - 1]
        )
        if length in STEM_LENGTHS:
            rows.append(text_indices)
            hashes.append(prefix_hashes)
    return np.concatenate(rows), np.concatenate(hashes)


def term_values(texts: ArrowColumn, n_buckets: int) -> Csr:
    """Return term counts by text and bucket, capped at ``SATURATION``. Long texts are processed in segments."""
    segments, text_offsets = split_into_pieces(texts, anywhere=True)
    text_indices = offsets_to_list_indices(text_offsets)
    shape = (len(texts), n_buckets)
    counts = Csr.summing(*np.empty((3, 0), np.int64), shape)
    for batch in iter_text_slices(segments):
        rows, hashes = hashed_terms(segments[batch])
        flat_idx = text_indices[batch][rows] * n_buckets + (hashes % n_buckets).view(
            np.int64
        )
        flat_idx, batch_counts = np.unique(flat_idx, return_counts=True)
        entries = zip(
            (counts.rows(), counts.columns, counts.values),
            (*np.divmod(flat_idx, n_buckets), batch_counts),
        )
        counts = Csr.summing(*map(np.concatenate, entries), shape)
    return counts._replace(values=np.minimum(counts.values, SATURATION))


@dataclass(frozen=True)
class _TrainingData:
    """Training examples, with each label's document count and per-bucket document frequencies."""

    examples: Examples
    n_texts: np.ndarray
    texts_with: np.ndarray

    def factor_penalties(self) -> np.ndarray:
        """Return the L1 penalty on each bucket's factors, scaled to the bucket's expected gradient noise."""
        return FACTOR_PENALTY * np.sqrt(self.texts_with.sum(axis=0) + 25)

    def solve(self, bias: float, coefs: np.ndarray) -> tuple[float, np.ndarray]:
        """Minimize the regularized logistic loss, starting from ``bias`` and ``coefs``.

        As in the adaptive lasso (Zou, 2006), buckets with a stronger marginal association with one label get a smaller
        weight penalty.
        """
        label_shares = (self.texts_with.sum(axis=1, keepdims=True) + 1) / (
            self.texts_with.sum() + 2
        )
        clean_freq, toxic_freq = self.texts_with / label_shares + 3
        association = np.abs(np.log(toxic_freq / clean_freq)) + 0.1
        doc_freq = self.texts_with.sum(axis=0)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            trial_coefs = params[1:].reshape(coefs.shape)
            model = FactorizationMachine.of(params[0], trial_coefs)
            (loss, bias_grad), coef_grad = self.examples.total(
                _loss_and_gradient, model, len(coefs)
            )
            l2_grad = SQUARED_WEIGHT_PENALTY * trial_coefs[0] / association**2
            coef_grad[0] += l2_grad
            return loss + (l2_grad * trial_coefs[0]).sum() / 2, np.append(
                bias_grad, coef_grad
            )

        def pack_params(
            bias_value: float, weight_values: np.ndarray, factor_values: np.ndarray
        ) -> np.ndarray:
            return np.concatenate(
                [[bias_value], weight_values, *[factor_values] * (len(coefs) - 1)]
            )

        penalties = pack_params(
            0, WEIGHT_PENALTY / association, self.factor_penalties()
        )
        curvatures = pack_params(
            self.n_texts.sum() / 40,
            3 / association**2 + doc_freq / 16,
            2.5 + doc_freq / 4,
        )
        params = minimize_with_l1(
            objective, np.append(bias, coefs), penalties, curvatures, FIT_PASSES
        )
        return params[0], params[1:].reshape(coefs.shape)

    def starting_factors(
        self, linear: FactorizationMachine, rank: int, seed: int
    ) -> np.ndarray:
        """Return initial factors that reduce the ``linear`` model's regularized loss, or zeros if none are found.

        Runs power iteration on the residual-weighted co-occurrence matrix of the buckets. Each iteration upweights
        buckets with a high gradient signal-to-noise ratio, so the few true interactions dominate the many spurious ones.
        """
        factors = (
            np.random.default_rng(seed).normal(size=(rank, linear.n_buckets))
            * self.texts_with.sum(axis=0) ** 0.5
        )
        for iteration in range(SEARCH_PASSES):
            _, totals = self.examples.total(
                _sum_factor_gradients, (linear, factors.astype(np.float32)), 1 + rank
            )
            sum_of_squares, direction = totals[0], totals[1:]
            direction /= np.sqrt(sum_of_squares + 1e-6)
            signal_to_noise = np.linalg.norm(direction, axis=0)
            direction *= np.maximum(signal_to_noise - 1, 0) ** 2
            direction /= np.linalg.norm(direction) or 1
            direction += factors / 3 if iteration else 0
            factors = direction
        factors *= signal_to_noise > 4
        if not factors.any():
            return factors
        factors /= np.linalg.norm(factors, axis=0).max()
        interaction_model = FactorizationMachine.of(0, np.insert(factors, 0, 0, axis=0))
        losses, _ = self.examples.total(
            _losses_by_step_size, (linear, interaction_model)
        )
        step_sizes = np.array([0, *START_LENGTHS])
        return (
            factors
            * step_sizes[
                np.argmin(
                    losses
                    + step_sizes * (self.factor_penalties() * np.abs(factors)).sum()
                )
            ]
        )


def _compute_margins(chunk: Chunk, model: FactorizationMachine) -> np.ndarray:
    return model.margins(model.own_columns(chunk.rows, chunk.buckets))


def _logistic_loss(margins: np.ndarray, labels: np.ndarray) -> float:
    return (np.logaddexp(0, margins) - labels * margins).sum()


def _count_texts(chunk: Chunk, _: None) -> tuple[np.ndarray, np.ndarray]:
    presence = chunk.rows._replace(values=np.ones(len(chunk.rows.values)))
    label_masks = (1 - chunk.labels, chunk.labels)
    return np.sum(label_masks, axis=1), np.array(
        [presence.weighted_sum(mask) for mask in label_masks]
    )


def _loss_and_gradient(
    chunk: Chunk, model: FactorizationMachine
) -> tuple[np.ndarray, np.ndarray]:
    features = chunk.rows
    active_features = model.own_columns(chunk.rows, chunk.buckets)
    margins = model.margins(active_features)
    errors = sigmoid(margins) - chunk.labels
    grad = np.array(
        [
            features.weighted_sum(errors * sums)
            for sums in (1, *map(active_features.times, model.factors.T))
        ]
    )
    # Exclude each term's interaction with itself.
    _, chunk_idx, model_idx = np.intersect1d(
        chunk.buckets, model.buckets, assume_unique=True, return_indices=True
    )
    grad[1:, chunk_idx] -= (
        active_features.squared().weighted_sum(errors) * model.factors.T
    )[:, model_idx]
    return np.array([_logistic_loss(margins, chunk.labels), errors.sum()]), grad


def _sum_factor_gradients(
    chunk: Chunk, given: tuple[FactorizationMachine, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate per-text negative factor gradients by bucket: their sum of squares, then one sum per factor."""
    (linear, factors), features, row_indices = given, chunk.rows, chunk.rows.rows()
    weighted_residuals = (chunk.labels - sigmoid(_compute_margins(chunk, linear)))[
        row_indices
    ] * features.values
    totals = np.zeros((1 + len(factors), features.width))
    for i, factor in enumerate(factors[:, chunk.buckets], 1):
        contributions = features.values * factor[features.columns]
        neg_grads = weighted_residuals * (
            np.bincount(row_indices, contributions)[row_indices] - contributions
        )
        totals[0] += np.bincount(features.columns, neg_grads**2, features.width)
        totals[i] = np.bincount(features.columns, neg_grads, features.width)
    return np.zeros(0), totals


def _losses_by_step_size(
    chunk: Chunk, models: tuple[FactorizationMachine, ...]
) -> tuple[np.ndarray, np.ndarray]:
    linear_margins, interactions = (_compute_margins(chunk, model) for model in models)
    losses = [
        _logistic_loss(linear_margins + step**2 * interactions, chunk.labels)
        for step in (0, *START_LENGTHS)
    ]
    return np.array(losses), np.zeros((1, chunk.rows.width))
