"""Exact Shapley (SHAP) values for tree ensembles: each feature's contribution to a forecast, relative to the mean.

Uses the path-dependent TreeSHAP formulation of Lundberg, Erion and Lee (2018): a split on a feature outside the
coalition takes the cover-weighted average of its children.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.names import quote, text_literal
from ledgercast.model.bundle import ModelBundle
from ledgercast.model.scoring import feature_vector, to_imputed_matrix
from ledgercast.model.trees import Trees, matrix_to_vectors
from ledgercast.operators.relational import top_k

BIAS = "bias"


class LeafRule(NamedTuple):
    """A leaf's decision rule: the interval (low, high] and retained cover fraction for each feature on its path."""

    value: float
    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


def extract_leaf_rules(trees: Trees) -> Iterator[LeafRule]:
    """Yield each leaf's rule by traversing from leaf to root, merging repeated splits on the same feature."""
    for tree, leaf in zip(*np.nonzero(trees.is_leaf())):
        bounds, node = {}, leaf
        while node:
            split, is_right = divmod(node - 1, 2)
            feature = trees.feature[tree, split]
            threshold = trees.threshold[tree, split]
            parent = trees.parent[tree, split]
            low, high, share = bounds.get(feature, (-np.inf, np.inf, 1.0))
            share *= trees.cover[tree, node] / trees.cover[tree, parent]
            bounds[feature] = (
                (max(low, threshold), high, share)
                if is_right
                else (low, min(high, threshold), share)
            )
            node = parent
        low, high, share = np.array(list(bounds.values())).reshape(-1, 3).T[:, :, None]
        yield LeafRule(
            trees.value[tree, leaf], np.array(list(bounds), np.intp), low, high, share
        )


def shapley_values(rules: Sequence[LeafRule], feature_matrix: np.ndarray) -> np.ndarray:
    """Return one row of contributions per feature, then a bias row. ``feature_matrix`` is (n_features, n_samples).

    A leaf's weight is a product with one factor per feature: an indicator that the sample is within bounds if the
    feature is in the coalition, and the cover fraction otherwise. If each feature joins with probability t, its Shapley
    value is its expected marginal contribution integrated over t (Owen, 1972). The integrand is a polynomial, so
    Gauss-Legendre quadrature is exact. The result depends only on which features are within bounds, so when a leaf has
    fewer such bit patterns than there are samples, each pattern is integrated once into a lookup table.
    """
    quadrature = cache(np.polynomial.legendre.leggauss)

    def compute_contributions(rule: LeafRule, in_bounds: np.ndarray) -> np.ndarray:
        delta = in_bounds - rule.share
        integral = np.zeros_like(delta)
        for point, weight in zip(*quadrature(len(rule.features) // 2 + 1)):
            factors = rule.share + (point + 1) / 2 * delta
            integral += weight / 2 * factors.prod(axis=0) / factors
        return rule.value * delta * integral

    result = np.zeros((len(feature_matrix) + 1, feature_matrix.shape[1]))
    for rule in rules:
        result[-1] += rule.value * rule.share.prod()
        values = feature_matrix[rule.features]
        n_patterns = 1 << len(rule.features)
        in_bounds = (values > rule.low) & (values <= rule.high)
        if n_patterns < feature_matrix.shape[1]:
            bits = np.arange(len(rule.features), dtype=np.uint32)[:, None]
            contributions = compute_contributions(
                rule, np.arange(n_patterns) >> bits & 1
            ).take((in_bounds << bits).sum(0, np.intp), axis=1)
        else:
            contributions = compute_contributions(rule, in_bounds)
        result[rule.features] += contributions
    return result


def feature_contributions(
    df: DataFrame, bundle: ModelBundle, keep: Sequence[str], level: float = 0.5
) -> DataFrame:
    """Return a ``contribution`` per input row and ``feature``, including ``bias``. These sum to the raw prediction."""
    trees = bundle.ensemble(level)
    fill_values = bundle.fill_values

    @F.arrow_udf("array<double>")
    def shapley_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rules = list(extract_leaf_rules(trees))
        for vectors in batches:
            yield matrix_to_vectors(
                shapley_values(rules, to_imputed_matrix(vectors, fill_values))
            )

    names_expr = f"array({', '.join(map(text_literal, [*bundle.features, BIAS]))})"
    contributions_df = df.select(
        *keep, F.posexplode_outer(shapley_udf(feature_vector(df, bundle.features)))
    )
    return contributions_df.selectExpr(
        *map(quote, keep), f"{names_expr}[pos] AS feature", "col AS contribution"
    )


def top_drivers(
    contributions_df: DataFrame, key_cols: Sequence[str] = ("ticker",), top: int = 6
) -> DataFrame:
    """Return the ``top`` contributions per forecast by absolute value. The bias is ranked along with the features."""
    ranked_df = top_k(
        contributions_df,
        key_cols,
        "abs(contribution) DESC, feature",
        top,
        "driver_rank",
    )
    return ranked_df.select(*key_cols, "driver_rank", "feature", "contribution")
