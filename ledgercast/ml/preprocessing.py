"""Stages that clean, winsorize and impute the feature columns ``inputCols`` in place.

Statistics are exact, and each transform is a projection that also supports streaming DataFrames. Fitting scans the
input several times, so it should be read from storage or materialized.
"""

import sys
from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import DataFrame

from ledgercast.errors import ConfigurationError
from ledgercast.ml.params import Configurable, param
from ledgercast.operators import preparation


class FeatureCleaner(Configurable, Transformer, HasInputCols):
    """Outputs a double column named after each feature, read from the column of that name or its snake_case form.

    Non-numeric strings, NaN and out-of-range values become null. Other columns pass through, and column order does not
    matter. Missing features raise an error that lists them.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return _clean_features(dataset, self.getInputCols())


class Winsorizer(Configurable, Estimator, HasInputCols):
    """Fits clipping bounds at the ``tail`` and ``1 - tail`` quantiles of each column."""

    tail = param(
        "tail", TypeConverters.toFloat, "the share of values beyond each bound"
    )
    defaults = {"tail": preparation.WINSORIZE_TAIL_FRACTION}

    def _fit(self, dataset: DataFrame) -> "WinsorizerModel":
        columns = self.getInputCols()
        tail = self.getOrDefault(self.tail)
        if not 0 <= tail <= 0.5:
            raise ConfigurationError("tail must lie between 0 and 0.5")
        bounds = preparation.fit_clip_bounds(
            _clean_features(dataset, columns), columns, tail
        )
        unbounded = [-sys.float_info.max, sys.float_info.max]
        return WinsorizerModel(
            inputCols=columns,
            bounds=[bounds.get(column, unbounded) for column in columns],
        )


class WinsorizerModel(Configurable, Model, HasInputCols):
    """Clips each column to its bounds, preserving nulls. Columns that had no values at fit time are not clipped."""

    bounds = param(
        "bounds",
        TypeConverters.toListListFloat,
        "the lower and the upper bound of each input column",
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bounds = dict(
            zip(self.getInputCols(), self.getOrDefault(self.bounds), strict=True)
        )
        return preparation.clip_columns(_clean_features(dataset, list(bounds)), bounds)


class MedianImputer(Configurable, Estimator, HasInputCols):
    """Computes each column's median. Unlike Spark's ``Imputer``, it interpolates and uses 0 for all-null columns."""

    def _fit(self, dataset: DataFrame) -> "MedianImputerModel":
        medians = preparation.fit_medians(
            _clean_features(dataset, self.getInputCols()), self.getInputCols()
        )
        return MedianImputerModel(
            inputCols=list(medians), fillValues=list(medians.values())
        )


class MedianImputerModel(Configurable, Model, HasInputCols):
    """Replaces missing and invalid values with each column's fill value."""

    fillValues = param(
        "fillValues",
        TypeConverters.toListFloat,
        "what replaces a missing value of each input column",
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fill_values = dict(
            zip(self.getInputCols(), self.getOrDefault(self.fillValues), strict=True)
        )
        return preparation.fill_missing(
            _clean_features(dataset, list(fill_values)), fill_values
        )


def _clean_features(dataset: DataFrame, features: Sequence[str]) -> DataFrame:
    """Clean the feature columns and pass the other columns through.

    Spark resolves names case-insensitively (``roa`` matches ``ROA``), so a column that differs from a feature only in
    case is replaced by that feature.
    """
    reserved = {feature.lower() for feature in features}
    return preparation.select_features(
        dataset, features, [c for c in dataset.columns if c.lower() not in reserved]
    )
