"""A Spark ML estimator for quantile regression, which Spark's built-in gradient-boosted trees do not support."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, VectorUDT
from pyspark.ml.param import TypeConverters, shared
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.errors import ConfigurationError, MissingInputError
from ledgercast.functions.names import median_column, quantile_columns, quote
from ledgercast.functions.numeric import valid_amount_or_null
from ledgercast.ml.params import Configurable, param
from ledgercast.model.boosting import fit_ensembles
from ledgercast.model.bundle import TREE_SCHEMA, build_ensemble_table, load_ensembles
from ledgercast.model.growth import Fit
from ledgercast.model.scoring import with_raw_predictions
from ledgercast.model.trees import UNUSED, Trees
from ledgercast.operators.forecasts import sort_quantiles
from ledgercast.operators.preparation import sanitized_feature_exprs, sanitize
from ledgercast.operators.relational import with_columns, with_columns_no_pushdown
from ledgercast.profiles import (
    BASIC,
    LEVELS,
    BoostingSettings,
    TreeBatchSettings,
    validate_quantile_levels,
)
from ledgercast.runtime import materialize

# Maps each BoostingSettings field to its Param. Names follow Spark's tree estimators where an equivalent exists.
_SETTING_TO_PARAM = {
    "learning_rate": "stepSize",
    "max_leaves": "maxLeaves",
    "min_leaf_rows": "minInstancesPerNode",
    "row_fraction": "subsamplingRate",
    "feature_fraction": "featureFraction",
    "l1": "l1",
    "l2": "l2",
    "seed": "seed",
    "waves": "waves",
}
_TREES_FOLDER = "trees"


def settings_to_params(settings: BoostingSettings) -> dict[str, Any]:
    """Convert boosting settings to :class:`QuantileBoostingRegressor` params."""
    return {_SETTING_TO_PARAM[name]: value for name, value in asdict(settings).items()}


class _HasFeatures(
    Configurable, shared.HasInputCols, shared.HasFeaturesCol, shared.HasPredictionCol
):
    """Mixin that reads features from ``inputCols`` if set, otherwise from the vector or array in ``featuresCol``."""

    ordered = param(
        "ordered", TypeConverters.toBoolean, "whether each row's quantiles are sorted"
    )
    engine = param(
        "engine", TypeConverters.toString, "how trees are applied: auto, jvm or arrow"
    )
    defaults = {"ordered": True, "engine": "auto"}

    def _vector(self, dataset: DataFrame) -> Column:
        name = self.getFeaturesCol()
        if name not in dataset.columns:
            raise MissingInputError(f"the rows lack the feature vector {name}")
        column = F.col(quote(name))
        return (
            vector_to_array(column)
            if isinstance(dataset.schema[name].dataType, VectorUDT)
            else column
        )

    def _with_inputs(
        self, dataset: DataFrame, n_features: int
    ) -> tuple[DataFrame, list[str]]:
        """Add a temporary column per feature, null where invalid. Return the DataFrame and the new column names."""
        input_cols = [f"_input_{i}" for i in range(n_features)]
        if self.isSet(self.inputCols):
            exprs = sanitized_feature_exprs(dataset, self.getInputCols())
        else:
            vector = self._vector(dataset)
            size_error = F.raise_error(f"expected {n_features} features")
            dataset = dataset.withColumn(
                "_inputs",
                F.when(F.array_size(vector) != n_features, size_error).otherwise(
                    vector
                ),
            )
            exprs = [
                valid_amount_or_null(f"double(_inputs[{i}])") for i in range(n_features)
            ]
        return (
            with_columns_no_pushdown(
                dataset, **dict(zip(input_cols, exprs, strict=True))
            ).drop("_inputs"),
            input_cols,
        )


class QuantileBoostingRegressor(
    _HasFeatures,
    Estimator,
    shared.HasLabelCol,
    shared.HasMaxIter,
    shared.HasStepSize,
    shared.HasSeed,
    shared.HasValidationIndicatorCol,
):
    """Estimator that fits up to ``maxIter`` trees per quantile in ``levels``, ignoring unlabelled rows.

    If ``validationIndicatorCol`` is set, rows where it is true are used for early stopping. With ``refit``, the final
    model is then trained on all rows for the selected number of rounds. Features must have no missing values; impute
    them first with ``MedianImputer``. The fitted model is independent of row order and partitioning.
    """

    levels = param(
        "levels",
        TypeConverters.toListFloat,
        "the quantile levels, whole percents in ascending order",
    )
    keyCols = param(
        "keyCols",
        TypeConverters.toListString,
        "what rows are sampled by; if empty, features and label",
    )
    maxLeaves = param("maxLeaves", TypeConverters.toInt, "the most leaves of a tree")
    minInstancesPerNode = param(
        "minInstancesPerNode", TypeConverters.toInt, "the fewest rows of a leaf"
    )
    subsamplingRate = param(
        "subsamplingRate", TypeConverters.toFloat, "the share of rows that a tree sees"
    )
    featureFraction = param(
        "featureFraction",
        TypeConverters.toFloat,
        "the share of features that a tree sees",
    )
    l1 = param("l1", TypeConverters.toFloat, "the L1 penalty in a split's gain")
    l2 = param("l2", TypeConverters.toFloat, "the L2 penalty in a split's gain")
    waves = param(
        "waves", dict, "how many trees share a pass, as the fields of profiles.Waves"
    )
    patience = param(
        "patience",
        TypeConverters.toInt,
        "the rounds without gain after which validation stops",
    )
    refit = param(
        "refit", TypeConverters.toBoolean, "whether validation rows join the final fit"
    )
    defaults = _HasFeatures.defaults | settings_to_params(BoostingSettings())
    defaults |= {
        "levels": list(LEVELS),
        "keyCols": [],
        "maxIter": 100,
        "patience": BASIC.patience,
        "refit": True,
    }

    def _fit(self, dataset: DataFrame) -> "QuantileBoostingModel":
        params = {
            parameter.name: value for parameter, value in self.extractParamMap().items()
        }
        validate_quantile_levels(params["levels"])
        if params["maxIter"] < 0 or params["patience"] < 1:
            raise ConfigurationError(
                "maxIter cannot be negative, and patience must be positive"
            )
        params["waves"] = TreeBatchSettings(**params["waves"])
        settings = BoostingSettings(
            **{field: params[name] for field, name in _SETTING_TO_PARAM.items()}
        )

        feature_names = self._feature_names(dataset)
        key_cols = [f"_key_{i}" for i in range(len(params["keyCols"]))]
        df, input_cols = self._labelled_rows(
            dataset, feature_names, dict(zip(key_cols, map(quote, params["keyCols"])))
        )
        df, fits = self._fits(df)
        ensembles = fit_ensembles(
            df,
            fits,
            input_cols,
            "_label",
            key_cols or [*input_cols, "_label"],
            params["levels"],
            settings,
        )
        return self._copyValues(
            QuantileBoostingModel(ensembles[-1], featureNames=feature_names)
        )

    def _feature_names(self, dataset: DataFrame) -> list[str]:
        if self.isSet(self.inputCols):
            return self.getInputCols()
        n_features = dataset.select(F.max(F.array_size(self._vector(dataset)))).first()[
            0
        ]
        if not n_features:
            raise MissingInputError("there are no rows with features to train on")
        attributes = (
            dataset.schema[self.getFeaturesCol()]
            .metadata.get("ml_attr", {})
            .get("attrs", {})
        )
        names_by_idx = {
            attr["idx"]: attr["name"]
            for group in attributes.values()
            for attr in group
            if "name" in attr
        }
        names_by_idx = (
            names_by_idx if len(set(names_by_idx.values())) == n_features else {}
        )
        return [
            names_by_idx.get(i, f"{self.getFeaturesCol()}_{i}")
            for i in range(n_features)
        ]

    def _labelled_rows(
        self,
        dataset: DataFrame,
        feature_names: Sequence[str],
        key_exprs: Mapping[str, str],
    ) -> tuple[DataFrame, list[str]]:
        """Return the training data and its feature column names, materialized to avoid recomputing upstream stages."""
        if self.getLabelCol() not in dataset.columns:
            raise MissingInputError(f"the rows lack the label {self.getLabelCol()}")
        df, input_cols = self._with_inputs(dataset, len(feature_names))
        indicator = (
            quote(self.getValidationIndicatorCol())
            if self.isSet(self.validationIndicatorCol)
            else "false"
        )
        extra_cols = {
            "_label": quote(self.getLabelCol()),
            "_validates": f"{indicator} IS TRUE",
            **key_exprs,
        }
        df = sanitize(
            with_columns(df, **extra_cols).select(*input_cols, *extra_cols), ["_label"]
        )
        df = materialize(df.where("_label IS NOT NULL"))
        null_flags = df.selectExpr(
            *(f"bool_or({column} IS NULL)" for column in input_cols)
        ).first()
        if features_with_nulls := [
            name for name, has_nulls in zip(feature_names, null_flags) if has_nulls
        ]:
            raise MissingInputError(
                f"fill the missing values of these features first: {', '.join(features_with_nulls)}"
            )
        return df, input_cols

    def _fits(self, df: DataFrame) -> tuple[DataFrame, list[Fit]]:
        """Return the rows replicated once per fit, and the fit configurations. The last fit produces the model."""
        has_validation = self.isSet(self.validationIndicatorCol)
        fits = [
            Fit(
                self.getMaxIter(),
                patience=self.getOrDefault(self.patience) if has_validation else None,
            )
        ]
        if has_validation and self.getOrDefault(self.refit):
            fits.append(Fit(self.getMaxIter(), follows=0))
        replicated_df = df.selectExpr(
            "*", f"explode(sequence(0, {len(fits) - 1})) AS fit"
        )
        return with_columns(replicated_df, held_out="_validates AND fit = 0"), fits


class QuantileBoostingModel(_HasFeatures, Model):
    """Fitted model that adds a prediction column per quantile level, such as ``q5``.

    Unless empty, ``predictionCol`` gets the level nearest the median. Predictions are null if any feature is missing.
    """

    featureNames = param(
        "featureNames",
        TypeConverters.toListString,
        "the features in the order that the trees know",
    )

    def __init__(
        self, ensembles: Mapping[int, Trees] | None = None, **params: Any
    ) -> None:
        super().__init__(**params)
        self.ensembles = dict(sorted((ensembles or {}).items()))

    @property
    def levels(self) -> list[float]:
        return [percent / 100 for percent in self.ensembles]

    @property
    def numFeatures(self) -> int:
        return len(self.getOrDefault(self.featureNames))

    @property
    def featureImportances(self) -> DenseVector:
        """The importance of each feature, as its fraction of the total split gain."""
        gains = np.zeros(self.numFeatures)
        for trees in self.ensembles.values():
            np.add.at(
                gains,
                trees.feature[trees.parent != UNUSED],
                trees.gain[trees.parent != UNUSED],
            )
        return DenseVector(gains / (gains.sum() or 1))

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        (df, input_cols), quantile_cols = self._with_inputs(
            dataset, self.numFeatures
        ), quantile_columns(self.levels)
        ensembles = dict(zip(quantile_cols, self.ensembles.values()))
        df = with_raw_predictions(
            df,
            dict.fromkeys(input_cols, 0.0),
            ensembles,
            self.getOrDefault(self.engine),
        )
        df = (
            sort_quantiles(df, quantile_cols) if self.getOrDefault(self.ordered) else df
        )
        has_all_features = f"array_size(array_compact(array({', '.join(input_cols)}))) = {len(input_cols)}"
        output_exprs = {
            column: f"IF(_complete, {column}, NULL)" for column in quantile_cols
        }
        if self.getPredictionCol():
            output_exprs[self.getPredictionCol()] = output_exprs[
                median_column(self.levels)
            ]
        return with_columns(
            with_columns(df, _complete=has_all_features), **output_exprs
        ).drop("_complete", *input_cols)


class _ModelWriter(DefaultParamsWriter):
    """Writer that saves the trees alongside the params, using the standard tree table schema."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        model = 0, self.instance.getOrDefault("featureNames"), self.instance.ensembles
        build_ensemble_table(self.sparkSession, [model]).write.parquet(
            f"{path}/{_TREES_FOLDER}"
        )


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> QuantileBoostingModel:
        model = super().load(path)
        trees = self.sparkSession.read.schema(TREE_SCHEMA).parquet(
            f"{path}/{_TREES_FOLDER}"
        )
        model.ensembles = load_ensembles(
            trees, {0: model.getOrDefault("featureNames")}
        )[0]
        return model
