"""Pipeline stage that calibrates a quantile model's predictions against held-out labels."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters, shared
from pyspark.sql import DataFrame

from ledgercast.errors import MissingInputError
from ledgercast.functions.names import (
    double_literal,
    median_column,
    quantile_columns,
    quote,
)
from ledgercast.ml.params import Configurable, param
from ledgercast.operators.calibration import fit_shifts, shift_quantiles
from ledgercast.operators.forecasts import sort_quantiles
from ledgercast.operators.relational import with_columns, select_columns
from ledgercast.profiles import LEVELS, validate_quantile_levels
from ledgercast.runtime import materialize


class _HasLevels(Configurable, shared.HasPredictionCol):
    levels = param(
        "levels",
        TypeConverters.toListFloat,
        "the quantile levels, whole percents in ascending order",
    )
    defaults = {"levels": list(LEVELS)}


class QuantileCalibrator(
    _HasLevels, Estimator, shared.HasLabelCol, shared.HasValidationIndicatorCol
):
    """Fits an additive shift for each quantile column (e.g. ``q5``) so that its empirical coverage matches its level.

    The labels must be held out from model training. In a single pipeline, set the same ``validationIndicatorCol`` on
    this stage and the regressor, and disable the regressor's ``refit``. Calibration then uses only the validation rows.
    """

    def _fit(self, dataset: DataFrame) -> "QuantileCalibratorModel":
        label_col = self.getLabelCol()
        levels = self.getOrDefault(self.levels)
        validate_quantile_levels(levels)
        required_cols = [label_col, *quantile_columns(levels)]
        if missing_cols := [
            column for column in required_cols if column not in dataset.columns
        ]:
            raise MissingInputError(
                f"the rows lack these columns: {', '.join(missing_cols)}"
            )
        if self.isSet(self.validationIndicatorCol):
            dataset = dataset.where(quote(self.getValidationIndicatorCol()))
        shifts = fit_shifts(
            materialize(select_columns(dataset, *required_cols)), label_col, levels
        )
        return self._copyValues(QuantileCalibratorModel(shifts=shifts))


class QuantileCalibratorModel(_HasLevels, Model):
    """Shifts and sorts each row's quantiles. ``predictionCol``, if non-empty, holds the quantile nearest the median."""

    shifts = param("shifts", TypeConverters.toListFloat, "what is added to each level")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        levels = self.getOrDefault(self.levels)
        shifts = [*map(double_literal, self.getOrDefault(self.shifts))]
        df = sort_quantiles(
            shift_quantiles(dataset, levels, shifts), quantile_columns(levels)
        )
        return (
            with_columns(df, **{self.getPredictionCol(): median_column(levels)})
            if self.getPredictionCol()
            else df
        )
