"""Hyperparameter tuning with walk-forward validation, avoiding the look-ahead bias of Spark's random folds."""

from typing import Any, NoReturn

from pyspark.ml.param import TypeConverters
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame

from ledgercast.errors import ConfigurationError
from ledgercast.ml.params import param
from ledgercast.operators.preparation import walk_forward_folds


class WalkForwardValidator(CrossValidator):
    """A ``CrossValidator`` in which each fold validates on a time window and trains only on earlier rows.

    Accepts any estimator and evaluator and produces a standard ``CrossValidatorModel``. The input is scanned for every
    fold, so it should be stored or materialized first. Rows with a null date are used only in the final fit.
    """

    dateCol = param(
        "dateCol",
        TypeConverters.toString,
        "the day from which a row's features were known",
    )
    embargoDays = param(
        "embargoDays",
        TypeConverters.toInt,
        "the days before a span whose labels reach into it",
    )
    validationShare = param(
        "validationShare",
        TypeConverters.toFloat,
        "the share of newest rows that the spans cover",
    )

    def __init__(
        self,
        *,
        dateCol: str = "asof_date",
        embargoDays: int = 0,
        validationShare: float = 0.5,
        **params: Any
    ) -> None:
        super().__init__(**params)
        self._set(
            dateCol=dateCol, embargoDays=embargoDays, validationShare=validationShare
        )

    def write(self) -> NoReturn:
        """Always raise, because Spark would reload this validator as a ``CrossValidator`` with random folds."""
        raise ConfigurationError(
            "a WalkForwardValidator cannot be saved; save its estimator or its fitted model"
        )

    def _kFold(self, dataset: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
        fold_params = (
            self.numFolds,
            self.validationShare,
            self.embargoDays,
            self.dateCol,
        )
        return walk_forward_folds(dataset, *map(self.getOrDefault, fold_params))
