"""Preprocessing and quantile boosting stages that support ``pyspark.ml`` pipelines, tuning and persistence."""

from ledgercast.ml.calibration import QuantileCalibrator, QuantileCalibratorModel
from ledgercast.ml.evaluation import PinballEvaluator
from ledgercast.ml.pipelines import as_bundle, as_pipeline_model, forecast_pipeline
from ledgercast.ml.preprocessing import (
    FeatureCleaner,
    MedianImputer,
    MedianImputerModel,
    Winsorizer,
    WinsorizerModel,
)
from ledgercast.ml.regression import QuantileBoostingModel, QuantileBoostingRegressor
from ledgercast.ml.tuning import WalkForwardValidator

__all__ = [
    "FeatureCleaner",
    "MedianImputer",
    "MedianImputerModel",
    "PinballEvaluator",
    "QuantileBoostingModel",
    "QuantileBoostingRegressor",
    "QuantileCalibrator",
    "QuantileCalibratorModel",
    "WalkForwardValidator",
    "Winsorizer",
    "WinsorizerModel",
    "as_bundle",
    "as_pipeline_model",
    "forecast_pipeline",
]
