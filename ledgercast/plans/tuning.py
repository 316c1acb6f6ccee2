"""Tune hyperparameters with walk-forward validation and refit the best candidate on all labelled rows."""

import math
from collections.abc import Sequence
from dataclasses import asdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgercast.errors import ConfigurationError, MissingInputError
from ledgercast.ml import (
    PinballEvaluator,
    WalkForwardValidator,
    as_bundle,
    forecast_pipeline,
)
from ledgercast.ml.regression import settings_to_params
from ledgercast.model.bundle import ModelBundle
from ledgercast.operators.preparation import sanitize, drop_incomplete_rows
from ledgercast.profiles import SESSIONS_PER_MONTH, BoostingSettings, Profile
from ledgercast.runtime import MAX_CONCURRENT_JOBS, materialize

# Use the longest month so the embargo also covers holidays and the gap before the first trading session.
_DAYS_PER_MONTH = 31


class TuningResult(NamedTuple):
    """The best candidate's model bundle and one row of scores per candidate."""

    bundle: ModelBundle
    scores: DataFrame


def tune(
    dataset: DataFrame,
    profile: Profile,
    snapshot: str,
    candidates: Sequence[BoostingSettings],
    rounds: int,
    n_folds: int = 3,
) -> TuningResult:
    """Evaluate ``candidates`` with walk-forward validation, training ``rounds`` trees on the profile's features.

    The folds split the most recent half of the labelled rows, and no fold trains on labels that overlap its validation
    period. ``scores`` holds each ``candidate`` index and its settings, the mean ``pinball_loss`` across folds, its
    standard deviation (``loss_deviation``) and a ``chosen`` flag. Ties go to the first candidate.
    """
    if not candidates:
        raise ConfigurationError("tuning needs at least one candidate")
    if profile.label not in dataset.columns:
        raise MissingInputError(
            f"the dataset has no {profile.label}; it was built for another horizon"
        )
    labelled_df = materialize(
        drop_incomplete_rows(
            sanitize(dataset, [profile.label]), ["asof_date", profile.label]
        )
    )
    pipeline = forecast_pipeline(profile)
    regressor = pipeline.getStages()[-1].setParams(maxIter=rounds)
    grid = [
        {
            regressor.getParam(name): value
            for name, value in settings_to_params(settings).items()
        }
        for settings in candidates
    ]
    cv_model = WalkForwardValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=PinballEvaluator(labelCol=profile.label, levels=list(profile.levels)),
        numFolds=n_folds,
        embargoDays=max(
            profile.embargo_days,
            math.ceil(profile.horizon * _DAYS_PER_MONTH / SESSIONS_PER_MONTH),
        ),
        parallelism=MAX_CONCURRENT_JOBS,
    ).fit(labelled_df)

    best_index = cv_model.avgMetrics.index(min(cv_model.avgMetrics))
    scores = [
        {
            "candidate": i,
            **asdict(settings),
            "pinball_loss": loss,
            "loss_deviation": loss_std,
            "chosen": i == best_index,
        }
        for i, (settings, loss, loss_std) in enumerate(
            zip(candidates, cv_model.avgMetrics, cv_model.stdMetrics)
        )
    ]
    scores_df = dataset.sparkSession.createDataFrame(
        pa.Table.from_pylist(scores).drop_columns("waves")
    )
    return TuningResult(
        as_bundle(cv_model.bestModel, profile, snapshot, labelled_df.count()), scores_df
    )
