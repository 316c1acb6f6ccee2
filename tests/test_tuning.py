"""Tests for walk-forward hyperparameter tuning and converting the fitted pipeline to a model store bundle."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer

from ledgercast import ml
from ledgercast.errors import ConfigurationError, MissingInputError
from ledgercast.operators.preparation import walk_forward_folds
from ledgercast.profiles import BASIC
from tests.builders import SNAPSHOT, day, make_df, make_margin_bundle, collect_rows


def make_asof_df(spark, day_offsets):
    return make_df(
        spark,
        "n INT, asof_date DATE",
        [(n, None if n is None else day(n)) for n in day_offsets],
    )


def test_folds_split_latest_rows_on_date_boundaries_and_respect_embargo(spark):
    folds = walk_forward_folds(
        make_asof_df(spark, [None, 0, 1, 2, 3, 4, 5, 6, 7, 7, 7, 8, 9]),
        2,
        embargo_days=2,
    )
    actual = [
        [[n for (n,) in collect_rows(split_df, "n")] for split_df in fold]
        for fold in folds
    ]
    assert actual == [[[0, 1, 2, 3], [6, 7, 7, 7]], [[0, 1, 2, 3, 4, 5], [8, 9]]]


@pytest.mark.parametrize(
    ("numbers", "embargo_days"), [([], 0), ([0, 1, 1, 1, 1], 0), (range(10), 5)]
)
def test_rejects_input_that_produces_an_empty_fold(spark, numbers, embargo_days):
    with pytest.raises(MissingInputError, match="2 folds"):
        walk_forward_folds(make_asof_df(spark, numbers), 2, embargo_days=embargo_days)


def test_validator_trains_each_fold_only_on_rows_before_its_validation_set(
    spark, tmp_path
):
    last_train_days = []

    class RecordingEstimator(Estimator):
        def _fit(self, dataset):
            last_train_days.append(dataset.selectExpr("max(n)").first()[0])
            return SQLTransformer(
                statement=f"SELECT *, {last_train_days[-1]}D AS q50 FROM __THIS__"
            )

    evaluator = ml.PinballEvaluator(labelCol="n", levels=[0.5])
    tuner = ml.WalkForwardValidator(
        estimator=RecordingEstimator(),
        estimatorParamMaps=[{}],
        evaluator=evaluator,
        embargoDays=1,
    )
    assert tuner.fit(make_asof_df(spark, range(12))).avgMetrics == [
        1.25
    ] and last_train_days == [4, 6, 8, 11]
    with pytest.raises(ConfigurationError, match="cannot be saved"):
        tuner.save(str(tmp_path / "tuner"))


def test_pipeline_converts_to_bundle_only_if_predictions_are_preserved(spark):
    original = make_margin_bundle()
    pipeline_model = ml.as_pipeline_model(original)
    round_tripped = ml.as_bundle(pipeline_model, BASIC, SNAPSHOT, original.n_rows)
    assert (
        replace(
            round_tripped, model_id=original.model_id, created_at=original.created_at
        )
        == original
    )
    for stages in (
        pipeline_model.stages[::2],
        [*pipeline_model.stages, ml.QuantileCalibratorModel()],
    ):
        with pytest.raises(ConfigurationError):
            ml.as_bundle(PipelineModel(stages), BASIC, SNAPSHOT, 1)
