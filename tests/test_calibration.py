"""Tests for residual-based quantile calibration, against a reference implementation and on held-out data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel

from ledgercast import ml
from ledgercast.errors import MissingInputError
from ledgercast.operators.calibration import rolling_calibration
from tests.builders import day, make_df, collect_rows

LEVELS = [0.1, 0.9]
SCHEMA = "id INT, `odd.model` STRING, asof_date DATE, end_date DATE, y_12m DOUBLE, q10 DOUBLE, q90 DOUBLE"


def reference_calibration(row, rows):
    def quarter_index(date):
        return 4 * date.year + (date.month - 1) // 3

    model_rows = [other for other in rows if other[1] == row[1] and row[2] and other[3]]
    window_rows = [
        other
        for other in model_rows
        if 1 <= quarter_index(row[2]) - quarter_index(other[3]) <= 2
    ]
    calibrated, counts = [], []
    for col_idx, level in enumerate(LEVELS, 5):
        errors = np.array(
            [(other[4], other[col_idx]) for other in window_rows], float
        ).reshape(-1, 2) @ [1, -1]
        errors = errors[np.isfinite(errors)]
        counts += [len(errors)] * (len(errors) >= 15)
        shift = np.quantile(errors, level) if len(errors) >= 15 else 0
        calibrated.append(None if row[col_idx] is None else row[col_idx] + shift)
    return (row[0], *calibrated, min(counts, default=0))


def test_rolling_calibration_uses_only_same_model_errors_from_prior_quarters(spark):
    rng, rows = random.Random(0), []
    for row_id in range(400):
        start = rng.randrange(900)
        label = rng.choice([None, float("nan"), *[rng.gauss()] * 9])
        forecasts = (rng.choice([None, 0.0, *[rng.gauss()] * 5]) for _ in LEVELS)
        dates = (day(start), day(start + 100)) if row_id % 40 else (None, None)
        rows.append(
            (row_id, rng.choice(["a", "a", "b", None]), *dates, label, *forecasts)
        )
    result_df = rolling_calibration(
        make_df(spark, SCHEMA, rows),
        ["odd.model"],
        levels=LEVELS,
        quarters=2,
        min_errors=15,
    )
    expected = [reference_calibration(row, rows) for row in rows]
    assert collect_rows(result_df, "id", "q10", "q90", "n_errors") == [
        *map(pytest.approx, expected)
    ]
    assert 100 < sum(row[3] > 0 for row in expected) < 300


def test_saved_calibrator_corrects_undercoverage_on_held_out_data(spark, tmp_path):
    centre, noise = np.random.default_rng(0).normal(size=(2, 9000))
    split_ids = np.arange(9000) % 3
    labels = centre + np.where(split_ids == 0, 0, 0.5 + noise)
    forecasts = {"q10": centre - 0.1, "q50": centre, "q90": centre + 0.1}
    df = spark.createDataFrame(
        pa.table(
            {"part": split_ids, "held": split_ids == 1, "label": labels, **forecasts}
        )
    )
    calibrator = ml.QuantileCalibrator(
        levels=[0.1, 0.5, 0.9], validationIndicatorCol="held"
    )
    Pipeline(stages=[calibrator]).fit(df.where("part < 2")).save(
        str(tmp_path / "fitted")
    )
    test_pdf = (
        PipelineModel.load(str(tmp_path / "fitted"))
        .transform(df.where("part = 2"))
        .toPandas()
    )
    coverage = [
        (test_pdf.label <= test_pdf[column]).mean() for column in ("q10", "q50", "q90")
    ]
    assert (
        coverage == pytest.approx([0.1, 0.5, 0.9], abs=0.04)
        and (test_pdf.prediction == test_pdf.q50).all()
    )
    assert calibrator.fit(df.where("part = 0")).getOrDefault("shifts") == [0, 0, 0]
    with pytest.raises(MissingInputError, match="q90"):
        calibrator.fit(df.drop("q90"))


def test_calibrator_sorts_crossed_quantiles_and_preserves_nulls(spark):
    df = make_df(spark, "q10 DOUBLE, q90 DOUBLE", [(0.0, 1.0), (None, None)])
    model = ml.QuantileCalibratorModel(
        levels=LEVELS, shifts=[2.0, 0.0], predictionCol=""
    )
    assert collect_rows(model.transform(df)) == [(None, None), (1.0, 2.0)]
