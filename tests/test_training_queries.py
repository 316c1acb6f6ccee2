"""Test that training queries with production settings return the expected rows and beat a constant-quantile baseline."""

import numpy as np
import pyarrow.compute as pc
import pytest

from ledgercast.queries import datasets_sql, ingestion_sql, training
from tests.brute_force import pinball_loss
from tests.support import assert_same_table, connect


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def more_tables(data_root):
    """Path to the sample with over 5,000 labelled rows, the size at which models must beat the baseline out of sample."""
    return str(data_root / "sf0.1")


def get_quantile_levels(pdf) -> dict[str, float]:
    return {
        column: int(column[1:]) / 100
        for column in pdf.columns
        if column.startswith("q")
    }


def total_pinball_loss(pdf, label_col, baseline_labels=None) -> float:
    """Sum pinball loss over all rows and levels, using the quantiles of ``baseline_labels`` as predictions if given."""
    return len(pdf) * sum(
        pinball_loss(
            pdf[label_col],
            pdf[column] if baseline_labels is None else baseline_labels.quantile(level),
            level,
        )
        for column, level in get_quantile_levels(pdf).items()
    )


def loss_ratio_to_baseline(pdf, label_col) -> float:
    return total_pinball_loss(pdf, label_col) / total_pinball_loss(
        pdf, label_col, pdf[label_col]
    )


def assert_calibrated(pdf, label_col, within=0.05):
    for column, level in get_quantile_levels(pdf).items():
        assert (pdf[label_col] <= pdf[column]).mean() == pytest.approx(
            level, abs=within
        )


def assert_finite_and_sorted(pdf):
    quantiles = pdf[list(get_quantile_levels(pdf))].to_numpy()
    assert (
        len(quantiles)
        and np.isfinite(quantiles).all()
        and (np.diff(quantiles) >= 0).all()
    )


@pytest.mark.parametrize("query", [training.train_basic, training.train_and_report])
def test_validation_predictions_beat_baseline(spark, more_tables, query):
    result = query(spark, more_tables).toArrow()
    columns = ["ticker", "fiscalDateEnding", "asof_date", "y_12m"]
    split = (
        connect(more_tables)
        .sql(datasets_sql.chronological_split_sql(datasets_sql.BUILD_DATASET_BASIC))
        .to_arrow_table()
    )
    train, validation = (
        split.filter(pc.field("split") == split_name)
        for split_name in ("train", "valid")
    )
    assert_same_table(result.select(columns), validation.select(columns))
    predictions = result.to_pandas()
    assert split.num_rows >= 5000 and np.isfinite(
        predictions.drop(columns=columns)
    ).all(axis=None)
    assert total_pinball_loss(predictions, "y_12m") < 0.995 * total_pinball_loss(
        predictions, "y_12m", train["y_12m"].to_pandas()
    )
    assert_calibrated(predictions, "y_12m", within=0.1)


def test_fitted_values_beat_baseline_and_are_calibrated(spark, tables):
    fitted = training.fit_quantile_boosting(spark, tables).toArrow().to_pandas()
    assert loss_ratio_to_baseline(fitted, "y_12m") < 0.98
    assert_calibrated(fitted, "y_12m")


def test_packaged_forecaster_imputes_training_medians_and_scores_rise_with_margin(
    spark, tables
):
    scored = training.packaged_forecaster(spark, tables).toArrow()
    connection = connect(tables)
    margin_sql = f"coalesce({ingestion_sql.sanitize_amount_sql('net_margin')}, (SELECT median(netMargin) FROM rows)) AS netMargin"
    growth_sql = f"coalesce({ingestion_sql.parse_amount_sql('rev_yoy')}, (SELECT median(revYoY) FROM rows)) AS revYoY"
    connection.sql(datasets_sql.USABLE_ROWS).create("rows")
    imputed = connection.sql(
        f"SELECT DISTINCT request_id, {margin_sql}, {growth_sql} FROM scoring_requests"
    ).to_arrow_table()
    assert_same_table(scored.select(imputed.column_names), imputed)
    scored, [(median_margin,)] = (
        scored.to_pandas(),
        connection.sql("SELECT median(netMargin) FROM rows").fetchall(),
    )
    assert_finite_and_sorted(scored)
    assert scored.notna().all(axis=None)
    assert (
        scored.q50[scored.netMargin > median_margin].mean()
        > scored.q50[scored.netMargin < median_margin].mean()
    )


def test_custom_model_scores_all_rows_at_configured_quantiles(spark, tables):
    scored = training.train_custom_model(spark, tables).toArrow().to_pandas()
    labelled = scored.dropna(subset="y_6m")
    assert (
        len(get_quantile_levels(scored)) == 7
        and len(labelled) < len(scored)
        and scored.ROE.isna().any()
    )
    assert_finite_and_sorted(scored)
    assert loss_ratio_to_baseline(labelled, "y_6m") < 1
    assert_calibrated(labelled, "y_6m")


def test_walk_forward_covers_years_with_enough_history_and_beats_baseline(
    spark, more_tables
):
    result = training.walk_forward_validation(spark, more_tables).toArrow()
    expected_sql = f"""
        SELECT ticker, fiscalDateEnding, year(asof_date)::INTEGER AS test_year,
               rank() OVER (ORDER BY test_year) - 1 AS train_rows, y_12m
        FROM ({datasets_sql.USABLE_ROWS}) QUALIFY train_rows >= 200"""
    assert_same_table(
        result.select(range(5)), connect(more_tables).sql(expected_sql).to_arrow_table()
    )
    predictions = result.to_pandas()
    assert_finite_and_sorted(predictions)
    labels = (
        connect(more_tables)
        .sql(f"SELECT year(asof_date) AS year, y_12m FROM ({datasets_sql.USABLE_ROWS})")
        .df()
    )
    year_groups = predictions.groupby("test_year")
    baseline_losses = (
        total_pinball_loss(group, "y_12m", labels.y_12m[labels.year < year])
        for year, group in year_groups
    )
    assert len(labels) >= 5000 and total_pinball_loss(
        predictions, "y_12m"
    ) < 0.995 * sum(baseline_losses)


def test_early_stopping_reports_every_quantile(spark, tables):
    summary = training.early_stop_refit(spark, tables).toArrow().to_pandas()
    split = (
        connect(tables)
        .sql(datasets_sql.chronological_split_sql(datasets_sql.USABLE_ROWS))
        .df()
    )
    n_rows = len(split)
    train_labels = split.y_12m[split.split == "train"]
    validation_labels = split.y_12m[split.split == "valid"]
    baseline_losses = np.array(
        [
            pinball_loss(validation_labels, train_labels.quantile(level), level)
            for level in summary.quantile_pct / 100
        ]
    )
    assert (
        summary.pinball_loss <= baseline_losses + 1e-9
    ).all() and summary.pinball_loss.sum() < 0.995 * baseline_losses.sum()
    assert sorted(summary.quantile_pct) == [5, 25, 50, 75, 95]
    assert set(summary.refit_rows) == {n_rows} and set(summary.validation_rows) == {
        n_rows - 4 * n_rows // 5
    }
    assert summary.refit_rounds.between(0, 4999).all() and summary.refit_rounds.any()


def test_refresh_reads_from_store_after_ingestion(spark, tables):
    connection = connect(tables)
    connection.sql(f"CREATE TABLE ingested AS {ingestion_sql.FILES_AFTER_INGESTION}")
    connection.sql("CREATE OR REPLACE VIEW raw_files AS FROM ingested")
    expected_sql = f"""
        SELECT ticker, max(asof_date) AS asof_date,
               (SELECT count(*) FROM ({datasets_sql.BUILD_DATASET_BASIC})) AS dataset_rows
        FROM ({datasets_sql.SNAPSHOT_FEATURES_BASIC}) GROUP BY ticker"""
    forecasts = training.refresh_snapshot(spark, tables).toArrow()
    assert_same_table(
        forecasts.select(range(3)), connection.sql(expected_sql).to_arrow_table()
    )
    assert_finite_and_sorted(forecasts.to_pandas())
