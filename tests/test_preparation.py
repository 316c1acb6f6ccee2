import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from ledgercast.errors import MissingInputError
from ledgercast.operators import diagnostics, preparation
from ledgercast.queries import datasets, datasets_sql, prices_sql
from tests.builders import collect_column, day, make_df, collect_rows
from tests.support import connect


def dataset(spark, labels, **features):
    schema = "ticker STRING, fiscalDateEnding DATE, asof_date DATE, y_12m DOUBLE"
    rows = [
        (f"T{n:05}", day(n // 7), day(n // 7), *values)
        for n, values in enumerate(zip(labels, *features.values()))
    ]
    return make_df(
        spark, schema + "".join(f", `{name}` DOUBLE" for name in features), rows
    )


def assert_near_rank(estimate, values, probability, rank_error):
    sorted_values = np.sort(values)
    last_index = len(values) - 1
    low = max(math.floor((probability - rank_error) * last_index), 0)
    high = min(math.ceil((probability + rank_error) * last_index), last_index)
    assert sorted_values[low] <= estimate <= sorted_values[high]


def test_winsorization_and_imputation_use_interpolated_quantiles(spark):
    df = dataset(spark, [0.0] * 5, x=[1.0, 2.0, 3.0, 10.0, None], empty=[None] * 5)
    winsorized_df = preparation.winsorize(df, ["x", "empty"])
    assert collect_column(winsorized_df, "x", "ticker") == [
        approx(1.015),
        2.0,
        3.0,
        approx(9.895),
        None,
    ]
    assert collect_column(winsorized_df, "empty", "ticker") == [None] * 5
    medians = preparation.fit_medians(df, ["x", "empty"])
    assert medians == {"x": 2.5, "empty": 0.0}
    assert collect_column(preparation.fill_missing(df, medians), "x", "ticker") == [
        1.0,
        2.0,
        3.0,
        10.0,
        2.5,
    ]


def test_string_column_is_numeric_if_any_value_parses_as_number(spark):
    rows = [(1, " 2 ", "n/a", "1e999", float("inf")), (2, "0.2%", "NaN", None, -1e301)]
    raw_df = make_df(
        spark, "n INT, `some.text` STRING, words STRING, huge STRING, x DOUBLE", rows
    )
    numeric_columns = preparation.find_numeric_columns(raw_df, raw_df.columns)
    assert numeric_columns == ["n", "some.text", "huge", "x"]
    assert collect_rows(preparation.sanitize(raw_df, numeric_columns)) == [
        (1.0, 2.0, "n/a", None, None),
        (2.0, None, "NaN", None, None),
    ]


def test_select_features_matches_by_name_and_reports_missing_columns(spark):
    df = make_df(spark, "extra INT, rev_yoy STRING, ROA INT", [(0, "0.5", 2)])
    assert preparation.select_features(df, ["ROA", "revYoY"]).first().asDict() == {
        "ROA": 2.0,
        "revYoY": 0.5,
    }
    with pytest.raises(MissingInputError, match="netMargin, mom_3m"):
        preparation.select_features(df, ["netMargin", "ROA", "mom_3m"])


def test_chronological_split_uses_row_counts_and_supports_embargo(spark):
    df = dataset(spark, [0.0] * 389)
    assert (
        collect_column(preparation.chronological_split(df), "split", "ticker")
        == ["train"] * 311 + ["valid"] * 78
    )
    splits_with_embargo = collect_column(
        preparation.chronological_split(df, embargo_days=2), "split", "ticker"
    )
    assert splits_with_embargo == ["train"] * 301 + ["embargo"] * 10 + ["valid"] * 78


def test_rank_correlations_match_pandas_and_exclude_undefined_values(spark):
    rng = np.random.default_rng(5)
    labels = rng.normal(size=3000).round(1)
    features = {
        "noisy": labels + rng.normal(size=3000),
        "binary": (labels < 0.5) * 1.0,
        "nearly.constant": (labels > 2.8) * labels,
        "sparse": np.where(labels > 1.5, rng.normal(size=3000) - labels, np.nan),
        "constant": np.ones(3000),
        "twenty": np.where(np.arange(3000) < 20, labels, np.nan),
    }
    nullable_features = {
        name: [None if np.isnan(x) else x for x in values]
        for name, values in features.items()
    }
    df = dataset(spark, labels, **nullable_features)
    expected = (
        pd.DataFrame(features | {"y": labels})
        .corr("spearman")["y"]
        .drop(["constant", "twenty", "y"])
        .to_dict()
    )
    assert dict(collect_rows(diagnostics.spearman_screen(df))) == approx(
        expected, abs=1e-12
    )
    estimates_df = diagnostics.approx_spearman_correlations(df)
    assert dict(collect_rows(estimates_df, "feature", "spearman_rho")) == approx(
        expected, abs=0.02
    )


def test_diagnostics_handle_empty_dataset(spark):
    empty_df = dataset(spark, [], x=[])
    assert collect_rows(diagnostics.dataset_summary(empty_df, "annual")) == [
        (0, 0, None, None, "annual", 252)
    ]
    assert collect_rows(diagnostics.label_distribution(empty_df)) == [(None,) * 10]
    assert diagnostics.missing_rates(empty_df).isEmpty()
    assert diagnostics.spearman_screen(empty_df).isEmpty()
    assert collect_rows(preparation.approx_preparation_stats(empty_df, ["x"])) == [
        ("x", 0, None, None, None)
    ]


def test_sketches_merged_across_partitions_meet_error_bounds_on_edge_cases(spark):
    df = spark.range(0, 300_000, 1, 12).selectExpr(
        "string(IF(id < 100000, 0, id)) AS ticker",
        "make_date(IF(id = 0, 1999, 2020), 1, 1) AS asof_date",
        "IF(id = 7, NULL, tan(id)) AS y_12m",
        "double(id) AS ascending",
        "IF(id < 298000, 0D, -id) AS mostly_tied",
        "IF(id = 5, 1D, NULL) AS single",
        "double(NULL) AS empty",
    )
    reference_pdf = df.toArrow().to_pandas()
    estimates = {
        row.feature: row[1:]
        for row in preparation.approx_preparation_stats(df, df.columns[2:]).collect()
    }
    assert estimates.pop("empty") == (0, None, None, None) and len(estimates) == 4
    for feature, (n_values, *quantiles) in estimates.items():
        assert n_values == reference_pdf[feature].count()
        for estimate, probability in zip(quantiles, (0.005, 0.5, 0.995)):
            assert_near_rank(
                estimate, reference_pdf[feature].dropna(), probability, 0.001
            )

    single_row_profile, (_, n_rows, n_tickers, *quantiles) = collect_rows(
        diagnostics.approx_yearly_profile(df)
    )
    assert single_row_profile == (1999, 1, 1, 0.0, 0.0, 0.0, 0.0, 0.0)
    assert (n_rows, n_tickers) == (299_998, approx(200_001, rel=0.05))
    for estimate, probability in zip(quantiles, (0.05, 0.25, 0.5, 0.75, 0.95)):
        assert_near_rank(estimate, reference_pdf.y_12m[1:].dropna(), probability, 0.005)


def test_approx_preparation_stats_are_within_rank_error(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    panel_pdf = datasets.labelled_panel(spark, data_dir).toArrow().to_pandas()
    estimates = datasets.approx_preparation_stats(spark, data_dir).collect()
    assert len(estimates) == 52
    for feature, n_values, *quantiles in estimates:
        values = panel_pdf[feature].dropna()
        assert n_values == len(values)
        for estimate, probability in zip(quantiles, (0.005, 0.5, 0.995)):
            assert_near_rank(estimate, values, probability, 0.001)


def test_approx_yearly_profile_is_within_error_bounds(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labelled_pdf = (
        connect(data_dir)
        .sql(prices_sql.FORWARD_RETURN_LABEL)
        .df()
        .dropna(subset="y_12m")
    )
    rows_by_year = dict(list(labelled_pdf.groupby(labelled_pdf.asof_date.dt.year)))
    profile = datasets.approx_dataset_profile(spark, data_dir).collect()
    assert {row.asof_year for row in profile} == set(rows_by_year)
    for year, n_rows, n_tickers, *quantiles in profile:
        assert n_rows == len(rows_by_year[year])
        assert n_tickers == approx(rows_by_year[year].ticker.nunique(), rel=0.05, abs=2)
        for estimate, probability in zip(quantiles, (0.05, 0.25, 0.5, 0.75, 0.95)):
            assert_near_rank(estimate, rows_by_year[year].y_12m, probability, 0.005)


def test_approx_rank_correlations_are_close_to_exact_values(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    exact = sorted(
        connect(data_dir).sql(datasets_sql.PANEL_RANK_CORRELATIONS).fetchall()
    )
    estimates = collect_rows(datasets.approx_spearman_screen(spark, data_dir))
    assert estimates == [
        (feature, n_pairs, approx(rho, abs=0.02)) for feature, n_pairs, rho in exact
    ]
