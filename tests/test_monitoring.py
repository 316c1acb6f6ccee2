"""Tests for yearly feature drift and the audit of company coverage in the training set."""

import random
from datetime import date

import numpy as np
import pytest

from ledgercast import cli
from ledgercast.operators import drift
from ledgercast.operators.envelopes import find_envelopes
from tests.builders import (
    SNAPSHOT,
    make_envelope,
    make_df,
    make_price_row,
    raw_files,
    collect_rows,
)

COLUMNS = ["shifting", "tied", "late", "huge"]
SCHEMA = "asof_date DATE, " + ", ".join(f"{column} DOUBLE" for column in COLUMNS)


def reference_comparison(current, baseline):
    samples = [
        np.array([x for x in sample if x is not None and np.isfinite(x)])
        for sample in (current, baseline)
    ]
    missing_rates = [
        1 - len(finite) / len(sample)
        for finite, sample in zip(samples, (current, baseline))
    ]
    medians = [2 * np.median(sample / 2) if len(sample) else None for sample in samples]
    cdf_diffs = [
        abs((samples[0] <= x).mean() - (samples[1] <= x).mean())
        for x in np.concatenate(samples)
        if all(map(len, samples))
    ]
    return [*map(len, samples), *missing_rates, *medians, max(cdf_diffs, default=None)]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_ks_distances_and_medians_are_exact_with_bucket_pruning(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("ledgercast.runtime.BROADCAST_LIMIT_BYTES", broadcast_bytes)
    original_compare = drift._compare
    candidate_dfs = []
    monkeypatch.setattr(
        drift,
        "_compare",
        lambda buckets, df: candidate_dfs.append(df) or original_compare(buckets, df),
    )
    rng = random.Random(broadcast_bytes)
    rows_per_year = {2015: 300, 2016: 1, 2019: 400, 2020: 2, 2021: 301}
    rows = [
        (
            date(year, 6, 1),
            (
                rng.gauss(year / 9, 1)
                if rng.random() < 0.9
                else rng.choice([None, float("nan")])
            ),
            rng.choice([-0.0, 0.0, 0.0, 1.0, rng.random()]),
            rng.random() if year in (2019, 2021) else None,
            rng.uniform(1e308, 1.7e308),
        )
        for year, n_rows in rows_per_year.items()
        for _ in range(n_rows)
    ]
    actual = collect_rows(
        drift.yearly_drift(make_df(spark, SCHEMA, [*rows, (None, 1.0)]), COLUMNS)
    )
    assert [row[:2] for row in actual] == [
        (year, column) for year in list(rows_per_year)[1:] for column in sorted(COLUMNS)
    ]
    for year, column, *metrics in actual:
        values = [(row[0].year, row[1 + COLUMNS.index(column)]) for row in rows]
        current, baseline = [x for row_year, x in values if row_year == year], [
            x for row_year, x in values if row_year < year
        ]
        assert metrics == [
            x if x is None else pytest.approx(x, rel=1e-12)
            for x in reference_comparison(current, baseline)
        ]
    assert candidate_dfs[0].where("column_name = 'shifting'").count() < 4 * 127 / 4


@pytest.mark.parametrize("rows", [[], [(date(2020, 1, 1), 1.0)]])
def test_yearly_drift_is_empty_without_baseline_year(spark, rows):
    assert drift.yearly_drift(make_df(spark, SCHEMA, rows), COLUMNS).collect() == []


def test_cli_reports_company_coverage_and_feature_drift(spark, workspace, tmp_path):
    income = make_envelope(
        [
            {"date": f"{year}-01-31", "revenue": year, "netIncome": 1}
            for year in (2020, 2021)
        ]
    )
    texts = {
        "CUT": income[:40],
        "UNPRICED": income,
        "YOUNG": income,
        "WHOLE": income,
        "unasked": income,
    }
    files = {
        f"{SNAPSHOT}/{ticker}/income_statement.json": text
        for ticker, text in texts.items()
    }
    files |= {
        f"{SNAPSHOT}/BARE/ratios.json": make_envelope([1]),
        "20200101/GONE/income_statement.json": income,
    }
    workspace.envelopes.import_envelopes(find_envelopes(raw_files(spark, files)))
    quotes = [make_price_row("WHOLE", n, 1.0) for n in range(400)] + [
        make_price_row("YOUNG", 399, 1.0),
        make_price_row("UNPRICED", 1, 0.0),
    ] * 2
    make_df(
        spark, "price_downloads", [*quotes, make_price_row("OTHER", 1, 1.0)]
    ).write.parquet(str(tmp_path / "prices"))

    options = [
        "--workspace",
        workspace.root,
        "--profile",
        "basic",
        "--prices",
        str(tmp_path / "prices"),
    ]
    assert (
        cli.main(
            [
                "audit",
                *options,
                "--tickers",
                "gone",
                "cut",
                "unpriced",
                "young",
                "whole",
            ]
        )
        == 0
    )
    count_columns = (
        "statement_files",
        "valid_files",
        "periods",
        "priced_sessions",
        "training_rows",
    )
    report_columns = "ticker", "requested", *count_columns, "status"
    assert collect_rows(
        workspace.reports("basic", SNAPSHOT).read("company_coverage"), *report_columns
    ) == [
        ("BARE", False, 0, 0, 0, 0, 0, "no_files"),
        ("CUT", True, 1, 0, 0, 0, 0, "no_reports"),
        ("GONE", True, 0, 0, 0, 0, 0, "no_files"),
        ("UNPRICED", True, 1, 1, 2, 0, 0, "no_prices"),
        ("WHOLE", True, 1, 1, 2, 400, 1, "ok"),
        ("YOUNG", True, 1, 1, 2, 1, 0, "no_labels"),
        ("unasked", False, 1, 1, 2, 0, 0, "no_prices"),
    ]
    assert cli.main(["drift", *options]) == 0
    drift_df = (
        workspace.reports("basic", SNAPSHOT)
        .read("feature_drift")
        .where("column_name LIKE '%Re%' OR distance = 0")
    )
    assert collect_rows(drift_df, "asof_year", "column_name", "distance") == [
        (2021, "netIncome", 0),
        (2021, "totalRevenue", 1),
    ]


def test_prunes_buckets_on_large_panel_with_low_drift(spark, monkeypatch):
    original_compare = drift._compare
    scanned_fractions = []

    def compare_spy(buckets, candidate_df):
        sizes_df = buckets.sizes().join(
            candidate_df.select("_bucket"), "_bucket", "left_semi"
        )
        scanned_fractions.append(sizes_df.selectExpr("sum(_size / _total)").first()[0])
        return original_compare(buckets, candidate_df)

    monkeypatch.setattr(drift, "_compare", compare_spy)
    value_expr = "pow((id DIV 2) / 1e5, 1 + id % 2 * 0.02D) AS x"
    panel_df = spark.range(200_000).selectExpr(
        "make_date(2020 + int(id % 2), 1, 1) AS asof_date", value_expr
    )
    assert drift.yearly_drift(panel_df, ["x"]).first().distance == pytest.approx(
        1.02**-50 - 1.02**-51, abs=2e-5
    )
    assert scanned_fractions[0] < 0.7
