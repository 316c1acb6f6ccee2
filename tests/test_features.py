import math
from dataclasses import replace
from datetime import date

from pytest import approx

from ledgercast.operators import features
from ledgercast.operators.relational import with_columns
from ledgercast.profiles import BASIC, FULL
from tests.builders import collect_column, quarter_end, collect_rows, statements


def series(df, column):
    return collect_column(df, column, "fiscalDateEnding")


def test_ratios_are_null_rather_than_infinite(spark):
    df = statements(
        spark, totalRevenue=[0.0, None, -4.0, 1e-300], netIncome=[1.0, 1.0, 1.0, 1e300]
    )
    assert series(features.margins(df), "netMargin") == [None, None, -0.25, None]


def test_missing_cash_defaults_to_zero_but_missing_debt_stays_null(spark):
    ratios_df = features.point_ratios(
        statements(spark, totalAssets=[100.0, 100.0], shortTermInvestments=[None, 5.0])
    )
    assert collect_rows(ratios_df, "cashPctAssets", "debtToAssets") == [
        (0.0, None),
        (0.05, None),
    ]


def test_signed_log_size_preserves_sign(spark):
    sizes_df = features.signed_log_size(
        statements(spark, totalRevenue=[0.0, math.e - 1, 1 - math.e, None])
    )
    assert series(sizes_df, "logRevenue") == [0.0, approx(1), approx(-1), None]


def test_free_cash_flow_subtracts_signed_capex_unless_abs_capex_is_set(spark):
    df = statements(spark, operatingCashflow=[10.0], capitalExpenditures=[-3.0])
    assert series(features.free_cash_flow(df), "freeCashFlow") == [13.0]
    assert series(features.free_cash_flow(df, abs_capex=True), "freeCashFlow") == [7.0]


def test_yoy_growth_forward_fills_nulls(spark):
    df = statements(
        spark,
        totalRevenue=[100.0, None, 0.0, 130.0, 150.0, 160.0, 1.0, None],
        netIncome=[-10.0] + [10.0] * 7,
    )
    filled_df = features.yoy_growth(df)
    assert series(filled_df, "revYoY") == [None] * 4 + [
        0.5,
        approx(0.6),
        None,
        approx(1 / 130 - 1),
    ]
    assert series(filled_df, "netIncomeYoY")[4] == -2.0
    assert series(features.yoy_growth(df, fill_gaps=False), "revYoY")[4:] == [
        0.5,
        None,
        None,
        None,
    ]


def test_yoy_change_does_not_forward_fill_nulls(spark):
    df = statements(spark, totalRevenue=[4.0] * 4, netIncome=[1.0, None, 2.0, 4.0])
    assert series(
        features.yoy_change(features.point_ratios(df), lag=1), "netMarginYoY"
    ) == [None, None, None, 0.5]


def test_rolling_statistics_require_four_values_in_eight_row_window(spark):
    df = statements(
        spark,
        netIncome=[1.0, 2.0, 3.0, 4.0, None, None, None, None, None],
        inventory=[0.1] * 9,
    )
    rolling_df = features.rolling_stability(df, columns=["netIncome", "inventory"])
    assert series(rolling_df, "netIncome_roll8_mean") == [None] * 3 + [2.5] * 5 + [None]
    assert series(rolling_df, "netIncome_roll8_std")[3] == approx(1.290994)
    assert series(rolling_df, "inventory_roll8_std")[3:] == [0.0] * 6


def test_features_do_not_leak_from_future_periods_or_other_companies(spark):
    amounts = {
        name: [float(n * n + 1) for n in range(10)]
        for name in ("totalRevenue", "netIncome", "totalAssets")
    }
    company_df = statements(spark, **amounts)
    predicate = f"fiscalDateEnding <= '{quarter_end(6)}' AND ticker = 'AAA'"
    full_panel_df = features.build_feature_panel(
        company_df.union(statements(spark, "BBB", totalRevenue=[5.0] * 9)), FULL
    )
    assert collect_rows(full_panel_df.where(predicate)) == collect_rows(
        features.build_feature_panel(company_df.where(predicate), FULL)
    )


def test_latest_per_ticker_respects_known_by_cutoff(spark):
    profile = replace(BASIC, statement_features=("doubled",))
    panel_df = features.build_feature_panel(
        with_columns(statements(spark, netIncome=[1.0, 2.0]), doubled="2 * netIncome"),
        profile,
    )
    assert collect_rows(
        features.latest_per_ticker(panel_df), "asof_date", "doubled"
    ) == [(date(2015, 8, 14), 4.0)]
    assert collect_rows(
        features.latest_per_ticker(panel_df, known_by=date(2015, 8, 13)), "doubled"
    ) == [(2.0,)]


def test_profile_options_are_passed_to_operators(spark):
    df = statements(
        spark,
        totalRevenue=[1.0, 3.0, None],
        operatingCashflow=[5.0] * 3,
        capitalExpenditures=[-1.0] * 3,
    )
    panel_df = features.build_feature_panel(
        df, replace(BASIC, rows_per_year=1, fill_gaps=False, abs_capex=True)
    )
    assert series(panel_df, "revYoY") == [None, 2.0, None]
    assert series(panel_df, "freeCashFlow") == [4.0] * 3
