"""Ratio and trend features derived from merged statements. Each operator adds columns and keeps all rows.

A null operand, a zero denominator or an overflow yields null. Trend windows are based on a company's *rows* in date
order, not calendar quarters, and all share the same partitioning and sort.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.domain import PERIOD_END
from ledgercast.functions.numeric import finite_or_null, growth, safe_divide, signed_log
from ledgercast.operators.relational import (
    with_columns,
    latest_by,
    over,
    select_columns,
)
from ledgercast.profiles import (
    PUBLICATION_LAG_DAYS,
    ROLLING_RATIOS,
    ROWS_PER_YEAR,
    Profile,
)

COMPANY_KEY = ("ticker",)

# Map each trend feature to its source column.
YOY_GROWTH_SOURCES = {
    "revYoY": "totalRevenue",
    "netIncomeYoY": "netIncome",
    "AssetGrowthYoY": "totalAssets",
    "DebtChangeYoY": "longTermDebt",
}
YOY_CHANGE_SOURCES = {
    "opMarginYoY": "operatingMargin",
    "netMarginYoY": "netMargin",
    "grossMarginYoY": "grossMargin",
    "ROA_YoY": "ROA",
}


def margins(statements: DataFrame) -> DataFrame:
    """Add gross, operating and net profit margins."""
    return with_columns(
        statements,
        grossMargin=safe_divide("grossProfit", "totalRevenue"),
        operatingMargin=safe_divide("operatingIncome", "totalRevenue"),
        netMargin=safe_divide("netIncome", "totalRevenue"),
    )


def liquidity_leverage(statements: DataFrame) -> DataFrame:
    """Add the current ratio and the long-term debt-to-assets and debt-to-equity ratios."""
    return with_columns(
        statements,
        currentRatio=safe_divide("totalCurrentAssets", "totalCurrentLiabilities"),
        debtToAssets=safe_divide("longTermDebt", "totalAssets"),
        debtToEquity=safe_divide("longTermDebt", "totalShareholderEquity"),
    )


def free_cash_flow(statements: DataFrame, abs_capex: bool = False) -> DataFrame:
    """Add free cash flow (operating cash flow minus capital expenditure) and its ratio to revenue.

    Capital expenditure is subtracted as reported. Set ``abs_capex`` for sources that report it as a negative flow.
    """
    capex_expr = "abs(capitalExpenditures)" if abs_capex else "capitalExpenditures"
    fcf_expr = f"operatingCashflow - {capex_expr}"
    return with_columns(
        statements,
        freeCashFlow=finite_or_null(fcf_expr),
        fcfMargin=safe_divide(fcf_expr, "totalRevenue"),
    )


def cash_share(statements: DataFrame) -> DataFrame:
    """Add cash and short-term investments as a fraction of assets. A null in either line item is treated as zero."""
    liquid_assets_expr = "coalesce(cashAndCashEquivalentsAtCarryingValue, 0) + coalesce(shortTermInvestments, 0)"
    return with_columns(
        statements, cashPctAssets=safe_divide(liquid_assets_expr, "totalAssets")
    )


def signed_log_size(statements: DataFrame) -> DataFrame:
    """Add signed-log transforms of revenue and assets, so that the largest companies do not dominate."""
    return with_columns(
        statements,
        logRevenue=signed_log("totalRevenue"),
        logAssets=signed_log("totalAssets"),
    )


def asset_efficiency(statements: DataFrame) -> DataFrame:
    """Add asset turnover and return on assets, based on period-end assets and not annualised."""
    return with_columns(
        statements,
        assetTurnover=safe_divide("totalRevenue", "totalAssets"),
        ROA=safe_divide("netIncome", "totalAssets"),
    )


def earnings_quality(statements: DataFrame) -> DataFrame:
    """Add earnings quality ratios: operating cash flow to net income, and accruals to total assets."""
    return with_columns(
        statements,
        OCFtoNI=safe_divide("operatingCashflow", "netIncome"),
        AccrualsTA=safe_divide("netIncome - operatingCashflow", "totalAssets"),
    )


def fiscal_calendar(statements: DataFrame) -> DataFrame:
    """Add the calendar quarter and year of the period end date."""
    return with_columns(
        statements,
        fiscalQuarter=f"quarter({PERIOD_END})",
        fiscalYear=f"year({PERIOD_END})",
    )


def publication_lag(
    statements: DataFrame, lag_days: int = PUBLICATION_LAG_DAYS
) -> DataFrame:
    """Add ``asof_date``, the assumed publication date. Using a report before that date causes look-ahead bias."""
    return with_columns(statements, asof_date=f"date_add({PERIOD_END}, {lag_days:d})")


def yoy_growth(
    statements: DataFrame,
    company: Sequence[str] = COMPANY_KEY,
    lag: int = ROWS_PER_YEAR,
    fill_gaps: bool = True,
) -> DataFrame:
    """Add the growth rates in ``YOY_GROWTH_SOURCES`` over ``lag`` rows. ``fill_gaps`` forward-fills null amounts."""

    def lagged_value_sql(column: str, offset: int) -> str:
        if not fill_gaps:
            return f"lag({column}, {offset:d}) {over(company, PERIOD_END)}"
        window_frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {offset:d} PRECEDING"
        return f"last({column}, true) {over(company, PERIOD_END, window_frame)}"

    current_exprs = {
        f"_now_{name}": lagged_value_sql(column, 0)
        for name, column in YOY_GROWTH_SOURCES.items()
    }
    prior_exprs = {
        f"_before_{name}": lagged_value_sql(column, lag)
        for name, column in YOY_GROWTH_SOURCES.items()
    }
    growth_exprs = {
        name: growth(f"_now_{name}", f"_before_{name}") for name in YOY_GROWTH_SOURCES
    }
    return with_columns(
        with_columns(statements, **current_exprs, **prior_exprs), **growth_exprs
    ).drop(*current_exprs, *prior_exprs)


def yoy_change(
    ratios: DataFrame, company: Sequence[str] = COMPANY_KEY, lag: int = ROWS_PER_YEAR
) -> DataFrame:
    """Add the change in margins and return on assets over ``lag`` rows. Nulls are not forward-filled."""
    window = over(company, PERIOD_END)
    change_exprs = {
        name: f"{column} - lag({column}, {lag:d}) {window}"
        for name, column in YOY_CHANGE_SOURCES.items()
    }
    return with_columns(
        with_columns(ratios, **change_exprs),
        **{name: finite_or_null(name) for name in change_exprs},
    )


def rolling_stability(
    ratios: DataFrame,
    company: Sequence[str] = COMPANY_KEY,
    columns: Sequence[str] = ROLLING_RATIOS,
    span: int = 8,
    min_values: int = 4,
) -> DataFrame:
    """Add each ratio's rolling mean and sample standard deviation over the last ``span`` rows.

    Both are null if the window has fewer than ``min_values`` non-null values.
    """
    window = over(
        company, PERIOD_END, f"ROWS BETWEEN {span - 1:d} PRECEDING AND CURRENT ROW"
    )
    count_exprs = {}
    stat_exprs = {}
    guarded_exprs = {}
    for column in columns:
        count_exprs[f"_count_{column}"] = f"count({column}) {window}"
        for suffix, agg_func in (("mean", "avg"), ("std", "stddev_samp")):
            name = f"{column}_roll{span}_{suffix}"
            stat_exprs[name] = f"{agg_func}({column}) {window}"
            guarded_exprs[name] = (
                f"IF(_count_{column} >= {min_values:d}, {finite_or_null(name)}, NULL)"
            )
    return with_columns(
        with_columns(ratios, **count_exprs, **stat_exprs), **guarded_exprs
    ).drop(*count_exprs)


def point_ratios(statements: DataFrame, abs_capex: bool = False) -> DataFrame:
    """Add all features that depend only on the current period's row."""
    for transform in (
        margins,
        liquidity_leverage,
        partial(free_cash_flow, abs_capex=abs_capex),
        cash_share,
        signed_log_size,
        asset_efficiency,
        earnings_quality,
        fiscal_calendar,
    ):
        statements = transform(statements)
    return statements


def build_feature_panel(
    statements: DataFrame, profile: Profile, company: Sequence[str] = COMPANY_KEY
) -> DataFrame:
    """Return the identifiers and the profile's statement features for every period.

    All known features are added to the plan, and Spark prunes those that the profile does not list. A profile may
    also list a column that the caller has added to ``statements``.
    """
    panel = (
        statements.transform(point_ratios, profile.abs_capex)
        .transform(publication_lag, profile.lag_days)
        .transform(yoy_growth, company, profile.rows_per_year, profile.fill_gaps)
        .transform(yoy_change, company, profile.rows_per_year)
        .transform(rolling_stability, company)
    )
    return select_columns(
        panel, *company, PERIOD_END, "asof_date", *profile.statement_features
    )


def latest_per_ticker(panel: DataFrame, known_by: date | None = None) -> DataFrame:
    """Return each ticker's latest row by non-null ``asof_date``, on or before ``known_by`` if given."""
    is_available = (
        F.col("asof_date").isNotNull()
        if known_by is None
        else F.col("asof_date") <= known_by
    )
    return latest_by(panel.where(is_available), COMPANY_KEY, ["asof_date"])
