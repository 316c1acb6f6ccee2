"""The results of :mod:`ledgercast.queries.features` in DuckDB's SQL."""

from ledgercast.profiles import (
    BASIC_FEATURES,
    FULL_STATEMENT_FEATURES,
    ROLLING_FEATURES,
    ROLLING_RATIOS,
)
from ledgercast.queries.statements_sql import MERGE_STATEMENTS, safe_divide_sql

_ROLLING_EXPRS = ", ".join(
    f"CASE WHEN count({ratio}) OVER recent >= 4 THEN {agg_func}({ratio}) OVER recent END AS {ratio}_roll8_{suffix}"
    for ratio in ROLLING_RATIOS
    for suffix, agg_func in (("mean", "avg"), ("std", "stddev_samp"))
)


def features_sql(
    statements_sql: str, columns: tuple[str, ...], partition_by: str = "ticker"
) -> str:
    """Build a query that selects the period key and the given feature columns from merged statements."""
    return f"""
    WITH ratios AS (
        SELECT *, fiscalDateEnding + 45 AS asof_date,
               {safe_divide_sql("grossProfit", "totalRevenue")} AS grossMargin,
               {safe_divide_sql("operatingIncome", "totalRevenue")} AS operatingMargin,
               {safe_divide_sql("netIncome", "totalRevenue")} AS netMargin,
               {safe_divide_sql("totalRevenue", "totalAssets")} AS assetTurnover,
               {safe_divide_sql("netIncome", "totalAssets")} AS ROA,
               sign(totalRevenue) * ln(1 + abs(totalRevenue)) AS logRevenue,
               sign(totalAssets) * ln(1 + abs(totalAssets)) AS logAssets,
               {safe_divide_sql("totalCurrentAssets", "totalCurrentLiabilities")} AS currentRatio,
               {safe_divide_sql("longTermDebt", "totalAssets")} AS debtToAssets,
               {safe_divide_sql("longTermDebt", "totalShareholderEquity")} AS debtToEquity,
               coalesce(cashAndCashEquivalentsAtCarryingValue, 0) + coalesce(shortTermInvestments, 0) AS liquid,
               {safe_divide_sql("liquid", "totalAssets")} AS cashPctAssets,
               operatingCashflow - capitalExpenditures AS freeCashFlow,
               {safe_divide_sql("freeCashFlow", "totalRevenue")} AS fcfMargin,
               {safe_divide_sql("operatingCashflow", "netIncome")} AS OCFtoNI,
               {safe_divide_sql("netIncome - operatingCashflow", "totalAssets")} AS AccrualsTA,
               quarter(fiscalDateEnding)::INTEGER AS fiscalQuarter, year(fiscalDateEnding)::INTEGER AS fiscalYear,
               last_value(totalRevenue IGNORE NULLS) OVER history AS revenue,
               last_value(netIncome IGNORE NULLS) OVER history AS income,
               last_value(totalAssets IGNORE NULLS) OVER history AS assets,
               last_value(longTermDebt IGNORE NULLS) OVER history AS debt
        FROM ({statements_sql}) WINDOW history AS (PARTITION BY {partition_by} ORDER BY fiscalDateEnding)),
    trends AS (
        SELECT *, {safe_divide_sql("revenue", "lag(revenue, 4) OVER history")} - 1 AS revYoY,
               {safe_divide_sql("income", "lag(income, 4) OVER history")} - 1 AS netIncomeYoY,
               {safe_divide_sql("assets", "lag(assets, 4) OVER history")} - 1 AS AssetGrowthYoY,
               {safe_divide_sql("debt", "lag(debt, 4) OVER history")} - 1 AS DebtChangeYoY,
               operatingMargin - lag(operatingMargin, 4) OVER history AS opMarginYoY,
               netMargin - lag(netMargin, 4) OVER history AS netMarginYoY,
               grossMargin - lag(grossMargin, 4) OVER history AS grossMarginYoY,
               ROA - lag(ROA, 4) OVER history AS ROA_YoY,
               {_ROLLING_EXPRS}
        FROM ratios
        WINDOW history AS (PARTITION BY {partition_by} ORDER BY fiscalDateEnding),
               recent AS (PARTITION BY {partition_by} ORDER BY fiscalDateEnding ROWS 7 PRECEDING))
    SELECT {partition_by}, fiscalDateEnding, {", ".join(columns)} FROM trends"""


def _feed_features_sql(*columns: str) -> str:
    return features_sql(MERGE_STATEMENTS, columns)


MARGINS = _feed_features_sql("grossMargin", "operatingMargin", "netMargin")
FREE_CASH_FLOW = _feed_features_sql("freeCashFlow", "fcfMargin")
CASH_SHARE = _feed_features_sql("cashPctAssets")
SIGNED_LOG_SIZE = _feed_features_sql("logRevenue", "logAssets")
ASSET_EFFICIENCY = _feed_features_sql("assetTurnover", "ROA")
EARNINGS_QUALITY = _feed_features_sql("OCFtoNI", "AccrualsTA")
FISCAL_CALENDAR = _feed_features_sql("fiscalQuarter", "fiscalYear")
PUBLICATION_LAG = _feed_features_sql("asof_date")
PROFITABILITY_AND_SIZE = _feed_features_sql(
    "grossMargin",
    "operatingMargin",
    "netMargin",
    "assetTurnover",
    "ROA",
    "logRevenue",
    "logAssets",
)
LIQUIDITY_LEVERAGE = _feed_features_sql(
    "currentRatio", "debtToAssets", "debtToEquity", "cashPctAssets"
)
CASH_FLOW_QUALITY = _feed_features_sql(
    "freeCashFlow", "fcfMargin", "OCFtoNI", "AccrualsTA"
)
YOY_GROWTH = _feed_features_sql(
    "revYoY", "netIncomeYoY", "AssetGrowthYoY", "DebtChangeYoY"
)
YOY_CHANGE = _feed_features_sql(
    "opMarginYoY", "netMarginYoY", "grossMarginYoY", "ROA_YoY"
)
ROLLING_STABILITY = _feed_features_sql(*ROLLING_FEATURES)
FEATURES_BASIC = _feed_features_sql("asof_date", *BASIC_FEATURES)
FEATURES_FULL = _feed_features_sql("asof_date", *FULL_STATEMENT_FEATURES)


def latest_per_ticker_sql(panel_sql: str) -> str:
    """Build a query that selects the row with the latest ``asof_date`` for each ticker."""
    return f"SELECT * FROM ({panel_sql}) QUALIFY asof_date = max(asof_date) OVER (PARTITION BY ticker)"


LATEST_PER_TICKER = latest_per_ticker_sql(FEATURES_FULL)

FILINGS = """
SELECT ticker, fiscal_date_ending AS fiscalDateEnding, filed_at, true AS is_income FROM income_reports
UNION ALL SELECT ticker, fiscal_date_ending, filed_at, false FROM balance_reports
UNION ALL SELECT ticker, fiscal_date_ending, filed_at, false FROM cashflow_reports"""

INCREMENTAL_FEATURES = f"""
WITH filings AS ({FILINGS}),
recent AS (SELECT ticker FROM filings
           WHERE fiscalDateEnding IS NOT NULL AND filed_at > (SELECT max(filed_at) - INTERVAL 720 HOURS FROM filings))
SELECT ticker, fiscalDateEnding, asof_date, ticker IN (FROM recent) AS refreshed, {", ".join(BASIC_FEATURES)}
FROM ({FEATURES_BASIC})"""
