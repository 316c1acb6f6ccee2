"""Queries that compute ratio and trend features for every company and period in the statement feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgercast.domain import IDENTIFIERS, PERIOD_KEY
from ledgercast.operators import features
from ledgercast.plans import maintenance
from ledgercast.profiles import BASIC, FULL, ROLLING_FEATURES
from ledgercast.queries.inputs import QueryInputs
from ledgercast.sources.keyed_table import KeyedTable

RECENT_FILING_HOURS = 720


def _select_derived_columns(
    spark: SparkSession, data_dir: str, *transforms: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transforms`` to the feed's statements and select the period key and the added columns."""
    statements = panel = QueryInputs(spark, data_dir).feed_statements()
    for transform in transforms:
        panel = transform(panel)
    return panel.select(*PERIOD_KEY, *panel.columns[len(statements.columns) :])


def margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross, operating and net margins."""
    return _select_derived_columns(spark, data_dir, features.margins)


def free_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute free cash flow and free cash flow margin."""
    return _select_derived_columns(spark, data_dir, features.free_cash_flow)


def cash_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of cash and short-term investments to assets."""
    return _select_derived_columns(spark, data_dir, features.cash_share)


def signed_log_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a signed log transform to revenue and assets."""
    return _select_derived_columns(spark, data_dir, features.signed_log_size)


def asset_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute asset turnover and return on assets."""
    return _select_derived_columns(spark, data_dir, features.asset_efficiency)


def earnings_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratios of operating cash flow to net income and of accruals to assets."""
    return _select_derived_columns(spark, data_dir, features.earnings_quality)


def fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the calendar quarter and year from each period end date."""
    return _select_derived_columns(spark, data_dir, features.fiscal_calendar)


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the as-of date from which each period's reports are assumed to be public."""
    return _select_derived_columns(spark, data_dir, features.publication_lag)


def profitability_and_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margins, asset turnover, return on assets and log-scaled size."""
    return _select_derived_columns(
        spark,
        data_dir,
        features.margins,
        features.asset_efficiency,
        features.signed_log_size,
    )


def liquidity_leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current ratio, long-term debt ratios and cash-to-assets ratio."""
    return _select_derived_columns(
        spark, data_dir, features.liquidity_leverage, features.cash_share
    )


def cash_flow_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute free cash flow and earnings quality features."""
    return _select_derived_columns(
        spark, data_dir, features.free_cash_flow, features.earnings_quality
    )


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in revenue, net income, assets and long-term debt, using a four-report lag."""
    return _select_derived_columns(spark, data_dir, features.yoy_growth)


def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in the three margins and return on assets, using a four-report lag."""
    return features_full(spark, data_dir).select(
        *PERIOD_KEY, *features.YOY_CHANGE_SOURCES
    )


def rolling_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean and standard deviation of eight ratios over an eight-report window per company."""
    return features_full(spark, data_dir).select(*PERIOD_KEY, *ROLLING_FEATURES)


def features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basic profile's 16 features with their as-of dates."""
    return QueryInputs(spark, data_dir).feed_features(BASIC)


def features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full profile's 47 statement features with their as-of dates."""
    return QueryInputs(spark, data_dir).feed_features(FULL)


def latest_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest row of full-profile features, with trends computed from its entire history."""
    return features.latest_per_ticker(features_full(spark, data_dir))


def incremental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a basic feature table as of 30 days before the last filing, then refresh it with the later filings."""
    inputs = QueryInputs(spark, data_dir)
    last_filing_micros = (
        inputs.feed_filings()
        .selectExpr("coalesce(max(unix_micros(filed_at)), 0)")
        .first()[0]
    )
    is_recent = f"filed_at > timestamp_micros({last_filing_micros - RECENT_FILING_HOURS * 3_600_000_000})"
    versions = inputs.feed_versions()
    table = KeyedTable(spark, f"{inputs.scratch}/features", PERIOD_KEY)
    maintenance.build_feature_table(table, versions.where(f"NOT {is_recent}"), BASIC)
    maintenance.refresh_feature_table(table, versions, versions.where(is_recent), BASIC)
    return table.read().select(*IDENTIFIERS, "refreshed", *BASIC.features)
