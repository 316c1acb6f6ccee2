"""Queries on prices, including price levels and returns around each income report's publication date."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.domain import IDENTIFIERS
from ledgercast.operators import prices
from ledgercast.profiles import BASIC, LABEL_HORIZON, MOMENTUM_SPANS
from ledgercast.queries.inputs import QueryInputs
from ledgercast.sources.matrix_export import write_price_matrix
from ledgercast.sources.price_matrices import load_price_matrix

MONTHLY_FEATURES = ("netMargin", "fcfMargin", "debtToAssets", "revYoY")


def scan_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned adjusted close per ticker and session, for the tickers and dates the reports need."""
    inputs = QueryInputs(spark, data_dir)
    return prices.get_prices_for_rows(inputs.income_periods(), inputs.market)


def wide_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all cleaned prices as one session-by-ticker CSV file, then read it back and return every cell."""
    inputs = QueryInputs(spark, data_dir)
    write_price_matrix(
        inputs.market,
        inputs.table("price_downloads"),
        path := f"{inputs.scratch}/prices.csv",
    )
    return load_price_matrix(spark, path)


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared trading calendar, with each session's index and count of priced tickers."""
    return prices.build_session_table(
        QueryInputs(spark, data_dir).table("price_downloads")
    )


def asof_next_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first trading session on or after each report's as-of date."""
    inputs = QueryInputs(spark, data_dir)
    return prices.asof_next_session(inputs.income_periods(), inputs.market.calendar)


def session_offset_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices used for momentum and labels, at fixed session offsets from each report's as-of date."""
    inputs = QueryInputs(spark, data_dir)
    offsets = [*(-span for span in MOMENTUM_SPANS.values()), 0, LABEL_HORIZON]
    return prices.session_offset_prices(
        inputs.income_periods(), inputs.market, offsets
    ).drop("asof_date")


def price_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-, six- and twelve-month momentum at each report's as-of date."""
    inputs = QueryInputs(spark, data_dir)
    return prices.price_momentum(inputs.income_periods(), inputs.market)


def forward_return_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute twelve- and six-month forward returns from each report's as-of date."""
    inputs = QueryInputs(spark, data_dir)
    return prices.forward_returns(
        inputs.income_periods(), inputs.market, [LABEL_HORIZON, LABEL_HORIZON // 2]
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily returns on the shared trading calendar, forward-filling missing prices."""
    return prices.daily_returns(QueryInputs(spark, data_dir).market).select(
        *prices.PRICE_KEY, "daily_return", "filled"
    )


def trailing_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing three- and six-month volatility of daily returns at each report's as-of date."""
    inputs = QueryInputs(spark, data_dir)
    return prices.trailing_volatility(inputs.income_periods(), inputs.market)


def features_known_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point-in-time panel of each traded company's month-end price and latest published features."""
    inputs = QueryInputs(spark, data_dir)
    panel_df = inputs.feed_features(BASIC).select(*IDENTIFIERS, *MONTHLY_FEATURES)
    monthly_df = prices.asof_join_month_ends(panel_df, inputs.market)
    return monthly_df.select(
        "month_end", *IDENTIFIERS, "age_days", "adj_close", *MONTHLY_FEATURES
    )
