"""The results of :mod:`ledgercast.queries.prices` in DuckDB's SQL."""

from ledgercast.queries.features_sql import FEATURES_BASIC

# Common table expressions for cleaned prices, trading sessions and daily returns.
MARKET_CTES = """
prices AS MATERIALIZED (
    SELECT DISTINCT ON (ticker, trade_date) ticker, trade_date, adj_close, download_id,
           (dense_rank() OVER (ORDER BY trade_date) - 1)::INTEGER AS session_idx
    FROM price_downloads WHERE isfinite(adj_close) AND adj_close > 0
    ORDER BY downloaded_at DESC, download_id DESC),
sessions AS MATERIALIZED (SELECT trade_date, session_idx, count(*) AS tickers FROM prices GROUP BY ALL),
carried AS (
    SELECT ticker, session_idx, adj_close IS NULL AS filled,
           last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY session_idx) AS price
    FROM (SELECT ticker, unnest(range(min(session_idx), (SELECT count(*) FROM sessions))) AS session_idx
          FROM prices GROUP BY ticker)
    LEFT JOIN prices USING (ticker, session_idx)),
moves AS (
    SELECT *, price / lag(price) OVER (PARTITION BY ticker ORDER BY session_idx) - 1 AS daily_return FROM carried)"""

INCOME_PERIODS = """
SELECT DISTINCT ticker, fiscal_date_ending AS fiscalDateEnding, fiscal_date_ending + 45 AS asof_date
FROM income_reports WHERE fiscal_date_ending IS NOT NULL"""


def _offset_price_sql(offset: int | str) -> str:
    return f"(SELECT adj_close FROM prices p WHERE p.ticker = r.ticker AND p.session_idx = r.anchor + {offset})"


def _session_date_sql(offset: int | str) -> str:
    return (
        f"(SELECT trade_date FROM sessions s WHERE s.session_idx = r.anchor + {offset})"
    )


def _volatility_sql(lookback: int) -> str:
    return f"""CASE WHEN r.anchor - {lookback} >= 1 THEN (
        SELECT stddev_samp(daily_return) FROM moves m
        WHERE m.ticker = r.ticker AND m.session_idx BETWEEN r.anchor - {lookback} AND r.anchor) END"""


_MARKET_LOOKUPS = {
    "session_idx": "r.anchor",
    "session_date": _session_date_sql(0),
    "start_date": _session_date_sql(0),
    "end_date": _session_date_sql(252),
    "start_price": _offset_price_sql(0),
    "end_price": _offset_price_sql(252),
    "offset_date": _session_date_sql("r.session_offset"),
    "offset_price": _offset_price_sql("r.session_offset"),
    "mom_3m": f"{_offset_price_sql(0)} / {_offset_price_sql(-63)} - 1",
    "mom_6m": f"{_offset_price_sql(0)} / {_offset_price_sql(-126)} - 1",
    "mom_12m": f"{_offset_price_sql(0)} / {_offset_price_sql(-252)} - 1",
    "vol_3m": _volatility_sql(63),
    "vol_6m": _volatility_sql(126),
    "y_12m": f"{_offset_price_sql(252)} / {_offset_price_sql(0)} - 1",
    "y_6m": f"{_offset_price_sql(126)} / {_offset_price_sql(0)} - 1",
}


def with_market_lookups(source_sql: str, *columns: str) -> str:
    """Add the given market columns to ``source_sql``, anchored at the first session on or after ``asof_date``."""
    return f"""
    WITH {MARKET_CTES},
    anchored AS MATERIALIZED (
        SELECT *, (SELECT min(session_idx) FROM sessions WHERE trade_date >= asof_date) AS anchor FROM ({source_sql}))
    SELECT r.* EXCLUDE (anchor), {", ".join(f"{_MARKET_LOOKUPS[name]} AS {name}" for name in columns)} FROM anchored r"""


TRADING_CALENDAR = f"WITH {MARKET_CTES} SELECT * FROM sessions"

DAILY_RETURNS = f"""
WITH {MARKET_CTES} SELECT ticker, trade_date, daily_return, filled FROM moves JOIN sessions USING (session_idx)"""

ASOF_NEXT_SESSION = f"""
SELECT *, (session_date - asof_date)::INTEGER AS wait_days
FROM ({with_market_lookups(INCOME_PERIODS, "session_idx", "session_date")})"""

SCAN_PRICES = f"""
WITH {MARKET_CTES},
reports AS (SELECT ticker, coalesce(session_idx, (SELECT max(session_idx) FROM sessions)) AS anchor
            FROM ({ASOF_NEXT_SESSION}))
SELECT ticker, trade_date, session_idx, adj_close FROM prices SEMI JOIN reports USING (ticker)
WHERE session_idx BETWEEN (SELECT min(anchor) - 252 FROM reports) AND (SELECT max(anchor) + 252 FROM reports)"""

_OFFSETS = f"SELECT *, unnest([-252, -126, -63, 0, 252]) AS session_offset FROM ({INCOME_PERIODS})"

SESSION_OFFSET_PRICE = f"""
SELECT ticker, fiscalDateEnding, session_offset, offset_date AS session_date, offset_price AS adj_close
FROM ({with_market_lookups(_OFFSETS, "offset_date", "offset_price")})"""

PRICE_MOMENTUM = with_market_lookups(INCOME_PERIODS, "mom_3m", "mom_6m", "mom_12m")

FORWARD_RETURN_LABEL = with_market_lookups(INCOME_PERIODS, "y_12m", "y_6m")

TRAILING_VOLATILITY = with_market_lookups(INCOME_PERIODS, "vol_3m", "vol_6m")

FEATURES_KNOWN_MONTHLY = f"""
WITH {MARKET_CTES},
closes AS (FROM prices WHERE trade_date IN (SELECT max(trade_date) FROM sessions GROUP BY last_day(trade_date)))
SELECT trade_date AS month_end, c.ticker, fiscalDateEnding, asof_date, (trade_date - asof_date)::INTEGER AS age_days,
       adj_close, netMargin, fcfMargin, debtToAssets, revYoY
FROM closes c ASOF JOIN ({FEATURES_BASIC}) f ON c.ticker = f.ticker AND c.trade_date >= f.asof_date"""

WIDE_PRICE_MATRIX = f"""
WITH {MARKET_CTES},
headings AS (
    SELECT ticker, (row_number() OVER (ORDER BY ticker))::INTEGER AS column_no FROM price_downloads GROUP BY ticker)
SELECT ticker, sessions.trade_date, sessions.session_idx, column_no, adj_close
FROM (SELECT *, unnest(range((SELECT count(*) FROM sessions))) AS session_idx FROM headings)
JOIN sessions USING (session_idx) LEFT JOIN prices USING (ticker, session_idx)"""
