"""The final tables of :mod:`ledgercast.queries.streams` in DuckDB's SQL."""

from ledgercast.domain import INCOME_STATEMENT
from ledgercast.queries.ingestion_sql import (
    DATED_SNAPSHOTS,
    ENVELOPE_FILES,
    SELECTED_RESPONSES,
)
from ledgercast.queries.prices_sql import (
    INCOME_PERIODS,
    MARKET_CTES,
    with_market_lookups,
)
from ledgercast.queries.scoring_sql import PREDICT_LATEST_BASIC, SCORE_QUANTILES
from ledgercast.queries.statements_sql import (
    latest_reports_sql,
    report_measures_sql,
    safe_divide_sql,
)

STREAM_LAND_ENVELOPES = SELECTED_RESPONSES

STREAM_PROVIDER_HEALTH = """
SELECT provider, date_trunc('hour', make_timestamp(epoch_us(attempted_at))) AS hour_start, count(*) AS attempts,
       count(*) FILTER (status_code BETWEEN 200 AND 299) AS succeeded,
       count(*) FILTER (status_code BETWEEN 401 AND 403) AS blocked,
       count(*) FILTER (status_code = 429) AS throttled,
       count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors
FROM (SELECT DISTINCT * FROM provider_attempts) GROUP BY ALL"""

STREAM_STATEMENT_UPSERT = f"""
SELECT DISTINCT ON (ticker, endpoint, fiscalDateEnding, measure)
       ticker, endpoint, fiscalDateEnding, measure, amount, snapshot_name
FROM ({report_measures_sql(ENVELOPE_FILES)})
WHERE period IS DISTINCT FROM 'annual' AND snapshot_name IN ({DATED_SNAPSHOTS})
ORDER BY snapshot_name DESC, prefixed"""

STREAM_LATEST_GROWTH = f"""
WITH carried AS (
    SELECT *, last_value(totalRevenue IGNORE NULLS) OVER history AS revenue,
           last_value(netIncome IGNORE NULLS) OVER history AS income
    FROM ({latest_reports_sql(INCOME_STATEMENT)}) WINDOW history AS (PARTITION BY ticker ORDER BY fiscalDateEnding))
SELECT ticker, fiscalDateEnding, fiscalDateEnding + 45 AS asof_date, count(*) OVER history AS periods,
       {safe_divide_sql("netIncome", "totalRevenue")} AS netMargin,
       {safe_divide_sql("revenue", "lag(revenue, 4) OVER history")} - 1 AS revYoY,
       {safe_divide_sql("income", "lag(income, 4) OVER history")} - 1 AS netIncomeYoY
FROM carried WINDOW history AS (PARTITION BY ticker ORDER BY fiscalDateEnding)
QUALIFY lead(fiscalDateEnding) OVER history IS NULL"""

STREAM_PRICE_UPSERT = (
    f"WITH {MARKET_CTES} SELECT ticker, trade_date, adj_close, download_id FROM prices"
)

STREAM_LABEL_MATURITY = f"""
SELECT * FROM ({with_market_lookups(INCOME_PERIODS, "start_date", "end_date", "y_12m")}) WHERE y_12m IS NOT NULL"""

STREAM_SCORING = (
    f"SELECT *, q75 - q25 AS iqr_width, q95 - q5 AS p90_width FROM ({SCORE_QUANTILES})"
)

STREAM_FORECAST_REFRESH = PREDICT_LATEST_BASIC
