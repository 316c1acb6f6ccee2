"""The results of :mod:`ledgercast.queries.statements` in DuckDB's SQL."""

from ledgercast.domain import (
    BALANCE_SHEET,
    CASH_FLOW,
    FIELD_ALIASES,
    INCOME_STATEMENT,
    MEASURES,
    STATEMENT_MEASURES,
    STATEMENTS,
)
from ledgercast.functions.names import snake_case
from ledgercast.queries.ingestion_sql import (
    DATED_SNAPSHOTS,
    ENVELOPES,
    LATEST_SNAPSHOT,
    parse_amount_sql,
    sanitize_amount_sql,
)
from ledgercast.sources.tables import FEED_TABLES


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Build a SQL division expression that returns null for a zero denominator or non-finite result."""
    ratio = f"({numerator}) / nullif({denominator}, 0)"
    return f"CASE WHEN isfinite({ratio}) THEN {ratio} END"


_FIELDS = "VALUES " + ", ".join(
    f"('{endpoint}', '{measure}', '{FIELD_ALIASES.get(measure, measure)}')"
    for endpoint, measures in STATEMENT_MEASURES.items()
    for measure in measures
)


def report_measures_sql(envelopes_sql: str) -> str:
    """Build SQL that flattens envelopes to one row per report and measure defined for its endpoint."""
    return f"""
    WITH lists AS (
        SELECT snapshot_name, ticker, endpoint, prefixed, unnest([
            {{shape: 'object', period: 'quarterly', reports: response -> '$.quarterlyReports'}},
            {{shape: 'object', period: 'annual', reports: response -> '$.annualReports'}},
            {{shape: 'array', period: NULL, reports: response}}], recursive := true)
        FROM ({envelopes_sql}) WHERE endpoint IN {STATEMENTS}),
    entries AS (
        SELECT * EXCLUDE (reports), unnest(reports -> '$[*]') AS report,
               unnest(range(json_array_length(reports)::BIGINT)) AS place,
               list_distinct(flatten(json_keys(reports, '$[*]'))) AS names
        FROM lists WHERE json_type(reports) = 'ARRAY'),
    dated AS (
        SELECT *, left(report ->> if(shape = 'object' OR 'fiscalDateEnding' IN names, 'fiscalDateEnding', 'date'), 10)
                  AS day,
               CASE WHEN regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(day AS DATE) END
                  AS fiscalDateEnding
        FROM entries),
    reports AS (
        SELECT * FROM dated WHERE fiscalDateEnding IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY snapshot_name, ticker, endpoint, prefixed, period, fiscalDateEnding
                                   ORDER BY place) = 1),
    texts AS (
        SELECT *, report ->> if(shape = 'object' OR measure IN names, measure, other_name) AS written
        FROM reports JOIN ({_FIELDS}) fields(endpoint, measure, other_name) USING (endpoint))
    SELECT snapshot_name, ticker, endpoint, period, fiscalDateEnding, measure, {parse_amount_sql("written")} AS amount,
           shape, prefixed
    FROM texts"""


UNNEST_AV_STATEMENTS = f"SELECT * EXCLUDE (shape, prefixed) FROM ({report_measures_sql(ENVELOPES)}) WHERE shape = 'object'"

UNNEST_FMP_STATEMENTS = f"""
SELECT * EXCLUDE (period, shape, prefixed) FROM ({report_measures_sql(ENVELOPES)}) WHERE shape = 'array'"""


def _period_measures_sql(
    period: str = "quarterly", snapshots: str | None = LATEST_SNAPSHOT
) -> str:
    snapshot_filter = f"snapshot_name IN ({snapshots})" if snapshots else "true"
    return f"SELECT * FROM ({report_measures_sql(ENVELOPES)}) WHERE (shape = 'array' OR period = '{period}') AND {snapshot_filter}"


def _pivot_measures_sql(measures: tuple[str, ...]) -> str:
    return ", ".join(
        f"any_value(amount) FILTER (measure = '{measure}') AS {measure}"
        for measure in measures
    )


def typed_statements_sql(period: str, snapshots: str = LATEST_SNAPSHOT) -> str:
    """Build SQL that selects typed statements for the given snapshots, including ``snapshot_name``."""
    return f"""
    WITH figures AS ({_period_measures_sql(period, snapshots)})
    SELECT snapshot_name, ticker, fiscalDateEnding, {_pivot_measures_sql(MEASURES)}
    FROM figures SEMI JOIN (FROM figures WHERE endpoint = '{INCOME_STATEMENT}') USING (snapshot_name, ticker) GROUP BY ALL"""


TYPED_STATEMENTS = (
    f"SELECT * EXCLUDE (snapshot_name) FROM ({typed_statements_sql('quarterly')})"
)

INCOME_CASH_VIEW = f"""
SELECT *, operatingCashflow - capitalExpenditures AS freeCashFlow,
       {safe_divide_sql("grossProfit", "totalRevenue")} AS grossMargin,
       {safe_divide_sql("operatingIncome", "totalRevenue")} AS operatingMargin,
       {safe_divide_sql("netIncome", "totalRevenue")} AS netMargin
FROM (SELECT ticker, fiscalDateEnding, {_pivot_measures_sql(STATEMENT_MEASURES[INCOME_STATEMENT][:4] + STATEMENT_MEASURES[CASH_FLOW][:2])}
      FROM ({_period_measures_sql()}) WHERE endpoint <> '{BALANCE_SHEET}' GROUP BY ALL)"""

VIEWER_CHART_SERIES = f"""
WITH points AS (
    FROM (SELECT *, totalRevenue IS NOT NULL AS has_revenue FROM ({INCOME_CASH_VIEW}))
    UNPIVOT INCLUDE NULLS (point_value FOR series IN (COLUMNS(* EXCLUDE (ticker, fiscalDateEnding, has_revenue)))))
SELECT ticker,
       CASE WHEN series LIKE '%Margin' THEN 'margins'
            WHEN series IN ('operatingCashflow', 'capitalExpenditures', 'freeCashFlow') THEN 'cash_flow'
            ELSE 'revenue' END AS chart,
       series, fiscalDateEnding, point_value
FROM points WHERE has_revenue OR chart = 'cash_flow'
QUALIFY CASE chart WHEN 'margins' THEN point_value IS NOT NULL
                   WHEN 'revenue' THEN count(point_value) OVER (PARTITION BY ticker, series) > 0
                   ELSE count(point_value) OVER (PARTITION BY ticker, chart) > 0 END"""

STATEMENT_GAPS = f"""
SELECT snapshot_name, shape, measure, count(*) AS reports, count(*) - count(amount) AS missing,
       missing / reports AS missing_rate, count(DISTINCT ticker) AS tickers,
       tickers - count(DISTINCT ticker) FILTER (amount IS NOT NULL) AS tickers_without
FROM ({_period_measures_sql(snapshots=None)}) GROUP BY snapshot_name, shape, measure"""

SNAPSHOT_RESTATEMENTS = f"""
WITH figures AS ({_period_measures_sql(snapshots=f"{DATED_SNAPSHOTS} LIMIT 2")}),
older AS (SELECT * RENAME (amount AS old_amount) FROM figures WHERE snapshot_name <> ({LATEST_SNAPSHOT})),
newer AS (SELECT * RENAME (amount AS new_amount) FROM figures WHERE snapshot_name = ({LATEST_SNAPSHOT}))
SELECT ticker, endpoint, fiscalDateEnding, measure, old_amount, new_amount,
       CASE WHEN old_amount IS NULL THEN 'added' WHEN new_amount IS NULL THEN 'withdrawn' ELSE 'restated' END
           AS change_kind
FROM (FROM older SEMI JOIN newer USING (ticker, endpoint))
FULL JOIN (FROM newer SEMI JOIN older USING (ticker, endpoint)) USING (ticker, endpoint, fiscalDateEnding, measure)
WHERE old_amount IS DISTINCT FROM new_amount"""

EXPORT_STATEMENTS_CSV = f"""
WITH figures AS (SELECT ticker, endpoint, fiscalDateEnding, measure, amount FROM ({_period_measures_sql()}))
SELECT *, (dense_rank() OVER (PARTITION BY ticker, endpoint ORDER BY fiscalDateEnding))::INTEGER AS line_no
FROM (FROM figures
      UNION ALL
      SELECT ticker, endpoint, fiscalDateEnding, 'freeCashFlow',
             any_value(amount) FILTER (measure = 'operatingCashflow')
             - any_value(amount) FILTER (measure = 'capitalExpenditures')
      FROM figures WHERE endpoint = '{CASH_FLOW}' GROUP BY ticker, endpoint, fiscalDateEnding)"""


def report_versions_sql(endpoint: str) -> str:
    """Build SQL that selects all report versions with a non-null period end date from the endpoint's feed table."""
    amount_exprs = ", ".join(
        f"{sanitize_amount_sql(snake_case(measure))} AS {measure}"
        for measure in STATEMENT_MEASURES[endpoint]
    )
    return f"""
    SELECT ticker, fiscal_date_ending AS fiscalDateEnding, filed_at, report_id, {amount_exprs}
    FROM {FEED_TABLES[endpoint]} WHERE fiscal_date_ending IS NOT NULL"""


def latest_reports_sql(endpoint: str) -> str:
    """Build SQL that selects the most recently filed version of each report from the endpoint's feed table."""
    return f"""
    SELECT DISTINCT ON (ticker, fiscalDateEnding) * EXCLUDE (filed_at, report_id)
    FROM ({report_versions_sql(endpoint)}) ORDER BY filed_at DESC, report_id DESC"""


COERCE_STATEMENTS = " UNION ".join(
    f"""SELECT ticker, '{endpoint}' AS endpoint, fiscalDateEnding, report_id, measure, amount
        FROM ({report_versions_sql(endpoint)}) UNPIVOT INCLUDE NULLS (amount FOR measure IN ({", ".join(measures)}))"""
    for endpoint, measures in STATEMENT_MEASURES.items()
)

CONFORM_STATEMENTS = " UNION ALL BY NAME ".join(
    f"SELECT ticker, '{endpoint}' AS endpoint, * EXCLUDE (ticker) FROM ({latest_reports_sql(endpoint)})"
    for endpoint in STATEMENTS
)

MERGE_STATEMENTS = f"""
WITH income AS ({latest_reports_sql(INCOME_STATEMENT)})
SELECT * FROM income
FULL JOIN ({latest_reports_sql(BALANCE_SHEET)}) USING (ticker, fiscalDateEnding)
FULL JOIN ({latest_reports_sql(CASH_FLOW)}) USING (ticker, fiscalDateEnding)
WHERE ticker IN (SELECT ticker FROM income)"""

UNION_PANELS = f"""
SELECT 'feed' AS source, * FROM ({MERGE_STATEMENTS}) UNION ALL SELECT 'snapshot', * FROM ({TYPED_STATEMENTS})"""

UPSERT_STATEMENTS = f"""
WITH held AS ({latest_reports_sql(INCOME_STATEMENT)}),
changed AS (
    SELECT ticker, fiscalDateEnding, {_pivot_measures_sql(STATEMENT_MEASURES[INCOME_STATEMENT])}
    FROM ({_period_measures_sql()}) WHERE endpoint = '{INCOME_STATEMENT}' GROUP BY ALL
    EXCEPT FROM held)
SELECT ticker, fiscalDateEnding, last_action, {", ".join(STATEMENT_MEASURES[INCOME_STATEMENT])}
FROM (SELECT *, 'kept' AS last_action FROM held ANTI JOIN changed USING (ticker, fiscalDateEnding)
      UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN held USING (ticker, fiscalDateEnding)
      UNION ALL SELECT *, 'inserted' FROM changed ANTI JOIN held USING (ticker, fiscalDateEnding))"""
