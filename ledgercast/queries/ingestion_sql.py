"""The results of :mod:`ledgercast.queries.ingestion` in DuckDB's SQL."""


def sanitize_amount_sql(amount: str) -> str:
    """Build an expression that replaces non-finite or out-of-range amounts with null.

    Parquet statistics ignore NaN, so a range check alone can be optimized away.
    """
    return f"CASE WHEN isfinite({amount}) AND abs({amount}) <= 1e300 THEN {amount} END"


def parse_amount_sql(text: str) -> str:
    """Build an expression that parses a string as an amount, yielding null if it is invalid."""
    decimal_pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    return f"CASE WHEN regexp_full_match({text}, {decimal_pattern}) THEN {sanitize_amount_sql(f'TRY_CAST(trim({text}) AS DOUBLE)')} END"


def _redact_url_sql(url: str) -> str:
    return rf"regexp_replace({url}, '([?&]apikey=)[^&]*', '\1REDACTED', 'g')"


def _has_content_sql(response: str) -> str:
    return f"""CASE json_type({response})
        WHEN 'ARRAY' THEN json_array_length({response}) > 0
        WHEN 'OBJECT' THEN len(json_keys({response})) > 0
            AND NOT list_contains([lower(name) FOR name IN json_keys({response})], 'error')
        ELSE false END"""


_ROUTES = """
VALUES ('income_statement', 'income-statement', 'INCOME_STATEMENT'),
       ('balance_sheet', 'balance-sheet-statement', 'BALANCE_SHEET'),
       ('cashflow_statement', 'cash-flow-statement', 'CASH_FLOW'),
       ('ratios', 'ratios', 'OVERVIEW'),
       ('key_metrics', 'key-metrics', 'OVERVIEW'),
       ('enterprise_values', 'enterprise-values', 'OVERVIEW')"""

TICKER_UNIVERSE = r"""
WITH entries AS (
    SELECT origin, CASE WHEN origin = 'file'
                        THEN regexp_replace(line_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
                        ELSE line_text END AS entry
    FROM ticker_lines)
SELECT DISTINCT upper(entry) AS ticker FROM entries WHERE entry <> '' AND (origin <> 'file' OR entry NOT LIKE '#%')"""

REQUEST_MANIFEST = f"""
SELECT ticker, route.*, 'quarter' AS period, 400 AS row_limit
FROM (SELECT ticker, unnest((SELECT list(r) FROM ({_ROUTES}) r(endpoint, fmp_route, av_function))) AS route
      FROM ({TICKER_UNIVERSE}))"""

ENVELOPE_FILES = rf"""
WITH files AS (
    SELECT regexp_extract(file_path, '^(snapshot/)?([^/]+)/([^/]+)/([^/]+)\.json$',
                          ['prefix', 'snapshot_name', 'ticker', 'endpoint']) AS path, file_path,
           CASE WHEN json_valid(file_text) THEN file_text::JSON END AS document
    FROM raw_files)
SELECT path.snapshot_name, path.ticker, path.endpoint, coalesce(path.prefix, '') <> '' AS prefixed, document,
       document -> '$.response' AS response, file_path
FROM files WHERE path.endpoint IN (SELECT endpoint FROM ({_ROUTES}) r(endpoint, fmp_route, av_function))"""

ENVELOPES = f"""
SELECT * FROM ({ENVELOPE_FILES}) QUALIFY prefixed = bool_and(prefixed) OVER (PARTITION BY snapshot_name, ticker)"""

DATED_SNAPSHOTS = f"""
SELECT DISTINCT snapshot_name FROM ({ENVELOPE_FILES})
WHERE regexp_full_match(snapshot_name, '[0-9]{{8}}') ORDER BY snapshot_name DESC"""

LATEST_SNAPSHOT = f"{DATED_SNAPSHOTS} LIMIT 1"

_DESCRIBED_ENVELOPES = f"""
SELECT snapshot_name, ticker, endpoint,
       coalesce(json_type(document) = 'OBJECT', false) AS readable,
       document ->> '$._metadata.provider' AS provider,
       {_redact_url_sql("document ->> '$._metadata.request_url'")} AS request_url,
       CASE WHEN json_type(document, '$._metadata.status_code') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(document ->> '$._metadata.status_code' AS INTEGER) END AS status_code,
       document ->> '$._metadata.fetched_at' AS fetched_at,
       CASE WHEN json_type(response) IN ('OBJECT', 'ARRAY') THEN lower(json_type(response))
            WHEN json_type(response) <> 'NULL' THEN 'scalar' END AS response_kind,
       coalesce(status_code BETWEEN 200 AND 299, false) AS status_ok,
       {_has_content_sql("response")} AS has_content,
       status_ok AND has_content AS is_valid
FROM ({ENVELOPES})"""

SCAN_ENVELOPES = (
    f"SELECT * EXCLUDE (status_ok, has_content, is_valid) FROM ({_DESCRIBED_ENVELOPES})"
)

ENVELOPE_VALIDITY = f"SELECT snapshot_name, ticker, endpoint, status_ok, has_content, is_valid FROM ({_DESCRIBED_ENVELOPES})"

CONSOLIDATE_RAW_FOLDER = f"""
WITH counting AS (
    SELECT file_path, readable, snapshot_name || '/' || ticker || '/' || endpoint || '.json' AS path, request_url,
           (SELECT count(*) FROM json_tree(document) WHERE type NOT IN ('OBJECT', 'ARRAY')) AS n
    FROM ({ENVELOPES}) JOIN ({SCAN_ENVELOPES}) USING (snapshot_name, ticker, endpoint))
SELECT file_path,
       CASE WHEN readable THEN 'written' WHEN NOT readable THEN 'corrupt'
            WHEN file_path IN (SELECT file_path FROM ({ENVELOPE_FILES})) THEN 'hidden' ELSE 'stray' END AS outcome,
       if(readable, path, NULL) AS new_path, request_url, if(readable, n, NULL) AS n_values
FROM raw_files LEFT JOIN counting USING (file_path)"""

SNAPSHOT_CATALOG = f"""
SELECT snapshot_name, count(DISTINCT ticker) AS tickers, count(*) AS envelopes,
       count(*) FILTER (NOT readable) AS unreadable, snapshot_name IN ({LATEST_SNAPSHOT}) AS is_latest
FROM ({_DESCRIBED_ENVELOPES}) GROUP BY snapshot_name"""

LIST_TICKERS = f"""
SELECT snapshot_name, ticker, count(*)::INTEGER AS endpoints,
       bool_or(endpoint IN ('income_statement', 'balance_sheet', 'cashflow_statement')) AS has_statements
FROM ({ENVELOPES}) GROUP BY ALL"""

PENDING_REQUESTS = f"""
SELECT snapshot_name, ticker, endpoint, if(is_valid IS NULL, 'absent', 'invalid') AS reason, fmp_route, av_function
FROM (SELECT ({LATEST_SNAPSHOT}) AS snapshot_name, * FROM ({REQUEST_MANIFEST}))
LEFT JOIN ({_DESCRIBED_ENVELOPES}) USING (snapshot_name, ticker, endpoint)
WHERE is_valid IS NOT TRUE"""

SELECTED_RESPONSES = f"""
WITH last_attempts AS (
    SELECT *, CASE WHEN json_valid(response) THEN {_has_content_sql("response::JSON")} ELSE true END AS has_content
    FROM provider_attempts WHERE provider IN ('FMP', 'ALPHA_VANTAGE')
    QUALIFY row_number() OVER (PARTITION BY snapshot_name, ticker, endpoint, provider
                               ORDER BY attempted_at DESC, attempt_id DESC) = 1),
graded AS (
    SELECT *, CASE WHEN provider = 'ALPHA_VANTAGE' THEN 2
                   WHEN has_content AND status_code NOT IN (401, 402, 403) THEN 1 ELSE 3 END AS preference
    FROM last_attempts)
SELECT snapshot_name, ticker, endpoint, if(preference = 3, 'NONE', provider) AS provider, attempt_id, status_code,
       has_content AND status_code BETWEEN 200 AND 299 AS is_ok, {_redact_url_sql("request_url")} AS request_url
FROM graded QUALIFY preference = min(preference) OVER (PARTITION BY snapshot_name, ticker, endpoint)"""

PROVIDER_FALLBACK = f"SELECT * EXCLUDE (request_url) FROM ({SELECTED_RESPONSES})"


def _is_valid_dir_name_sql(name: str) -> str:
    return rf"(regexp_full_match({name}, '[^/\x00]+') AND {name} NOT IN ('.', '..') AND strlen({name}) <= 255)"


WRITE_ENVELOPES = f"""
SELECT snapshot_name, ticker, endpoint, provider, status_code, request_url, is_ok AS is_valid,
       {_is_valid_dir_name_sql("snapshot_name")} AND {_is_valid_dir_name_sql("ticker")} AS exported
FROM ({SELECTED_RESPONSES})"""


def _request_outcomes_sql(snapshots_sql: str) -> str:
    return f"""
    SELECT snapshot_name, ticker, endpoint,
           CASE WHEN is_valid THEN 'skipped' WHEN is_ok THEN 'ok' ELSE 'error' END AS outcome,
           CASE WHEN outcome <> 'skipped' THEN coalesce(provider, 'NONE') END AS provider,
           CASE WHEN outcome <> 'skipped' THEN coalesce(status_code, 520) END AS status_code,
           outcome <> 'skipped' AND attempt_id IS NULL AS untried
    FROM (SELECT unnest((SELECT list(snapshot_name) FROM ({snapshots_sql}))) AS snapshot_name, * FROM ({REQUEST_MANIFEST}))
    LEFT JOIN ({ENVELOPE_VALIDITY}) USING (snapshot_name, ticker, endpoint)
    LEFT JOIN ({SELECTED_RESPONSES}) USING (snapshot_name, ticker, endpoint)"""


INGEST_SNAPSHOT = (
    f"SELECT * EXCLUDE (untried) FROM ({_request_outcomes_sql(LATEST_SNAPSHOT)})"
)

INGEST_AUDIT = f"""
SELECT snapshot_name, count(*) FILTER (outcome = 'ok') AS ok, count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'error') AS errors, count(*) FILTER (untried) AS untried,
       count(*) FILTER (provider = 'ALPHA_VANTAGE') AS fallbacks, bool_and(outcome = 'error') AS failed
FROM ({_request_outcomes_sql("SELECT DISTINCT snapshot_name FROM provider_attempts")}) GROUP BY snapshot_name"""

INGEST_OVERWRITE = f"""
SELECT snapshot_name, ticker, endpoint, rewritten, provider, status_code, request_url, is_valid
FROM (SELECT *, true AS rewritten FROM ({WRITE_ENVELOPES})
      UNION ALL BY NAME SELECT *, false AS rewritten FROM ({_DESCRIBED_ENVELOPES}))
QUALIFY rewritten = bool_or(rewritten) OVER (PARTITION BY snapshot_name, ticker, endpoint)"""

INGEST_RESUME = f"""
SELECT snapshot_name, ticker, endpoint, provider, status_code, is_valid
FROM (SELECT *, outcome = 'ok' AS is_valid, true AS fetched FROM ({INGEST_SNAPSHOT}) WHERE outcome <> 'skipped'
      UNION ALL BY NAME SELECT *, false AS fetched FROM ({_DESCRIBED_ENVELOPES}) WHERE snapshot_name = ({LATEST_SNAPSHOT}))
QUALIFY fetched = bool_or(fetched) OVER (PARTITION BY ticker, endpoint)"""

_LATEST_ENVELOPES = (
    f"SELECT * FROM ({ENVELOPES}) WHERE snapshot_name = ({LATEST_SNAPSHOT})"
)

FILES_AFTER_INGESTION = f"""
WITH fetched AS (
    SELECT snapshot_name, ticker, endpoint, concat('{{"response": ', response, '}}') AS file_text
    FROM ({INGEST_SNAPSHOT}) LEFT JOIN ({PROVIDER_FALLBACK}) USING (snapshot_name, ticker, endpoint)
    LEFT JOIN (SELECT DISTINCT attempt_id, response FROM provider_attempts) USING (attempt_id)
    WHERE outcome <> 'skipped')
SELECT concat_ws('/', snapshot_name, ticker, endpoint) || '.json' AS file_path, file_text
FROM (FROM fetched
      UNION ALL SELECT snapshot_name, ticker, endpoint, document::VARCHAR
      FROM ({ENVELOPES}) ANTI JOIN fetched USING (snapshot_name, ticker, endpoint))"""

_OVERVIEWS = f"""
SELECT ticker, endpoint, response, list_position(['enterprise_values', 'key_metrics', 'ratios'], endpoint) AS place
FROM ({_LATEST_ENVELOPES})
WHERE place > 0 AND json_type(response) = 'OBJECT' AND len(json_keys(response)) > 0
QUALIFY place = min(place) OVER (PARTITION BY ticker)"""

OVERVIEW_FIRST_AVAILABLE = f"""
SELECT ticker, endpoint, entry.key AS field,
       CASE WHEN json_type(entry.value) = 'VARCHAR' THEN entry.value ->> '$' END AS field_value
FROM (SELECT ticker, endpoint, unnest(map_entries(response::MAP(VARCHAR, JSON))) AS entry FROM ({_OVERVIEWS}))"""

OVERVIEW_METRICS = f"""
SELECT ticker, {parse_amount_sql("response ->> 'MarketCapitalization'")} / 1e12 AS market_cap_trillions,
       coalesce({parse_amount_sql("response ->> 'PERatio'")}, {parse_amount_sql("response ->> 'TrailingPE'")}) AS pe_ratio,
       {parse_amount_sql("response ->> 'EVToEBITDA'")} AS ev_to_ebitda, {parse_amount_sql("response ->> 'Beta'")} AS beta
FROM (SELECT DISTINCT ticker FROM ({_LATEST_ENVELOPES})) LEFT JOIN ({_OVERVIEWS}) USING (ticker)"""
