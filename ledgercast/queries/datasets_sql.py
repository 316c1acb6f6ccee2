"""The results of :mod:`ledgercast.queries.datasets` in DuckDB's SQL."""

from ledgercast.domain import STATEMENTS
from ledgercast.functions.names import snake_case
from ledgercast.profiles import BASIC, FULL, PRICE_FEATURES
from ledgercast.queries.features_sql import (
    FEATURES_BASIC,
    FEATURES_FULL,
    FILINGS,
    features_sql,
)
from ledgercast.queries.ingestion_sql import (
    DATED_SNAPSHOTS,
    ENVELOPE_VALIDITY,
    LATEST_SNAPSHOT,
    TICKER_UNIVERSE,
    parse_amount_sql,
    sanitize_amount_sql,
)
from ledgercast.queries.prices_sql import FORWARD_RETURN_LABEL, with_market_lookups
from ledgercast.queries.statements_sql import typed_statements_sql, report_versions_sql


def _labelled_rows_sql(panel: str) -> str:
    return (
        f"SELECT * FROM ({with_market_lookups(panel, 'y_12m')}) WHERE y_12m IS NOT NULL"
    )


def _winsorize_sql(panel: str) -> str:
    def clip(column: str) -> str:
        lower, upper = (
            f"(SELECT quantile_cont({column}, {level}::DOUBLE) FROM panel)"
            for level in (0.005, 0.995)
        )
        return f"CASE WHEN {column} IS NOT NULL THEN least(greatest({column}, {lower}), {upper}) END AS {column}"

    return f"""
    WITH panel AS MATERIALIZED ({panel}) SELECT * REPLACE ({", ".join(map(clip, FULL.clipped_features))}) FROM panel"""


def _unpivot_features_sql(panel: str, features: tuple[str, ...]) -> str:
    """Return SQL that unpivots the panel to one row per input row and feature."""
    pairs = ", ".join(
        f"{{feature: '{feature}', x: {feature}::DOUBLE}}" for feature in features
    )
    return (
        f"SELECT asof_date, y_12m, unnest([{pairs}], recursive := true) FROM ({panel})"
    )


SNAPSHOT_FEATURES_BASIC = features_sql(
    typed_statements_sql("quarterly"), ("asof_date", *BASIC.features)
)

SNAPSHOT_FEATURES_FULL = features_sql(
    typed_statements_sql("quarterly"), ("asof_date", *FULL.statement_features)
)

BUILD_DATASET_BASIC = _labelled_rows_sql(SNAPSHOT_FEATURES_BASIC)

BUILD_DATASET_ANNUAL = _labelled_rows_sql(
    features_sql(typed_statements_sql("annual"), ("asof_date", *BASIC.features))
)

BUILD_DATASET_FULL = f"""
SELECT * FROM ({_winsorize_sql(with_market_lookups(SNAPSHOT_FEATURES_FULL, *PRICE_FEATURES, "y_12m"))}) WHERE y_12m IS NOT NULL"""

DATASET_STORE = _labelled_rows_sql(
    features_sql(
        typed_statements_sql("quarterly", DATED_SNAPSHOTS),
        ("asof_date", *BASIC.features),
        "snapshot_name, ticker",
    )
)

LABELLED_PANEL = with_market_lookups(FEATURES_FULL, *PRICE_FEATURES, "y_12m")

USABLE_ROWS = _labelled_rows_sql(FEATURES_BASIC)

_FIRST_USABLE_DATES = f"""
SELECT ticker, fiscalDateEnding AS period,
       greatest(period + 45, min(filed_on) FILTER (is_income) + 1) AS usable_on,
       max(filed_on) >= usable_on AS filed_later
FROM (SELECT *, make_timestamp(epoch_us(filed_at))::DATE AS filed_on FROM ({FILINGS}))
WHERE period IS NOT NULL GROUP BY ticker, fiscalDateEnding HAVING bool_or(is_income)"""

_POINT_IN_TIME_REPORTS = [
    f"""(SELECT DISTINCT ON (ticker, period, fiscalDateEnding) * EXCLUDE (filed_at, report_id, usable_on, filed_later)
         FROM ({_FIRST_USABLE_DATES}) JOIN ({report_versions_sql(endpoint)}) USING (ticker)
         WHERE epoch_us(filed_at) < epoch_us(usable_on::TIMESTAMP) ORDER BY filed_at DESC, report_id DESC)"""
    for endpoint in STATEMENTS
]

_POINT_IN_TIME_STATEMENTS = """
FROM {} FULL JOIN {} USING (ticker, period, fiscalDateEnding) FULL JOIN {} USING (ticker, period, fiscalDateEnding)"""

_POINT_IN_TIME_FEATURES = f"""
SELECT ticker, fiscalDateEnding, usable_on AS asof_date, filed_later, {", ".join(BASIC.features)}
FROM ({features_sql(_POINT_IN_TIME_STATEMENTS.format(*_POINT_IN_TIME_REPORTS), BASIC.features, "ticker, period")})
JOIN ({_FIRST_USABLE_DATES}) USING (ticker, period) WHERE fiscalDateEnding = period"""

POINT_IN_TIME_DATASET = with_market_lookups(_POINT_IN_TIME_FEATURES, "y_12m")

_FEED_PERIODS = f"""
SELECT DISTINCT ticker, fiscalDateEnding, fiscalDateEnding + 45 AS asof_date,
       bool_or(is_income) OVER (PARTITION BY ticker) AS has_income
FROM ({FILINGS}) WHERE fiscalDateEnding IS NOT NULL"""

USABLE_ROWS_AUDIT = f"""
SELECT year(fiscalDateEnding)::INTEGER AS fiscalYear,
       CASE WHEN NOT has_income THEN 'no_income' WHEN start_date IS NULL THEN 'no_session'
            WHEN end_date IS NULL THEN 'horizon_open' WHEN start_price IS NULL THEN 'no_start_price'
            WHEN end_price IS NULL THEN 'no_end_price' ELSE 'labelled' END AS reason,
       count(*) AS n_rows, count(DISTINCT ticker) AS tickers
FROM ({with_market_lookups(_FEED_PERIODS, "start_date", "end_date", "start_price", "end_price")}) GROUP BY ALL"""

WINSORIZE = f"SELECT ticker, fiscalDateEnding, {', '.join(FULL.clipped_features)} FROM ({_winsorize_sql(LABELLED_PANEL)})"

MEDIAN_IMPUTE = f"""
SELECT ticker, fiscalDateEnding, {", ".join(f"coalesce({f}, median({f}) OVER (), 0) AS {f}" for f in BASIC.features)}
FROM ({FEATURES_BASIC})"""

_TEXT_COLUMNS = ("current_ratio", "rev_yoy", "total_revenue", "price_target", "remark")
_DOUBLE_COLUMNS = tuple(
    name for name in map(snake_case, BASIC.features) if name not in _TEXT_COLUMNS
)


def _sanitize_column_sql(column: str) -> str:
    return (
        parse_amount_sql(column)
        if column in _TEXT_COLUMNS
        else sanitize_amount_sql(column)
    )


def _is_numeric_sql(column: str) -> str:
    if column in _DOUBLE_COLUMNS:
        return "true"
    without_exponent = f"regexp_replace({column}, '[eE][+-]?[0-9]+', 'e0')"
    return f"(SELECT count({parse_amount_sql(without_exponent)}) > 0 FROM scoring_requests)"


SANITIZE_FEATURES = " UNION ".join(
    f"""SELECT request_id, '{column}' AS column_name, {_sanitize_column_sql(column)} AS clean_value
        FROM scoring_requests WHERE {_is_numeric_sql(column)}"""
    for column in _DOUBLE_COLUMNS + _TEXT_COLUMNS
)

REQUEST_FEATURES = f"""
SELECT DISTINCT request_id, ticker, {", ".join(f"{_sanitize_column_sql(snake_case(f))} AS {f}" for f in BASIC.features)}
FROM scoring_requests"""

SELECT_FEATURES = f"SELECT * EXCLUDE (ticker) FROM ({REQUEST_FEATURES})"


def chronological_split_sql(panel: str) -> str:
    """Return SQL that numbers labelled rows chronologically and assigns each to the training or validation split."""
    return f"""
    SELECT *, row_number() OVER (ORDER BY asof_date, ticker) AS row_no,
           if(row_no <= 4 * count(*) OVER () // 5, 'train', 'valid') AS split
    FROM ({panel}) WHERE y_12m IS NOT NULL"""


CHRONOLOGICAL_SPLIT = f"SELECT * EXCLUDE (y_12m, y_6m) FROM ({chronological_split_sql(FORWARD_RETURN_LABEL)})"

DATASET_SUMMARY = f"""
SELECT count(*) AS rows, count(DISTINCT ticker) AS tickers, min(asof_date) AS asof_min, max(asof_date) AS asof_max,
       'quarterly' AS period, 252 AS label_horizon_days
FROM ({BUILD_DATASET_FULL})"""

LABEL_DISTRIBUTION = f"""
SELECT avg(y_12m) AS mean, stddev_samp(y_12m) AS std, median(y_12m) AS median,
       quantile_cont(y_12m, 0.05) AS p5, quantile_cont(y_12m, 0.25) AS p25,
       quantile_cont(y_12m, 0.75) AS p75, quantile_cont(y_12m, 0.95) AS p95,
       avg((y_12m < 0)::INTEGER) AS share_neg, avg((y_12m <= -0.2)::INTEGER) AS share_le_m20,
       avg((y_12m >= 0.2)::INTEGER) AS share_ge_p20
FROM ({BUILD_DATASET_FULL})"""

MISSING_RATES = f"""
SELECT feature, count(*) FILTER (x IS NULL) / count(*) AS missing_rate
FROM ({_unpivot_features_sql(BUILD_DATASET_FULL, FULL.features)}) GROUP BY feature ORDER BY missing_rate DESC, feature LIMIT 20"""


def _rank_correlations_sql(panel: str) -> str:
    return f"""
    WITH ranked AS (
        SELECT feature,
               rank() OVER (PARTITION BY feature ORDER BY x) + count(*) OVER (PARTITION BY feature, x) / 2 AS a,
               rank() OVER (PARTITION BY feature ORDER BY y_12m) + count(*) OVER (PARTITION BY feature, y_12m) / 2 AS b
        FROM ({_unpivot_features_sql(panel, FULL.features)}) WHERE x IS NOT NULL AND y_12m IS NOT NULL)
    SELECT feature, count(*) AS n_pairs, corr(a, b) AS spearman_rho FROM ranked
    GROUP BY feature HAVING count(*) > 20 AND min(a) < max(a) AND min(b) < max(b)"""


SPEARMAN_SCREEN = f"""
SELECT feature, spearman_rho FROM ({_rank_correlations_sql(BUILD_DATASET_FULL)})
ORDER BY round(abs(spearman_rho), 9) DESC, feature LIMIT 15"""

PANEL_RANK_CORRELATIONS = _rank_correlations_sql(LABELLED_PANEL)

SIGNAL_QUINTILE_RETURNS = f"""
WITH placed AS (
    SELECT feature AS signal, y_12m,
           (5 * (rank() OVER (cohort ORDER BY x) - 1) // count(*) OVER cohort + 1)::INTEGER AS quintile
    FROM ({_unpivot_features_sql(LABELLED_PANEL, ("AccrualsTA", "netMargin_roll8_std", "assetTurnover", "mom_12m"))})
    WHERE x IS NOT NULL AND y_12m IS NOT NULL
    WINDOW cohort AS (PARTITION BY feature, year(asof_date), quarter(asof_date)))
SELECT signal, quintile, count(*) AS n_rows, avg(y_12m) AS mean_return, median(y_12m) AS median_return
FROM placed GROUP BY ALL"""

FEATURE_DRIFT = f"""
WITH dated AS MATERIALIZED (
    SELECT year(asof_date)::INTEGER AS own_year, feature AS column_name, x + 0 AS x
    FROM ({_unpivot_features_sql(LABELLED_PANEL, (*FULL.features, "y_12m"))})),
sides AS MATERIALIZED (
    SELECT asof_year, column_name, x, own_year = asof_year AS own
    FROM dated JOIN (SELECT DISTINCT own_year AS asof_year FROM dated ORDER BY ALL OFFSET 1) ON own_year <= asof_year),
shares AS (
    SELECT *, count(x) FILTER (own) OVER rising / nullif(count(x) FILTER (own) OVER whole, 0)
              - count(x) FILTER (NOT own) OVER rising / nullif(count(x) FILTER (NOT own) OVER whole, 0) AS gap
    FROM sides WINDOW whole AS (PARTITION BY asof_year, column_name), rising AS (whole ORDER BY x))
SELECT asof_year, column_name, count(x) FILTER (own) AS n_values, count(x) FILTER (NOT own) AS baseline_values,
       avg((x IS NULL)::INTEGER) FILTER (own) AS missing_rate,
       avg((x IS NULL)::INTEGER) FILTER (NOT own) AS baseline_missing_rate,
       median(x) FILTER (own) AS median, median(x) FILTER (NOT own) AS baseline_median, max(abs(gap)) AS distance
FROM shares GROUP BY ALL"""

COMPANY_COVERAGE_AUDIT = f"""
WITH files AS (
    SELECT ticker, count(*) FILTER (endpoint IN {STATEMENTS}) AS n_files,
           count(*) FILTER (endpoint IN {STATEMENTS} AND is_valid) AS n_valid
    FROM ({ENVELOPE_VALIDITY}) WHERE snapshot_name = ({LATEST_SNAPSHOT}) GROUP BY ALL),
newest AS (
    SELECT DISTINCT ON (ticker) ticker, count(*) OVER (PARTITION BY ticker) AS n_periods, asof_date,
           ({len(BASIC.features)} - list_count([{", ".join(BASIC.features)}]))::INTEGER AS missing_features
    FROM ({SNAPSHOT_FEATURES_BASIC}) ORDER BY asof_date DESC),
priced AS (
    SELECT ticker, count(DISTINCT trade_date) AS n_days, max(trade_date) AS last_priced
    FROM price_downloads WHERE isfinite(adj_close) AND adj_close > 0 GROUP BY ALL),
trained AS (SELECT ticker, count(*) AS n_rows FROM ({BUILD_DATASET_BASIC}) GROUP BY ALL)
SELECT ticker, listed IS TRUE AS requested, coalesce(n_files, 0)::INTEGER AS statement_files,
       coalesce(n_valid, 0)::INTEGER AS valid_files, coalesce(n_periods, 0) AS periods, asof_date, missing_features,
       coalesce(n_days, 0) AS priced_sessions, last_priced, coalesce(n_rows, 0) AS training_rows,
       CASE 0 WHEN statement_files THEN 'no_files' WHEN periods THEN 'no_reports' WHEN priced_sessions THEN 'no_prices'
              WHEN training_rows THEN 'no_labels' ELSE 'ok' END AS status
FROM (SELECT ticker, true AS listed FROM ({TICKER_UNIVERSE})) FULL JOIN files USING (ticker)
LEFT JOIN newest USING (ticker) LEFT JOIN priced USING (ticker) LEFT JOIN trained USING (ticker)"""
