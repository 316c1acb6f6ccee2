"""The results of :mod:`ledgercast.queries.forecasts` in DuckDB's SQL."""

from ledgercast.queries.prices_sql import with_market_lookups

# Sort the ``raw`` list column and expand it into the five quantile columns.
SORTED_QUANTILES = ", ".join(
    f"list_sort(raw, 'ASC', 'NULLS LAST')[{index}] AS q{level}"
    for index, level in enumerate((5, 25, 50, 75, 95), 1)
)
BANDS = "q75 - q25 AS iqr_width, q95 - q5 AS p90_width, q50 AS median"


def width_flag_sql(width: str, window_spec: str) -> str:
    """Build an expression that classifies a band width relative to the median over its window."""
    return f"""CASE WHEN {width} IS NULL THEN 'unknown'
                    WHEN {width} <= 0.5 * median({width}) OVER ({window_spec}) THEN 'narrow'
                    WHEN {width} >= 1.5 * median({width}) OVER ({window_spec}) THEN 'wide' ELSE 'normal' END"""


_RUN_PARTITION = "PARTITION BY snapshot_name, profile_name"

_LATEST_SCORES = """
SELECT DISTINCT ON (snapshot_name, profile_name, ticker) snapshot_name, profile_name, ticker, asof_date,
       [CASE WHEN isfinite(q) THEN q END FOR q IN [raw_q5, raw_q25, raw_q50, raw_q75, raw_q95]] AS raw
FROM past_scores ORDER BY score_id DESC"""

MONOTONE_QUANTILES = (
    f"SELECT * EXCLUDE (raw), {SORTED_QUANTILES} FROM ({_LATEST_SCORES})"
)

FORECAST_BANDS = f"SELECT *, {BANDS} FROM ({MONOTONE_QUANTILES})"

EXPORT_CSV = FORECAST_BANDS

QUANTILE_CROSSING_CHECK = f"""
SELECT snapshot_name, profile_name, count(*) AS forecasts, count(*) FILTER (NOT complete) AS incomplete,
       count(*) FILTER (complete AND excess > 0) AS crossed,
       coalesce(max(excess) FILTER (complete AND excess > 0), 0) AS max_crossing, crossed = 0 AS all_monotone
FROM (SELECT *, list_count(raw) = 5 AS complete, list_max([raw[i] - raw[i + 1] FOR i IN range(1, 5)]) AS excess
      FROM ({_LATEST_SCORES}))
GROUP BY snapshot_name, profile_name"""

UNCERTAINTY_FLAG = f"""
SELECT snapshot_name, profile_name, ticker, p90_width, iqr_width,
       {width_flag_sql("p90_width", _RUN_PARTITION)} AS p90_flag, {width_flag_sql("iqr_width", _RUN_PARTITION)} AS iqr_flag
FROM ({FORECAST_BANDS})"""

RANK_FORECASTS = f"""
SELECT snapshot_name, profile_name,
       (row_number() OVER ({_RUN_PARTITION} ORDER BY median DESC NULLS LAST, iqr_width NULLS LAST, ticker))::INTEGER
           AS forecast_rank,
       ticker, median, iqr_width, p90_width
FROM ({FORECAST_BANDS}) QUALIFY forecast_rank <= 5"""

DOWNSIDE_SCREEN = f"""
SELECT snapshot_name, profile_name, ticker, q5, 0.5 * q75 + 0.5 * q50 AS score,
       (row_number() OVER ({_RUN_PARTITION} ORDER BY score DESC, ticker))::INTEGER AS screen_rank
FROM ({FORECAST_BANDS}) WHERE q95 IS NOT NULL AND q5 >= -0.1"""

PINBALL_LOSS = f"""
WITH pairs AS (
    SELECT snapshot_name, profile_name, unnest([5, 25, 50, 75, 95]) AS quantile_pct, y_12m - unnest(raw) AS miss
    FROM ({with_market_lookups(_LATEST_SCORES, "y_12m")}))
SELECT snapshot_name, profile_name, quantile_pct, quantile_pct / 100 AS quantile, count(*) AS n_rows,
       avg(miss * (quantile_pct / 100 - (miss < 0)::INTEGER)) AS pinball_loss
FROM pairs WHERE miss IS NOT NULL GROUP BY ALL"""

INTERVAL_COVERAGE = f"""
WITH bands AS (
    SELECT snapshot_name, profile_name, y_12m, unnest(['[25,75] (50%)', '[5,95] (90%)']) AS "interval",
           unnest([raw[2], raw[1]]) AS low, unnest([raw[4], raw[5]]) AS high
    FROM ({with_market_lookups(_LATEST_SCORES, "y_12m")}))
SELECT snapshot_name, profile_name, "interval", count(*) AS n_rows,
       count(*) FILTER (low <= y_12m AND y_12m <= high) / count(*) AS coverage
FROM bands WHERE y_12m + low + high IS NOT NULL GROUP BY ALL"""

CALIBRATED_FORECASTS = f"""
WITH logged AS MATERIALIZED (
    SELECT * EXCLUDE (raw), date_trunc('quarter', asof_date) AS used_in, unnest(raw) AS forecast,
           unnest(range(1, 6)) AS place
    FROM ({with_market_lookups(_LATEST_SCORES, "y_12m", "end_date")})),
shifts AS (
    SELECT profile_name, place, later.used_in, count(*) AS n,
           quantile_cont(y_12m - forecast, [0.05, 0.25, 0.5, 0.75, 0.95])[place] AS shift
    FROM logged JOIN (SELECT DISTINCT used_in FROM logged) later
         ON end_date < later.used_in AND end_date >= later.used_in - INTERVAL 1 YEAR
    WHERE isfinite(y_12m - forecast) GROUP BY profile_name, place, later.used_in HAVING n >= 20),
moved AS (
    SELECT snapshot_name, profile_name, ticker, asof_date, y_12m, coalesce(min(n), 0) AS n_errors,
           list(forecast + coalesce(shift, 0)) AS raw
    FROM logged LEFT JOIN shifts USING (profile_name, place, used_in) GROUP BY ALL)
SELECT * EXCLUDE (raw), {SORTED_QUANTILES} FROM moved"""

RANKING_BACKTEST = f"""
WITH scored AS (
    SELECT *, unnest(['median', 'blend']) AS ranking, unnest([q50, 0.5::DOUBLE * q75 + 0.5::DOUBLE * q50]) AS score
    FROM ({with_market_lookups(FORECAST_BANDS, "y_12m")}) WHERE q95 IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER ({_RUN_PARTITION}, ranking ORDER BY score DESC, iqr_width, ticker) <= 5 AS picked,
           rank() OVER by_score + count(*) OVER by_score AS x, rank() OVER by_label + count(*) OVER by_label AS y
    FROM scored WINDOW by_score AS ({_RUN_PARTITION}, ranking, y_12m IS NULL ORDER BY score),
                       by_label AS ({_RUN_PARTITION}, ranking, y_12m IS NULL ORDER BY y_12m))
SELECT snapshot_name, profile_name, ranking, count(y_12m) AS n_rows, avg(y_12m) AS mean_return,
       count(y_12m) FILTER (picked) AS labelled_picks, avg(y_12m) FILTER (picked) AS picks_return,
       CASE WHEN n_rows > 20 THEN nullif(corr(x, y) FILTER (y_12m IS NOT NULL), 'NaN') END AS spearman_rho
FROM ranked GROUP BY snapshot_name, profile_name, ranking HAVING n_rows > 0"""
