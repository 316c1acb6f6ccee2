"""The results of :mod:`ledgercast.queries.scoring` in DuckDB's SQL."""

from ledgercast.profiles import BASIC, FULL, PRICE_FEATURES, Profile
from ledgercast.queries.datasets_sql import (
    LABELLED_PANEL,
    REQUEST_FEATURES,
    SNAPSHOT_FEATURES_BASIC,
    SNAPSHOT_FEATURES_FULL,
)
from ledgercast.queries.features_sql import features_sql, latest_per_ticker_sql
from ledgercast.queries.forecasts_sql import BANDS, SORTED_QUANTILES, width_flag_sql
from ledgercast.queries.ingestion_sql import (
    DATED_SNAPSHOTS,
    LATEST_SNAPSHOT,
    sanitize_amount_sql,
)
from ledgercast.queries.prices_sql import with_market_lookups
from ledgercast.queries.statements_sql import typed_statements_sql

TREE_NODES = "SELECT tree_id, model_id, quantile_pct, tree_no, unnest(nodes, recursive := true) FROM model_trees"


def latest_model_sql(profile: Profile) -> str:
    """Build SQL that selects the ID of the profile's latest model, ordered by snapshot name."""
    return f"SELECT arg_max(model_id, snapshot_name) FROM model_bundles WHERE profile_name = '{profile.name}'"


def _snapshot_model_sql(profile: Profile) -> str:
    return f"{latest_model_sql(profile)} AND snapshot_name = ({LATEST_SNAPSHOT})"


def tree_traversal_ctes(
    input_sql: str, features: tuple[str, ...], model_ids_sql: str
) -> str:
    """Build CTEs that number the rows of ``input_sql`` (``inputs``) and traverse every tree for each row (``leaves``)."""
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({input_sql})),
    cells AS MATERIALIZED (
        SELECT row_id, unnest({list(features)}) AS feature, unnest([{", ".join(features)}]::DOUBLE[]) AS x FROM inputs),
    nodes AS MATERIALIZED (
        SELECT n.*, fill_values[list_position(features, feature)] AS fill
        FROM ({TREE_NODES}) n JOIN model_bundles USING (model_id) WHERE model_id IN ({model_ids_sql})),
    walk AS (
        SELECT row_id, unnest((SELECT list(tree_id) FROM nodes WHERE node_no = 0)) AS tree_id, 0 AS node_no FROM inputs
        UNION ALL
        SELECT row_id, tree_id, if(coalesce(x, fill) <= threshold, left_node, right_node)
        FROM walk JOIN nodes USING (tree_id, node_no) JOIN cells USING (row_id, feature)),
    leaves AS (
        SELECT row_id, model_id, quantile_pct, tree_no, leaf_value
        FROM walk JOIN nodes USING (tree_id, node_no) WHERE feature IS NULL),
    predictions AS (
        SELECT row_id, model_id, quantile_pct, sum(leaf_value ORDER BY tree_no) AS total FROM leaves GROUP BY ALL),
    outputs AS (
        SELECT row_id, model_id, list(quantile_pct ORDER BY quantile_pct) AS percents,
               list(total ORDER BY quantile_pct) AS raw
        FROM predictions GROUP BY ALL)"""


def _score_rows_sql(
    input_sql: str, passthrough_columns: str, profile: Profile, model_id_sql: str
) -> str:
    return f"""
    {tree_traversal_ctes(input_sql, profile.features, model_id_sql)}
    SELECT {passthrough_columns}, {SORTED_QUANTILES} FROM inputs JOIN outputs USING (row_id)"""


def full_forecasts_sql(input_sql: str) -> str:
    """Build SQL that scores the feature rows from ``input_sql`` with the latest snapshot's full model."""
    return f"SELECT *, {BANDS} FROM ({_score_rows_sql(input_sql, 'ticker, asof_date', FULL, _snapshot_model_sql(FULL))})"


LATEST_FULL_FEATURES = with_market_lookups(
    latest_per_ticker_sql(SNAPSHOT_FEATURES_FULL), *PRICE_FEATURES
)

PREDICT_LATEST_BASIC = f"""
SELECT *, {BANDS}
FROM ({_score_rows_sql(latest_per_ticker_sql(SNAPSHOT_FEATURES_BASIC), "ticker, asof_date", BASIC, _snapshot_model_sql(BASIC))})"""

PREDICT_LATEST_FULL = full_forecasts_sql(LATEST_FULL_FEATURES)

PREDICT_LATEST = f"""
SELECT 'basic' AS profile_name, * FROM ({PREDICT_LATEST_BASIC})
UNION ALL SELECT 'full', * FROM ({PREDICT_LATEST_FULL})"""

FORECAST_UNCERTAINTY = f"""
SELECT * EXCLUDE (iqr_width, median), {width_flag_sql("p90_width", "")} AS uncertainty FROM ({PREDICT_LATEST_BASIC})"""

_LAST_TWO_MODELS = f"""
SELECT snapshot_name, model_id, snapshot_name = max(snapshot_name) OVER () AS is_new FROM model_bundles
WHERE profile_name = 'basic' AND snapshot_name IN ({DATED_SNAPSHOTS})
  AND model_id IN (SELECT model_id FROM model_trees WHERE quantile_pct = 50)
QUALIFY count(*) OVER () > 1 ORDER BY snapshot_name DESC LIMIT 2"""

_LAST_TWO_STATEMENTS = typed_statements_sql(
    "quarterly", f"SELECT snapshot_name FROM ({_LAST_TWO_MODELS})"
)

_LAST_TWO_FEATURES = f"""
SELECT * EXCLUDE (model_id) RENAME (is_new AS new_row)
FROM ({features_sql(_LAST_TWO_STATEMENTS, ("asof_date", *BASIC.features), "snapshot_name, ticker")})
JOIN ({_LAST_TWO_MODELS}) USING (snapshot_name) QUALIFY asof_date = max(asof_date) OVER (PARTITION BY snapshot_name, ticker)"""

FORECAST_REVISIONS = f"""
{tree_traversal_ctes(_LAST_TWO_FEATURES, BASIC.features, f"SELECT model_id FROM ({_LAST_TWO_MODELS})")}
SELECT ticker, CASE WHEN bool_and(new_row) THEN 'added' WHEN bool_or(new_row) THEN 'kept' ELSE 'dropped' END AS status,
       max(asof_date) FILTER (NOT new_row) AS old_asof_date, max(asof_date) FILTER (new_row) AS new_asof_date,
       max(total) FILTER (NOT new_row AND NOT is_new) AS old_median,
       max(total) FILTER (new_row AND is_new) AS new_median,
       max(total) FILTER (new_row AND NOT is_new) - old_median AS data_effect,
       new_median - max(total) FILTER (new_row AND NOT is_new) AS model_effect
FROM inputs JOIN predictions USING (row_id) JOIN ({_LAST_TWO_MODELS}) USING (model_id)
WHERE quantile_pct = 50 GROUP BY ticker"""

SCORE_QUANTILES = _score_rows_sql(
    REQUEST_FEATURES, "request_id, ticker", BASIC, latest_model_sql(BASIC)
)

SCORE_HISTORY = f"""
{tree_traversal_ctes(LABELLED_PANEL, FULL.features, "SELECT model_id FROM model_bundles")}
SELECT model_id, ticker, fiscalDateEnding, unnest(percents) AS quantile_pct, unnest(raw) AS raw_prediction,
       unnest(list_sort(raw)) AS prediction
FROM inputs JOIN outputs USING (row_id)"""

_OVERRIDE_EXPRS = ", ".join(
    f"if(s.{column} IS NULL, {feature}, {sanitize_amount_sql(f's.{column}')}) AS {feature}"
    for feature, column in {
        "netMargin": "net_margin",
        "revYoY": "rev_yoy",
        "debtToAssets": "debt_to_assets",
        "assetTurnover": "asset_turnover",
        "mom_12m": "mom_12m",
        "vol_6m": "vol_6m",
    }.items()
)

_SCENARIO_FEATURES = f"""
SELECT * REPLACE ({_OVERRIDE_EXPRS}), s.scenario_id
FROM (SELECT *, unnest((SELECT list(scenarios) FROM scenarios)) AS s FROM ({LATEST_FULL_FEATURES}))"""

SCENARIO_SCORING = f"""
SELECT ticker, scenario_id, b.q5 AS base_q5, b.q25 AS base_q25, b.q50 AS base_q50, b.q75 AS base_q75,
       b.q95 AS base_q95, c.q5, c.q25, c.q50, c.q75, c.q95, c.q50 - b.q50 AS median_change
FROM ({PREDICT_LATEST_FULL}) b
JOIN ({_score_rows_sql(_SCENARIO_FEATURES, "ticker, scenario_id", FULL, _snapshot_model_sql(FULL))}) c USING (ticker)"""
