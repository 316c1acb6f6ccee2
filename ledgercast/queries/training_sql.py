"""The results of :mod:`ledgercast.queries.training` that do not depend on a learner, in DuckDB's SQL."""

from ledgercast.profiles import FULL
from ledgercast.queries.datasets_sql import LABELLED_PANEL, chronological_split_sql
from ledgercast.queries.prices_sql import FORWARD_RETURN_LABEL
from ledgercast.queries.scoring_sql import (
    TREE_NODES,
    tree_traversal_ctes,
    latest_model_sql,
)

QUANTILE_BASELINE = (
    f"WITH returns AS MATERIALIZED (SELECT y_12m FROM ({FORWARD_RETURN_LABEL}))"
    + " UNION ALL ".join(
        f"""
    SELECT {quantile_pct} AS quantile_pct, any_value(fitted) AS baseline,
           avg((y_12m - fitted) * ({quantile_pct} / 100 - (y_12m < fitted)::INTEGER)) AS pinball_loss, count(y_12m) AS n_rows
    FROM (SELECT y_12m, quantile_cont(y_12m, {quantile_pct} / 100) OVER () AS fitted FROM returns)"""
        for quantile_pct in (5, 25, 50, 75, 95)
    )
)

_VALIDATION_ROWS = (
    f"SELECT * FROM ({chronological_split_sql(LABELLED_PANEL)}) WHERE split = 'valid'"
)

EARLY_STOPPING_ROUND = f"""
{tree_traversal_ctes(_VALIDATION_ROWS, FULL.features, latest_model_sql(FULL))},
misses AS (
    SELECT row_id, quantile_pct, tree_no,
           y_12m - sum(leaf_value) OVER (PARTITION BY row_id, quantile_pct ORDER BY tree_no) AS miss
    FROM leaves JOIN inputs USING (row_id)),
losses AS MATERIALIZED (
    SELECT quantile_pct, tree_no, avg(miss * (quantile_pct / 100 - (miss < 0)::INTEGER) ORDER BY row_id) AS loss
    FROM misses GROUP BY ALL),
replay AS (
    SELECT quantile_pct, unnest([10, 300]) AS patience, 0 AS stop_round, 0 AS best_round, loss AS best_loss
    FROM losses WHERE tree_no = 0
    UNION ALL
    SELECT r.quantile_pct, patience, tree_no, if(loss < best_loss, tree_no, best_round), least(loss, best_loss)
    FROM replay r JOIN losses l ON l.quantile_pct = r.quantile_pct AND tree_no = stop_round + 1
    WHERE stop_round < best_round + patience)
SELECT * FROM replay QUALIFY stop_round = max(stop_round) OVER (PARTITION BY quantile_pct, patience)"""

MODEL_STORE = f"""
WITH listed AS (SELECT *, round(unnest(quantiles) * 100)::INTEGER AS quantile_pct FROM model_bundles),
sizes AS (SELECT model_id, quantile_pct, count(DISTINCT tree_id) AS n_trees, count(*) - count(feature) AS n_leaves
          FROM ({TREE_NODES}) GROUP BY ALL)
SELECT profile_name, snapshot_name, quantile_pct, n_trees, n_leaves, len(features)::INTEGER AS n_features,
       array_to_string(features, ',') AS feature_list, n_rows, label_horizon_trading_days, publication_lag_days,
       count(*) OVER (PARTITION BY model_id) = len(quantiles) AS complete
FROM listed JOIN sizes USING (model_id, quantile_pct)"""

GAIN_IMPORTANCE = f"""
SELECT model_id, quantile_pct, feature, coalesce(sum(gain), 0) AS gain, count(node_no) AS splits
FROM (SELECT DISTINCT model_id, quantile_pct, unnest(features) AS feature
      FROM model_bundles JOIN model_trees USING (model_id))
LEFT JOIN ({TREE_NODES}) USING (model_id, quantile_pct, feature) GROUP BY ALL"""

IMPORTANCE_ROLLUP = f"""
SELECT model_id, feature, sum(gain) AS total_gain, avg(gain) AS avg_gain, count(*) AS q_count,
       (row_number() OVER (PARTITION BY model_id ORDER BY sum(gain) DESC, feature))::INTEGER AS gain_rank
FROM ({GAIN_IMPORTANCE}) GROUP BY model_id, feature"""
