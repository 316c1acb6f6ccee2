"""Diagnostics for a labelled dataset: size, label distribution, missing values and feature-label correlations."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.domain import INCOME_STATEMENT, PERIOD_END, PERIOD_KEY
from ledgercast.functions.names import quote, quote_all, text_literal
from ledgercast.operators.features import publication_lag
from ledgercast.operators.ordering import (
    ValueBuckets,
    exact_quantiles,
    with_bucket_counts,
    with_rank_counts,
)
from ledgercast.operators.preparation import column_quantiles, feature_columns
from ledgercast.operators.prices import Market, asof_next_session, with_offset_prices
from ledgercast.operators.relational import (
    with_columns,
    over,
    struct_array_sql,
    aggregate_by,
)
from ledgercast.profiles import LABEL, LABEL_HORIZON
from ledgercast.runtime import run_concurrently, materialize

# Label quantiles included in the reports, keyed by output column name.
LABEL_QUANTILES = {"p5": 0.05, "p25": 0.25, "median": 0.5, "p75": 0.75, "p95": 0.95}

# A rank correlation needs more pairs than this to be meaningful.
MIN_PAIRS = 20


def dataset_summary(
    dataset: DataFrame, period: str, horizon: int = LABEL_HORIZON
) -> DataFrame:
    """Return one row with the dataset's size and date range."""
    return dataset.selectExpr(
        "count(*) AS rows",
        "count(DISTINCT ticker) AS tickers",
        "min(asof_date) AS asof_min",
        "max(asof_date) AS asof_max",
        f"{text_literal(period)} AS period",
        f"{horizon:d} AS label_horizon_days",
    )


def label_distribution(dataset: DataFrame, label: str = LABEL) -> DataFrame:
    """Return one row with the label's mean, standard deviation, quantiles and tail proportions."""
    labels_df = dataset.selectExpr(f"{quote(label)} AS y")
    quantiles = column_quantiles(labels_df, ["y"], list(LABEL_QUANTILES.values())).get(
        "y", [None] * len(LABEL_QUANTILES)
    )
    tail_conditions = {
        "share_neg": "y < 0",
        "share_le_m20": "y <= -0.2D",
        "share_ge_p20": "y >= 0.2D",
    }
    stats_df = aggregate_by(
        labels_df,
        [],
        mean="avg(y)",
        std="stddev_samp(y)",
        **{
            name: f"avg(int({condition}))"
            for name, condition in tail_conditions.items()
        },
    )
    quantile_columns = {
        name: F.lit(value).cast("double")
        for name, value in zip(LABEL_QUANTILES, quantiles)
    }
    return stats_df.withColumns(quantile_columns).select(
        "mean", "std", "median", "p5", "p25", "p75", "p95", *tail_conditions
    )


def missing_rates(dataset: DataFrame, label: str = LABEL, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` features with the highest null rates."""
    rates_expr = struct_array_sql(
        {
            "feature": text_literal(feature),
            "missing_rate": f"try_divide(count(*) - count({quote(feature)}), count(*))",
        }
        for feature in feature_columns(dataset, label)
    )
    rates_df = (
        dataset.selectExpr(f"{rates_expr} AS rates")
        .selectExpr("inline(rates)")
        .dropna()
    )
    return rates_df.orderBy(F.desc("missing_rate"), "feature").limit(top_n)


def _build_feature_label_pairs(
    dataset: DataFrame, features: Sequence[str], label: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and feature where both the feature (``x``) and label (``y``) are non-null.

    Features are identified by ``position``, which is cheaper to join and shuffle than a name. ``row_key`` salts rows
    with equal values so that ranking can distribute them across tasks.
    """
    values_sql = ", ".join(f"double({quote(feature)})" for feature in features)
    labelled_df = dataset.where(f"{quote(label)} IS NOT NULL").selectExpr(
        *keep,
        f"hash({quote_all(PERIOD_KEY)}) AS row_key",
        f"{quote(label)} AS y",
        f"array({values_sql}) AS xs",
    )
    return labelled_df.selectExpr(
        *keep, "row_key", "y", "posexplode_outer(xs) AS (position, x)"
    ).where("x IS NOT NULL")


def _feature_name_expr(features: Sequence[str]) -> str:
    return f"array({', '.join(map(text_literal, features))})[position]"


def rank_correlation(
    pairs: DataFrame,
    by: Sequence[str],
    rank_fn: Callable[[DataFrame, ValueBuckets], DataFrame] = with_rank_counts,
    max_groups: int | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Compute ``n_pairs`` and ``spearman_rho``, the correlation of the average ranks of ``x`` and ``y``, per group.

    Ranks are derived from the ``smaller`` and ``equal`` counts that ``rank_fn`` adds. Groups with too few pairs or a
    constant ``x`` or ``y`` are excluded.
    """
    fit_tasks = [
        partial(ValueBuckets.fit, pairs, column, by, max_groups, ranges)
        for column in ("x", "y")
    ]
    for buckets in run_concurrently(pairs.sparkSession, *fit_tasks):
        pairs = with_columns(
            rank_fn(pairs, buckets), **{buckets.column: "smaller + (equal + 1) / 2"}
        ).select(*pairs.columns)
    rho_expr = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    correlations_df = aggregate_by(pairs, by, n_pairs="count(*)", rho=rho_expr).where(
        f"n_pairs > {MIN_PAIRS} AND rho IS NOT NULL"
    )
    return correlations_df.selectExpr(
        *map(quote, by), "n_pairs", "greatest(-1D, least(1D, rho)) AS spearman_rho"
    )


def _compute_feature_correlations(
    dataset: DataFrame,
    label: str,
    rank_fn: Callable[[DataFrame, ValueBuckets], DataFrame],
    ranges: int | None = None,
) -> DataFrame:
    features = feature_columns(dataset, label)
    correlations_df = rank_correlation(
        _build_feature_label_pairs(dataset, features, label),
        ["position"],
        rank_fn,
        len(features),
        ranges,
    )
    return correlations_df.selectExpr(
        f"{_feature_name_expr(features)} AS feature", "n_pairs", "spearman_rho"
    )


def spearman_correlations(dataset: DataFrame, label: str = LABEL) -> DataFrame:
    """Compute each feature's exact Spearman correlation with the label, using average ranks for ties.

    Features with too few pairs, or with constant values or labels, are excluded. ``dataset`` should be stored or
    materialized.
    """
    return _compute_feature_correlations(dataset, label, with_rank_counts)


def spearman_screen(
    dataset: DataFrame, label: str = LABEL, top_n: int = 15
) -> DataFrame:
    """Return the ``top_n`` correlations by magnitude. Differences below 1e-9 are rounding noise and count as ties."""
    abs_rho = F.expr("round(abs(spearman_rho), 9)")
    correlations_df = spearman_correlations(dataset, label).select(
        "feature", "spearman_rho"
    )
    return correlations_df.orderBy(abs_rho.desc(), "feature").limit(top_n)


def approx_spearman_correlations(
    dataset: DataFrame, label: str = LABEL, ranges: int = 128
) -> DataFrame:
    """Approximate Spearman correlations to within about ``2 / ranges``, without sorting or shuffling the pairs.

    Features and labels are binned into buckets of similar size, and each value takes its bucket's midrank. Frequent
    values get their own buckets, so low-cardinality features are ranked exactly.
    """
    return _compute_feature_correlations(dataset, label, with_bucket_counts, ranges)


def approx_yearly_profile(dataset: DataFrame, label: str = LABEL) -> DataFrame:
    """Count labelled rows and estimate their distinct tickers and return quantiles, per year of ``asof_date``."""
    levels_sql = ", ".join(f"{level}D" for level in LABEL_QUANTILES.values())
    profile_df = aggregate_by(
        with_columns(dataset.dropna(subset=[label]), asof_year="year(asof_date)"),
        ["asof_year"],
        n_rows="count(*)",
        tickers="hll_sketch_estimate(hll_sketch_agg(xxhash64(ticker), 14))",
        at=f"percentile_approx({quote(label)}, array({levels_sql}), 1000)",
    )
    quantile_exprs = (f"at[{i}] AS {name}" for i, name in enumerate(LABEL_QUANTILES))
    return profile_df.selectExpr("asof_year", "n_rows", "tickers", *quantile_exprs)


def signal_quintile_returns(
    panel: DataFrame, signals: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Summarize forward returns by signal quintile, with quintiles assigned within each calendar quarter.

    Ranking within quarters keeps a signal from appearing predictive merely because it was high before a rising market.
    """
    quarterly_df = with_columns(panel, cohort="trunc(asof_date, 'quarter')").select(
        *PERIOD_KEY, "cohort", *signals, label
    )
    pairs_df = _build_feature_label_pairs(
        materialize(quarterly_df), signals, label, keep=["cohort"]
    )
    ranked_df = with_rank_counts(
        pairs_df, ValueBuckets.fit(pairs_df, "x", ["position", "cohort"])
    )
    returns_df = materialize(
        ranked_df.selectExpr(
            "position", "int(5 * smaller DIV group_size) + 1 AS quintile", "y"
        )
    )
    group_keys = ["position", "quintile"]
    medians_df = exact_quantiles(returns_df, "y", [0.5], group_keys, 5 * len(signals))
    return medians_df.join(
        aggregate_by(returns_df, group_keys, mean_return="avg(y)"), group_keys
    ).selectExpr(
        f"{_feature_name_expr(signals)} AS signal",
        "quintile",
        "n_values AS n_rows",
        "mean_return",
        "quantiles[0] AS median_return",
    )


def usable_rows_audit(
    reports: DataFrame, market: Market, horizon: int = LABEL_HORIZON
) -> DataFrame:
    """Count company periods by year and ``reason``: either ``labelled`` or the first labelling check that failed."""
    periods_df = aggregate_by(
        reports, PERIOD_KEY, has_income=f"bool_or(endpoint = '{INCOME_STATEMENT}')"
    )
    periods_df = publication_lag(
        with_columns(periods_df, has_income=f"bool_or(has_income) {over(['ticker'])}")
    )
    priced_df = with_offset_prices(
        periods_df, market, {"start_price": 0, "end_price": horizon}
    )
    reason = f"""CASE WHEN NOT has_income THEN 'no_income'
                      WHEN session_idx IS NULL THEN 'no_session'
                      WHEN session_idx + {horizon:d} >= {len(market.calendar)} THEN 'horizon_open'
                      WHEN start_price IS NULL THEN 'no_start_price'
                      WHEN end_price IS NULL THEN 'no_end_price'
                      ELSE 'labelled' END"""
    audit_df = with_columns(
        asof_next_session(priced_df, market.calendar),
        fiscalYear=f"year({PERIOD_END})",
        reason=reason,
    )
    return aggregate_by(
        audit_df,
        ["fiscalYear", "reason"],
        n_rows="count(*)",
        tickers="count(DISTINCT ticker)",
    )
