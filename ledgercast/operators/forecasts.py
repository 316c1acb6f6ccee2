"""Post-processing of quantile forecasts: ordered prediction intervals, uncertainty flags and rankings.

``by`` names the columns that identify a forecast run; leave it empty for a single run.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.names import (
    double_literal,
    quantile_columns,
    quote,
    quote_all,
    text_literal,
)
from ledgercast.functions.numeric import finite_or_null
from ledgercast.operators.ordering import exact_quantiles, with_row_numbers
from ledgercast.operators.relational import (
    with_columns,
    latest_by,
    aggregate_by,
    unpivot_numeric,
    top_k,
)
from ledgercast.profiles import LEVELS
from ledgercast.runtime import broadcast_if_small, materialize

RUN_KEY = ("snapshot_name", "profile_name")
QUANTILE_COLUMNS = tuple(quantile_columns(LEVELS))

# Thresholds for flagging an interval as narrow or wide, as multiples of its run's median width.
NARROW_WIDTH_RATIO = 0.5
WIDE_WIDTH_RATIO = 1.5


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest logged score per run and ticker, with the raw predictions of the per-quantile models."""
    raw_quantile_exprs = (
        f"{finite_or_null(f'raw_{column}')} AS {column}" for column in QUANTILE_COLUMNS
    )
    return latest_by(score_log, [*RUN_KEY, "ticker"], ["score_id"]).selectExpr(
        *RUN_KEY, "ticker", "asof_date", *raw_quantile_exprs
    )


def sort_quantiles(
    forecasts: DataFrame, columns: Sequence[str] = QUANTILE_COLUMNS
) -> DataFrame:
    """Sort each row's quantiles, nulls last. Levels are modelled separately, so their raw values can cross."""
    array_expr = f"array({quote_all(columns)})"
    sorted_df = with_columns(
        forecasts, _ordered=f"sort_array(array_compact({array_expr}))"
    )
    return with_columns(
        sorted_df,
        **{name: f"get(_ordered, {index})" for index, name in enumerate(columns)},
    ).drop("_ordered")


def with_forecast_bands(forecasts: DataFrame) -> DataFrame:
    """Add the median and the widths of the 50% and 90% prediction intervals."""
    return with_columns(
        forecasts,
        iqr_width=finite_or_null("q75 - q25"),
        p90_width=finite_or_null("q95 - q5"),
        median="q50",
    )


def check_quantile_crossing(
    forecasts: DataFrame,
    by: Sequence[str] = (),
    columns: Sequence[str] = QUANTILE_COLUMNS,
) -> DataFrame:
    """Count unsorted forecasts with missing or crossed quantiles per run, and report the largest crossing."""
    is_complete = " AND ".join(f"{quote(column)} IS NOT NULL" for column in columns)
    adjacent_diffs = ", ".join(
        f"{quote(lower)} - {quote(higher)}" for lower, higher in pairwise(columns)
    )
    return aggregate_by(
        with_columns(
            forecasts, excess=f"IF({is_complete}, greatest(0D, {adjacent_diffs}), NULL)"
        ),
        by,
        forecasts="count(*)",
        incomplete="count_if(excess IS NULL)",
        crossed="count_if(excess > 0)",
        max_crossing="coalesce(max(excess), 0D)",
        all_monotone="count_if(excess > 0) = 0",
    )


def with_uncertainty_flags(
    forecasts: DataFrame, flags: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Flag interval widths as ``narrow``, ``normal``, ``wide`` or ``unknown`` relative to their run's exact median.

    ``flags`` maps each output column to the width column that it classifies.
    """
    keyed_df = materialize(
        with_columns(forecasts, _run=f"struct({quote_all(by)})" if by else "0")
    )
    widths_df = unpivot_numeric(
        keyed_df, ["_run"], list(flags.values()), "band", "width"
    )
    medians_df = materialize(
        aggregate_by(
            exact_quantiles(widths_df, "width", [0.5], ["_run", "band"]),
            ["_run"],
            _typical="map_from_entries(collect_list(struct(band, quantiles[0])))",
        )
    )

    def classify_width_sql(width_column: str) -> str:
        width = quote(width_column)
        median_width = f"_typical[{text_literal(width_column)}]"
        return f"""CASE WHEN {width} IS NULL THEN 'unknown'
                        WHEN {width} <= {NARROW_WIDTH_RATIO}D * {median_width} THEN 'narrow'
                        WHEN {width} >= {WIDE_WIDTH_RATIO}D * {median_width} THEN 'wide'
                        ELSE 'normal' END"""

    joined_df = keyed_df.join(
        broadcast_if_small(medians_df, medians_df.count(), len(flags)), "_run", "left"
    )
    return with_columns(
        joined_df,
        **{
            flag: classify_width_sql(width_column)
            for flag, width_column in flags.items()
        },
    ).drop("_run", "_typical")


def rank_forecasts(
    forecasts: DataFrame, by: Sequence[str] = (), top: int = 5
) -> DataFrame:
    """Return the ``top`` tickers per run by median forecast, breaking ties by the narrower interquartile range."""
    top_df = top_k(
        forecasts,
        by,
        "median DESC NULLS LAST, iqr_width ASC NULLS LAST, ticker",
        top,
        "forecast_rank",
    )
    return top_df.select(
        *by, "forecast_rank", "ticker", "median", "iqr_width", "p90_width"
    )


def downside_screen(
    forecasts: DataFrame,
    by: Sequence[str] = (),
    min_q5: float = -0.10,
    upside_weight: float = 0.5,
) -> DataFrame:
    """Keep complete forecasts with q5 >= ``min_q5`` and rank them per run by a weighted average of q75 and q50."""
    score_expr = f"{double_literal(upside_weight)} * q75 + {double_literal(1 - upside_weight)} * q50"
    eligible_df = forecasts.dropna(subset=list(QUANTILE_COLUMNS)).where(
        f"q5 >= {double_literal(min_q5)}"
    )
    scored_df = eligible_df.selectExpr(
        *map(quote, by), "ticker", "q5", f"{score_expr} AS score"
    )
    ranked_df = with_row_numbers(scored_df, [F.desc("score"), "ticker"], by)
    return ranked_df.selectExpr(
        *map(quote, scored_df.columns), "int(row_no) AS screen_rank"
    )
