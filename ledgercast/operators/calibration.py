"""Calibrate each quantile level on its past residuals, so that a 90% interval covers about 90% of returns.

The *shift* for level p is the p-quantile of the residuals (label minus forecast). After adding it, a fraction p of
those labels lies at or below their forecasts, as in conformalized quantile regression (Romano, Patterson and Candès,
2019). Coverage holds for new rows to the extent that they resemble the calibration rows, which must be held out from
model training.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgercast.functions.names import quantile_column, quote, quote_all
from ledgercast.functions.numeric import finite_or_null
from ledgercast.operators.ordering import exact_quantiles
from ledgercast.operators.relational import with_columns, select_columns, aggregate_by
from ledgercast.profiles import LABEL, LEVELS
from ledgercast.runtime import broadcast_if_small, materialize

# With fewer residuals than this, less than one is expected beyond the 5% or 95% quantile.
MIN_ERRORS = 20


def fit_shifts(
    forecasts: DataFrame, label: str = LABEL, levels: Sequence[float] = LEVELS
) -> list[float]:
    """Compute each level's exact shift, or 0 if it has no residuals. ``forecasts`` should be stored or materialized."""
    shift_by_level = dict(
        _compute_level_shifts(forecasts, [], label, levels)
        .select("_level", "_shift")
        .collect()
    )
    return [shift_by_level.get(i, 0.0) for i in range(len(levels))]


def shift_quantiles(
    forecasts: DataFrame, levels: Sequence[float], shifts: Sequence[str]
) -> DataFrame:
    """Add a shift expression to each quantile column. Nulls are preserved, and shifted quantiles may cross."""
    column_shifts = zip(map(quantile_column, levels), shifts, strict=True)
    return with_columns(
        forecasts,
        **{
            column: finite_or_null(f"{column} + {shift}")
            for column, shift in column_shifts
        },
    )


def rolling_calibration(
    forecasts: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    label_date_column: str = "end_date",
    levels: Sequence[float] = LEVELS,
    quarters: int = 4,
    min_errors: int = MIN_ERRORS,
) -> DataFrame:
    """Calibrate each forecast on its group's residuals observed in the preceding ``quarters`` calendar quarters.

    ``label_date_column`` holds the date on which a row's label became available, so no forecast uses data from its
    ``asof_date`` or later. Levels with fewer than ``min_errors`` residuals and rows without a date are left unchanged.
    All rows are returned, with ``n_errors`` set to the smallest residual count among the applied shifts, or 0.

    Forecasts are joined to one row of shifts per group and quarter, avoiding a self-join with earlier forecasts.
    """
    keyed_df = materialize(
        with_columns(forecasts, _group=f"struct({quote_all(by)})" if by else "0")
    )
    join_keys = ["_group", "_quarter"]
    label_quarter = _quarter_number(quote(label_date_column))
    history_df = keyed_df.selectExpr(
        "*",
        f"explode(sequence({label_quarter} + 1, {label_quarter} + {quarters:d}, 1)) AS _quarter",
    )
    level_shifts_df = _compute_level_shifts(history_df, join_keys, label, levels).where(
        f"n_values >= {min_errors:d}"
    )
    shift_map_expr = "map_from_entries(collect_list(struct(_level, _shift)))"
    shifts_df = materialize(
        aggregate_by(
            level_shifts_df,
            join_keys,
            _n_errors="min(n_values)",
            _shifts=shift_map_expr,
        )
    )

    quarterly_df = with_columns(keyed_df, _quarter=_quarter_number("asof_date"))
    joined_df = quarterly_df.join(
        broadcast_if_small(shifts_df, shifts_df.count(), len(levels)), join_keys, "left"
    )
    calibrated_df = shift_quantiles(
        joined_df, levels, [f"zeroifnull(_shifts[{i}])" for i in range(len(levels))]
    )
    return with_columns(
        select_columns(calibrated_df, *forecasts.columns, "_n_errors"),
        n_errors="zeroifnull(_n_errors)",
    ).drop("_n_errors")


def _compute_level_shifts(
    forecasts: DataFrame, by: Sequence[str], label: str, levels: Sequence[float]
) -> DataFrame:
    residuals_sql = ", ".join(
        finite_or_null(f"{quote(label)} - {quantile_column(level)}") for level in levels
    )
    residuals_df = forecasts.selectExpr(
        *by, f"posexplode(array({residuals_sql})) AS (_level, _error)"
    )
    quantiles_df = exact_quantiles(residuals_df, "_error", levels, [*by, "_level"])
    return quantiles_df.selectExpr(
        *by, "_level", "n_values", "quantiles[_level] AS _shift"
    )


def _quarter_number(date_expr: str) -> str:
    return f"(4 * year({date_expr}) + quarter({date_expr}))"
