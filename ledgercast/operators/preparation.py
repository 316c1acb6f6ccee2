"""Feature preprocessing: cleaning, clipping, imputation and train/validation splitting.

Statistics are fitted and applied in separate steps, so that they can be fitted on training rows only and reused for
scoring. Fitting scans its input several times; pass a stored or materialized DataFrame.
"""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgercast.domain import IDENTIFIERS
from ledgercast.errors import ConfigurationError, MissingInputError
from ledgercast.functions.names import double_literal, quote, snake_case
from ledgercast.functions.numeric import (
    clip,
    is_number,
    parse_amount,
    valid_amount_or_null,
)
from ledgercast.operators.ordering import exact_quantiles, with_row_numbers
from ledgercast.operators.relational import (
    with_columns,
    latest_by,
    select_columns,
    aggregate_by,
    unpivot_numeric,
    union_panels,
)
from ledgercast.profiles import LABEL

WINSORIZE_TAIL_FRACTION = 0.005
TRAIN_FRACTION = Fraction(4, 5)


def feature_columns(dataset: DataFrame, label: str = LABEL) -> list[str]:
    """Return all columns except the identifiers and the label, so that any added column becomes a feature."""
    return [column for column in dataset.columns if column not in (*IDENTIFIERS, label)]


def drop_incomplete_rows(
    panel: DataFrame, required_columns: Sequence[str] = ("asof_date", LABEL)
) -> DataFrame:
    """Drop rows with a missing value in any of ``required_columns``."""
    return panel.dropna(subset=list(required_columns))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate scoring requests by ``request_id``. Rows with the same ID are copies, so any one can be kept."""
    return latest_by(requests, ["request_id"], ["requested_at"])


def _sanitize_column_sql(column: str, data_type: str) -> str:
    return (
        parse_amount(quote(column))
        if data_type == "string"
        else valid_amount_or_null(f"double({quote(column)})")
    )


def find_numeric_columns(df: DataFrame, candidates: Sequence[str]) -> list[str]:
    """Return the numeric columns among ``candidates``, including string columns with at least one numeric value."""
    dtypes = dict(df.dtypes)
    check_exprs = [
        f"bool_or({is_number(quote(c))}) AS {quote(c)}"
        for c in candidates
        if dtypes[c] == "string"
    ]
    has_numeric_value = (
        df.selectExpr(*check_exprs).first().asDict() if check_exprs else {}
    )
    return [
        c
        for c in candidates
        if has_numeric_value.get(c) or isinstance(df.schema[c].dataType, NumericType)
    ]


def sanitize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double. Non-numeric strings, NaN and out-of-range values become null."""
    dtypes = dict(df.dtypes)
    return with_columns(
        df,
        **{column: _sanitize_column_sql(column, dtypes[column]) for column in columns},
    )


def resolve_feature_columns(
    df: DataFrame, features: Sequence[str]
) -> list[tuple[str, str]]:
    """Return each feature's column name and type, falling back to its snake_case name. Raise if any is missing."""
    dtypes = dict(df.dtypes)
    columns = [
        feature if feature in dtypes else snake_case(feature) for feature in features
    ]
    missing_features = [
        feature for feature, column in zip(features, columns) if column not in dtypes
    ]
    if missing_features:
        raise MissingInputError(
            f"the rows lack these features: {', '.join(missing_features)}"
        )
    return [(column, dtypes[column]) for column in columns]


def sanitized_feature_exprs(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return a SQL expression for each feature's sanitized value."""
    return [
        _sanitize_column_sql(*name_and_type)
        for name_and_type in resolve_feature_columns(df, features)
    ]


def select_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the sanitized features in the given order, aliased to their feature names."""
    named_exprs = zip(sanitized_feature_exprs(df, features), features)
    return df.selectExpr(
        *map(quote, keep), *(f"{expr} AS {quote(name)}" for expr, name in named_exprs)
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float]
) -> dict[str, list[float]]:
    """Return the exact quantiles of each column that has at least one non-null value."""
    values_df = unpivot_numeric(df, [], columns, "feature", "value")
    quantiles_df = exact_quantiles(
        values_df, "value", levels, ["feature"], len(columns)
    )
    return {row.feature: row.quantiles for row in quantiles_df.collect()}


def fit_clip_bounds(
    df: DataFrame,
    columns: Sequence[str],
    tail_fraction: float = WINSORIZE_TAIL_FRACTION,
) -> dict[str, list[float]]:
    """Return each column's clipping bounds: its ``tail_fraction`` and ``1 - tail_fraction`` quantiles."""
    return column_quantiles(df, columns, (tail_fraction, 1 - tail_fraction))


def clip_columns(df: DataFrame, bounds: Mapping[str, Sequence[float]]) -> DataFrame:
    """Clip each column to its lower and upper bounds."""
    return with_columns(
        df,
        **{
            name: clip(quote(name), *map(double_literal, limits))
            for name, limits in bounds.items()
        },
    )


def winsorize(
    df: DataFrame,
    columns: Sequence[str],
    tail_fraction: float = WINSORIZE_TAIL_FRACTION,
) -> DataFrame:
    """Clip each column to its own tail quantiles, so that a few data errors cannot dominate it."""
    return clip_columns(df, fit_clip_bounds(df, columns, tail_fraction))


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's exact median in the given order, or 0 for a column with no non-null values."""
    medians = column_quantiles(df, columns, [0.5])
    return {column: medians.get(column, [0.0])[0] for column in columns}


def build_fill_value_table(
    spark: SparkSession, fill_values: Mapping[str, float]
) -> DataFrame:
    """Convert fitted fill values to a DataFrame with ``feature`` and ``fill_value`` columns."""
    return spark.createDataFrame(
        pa.table(
            {"feature": list(fill_values), "fill_value": list(fill_values.values())}
        )
    )


def fill_missing(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace each column's nulls with its fill value."""
    return with_columns(
        df,
        **{
            name: f"coalesce({quote(name)}, {double_literal(v)})"
            for name, v in fill_values.items()
        },
    )


def approx_preparation_stats(
    df: DataFrame,
    columns: Sequence[str],
    tail_fraction: float = WINSORIZE_TAIL_FRACTION,
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate clipping bounds and medians in a single scan, each within ``rank_error`` of its exact rank."""
    # percentile_approx returns an input value, so its rank is rounded; the higher accuracy allows for that error.
    percentiles_expr = f"percentile_approx(value, array({tail_fraction}D, 0.5D, {1 - tail_fraction}D), {round(4 / rank_error)})"
    # Append an all-null row so that every column gets an output row even if the input is empty.
    padded_df = union_panels(
        [select_columns(df, *columns), df.sparkSession.range(1).drop("id")]
    )
    stats_df = aggregate_by(
        unpivot_numeric(padded_df, [], columns, "feature", "value"),
        ["feature"],
        n="count(value)",
        at=percentiles_expr,
    )
    return stats_df.selectExpr(
        "feature",
        "n AS n_values",
        "at[0] AS clip_low",
        "at[1] AS median",
        "at[2] AS clip_high",
    )


def chronological_split(
    dataset: DataFrame, train_fraction: Fraction = TRAIN_FRACTION, embargo_days: int = 0
) -> DataFrame:
    """Add ``row_no`` by date and ticker, and mark the first ``train_fraction`` as ``train`` and the rest ``valid``.

    Labels of late training rows overlap the validation period, causing leakage. With ``embargo_days``, training rows
    dated fewer than that many days before the first validation row are marked ``embargo`` instead.
    """
    numbered_df = with_row_numbers(dataset, ["asof_date", "ticker"])
    is_train = f"row_no * {train_fraction.denominator} <= group_size * {train_fraction.numerator}"
    split_df = with_columns(
        numbered_df, split=f"IF({is_train}, 'train', 'valid')"
    ).drop("group_size")
    if not embargo_days:
        return split_df
    validation_start = (
        split_df.where("split = 'valid'").selectExpr("min(asof_date)").first()[0]
    )
    in_embargo = (F.col("split") == "train") & (
        F.datediff(F.lit(validation_start), "asof_date") < embargo_days
    )
    return split_df.withColumn(
        "split", F.when(in_embargo, "embargo").otherwise(F.col("split"))
    )


def walk_forward_folds(
    dataset: DataFrame,
    n_folds: int,
    share: float = 0.5,
    embargo_days: int = 0,
    date_column: str = "asof_date",
) -> list[tuple[DataFrame, DataFrame]]:
    """Return ``n_folds`` (train, validation) pairs whose validation windows cover the latest ``share`` of rows.

    Windows are as equal in size as day boundaries allow. Each fold trains on rows dated more than ``embargo_days``
    before its window starts. Rows with a null date are excluded, and an empty training or validation set raises an
    error. Only daily row counts are collected to the driver, and the folds are lazy filters on ``dataset``.
    """
    if n_folds < 1 or not 0 < share < 1 or embargo_days < 0:
        raise ConfigurationError(
            "n_folds must be positive, share between 0 and 1, and the embargo not negative"
        )
    day = F.col(quote(date_column)).cast("date")
    daily_counts = dict(dataset.groupBy(day.alias("day")).count().dropna().collect())
    days = sorted(daily_counts)
    cumulative_counts = list(accumulate(map(daily_counts.get, days), initial=0))
    boundaries = [
        bisect_left(
            cumulative_counts,
            round(cumulative_counts[-1] * (1 - share * remaining / n_folds)),
        )
        for remaining in range(n_folds, -1, -1)
    ]
    if (
        len(set(boundaries)) <= n_folds
        or (days[boundaries[0]] - days[0]).days <= embargo_days
    ):
        raise MissingInputError(
            f"the rows span too few days for {n_folds} folds after an embargo of {embargo_days}"
        )
    validation_windows = [
        (F.lit(days[start]), F.lit(days[stop - 1]))
        for start, stop in pairwise(boundaries)
    ]
    return [
        (
            dataset.where(day < F.date_sub(start_date, embargo_days)),
            dataset.where(day.between(start_date, end_date)),
        )
        for start_date, end_date in validation_windows
    ]
