"""Measure distribution drift between each year and all prior years with the exact Kolmogorov-Smirnov (KS) distance.

Each value is part of every later year's baseline, but is not replicated per year. Counts by year and value bucket give
both empirical CDFs at the bucket boundaries, which bounds their difference within each bucket. A bucket's values are
only examined for years whose KS distance or median could fall within it, and no task ever sorts more than one bucket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ledgercast.functions.names import text_literal
from ledgercast.functions.numeric import finite_or_null
from ledgercast.operators.ordering import ValueBuckets, plan_fine_buckets
from ledgercast.operators.relational import (
    with_columns,
    over,
    aggregate_by,
    unpivot_numeric,
)
from ledgercast.runtime import broadcast_if_small, materialize

_COMPARISON = ("asof_year", "column_name")
_BUCKET = ["column_name", "_bucket"]

# Predicates that select the two samples: the year being compared ("own") and its baseline ("base").
_SIDES = {"own": "_year = asof_year", "base": "_year < asof_year"}


def yearly_drift(
    panel: DataFrame, columns: Sequence[str], date_column: str = "asof_date"
) -> DataFrame:
    """Compare each year after the first with all prior years, in one row per ``column_name`` and ``asof_year``.

    Each row has both samples' value counts, missing rates and exact medians. ``distance`` is the maximum absolute
    difference between their empirical CDFs, or null if either sample is empty. NaN and infinities count as missing,
    and rows without a date are excluded. ``panel`` should be stored or materialized.
    """
    dated_df = with_columns(panel, _year=f"year({date_column})").where(
        "_year IS NOT NULL"
    )
    n_rows = dict(dated_df.groupBy("_year").count().collect())
    dated_df, ranges = plan_fine_buckets(dated_df, sum(n_rows.values()))
    values_df = unpivot_numeric(dated_df, ["_year"], columns, "column_name", "_value")
    # Adding zero normalizes -0.0 to 0.0.
    values_df = with_columns(values_df, _value=finite_or_null("_value + 0D"))
    buckets = ValueBuckets.fit(
        values_df, "_value", ["column_name"], len(columns), ranges
    )

    candidates_df = materialize(_select_candidate_buckets(buckets, sorted(n_rows)[1:]))
    stats_df = _compare(
        buckets, broadcast_if_small(candidates_df, candidates_df.count())
    )
    drift_df = _build_year_comparisons(panel, n_rows, columns).join(
        stats_df, list(_COMPARISON), "left"
    )
    return drift_df.fillna(0, ["own_total", "base_total"]).selectExpr(
        *_COMPARISON,
        "own_total AS n_values",
        "base_total AS baseline_values",
        "(own_rows - own_total) / own_rows AS missing_rate",
        "(base_rows - base_total) / base_rows AS baseline_missing_rate",
        "own_median AS median",
        "base_median AS baseline_median",
        "distance",
    )


def _build_year_comparisons(
    panel: DataFrame, n_rows: Mapping[int, int], columns: Sequence[str]
) -> DataFrame:
    year_counts = [
        (
            year,
            n_rows[year],
            sum(n for other_year, n in n_rows.items() if other_year < year),
        )
        for year in n_rows
    ]
    counts_df = panel.sparkSession.createDataFrame(
        year_counts, "asof_year INT, own_rows BIGINT, base_rows BIGINT"
    )
    names_sql = ", ".join(map(text_literal, columns))
    return counts_df.where("base_rows > 0").selectExpr(
        "*", f"explode(array({names_sql})) AS column_name"
    )


def _select_candidate_buckets(buckets: ValueBuckets, years: Sequence[int]) -> DataFrame:
    """Select the buckets that may determine each comparison's KS distance or medians.

    For each sample, ``*_before`` counts the values in preceding buckets and ``*_total`` counts all values.
    """
    counts_df = aggregate_by(
        buckets.assign(buckets.values), [*_BUCKET, "_year"], _n="count(*)"
    )
    counts_df = counts_df.selectExpr(
        "*",
        f"explode(CAST(array({', '.join(map(str, years))}) AS ARRAY<INT>)) AS asof_year",
    )
    count_exprs = {
        sample: f"sum(IF({condition}, _n, 0))" for sample, condition in _SIDES.items()
    }
    histogram_df = aggregate_by(
        counts_df.where("_year <= asof_year"), [*_COMPARISON, "_bucket"], **count_exprs
    )
    for sample in _SIDES:
        cumulative, total = (
            f"sum({sample}) {window}"
            for window in (over(_COMPARISON, "_bucket"), over(_COMPARISON))
        )
        histogram_df = with_columns(
            histogram_df,
            **{
                f"{sample}_before": f"{cumulative} - {sample}",
                f"{sample}_upto": cumulative,
                f"{sample}_total": total,
            },
        )

    upper_bound = f"greatest({_cdf_difference_sql('own_upto', 'base_before')}, -{_cdf_difference_sql('own_before', 'base_upto')})"
    max_boundary_distance = (
        f"max(abs({_cdf_difference_sql('own_upto', 'base_upto')})) {over(_COMPARISON)}"
    )
    has_median = (
        f"{sample} > 0 AND {sample}_total BETWEEN 2 * {sample}_before AND 2 * {sample}_upto"
        for sample in _SIDES
    )
    candidates_df = with_columns(
        histogram_df,
        _wanted=" OR ".join([f"{upper_bound} >= {max_boundary_distance}", *has_median]),
    ).where("_wanted")
    return candidates_df.select(
        *_COMPARISON, "_bucket", "own_before", "own_total", "base_before", "base_total"
    )


def _compare(buckets: ValueBuckets, opened: DataFrame) -> DataFrame:
    # Avoid a semi join: Spark would push it below the bucket search, doubling the expression size at every search step.
    bucket_keys_df = broadcast_if_small(
        opened.select(*_BUCKET).distinct(), buckets.groups * 2 * buckets.ranges
    )
    candidate_values_df = buckets.assign(buckets.values).join(bucket_keys_df, _BUCKET)
    value_counts_df = aggregate_by(
        candidate_values_df, [*_BUCKET, "_value", "_year"], _n="count(*)"
    )
    window = over([*_COMPARISON, "_bucket"], "_value")
    cumulative_exprs = {
        f"{sample}_upto": f"{sample}_before + sum(IF({condition}, _n, 0)) {window}"
        for sample, condition in _SIDES.items()
    }
    ranked_df = with_columns(
        value_counts_df.join(opened, _BUCKET).where("_year <= asof_year"),
        **cumulative_exprs,
    )

    def build_median_expr(sample: str) -> str:
        low, high = (
            f"min(_value) FILTER (WHERE {_SIDES[sample]} AND 2 * {sample}_upto {op} {sample}_total)"
            for op in (">=", ">")
        )
        return f"coalesce({finite_or_null(f'({low} + {high}) / 2')}, {low} / 2 + {high} / 2)"

    median_exprs = {f"{sample}_median": build_median_expr(sample) for sample in _SIDES}
    distance_expr = f"max(abs({_cdf_difference_sql('own_upto', 'base_upto')}))"
    return aggregate_by(
        ranked_df,
        [*_COMPARISON, "own_total", "base_total"],
        distance=distance_expr,
        **median_exprs,
    )


def _cdf_difference_sql(own: str, base: str) -> str:
    """Return SQL for the difference between the two empirical CDFs, given each sample's cumulative count."""
    return f"(try_divide({own}, own_total) - try_divide({base}, base_total))"
