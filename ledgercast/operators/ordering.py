"""Distributed exact quantiles, ranks and row numbers that avoid processing a whole group in one task.

Spark's ``percentile`` holds a group's values in one buffer, and a ranking window sorts a whole group in one task.
Here a quantile sketch is used only to split each group into buckets of similar size. Results come from exact counts
per bucket plus a sort within individual buckets, so they do not depend on the sketch.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.names import double_literal, quote, quote_all
from ledgercast.operators.relational import with_columns, over, aggregate_by
from ledgercast.runtime import (
    broadcast_if_small,
    fits_broadcast_limit,
    materialize,
    get_parallelism,
    estimate_num_partitions,
)

# Ranges per group scale with cluster size, but are capped because each task's sketch grows with the range count.
MIN_RANGES = 64
MAX_RANGES = 2048
MIN_SKETCH_ACCURACY = 1024

# Each task shuffles a partial count for every range it sees, so it should process many rows per range.
TASK_ROWS_PER_RANGE = 100

# A row of a few numeric columns takes under 20 bytes in a shuffle, but about 140 bytes during a sort.
RANKED_ROWS_PER_TASK = 1_000_000


def plan_fine_buckets(frame: DataFrame, n_rows: int) -> tuple[DataFrame, int]:
    """Return a coalesced ``frame`` and a range count sized to ``n_rows``, for operations that sort many buckets.

    The range count grows with the square root of the row count, so larger inputs sort a smaller fraction of values.
    """
    n_ranges = min(max(MIN_RANGES, math.isqrt(n_rows)), MAX_RANGES)
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.coalesce(max(parallelism, n_rows // (n_ranges * TASK_ROWS_PER_RANGE))),
        n_ranges,
    )


@dataclass(frozen=True)
class ValueBuckets:
    """Ordered buckets for the non-null values of one column within each group.

    Even buckets are the open intervals between split points. Odd buckets hold the values equal to a split point.
    Every frequent value is a split point, so large buckets never need sorting.
    """

    values: DataFrame
    column: str
    by: tuple[str, ...]
    split_points: DataFrame
    ranges: int
    groups: int
    group_sizes: DataFrame

    @classmethod
    def fit(
        cls,
        frame: DataFrame,
        column: str,
        by: Sequence[str],
        max_groups: int | None = None,
        n_ranges: int | None = None,
    ) -> "ValueBuckets":
        """Compute split points per group. ``by`` must name at least one column, and none may contain nulls.

        The group count determines whether split points are broadcast. Pass ``max_groups`` as an upper bound to skip
        counting the groups.
        """
        n_ranges = n_ranges or min(
            max(MIN_RANGES, 2 * get_parallelism(frame.sparkSession)), MAX_RANGES
        )
        non_null_df = frame.where(f"{quote(column)} IS NOT NULL")
        fractions = ", ".join(f"{step / n_ranges}D" for step in range(1, n_ranges))
        accuracy = max(MIN_SKETCH_ACCURACY, 2 * n_ranges)
        splits_expr = f"array_distinct(percentile_approx({quote(column)}, array({fractions}), {accuracy}))"
        # Materialize because the sketch depends on input order, and all later stages must see the same split points.
        fitted_df = materialize(
            aggregate_by(non_null_df, by, _splits=splits_expr, _total="count(*)")
        )
        split_points = fitted_df.drop("_total")
        group_sizes = fitted_df.drop("_splits")
        return cls(
            non_null_df,
            column,
            tuple(by),
            split_points,
            n_ranges,
            max_groups or fitted_df.count(),
            group_sizes,
        )

    def count(self) -> int:
        """Return the number of values across all groups without rescanning the input."""
        return self.group_sizes.selectExpr("zeroifnull(sum(_total))").first()[0]

    def assign(self, frame: DataFrame, output_column: str = "_bucket") -> DataFrame:
        """Add each row's bucket number using an unrolled binary search over the split points."""
        value_expr = quote(self.column)
        if fits_broadcast_limit(self.split_points, self.groups, self.ranges):
            joined_df = frame.join(F.broadcast(self.split_points), list(self.by))
        else:
            # Spark splits a skewed join partition only if no downstream operator relies on the join's partitioning.
            joined_df = frame.join(self.split_points, list(self.by)).hint("rebalance")
        search_df = with_columns(joined_df, _passed="0")
        for bit in reversed(range((self.ranges - 1).bit_length())):
            step = 1 << bit
            search_df = with_columns(
                search_df,
                _passed=f"_passed + IF(get(_splits, _passed + {step - 1}) < {value_expr}, {step}, 0)",
            )
        bucket_expr = f"2 * _passed + IF(get(_splits, _passed) = {value_expr}, 1, 0)"
        return with_columns(search_df, **{output_column: bucket_expr}).drop(
            "_splits", "_passed"
        )

    def sizes(self, **aggregates: str) -> DataFrame:
        """Count the rows in each bucket (``_size``), in lower buckets (``_before``) and in its group (``_total``)."""
        counts_df = aggregate_by(
            self.assign(self.values),
            [*self.by, "_bucket"],
            _size="count(*)",
            **aggregates,
        )
        return with_columns(
            counts_df,
            _before=f"sum(_size) {over(self.by, '_bucket')} - _size",
            _total=f"sum(_size) {over(self.by)}",
        )

    def with_sizes(self, bucketed_df: DataFrame) -> DataFrame:
        """Join the counts from :meth:`sizes` to rows that already have a bucket number."""
        sizes_df = broadcast_if_small(self.sizes(), self.groups * 2 * self.ranges)
        return bucketed_df.join(sizes_df, [*self.by, "_bucket"])


def exact_quantiles(
    frame: DataFrame,
    column: str,
    levels: Sequence[float],
    by: Sequence[str],
    max_groups: int | None = None,
) -> DataFrame:
    """Return the value count (``n_values``) and ``quantiles`` at ``levels`` for each group with non-null values.

    The quantile at level p of n sorted values interpolates linearly at position p * (n - 1). Only buckets containing
    such a position are shuffled. ``frame`` is scanned three times, so it should be stored or materialized.
    """
    values_df = frame.selectExpr(*map(quote, by), f"double({quote(column)}) AS _value")
    buckets = ValueBuckets.fit(values_df, "_value", by, max_groups)
    positions = [f"({double_literal(level)} * (_total - 1))" for level in levels]
    contains_position = " OR ".join(
        f"(_before - 1 < {position} AND {position} < _before + _size)"
        for position in positions
    )
    target_buckets_df = buckets.sizes().where(contains_position).drop("_size")
    target_buckets_df = broadcast_if_small(
        target_buckets_df, buckets.groups * 2 * len(levels)
    )

    bucket_key = [*by, "_bucket"]
    candidates_df = buckets.assign(buckets.values).join(target_buckets_df, bucket_key)
    value_counts_df = aggregate_by(
        candidates_df, [*bucket_key, "_before", "_total", "_value"], _copies="count(*)"
    )
    ranked_df = with_columns(
        value_counts_df,
        _first=f"_before + sum(_copies) {over(bucket_key, '_value')} - _copies",
    )

    def interpolate_sql(position: str) -> str:
        low, high = (
            f"max(_value) FILTER (WHERE _first <= {round_func}({position}))"
            for round_func in ("floor", "ceil")
        )
        weight = f"({position} - floor({position}))"
        return f"IF({low} = {high}, {low}, {low} * (1 - {weight}) + {high} * {weight})"

    quantiles_expr = f"array({', '.join(map(interpolate_sql, positions))})"
    return aggregate_by(
        ranked_df, [*by, "_total"], quantiles=quantiles_expr
    ).withColumnRenamed("_total", "n_values")


def equal_depth_bins(buckets: ValueBuckets, n_bins: int) -> DataFrame:
    """Compute ``n_bins`` equal-frequency bins per group, with ``least`` and ``greatest`` for each non-empty ``bin``.

    Tied values all go to the bin of their average rank. A bucket that lies within one bin is assigned from its
    counts alone, so only the values in buckets that span a bin boundary are shuffled and ranked.
    """
    bucket_key = [*buckets.by, "_bucket"]
    value_expr = quote(buckets.column)

    def bin_index_sql(start: str, stop: str) -> str:
        return f"(2 * _before + {start} + {stop}) * {n_bins:d} DIV (2 * _total)"

    sizes_df = materialize(
        buckets.sizes(_least=f"min({value_expr})", _greatest=f"max({value_expr})")
    )
    in_one_bin = f"(_least = _greatest OR {bin_index_sql('0', '1')} = {bin_index_sql('_size - 1', '_size')})"
    single_bin_df = with_columns(
        sizes_df.where(in_one_bin), bin=bin_index_sql("0", "_size")
    )

    multi_bin_df = broadcast_if_small(
        sizes_df.where(f"NOT {in_one_bin}"),
        buckets.groups * min(n_bins, buckets.ranges),
    )
    bucket_window = over(bucket_key, value_expr)
    ranked_df = with_columns(
        buckets.assign(buckets.values).join(multi_bin_df, bucket_key),
        bin=bin_index_sql(f"rank() {bucket_window} - 1", f"count(*) {bucket_window}"),
    )
    keys = [*map(quote, buckets.by), "bin"]
    bounds_df = single_bin_df.selectExpr(*keys, "_least", "_greatest").union(
        ranked_df.selectExpr(*keys, value_expr, value_expr)
    )
    return aggregate_by(
        bounds_df, [*buckets.by, "bin"], least="min(_least)", greatest="max(_greatest)"
    )


def with_rank_counts(frame: DataFrame, buckets: ValueBuckets) -> DataFrame:
    """Add ``group_size`` and the counts of values in the group ``smaller`` than and ``equal`` to each row's value.

    ``frame`` must hold the rows that ``buckets`` was fitted on, excluding those with a null value. Rows that share a
    frequent value need no sorting, and are salted with a hash of all their columns to avoid skew. The number of sort
    partitions scales with the row count.
    """
    bucket_key = [*buckets.by, "_bucket"]
    is_split_point = "(_bucket & 1) = 1"
    salt_expr = f"IF({is_split_point}, hash({quote_all(frame.columns)}), hash({quote_all(bucket_key)}))"
    bucket_window = over(["_salt", *bucket_key], quote(buckets.column))
    salted_df = with_columns(buckets.assign(frame), _salt=salt_expr)
    if n_partitions := estimate_num_partitions(
        frame.sparkSession, buckets.count(), RANKED_ROWS_PER_TASK
    ):
        salted_df = salted_df.repartition(n_partitions, "_salt", *bucket_key)
    ranked_df = with_columns(
        salted_df,
        _lower=f"rank() {bucket_window} - 1",
        _upto=f"count(*) {bucket_window}",
    )
    return buckets.with_sizes(ranked_df).selectExpr(
        *map(quote, frame.columns),
        "_before + _lower AS smaller",
        f"IF({is_split_point}, _size, _upto - _lower) AS equal",
        "_total AS group_size",
    )


def with_bucket_counts(frame: DataFrame, buckets: ValueBuckets) -> DataFrame:
    """Approximate :func:`with_rank_counts` by treating all values in a bucket as tied, which avoids shuffling rows."""
    return buckets.with_sizes(buckets.assign(frame)).selectExpr(
        *map(quote, frame.columns),
        "_before AS smaller",
        "_size AS equal",
        "_total AS group_size",
    )


def with_row_numbers(
    frame: DataFrame, order_by: Sequence[str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``group_size`` and a 1-based ``row_no`` within each group, ordered by ``order_by``.

    After a distributed global sort, a row's number is its position among its group's rows in the same partition
    plus the number of its group's rows in earlier partitions.
    """
    sorted_df = materialize(
        frame.orderBy(*by, *order_by).withColumns(
            {
                "_group": F.struct(*by) if by else F.lit(0),
                "_partition": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats_df = aggregate_by(
        sorted_df, ["_group", "_partition"], _start="min(_serial)", _size="count(*)"
    )
    offsets_df = materialize(
        partition_stats_df.selectExpr(
            "_group",
            "_partition",
            f"sum(_size) {over(['_group'], '_partition')} - _size - _start + 1 AS _shift",
            f"sum(_size) {over(['_group'])} AS group_size",
        )
    )
    joined_df = sorted_df.join(
        broadcast_if_small(offsets_df, offsets_df.count()), ["_group", "_partition"]
    )
    return joined_df.selectExpr(
        *map(quote, frame.columns), "_serial + _shift AS row_no", "group_size"
    )
