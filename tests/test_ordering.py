"""Tests for distributed order statistics against NumPy, on groups with many ties, narrow ranges and single rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgercast import runtime
from ledgercast.operators.ordering import (
    ValueBuckets,
    equal_depth_bins,
    exact_quantiles,
    with_rank_counts,
    with_row_numbers,
)
from tests.builders import make_df, collect_rows

LEVELS = [0.0, 0.005, 0.25, 0.5, 0.995, 1.0]


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(3)
    return {
        "hot": np.concatenate([np.zeros(2000), rng.standard_cauchy(4000)]),
        "narrow": 1e9 + rng.random(500) * 1e-3,
        "discrete": rng.integers(1, 5, 501).astype(float),
        "constant": np.full(30, 0.1),
        "extreme": np.array([-1e300, -0.0, 0.0, 1e300]),
        "single": np.array([7.0]),
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    rows = [
        (name, float(value)) for name, group in groups.items() for value in group
    ] + [("hot", None), ("empty", None)]
    rows_with_ids = [(*row, row_id) for row_id, row in enumerate(rows)]
    return runtime.materialize(
        make_df(spark, "name STRING, x DOUBLE, id INT", rows_with_ids).repartition(5)
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def join_strategy(request, spark, monkeypatch):
    """Run with broadcast joins, then with shuffle joins to simulate summaries too large to broadcast."""
    if request.param == "shuffled":
        monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", -1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_quantiles_are_exact(values, groups, join_strategy):
    actual = {
        row.name: row
        for row in exact_quantiles(values, "x", LEVELS, ["name"]).collect()
    }
    assert actual.keys() == groups.keys()
    for name, group in groups.items():
        assert actual[name].n_values == len(group)
        assert actual[name].quantiles == pytest.approx(
            np.quantile(group, LEVELS).tolist(), rel=1e-15
        )


def test_rank_counts_are_exact(values, groups, join_strategy):
    buckets = ValueBuckets.fit(values, "x", ["name"])
    ranked_rows = with_rank_counts(buckets.values, buckets).collect()
    assert len(ranked_rows) == sum(map(len, groups.values()))
    for row in ranked_rows:
        group = groups[row.name]
        assert (row.smaller, row.equal, row.group_size) == (
            (group < row.x).sum(),
            (group == row.x).sum(),
            len(group),
        )


@pytest.mark.parametrize(
    "n_bins", [7, 255], ids=["wider than buckets", "narrower than buckets"]
)
def test_equal_depth_bins_assign_values_by_midrank(
    values, groups, n_bins, join_strategy
):
    expected = {}
    for name, group in groups.items():
        group = np.sort(group)
        bins = (
            (group.searchsorted(group, "left") + group.searchsorted(group, "right"))
            * n_bins
            // (2 * len(group))
        )
        expected |= {
            (name, bin_id): (group[bins == bin_id].min(), group[bins == bin_id].max())
            for bin_id in set(bins)
        }
    actual = equal_depth_bins(ValueBuckets.fit(values, "x", ["name"]), n_bins).collect()
    assert {
        (row.name, row.bin): (row.least, row.greatest) for row in actual
    } == expected


def test_buckets_that_need_sorting_stay_small_for_skewed_group(values):
    buckets = ValueBuckets.fit(values.where("name = 'hot'"), "x", ["name"])
    sizes = collect_rows(buckets.sizes(), "_bucket", "_size")
    assert (
        max(size for bucket, size in sizes if bucket % 2 == 0)
        <= 2 * 6000 / buckets.ranges
    )
    assert max(size for bucket, size in sizes if bucket % 2 == 1) == 2000


@pytest.mark.parametrize("by", [[], ["name"]])
def test_row_numbers_match_window_function(values, by, join_strategy):
    window = f"OVER (PARTITION BY {by[0] if by else 'true'}"
    expected_df = values.selectExpr(
        "id", f"row_number() {window} ORDER BY x DESC, id)", f"count(*) {window})"
    )
    numbered_df = with_row_numbers(values, [F.desc("x"), "id"], by)
    assert collect_rows(numbered_df, "id", "row_no", "group_size") == collect_rows(
        expected_df
    )


def test_empty_input_returns_empty_output(values):
    empty_df = values.where("name = 'absent'")
    assert exact_quantiles(empty_df, "x", LEVELS, ["name"]).isEmpty()
    assert with_row_numbers(empty_df, ["id"]).isEmpty()


def test_ranking_bounds_partition_size_without_changing_counts(values, monkeypatch):
    buckets = ValueBuckets.fit(values, "x", ["name"])
    expected = collect_rows(
        with_rank_counts(buckets.values, buckets),
        "id",
        "smaller",
        "equal",
        "group_size",
    )
    rows_per_task = len(expected) // 12
    monkeypatch.setattr(
        "ledgercast.operators.ordering.RANKED_ROWS_PER_TASK",
        rows_per_task,
        raising=False,
    )
    ranked_df = with_rank_counts(buckets.values, buckets).withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        np.bincount([row.task for row in ranked_df.collect()]).max()
        <= 2 * rows_per_task
    )
    assert collect_rows(ranked_df, "id", "smaller", "equal", "group_size") == expected
