from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from ledgercast.errors import MissingInputError, SizeLimitError
from ledgercast.model import bundle as bundles
from ledgercast.model import explain, scoring
from ledgercast.model.trees import predict, trees_to_nodes
from ledgercast.operators.forecasts import QUANTILE_COLUMNS
from ledgercast.profiles import BASIC, LEVELS
from ledgercast.queries import (
    datasets_sql,
    features_sql,
    scoring_sql,
    training,
    training_sql,
)
from ledgercast.queries import scoring as queries
from ledgercast.queries.inputs import QueryInputs
from tests import brute_force
from tests.builders import (
    bundle,
    make_df,
    make_margin_bundle,
    flatten_tree,
    collect_rows,
)
from tests.support import assert_same_table, connect

FEATURES = ["a", "b", "c", "d", "unused"]
GRID = st.sampled_from([-1.0, 0.0, 1.0, 2.0])
TREES = st.recursive(
    st.tuples(st.floats(-1, 1), st.integers(1, 1000)),
    lambda children: st.tuples(
        st.sampled_from(FEATURES[:-1]), GRID, children, children
    ),
    max_leaves=14,
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    written=st.lists(TREES, min_size=1, max_size=3),
    values=st.lists(GRID, min_size=5, max_size=5),
)
def test_predictions_and_shapley_values_match_brute_force(spark, written, values):
    trees = bundle(dict.fromkeys(FEATURES, 0.0), {50: written}).ensemble(0.5)
    row = dict(zip(FEATURES, values))
    columns = np.array(values)[:, None]
    node_lists = [flatten_tree(tree) for tree in written]
    assert predict(trees, columns)[0] == approx(
        brute_force.prediction(node_lists, row), abs=1e-15
    )

    expected = brute_force.exact_shapley_values(node_lists, row)
    actual = explain.shapley_values(list(explain.extract_leaf_rules(trees)), columns)[
        :, 0
    ]
    assert actual.tolist() == approx(list(expected.values()), abs=1e-12)
    assert actual[FEATURES.index("unused")] == 0
    assert brute_force.exact_shapley_values(
        trees_to_nodes(trees, FEATURES).to_pylist(), row
    ) == approx(expected, abs=1e-12)


def test_scoring_imputes_invalid_values_branches_left_on_ties_and_sorts_quantiles(
    spark,
):
    model = bundle(
        {"revYoY": 5.0},
        {10: [("revYoY", 1.0, (0.0, 1), (9.0, 1))], 90: [(2.0, 2)]},
        [0.1, 0.5, 0.9],
    )
    df = make_df(
        spark,
        "n INT, rev_yoy STRING",
        list(enumerate(["1", " 1.5", "-inf", "-1e301", None])),
    )
    assert collect_rows(scoring.score_quantiles(df, model).drop("rev_yoy")) == [
        (0, 0.0, 2.0)
    ] + [(n, 2.0, 9.0) for n in range(1, 5)]
    with pytest.raises(MissingInputError, match="no trees for 0.5"):
        scoring.score_quantiles(df, model, model.quantiles)
    with pytest.raises(MissingInputError, match="revYoY"):
        scoring.score_quantiles(df.drop("rev_yoy"), model)


def test_contributions_use_fill_values_and_break_ties_by_name(spark):
    model = bundle(
        {"b": 0.0, "a": 5.0, "Z": 0.0},
        {50: [(0.5, 4), ("a", 1.0, (-3.0, 1), (1.0, 3))]},
    )
    values = [
        ("low", 1.0),
        ("missing", None),
        ("nan", float("nan")),
        ("vast", -1.7e308),
    ]
    df = make_df(spark, "ticker STRING, a DOUBLE, b DOUBLE, Z DOUBLE", values)
    drivers_df = explain.top_drivers(
        explain.feature_contributions(df, model, ["ticker"]), top=3
    )
    assert collect_rows(drivers_df) == [
        (ticker, *driver)
        for ticker, _ in values
        for driver in (
            (1, "a", -3.0 if ticker == "low" else 1.0),
            (2, "bias", 0.5),
            (3, "Z", 0.0),
        )
    ]


def test_models_without_trees_produce_no_scores(spark):
    df = make_df(spark, "ticker STRING, netMargin DOUBLE", [("A", 1.0)])
    assert scoring.score_with_bundles(
        df, [replace(make_margin_bundle(), ensembles={})], ["ticker"]
    ).isEmpty()


@pytest.mark.parametrize("pack_size", [1000, 1])
def test_scenarios_override_only_specified_features(spark, monkeypatch, pack_size):
    monkeypatch.setattr(scoring, "SCENARIOS_PER_PACK", pack_size)
    df = make_df(
        spark, "ticker STRING, netMargin DOUBLE", [("earning", 0.2), ("losing", -0.2)]
    )
    cases = [("same", None, 1.0), ("boom", 0.3, None), ("unknown", float("nan"), None)]
    scenarios_df = make_df(
        spark, "scenario_id STRING, net_margin DOUBLE, vol_6m DOUBLE", cases
    )
    scored_df = scoring.score_scenarios(df, make_margin_bundle(), scenarios_df, LEVELS)
    assert collect_rows(
        scored_df, "ticker", "scenario_id", "base_q50", "median_change"
    ) == [
        ("earning", "boom", 1.5, 0.0),
        ("earning", "same", 1.5, 0.0),
        ("earning", "unknown", 1.5, -1.0),
        ("losing", "boom", 0.5, 1.0),
        ("losing", "same", 0.5, 0.0),
        ("losing", "unknown", 0.5, 0.0),
    ]


def test_loading_rejects_missing_or_oversized_model(spark, data_root, monkeypatch):
    inputs = QueryInputs(spark, data_root / "sf0.001")
    with pytest.raises(MissingInputError):
        inputs.bundle(BASIC, "19990101")
    monkeypatch.setattr(bundles, "MAX_LOADED_NODES", 10)
    with pytest.raises(SizeLimitError):
        inputs.bundle(BASIC)


def test_node_limit_applies_per_model_not_per_catalog(spark, data_root, monkeypatch):
    data_dir = data_root / "sf0.001"
    level_sizes_sql = "SELECT model_id, count(*) * max(len(nodes)) AS n FROM model_trees GROUP BY model_id, quantile_pct"
    sizes = [
        size
        for (size,) in connect(data_dir)
        .sql(f"SELECT sum(n) FROM ({level_sizes_sql}) GROUP BY model_id")
        .fetchall()
    ]
    monkeypatch.setattr(bundles, "MODELS_PER_GROUP", 2)
    for query, sql, limit in (
        (queries.score_history, scoring_sql.SCORE_HISTORY, max(sizes)),
        (training.model_store, training_sql.MODEL_STORE, 0),
    ):
        monkeypatch.setattr(bundles, "MAX_LOADED_NODES", limit)
        assert_same_table(
            query(spark, data_dir).toArrow(),
            connect(data_dir).sql(sql).to_arrow_table(),
        )


def test_empty_catalog_can_be_saved_and_described(spark, workspace):
    tables = bundles.build_bundle_table(spark, []), bundles.build_tree_table(spark, [])
    assert bundles.describe_bundles(
        *workspace.models.catalog(workspace.models.save_catalog(*tables))
    ).isEmpty()


def test_catalog_tree_scan_count_is_independent_of_model_count(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(bundles, "MODELS_PER_GROUP", 2)
    models = [
        replace(make_margin_bundle(), model_id=n, snapshot_name=str(n))
        for n in range(-1, 6)
    ]
    models[0] = replace(models[0], ensembles={})
    rows_read = spark.sparkContext.accumulator(0)
    bundles_df = bundles.build_bundle_table(spark, models)
    trees_df = bundles.build_tree_table(spark, models)
    instrumented_df = trees_df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        trees_df.schema,
    )

    assert (
        len(workspace.models.save_catalog(bundles_df, instrumented_df)) == 7
        and rows_read.value == trees_df.count()
    )
    assert not workspace.models.load("basic", "-1").ensembles
    loaded_df = bundles.build_tree_table(spark, [workspace.models.load("basic", "3")])
    assert loaded_df.collect() == trees_df.where("model_id = 3").collect()
    scores_df = scoring.score_with_catalog(
        make_df(spark, "netMargin DOUBLE", [(1.0,)]), bundles_df, instrumented_df, []
    )
    assert (
        scores_df.count() == 6 * len(LEVELS) and rows_read.value == 3 * trees_df.count()
    )


def test_compiled_trees_match_arrow_engine_exactly_without_python_udfs(
    spark, data_root
):
    inputs = QueryInputs(spark, data_root / "sf0.01")
    large_model = inputs.bundle(BASIC)
    requests_df = inputs.table("scoring_requests")
    small_model = replace(
        large_model,
        ensembles={
            percent: trees.take(slice(4))
            for percent, trees in large_model.ensembles.items()
        },
    )

    def score(model, engine):
        return scoring.score_quantiles(
            requests_df, model, LEVELS, ordered=False, engine=engine
        )

    def uses_python(df):
        return "Python" in df._jdf.queryExecution().executedPlan().toString()

    assert [
        uses_python(score(model, "auto")) for model in (small_model, large_model)
    ] == [False, True]
    for model in (small_model, large_model):
        jvm_df = score(model, "jvm")
        arrow_df = score(model, "arrow")
        assert (
            not uses_python(jvm_df)
            and uses_python(arrow_df)
            and jvm_df.columns == arrow_df.columns
        )
        assert collect_rows(jvm_df, "request_id", *QUANTILE_COLUMNS) == collect_rows(
            arrow_df, "request_id", *QUANTILE_COLUMNS
        )


@pytest.mark.parametrize("engine", ["jvm", "arrow"])
def test_both_engines_branch_left_at_threshold_and_impute_invalid_values(spark, engine):
    model = bundle(
        {"a b": 7.0},
        {
            50: [
                (0.1, 2),
                ("a b", -0.0, (1.0, 1), ("a b", 0.1 + 0.2, (2.0, 1), (3.0, 1))),
            ]
        },
    )
    values = [
        0.0,
        0.1 + 0.2,
        0.3000000000000001,
        None,
        float("nan"),
        -float("inf"),
        -1e301,
    ]
    df = make_df(spark, "n INT, `a b` DOUBLE, q50 STRING", list(enumerate(values)))
    actual = collect_rows(scoring.score_quantiles(df, model, engine=engine), "n", "q50")
    assert actual == list(enumerate([1.1, 2.1, *[3.1] * 5]))


def test_ensembles_exceeding_nesting_limit_are_not_compiled(spark):
    model = bundle({"a": 0.0}, {50: [(1.0, 1)] * 150})
    df = make_df(spark, "a DOUBLE", [(1.0,)])
    assert collect_rows(scoring.score_quantiles(df, model), "q50") == [(150.0,)]
    with pytest.raises(SizeLimitError):
        scoring.score_quantiles(df, model, engine="jvm")


def brute_force_contributions(data_dir, sql) -> dict:
    """Compute the latest basic median model's contributions for each ``sql`` row, keyed by ticker and period end."""
    basic_models = pq.read_table(
        data_dir / "model_bundles.parquet", filters=[("profile_name", "=", "basic")]
    ).to_pylist()
    model = max(basic_models, key=lambda row: row["snapshot_name"])
    tree_filters = [("model_id", "=", model["model_id"]), ("quantile_pct", "=", 50)]
    trees = pq.read_table(data_dir / "model_trees.parquet", filters=tree_filters)[
        "nodes"
    ].to_pylist()
    contributions = {}
    for row in connect(data_dir).sql(sql).to_arrow_table().to_pylist():
        values = {
            f: fill if row[f] is None else row[f]
            for f, fill in zip(model["features"], model["fill_values"])
        }
        contributions[row["ticker"], row["fiscalDateEnding"]] = (
            brute_force.exact_shapley_values(trees, values)
        )
    return contributions


def test_feature_contributions_match_brute_force(spark, data_root):
    expected = brute_force_contributions(
        data_root / "sf0.001", features_sql.FEATURES_BASIC
    )
    actual = {
        row[:3]: row[3]
        for row in collect_rows(
            queries.feature_contributions(spark, data_root / "sf0.001")
        )
    }
    assert actual == approx(
        {
            (*key, name): value
            for key, contributions in expected.items()
            for name, value in contributions.items()
        }
    )


def test_top_drivers_are_the_largest_contributions(spark, data_root):
    latest_sql = features_sql.latest_per_ticker_sql(
        datasets_sql.SNAPSHOT_FEATURES_BASIC
    )
    expected = [
        (ticker, rank, name, approx(contributions[name]))
        for (ticker, _), contributions in sorted(
            brute_force_contributions(data_root / "sf0.001", latest_sql).items()
        )
        for rank, name in enumerate(
            sorted(contributions, key=lambda name: (-abs(contributions[name]), name))[
                :6
            ],
            1,
        )
    ]
    assert collect_rows(queries.top_drivers(spark, data_root / "sf0.001")) == expected
