"""Score feature rows with saved models. Scoring is map-only, so it needs no shuffle and also works on streams.

Small models compile to SQL expressions and need no Python on the executors. Larger models send only the feature
vectors to Python, in Arrow batches; other columns stay in the JVM. Both engines give bitwise identical results.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.errors import ConfigurationError, SizeLimitError
from ledgercast.functions.names import (
    double_literal,
    quantile_columns,
    quote,
    quote_all,
    snake_case,
)
from ledgercast.functions.numeric import MAX_AMOUNT, parse_amount
from ledgercast.model.bundle import (
    TREE_SCHEMA,
    ModelBundle,
    iter_bundle_groups,
    load_bundles,
    write_trees_by_model,
)
from ledgercast.model.expressions import (
    MAX_NESTING_DEPTH,
    count_nodes,
    ensemble_to_sql,
    nesting_depth,
)
from ledgercast.model.trees import (
    Shapes,
    Trees,
    vectors_to_matrix,
    matrix_to_vectors,
    predict,
    iter_tree_outputs,
)
from ledgercast.operators.forecasts import sort_quantiles
from ledgercast.operators.preparation import (
    sanitized_feature_exprs,
    resolve_feature_columns,
)
from ledgercast.operators.relational import (
    with_columns,
    with_columns_no_pushdown,
    select_columns,
    aggregate_by,
    union_panels,
)
from ledgercast.runtime import broadcast_if_small, materialize, new_scratch_path

SCENARIOS_PER_PACK = 1_000

ENGINES = ("auto", "jvm", "arrow")

# Above this node count, vectorized evaluation on Arrow batches is faster than row-by-row branching in SQL.
MAX_COMPILED_NODES = 256


def feature_vector(df: DataFrame, features: Sequence[str]) -> Column:
    """Assemble ``features``, in order, into an array of doubles. Raise if any is missing from ``df``."""
    exprs = (
        (
            parse_amount(quote(column))
            if data_type == "string"
            else f"double({quote(column)})"
        )
        for column, data_type in resolve_feature_columns(df, features)
    )
    return F.expr(f"array({', '.join(exprs)})")


def to_imputed_matrix(vectors: pa.Array, fill_values: Sequence[float]) -> np.ndarray:
    """Convert feature vectors to an (n_features, n_samples) matrix, imputing missing or invalid values."""
    feature_matrix = vectors_to_matrix(vectors, len(fill_values))
    return np.where(
        np.abs(feature_matrix) <= MAX_AMOUNT,
        feature_matrix,
        np.array(fill_values, np.float64)[:, None],
    )


def raw_predictions(
    df: DataFrame, bundle: ModelBundle, levels: Sequence[float]
) -> Column:
    """Return an array column of unsorted predictions, one per quantile level."""
    return _predict_with_arrow(
        df, _get_fill_values(bundle), [bundle.ensemble(level) for level in levels]
    )


def with_raw_predictions(
    df: DataFrame,
    fill_values: Mapping[str, float],
    ensembles: Mapping[str, Trees],
    engine: str = "auto",
) -> DataFrame:
    """Add a prediction column for each entry in ``ensembles``. ``fill_values`` must follow the trees' feature order.

    ``engine`` is ``jvm`` for SQL expressions, ``arrow`` for an Arrow UDF, or ``auto`` to pick the faster one.
    """
    if not _should_use_sql_engine(list(ensembles.values()), engine):
        scored_df = df.withColumn(
            "_raw", _predict_with_arrow(df, fill_values, list(ensembles.values()))
        )
        return with_columns(
            scored_df, **{name: f"_raw[{i}]" for i, name in enumerate(ensembles)}
        ).drop("_raw")
    expr_fill_pairs = zip(
        sanitized_feature_exprs(df, list(fill_values)),
        map(double_literal, fill_values.values()),
    )
    imputed_exprs = {
        f"_filled_{i}": f"coalesce({expr}, {fill})"
        for i, (expr, fill) in enumerate(expr_fill_pairs)
    }
    prediction_exprs = {
        name: ensemble_to_sql(trees, list(imputed_exprs))
        for name, trees in ensembles.items()
    }
    return with_columns(
        with_columns_no_pushdown(df, **imputed_exprs), **prediction_exprs
    ).drop(*imputed_exprs)


def score_quantiles(
    df: DataFrame,
    bundle: ModelBundle,
    levels: Sequence[float] | None = None,
    ordered: bool = True,
    engine: str = "auto",
) -> DataFrame:
    """Add a prediction column per quantile level, such as ``q5``. Defaults to all trained levels.

    Each row's quantiles are sorted by default. Pass ``ordered=False`` when evaluating levels individually.
    """
    levels = sorted(levels or bundle.trained_levels or bundle.quantiles)
    ensembles = dict(zip(quantile_columns(levels), map(bundle.ensemble, levels)))
    scored_df = with_raw_predictions(df, _get_fill_values(bundle), ensembles, engine)
    return sort_quantiles(scored_df, list(ensembles)) if ordered else scored_df


def _get_fill_values(bundle: ModelBundle) -> dict[str, float]:
    return dict(zip(bundle.features, bundle.fill_values, strict=True))


def _should_use_sql_engine(ensembles: Sequence[Trees], engine: str) -> bool:
    if engine not in ENGINES:
        raise ConfigurationError(f"the engine must be one of {', '.join(ENGINES)}")
    if engine == "arrow" or (
        engine == "auto" and count_nodes(ensembles) > MAX_COMPILED_NODES
    ):
        return False
    within_depth_limit = all(
        nesting_depth(trees) <= MAX_NESTING_DEPTH for trees in ensembles
    )
    if engine == "jvm" and not within_depth_limit:
        raise SizeLimitError(
            f"as SQL, a level's trees and their depth may add up to {MAX_NESTING_DEPTH} at most"
        )
    return within_depth_limit


def _predict_with_arrow(
    df: DataFrame, fill_values: Mapping[str, float], ensembles: Sequence[Trees]
) -> Column:
    shapes = [Shapes.of(trees) for trees in ensembles]
    fills = list(fill_values.values())

    @F.arrow_udf("array<double>")
    def predict_udf(vectors: pa.Array) -> pa.Array:
        feature_matrix = to_imputed_matrix(vectors, fills)
        return matrix_to_vectors(
            np.stack([predict(trees, feature_matrix) for trees in shapes])
        )

    return predict_udf(feature_vector(df, list(fill_values)))


def score_with_bundles(
    df: DataFrame, bundles: Sequence[ModelBundle], keep: Sequence[str]
) -> DataFrame:
    """Return the raw and sorted prediction per input row, model and trained level, scanning the input once."""
    model_structs = [
        F.struct(
            F.lit(bundle.model_id).cast("bigint").alias("model_id"),
            F.lit(sorted(bundle.ensembles)).alias("percents"),
            raw_predictions(df, bundle, bundle.trained_levels).alias("raw"),
        )
        for bundle in bundles
        if bundle.ensembles
    ]
    scores = F.array(*model_structs).cast(
        "array<struct<model_id: bigint, percents: array<int>, raw: array<double>>>"
    )
    per_model_df = with_columns(
        df.select(*keep, F.inline(scores)), ordered="sort_array(raw)"
    )
    per_level_expr = "inline(arrays_zip(percents, raw, ordered)) AS (quantile_pct, raw_prediction, prediction)"
    return per_model_df.selectExpr("model_id", *map(quote, keep), per_level_expr)


def score_with_catalog(
    df: DataFrame, bundles: DataFrame, trees: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Apply :func:`score_with_bundles` to model tables of any size, one group of models at a time.

    With multiple groups, each group's scores are materialized before the next is loaded, and the trees are first
    partitioned by model so that each group reads only its own partitions.
    """
    groups = iter_bundle_groups(bundles, trees)
    first_group = next(groups)
    second_group = next(groups, None)
    if second_group is None:
        return score_with_bundles(df, load_bundles(first_group, trees), keep)
    write_trees_by_model(trees, path := new_scratch_path(trees.sparkSession, "trees"))
    df, partitioned_df = materialize(df), trees.sparkSession.read.schema(
        f"{TREE_SCHEMA}, model BIGINT"
    ).parquet(path)

    def score_group(group: list[dict]) -> DataFrame:
        group_trees_df = partitioned_df.where(
            F.col("model").isin([row["model_id"] for row in group])
        )
        return materialize(
            score_with_bundles(df, load_bundles(group, group_trees_df), keep)
        )

    return union_panels(map(score_group, chain([first_group, second_group], groups)))


def score_scenarios(
    df: DataFrame, bundle: ModelBundle, scenarios: DataFrame, levels: Sequence[float]
) -> DataFrame:
    """Return one row per ticker and scenario, with the baseline forecast (``base_q5``, ...) and the scenario forecast.

    ``scenarios`` has a ``scenario_id`` and one column per feature to override, where null keeps the original value.
    Features derived from an overridden feature are not recomputed.
    """
    overrides = {
        feature: column
        for feature in bundle.features
        for column in (snake_case(feature), feature)
        if column in scenarios.columns
    }
    quantile_cols = quantile_columns(levels)
    base_df = score_quantiles(
        select_columns(df, "ticker", *bundle.features), bundle, levels
    )
    joined_df = _cross_join_scenarios(
        base_df.withColumnsRenamed({c: f"base_{c}" for c in quantile_cols}), scenarios
    )
    overridden_df = with_columns(
        joined_df,
        **{
            f: f"coalesce(_scenario.{quote(c)}, {quote(f)})"
            for f, c in overrides.items()
        },
    )
    return score_quantiles(overridden_df, bundle, levels).selectExpr(
        "ticker",
        "_scenario.scenario_id",
        *(f"base_{c}" for c in quantile_cols),
        *quantile_cols,
        "q50 - base_q50 AS median_change",
    )


def _cross_join_scenarios(df: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Cross join ``df`` with ``scenarios``, which are hashed into buckets of bounded size (usually just one)."""
    n_scenarios = scenarios.count()
    n_buckets = n_scenarios // SCENARIOS_PER_PACK + 1
    buckets_df = aggregate_by(
        with_columns(scenarios, _pack=f"pmod(hash(scenario_id), {n_buckets})"),
        ["_pack"],
        _scenarios=f"collect_list(struct({quote_all(scenarios.columns)}))",
    )
    buckets_df = broadcast_if_small(buckets_df, n_buckets, SCENARIOS_PER_PACK)
    joined_df = df.selectExpr(
        "*", f"explode(sequence(0, {n_buckets - 1})) AS _pack"
    ).join(buckets_df, "_pack")
    return joined_df.selectExpr(
        *map(quote, df.columns), "explode(_scenarios) AS _scenario"
    )


def loss_by_round(df: DataFrame, bundle: ModelBundle, label: str) -> DataFrame:
    """Compute mean pinball ``loss`` on labelled rows per ``quantile_pct`` and ``round``, using trees 0 to ``round``."""
    ensembles = dict(bundle.ensembles)
    fill_values = bundle.fill_values

    def sum_partition_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {
            percent: np.zeros(trees.n_trees) for percent, trees in ensembles.items()
        }
        n_rows = 0
        for batch in batches:
            feature_matrix = to_imputed_matrix(batch["features"], fill_values)
            n_rows += batch.num_rows
            for percent, trees in ensembles.items():
                level = percent / 100
                residuals = batch["label"].to_numpy().copy()
                for round_no, output in enumerate(
                    iter_tree_outputs(trees, feature_matrix)
                ):
                    residuals -= output
                    totals[percent][round_no] += np.maximum(
                        level * residuals, (level - 1) * residuals
                    ).sum()
        if n_rows and totals:
            percents = pa.array(totals, pa.int32())
            yield pa.record_batch(
                {
                    "quantile_pct": percents,
                    "n": [n_rows] * len(totals),
                    "sums": [*totals.values()],
                }
            )

    input_df = df.select(
        feature_vector(df, bundle.features).alias("features"),
        F.col(label).alias("label"),
    )
    partial_sums_df = input_df.mapInArrow(
        sum_partition_losses, "quantile_pct INT, n BIGINT, sums ARRAY<DOUBLE>"
    )
    # Add each level's partial sums in the same order for every round, so rounds with unchanged predictions tie exactly.
    per_round_df = partial_sums_df.repartition("quantile_pct").selectExpr(
        "quantile_pct", "n", "posexplode(sums) AS (round, total)"
    )
    return aggregate_by(
        per_round_df, ["quantile_pct", "round"], loss="sum(total) / sum(n)"
    )
