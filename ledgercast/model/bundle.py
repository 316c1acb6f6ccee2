"""Model bundles: trained models with everything needed for scoring, serialized as two tables.

The *bundle table* has one row of metadata and fill values per model. The *tree table* has one row per tree.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.errors import MissingInputError, SizeLimitError
from ledgercast.functions.names import level_to_percent
from ledgercast.model.trees import (
    MAX_NODES_PER_TREE,
    Trees,
    trees_from_nodes,
    trees_to_nodes,
)
from ledgercast.operators.relational import with_columns, over, aggregate_by
from ledgercast.profiles import Profile
from ledgercast.runtime import materialize

BUNDLE_SCHEMA = """model_id BIGINT, profile_name STRING, snapshot_name STRING, created_at TIMESTAMP,
    label_horizon_trading_days INT, publication_lag_days INT, quantiles ARRAY<DOUBLE>, n_rows BIGINT,
    features ARRAY<STRING>, fill_values ARRAY<DOUBLE>"""
TREE_SCHEMA = """model_id BIGINT, quantile_pct INT, tree_no INT, nodes ARRAY<STRUCT<node_no: INT, feature: STRING,
    threshold: DOUBLE, left_node: INT, right_node: INT, leaf_value: DOUBLE, cover: BIGINT, gain: DOUBLE>>"""

# Every scoring task holds a copy of the loaded models. Model size depends on the training settings, not on data
# volume: the full profile can reach 6.3 million nodes.
MAX_LOADED_NODES = 8_000_000
MODELS_PER_GROUP = 16


@dataclass(frozen=True)
class ModelBundle:
    """A trained model: one tree ensemble per quantile level, keyed by percentile, and a fill value per feature."""

    model_id: int
    profile_name: str
    snapshot_name: str
    created_at: datetime
    label_horizon_trading_days: int
    publication_lag_days: int
    quantiles: Sequence[float]
    n_rows: int
    features: Sequence[str]
    fill_values: Sequence[float]
    ensembles: Mapping[int, Trees]

    @classmethod
    def trained(
        cls,
        profile: Profile,
        snapshot: str,
        n_rows: int,
        fill_values: Mapping[str, float],
        ensembles: Mapping[int, Trees],
    ) -> "ModelBundle":
        """Create a bundle for a newly trained model. ``fill_values`` must follow the trees' feature order."""
        now = datetime.now(UTC)
        return cls(
            model_id=round(now.timestamp() * 1e6),
            profile_name=profile.name,
            snapshot_name=snapshot,
            created_at=now,
            label_horizon_trading_days=profile.horizon,
            publication_lag_days=profile.lag_days,
            quantiles=list(profile.levels),
            n_rows=n_rows,
            features=list(fill_values),
            fill_values=list(fill_values.values()),
            ensembles=ensembles,
        )

    @property
    def trained_levels(self) -> list[float]:
        """The quantile levels that have trees, in ascending order. ``quantiles`` may also list untrained levels."""
        return [percent / 100 for percent in sorted(self.ensembles)]

    def ensemble(self, level: float) -> Trees:
        """Return the ensemble for a quantile level, or raise ``MissingInputError`` if there is none."""
        if level_to_percent(level) not in self.ensembles:
            raise MissingInputError(
                f"the {self.profile_name} model of {self.snapshot_name} has no trees for {level}"
            )
        return self.ensembles[level_to_percent(level)]

    def metadata(self) -> dict:
        """Return this model's bundle table row as a dict."""
        return {
            name: value for name, value in vars(self).items() if name != "ensembles"
        }


def iter_bundle_groups(bundles: DataFrame, trees: DataFrame) -> Iterator[list[dict]]:
    """Yield the rows of an arbitrarily large bundle table in groups whose models fit in memory together."""
    group, group_nodes = [], 0
    sizes_df = aggregate_by(
        _compute_level_sizes(trees), ["model_id"], n_nodes="sum(n_nodes)"
    )
    for metadata in iter_bundle_rows(
        materialize(bundles.join(sizes_df, "model_id", "left").fillna(0, "n_nodes"))
    ):
        model_nodes = metadata.pop("n_nodes")
        if group and (
            group_nodes + model_nodes > MAX_LOADED_NODES
            or len(group) == MODELS_PER_GROUP
        ):
            yield group
            group, group_nodes = [], 0
        group.append(metadata)
        group_nodes += model_nodes
    yield group


def iter_bundle_rows(bundles: DataFrame) -> Iterator[dict]:
    """Yield bundle table rows in ``model_id`` order, using keyset pagination."""
    remaining_df = bundles
    while True:
        rows = (
            remaining_df.orderBy("model_id")
            .limit(MODELS_PER_GROUP)
            .toArrow()
            .to_pylist()
        )
        yield from rows
        if len(rows) < MODELS_PER_GROUP:
            return
        remaining_df = bundles.where(F.col("model_id") > rows[-1]["model_id"])


def load_bundles(bundle_rows: Sequence[dict], trees: DataFrame) -> list[ModelBundle]:
    """Load the models for the given bundle table rows, including their trees."""
    ensembles = load_ensembles(
        trees, {row["model_id"]: row["features"] for row in bundle_rows}
    )
    return [
        ModelBundle(**row, ensembles=ensembles[row["model_id"]]) for row in bundle_rows
    ]


def _compute_level_sizes(trees: DataFrame) -> DataFrame:
    """Compute the ``largest`` tree size per model and level, and ``n_nodes`` once all trees are padded to that size."""
    max_tree_size = "max(array_size(nodes))"
    return aggregate_by(
        trees,
        ["model_id", "quantile_pct"],
        n_nodes=f"count(*) * {max_tree_size}",
        largest=max_tree_size,
    )


def load_ensembles(
    trees: DataFrame, features: Mapping[int, Sequence[str]]
) -> dict[int, dict[int, Trees]]:
    """Load ensembles keyed by model ID and percentile. ``features`` maps each ID to load to its feature names."""
    selected_df = trees.where(F.col("model_id").isin(*features))
    sizes = _compute_level_sizes(selected_df).collect()
    n_nodes = sum(row.n_nodes for row in sizes)
    max_tree_size = max((row.largest for row in sizes), default=0)
    if n_nodes > MAX_LOADED_NODES or max_tree_size > MAX_NODES_PER_TREE:
        raise SizeLimitError(
            f"{n_nodes} nodes, up to {max_tree_size} of them in one tree, are too many to load at once"
        )
    table = selected_df.toArrow().sort_by("tree_no")
    ensembles = {model_id: {} for model_id in features}
    for model_id, percent in sorted(
        set(zip(table["model_id"].to_pylist(), table["quantile_pct"].to_pylist()))
    ):
        mask = pc.and_(
            pc.equal(table["model_id"], model_id),
            pc.equal(table["quantile_pct"], percent),
        )
        node_lists = table["nodes"].filter(mask).combine_chunks()
        ensembles[model_id][percent] = trees_from_nodes(node_lists, features[model_id])
    return ensembles


def load_bundle(
    bundles: DataFrame, trees: DataFrame, profile: str, snapshot: str | None = None
) -> ModelBundle:
    """Load the profile's latest model for ``snapshot``, defaulting to the snapshot whose name sorts last."""
    matching_df = bundles.where(F.col("profile_name") == profile)
    if snapshot is not None:
        matching_df = matching_df.where(F.col("snapshot_name") == snapshot)
    bundle_rows = (
        matching_df.orderBy(F.desc("snapshot_name"), F.desc("model_id"))
        .limit(1)
        .toArrow()
        .to_pylist()
    )
    if not bundle_rows:
        raise MissingInputError(
            f"no {profile} model is saved"
            + (f" for snapshot {snapshot}" if snapshot else "")
        )
    return load_bundles(bundle_rows, trees)[0]


def build_bundle_table(
    spark: SparkSession, bundles: Sequence[ModelBundle]
) -> DataFrame:
    """Build a bundle table from in-memory models."""
    if not bundles:
        return spark.createDataFrame([], BUNDLE_SCHEMA)
    return spark.createDataFrame(
        pa.Table.from_pylist([bundle.metadata() for bundle in bundles]), BUNDLE_SCHEMA
    )


def build_tree_table(spark: SparkSession, bundles: Sequence[ModelBundle]) -> DataFrame:
    """Build a tree table from in-memory models."""
    return build_ensemble_table(
        spark,
        [(bundle.model_id, bundle.features, bundle.ensembles) for bundle in bundles],
    )


def write_trees_by_model(trees: DataFrame, path: str) -> None:
    """Write a tree table in a single scan, with a ``model=ID`` partition for each model that has trees."""
    with_columns(trees, model="model_id").hint("rebalance", "model").write.partitionBy(
        "model"
    ).parquet(path)


def build_ensemble_table(
    spark: SparkSession,
    models: Iterable[tuple[int, Sequence[str], Mapping[int, Trees]]],
) -> DataFrame:
    """Build a tree table from ``(model_id, features, ensembles)`` tuples."""
    level_tables = [
        pa.table(
            {
                "model_id": [model_id] * trees.n_trees,
                "quantile_pct": [percent] * trees.n_trees,
                "tree_no": range(trees.n_trees),
                "nodes": trees_to_nodes(trees, features),
            }
        )
        for model_id, features, ensembles in models
        for percent, trees in ensembles.items()
    ]
    return spark.createDataFrame(
        pa.concat_tables(level_tables) if level_tables else [], TREE_SCHEMA
    )


def describe_bundles(bundles: DataFrame, trees: DataFrame) -> DataFrame:
    """Return a summary row per model and declared level with trees. ``complete`` means all its levels have trees."""
    sizes_df = aggregate_by(
        trees,
        ["model_id", "quantile_pct"],
        n_trees="count(*)",
        n_leaves="sum(array_size(filter(nodes, node -> node.feature IS NULL)))",
    )
    percents_expr = (
        "array_distinct(transform(quantiles, level -> int(round(level * 100))))"
    )
    declared_levels_df = bundles.selectExpr(
        "*", f"explode({percents_expr}) AS quantile_pct"
    )
    summary_df = with_columns(
        declared_levels_df.join(sizes_df, ["model_id", "quantile_pct"], "left"),
        complete=f"bool_and(n_trees IS NOT NULL) {over(['model_id'])}",
    )
    return summary_df.where("n_trees IS NOT NULL").selectExpr(
        "profile_name",
        "snapshot_name",
        "quantile_pct",
        "n_trees",
        "n_leaves",
        "array_size(features) AS n_features",
        "array_join(features, ',') AS feature_list",
        "n_rows",
        "label_horizon_trading_days",
        "publication_lag_days",
        "complete",
    )
