"""Model storage: Parquet trees, JSON fill values and JSON metadata per profile and snapshot."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgercast.errors import MissingInputError
from ledgercast.model.bundle import (
    BUNDLE_SCHEMA,
    TREE_SCHEMA,
    ModelBundle,
    iter_bundle_rows,
    load_ensembles,
    build_tree_table,
    write_trees_by_model,
)
from ledgercast.sources.filesystem import Location, format_partition_folder
from ledgercast.sources.versions import Version, VersionedFolder

TREES_FOLDER = "trees"
CATALOGS_FOLDER = "catalogs"
FILL_VALUES_FILE = "fill_values.json"
METADATA_FILE = "metadata.json"


class ModelStore:
    """Versioned store with one current model per profile and snapshot.

    Trees are stored next to the model's metadata. For models saved as part of a catalog, the commit records the
    path to the trees instead.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def save(self, bundle: ModelBundle) -> None:
        """Save ``bundle`` as the current model for its profile and snapshot."""
        with self._versions(
            bundle.profile_name, bundle.snapshot_name
        ).new_version() as version:
            build_tree_table(self.spark, [bundle]).write.parquet(
                (version.location / TREES_FOLDER).path
            )
            _write_metadata(version, bundle.metadata())

    def save_catalog(
        self, bundles: DataFrame, trees: DataFrame
    ) -> list[tuple[str, str]]:
        """Save every model in ``bundles`` and ``trees``, and return their (profile, snapshot) pairs.

        The trees are scanned once and never collected. If several models share a profile and snapshot, the one with
        the highest ID becomes current.
        """
        with VersionedFolder(
            self.spark, f"{self.root}/{CATALOGS_FOLDER}"
        ).new_version() as catalog:
            write_trees_by_model(trees, catalog.path)
        saved_keys = set()
        catalog_folder = f"{CATALOGS_FOLDER}/{catalog.path.rpartition('/')[2]}"
        for row in iter_bundle_rows(bundles):
            model_folder = f"model={row['model_id']:d}"
            model_key = (row["profile_name"], row["snapshot_name"])
            trees_path = (
                f"{catalog_folder}/{model_folder}"
                if (catalog.location / model_folder).exists()
                else None
            )
            with self._versions(*model_key).new_version(trees=trees_path) as version:
                _write_metadata(version, row)
            saved_keys.add(model_key)
        return sorted(saved_keys)

    def catalog(
        self, model_keys: Iterable[tuple[str, str]]
    ) -> tuple[DataFrame, DataFrame]:
        """Return file-backed metadata and tree DataFrames for the given (profile, snapshot) pairs."""
        model_artifacts = [self._parts(*model_key) for model_key in model_keys]
        metadata_paths = [
            artifacts[METADATA_FILE].path for artifacts in model_artifacts
        ]
        bundles = self.spark.read.schema(BUNDLE_SCHEMA).json(
            metadata_paths, multiLine=True, mode="FAILFAST"
        )
        return bundles.drop("fill_values"), self._trees(model_artifacts)

    def load(self, profile: str, snapshot: str) -> ModelBundle:
        """Load a saved model. Metadata and fill values are required, but a listed level may have no trees."""
        artifacts = self._parts(profile, snapshot)
        metadata, fill_values = (
            json.loads(artifacts[name].read_text())
            for name in (METADATA_FILE, FILL_VALUES_FILE)
        )
        model_id = metadata["model_id"]
        features = metadata["features"]
        return ModelBundle(
            **metadata | {"created_at": datetime.fromisoformat(metadata["created_at"])},
            fill_values=[fill_values[feature] for feature in features],
            ensembles=load_ensembles(self._trees([artifacts]), {model_id: features})[
                model_id
            ],
        )

    def _trees(self, model_artifacts: Iterable[Mapping[str, Location]]) -> DataFrame:
        folders = (
            artifacts[TREES_FOLDER].path
            for artifacts in model_artifacts
            if TREES_FOLDER in artifacts
        )
        return self.spark.read.schema(TREE_SCHEMA).parquet(*folders)

    def _parts(self, profile: str, snapshot: str) -> dict[str, Location]:
        version = self._versions(profile, snapshot).latest()
        if version is None:
            raise MissingInputError(
                f"no {profile} model is saved for snapshot {snapshot}"
            )
        artifacts = {
            name: version.location / name for name in (METADATA_FILE, FILL_VALUES_FILE)
        }
        if "trees" not in version.note:
            artifacts[TREES_FOLDER] = version.location / TREES_FOLDER
        elif version.note["trees"] is not None:
            artifacts[TREES_FOLDER] = (
                Location(self.spark, self.root) / version.note["trees"]
            )
        missing = [
            name for name, location in artifacts.items() if not location.exists()
        ]
        if missing:
            raise MissingInputError(
                f"the model in {version.path} lacks {' and '.join(missing)}"
            )
        return artifacts

    def _versions(self, profile: str, snapshot: str) -> VersionedFolder:
        folder = f"{format_partition_folder('profile', profile)}/{format_partition_folder('snapshot', snapshot)}"
        return VersionedFolder(self.spark, f"{self.root}/{folder}")


def _write_metadata(version: Version, row: Mapping) -> None:
    metadata = {**row, "created_at": row["created_at"].isoformat()}
    fill_values = dict(zip(row["features"], metadata.pop("fill_values"), strict=True))
    (version.location / FILL_VALUES_FILE).write_text(json.dumps(fill_values, indent=2))
    (version.location / METADATA_FILE).write_text(json.dumps(metadata, indent=2))
