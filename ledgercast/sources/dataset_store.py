"""Parquet storage for labelled datasets, partitioned by profile and snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgercast.errors import MissingInputError
from ledgercast.operators.relational import select_columns, union_panels
from ledgercast.sources.filesystem import format_partition_folder
from ledgercast.sources.versions import Version, VersionedFolder


class DatasetStore:
    """Versioned datasets. Each write overwrites exactly the snapshots it lists, even those it has no rows for."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def write(self, profile: str, snapshot: str, dataset: DataFrame) -> None:
        """Write ``dataset`` as the current dataset for a profile and snapshot."""
        self.write_many(
            profile,
            [snapshot],
            dataset.select(F.lit(snapshot).alias("snapshot_name"), "*"),
        )

    def write_many(
        self, profile: str, snapshots: Sequence[str], datasets: DataFrame
    ) -> None:
        """Write the datasets for several snapshots in one job, partitioned by ``snapshot_name``."""
        metadata = {"snapshots": list(snapshots), "schema": datasets.schema.jsonValue()}
        with self._versions(profile).new_version(**metadata) as version:
            datasets.write.partitionBy("snapshot_name").parquet(version.path)

    def read(self, profile: str, snapshot: str) -> DataFrame:
        """Read the current dataset for a profile and snapshot. Raise ``MissingInputError`` if there is none."""
        for version in self._versions(profile).history():
            if snapshot in version.note["snapshots"]:
                return self._scan(version, [snapshot]).drop("snapshot_name")
        raise MissingInputError(
            f"the {profile} dataset of snapshot {snapshot} has not been built"
        )

    def read_all(self, profile: str) -> DataFrame:
        """Read the current dataset for every snapshot, including the ``snapshot_name`` column."""
        dfs, seen_snapshots = [], set()
        for version in self._versions(profile).history():
            current_snapshots = sorted(set(version.note["snapshots"]) - seen_snapshots)
            seen_snapshots.update(current_snapshots)
            if current_snapshots or not dfs:
                dfs.append(self._scan(version, current_snapshots))
        if not dfs:
            raise MissingInputError(f"no {profile} dataset has been built")
        return union_panels(dfs)

    def _scan(self, version: Version, snapshots: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.note["schema"])
        df = self.spark.read.schema(schema).parquet(version.path)
        return select_columns(
            df.where(F.col("snapshot_name").isin(*snapshots)), *schema.names
        )

    def _versions(self, profile: str) -> VersionedFolder:
        return VersionedFolder(
            self.spark, f"{self.root}/{format_partition_folder('profile', profile)}"
        )
