"""A keyed table partitioned by its first key column, with a separate version history per partition."""

from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgercast.functions.names import quote
from ledgercast.operators.relational import with_columns, select_columns
from ledgercast.runtime import materialize
from ledgercast.sources import keyed_table
from ledgercast.sources.filesystem import Location
from ledgercast.sources.versions import Version

DATA_FOLDER = "data"

# The partition value Spark writes for an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable(keyed_table.KeyedTable):
    """A keyed table whose first key column is a non-null, low-cardinality string, such as a daily snapshot name.

    Rows are stored under ``data/COLUMN=VALUE/_version=N``. Each commit lists the versions of every partition in
    ``partitions``, base first. Filters on that column benefit from partition pruning, and unchanged partitions are
    never rewritten. An existing unpartitioned table is read as is and migrated to the partitioned layout on its
    next upsert.
    """

    def partitions(self) -> list[str]:
        """Return the partition values in ascending order. No data is scanned once the table is partitioned."""
        head = self.versions.latest()
        if head and "partitions" not in head.note:
            return sorted(
                value
                for (value,) in super().read().select(self.key[0]).distinct().collect()
            )
        return (
            sorted(map(_parse_partition_value, head.note["partitions"])) if head else []
        )

    def replace(self, df: DataFrame) -> None:
        self._commit(with_columns(df, _withdrawn="false"), kept={})

    def upsert_and_read_back(self, df: DataFrame) -> DataFrame:
        self.upsert(checkpointed_df := materialize(df))
        return checkpointed_df

    def read(
        self, only: DataFrame | None = None, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the current rows. If ``partitions`` is given, all others are pruned before file listing."""
        head = self._head()
        partition_filter = (
            F.lit(True) if partitions is None else F.col(self.key[0]).isin(*partitions)
        )
        if "partitions" not in head.note:
            return super().read(only).where(partition_filter)
        manifest = head.note["partitions"].items()
        manifest = [
            (name, versions)
            for name, versions in manifest
            if partitions is None or _parse_partition_value(name) in partitions
        ]
        bases = [self._folder(name, versions[0]) for name, versions in manifest]
        change_sets = [
            self._folder(name, number)
            for name, versions in manifest
            for number in versions[1:]
        ]
        changes = (
            self._scan_folders(head, change_sets).where(partition_filter)
            if change_sets
            else None
        )
        return self._current(
            self._scan_folders(head, bases).where(partition_filter), changes, only
        )

    def _append(self, changes: DataFrame) -> None:
        if self.exists() and "partitions" not in self._head().note:
            self.replace(self.read())
        head = self._commit(
            changes, kept=self._head().note["partitions"] if self.exists() else {}
        )
        for name, versions in head.note["partitions"].items():
            if len(versions) > keyed_table.MAX_CHANGE_SETS:
                self._compact_partition(name)

    def _compact_partition(self, name: str) -> None:
        head = self._head()
        other_partitions = dict(head.note["partitions"])
        versions = other_partitions.pop(name)
        base, *change_sets = (self._folder(name, number) for number in versions)
        if (
            sum(folder.size() for folder in change_sets)
            >= keyed_table.REWRITE_SHARE * base.size()
        ):
            df = self.read(partitions=[_parse_partition_value(name)]).orderBy(*self.key)
            self._commit(with_columns(df, _withdrawn="false"), kept=other_partitions)
        else:
            self._commit(
                self._winners(self._scan_folders(head, change_sets)),
                kept=other_partitions | {name: versions[:1]},
            )

    def _commit(self, df: DataFrame, kept: Mapping[str, list[int]]) -> Version:
        """Commit ``df`` as a new version on top of ``kept``, the versions to retain for each partition."""
        data_folder = self.versions.root / DATA_FOLDER
        partition_col = self.key[0]
        with self.versions.new_version(
            schema=with_columns(df, _version="0").schema.jsonValue()
        ) as version:
            # Permanently reserve the version number so files from a failed write never end up in a later commit.
            version.location.create_folder()
            versioned_df = with_columns(
                df, _version=str(version.number)
            ).sortWithinPartitions(*self.key)
            versioned_df.write.mode("append").partitionBy(
                partition_col, "_version"
            ).parquet(data_folder.path)
            written = data_folder.folders_holding(f"_version={version.number}")
            version.note["partitions"] = {
                **kept,
                **{name: [*kept.get(name, ()), version.number] for name in written},
            }
        return version

    def _folder(self, name: str, version_number: int) -> Location:
        return self.versions.root / f"{DATA_FOLDER}/{name}/_version={version_number}"

    def _scan_folders(self, head: Version, folders: Iterable[Location]) -> DataFrame:
        schema = StructType.fromJson(head.note["schema"])
        partition_col = self.key[0]
        if not (paths := [folder.path for folder in folders]):
            return self.spark.createDataFrame([], schema).limit(0)
        data_folder = self.versions.root / DATA_FOLDER
        df = (
            self.spark.read.schema(schema)
            .option("basePath", data_folder.path)
            .parquet(*paths)
        )
        return select_columns(
            with_columns(
                df, **{partition_col: f"coalesce({quote(partition_col)}, '')"}
            ),
            *schema.names,
        )


def _parse_partition_value(folder_name: str) -> str:
    value = folder_name.partition("=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
