"""Merge-on-read upserts on plain Parquet: writes append changes, and reads deduplicate by key."""

from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgercast.errors import MissingInputError
from ledgercast.operators.relational import with_columns, latest_by, select_columns
from ledgercast.runtime import broadcast_if_small, fits_broadcast_limit
from ledgercast.sources.versions import Version, VersionedFolder

# Compact once this many change sets accumulate, to keep reads cheap. The base is also rewritten only if their total
# size is at least REWRITE_SHARE of the base size.
MAX_CHANGE_SETS = 32
REWRITE_SHARE = 0.25

# Lookups of up to this many values use predicate pushdown; larger ones use a semi join.
MAX_PUSHED_VALUES = 1_000


class KeyedTable:
    """A table with one row per ``key``. Upsert cost scales with the size of the changes, not of the table.

    By default, the last write wins. With ``precedence``, the row with the highest values in those columns is kept
    regardless of write order, so upserts are idempotent and can be reordered. Each commit lists the versions it
    depends on in ``builds_on``, starting with the base; all other versions are superseded.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.key = list(key)
        self.precedence = list(precedence)
        self.versions = VersionedFolder(spark, root)

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        self._write(with_columns(df, _withdrawn="false"), builds_on=[])

    def upsert(self, df: DataFrame, within: DataFrame | None = None) -> None:
        """Insert or replace the rows in ``df``, which must have unique keys.

        If ``within`` is given, only its keys are affected, and those missing from ``df`` are deleted with tombstones.
        """
        changes = with_columns(df, _withdrawn="false")
        if within is not None:
            scoped_df = select_columns(
                within.select(*self.key).join(changes, self.key, "left"),
                *changes.columns,
            )
            changes = with_columns(scoped_df, _withdrawn="_withdrawn IS NULL")
        self._append(changes)

    def upsert_and_read_back(self, df: DataFrame) -> DataFrame:
        """Upsert ``df`` and read it back from the new files to avoid recomputation."""
        previous = self.versions.latest()
        self.upsert(df)
        # The upsert may have triggered a compaction, so its version is not necessarily the latest.
        *_, upserted = takewhile(
            lambda v: previous is None or v.number > previous.number,
            self.versions.history(),
        )
        return select_columns(self._scan(upserted, [upserted.number]), *df.columns)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the values in ``only``, a DataFrame of one key column."""
        head = self._head()
        base, *change_sets = _parts(head)
        return self._current(
            self._scan(head, [base]),
            self._scan(head, change_sets) if change_sets else None,
            only,
        )

    def _head(self) -> Version:
        if (head := self.versions.latest()) is None:
            raise MissingInputError(
                f"no table has been written to {self.versions.root.path}"
            )
        return head

    def _append(self, changes: DataFrame) -> None:
        previous = self.versions.latest()
        head = self._write(changes, builds_on=_parts(previous) if previous else [])
        if len(_parts(head)) > MAX_CHANGE_SETS:
            self._compact(head)

    def _current(
        self, base: DataFrame, changes: DataFrame | None, only: DataFrame | None
    ) -> DataFrame:
        filter_keys = (lambda df: df) if only is None else _make_semi_join_filter(only)
        current_df = (
            filter_keys(base)
            if changes is None
            else self._merged(filter_keys(base), filter_keys(changes))
        )
        return current_df.where("NOT _withdrawn").drop("_version", "_withdrawn")

    def _merged(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge ``changes`` into ``base``.

        If the changed keys can be broadcast, only their rows are deduplicated and the base is not shuffled.
        """
        changed_keys = changes.select(*self.key)
        if not fits_broadcast_limit(changed_keys, changed_keys.count()):
            return self._winners(base.unionByName(changes))
        if self.precedence:
            changes = changes.unionByName(
                base.join(F.broadcast(changed_keys), self.key, "left_semi")
            )
        return self._winners(changes).unionByName(
            base.join(F.broadcast(changed_keys), self.key, "left_anti")
        )

    def _compact(self, head: Version) -> None:
        base, *change_sets = _parts(head)
        base_size, *change_sizes = (
            self.versions.location(number).size() for number in _parts(head)
        )
        if sum(change_sizes) >= REWRITE_SHARE * base_size:
            # Sort by key so that lookups can skip most files using min/max statistics.
            self.replace(self.read().orderBy(*self.key))
        else:
            self._write(self._winners(self._scan(head, change_sets)), builds_on=[base])

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_by(df, self.key, [*self.precedence, "_version"])

    def _scan(self, head: Version, version_numbers: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(head.note["schema"]))
        return reader.parquet(
            *(self.versions.location(number).path for number in version_numbers)
        )

    def _write(self, df: DataFrame, builds_on: list[int]) -> Version:
        schema = with_columns(df, _version="0").schema
        with self.versions.new_version(
            builds_on=builds_on, schema=schema.jsonValue()
        ) as version:
            with_columns(df, _version=str(version.number)).write.parquet(version.path)
        return version


def _parts(head: Version) -> list[int]:
    return [*head.note["builds_on"], head.number]


def _make_semi_join_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    [column] = keys_df.columns
    values = [
        value
        for (value,) in keys_df.distinct().orderBy(column).take(MAX_PUSHED_VALUES + 1)
    ]
    if len(values) <= MAX_PUSHED_VALUES:
        predicate = F.col(column).isin(values)
        return lambda df: df.where(predicate)
    distinct_keys = broadcast_if_small(keys_df.distinct(), keys_df.distinct().count())
    return lambda df: select_columns(
        df.join(distinct_keys, column, "left_semi"), *df.columns
    )
