"""The envelope store: the raw folder's content as a Parquet table that ingestion can upsert into."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgercast.domain import ENVELOPE_KEY
from ledgercast.functions.documents import ERROR_KEYS, redact_json_text
from ledgercast.operators.envelopes import (
    DATED_SNAPSHOT_PATTERN,
    UNPREFIXED_PATH_SQL,
    with_envelope_metadata,
    wrap_responses,
)
from ledgercast.sources.partitioned_table import PartitionedTable
from ledgercast.sources.raw_folder import is_safe_path

_ENVELOPE_SCHEMA = "snapshot_name STRING, ticker STRING, endpoint STRING, attempt_id BIGINT, file_text STRING"
_HAS_VALID_PATH = f"regexp_count({UNPREFIXED_PATH_SQL}, '/') = 2 AND {is_safe_path(UNPREFIXED_PATH_SQL)}"


class EnvelopeStore:
    """One envelope per snapshot, ticker and endpoint, with credentials redacted.

    Envelopes are validated on write, and the result and metadata are stored alongside the text. Planning the next
    fetch therefore reads only a few small columns and needs no parsing. The table is partitioned by snapshot, so
    the cost of processing one snapshot does not depend on how many others exist.
    """

    def __init__(
        self, spark: SparkSession, root: str, error_keys: Sequence[str] = ERROR_KEYS
    ) -> None:
        self.spark, self.error_keys = spark, error_keys
        self.table = PartitionedTable(spark, root, ENVELOPE_KEY)

    def read(self, snapshots: Sequence[str] | None = None) -> DataFrame:
        """Read envelopes and their metadata for ``snapshots`` (default: all). An unwritten store returns no rows."""
        if not self.table.exists():
            return with_envelope_metadata(
                self.spark.createDataFrame([], _ENVELOPE_SCHEMA)
            )
        return self.table.read(partitions=snapshots)

    def latest_snapshot(self) -> str | None:
        """Return the highest eight-digit snapshot name, or ``None``, without reading any envelopes."""
        is_dated = re.compile(DATED_SNAPSHOT_PATTERN).fullmatch
        return max(filter(is_dated, self.table.partitions()), default=None)

    def import_envelopes(self, envelopes: DataFrame) -> None:
        """Redact and upsert envelopes from a raw folder, including corrupt ones."""
        redacted_text_expr = f"{redact_json_text('file_text')} AS file_text"
        self._upsert(
            envelopes.selectExpr(
                *ENVELOPE_KEY, "bigint(NULL) AS attempt_id", redacted_text_expr
            )
        )

    def land(self, responses: DataFrame, fetched_at: str) -> None:
        """Wrap provider responses, including failures, in envelopes and upsert them."""
        self._upsert(wrap_responses(responses, fetched_at))

    def as_files(self, snapshots: Sequence[str] | None = None) -> DataFrame:
        """Return envelopes as a table of raw files, excluding those listed by :meth:`unexportable`."""
        return (
            self.read(snapshots)
            .where(_HAS_VALID_PATH)
            .selectExpr(f"{UNPREFIXED_PATH_SQL} AS file_path", "file_text")
        )

    def unexportable(self, snapshots: Sequence[str] | None = None) -> DataFrame:
        """Return metadata for envelopes whose snapshot or ticker (e.g. ``BRK/B``) is not a valid folder name."""
        return self.read(snapshots).where(f"NOT ({_HAS_VALID_PATH})").drop("file_text")

    def _upsert(self, envelopes: DataFrame) -> None:
        self.table.upsert(with_envelope_metadata(envelopes, self.error_keys))
