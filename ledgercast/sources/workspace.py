"""The shared output folder through which jobs pass their results to downstream jobs."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgercast.functions.documents import ERROR_KEYS
from ledgercast.runtime import prepare_session
from ledgercast.sources.csv_files import ReportFolder, StatementExport
from ledgercast.sources.dataset_store import DatasetStore
from ledgercast.sources.envelope_store import EnvelopeStore
from ledgercast.sources.filesystem import format_partition_folder
from ledgercast.sources.model_store import ModelStore
from ledgercast.sources.versions import VersionedFolder


class Workspace:
    """The stores under one root folder. ``error_keys`` identify provider responses that ingestion treats as errors."""

    def __init__(
        self, spark: SparkSession, root: str, error_keys: Sequence[str] = ERROR_KEYS
    ) -> None:
        self.spark = prepare_session(spark)
        self.root = str(root).rstrip("/")
        self.envelopes = EnvelopeStore(spark, f"{self.root}/envelopes", error_keys)
        self.datasets = DatasetStore(spark, f"{self.root}/datasets")
        self.models = ModelStore(spark, f"{self.root}/models")

    def reports(self, profile: str, snapshot: str) -> ReportFolder:
        """Return the folder of CSV reports and forecasts for a profile and snapshot."""
        return ReportFolder(
            self.spark, f"{self.root}/reports/{_run_folder(profile, snapshot)}"
        )

    def exports(self, snapshot: str, period: str = "quarterly") -> StatementExport:
        """Return the per-company statement export for a snapshot."""
        return StatementExport(self.spark, f"{self.root}/exports", snapshot, period)

    def progress(self, profile: str, snapshot: str) -> VersionedFolder:
        """Return the folder that tracks the completed stages of a refresh."""
        return VersionedFolder(
            self.spark, f"{self.root}/progress/{_run_folder(profile, snapshot)}"
        )


def _run_folder(profile: str, snapshot: str) -> str:
    return f"{format_partition_folder('profile', profile)}/{format_partition_folder('snapshot', snapshot)}"
