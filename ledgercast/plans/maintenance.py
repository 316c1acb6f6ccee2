"""Incremental updates of stored tables. Every update is idempotent."""

from pyspark.sql import DataFrame

from ledgercast.domain import PERIOD_KEY, STATEMENT_MEASURES
from ledgercast.operators.features import build_feature_panel
from ledgercast.operators.relational import with_columns
from ledgercast.operators.reports import get_latest_reports
from ledgercast.operators.statements import find_changed_reports, merge_statements
from ledgercast.profiles import Profile
from ledgercast.sources.keyed_table import KeyedTable


def load_statement_table(table: KeyedTable, reports: DataFrame, endpoint: str) -> None:
    """Initialize the table for one statement type, keyed by ticker and period end."""
    endpoint_reports = reports.where(f"endpoint = '{endpoint}'")
    table.replace(
        endpoint_reports.selectExpr(
            *PERIOD_KEY, "'kept' AS last_action", *STATEMENT_MEASURES[endpoint]
        )
    )


def merge_into_statement_table(
    table: KeyedTable, reports: DataFrame, endpoint: str
) -> None:
    """Upsert new and changed periods, replacing entire rows. Unchanged rows keep their ``last_action``."""
    endpoint_reports = reports.where(f"endpoint = '{endpoint}'")
    table.upsert(
        find_changed_reports(
            table.read(), endpoint_reports, STATEMENT_MEASURES[endpoint]
        )
    )


def build_feature_table(
    table: KeyedTable, versions: DataFrame, profile: Profile
) -> None:
    """Initialize a feature table from all report versions filed so far."""
    table.replace(_compute_features(versions, profile, refreshed=False))


def refresh_feature_table(
    table: KeyedTable, versions: DataFrame, new_versions: DataFrame, profile: Profile
) -> None:
    """Recompute features for the companies in ``new_versions`` and mark their rows ``refreshed``.

    A restatement affects the trends of all later periods, so each company's full history is read from ``versions``.
    """
    affected_versions = versions.join(
        new_versions.select("ticker").distinct(), "ticker", "left_semi"
    )
    table.upsert(_compute_features(affected_versions, profile, refreshed=True))


def _compute_features(
    versions: DataFrame, profile: Profile, refreshed: bool
) -> DataFrame:
    return with_columns(
        build_feature_panel(merge_statements(get_latest_reports(versions)), profile),
        refreshed=str(refreshed),
    )
