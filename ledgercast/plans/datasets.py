"""Build labelled datasets from snapshot envelopes and downloaded prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.domain import PERIOD_END, PERIOD_KEY, STATEMENTS, period_named
from ledgercast.errors import MissingInputError
from ledgercast.operators import diagnostics
from ledgercast.operators.features import COMPANY_KEY, build_feature_panel
from ledgercast.operators.preparation import drop_incomplete_rows, winsorize
from ledgercast.operators.prices import Market, forward_returns, with_market_columns
from ledgercast.operators.reports import unnest_reports
from ledgercast.operators.statements import (
    estimate_history_partitions,
    merge_statements,
    get_point_in_time_reports,
)
from ledgercast.profiles import MOMENTUM_SPANS, VOLATILITY_SPANS, Profile
from ledgercast.runtime import run_concurrently, materialize
from ledgercast.sources.csv_files import ReportFolder
from ledgercast.sources.workspace import Workspace


def load_snapshot_statements(
    envelopes: DataFrame, snapshot: str, period: str = "quarterly"
) -> DataFrame:
    """Return one typed row per company and period, using only the given snapshot's envelopes."""
    return merge_statements(
        unnest_reports(envelopes.where(F.col("snapshot_name") == snapshot), [period])
    )


def build_labelled_panel(
    statements: DataFrame,
    market: Market,
    profile: Profile,
    company_key: Sequence[str] = COMPANY_KEY,
) -> DataFrame:
    """Compute the profile's features and label for every period, without winsorizing, imputing or dropping rows."""
    spans = (MOMENTUM_SPANS, VOLATILITY_SPANS) if profile.price_features else ()
    return with_market_columns(
        build_feature_panel(statements, profile, company_key),
        market,
        *spans,
        horizons=[profile.horizon],
    )


def assemble_dataset(
    statements: DataFrame,
    market: Market,
    profile: Profile,
    company_key: Sequence[str] = COMPANY_KEY,
) -> DataFrame:
    """Return the training rows. Winsorization bounds are fitted on all periods, before unlabelled rows are dropped."""
    panel = build_labelled_panel(materialize(statements), market, profile, company_key)
    if profile.clipped_features:
        panel = winsorize(materialize(panel), profile.clipped_features)
    return drop_incomplete_rows(panel, [profile.label])


def point_in_time_dataset(
    versions: DataFrame, market: Market, profile: Profile
) -> DataFrame:
    """Compute each income period's statement features as of its ``asof_date``, and the forward return from that date.

    Restatements and late filings never change a row; ``filed_later`` flags rows whose own period has any.
    """
    company_key = (*COMPANY_KEY, "seen_from")
    num_partitions = estimate_history_partitions(versions)
    asof_reports = get_point_in_time_reports(versions, profile.lag_days, num_partitions)
    panel = build_feature_panel(
        merge_statements(asof_reports, company_key, num_partitions),
        profile,
        company_key,
    )
    asof_features = panel.where(f"{PERIOD_END} = seen_from.period_end").select(
        *PERIOD_KEY,
        "seen_from.asof_date",
        "seen_from.filed_later",
        *profile.statement_features,
    )
    return forward_returns(materialize(asof_features), market, [profile.horizon])


def build_dataset(
    workspace: Workspace,
    envelopes: DataFrame,
    market: Market,
    snapshot: str,
    profile: Profile,
    period: str = "quarterly",
) -> DataFrame:
    """Build, write and read back one snapshot's dataset. Also write its reports if the profile enables them."""
    period = period_named(period).name
    statement_files = envelopes.where(
        (F.col("snapshot_name") == snapshot) & F.col("endpoint").isin(*STATEMENTS)
    )
    if statement_files.isEmpty():
        raise MissingInputError(
            f"no ticker has a statement file in snapshot {snapshot}"
        )
    _require_prices(market)

    dataset = assemble_dataset(
        load_snapshot_statements(envelopes, snapshot, period), market, profile
    )
    workspace.datasets.write(profile.name, snapshot, dataset)
    stored_dataset = workspace.datasets.read(profile.name, snapshot)
    if profile.full_reports:
        write_dataset_reports(
            workspace.reports(profile.name, snapshot), stored_dataset, profile, period
        )
    return stored_dataset


def backfill_datasets(
    workspace: Workspace,
    envelopes: DataFrame,
    market: Market,
    snapshots: Sequence[str],
    profile: Profile,
    period: str = "quarterly",
) -> None:
    """Build and write datasets for multiple snapshots, each from its own envelopes.

    All snapshots share one job and one price scan, unless the profile needs per-snapshot winsorization or reports.
    """
    if profile.clipped_features or profile.full_reports:
        for snapshot in snapshots:
            build_dataset(workspace, envelopes, market, snapshot, profile, period)
        return
    _require_prices(market)
    company_key = ("snapshot_name", *COMPANY_KEY)
    reports = unnest_reports(
        envelopes.where(F.col("snapshot_name").isin(*snapshots)), [period]
    )
    datasets = assemble_dataset(
        merge_statements(reports, company_key), market, profile, company_key
    )
    workspace.datasets.write_many(profile.name, snapshots, datasets)


def write_dataset_reports(
    report_folder: ReportFolder, dataset: DataFrame, profile: Profile, period: str
) -> None:
    """Write the four diagnostic reports used to check a dataset before training."""
    run_concurrently(
        dataset.sparkSession,
        lambda: report_folder.write(
            "dataset_summary",
            diagnostics.dataset_summary(dataset, period, profile.horizon),
        ),
        lambda: report_folder.write(
            "label_distribution", diagnostics.label_distribution(dataset, profile.label)
        ),
        lambda: report_folder.write(
            "missing_rates", diagnostics.missing_rates(dataset, profile.label)
        ),
        lambda: report_folder.write(
            "spearman_screen", diagnostics.spearman_screen(dataset, profile.label)
        ),
    )


def _require_prices(market: Market) -> None:
    if not market.calendar:
        raise MissingInputError("there are no prices to label the reports with")
