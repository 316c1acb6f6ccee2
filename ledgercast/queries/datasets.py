"""Queries that build labelled datasets, preprocess them for modelling and report diagnostics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgercast.domain import IDENTIFIERS, PERIOD_KEY, QUARTERLY
from ledgercast.operators import diagnostics, preparation
from ledgercast.operators.drift import yearly_drift
from ledgercast.operators.envelopes import with_envelope_metadata
from ledgercast.operators.prices import forward_returns
from ledgercast.operators.relational import unpivot_numeric
from ledgercast.operators.requests import ticker_universe
from ledgercast.plans import datasets
from ledgercast.plans.coverage import coverage_audit
from ledgercast.profiles import BASIC, FULL, Profile
from ledgercast.queries.inputs import QueryInputs
from ledgercast.queries.statements import typed_statements
from ledgercast.runtime import materialize

REQUEST_COLUMNS = ("request_id", "ticker", "requested_at")

# Snapshot name for the point-in-time dataset, which is not tied to an ingestion run.
AS_FILED = "as-filed"

# Accruals, margin stability, efficiency and momentum.
SIGNALS = ("AccrualsTA", "netMargin_roll8_std", "assetTurnover", "mom_12m")


def _build_snapshot_dataset(
    spark: SparkSession, data_dir: str, profile: Profile, period: str
) -> DataFrame:
    inputs = QueryInputs(spark, data_dir)
    envelopes = inputs.latest_envelopes()
    return datasets.build_dataset(
        inputs.workspace, envelopes, inputs.market, inputs.snapshot, profile, period
    )


def _assemble_full_dataset(inputs: QueryInputs, **overrides) -> DataFrame:
    """Assemble the full dataset. Profile ``overrides`` let a report skip steps that cannot affect its result."""
    statements = typed_statements(inputs.spark, inputs.folder)
    return datasets.assemble_dataset(
        statements, inputs.market, replace(FULL, **overrides)
    )


def _assemble_full_labels(inputs: QueryInputs) -> DataFrame:
    return _assemble_full_dataset(
        inputs, statement_features=(), price_features=False, clipped_features=()
    )


def build_dataset_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the latest snapshot's labelled 16-feature dataset."""
    return _build_snapshot_dataset(spark, data_dir, BASIC, "quarterly")


def build_dataset_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the latest snapshot's 16-feature dataset from annual instead of quarterly reports."""
    return _build_snapshot_dataset(spark, data_dir, BASIC, "annual")


def build_dataset_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the latest snapshot's winsorized, labelled 52-feature dataset, and write its four reports."""
    return _build_snapshot_dataset(spark, data_dir, FULL, "quarterly")


def dataset_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the basic datasets of all dated snapshots, rebuild the latest one and return them all."""
    inputs = QueryInputs(spark, data_dir)
    for snapshots in (inputs.newest_snapshots(), inputs.latest):
        datasets.backfill_datasets(
            inputs.workspace,
            inputs.envelopes(snapshots),
            inputs.market,
            snapshots,
            BASIC,
        )
    return inputs.workspace.datasets.read_all(BASIC.name)


def point_in_time_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the feed's basic dataset, using only report versions filed before each as-of date."""
    inputs = QueryInputs(spark, data_dir)
    dataset = datasets.point_in_time_dataset(
        inputs.feed_versions(), inputs.market, BASIC
    )
    inputs.workspace.datasets.write(BASIC.name, AS_FILED, dataset)
    return inputs.workspace.datasets.read(BASIC.name, AS_FILED)


def labelled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the research panel: all 52 features and the forward return for every feed period, without winsorization."""
    return QueryInputs(spark, data_dir).feed_panel(FULL)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure yearly drift in the research panel's features and label, using all earlier years as the baseline."""
    return yearly_drift(
        materialize(labelled_panel(spark, data_dir)), [*FULL.features, FULL.label]
    )


def company_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, sparse or stale data per company, from the ticker list to the latest snapshot's basic dataset."""
    inputs = QueryInputs(spark, data_dir)
    universe = ticker_universe(inputs.table("ticker_lines"))
    envelopes = with_envelope_metadata(inputs.latest_envelopes())
    return coverage_audit(
        universe, envelopes, inputs.market, next(iter(inputs.latest), ""), BASIC
    )


def usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's training rows for a basic model: labelled periods of companies with income reports."""
    return preparation.drop_incomplete_rows(
        QueryInputs(spark, data_dir).feed_panel(BASIC)
    )


def usable_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed periods included in or excluded from the training set, by year and reason."""
    inputs = QueryInputs(spark, data_dir)
    return diagnostics.usable_rows_audit(inputs.feed_versions(), inputs.market)


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the research panel's 13 heavy-tailed features to their exact 0.5% and 99.5% quantiles."""
    panel = materialize(
        labelled_panel(spark, data_dir).select(*PERIOD_KEY, *FULL.clipped_features)
    )
    return preparation.winsorize(panel, FULL.clipped_features)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the feed's basic features with exact medians, and save the medians for scoring."""
    inputs = QueryInputs(spark, data_dir)
    panel = materialize(inputs.feed_features(BASIC).drop("asof_date"))
    medians = preparation.fit_medians(panel, BASIC.features)
    inputs.report_folder.write(
        "fill_values", preparation.build_fill_value_table(spark, medians)
    )
    return preparation.fill_missing(panel, medians)


def sanitize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manually entered scoring requests into one row per request and numeric column. Invalid values become null."""
    requests = QueryInputs(spark, data_dir).table("scoring_requests")
    numeric_cols = preparation.find_numeric_columns(
        requests, [name for name in requests.columns if name not in REQUEST_COLUMNS]
    )
    sanitized_df = preparation.sanitize(
        preparation.deduplicate_requests(requests), numeric_cols
    )
    return unpivot_numeric(
        sanitized_df, ["request_id"], numeric_cols, "column_name", "clean_value"
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align deduplicated scoring requests with the basic model's feature names and column order."""
    requests = preparation.deduplicate_requests(
        QueryInputs(spark, data_dir).table("scoring_requests")
    )
    return preparation.select_features(requests, BASIC.features, keep=["request_id"])


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled income reports chronologically: the first 80% for training and the rest for validation."""
    inputs = QueryInputs(spark, data_dir)
    labelled_df = preparation.drop_incomplete_rows(
        forward_returns(inputs.income_periods(), inputs.market)
    )
    return preparation.chronological_split(labelled_df.select(*IDENTIFIERS))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and date range of the full dataset."""
    inputs = QueryInputs(spark, data_dir)
    summary = diagnostics.dataset_summary(_assemble_full_labels(inputs), QUARTERLY.name)
    return inputs.report_folder.write("dataset_summary", summary)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary statistics and tail frequencies of the twelve-month returns in the full dataset."""
    inputs = QueryInputs(spark, data_dir)
    distribution = diagnostics.label_distribution(
        materialize(_assemble_full_labels(inputs))
    )
    return inputs.report_folder.write("label_distribution", distribution)


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 20 features with the highest missing rates in the full dataset."""
    inputs = QueryInputs(spark, data_dir)
    rates = diagnostics.missing_rates(
        _assemble_full_dataset(inputs, clipped_features=())
    )
    return inputs.report_folder.write("missing_rates", rates)


def spearman_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the full dataset's top 15 features by absolute Spearman correlation with the forward return."""
    inputs = QueryInputs(spark, data_dir)
    return inputs.report_folder.write(
        "spearman_screen", diagnostics.spearman_screen(_assemble_full_dataset(inputs))
    )


def signal_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forward returns by quintile for four classic signals."""
    return diagnostics.signal_quintile_returns(labelled_panel(spark, data_dir), SIGNALS)


def approx_preparation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate winsorization bounds and imputation medians for all 52 features in one scan."""
    return preparation.approx_preparation_stats(
        labelled_panel(spark, data_dir), FULL.features
    )


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly company counts and return quantiles for the labelled income reports."""
    inputs = QueryInputs(spark, data_dir)
    return diagnostics.approx_yearly_profile(
        forward_returns(inputs.income_periods(), inputs.market)
    )


def approx_spearman_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's Spearman correlation with the forward return without sorting the panel."""
    labelled_df = materialize(
        preparation.drop_incomplete_rows(labelled_panel(spark, data_dir))
    )
    return diagnostics.approx_spearman_correlations(labelled_df)
