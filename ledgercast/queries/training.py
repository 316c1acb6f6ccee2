"""Queries that train, save and inspect models."""

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ledgercast.domain import PERIOD_KEY
from ledgercast.functions.names import quantile_columns
from ledgercast.functions.numeric import safe_divide
from ledgercast.ml import forecast_pipeline
from ledgercast.model.bundle import (
    ModelBundle,
    build_bundle_table,
    describe_bundles,
    build_tree_table,
)
from ledgercast.model.scoring import loss_by_round, score_quantiles
from ledgercast.operators import evaluation
from ledgercast.operators.forecasts import QUANTILE_COLUMNS
from ledgercast.operators.preparation import (
    chronological_split,
    deduplicate_requests,
    drop_incomplete_rows,
)
from ledgercast.operators.prices import forward_returns
from ledgercast.operators.relational import with_columns
from ledgercast.plans import datasets, training, tuning
from ledgercast.plans.refresh import refresh
from ledgercast.profiles import BASIC, FULL, LABEL, BoostingSettings, Profile
from ledgercast.queries.inputs import QueryInputs
from ledgercast.runtime import materialize
from ledgercast.sources.model_store import ModelStore

# Placeholder snapshot name for models fitted on the statement feed, which have no ingestion run.
FEED_SNAPSHOT = "feed"

# Returns are mostly noise, so without early stopping a few small trees generalise best.
SMALL_TREES = BoostingSettings(max_leaves=8)
SMALL_TREE_ROUNDS = 60
TREE_SIZES = (2, 4, 8)

HALF_YEAR = replace(
    BASIC,
    name="half_year",
    statement_features=(*BASIC.statement_features, "ROE"),
    horizon=126,
    levels=(0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95),
    boosting=SMALL_TREES,
)

EARLY_STOPPING_PATIENCES = (10, FULL.patience)


def _build_and_train(inputs: QueryInputs, profile: Profile) -> training.TrainingRun:
    datasets.build_dataset(
        inputs.workspace,
        inputs.latest_envelopes(),
        inputs.market,
        inputs.snapshot,
        profile,
    )
    return training.train(inputs.workspace, inputs.snapshot, profile)


def _save_and_load(store: ModelStore, bundle: ModelBundle) -> ModelBundle:
    store.save(bundle)
    return store.load(bundle.profile_name, bundle.snapshot_name)


def quantile_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the constant baseline prediction that initialises boosting, and its pinball loss, for each quantile."""
    inputs = QueryInputs(spark, data_dir)
    labels = drop_incomplete_rows(
        forward_returns(inputs.income_periods(), inputs.market)
    ).select(LABEL)
    return evaluation.quantile_baseline(materialize(labels))


def train_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the latest snapshot's basic models; return predictions for the validation set (most recent 20%)."""
    return _build_and_train(QueryInputs(spark, data_dir), BASIC).validation


def train_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and report on the latest snapshot's full models; return the validation predictions."""
    return _build_and_train(QueryInputs(spark, data_dir), FULL).validation


def early_stop_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train full models on the feed with early stopping; return validation loss and refitted model size per quantile."""
    run = training.validate_and_refit(
        QueryInputs(spark, data_dir).feed_panel(FULL), FULL, FEED_SNAPSHOT
    )
    model_sizes = describe_bundles(
        build_bundle_table(spark, [run.bundle]), build_tree_table(spark, [run.bundle])
    )
    losses = evaluation.pinball_loss(run.validation).withColumnRenamed(
        "n_rows", "validation_rows"
    )
    return model_sizes.join(losses, "quantile_pct").selectExpr(
        "quantile_pct",
        "validation_rows",
        "pinball_loss",
        "n_rows AS refit_rows",
        "n_trees - 1 AS refit_rounds",
    )


def fit_quantile_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save basic models on all labelled periods in the feed; return their unsorted in-sample predictions."""
    inputs = QueryInputs(spark, data_dir)
    dataset = materialize(drop_incomplete_rows(inputs.feed_panel(BASIC)))
    fitted_bundle = training.fit_bundle(
        dataset, BASIC, FEED_SNAPSHOT, BASIC.refit_rounds
    )
    bundle = _save_and_load(inputs.workspace.models, fitted_bundle)
    return score_quantiles(dataset, bundle, ordered=False).select(
        *PERIOD_KEY, LABEL, *QUANTILE_COLUMNS
    )


def packaged_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Spark ML pipeline (cleaning, imputation and the basic models) on the feed, then save and reload it.

    Returns the preprocessed features and sorted quantile predictions for each scoring request.
    """
    inputs = QueryInputs(spark, data_dir)
    pipeline_model = forecast_pipeline(BASIC).fit(
        materialize(drop_incomplete_rows(inputs.feed_panel(BASIC)))
    )
    pipeline_model.save(path := f"{inputs.scratch}/forecaster")
    scored = PipelineModel.load(path).transform(
        deduplicate_requests(inputs.table("scoring_requests"))
    )
    return scored.select("request_id", *BASIC.features, *QUANTILE_COLUMNS)


def tune_tree_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the out-of-sample loss of basic models with 2, 4 and 8 leaves per tree.

    Uses two validation folds from the most recent half of the feed. The best size is flagged as ``chosen``, and its
    model is refitted on all rows and saved.
    """
    inputs = QueryInputs(spark, data_dir)
    candidates = [replace(BASIC.boosting, max_leaves=n) for n in TREE_SIZES]
    result = tuning.tune(
        inputs.feed_panel(BASIC),
        BASIC,
        FEED_SNAPSHOT,
        candidates,
        SMALL_TREE_ROUNDS,
        n_folds=2,
    )
    inputs.workspace.models.save(result.bundle)
    return inputs.report_folder.write("tuning", result.scores)


def train_custom_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a custom profile (six-month horizon, seven quantiles, added ROE feature) and score every period in the feed."""
    inputs = QueryInputs(spark, data_dir)
    statements = with_columns(
        materialize(inputs.feed_statements()),
        ROE=safe_divide("netIncome", "totalShareholderEquity"),
    )
    panel = materialize(
        datasets.build_labelled_panel(statements, inputs.market, HALF_YEAR)
    )
    fitted_bundle = training.fit_bundle(
        panel, HALF_YEAR, FEED_SNAPSHOT, SMALL_TREE_ROUNDS
    )
    bundle = _save_and_load(inputs.workspace.models, fitted_bundle)
    prediction_columns = quantile_columns(bundle.quantiles)
    return score_quantiles(panel, bundle, bundle.quantiles).select(
        *PERIOD_KEY, "ROE", HALF_YEAR.label, *prediction_columns
    )


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each year with models trained on all earlier years, and report loss and interval coverage per year."""
    inputs = QueryInputs(spark, data_dir)
    profile = replace(BASIC, boosting=SMALL_TREES)
    forecasts = materialize(
        training.walk_forward(inputs.feed_panel(profile), profile, SMALL_TREE_ROUNDS)
    )
    inputs.report_folder.write(
        "pinball_loss", evaluation.pinball_loss(forecasts, ["test_year"])
    )
    inputs.report_folder.write(
        "interval_coverage", evaluation.interval_coverage(forecasts, ["test_year"])
    )
    return forecasts


def early_stopping_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping for the latest full model using its per-round loss on the feed's validation set."""
    inputs = QueryInputs(spark, data_dir)
    validation_df = chronological_split(
        drop_incomplete_rows(inputs.feed_panel(FULL))
    ).where("split = 'valid'")
    return evaluation.early_stopping(
        loss_by_round(validation_df, inputs.bundle(FULL), LABEL),
        EARLY_STOPPING_PATIENCES,
    )


def refresh_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest snapshot, build its dataset and train; return the forecasts with the dataset's row count."""
    inputs = QueryInputs(spark, data_dir)
    workspace = inputs.workspace
    snapshot = inputs.snapshot
    workspace.envelopes.import_envelopes(inputs.envelopes())
    forecasts = refresh(
        workspace,
        inputs.table("provider_attempts"),
        inputs.market,
        snapshot,
        **inputs.ticker_options,
    )
    n_rows = workspace.datasets.read(FULL.name, snapshot).count()
    return forecasts.selectExpr(
        "ticker",
        "asof_date",
        f"{n_rows}L AS dataset_rows",
        "* EXCEPT (ticker, asof_date)",
    )


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every model from the catalog tables into a model store, then reload and summarise each quantile model."""
    inputs = QueryInputs(spark, data_dir)
    store = inputs.workspace.models
    return describe_bundles(*store.catalog(store.save_catalog(*inputs.model_tables())))


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature importance by split gain for each quantile model in every saved bundle."""
    inputs = QueryInputs(spark, data_dir)
    return training.write_gain_report(inputs.report_folder, *inputs.model_tables())


def importance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved bundle's features by total gain across its quantile models."""
    return training.write_rollup_reports(
        QueryInputs(spark, data_dir).report_folder, gain_importance(spark, data_dir)
    )
