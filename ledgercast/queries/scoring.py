"""Queries that score data with saved models and explain the forecasts."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.domain import PERIOD_KEY
from ledgercast.model import explain, scoring
from ledgercast.model.bundle import ModelBundle
from ledgercast.operators.envelopes import select_envelope_files, newest_snapshots
from ledgercast.operators.forecasts import QUANTILE_COLUMNS, with_uncertainty_flags
from ledgercast.operators.preparation import deduplicate_requests
from ledgercast.plans import forecasting
from ledgercast.profiles import BASIC, FULL, LEVELS, Profile
from ledgercast.queries.inputs import QueryInputs
from ledgercast.runtime import run_concurrently

REVISION_SCHEMA = """ticker STRING, status STRING, old_asof_date DATE, new_asof_date DATE, old_median DOUBLE,
    new_median DOUBLE, data_effect DOUBLE, model_effect DOUBLE"""


def predict_latest_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict 12-month return quantiles from each company's latest statements using the snapshot's basic model."""
    inputs = QueryInputs(spark, data_dir)
    bundle = inputs.bundle(BASIC, inputs.snapshot)
    return forecasting.predict_latest(
        inputs.latest_envelopes(), inputs.snapshot, BASIC, bundle
    )


def predict_latest_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each company's statement and price features with the snapshot's full model and publish the result as CSV."""
    inputs = QueryInputs(spark, data_dir)
    forecasts = forecasting.forecast(
        *_load_full_features_and_model(inputs), FULL.levels
    )
    return forecasting.publish_forecasts(inputs.report_folder, forecasts)


def predict_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the same feature rows with both profiles and union the forecasts, tagged with ``profile_name``."""
    inputs = QueryInputs(spark, data_dir)
    snapshot = inputs.snapshot
    envelopes = inputs.latest_envelopes()
    features_df = forecasting.latest_features(
        envelopes, snapshot, FULL, prices=inputs.open_market
    )

    def score_profile(profile: Profile) -> DataFrame:
        scored = forecasting.forecast(
            features_df, inputs.bundle(profile, snapshot), profile.levels
        )
        return scored.selectExpr(f"'{profile.name}' AS profile_name", "*")

    return score_profile(BASIC).unionByName(score_profile(FULL))


def forecast_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the latest basic forecasts as narrow, normal or wide by their relative interval width."""
    forecasts = predict_latest_basic(spark, data_dir).select(
        "ticker", "asof_date", *QUANTILE_COLUMNS, "p90_width"
    )
    return with_uncertainty_flags(forecasts, {"uncertainty": "p90_width"})


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the change in each median forecast into data and model effects.

    Compares the latest two snapshots with a basic model. Returns an empty DataFrame if there are fewer than two.
    """
    inputs = QueryInputs(spark, data_dir)
    bundles, trees = inputs.model_tables()
    basic_bundles = bundles.where(bundles.profile_name == BASIC.name)
    bundles_with_median = basic_bundles.join(
        trees.where("quantile_pct = 50"), "model_id", "semi"
    )
    ingested_snapshots = (
        select_envelope_files(inputs.table("raw_files"))
        .select("snapshot_name")
        .distinct()
    )
    snapshots = newest_snapshots(
        ingested_snapshots.join(bundles_with_median, "snapshot_name", "semi"), 2
    )
    if len(snapshots) < 2:
        return spark.createDataFrame([], REVISION_SCHEMA)
    new_bundle, old_bundle = (inputs.bundle(BASIC, snapshot) for snapshot in snapshots)
    return forecasting.revisions(
        inputs.envelopes(snapshots), BASIC, old_bundle, new_bundle
    )


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six features by absolute contribution to each company's latest basic median forecast."""
    inputs = QueryInputs(spark, data_dir)
    features_df = forecasting.latest_features(
        inputs.latest_envelopes(), inputs.snapshot, BASIC
    )
    return explain.top_drivers(
        explain.feature_contributions(
            features_df, inputs.bundle(BASIC, inputs.snapshot), ["ticker"]
        )
    )


def scenario_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each company's latest full forecast under each stored scenario's feature overrides."""
    inputs = QueryInputs(spark, data_dir)
    return scoring.score_scenarios(
        *_load_full_features_and_model(inputs), inputs.table("scenarios"), LEVELS
    )


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sorted quantiles from analyst estimates using the latest basic model. Invalid values are imputed."""
    inputs = QueryInputs(spark, data_dir)
    requests = deduplicate_requests(inputs.table("scoring_requests"))
    return scoring.score_quantiles(requests, inputs.bundle(BASIC), LEVELS).select(
        "request_id", "ticker", *QUANTILE_COLUMNS
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every period in the feed with every saved model so that profiles and snapshots can be compared."""
    inputs = QueryInputs(spark, data_dir)
    return scoring.score_with_catalog(
        inputs.feed_panel(FULL), *inputs.model_tables(), PERIOD_KEY
    )


def feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to the latest basic model's median forecast for every period in the feed."""
    inputs = QueryInputs(spark, data_dir)
    return explain.feature_contributions(
        inputs.feed_features(BASIC), inputs.bundle(BASIC), PERIOD_KEY
    )


def _load_full_features_and_model(inputs: QueryInputs) -> tuple[DataFrame, ModelBundle]:
    """Build each company's latest full-profile features and load the snapshot's full model concurrently."""
    snapshot = inputs.snapshot
    bundle, features_df = run_concurrently(
        inputs.spark,
        lambda: inputs.bundle(FULL, snapshot),
        lambda: forecasting.latest_features(
            inputs.latest_envelopes(), snapshot, FULL, prices=inputs.open_market
        ),
    )
    return features_df, bundle
