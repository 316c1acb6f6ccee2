"""Streaming inference with a fixed model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.domain import ENVELOPE_KEY, STATEMENTS
from ledgercast.functions.documents import redact_json_text
from ledgercast.model.bundle import ModelBundle
from ledgercast.model.scoring import score_quantiles
from ledgercast.operators.envelopes import select_envelope_files, resolve_layouts
from ledgercast.operators.features import (
    COMPANY_KEY,
    build_feature_panel,
    latest_per_ticker,
)
from ledgercast.operators.forecasts import QUANTILE_COLUMNS, with_forecast_bands
from ledgercast.operators.preparation import select_features
from ledgercast.operators.relational import deduplicate_by_key
from ledgercast.plans.datasets import load_snapshot_statements
from ledgercast.plans.forecasting import forecast
from ledgercast.profiles import BASIC, LEVELS, Profile
from ledgercast.runtime import materialize
from ledgercast.sources.keyed_table import KeyedTable
from ledgercast.streaming.job import StreamJob


def score_requests(requests: DataFrame, bundle: ModelBundle, folder: str) -> StreamJob:
    """Deduplicate requests by ``request_id`` and append their scores. Missing feature columns raise before startup."""
    features = select_features(requests, bundle.features, keep=["request_id", "ticker"])
    predictions = score_quantiles(
        deduplicate_by_key(features, "request_id"), bundle, LEVELS
    )
    scores = with_forecast_bands(
        predictions.select("request_id", "ticker", *QUANTILE_COLUMNS)
    ).drop("median")
    path = f"{folder}/scores"
    writer = scores.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{folder}/checkpoint"
    )
    return StreamJob(
        writer, lambda: requests.sparkSession.read.schema(scores.schema).parquet(path)
    )


def refresh_forecasts(
    files: DataFrame,
    snapshot: str,
    bundle: ModelBundle,
    folder: str,
    profile: Profile = BASIC,
) -> StreamJob:
    """Recompute a company's forecast whenever one of its files arrives. The model must not require prices.

    Ingested files are persisted because a company's statements arrive separately. Any unprefixed envelope supersedes
    all of the company's prefixed envelopes, which can also delete its forecast.
    """
    file_table = KeyedTable(
        files.sparkSession, f"{folder}/files", [*ENVELOPE_KEY, "prefixed"]
    )
    forecast_table = KeyedTable(files.sparkSession, f"{folder}/forecasts", COMPANY_KEY)

    def process_batch(batch_df: DataFrame) -> None:
        new_files = materialize(batch_df)
        file_table.upsert(new_files)
        affected_companies = new_files.select(*COMPANY_KEY).distinct()
        statements = load_snapshot_statements(
            resolve_layouts(materialize(file_table.read(only=affected_companies))),
            snapshot,
        )
        latest_features = latest_per_ticker(build_feature_panel(statements, profile))
        forecast_table.upsert(
            forecast(latest_features, bundle, profile.levels), within=affected_companies
        )

    statement_text = F.when(
        F.col("endpoint").isin(*STATEMENTS), F.expr(redact_json_text("file_text"))
    )
    changes = select_envelope_files(files, [snapshot]).withColumn(
        "file_text", statement_text
    )
    return StreamJob.upserting(changes, folder, process_batch, forecast_table.read)
