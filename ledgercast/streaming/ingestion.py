"""Streaming jobs that consume provider attempts."""

from pyspark.sql import DataFrame

from ledgercast.operators.requests import provider_fallback, provider_health
from ledgercast.plans.ingestion import fetch_stamp
from ledgercast.sources.envelope_store import EnvelopeStore
from ledgercast.sources.keyed_table import KeyedTable
from ledgercast.streaming.job import StreamJob


def land_envelopes(
    attempts: DataFrame, folder: str, store: EnvelopeStore | None = None
) -> StreamJob:
    """Upsert each request's envelope as retries and fallbacks arrive. ``store`` defaults to one under ``folder``.

    The streaming state holds each provider's latest attempt per request, so the selected provider can change or revert.
    """
    store = store or EnvelopeStore(attempts.sparkSession, f"{folder}/envelopes")
    responses = provider_fallback(attempts, store.error_keys)
    return StreamJob.upserting(
        responses,
        folder,
        lambda batch_df: store.land(batch_df, fetch_stamp()),
        store.read,
    )


def watch_provider_health(attempts: DataFrame, folder: str) -> StreamJob:
    """Maintain hourly counts of request outcomes per provider. Redelivered attempts are counted once."""
    table = KeyedTable(
        attempts.sparkSession, f"{folder}/health", ["provider", "hour_start"]
    )
    return StreamJob.upserting(
        provider_health(attempts), folder, table.upsert, table.read
    )
