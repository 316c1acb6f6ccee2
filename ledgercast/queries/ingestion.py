"""Queries on tickers, provider attempts and the raw envelopes."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.domain import ENVELOPE_KEY
from ledgercast.operators import envelopes, overview, requests
from ledgercast.plans import consolidation, ingestion
from ledgercast.queries.inputs import QueryInputs
from ledgercast.runtime import materialize
from ledgercast.sources.raw_folder import (
    is_safe_path,
    read_raw_folder,
    write_raw_folder,
)
from ledgercast.sources.ticker_file import load_tickers

ENVELOPE_METADATA = (
    "readable",
    "provider",
    "request_url",
    "status_code",
    "fetched_at",
    "response_kind",
)


def _load_ticker_universe(inputs: QueryInputs) -> DataFrame:
    return requests.ticker_universe(inputs.table("ticker_lines"))


def _round_trip_raw_folder(inputs: QueryInputs, files_df: DataFrame) -> DataFrame:
    """Write ``files_df`` to a scratch directory tree, then read back its envelopes with their metadata."""
    raw_dir = f"{inputs.scratch}/raw"
    write_raw_folder(
        files_df.where(f"endswith(file_path, '.json') AND {is_safe_path('file_path')}"),
        raw_dir,
    )
    envelopes_df = envelopes.with_envelope_metadata(
        envelopes.select_envelope_files(read_raw_folder(inputs.spark, raw_dir))
    )
    return envelopes.resolve_layouts(materialize(envelopes_df.drop("file_text")))


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized, deduplicated tickers from the ticker file and those passed directly."""
    return load_tickers(spark, **QueryInputs(spark, data_dir).ticker_options)


def request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every request an ingestion run needs, with its route for each of the two providers."""
    return requests.request_manifest(
        _load_ticker_universe(QueryInputs(spark, data_dir))
    )


def scan_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata of every envelope in a raw folder. Corrupt files are flagged as unreadable."""
    inputs = QueryInputs(spark, data_dir)
    return _round_trip_raw_folder(inputs, inputs.table("raw_files")).select(
        *ENVELOPE_KEY, *ENVELOPE_METADATA
    )


def write_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the selected response for each attempted request, export the store as JSON and validate each file.

    An envelope whose key is not a valid path, such as ticker ``BRK/B``, is listed as stored but not ``exported``.
    """
    inputs = QueryInputs(spark, data_dir)
    store = inputs.workspace.envelopes
    store.land(
        requests.provider_fallback(inputs.table("provider_attempts")),
        ingestion.fetch_stamp(),
    )
    output_cols = (*ENVELOPE_KEY, "provider", "status_code", "request_url", "is_valid")
    exported_df = _round_trip_raw_folder(inputs, store.as_files()).selectExpr(
        *output_cols, "true AS exported"
    )
    return exported_df.union(store.unexportable().selectExpr(*output_cols, "false"))


def consolidate_raw_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw files for sharing, in one layout with API keys redacted, and return each file's outcome."""
    inputs = QueryInputs(spark, data_dir)
    return consolidation.consolidate(
        inputs.table("raw_files"), f"{inputs.scratch}/consolidated"
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default snapshot for jobs: the one with the highest eight-digit name, if any."""
    return envelopes.list_dated_snapshots(
        envelopes.select_envelope_files(QueryInputs(spark, data_dir).table("raw_files"))
    ).limit(1)


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshots in the raw folder with their ticker and envelope counts, and flag the latest."""
    inputs = QueryInputs(spark, data_dir)
    return envelopes.snapshot_catalog(
        envelopes.with_envelope_metadata(inputs.envelopes()), *inputs.latest
    )


def list_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickers in each snapshot and flag those that have statement files to model."""
    return envelopes.list_tickers(QueryInputs(spark, data_dir).envelopes())


def envelope_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored envelope is valid or must be refetched."""
    envelopes_df = envelopes.with_envelope_metadata(
        QueryInputs(spark, data_dir).envelopes()
    )
    return envelopes_df.select(*ENVELOPE_KEY, "status_ok", "has_content", "is_valid")


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests still to fetch: those with no valid envelope in the latest snapshot."""
    inputs = QueryInputs(spark, data_dir)
    manifest_df = ingestion.snapshot_requests(
        _load_ticker_universe(inputs), inputs.snapshot
    )
    pending_df = requests.pending_requests(
        manifest_df, envelopes.with_envelope_metadata(inputs.latest_envelopes())
    )
    return pending_df.select(*ENVELOPE_KEY, "reason", "fmp_route", "av_function")


def provider_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the primary or fallback provider's response is selected for each request after all retries."""
    responses_df = requests.provider_fallback(
        QueryInputs(spark, data_dir).table("provider_attempts")
    )
    return responses_df.drop("request_url", "response")


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the successful, skipped and failed requests per ingestion run, and flag runs where all requests failed."""
    inputs = QueryInputs(spark, data_dir)
    stored_df = envelopes.with_envelope_metadata(inputs.envelopes())
    return requests.audit_runs(
        _load_ticker_universe(inputs), stored_df, inputs.table("provider_attempts")
    )


def ingest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest snapshot into a store seeded from the raw folder and return each request's outcome."""
    inputs = QueryInputs(spark, data_dir)
    inputs.workspace.envelopes.import_envelopes(inputs.envelopes())
    attempts_df = inputs.table("provider_attempts")
    return ingestion.ingest(
        inputs.workspace, attempts_df, inputs.snapshot, **inputs.ticker_options
    ).outcomes


def ingest_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the envelope of every attempted request, valid or not, and return the store's contents."""
    inputs = QueryInputs(spark, data_dir)
    store = inputs.workspace.envelopes
    store.import_envelopes(inputs.envelopes())
    ingestion.ingest_attempted(
        inputs.workspace, inputs.table("provider_attempts"), overwrite=True
    )
    return store.read().selectExpr(
        *ENVELOPE_KEY,
        "attempt_id IS NOT NULL AS rewritten",
        "provider",
        "status_code",
        "request_url",
        "is_valid",
    )


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop a run after its first commit, restart it and return the latest snapshot's envelopes."""
    inputs = QueryInputs(spark, data_dir)
    workspace = inputs.workspace
    snapshot = inputs.snapshot
    attempts_df = inputs.table("provider_attempts")
    workspace.envelopes.import_envelopes(inputs.envelopes())
    tickers_df = load_tickers(spark, **inputs.ticker_options)
    next(
        ingestion.plan_ingestion(workspace, attempts_df, snapshot, tickers_df).commits()
    )
    ingestion.ingest(workspace, attempts_df, snapshot, **inputs.ticker_options)
    return workspace.envelopes.read([snapshot]).select(
        *ENVELOPE_KEY, "provider", "status_code", "is_valid"
    )


def overview_first_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's overview fields in the latest snapshot, from the first endpoint that has an overview."""
    return overview.explode_overview_fields(
        QueryInputs(spark, data_dir).latest_envelopes()
    )


def overview_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market cap, P/E ratio, EV/EBITDA and beta for each company in the latest snapshot."""
    return overview.overview_metrics(QueryInputs(spark, data_dir).latest_envelopes())
