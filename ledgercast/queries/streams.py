"""Queries that replay a stored table through a streaming job in micro-batches and return the final sink table."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.domain import ENVELOPE_KEY, REPORT_KEY
from ledgercast.functions.documents import redact_url
from ledgercast.operators.relational import with_columns
from ledgercast.operators.reports import unpivot_measures
from ledgercast.profiles import BASIC
from ledgercast.queries.inputs import QueryInputs
from ledgercast.sources.filesystem import Location
from ledgercast.sources.tables import table_path
from ledgercast.streaming import forecasts, ingestion, prices, statements
from ledgercast.streaming.job import REPLAY_BATCHES, replay, replay_files


def _replay_input_table(inputs: QueryInputs, name: str) -> DataFrame:
    table = inputs.table(name)
    path = table_path(inputs.folder, name)
    if Location(inputs.spark, path).count("*.parquet") >= REPLAY_BATCHES:
        return replay_files(inputs.spark, path, table.schema)
    if "request_url" in table.columns:
        # Redact credentials because this replay writes a copy of the table.
        table = with_columns(table, request_url=redact_url("request_url"))
    return replay(table, f"{inputs.scratch}/arrivals")


def stream_land_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all provider responses into the envelope store and return its contents."""
    inputs = QueryInputs(spark, data_dir)
    envelopes = ingestion.land_envelopes(
        _replay_input_table(inputs, "provider_attempts"), inputs.scratch
    ).catch_up()
    return envelopes.selectExpr(
        *ENVELOPE_KEY,
        "provider",
        "attempt_id",
        "status_code",
        "is_valid AS is_ok",
        "request_url",
    )


def stream_provider_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, blocked, throttled and failed requests per provider and hour."""
    inputs = QueryInputs(spark, data_dir)
    return ingestion.watch_provider_health(
        _replay_input_table(inputs, "provider_attempts"), inputs.scratch
    ).catch_up()


def stream_statement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert quarterly reports from all raw files and return the latest amounts with their source snapshot."""
    inputs = QueryInputs(spark, data_dir)
    reports = statements.upsert_statements(
        _replay_input_table(inputs, "raw_files"), inputs.scratch
    ).catch_up()
    unpivoted = unpivot_measures(reports, [*REPORT_KEY, "snapshot_name"])
    return unpivoted.select(*REPORT_KEY, "measure", "amount", "snapshot_name")


def stream_latest_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all income reports and restatements and return each company's latest margin and growth rates."""
    inputs = QueryInputs(spark, data_dir)
    return statements.track_latest_growth(
        _replay_input_table(inputs, "income_reports"), inputs.scratch
    ).catch_up()


def stream_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all price downloads, including overlaps and corrections, and return the latest price per company and day."""
    inputs = QueryInputs(spark, data_dir)
    latest_prices = prices.upsert_prices(
        _replay_input_table(inputs, "price_downloads"), inputs.scratch
    ).catch_up()
    return latest_prices.select("ticker", "trade_date", "adj_close", "download_id")


def stream_label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label income reports as soon as the required prices arrive, and update the labels when prices are revised."""
    inputs = QueryInputs(spark, data_dir)
    return prices.update_matured_labels(
        _replay_input_table(inputs, "price_downloads"),
        inputs.income_periods(),
        inputs.scratch,
    ).catch_up()


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed analyst requests with the latest basic model, returning one row per request."""
    inputs = QueryInputs(spark, data_dir)
    requests = _replay_input_table(inputs, "scoring_requests")
    return forecasts.score_requests(
        requests, inputs.bundle(BASIC), inputs.scratch
    ).catch_up()


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each company's basic forecast for the latest snapshot whenever one of its files arrives."""
    inputs = QueryInputs(spark, data_dir)
    files = _replay_input_table(inputs, "raw_files")
    bundle = inputs.bundle(BASIC, inputs.snapshot)
    return forecasts.refresh_forecasts(
        files, inputs.snapshot, bundle, inputs.scratch
    ).catch_up()
