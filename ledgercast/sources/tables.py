"""Schemas and readers for the input tables, stored in a folder with one Parquet file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.domain import (
    BALANCE_SHEET,
    CASH_FLOW,
    INCOME_STATEMENT,
    STATEMENT_MEASURES,
)
from ledgercast.functions.names import snake_case
from ledgercast.model.bundle import BUNDLE_SCHEMA, TREE_SCHEMA

FEED_TABLES = {
    INCOME_STATEMENT: "income_reports",
    BALANCE_SHEET: "balance_reports",
    CASH_FLOW: "cashflow_reports",
}


def _feed_schema(endpoint: str) -> str:
    measures = ", ".join(
        f"{snake_case(measure)} DOUBLE" for measure in STATEMENT_MEASURES[endpoint]
    )
    return f"report_id BIGINT, ticker STRING, fiscal_date_ending DATE, filed_at TIMESTAMP, {measures}"


# ``scoring_requests`` and ``scenarios`` are omitted because their feature columns are user-defined.
SCHEMAS = {
    "ticker_lines": "line_id BIGINT, origin STRING, line_text STRING",
    "provider_attempts": """attempt_id BIGINT, snapshot_name STRING, ticker STRING, endpoint STRING, provider STRING,
        request_url STRING, status_code INT, attempted_at TIMESTAMP, response STRING""",
    "raw_files": "file_path STRING, modified_at TIMESTAMP, file_text STRING",
    **{table: _feed_schema(endpoint) for endpoint, table in FEED_TABLES.items()},
    "price_downloads": "download_id BIGINT, ticker STRING, trade_date DATE, adj_close DOUBLE, downloaded_at TIMESTAMP",
    "past_scores": """score_id BIGINT, snapshot_name STRING, profile_name STRING, ticker STRING, asof_date DATE,
        raw_q5 DOUBLE, raw_q25 DOUBLE, raw_q50 DOUBLE, raw_q75 DOUBLE, raw_q95 DOUBLE""",
    "model_bundles": BUNDLE_SCHEMA,
    "model_trees": TREE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Return the path of input table ``name`` within ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read table ``name`` from ``path``, using its declared schema if it has one."""
    return (
        spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    ).parquet(str(path))
