"""Queries that parse provider responses and the bulk feed into typed statements."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.domain import (
    CASH_FLOW,
    ENVELOPE_KEY,
    INCOME_STATEMENT,
    MEASURES,
    PERIOD_END,
    PERIOD_KEY,
    PERIODS,
    REPORT_KEY,
)
from ledgercast.operators import relational, statements
from ledgercast.operators.relational import with_columns
from ledgercast.operators.reports import (
    conform_reports,
    get_latest_reports,
    unpivot_measures,
    unnest_reports,
)
from ledgercast.plans import maintenance
from ledgercast.queries.inputs import QueryInputs
from ledgercast.sources.keyed_table import KeyedTable


def unnest_av_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten quarterly and annual reports in JSON object responses to one row per report and measure."""
    reports = unnest_reports(
        QueryInputs(spark, data_dir).envelopes(),
        [period.name for period in PERIODS],
        arrays=False,
    )
    return unpivot_measures(reports, [*ENVELOPE_KEY, "period", PERIOD_END])


def unnest_fmp_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten JSON array responses to one row per report and measure, using the canonical field names."""
    return unpivot_measures(
        unnest_reports(QueryInputs(spark, data_dir).envelopes(), periods=())
    )


def typed_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest snapshot's three quarterly statements into one typed row per company and period."""
    return statements.merge_statements(
        unnest_reports(QueryInputs(spark, data_dir).latest_envelopes())
    )


def income_cash_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's revenue, profit, margin and cash-flow history from the latest snapshot for charting."""
    envelopes = QueryInputs(spark, data_dir).latest_envelopes()
    return statements.income_cash_view(
        unnest_reports(envelopes, statements=[INCOME_STATEMENT, CASH_FLOW])
    )


def viewer_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for each company's revenue, margin and cash-flow charts from the latest snapshot."""
    return statements.build_chart_points(income_cash_view(spark, data_dir))


def statement_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise missing or invalid statement fields by snapshot and response shape."""
    return statements.statement_gaps(
        unnest_reports(QueryInputs(spark, data_dir).envelopes())
    )


def snapshot_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that were added, withdrawn or restated between the latest two snapshots."""
    inputs = QueryInputs(spark, data_dir)
    snapshots = inputs.newest_snapshots(2)
    return statements.find_restatements(
        unnest_reports(inputs.envelopes(snapshots)), max(snapshots, default="")
    )


def export_statements_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest snapshot as one CSV per company and statement, then read the exported data back."""
    inputs = QueryInputs(spark, data_dir)
    export = inputs.workspace.exports(inputs.snapshot)
    export.write(unnest_reports(inputs.latest_envelopes()))
    return export.read()


def coerce_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot every dated report version in the feed, with NaN and out-of-range amounts coerced to null."""
    versions = QueryInputs(spark, data_dir).feed_versions().distinct()
    return unpivot_measures(versions, [*REPORT_KEY, "report_id"])


def conform_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the feed's latest reports for all three statements to one schema, filling missing columns with null."""
    return conform_reports(
        get_latest_reports(QueryInputs(spark, data_dir).feed_versions()), REPORT_KEY
    )


def merge_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's latest income, balance and cash-flow reports, keeping periods with missing statements."""
    return QueryInputs(spark, data_dir).feed_statements()


def union_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the statements from the feed and the latest snapshot, tagging each row with its ``source``."""
    panels = {
        "feed": merge_statements(spark, data_dir),
        "snapshot": typed_statements(spark, data_dir),
    }
    unioned = relational.union_panels(
        with_columns(panel, source=f"'{source}'") for source, panel in panels.items()
    )
    return unioned.select("source", *PERIOD_KEY, *MEASURES)


def upsert_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an income table from the feed, upsert the latest snapshot's reports and return the result."""
    inputs = QueryInputs(spark, data_dir)
    table = KeyedTable(spark, f"{inputs.scratch}/income", PERIOD_KEY)
    maintenance.load_statement_table(
        table,
        get_latest_reports(inputs.feed_versions(INCOME_STATEMENT)),
        INCOME_STATEMENT,
    )
    incoming = unnest_reports(inputs.latest_envelopes(), statements=[INCOME_STATEMENT])
    maintenance.merge_into_statement_table(table, incoming, INCOME_STATEMENT)
    return table.read()
