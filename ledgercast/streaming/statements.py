"""Streaming jobs that consume statement files and the report feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.domain import IDENTIFIERS, INCOME_STATEMENT, REPORT_KEY
from ledgercast.operators import features
from ledgercast.operators.envelopes import DATED_SNAPSHOT_PATTERN, select_envelope_files
from ledgercast.operators.relational import with_columns, latest_by, over
from ledgercast.operators.reports import (
    VERSION_PRECEDENCE,
    conform_reports,
    feed_versions,
    unnest_reports,
)
from ledgercast.runtime import materialize
from ledgercast.sources.keyed_table import KeyedTable
from ledgercast.streaming.job import StreamJob


def upsert_statements(
    files: DataFrame, folder: str, period: str = "quarterly"
) -> StreamJob:
    """Upsert the latest report per ticker, statement and period end as raw files from any dated snapshot arrive.

    The newest snapshot takes precedence, then the unprefixed file. Corrupt files neither add nor delete reports.
    """
    precedence = ["snapshot_name", "unprefixed"]
    table = KeyedTable(files.sparkSession, f"{folder}/reports", REPORT_KEY, precedence)
    snapshot_files = select_envelope_files(files).where(
        F.col("snapshot_name").rlike(DATED_SNAPSHOT_PATTERN)
    )
    reports = with_columns(
        unnest_reports(snapshot_files, [period]), unprefixed="NOT prefixed"
    ).drop("prefixed", "shape", "period")
    return StreamJob.upserting(
        reports,
        folder,
        lambda batch_df: table.upsert(latest_by(batch_df, REPORT_KEY, precedence)),
        table.read,
    )


def track_latest_growth(income_reports: DataFrame, folder: str) -> StreamJob:
    """Update each company's latest margin and growth rates as reports and restatements arrive.

    Every period's latest report is also stored, because a late arrival can change the year-over-year base period.
    """
    spark = income_reports.sparkSession
    report_table = KeyedTable(
        spark, f"{folder}/reports", REPORT_KEY, VERSION_PRECEDENCE
    )
    growth_table = KeyedTable(spark, f"{folder}/latest", features.COMPANY_KEY)

    def process_batch(report_versions: DataFrame) -> None:
        new_reports = materialize(
            latest_by(report_versions, REPORT_KEY, VERSION_PRECEDENCE)
        )
        report_table.upsert(new_reports)
        history = conform_reports(
            report_table.read(only=new_reports.select("ticker")), REPORT_KEY
        )
        panel = features.yoy_growth(features.margins(features.publication_lag(history)))
        panel_with_counts = with_columns(
            panel, periods=f"count(*) {over(features.COMPANY_KEY)}"
        )
        growth_table.upsert(
            features.latest_per_ticker(panel_with_counts).select(
                *IDENTIFIERS, "periods", "netMargin", "revYoY", "netIncomeYoY"
            )
        )

    return StreamJob.upserting(
        feed_versions({INCOME_STATEMENT: income_reports}),
        folder,
        process_batch,
        growth_table.read,
    )
