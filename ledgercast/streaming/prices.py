"""Streaming jobs that consume price downloads."""

from datetime import date

from pyspark.sql import DataFrame

from ledgercast.domain import IDENTIFIERS, PERIOD_KEY
from ledgercast.operators.calendar import TradingCalendar
from ledgercast.operators.prices import (
    PRICE_KEY,
    PRICE_PRECEDENCE,
    Market,
    forward_returns,
    newest_quotes,
    filter_valid_quotes,
)
from ledgercast.operators.relational import with_columns
from ledgercast.operators.sieve import apply_bloom_filter
from ledgercast.profiles import LABEL_HORIZON, get_label_column
from ledgercast.runtime import materialize
from ledgercast.sources.keyed_table import KeyedTable
from ledgercast.sources.versions import VersionedFolder
from ledgercast.streaming.job import StreamJob


def _open_price_table(downloads: DataFrame, folder: str) -> KeyedTable:
    """Open the price table, keyed by date first because label lookups read a few sessions across all tickers."""
    return KeyedTable(
        downloads.sparkSession,
        f"{folder}/prices",
        ["trade_date", "ticker"],
        PRICE_PRECEDENCE,
    )


def upsert_prices(downloads: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest price per ticker and date. A late-arriving older download only fills gaps."""
    price_table = _open_price_table(downloads, folder)

    def process_batch(quotes: DataFrame) -> None:
        price_table.upsert(newest_quotes(quotes))

    return StreamJob.upserting(
        filter_valid_quotes(downloads), folder, process_batch, price_table.read
    )


def update_matured_labels(
    downloads: DataFrame, reports: DataFrame, folder: str, horizon: int = LABEL_HORIZON
) -> StreamJob:
    """Label the static ``reports`` once their start and end prices exist, and update or delete labels as data changes.

    Each micro-batch recomputes only the reports whose start or end price it contains, and those whose start or end
    date shifts because it adds a session to the calendar.
    """
    price_table = _open_price_table(downloads, folder)
    label_table = KeyedTable(downloads.sparkSession, f"{folder}/labels", PERIOD_KEY)
    calendar_versions = VersionedFolder(downloads.sparkSession, f"{folder}/calendar")
    reports = materialize(reports.select(*IDENTIFIERS))
    n_reports = reports.count()

    def build_label_dates_expr(calendar: TradingCalendar) -> str:
        start_session = calendar.next_session("asof_date")
        return f"array({calendar.date_of(start_session)}, {calendar.date_of(f'{start_session} + {horizon:d}')})"

    def process_batch(quotes: DataFrame) -> None:
        upserted_prices = price_table.upsert_and_read_back(newest_quotes(quotes))
        latest_version = calendar_versions.latest()
        previous_calendar = TradingCalendar(
            tuple(
                map(
                    date.fromisoformat,
                    latest_version.note["sessions"] if latest_version else (),
                )
            )
        )
        calendar = TradingCalendar(
            tuple(
                sorted(
                    {
                        *previous_calendar.sessions,
                        *TradingCalendar.of(upserted_prices).sessions,
                    }
                )
            )
        )

        dated_reports = with_columns(reports, dates=build_label_dates_expr(calendar))
        shifted_reports = dated_reports.where(
            "false"
            if calendar == previous_calendar
            else f"dates IS DISTINCT FROM {build_label_dates_expr(previous_calendar)}"
        )
        price_lookups = dated_reports.selectExpr("*", "explode(dates) AS trade_date")
        repriced_reports = price_lookups.join(
            apply_bloom_filter(
                upserted_prices, price_lookups.select(*PRICE_KEY), 2 * n_reports
            ),
            list(PRICE_KEY),
            "left_semi",
        )
        affected_reports = materialize(
            shifted_reports.unionByName(repriced_reports.drop("trade_date")).distinct()
        )
        label_windows = affected_reports.selectExpr(
            *IDENTIFIERS, "dates[0] AS start_date", "dates[1] AS end_date"
        )
        market = Market(
            price_table.read(only=affected_reports.select("ticker")),
            calendar,
            settled=True,
        )
        labels = forward_returns(label_windows, market, [horizon])
        label_table.upsert(
            labels.dropna(subset=[get_label_column(horizon)]), within=affected_reports
        )
        # Commit the calendar last, so a batch replayed after a crash still detects the shifted dates.
        if calendar != previous_calendar:
            calendar_versions.record(
                sessions=[session.isoformat() for session in calendar.sessions]
            )

    return StreamJob.upserting(
        filter_valid_quotes(downloads), folder, process_batch, label_table.read
    )
