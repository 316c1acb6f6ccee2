"""Streaming tests. Jobs stop after each input batch and restart from their checkpoint. URLs use a fake API key."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgercast.errors import MissingInputError
from ledgercast.queries import streams
from ledgercast.sources.keyed_table import KeyedTable
from ledgercast.sources.tables import SCHEMAS
from ledgercast.streaming import forecasts, ingestion, prices, statements
from ledgercast.streaming.job import StreamJob, replay, watch_folder
from tests.builders import (
    NOON,
    REDACTED_URL,
    SNAPSHOT,
    make_arrow_table,
    make_attempt_row,
    day,
    make_envelope,
    make_file_rows,
    make_df,
    make_margin_bundle,
    quarter_end,
    make_price_row,
    collect_rows,
)


@pytest.fixture
def stream(spark, tmp_path):
    """Factory that, given a schema and job builder, returns a function to ingest rows and read the output table."""

    def open_stream(schema, build_job):
        landing_dir, schema = tmp_path / "landing", SCHEMAS.get(schema, schema)
        landing_dir.mkdir()

        def ingest(*rows):
            if rows:
                pq.write_table(
                    make_arrow_table(schema, rows),
                    landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
                )
            return build_job(
                watch_folder(spark, landing_dir, schema, 1), str(tmp_path / "job")
            ).catch_up()

        return ingest

    return open_stream


def crash_after_writing(monkeypatch, table_name, ingest, *rows):
    """Ingest rows, injecting a failure after the named table is written but before Spark commits the batch."""
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(table, *args, **kwargs):
        original_upsert(table, *args, **kwargs)
        if table.versions.root.path.endswith(table_name):
            raise OSError("a crash made up for this test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="a crash made up"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        ingest(*rows)


def make_income_file_row(path, *net_incomes):
    reports = [
        {"date": str(quarter_end(n)), "revenue": 10, "netIncome": net_income}
        for n, net_income in enumerate(net_incomes)
    ]
    return make_file_rows({f"{path}/income_statement.json": make_envelope(reports)})[0]


def test_replay_emits_all_rows_across_multiple_batches(spark, tmp_path):
    batch_sizes = []
    stream_df = replay(spark.range(0, 10, 1, 1), str(tmp_path / "landing"))
    StreamJob.upserting(
        stream_df,
        str(tmp_path),
        lambda batch_df: batch_sizes.append(batch_df.count()),
        lambda: None,
    ).catch_up()
    assert sorted(batch_sizes) == [2, 4, 4]


def test_multi_file_table_is_replayed_without_copying(spark, tmp_path, monkeypatch):
    downloads_df = make_df(
        spark,
        "price_downloads",
        [make_price_row("A", day_offset, 1.0) for day_offset in range(7)],
    )
    downloads_df.write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "price_downloads.parquet")
    )
    monkeypatch.delattr(streams, "replay")
    assert streams.stream_price_upsert(spark, tmp_path).count() == 7


def test_running_stream_processes_new_files(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    job = prices.upsert_prices(
        watch_folder(spark, tmp_path / "landing", SCHEMAS["price_downloads"], 9),
        str(tmp_path),
    )
    query = job.follow("100 milliseconds")
    make_df(spark, "price_downloads", [make_price_row("A", 0, 2.0)]).write.parquet(
        str(tmp_path / "landing"), mode="append"
    )
    query.processAllAvailable()
    query.stop()
    assert collect_rows(job.read(), "adj_close") == [(2.0,)]


def test_envelope_provider_is_reselected_as_attempts_arrive(stream, monkeypatch):
    ingest = stream("provider_attempts", ingestion.land_envelopes)
    columns = "provider", "attempt_id", "request_url"
    first_batch = make_attempt_row(
        1, "A", "FMP", 402, "[]", minute=1
    ), make_attempt_row(2, "A", "ALPHA_VANTAGE", 200, "[2]")
    assert collect_rows(ingest(*first_batch), *columns) == [
        ("ALPHA_VANTAGE", 2, REDACTED_URL)
    ]
    crash_after_writing(
        monkeypatch,
        "envelopes",
        ingest,
        make_attempt_row(3, "A", "FMP", 200, "[3]", minute=5),
    )
    assert collect_rows(
        ingest(make_attempt_row(4, "A", "FMP", 403, "[]", minute=2)), *columns
    ) == [("FMP", 3, REDACTED_URL)]
    [final_row] = ingest(make_attempt_row(5, "A", "FMP", 200, "[]", minute=9)).collect()
    assert final_row.attempt_id == 2 and '"response": [2]' in final_row.file_text


def test_duplicate_and_late_attempts_are_counted_exactly_once(stream, monkeypatch):
    ingest = stream("provider_attempts", ingestion.watch_provider_health)
    throttled = make_attempt_row(1, "A", "FMP", 429, None, minute=59)
    ingest(
        throttled, throttled, make_attempt_row(2, "A", "FMP", 200, None, minute=600_000)
    )
    crash_after_writing(
        monkeypatch,
        "health",
        ingest,
        throttled,
        make_attempt_row(3, "A", "FMP", 503, None),
    )
    assert collect_rows(
        ingest(), "attempts", "succeeded", "throttled", "server_errors"
    ) == [(1, 1, 0, 0), (2, 0, 1, 1)]


def test_latest_snapshot_takes_precedence_regardless_of_arrival_order(stream):
    ingest = stream("raw_files", statements.upsert_statements)
    ingest(
        make_income_file_row("20240202/A", None),
        make_income_file_row("trial/A", 9, 9, 9),
    )
    corrupt_rows = make_file_rows({"20240303/A/income_statement.json": "{"})
    result_df = ingest(
        make_income_file_row("20240101/A", 1, 1),
        make_income_file_row("snapshot/20240202/A", 2),
        *corrupt_rows,
    )
    assert collect_rows(
        result_df, "fiscalDateEnding", "snapshot_name", "netIncome"
    ) == [
        (quarter_end(0), "20240202", None),
        (quarter_end(1), "20240101", 1.0),
    ]


def test_late_report_updates_latest_growth(stream, monkeypatch):
    ingest = stream("income_reports", statements.track_latest_growth)
    reports = [(n, "A", quarter_end(n), NOON, float(n + 1)) for n in range(6)]
    result_df = ingest(reports[0], *reports[2:], (9, "B", quarter_end(0), NOON, 1.0))
    assert collect_rows(result_df, "ticker", "periods", "revYoY") == [
        ("A", 5, 5.0),
        ("B", 1, None),
    ]
    superseded = (99, "A", quarter_end(5), NOON - timedelta(days=1), 0.0)
    crash_after_writing(monkeypatch, "reports", ingest, reports[1], superseded)
    assert collect_rows(ingest(), "ticker", "periods", "revYoY") == [
        ("A", 6, 2.0),
        ("B", 1, None),
    ]


def test_older_download_only_fills_missing_prices(stream):
    ingest = stream("price_downloads", prices.upsert_prices)
    ingest(
        make_price_row("A", 0, 2.0, 2, hour=5), make_price_row("A", 1, None, 2, hour=5)
    )
    result_df = ingest(
        make_price_row("A", 0, 1.0),
        make_price_row("A", 1, 1.0),
        make_price_row("A", 0, -1.0, 3, hour=9),
    )
    assert collect_rows(result_df, "trade_date", "adj_close", "download_id") == [
        (day(0), 2.0, 2),
        (day(1), 1.0, 1),
    ]


def test_matured_labels_are_inserted_updated_and_deleted_as_prices_arrive(
    spark, stream, monkeypatch
):
    schema = "ticker STRING, fiscalDateEnding DATE, asof_date DATE"
    reports_df = make_df(
        spark, schema, [("A", day(-45), day(0)), ("B", day(-45), day(0))]
    )
    ingest = stream(
        "price_downloads",
        lambda df, folder: prices.update_matured_labels(
            df, reports_df, folder, horizon=1
        ),
    )
    columns = "ticker", "end_date", "y_1d"
    assert ingest(make_price_row("A", 0, 1.0), make_price_row("B", 0, 1.0)).isEmpty()
    assert collect_rows(ingest(make_price_row("A", 4, 2.0)), *columns) == [
        ("A", day(4), 1.0)
    ]
    assert collect_rows(ingest(make_price_row("A", 4, 4.0, 2)), *columns) == [
        ("A", day(4), 3.0)
    ]
    crash_after_writing(monkeypatch, "prices", ingest, make_price_row("B", 2, 1.5))
    assert collect_rows(ingest(), *columns) == [("B", day(2), 0.5)]


def test_each_request_is_scored_once(stream):
    schema = "request_id BIGINT, ticker STRING, net_margin STRING"
    ingest = stream(
        schema,
        lambda df, folder: forecasts.score_requests(df, make_margin_bundle(), folder),
    )
    ingest((1, "A", "0.1"), (1, "A", "0.1"))
    assert collect_rows(
        ingest((1, "A", "0.1"), (2, None, "n/a")), "request_id", "q50"
    ) == [(1, 1.5), (2, 0.5)]


def test_requests_missing_a_feature_column_fail_at_startup(stream):
    ingest = stream(
        "request_id BIGINT",
        lambda df, folder: forecasts.score_requests(df, make_margin_bundle(), folder),
    )
    with pytest.raises(MissingInputError, match="netMargin"):
        ingest()


def test_unprefixed_envelope_shadows_prefixed_forecast_inputs(stream, monkeypatch):
    model = make_margin_bundle()
    ingest = stream(
        "raw_files",
        lambda df, folder: forecasts.refresh_forecasts(df, SNAPSHOT, model, folder),
    )
    result_df = ingest(
        make_income_file_row(f"snapshot/{SNAPSHOT}/A", 1),
        make_income_file_row(f"{SNAPSHOT}/B", 1),
        make_income_file_row("1/C", 1),
    )
    assert collect_rows(result_df, "ticker", "median") == [("A", 1.5), ("B", 1.5)]
    crash_after_writing(
        monkeypatch, "files", ingest, *make_file_rows({f"{SNAPSHOT}/A/ratios.json": ""})
    )
    assert collect_rows(ingest(), "ticker") == [("B",)]
    assert collect_rows(
        ingest(make_income_file_row(f"{SNAPSHOT}/A", 1, -1)), "ticker", "median"
    ) == [("A", 0.5), ("B", 1.5)]
