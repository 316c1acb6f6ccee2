"""End-to-end tests for the batch jobs and CLI, using the smallest sample tables."""

from dataclasses import replace
from datetime import UTC, date, datetime, time, timedelta

import pytest

from ledgercast import cli
from ledgercast.domain import INCOME_STATEMENT, PERIOD_KEY
from ledgercast.operators.envelopes import find_envelopes
from ledgercast.operators.prices import Market
from ledgercast.operators.reports import feed_versions
from ledgercast.plans import datasets, maintenance
from ledgercast.profiles import BASIC, BoostingSettings
from ledgercast.queries.inputs import QueryInputs
from ledgercast.sources.keyed_table import KeyedTable
from ledgercast.sources.raw_folder import write_raw_folder
from ledgercast.sources.tables import read_table
from ledgercast.streaming.forecasts import refresh_forecasts
from tests.builders import (
    FAKE_API_KEY,
    NOON,
    make_attempt_row,
    make_envelope,
    make_df,
    quarter_end,
    raw_files,
    collect_rows,
)

SMALL_PROFILE = replace(
    BASIC, boosting=BoostingSettings(max_leaves=2, min_leaf_rows=5), refit_rounds=4
)


@pytest.fixture
def inputs(spark, data_root):
    return QueryInputs(spark, data_root / "sf0.001")


def make_income_versions(spark, *rows):
    return feed_versions({INCOME_STATEMENT: make_df(spark, "income_reports", rows)})


def test_point_in_time_dataset_excludes_filings_on_or_after_asof_date(spark):
    def make_report(report_id, quarter, days_after, revenue, seconds=0):
        midnight = datetime.combine(
            quarter_end(quarter) + timedelta(days_after), time(), UTC
        )
        return (
            report_id,
            "A",
            quarter_end(quarter),
            midnight + timedelta(seconds=seconds),
            revenue,
        )

    reports = [make_report(n, n, 30, 10.0) for n in range(5)]
    reports += [
        make_report(5, 5, 100, 40.0),
        make_report(6, 4, 45, 30.0, seconds=-1),
        make_report(7, 4, 45, 99.0),
    ]
    reports += [make_report(8, 1, 400, 20.0)]
    market = Market.of(make_df(spark, "price_downloads", []))
    dataset_df = datasets.point_in_time_dataset(
        make_income_versions(spark, *reports), market, BASIC
    )
    select_exprs = [
        "fiscalDateEnding",
        "datediff(asof_date, fiscalDateEnding)",
        "filed_later",
        "totalRevenue",
        "revYoY",
    ]
    assert [row[1:] for row in collect_rows(dataset_df.selectExpr(*select_exprs))] == [
        *((45, quarter == 1, 10.0, None) for quarter in range(4)),
        (45, True, 30.0, 2.0),
        (101, False, 40.0, 1.0),
    ]


def test_import_raw_does_not_leak_api_key_to_checkpoints(
    spark, workspace, tmp_path, monkeypatch
):
    checkpointed = []
    monkeypatch.setattr(
        cli,
        "materialize",
        lambda df: checkpointed.extend(collect_rows(df, "file_text")) or df,
    )
    write_raw_folder(
        raw_files(spark, {"s/A/ratios.json": make_envelope([1])}), tmp_path / "raw"
    )
    assert (
        cli.main(
            [
                "import-raw",
                "--workspace",
                workspace.root,
                "--raw",
                str(tmp_path / "raw"),
            ]
        )
        == 0
    )
    assert checkpointed and FAKE_API_KEY not in str(checkpointed)


def test_cli_imports_wide_prices_as_price_downloads_table(spark, workspace, tmp_path):
    command = [
        "import-prices",
        "--workspace",
        workspace.root,
        "--matrices",
        str(tmp_path),
    ]
    assert cli.main(command) == 1
    (tmp_path / "1.csv").write_text("Date,A\n2024-01-02,5\n")
    assert cli.main(command) == 0
    market = Market.of(read_table(spark, "price_downloads", f"{workspace.root}/prices"))
    assert collect_rows(market.prices()) == [("A", date(2024, 1, 2), 0, 5.0)]


def test_statement_merge_is_idempotent(spark, tmp_path):
    existing = make_income_versions(
        spark, *((n, "A", quarter_end(n), NOON, 1.0, None) for n in range(3))
    )
    incoming = make_income_versions(
        spark,
        *(
            (n, "A", quarter_end(n), NOON, x)
            for n, x in ((1, 1.0), (2, None), (3, 1.0))
        ),
    )
    table = KeyedTable(spark, tmp_path, PERIOD_KEY)
    maintenance.load_statement_table(table, existing, INCOME_STATEMENT)
    for _ in range(2):
        maintenance.merge_into_statement_table(table, incoming, INCOME_STATEMENT)
        expected = [("inserted", 1.0), ("kept", 1.0), ("kept", 1.0), ("updated", None)]
        assert collect_rows(table.read(), "last_action", "totalRevenue") == expected


def test_restatement_refreshes_only_affected_company(spark, tmp_path):
    original_rows = [
        (n, ticker, quarter_end(n), NOON, 4.0) for ticker in "AB" for n in range(5)
    ]
    restated_row = (9, "A", quarter_end(0), NOON, 2.0)
    table = KeyedTable(spark, tmp_path, PERIOD_KEY)
    maintenance.build_feature_table(
        table, make_income_versions(spark, *original_rows), BASIC
    )
    all_versions = make_income_versions(spark, *original_rows, restated_row)
    new_versions = make_income_versions(spark, restated_row)
    for _ in range(2):
        maintenance.refresh_feature_table(table, all_versions, new_versions, BASIC)
        growth_df = table.read().dropna(subset=["revYoY"])
        assert collect_rows(growth_df, "ticker", "refreshed", "revYoY") == [
            ("A", True, 1.0),
            ("B", False, 0.0),
        ]
    assert spark.read.parquet(table.versions.latest().path).count() == 5


def test_cli_streams_provider_responses_into_workspace(spark, workspace, tmp_path):
    landing_dir = str(tmp_path / "landing")
    for i, ticker in enumerate("AB"):
        batch_df = make_df(
            spark, "provider_attempts", [make_attempt_row(i, ticker, "FMP", 200, "[1]")]
        )
        batch_df.write.parquet(landing_dir, mode="append")
        assert (
            cli.main(
                [
                    "stream",
                    "--workspace",
                    workspace.root,
                    "--kind",
                    "envelopes",
                    "--landing",
                    landing_dir,
                ]
            )
            == 0
        )
    assert collect_rows(workspace.envelopes.read(), "ticker", "is_valid") == [
        ("A", True),
        ("B", True),
    ]
