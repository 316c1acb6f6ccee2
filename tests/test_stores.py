from dataclasses import replace
from pathlib import Path

import pytest

from ledgercast.errors import MissingInputError
from ledgercast.model.bundle import build_tree_table
from ledgercast.operators.envelopes import find_envelopes
from ledgercast.operators.reports import unnest_reports
from ledgercast.sources import keyed_table
from ledgercast.sources.filesystem import Location
from ledgercast.sources.keyed_table import KeyedTable
from ledgercast.sources.price_matrices import import_price_matrices, matrix_file_name
from ledgercast.sources.versions import VersionedFolder
from tests.builders import (
    SNAPSHOT,
    day,
    make_envelope,
    make_df,
    make_margin_bundle,
    raw_files,
    collect_rows,
)


def pairs(spark, *rows):
    return make_df(spark, "k STRING, v INT", rows)


@pytest.mark.parametrize("pushed_values", [1000, 1])
def test_lookup_reads_only_requested_keys(spark, tmp_path, monkeypatch, pushed_values):
    monkeypatch.setattr(keyed_table, "MAX_PUSHED_VALUES", pushed_values)
    table = KeyedTable(spark, tmp_path, ["k", "v"])
    table.upsert(pairs(spark, ("a", 1), ("a", 2)))
    table.upsert(pairs(spark, ("a", 1), ("b", 3), ("b", 4)))
    assert collect_rows(
        table.read(only=pairs(spark, ("", 1), ("", 3), ("", 3)).select("v"))
    ) == [("a", 1), ("b", 3)]


@pytest.mark.parametrize(("rewrite_share", "kept_versions"), [(0.25, []), (100, [1])])
def test_upserts_update_and_delete_rows_and_survive_compaction(
    spark, tmp_path, monkeypatch, rewrite_share, kept_versions
):
    monkeypatch.setattr(keyed_table, "REWRITE_SHARE", rewrite_share)
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 3)
    table = KeyedTable(spark, tmp_path, ["k"])
    with pytest.raises(MissingInputError):
        table.read()
    table.upsert(pairs(spark, ("a", 1), ("b", 1), ("c", 1)))
    initial_df = table.read()
    table.upsert(pairs(spark, ("a", None), ("d", 2)))
    table.upsert(
        pairs(spark, ("b", 3)), within=pairs(spark, ("b", 0), ("c", 0), ("d", 0))
    )
    assert collect_rows(table.read()) == [("a", None), ("b", 3)]
    assert collect_rows(
        table.read(only=pairs(spark, ("b", 0), ("c", 0)).select("k"))
    ) == [("b", 3)]

    table.upsert(pairs(spark, ("c", 4)))
    assert table.versions.latest().note["builds_on"] == kept_versions
    assert collect_rows(table.read()) == [("a", None), ("b", 3), ("c", 4)]
    assert collect_rows(initial_df) == [("a", 1), ("b", 1), ("c", 1)]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_upserts_with_precedence_are_order_independent(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("ledgercast.runtime.BROADCAST_LIMIT_BYTES", broadcast_bytes)
    table = KeyedTable(spark, tmp_path, ["k"], precedence=["v"])
    table.upsert(pairs(spark, ("a", 5), ("b", 1)))
    table.upsert(pairs(spark, ("a", 2), ("b", 2)))
    assert collect_rows(table.read()) == [("a", 5), ("b", 2)]


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["k"])
    table.replace(pairs(spark, ("a", 1)))
    with pytest.raises(InterruptedError), table.versions.new_version(
        base=True
    ) as version:
        pairs(spark, ("a", 2)).write.parquet(version.path)
        raise InterruptedError
    assert collect_rows(table.read()) == [("a", 1)]
    table.upsert(pairs(spark, ("b", 3)))
    assert collect_rows(table.read()) == [("a", 1), ("b", 3)]


def test_versions_from_other_writers_are_discovered_without_relisting(
    spark, tmp_path, monkeypatch
):
    reader = VersionedFolder(spark, tmp_path)
    writer = VersionedFolder(spark, tmp_path)
    writer.record(n=1)
    assert reader.latest().note == writer.latest().note == {"n": 1}
    monkeypatch.delattr(Location, "names")
    for n in (2, 3):
        writer.record(n=n)
    assert [version.note["n"] for version in reader.history()] == [3, 2, 1]


def test_price_matrix_import_preserves_tickers_and_drops_invalid_cells(spark, tmp_path):
    (folder := tmp_path / "matrices").mkdir()
    (folder / "1.csv").write_text("Date,n/a\n2020-01-01,nan\n")
    with pytest.raises(MissingInputError, match="holds a price"):
        import_price_matrices(spark, folder, tmp_path / "prices")
    (folder / "2.csv").write_text(
        'Date,a.X,"A,B",007\n2020-01-02,1e308,-1\n\nTotal,1,1,1\n2020-01-01,,0.1,3\n'
    )
    (folder / matrix_file_name(3, "BRK/B é")).write_text(
        "Date,Close,Adj Close\n" + "2020-01-01,9,4\n" * 2
    )
    (folder / "notes.csv").write_text("Date,Z\n2020-01-01,1\n")
    assert collect_rows(
        import_price_matrices(spark, folder, tmp_path / "prices").drop("downloaded_at")
    ) == [
        (2, "007", day(0), 3.0),
        (2, "A,B", day(0), 0.1),
        (2, "a.X", day(1), 1e308),
        (3, "BRK/B é", day(0), 4.0),
    ]


def test_dataset_rebuild_overwrites_only_target_snapshot_and_profile(spark, workspace):
    store = workspace.datasets
    backfill_df = make_df(
        spark,
        "snapshot_name STRING, k STRING, v INT",
        [("007", "a", None), ("008", "b", 1)],
    )
    store.write_many("basic", ["007", "008"], backfill_df)
    store.write("full", "007", pairs(spark, ("c", 2)))
    store.write("basic", "trial run", pairs(spark, ("d", 3)))
    store.write("basic", "008", pairs(spark))
    assert collect_rows(store.read_all("basic")) == [
        ("007", "a", None),
        ("trial run", "d", 3),
    ]
    assert store.read("basic", "008").isEmpty()
    with pytest.raises(MissingInputError):
        store.read("full", "008")


def test_saved_model_round_trips(spark, workspace):
    model = replace(
        make_margin_bundle(),
        snapshot_name="../trial run",
        quantiles=[0.01, 0.5],
        fill_values=[0.1 + 0.2],
    )
    workspace.models.save(model)
    loaded = workspace.models.load("basic", "../trial run")
    assert loaded.metadata() == model.metadata()
    assert (
        build_tree_table(spark, [loaded]).collect()
        == build_tree_table(spark, [model]).collect()
    )
    with pytest.raises(MissingInputError):
        workspace.models.load("full", "../trial run")


def test_model_without_metadata_or_fill_values_fails_to_load(spark, workspace):
    with VersionedFolder(
        spark, f"{workspace.models.root}/profile=basic/snapshot=1"
    ).new_version() as version:
        build_tree_table(spark, [make_margin_bundle()]).write.parquet(
            f"{version.path}/trees"
        )
    with pytest.raises(MissingInputError, match="metadata.json and fill_values.json"):
        workspace.models.load("basic", "1")


def test_reports_are_csv_with_a_header(spark, workspace):
    reports = workspace.reports("full", SNAPSHOT)
    reports.write("names", pairs(spark, ("old", 0)))
    reports.write("names", pairs(spark, (' a, "b"', None)))
    [path] = Path(reports.root).glob("names/v000002/*.csv")
    assert path.read_text() == 'k,v\n" a, ""b""",\n'
    assert collect_rows(reports.read("names")) == [(' a, "b"', None)]


def test_exported_statements_are_one_sorted_file_per_company(spark, workspace):
    cash_flows = [
        {"date": "2024-06-30", "operatingCashflow": 3, "capitalExpenditure": 1},
        {"date": "2024-03-31"},
    ]
    tickers = ["007", "A+B%2F=", "A-B.X", "É # 1"]
    files_df = raw_files(
        spark,
        {
            f"s/{ticker}/cashflow_statement.json": make_envelope(cash_flows)
            for ticker in tickers
        },
    )
    export = workspace.exports(SNAPSHOT)
    export.write(unnest_reports(find_envelopes(files_df)))
    folder = f"exports/snapshot={SNAPSHOT}/period=quarterly/*/statement=cashflow_statement/ticker=A-B.X"
    [path] = Path(workspace.root).glob(f"{folder}/*.csv")
    header, *lines = path.read_text().splitlines()
    assert header.startswith("fiscalDateEnding,operatingCashflow,") and header.endswith(
        ",freeCashFlow"
    )
    assert lines == ["2024-03-31,,,,,,", "2024-06-30,3.0,1.0,,,,2.0"]
    free_cash_flow_df = export.read().where(
        "measure = 'freeCashFlow' AND amount IS NOT NULL"
    )
    assert collect_rows(free_cash_flow_df, "ticker", "amount", "line_no") == [
        (ticker, 2.0, 2) for ticker in tickers
    ]


def test_export_writes_one_file_per_company_in_spark_readable_partitions(
    spark, workspace
):
    tickers = ["A%41:'b'", "B+😀[1]"]
    cash_flows = [{"date": "2024-06-30", "operatingCashflow": 1e21}]
    files_df = raw_files(
        spark,
        {
            f"s/{ticker}/cashflow_statement.json": make_envelope(cash_flows)
            for ticker in tickers
        },
    )
    export = workspace.exports(SNAPSHOT)
    export.write(unnest_reports(find_envelopes(files_df)))
    folder = Path(export.versions.latest().path) / "statement=cashflow_statement"
    assert [path.suffix for path in folder.glob("*/*")] == [".csv", ".csv"]
    exported_df = spark.read.csv(str(folder), header=True)
    assert collect_rows(exported_df, "ticker", "operatingCashflow") == [
        (ticker, "1.0E21") for ticker in tickers
    ]


def test_upsert_reads_back_its_own_files_even_when_it_triggers_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ledgercast.sources.keyed_table.MAX_CHANGE_SETS", 1)
    table = KeyedTable(spark, tmp_path, ["id"])
    table.upsert(spark.range(3))
    upserted_df = table.upsert_and_read_back(spark.range(2, 4))
    assert collect_rows(upserted_df) == [(2,), (3,)] and table.read().count() == 4
    assert {Path(path).parent.name for path in upserted_df.inputFiles()} == {"v000002"}
