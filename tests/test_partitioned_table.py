import re

import pytest

from ledgercast.operators.envelopes import find_envelopes
from ledgercast.plans.datasets import load_snapshot_statements
from ledgercast.queries import ingestion, ingestion_sql
from ledgercast.sources import keyed_table
from ledgercast.sources.filesystem import Location
from ledgercast.sources.keyed_table import KeyedTable
from ledgercast.sources.partitioned_table import PartitionedTable
from tests.builders import (
    make_attempt_row,
    make_envelope,
    make_df,
    raw_files,
    collect_rows,
)
from tests.support import assert_same_table, connect


def make_partitioned_df(spark, *rows):
    return make_df(spark, "p STRING, k INT, v INT", rows)


def get_input_partitions(df):
    return {re.search("/data/(.*)/", path)[1] for path in df.inputFiles()}


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(spark, tmp_path, ["p", "k"])


def test_arbitrary_string_partition_values_round_trip(spark, table):
    names = ["", "../a/b", "007", "1", "1.0", "a=b%2F *?[x]{y}\\", "trial run+é"]
    table.upsert(make_partitioned_df(spark))
    assert table.read().isEmpty() and table.partitions() == []
    table.upsert(make_partitioned_df(spark, *((name, 1, 1) for name in names)))
    table.upsert(make_partitioned_df(spark, *((name, 1, 2) for name in names)))
    assert table.partitions() == names and collect_rows(table.read()) == [
        (name, 1, 2) for name in names
    ]
    assert collect_rows(table.read(partitions=["", "007", "absent"]), "p") == [
        ("",),
        ("007",),
    ]


@pytest.mark.parametrize(("rewrite_share", "versions"), [(0.25, [5]), (100, [1, 5])])
def test_compaction_rewrites_only_changed_partition(
    spark, table, monkeypatch, rewrite_share, versions
):
    monkeypatch.setattr(keyed_table, "REWRITE_SHARE", rewrite_share)
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 3)
    table.upsert(
        make_partitioned_df(
            spark, ("old", 1, 1), ("new", 1, 1), ("new", 2, 1), ("new", 3, 1)
        )
    )
    table.upsert(make_partitioned_df(spark, ("new", 1, 2)))
    table.upsert(
        make_partitioned_df(spark), within=make_partitioned_df(spark, ("new", 2, 0))
    )
    table.upsert(make_partitioned_df(spark, ("new", 1, 4)))
    assert collect_rows(table.read()) == [("new", 1, 4), ("new", 3, 1), ("old", 1, 1)]
    assert collect_rows(
        table.read(only=make_partitioned_df(spark, ("", 3, 0)).select("k"))
    ) == [("new", 3, 1)]
    assert get_input_partitions(table.read()) == {
        "p=old/_version=1",
        *(f"p=new/_version={n}" for n in versions),
    }


def test_uncommitted_files_from_failed_write_are_ignored(spark, table, monkeypatch):
    table.upsert(make_partitioned_df(spark, ("a", 1, 1)))
    with monkeypatch.context() as patched, pytest.raises(AttributeError):
        patched.delattr(Location, "write_text")
        table.upsert(make_partitioned_df(spark, ("a", 1, 2), ("b", 1, 2)))
    table.upsert(make_partitioned_df(spark, ("a", 2, 3)))
    assert collect_rows(table.read()) == [("a", 1, 1), ("a", 2, 3)]


def test_unpartitioned_table_is_readable_and_migrated_on_upsert(spark, table, tmp_path):
    KeyedTable(spark, tmp_path, ["p", "k"]).upsert(
        make_partitioned_df(spark, ("a", 1, 1), ("b", 1, 1))
    )
    assert table.partitions() == ["a", "b"] and collect_rows(
        table.read(partitions=["b"])
    ) == [("b", 1, 1)]
    table.upsert(make_partitioned_df(spark, ("b", 1, 2)))
    assert collect_rows(table.read()) == [("a", 1, 1), ("b", 1, 2)]
    assert get_input_partitions(table.read(partitions=["a"])) == {"p=a/_version=2"}


def test_envelope_store_snapshot_read_uses_partition_pruning(spark, workspace):
    store = workspace.envelopes
    assert store.latest_snapshot() is None
    for snapshot in ("20240101", "20240202", "20240202", "202403031", "trial"):
        store.import_envelopes(
            find_envelopes(
                raw_files(
                    spark, {f"{snapshot}/A/income_statement.json": make_envelope([1])}
                )
            )
        )
    plan = (
        load_snapshot_statements(store.read(), "20240202")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    filters = re.findall(r"PartitionFilters: \[(.*?)\]", plan)
    assert filters and all(
        "snapshot_name" in predicate and "20240202" in predicate
        for predicate in filters
    )
    assert get_input_partitions(store.read(["20240101"])) == {
        "snapshot_name=20240101/_version=1"
    }
    assert (
        "Join"
        not in store.read(["trial"])._jdf.queryExecution().executedPlan().toString()
    )
    assert store.latest_snapshot() == "20240202"


def test_export_query_flags_keys_that_are_invalid_paths(spark, tmp_path):
    tickers = ["..", "BRK/B", "C", "N\0L", "X" * 256]
    attempts = [
        make_attempt_row(i, ticker, "FMP", 200, "[1]")
        for i, ticker in enumerate(tickers)
    ]
    make_df(spark, "provider_attempts", attempts).write.parquet(
        str(tmp_path / "provider_attempts.parquet")
    )
    result_df = ingestion.write_envelopes(spark, tmp_path)
    assert collect_rows(result_df, "ticker", "is_valid", "exported") == [
        (ticker, True, ticker == "C") for ticker in tickers
    ]
    assert_same_table(
        result_df.toArrow(),
        connect(tmp_path).sql(ingestion_sql.WRITE_ENVELOPES).to_arrow_table(),
    )
