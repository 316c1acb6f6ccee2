"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest
from pyspark.sql import functions as F

from ledgercast.domain import INCOME_STATEMENT
from ledgercast.operators.forecasts import rank_forecasts
from ledgercast.operators.ordering import exact_quantiles
from ledgercast.operators.prices import Market, trailing_volatility
from ledgercast.operators.reports import feed_versions
from ledgercast.plans.datasets import point_in_time_dataset
from ledgercast.profiles import BASIC
from ledgercast.queries import (
    datasets,
    features,
    ingestion,
    prices,
    scoring,
    statements,
    training,
)
from ledgercast.queries.inputs import QueryInputs
from ledgercast.runtime import materialize
from ledgercast.sources.keyed_table import KeyedTable
from tests.builders import NOON, day, make_df, quarter_end, make_price_row, collect_rows


@pytest.fixture
def plan_of(spark, data_root):
    """Yield a function that returns a query's physical plan with automatic broadcast joins disabled."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield lambda query: query(
        spark, data_root / "sf0.001"
    )._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def extract_shuffle_keys(plan: str) -> list[str]:
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    ]


def test_statements_are_parsed_once_from_one_snapshot_and_shuffled_once(plan_of):
    plan = plan_of(statements.typed_statements)
    assert plan.count("parseJson") == plan.count("file_text:string") == 2
    assert extract_shuffle_keys(plan).count("ticker") == 1
    text_scans = [line for line in plan.splitlines() if "file_text:string" in line]
    [date_prefix], [snapshot_prefix] = (
        re.findall(r"StringStartsWith\(file_path,(.*?)\)", line) for line in text_scans
    )
    assert (
        re.fullmatch("[0-9]{8}/", date_prefix)
        and snapshot_prefix == f"snapshot/{date_prefix}"
    )


def test_fallback_file_scan_pushes_down_prefix_filter_for_all_snapshots(plan_of):
    text_scans = [
        line
        for line in plan_of(ingestion.envelope_validity).splitlines()
        if "file_text:string" in line
    ]
    assert ["StringStartsWith(file_path,snapshot/)" in line for line in text_scans] == [
        False,
        True,
    ]


def test_dataset_rebuild_reads_file_text_only_from_its_snapshot(plan_of, monkeypatch):
    def capture_backfill_input(spark, data_dir):
        captured = []
        monkeypatch.setattr(
            "ledgercast.plans.datasets.backfill_datasets",
            lambda _, files, *args: captured.append(files),
        )
        monkeypatch.setattr(
            "ledgercast.sources.dataset_store.DatasetStore.read_all",
            lambda *_: captured[-1],
        )
        return datasets.dataset_store(spark, data_dir)

    text_scans = [
        line
        for line in plan_of(capture_backfill_input).splitlines()
        if "file_text:string" in line
    ]
    [date_prefix], [snapshot_prefix] = (
        re.findall(r"StringStartsWith\(file_path,(.*?)\)", line) for line in text_scans
    )
    assert (
        re.fullmatch("[0-9]{8}/", date_prefix)
        and snapshot_prefix == f"snapshot/{date_prefix}"
    )


def test_forecasts_shuffle_only_recent_quotes_and_one_earlier_price_per_ticker(plan_of):
    def get_recent_prices(spark, data_dir):
        asof_df = materialize(
            features.latest_per_ticker(spark, data_dir).select("ticker", "asof_date")
        )
        return QueryInputs(spark, data_dir).market.leading_up_to(asof_df, 252).prices()

    plan = plan_of(get_recent_prices)
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
    assert "GreaterThanOrEqual(trade_date" in plan and "LessThan(trade_date" in plan
    assert re.search(r"WindowGroupLimit \[ticker#\d+\], \[trade_date.*Partial", plan)


@pytest.mark.parametrize("precedence", [[], ["id"]])
def test_small_upsert_does_not_shuffle_target_table(
    spark, plan_of, tmp_path, precedence
):
    table = KeyedTable(spark, tmp_path, ["k"], precedence)
    for n_rows in (1000, 3):
        table.upsert(spark.range(n_rows).selectExpr("id AS k", "id"))
    plan = plan_of(lambda *_: table.read())
    assert extract_shuffle_keys(plan) == ["k"] and not extract_shuffle_keys(
        plan[plan.index("LeftAnti") :]
    )
    assert plan.count("v000001") == plan.count("BroadcastHashJoin")


def test_list_tickers_prunes_file_text_column(plan_of):
    assert "file_text" not in plan_of(ingestion.list_tickers)


def test_features_share_partitioning_after_restatement_deduplication(plan_of):
    plan = plan_of(features.latest_per_ticker)
    assert extract_shuffle_keys(plan) == [
        "ticker",
        "ticker, endpoint, fiscalDateEnding",
    ]
    assert re.search(r"WindowGroupLimit .*filed_at.*Partial", plan)


def test_basic_profile_computes_no_rolling_statistics(plan_of):
    assert "stddev" not in plan_of(features.features_basic)


def test_calendar_lookup_avoids_join(plan_of):
    assert "Join" not in plan_of(prices.asof_next_session)


def test_panel_scans_prices_once_and_reuses_partitioning_for_join(plan_of):
    plan = plan_of(datasets.labelled_panel)
    assert plan.count("price_downloads") == 1
    assert "GreaterThan(adj_close,0.0)" in plan
    assert set(extract_shuffle_keys(plan)) == {
        "ticker",
        "ticker, endpoint, fiscalDateEnding",
    }


def test_quote_sort_stage_does_not_sort_filled_sessions_or_asof_rows(spark, plan_of):
    quotes = [make_price_row("always", n, 1.0 + n % 2) for n in range(9)]
    quotes += [
        make_price_row("delisted", 0, 1.0),
        make_price_row("halted", 0, 1.0),
        make_price_row("halted", 7, 4.0),
    ]
    market = Market.of(make_df(spark, "price_downloads", quotes))
    tickers = [None, "always", "delisted", "halted", "halted", "never"]
    asof_df = make_df(
        spark, "ticker STRING, asof_date DATE", [(ticker, day(8)) for ticker in tickers]
    )
    volatility_df = trailing_volatility(asof_df, market, {"vol": 3})

    downstream_plan, upstream_plan = plan_of(lambda *_: volatility_df).split(
        "Generate posexplode"
    )
    stage_plan = (
        downstream_plan.rpartition("Exchange")[2]
        + upstream_plan.partition("Exchange")[0]
    )
    assert [
        "downloaded_at" in sort_keys
        for sort_keys in re.findall(r"Sort \[(.*?)\]", stage_plan)
    ] == [True]
    expected = [
        None,
        pytest.approx(0.75**0.5),
        0.0,
        pytest.approx(1.5),
        pytest.approx(1.5),
        None,
    ]
    assert collect_rows(volatility_df, "ticker", "vol") == list(zip(tickers, expected))


def test_skewed_tickers_are_deduplicated_map_side_before_shuffle(plan_of, monkeypatch):
    assert extract_shuffle_keys(plan_of(prices.daily_returns)) == ["ticker"]
    monkeypatch.setattr("ledgercast.operators.prices.CROWDED_QUOTES", 100)
    plan = plan_of(prices.daily_returns)
    assert extract_shuffle_keys(plan) == ["ticker", "ticker, trade_date"]
    assert re.search(r"WindowGroupLimit .*downloaded_at.*Partial", plan)


def test_all_models_share_one_python_udf_pass(plan_of):
    assert plan_of(scoring.score_history).count("ArrowEvalPython") == 1
    assert plan_of(scoring.feature_contributions).count("ArrowEvalPython") == 1


def test_exact_quantiles_rebalances_after_join_when_groups_exceed_broadcast_limit(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr("ledgercast.runtime.BROADCAST_LIMIT_BYTES", 0)
    medians_df = exact_quantiles(
        spark.range(101).selectExpr("id > 0 AS g", "id AS x"), "x", [0.5], ["g"]
    )
    plan = plan_of(lambda *_: medians_df)
    assert "REBALANCE" in plan and "g, _bucket" in extract_shuffle_keys(plan)
    assert {row.g: row.quantiles for row in medians_df.collect()} == {
        False: [0.0],
        True: [50.5],
    }


def test_point_in_time_histories_are_repartitioned_by_size_before_fan_out(
    spark, monkeypatch
):
    monkeypatch.setattr("ledgercast.operators.statements.PERIOD_PAIRS_PER_TASK", 10)
    panels = []
    periods = [(ticker, quarter_end(n)) for ticker in "ABCDEFG" for n in range(4)]
    monkeypatch.setattr(
        "ledgercast.plans.datasets.materialize",
        lambda df: panels.append(df) or materialize(df),
    )
    income_df = make_df(
        spark,
        "income_reports",
        [(n, *period, NOON) for n, period in enumerate(periods)],
    )
    market = Market.of(make_df(spark, "price_downloads", [make_price_row("A", 0, 1.0)]))
    assert point_in_time_dataset(
        feed_versions({INCOME_STATEMENT: income_df}), market, BASIC
    ).count() == len(periods)
    plan = panels[0].select("*")._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\(ticker#\d+, (\d+)\)", plan) == ["7"]


@pytest.mark.parametrize("query", [training.train_custom_model, datasets.usable_rows])
def test_feed_is_merged_once_for_features_and_labels(spark, monkeypatch, query):
    periods = [(ticker, quarter_end(n)) for ticker in "ABC" for n in range(19, 23)]
    tables = {
        "income_reports": [(n, *period, NOON) for n, period in enumerate(periods)],
        "price_downloads": [
            make_price_row(ticker, n, 1.0 + n) for ticker in "ABC" for n in range(600)
        ],
    }
    original_feed_statements = QueryInputs.feed_statements
    row_counter = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda ticker: row_counter.add(1) or ticker, "string"
    ).asNondeterministic()
    monkeypatch.setattr(
        QueryInputs,
        "table",
        lambda _, name: make_df(
            spark, name, tables.get(name, tables["income_reports"])
        ),
    )
    monkeypatch.setattr(
        QueryInputs,
        "feed_statements",
        lambda inputs: original_feed_statements(inputs).withColumn(
            "ticker", counting_udf("ticker")
        ),
    )
    assert len(query(spark, "unused").collect()) == len(periods)
    assert row_counter.value == len(periods)
