import random
import statistics
from dataclasses import replace
from datetime import date

import pytest
from pytest import approx

from ledgercast.operators import prices
from ledgercast.operators.calendar import TradingCalendar
from ledgercast.operators.prices import Market
from tests.builders import (
    NOON,
    collect_column,
    day,
    make_df,
    make_price_row,
    collect_rows,
)


def make_market(spark, quotes) -> Market:
    return Market.of(make_df(spark, "price_downloads", quotes))


def make_asof_df(spark, rows):
    return make_df(spark, "ticker STRING, asof_date DATE", rows)


@pytest.mark.parametrize(
    ("limit", "listed", "crowded"), [(99, 9, []), (2, 9, ["A"]), (0, 1, None)]
)
def test_prices_use_latest_valid_quote(spark, monkeypatch, limit, listed, crowded):
    monkeypatch.setattr(prices, "CROWDED_QUOTES", limit)
    monkeypatch.setattr(prices, "MAX_CROWDED_TICKERS", listed)
    quotes = [
        make_price_row("A", 0, 1.0, 9, hour=0),
        make_price_row("A", 0, 2.0, 2, hour=1),
        make_price_row("A", 0, 3.0, 3, hour=1),
    ]
    for download_id, invalid_price in enumerate(
        [None, float("nan"), float("inf"), 0.0, -1.0], 10
    ):
        quotes += [
            make_price_row("A", 0, invalid_price, download_id, hour=2),
            make_price_row("A", 1, invalid_price, download_id, hour=2),
        ]
    market = make_market(spark, quotes * 2 + [make_price_row("B", 2, 5.0)])
    assert market.crowded == crowded
    assert collect_rows(market.prices()) == [
        ("A", day(0), 0, 3.0),
        ("B", day(2), 1, 5.0),
    ]


def test_asof_date_rolls_forward_to_next_session(spark):
    calendar = TradingCalendar((day(10), day(11), day(14)))
    asof_df = make_asof_df(
        spark, [("A", None), *(("A", day(offset)) for offset in (-900, 11, 12, 15))]
    )
    assert collect_rows(
        prices.asof_next_session(asof_df, calendar),
        "asof_date",
        "session_idx",
        "wait_days",
    ) == [
        (None, None, None),
        (day(-900), 0, 910),
        (day(11), 1, 0),
        (day(12), 2, 2),
        (day(15), None, None),
    ]


def test_min_and_max_dates_are_valid_sessions(spark):
    dates = date.min, day(0), day(1), date.max
    downloads_df = make_df(
        spark,
        "price_downloads",
        [(1, "A", trade_date, 2.0**n, NOON) for n, trade_date in enumerate(dates)],
    )
    assert collect_rows(prices.build_session_table(downloads_df)) == [
        (trade_date, n, 1) for n, trade_date in enumerate(dates)
    ]
    market = Market.of(downloads_df)
    asof_df = make_asof_df(
        spark, [("A", asof_date) for asof_date in (date.min, day(-9), day(1), day(2))]
    )
    assert collect_column(
        prices.asof_next_session(asof_df, market.calendar), "session_date", "asof_date"
    ) == list(dates)
    assert collect_column(
        prices.forward_returns(asof_df, market, [1]), "y_1d", "asof_date"
    ) == [1.0, 1.0, 1.0, None]


def test_lookback_window_features_match_full_history(spark):
    rng = random.Random(3)
    trading_days = {
        "always": range(90),
        "halted": [*range(9), *range(62, 90)],
        "delisted": range(20),
        "late": range(65, 90),
    }
    quote_keys = [(ticker, n) for ticker, days in trading_days.items() for n in days]
    quotes = [
        make_price_row(*key, rng.uniform(5, 50), download_id)
        for key in quote_keys
        for download_id in (1, 2)
    ]
    market = make_market(
        spark,
        [
            *quotes,
            make_price_row("unasked", 60, 1.0),
            make_price_row("unlisted", 60, 1.0),
        ],
    )
    asof_df = make_asof_df(
        spark,
        [
            *((ticker, day(70)) for ticker in (*trading_days, "never")),
            ("unlisted", day(99)),
        ],
    )
    pruned_market = market.leading_up_to(asof_df, 20)
    full_df, pruned_df = (
        prices.with_market_columns(asof_df, m, {"m": 20}, {"v": 20})
        for m in (market, pruned_market)
    )
    assert collect_rows(pruned_df) == collect_rows(full_df)
    quote_counts = dict(collect_rows(pruned_market.quotes.groupBy("ticker").count()))
    assert quote_counts == {
        "always": 21 + 1,
        "halted": 9 + 1,
        "delisted": 0 + 1,
        "late": 6,
    }


def test_session_offsets_use_shared_calendar_and_do_not_wrap(spark):
    market = make_market(
        spark,
        [
            make_price_row("A", 0, 1.0),
            make_price_row("B", 1, 9.0),
            make_price_row("A", 2, 2.0),
        ],
    )
    offset_prices_df = prices.session_offset_prices(
        make_asof_df(spark, [("A", day(0))]), market, [-1, 0, 1, 2, 3]
    )
    assert collect_rows(
        offset_prices_df, "session_offset", "session_date", "adj_close"
    ) == [
        (-1, None, None),
        (0, day(0), 1.0),
        (1, day(1), None),
        (2, day(2), 2.0),
        (3, None, None),
    ]


def test_daily_returns_forward_fill_missing_prices(spark):
    matrix = [
        (day(0), None, 1),
        (day(1), 100.0, 1),
        (day(2), None, 1),
        (day(3), 110.0, 1),
        (day(4), None, 1),
    ]
    downloads_df = prices.unpivot_price_matrix(
        make_df(spark, "trade_date DATE, `A.X` DOUBLE, B INT", matrix)
    )
    market = Market.of(downloads_df).where("ticker = 'A.X'")
    unfilled_returns_df = prices.daily_returns(replace(market, fill_gaps=False))
    assert (
        collect_column(unfilled_returns_df, "daily_return", "trade_date") == [None] * 4
    )
    returns_df = prices.daily_returns(market)
    assert collect_column(returns_df, "daily_return", "trade_date") == [
        None,
        0.0,
        approx(0.1),
        0.0,
    ]
    assert collect_column(returns_df, "filled", "trade_date") == [
        False,
        True,
        False,
        True,
    ]


def test_empty_market_preserves_rows_with_null_market_columns(spark):
    enriched_df = prices.with_market_columns(
        make_asof_df(spark, [("A", day(0))]),
        make_market(spark, []),
        {"m": 1},
        {"v": 2},
        [3],
    )
    assert collect_rows(enriched_df) == [("A", day(0), None, None, None)]


@pytest.mark.parametrize("volatility", [{}, {"short": 2, "long": 70}])
def test_market_columns_match_reference_implementation(spark, volatility):
    rng = random.Random(7)
    trading_days = {
        "always": range(220),
        "late": range(130, 220),
        "delisted": range(20),
        "once": [100],
    }
    closes = {
        ticker: {n: rng.uniform(5, 50) for n in days if n == 100 or rng.random() < 0.8}
        for ticker, days in trading_days.items()
    }
    sessions = sorted({n for closes_by_day in closes.values() for n in closes_by_day})

    def compute_expected(ticker, asof):
        anchor_idx = next((i for i, n in enumerate(sessions) if n >= asof), None)
        if anchor_idx is None:
            return [None] * (2 + len(volatility))
        session_prices = {
            i: closes.get(ticker, {}).get(n) for i, n in enumerate(sessions)
        }
        last_close, returns = None, {}
        for i, close in session_prices.items():
            if last_close:
                returns[i] = (close or last_close) / last_close - 1
            last_close = close or last_close

        def compute_return(start, end):
            return (
                session_prices[end] / session_prices[start] - 1
                if session_prices.get(start) and session_prices.get(end)
                else None
            )

        def compute_volatility(lookback):
            window = [
                returns[i]
                for i in range(anchor_idx - lookback, anchor_idx + 1)
                if i in returns
            ]
            return (
                statistics.stdev(window)
                if anchor_idx > lookback and len(window) > 1
                else None
            )

        return [
            compute_return(anchor_idx - 90, anchor_idx),
            *map(compute_volatility, volatility.values()),
            compute_return(anchor_idx, anchor_idx + 5),
        ]

    lookup_keys = [
        (ticker, n) for ticker in sorted([*closes, "never"]) for n in range(-2, 223)
    ]
    market = make_market(
        spark,
        [
            make_price_row(ticker, *close)
            for ticker, closes_by_day in closes.items()
            for close in closes_by_day.items()
        ],
    )
    asof_df = make_asof_df(spark, [(ticker, day(n)) for ticker, n in lookup_keys])
    actual = collect_rows(
        prices.with_market_columns(asof_df, market, {"momentum": 90}, volatility, [5])
    )
    assert [list(row[2:]) for row in actual] == [
        approx(compute_expected(*key)) for key in lookup_keys
    ]


def test_month_end_asof_join_uses_latest_available_row(spark):
    market = make_market(
        spark,
        [make_price_row("A", n, 1.0) for n in (5, 29, 58, 70, 120)]
        + [make_price_row("B", 89, 1.0)],
    )
    panel_df = make_asof_df(spark, [("A", day(n)) for n in (30, 31, 58, 121)])
    assert collect_rows(
        prices.asof_join_month_ends(panel_df, market), "month_end", "age_days"
    ) == [(day(58), 0), (day(120), 62)]


@pytest.mark.parametrize(("max_words", "most_kept"), [(1000, 400), (1, 3600)])
def test_forward_returns_prefilter_quotes_before_shuffle_without_losing_matches(
    spark, monkeypatch, max_words, most_kept
):
    monkeypatch.setattr("ledgercast.operators.sieve.MAX_WORDS", max_words)
    original_newest_quotes = prices.newest_quotes
    shuffle_inputs = []
    monkeypatch.setattr(
        prices,
        "newest_quotes",
        lambda quotes: shuffle_inputs.append(quotes) or original_newest_quotes(quotes),
    )
    market = make_market(
        spark,
        [
            make_price_row(f"T{ticker}", n, n + 1.0)
            for ticker in range(60)
            for n in range(60)
        ],
    )
    labelled_df = prices.forward_returns(
        make_asof_df(spark, [(f"T{n}", day(n)) for n in range(59)]), market, [1]
    )
    assert collect_column(labelled_df, "y_1d", "asof_date") == [
        (n + 2) / (n + 1) - 1 for n in range(59)
    ]
    assert shuffle_inputs[0].count() <= most_kept


def test_partition_count_scales_with_quote_count_without_changing_volatility(
    spark, monkeypatch
):
    market = make_market(
        spark,
        [
            make_price_row(ticker, n, 1.0 + n * n % 7)
            for ticker in "ABCDEFGHI"
            for n in range(10)
        ],
    )
    asof_df = make_asof_df(spark, [(ticker, day(8)) for ticker in "ABCZ"])
    expected = collect_rows(prices.trailing_volatility(asof_df, market, {"vol": 5}))
    monkeypatch.setattr(prices, "QUOTES_PER_TASK", 10)
    assert market.prices().rdd.getNumPartitions() == 9
    assert (
        collect_rows(prices.trailing_volatility(asof_df, market, {"vol": 5}))
        == expected
    )
