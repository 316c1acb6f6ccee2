"""Deduplicate prices from overlapping downloads and compute price-based features and labels.

Offsets are measured in sessions of the shared trading calendar, not in days on which a given ticker has a price.
Input rows must have ``ticker`` and ``asof_date`` columns; their *anchor* is the first session on or after that date.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.names import quote, quote_all
from ledgercast.functions.numeric import finite_or_null, growth
from ledgercast.operators.calendar import TradingCalendar
from ledgercast.operators.relational import (
    with_columns,
    latest_by,
    over,
    select_columns,
    struct_array_sql,
    aggregate_by,
    unpivot_numeric,
)
from ledgercast.operators.sieve import apply_bloom_filter
from ledgercast.profiles import (
    LABEL_HORIZON,
    MOMENTUM_SPANS,
    VOLATILITY_SPANS,
    get_label_column,
)
from ledgercast.runtime import (
    broadcast_if_small,
    materialize,
    repartition_by_key,
    estimate_num_partitions,
)

PRICE_KEY = ("ticker", "trade_date")
PRICE_PRECEDENCE = ("downloaded_at", "download_id")
SESSIONS_PER_BLOCK = 64

# A ticker that appears in every download can account for a large share of all quotes. It is treated as a skewed key
# above this quote count, which is more than a century of sessions.
CROWDED_QUOTES = 30_000
MAX_CROWDED_TICKERS = 1_000

# A quote takes about 10 bytes in a shuffle, but over 100 while a task sorts it.
QUOTES_PER_TASK = 1_250_000


def filter_valid_quotes(downloads: DataFrame) -> DataFrame:
    """Keep quotes with a positive, finite price. An invalid value must never supersede an older valid one."""
    return downloads.where("adj_close > 0 AND adj_close < double('inf')")


def newest_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes by ticker and date, keeping the latest download."""
    return latest_by(quotes, PRICE_KEY, PRICE_PRECEDENCE)


def unpivot_price_matrix(
    matrix: DataFrame, date_column: str = "trade_date"
) -> DataFrame:
    """Unpivot a wide table of adjusted closes (one row per date, one column per ticker) into a single download."""
    tickers = [column for column in matrix.columns if column != date_column]
    return unpivot_numeric(
        matrix, [date_column], tickers, "ticker", "adj_close"
    ).selectExpr(
        "0L AS download_id",
        "ticker",
        f"date({quote(date_column)}) AS trade_date",
        "adj_close",
        "timestamp_seconds(0) AS downloaded_at",
    )


@dataclass(frozen=True)
class Market:
    """Valid quotes, possibly with duplicates, and the trading calendar of all dates that have a quote.

    ``settled`` means the quotes are already deduplicated by ticker and date. If ``fill_gaps`` is false, daily returns
    and volatility exclude price changes across sessions that have no price.
    """

    quotes: DataFrame
    calendar: TradingCalendar
    settled: bool = False
    fill_gaps: bool = True

    @classmethod
    def of(cls, downloads: DataFrame) -> "Market":
        """Build a market from downloads, deriving the calendar in one column-pruned scan."""
        quotes = filter_valid_quotes(downloads)
        return cls(quotes, TradingCalendar.of(quotes))

    @property
    def crowded(self) -> list[str] | None:
        """Skewed tickers whose duplicates could overload a task; ``None`` means any ticker may be skewed."""
        return [] if self.settled else self._census[1]

    @cached_property
    def _census(self) -> tuple[int, list[str] | None]:
        """The total quote count and the skewed tickers (:attr:`crowded`), computed in one scan."""
        counts = materialize(aggregate_by(self.quotes, ["ticker"], n="count(*)"))
        [n_quotes] = counts.selectExpr("zeroifnull(sum(n))").first()
        skewed_rows = (
            counts.where(f"n > {CROWDED_QUOTES}")
            .orderBy("ticker")
            .take(MAX_CROWDED_TICKERS + 1)
        )
        return n_quotes, (
            [row.ticker for row in skewed_rows]
            if len(skewed_rows) <= MAX_CROWDED_TICKERS
            else None
        )

    def where(self, condition: Column | str) -> "Market":
        """Filter the quotes, leaving the calendar unchanged."""
        return replace(self, quotes=self.quotes.where(condition))

    def on(self, sessions: Iterable[date]) -> "Market":
        """Filter to the given sessions and deduplicate. Dates are inlined as literals to enable file skipping."""
        date_literals = ", ".join(f"DATE '{session}'" for session in sessions)
        return self._settling(
            self.quotes.where(
                f"trade_date IN ({date_literals})" if date_literals else "false"
            )
        )

    def leading_up_to(self, df: DataFrame, lookback: int) -> "Market":
        """Keep the quotes needed for prices and returns over the ``lookback`` window ending at each ticker's anchor.

        These are the quotes in the window plus the last price before it, which is forward-filled for a halted ticker.
        All others are dropped before any shuffle. ``df`` must have one row per ticker and should be materialized.
        """
        calendar = self.calendar
        anchors = df.selectExpr(
            "ticker", f"{calendar.next_session('asof_date')} AS _anchor"
        ).dropna()
        n_tickers, min_anchor, max_anchor = anchors.selectExpr(
            "count(*)", "min(_anchor)", "max(_anchor)"
        ).first()
        if not n_tickers:
            return self.on([])
        start_sql = calendar.date_of(f"greatest(_anchor - {lookback:d}, 0)")
        windows = anchors.selectExpr(
            "ticker",
            f"{start_sql} AS _from",
            f"{calendar.date_of('_anchor')} AS _until",
        )
        quotes = self.quotes.join(broadcast_if_small(windows, n_tickers), "ticker")

        # The literal bounds are redundant with the per-ticker windows, but allow predicate pushdown to the scan.
        bound_indices = min_anchor - lookback, max_anchor - lookback, max_anchor
        min_start, max_start, max_end = (
            f"DATE '{calendar.sessions[max(idx, 0)]}'" for idx in bound_indices
        )
        in_window = quotes.where(
            f"trade_date BETWEEN _from AND _until AND trade_date BETWEEN {min_start} AND {max_end}"
        )
        before_window = quotes.where(f"trade_date < _from AND trade_date < {max_start}")
        carried_forward = latest_by(
            before_window, ["ticker"], ["trade_date", *PRICE_PRECEDENCE]
        )
        return self._settling(
            in_window.unionByName(carried_forward).drop("_from", "_until")
        )

    def prices(self) -> DataFrame:
        """Return the latest downloaded price per ticker and session, partitioned by ticker and sorted by date.

        Most quotes are shuffled only once, by ticker. Skewed tickers are first deduplicated to one quote per session.
        """
        window = over(
            ["ticker"],
            ", ".join(
                ["trade_date", *(f"{column} DESC" for column in PRICE_PRECEDENCE)]
            ),
        )
        quotes = self._without_crowds()
        if not self.settled and (
            num_partitions := estimate_num_partitions(
                quotes.sparkSession, self._census[0], QUOTES_PER_TASK
            )
        ):
            quotes = repartition_by_key(quotes, "ticker", num_partitions)
        flagged = with_columns(
            quotes, _is_newest=f"lag(trade_date) {window} IS DISTINCT FROM trade_date"
        )
        session_sql = self.calendar.next_session("trade_date")
        return flagged.where("_is_newest").selectExpr(
            *PRICE_KEY, f"{session_sql} AS session_idx", "adj_close"
        )

    def _settling(self, subset: DataFrame) -> "Market":
        """Deduplicate a small subset of quotes up front, which is cheaper than another scan to detect skew."""
        return replace(
            self, quotes=subset if self.settled else newest_quotes(subset), settled=True
        )

    def _without_crowds(self) -> DataFrame:
        if self.crowded is None:
            return newest_quotes(self.quotes)
        if not self.crowded:
            return self.quotes
        is_skewed = F.col("ticker").isin(*self.crowded)
        return self.quotes.where(~is_skewed).unionByName(
            newest_quotes(self.quotes.where(is_skewed))
        )


def build_session_table(downloads: DataFrame) -> DataFrame:
    """Build the trading calendar as a table, with the number of tickers priced in each session."""
    ticker_counts = materialize(
        aggregate_by(
            filter_valid_quotes(downloads),
            ["trade_date"],
            tickers="count(DISTINCT ticker)",
        )
    )
    session_sql = TradingCalendar.of(ticker_counts).next_session("trade_date")
    return ticker_counts.selectExpr(
        "trade_date", f"{session_sql} AS session_idx", "tickers"
    )


def get_prices_for_rows(
    df: DataFrame, market: Market, padding: int = LABEL_HORIZON
) -> DataFrame:
    """Return prices for the tickers in ``df`` over its anchor range, extended by ``padding`` sessions on each side."""
    calendar = market.calendar
    last_idx = len(market.calendar) - 1
    anchor_sql = f"coalesce({calendar.next_session('asof_date')}, {last_idx})"
    min_anchor, max_anchor = (
        df.selectExpr(f"{anchor_sql} AS anchor")
        .selectExpr("min(anchor)", "max(anchor)")
        .first()
    )
    if min_anchor is None or not calendar:
        return market.on([]).prices()
    start = calendar.sessions[max(min_anchor - padding, 0)]
    end = calendar.sessions[min(max_anchor + padding, last_idx)]
    in_range = market.where(F.col("trade_date").between(start, end))
    return in_range.prices().join(df.select("ticker").distinct(), "ticker", "left_semi")


def asof_next_session(df: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Add the first session on or after each row's ``asof_date`` and the number of days until that session."""
    anchored = with_columns(df, session_idx=calendar.next_session("asof_date"))
    dated = with_columns(anchored, session_date=calendar.date_of("session_idx"))
    return with_columns(dated, wait_days="datediff(session_date, asof_date)")


def with_offset_prices(
    df: DataFrame, market: Market, offsets: Mapping[str, int]
) -> DataFrame:
    """Add a column per entry of ``offsets`` with the price at that session offset from the anchor, or null if missing.

    Only the required sessions are read, and a Bloom filter drops nearly all other tickers' quotes before the shuffle.
    Prices are collected into one map per ticker, so input that is already partitioned by ticker is not reshuffled.
    The number of distinct anchors and the size of each map are bounded by the calendar length.
    """
    anchored = with_columns(df, _anchor=market.calendar.next_session("asof_date"))
    sessions = dict(enumerate(market.calendar.sessions))
    ticker_anchors = materialize(select_columns(anchored, "ticker", "_anchor")).dropna()
    anchor_counts = dict(ticker_anchors.groupBy("_anchor").count().collect())
    required_indices = {
        anchor + offset for anchor in anchor_counts for offset in offsets.values()
    } & sessions.keys()
    dates_sql = ", ".join(
        market.calendar.date_of(f"_anchor + {offset:d}") for offset in offsets.values()
    )
    keys = ticker_anchors.selectExpr(
        "ticker", f"explode(array({dates_sql})) AS trade_date"
    )
    filtered_market = replace(
        market,
        quotes=apply_bloom_filter(
            market.quotes, keys, len(offsets) * sum(anchor_counts.values())
        ),
    )
    closes = _collect_closes_by_ticker(
        filtered_market.on(sessions[idx] for idx in sorted(required_indices))
    )
    lookups = {
        name: f"_closes[_anchor + {offset:d}]" for name, offset in offsets.items()
    }
    return select_columns(
        with_columns(anchored.join(closes, "ticker", "left"), **lookups),
        *df.columns,
        *offsets,
    )


def session_offset_prices(
    df: DataFrame, market: Market, offsets: Sequence[int]
) -> DataFrame:
    """Return one row per input row and ``session_offset`` from its anchor, with the session date and price, if any."""
    price_columns = _price_columns(offsets)
    entries_sql = struct_array_sql(
        {"session_offset": str(offset), "adj_close": name}
        for name, offset in price_columns.items()
    )
    exploded = with_offset_prices(df, market, price_columns).selectExpr(
        "*", f"inline({entries_sql})"
    )
    session_date = market.calendar.date_of(
        f"{market.calendar.next_session('asof_date')} + session_offset"
    )
    return select_columns(
        with_columns(exploded, session_date=session_date),
        *df.columns,
        "session_offset",
        "session_date",
        "adj_close",
    )


def daily_returns(market: Market) -> DataFrame:
    """Compute each ticker's return for every session from its first price to the end of the calendar.

    Missing prices are forward-filled and flagged as ``filled``, with a return of 0; the next price reflects the full change.
    """
    returns = _explode_session_returns(_build_price_intervals(market), market.fill_gaps)
    return with_columns(returns, trade_date=market.calendar.date_of("session_idx"))


def _build_price_intervals(market: Market) -> DataFrame:
    """Return each price with the base price for its return (``previous``) and its duration in sessions (``held``)."""
    window = over(["ticker"], "trade_date")
    previous_sql = f"lag(adj_close) {window}"
    if not market.fill_gaps:
        previous_sql = (
            f"IF(lag(session_idx) {window} = session_idx - 1, {previous_sql}, NULL)"
        )
    duration_sql = (
        f"lead(session_idx, 1, {len(market.calendar)}) {window} - session_idx"
    )
    return with_columns(market.prices(), previous=previous_sql, held=duration_sql)


def _explode_session_returns(
    price_intervals: DataFrame, fill_gaps: bool, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode price intervals into one return per session, passing through the ``keep`` columns."""
    gap_return = "0D" if fill_gaps else "NULL"
    exploded = price_intervals.selectExpr(
        "*", "posexplode(array_repeat(true, held)) AS (age, _)"
    )
    return exploded.selectExpr(
        "ticker",
        "session_idx + age AS session_idx",
        "adj_close",
        f"IF(age > 0, {gap_return}, {growth('adj_close', 'previous')}) AS daily_return",
        "age > 0 AS filled",
        *map(quote, keep),
    )


def _with_offset_prices_and_volatility(
    df: DataFrame, market: Market, offsets: Mapping[str, int], spans: Mapping[str, int]
) -> DataFrame:
    """Add the :func:`with_offset_prices` columns and trailing volatility in one pass over the daily returns.

    A sliding window would compute a standard deviation for every session, though only one in sixty is an anchor.
    Instead, a per-ticker index maps blocks of sessions to the anchors that need them, and each return is matched to
    only those. Quotes are shuffled and sorted once, and returns are never buffered: tasks emit only one row per anchor.
    """
    lookback = max(spans.values())

    def block_id_sql(session_sql: str) -> str:
        return f"(({session_sql}) DIV {SESSIONS_PER_BLOCK})"

    def stddev_sql(span: int) -> str:
        return finite_or_null(
            f"stddev_samp(IF(_offset BETWEEN -{span:d} AND 0 AND _anchor > {span:d}, daily_return, NULL))"
        )

    anchored = with_columns(df, _anchor=market.calendar.next_session("asof_date"))
    lookback_blocks = f"sequence({block_id_sql(f'_anchor - {lookback:d}')}, {block_id_sql('_anchor')})"
    offset_blocks = f"array({', '.join(block_id_sql(f'_anchor + {offset:d}') for offset in offsets.values())})"
    anchor_blocks = select_columns(anchored, "ticker", "_anchor").repartition("ticker")
    anchor_blocks = anchor_blocks.selectExpr(
        "*", f"explode(array_union({lookback_blocks}, {offset_blocks})) AS _block"
    )
    anchors_by_block = aggregate_by(
        anchor_blocks, ["ticker", "_block"], _anchors="collect_set(_anchor)"
    )
    block_index = aggregate_by(
        anchors_by_block, ["ticker"], _index=_map_agg_sql("_block", "_anchors")
    )

    # Join while Spark still knows the prices are sorted. Joining after gap filling would re-sort every session.
    indexed = _build_price_intervals(market).join(block_index, "ticker")
    anchor_returns = (
        _explode_session_returns(indexed, market.fill_gaps, keep=["_index"])
        .selectExpr(
            "*", f"explode_outer(_index[{block_id_sql('session_idx')}]) AS _anchor"
        )
        .selectExpr("*", "session_idx - _anchor AS _offset")
        .where(
            f"_offset BETWEEN -{lookback:d} AND 0 OR _offset IN ({', '.join(map(str, offsets.values()))})"
        )
    )
    aggregates = {
        **{
            name: f"max(IF(_offset = {offset:d} AND NOT filled, adj_close, NULL))"
            for name, offset in offsets.items()
        },
        **{name: stddev_sql(span) for name, span in spans.items()},
    }
    # Shuffle the small aggregates, so the tasks holding the quotes do not also have to fetch and sort the input rows.
    by_anchor = aggregate_by(anchor_returns, ["ticker", "_anchor"], **aggregates).hint(
        "rebalance", "ticker"
    )
    by_ticker = aggregate_by(
        by_anchor,
        ["ticker"],
        _found=_map_agg_sql("_anchor", f"struct({quote_all(aggregates)})"),
    )
    joined = with_columns(
        anchored.join(by_ticker, "ticker", "left"), _own="_found[_anchor]"
    )
    return joined.selectExpr(*map(quote, df.columns), "_own.*")


def with_market_columns(
    df: DataFrame,
    market: Market,
    momentum: Mapping[str, int] | None = None,
    volatility: Mapping[str, int] | None = None,
    horizons: Sequence[int] = (),
) -> DataFrame:
    """Add any combination of momentum, volatility and forward returns in one pass over the prices, preserving all rows.

    ``momentum`` and ``volatility`` map column names to lookback lengths in sessions. The keys of ``df`` are read
    twice, so materialize it first if it is expensive to compute.
    """
    momentum, volatility = momentum or {}, volatility or {}
    price_columns = _price_columns(
        {0, *(-span for span in momentum.values()), *horizons}
    )
    if volatility:
        priced = _with_offset_prices_and_volatility(
            df, market, price_columns, volatility
        )
    else:
        priced = with_offset_prices(df, market, price_columns)

    column_by_offset = {offset: name for name, offset in price_columns.items()}
    momentum_exprs = {
        name: growth(column_by_offset[0], column_by_offset[-span])
        for name, span in momentum.items()
    }
    label_exprs = {
        get_label_column(horizon): growth(
            column_by_offset[horizon], column_by_offset[0]
        )
        for horizon in horizons
    }
    return select_columns(
        with_columns(priced, **momentum_exprs, **label_exprs),
        *df.columns,
        *momentum_exprs,
        *volatility,
        *label_exprs,
    )


def price_momentum(
    df: DataFrame, market: Market, spans: Mapping[str, int] = MOMENTUM_SPANS
) -> DataFrame:
    """Add the return over each span ending at the anchor, or null if either price is missing."""
    return with_market_columns(df, market, momentum=spans)


def trailing_volatility(
    df: DataFrame, market: Market, spans: Mapping[str, int] = VOLATILITY_SPANS
) -> DataFrame:
    """Add the sample standard deviation of daily returns from each span's start to the anchor, inclusive."""
    return with_market_columns(df, market, volatility=spans)


def forward_returns(
    df: DataFrame, market: Market, horizons: Sequence[int] = (LABEL_HORIZON,)
) -> DataFrame:
    """Add the return over each horizon starting at the anchor, or null if either price is missing."""
    return with_market_columns(df, market, horizons=horizons)


def asof_join_month_ends(panel: DataFrame, market: Market) -> DataFrame:
    """Return the latest public panel row as of each month's last session, for each ticker priced in that session."""
    months = market.calendar.month_ends()
    starts = with_columns(panel, _from=months.next_session("asof_date"))
    intervals = with_columns(
        starts,
        _until=f"coalesce(lead(_from) {over(['ticker'], 'asof_date')}, {len(months)})",
    )
    monthly = intervals.selectExpr(
        "*", "explode(IF(_from < _until, sequence(_from, _until - 1), NULL)) AS _month"
    )
    closes = _collect_closes_by_ticker(market.on(months.sessions))
    joined = with_columns(monthly, month_end=months.date_of("_month")).join(
        closes, "ticker"
    )
    return joined.selectExpr(
        "month_end",
        *map(quote, panel.columns),
        "datediff(month_end, asof_date) AS age_days",
        f"_closes[{market.calendar.next_session('month_end')}] AS adj_close",
    ).where("adj_close IS NOT NULL")


def _collect_closes_by_ticker(market: Market) -> DataFrame:
    return aggregate_by(
        market.prices(), ["ticker"], _closes=_map_agg_sql("session_idx", "adj_close")
    )


def _map_agg_sql(key: str, value: str) -> str:
    """Build a SQL aggregate that collects entries into a map. Intended for groups with at most one row per session."""
    return f"map_from_entries(collect_list(struct({key}, {value})))"


def _price_columns(offsets: Iterable[int]) -> dict[str, int]:
    return {f"_price_{idx}": offset for idx, offset in enumerate(sorted(offsets))}
