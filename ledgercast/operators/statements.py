"""Merge each company's reports into a wide table and audit them across snapshots.

A *statements* table has one row per ticker and period end, with all 23 measures. Its rows per ticker are bounded
by the number of dates, however often a company restates, so it is safe to partition by ticker.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.domain import (
    CASH_FLOW,
    INCOME_STATEMENT,
    MEASURES,
    PERIOD_END,
    PERIOD_KEY,
    REPORT_KEY,
)
from ledgercast.functions.names import quote, quote_all, text_literal
from ledgercast.operators import features
from ledgercast.operators.relational import (
    with_columns,
    latest_by,
    over,
    struct_array_sql,
    aggregate_by,
)
from ledgercast.operators.reports import (
    VERSION_PRECEDENCE,
    conform_reports,
    unpivot_measures,
)
from ledgercast.runtime import repartition_by_key, estimate_num_partitions

# A pair is a historical period and an as-of period. With its features it takes about 2 KB while a task sorts it.
PERIOD_PAIRS_PER_TASK = 120_000

CHARTED_MEASURES = (
    "totalRevenue",
    "grossProfit",
    "operatingIncome",
    "netIncome",
    "operatingCashflow",
    "capitalExpenditures",
)
CHART_SERIES = {
    "revenue": ("totalRevenue", "netIncome", "grossProfit", "operatingIncome"),
    "margins": ("grossMargin", "operatingMargin", "netMargin"),
    "cash_flow": ("operatingCashflow", "capitalExpenditures", "freeCashFlow"),
}


def _pivot_statements(
    reports: DataFrame,
    company_key: Sequence[str],
    measures: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Full outer join the three statements using a single aggregation. The result is partitioned by ticker."""
    partitioned = repartition_by_key(
        conform_reports(reports, [*company_key, "endpoint", PERIOD_END], measures),
        "ticker",
        num_partitions,
    )
    amounts = {measure: f"max({measure})" for measure in measures}
    return aggregate_by(
        partitioned,
        [*company_key, PERIOD_END],
        has_income=f"bool_or(endpoint = '{INCOME_STATEMENT}')",
        **amounts,
    )


def merge_statements(
    reports: DataFrame,
    company_key: Sequence[str] = ("ticker",),
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per period covered by any statement, for companies with at least one income report."""
    periods = _pivot_statements(reports, company_key, MEASURES, num_partitions)
    return (
        with_columns(periods, has_income=f"bool_or(has_income) {over(company_key)}")
        .where("has_income")
        .drop("has_income")
    )


def income_cash_view(reports: DataFrame) -> DataFrame:
    """Return revenue, profit, margin and cash-flow history, including companies that only have cash-flow reports."""
    chart_reports = reports.where(F.col("endpoint").isin(INCOME_STATEMENT, CASH_FLOW))
    view = features.margins(
        features.free_cash_flow(
            _pivot_statements(chart_reports, ["ticker"], CHARTED_MEASURES)
        )
    )
    return view.select(
        *PERIOD_KEY,
        *CHARTED_MEASURES,
        "freeCashFlow",
        "grossMargin",
        "operatingMargin",
        "netMargin",
    )


def build_chart_points(view: DataFrame) -> DataFrame:
    """Unpivot an :func:`income_cash_view` into one row per company, ``chart``, ``series`` and plotted period.

    The revenue chart includes periods with revenue, and series with a value in any of those periods. Margins are plotted
    where non-null. The cash-flow chart includes all periods, even those with nulls, unless every value is null.
    """
    has_cash_flow = f"count(coalesce({quote_all(CHART_SERIES['cash_flow'])})) {over(['ticker'])} > 0"
    conditions = {
        "revenue": f"totalRevenue IS NOT NULL AND count(totalRevenue + {{series}}) {over(['ticker'])} > 0",
        "margins": "{series} IS NOT NULL",
        "cash_flow": has_cash_flow,
    }
    chart_by_series = {
        series: chart
        for chart, series_names in CHART_SERIES.items()
        for series in series_names
    }
    flagged = with_columns(
        view,
        **{
            f"_{series}": conditions[chart].format(series=series)
            for series, chart in chart_by_series.items()
        },
    )
    points_sql = struct_array_sql(
        {
            "chart": text_literal(chart),
            "series": text_literal(series),
            "point_value": series,
            "shown": f"_{series}",
        }
        for series, chart in chart_by_series.items()
    )
    visible_points = flagged.selectExpr(*PERIOD_KEY, f"inline({points_sql})").where(
        "shown"
    )
    return visible_points.select("ticker", "chart", "series", PERIOD_END, "point_value")


def estimate_history_partitions(versions: DataFrame) -> int | None:
    """Estimate partitions to build and merge :func:`get_point_in_time_reports` rows, which fan out after the last shuffle."""
    period_counts = aggregate_by(
        versions, ["ticker"], n=f"count(DISTINCT {PERIOD_END})"
    )
    [n_pairs] = period_counts.selectExpr("zeroifnull(sum(n * (n + 1) DIV 2))").first()
    return estimate_num_partitions(
        versions.sparkSession, n_pairs, PERIOD_PAIRS_PER_TASK
    )


def get_point_in_time_reports(
    versions: DataFrame, lag_days: int, num_partitions: int | None = None
) -> DataFrame:
    """For each income period, return the company's reports up to that period as of the date it became available.

    The ``seen_from`` struct holds the ``period_end``, the ``asof_date`` (the later of ``lag_days`` after period end and
    the day after the first income filing, in UTC) and whether any report for the period was ``filed_later``. Versions are
    first deduplicated per filing day, so a ticker's rows are bounded by the number of dates and stay in its partition.
    """
    filing_date_sql = "date(timestampadd(MICROSECOND, unix_micros(filed_at), TIMESTAMP_NTZ '1970-01-01 00:00:00'))"
    dated = with_columns(versions, _known_from=f"date_add({filing_date_sql}, 1)")
    daily_versions = repartition_by_key(
        latest_by(dated, [*REPORT_KEY, "_known_from"], VERSION_PRECEDENCE),
        "ticker",
        num_partitions,
    )
    intervals = with_columns(
        daily_versions,
        _replaced_on=f"lead(_known_from) {over(REPORT_KEY, '_known_from')}",
        _first_income=f"endpoint = '{INCOME_STATEMENT}' AND row_number() {over(REPORT_KEY, '_known_from')} = 1",
        _last_news=f"max(_known_from) {over(PERIOD_KEY)}",
        _usable_from=f"greatest(date_add({PERIOD_END}, {lag_days:d}), _known_from)",
    )
    asof_struct = f"struct({PERIOD_END} AS period_end, _usable_from AS asof_date, _last_news > _usable_from AS filed_later)"
    with_asof_periods = with_columns(
        intervals,
        _views=f"collect_list(IF(_first_income, {asof_struct}, NULL)) {over(['ticker'])}",
    )
    is_effective = "_known_from <= seen_from.asof_date AND (_replaced_on IS NULL OR seen_from.asof_date < _replaced_on)"
    history = with_asof_periods.selectExpr("*", "explode(_views) AS seen_from").where(
        f"{PERIOD_END} <= seen_from.period_end"
    )
    return history.where(is_effective).select(
        "seen_from", *versions.drop(*VERSION_PRECEDENCE).columns
    )


def statement_gaps(reports: DataFrame) -> DataFrame:
    """Count the reports missing each measure and the companies that never report it, per snapshot and response shape."""
    source_key = ["snapshot_name", "shape"]
    non_null_counts = {measure: f"count({measure})" for measure in MEASURES}
    counts_by_file = aggregate_by(
        reports,
        [*source_key, "ticker", "endpoint"],
        n_reports="count(*)",
        **non_null_counts,
    )
    return aggregate_by(
        unpivot_measures(counts_by_file, [*source_key, "n_reports"]).withColumnRenamed(
            "amount", "n_filled"
        ),
        [*source_key, "measure"],
        reports="sum(n_reports)",
        missing="sum(n_reports - n_filled)",
        missing_rate="sum(n_reports - n_filled) / sum(n_reports)",
        tickers="count(*)",
        tickers_without="count_if(n_filled = 0)",
    )


def find_restatements(reports: DataFrame, new_snapshot: str) -> DataFrame:
    """Return the amounts that differ between the two snapshots in ``reports``; ``new_snapshot`` names the later one.

    Statements with reports in only one snapshot are excluded: they indicate a failed download, not a restatement.
    """
    flagged = with_columns(
        reports, is_new=f"snapshot_name = {text_literal(new_snapshot)}"
    )
    window = over(["ticker", "endpoint"])
    matched = with_columns(
        flagged, in_both=f"bool_or(is_new) {window} AND bool_or(NOT is_new) {window}"
    ).where("in_both")
    compared = aggregate_by(
        unpivot_measures(matched, [*REPORT_KEY, "is_new"]),
        [*REPORT_KEY, "measure"],
        old_amount="max(IF(is_new, NULL, amount))",
        new_amount="max(IF(is_new, amount, NULL))",
    )
    change_kind_sql = "CASE WHEN old_amount IS NULL THEN 'added' WHEN new_amount IS NULL THEN 'withdrawn' ELSE 'restated' END"
    return with_columns(
        compared.where("old_amount IS DISTINCT FROM new_amount"),
        change_kind=change_kind_sql,
    )


def find_changed_reports(
    existing: DataFrame, incoming: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return one statement's new or changed incoming reports, tagged as inserted or updated in ``last_action``."""
    measures_struct = f"struct({quote_all(measures)})"
    joined = incoming.join(
        existing.selectExpr(*PERIOD_KEY, f"{measures_struct} AS stored"),
        list(PERIOD_KEY),
        "left",
    )
    return joined.where(f"stored IS DISTINCT FROM {measures_struct}").selectExpr(
        *PERIOD_KEY,
        "IF(stored IS NULL, 'inserted', 'updated') AS last_action",
        *map(quote, measures),
    )
