"""Tests for type coercion and merging of financial statements. The malformed values are synthetic."""

from datetime import date, timedelta

from ledgercast.domain import BALANCE_SHEET, INCOME_STATEMENT, MEASURES
from ledgercast.operators.envelopes import find_envelopes
from ledgercast.operators.relational import union_panels
from ledgercast.operators.reports import (
    coerce_reports,
    conform_reports,
    get_latest_reports,
    feed_versions,
    unnest_reports,
)
from ledgercast.operators.statements import (
    income_cash_view,
    merge_statements,
    find_restatements,
)
from tests.builders import (
    NOON,
    collect_column,
    day,
    make_envelope,
    make_df,
    raw_files,
    collect_rows,
)

MARCH, JUNE = date(2024, 3, 31), date(2024, 6, 30)


def unnest_responses(spark, responses: dict, *periods: str):
    files = raw_files(
        spark,
        {
            f"{path}.json": make_envelope(response)
            for path, response in responses.items()
        },
    )
    return unnest_reports(find_envelopes(files), periods or ["quarterly"])


def test_only_decimal_numbers_are_parsed_as_amounts(spark):
    valid_cases = [
        ("1000", 1000),
        (" 12 ", 12),
        ("-1.2E+03", -1200),
        ("+.5", 0.5),
        ("7.", 7),
        (0.1, 0.1),
        (1e300, 1e300),
    ]
    invalid_values = [
        "None",
        "",
        "NaN",
        "inf",
        "1,200",
        "1d",
        "0x10",
        "1\n",
        "1e301",
        "١",
        1.7e308,
        True,
        None,
        [1],
        {"a": 1},
    ]
    values = [raw_value for raw_value, _ in valid_cases] + invalid_values
    response = [
        {"date": str(day(n)), "revenue": value} for n, value in enumerate(values)
    ]
    amounts = collect_column(
        unnest_responses(spark, {"s/A/income_statement": response}),
        "totalRevenue",
        "fiscalDateEnding",
    )
    assert amounts == [expected for _, expected in valid_cases] + [None] * len(
        invalid_values
    )


def test_drops_reports_with_invalid_dates_and_keeps_first_per_date(spark):
    dates = [
        "2024-03-31 16:00:00",
        "2024-03-31",
        "2024-02-30",
        "2024-6-30",
        "0000-01-01",
        "TTM",
        None,
        20240630,
    ]
    reports = [
        None,
        5,
        *(
            {"fiscalDateEnding": raw_date, "netIncome": n}
            for n, raw_date in enumerate(dates)
        ),
    ]
    reports_df = unnest_responses(
        spark, {"s/A/income_statement": {"quarterlyReports": reports}}
    )
    assert collect_rows(reports_df, "fiscalDateEnding", "netIncome") == [(MARCH, 0.0)]


def test_aliases_apply_only_to_arrays_without_canonical_field_name(spark):
    march = {"date": str(MARCH), "revenue": 1}
    june = {"date": str(JUNE), "revenue": 2}
    responses = {
        "s/aliased/income_statement": [march, june | {"totalrevenue": 9}],
        "s/mixed/income_statement": [march, june | {"totalRevenue": None}],
        "s/object/income_statement": {
            "quarterlyReports": [march | {"fiscalDateEnding": str(MARCH)}, june]
        },
        "s/redated/income_statement": [
            march,
            {"fiscalDateEnding": str(JUNE), "revenue": 3},
        ],
    }
    assert collect_rows(
        unnest_responses(spark, responses), "ticker", "fiscalDateEnding", "totalRevenue"
    ) == [
        ("aliased", MARCH, 1.0),
        ("aliased", JUNE, 2.0),
        ("mixed", MARCH, None),
        ("mixed", JUNE, None),
        ("object", MARCH, None),
        ("redated", JUNE, 3.0),
    ]


def test_period_filters_object_responses_but_not_array_responses(spark):
    report = {"fiscalDateEnding": str(MARCH), "netIncome": 1}
    responses = {
        "s/A/income_statement": {
            "quarterlyReports": [report],
            "annualReports": [report | {"netIncome": 4}],
        },
        "s/B/income_statement": [report],
        "s/C/income_statement": {"annualReports": "none"},
    }
    assert collect_rows(
        unnest_responses(spark, responses, "annual"), "ticker", "netIncome"
    ) == [("A", 4.0), ("B", 1.0)]


def test_statements_merge_on_exact_dates_for_tickers_with_income_statements(spark):
    responses = {
        "s/A/income_statement": [{"date": str(MARCH)}],
        "s/A/cashflow_statement": [
            {"date": str(MARCH), "netIncome": 9, "capitalExpenditure": -2}
        ],
        "s/A/balance_sheet": {
            "quarterlyReports": [{"fiscalDateEnding": "2024-03-30", "totalAssets": "5"}]
        },
        "s/B/cashflow_statement": [
            {"date": str(MARCH), "operatingCashflow": 3, "capitalExpenditure": -2}
        ],
    }
    reports_df = unnest_responses(spark, responses)
    columns = (
        "ticker",
        "fiscalDateEnding",
        "netIncome",
        "totalAssets",
        "capitalExpenditures",
    )
    assert collect_rows(merge_statements(reports_df), *columns) == [
        ("A", date(2024, 3, 30), None, 5.0, None),
        ("A", MARCH, None, None, -2.0),
    ]
    assert collect_rows(income_cash_view(reports_df), "ticker", "freeCashFlow") == [
        ("A", None),
        ("B", 5.0),
    ]


def test_restatements_compare_only_statements_present_in_both_snapshots(spark):
    responses = {
        "1/A/income_statement": [
            {"date": str(MARCH), "revenue": 1, "grossProfit": 5, "netIncome": 7}
        ],
        "2/A/income_statement": [
            {"date": str(MARCH), "revenue": 2, "netIncome": 7},
            {"date": str(JUNE), "revenue": 3},
        ],
        "2/A/balance_sheet": [{"date": str(MARCH), "totalAssets": 1}],
    }
    assert collect_rows(
        find_restatements(unnest_responses(spark, responses), "2"),
        "change_kind",
        "old_amount",
        "new_amount",
    ) == [
        ("added", None, 3.0),
        ("restated", 1.0, 2.0),
        ("withdrawn", 5.0, None),
    ]


def test_latest_filed_version_replaces_entire_feed_report(spark):
    restated_at = NOON + timedelta(hours=1)
    income_rows = [
        (9, "A", MARCH, NOON, 1.0, 1.0),
        (2, "A", MARCH, restated_at, 2.0, 2.0),
        (3, "A", MARCH, restated_at, float("nan"), 3.0),
        (3, "A", MARCH, restated_at, float("nan"), 3.0),
        (4, "A", None, restated_at, 4.0, 4.0),
    ]
    tables = {
        INCOME_STATEMENT: make_df(spark, "income_reports", income_rows),
        BALANCE_SHEET: make_df(spark, "balance_reports", []),
    }
    assert collect_rows(
        get_latest_reports(feed_versions(tables)), "totalRevenue", "grossProfit"
    ) == [(None, 3.0)]


def test_external_reports_are_cast_unioned_and_conformed_to_schema(spark):
    string_df = make_df(
        spark,
        "fiscalDateEnding STRING, netIncome STRING, remark STRING",
        [("2024-03-31T00", "1e3", "x")],
    )
    numeric_df = make_df(spark, "fiscalDateEnding DATE, inventory BIGINT", [(JUNE, 5)])
    conformed_df = conform_reports(
        union_panels(map(coerce_reports, [string_df, numeric_df])), ["fiscalDateEnding"]
    )
    assert conformed_df.dtypes == [
        ("fiscalDateEnding", "date"),
        *((measure, "double") for measure in MEASURES),
    ]
    assert collect_rows(conformed_df, "fiscalDateEnding", "netIncome", "inventory") == [
        (MARCH, 1000.0, None),
        (JUNE, None, 5.0),
    ]
