"""Data provider definitions: endpoints, statement fields and reporting periods."""

from typing import NamedTuple

from ledgercast.errors import ConfigurationError

PRIMARY_PROVIDER = "FMP"
FALLBACK_PROVIDER = "ALPHA_VANTAGE"
NO_PROVIDER = "NONE"

INCOME_STATEMENT = "income_statement"
BALANCE_SHEET = "balance_sheet"
CASH_FLOW = "cashflow_statement"


class Endpoint(NamedTuple):
    """A document type and its API route at each provider."""

    name: str
    fmp_route: str
    av_function: str


# Public API routes. The fallback provider serves the last three from a single company overview.
ENDPOINTS = (
    Endpoint(INCOME_STATEMENT, "income-statement", "INCOME_STATEMENT"),
    Endpoint(BALANCE_SHEET, "balance-sheet-statement", "BALANCE_SHEET"),
    Endpoint(CASH_FLOW, "cash-flow-statement", "CASH_FLOW"),
    Endpoint("ratios", "ratios", "OVERVIEW"),
    Endpoint("key_metrics", "key-metrics", "OVERVIEW"),
    Endpoint("enterprise_values", "enterprise-values", "OVERVIEW"),
)

PERIOD_END = "fiscalDateEnding"

# Measures extracted from each statement, using the field names of object-shaped responses.
STATEMENT_MEASURES = {
    INCOME_STATEMENT: (
        "totalRevenue",
        "grossProfit",
        "operatingIncome",
        "netIncome",
        "researchAndDevelopment",
        "sellingGeneralAndAdministrative",
        "depreciationAndAmortization",
        "costOfRevenue",
        "operatingExpenses",
    ),
    BALANCE_SHEET: (
        "totalAssets",
        "totalLiabilities",
        "totalShareholderEquity",
        "cashAndCashEquivalentsAtCarryingValue",
        "shortTermInvestments",
        "longTermDebt",
        "totalCurrentAssets",
        "totalCurrentLiabilities",
        "inventory",
    ),
    CASH_FLOW: (
        "operatingCashflow",
        "capitalExpenditures",
        "cashflowFromInvestment",
        "cashflowFromFinancing",
        "dividendPayout",
    ),
}
STATEMENTS = tuple(STATEMENT_MEASURES)
MEASURES = tuple(
    measure for measures in STATEMENT_MEASURES.values() for measure in measures
)

# Equivalent field names in array-shaped responses. "Activites" is the provider's own spelling.
FIELD_ALIASES = {
    PERIOD_END: "date",
    "totalRevenue": "revenue",
    "totalShareholderEquity": "totalEquity",
    "cashAndCashEquivalentsAtCarryingValue": "cashAndCashEquivalents",
    "operatingCashflow": "netCashProvidedByOperatingActivities",
    "capitalExpenditures": "capitalExpenditure",
    "cashflowFromInvestment": "netCashUsedForInvestingActivites",
    "cashflowFromFinancing": "netCashUsedProvidedByFinancingActivities",
    "dividendPayout": "dividendsPaid",
}

ENVELOPE_KEY = ("snapshot_name", "ticker", "endpoint")
REPORT_KEY = ("ticker", "endpoint", PERIOD_END)
PERIOD_KEY = ("ticker", PERIOD_END)
IDENTIFIERS = (*PERIOD_KEY, "asof_date")


class Period(NamedTuple):
    """A reporting frequency: its name, request parameter value, and array field in object-shaped responses."""

    name: str
    request_name: str
    reports_field: str


QUARTERLY = Period("quarterly", "quarter", "quarterlyReports")
ANNUAL = Period("annual", "annual", "annualReports")
PERIODS = (QUARTERLY, ANNUAL)


def period_named(name: str) -> Period:
    """Look up a period by its ``name`` or ``request_name``."""
    for period in PERIODS:
        if name in (period.name, period.request_name):
            return period
    raise ConfigurationError(f"unknown period {name!r}; use 'quarterly' or 'annual'")
