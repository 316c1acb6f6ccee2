"""Extraction of company overviews: flat JSON objects of valuation metrics from any of three endpoints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.functions import documents as json
from ledgercast.functions.names import text_literal
from ledgercast.functions.numeric import parse_amount
from ledgercast.operators.envelopes import parse_envelopes
from ledgercast.operators.relational import top_k

# Endpoints that may return a company overview, in priority order.
OVERVIEW_ENDPOINTS = ("enterprise_values", "key_metrics", "ratios")


def get_first_available_overview(envelopes: DataFrame) -> DataFrame:
    """Return the highest-priority non-empty response object per ticker in one snapshot, as an ``overview`` map.

    The response status is not checked, so an error object may be selected.
    """
    candidates_df = parse_envelopes(
        envelopes.where(F.col("endpoint").isin(*OVERVIEW_ENDPOINTS))
    ).selectExpr(
        "ticker",
        "endpoint",
        f"{json.value_at('document', '.response', 'MAP<STRING, VARIANT>')} AS overview",
    )
    has_overview = "coalesce(cardinality(overview) > 0, false)"
    priority_expr = f"array_position(array({', '.join(map(text_literal, OVERVIEW_ENDPOINTS))}), endpoint)"
    # Sort rows without an overview last and drop them afterwards; filtering first would parse every file twice.
    return (
        top_k(
            candidates_df,
            ["ticker"],
            f"{has_overview} DESC, {priority_expr}",
            1,
            "_place",
        )
        .where(has_overview)
        .drop("_place")
    )


def explode_overview_fields(envelopes: DataFrame) -> DataFrame:
    """Return one row per ticker and overview field. ``field_value`` is null unless the value is a JSON string."""
    fields_df = get_first_available_overview(envelopes).selectExpr(
        "ticker", "endpoint", "explode(overview) AS (field, value)"
    )
    string_value_expr = "IF(schema_of_variant(value) = 'STRING', string(value), NULL)"
    return fields_df.selectExpr(
        "ticker", "endpoint", "field", f"{string_value_expr} AS field_value"
    )


def overview_metrics(envelopes: DataFrame) -> DataFrame:
    """Return market cap, P/E, EV/EBITDA and beta for every ticker in one snapshot. Missing metrics are null."""

    def parse_metric_sql(field: str) -> str:
        return parse_amount(f"string(try_element_at(overview, '{field}'))")

    metrics_df = get_first_available_overview(envelopes).selectExpr(
        "ticker",
        f"{parse_metric_sql('MarketCapitalization')} / 1e12D AS market_cap_trillions",
        f"coalesce({parse_metric_sql('PERatio')}, {parse_metric_sql('TrailingPE')}) AS pe_ratio",
        f"{parse_metric_sql('EVToEBITDA')} AS ev_to_ebitda",
        f"{parse_metric_sql('Beta')} AS beta",
    )
    return envelopes.select("ticker").distinct().join(metrics_df, "ticker", "left")
