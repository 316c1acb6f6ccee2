"""Parse typed financial reports from object- or array-shaped provider responses, or from the bulk feed.

A *reports* table has one row per ticker, endpoint and period end, with a double column per measure.
Measures that belong to other endpoints are null.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.domain import (
    ENVELOPE_KEY,
    FIELD_ALIASES,
    MEASURES,
    PERIOD_END,
    REPORT_KEY,
    STATEMENT_MEASURES,
    STATEMENTS,
    period_named,
)
from ledgercast.functions import documents as json
from ledgercast.functions.names import quote, snake_case, text_literal
from ledgercast.functions.numeric import parse_amount, parse_date, valid_amount_or_null
from ledgercast.operators.envelopes import parse_envelopes
from ledgercast.operators.relational import (
    with_columns,
    latest_by,
    select_columns,
    struct_array_sql,
    union_panels,
)

OBJECT_SHAPE = "object"
ARRAY_SHAPE = "array"
VERSION_PRECEDENCE = ("filed_at", "report_id")


def unnest_reports(
    envelopes: DataFrame,
    periods: Sequence[str] = ("quarterly",),
    statements: Sequence[str] = STATEMENTS,
    arrays: bool = True,
) -> DataFrame:
    """Explode statement envelopes into one row per dated report, with its response ``shape`` and ``period``.

    Object-shaped responses yield the reports for the given ``periods``. Array-shaped responses do not specify a
    period and yield all their reports, unless ``arrays`` is false. Each report array is deduplicated by date, keeping
    the first occurrence. Every file is parsed once, with no shuffle.
    """
    measures_by_endpoint = {
        endpoint: STATEMENT_MEASURES[endpoint] for endpoint in statements
    }
    fields = [PERIOD_END, *chain(*measures_by_endpoint.values())]
    passthrough_columns = [
        column for column in envelopes.columns if column != "file_text"
    ]
    report_arrays = _extract_report_arrays(
        envelopes.where(F.col("endpoint").isin(*statements)),
        passthrough_columns,
        fields,
        periods,
        arrays,
    )

    def raw_field_sql(field: str) -> str:
        if field not in FIELD_ALIASES:
            return f"report.{field}"
        return f"IF(aliased.{field}, report.{FIELD_ALIASES[field]}, report.{field})"

    branches = (
        f"WHEN '{name}' THEN array({', '.join(map(raw_field_sql, measures))})"
        for name, measures in measures_by_endpoint.items()
    )
    entries_sql = f"zip_with(dates, reports, (day, report) -> struct(day, CASE endpoint {' '.join(branches)} END))"
    deduplicated_sql = (
        f"filter({entries_sql}, (entry, i) -> array_position(dates, entry.day) = i + 1)"
    )
    dated = with_columns(
        report_arrays,
        dates=f"transform(reports, report -> {parse_date(raw_field_sql(PERIOD_END))})",
    )
    exploded = dated.selectExpr(
        "*", f"inline({deduplicated_sql}) AS ({PERIOD_END}, texts)"
    )

    # Parsing by position in the statement, not by measure, keeps the generated method small enough for the JIT.
    max_measures = max(map(len, measures_by_endpoint.values()))
    parsed = with_columns(
        exploded,
        **{
            f"amount_{idx}": parse_amount(f"get(texts, {idx})")
            for idx in range(max_measures)
        },
    )
    amounts = {
        measure: f"IF(endpoint = '{endpoint}', amount_{idx}, NULL)"
        for endpoint, measures in measures_by_endpoint.items()
        for idx, measure in enumerate(measures)
    }
    return select_columns(
        with_columns(parsed, **amounts),
        *passthrough_columns,
        "shape",
        "period",
        *fields,
    )


def _extract_report_arrays(
    envelopes: DataFrame,
    passthrough_columns: Sequence[str],
    fields: Sequence[str],
    periods: Sequence[str],
    arrays: bool,
) -> DataFrame:
    """Return one row per candidate report array in each envelope, with string fields and flags for aliased fields.

    An array-shaped response uses a field's alias unless any of its reports has the canonical name, even if null.
    """
    aliased_fields = [field for field in fields if field in FIELD_ALIASES]
    field_names = [*fields, *(FIELD_ALIASES[field] for field in aliased_fields)]
    string_schema = (
        f"ARRAY<STRUCT<{', '.join(f'{name}: STRING' for name in field_names)}>>"
    )
    variant_schema = (
        f"ARRAY<STRUCT<{', '.join(f'{name}: VARIANT' for name in aliased_fields)}>>"
    )

    def build_candidate(
        shape: str, period: str, path: str, uses_alias: str
    ) -> dict[str, str]:
        alias_flags = ", ".join(
            f"{uses_alias.format(field=field)} AS {field}" for field in aliased_fields
        )
        return {
            "shape": text_literal(shape),
            "period": period,
            "reports": json.value_at("document", path, string_schema),
            "aliased": f"struct({alias_flags})",
        }

    candidates = [
        build_candidate(
            OBJECT_SHAPE,
            text_literal(period.name),
            f".response.{period.reports_field}",
            "false",
        )
        for period in map(period_named, periods)
    ]
    if arrays:
        is_field_missing = "NOT exists(found, report -> report.{field} IS NOT NULL)"
        candidates.append(
            build_candidate(ARRAY_SHAPE, "string(NULL)", ".response", is_field_missing)
        )
    parsed = with_columns(
        parse_envelopes(envelopes),
        found=json.value_at("document", ".response", variant_schema),
    )
    return parsed.selectExpr(
        *map(quote, passthrough_columns), f"inline({struct_array_sql(candidates)})"
    )


def coerce_reports(reports: DataFrame) -> DataFrame:
    """Cast measures to double and the period end to date, parsing strings as needed. Invalid values become null."""
    dtypes = dict(reports.dtypes)
    casts = {
        measure: (
            parse_amount(measure)
            if dtypes[measure] == "string"
            else valid_amount_or_null(f"double({measure})")
        )
        for measure in MEASURES
        if measure in dtypes
    }
    casts[PERIOD_END] = (
        parse_date(PERIOD_END)
        if dtypes[PERIOD_END] == "string"
        else f"date({PERIOD_END})"
    )
    return with_columns(reports, **casts)


def conform_reports(
    reports: DataFrame,
    passthrough_columns: Sequence[str],
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Select ``passthrough_columns`` and exactly the given measures, filling missing measures with null."""
    input_columns = set(reports.columns)
    return reports.selectExpr(
        *map(quote, passthrough_columns),
        *(m if m in input_columns else f"double(NULL) AS {m}" for m in measures),
    )


def feed_versions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all dated report versions from the feed tables, which are keyed by endpoint and have snake_case columns."""

    def normalize_table(endpoint: str, table: DataFrame) -> DataFrame:
        fields = (
            f"{snake_case(field)} AS {field}"
            for field in (PERIOD_END, *STATEMENT_MEASURES[endpoint])
        )
        dated = table.where(f"{snake_case(PERIOD_END)} IS NOT NULL")
        return coerce_reports(
            dated.selectExpr(
                "ticker", f"'{endpoint}' AS endpoint", *VERSION_PRECEDENCE, *fields
            )
        )

    return union_panels(
        normalize_table(endpoint, table) for endpoint, table in tables.items()
    )


def get_latest_reports(versions: DataFrame) -> DataFrame:
    """Return the most recently filed version of each report. Nulls are not filled from older versions."""
    return latest_by(versions, REPORT_KEY, VERSION_PRECEDENCE).drop(*VERSION_PRECEDENCE)


def unpivot_measures(
    reports: DataFrame, id_columns: Sequence[str] = (*ENVELOPE_KEY, PERIOD_END)
) -> DataFrame:
    """Unpivot each report into one (``measure``, ``amount``) row per measure of its endpoint."""
    input_columns = set(reports.columns)
    branches = " ".join(
        f"WHEN '{endpoint}' THEN {struct_array_sql({'measure': text_literal(m), 'amount': m} for m in measures)}"
        for endpoint, measures in STATEMENT_MEASURES.items()
        if input_columns.issuperset(measures)
    )
    return reports.selectExpr(
        *map(quote, id_columns), f"inline(CASE endpoint {branches} END)"
    )
