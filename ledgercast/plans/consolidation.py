"""Rewrite a raw folder for sharing: normalize the layout, redact API keys and report every skipped file."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.errors import ConfigurationError, MissingInputError
from ledgercast.functions.documents import keys_at, redact_json_text
from ledgercast.functions.names import text_literal
from ledgercast.operators import envelopes
from ledgercast.operators.relational import with_columns
from ledgercast.runtime import materialize, prepare_session
from ledgercast.sources.filesystem import Location
from ledgercast.sources.raw_folder import read_raw_folder, write_raw_folder
from ledgercast.sources.small_files import read_files_recursively

INDENT = "  "

# Indented JSON has at most one value per line, and lines without a value end in a bracket.
_VALUE_END_PATTERN = r"[^\[\]{},],?\n"


def consolidate_raw_folder(
    spark: SparkSession, raw_path: str, output_path: str
) -> DataFrame:
    """Run :func:`consolidate` on all files under ``raw_path``, recursively. The source folder is not modified."""
    source = Location(prepare_session(spark), raw_path)
    if not source.exists():
        raise MissingInputError(f"the raw folder {raw_path} does not exist")
    if Location(spark, output_path).uri.startswith(f"{source.uri}/"):
        raise ConfigurationError("the new tree cannot lie inside the raw folder")
    return consolidate(read_files_recursively(source), output_path)


def consolidate(files: DataFrame, output_path: str) -> DataFrame:
    """Write each parseable, non-superseded envelope to ``SNAPSHOT/TICKER/ENDPOINT.json`` in the new folder ``output_path``.

    Output files are indented UTF-8 and JSON-equivalent to their source except for the redacted API key, so
    consolidation is idempotent. If a file cannot be written, the job fails with an error naming it.

    Returns every ``file_path`` with its ``outcome``: ``stray`` (not an envelope path), ``hidden`` (superseded by the
    other layout), ``corrupt`` or ``written``. For written files, ``new_path``, ``request_url`` and the number of
    strings, numbers, booleans and nulls (``n_values``) are read back from the output.
    """
    old_path = f"IF(prefixed, '{envelopes.LAYOUT_PREFIX}/', '') || {envelopes.UNPREFIXED_PATH_SQL}"
    envelope_files = with_columns(envelopes.select_envelope_files(files), old=old_path)
    parsed = envelopes.parse_envelopes(envelopes.resolve_layouts(envelope_files))
    valid_json = F.expr(f"IF({keys_at('document', '')} IS NOT NULL, file_text, NULL)")
    indented = parsed.select(
        "old",
        F.expr(f"{envelopes.UNPREFIXED_PATH_SQL} AS file_path"),
        _indent_json_column(valid_json).alias("text"),
    )
    redacted = materialize(
        indented.selectExpr(
            "old", "file_path", f"{redact_json_text('text')} AS file_text"
        )
    )
    write_raw_folder(redacted.where("file_text IS NOT NULL"), output_path)

    written_files = envelopes.with_envelope_metadata(
        envelopes.select_envelope_files(
            read_raw_folder(files.sparkSession, output_path)
        )
    )
    n_values_sql = f"bigint(regexp_count(file_text, {text_literal(_VALUE_END_PATTERN)})) AS n_values"
    written_files = written_files.selectExpr(
        f"{envelopes.UNPREFIXED_PATH_SQL} AS new_path", "request_url", n_values_sql
    )
    outcomes = redacted.selectExpr(
        "old", "file_path", "IF(file_text IS NULL, 'corrupt', 'written') AS outcome"
    )
    outcomes = outcomes.join(
        written_files, F.expr("file_path = new_path"), "left"
    ).drop("file_path")
    outcomes = outcomes.withColumnRenamed("old", "file_path")
    skip_reason_sql = f"IF(file_path RLIKE {text_literal(envelopes.ENVELOPE_PATH_PATTERN)}, 'hidden', 'stray')"
    return with_columns(
        files.select("file_path").join(outcomes, "file_path", "left"),
        outcome=f"coalesce(outcome, {skip_reason_sql})",
    )


def indent_json(text: str) -> bytes:
    """Pretty-print valid JSON with one value per line. Numbers are kept verbatim; duplicate keys keep the last value."""
    document = json.loads(text, parse_int=_RawJson, parse_float=_RawJson)
    chunks, stack = [], [iter([document])]
    while stack:
        for item in stack[-1]:
            if item and isinstance(item, dict | list):
                stack.append(_iter_container_tokens(item, INDENT * (len(stack) - 1)))
                break
            chunks.append(item if isinstance(item, _RawJson) else _to_json(item))
        else:
            stack.pop()
    # Lone surrogates cannot be encoded as UTF-8, so they are written back as escape sequences.
    return "".join([*chunks, "\n"]).encode(errors="backslashreplace")


class _RawJson(str):
    """Already serialized JSON text that is emitted verbatim."""


def _to_json(value: object) -> str:
    return (
        json.encoder.encode_basestring(value)
        if isinstance(value, str)
        else json.dumps(value)
    )


def _iter_container_tokens(
    container: dict | list, base_indent: str
) -> Iterator[object]:
    """Yield a container's values interleaved with its brackets, keys, separators and indentation."""
    is_object = isinstance(container, dict)
    prefix, closing_bracket = "{}" if is_object else "[]"
    for item in container:
        yield _RawJson(
            f"{prefix}\n{base_indent}{INDENT}"
            + (f"{_to_json(item)}: " if is_object else "")
        )
        yield container[item] if is_object else item
        prefix = ","
    yield _RawJson(f"\n{base_indent}{closing_bracket}")


def _indent_json_column(column: Column) -> Column:
    @F.arrow_udf("STRING")
    def indent(texts: pa.Array) -> pa.Array:
        return pa.array(
            (indent_json(text.as_py()) if text.is_valid else None for text in texts),
            pa.string(),
        )

    return indent(column)
