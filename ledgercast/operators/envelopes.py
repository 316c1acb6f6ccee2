"""From raw files to envelopes: one stored provider answer per snapshot, ticker and endpoint.

A table of *files* has ``file_path`` and ``file_text``. A table of *envelopes* has the envelope key and ``file_text``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.domain import ENDPOINTS, ENVELOPE_KEY, STATEMENTS
from ledgercast.functions import documents as json
from ledgercast.functions.names import text_literal
from ledgercast.operators.relational import with_columns, aggregate_by

LAYOUT_PREFIX = "snapshot"
LAYOUTS = ("", f"{LAYOUT_PREFIX}/")
ENVELOPE_PATH_PATTERN = rf"\A(?:{LAYOUT_PREFIX}/)?[^/]+/[^/]+/(?:{'|'.join(e.name for e in ENDPOINTS)})\.json\z"

# Exactly eight digits. The look-ahead means the end of the text in both Java and Python.
DATED_SNAPSHOT_PATTERN = r"\A[0-9]{8}(?![\s\S])"

# The path without a prefix of the envelope in a row.
UNPREFIXED_PATH_SQL = f"concat_ws('/', {', '.join(ENVELOPE_KEY)}) || '.json'"


def select_envelope_files(
    files: DataFrame,
    snapshots: Sequence[str] | None = None,
    layouts: Sequence[str] = LAYOUTS,
) -> DataFrame:
    """The files at ``[snapshot/]SNAPSHOT/TICKER/ENDPOINT.json``, keyed by their path and marked if ``prefixed``.

    ``snapshots`` and ``layouts`` narrow the scan by the start of the path, which Parquet tests for whole row groups.
    """
    folders = [""] if snapshots is None else [f"{name}/" for name in snapshots]
    starts = [layout + folder for folder in folders for layout in layouts]
    if all(starts):
        files = files.where(
            " OR ".join(
                f"startswith(file_path, {text_literal(start)})" for start in starts
            )
            or "false"
        )
    keyed = files.where(
        f"file_path RLIKE {text_literal(ENVELOPE_PATH_PATTERN)}"
    ).selectExpr(
        "split_part(file_path, '/', -3) AS snapshot_name",
        "split_part(file_path, '/', -2) AS ticker",
        "substring_index(split_part(file_path, '/', -1), '.', 1) AS endpoint",
        "split_part(file_path, '/', -4) != '' AS prefixed",
        "file_text",
    )
    return (
        keyed
        if snapshots is None
        else keyed.where(F.col("snapshot_name").isin(*snapshots))
    )


def resolve_layouts(files: DataFrame) -> DataFrame:
    """Keep a company's prefixed files only where its snapshot has no unprefixed envelope for it.

    Only paths decide this, and the text of unprefixed files never takes part in the join.
    """
    return _union_with_prefixed_fallback(files, files)


def find_envelopes(
    files: DataFrame, snapshots: Sequence[str] | None = None
) -> DataFrame:
    """The envelopes among raw files, of all snapshots or only the given ones. Each layout scans its own paths."""
    return _union_with_prefixed_fallback(
        *(select_envelope_files(files, snapshots, [layout]) for layout in LAYOUTS)
    )


def _union_with_prefixed_fallback(plain: DataFrame, prefixed: DataFrame) -> DataFrame:
    plain = plain.where("NOT prefixed")
    company = ["snapshot_name", "ticker"]
    standing_in = prefixed.where("prefixed").join(
        plain.select(*company), company, "left_anti"
    )
    return plain.unionByName(standing_in).drop("prefixed")


def with_parsed_json(frame: DataFrame, text: str, name: str = "document") -> DataFrame:
    """Add the parsed form of JSON ``text``. In a prepared session, the last value of a repeated key counts."""
    return with_columns(frame, **{name: json.parse_document(text)})


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add ``document``: the parsed file, or null unless the file is exactly one JSON value."""
    parsed = with_parsed_json(envelopes, "file_text")
    return with_columns(
        parsed, document=f"IF({json.is_well_formed('document')}, document, NULL)"
    )


def with_envelope_metadata(
    envelopes: DataFrame, error_keys: Sequence[str] = json.ERROR_KEYS
) -> DataFrame:
    """Add each envelope's metadata, without credentials, and whether it is good enough to keep.

    An envelope ``is_valid`` if its status is a success and its response has content. A corrupt file is not
    ``readable`` and not valid, but never an error.
    """

    def metadata(field: str) -> str:
        return json.value_at("document", f"._metadata.{field}", "STRING")

    described = with_columns(
        parse_envelopes(envelopes),
        readable=f"{json.keys_at('document', '')} IS NOT NULL",
        provider=metadata("provider"),
        request_url=json.redact_url(metadata("request_url")),
        status_code=json.integer_at("document", "._metadata.status_code"),
        fetched_at=metadata("fetched_at"),
        response_kind=json.json_type_at("document", ".response"),
        has_content=json.has_content("document", ".response", error_keys),
    )
    status_ok = json.is_success("status_code")
    return with_columns(
        described, status_ok=status_ok, is_valid=f"{status_ok} AND has_content"
    ).drop("document")


def wrap_responses(answers: DataFrame, fetched_at: str) -> DataFrame:
    """Envelopes for provider answers, each holding the response verbatim but for any API key that it echoes."""
    metadata = f"""to_json(struct(
        ticker, endpoint, provider, {json.redact_url("request_url")} AS request_url, status_code,
        {text_literal(fetched_at)} AS fetched_at))"""
    response = json.redact_json_text("response", "request_url")
    text = rf"""concat('{{\n  "_metadata": ', {metadata}, ',\n  "response": ', {response}, '\n}}')"""
    return answers.selectExpr(*ENVELOPE_KEY, "attempt_id", f"{text} AS file_text")


def list_dated_snapshots(envelopes: DataFrame) -> DataFrame:
    """The snapshot names of exactly eight digits, newest first. Other names are trial runs."""
    names = envelopes.select("snapshot_name").where(
        F.col("snapshot_name").rlike(DATED_SNAPSHOT_PATTERN)
    )
    return names.distinct().orderBy(F.desc("snapshot_name"))


def newest_snapshots(envelopes: DataFrame, count: int | None = None) -> list[str]:
    """The names of all dated snapshots (one per ingestion day), or of the newest ``count``, newest first."""
    names = list_dated_snapshots(envelopes)
    return [
        row.snapshot_name
        for row in (names if count is None else names.limit(count)).collect()
    ]


def latest_snapshot(envelopes: DataFrame) -> str | None:
    """The greatest snapshot name of exactly eight digits, if there is one."""
    return next(iter(newest_snapshots(envelopes, 1)), None)


def snapshot_catalog(described: DataFrame, latest: str | None = None) -> DataFrame:
    """The size of every snapshot, with ``latest`` marked."""
    companies = aggregate_by(
        described,
        ["snapshot_name", "ticker"],
        envelopes="count(*)",
        unreadable="count_if(NOT readable)",
    )
    catalog = aggregate_by(
        companies,
        ["snapshot_name"],
        tickers="count(*)",
        envelopes="sum(envelopes)",
        unreadable="sum(unreadable)",
    )
    return catalog.withColumn("is_latest", F.col("snapshot_name").eqNullSafe(latest))


def list_tickers(envelopes: DataFrame) -> DataFrame:
    """The companies of each snapshot. A file counts by being there, so no text is read."""
    marked = envelopes.withColumn("is_statement", F.col("endpoint").isin(*STATEMENTS))
    return aggregate_by(
        marked,
        ["snapshot_name", "ticker"],
        endpoints="int(count(*))",
        has_statements="bool_or(is_statement)",
    )
