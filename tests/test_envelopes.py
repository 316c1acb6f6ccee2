"""Tests for envelope discovery, parsing and validation. The corrupt files and API key are synthetic."""

import json

import pytest

from ledgercast.errors import ConfigurationError, MissingInputError
from ledgercast.functions.documents import redact_json_text, redact_url
from ledgercast.operators import envelopes, overview
from ledgercast.queries.ingestion import scan_envelopes
from ledgercast.sources.raw_folder import read_raw_folder, write_raw_folder
from tests.builders import (
    REDACTED_URL,
    collect_column,
    make_envelope,
    make_df,
    raw_files,
    collect_rows,
)


def describe_envelope_texts(spark, texts, *columns):
    files = {f"s/T{i:02}/ratios.json": text for i, text in enumerate(texts)}
    metadata_df = envelopes.with_envelope_metadata(
        envelopes.find_envelopes(raw_files(spark, files))
    )
    return [row[1:] for row in collect_rows(metadata_df, "ticker", *columns)]


def test_falls_back_to_prefixed_files_only_when_company_has_no_unprefixed_files(spark):
    paths = [
        "1/A/ratios.json",
        "snapshot/1/A/balance_sheet.json",
        "snapshot/1/B.X/ratios.json",
        "1/B.X/notes.json",
        "snapshot/2/A/ratios.json",
        "snapshot/C/ratios.json",
        "1/A/old/ratios.json",
        "1/A/ratios.json.bak",
        "1/D/ratios.json\n",
    ]
    files_df = raw_files(spark, dict.fromkeys(paths, ""))
    assert collect_rows(envelopes.find_envelopes(files_df).drop("file_text")) == [
        ("1", "A", "ratios"),
        ("1", "B.X", "ratios"),
        ("2", "A", "ratios"),
        ("snapshot", "C", "ratios"),
    ]
    assert collect_rows(envelopes.find_envelopes(files_df, ["snapshot"]), "ticker") == [
        ("C",)
    ]
    assert envelopes.find_envelopes(files_df, []).isEmpty()


def test_latest_snapshot_considers_only_names_with_eight_ascii_digits(spark):
    def get_latest(*names):
        files_df = raw_files(spark, {f"{name}/A/ratios.json": "" for name in names})
        return envelopes.latest_snapshot(envelopes.find_envelopes(files_df))

    assert (
        get_latest("20240101", "20249999", "202501011", "trial", "٢٠٢٥٠١٠١")
        == "20249999"
    )
    assert get_latest("trial") is None


def test_readable_requires_single_well_formed_json_object(spark):
    valid = make_envelope([1])
    malformed = [
        "",
        valid[:-5],
        valid + " x",
        valid + valid,
        valid + "]",
        valid + ",1",
        "[1]",
        "null",
        "{'a': 1}",
    ]
    results = describe_envelope_texts(
        spark,
        [valid, '{"a": 1, "a": 2}', *malformed],
        "readable",
        "request_url",
        "is_valid",
    )
    assert results == [(True, REDACTED_URL, True), (True, None, False)] + [
        (False, None, False)
    ] * len(malformed)


def test_status_ok_requires_integer_2xx_status_code(spark):
    texts = [
        make_envelope([1], status)
        for status in (200, 299, 300, "200", 200.0, True, None, 2**40)
    ]
    expected = [(200, True), (299, True), (300, False)] + [(None, False)] * 5
    assert describe_envelope_texts(spark, texts, "status_code", "status_ok") == expected


def test_has_content_is_false_for_empty_scalar_and_error_key_responses(spark):
    cases = [
        ([None], "array", True),
        ([], "array", False),
        ({}, "object", False),
        ({"ERROR": None, "a": 1}, "object", False),
        ({"Error Message": "x"}, "object", True),
        ({"a": {"error": 1}}, "object", True),
        ("[1]", "scalar", False),
        (0, "scalar", False),
        (None, None, False),
    ]
    results = describe_envelope_texts(
        spark,
        [make_envelope(case[0]) for case in cases],
        "response_kind",
        "has_content",
    )
    assert results == [case[1:] for case in cases]


def test_redacts_only_apikey_parameter(spark):
    urls = ["u?apikey=k", 'u?a=1&apikey=k="\\&b=2&apikey=', "u?myapikey=k"]
    expected = [
        "u?apikey=REDACTED",
        "u?a=1&apikey=REDACTED&b=2&apikey=REDACTED",
        "u?myapikey=k",
    ]
    rows = [
        (n, url, json.dumps(url).replace("&", "\\u0026")) for n, url in enumerate(urls)
    ]
    redacted_df = make_df(spark, "n INT, url STRING, text STRING", rows).selectExpr(
        "n", f"{redact_url('url')} AS url", f"{redact_json_text('text')} AS text"
    )
    assert collect_column(redacted_df, "url", "n") == expected
    assert list(map(json.loads, collect_column(redacted_df, "text", "n"))) == expected


def test_overview_uses_first_non_empty_object(spark):
    files = {
        "s/A/enterprise_values.json": make_envelope([{"Beta": "9"}]),
        "s/A/key_metrics.json": make_envelope(
            {"PERatio": "None", "TrailingPE": " 12 ", "Beta": 0, "52Low": None}, 500
        ),
        "s/A/ratios.json": make_envelope({"MarketCapitalization": "2e12"}),
        "s/B/enterprise_values.json": make_envelope({}),
        "s/B/ratios.json": make_envelope(
            {
                "MarketCapitalization": "2e12",
                "PERatio": "0",
                "TrailingPE": "5",
                "beta": "1",
            }
        ),
        "s/C/income_statement.json": make_envelope({"Beta": "1"}),
    }
    envelopes_df = envelopes.find_envelopes(raw_files(spark, files))
    assert collect_rows(overview.overview_metrics(envelopes_df)) == [
        ("A", None, 12.0, None, 0.0),
        ("B", 2.0, 0.0, None, None),
        ("C", None, None, None, None),
    ]
    assert collect_rows(
        overview.explode_overview_fields(envelopes_df).where("ticker = 'A'"),
        "field",
        "field_value",
    ) == [
        ("52Low", None),
        ("Beta", None),
        ("PERatio", "None"),
        ("TrailingPE", " 12 "),
    ]


def test_raw_folder_round_trips_including_empty_files(spark, tmp_path):
    root = tmp_path / "raw 100%"
    files = {
        "trial run/É # X/ratios.json": make_envelope(["é"]),
        "snapshot/1/_A/ratios.json": "",
        "1/B/x.json": "\r",
    }
    assert write_raw_folder(raw_files(spark, files), root) == 3
    (root / "1/B/ratios.json").write_bytes(b'{"a": "\xff"}')
    escaped = {"1/B/ratios.json": r'{"a": "\xff"}'}
    assert (
        dict(collect_rows(read_raw_folder(spark, root), "file_path", "file_text"))
        == files | escaped
    )
    assert read_raw_folder(spark, root, ["trial run"]).count() == 1


def test_raw_folder_rejects_overwrite_path_traversal_and_missing_input(spark, tmp_path):
    with pytest.raises(ConfigurationError):
        write_raw_folder(raw_files(spark, {"1/A/ratios.json": ""}), tmp_path)
    with pytest.raises(Exception, match="not a plain relative path"):
        write_raw_folder(raw_files(spark, {"../outside.json": ""}), tmp_path / "raw")
    with pytest.raises(MissingInputError):
        read_raw_folder(spark, tmp_path / "absent")


def test_scan_envelopes_ignores_invalid_paths(spark, tmp_path):
    paths = [
        "1/A/ratios.json",
        "./notes.txt",
        "../up.json",
        "/root.json",
        "1//x.json",
        "1/A",
    ]
    raw_files(spark, dict.fromkeys(paths, "{}")).write.parquet(
        str(tmp_path / "raw_files.parquet")
    )
    assert collect_rows(scan_envelopes(spark, tmp_path), "ticker", "readable") == [
        ("A", True)
    ]


def test_parsing_does_not_modify_session_config(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    envelopes.parse_envelopes(raw_files(session, {"1/A/ratios.json": "{}"}))
    assert session.conf.getAll == original_conf
