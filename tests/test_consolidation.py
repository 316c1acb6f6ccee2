"""Tests for raw folder consolidation. The API keys and corrupt files are synthetic."""

import json
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from ledgercast import cli
from ledgercast.errors import ConfigurationError
from ledgercast.functions.documents import redact_json_text
from ledgercast.plans.consolidation import (
    consolidate,
    consolidate_raw_folder,
    indent_json,
)
from tests.builders import (
    FAKE_API_KEY,
    REDACTED_URL,
    URL,
    make_envelope,
    make_df,
    raw_files,
    collect_rows,
)

SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)


def read_directory_contents(root: Path) -> dict[str, str]:
    return {
        str(path.relative_to(root)): path.read_text()
        for path in root.rglob("[!._]*")
        if path.is_file()
    }


@given(
    st.recursive(
        SCALARS,
        lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    )
)
def test_indent_json_matches_standard_library(value):
    assert (
        indent_json(json.dumps(value)).decode()
        == json.dumps(value, indent=2, ensure_ascii=False) + "\n"
    )


def test_indent_json_preserves_precision_lone_surrogates_last_duplicate_key_and_deep_nesting():
    text = r'{"a": 1, "b": "\ud800", "a": [1E+999, 0.10000000000000000001]}'
    assert (
        indent_json(text)
        == b'{\n  "a": [\n    1E+999,\n    0.10000000000000000001\n  ],\n  "b": "\\ud800"\n}\n'
    )
    assert indent_json("[" * 990 + "]" * 990).count(b"[") == 990


def test_consolidation_reports_every_file_and_is_idempotent(spark, workspace, tmp_path):
    response = {
        "error": f"{FAKE_API_KEY} may not call {URL}",
        "née": [None, {}, [], "a],\n"],
    }
    files = {
        "s/A/ratios.json": make_envelope(response, status=None).replace(
            "apikey", r"\u0061pikey"
        ),
        "s/A/key_metrics.json": "",
        "s/A/balance_sheet.json": make_envelope([1]) + "}",
        "snapshot/s/A/income_statement.json": make_envelope([1]),
        "snapshot/trial run/É/ratios.json": '{"response": 1}',
        "README": "stray",
        "s/A/old/deep/ratios.json": make_envelope([1]),
    }
    for name, text in files.items():
        (path := tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    assert collect_rows(
        consolidate_raw_folder(spark, tmp_path / "raw", tmp_path / "new")
    ) == [
        ("README", "stray", None, None, None),
        ("s/A/balance_sheet.json", "corrupt", None, None, None),
        ("s/A/key_metrics.json", "corrupt", None, None, None),
        ("s/A/old/deep/ratios.json", "stray", None, None, None),
        ("s/A/ratios.json", "written", "s/A/ratios.json", REDACTED_URL, 7),
        ("snapshot/s/A/income_statement.json", "hidden", None, None, None),
        (
            "snapshot/trial run/É/ratios.json",
            "written",
            "trial run/É/ratios.json",
            None,
            1,
        ),
    ]
    expected = json.loads(files["s/A/ratios.json"].replace(FAKE_API_KEY, "REDACTED"))
    assert (
        read_directory_contents(tmp_path / "new")["s/A/ratios.json"]
        == json.dumps(expected, indent=2, ensure_ascii=False) + "\n"
    )
    options = [
        "--workspace",
        workspace.root,
        "--raw",
        str(tmp_path / "new"),
        "--output",
        str(tmp_path / "again"),
    ]
    assert cli.main(["consolidate-raw", *options]) == 0
    assert (
        read_directory_contents(tmp_path / "again")
        == read_directory_contents(tmp_path / "new")
        and read_directory_contents(tmp_path / "raw") == files
    )
    with pytest.raises(ConfigurationError, match="inside"):
        consolidate_raw_folder(spark, tmp_path / "raw", tmp_path / "raw" / "new")


def test_write_error_includes_file_path(spark, tmp_path):
    with pytest.raises(PythonException, match="cannot write 's/X+/ratios.json'"):
        consolidate(
            raw_files(spark, {f"s/{'X' * 300}/ratios.json": "{}"}), tmp_path / "new"
        )


def test_empty_input_writes_no_files(spark, tmp_path):
    assert (
        consolidate(raw_files(spark, {}), tmp_path / "new").isEmpty()
        and read_directory_contents(tmp_path / "new") == {}
    )


def test_echoed_api_key_is_redacted_only_when_unambiguous(spark):
    cases = {
        "demo": '["REDACTED", "demos", 2024, true]',
        "2024": None,
        "true": None,
        "d": None,
        "": None,
    }
    text = '["demo", "demos", 2024, true]'
    df = make_df(
        spark, "url STRING, text STRING", [(f"?apikey={key}", text) for key in cases]
    )
    actual = dict(collect_rows(df.selectExpr("url", redact_json_text("text", "url"))))
    assert actual == {
        f"?apikey={key}": redacted or text for key, redacted in cases.items()
    }
