"""Tests for ticker loading, provider selection and the ingestion job. The responses and API key are synthetic."""

import json

import pytest
from ledgercast.operators.envelopes import find_envelopes
from ledgercast.sources.ticker_file import load_tickers
from tests.builders import collect_rows

PRIMARY, FALLBACK = "FMP", "ALPHA_VANTAGE"


def read_stored_texts(workspace) -> dict:
    return {
        row[:2]: row[2]
        for row in collect_rows(
            workspace.envelopes.read(), "ticker", "endpoint", "file_text"
        )
    }


def test_load_tickers_merges_file_and_arguments(spark, tmp_path):
    path = tmp_path / "tickers.txt"
    path.write_text("aaa\n AAA \r\n  # note\n\n bbé\t\nab #\rx\n", encoding="utf-8")
    tickers_df = load_tickers(spark, ["ccc", " d", "#e", "", "aaa"], path)
    assert [ticker for (ticker,) in collect_rows(tickers_df)] == [
        " D",
        "#E",
        "AAA",
        "AB #\rX",
        "BBÉ",
        "CCC",
    ]
