"""Tests for wide-format price files. The malformed files are synthetic."""

import csv
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgercast import cli
from ledgercast.errors import ConfigurationError, MissingInputError
from ledgercast.operators.prices import Market
from ledgercast.sources import matrix_export
from ledgercast.sources.matrix_export import write_price_matrix
from ledgercast.sources.price_matrices import PriceMatrices, load_price_matrix
from tests.builders import day, make_df, make_price_row, collect_rows


def test_single_file_export_preserves_all_tickers_and_loads_in_multiple_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(matrix_export, "CELLS_PER_SEGMENT", 3)
    rng = random.Random(0)
    unpriced_tickers = [f"U{n}" for n in range(6)]
    priced_tickers = [
        "a",
        "A",
        "A.B",
        "A,B",
        'say "A"',
        "Date",
        "Adj Close",
        " pad ",
        "two\nlines",
        "",
        "é",
        "\uffee",
        "😀",
    ]
    prices = {
        (ticker, n): rng.uniform(1, 9) * 10.0 ** rng.randint(-300, 300)
        for ticker in priced_tickers
        for n in range(9)
    }
    prices = {key: price for key, price in prices.items() if rng.random() < 0.6}
    quotes = [
        make_price_row(ticker, 2 * n, price, hour=1)
        for (ticker, n), price in prices.items()
    ] * 2
    quotes += [make_price_row(ticker, 2 * n, 1.0) for ticker, n in prices] + [
        make_price_row(ticker, 1, -1.0) for ticker in unpriced_tickers
    ]
    downloads_df = make_df(spark, "price_downloads", quotes)
    path = tmp_path / "all prices.csv"
    tickers = sorted(priced_tickers + unpriced_tickers)
    write_price_matrix(Market.of(downloads_df), downloads_df, path)

    with path.open(newline="") as file:
        header, *lines = csv.reader(file)
    assert header == ["Date", *tickers] and [line[0] for line in lines] == [
        str(day(2 * n)) for n in range(9)
    ]
    assert {len(line) for line in lines} == {len(header)}
    cells_df = load_price_matrix(spark, path, range_bytes=100)
    cell_positions = [
        (ticker, column_index, n)
        for column_index, ticker in enumerate(tickers, 1)
        for n in range(9)
    ]
    assert collect_rows(cells_df) == [
        (ticker, day(2 * n), n, column_index, prices.get((ticker, n)))
        for ticker, column_index, n in cell_positions
    ]
    assert len(set(collect_rows(cells_df.select(F.spark_partition_id())))) > 1
    with pytest.raises(ConfigurationError, match="exists"):
        write_price_matrix(Market.of(downloads_df), downloads_df, path)


@pytest.mark.parametrize(
    ("range_bytes", "line_end"), [(1, "\r\n"), (7, "\n"), (20, "\r"), (1000, "\r\n")]
)
def test_parsing_is_independent_of_date_column_position_and_byte_range_boundaries(
    spark, tmp_path, range_bytes, line_end
):
    lines = [
        "\ufeffA,Date,B",
        "1,2020-01-02,2",
        "",
        '"3",2020-01-01',
        "9,total,9",
        "4,2020-01-02 00:00,5,6",
    ]
    (tmp_path / "wide.csv").write_bytes(line_end.join(lines).encode())
    assert collect_rows(
        load_price_matrix(spark, tmp_path / "wide.csv", range_bytes)
    ) == [
        ("A", day(0), 1, 1, 3.0),
        ("A", day(1), 3, 1, 4.0),
        ("B", day(0), 1, 2, None),
        ("B", day(1), 3, 2, 5.0),
    ]


def test_invalid_files_are_reported_with_reasons(spark, tmp_path):
    files = {
        "1.csv": (b"", "empty"),
        "2.csv": (b"Day,A\n2020-01-01,1\n", "no column Date"),
        "3.csv": (b"Date,Adj Close\n2020-01-01,1\n", "does not say which"),
        "4@A.csv": (b"Date,Close\n2020-01-01,1\n", "no column Adj Close"),
        "5.csv": (b"\x1f\x8b\x08\xff", "cannot be read"),
        "6.csv": (b"Date,A\n01/02/2020,1\n", "no line has a date"),
        "notes.csv": (b"Date,A\n2020-01-01,1\n", "its name"),
    }
    for name, (content, _) in (
        files | {"7.csv": (b"A,date\n8,2020-01-01", None)}
    ).items():
        (tmp_path / name).write_bytes(content)
    matrices = PriceMatrices.in_folder(spark, tmp_path)
    errors = dict(collect_rows(matrices.problems()))
    assert errors.keys() == files.keys() and all(
        reason in errors[name] for name, (_, reason) in files.items()
    )
    assert collect_rows(matrices.quotes().drop("downloaded_at")) == [
        (7, "A", day(0), 8.0)
    ]


@pytest.mark.parametrize(
    ("text", "reason"),
    [(None, "no file"), ("A,B", "no column"), ("Date,A\n2020-01-01,", "holds a price")],
)
def test_loading_fails_without_readable_file_or_prices(spark, tmp_path, text, reason):
    if text:
        (tmp_path / "wide.csv").write_text(text)
    with pytest.raises(MissingInputError, match=reason):
        load_price_matrix(spark, tmp_path / "wide.csv")


def test_cli_export_import_round_trip(spark, workspace, tmp_path):
    source_path, csv_path, target_path = (
        str(tmp_path / name) for name in ("old", "wide.csv", "new")
    )
    make_df(
        spark,
        "price_downloads",
        [make_price_row("A", 0, 1.5), make_price_row("B", 1, 2.5)],
    ).write.parquet(source_path)
    assert (
        cli.main(
            [
                "export-prices",
                "--workspace",
                workspace.root,
                "--prices",
                source_path,
                "--output",
                csv_path,
            ]
        )
        == 0
    )
    assert (
        tmp_path / "wide.csv"
    ).read_text() == "Date,A,B\n2020-01-01,1.5,\n2020-01-02,,2.5\n"
    assert (
        cli.main(
            [
                "import-prices",
                "--workspace",
                workspace.root,
                "--matrices",
                csv_path,
                "--prices",
                target_path,
            ]
        )
        == 0
    )
    assert collect_rows(Market.of(spark.read.parquet(target_path)).prices()) == [
        ("A", day(0), 0, 1.5),
        ("B", day(1), 1, 2.5),
    ]


def test_numeric_cells_are_parsed_in_reader_task(spark, tmp_path):
    valid_values = [
        " +1.5 ",
        "5.",
        ".5",
        "-0",
        "1E+2",
        "1e999",
        "1e-999",
        "4.9e-324",
        "0." + 400 * "3",
        "1e99999999999",
    ]
    invalid_values = [
        "",
        " ",
        ".",
        "nan",
        "inf",
        "1d",
        "0x10",
        "1e",
        "+-1",
        "1 2",
        "\t1",
        "é",
    ]
    header = ",".join(f"T{n:02}" for n in range(len(valid_values + invalid_values)))
    (tmp_path / "wide.csv").write_text(
        f"Date,{header}\n2020-01-01,{','.join(valid_values + invalid_values)}\n"
    )
    cells_df = load_price_matrix(spark, tmp_path / "wide.csv")
    assert [row[-1] for row in collect_rows(cells_df)] == [
        *map(float, valid_values),
        *[None] * len(invalid_values),
    ]
    assert "RLIKE" not in cells_df._jdf.queryExecution().executedPlan().toString()


def test_csv_output_is_independent_of_segment_boundaries():
    fields = {0: "Date", 1: "A", 2: "B", 3: "C", 4: "\n", 5: "day", 7: "1.5", 9: "\n"}

    def render_segment(start, stop):
        segment_fields = [
            *((slot, text) for slot, text in fields.items() if start <= slot < stop),
            (stop - 1, ""),
        ]
        batches = (
            pa.record_batch({"slot": [slot], "text": [text]})
            for slot, text in segment_fields
        )
        return b"".join(matrix_export._render_csv_bytes(batches, start, 3))

    assert {
        render_segment(0, boundary) + render_segment(boundary, 10)
        for boundary in range(1, 10)
    } == {b"Date,A,B,C\nday,,1.5,\n"}
