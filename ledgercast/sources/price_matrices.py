"""Read wide CSV price files: a header, one line per date, a date column in any position, and one column per ticker.

Files in a download folder are named ``ID.csv``. A single-ticker download has an ``Adj Close`` column instead, and is
named ``ID@TICKER.csv`` with the ticker percent-encoded.

Each file has its own schema and is too wide for a DataFrame, so the files are parsed inside tasks. Large files are
split by byte range: the first pass indexes line offsets and dates, and the second reads the retained lines' cells.
"""

import csv
import io
import logging
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ledgercast.errors import MissingInputError
from ledgercast.functions.numeric import parse_date
from ledgercast.operators.prices import filter_valid_quotes
from ledgercast.operators.relational import with_columns, latest_by, over, aggregate_by
from ledgercast.runtime import materialize, get_parallelism
from ledgercast.sources.filesystem import Location, open_file_system
from ledgercast.sources.small_files import list_files, flat_map_rows
from ledgercast.sources.tables import read_table

logger = logging.getLogger(__name__)

DATE_COLUMN = "Date"
SINGLE_TICKER_COLUMN = "Adj Close"

# Accepted date column headers, in order of preference. Uppercase variants are excluded because they could be tickers.
DATE_HEADERS = (DATE_COLUMN, "date", "trade_date", "Datetime", "datetime")

RANGE_BYTES = 4 << 20
RANGES_PER_TASK = 16

_FILE_NAME_PATTERN = re.compile(r"(-?[0-9]{1,19})(?:@(.*))?\.csv", re.DOTALL)
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_FILES_SCHEMA = """file_path STRING, size BIGINT, modified_at TIMESTAMP, download_id BIGINT, only_ticker STRING,
    date_place INT, body_start BIGINT, problem STRING"""
_LINES_SCHEMA = "file_path STRING, start BIGINT, stop BIGINT, day STRING"
_CELLS_SCHEMA = """download_id BIGINT, downloaded_at TIMESTAMP, trade_date DATE, session_idx INT, ticker STRING, column_no INT,
    adj_close DOUBLE"""


class PriceMatrices:
    """Reader for price matrices in one folder. Files are indexed once, then read in chunks of ``range_bytes``.

    ``files`` has the schema returned by ``list_files``. Lines without a date are skipped, and duplicate dates or
    tickers resolve to the last occurrence.
    """

    def __init__(
        self,
        folder: Location,
        files: DataFrame,
        validate_names: bool,
        range_bytes: int = RANGE_BYTES,
    ) -> None:
        self._uri, self._range_bytes = (uri := folder.uri), range_bytes
        file_metadata = flat_map_rows(
            files,
            lambda file: [file | _inspect_file(uri, file["file_path"], validate_names)],
            _FILES_SCHEMA,
        )
        self._files = materialize(file_metadata)
        [total_bytes] = self._files.selectExpr("zeroifnull(sum(size))").first()
        self._tasks = max(
            get_parallelism(folder.spark),
            total_bytes // (RANGES_PER_TASK * range_bytes),
        )
        self._lines = materialize(self._find_lines())

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
    ) -> "PriceMatrices":
        """Index all CSV files directly in ``folder``. Each must be named after its download ID."""
        location = Location(spark, folder)
        if not location.exists():
            raise MissingInputError(f"the folder {folder} does not exist")
        return cls(
            location,
            list_files(location, depth=1).where("endswith(file_path, '.csv')"),
            True,
            range_bytes,
        )

    @classmethod
    def in_file(
        cls, spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
    ) -> "PriceMatrices":
        """Index a single file with any name. The download ID defaults to 0 unless the name specifies one."""
        file = Location(spark, path)
        if not (file.exists() and file.is_file()):
            raise MissingInputError(f"there is no file {path}")
        listing = pa.table(
            {
                "file_path": [file.name],
                "size": [file.size()],
                "modified_at": [file.modified_at()],
            }
        )
        return cls(file.parent, spark.createDataFrame(listing), False, range_bytes)

    def problems(self) -> DataFrame:
        """Return the ``file_path`` and ``problem`` of every file that yields no cells."""
        skipped_files = self._files.join(
            self._lines.select("file_path").distinct(), "file_path", "left_anti"
        )
        return skipped_files.selectExpr(
            "file_path", "coalesce(problem, 'no line has a date') AS problem"
        )

    def cells(self) -> DataFrame:
        """Unpivot to one row per cell, timestamped with the file's mtime. Non-numeric cells get a null ``adj_close``.

        ``session_idx`` numbers a file's data lines from 0, and ``column_no`` numbers its non-date columns from 1.
        """
        uri = self._uri
        lines_by_range = with_columns(
            self._lines, part=f"start DIV {self._range_bytes:d}"
        )
        lines_expr = (
            "sort_array(collect_list(struct(start, stop, trade_date, session_idx)))"
        )
        group_columns = [
            "file_path",
            "part",
            "download_id",
            "only_ticker",
            "date_place",
            "modified_at",
        ]
        ranges = aggregate_by(
            lines_by_range.repartition(self._tasks, "file_path", "part"),
            group_columns,
            lines=lines_expr,
        )

        def read_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            get_ticker_columns = lru_cache(1)(partial(_read_ticker_columns, uri))
            return (
                _read_cells(uri, batch.slice(row_idx, 1), get_ticker_columns)
                for batch in batches
                for row_idx in range(len(batch))
            )

        return ranges.mapInArrow(read_cells, _CELLS_SCHEMA)

    def quotes(self) -> DataFrame:
        """Return the finite, positive prices with the ``price_downloads`` schema."""
        return filter_valid_quotes(self.cells()).select(
            "download_id", "ticker", "trade_date", "adj_close", "downloaded_at"
        )

    def require_a_price(self) -> "PriceMatrices":
        """Raise ``MissingInputError`` with a sample of the file problems if no file contains a valid price."""
        if self.quotes().isEmpty():
            problems = "".join(
                f"; {name}: {problem}"
                for name, problem in self.problems().orderBy("file_path").take(3)
            )
            raise MissingInputError(f"no matrix in {self._uri} holds a price{problems}")
        return self

    def import_into(self, table: str) -> DataFrame:
        """Write the quotes to a new price table at ``table`` and return it. Raise if there are no quotes."""
        self.require_a_price().quotes().write.parquet(str(table))
        return read_table(self._files.sparkSession, "price_downloads", table)

    def _find_lines(self) -> DataFrame:
        """Index line offsets and dates. The per-file window stays small: even wide files have about one line per session."""
        uri = self._uri
        range_bytes = self._range_bytes
        valid_files = self._files.where("problem IS NULL AND body_start < size")
        range_starts_expr = (
            f"explode(sequence(body_start, size - 1, {range_bytes:d})) AS first"
        )
        ranges = valid_files.selectExpr(
            "file_path", "date_place", range_starts_expr
        ).repartition(self._tasks, "file_path", "first")
        lines = flat_map_rows(
            ranges,
            lambda byte_range: _lines(uri, range_bytes, **byte_range),
            _LINES_SCHEMA,
        )
        session_idx_expr = f"row_number() {over(['file_path'], 'start')} - 1"
        dated_lines = with_columns(
            lines, trade_date=parse_date("day"), session_idx=session_idx_expr
        ).where("trade_date IS NOT NULL")
        return latest_by(dated_lines, ["file_path", "trade_date"], ["start"]).join(
            valid_files, "file_path"
        )


def matrix_file_name(download_id: int, only_ticker: str | None = None) -> str:
    return (
        f"{download_id}.csv"
        if only_ticker is None
        else f"{download_id}@{quote(only_ticker, safe='')}.csv"
    )


def import_price_matrices(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Import a folder's matrices into a new price table at ``table`` and return it. Warn if files are skipped."""
    matrices = PriceMatrices.in_folder(spark, folder)
    if n_skipped := matrices.problems().count():
        logger.warning(
            "%d files give no prices, such as %s: %s",
            n_skipped,
            *matrices.problems().first(),
        )
    return matrices.import_into(table)


def load_price_matrix(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """All cells of one wide file, empty ones included. It is an error if it cannot be read or holds no price."""
    cells = PriceMatrices.in_file(spark, path, range_bytes).require_a_price().cells()
    return cells.select("ticker", "trade_date", "session_idx", "column_no", "adj_close")


def _open_at_offset(uri: str, name: str, offset: int = 0) -> io.TextIOWrapper:
    """Open a file at byte ``offset``, decoding as Latin-1 so that string lengths equal byte counts."""
    filesystem, base_path = open_file_system(uri)
    file = filesystem.open_input_file(f"{base_path}/{name}")
    file.seek(offset)
    return io.TextIOWrapper(file, "latin-1", newline="")


def _read_header(uri: str, name: str) -> tuple[list[str], int]:
    """Return the column names, which may contain line breaks, and the header's size in bytes."""
    line_lengths = []

    def decode_line(line: str) -> str:
        line_lengths.append(len(line))
        return line.encode("latin-1").decode(
            "utf-8-sig" if len(line_lengths) == 1 else "utf-8"
        )

    with _open_at_offset(uri, name) as file:
        return next(csv.reader(map(decode_line, file)), []), sum(line_lengths)


def _inspect_file(uri: str, name: str, validate_name: bool) -> dict:
    name_match = _FILE_NAME_PATTERN.fullmatch(name)
    download_id, only_ticker = (
        (int(name_match[1]), name_match[2] and unquote(name_match[2]))
        if name_match
        else (0, None)
    )
    if (validate_name and not name_match) or not -(2**63) <= download_id < 2**63:
        return {"problem": "its name is neither ID.csv nor ID@TICKER.csv"}
    try:
        header, body_start = _read_header(uri, name)
    except (OSError, UnicodeDecodeError, csv.Error) as error:
        return {"problem": f"it cannot be read: {error}"}
    date_place = next(
        (header.index(candidate) for candidate in DATE_HEADERS if candidate in header),
        None,
    )
    if date_place is None:
        return {
            "problem": (
                f"it has no column {DATE_COLUMN}" if body_start else "it is empty"
            )
        }
    if only_ticker is not None and SINGLE_TICKER_COLUMN not in header:
        return {"problem": f"it has no column {SINGLE_TICKER_COLUMN}"}
    if (
        only_ticker is None
        and SINGLE_TICKER_COLUMN in header
        and (len(header) == 2 or "Close" in header)
    ):
        return {"problem": "it holds a single ticker, but its name does not say which"}
    return {
        "download_id": download_id,
        "only_ticker": only_ticker,
        "date_place": date_place,
        "body_start": body_start,
    }


def _split_csv_line(line: str, n_cells: int) -> list[str]:
    """Return a line's first ``n_cells`` cells, padded with empty strings. All are empty if CSV parsing fails."""
    try:
        cells = (
            next(csv.reader([line]))
            if '"' in line
            else line.rstrip("\r\n").split(",", n_cells)
        )
    except csv.Error:
        cells = []
    return cells[:n_cells] + [""] * (n_cells - len(cells))


def _lines(
    uri: str, range_bytes: int, file_path: str, date_place: int, first: int
) -> Iterator[dict]:
    """Yield the offsets and date string of each non-blank line that starts within a byte range."""
    with _open_at_offset(uri, file_path, first - 1) as file:
        start = first - 1 + len(file.readline(range_bytes + 1))
        while start < first + range_bytes and (line := file.readline()):
            if not line.isspace():
                date_text = _split_csv_line(line, date_place + 1)[-1]
                yield {
                    "file_path": file_path,
                    "start": start,
                    "stop": start + len(line),
                    "day": date_text[:10],
                }
            start += len(line)


def _read_ticker_columns(
    uri: str, name: str, only_ticker: str | None, date_place: int
) -> tuple[pa.Array, np.ndarray, int]:
    """Return a file's tickers, their column positions, and the total column count."""
    header, _ = _read_header(uri, name)
    positions = {
        ticker: position
        for position, ticker in enumerate(header)
        if position != date_place
    }
    if only_ticker is not None:
        positions = {only_ticker: positions[SINGLE_TICKER_COLUMN]}
    return (
        pa.array(positions, pa.string()),
        np.fromiter(positions.values(), np.int32),
        len(header),
    )


def _numbers(cells: pa.Array) -> pa.Array:
    """Parse cells as decimal numbers, or null if invalid. A cast alone would also accept ``nan`` and ``inf``."""
    numeric_cells = pc.if_else(
        pc.match_substring_regex(cells, _DECIMAL_PATTERN), cells, None
    )
    return pc.ascii_trim(numeric_cells, " +").cast(pa.float64())


def _read_cells(
    uri: str, byte_range: pa.RecordBatch, get_ticker_columns: Callable[..., tuple]
) -> pa.RecordBatch:
    name, only_ticker, date_place = (
        byte_range[column][0].as_py()
        for column in ("file_path", "only_ticker", "date_place")
    )
    tickers, ticker_positions, n_columns = get_ticker_columns(
        name, only_ticker, date_place
    )
    starts, stops, dates, session_indices = byte_range["lines"].flatten().flatten()
    with _open_at_offset(uri, name, offset := starts[0].as_py()) as file:
        text = file.read(stops[-1].as_py() - offset)
    lines = (
        text[start - offset : stop - offset]
        for start, stop in zip(starts.to_pylist(), stops.to_pylist())
    )
    cells = pa.array(
        chain.from_iterable(_split_csv_line(line, n_columns) for line in lines),
        pa.string(),
    )

    line_indices, ticker_indices = np.indices(
        (len(dates), len(ticker_positions))
    ).reshape(2, -1)
    column_indices = ticker_positions[ticker_indices]
    return pa.record_batch(
        {
            "download_id": pa.repeat(byte_range["download_id"][0], len(line_indices)),
            "downloaded_at": pa.repeat(byte_range["modified_at"][0], len(line_indices)),
            "trade_date": dates.take(line_indices),
            "session_idx": session_indices.take(line_indices),
            "ticker": tickers.take(ticker_indices),
            "column_no": column_indices + (column_indices < date_place),
            "adj_close": _numbers(
                cells.take(line_indices * n_columns + column_indices)
            ),
        }
    )
