"""Load the tickers to ingest from a text file with one per line, an explicit list, or both."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgercast.errors import MissingInputError
from ledgercast.operators.requests import ticker_universe
from ledgercast.runtime import materialize
from ledgercast.sources.filesystem import Location


def read_ticker_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a UTF-8 text file, or of all files in a folder."""
    if not Location(spark, path).exists():
        raise MissingInputError(f"the ticker file {path} does not exist")
    return spark.read.text(str(path), lineSep="\n").selectExpr(
        "'file' AS origin", "value AS line_text"
    )


def write_ticker_file(lines: DataFrame, path: str) -> None:
    """Write the ``line_text`` column in the text format that :func:`read_ticker_file` expects."""
    lines.select("line_text").write.text(str(path))


def load_tickers(
    spark: SparkSession,
    tickers: Sequence[str] | DataFrame = (),
    ticker_file: str | None = None,
) -> DataFrame:
    """Return the distinct tickers from both sources, or raise if none. ``tickers`` is a list or one-column DataFrame."""
    if not isinstance(tickers, DataFrame):
        tickers = spark.createDataFrame(
            [(ticker,) for ticker in tickers], "line_text STRING"
        )
    lines = tickers.toDF("line_text").selectExpr("'argument' AS origin", "line_text")
    if ticker_file is not None:
        lines = lines.unionByName(read_ticker_file(spark, ticker_file))
    universe = materialize(ticker_universe(lines))
    if universe.isEmpty():
        raise MissingInputError("no tickers were given")
    return universe
