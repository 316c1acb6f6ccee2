"""Export prices as a single wide CSV file, with one row per trading session and one column per ticker.

To avoid a pivot, each field is assigned a row-major index (its slot). Fields are shuffled once, in numeric form,
into segments of bounded length, and each task renders its segment as a part file. A file can have only one writer,
so the parts are then concatenated into the output file.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.errors import ConfigurationError
from ledgercast.operators.ordering import with_row_numbers
from ledgercast.operators.prices import Market
from ledgercast.operators.relational import union_panels
from ledgercast.runtime import broadcast_if_small, get_parallelism, new_scratch_path
from ledgercast.sources.filesystem import Location, open_file_system
from ledgercast.sources.price_matrices import DATE_COLUMN

CELLS_PER_SEGMENT = 2_000_000

_HEADING = r"""IF(ticker RLIKE '[",\r\n]', concat('"', replace(ticker, '"', '""'), '"'), ticker)"""


def write_price_matrix(market: Market, tickers: DataFrame, path: str) -> None:
    """Atomically write a new CSV file at ``path``, with one column per distinct ``ticker`` in code point order.

    Prices round-trip without loss of precision. Missing prices are written as empty cells.
    """
    spark = tickers.sparkSession
    output_file = Location(spark, path)
    parts_folder = Location(spark, new_scratch_path(spark, "matrix"))
    if output_file.exists():
        raise ConfigurationError(f"{path} exists already")
    parts_folder.create_folder()
    columns = with_row_numbers(
        tickers.select("ticker").dropna().distinct(), ["ticker"]
    ).select("ticker", "row_no")
    uri, n_columns = parts_folder.uri, columns.count()
    n_slots = (len(market.calendar) + 1) * (n_columns + 2)
    segment_size = min(CELLS_PER_SEGMENT, -(-n_slots // get_parallelism(spark)))
    n_segments = -(-n_slots // segment_size)

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, base_path), name, segment_id = (
            open_file_system(uri),
            uuid.uuid4().hex,
            TaskContext.get().partitionId(),
        )
        with fs.open_output_stream(
            f"{base_path}/{name}", buffer_size=1 << 20
        ) as stream:
            for chunk in _render_csv_bytes(
                batches, segment_id * segment_size, n_columns
            ):
                stream.write(chunk)
        yield pa.record_batch({"place": [segment_id], "name": [name]})

    # End each segment with an empty sentinel field so that commas are written for the cells after its last price.
    sentinels = spark.range(n_segments).selectExpr(
        f"least((id + 1) * {segment_size}, {n_slots}) - 1 AS slot"
    )
    fields = union_panels([*_fields(market, columns, n_columns), sentinels])
    sorted_df = fields.repartitionById(
        n_segments, F.expr(f"int(slot DIV {segment_size})")
    ).sortWithinPartitions("slot")
    text_df = sorted_df.selectExpr(
        "slot", "coalesce(text, string(adj_close), '') AS text"
    )
    part_files = text_df.mapInArrow(write_part, "place BIGINT, name STRING").collect()
    output_file.concatenate(parts_folder / name for _, name in sorted(part_files))


def _fields(market: Market, columns: DataFrame, n_columns: int) -> list[DataFrame]:
    """Return the CSV fields as DataFrames of ``text`` or ``adj_close`` keyed by ``slot``.

    Each line has one slot for the date, one per ticker column and one for the newline.
    """
    width = f"{n_columns + 2}L"
    lines = columns.sparkSession.range(len(market.calendar) + 1)
    prices = market.prices().join(broadcast_if_small(columns, n_columns), "ticker")
    date_expr = (
        f"coalesce(string({market.calendar.date_of('int(id - 1)')}), '{DATE_COLUMN}')"
    )
    return [
        columns.selectExpr("row_no AS slot", f"{_HEADING} AS text"),
        lines.selectExpr(
            rf"stack(2, id * {width}, {date_expr}, (id + 1) * {width} - 1, '\n') AS (slot, text)"
        ),
        prices.selectExpr(f"(session_idx + 1) * {width} + row_no AS slot", "adj_close"),
    ]


def _render_csv_bytes(
    batches: Iterator[pa.RecordBatch], first_slot: int, n_columns: int
) -> Iterator[pa.Buffer]:
    """Yield sorted fields as CSV bytes, prefixing each with one comma per cell started since the previous field."""
    last_slot = first_slot - 1
    for batch in filter(len, batches):
        slots = np.append(last_slot, batch["slot"].to_numpy())
        (row_idx, col_idx), last_slot = np.divmod(slots, n_columns + 2), slots[-1]
        commas = pc.binary_repeat(
            ",", np.diff(row_idx * n_columns + np.minimum(col_idx, n_columns))
        )
        fields = pc.binary_join_element_wise(
            commas, batch["text"].cast(pa.string()), ""
        )
        yield pc.binary_join(pa.ListArray.from_arrays([0, len(fields)], fields), "")[
            0
        ].as_buffer()
