"""Write flat token files and count their tokens. The files have no index, only a separator id between documents.

Files are split into blocks that are scanned independently. A document may span any number of blocks, so a prefix scan
over one summary row per block gives each block the start of its first document and the number of preceding documents.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgercast.llm.frames import (
    Rows,
    map_batches,
    map_partitions,
    require,
    sanitized_text,
)
from ledgercast.llm.text import iter_text_slices
from ledgercast.llm.tokenizing import BYTES_PER_CALL, Tokenizer
from ledgercast.runtime import materialize, get_parallelism
from ledgercast.sources.filesystem import Location, open_file_system


def write_token_files(
    docs: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    separator: int,
    dtype: str = "<u2",
) -> DataFrame:
    """Write the token ids of each full ``text``, followed by ``separator``, to one file per task in a new ``folder``.

    Returns a manifest with each row's ``doc_id``, file ``path``, zero-based ``position`` in that file, and a ``length``
    in bytes whose maximum per file is the file size. Each task attempt writes its own file, so only the files listed
    in the manifest are valid.

    A null or empty text is written as just the separator. Duplicate rows and rows with a null id are all written,
    other columns are ignored, and empty input produces no files.
    """
    limits = np.iinfo(dtype)
    location = Location(docs.sparkSession, folder)
    require(
        0 <= separator and max(separator, len(tokenizer.tokens) - 1) <= limits.max,
        f"some ids do not fit {dtype}",
    )
    require(not location.exists(), f"{folder} exists already")
    uri = location.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
        chunks = (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_text_slices(
                batch["text"], BYTES_PER_CALL, len(batch)
            )
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        (fs, base_dir), file_name, rows_written = (
            open_file_system(uri),
            f"{uuid.uuid4().hex}.bin",
            0,
        )
        fs.create_dir(base_dir)
        with fs.open_output_stream(f"{base_dir}/{file_name}") as file:
            for chunk in chain([first_chunk], chunks):
                ids, offsets = tokenizer.encode(chunk["text"])
                file.write(
                    np.insert(ids.astype(dtype), offsets[1:], separator).view(np.uint8)
                )
                yield {
                    "doc_id": chunk["doc_id"],
                    "path": pa.repeat(f"{uri}/{file_name}", len(chunk)),
                    "position": rows_written + np.arange(len(chunk)),
                    "length": pa.repeat(file.tell(), len(chunk)),
                }
                rows_written += len(chunk)

    schema = "doc_id BIGINT, path STRING, position BIGINT, length BIGINT"
    return materialize(
        map_partitions(
            docs.select(F.col("doc_id").cast("long"), sanitized_text()),
            write_partition,
            schema,
        )
    )


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the URI (``path``) and ``length`` in bytes of the files in ``folder`` without opening them."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(str(folder))
    )
    return files.selectExpr("_metadata.file_path AS path", "length")


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Count the tokens per document in ``files``, which lists each file's URI (``path``) and ``length`` in bytes.

    Returns one row per document: ``path``, ``position`` (zero-based index in the file), ``start`` (token offset),
    ``n_tokens`` excluding the separator, and ``terminated``. Consecutive separators delimit an empty document. Tokens
    after a file's last separator form an unterminated document; a trailing partial token is ignored.

    Empty files and rows with a null are skipped, duplicate paths are counted once, and other columns are ignored.
    ``dtype`` is the NumPy dtype of the ids. A task holds ``block_tokens`` ids at a time, regardless of document length.
    """
    itemsize = np.dtype(dtype).itemsize
    limits = np.iinfo(dtype)
    require(
        limits.min <= separator <= limits.max,
        f"the separator {separator} is no value of type {dtype}",
    )
    require(block_tokens >= 1, "block_tokens must be at least 1")

    def find_document_ends(blocks: pa.RecordBatch) -> Iterator[Rows]:
        for path, block_start, total_tokens in zip(
            *(column.to_pylist() for column in blocks.columns)
        ):
            fs, file_path = open_file_system(path)
            count = min(block_tokens, total_tokens - block_start)
            with fs.open_input_file(file_path) as file:
                tokens = np.frombuffer(
                    file.read_at(count * itemsize, block_start * itemsize), dtype, count
                )
            ends = block_start + np.flatnonzero(tokens == separator)
            if block_start + count == total_tokens and tokens[-1] != separator:
                ends = np.append(ends, total_tokens)
            yield {
                "path": [path],
                "first": [block_start],
                "total": [total_tokens],
                "ends": [ends],
            }

    files = (
        files.where("path IS NOT NULL")
        .groupBy("path")
        .agg(F.expr(f"max(length) DIV {itemsize}").alias("total"))
    )
    blocks = files.where("total > 0").selectExpr(
        "path", f"explode(sequence(0L, total - 1, {block_tokens}L))", "total"
    )
    blocks = blocks.toDF("path", "first", "total").repartition(
        get_parallelism(files.sparkSession), "path", "first"
    )
    blocks = materialize(
        map_batches(
            blocks,
            find_document_ends,
            "path STRING, first BIGINT, total BIGINT, ends ARRAY<BIGINT>",
        )
    )

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = blocks.selectExpr(
        "path", "first", "size(ends) AS n_ends", "array_max(ends) AS last_end"
    ).select(
        "path",
        "first",
        F.zeroifnull(F.sum("n_ends").over(preceding_window)).alias("n_before"),
        F.zeroifnull(F.max("last_end").over(preceding_window) + 1).alias("open_start"),
    )
    starts_expr = (
        "transform(ends, (stop, i) -> if(i = 0, open_start, ends[i - 1] + 1)) AS starts"
    )
    block_spans = blocks.join(prefix_stats, ["path", "first"]).selectExpr(
        "*", starts_expr
    )
    documents = block_spans.selectExpr(
        "path", "total", "n_before", "posexplode(arrays_zip(starts, ends)) AS (i, span)"
    )
    return documents.selectExpr(
        "path",
        "n_before + i AS position",
        "span.starts AS start",
        "span.ends - span.starts AS n_tokens",
        "span.ends < total AS terminated",
    )
