"""Helpers for applying Arrow and NumPy functions to DataFrames inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from ledgercast.errors import ConfigurationError
from ledgercast.llm.text import iter_text_slices
from ledgercast.runtime import broadcast_if_small, materialize, new_scratch_path

# Task output as a mapping from column name to array or list. An empty mapping represents zero rows.
Rows = Mapping[str, Any]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Parquet row group size. A task holds one row group in memory while reading or writing a table.
STORED_GROUP_BYTES = 32 << 20


def require(condition: bool, message: str) -> None:
    if not condition:
        raise ConfigurationError(message)


def table_to_columns(table: pa.Table) -> dict[str, pa.ChunkedArray]:
    return dict(zip(table.column_names, table.columns))


def sanitized_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by the Unicode replacement character."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def map_texts(
    func: Callable[[pa.Array], pa.Array | np.ndarray], result_type: str, **limits: int
) -> Column:
    """Apply ``func`` to the ``text`` column in batches bounded by ``limits``, returning one value per row."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[span])).cast(arrow_type)
            for span in iter_text_slices(texts, **limits)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return process_texts(sanitized_text())


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Rows]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow record batch and return the rows it yields."""
    return map_partitions(
        df, lambda batches: chain.from_iterable(map(func, batches)), schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Rows]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of record batches and return the rows it yields."""
    to_table = _make_schema_converter(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in func(batches):
            yield from to_table(rows).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Rows],
    schema: str | StructType,
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. Every group must fit in memory."""
    to_table = _make_schema_converter(schema)
    return df.groupBy(*keys).applyInArrow(lambda group: to_table(func(group)), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Rows],
    schema: str | StructType,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by ``keys``. Either side of a cogroup may be empty."""
    to_table = _make_schema_converter(schema)
    # Assign fresh column ids to avoid an ambiguous self-join error when both DataFrames share a lineage.
    left, right = (df.toDF(*df.columns).groupBy(*keys) for df in (left, right))
    return left.cogroup(right).applyInArrow(
        lambda lhs, rhs: to_table(func(lhs, rhs)), schema
    )


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage as compressed Parquet and read it back.

    Unlike a checkpoint, the result supports column pruning.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.options(
        compression="zstd", **{"parquet.block.size": STORED_GROUP_BYTES}
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def make_split_count_joiner(
    split_counts: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins the per-key counts in ``split_counts`` onto a DataFrame, defaulting to 1.

    Only the few keys with more than one split are joined, so a broadcast join usually avoids shuffling the DataFrame.
    """
    count_cols = [name for name in split_counts.columns if name not in keys]
    split_keys = materialize(split_counts.where(F.greatest(F.lit(1), *count_cols) > 1))
    split_keys = broadcast_if_small(split_keys, split_keys.count())
    return lambda df: df.join(split_keys, list(keys), "left").fillna(1, count_cols)


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``doc_id``, so the result is independent of partitioning."""
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 53)) / (1 << 53)
    oversample_size = max_rows + 6 * max_rows**0.5
    return (
        df.where(sample_key < oversample_size / max(df.count(), 1))
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )


def _make_schema_converter(schema: str | StructType) -> Callable[[Rows], pa.Table]:
    pa_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def to_table(rows: Rows) -> pa.Table:
        # Python workers are reused, so each would otherwise retain the peak memory allocated by any of its tasks.
        pa.default_memory_pool().release_unused()
        return (
            pa.table({name: rows[name] for name in pa_schema.names}, pa_schema)
            if rows
            else pa_schema.empty_table()
        )

    return to_table
