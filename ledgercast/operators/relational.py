"""Relational DataFrame helpers shared by the other operators."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.names import quote, quote_all


def with_columns(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    aliased = {name: f"{expr} AS {quote(name)}" for name, expr in exprs.items()}
    if aliased.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *aliased.values())
    return df.selectExpr(
        *({name: quote(name) for name in df.columns} | aliased).values()
    )


def with_columns_no_pushdown(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add columns that the optimizer cannot inline into downstream filters. Other filters are still pushed down.

    When Spark pushes a filter below a projection, it rewrites the filter for every subset of the columns it references,
    so planning would never finish for a filter that depends on dozens of derived columns.
    """
    return df.selectExpr("*", f"inline_outer({struct_array_sql([exprs])})")


def select_columns(df: DataFrame, /, *columns: str) -> DataFrame:
    """Select columns by their literal names, which may contain dots or spaces."""
    return df.selectExpr(*map(quote, columns))


def aggregate_by(
    df: DataFrame, group_by: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by the ``group_by`` columns and compute aggregates given as SQL expressions."""
    return df.groupBy(*group_by).agg(
        *(F.expr(f"{expr} AS {quote(name)}") for name, expr in aggregates.items())
    )


def over(partition_by: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build a SQL ``OVER`` clause for a window function."""
    partition_clause = f"PARTITION BY {quote_all(partition_by)}" if partition_by else ""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def top_k(
    df: DataFrame, partition_by: Sequence[str], order_by: str, k: int, rank_column: str
) -> DataFrame:
    """Return the first ``k`` rows of each group sorted by ``order_by``, numbered from 1 in ``rank_column``.

    Spark applies the limit map-side, so each task shuffles at most ``k`` rows per group regardless of group size.
    """
    return with_columns(
        df, **{rank_column: f"row_number() {over(partition_by, order_by)}"}
    ).where(f"{quote(rank_column)} <= {k:d}")


def latest_by(
    df: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the entire row that ranks highest on the ``precedence`` columns."""
    order_by = ", ".join(f"{quote(column)} DESC" for column in precedence)
    return top_k(df, key, order_by, 1, "_place").drop("_place")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by ``key``, assuming rows with the same key are identical.

    Streaming ``dropDuplicates`` shuffles all of a key's rows to one task, so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def union_panels(panels: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), panels
    )


def unpivot_numeric(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot numeric ``columns`` into one name/value row per input row and column, casting values to double."""
    doubles = df.selectExpr(
        *map(quote, id_columns), *(f"double({quote(c)}) AS {quote(c)}" for c in columns)
    )
    return doubles.unpivot(
        [quote(c) for c in id_columns],
        [quote(c) for c in columns],
        var_name,
        value_name,
    )


def struct_array_sql(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a SQL array of structs for ``inline``; each row maps field names to SQL expressions."""
    structs = (
        ", ".join(f"{expr} AS {quote(name)}" for name, expr in row.items())
        for row in rows
    )
    return "array(" + ", ".join(f"struct({fields})" for fields in structs) + ")"
