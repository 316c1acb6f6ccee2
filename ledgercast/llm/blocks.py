"""Partition a corpus into bounded-size blocks and run distributed request/response lookups on their keys.

Exploding a corpus into one row per word and joining results back to those rows shuffles many times the corpus size.
Instead, the text is compressed and shuffled once, and every pass reuses that shuffle. A block sends each distinct key
once, batched into one request per key bucket. Responses preserve request order, so they need neither keys nor
positions. However frequent a key is, its bucket receives it only once per block.

The number of buckets equals the number of blocks. At very high block counts, requests would shrink to a single key,
and a key present in every block would overload its bucket. In that case requests go through intermediate *relays*:
each merges the requests from a range of blocks to a range of buckets, forwards them as if it were a block, and splits
the responses. This limits fan-in and fan-out to the square root of the number of blocks.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgercast.llm.frames import (
    Rows,
    map_cogroups,
    map_groups,
    map_texts,
    table_to_columns,
    sanitized_text,
)
from ledgercast.runtime import get_parallelism

BYTES_PER_ROW = 256

# Target amount of text per task. A task processes its blocks sequentially.
TASK_BYTES = 64 << 20

# Above this block count, per-request row overhead outweighs the cost of the extra shuffle through relays.
MAX_DIRECT_BLOCKS = 1 << 15


class KeyLookup(NamedTuple):
    """Schemas and callbacks for a key lookup. ``asked`` and ``answered`` define the request and response columns.

    ``ask(block, span)`` builds one request per ``span`` adjacent buckets, labelled with its first key's ``bucket``.
    ``answer(requests)`` receives all requests for a bucket and returns one row for each. A relay calls
    ``merge(requests)`` to build one request per bucket and ``split(requests, responses)`` to build its responses.
    """

    asked: str
    answered: str
    ask: Callable[[pa.Table, int], Rows]
    answer: Callable[[pa.Table], Rows]
    merge: Callable[[pa.Table], Rows]
    split: Callable[[pa.Table, pa.Table], Rows]


@dataclass(frozen=True)
class Blocks:
    """Documents partitioned into ``count`` blocks. Block contents and row order are deterministic across retries.

    Rows are hash-partitioned on both id and text, so neither a frequent id nor a heavily duplicated text causes skew.
    If duplicates of an (id, text) pair would overflow a block, the rows are deduplicated first and the originals are
    kept in ``waiting`` to be joined with the results. Each pass uses ``tasks`` partitions, which scales with the text
    size regardless of the session default. Callbacks receive a block as a table of ``block``, ``doc_id``, ``text`` and
    ``stands_for``, the number of input rows that each row represents.
    """

    rows: DataFrame
    count: int
    tasks: int
    waiting: DataFrame | None = None

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int) -> "Blocks":
        row_bytes = F.zeroifnull(F.octet_length("text")) + BYTES_PER_ROW
        group_sizes = docs.groupBy(F.xxhash64("doc_id", "text")).agg(
            F.sum(row_bytes).alias("total"), F.max(row_bytes).alias("one")
        )
        total_bytes, max_duplicate_bytes = group_sizes.selectExpr(
            "zeroifnull(sum(total))", "zeroifnull(max(total - one))"
        ).first()
        n_blocks = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            math.ceil(total_bytes / block_bytes),
        )
        n_tasks = max(
            get_parallelism(docs.sparkSession),
            min(n_blocks, math.ceil(total_bytes / TASK_BYTES)),
        )
        block_columns = (
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).alias("block"),
            F.col("doc_id").cast("long"),
            map_texts(_compress_texts, "BINARY").alias("text"),
        )
        row = F.struct("*").withField("text", F.lit(None).cast("string")).alias("row")
        if max_duplicate_bytes <= block_bytes:
            return cls(
                docs.select(*block_columns, row, F.lit(1).alias("stands_for")),
                n_blocks,
                n_tasks,
            )
        key = F.struct("doc_id", F.sha2(sanitized_text(), 256).alias("digest"))
        keyed = docs.select(*block_columns, key.alias("row"))
        deduplicated = keyed.groupBy(*keyed.columns).agg(
            F.count("*").alias("stands_for")
        )
        return cls(
            deduplicated, n_blocks, n_tasks, docs.select(key.alias("row_key"), row)
        )

    def consult(self, lookup: KeyLookup) -> DataFrame:
        """Run ``lookup`` for all blocks. Sorting a ``block``'s responses by ``bucket`` restores its request order."""
        request_schema, response_schema = (
            f"block BIGINT, bucket BIGINT, {columns}"
            for columns in (lookup.asked, lookup.answered)
        )
        span = 1 if self.count <= MAX_DIRECT_BLOCKS else math.isqrt(self.count - 1) + 1

        def build_requests(rows: pa.Table) -> Rows:
            return _with_block_id(lookup.ask(_opened(rows), span), rows["block"][0])

        def merge_requests(requests: pa.Table) -> Rows:
            return _with_block_id(
                lookup.merge(requests.sort_by("block")), requests["relay"][0]
            )

        def build_responses(requests: pa.Table) -> Rows:
            return table_to_columns(requests) | lookup.answer(requests)

        def split_responses(requests: pa.Table, responses: pa.Table) -> Rows:
            requests = requests.sort_by("block")
            return table_to_columns(requests) | lookup.split(requests, responses)

        requests_df = self.each(self.rows, "block", build_requests, request_schema)
        if span == 1:
            return self.each(requests_df, "bucket", build_responses, response_schema)
        requests_df = requests_df.withColumn(
            "relay", F.expr(f"block DIV {span} * {span} + bucket DIV {span}")
        )
        responses_df = self.each(
            self.each(requests_df, "relay", merge_requests, request_schema),
            "bucket",
            build_responses,
            response_schema,
        )
        return self._both(
            requests_df,
            responses_df.withColumnRenamed("block", "relay"),
            "relay",
            split_responses,
            response_schema,
        )

    def each(
        self, df: DataFrame, key: str, func: Callable[[pa.Table], Rows], schema: str
    ) -> DataFrame:
        """Run ``map_groups`` on groups that are comparable to the blocks in number and size."""
        return map_groups(df.repartition(self.tasks, key), [key], func, schema)

    def meet(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], Rows],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``other_df`` on ``block`` and apply ``func`` to each pair of groups."""
        return self._both(
            self.rows,
            other_df,
            "block",
            lambda rows, other_rows: func(_opened(rows), other_rows),
            schema,
        )

    def update(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], Rows],
        columns: str,
    ) -> DataFrame:
        """Add or replace ``columns`` on the documents, using the values ``func`` returns for each row of a block.

        The ``text`` column is dropped unless it is listed in ``columns``.
        """

        def update_block(rows: pa.Table, other_rows: pa.Table) -> Rows:
            block = _opened(rows)
            return {**func(block, other_rows), "row": block["row"]}

        added_schema = StructType.fromDDL(columns)
        row = F.col("row")
        for name in added_schema.names:
            row = row.withField(name, F.col(name))
        updated = self._both(
            self.rows,
            other_df,
            "block",
            update_block,
            StructType([*added_schema, self.rows.schema["row"]]),
        )
        if self.waiting is not None:
            # Spark only splits a skewed join key across tasks if nothing downstream relies on the join's partitioning.
            updated = self.waiting.join(
                updated.withColumnRenamed("row", "row_key"), "row_key"
            ).hint("rebalance")
        return updated.select(
            (row if "text" in added_schema.names else row.dropFields("text")).alias(
                "row"
            )
        ).select("row.*")

    def _both(
        self,
        left: DataFrame,
        right: DataFrame,
        key: str,
        func: Callable[..., Rows],
        schema: str | StructType,
    ) -> DataFrame:
        return map_cogroups(
            *(side.repartition(self.tasks, key) for side in (left, right)),
            [key],
            func,
            schema,
        )


def _with_block_id(requests: Rows, block_id: pa.Scalar) -> Rows:
    return {**requests, "block": np.full(len(requests["bucket"]), block_id.as_py())}


def _compress_texts(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [text and compress(text) for text in texts.cast(pa.binary()).to_pylist()],
        pa.binary(),
    )


def _opened(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    decompress = zstandard.ZstdDecompressor().decompress
    texts = pa.array(
        [text and decompress(text) for text in rows["text"].to_pylist()], pa.binary()
    )
    return rows.set_column(
        rows.column_names.index("text"), "text", texts.view(pa.string())
    )
