"""Pack documents into training sequences with the minimum bin slack heuristic (Gupta and Ho, 1999).

Each document is split into full-length pieces and one shorter remainder. Packing the remainders depends only on the
count per length, so it is planned on a histogram whose size is bounded by the sequence length, regardless of corpus
size. A subset-sum search finds the lengths that best fill a sequence, and this *pattern* is repeated while enough
pieces remain. Each remainder's position is then computed from its index among the pieces of the same length.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_list_indices,
    pack_ragged,
    ranges,
    unpack_ragged,
)
from ledgercast.llm.frames import (
    Rows,
    map_batches,
    map_partitions,
    require,
    stored,
    sanitized_text,
)
from ledgercast.llm.text import iter_text_slices
from ledgercast.llm.tokenizing import BYTES_PER_CALL, Tokenizer
from ledgercast.runtime import broadcast_if_small, materialize

# Maximum number of token ids in each batch of pieces that a task returns to Spark.
_IDS_PER_BATCH = 1 << 20

_PIECE_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY, part INT, serial BIGINT"
_RUNS_TYPE = (
    "ARRAY<ARRAY<STRUCT<first: BIGINT, at: BIGINT, copies: BIGINT, stride: BIGINT>>>"
)


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences. ``pieces`` maps each piece length to its count per sequence."""

    pieces: dict[int, int]
    repeats: int


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 1024,
    separator: int = 0,
    max_slack: float = 0.01,
) -> DataFrame:
    """Tokenize each full ``text``, append ``separator`` and pack the ids into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``, ``ids``
    (little-endian uint32), ``sequence_id`` and ``offset``. Sequences are numbered consecutively and filled
    contiguously, and every token belongs to exactly one piece.

    Remainders are not split while some pattern leaves at most a ``max_slack`` fraction of a sequence empty. The
    leftovers are concatenated and split at sequence boundaries, so only the last sequence can have more slack. With a
    ``max_slack`` of 1, a document that fits in a sequence is never split.

    A null or empty text produces only the separator. Duplicate rows and rows with a null id are all packed, other
    columns are ignored, and empty input returns no rows. Ties between equally full patterns favour longer pieces.
    Pieces of the same length are placed in input order; the amount of padding does not depend on that order.
    """
    require(
        capacity >= 1 and 0 <= max_slack <= 1,
        "capacity must be positive, and max_slack a share from 0 to 1",
    )
    pieces = stored(_split_documents(docs, tokenizer, capacity, separator))
    partition_counts = materialize(pieces.groupBy("length", "part").count())
    counts = dict(partition_counts.groupBy("length").sum("count").collect())

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    partition_offsets = broadcast_if_small(
        partition_counts.select("length", "part", preceding_count.alias("earlier")),
        partition_counts.count(),
    )
    numbered = pieces.join(partition_offsets, ["length", "part"]).selectExpr(
        "*", "earlier + serial AS number"
    )

    runs = _build_placement_runs(
        counts, plan_sequences(counts, capacity, int(max_slack * capacity)), capacity
    )
    runs_by_length = F.from_json(
        F.lit(json.dumps([runs[length] for length in range(capacity + 1)])), _RUNS_TYPE
    )
    run = F.try_element_at(
        F.filter(
            runs_by_length[F.col("length")], lambda run: run.first <= F.col("number")
        ),
        F.lit(-1),
    )
    index_in_run = "(number - run.first)"
    positioned = numbered.withColumn("run", run).selectExpr(
        "*",
        f"run.at + {index_in_run} DIV run.copies * run.stride + {index_in_run} % run.copies * length AS at",
    )
    space_left = f"({capacity:d} - at % {capacity:d})"
    split_expr = f"stack(2, 0L, least(length, {space_left}), {space_left}, length - {space_left}) AS (skipped, kept)"
    return (
        positioned.selectExpr("*", split_expr)
        .where("kept > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "kept AS length",
            "doc_tokens",
            "substring(ids, 4 * skipped + 1, 4 * kept) AS ids",
            f"(at + skipped) DIV {capacity:d} AS sequence_id",
            f"(at + skipped) % {capacity:d} AS offset",
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, padding: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and its pieces' ``doc_ids`` and ``lengths`` in order.

    Each sequence is padded to ``capacity`` with ``padding``, unless its length is a power of two.
    """

    def unpack_and_pad(batch: pa.RecordBatch) -> Iterator[Rows]:
        ids, offsets = unpack_ragged(batch["ids"].flatten(), "<u4")
        lengths = np.diff(offsets[lengths_to_offsets(batch["ids"].value_lengths())])
        offsets = lengths_to_offsets(
            np.where(np.bitwise_count(lengths) == 1, lengths, capacity)
        )
        padded = np.full(offsets[-1], padding, np.int32)
        padded[ranges(offsets[:-1], lengths)] = ids
        yield {
            **dict(zip(batch.column_names, batch.columns)),
            "token_ids": pa.ListArray.from_arrays(offsets, padded),
        }

    sorted_pieces = F.expr(
        "array_sort(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    sequences = sequences.selectExpr(
        "sequence_id", "pieces.doc_id doc_ids", "pieces.length lengths", "pieces.ids"
    )
    schema = "sequence_id BIGINT, token_ids ARRAY<INT>, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>"
    return map_batches(sequences, unpack_and_pad, schema)


def plan_sequences(
    counts: Mapping[int, int], capacity: int, max_slack: int
) -> list[PackingPattern]:
    """Greedily select the fullest pattern of the remaining pieces until its slack exceeds ``max_slack`` tokens."""
    remaining = {
        length: counts[length]
        for length in sorted(counts, reverse=True)
        if counts[length]
    }
    patterns = []
    while remaining:
        pieces = find_fullest_pattern(remaining, capacity)
        if capacity - _total_length(pieces) > max_slack:
            break
        patterns.append(
            PackingPattern(
                pieces,
                min(remaining[length] // copies for length, copies in pieces.items()),
            )
        )
        for length, copies in pieces.items():
            remaining[length] -= copies * patterns[-1].repeats
            if not remaining[length]:
                del remaining[length]
    return patterns


def find_fullest_pattern(counts: Mapping[int, int], capacity: int) -> dict[int, int]:
    """Return the piece counts by length that best fill ``capacity``. ``counts`` must be ordered longest first.

    Long pieces are the hardest to place later, so an exact fit that includes the longest piece is tried first.
    """
    max_length = next(iter(counts))
    pieces = _subset_sum(
        {**counts, max_length: counts[max_length] - 1}, capacity - max_length
    )
    pieces[max_length] = pieces.get(max_length, 0) + 1
    return (
        pieces
        if _total_length(pieces) == capacity
        else max(pieces, _subset_sum(counts, capacity), key=_total_length)
    )


def _subset_sum(counts: Mapping[int, int], capacity: int) -> dict[int, int]:
    """Solve bounded subset sum with a bitset: bit ``n`` of ``reachable`` is set if a subset so far sums to ``n``.

    Pieces of each length are added in groups of 1, 2, 4, ... (binary splitting), which can represent any count. The
    search stops as soon as the capacity is reachable, which saves the short pieces for later patterns.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in counts.items():
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    total, pieces = reachable.bit_length() - 1, {}
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            pieces[length] = pieces.get(length, 0) + group_size
            total -= length * group_size
    return pieces


def _total_length(pieces: Mapping[int, int]) -> int:
    return sum(length * copies for length, copies in pieces.items())


def _build_placement_runs(
    counts: Mapping[int, int], patterns: list[PackingPattern], capacity: int
) -> Mapping[int, list[dict]]:
    """Return, for each length, the runs that map piece indices to token offsets in the concatenated sequences.

    A run starts at piece index ``first`` and offset ``at``, and places ``copies`` adjacent pieces every ``stride`` tokens.
    """
    runs = defaultdict(list)
    n_placed = defaultdict(int)
    end = 0
    for pieces, repeats in patterns:
        offset = end
        for length in sorted(pieces, reverse=True):
            runs[length].append(
                {
                    "first": n_placed[length],
                    "at": offset,
                    "copies": pieces[length],
                    "stride": capacity,
                }
            )
            n_placed[length] += pieces[length] * repeats
            offset += pieces[length] * length
        end += repeats * capacity
    for length in sorted(counts, reverse=True):
        runs[length].append(
            {"first": n_placed[length], "at": end, "copies": 1, "stride": length}
        )
        end += (counts[length] - n_placed[length]) * length
    return runs


def _split_documents(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, separator: int
) -> DataFrame:
    """Tokenize documents into pieces. ``part`` is the partition id and ``serial`` the index per partition and length."""

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
        partition_id = TaskContext.get().partitionId()
        running_counts = np.zeros(capacity + 1, np.int64)
        for rows in (
            b[row_slice]
            for b in batches
            for row_slice in iter_text_slices(b["text"], BYTES_PER_CALL, len(b))
        ):
            ids, offsets = tokenizer.encode(rows["text"])
            ids = np.insert(ids, offsets[1:], separator).view("<u4")
            n_tokens = np.diff(offsets) + 1
            n_pieces = -(-n_tokens // capacity)
            doc_indices = offsets_to_list_indices(lengths_to_offsets(n_pieces))
            starts = capacity * ranges(0, n_pieces)
            lengths = np.minimum(n_tokens[doc_indices] - starts, capacity)
            batch_counts = np.bincount(lengths, minlength=capacity + 1)
            serials = np.empty(len(lengths), np.int64)
            serials[np.argsort(lengths, kind="stable")] = ranges(
                running_counts, batch_counts
            )
            running_counts += batch_counts
            pieces = {
                "doc_id": rows["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": n_tokens[doc_indices],
                "ids": pack_ragged(ids, lengths_to_offsets(lengths)).cast(pa.binary()),
                "part": np.full(len(lengths), partition_id),
                "serial": serials,
            }
            batch_size = max(_IDS_PER_BATCH // capacity, 1)
            for batch_start in range(0, len(lengths), batch_size):
                yield {
                    name: column[batch_start : batch_start + batch_size]
                    for name, column in pieces.items()
                }

    return map_partitions(
        docs.select(F.col("doc_id").cast("long"), sanitized_text()),
        split_partition,
        _PIECE_SCHEMA,
    )
