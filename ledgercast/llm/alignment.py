"""Token alignment between two tokenizers, for distilling a model into a different vocabulary.

Each tokenization is a sparse token-by-byte incidence matrix. The product ``A @ B.T`` has an entry for every pair of
overlapping tokens. A pair with the same end offset closes a *group*: a minimal span of tokens on each side that covers
the same bytes. The same product of the token-by-group incidence matrices yields all token pairs within a group.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_list_indices,
    pack_ragged,
    unpack_ragged,
)
from ledgercast.llm.frames import (
    Rows,
    make_split_count_joiner,
    map_batches,
    require,
    stored,
    sanitized_text,
)
from ledgercast.llm.sparse import Csr
from ledgercast.llm.text import iter_text_slices
from ledgercast.llm.tokenizing import Tokenizer, with_leading_space
from ledgercast.runtime import fits_broadcast_limit, materialize

LINK_KINDS = ("overlap", "end", "group")

# Memory bounds, in bytes of text: per call (holds both tokenizers' ids) and per product (holds the sparse matrices).
_BYTES_PER_CALL = 8 << 20
_BYTES_PER_PRODUCT = 1 << 16

# Target number of links per salt bucket for a single id pair when the counts need a shuffle join.
LINKS_PER_PART = 1 << 22


class Alignment(NamedTuple):
    """Token alignments for a batch of texts, with one list per text. Token positions are zero-based within each text.

    ``a_ends`` and ``b_ends`` hold exclusive group ends; ``a_links`` and ``b_links`` hold linked token positions.
    """

    a_ids: pa.ListArray
    b_ids: pa.ListArray
    a_ends: pa.ListArray
    b_ends: pa.ListArray
    a_links: pa.ListArray
    b_links: pa.ListArray

    def linked_ids(self) -> pa.ListArray:
        """Pack each link's token id pair into one int64, with A's id in the upper 32 bits."""

        def gather_ids(ids: pa.ListArray, positions: pa.ListArray) -> np.ndarray:
            return ids.values.to_numpy()[to_flat_positions(positions, ids)].astype(
                np.int64
            )

        pairs = gather_ids(self.a_ids, self.a_links) << 32 | gather_ids(
            self.b_ids, self.b_links
        )
        return pa.ListArray.from_arrays(self.a_links.offsets, pairs)


class LinkStatistics(NamedTuple):
    """Link statistics per document and per token id pair. See :func:`count_links` for the schemas."""

    documents: DataFrame
    pairs: DataFrame


@dataclass(frozen=True)
class Aligner:
    """Aligns two tokenizers' output by linking tokens that ``overlap``, ``end`` at the same byte or share a ``group``.

    ``leading_space`` indicates whether both tokenizers prepend a space to the text.
    """

    a: Tokenizer
    b: Tokenizer
    links: Literal["overlap", "end", "group"] = "overlap"
    leading_space: bool = True

    def __post_init__(self) -> None:
        require(self.links in LINK_KINDS, f"links must be one of {LINK_KINDS}")

    def align(self, texts: pa.Array) -> Iterator[tuple[slice, Alignment]]:
        """Align ``texts`` in chunks, yielding each chunk's slice and alignment."""
        encoded = [
            pack_ragged(*tokenizer.encode(texts)) for tokenizer in (self.a, self.b)
        ]
        for chunk in iter_text_slices(texts):
            expected = (
                with_leading_space(texts[chunk]) if self.leading_space else texts[chunk]
            )
            is_lossless = pc.and_(
                *(
                    _tokens_match_text(tokenizer, ids[chunk], expected)
                    for tokenizer, ids in zip((self.a, self.b), encoded)
                )
            )
            valid_indices = pc.if_else(
                is_lossless, np.arange(chunk.start, chunk.stop), None
            )
            a, b = (unpack_ragged(ids.take(valid_indices), np.int32) for ids in encoded)
            yield chunk, self._align_ids(*a, *b)

    def _align_ids(
        self,
        a_ids: np.ndarray,
        a_offsets: np.ndarray,
        b_ids: np.ndarray,
        b_offsets: np.ndarray,
    ) -> Alignment:
        a_lengths, b_lengths = (
            np.diff(unpack_ragged(tokenizer.tokens)[1])
            for tokenizer in (self.a, self.b)
        )
        chunks = [np.empty((4, 0), np.int32)]
        a_start = 0
        b_start = 0
        reach = _BYTES_PER_PRODUCT
        while a_start < len(a_ids):
            a_boundaries = _token_byte_offsets(a_lengths, a_ids[a_start:], reach)
            a_ends, b_ends, a_links, b_links = self._multiply(
                a_boundaries, _token_byte_offsets(b_lengths, b_ids[b_start:], reach)
            )
            if len(a_ends):
                shifted = (
                    a_ends + a_start,
                    b_ends + b_start,
                    a_links + a_start,
                    b_links + b_start,
                )
                chunks.append([positions.astype(np.int32) for positions in shifted])
                a_start, b_start = shifted[0][-1], shifted[1][-1]
            reach = _BYTES_PER_PRODUCT if len(a_ends) else 2 * reach
        a_ends, b_ends, a_links, b_links = map(np.concatenate, zip(*chunks))

        def split_by_text(
            positions: np.ndarray, offsets: np.ndarray, text_offsets: np.ndarray
        ) -> pa.ListArray:
            positions -= np.repeat(text_offsets[:-1].astype(np.int32), np.diff(offsets))
            return pa.ListArray.from_arrays(offsets, positions)

        group_offsets = np.searchsorted(a_ends, a_offsets, "right")
        link_offsets = np.searchsorted(a_links, a_offsets)
        return Alignment(
            *(
                pa.ListArray.from_arrays(*side)
                for side in ((a_offsets, a_ids), (b_offsets, b_ids))
            ),
            *(
                split_by_text(a_ends, group_offsets, a_offsets),
                split_by_text(b_ends, group_offsets, b_offsets),
            ),
            *(
                split_by_text(a_links, link_offsets, a_offsets),
                split_by_text(b_links, link_offsets, b_offsets),
            ),
        )

    def _multiply(
        self, a_boundaries: np.ndarray, b_boundaries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the end positions and links of all complete groups, given the tokens' byte boundaries."""
        n_bytes = max(a_boundaries[-1], b_boundaries[-1])
        a, b = (
            Csr.incidence(offsets, np.arange(offsets[-1]), n_bytes)
            for offsets in (a_boundaries, b_boundaries)
        )
        overlaps = a @ b.transposed()
        a_links = overlaps.rows()
        b_links = overlaps.columns
        end_indices = np.flatnonzero(
            a_boundaries[1:][a_links] == b_boundaries[1:][b_links]
        )
        ends = a_links[end_indices] + 1, b_links[end_indices] + 1
        if self.links == "group":
            groups = (offsets_to_list_indices(np.append(0, side)) for side in ends)
            a, b = (
                Csr.incidence(np.arange(len(side) + 1), side, len(end_indices))
                for side in groups
            )
            group_links = a @ b.transposed()
            return *ends, group_links.rows(), group_links.columns
        selected = (
            end_indices
            if self.links == "end"
            else slice(end_indices.max(initial=-1) + 1)
        )
        return *ends, a_links[selected], b_links[selected]


def align_tokens(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """Return each row's ``doc_id`` and the six :class:`Alignment` arrays for its full ``text``.

    The arrays are empty if the text is null or empty, or if either tokenization is lossy. Duplicate rows and rows
    with a null id are preserved, other columns are ignored, and empty input returns no rows.
    """
    return align_and_summarize(
        docs,
        aligner,
        Alignment._asdict,
        ", ".join(f"{name} ARRAY<INT>" for name in Alignment._fields),
    )


def align_and_summarize(
    docs: DataFrame,
    aligner: Aligner,
    describe: Callable[[Alignment], Rows],
    columns: str,
) -> DataFrame:
    """Like ``align_tokens``, but return the ``columns`` that ``describe`` computes from the alignment arrays.

    This lets callers avoid returning the arrays themselves, which are larger than the text.
    """

    def align_batch(batch: pa.RecordBatch) -> Iterator[Rows]:
        for sub_batch in (
            batch[chunk]
            for chunk in iter_text_slices(batch["text"], _BYTES_PER_CALL, len(batch))
        ):
            for chunk, alignment in aligner.align(sub_batch["text"]):
                yield {"doc_id": sub_batch["doc_id"][chunk], **describe(alignment)}

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), sanitized_text()),
        align_batch,
        f"doc_id BIGINT, {columns}",
    )


def count_links(
    docs: DataFrame,
    aligner: Aligner,
    describe: Callable[[Alignment], Rows] = lambda _: {},
    columns: str = "",
) -> LinkStatistics:
    """Count links per token id pair across ``docs``, and summarize how frequent each document's links are.

    ``pairs`` has ``a_id``, ``b_id``, ``count`` and ``is_best``, which flags the most frequently linked A id for each
    B id, including ties. ``documents`` has one row per ``align_tokens`` row, with ``doc_id``, the token, group and link
    counts (``n_a``, ``n_b``, ``n_groups``, ``n_links``), the number of best links (``n_best``), the sum of its links'
    pair counts (``count_sum``), and any extra ``columns`` from ``describe``. Duplicate rows are each counted.
    """

    def summarize(alignment: Alignment) -> Rows:
        a_ids, b_ids, ends, _, links, _ = alignment
        arrays = {"n_a": a_ids, "n_b": b_ids, "n_groups": ends, "n_links": links}
        lengths = {name: lists.value_lengths() for name, lists in arrays.items()}
        return {**lengths, "links": alignment.linked_ids(), **describe(alignment)}

    base_schema = (
        "n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, links ARRAY<BIGINT>"
    )
    aligned = align_and_summarize(
        docs, aligner, summarize, ", ".join(filter(None, (base_schema, columns)))
    )
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()))
    links = aligned.selectExpr("row", "explode(links) AS pair")

    counts = materialize(links.groupBy("pair").count()).selectExpr(
        "*", "int(pair & 4294967295) AS b_id"
    )
    max_counts = counts.groupBy("b_id").agg(F.max("count").alias("highest"))
    counts = materialize(
        counts.join(max_counts, "b_id").selectExpr(
            "pair", "b_id", "count", "count = highest AS is_best"
        )
    )

    aggs = {"n_best": F.count_if("is_best"), "count_sum": F.sum("count")}
    scores = (
        _join_link_counts(links, counts.drop("b_id"))
        .groupBy("row")
        .agg(*(aggs[name].alias(name) for name in aggs))
    )
    documents = (
        aligned.drop("links")
        .join(scores, "row", "left")
        .fillna(0, list(aggs))
        .drop("row")
    )
    return LinkStatistics(
        documents,
        counts.selectExpr("int(pair >> 32) AS a_id", "b_id", "count", "is_best"),
    )


def to_flat_positions(positions: pa.ListArray, ids: pa.ListArray) -> np.ndarray:
    """Convert per-text token positions to indices into the flattened ``ids`` array."""
    return positions.values.to_numpy() + np.repeat(
        ids.offsets.to_numpy()[:-1], positions.value_lengths()
    )


def _join_link_counts(links: DataFrame, counts: DataFrame) -> DataFrame:
    """Join each link to its pair count.

    The vocabulary sizes bound the size of ``counts``. If it is still too large to broadcast, skewed keys are salted.
    """
    if fits_broadcast_limit(counts, counts.count()):
        return links.join(F.broadcast(counts), "pair")
    counts = counts.selectExpr("*", f"count DIV {LINKS_PER_PART} + 1 AS parts")
    salted = make_split_count_joiner(counts.select("pair", "parts"), ["pair"])(links)
    salted = salted.selectExpr("row", "pair", "pmod(xxhash64(row), parts) AS salt")
    return salted.join(
        counts.selectExpr("*", "explode(sequence(0L, parts - 1)) AS salt"),
        ["pair", "salt"],
    )


def _tokens_match_text(
    tokenizer: Tokenizer, packed_ids: pa.Array, texts: pa.Array
) -> pa.Array:
    """Check whether each text's tokens decode to exactly its original bytes."""
    (ids, text_offsets), (data, byte_offsets) = unpack_ragged(
        packed_ids, np.int32
    ), unpack_ragged(texts)
    tokens = tokenizer.tokens.take(ids)
    return pc.equal(
        pc.binary_join(pa.ListArray.from_arrays(text_offsets, tokens), pa.scalar(b"")),
        pack_ragged(data, byte_offsets),
    )


def _token_byte_offsets(
    token_lengths: np.ndarray, ids: np.ndarray, reach: int
) -> np.ndarray:
    """Return the byte offsets of the leading tokens that fit within ``reach`` bytes."""
    offsets = lengths_to_offsets(token_lengths[ids[:reach]])
    return offsets[: np.searchsorted(offsets, reach, "right")]
