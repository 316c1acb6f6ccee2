"""Count the corpus-wide frequency of each block's hashed keys without shuffling one row per key."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgercast.llm.arrays import pack_ragged, run_offsets, unpack_ragged
from ledgercast.llm.blocks import Blocks, KeyLookup
from ledgercast.llm.frames import Rows


class KeyFrequencies(NamedTuple):
    """Corpus-wide frequency level and tag for each key in a block.

    A key at level ``n`` occurs more than ``2 ** (n - 1)`` and at most ``2 ** n`` times, so level 0 means it is unique.
    Levels 32 and above have no upper bound. ``tags`` holds the minimum tag over all occurrences of a repeated key.
    """

    levels: np.ndarray
    tags: np.ndarray


def count_key_frequencies(
    blocks: Blocks,
    extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]],
) -> DataFrame:
    """Count the 64-bit hashes from ``extract_keys`` across all blocks. Either all or none have a 32-bit tag.

    Keys are truncated to 32 bits within a bucket, so about one in ten thousand collides with another key.
    Counts are therefore never underestimated, and every occurrence of a key gets the same count.
    """
    buckets = blocks.count

    def build_block_requests(block: pa.Table, span: int) -> Rows:
        keys, tags = extract_keys(block)
        slots = _keys_to_slots(keys, buckets)
        if tags is None:
            slots, tags = np.sort(slots), np.zeros(len(slots), np.uint32)
        else:
            order = np.argsort(slots)
            slots, tags = slots[order], tags[order]
        group_offsets = run_offsets(slots)
        return _build_requests(
            slots[group_offsets[:-1]],
            np.diff(group_offsets),
            np.minimum.reduceat(tags, group_offsets[:-1]),
            span,
        )

    schemas = "keys BINARY, counts BINARY, tags BINARY", "levels BINARY, tags BINARY"
    return blocks.consult(
        KeyLookup(
            *schemas, build_block_requests, _count_bucket, _merge, _split_responses
        )
    )


def read_key_frequencies(
    keys: np.ndarray, answers: pa.Table, buckets: int
) -> KeyFrequencies:
    """Read the frequencies of a block's submitted keys from its responses. ``buckets`` is the number of blocks."""
    return _lookup_frequencies(_keys_to_slots(keys, buckets), answers)


def _keys_to_slots(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Scale the upper 32 bits of each key down to a bucket id, keeping the lower 32 bits."""
    return (keys >> 32) * buckets >> 32 << 32 | keys & 0xFFFFFFFF


def _build_requests(
    slots: np.ndarray, counts: np.ndarray, tags: np.ndarray, span: int
) -> Rows:
    """Build requests from distinct, ascending slots. Single-bucket requests omit the bucket id from their keys."""
    offsets = run_offsets((slots >> 32) // span)
    return {
        "bucket": (slots[offsets[:-1]] >> 32).astype(np.int64),
        "keys": pack_ragged(slots if span > 1 else slots.astype(np.uint32), offsets),
        "counts": pack_ragged(
            np.minimum(counts, 0xFFFFFFFF).astype(np.uint32), offsets
        ),
        "tags": pack_ragged(tags, offsets),
    }


def _aggregate_keys(
    parcels: pa.Table, order: np.ndarray, group_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total count and minimum tag per distinct key, given the key sort order and each group's start."""
    counts, tags = (
        unpack_ragged(parcels[name], np.uint32)[0][order] for name in ("counts", "tags")
    )
    return np.add.reduceat(counts, group_starts, dtype=np.int64), np.minimum.reduceat(
        tags, group_starts
    )


def _count_bucket(parcels: pa.Table) -> Rows:
    keys, offsets = unpack_ragged(parcels["keys"], np.uint32)
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = (indexed_keys & 0xFFFFFFFF).view(np.int64)
    group_offsets = run_offsets(indexed_keys >> 32)
    totals, min_tags = _aggregate_keys(parcels, order, group_offsets[:-1])
    levels = np.empty(len(keys), np.uint8)
    tags = np.empty(len(keys), np.uint32)
    levels[order] = np.repeat(np.frexp(totals - 1)[1], np.diff(group_offsets))
    tags[order] = np.repeat(np.where(totals > 1, min_tags, 0), np.diff(group_offsets))
    return {"levels": pack_ragged(levels, offsets), "tags": pack_ragged(tags, offsets)}


def _merge(parcels: pa.Table) -> Rows:
    slots, _ = unpack_ragged(parcels["keys"], np.uint64)
    order = np.argsort(slots)
    group_starts = run_offsets(slots[order])[:-1]
    return _build_requests(
        slots[order[group_starts]],
        *_aggregate_keys(parcels, order, group_starts),
        span=1
    )


def _split_responses(parcels: pa.Table, answers: pa.Table) -> Rows:
    slots, offsets = unpack_ragged(parcels["keys"], np.uint64)
    levels, tags = _lookup_frequencies(slots, answers)
    return {"levels": pack_ragged(levels, offsets), "tags": pack_ragged(tags, offsets)}


def _lookup_frequencies(slots: np.ndarray, answers: pa.Table) -> KeyFrequencies:
    answers = answers.sort_by("bucket")
    _, inverse = np.unique(slots, return_inverse=True)
    return KeyFrequencies(
        unpack_ragged(answers["levels"])[0][inverse],
        unpack_ragged(answers["tags"], np.uint32)[0][inverse],
    )
