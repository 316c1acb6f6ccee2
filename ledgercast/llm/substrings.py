"""Exact substring deduplication: remove passages found in an earlier document, using one FM-index per shard.

Querying every shard's index with every document would be quadratic in the corpus size. Instead, text is partitioned
by content so that identical word windows are always compared:

1. A window's *anchor* (minimizer) is the minimum hash of its n-grams, with n half the window length. Identical windows
   share an anchor, and adjacent windows usually do. A frequency count filters out windows whose anchor is unique.
2. Each remaining anchor picks one representative occurrence, which determines its shard. The anchors of a duplicated
   text pick the same location, so the duplicate is shuffled as long passages rather than individual windows.
3. Each shard indexes its passages and queries the index with all of them. Their matching statistics against smaller
   ids give the intervals to remove.
4. An anchor that is too frequent for one shard is salted across several. The first occurrences of a window, at most
   one per shard, are compared in a second round of indexing, partitioned by the hash of the whole window.

Hashes are only used for partitioning. The indexes compare the actual words, so the result is exact.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgercast.llm.arrays import (
    to_contiguous,
    mix64,
    lengths_to_offsets,
    offsets_to_list_indices,
    pack_ragged,
    ranges,
    run_offsets,
    sums,
    unpack_ragged,
)
from ledgercast.llm.blocks import Blocks
from ledgercast.llm.census import read_key_frequencies, count_key_frequencies
from ledgercast.llm.fm_index import FmIndex
from ledgercast.llm.frames import Rows, require, table_to_columns
from ledgercast.llm.text import (
    Spans,
    hash_ngrams,
    hash_spans,
    ngram_starts,
    find_true_runs,
    split_words,
)

WORDS_PER_PLACE = 1024
WINDOWS_PER_PASSAGE = 100

# Words ``start:stop`` of a row in a block. Records with ``text`` are candidates; a null marks a confirmed duplicate.
_PASSAGE_SCHEMA = "shard BIGINT, dealt BOOLEAN, block BIGINT, row INT, doc_id BIGINT, start INT, stop INT, text STRING"
_RESULT_SCHEMA = "text STRING, n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    block_bytes: int = 4 << 20,
    copies_per_shard: int = 256,
) -> DataFrame:
    """Remove from ``text`` every window of ``min_words`` consecutive words that also occurs under a smaller ``doc_id``.

    Windows are matched against the original input. Every row is returned with its other columns, ``n_words`` before
    removal, ``n_removed``, and ``removed``, the zero-based, half-open intervals of word positions. These overwrite
    input columns of the same names. Retained words keep their leading whitespace.

    Null, empty and short texts are unchanged. So are rows with a null id, which never cause removals either. Rows that
    share an id are processed independently and are not deduplicated against each other. Texts of any length are
    searched in full. Empty input returns no rows. ``block_bytes`` (text held in a task's memory) and
    ``copies_per_shard`` (occurrences of an anchor per shard) only affect performance.
    """
    require(min_words >= 1, "min_words must be at least 1")
    blocks = Blocks.of(docs, block_bytes)
    frequencies = count_key_frequencies(
        blocks, lambda block: _Anchors.of(block, min_words).tagged()
    )
    route = partial(
        _route_passages,
        width=min_words,
        shards=blocks.count,
        copies_per_shard=copies_per_shard,
    )
    search = partial(_search_shard, width=min_words, shards=blocks.count)
    first_round = blocks.each(
        blocks.meet(frequencies, route, _PASSAGE_SCHEMA),
        "shard",
        search,
        _PASSAGE_SCHEMA,
    )
    repeats = blocks.each(first_round, "shard", search, _PASSAGE_SCHEMA)
    return blocks.update(
        repeats.select("block", "row", "start", "stop"), _remove_repeats, _RESULT_SCHEMA
    )


class _Anchors(NamedTuple):
    """Runs of windows sharing an anchor. Run ``i`` has ``counts[i]`` windows in ``rows[i]`` from word ``firsts[i]``."""

    data: np.ndarray
    words: Spans
    doc_hashes: np.ndarray
    keys: np.ndarray
    rows: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, width: int) -> "_Anchors":
        data, words = split_words(
            pc.if_else(block["doc_id"].is_valid(), block["text"], "")
        )
        ngram_size = (width + 1) // 2
        word_hashes = hash_spans(data, words.starts, words.stops)
        ngram_hashes = hash_ngrams(word_hashes, ngram_size)
        min_hashes = ngram_hashes.copy()
        for shift in range(1, width - ngram_size + 1):
            np.minimum(
                min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift]
            )
        windows, offsets = ngram_starts(words.offsets, width)
        min_hashes = min_hashes[windows]
        rows = offsets_to_list_indices(offsets)
        runs = run_offsets(min_hashes, rows)
        doc_hashes = mix64(block["doc_id"].fill_null(0).to_numpy()) + sums(
            word_hashes, words.offsets
        )
        run_starts = runs[:-1]
        return cls(
            data,
            words,
            doc_hashes,
            mix64(min_hashes[run_starts]),
            rows[run_starts],
            windows[run_starts],
            np.diff(runs),
        )

    def tagged(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor keys and a hash of each one's location (document and position bucket)."""
        buckets = (self.firsts - self.words.offsets[self.rows]) // WORDS_PER_PLACE
        return self.keys, mix64(
            self.doc_hashes[self.rows] + buckets.astype(np.uint64)
        ).astype(np.uint32)


def _route_passages(
    block: pa.Table, answers: pa.Table, width: int, shards: int, copies_per_shard: int
) -> Rows:
    """Return the passages in a block that may occur more than once, each with its target shard."""
    anchors = _Anchors.of(block, width)
    frequencies = read_key_frequencies(anchors.keys, answers, shards)
    n_salts = np.maximum(
        (1 << frequencies.levels.astype(np.uint64)) // copies_per_shard, 1
    )
    shard_ids = (
        mix64(mix64(frequencies.tags) + anchors.doc_hashes[anchors.rows] % n_salts)
        % shards
    ).astype(np.int64)
    runs = run_offsets(anchors.rows, frequencies.levels > 0, n_salts > 1, shard_ids)
    n_windows = np.where(
        frequencies.levels[runs[:-1]] > 0, sums(anchors.counts, runs), 0
    )

    # Split long runs into overlapping chunks so the shard can search them in parallel.
    n_chunks = -(-n_windows // WINDOWS_PER_PASSAGE)
    run_starts = np.repeat(runs[:-1], n_chunks)
    window_offsets = ranges(0, n_chunks) * WINDOWS_PER_PASSAGE
    starts = anchors.firsts[run_starts] + window_offsets
    stops = (
        starts
        + np.minimum(
            np.repeat(n_windows, n_chunks) - window_offsets, WINDOWS_PER_PASSAGE
        )
        + width
        - 1
    )
    rows = anchors.rows[run_starts]
    return {
        "shard": shard_ids[run_starts],
        "dealt": n_salts[run_starts] > 1,
        "block": block["block"].take(rows),
        "row": rows,
        "doc_id": block["doc_id"].take(rows),
        "start": starts - anchors.words.offsets[rows],
        "stop": stops - anchors.words.offsets[rows],
        "text": _extract_passages(anchors.data, anchors.words, starts, stops),
    }


def _search_shard(mail: pa.Table, width: int, shards: int) -> Rows:
    """Return a shard's duplicate intervals, plus unmatched windows of salted anchors that may match in another shard.

    Duplicates confirmed in the previous round pass through unchanged.
    """
    passages = mail.filter(mail["text"].is_valid())
    results = [mail.filter(mail["text"].is_null())]
    if passages.num_rows:
        match_lengths, offsets = _matching_statistics(passages)
        starts = np.flatnonzero(match_lengths >= width)
        repeats = find_true_runs(
            _interval_mask(starts, starts + match_lengths[starts], len(match_lengths)),
            offsets,
        )
        passage_indices = offsets_to_list_indices(offsets)
        word_shifts = passages["start"].to_numpy() - offsets[:-1]
        metadata = passages.select(["shard", "block", "row", "doc_id"])

        def build_records(
            starts: np.ndarray, stops: np.ndarray, **columns: np.ndarray | pa.Array
        ) -> pa.Table:
            source_rows = metadata.take(passage_indices[starts])
            shift = word_shifts[passage_indices[starts]]
            span_columns = {
                "dealt": np.zeros(len(starts), bool),
                "start": starts + shift,
                "stop": stops + shift,
            }
            return pa.table(
                table_to_columns(source_rows) | span_columns | columns, mail.schema
            )

        results.append(
            build_records(
                repeats.starts,
                repeats.stops,
                text=pa.nulls(len(repeats.starts), pa.string()),
            )
        )
        windows, _ = ngram_starts(offsets, width)
        unmatched = windows[
            (match_lengths[windows] < width)
            & passages["dealt"].to_numpy()[passage_indices[windows]]
        ]
        if unmatched.size:
            data, words = split_words(passages["text"])
            word_indices = ranges(unmatched, np.full(len(unmatched), width))
            hashes = hash_ngrams(
                hash_spans(data, words.starts[word_indices], words.stops[word_indices]),
                width,
            )[::width]
            texts = _extract_passages(data, words, unmatched, unmatched + width)
            results.append(
                build_records(
                    unmatched,
                    unmatched + width,
                    shard=(hashes % shards).astype(np.int64),
                    text=texts,
                )
            )
    return table_to_columns(pa.concat_tables(results))


def _matching_statistics(passages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest match length starting at each word, against this shard's passages with a smaller ``doc_id``."""
    texts = to_contiguous(passages["text"])
    doc_ids = passages["doc_id"].to_numpy()
    words = pc.ascii_split_whitespace(texts)
    symbols = words.flatten().dictionary_encode().indices.to_numpy()
    offsets = lengths_to_offsets(words.value_lengths())
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1].astype(
        np.min_scalar_type(len(doc_ids))
    )

    # Deduplicate passages before indexing: the copy with the smallest id matches every query the others would.
    id_order = np.argsort(doc_ids)
    unique_rows = id_order[
        np.unique(
            texts.dictionary_encode().indices.to_numpy()[id_order], return_index=True
        )[1]
    ]
    lengths = np.diff(offsets)[unique_rows]
    index = FmIndex(
        symbols[ranges(offsets[unique_rows], lengths)],
        lengths_to_offsets(lengths),
        doc_ranks[unique_rows],
    )
    return index.matching_statistics(symbols, offsets, doc_ranks), offsets


def _remove_repeats(block: pa.Table, repeats: pa.Table) -> Rows:
    data, words = split_words(block["text"])
    row_starts = words.offsets[repeats["row"].to_numpy()]
    starts, stops = (
        row_starts + repeats[name].to_numpy() for name in ("start", "stop")
    )
    removed = find_true_runs(
        _interval_mask(starts, stops, len(words.starts)), words.offsets
    )
    rows = offsets_to_list_indices(removed.offsets)

    # Remove each interval with its leading whitespace, or with its trailing whitespace if it starts the text.
    is_prefix = removed.starts == words.offsets[rows]
    is_suffix = removed.stops == words.offsets[rows + 1]
    byte_starts = np.where(
        is_prefix, words.starts[removed.starts], words.stops[removed.starts - 1]
    )
    byte_stops = np.where(
        is_prefix & ~is_suffix,
        words.starts.take(removed.stops, mode="clip"),
        words.stops[removed.stops - 1],
    )
    text_offsets = unpack_ragged(block["text"])[1] - lengths_to_offsets(
        sums(byte_stops - byte_starts, removed.offsets)
    )
    span_lengths = np.diff(
        np.column_stack((byte_starts, byte_stops)).ravel(), prepend=0, append=len(data)
    )
    deduplicated = pack_ragged(
        data[np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)],
        text_offsets,
    ).cast(pa.string())
    intervals = [
        removed.starts - words.offsets[rows],
        removed.stops - words.offsets[rows],
    ]
    return {
        "text": pc.if_else(block["text"].is_valid(), deduplicated, None),
        "n_words": np.diff(words.offsets),
        "n_removed": sums(removed.stops - removed.starts, removed.offsets),
        "removed": pa.ListArray.from_arrays(
            removed.offsets, pa.StructArray.from_arrays(intervals, ["start", "stop"])
        ),
    }


def _interval_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by at least one interval."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:-1]
        > 0
    )


def _extract_passages(
    data: np.ndarray, words: Spans, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Return the text of each word range ``starts[i]:stops[i]``."""
    content = data.tobytes()
    bounds = zip(words.starts[starts].tolist(), words.stops[stops - 1].tolist())
    return pa.array([content[start:stop] for start, stop in bounds], pa.binary()).view(
        pa.string()
    )
