"""Vectorized character, word and n-gram operations on batches of texts. Null texts are always treated as empty."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

from ledgercast.llm.arrays import (
    GOLDEN_GAMMA,
    ArrowColumn,
    mix64,
    lengths_to_offsets,
    pack_ragged,
    ranges,
    iter_bounded_slices,
    sums,
    unpack_ragged,
)

SYMBOL, LETTER, NUMBER, SPACE = range(4)

# Arrow treats these information separators as whitespace, but Unicode's White_Space property does not.
_SEPARATORS = np.arange(0x1C, 0x20)

PIECE_BYTES = 1 << 19

# A space after a visible character. All non-ASCII whitespace and the U+2581 space marker start with C2, E1, E2 or E3.
_WORD_GAP_PATTERN = re.compile(
    rb" (?<=[^\0- ] )(?<!\xc2. )(?<![\xe1-\xe3].. )(?=.)", re.DOTALL
)


class Spans(NamedTuple):
    """Spans ``starts[i]:stops[i]`` over concatenated texts; ``offsets`` groups the spans by text."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


class Characters(NamedTuple):
    """Code points of concatenated texts, with their character classes and the underlying UTF-8 bytes."""

    points: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn) -> "Characters":
        data, _ = unpack_ragged(texts)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        unique_points = np.flatnonzero(np.bincount(code_points, minlength=1))
        alphabet = pa.array(map(chr, unique_points), pa.string())
        predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
        is_letter, is_number, is_space = (
            predicate(alphabet).to_numpy(zero_copy_only=False)
            for predicate in predicates
        )
        char_classes = np.zeros(unique_points.max(initial=0) + 1, np.uint8)
        char_classes[unique_points] = np.select(
            [is_letter, is_number, is_space & ~np.isin(unique_points, _SEPARATORS)],
            [LETTER, NUMBER, SPACE],
        )
        return cls(
            code_points,
            char_classes[code_points],
            lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy()),
            data,
        )

    def byte_positions(self) -> np.ndarray:
        """Return the byte offset of each character in ``data``, followed by the end offset."""
        return np.flatnonzero(np.append(self.data & 0xC0 != 0x80, True))


class CodedWords(NamedTuple):
    """Dictionary-encoded words: ``codes`` holds chunks of indices into the ``distinct`` words."""

    distinct: pa.Array
    codes: list[pa.Array]
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: ArrowColumn,
        split_fn: Callable[[pa.Array], tuple[pa.Array, np.ndarray]],
    ) -> "CodedWords":
        """Encode ``texts``. ``split_fn`` maps a batch from ``split_into_pieces`` to its words and per-piece offsets."""
        pieces, piece_offsets = split_into_pieces(texts)
        chunks = [pa.array([], pa.large_binary()).dictionary_encode()]
        word_counts = np.zeros(len(pieces), np.int64)
        for batch_slice in iter_text_slices(pieces):
            words, offsets = split_fn(pieces[batch_slice])
            chunks.append(words.dictionary_encode())
            word_counts[batch_slice] = np.diff(offsets)
        encoded = pa.chunked_array(chunks).unify_dictionaries()
        return cls(
            encoded.chunk(0).dictionary,
            [chunk.indices for chunk in encoded.chunks],
            lengths_to_offsets(word_counts)[piece_offsets],
        )

    def spell(
        self, lookup: pa.Array, dtype: DTypeLike
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts as a ragged array, replacing each word with its packed list of values in ``lookup``."""
        lengths = np.diff(unpack_ragged(lookup, dtype)[1])
        chunk_offsets = lengths_to_offsets(
            [lengths[codes].sum() for codes in self.codes]
        )
        values = np.empty(chunk_offsets[-1], dtype)
        offsets = np.zeros(len(self.offsets), np.int64)
        first_word = 0
        for codes, start, stop in zip(self.codes, chunk_offsets, chunk_offsets[1:]):
            values[start:stop], word_offsets = unpack_ragged(lookup.take(codes), dtype)
            ends_in_chunk = slice(
                *np.searchsorted(
                    self.offsets, [first_word, first_word + len(codes)], "right"
                )
            )
            offsets[ends_in_chunk] = (
                start + word_offsets[self.offsets[ends_in_chunk] - first_word]
            )
            first_word += len(codes)
        return values, offsets


def split_into_pieces(
    texts: ArrowColumn, max_bytes: int = PIECE_BYTES, anywhere: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Split each text into one or more zero-copy pieces. Return the pieces and the offsets that group them by text.

    A piece ends at the first word boundary at or after ``max_bytes``, so the next piece starts with the space. With
    ``anywhere``, it falls back to a character boundary rather than growing to twice that size.
    """
    (data, offsets), split_points = unpack_ragged(texts), []
    for row in np.flatnonzero(np.diff(offsets) > max_bytes):
        pos = offsets[row] + max_bytes
        stop = offsets[row + 1]
        while pos < stop:
            if gap := _WORD_GAP_PATTERN.search(
                data, pos, min(pos + max_bytes, stop) if anywhere else stop
            ):
                split_points.append(gap.start())
            elif anywhere and pos + max_bytes < stop:
                split_points.append(pos + np.argmax(data[pos : pos + 4] & 0xC0 != 0x80))
            else:
                break
            pos = split_points[-1] + max_bytes
    boundaries = np.insert(
        offsets, np.searchsorted(offsets, split_points), split_points
    )
    return pack_ragged(data, boundaries).view(pa.large_string()), np.arange(
        len(offsets)
    ) + np.searchsorted(split_points, offsets)


def iter_text_slices(
    texts: ArrowColumn, max_bytes: int = PIECE_BYTES, max_rows: int = 1024
) -> Iterator[slice]:
    """Iterate over slices of whole texts, small enough for their working arrays to fit in the CPU cache."""
    return iter_bounded_slices(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()),
        max_bytes,
        max_rows,
    )


def find_true_runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the maximal runs of true values in ``mask``, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return Spans(
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def split_words(texts: ArrowColumn) -> tuple[np.ndarray, Spans]:
    """Split texts on ASCII whitespace and return their bytes and word spans."""
    data, offsets = unpack_ragged(texts)
    return data, find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each non-empty span of ``data``, in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        bytes_left = bytes_left.astype(np.uint64)
        return mix64(
            (uint64_view[positions] << 64 - 8 * np.minimum(bytes_left, 8))
            + bytes_left * GOLDEN_GAMMA
        )

    lengths = stops - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    positions = np.repeat(starts[long_spans], n_extra_chunks) + 8 * ranges(
        1, n_extra_chunks
    )
    hashes[long_spans] += sums(
        hash_chunks(
            positions, np.repeat(stops[long_spans], n_extra_chunks) - positions
        ),
        lengths_to_offsets(n_extra_chunks),
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` hashes starting at each position, ignoring text boundaries."""
    padded = np.append(hashes, np.zeros(size, np.uint64))
    combined = np.zeros(len(hashes), np.uint64)
    for shift in range(size):
        combined *= GOLDEN_GAMMA
        combined += padded[shift : shift + len(hashes)]
    return mix64(combined)


def ngram_starts(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of all n-grams of ``size`` items that fit within one text, as a ragged array."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return ranges(offsets[:-1], counts), lengths_to_offsets(counts)
