"""Byte-level BPE vocabulary, pre-tokenization and byte pair merging."""

import base64
import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgercast.errors import SizeLimitError
from ledgercast.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    pack_ragged,
    iter_bounded_slices,
    unpack_ragged,
)
from ledgercast.llm.frames import require
from ledgercast.llm.text import SPACE, Characters, CodedWords
from ledgercast.runtime import BROADCAST_LIMIT_BYTES

# The regex equivalent of ``split_pretokens``, and the contraction suffixes matched by its leading alternatives.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Maximum span length in bytes for the vectorized merge, which takes quadratic time in the length of each span.
_MATRIX_WIDTH = 48
_BYTES_PER_BATCH = 1 << 19
_SPANS_PER_BATCH = 1 << 17
_NO_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """Token lookup table: row ``i`` of ``tokens`` holds the bytes of id ``i``, or null if that id is unassigned.

    A token's id is also its merge rank: lower ids are merged first. The other fields are derived from this table: the
    id of each byte, a mask of byte pairs that are adjacent in any token, and the sorted id pairs with their merged ids.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    neighbours: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        require(
            all(bytes([byte]) in ranks for byte in range(256)),
            "a byte-level vocabulary needs all 256 bytes",
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        if 4 * max(id_to_token) + 13 * sum(map(len, ranks)) > BROADCAST_LIMIT_BYTES:
            raise SizeLimitError("the vocabulary is too large to send to every task")
        merges = {np.iinfo(np.int64).max: _NO_RANK}
        neighbours = np.zeros((256, 256), bool)
        for token, rank in ranks.items():
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    merges[ranks[token[:split]] << 32 | ranks[token[split:]]] = rank
                    neighbours[token[split - 1], token[split]] = True
        tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        pairs = sorted(merges)
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(
            tokens,
            byte_ids,
            neighbours,
            np.array(pairs),
            np.array([*map(merges.get, pairs)], np.int32),
        )

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Load a rank file with a Base64 token and its rank on each line. Executors do not need access to the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})

    def ranks(self) -> dict[bytes, int]:
        return {
            token: rank
            for rank, token in enumerate(self.tokens.to_pylist())
            if token is not None
        }

    @property
    def free_id(self) -> np.unsignedinteger:
        """The highest token id plus one, in the smallest unsigned dtype that fits it."""
        return np.min_scalar_type(len(self.tokens)).type(len(self.tokens))

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a ragged array of token ids; nulls yield no ids. Each distinct pre-token is encoded once."""
        words = CodedWords.of(texts, split_pretokens)
        return words.spell(pack_ragged(*self.encode_words(words.distinct)), np.int32)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens as a ragged array of token ids. Those already in the vocabulary skip merging."""
        vocab_ids = pc.index_in(words, self.tokens.cast(words.type))
        oov_words = words.filter(vocab_ids.is_null())
        encoded_batches = [
            self._merge(oov_words[batch])
            for batch in iter_bounded_slices(
                unpack_ragged(oov_words)[1], _BYTES_PER_BATCH, len(oov_words)
            )
        ]
        singletons = pack_ragged(
            np.arange(len(self.tokens), dtype=np.int32), np.arange(len(self.tokens) + 1)
        )
        indices = vocab_ids.fill_null(-1).to_numpy().copy()
        indices[indices < 0] = len(singletons) + np.arange(len(oov_words))
        return unpack_ragged(
            pa.concat_arrays([singletons, *encoded_batches]).take(indices), np.int32
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids by looking up their bytes and concatenating them in order."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()),
            pa.scalar(b""),
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges and return the packed token ids of each word.

        Words are split into spans wherever no merge can join two adjacent bytes. Each span writes its ids to the start
        of its own byte range in the output buffer.
        """
        data, offsets = unpack_ragged(words)
        is_boundary = np.concatenate(
            ([True], ~self.neighbours[data[:-1], data[1:]], [True])
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        out = np.full(len(data), -1, np.int32)
        byte_ids = self.byte_ids[data]
        get_ranks = cache(self.ranks)
        for batch in iter_bounded_slices(
            boundaries, _BYTES_PER_BATCH, _SPANS_PER_BATCH
        ):
            starts = boundaries[batch]
            lengths = boundaries[1:][batch] - boundaries[batch]
            is_long = lengths > _MATRIX_WIDTH
            for start, length in zip(starts[is_long], lengths[is_long]):
                ids = merge_bytes(data[start : start + length].tobytes(), get_ranks())
                out[start : start + len(ids)] = ids
            self._merge_side_by_side(byte_ids, starts[~is_long], lengths[~is_long], out)
        return pack_ragged(
            out[out >= 0],
            lengths_to_offsets(np.add.reduceat(out >= 0, offsets[:-1], dtype=np.int32)),
        )

    def _merge_side_by_side(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, out: np.ndarray
    ) -> None:
        """Apply vectorized BPE merges to short spans and write the token ids to ``out``.

        Each matrix row interleaves a span's ids with the ranks of its adjacent pairs. Every merge shortens a row by one
        token, after which it is batched with the spans that started at that length.
        """
        max_width = lengths.max(initial=0)
        rows = np.empty((0, 2 * max_width + 1), np.int32)
        out_offsets = starts[:0]
        for width in range(max_width, 0, -1):
            new_starts = starts[lengths == width]
            new_rows = np.full((len(new_starts), 2 * width + 1), _NO_RANK, np.int32)
            new_rows[:, 1::2] = ids[new_starts[:, None] + np.arange(width)]
            new_rows[:, 2:-1:2] = self._rank(new_rows[:, 1:-2:2], new_rows[:, 3::2])
            rows = np.concatenate((rows, new_rows))
            out_offsets = np.append(out_offsets, new_starts)

            merge_col = 2 * rows[:, ::2].argmin(axis=1)
            out[out_offsets[merge_col == 0, None] + np.arange(width)] = rows[
                merge_col == 0, 1::2
            ]
            rows = rows[merge_col > 0]
            out_offsets = out_offsets[merge_col > 0]
            merge_col = merge_col[merge_col > 0]
            merged_ids = rows[np.arange(len(rows)), merge_col]
            rows = np.where(
                np.arange(2 * width - 1) < merge_col[:, None], rows[:, :-2], rows[:, 2:]
            )
            rows[np.arange(len(rows)), merge_col - 1] = merged_ids
            for rank_col in (merge_col - 2, merge_col):
                [row] = np.nonzero((rank_col > 0) & (rank_col < 2 * width - 2))
                rows[row, rank_col[row]] = self._rank(
                    rows[row, rank_col[row] - 1], rows[row, rank_col[row] + 1]
                )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[indices] == keys, self.merged[indices], _NO_RANK)


def split_pretokens(texts: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    """Return the matches of ``SPLIT_PATTERN`` across all texts, and the offsets of each text's matches."""
    characters = Characters.of(texts)
    code_points, categories, offsets, data = characters
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[offsets] = True
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= categories[1:] != categories[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a space, attach it to the next pre-token.
    last_spaces = np.flatnonzero(
        (categories[:-1] == SPACE) & (categories[1:] != SPACE) & ~is_text_boundary[1:-1]
    )
    is_boundary[last_spaces] = True
    is_boundary[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[code_points[matches + i] == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True

    boundaries = np.flatnonzero(is_boundary)
    return pack_ragged(data, characters.byte_positions()[boundaries]), np.searchsorted(
        boundaries, offsets
    )


def merge_bytes(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode bytes as token ids by merging the lowest-ranked adjacent pair, leftmost first, until no merge applies.

    A min-heap of candidate pairs keeps the runtime near-linear, even for multi-megabyte words.
    """
    size, get_rank = len(word), ranks.get
    stops = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if stops[start] != middle or stops[middle] != stop:
            continue
        stops[start], stops[middle], prev_starts[stop] = stop, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : stop])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, stop))
        if stop < size and (rank := get_rank(word[start : stops[stop]])) is not None:
            heapq.heappush(heap, (rank, start, stop, stops[stop]))
    return [ranks[word[start:stop]] for start, stop in enumerate(stops) if stop]
