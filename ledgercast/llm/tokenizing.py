"""Tokenizers from published files, in a form that travels with the tasks and encodes many texts at once."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from ledgercast.errors import SizeLimitError
from ledgercast.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    pack_ragged,
    unpack_ragged,
)
from ledgercast.llm.frames import require
from ledgercast.llm.text import CodedWords, iter_text_slices
from ledgercast.llm.vocabulary import Vocabulary
from ledgercast.runtime import BROADCAST_LIMIT_BYTES

# Each distinct word of a call is encoded once, so a call should get about this much text.
BYTES_PER_CALL = 16 << 20

# SentencePiece spells a space as this sign.
_SPACE_MARKER = "▁"


class Tokenizer(Protocol):
    """Row ``i`` of ``tokens`` holds the bytes that id ``i`` stands for. A :class:`Vocabulary` is a tokenizer too."""

    tokens: pa.Array

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """The 32-bit ids of whole texts as a ragged array. Null and empty texts have none."""


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """Gives the ids that the ``tokenizers`` library gives for one of its byte-level BPE files, adding no token."""

    tokens: pa.Array
    vocabulary: Vocabulary
    special: Mapping[str, int]
    add_space: bool

    @classmethod
    def read(
        cls, path: str | Path, special_tokens: bool = False, add_space: bool = False
    ) -> "ByteLevelTokenizer":
        """With ``special_tokens``, a text that spells one out gets its id. ``add_space`` puts a space before a text."""
        parts = json.loads(Path(path).read_bytes())
        model = parts["model"]
        splitter = parts["pre_tokenizer"] or {}
        plain = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not parts["normalizer"]
        )
        require(
            plain and not splitter["add_prefix_space"],
            f"{path} is no plain byte-level BPE",
        )
        merged = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        require(
            merged == sorted(merged),
            f"the ids of {path} are not in the order of its merges",
        )

        byte_of = _byte_alphabet()
        added = {token["content"]: token["id"] for token in parts["added_tokens"]}
        ranks = {
            bytes(map(byte_of.get, token)): id_
            for token, id_ in model["vocab"].items()
            if token not in added
        }
        by_id = {id_: token for token, id_ in ranks.items()} | {
            id_: token.encode() for token, id_ in added.items()
        }
        tokens = pa.array(map(by_id.get, range(max(by_id) + 1)), pa.binary())
        return cls(
            tokens, Vocabulary.of(ranks), added if special_tokens else {}, add_space
        )

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        texts = with_leading_space(texts) if self.add_space else texts
        spelled = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        if not spelled or not re.search(spelled.encode(), unpack_ragged(texts)[0]):
            return self.vocabulary.encode(texts)
        parts = [re.split(f"({spelled})", text or "") for text in texts.to_pylist()]
        ids, offsets = self.vocabulary.encode(
            pa.array([plain for text in parts for plain in text[::2]])
        )
        by_text = lengths_to_offsets([len(text[::2]) for text in parts])
        ids = np.insert(
            ids,
            np.delete(offsets, by_text),
            [self.special[name] for text in parts for name in text[1::2]],
        )
        return ids, offsets[by_text] + by_text - np.arange(len(by_text))


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """Gives the ids of a SentencePiece BPE model that keeps white space and puts a space before a text.

    No piece of such a model reaches into the next word, so the library is only asked about distinct words.
    """

    tokens: pa.Array
    model: bytes

    @classmethod
    def read(cls, path: str | Path) -> "SentencePieceTokenizer":
        model = Path(path).read_bytes()
        if len(model) > BROADCAST_LIMIT_BYTES:
            raise SizeLimitError(f"{path} is too large to send to every task")
        library = sentencepiece.SentencePieceProcessor(model_proto=model)

        def spelled(id_: int) -> bytes:
            piece = library.id_to_piece(id_)
            return (
                bytes.fromhex(piece[3:5])
                if library.is_byte(id_)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )

        tokens = [*map(spelled, range(library.get_piece_size()))]
        require(
            b"".join(map(spelled, library.encode("a  b "))) == b" a  b ",
            f"{path} does not keep white space",
        )
        require(
            not any(b" " in token.lstrip(b" ") for token in tokens),
            f"{path} has pieces of several words",
        )
        return cls(pa.array(tokens, pa.binary()), model)

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        library = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        words = CodedWords.of(with_leading_space(texts), _split_before_spaces)
        bare = pc.binary_replace_slice(words.distinct, 0, 1, b"").view(
            pa.large_string()
        )
        asked = (
            bare[some].to_numpy(zero_copy_only=False).tolist()
            for some in iter_text_slices(bare)
        )
        as_lists = pa.large_list(pa.int32())
        lists = [
            pa.array(library.encode(some, num_threads=1), as_lists) for some in asked
        ]
        lists = pa.chunked_array(lists, as_lists).combine_chunks()
        return words.spell(
            pack_ragged(
                lists.values.to_numpy(), lengths_to_offsets(lists.value_lengths())
            ),
            np.int32,
        )


def with_leading_space(texts: ArrowColumn) -> pa.Array:
    """The texts with a space before each. Null and empty ones become empty."""
    data, offsets = unpack_ragged(texts)
    filled = np.diff(offsets) > 0
    return pack_ragged(
        np.insert(data, offsets[:-1][filled], 0x20),
        offsets + lengths_to_offsets(filled),
    ).view(pa.large_string())


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words that begin with a space and hold more than that. Runs of spaces and of their sign stay together."""
    data, offsets = unpack_ragged(texts)
    is_edge = np.zeros(len(data) + 1, bool)
    is_edge[offsets] = True
    gaps = np.flatnonzero((data == 0x20) & ~is_edge[1:])
    one, two, three = (data.take(gaps - back, mode="clip") for back in (1, 2, 3))
    after_sign = np.logical_and.reduce(
        [
            found == byte
            for found, byte in zip((three, two, one), _SPACE_MARKER.encode())
        ]
    )
    is_edge[gaps[(one != 0x20) & ~after_sign]] = True
    borders = np.flatnonzero(is_edge)
    return pack_ragged(data, borders), np.searchsorted(borders, offsets)


def _byte_alphabet() -> dict[str, int]:
    """Byte-level files spell a visible byte as itself, and the others in order as the characters from U+0100 on."""
    visible = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    others = sorted(set(range(0x100)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(0x100 + place): byte for place, byte in enumerate(others)
    }
