"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar vector. An n-gram *binds* its letter vectors by elementwise multiplication, each
rotated by its distance from the end of the n-gram. A text's profile *bundles* (sums) its n-gram vectors, and a
language's prototype bundles its text profiles. A text is assigned to the prototype with the highest cosine similarity.
Letter vectors are derived from code points, so any script is supported and no alphabet needs to be stored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.errors import SizeLimitError
from ledgercast.llm.arrays import mix64, offsets_to_list_indices
from ledgercast.llm.frames import Rows, map_batches, map_texts, require, sanitized_text
from ledgercast.llm.text import (
    LETTER,
    Characters,
    hash_ngrams,
    ngram_starts,
    split_into_pieces,
    iter_text_slices,
)

UNDETERMINED = "und"
GRAMS_AT_A_TIME = 512

# Long texts are read in chunks of PIECE_BYTES, in multiple passes if they exceed GRAMS_IN_MEMORY distinct n-grams.
PIECE_BYTES = 1 << 18
GRAMS_IN_MEMORY = 1 << 19

# Bundling uses a dense matrix product, so small batches with few distinct n-grams are more efficient.
_SLICE = {"max_bytes": 1 << 17, "max_rows": 64}


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as profile vectors of length ``dimensions`` (a multiple of 64) from n-grams of ``size`` letters."""

    dimensions: int = 2048
    size: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        require(
            self.dimensions > 0 and self.dimensions % 64 == 0,
            "dimensions must be a positive multiple of 64",
        )
        require(self.size >= 2, "n-grams need at least two letters")

    def weigh(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text-by-n-gram weight matrix and the distinct n-grams as rows of code points.

        Each run of non-letters collapses to one space. Weights scale with the square root of the count so repeated
        words do not dominate. They are rounded to integers so sums do not depend on summation order.
        """
        code_points, char_classes, offsets, _ = Characters.of(pc.utf8_lower(texts))
        letters = np.insert(
            np.where(char_classes == LETTER, code_points, 0), offsets[1:], 0
        )
        keep_idx = np.flatnonzero((letters > 0) | (np.roll(letters, 1) > 0))
        offsets = np.searchsorted(keep_idx, offsets + np.arange(len(offsets)))
        letters = np.insert(
            letters[keep_idx], np.repeat(offsets[:-1], self.size - 2), 0
        )
        starts, offsets = ngram_starts(
            offsets + (self.size - 2) * np.arange(len(offsets)), self.size
        )

        encoded = pa.array(hash_ngrams(letters, self.size)[starts]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        n_ngrams = len(encoded.dictionary)
        start_by_id = np.empty(n_ngrams, np.int64)
        start_by_id[ngram_ids] = starts
        counts = np.bincount(
            offsets_to_list_indices(offsets) * n_ngrams + ngram_ids,
            minlength=len(texts) * n_ngrams,
        )
        return (
            _counts_to_weights(counts).reshape(len(texts), n_ngrams),
            letters[start_by_id[:, None] + np.arange(self.size)],
        )

    def weigh_in_parts(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ``weigh`` output for a slice from ``iter_text_slices``, hash-partitioning a long text's n-grams."""
        if len(texts) != 1 or texts.nbytes <= PIECE_BYTES:
            yield self.weigh(texts)
            return
        chunks = split_into_pieces(texts, PIECE_BYTES, anywhere=True)[0]
        pending = [(0, 1)]
        while pending:
            part, n_parts = pending.pop()
            if result := self._weigh_part(chunks, part, n_parts):
                yield result
            else:
                pending += [(part, 2 * n_parts), (part + n_parts, 2 * n_parts)]

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's bit-packed vector. A set bit represents -1, so multiplication reduces to XOR."""
        alphabet, letter_ids = np.unique(ngrams, return_inverse=True)
        seeds = mix64(alphabet.astype(np.int64) + (self.seed << 32))[:, None] + mix64(
            np.arange(self.dimensions // 64)
        )
        vectors = mix64(seeds).astype("<u8").view(np.uint8)
        rotated = (
            np.roll(vectors, self.size - 1 - i, axis=1)[letter_ids[:, i]]
            for i in range(self.size)
        )
        ngram_vectors = next(rotated)
        for factor in rotated:
            ngram_vectors ^= factor
        return ngram_vectors

    def bundle(self, weights: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the n-gram vectors for each row of ``weights``."""
        negative_sums = np.zeros((len(weights), self.dimensions))
        batch_size = 64 * GRAMS_AT_A_TIME
        for i in range(0, len(ngrams), batch_size):
            vectors = self.bind(ngrams[i : i + batch_size])
            batch_weights = weights[:, i : i + batch_size]
            for start in range(0, len(vectors), GRAMS_AT_A_TIME):
                chunk = slice(start, start + GRAMS_AT_A_TIME)
                negative_sums += batch_weights[:, chunk] @ np.unpackbits(
                    vectors[chunk], axis=1
                ).astype(np.float32)
        return weights.sum(axis=1, dtype=np.float64, keepdims=True) - 2 * negative_sums

    def _weigh_part(
        self, chunks: pa.Array, part: int, n_parts: int
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return one text's weights and n-grams in hash partition ``part``, or None if over ``GRAMS_IN_MEMORY``."""
        letters = np.zeros(self.size - 2, np.uint32)
        ngrams = np.empty((0, self.size), np.uint32)
        keys, counts = np.empty(0, np.uint64), np.empty(0)
        for chunk in [
            *(chunks[i : i + 1] for i in range(len(chunks))),
            pa.array([" "]),
        ]:
            (code_points, char_classes, _, _), overlap = (
                Characters.of(pc.utf8_lower(chunk)),
                letters[1 - self.size :],
            )
            chars = np.where(char_classes == LETTER, code_points, 0)
            letters = np.append(
                overlap,
                chars[(chars > 0) | np.append(overlap[-1:].any(), chars[:-1] > 0)],
            )
            hashes = hash_ngrams(letters, self.size)[: 1 - self.size]
            starts = np.flatnonzero(hashes % n_parts == part)
            keys, indices, inverse = np.unique(
                np.append(keys, hashes[starts]), return_index=True, return_inverse=True
            )
            if len(keys) > GRAMS_IN_MEMORY:
                return None
            counts = np.bincount(inverse, np.append(counts, np.ones(len(starts))))
            ngrams = np.vstack(
                (ngrams, letters[starts[:, None] + np.arange(self.size)])
            )[indices]
        return _counts_to_weights(counts)[None], ngrams


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector per language, sorted by language name."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        best_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        profiles = sum(
            self.encoder.bundle(*part) for part in self.encoder.weigh_in_parts(texts)
        )
        if self.languages and (is_nonzero := profiles.any(axis=1)).any():
            norms = np.outer(
                np.linalg.norm(profiles[is_nonzero], axis=1),
                np.linalg.norm(self.prototypes, axis=1),
            )
            similarities = (
                np.einsum("td,ld->tl", profiles[is_nonzero], self.prototypes) / norms
            )
            best_idx[is_nonzero], scores[is_nonzero] = similarities.argmax(
                axis=1
            ), similarities.max(axis=1).clip(0, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def fit_languages(
    docs: DataFrame, encoder: Encoder = Encoder(), max_languages: int = 2048
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` from the full ``text`` of every row.

    Rows with a null language or no letters are ignored, duplicate rows each contribute, and empty input yields no
    prototypes. Raises ``SizeLimitError`` above ``max_languages`` languages, since every task receives all prototypes.
    """

    def bundle_batch(batch: pa.RecordBatch) -> Iterator[Rows]:
        encoded = batch["lang"].dictionary_encode()
        totals = np.zeros((len(encoded.dictionary), encoder.dimensions))
        for row_slice in iter_text_slices(batch["text"], **_SLICE):
            lang_ids = encoded.indices[row_slice].to_numpy()
            unique_ids = np.unique(lang_ids)
            for weights, ngrams in encoder.weigh_in_parts(batch["text"][row_slice]):
                totals[unique_ids] += encoder.bundle(
                    (unique_ids[:, None] == lang_ids) @ weights, ngrams
                )
        yield {"lang": encoded.dictionary, "total": list(totals.astype(np.int64))}

    labelled = docs.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitized_text()
    )
    if labelled.select("lang").distinct().count() > max_languages:
        raise SizeLimitError(
            f"more than {max_languages} languages are too many to send to every task"
        )
    partial_sums = map_batches(
        labelled, bundle_batch, "lang STRING, total ARRAY<BIGINT>"
    ).selectExpr("lang", "posexplode(total)")
    totals = (
        partial_sums.groupBy("lang", "pos").agg(F.sum("col").alias("total")).toArrow()
    )
    totals = totals.sort_by([("lang", "ascending"), ("pos", "ascending")])
    prototypes = (
        totals["total"].to_numpy().astype(np.float64).reshape(-1, encoder.dimensions)
    )
    nonzero_idx = np.flatnonzero(prototypes.any(axis=1))
    languages = tuple(totals["lang"].take(nonzero_idx * encoder.dimensions).to_pylist())
    return LanguageProfiles(encoder, languages, prototypes[nonzero_idx])


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, predicted from the full ``text``, and ``score``, its cosine similarity clipped to [0, 1].

    Existing columns with those names are overwritten, and all rows are preserved. Null texts and texts without letters
    get ``und`` and a score of 0, as do all texts if no languages were fitted. Ties are broken by ascending name.
    """
    prediction = map_texts(
        profiles.predict, "STRUCT<lang_pred: STRING, score: DOUBLE>", **_SLICE
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _counts_to_weights(counts: np.ndarray) -> np.ndarray:
    return np.rint(4 * np.sqrt(counts.astype(np.float32)))
