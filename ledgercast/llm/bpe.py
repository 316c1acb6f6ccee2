"""Byte-level BPE tokenization that encodes each distinct word in the corpus once.

Each block of documents splits its texts into pre-tokens ("words") and records their positions. Its distinct words are
hash-partitioned, so copies of a word from all blocks land in the same bucket and are encoded once. The token ids are
joined back to the blocks and reassembled by position. Positions stay local to their block and a frequent word is sent
once per block, so the shuffles are smaller than the text and have no hot keys.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.arrays import (
    lengths_to_offsets,
    pack_ragged,
    run_offsets,
    iter_bounded_slices,
    unpack_ragged,
)
from ledgercast.llm.blocks import Blocks, KeyLookup
from ledgercast.llm.frames import Rows, table_to_columns
from ledgercast.llm.text import CodedWords, hash_spans
from ledgercast.llm.vocabulary import Vocabulary, split_pretokens

BLOCK_BYTES = 16 << 20

# Safe as a delimiter because this byte never occurs in valid UTF-8.
_END_OF_WORD = 0xFF
_IDS_PER_BATCH = 1 << 18


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace each row's ``text`` with its ``token_ids``, without truncation or special tokens.

    Null and empty texts produce no ids. All rows and their other columns are preserved, including duplicates and rows
    with a null ``doc_id``. An existing ``token_ids`` column is overwritten. Empty input produces no rows.
    ``block_bytes`` is the amount of text a task holds in memory; longer texts are pre-tokenized in chunks.
    """
    return encode_and_summarize(
        docs,
        vocabulary,
        lambda ids: {"token_ids": ids},
        "token_ids ARRAY<INT>",
        block_bytes,
    )


def encode_and_summarize(
    docs: DataFrame,
    vocabulary: Vocabulary,
    describe: Callable[[pa.ListArray], Rows],
    columns: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize like ``encode``, but return the ``columns`` that ``describe`` computes from the token id lists.

    Token ids are larger than the text, so jobs that only need a summary should compute it within the task.
    """
    blocks = Blocks.of(docs, block_bytes)
    lookup = KeyLookup(
        asked="words BINARY",
        answered="ids BINARY",
        ask=partial(_build_block_requests, buckets=blocks.count),
        answer=partial(_encode_requests, vocabulary=vocabulary),
        merge=partial(_merge_requests, buckets=blocks.count),
        split=partial(_split_responses, buckets=blocks.count, end=vocabulary.free_id),
    )
    reassemble = partial(
        _reassemble_block,
        buckets=blocks.count,
        end=vocabulary.free_id,
        describe=describe,
    )
    return blocks.update(blocks.consult(lookup), reassemble, columns)


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode each list of token ids to bytes. Return null if the list is null or contains a null or unknown id.

    Every task has the token-to-bytes table, so the lookup needs no shuffle and preserves token order.
    """

    @F.arrow_udf("BINARY")
    def decoded(id_lists: pa.Array) -> pa.Array:
        batches = iter_bounded_slices(
            lengths_to_offsets(id_lists.value_lengths().fill_null(0)),
            _IDS_PER_BATCH,
            len(id_lists),
        )
        return pa.chunked_array(
            [vocabulary.decode(id_lists[batch]) for batch in batches], pa.binary()
        ).combine_chunks()

    return decoded(token_ids)


def _pretokenize_block(block: pa.Table) -> CodedWords:
    return CodedWords.of(block["text"], split_pretokens)


def _sort_by_bucket(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort distinct words by bucket (request order), and the sorted bucket ids."""
    data, word_offsets = unpack_ragged(words)
    bucket_ids = (
        hash_spans(data, word_offsets[:-1], word_offsets[1:]) % buckets
    ).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    return order, bucket_ids[order].astype(np.int64)


def _build_requests(words: pa.Array, buckets: int, span: int) -> Rows:
    order, bucket_ids = _sort_by_bucket(words, buckets)
    data, word_offsets = unpack_ragged(words.take(order))
    offsets = run_offsets(bucket_ids // span)
    packed = pack_ragged(
        np.insert(data, word_offsets[1:], _END_OF_WORD), word_offsets[offsets] + offsets
    )
    return {"bucket": bucket_ids[offsets[:-1]], "words": packed}


def _unpack_requests(parcels: pa.Table) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all requests, and each request's offset into them."""
    data, offsets = unpack_ragged(parcels["words"])
    ends = np.flatnonzero(data == _END_OF_WORD)
    words = pack_ragged(
        np.delete(data, ends), np.append(0, ends - np.arange(len(ends)))
    )
    return words.dictionary_encode(), np.searchsorted(ends, offsets)


def _build_responses(ids: pa.LargeListArray, offsets: np.ndarray) -> Rows:
    """Pack each request's token ids in word order. Each word's ids are terminated by the vocabulary's ``free_id``."""
    return {"ids": pack_ragged(ids.values.to_numpy(), ids.offsets.to_numpy()[offsets])}


def _build_block_requests(block: pa.Table, span: int, buckets: int) -> Rows:
    return _build_requests(_pretokenize_block(block).distinct, buckets, span)


def _merge_requests(parcels: pa.Table, buckets: int) -> Rows:
    return _build_requests(_unpack_requests(parcels)[0].dictionary, buckets, span=1)


def _encode_requests(parcels: pa.Table, vocabulary: Vocabulary) -> Rows:
    (words, offsets), end = _unpack_requests(parcels), vocabulary.free_id
    ids, word_offsets = vocabulary.encode_words(words.dictionary)
    terminated_ids = np.insert(ids.astype(end.dtype), word_offsets[1:], end)
    ids_by_word = pa.LargeListArray.from_arrays(
        word_offsets + np.arange(len(word_offsets)), terminated_ids
    )
    return _build_responses(ids_by_word.take(words.indices), offsets)


def _split_responses(
    parcels: pa.Table, answers: pa.Table, buckets: int, end: np.unsignedinteger
) -> Rows:
    words, offsets = _unpack_requests(parcels)
    ids, _ = unpack_ragged(answers.sort_by("bucket")["ids"], end.dtype)
    response_ids = pa.LargeListArray.from_arrays(
        np.append(0, np.flatnonzero(ids == end) + 1), ids
    )
    ids_by_word = response_ids.take(
        np.argsort(_sort_by_bucket(words.dictionary, buckets)[0])
    )
    return _build_responses(ids_by_word.take(words.indices), offsets)


def _reassemble_block(
    block: pa.Table,
    answers: pa.Table,
    buckets: int,
    end: np.unsignedinteger,
    describe: Callable[[pa.ListArray], Rows],
) -> Rows:
    words = _pretokenize_block(block)
    ids, _ = unpack_ragged(answers.sort_by("bucket")["ids"], end.dtype)
    ends = np.flatnonzero(ids == end)
    response_ids = pack_ragged(
        ids[ids != end].astype(np.int32), np.append(0, ends - np.arange(len(ends)))
    )
    ids, offsets = words.spell(
        response_ids.take(np.argsort(_sort_by_bucket(words.distinct, buckets)[0])),
        np.int32,
    )
    ids_by_doc = pa.ListArray.from_arrays(offsets, ids)
    batches = iter_bounded_slices(offsets, _IDS_PER_BATCH, len(ids_by_doc))
    return table_to_columns(
        pa.concat_tables(pa.table(describe(ids_by_doc[batch])) for batch in batches)
    )
