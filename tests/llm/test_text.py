import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgercast.llm.arrays import (
    lengths_to_offsets,
    pack_ragged,
    iter_bounded_slices,
    unpack_ragged,
)
from ledgercast.llm.frames import bounded_sample
from ledgercast.llm.text import hash_spans, split_words
from tests.llm.builders import words_of


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\x00é \t\n\x0b\x0c\r\x1c\xa0", max_size=40)))
def test_splits_words_per_text_and_hashes_match_only_for_equal_words(texts):
    data, spans = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    words = [
        data[start:stop].tobytes().decode()
        for start, stop in zip(spans.starts, spans.stops)
    ]
    assert [words[a:b] for a, b in zip(spans.offsets, spans.offsets[1:])] == [
        words_of(text) for text in texts
    ]
    hashes = hash_spans(data, spans.starts, spans.stops).tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte_and_its_position():
    words = ["x" * i + "y" + "x" * (99 - i) for i in range(100)]
    data, spans = split_words(pa.array(words))
    assert len(set(hash_spans(data, spans.starts, spans.stops))) == 100


def test_ragged_arrays_round_trip_and_slices_respect_limits():
    values = np.arange(14, dtype=np.uint32)
    offsets = lengths_to_offsets([2, 0, 9, 1, 1, 1])
    assert [
        part.tolist() for part in unpack_ragged(pack_ragged(values, offsets), np.uint32)
    ] == [values.tolist(), offsets.tolist()]
    assert list(iter_bounded_slices(offsets, 4, 2)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_bounded_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    ids_df = spark.range(5000).toDF("doc_id")
    sample = bounded_sample(ids_df, 100, 0).collect()
    assert (
        len(sample) == 100
        and sample == bounded_sample(ids_df.repartition(7), 100, 0).collect()
    )
