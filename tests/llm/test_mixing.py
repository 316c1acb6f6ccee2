import random
from collections import Counter

import numpy as np
import pytest

from ledgercast.llm.mixing import (
    LANDING_UNITS,
    run_flight_phase,
    mix_sources,
    explode_copies,
)
from ledgercast.llm.queries import cyclic_weights, source_mix
from tests.llm.builders import sort_rows, with_conflicting_columns

SOURCE_DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def make_weights_df(spark, *pairs):
    return spark.createDataFrame(list(pairs), "source STRING, weight DOUBLE")


def test_flight_phase_preserves_totals_and_expected_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.random(60)
    row_counts = rng.integers(1, 3, 60).astype(float)
    word_counts = row_counts * rng.choice([0, 5, 5, 5, 40, 900], 60)
    samples = np.array(
        [
            run_flight_phase(probabilities, row_counts, word_counts, rng)
            for _ in range(1500)
        ]
    )
    assert np.allclose(
        samples @ row_counts, probabilities @ row_counts
    ) and np.allclose(samples @ word_counts, probabilities @ word_counts)
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= LANDING_UNITS
    assert np.abs(samples.mean(axis=0) - probabilities).max() < 0.05


@pytest.mark.parametrize("cell_rows", [20_000, 60])
def test_sources_meet_word_and_document_targets_regardless_of_partitioning(
    spark, cell_rows
):
    rng = random.Random(0)
    sources = rng.choices(["big", "mid", "tiny", None], [30, 9, 1, 9], k=1500)
    docs = spark.createDataFrame(
        [(n, "w " * rng.randrange(200), source) for n, source in enumerate(sources)],
        SOURCE_DOCUMENT_SCHEMA,
    )
    weights = make_weights_df(
        spark, ("big", 1.0), ("mid", 2.0), ("tiny", 3.0), (None, 1.0)
    )
    plan = mix_sources(docs, weights, cell_rows=cell_rows).collect()
    assert sort_rows(plan) == sort_rows(
        mix_sources(docs.repartition(5), weights, cell_rows=cell_rows).collect()
    )

    sizes = {row.source: row.source_size for row in plan}
    remaining_budget = sum(sizes.values()) - 3 * sizes["tiny"]
    for source, target in {
        "tiny": 3 * sizes["tiny"],
        "big": remaining_budget / 4,
        "mid": remaining_budget / 2,
        None: remaining_budget / 4,
    }.items():
        source_rows, rate = [
            row for row in plan if row.source == source
        ], target / sizes[source]
        assert sum(row.size for row in source_rows) == sizes[source] and source_rows[
            0
        ].target == pytest.approx(target)
        assert abs(sum(row.size * row.copies for row in source_rows) - target) < 10
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 3
        assert all(abs(row.copies - rate) < 1 for row in source_rows)


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "x " * 100_000, "a"),
        (None, "x y", "a"),
        (4, "x", "a"),
        (4, "x", "a"),
    ]
    rows += [(5, "x", "unweighted"), (6, "x", "nan"), (7, None, "wordless")]
    weights = make_weights_df(
        spark,
        ("a", 1.0),
        ("a", None),
        ("nan", float("nan")),
        ("wordless", 1.0),
        ("absent", 9.0),
    )
    plan = mix_sources(
        with_conflicting_columns(spark.createDataFrame(rows, SOURCE_DOCUMENT_SCHEMA)),
        weights,
        share=5,
        max_repeats=2,
    )
    mixed = explode_copies(plan).collect()
    assert plan.count() == len(rows) and Counter(row.doc_id for row in mixed) == {
        1: 2,
        2: 2,
        3: 2,
        None: 2,
        4: 4,
    }
    assert {(row.source_size, row.target, row.unit) for row in mixed} == {
        (100_004, 200_008.0, "extra")
    }


def test_weights_cycle_in_code_point_order_and_empty_input_returns_no_rows(spark):
    docs = spark.createDataFrame(
        [(1, "", source) for source in ("😀", None, "a", "Z", "￮", "a")],
        SOURCE_DOCUMENT_SCHEMA,
    )
    assert dict(cyclic_weights(docs).collect()) == {
        "Z": 1,
        "a": 2,
        "￮": 3,
        "😀": 1,
        None: 2,
    }
    assert mix_sources(docs.limit(0), cyclic_weights(docs)).collect() == []


def test_query_targets_match_iterative_redistribution_when_second_source_is_capped(
    spark, tmp_path
):
    rng = random.Random(1)
    counts = {"a": 900, "b": 180, "c": 10, None: 300}
    rows = [
        (n, "w\n" * rng.randrange(40), source)
        for n, source in enumerate(Counter(counts).elements())
    ]
    spark.createDataFrame(rows, SOURCE_DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    sizes = {
        source: sum(
            len(text.split()) for _, text, doc_source in rows if doc_source == source
        )
        for source in counts
    }
    weights, targets, iterations = {"a": 1, "b": 2, "c": 3, None: 1}, {}, 0
    while weights:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        targets |= {
            source: 3 * sizes[source]
            for source in shares
            if shares[source] > 3 * sizes[source]
        } or shares
        weights, iterations = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }, iterations + 1
    plan = source_mix(spark, tmp_path).orderBy("doc_id").collect()
    assert iterations == 3 and [row[1:3] for row in plan] == [
        (len(text.split()), sizes[doc_source]) for _, text, doc_source in rows
    ]
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert (
            source_rows[0].target == pytest.approx(target)
            and abs(sum(row.taken for row in source_rows) - target) < 10
        )
