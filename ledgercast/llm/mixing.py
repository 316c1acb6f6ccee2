"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

To upsample a source by 1.4x, each document is included once, and a second time with probability 0.4. Independent
Bernoulli sampling would miss the target due to variance. The cube method instead takes an unbiased random walk on the
inclusion probabilities, preserving the source's expected word and document counts, until nearly all are 0 or 1. This
*flight phase* runs in hash partitions (cells) of bounded size, whose few undecided documents are then merged into
progressively fewer cells. The *landing phase* rounds each source's remaining probabilities by exhaustive search.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.frames import (
    WORD_PATTERN,
    Rows,
    map_groups,
    require,
    table_to_columns,
)
from ledgercast.runtime import broadcast_if_small, materialize

LANDING_UNITS = 12

# In the landing phase, an error of one document costs as much as this fraction of an average document's words.
_DOCUMENT_WEIGHT = 0.02
_ROUNDING_TOLERANCE = 1e-12


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    cell_rows: int = 2_000,
) -> DataFrame:
    """Compute how many ``copies`` of each document to sample so each ``source`` contributes according to its weight.

    ``weights`` has ``source`` and ``weight`` columns. The mix targets ``share`` of the total word count. Each source is
    capped at ``max_repeats`` times its own word count, and any shortfall is redistributed to the others by weight.
    Every row is returned with ``size``, ``source_size`` and the source's ``target`` (all in words), plus ``copies``,
    overwriting existing columns with those names. For a given input and seed, the result is partitioning-independent.

    Null is treated as a regular source. Sources without a positive, finite weight contribute nothing, and multiple
    weights for a source are summed. Null or empty texts have size 0 and are sampled normally, unless their source has
    no words. Rows with the same ``doc_id`` (even null), source and text are sampled as a unit. Empty input returns no
    rows.

    The last few documents of a source are rounded to best match its target rather than sampled by probability, so a
    document with a large share of its source's words may always round the same way. ``cell_rows`` bounds rows per task.
    """
    require(
        share >= 0 and max_repeats >= 1,
        "share must not be negative, and max_repeats must be at least 1",
    )
    require(
        cell_rows >= 2 * LANDING_UNITS,
        f"cell_rows must be at least {2 * LANDING_UNITS}",
    )
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    units = docs.select(
        _sampling_unit().alias("unit"),
        F.struct("source").alias("origin"),
        word_count.alias("size"),
    )
    units = materialize(
        units.groupBy("unit", "origin", "size").agg(F.count("*").alias("rows"))
    )

    sources = units.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.ceil(F.count("*") / cell_rows).alias("cells"),
    )
    weights = weights.where((F.col("weight") > 0) & (F.col("weight") < math.inf))
    weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(sources.join(weights, "origin", "left").fillna(0.0, "weight"))
    n_sources, max_cells = sources.select(F.count("*"), F.max("cells")).first()
    sources = sources.withColumn(
        "target", _target_word_count(sources, share, max_repeats)
    ).drop("weight")

    sampling_rate = F.least(
        F.zeroifnull(F.try_divide("target", "source_size")), F.lit(float(max_repeats))
    )
    units = units.join(broadcast_if_small(sources, n_sources), "origin")
    units = units.withColumns(
        {"expected": sampling_rate, "draw": F.xxhash64(F.lit(seed), "unit")}
    )
    plan = _round_expected_copies(units, max_cells or 1, cell_rows // LANDING_UNITS)

    row = F.col("row")
    for name in ("size", "source_size", "target"):
        row = row.withField(name, F.col(name))
    joined = docs.select(
        _sampling_unit().alias("unit"), F.struct("*").alias("row")
    ).join(plan, "unit")
    return joined.select(
        row.withField("copies", F.col("expected").cast("int")).alias("row")
    ).select("row.*")


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each ``mix_sources`` output row ``copies`` times, replacing ``copies`` with a 1-based copy index."""
    return plan.where("copies > 0").withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _sampling_unit() -> Column:
    """Build the key of a sampling unit. Structs compare equal even with null fields, so joins on it are null-safe."""
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))


def _target_word_count(sources: DataFrame, share: float, max_repeats: int) -> Column:
    """Compute each source's target word count, raising the words per unit weight until no more sources are capped."""
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining_words = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = F.try_divide(
            remaining_words, F.sum(F.when(~is_capped, weight))
        )
        n_capped, next_words_per_weight = sources.select(
            F.count_if(is_capped), next_words_per_weight
        ).first()
        if next_words_per_weight is None or n_capped <= prev_n_capped:
            return F.least(cap, weight * words_per_weight)
        words_per_weight = next_words_per_weight
        prev_n_capped = n_capped


def _round_expected_copies(
    units: DataFrame, max_cells: int, merge_factor: int
) -> DataFrame:
    """Round each unit's ``expected`` copy count to an integer."""
    rounded_dfs = []
    while True:
        units = units.withColumn("cell", F.pmod("draw", "cells"))
        units = map_groups(
            units, ["origin", "cell"], _round_cell, units.schema.toNullable()
        )
        if max_cells == 1:
            return reduce(DataFrame.union, rounded_dfs, units)
        units = materialize(units)
        max_cells = math.ceil(max_cells / merge_factor)
        rounded_dfs.append(units.where("expected = floor(expected)"))
        units = units.where("expected != floor(expected)").withColumn(
            "cells", F.ceil(F.col("cells") / merge_factor)
        )


def _round_cell(units: pa.Table) -> Rows:
    units = units.sort_by("draw")
    rng = np.random.default_rng(
        [units["draw"][0].as_py() % 2**64, units["cells"][0].as_py()]
    )
    probs, base_copies = np.modf(units["expected"].to_numpy())
    n_rows = units["rows"].to_numpy().astype(np.float64)
    n_words = n_rows * units["size"].to_numpy()
    probs = run_flight_phase(probs, n_rows, n_words, rng)
    if units["cells"][0].as_py() == 1:
        probs = land(probs, n_rows, n_words, rng)
    return table_to_columns(units) | {"expected": base_copies + probs}


def run_flight_phase(
    probs: np.ndarray, n_rows: np.ndarray, n_words: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most ``LANDING_UNITS`` probabilities to 0 or 1, preserving expectations and both weighted sums.

    Any three units have a direction orthogonal to both their row counts and their word counts. Stepping along it until
    a probability reaches 0 or 1 resolves at least one unit. All triples are updated at once.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > LANDING_UNITS:
        triples = undecided[
            : 3 * min(len(undecided) // 3, len(undecided) - LANDING_UNITS)
        ].reshape(-1, 3)
        direction = np.cross(n_rows[triples], n_words[triples])
        current = probs[triples]
        is_degenerate = ~direction.any(axis=1)
        direction[is_degenerate] = np.cross(n_rows[triples[is_degenerate]], [0, 0, 1])
        with np.errstate(divide="ignore"):
            forward = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            backward = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(len(triples)) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - updated.round()) < _ROUNDING_TOLERANCE,
            np.abs(updated.round()),
            updated,
        )
    return probs


def land(
    probs: np.ndarray, n_rows: np.ndarray, n_words: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining probabilities to minimize the error in word and row totals, breaking ties at random."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    candidates = (
        rng.permutation(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    )
    errors = candidates - probs[undecided]
    document_cost = _DOCUMENT_WEIGHT * max(n_words.sum() / n_rows.sum(), 1)
    costs = np.abs(errors @ n_words[undecided]) + document_cost * np.abs(
        errors @ n_rows[undecided]
    )
    rounded = probs.copy()
    rounded[undecided] = candidates[costs.round(6).argmin()]
    return rounded
