"""Link large groups of near-duplicates without pairwise comparisons.

Two sets that contain ``a`` and ``b`` of a *centre's* ``c`` tokens share at least ``a + b - c`` tokens. Sets close
enough to the same centre are therefore all linked and form a *clique*, whose links can be counted in linear time.
Centres are estimated from a sample of the sets in each frequent signature. A poor estimate costs time but loses no
links, because sets outside a clique are still compared with its members as usual.

When only connected components are needed, a *star* replaces the clique: the set nearest to the centre plus all sets
linked to it. Members need not be linked to each other, so a star also covers less similar duplicates.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.arrays import mix64, sums, unpack_ragged
from ledgercast.llm.frames import Rows, make_split_count_joiner, map_batches, map_groups
from ledgercast.runtime import broadcast_if_small, materialize

SETS_PER_CENTRE = 32

_MEMBER_SCHEMA = "digest BINARY, clique BIGINT"
_HUB_SCHEMA = (
    "clique BIGINT, likeness DOUBLE, hub BINARY, hub_size BIGINT, centre ARRAY<BIGINT>"
)


def find_cliques(
    profiles: DataFrame, signatures: DataFrame, least: Fraction
) -> DataFrame:
    """Return the ``digest`` and ``clique`` of each clique member at the Jaccard similarity threshold ``least``.

    ``profiles`` has the columns ``digest``, ``size``, ``signature``, packed ``tokens`` and ``middle``, the
    median-frequency token, which is neither an edit nor boilerplate. Each set is tested against the most popular centre
    containing that token. ``signatures`` gives each signature's count of distinct ``sets`` and of ``parts`` they need.
    """
    sets, centres = _choose_centres(profiles, signatures)
    return materialize(
        map_batches(
            _join_candidates(sets, centres),
            partial(_filter_close_sets, least=least),
            _MEMBER_SCHEMA,
        ).distinct()
    )


def find_stars(
    profiles: DataFrame, signatures: DataFrame, least: Fraction
) -> DataFrame:
    """Like ``find_cliques``, but the members of a ``clique`` are only guaranteed to link to one member, the hub."""
    sets, centres = _choose_centres(profiles, signatures)
    hub_candidates = map_batches(
        _join_candidates(sets, centres), _find_nearest_sets, _HUB_SCHEMA
    ).groupBy("clique")
    hubs = hub_candidates.agg(
        F.expr("max_by((hub, hub_size, centre), (likeness, hub)) AS best")
    ).select("clique", "best.*")
    hubs, _ = _broadcast_centres_if_small(materialize(hubs))
    return materialize(
        map_batches(
            _join_candidates(sets, hubs),
            partial(_filter_linked_sets, least=least),
            _MEMBER_SCHEMA,
        ).distinct()
    )


def compute_clique_links(members: DataFrame) -> DataFrame:
    """Return each ``node``'s link count (the ``copies`` of all other nodes) and the minimum node in its ``clique``."""
    totals = materialize(
        members.groupBy("clique").agg(
            F.sum("copies").alias("total"), F.min("node").alias("reaches")
        )
    )
    with_totals = members.join(broadcast_if_small(totals, totals.count()), "clique")
    return with_totals.selectExpr("node", "total - copies AS links", "reaches")


def _choose_centres(
    profiles: DataFrame, signatures: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the sets with their candidate ``clique``, and the ``centre`` of each clique."""
    centres = materialize(_compute_centres(profiles, signatures))
    clique_centres, n_tokens = _broadcast_centres_if_small(centres.drop("stride"))
    token_cliques = centres.withColumn("middle", F.explode("centre")).groupBy("middle")
    token_cliques = broadcast_if_small(
        token_cliques.agg(F.expr("max_by(clique, (stride, clique)) AS clique")),
        n_tokens,
    )
    return (
        profiles.join(token_cliques, "middle").select(
            "digest", "size", "tokens", "clique"
        ),
        clique_centres,
    )


def _broadcast_centres_if_small(centres: DataFrame) -> tuple[DataFrame, int]:
    """Return the centres, with a broadcast hint if they are small enough, and their total token count."""
    n_centres, n_tokens = centres.selectExpr(
        "count(*)", "zeroifnull(sum(size(centre)))"
    ).first()
    return (
        broadcast_if_small(centres, n_centres, 1 + n_tokens // max(n_centres, 1)),
        n_tokens,
    )


def _join_candidates(sets: DataFrame, centres: DataFrame) -> DataFrame:
    return sets.join(centres, "clique").where("2 * size > size(centre)")


def _compute_centres(profiles: DataFrame, signatures: DataFrame) -> DataFrame:
    """Estimate a centre for each signature with more than one part by sampling one in ``stride`` of its sets."""
    stride_expr = f"greatest(parts, sets DIV {SETS_PER_CENTRE}) AS stride"
    with_stride = make_split_count_joiner(
        signatures.where("parts > 1").selectExpr("signature", stride_expr),
        ["signature"],
    )
    sampled = with_stride(profiles).where(
        "stride > 1 AND pmod(xxhash64(digest), stride) = 0"
    )
    sampled = sampled.select("signature", "stride", "digest", "tokens").distinct()
    return map_groups(
        sampled,
        ["signature"],
        _find_majority_tokens,
        "clique BIGINT, stride BIGINT, centre ARRAY<BIGINT>",
    )


def _find_majority_tokens(sets: pa.Table) -> Rows:
    """Return the tokens found in more than half of the sets. For edited copies, these are the original's tokens."""
    tokens, counts = np.unique(
        unpack_ragged(sets["tokens"], np.int64)[0], return_counts=True
    )
    return {
        "clique": mix64(sets["signature"][:1].to_numpy()).view(np.int64),
        "stride": sets["stride"][:1],
        "centre": [tokens[2 * counts > sets.num_rows]],
    }


def _iter_centre_overlaps(
    candidates: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each centre's candidate sets and the number of tokens each shares with that centre."""
    cliques = candidates["clique"].to_numpy()
    for clique in np.unique(cliques):
        sets = candidates.filter(cliques == clique)
        tokens, offsets = unpack_ragged(sets["tokens"], np.int64)
        yield sets, sums(np.isin(tokens, sets["centre"][0].values.to_numpy()), offsets)


def _filter_close_sets(candidates: pa.RecordBatch, least: Fraction) -> Iterator[Rows]:
    """Keep the sets whose worst-case Jaccard similarity meets the threshold.

    The worst case is a set of the same size that is missing equally many, but different, centre tokens.
    """
    for sets, overlaps in _iter_centre_overlaps(candidates):
        min_overlaps = 2 * overlaps - len(sets["centre"][0])
        is_close = (
            min_overlaps * least.denominator
            >= (2 * sets["size"].to_numpy() - min_overlaps) * least.numerator
        )
        yield {
            "digest": sets["digest"].filter(is_close),
            "clique": sets["clique"].filter(is_close),
        }


def _find_nearest_sets(candidates: pa.RecordBatch) -> Iterator[Rows]:
    """Yield the set most similar to each centre, with its tokens as the new centre. Ties go to the largest digest."""
    for sets, overlaps in _iter_centre_overlaps(candidates):
        similarity = overlaps / (
            sets["size"].to_numpy() + len(sets["centre"][0]) - overlaps
        )
        best_index = max(
            np.flatnonzero(similarity == similarity.max()),
            key=lambda i: sets["digest"][i].as_py(),
        )
        hub = sets.slice(best_index, 1)
        yield {
            "clique": hub["clique"],
            "likeness": [similarity[best_index]],
            "hub": hub["digest"],
            "hub_size": hub["size"],
            "centre": [unpack_ragged(hub["tokens"], np.int64)[0]],
        }


def _filter_linked_sets(candidates: pa.RecordBatch, least: Fraction) -> Iterator[Rows]:
    """Keep the hubs and the sets whose Jaccard similarity to their hub meets the threshold."""
    for sets, overlaps in _iter_centre_overlaps(candidates):
        unions = sets["size"].to_numpy() + sets["hub_size"].to_numpy() - overlaps
        is_linked = pc.or_(
            overlaps * least.denominator >= unions * least.numerator,
            pc.equal(sets["digest"], sets["hub"]),
        )
        yield {
            "digest": sets["digest"].filter(is_linked),
            "clique": sets["clique"].filter(is_linked),
        }
