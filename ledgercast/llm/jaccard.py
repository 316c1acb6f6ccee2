"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

1. Count shingle frequencies and keep only shingles that occur in other documents, since only those can overlap.
   Prune documents with too few shared shingles, and deduplicate identical sets.
2. Group similar sets by MinHash signature, and store the union of each group's tokens. These unions are the columns
   of the matrix. Oversized groups are split.
3. Apply prefix filtering: two matching sets must share one of their rarest tokens. Only the matrix rows of those
   tokens are shuffled, and they determine the candidate pairs of groups.
4. Verify the candidates. A query's overlap with a group's union is an upper bound on its overlap with any member, so
   exact similarities are computed only for queries whose bound meets the threshold.

Near-duplicates that would span many groups are first clustered into cliques or stars, whose groups need no pairwise
comparison. A set's shared tokens also bound its *reach*, the size of the largest set it could match. Heavily edited
copies whose reach is below their own size are grouped separately and compared only with groups holding a smaller set.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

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
from ledgercast.llm.cliques import compute_clique_links, find_cliques, find_stars
from ledgercast.llm.frames import (
    Rows,
    make_split_count_joiner,
    map_batches,
    map_groups,
    require,
)
from ledgercast.llm.graph import (
    LINK_SCHEMA,
    NODE_TYPE,
    LinkAccumulator,
    representative_node,
    summarize_links,
)
from ledgercast.llm.text import hash_ngrams, hash_spans, split_words
from ledgercast.runtime import materialize

TOKENS_PER_MEMBER = 256
TOKENS_PER_PRODUCT = 4096
GROUPS_PER_TILE = 1024

_PROFILES = """id BIGINT, size BIGINT, reach BIGINT, digest BINARY, signature BIGINT, middle BIGINT, n_rare INT,
    tokens BINARY"""
_GROUPS = f"""group_id BIGINT, members ARRAY<STRUCT<node: {NODE_TYPE}, copies: BIGINT, size: BIGINT, n_tokens: BIGINT>>,
    clique BIGINT, smallest BIGINT, reach BIGINT, tokens ARRAY<BIGINT>, n_rare INT, steps BINARY"""


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_bytes: int = 4 << 20,
    group_tokens: int = 1 << 18,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``n_links`` (the number of other rows linked directly)
    and ``component_id`` (the minimum id in the row's connected component). Other input columns are ignored. If
    ``count_links`` is false, ``n_links`` is omitted. The components are the same, but near-duplicates already known to
    be in the same component are not compared.

    Shingles are extracted from the full text after ASCII lowercasing and compared by 64-bit hash. A text with fewer
    than ``shingle_words`` words forms a single shingle. Null texts and texts without words have no links. Rows with a
    null id have no links and a null component. Rows with duplicate ids are each matched on their own text. The
    threshold is inclusive, and empty input returns no rows. ``block_bytes`` (text held in memory per task) and
    ``group_tokens`` (group size) are tuning parameters that do not affect the result.
    """
    require(
        0 < threshold <= 1 and shingle_words >= 1,
        "threshold must be in (0, 1], and shingle_words at least 1",
    )
    least = Fraction(threshold).limit_denominator(10**6)
    blocks = Blocks.of(docs.select("doc_id", "text"), block_bytes)
    frequencies = count_key_frequencies(
        blocks, lambda block: (_shingle_sets(block, shingle_words)[0], None)
    )
    build_profiles = partial(
        _build_set_profiles, width=shingle_words, least=least, buckets=blocks.count
    )
    profiles = materialize(
        blocks.update(frequencies, build_profiles, _PROFILES).drop("doc_id")
    )
    groups = materialize(
        _group_sets(
            profiles.where("digest IS NOT NULL"), least, group_tokens, count_links
        )
    )
    verified_links = map_batches(
        _meetings(groups), partial(_compare_group_pairs, least=least), LINK_SCHEMA
    )
    clique_links = compute_clique_links(
        groups.where("clique IS NOT NULL").selectExpr("clique", "inline(members)")
    )
    result = summarize_links(
        profiles.select("id", "size", "digest"), verified_links.union(clique_links)
    )
    result = result.selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", "n_links"
    )
    return result if count_links else result.drop("n_links")


def _shingle_sets(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as a ragged array."""
    data, words = split_words(pc.ascii_lower(block["text"]))
    n_words = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(n_words + width)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], n_words)] = hash_spans(
        data, words.starts, words.stops
    )
    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = hash_ngrams(padded, width)[ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_offsets = run_offsets(offsets_to_list_indices(offsets), shingles)
    return shingles[distinct_offsets[:-1]], np.searchsorted(distinct_offsets, offsets)


def _build_set_profiles(
    block: pa.Table, answers: pa.Table, width: int, least: Fraction, buckets: int
) -> Rows:
    """Compute each document's set size and, if it can have a match, its digest and shared tokens (rarest first)."""
    shingles, offsets = _shingle_sets(block, width)
    levels = read_key_frequencies(shingles, answers, buckets).levels
    sizes = np.diff(offsets)
    rows = offsets_to_list_indices(offsets)
    levels = np.maximum(levels, (block["stands_for"].to_numpy() > 1)[rows])
    digests = np.column_stack((sums(shingles, offsets), sums(mix64(shingles), offsets)))
    n_shared = sums(levels > 0, offsets)
    n_rare = n_shared - _min_overlap(sizes, least) + 1
    can_link = (n_rare > 0) & (sizes > 0) & block["doc_id"].is_valid().to_numpy()

    shared_idx = np.flatnonzero((levels > 0) & can_link[rows])
    shared_idx = shared_idx[
        np.argsort(rows[shared_idx] << 8 | levels[shared_idx], kind="stable")
    ]
    tokens = shingles[shared_idx]
    levels = levels[shared_idx]
    offsets = lengths_to_offsets(n_shared * can_link)

    # Exclude the more frequent half of each set from the MinHash so boilerplate does not group unrelated texts.
    starts = offsets[:-1][can_link]
    counts = n_shared[can_link]
    is_infrequent = levels <= np.repeat(levels[starts + counts // 2], counts)
    signatures, median_tokens = np.zeros((2, len(sizes)), np.uint64)
    median_tokens[can_link] = tokens[starts + counts // 2]
    signatures[can_link] = np.minimum.reduceat(
        np.where(is_infrequent, tokens, np.iinfo(np.uint64).max), starts
    )
    return {
        "id": block["doc_id"],
        "size": sizes,
        "reach": n_shared * (least.numerator + least.denominator) // least.numerator
        - sizes,
        "digest": pc.if_else(
            can_link, pack_ragged(digests, 2 * np.arange(len(sizes) + 1)), None
        ),
        "signature": signatures.view(np.int64),
        "middle": median_tokens.view(np.int64),
        "n_rare": n_rare,
        "tokens": pack_ragged(tokens, offsets),
    }


def _min_overlap(sizes: np.ndarray, least: Fraction) -> np.ndarray:
    """Return the minimum token overlap a set of each size needs to meet the similarity threshold ``least``."""
    return -(-sizes * least.numerator // least.denominator)


def _group_sets(
    profiles: DataFrame, least: Fraction, group_tokens: int, count_links: bool
) -> DataFrame:
    """Partition the distinct sets into groups of bounded size, keyed by clique if present, otherwise by signature."""

    def summarize_signatures(sets: DataFrame) -> DataFrame:
        n_splits = F.ceil(F.sum(F.col("size") + TOKENS_PER_MEMBER) / group_tokens)
        return sets.groupBy("signature").agg(
            F.count("*").alias("sets"), n_splits.alias("parts")
        )

    def assign_group_keys(sets: DataFrame) -> DataFrame:
        signature = F.expr(
            "coalesce(clique, IF(reach < size, xxhash64(signature, reach), signature))"
        )
        return sets.join(cliques, "digest", "left").withColumn("signature", signature)

    distinct_sets = profiles.select(
        "digest", "size", "reach", "signature"
    ).dropDuplicates(["digest"])
    cliques = (find_cliques if count_links else find_stars)(
        profiles, summarize_signatures(distinct_sets), least
    )
    split_counts = summarize_signatures(assign_group_keys(distinct_sets)).drop("sets")
    aggs = (
        F.first(name).alias(name)
        for name in ("size", "reach", "signature", "n_rare", "tokens")
    )
    sets = assign_group_keys(
        profiles.groupBy("digest").agg(
            representative_node(), F.count("*").alias("copies"), *aggs
        )
    )
    group_id = F.xxhash64("signature", F.pmod(F.xxhash64("digest"), "parts"))
    grouped = sets.transform(
        make_split_count_joiner(split_counts, ["signature"])
    ).withColumn("group_id", group_id)
    return map_groups(grouped, ["group_id"], _encode_group, _GROUPS)


def _encode_group(sets: pa.Table) -> Rows:
    """Encode a group as one row. Its token union starts with the ``n_rare`` tokens that are in any member's prefix.

    Member tokens are stored as delta-encoded indices into the union, which compress well.
    """
    tokens, offsets = unpack_ragged(sets["tokens"], np.int64)
    prefix_tokens = tokens[ranges(offsets[:-1], sets["n_rare"].to_numpy())]
    encoded = pa.array(np.concatenate((prefix_tokens, tokens))).dictionary_encode()
    indices = encoded.indices.to_numpy()
    members = sets.select(["node", "copies", "size"]).append_column(
        "n_tokens", pa.array(np.diff(offsets))
    )
    return {
        "group_id": sets["group_id"][:1],
        "members": pa.ListArray.from_arrays(
            [0, len(members)], to_contiguous(members.to_struct_array())
        ),
        "clique": sets["clique"][:1],
        "smallest": [sets["size"].to_numpy().min()],
        "reach": [sets["reach"].to_numpy().max()],
        "tokens": pa.ListArray.from_arrays(
            [0, len(encoded.dictionary)], encoded.dictionary
        ),
        "n_rare": [indices[: len(prefix_tokens)].max() + 1],
        "steps": [
            np.diff(indices[len(prefix_tokens) :], prepend=0).astype(np.int32).tobytes()
        ],
    }


def _meetings(groups: DataFrame) -> DataFrame:
    """Return the group pairs to compare as ``queries`` and ``target``. A null target denotes a self-comparison."""
    payload = F.struct("members", "tokens", "steps").alias("queries")
    group_payloads = groups.select("group_id", payload)
    cross_pairs = _find_candidate_pairs(groups).join(
        group_payloads.toDF("left_id", "queries"), "left_id"
    )
    cross_pairs = cross_pairs.join(
        group_payloads.toDF("right_id", "target"), "right_id"
    )
    self_pairs = groups.where(
        "clique IS NULL AND size(members) > 1 AND reach >= smallest"
    ).select(payload)
    return cross_pairs.select("queries", "target").unionByName(
        self_pairs, allowMissingColumns=True
    )


def _find_candidate_pairs(groups: DataFrame) -> DataFrame:
    """Return the id pairs of groups that share a prefix token and pass the size filter in both directions.

    Groups in the same clique are looked up as a unit and never paired with each other. Two groups that both have
    ``reach < smallest`` cannot match. The self-join on a frequent token is split into tiles of bounded size.
    """
    prefix_expr = "explode(slice(tokens, 1, n_rare)) AS token"
    postings = groups.selectExpr(
        prefix_expr, "group_id AS id", "smallest", "reach", "clique"
    )
    by_clique = (
        postings.where("clique IS NOT NULL")
        .groupBy("token", "clique")
        .agg(F.min("smallest"), F.max("reach"))
    )
    postings = postings.where("clique IS NULL").drop("clique").union(by_clique)
    tile_counts = postings.groupBy("token").agg(
        F.ceil(F.count("*") / GROUPS_PER_TILE).alias("tiles")
    )
    postings = make_split_count_joiner(tile_counts, ["token"])(postings).selectExpr(
        "token",
        "pmod(id, tiles)",
        "explode(sequence(0L, tiles - 1))",
        "struct(id, smallest, reach)",
    )
    left = postings.toDF("token", "line", "column", "a")
    right = postings.toDF("token", "column", "line", "b")
    pairs = left.join(right.where("b.reach >= b.smallest"), ["token", "line", "column"])
    pairs = pairs.where(
        "a.reach >= b.smallest AND b.reach >= a.smallest AND (a.id < b.id OR a.reach < a.smallest)"
    )
    pairs = pairs.selectExpr("a.id AS left_id", "b.id AS right_id").distinct()
    clique_groups = groups.select("clique", "group_id").dropna()
    for id_col in pairs.columns:
        pairs = pairs.join(clique_groups.toDF(id_col, "group_id"), id_col, "left")
        pairs = pairs.withColumn(id_col, F.coalesce("group_id", id_col)).drop(
            "group_id"
        )
    return pairs


class _Group(NamedTuple):
    """A decoded group, where member ``i`` has the tokens ``union[places[offsets[i] : offsets[i + 1]]]``."""

    nodes: pa.StructArray
    copies: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, payload: pa.StructScalar) -> "_Group":
        nodes, *count_columns = payload["members"].values.flatten()
        copies, sizes, n_tokens = (column.to_numpy() for column in count_columns)
        indices = np.cumsum(np.frombuffer(payload["steps"].as_buffer(), np.int32))
        return cls(
            nodes,
            copies,
            sizes,
            payload["tokens"].values.to_numpy(),
            indices,
            lengths_to_offsets(n_tokens),
        )

    def columns(self, common_idx: np.ndarray) -> np.ndarray:
        """Map each member token to its position in ``common_idx`` (indices into the union), or -1 if absent."""
        positions = np.full(len(self.union), -1)
        positions[common_idx] = np.arange(len(common_idx))
        return positions[self.places]

    def incidence(self, columns: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Build the member-by-token incidence matrix for the common tokens ``start:stop``."""
        in_range = np.flatnonzero((columns >= start) & (columns < stop))
        matrix = np.zeros((len(self.sizes), stop - start), np.float32)
        matrix[
            offsets_to_list_indices(self.offsets)[in_range], columns[in_range] - start
        ] = 1
        return matrix


def _compare_group_pairs(meetings: pa.RecordBatch, least: Fraction) -> Iterator[Rows]:
    for query_payload, target_payload in zip(meetings["queries"], meetings["target"]):
        queries = _Group.of(query_payload)
        target = _Group.of(target_payload) if target_payload.is_valid else queries
        left, right = _find_linked_members(queries, target, least)
        if target is queries:
            nodes, copies = queries.nodes, queries.copies
            left, right = left[left < right], right[left < right]
        else:
            nodes = pa.concat_arrays([queries.nodes, target.nodes])
            copies = np.append(queries.copies, target.copies)
            right = right + len(queries.nodes)
        if left.size:
            accumulator = LinkAccumulator(nodes)
            np.add.at(
                accumulator.links,
                np.append(left, right),
                copies[np.append(right, left)],
            )
            accumulator.connect(left, right)
            yield accumulator.findings()


def _find_linked_members(
    queries: _Group, target: _Group, least: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and target member indices of all pairs that meet the similarity threshold ``least``."""
    common, query_idx, target_idx = np.intersect1d(
        queries.union, target.union, assume_unique=True, return_indices=True
    )
    query_cols = queries.columns(query_idx)
    upper_bounds = sums(query_cols >= 0, queries.offsets)
    candidates = np.flatnonzero(
        upper_bounds
        >= _min_overlap(np.maximum(queries.sizes, target.sizes.min()), least)
    )
    if not candidates.size:
        return candidates, candidates

    target_cols = target.columns(target_idx)
    overlaps = np.zeros((len(candidates), len(target.sizes)), np.int64)
    for start in range(0, len(common), TOKENS_PER_PRODUCT):
        chunk = start, min(start + TOKENS_PER_PRODUCT, len(common))
        product = (
            queries.incidence(query_cols, *chunk)[candidates]
            @ target.incidence(target_cols, *chunk).T
        )
        overlaps += product.astype(np.int64)
    union_sizes = queries.sizes[candidates, None] + target.sizes - overlaps
    left, right = np.nonzero(
        overlaps * least.denominator >= union_sizes * least.numerator
    )
    return candidates[left], right
