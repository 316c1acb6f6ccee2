import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgercast.llm import jaccard, queries
from ledgercast.llm.graph import connected_components
from ledgercast.llm.jaccard import jaccard_join
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    compute_degrees_and_components,
    perturb_text,
    sort_rows,
    random_text,
    with_conflicting_columns,
    words_of,
)


def brute_force_jaccard(rows, threshold, width):
    ids = [doc_id for doc_id, _ in rows]
    min_similarity = Fraction(str(threshold))
    shingle_sets = []
    for _, text in rows:
        words = words_of((text or "").encode().lower().decode())
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    eligible_sets = [
        set() if doc_id is None else shingles
        for doc_id, shingles in zip(ids, shingle_sets)
    ]
    adjacency = np.array(
        [
            [
                bool(a and b) and len(a & b) >= min_similarity * len(a | b)
                for b in eligible_sets
            ]
            for a in eligible_sets
        ]
    )
    n_links, components = compute_degrees_and_components(ids, adjacency)
    return sort_rows(zip(ids, map(len, shingle_sets), components, n_links))


@pytest.mark.parametrize(
    ("threshold", "width", "group_tokens"),
    [(0.8, 5, 1 << 18), (0.8, 5, 3000), (0.5, 1, 3000)],
)
def test_links_and_components_match_brute_force_with_and_without_group_splitting(
    spark, threshold, width, group_tokens
):
    rng = random.Random(width)
    texts = [random_text(rng, rng.randrange(8, 200)) for _ in range(20)]
    boilerplate = random_text(rng, 80)
    for _ in range(120):
        texts.append(perturb_text(rng, rng.choice(texts[-30:]), rng.randrange(4)))
    texts += [
        f"{perturb_text(rng, boilerplate, rng.randrange(3))} {random_text(rng, rng.randrange(15))}"
        for _ in range(70)
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    result_df = jaccard_join(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        threshold,
        width,
        20_000,
        group_tokens,
    )
    assert sort_rows(result_df.collect()) == brute_force_jaccard(rows, threshold, width)


@pytest.fixture
def groups_made(monkeypatch):
    """Capture the groups DataFrame of each Jaccard join run by a test."""
    original_fn, captured = jaccard._meetings, []
    monkeypatch.setattr(
        jaccard,
        "_meetings",
        lambda groups_df: captured.append(groups_df) or original_fn(groups_df),
    )
    return captured


def test_large_cluster_of_single_edit_duplicates_needs_no_pairwise_comparisons(
    spark, groups_made
):
    rng = random.Random(2)
    words = words_of(random_text(rng, 120))
    edit_positions = rng.choices(range(120), k=1500)
    rows = [
        (n, " ".join([*words[:i], f"new{rng.randrange(9)}", *words[i + 1 :]]))
        for n, i in enumerate(edit_positions)
    ]
    actual = jaccard_join(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), group_tokens=20_000
    ).collect()
    assert sort_rows(actual) == sort_rows((n, 116, 0, 1499) for n in range(1500))
    [groups_df] = groups_made
    assert groups_df.count() > 10 and jaccard._meetings(groups_df).isEmpty()


def test_large_cluster_of_two_edit_duplicates_needs_no_pairwise_comparisons_without_link_counts(
    spark, groups_made
):
    rng = random.Random(4)
    words = words_of(random_text(rng, 120))
    edit_positions = [rng.sample(range(120), 2) for _ in range(1500)] + [[]]
    texts = [
        " ".join(
            f"new{n}" if i in edit_positions[n] else word
            for i, word in enumerate(words)
        )
        for n in range(1501)
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    actual = jaccard_join(docs, group_tokens=20_000, count_links=False).collect()
    assert sort_rows(actual) == sort_rows((n, 116, 0) for n in range(1501))
    [groups_df] = groups_made
    assert groups_df.count() > 10 and jaccard._meetings(groups_df).isEmpty()


@pytest.mark.parametrize("edits", [2, 3])
def test_query_comparisons_scale_at_most_linearly_with_cluster_size(
    spark, tmp_path, groups_made, edits
):
    rng = random.Random(edits)
    words = words_of(random_text(rng, 120))
    edit_positions = [
        set(),
        *(set(rng.sample(range(120), edits)) for _ in range(12_000)),
    ]
    texts = [
        " ".join(f"new{n}" if i in positions else words[i] for i in range(120))
        for n, positions in enumerate(edit_positions)
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    component_size = (
        queries.near_duplicate_documents(spark, tmp_path)
        .where("component_id = 0")
        .count()
    )
    changed_shingle_counts = [
        len({i - offset for i in positions for offset in range(5)} & set(range(116)))
        for positions in edit_positions
    ]
    assert component_size == sum(
        116 - n >= 0.8 * (116 + n) for n in changed_shingle_counts
    )
    [groups_df] = groups_made
    assert (
        groups_df.count() > 15
        and jaccard._meetings(groups_df).count() <= groups_df.count()
    )


@pytest.mark.parametrize("count_links", [True, False], ids=["cliques", "stars"])
def test_preserves_links_within_between_and_outside_cliques(
    spark, groups_made, monkeypatch, count_links
):
    monkeypatch.setattr(jaccard, "GROUPS_PER_TILE", 3)
    rng = random.Random(3)
    first = random_text(rng, 110)
    second = random_text(rng, 200)
    texts = [
        perturb_text(rng, text, rng.randrange(6))
        for text in (first, second, f"{first} {random_text(rng, 20)}") * 130
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    actual = jaccard_join(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        group_tokens=8000,
        count_links=count_links,
    ).collect()
    assert sort_rows(actual) == sort_rows(
        row if count_links else row[:-1] for row in brute_force_jaccard(rows, 0.8, 5)
    )
    cliques = {row.clique for row in groups_made[0].select("clique").collect()}
    assert None in cliques and len(cliques) > 2


def test_handles_edge_case_rows_threshold_ties_and_long_texts(spark):
    rng = random.Random(1)
    long_text = random_text(rng, 40_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t"),
        (5, "Two words"),
        (6, "two\nWORDS"),
        (7, "two words more"),
    ]
    rows += [
        (8, "É"),
        (9, "é"),
        (None, "two words"),
        (10, "same"),
        (10, "same"),
        (10, "two words"),
        (11, "x " * 900),
    ]
    rows += [
        (12, "x x x x x"),
        (13, "a b c d e f g h"),
        (14, "a b c d e f g h i"),
        (15, "a b c d e f g h i j"),
    ]
    rows += [
        (16, long_text),
        (17, perturb_text(rng, long_text, 300)),
        (18, long_text[: len(long_text) // 2] + random_text(rng, 20_000)),
    ]
    actual = sort_rows(
        jaccard_join(
            with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
        ).collect()
    )
    assert actual == brute_force_jaccard(rows, 0.8, 5)
    assert {(13, 4, 13, 1), (14, 5, 13, 2), (15, 6, 13, 1)} <= set(actual)


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_empty_and_single_row_inputs_have_no_links(spark, rows):
    assert sort_rows(
        jaccard_join(spark.createDataFrame(rows, DOCUMENT_SCHEMA)).collect()
    ) == [(1, 1, 1, 0)] * len(rows)


def test_shuffled_chain_and_star_form_two_components(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(200, 300)), (7, 7)]
    components = dict(
        connected_components(
            spark.createDataFrame(edges, "a BIGINT, b BIGINT")
        ).collect()
    )
    assert components == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 500], 200
    )
