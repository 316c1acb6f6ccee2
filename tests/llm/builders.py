"""Builders for small test corpora. All text is synthetic."""

import random
import re

import numpy as np

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "block",
    "row",
    "rows",
    "id",
    "size",
    "score",
    "copies",
    "digest",
    "cell",
    "unit",
    "n_words",
    "odd.`name",
)

# Tokenizer edge cases: contractions, whitespace variants, digits, marks and special tokens.
EDGE_CASE_FRAGMENTS = [
    *"'''     \n\t\r\x1c\x85\xa0\u3000stmdSaé漢7²Ⅳ.!\x00\u0301😀",
    "re",
    "ve",
    "ll",
    "<s>",
    "<|endoftext|>",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, n_words: int, vocabulary: int = 500) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def perturb_text(rng: random.Random, text: str, n_edits: int) -> str:
    words = words_of(text)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"é{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return "".join(
        word + rng.choice([" ", " ", " ", "\n", "\t ", "\x0b"]) for word in words
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS),
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def compute_degrees_and_components(
    ids: list[int | None], adjacency: np.ndarray
) -> tuple[list[int], list[int | None]]:
    """Return each row's degree and the minimum id in its connected component, given an adjacency matrix."""
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    min_ids = np.array([0 if id_ is None else id_ for id_ in ids])
    while not np.array_equal(
        propagated := np.where(adjacency, min_ids, min_ids[:, None]).min(axis=1),
        min_ids,
    ):
        min_ids = propagated
    return adjacency.sum(axis=1).tolist(), [
        None if id_ is None else int(min_id) for id_, min_id in zip(ids, min_ids)
    ]


def random_edge_case_text(rng: random.Random, n_fragments: int) -> str:
    return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n_fragments))
