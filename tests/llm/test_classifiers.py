"""Toxicity, quality and language. Every text here, the insults and groups included, is made up for the tests."""

import pickle
import random
import re
import tracemalloc
from collections import Counter
from dataclasses import astuple, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgercast.errors import SizeLimitError
from ledgercast.llm import examples, language, quality, toxicity
from ledgercast.llm.arrays import mix64
from ledgercast.llm.language import (
    Encoder,
    LanguageProfiles,
    fit_languages,
    identify_languages,
)
from ledgercast.llm.learning import minimize_with_l1
from ledgercast.llm.quality import fit_quality, score_quality
from ledgercast.llm.sparse import Csr
from ledgercast.llm.tables import read_vocabulary
from ledgercast.llm.toxicity import FactorizationMachine, fit_toxicity, score_toxicity
from tests.llm.builders import DOCUMENT_SCHEMA, random_text, with_conflicting_columns

LABEL_SCHEMA = "doc_id BIGINT, label INT"
LANGUAGE_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \n"),
    (None, "no id"),
    (-4, "twice"),
    (-4, "twice"),
]


def score_texts(spark, score_fn, model, texts):
    scored_df = score_fn(
        with_conflicting_columns(
            spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
        ),
        model,
    )
    return np.array([row.score for row in scored_df.orderBy("doc_id").collect()])


def numerical_gradient(function, point, step=1e-6):
    deltas = step * np.eye(point.size).reshape(-1, *point.shape)
    differences = [
        function(point + delta) - function(point - delta) for delta in deltas
    ]
    return np.reshape(differences, point.shape) / (2 * step)


def test_factorization_machine_loss_and_gradient_match_pairwise_reference():
    rng = np.random.default_rng(0)
    params = rng.normal(0, 0.3, (4, 6))
    values = rng.integers(0, 3, (9, 6)).astype(float)
    labels = rng.integers(0, 2, 9)
    params[:, 2] = 0

    def reference_loss(params):
        weights, factors = params[0], params[1:].T
        interactions = [
            sum(
                factors[i] @ factors[j] * row[i] * row[j]
                for i, j in combinations(range(6), 2)
            )
            for row in values
        ]
        probabilities = 1 / (1 + np.exp(-(0.5 + values @ weights + interactions)))
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).sum()

    chunk = examples.Chunk(
        np.arange(6),
        Csr.summing(*np.nonzero(values), values[values > 0], values.shape),
        labels,
    )
    (loss, _), gradient = toxicity._loss_and_gradient(
        chunk, FactorizationMachine.of(0.5, params)
    )
    assert loss == pytest.approx(reference_loss(params))
    assert gradient == pytest.approx(
        numerical_gradient(reference_loss, params), abs=1e-6
    )


def test_optimizer_satisfies_lasso_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(40, 12))
    targets = rng.normal(size=40)

    def objective(weights):
        return ((features @ weights - targets) ** 2).sum() / 2, features.T @ (
            features @ weights - targets
        )

    weights = minimize_with_l1(
        objective, np.zeros(12), np.full(12, 4.0), np.ones(12), 40
    )
    gradient = objective(weights)[1]
    assert (
        0 < np.count_nonzero(weights) < 12
        and (np.abs(gradient[weights == 0]) <= 4).all()
    )
    assert gradient[weights != 0] == pytest.approx(
        -4 * np.sign(weights[weights != 0]), abs=1e-3
    )


@pytest.mark.parametrize(
    ("blanks", "fillers", "linear_accuracy"), [(2, 60, 0.95), (0, 2000, 0.6)]
)
def test_factors_learn_insult_group_interactions_that_linear_model_misses(
    spark, blanks, fillers, linear_accuracy
):
    rng, empty_terms = random.Random(0), [""] * blanks
    insults = ["grubby", "slimy", *empty_terms]
    groups = ["gnomes", "elves", *empty_terms]
    pairs = [(rng.choice(insults), rng.choice(groups)) for _ in range(2400)]
    texts = [
        f"{random_text(rng, 8, fillers)} {insult} {random_text(rng, 3, fillers)} {group}"
        for insult, group in pairs
    ]
    is_toxic = np.array(
        [pair in {("grubby", "gnomes"), ("slimy", "elves")} for pair in pairs]
    )
    docs_df = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    labels_df = spark.createDataFrame(
        list(enumerate(is_toxic[:2000].astype(int).tolist())), LABEL_SCHEMA
    )

    def compute_accuracy(rank):
        scores = score_texts(
            spark,
            score_toxicity,
            fit_toxicity(docs_df, labels_df, rank=rank),
            texts[2000:],
        )
        return ((scores >= 0.5) == is_toxic[2000:]).mean()

    assert compute_accuracy(4) == 1 and compute_accuracy(0) < linear_accuracy


def test_toxicity_learns_hundreds_of_rare_insults(spark):
    rng = random.Random(0)
    insults = ["".join(rng.choices("abcdefghijklmnopqrstuv", k=7)) for _ in range(600)]
    is_toxic = np.array([rng.random() < 0.15 for _ in range(22_000)])
    texts = [
        f"{random_text(rng, 15, 2000)} {rng.choice(insults) if toxic else ''}"
        for toxic in is_toxic
    ]
    train_table = pa.table(
        {
            "doc_id": range(20_000),
            "text": texts[:20_000],
            "label": is_toxic[:20_000].astype(int),
        }
    )
    train_df = spark.createDataFrame(train_table)
    predictions = (
        score_texts(
            spark, score_toxicity, fit_toxicity(train_df, train_df), texts[20_000:]
        )
        >= 0.7
    )
    assert (
        predictions[is_toxic[20_000:]].mean() >= 0.9
        and predictions[~is_toxic[20_000:]].mean() < 0.01
    )


def test_toxicity_fits_edge_case_rows_deterministically_and_scores_long_texts_in_full(
    spark, monkeypatch
):
    monkeypatch.setattr(examples, "CHUNK_BYTES", 10_000)
    rng = random.Random(1)
    rows = [
        (n, random_text(rng, 30) + " Snerkish, snerks!" * (n % 8 == 0))
        for n in range(400)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(-4, 400)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (8, 1),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows + EDGE_CASE_ROWS, DOCUMENT_SCHEMA).selectExpr(
            "*", "1 AS label"
        )
    )
    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_rows=300
    )
    refit_model = fit_toxicity(
        docs_df.repartition(5),
        spark.createDataFrame(labels[::-1], LABEL_SCHEMA),
        max_rows=300,
    )
    long_text = random_text(rng, 200_000)
    scores = score_texts(
        spark,
        score_toxicity,
        model,
        [None, "", long_text, f"{long_text} SNERKED snerks"],
    )
    assert scores[0] == scores[1] and (scores >= 0.7).tolist() == [
        False,
        False,
        False,
        True,
    ]
    assert np.array_equal(model.factors, refit_model.factors) and np.array_equal(
        model.weights, refit_model.weights
    )


def test_toxicity_aggregates_large_model_sums_before_collecting(spark, monkeypatch):
    monkeypatch.setattr(examples, "CHUNK_BYTES", 10_000)
    monkeypatch.setattr(toxicity, "FIT_PASSES", 3)
    monkeypatch.setattr(toxicity, "SEARCH_PASSES", 2)
    rng, n_buckets, rank = random.Random(3), 2048, 4
    rows = [
        (n, random_text(rng, 40, 50_000) + " snerkish" * (n % 4 == 0), int(n % 4 == 0))
        for n in range(400)
    ]
    train_df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, label INT")
    expected = fit_toxicity(train_df, train_df, n_buckets=n_buckets, rank=rank)
    result_sizes = []

    def record_result_size(action):
        def wrapper(df):
            result = action(df)
            result_sizes.append(len(pickle.dumps(result)))
            return result

        return wrapper

    monkeypatch.setattr(examples, "MAX_COLLECTED_SUMS", n_buckets, raising=False)
    for action in ("collect", "toArrow"):
        monkeypatch.setattr(
            type(train_df), action, record_result_size(getattr(type(train_df), action))
        )
    model = fit_toxicity(train_df, train_df, n_buckets=n_buckets, rank=rank)
    assert max(result_sizes) <= 8 * (1 + rank) * n_buckets
    assert len(model.weights) and all(
        map(np.array_equal, astuple(model), astuple(expected))
    )


def test_quality_estimates_prior_and_detects_low_quality_text_without_negative_labels(
    spark,
):
    rng = random.Random(2)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: f"{text[:4]} " * 50,
    ]
    is_clean = np.array([rng.random() < 0.7 for _ in range(2000)])
    texts = [
        (str if clean else rng.choice(corruptions))(
            random_text(rng, rng.randrange(20, 200))
        )
        for clean in is_clean
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(
            [*enumerate(texts[:1600]), *EDGE_CASE_ROWS], DOCUMENT_SCHEMA
        )
    )
    trusted_df = spark.createDataFrame(
        [(n,) for n in [*range(600), 0] if is_clean[n]] + [(None,)], "doc_id BIGINT"
    )
    model = fit_quality(docs_df, trusted_df)
    scores = score_texts(
        spark,
        score_quality,
        model,
        [*texts[1600:], None, " ", f"{texts[0]} {'SPAM | ' * 100_000}"],
    )
    assert (
        model.prior == pytest.approx(0.7, abs=0.05)
        and ((scores[:-3] >= 0.3) == is_clean[1600:]).mean() > 0.98
    )
    assert scores[-3:-1].tolist() == [0, 0] and scores[-1] < 0.3


def test_quality_rejects_gibberish_formatted_like_prose(spark):
    rng = random.Random(4)
    syllables = ["an", "er", "ing", "the", "ou", "st", "tion"]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(900)]
    is_clean = np.array([rng.random() < 0.85 for _ in range(2500)])
    texts = [
        " ".join(rng.choices(words, k=rng.randrange(20, 60))) + "." for _ in is_clean
    ]
    gibberish = {
        word: "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=len(word)))
        for word in words
    }
    texts = [
        text if clean else re.sub("[a-z]+", lambda match: gibberish[match[0]], text)
        for text, clean in zip(texts, is_clean)
    ]
    trusted_df = spark.createDataFrame(
        [(n,) for n in range(700) if is_clean[n]], "doc_id BIGINT"
    )
    model = fit_quality(
        spark.createDataFrame(list(enumerate(texts[:2000])), DOCUMENT_SCHEMA),
        trusted_df,
    )
    is_correct = (
        score_texts(spark, score_quality, model, texts[2000:]) >= 0.3
    ) == is_clean[2000:]
    assert (
        is_correct[is_clean[2000:]].mean() > 0.98
        and is_correct[~is_clean[2000:]].mean() >= 0.9
    )


@pytest.mark.parametrize("trusted_shift", [0, 9], ids=["positive", "negative"])
def test_quality_non_negative_pu_risk_gradients_match_numerical_gradients(
    trusted_shift,
):
    rng, prior = np.random.default_rng(0), 0.9
    batch = quality.text_features(
        pa.array([random_text(random.Random(n), 5 + n) for n in range(12)]), n_buckets=3
    )
    batch["signals"][:5] += trusted_shift
    shapes = {
        "inner_weights": (14, 2),
        "inner_bias": 2,
        "outer_weights": 2,
        "outer_bias": 1,
        "gram_weights": 6,
    }
    parameters = {name: rng.uniform(0.05, 0.1, shape) for name, shape in shapes.items()}
    model = quality.QualityModel(
        prior, np.zeros(14), np.ones(14), np.ones(6), **parameters
    )

    def compute_risks(model):
        trusted, unlabelled = np.split(model.layers(batch)[-1], [5])
        return prior * (1 - trusted).mean(), unlabelled.mean() - prior * trusted.mean()

    def objective(model):
        positive_risk, negative_risk = compute_risks(model)
        return positive_risk + negative_risk if negative_risk >= 0 else -negative_risk

    assert (compute_risks(model)[1] < 0) == bool(trusted_shift)
    for name, gradient in zip(
        parameters, quality.risk_gradients(model, batch, 5, balance=1)
    ):
        expected = numerical_gradient(
            lambda value: objective(replace(model, **{name: value})), parameters[name]
        )
        assert gradient == pytest.approx(expected, abs=1e-6)


def test_models_fit_on_empty_tables_return_default_predictions(spark):
    empty_df = spark.createDataFrame([], LANGUAGE_SCHEMA)
    toxicity_model = fit_toxicity(empty_df, spark.createDataFrame([], LABEL_SCHEMA))
    quality_model = fit_quality(empty_df, empty_df)
    assert score_texts(
        spark, score_toxicity, toxicity_model, ["text", None]
    ).tolist() == [0.5, 0.5]
    assert score_texts(
        spark, score_quality, quality_model, ["text", None]
    ).tolist() == [0.5, 0]
    profiles = fit_languages(empty_df)
    assert identify_languages(
        spark.createDataFrame([(1, "text")], DOCUMENT_SCHEMA), profiles
    ).first()[2:] == ("und", 0)
    for score_fn, model in (
        (score_toxicity, toxicity_model),
        (score_quality, quality_model),
        (identify_languages, profiles),
    ):
        assert score_fn(empty_df, model).collect() == []


def reference_ngram_profile(text, dimensions, size):
    """Return the weighted sum of n-gram products of bipolar letter vectors, each rotated by 8 per step from the end."""

    def encode_letter(letter):
        hashes = mix64(
            mix64(np.array([ord(letter)])) + mix64(np.arange(dimensions // 64))
        )
        return 1 - 2 * np.unpackbits(hashes.astype("<u8").view(np.uint8)).astype(int)

    normalized = "\0" * (size - 2) + "".join(
        word + "\0" for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    counts = Counter(
        normalized[i : i + size] for i in range(len(normalized) - size + 1)
    )
    profile = np.zeros(dimensions)
    for ngram, count in counts.items():
        rotated = [
            np.roll(encode_letter(letter), 8 * steps)
            for steps, letter in enumerate(reversed(ngram))
        ]
        profile += round(4 * count**0.5) * np.prod(rotated, axis=0)
    return profile


@pytest.mark.parametrize("size", [2, 3, 4])
def test_profile_is_weighted_sum_of_bound_ngrams(size):
    encoder = Encoder(256, size)
    normalized = "\0" * (size - 2) + "abab\0é\0"
    ngrams = np.unique(
        [[*map(ord, normalized[i : i + size])] for i in range(6)], axis=0
    )
    signs = 1 - 2 * np.unpackbits(encoder.bind(ngrams), axis=1).astype(int)
    profiles = encoder.bundle(
        *encoder.weigh(pa.array(["other", "1. ABab, É", None, "42"]))
    )
    assert (
        profiles[1] == reference_ngram_profile("1. ABab, É", 256, size)
    ).all() and not profiles[2:].any()
    assert np.abs(signs @ signs.T / 256 - np.eye(len(signs))).max() < 0.3


@pytest.mark.parametrize("size", [2, 3, 4])
def test_chunked_text_profile_matches_reference(monkeypatch, size):
    monkeypatch.setattr(language, "PIECE_BYTES", 16)
    monkeypatch.setattr(language, "GRAMS_IN_MEMORY", 20)
    encoder = Encoder(64, size)
    rng = random.Random(size)
    for text in (
        "".join(rng.choices("abÉ山 .1", k=900)),
        "1 " * 40 + "山川" * 90 + "2" * 90 + "z",
        "1" * 99,
    ):
        actual = sum(
            encoder.bundle(*part) for part in encoder.weigh_in_parts(pa.array([text]))
        )
        assert (actual[0] == reference_ngram_profile(text, 64, size)).all()


def test_language_ties_break_by_name_and_max_languages_is_enforced(spark):
    train_df = spark.createDataFrame(
        [(1, "same words", "zz"), (2, "same words", "aa"), (3, "other", "mm")],
        LANGUAGE_SCHEMA,
    )
    assert [
        row.lang_pred
        for row in identify_languages(train_df, fit_languages(train_df)).collect()
    ] == ["aa", "aa", "mm"]
    with pytest.raises(SizeLimitError):
        fit_languages(train_df, max_languages=2)


@pytest.fixture(scope="module")
def long_texts():
    """Return 20 MB of space-separated words and 3 MB of random ideographs with no spaces."""
    ideographs = (
        np.random.default_rng(0)
        .integers(0x4E00, 0x9FFF, 1_000_000, "<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    return [
        pa.array([text])
        for text in (random_text(random.Random(0), 100_000, 20_000) * 31, ideographs)
    ]


@pytest.mark.parametrize("name", ["toxicity", "quality", "language", "tokens"])
def test_peak_memory_is_bounded_for_long_text(long_texts, name):
    process = {
        "toxicity": lambda texts: toxicity.term_values(texts, 1 << 18),
        "quality": lambda texts: quality.text_features(texts, 1024),
        "language": LanguageProfiles(Encoder(), ("xa",), np.ones((1, 2048))).predict,
    }.get(name) or read_vocabulary().encode
    for texts in long_texts:
        tracemalloc.start()
        process(texts)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak < 120 << 20


def test_long_text_term_counts_match_unchunked_counts():
    texts = pa.array(["short", random_text(random.Random(0), 300_000, 200_000), None])
    rows, terms = toxicity.hashed_terms(texts)
    actual = toxicity.term_values(texts, 1 << 18)
    expected = Counter(zip(rows.tolist(), (terms % (1 << 18)).tolist()))
    entries = zip(
        actual.rows().tolist(), actual.columns.tolist(), actual.values.tolist()
    )
    assert list(entries) == [
        (*index, min(count, 3)) for index, count in sorted(expected.items())
    ]


def test_distinguishes_languages_by_letter_order(spark):
    rng = random.Random(3)
    syllables = {
        "xa": ["tal", "mir", "os"],
        "xb": ["lat", "rim", "so"],
        "xc": ["山", "川水"],
    }

    def generate_text(lang, n_words):
        return " ".join(
            "".join(rng.choices(syllables[lang], k=rng.randrange(1, 4)))
            for _ in range(n_words)
        )

    train_rows = [
        (n, generate_text(lang, 30), lang)
        for n, lang in enumerate(20 * list(syllables))
    ]
    train_rows += [
        (None, None, "xa"),
        (1, "123", "digits"),
        (2, "talmir", None),
        train_rows[0],
    ]
    profiles = fit_languages(
        with_conflicting_columns(spark.createDataFrame(train_rows, LANGUAGE_SCHEMA))
    )
    test_rows = [(generate_text(lang, 4), lang) for lang in 30 * list(syllables)] + [
        (None, "und"),
        ("", "und"),
        ("12 !", "und"),
    ]
    test_rows += [
        (f"{generate_text('xa', 500)} {generate_text('xb', 100_000)}", "xb"),
        ("山", "xc"),
        ("山", "xc"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(test_rows, "text STRING, lang STRING")
    )
    actual = identify_languages(docs_df, profiles).collect()
    assert profiles.languages == ("xa", "xb", "xc") and [
        row.lang_pred for row in actual
    ] == [lang for _, lang in test_rows]
    assert all(
        0 < row.score <= 1 or (row.lang, row.score) == ("und", 0) for row in actual
    )
