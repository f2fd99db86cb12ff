"""Tests for the weakly supervised toxicity classifier. All abusive text is synthetic test data."""

from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from marketloom.llm.toxicity import ToxicityModel
from marketloom.llm.toxicity.label_model import LabelModel
from marketloom.llm.toxicity.terms import (
    TermIndex,
    find_discriminative_terms,
    downweight_near_duplicates,
)
from marketloom.llm.toxicity.voters import DEFAULT_LABELERS, apply_labelers
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    TextGenerator,
    make_documents_df,
)
from tests.support import make_df, collect_sorted_rows


def corpus(insults):
    """Generate texts keyed by document ID, adding three of the insults to every fifth text."""
    generator, texts = TextGenerator(1), {}
    for doc_id in range(100, 600):
        words = generator.words(generator.randint(30, 200)) + generator.sample(
            insults, 3
        ) * (doc_id % 5 == 0)
        texts[doc_id] = " ".join(generator.sample(words, len(words)))
    return texts


def collect_scores(model, documents_df):
    return collect_sorted_rows(
        documents_df.select("doc_id", model.score().alias("score"))
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("What IDIOTS, pure trash.", {"belittling", "contempt", "varied_abuse"}),
        ("shut up or I will hurt you", {"dismissal", "threat"}),
        ("you are such a useless sh!t", {"name_calling", "masked_profanity"}),
        ("Thanks for the dumbbell", {"courtesy"}),
        ("", set()),
    ],
)
def test_expected_labelers_fire(text, expected):
    (votes,) = apply_labelers(
        DEFAULT_LABELERS, pa.array([text]), TermIndex(pa.array([text]))
    )
    assert {
        labeler.name for labeler, fired in zip(DEFAULT_LABELERS, votes) if fired
    } == expected


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    num_samples = 100_000
    is_toxic = rng.random(num_samples) < 0.2
    vote_rates = np.where(
        is_toxic[:, None], [0.7, 0.6, 0.6, 0.5, 0.3, 0], [0.02, 0.05, 0.02, 0.1, 0.2, 0]
    )
    label_matrix = rng.random((num_samples, 6)) < vote_rates
    label_matrix[:, 5] = label_matrix[:, 4] ^ (rng.random(num_samples) < 0.02)
    patterns, counts = np.unique(label_matrix, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts.astype(float), np.full(len(counts), np.nan), np.ones(6, bool)
    )
    assert model.toxic_share == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [is_toxic[votes].mean() for votes in label_matrix.T], abs=0.03
    )
    assert (
        model.parents.tolist() == [-1, -1, -1, -1, -1, 4]
        and model.correlations[4, 5] > 0.9
    )
    baseline_posterior, correlated_posterior = model.posteriors(
        np.array([[0, 0, 0, 1, 1, 0], [0, 0, 0, 1, 1, 1]], bool)
    )
    assert correlated_posterior == pytest.approx(baseline_posterior, abs=0.05)


def test_default_model_detects_toxicity_without_labels_and_scores_edge_case_rows(spark):
    texts = corpus(["idiot", "moron", "stupid", "loser", "scum", "worthless"])
    documents_df = make_documents_df(
        spark,
        [*texts.items(), *EDGE_CASE_ROWS, (50, f"{LONG_TEXT} you worthless idiot")],
    )
    scored_rows = collect_scores(ToxicityModel.fit(documents_df), documents_df)
    assert len(scored_rows) == documents_df.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert {doc_id for doc_id, score in scored_rows if score >= 0.3} == {
        50,
        *range(100, 600, 5),
    }
    assert (
        dict(scored_rows)[1] == dict(scored_rows)[2]
        and dict(scored_rows)[7] == dict(scored_rows)[8]
    )


def test_toxic_terms_learned_from_labels_generalize_to_unlabeled_texts(spark):
    texts = corpus([f"grub{suffix}" for suffix in SYLLABLES]) | {
        50: f"{LONG_TEXT} grubba, grubde and grubza"
    }
    documents_df = make_documents_df(spark, texts.items())
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(100, 300)),
        (300, None),
        (None, 1),
    ]
    model = ToxicityModel.fit(
        documents_df, make_df(spark, "doc_id long, label int", labels), max_examples=300
    )
    assert {
        doc_id for doc_id, score in collect_scores(model, documents_df) if score >= 0.3
    } == {50, *range(100, 600, 5)}


def test_learns_large_vocabulary_of_unrelated_insults(spark):
    generator = TextGenerator(3)
    insults = ["".join(generator.choices(ascii_lowercase, k=9)) for _ in range(200)]
    train_texts = [
        " ".join(generator.words(30) + generator.sample(insults, 4) * (doc_id % 5 == 0))
        for doc_id in range(4000)
    ]
    labels_df = make_df(
        spark,
        "doc_id long, label int",
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(len(train_texts))],
    )
    model = ToxicityModel.fit(
        make_documents_df(spark, enumerate(train_texts)), labels_df
    )
    test_texts = [
        " ".join(generator.words(30) + generator.sample(insults, 3) * (doc_id < 100))
        for doc_id in range(200)
    ]
    flagged_ids = [
        doc_id
        for doc_id, score in collect_scores(
            model, make_documents_df(spark, enumerate(test_texts))
        )
        if score >= 0.3
    ]
    assert flagged_ids == list(range(100)) and set(insults) <= set(
        model.features.vocabulary
    )


def test_downweighting_near_duplicates_prevents_spurious_toxic_terms(spark):
    generator = TextGenerator(2)
    duplicated_words = generator.words(200)
    rows = [
        (" ".join(generator.edited(duplicated_words, 1)), 1.0) for _ in range(50)
    ] + [(generator.text(200), 0.0) for _ in range(100)]
    sample_df = make_df(
        spark,
        "doc_id long, text string, target double",
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )
    weighted_df = downweight_near_duplicates(sample_df)
    assert (
        sum(
            weight
            for target, weight in collect_sorted_rows(weighted_df, "target", "weight")
            if target
        )
        < 1.5
    )
    assert not set(duplicated_words) & {
        term for term, _ in find_discriminative_terms(weighted_df, 0.5)
    }


def test_model_fit_on_empty_input_returns_neutral_score(spark):
    model = ToxicityModel.fit(make_documents_df(spark, []))
    assert collect_scores(model, make_documents_df(spark, [])) == []
    assert collect_scores(model, make_documents_df(spark, [(1, "hello")])) == [
        (1, pytest.approx(0.5))
    ]
