"""Tests for the quadratic discriminant analysis (QDA) quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from marketloom.llm.quality import QualityModel, compute_document_statistics
from tests.llm.support import EDGE_CASE_ROWS, TextGenerator, make_documents_df
from tests.support import make_df, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, label int"


def test_scores_match_gaussian_posterior():
    rng = np.random.default_rng(1)
    labels = np.arange(300) < 200
    features = (
        rng.normal(size=(300, 3))
        @ rng.normal(size=(3, 3))
        * np.where(labels, 1, 3)[:, None]
    )
    priors = {False: 101 / 302, True: 201 / 302}
    class_covariances = {
        label: np.cov(features[labels == label].T, bias=True) for label in priors
    }

    def compute_joint_density(label):
        pooled_covariance = sum(
            priors[class_label] * class_covariances[class_label]
            for class_label in priors
        )
        covariance = 0.9 * (
            0.8 * class_covariances[label] + 0.2 * pooled_covariance
        ) + 0.1 * np.diag(features.var(0))
        centred = features - features[labels == label].mean(0)
        squared_distances = (centred @ np.linalg.inv(covariance) * centred).sum(1)
        return (
            priors[label]
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    scores = QualityModel.of(features, labels, pooling=0.2, ridge=0.1).probabilities(
        features
    )
    assert scores == pytest.approx(
        compute_joint_density(True)
        / (compute_joint_density(True) + compute_joint_density(False))
    )


def test_statistics_cover_full_text_and_are_independent_of_batching():
    long_text = TextGenerator(1).text(5000)
    texts = ["", long_text, long_text + " buy" * 500, "buy buy"]
    batch_stats = compute_document_statistics(pa.array(texts))
    assert np.isfinite(batch_stats).all() and (batch_stats[1] != batch_stats[2]).any()
    assert batch_stats.tolist() == [
        compute_document_statistics(pa.array([text]))[0].tolist() for text in texts
    ]


def test_classifies_held_out_documents_and_scores_edge_case_rows(spark):
    generator = TextGenerator(2)
    # Simulate low-quality text: all caps, navigation menus and a single repeated word.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: f"{text[:2]} " * len(text),
    ]
    texts = {
        doc_id: generator.text(generator.randint(40, 400)) for doc_id in range(100, 500)
    }
    texts |= {
        doc_id: generator.choice(corruptions)(text)
        for doc_id, text in texts.items()
        if doc_id % 4 == 0
    }
    labels = [
        *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(100, 400)),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    documents_df = make_documents_df(spark, [*texts.items(), *EDGE_CASE_ROWS])
    scored_rows = collect_sorted_rows(
        documents_df.select(
            "doc_id",
            QualityModel.fit(documents_df, make_df(spark, LABEL_SCHEMA, labels))
            .score()
            .alias("p"),
        )
    )
    scores = dict(scored_rows)
    assert all((scores[doc_id] > 0.5) == (doc_id % 4 > 0) for doc_id in range(400, 500))
    assert len(scored_rows) == documents_df.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[1] == scores[2] and scores[7] == scores[8]


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(7, 1), (9, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    scores = collect_sorted_rows(
        documents_df.select(
            QualityModel.fit(documents_df, make_df(spark, LABEL_SCHEMA, labels))
            .score()
            .alias("p")
        )
    )
    assert [score for (score,) in scores] == pytest.approx(
        [expected] * len(EDGE_CASE_ROWS)
    )


def test_empty_input_returns_no_scores(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        empty_df.select(
            QualityModel.fit(empty_df, make_df(spark, LABEL_SCHEMA, [(1, 1)])).score()
        ).collect()
        == []
    )
