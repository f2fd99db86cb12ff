"""Tests for the array, tokenization and training utilities shared by the operators."""

import numpy as np
import pyarrow as pa
import pytest

from marketloom.llm.arrays import Sparse, balanced_slices, sigmoid
from marketloom.llm.batches import sum_over_partitions, select_texts
from marketloom.llm.training import Logistic, bounded_sample, clean_labels
from marketloom.llm.words import TokenizedTexts
from tests.support import make_df, collect_sorted_rows


def test_tokenization_ignores_case_and_punctuation_and_preserves_offsets():
    tokenized = TokenizedTexts(pa.array(["Été, ÉTÉ! don't", "", "東京x 4.0 été"]))
    tokens = tokenized.spelled(np.arange(len(tokenized.starts)))
    assert tokens == ["été", "été", "don", "t", "東", "京", "x", "4", "0", "été"]
    assert tokenized.counts.tolist() == [4, 0, 6]
    assert (tokenized.starts - tokenized.text_bounds[tokenized.owners]).tolist() == [
        0,
        5,
        10,
        14,
        0,
        1,
        2,
        4,
        6,
        8,
    ]
    assert (
        len(set(tokenized.hashes))
        == len(set(tokens))
        == len(set(zip(tokens, tokenized.hashes)))
    )
    assert TokenizedTexts(pa.array(["été"])).hashes[0] == tokenized.hashes[0]


def test_shingles_do_not_cross_text_boundaries():
    start_indices, hashes = TokenizedTexts(pa.array(["a b c", "a", "b a b"])).shingles(
        2
    )
    assert start_indices.tolist() == [0, 1, 4, 5]
    assert hashes[0] == hashes[3] and len(set(hashes)) == 3


def test_slices_are_balanced_by_size():
    slices = balanced_slices(np.array([1, 1, 1, 9, 2, 2, 2]), 4)
    assert [(part.start, part.stop) for part in slices] == [(0, 4), (4, 6), (6, 7)]


def test_sparse_matmul_matches_dense():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(30, 20)) * (rng.random((30, 20)) < 0.1)
    rhs = rng.normal(size=(20, 4))
    sparse = Sparse(*dense.nonzero(), dense[dense.nonzero()], dense.shape)
    assert np.allclose(sparse @ rhs, dense @ rhs) and np.allclose(
        sparse @ rhs[:, 0], dense @ rhs[:, 0]
    )


def test_logistic_regression_recovers_weights_from_soft_labels():
    dense = np.random.default_rng(1).normal(size=(200, 3))
    features = Sparse(*dense.nonzero(), dense.ravel(), dense.shape)
    model = Logistic.fit(
        features, sigmoid(dense @ [2, -1, 0] + 0.5), np.ones(200), penalty=1e-6
    )
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0, 0.5], abs=0.01)


def test_arrays_are_summed_across_partitions(spark):
    def compute_histogram(batches):
        return sum(
            (np.bincount(batch["id"], minlength=30_000) for batch in batches),
            np.zeros(30_000),
        )

    total = sum_over_partitions(
        spark.range(9_000, 30_000, numPartitions=5), compute_histogram, (3, 10_000)
    )
    assert total.ravel().tolist() == [0] * 9_000 + [1] * 21_000


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_sorted_rows(
            bounded_sample(spark.range(5000, numPartitions=num_partitions), 40)
        )
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 40


def test_labels_are_resolved_by_majority_vote(spark):
    labels = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
    ]
    assert collect_sorted_rows(
        clean_labels(make_df(spark, "doc_id long, label int", labels))
    ) == [(1, 1), (5, 0)]


def test_invalid_utf8_is_replaced(spark):
    # The 0xff byte is intentionally invalid UTF-8.
    assert collect_sorted_rows(
        select_texts(spark.sql("SELECT 1 AS doc_id, string(x'61ff') AS text"))
    ) == [(1, "a�")]
