"""Tests that sorted projection passes find the same near-duplicate pairs as a brute-force comparison."""

import math
from functools import partial

import numpy as np
import pytest

from marketloom.llm.embedding_dedup import near_duplicates, estimate_num_passes
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<float>", rows)
    )


def rotate_vector(rng, vector, cosine):
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def brute_force_dedup(vectors):
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = normalized @ normalized.T >= 0.9
    component_ids = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (
            vec_id,
            int(adjacency[vec_id].sum()) - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in range(len(normalized))
    ]


def test_matches_brute_force_for_clusters_larger_than_window(spark, either_size):
    rng = np.random.default_rng(1)
    tight_centre, loose_centre, duplicate, *chain = rng.normal(size=(4, 24))
    for _ in range(30):
        chain.append(rotate_vector(rng, chain[-1], 0.97))
    vectors = [
        *rng.normal(size=(100, 24)),
        *chain,
        *[duplicate] * 40,
        *[rotate_vector(rng, duplicate, 0.93)] * 3,
    ]
    vectors += [rotate_vector(rng, tight_centre, 0.999) for _ in range(150)]
    vectors += [
        rotate_vector(rng, loose_centre, rng.uniform(0.93, 0.99)) for _ in range(80)
    ]
    vectors = rng.permutation(np.array(vectors, np.float32))
    result_df = near_duplicates(
        make_embeddings_df(spark, enumerate(vectors.tolist())), window=16, tile_size=25
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(vectors)


def test_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(3000, 64))
    neighbours = [
        rotate_vector(rng, vector, (0.9001, 0.8999)[i % 2])
        for i, vector in enumerate(originals[:1000])
    ]
    vectors = np.array([*originals, *neighbours], np.float32)
    actual = collect_sorted_rows(
        near_duplicates(
            make_embeddings_df(spark, enumerate(vectors.tolist())), window=64
        )
    )
    match_counts, expected_counts = (
        np.array([row[1] for row in rows])
        for rows in (actual, brute_force_dedup(vectors))
    )
    assert (
        expected_counts.sum() == 1000
        and (match_counts <= expected_counts).all()
        and match_counts.sum() >= 970
    )


def test_recall_with_a_third_of_vectors_in_dense_cluster(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=64)
    cluster = [rotate_vector(rng, centre, math.sqrt(0.75)) for _ in range(1500)]
    neighbours = [rotate_vector(rng, vector, 0.905) for vector in cluster[:500]]
    vectors = np.array(
        [*cluster, *neighbours, *rng.normal(size=(4000, 64))], np.float32
    )
    actual = collect_sorted_rows(
        near_duplicates(
            make_embeddings_df(spark, enumerate(vectors.tolist())),
            window=16,
            tile_size=200,
        )
    )
    match_counts, expected_counts = (
        np.array([row[1] for row in rows])
        for rows in (actual, brute_force_dedup(vectors))
    )
    assert expected_counts.sum() >= 1000 and (match_counts <= expected_counts).all()
    assert match_counts.sum() >= 0.99 * expected_counts.sum()


def test_border_points_merge_into_cluster_larger_than_window(spark, either_size):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=64)
    cluster = [rotate_vector(rng, centre, 0.99) for _ in range(3000)]
    vectors = np.array(
        [*cluster, *(rotate_vector(rng, vector, 0.902) for vector in cluster[:40])],
        np.float32,
    )
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    actual = collect_sorted_rows(
        near_duplicates(embeddings_df, window=32, recall=0.999, tile_size=500)
    )
    assert sum(row[3] for row in actual) == 1 and actual == brute_force_dedup(vectors)


def test_range_partitioning_preserves_all_pairs(spark, request):
    rng = np.random.default_rng(3)
    originals = rng.normal(size=(300, 32))
    vectors = np.array(
        [*originals, *(rotate_vector(rng, vector, 0.92) for vector in originals)],
        np.float32,
    )
    run_single_pass = partial(
        near_duplicates,
        make_embeddings_df(spark, enumerate(vectors.tolist())),
        window=30,
        recall=0.1,
    )
    baseline = collect_sorted_rows(run_single_pass())
    request.getfixturevalue("as_if_large")
    assert (
        100 < sum(row[1] for row in baseline) < 500
        and collect_sorted_rows(run_single_pass()) == baseline
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, math.inf],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (11, [3e38, 0.0]),
        (12, [1.0, 0.0, 0.0]),
        (13, [0.0, 1.0]),
        (13, [0.0, 1.0]),
    ]
    null_id_rows = [(None, [1e-40, 0.0]), (None, None)]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 12)
    ] + [(13, 1, 13, True)] * 2
    expected += [
        (10, 2, 10, True),
        (11, 2, 10, False),
        (None, 2, 10, False),
        (None, 0, None, False),
    ]
    assert_same_rows(
        collect_sorted_rows(
            near_duplicates(
                make_embeddings_df(
                    spark, [*enumerate(invalid_vectors), *valid_rows, *null_id_rows]
                )
            )
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(near_duplicates(make_embeddings_df(spark, []))) == []


def test_num_passes_increases_with_vector_count():
    assert (
        estimate_num_passes(10**3, 256, 0.9, 0.99)
        < estimate_num_passes(10**6, 256, 0.9, 0.99)
        < 50
    )


def test_rejects_non_positive_cosine_threshold(spark):
    with pytest.raises(ValueError):
        near_duplicates(make_embeddings_df(spark, []), threshold=0)
