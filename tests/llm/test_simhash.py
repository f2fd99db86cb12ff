"""Tests for SimHash deduplication against a brute-force pairwise reference."""

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64

from marketloom.llm import simhash
from tests.llm.support import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    reference_connected_components,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def distance(left, right):
    return ((left ^ right) % (1 << 64)).bit_count()


def test_duplicate_groups_match_brute_force(spark, either_size):
    generator = TextGenerator(1)
    originals = [generator.words(400) for _ in range(12)]
    texts = [
        " ".join(generator.edited(words, num_edits))
        for words in originals
        for num_edits in (0, 0, 1, 1, 2, 3, 5, 40)
    ]
    texts += ["One", "one  TWO", "É\x0bé\x1cx\xa0y z"]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    component_ids = reference_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if distance(*map(fingerprints.get, pair)) <= 3
        ),
    )
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))
    result_df = simhash.find_near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(result_df) == [
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in fingerprints
    ]


@pytest.mark.parametrize(("max_distance", "key_blocks"), [(0, 1), (2, 1), (3, 3)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, max_distance, key_blocks
):
    rng = Random(2)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 17)]
    fingerprints = {
        to_signed_int64(
            base_fingerprint
            ^ sum(1 << bit for bit in variable_bits if rng.random() < 0.4)
        )
        for _ in range(300)
    }
    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    fingerprints_df = make_df(spark, "fingerprint long", zip(fingerprints))
    edges = collect_sorted_rows(
        simhash.find_near_duplicate_edges(
            fingerprints_df, max_distance, key_blocks, bucket_limit=8
        )
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, reference_edges)


def test_edge_case_rows_are_assigned_expected_groups(spark):
    group_ids = [1, 1, 1, 4, 5, 6, 7, 7, 9, 9, None, 1]
    expected = [
        (doc_id, plain_fingerprint(text), group_id)
        for (doc_id, text), group_id in zip(EDGE_CASE_ROWS, group_ids)
    ]
    assert_same_rows(
        collect_sorted_rows(
            simhash.find_near_duplicates(make_documents_df(spark, EDGE_CASE_ROWS))
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, either_size
):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == list(
        zip([1, 4, 5, 6, 7, 9, None, None])
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_rows(simhash.find_near_duplicates(make_documents_df(spark, [])))
        == []
    )
