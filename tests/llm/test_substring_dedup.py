"""Tests for match chaining, sequence alignment and duplicate passage detection."""

from random import Random

import numpy as np

from marketloom.llm import chaining
from marketloom.llm.chaining import EDIT_COST, GAP_COST, DiagonalRun
from marketloom.llm.substring_dedup import DuplicatePassageFinder, remove_passages
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    TextGenerator,
    make_documents_df,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_fenwick_sweep_chain_scores_match_brute_force():
    rng = Random(1)
    for _ in range(200):
        runs = sorted(
            DiagonalRun(rng.randrange(200), rng.randrange(200), rng.randint(1, 20))
            for _ in range(25)
        )
        expected = []
        for run in runs:
            gaps = [
                (run.start - start - length, run.source - source_start - length)
                for start, source_start, length in runs
            ]
            gains = [
                score - GAP_COST * sum(gap)
                for score, gap in zip(expected, gaps)
                if min(gap) >= 0
            ]
            expected.append(run.length + 4 + max([0, *gains]))
        assert chaining.find_best_predecessors(runs, 5)[0] == expected


def test_out_of_order_match_is_excluded_from_chain():
    runs = [DiagonalRun(0, 100, 20), DiagonalRun(25, 3, 1), DiagonalRun(30, 132, 20)]
    assert list(chaining.find_chains(runs, 5, 64)) == [[runs[0], runs[2]], [runs[1]]]


def test_alignment_fills_gaps_and_extends_both_ends():
    source_words = np.arange(60)
    words = np.array(
        [
            900,
            901,
            *range(2, 8),
            902,
            *range(9, 28),
            903,
            904,
            *range(28, 31),
            *range(32, 58),
            905,
        ]
    )
    pairs = chaining.align(
        words, source_words, [DiagonalRun(15, 15, 1), DiagonalRun(41, 40, 1)], 5
    )
    assert (
        words[pairs[:, 0]].tolist()
        == source_words[pairs[:, 1]].tolist()
        == words[words < 900].tolist()
    )


def test_gap_alignment_score_matches_needleman_wunsch():
    rng = Random(2)
    for _ in range(300):
        gap_words, source_gap_words = (
            rng.choices(range(4), k=rng.randint(2, 30)) for _ in range(2)
        )
        row = [-EDIT_COST * j for j in range(len(source_gap_words) + 1)]
        for word in gap_words:
            prev_row, row = row, [row[0] - EDIT_COST]
            for j, source_word in enumerate(source_gap_words):
                diagonal_score = prev_row[j] + (
                    1 if word == source_word else -EDIT_COST
                )
                row.append(
                    max(
                        diagonal_score, prev_row[j + 1] - EDIT_COST, row[-1] - EDIT_COST
                    )
                )
        words, source_words = (
            np.array([*range(10, 15), *gap, *range(20, 25)])
            for gap in (gap_words, source_gap_words)
        )
        pairs = chaining.align(
            words,
            source_words,
            [
                DiagonalRun(0, 0, 1),
                DiagonalRun(5 + len(gap_words), 5 + len(source_gap_words), 1),
            ],
            5,
        )
        assert (words[pairs[:, 0]] == source_words[pairs[:, 1]]).all()
        assert (
            len(pairs) - 10 - EDIT_COST * (np.diff(pairs, axis=0).max(1) - 1).sum()
            == row[-1]
        )


def test_segments_must_meet_length_and_similarity_thresholds():
    positions = [*range(60), *range(100, 130), *range(200, 290, 2), *range(400, 450)]
    segments = chaining.find_similar_segments(
        np.column_stack([positions, positions]), 50, 0.8
    )
    actual = sorted(
        (positions[first], positions[last], similarity)
        for first, last, similarity in segments
    )
    assert actual == [(0, 59, 1), (400, 449, 1)]


def test_finds_and_removes_exact_duplicates_at_word_boundaries(spark, either_size):
    generator = TextGenerator(2)
    passages = {length: generator.text(length) for length in (49, 50, 51, 300)}
    parts_by_doc = {}
    for doc_id in range(120):
        passage = generator.choice([*passages.values(), ""])
        parts_by_doc[doc_id] = (
            f"🙂 {generator.text(generator.randrange(200))}{f' x{doc_id}' * 6} ",
            passage,
            f" y{doc_id}" * 6,
        )
    first_doc_by_passage = {}
    expected_matches = []
    expected_documents = []
    for doc_id, (prefix, passage, suffix) in parts_by_doc.items():
        source_id, length = first_doc_by_passage.setdefault(passage, doc_id), len(
            passage.split()
        )
        if is_duplicate := source_id != doc_id and length >= 50:
            starts = len(prefix), len(parts_by_doc[source_id][0])
            expected_matches.append(
                (
                    doc_id,
                    source_id,
                    *(
                        start + offset
                        for start in starts
                        for offset in (0, len(passage))
                    ),
                    length,
                    1.0,
                )
            )
        expected_documents.append(
            (doc_id, prefix + passage * (not is_duplicate) + suffix)
        )
    documents_df = make_documents_df(
        spark, ((doc_id, "".join(parts)) for doc_id, parts in parts_by_doc.items())
    )
    matches_df = DuplicatePassageFinder().find(documents_df)
    assert collect_sorted_rows(matches_df) == expected_matches
    assert (
        collect_sorted_rows(remove_passages(documents_df, matches_df), "doc_id", "text")
        == expected_documents
    )


def test_finds_near_duplicate_passages(spark):
    generator, rows = TextGenerator(3), []
    for i in range(100):
        passage = generator.words(120)
        for doc_id, words in ((i, passage), (1000 + i, generator.edited(passage, 10))):
            rows.append(
                (
                    doc_id,
                    f"{generator.text(80)} {', '.join(words).title() if doc_id % 2 else ' '.join(words)}",
                )
            )
    matches = collect_sorted_rows(
        DuplicatePassageFinder().find(make_documents_df(spark, rows)),
        "doc_id",
        "source_doc_id",
        "n_words",
        "similarity",
    )
    assert all(
        doc_id == source_id + 1000 and 0.8 <= similarity < 1
        for doc_id, source_id, _, similarity in matches
    )
    assert len({doc_id for doc_id, _, n_words, _ in matches if n_words >= 110}) >= 97


def test_handles_repetitive_text_and_passage_repeated_within_document(spark):
    generator = TextGenerator(4)
    passage = generator.text(70)
    texts = [
        "ba " * 30,
        "ba " * 46,
        "ba " * 400,
        "ba " * 400,
        passage,
        f"{passage} {generator.text(200)} {passage}",
    ]
    matches_df = DuplicatePassageFinder().find(
        make_documents_df(spark, enumerate(texts))
    )
    assert collect_sorted_rows(matches_df, "doc_id", "source_doc_id", "n_words") == [
        (3, 2, 400),
        (5, 4, 70),
        (5, 4, 70),
    ]


def test_finds_duplicate_when_earlier_documents_contain_short_fragments(spark):
    words = TextGenerator(5).words(60)
    fragments = [" ".join(words[start : start + 15]) for start in range(46)]
    matches_df = DuplicatePassageFinder().find(
        make_documents_df(
            spark, enumerate([*fragments, " ".join(words), " ".join(words)])
        )
    )
    assert collect_sorted_rows(matches_df, "doc_id", "source_doc_id", "n_words") == [
        (47, 46, 60)
    ]


def test_finds_duplicate_when_earlier_excerpts_are_just_below_min_length(
    spark, either_size
):
    words = TextGenerator(6).words(55)
    excerpts = [
        f"before{start} {' '.join(words[start : start + 49])} after{start}"
        for start in range(7)
    ]
    passage = " ".join(words)
    rows = [
        *enumerate([*excerpts, passage]),
        (8, f"🙂 x {passage} y"),
        (8, f"🙂 x {passage} y"),
        (9, passage),
    ]
    matches_df = DuplicatePassageFinder().find(make_documents_df(spark, rows))
    n_chars = len(passage)
    assert collect_sorted_rows(matches_df) == [
        (8, 7, 4, 4 + n_chars, 0, n_chars, 55, 1.0),
        (9, 7, 0, n_chars, 0, n_chars, 55, 1.0),
    ]


def test_finds_all_documents_with_exact_duplicate_passages(spark):
    generator = TextGenerator(7)
    lines = [
        *(generator.words(generator.randint(20, 45)) for _ in range(40)),
        *([word] * 17 for word in ("ba", "de", "fi")),
    ]
    repetitive_texts = [
        [
            word
            for word in generator.sample(SYLLABLES, 2)
            for _ in range(generator.randint(15, 52))
        ]
        for _ in range(300)
    ]
    texts = [
        *(sum(generator.choices(lines, k=3), []) for _ in range(300)),
        *repetitive_texts,
    ]
    first_doc_by_ngram, expected_ids = {}, set()
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + 50]), doc_id)
                != doc_id
            ):
                expected_ids.add(doc_id)
    texts = list(map(" ".join, texts))
    matches = collect_sorted_rows(
        DuplicatePassageFinder(min_similarity=1.0).find(
            make_documents_df(spark, enumerate(texts))
        )
    )
    assert (
        len(expected_ids) > 100 and {doc_id for doc_id, *_ in matches} == expected_ids
    )
    for doc_id, source_id, start, end, source_start, source_end, n_words, _ in matches:
        assert (
            source_id < doc_id
            and texts[doc_id][start:end] == texts[source_id][source_start:source_end]
        )
        assert len(texts[doc_id][start:end].split()) == n_words >= 50


def test_only_duplicated_long_text_is_removed_from_edge_case_rows(spark):
    duplicate_rows = [(20, LONG_TEXT), (20, LONG_TEXT), (None, LONG_TEXT)]
    documents_df = make_documents_df(spark, [*EDGE_CASE_ROWS, *duplicate_rows])
    matches_df = DuplicatePassageFinder().find(documents_df)
    assert collect_sorted_rows(matches_df) == [
        (20, 4, 0, len(LONG_TEXT), 0, len(LONG_TEXT), 60_000, 1.0)
    ]
    deduplicated_df = remove_passages(documents_df, matches_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        collect_sorted_rows(deduplicated_df, "doc_id", "text"),
        [*EDGE_CASE_ROWS, (20, ""), (20, ""), (None, LONG_TEXT)],
    )


def test_empty_input_returns_no_passages(spark):
    assert (
        collect_sorted_rows(DuplicatePassageFinder().find(make_documents_df(spark, [])))
        == []
    )
