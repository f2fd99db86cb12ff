"""Tests for latent retrieval and benchmark contamination checks. All benchmark items are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from marketloom.llm import latent
from marketloom.llm.decontamination import Decontaminator, Item
from marketloom.llm.words import TokenizedTexts
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    VOCABULARY,
    TextGenerator,
    make_documents_df,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def hashes(text):
    return TokenizedTexts(pa.array([text])).hashes.tolist()


def test_lcs_length_matches_dynamic_programming_reference():
    rng = Random(1)
    for _ in range(200):
        item, text = (rng.choices(range(5), k=rng.randint(1, 90)) for _ in range(2))
        row = [0] * (len(text) + 1)
        for item_word in item:
            prev_row, row = row, [0]
            for position, text_word in enumerate(text):
                row.append(
                    prev_row[position] + 1
                    if item_word == text_word
                    else max(row[-1], prev_row[position + 1])
                )
        assert Item(0, item, []).common_words(text) == row[-1]


def test_distributed_basis_matches_exact_singular_values(spark):
    rng = TextGenerator(2)
    topics = [rng.words(12) for _ in range(6)]
    texts = [" ".join(rng.choices(rng.choice(topics), k=70)) for _ in range(200)]
    documents_df = make_documents_df(spark, enumerate(texts))
    idf_weights, num_passages = latent.compute_idf(documents_df, 32)
    passages, queries = (
        latent.PassageWindows(TokenizedTexts(pa.array(batch)), 32, 32)
        for batch in (texts, texts[:20])
    )
    space = latent.TermSpace.of(queries, idf_weights)
    basis = latent.compute_latent_basis(
        documents_df, space, space.vectors(queries), 1.0, width=32, rank=6, passes=2
    )
    matrix = np.vstack(
        [space.vectors(windows) @ np.eye(space.size) for windows in (passages, queries)]
    )
    assert num_passages == len(passages.owners) == 600
    assert np.linalg.norm(matrix @ basis, axis=0) == pytest.approx(
        np.linalg.svd(matrix).S[:6], rel=1e-3
    )


def test_paraphrase_recall_against_brute_force(spark):
    rng = TextGenerator(3)
    decontaminator = Decontaminator()
    items = [rng.words(rng.randint(12, 90)) for _ in range(600)]
    paraphrases = [
        rng.edited(item, len(item) * rng.randrange(5) // 10) for item in items[:60]
    ]
    texts = [
        " ".join([*rng.words(rng.randrange(60)), *words, *rng.words(rng.randrange(60))])
        for words in paraphrases
    ]
    texts += [rng.text(150) for _ in range(20)]
    expected = set()
    hashed_texts = list(map(hashes, texts))
    for item in (
        Item(item_id, item_hashes, item_hashes[-4:])
        for item_id, item_hashes in enumerate(hashes(" ".join(item)) for item in items)
    ):
        for doc_id, text in enumerate(hashed_texts):
            if decontaminator.is_leak(item.common_words(text), len(item.words), True):
                if decontaminator.is_leak(
                    item.most_common_words(text),
                    len(item.words),
                    item.is_answered_in(text),
                ):
                    expected.add((doc_id, item.item_id))
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    actual = set(
        collect_sorted_rows(
            decontaminator.leaks(
                make_documents_df(spark, enumerate(texts)), benchmark_df
            ),
            "doc_id",
            "item_id",
        )
    )
    assert (
        len(expected) >= 55
        and actual <= expected
        and len(actual) >= 0.95 * len(expected)
    )


@pytest.mark.parametrize(
    "tenths, answer", [(3, ""), (5, "heron"), (5, "the great blue heron again")]
)
def test_finds_all_paraphrases_with_rarest_words_replaced(spark, tenths, answer):
    rng = TextGenerator(7)
    decontaminator = Decontaminator()
    texts = []
    items = [rng.words(rng.randint(16, 59)) for _ in range(100)]
    for item_id, item in enumerate(items):
        rarest_positions = sorted(
            range(len(item)), key=lambda position: -VOCABULARY.index(item[position])
        )[: len(item) * tenths // 10]
        words = [
            f"new{item_id}x{position}" if position in rarest_positions else word
            for position, word in enumerate(item)
        ]
        texts.append(
            " ".join(
                [
                    rng.text(rng.randrange(60)),
                    *words,
                    answer,
                    rng.text(rng.randrange(60)),
                ]
            )
        )
    texts += [rng.text(150) for _ in range(100)]
    expected, words = set(), list(map(hashes, texts))
    for item_id, item_hashes in enumerate(hashes(" ".join(item)) for item in items):
        item = Item(item_id, item_hashes, hashes(answer) or item_hashes[-4:])
        for doc_id, text in enumerate(words):
            if decontaminator.is_leak(item.common_words(text), len(item_hashes), True):
                if decontaminator.is_leak(
                    item.most_common_words(text),
                    len(item_hashes),
                    item.is_answered_in(text),
                ):
                    expected.add((doc_id, item_id))
    benchmark_df = make_df(
        spark,
        f"{BENCHMARK_SCHEMA}, answer string",
        [(i, " ".join(item_words), answer) for i, item_words in enumerate(items)],
    )
    actual = set(
        collect_sorted_rows(
            decontaminator.leaks(
                make_documents_df(spark, enumerate(texts)), benchmark_df
            ),
            "doc_id",
            "item_id",
        )
    )
    assert len(actual) == len(expected) >= 100 and actual == expected


def test_finds_best_matching_window_at_any_offset():
    rng = Random(2)
    for _ in range(100):
        item, text = Item(0, rng.choices(range(9), k=40), []), rng.choices(
            range(9), k=rng.randint(1, 150)
        )
        windows = (text[start : start + 60] for start in range(len(text)))
        assert item.most_common_words(text) == max(map(item.common_words, windows))


def test_low_overlap_paraphrase_is_a_leak_only_with_answer(spark):
    words = [f"w{i}" for i in range(40)]
    paraphrase = " ".join(
        word if i % 5 < 3 else "other" for i, word in enumerate(words)
    )
    texts = [
        f"{paraphrase}. It is the Blue Heron!",
        f"{paraphrase}. It is a heron.",
        " ".join([*reversed(words), "blue heron"]),
    ]
    benchmark_df = make_df(
        spark,
        f"{BENCHMARK_SCHEMA}, answer string",
        [(1, " ".join(words), "blue heron")],
    )
    leaks_df = Decontaminator().leaks(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "overlap", "has_answer") == [
        (0, 0.6, True)
    ]


def test_verbatim_excerpt_of_long_item_is_a_leak(spark):
    rng = TextGenerator(6)
    item = rng.words(400)
    lengths = (12, 13, 20, 40)
    texts = [
        f"{rng.text(50)} x {' '.join(item[200 : 200 + length])} y {rng.text(50)}"
        for length in lengths
    ]
    leaks_df = Decontaminator().leaks(
        make_documents_df(spark, enumerate(texts)),
        make_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(item))]),
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_full_match_of_short_item_with_answer_is_a_leak(spark):
    items = [
        (1, "Who built Zorvath?", "Queen Milde"),
        (2, "the moon of Tarn is Velu", None),
        (3, "?", "Queen Milde"),
    ]
    texts = [
        "Who built Zorvath? Queen Milde.",
        "Who built Zorvath?",
        "Queen Milde built Zorvath",
    ]
    texts += ["The moon of Tarn is Velu.", "A moon of Tarn is Velu."]
    documents_df = make_documents_df(
        spark,
        enumerate(
            f"{TextGenerator(8).text(90)} {text} {TextGenerator(9).text(90)}"
            for text in texts
        ),
    )
    leaks_df = Decontaminator().leaks(
        documents_df, make_df(spark, f"{BENCHMARK_SCHEMA}, answer string", items)
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [(0, 1), (3, 2)]


def test_handles_edge_cases_in_both_inputs_with_multiple_benchmark_blocks(
    spark, either_size
):
    rng = TextGenerator(4)
    short_item = rng.text(20)
    long_item = rng.text(200)
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "tied text"),
        (5, short_item),
        (6, short_item),
        (7, long_item),
        (None, long_item),
    ]
    contaminated_rows = [
        (20, f"{LONG_TEXT} {short_item.upper()}"),
        (21, long_item),
        (21, long_item),
    ]
    documents_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *contaminated_rows]
    ).coalesce(2)
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
    report_df = Decontaminator(block_bytes=1000).report(documents_df, benchmark_df)
    expected = [(doc_id, False, 0, 0.0) for doc_id, _ in EDGE_CASE_ROWS] + [
        (doc_id, True, 2, 1.0) for doc_id, _ in contaminated_rows
    ]
    assert_same_rows(collect_sorted_rows(report_df), expected)
    clean_df = Decontaminator().drop_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert_same_rows(collect_sorted_rows(clean_df, "doc_id", "text"), EDGE_CASE_ROWS)


def test_empty_inputs_have_no_leaks(spark):
    rows = [(1, TextGenerator(5).text(30))]
    assert (
        collect_sorted_rows(
            Decontaminator().report(
                make_documents_df(spark, []), make_df(spark, BENCHMARK_SCHEMA, rows)
            )
        )
        == []
    )
    assert collect_sorted_rows(
        Decontaminator().report(
            make_documents_df(spark, rows), make_df(spark, BENCHMARK_SCHEMA, [])
        )
    ) == [(1, False, 0, 0.0)]
