"""Tests that sequence packing follows the sum-of-squares heuristic, limits padding and preserves all tokens."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from marketloom.llm import packing
from marketloom.llm.packing import FillLevelIndex, Piece, fill_windows
from marketloom.llm.tokenizing import TOKEN_DTYPE, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, TextGenerator, make_documents_df
from tests.llm.test_tokens import whole_text_encoder
from tests.support import make_df, collect_sorted_rows

VOCABULARY, END = "byte_bpe_50k.json", 1


def make_piece(doc_id, length):
    return Piece(
        doc_id, 0, length, length, np.arange(length, dtype=TOKEN_DTYPE).tobytes()
    )


def test_best_level_minimizes_sum_of_squares():
    rng, window_size = Random(1), 24
    index, level_counts = FillLevelIndex(window_size), Counter()

    def simulate_placement(level, length):
        updated_counts = level_counts - Counter([level]) + Counter([level + length])
        return Counter(
            {
                fill_level: count
                for fill_level, count in updated_counts.items()
                if fill_level < window_size
            }
        )

    for length in (rng.randint(1, window_size) for _ in range(2000)):
        candidates = [
            level for level in (0, *level_counts) if level + length <= window_size
        ]
        best_level = min(
            candidates,
            key=lambda level: (
                sum(count**2 for count in simulate_placement(level, length).values()),
                -level,
            ),
        )
        assert index.best_level(length) == best_level
        index.place(make_piece(0, length))
        level_counts = simulate_placement(best_level, length)


@pytest.mark.parametrize(
    "lengths", [range(1, 700), [130]], ids=["mixed", "no_two_fit_together"]
)
@pytest.mark.parametrize("max_open", [50, 10_000])
def test_windows_are_nearly_full_and_contain_each_token_once(lengths, max_open):
    doc_lengths = Random(2).choices(lengths, k=1500)
    windows = list(
        fill_windows(
            (make_piece(*pair) for pair in enumerate(doc_lengths)), 256, 0.02, max_open
        )
    )
    fill_levels = [sum(piece.length for piece in window) for window in windows]
    tokens_by_doc = defaultdict(list)
    for piece in sorted(piece for window in windows for piece in window):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, TOKEN_DTYPE).tolist()
    assert tokens_by_doc == {
        doc_id: list(range(length)) for doc_id, length in enumerate(doc_lengths)
    }
    assert max(fill_levels) <= 256 and 256 * len(windows) <= 1.021 * sum(doc_lengths)


def test_short_documents_are_not_split_when_padding_is_allowed():
    windows = list(
        fill_windows((make_piece(doc_id, 130) for doc_id in range(40)), 256, 1.0, 100)
    )
    assert [[piece.length for piece in window] for window in windows] == [[130]] * 40


def test_edge_case_rows_round_trip_through_packing(spark):
    generator = TextGenerator(3)
    path = resolve_tokenizer_path(VOCABULARY)
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, generator.text(generator.randrange(300))) for i in range(100)),
    ]
    pieces_df = packing.pack_documents(
        make_documents_df(spark, rows).repartition(2), path, END, window_size=250
    )
    windows = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_DTYPE)
        for row in packing.assemble_sequences(pieces_df, 0, 250).collect()
    }
    actual, fill_levels = Counter(), Counter()
    for row in pieces_df.orderBy("sequence_id", "offset").collect():
        assert row.offset == fill_levels[row.sequence_id]
        fill_levels[row.sequence_id] += row.length
        token_ids = windows[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
        actual.update(
            (row.doc_id, row.doc_tokens, *token)
            for token in enumerate(token_ids, row.start)
        )
    encoded = [
        (doc_id, [*whole_text_encoder(path)(text or ""), END]) for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, len(token_ids), *token)
        for doc_id, token_ids in encoded
        for token in enumerate(token_ids)
    )


def test_packing_is_independent_of_row_order_within_partition(spark):
    generator = TextGenerator(4)
    rows = [(doc_id, generator.text(generator.randrange(60))) for doc_id in range(60)]
    first, second = (
        collect_sorted_rows(
            packing.pack_documents(
                make_documents_df(spark, input_rows).coalesce(1),
                resolve_tokenizer_path(VOCABULARY),
                END,
                128,
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert first == second


def test_window_is_padded_unless_length_is_power_of_two(spark):
    pieces_df = make_df(
        spark,
        packing.PIECE_SCHEMA,
        [(*make_piece(0, length), length, 0) for length in (3, 4)],
    )
    windows = collect_sorted_rows(
        packing.assemble_sequences(pieces_df, pad_id=70_000, window_size=6), "ids"
    )
    assert {
        tuple(np.frombuffer(token_bytes, TOKEN_DTYPE)) for (token_bytes,) in windows
    } == {(0, 1, 2, *[70_000] * 3), (0, 1, 2, 3)}


def test_empty_input_returns_no_pieces(spark):
    assert (
        collect_sorted_rows(
            packing.pack_documents(
                make_documents_df(spark, []), resolve_tokenizer_path(VOCABULARY), END
            )
        )
        == []
    )
