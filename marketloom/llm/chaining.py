"""Seed chaining and word-level alignment between a query text and a source text."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import takewhile
from operator import eq
from typing import NamedTuple

import numpy as np

# Chaining penalty per word, in either text, between two runs. Each word inside a run scores 1.
GAP_COST = 1 / 16
# Alignment penalty per substituted, inserted or deleted word. Each matching word scores 1.
EDIT_COST = 2
# A free-end alignment stops once its score drops more than this below the best score.
X_DROP = 10
ROWS_PER_BLOCK = 8


class DiagonalRun(NamedTuple):
    """Seeds on one diagonal that start within ``length`` words of query offset ``start`` and source offset ``source``."""

    start: int
    source: int
    length: int


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries with an exclusive upper bound."""

    def __init__(self, size: int, min_value: tuple) -> None:
        self._tree = [min_value] * (size + 1)

    def raise_to(self, position: int, value: tuple) -> None:
        node = position + 1
        while node < len(self._tree):
            self._tree[node] = max(self._tree[node], value)
            node += node & -node

    def below(self, bound: int) -> tuple:
        best = self._tree[0]
        while bound:
            best = max(best, self._tree[bound])
            bound &= bound - 1
        return best


def merge_diagonal_runs(
    matches: Iterable[tuple[int, int]], max_gap: int
) -> list[DiagonalRun]:
    """Merge consecutive matches on the same diagonal within ``max_gap`` words. Matches must be sorted by start."""
    runs: list[list[int]] = []
    for start, source in matches:
        if (
            runs
            and start - source == runs[-1][0] - runs[-1][1]
            and start - runs[-1][0] - runs[-1][2] <= max_gap
        ):
            runs[-1][2] = start - runs[-1][0] + 1
        else:
            runs.append([start, source, 1])
    return [DiagonalRun(*run) for run in runs]


def find_best_predecessors(
    runs: Sequence[DiagonalRun], seed_length: int
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each run, and each run's predecessor index (-1 if none).

    Runs must be sorted by start. The gap cost splits into one term per endpoint, so a sweep over the query can store
    completed runs in a Fenwick tree keyed by source end position and find each predecessor in logarithmic time.
    """
    source_ends = np.unique([run.source + run.length for run in runs])
    end_ranks = np.searchsorted(
        source_ends, [run.source + run.length for run in runs]
    ).tolist()
    bounds = np.searchsorted(
        source_ends, [run.source for run in runs], "right"
    ).tolist()
    end_events = sorted(
        ((run.start + run.length, index) for index, run in enumerate(runs)),
        reverse=True,
    )
    tree = MaxFenwickTree(len(source_ends), (-np.inf, -1))
    scores = []
    predecessors = []
    for run, bound in zip(runs, bounds):
        while end_events[-1][0] <= run.start:
            end, index = end_events.pop()
            gap_offset = GAP_COST * (end + runs[index].source + runs[index].length)
            tree.raise_to(end_ranks[index], (scores[index] + gap_offset, index))
        best_score, index = tree.below(bound)
        gain = best_score - GAP_COST * (run.start + run.source)
        scores.append(run.length + seed_length - 1 + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)
    return scores, predecessors


def find_chains(
    runs: Sequence[DiagonalRun], seed_length: int, max_gap: int
) -> Iterator[list[DiagonalRun]]:
    """Yield collinear chains, best first, split at gaps over ``max_gap`` words. Each run is in exactly one chain."""
    scores, predecessors = (
        find_best_predecessors(runs, seed_length) if len(runs) > 1 else ([0.0], [-1])
    )
    visited = {-1}
    for index in sorted(range(len(runs)), key=scores.__getitem__, reverse=True):
        chain: list[DiagonalRun] = []
        while index not in visited:
            run = runs[index]
            if (
                chain
                and max(chain[-1].start - run.start, chain[-1].source - run.source)
                - run.length
                > max_gap
            ):
                yield chain[::-1]
                chain = []
            chain.append(run)
            visited.add(index)
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align(
    query: np.ndarray,
    source: np.ndarray,
    chain: Sequence[DiagonalRun],
    seed_length: int,
) -> np.ndarray:
    """Align two texts along a chain and return the matching words as ``(query position, source position)`` rows.

    Exact matches of at least ``seed_length`` words on the chain's diagonals serve as anchors. Gaps between anchors are
    aligned globally, and both ends are extended using the X-drop heuristic.
    """
    anchors, last_pair = [np.zeros((0, 2), np.int64)], (-1, -1)
    for run in chain:
        pairs = _find_exact_matches(query, source, run, seed_length)
        anchors.append(
            pairs[
                max(
                    positions.searchsorted(end, "right")
                    for positions, end in zip(pairs.T, last_pair)
                ) :
            ]
        )
        last_pair = anchors[-1][-1] if len(anchors[-1]) else last_pair
    pairs = np.concatenate(anchors)
    if not len(pairs):
        return pairs
    first = pairs[0]
    last = pairs[-1] + 1
    gaps = np.diff(pairs, axis=0) - 1
    parts = [
        pairs,
        first
        - 1
        - _align_prefixes(
            query[: first[0]][::-1], source[: first[1]][::-1], free_end=True
        ),
        last + _align_prefixes(query[last[0] :], source[last[1] :], free_end=True),
    ]
    for gap in np.flatnonzero(gaps[:, 0] * gaps[:, 1] > 1):
        start, end = pairs[gap] + 1, pairs[gap + 1]
        parts.append(
            start
            + _align_prefixes(
                query[start[0] : end[0]], source[start[1] : end[1]], free_end=False
            )
        )
    pairs = np.concatenate(parts)
    return pairs.take(np.argsort(pairs[:, 0], kind="stable"), axis=0)


def find_similar_segments(
    pairs: np.ndarray, min_words: int, min_similarity: float
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(first pair index, last pair index, similarity)`` for disjoint alignment segments, chosen longest first.

    Similarity is the fraction of a segment's alignment columns that hold matching words.
    """
    columns = np.concatenate([[0], np.maximum(*np.diff(pairs.T)).cumsum()])
    prefix_scores = np.arange(len(columns)) - min_similarity * columns
    stack = [(0, len(pairs))]
    while stack:
        start, end = stack.pop()
        if start == end or pairs[end - 1, 0] - pairs[start, 0] + 1 < min_words:
            continue
        # A segment meets the similarity threshold if the prefix score drops by at most this from its start to its end.
        max_drop = 1 - min_similarity + 1e-9
        running_min = np.minimum.accumulate(prefix_scores[start:end])
        segment_starts = start + np.searchsorted(
            -running_min, -prefix_scores[start:end] - max_drop
        )
        longest = int((pairs[start:end, 0] - pairs[segment_starts, 0]).argmax())
        first = int(segment_starts[longest])
        last = start + longest
        if pairs[last, 0] - pairs[first, 0] + 1 >= min_words:
            yield first, last, (last - first + 1) / (columns[last] - columns[first] + 1)
            stack += [(start, first), (last + 1, end)]


def _find_exact_matches(
    query: np.ndarray, source: np.ndarray, run: DiagonalRun, seed_length: int
) -> np.ndarray:
    length = max(
        min(
            run.length + seed_length - 1,
            len(query) - run.start,
            len(source) - run.source,
        ),
        0,
    )
    is_match = (
        query[run.start : run.start + length]
        == source[run.source : run.source + length]
    )
    segment_ids = np.cumsum(~is_match)
    offsets = np.flatnonzero(
        is_match & (np.bincount(segment_ids, is_match)[segment_ids] >= seed_length)
    )
    return offsets[:, None] + (run.start, run.source)


def _align_prefixes(
    query: np.ndarray, source: np.ndarray, free_end: bool
) -> np.ndarray:
    """Return the matching positions in the best alignment anchored at the start of both sequences.

    The common prefix is matched directly, without dynamic programming.
    """
    query_words = query.tolist()
    source_words = source.tolist()
    prefix_length = sum(takewhile(bool, map(eq, query_words, source_words)))
    rows, (i, j) = _build_score_matrix(
        query[prefix_length:], source[prefix_length:], free_end
    )
    pairs = [(position, position) for position in range(prefix_length)]
    while i and j:
        if query_words[prefix_length + i - 1] == source_words[prefix_length + j - 1]:
            i, j = i - 1, j - 1
            pairs.append((prefix_length + i, prefix_length + j))
        elif rows[i][j] == rows[i - 1][j - 1] + EDIT_COST:
            i, j = i - 1, j - 1
        elif rows[i][j] == rows[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return np.array(pairs, np.int64).reshape(-1, 2)


def _build_score_matrix(
    query: np.ndarray, source: np.ndarray, free_end: bool
) -> tuple[list[np.ndarray], tuple[int, int]]:
    """Return the rows of the dynamic programming matrix and the cell where the best alignment ends.

    Cell (i, j) stores its score plus ``EDIT_COST * (i + j)``. This offset cancels insertion and deletion costs, so each
    row can be computed as a running maximum.
    """
    rows = [np.zeros(len(source) + 1, np.int64)]
    best_score = 0
    best_cell = (0, 0)
    for start in range(0, len(query) if len(source) else 0, ROWS_PER_BLOCK):
        for gains in np.where(
            query[start : start + ROWS_PER_BLOCK, None] == source,
            1 + 2 * EDIT_COST,
            EDIT_COST,
        ):
            row = rows[-1].copy()
            np.maximum(row[1:], row[:-1] + gains, out=row[1:])
            rows.append(np.maximum.accumulate(row))
        if free_end:
            block = np.array(rows[start + 1 :]) - EDIT_COST * np.arange(len(source) + 1)
            for i, (j, row_max) in enumerate(
                zip(block.argmax(1).tolist(), block.max(1).tolist()), start + 1
            ):
                if (score := row_max - EDIT_COST * i) > best_score:
                    best_score, best_cell = score, (i, j)
                elif score < best_score - X_DROP:
                    return rows, best_cell
    return rows, best_cell if free_end else (len(rows) - 1, len(source))
