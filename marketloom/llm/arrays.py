"""Array routines for the work inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ENTRIES_PER_BATCH = 1 << 12


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal keys begins."""
    begins = np.zeros(len(keys[0]), bool)
    begins[:1] = True
    for key in keys:
        begins[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(begins)


def run_start_per_element(*keys: np.ndarray) -> np.ndarray:
    """For each position, the one at which its run of equal keys begins."""
    starts = find_run_starts(*keys)
    return np.repeat(starts, np.diff(starts, append=len(keys[0])))


def downsample_repeats(
    values: np.ndarray, owners: np.ndarray, places: np.ndarray, distance: int
) -> np.ndarray:
    """Of an owner's equal values, one for every ``distance`` of their ascending places. Indices come by value."""
    order = np.argsort(values, kind="stable")
    origins = run_start_per_element(values[order], owners[order])
    places = places[order]
    return order[find_run_starts(origins, (places - places[origins]) // distance)]


def sliding_window_min(values: np.ndarray, window: int) -> np.ndarray:
    """The least of every ``window`` consecutive values."""
    least = values[: max(len(values) - window + 1, 0)].copy()
    for offset in range(1, window):
        np.minimum(least, values[offset : offset + len(least)], out=least)
    return least


def balanced_slices(sizes: np.ndarray, target: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to about ``target``, and exceed it by less than their last item."""
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // target).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers with their bits mixed, by the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """The probabilities that have these log odds."""
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class Sparse:
    """A matrix given by its entries. Entries at the same place add up."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transposed(self) -> "Sparse":
        return Sparse(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        if dense.ndim == 1:
            return np.bincount(
                self.rows, self.values * dense[self.columns], self.shape[0]
            ).astype(float)
        # Rows with equally many entries form a dense stack, which one matrix product handles.
        by_row = np.argsort(self.rows, kind="stable")
        lengths = np.bincount(self.rows, minlength=self.shape[0])
        starts = lengths_to_offsets(lengths)
        product = np.zeros((self.shape[0], dense.shape[1]), dense.dtype)
        for length in np.unique(lengths[lengths > 0]):
            alike = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                alike, len(alike) * length // ENTRIES_PER_BATCH + 1
            ):
                entries = by_row[starts[rows, None] + np.arange(length)]
                product[rows] = (
                    self.values[entries][:, None, :] @ dense[self.columns[entries]]
                )[:, 0]
        return product
