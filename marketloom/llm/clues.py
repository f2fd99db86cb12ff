"""Find candidate matches: spans of text where several of an item's distinctive word n-grams occur close together."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketloom.llm.arrays import balanced_slices, concat_ranges, find_run_starts
from marketloom.llm.words import TokenizedTexts

HITS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Clues:
    """An index of the ``hashes`` of ``length``-word shingles, sorted by the ``items`` they belong to.

    Item i is a candidate match wherever ``needed[i]`` of its shingles start within ``spans[i]`` consecutive words of
    one text.
    """

    length: int
    items: np.ndarray
    hashes: np.ndarray
    needed: np.ndarray
    spans: np.ndarray

    @classmethod
    def of(
        cls,
        length: int,
        items: np.ndarray,
        hashes: np.ndarray,
        min_hits: np.ndarray,
        spans: np.ndarray,
    ) -> "Clues":
        order = np.lexsort([hashes, items])
        unique_indices = order[find_run_starts(items[order], hashes[order])]
        return cls(
            length, items[unique_indices], hashes[unique_indices], min_hits, spans
        )

    def suspects(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield candidate matches as arrays of items, first word positions and last word positions, batched by item."""
        if not len(self.hashes):
            return
        positions, hashes = words.shingles(self.length)
        match_indices = np.flatnonzero(
            pc.is_in(hashes, pa.array(self.hashes)).to_numpy(zero_copy_only=False)
        )
        match_indices = match_indices[np.argsort(hashes[match_indices])]
        positions = positions[match_indices]
        hashes = hashes[match_indices]
        starts = hashes.searchsorted(self.hashes)
        counts = hashes.searchsorted(self.hashes, "right") - starts
        for item_slice in balanced_slices(
            np.bincount(self.items, counts).astype(np.int64), HITS_PER_BATCH
        ):
            batch = slice(*self.items.searchsorted([item_slice.start, item_slice.stop]))
            hits = np.sort(
                np.repeat(self.items[batch], counts[batch]) << 32
                | positions[concat_ranges(starts[batch], counts[batch])]
            )
            items = hits >> 32
            hit_positions = hits & 0xFFFFFFFF
            last_indices = np.arange(len(hits)) + self.needed[items] - 1
            distances = hits.take(last_indices, mode="clip") - hits
            candidates = np.flatnonzero(
                (last_indices < len(hits)) & (distances < self.spans[items])
            )
            candidates = candidates[
                words.owners[hit_positions[candidates]]
                == words.owners[hit_positions[last_indices[candidates]]]
            ]
            yield items[candidates], hit_positions[candidates], hit_positions[
                last_indices[candidates]
            ] + self.length - 1
