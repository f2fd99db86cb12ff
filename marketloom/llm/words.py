"""Vectorized tokenization of text batches, without creating a Python object per word."""

import unicodedata
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from marketloom.llm.arrays import lengths_to_offsets, splitmix64_mix

# All letters, marks and digits lie below this code point. Lookups clip higher code points to the last table entry.
TABLE_SIZE = 0x34000
# Kana and Han are written without spaces, so each of their characters counts as a word.
CJK_CODE_POINTS = range(0x3040, 0xA000)
HASH_BASE = 0x9E3779B97F4A7C15
WORDS_PER_BATCH = 1 << 13


class TokenizedTexts:
    """A batch of texts tokenized into case-insensitive words (runs of letters, marks and digits).

    ``points`` holds the code points of the concatenated texts, each followed by a space. ``starts`` and ``ends`` are
    word offsets into it. ``text_bounds`` and ``word_bounds`` delimit each text's code points and words.
    """

    def __init__(self, texts: pa.Array) -> None:
        strings = texts.to_pylist()
        self.text_bounds = lengths_to_offsets(
            np.fromiter(map(len, strings), np.int64, len(strings)) + 1
        )
        self.points = np.frombuffer(
            " ".join([*strings, ""]).encode("utf-32-le"), np.uint32
        )
        self._folded = _build_case_fold_table().take(self.points, mode="clip")

        is_word_char = self._folded != 0
        is_non_cjk_word_char = is_word_char & (
            self.points - np.uint32(CJK_CODE_POINTS.start) >= len(CJK_CODE_POINTS)
        )
        is_boundary = np.ones(len(is_word_char) + 1, bool)
        is_boundary[1:-1] = ~(is_non_cjk_word_char[1:] & is_non_cjk_word_char[:-1])
        self.starts = np.flatnonzero(is_word_char & is_boundary[:-1])
        self.ends = np.flatnonzero(is_word_char & is_boundary[1:]) + 1
        self.word_bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.word_bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """An unsigned 64-bit hash of each word."""
        hashes = np.zeros(len(self.starts), np.uint64)
        for batch_start in range(0, len(hashes), WORDS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + WORDS_PER_BATCH)
            starts = self.starts[batch_slice]
            ends = self.ends[batch_slice]
            hashes[batch_slice] = _hash_ranges(
                self._folded[starts[0] : ends[-1]], starts - starts[0], ends - starts[0]
            )
        return hashes

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of each ``length``-word shingle within a single text."""
        num_windows = max(len(self.starts) - length + 1, 0)
        window_hashes = np.zeros(num_windows, np.uint64)
        for offset in range(length):
            window_hashes *= np.uint64(HASH_BASE)
            window_hashes += self.hashes[offset : offset + num_windows]
        shingle_starts = np.flatnonzero(
            self.owners[:num_windows] == self.owners[length - 1 :]
        )
        return shingle_starts, splitmix64_mix(window_hashes[shingle_starts])

    def spelled(self, indices: np.ndarray) -> list[str]:
        """Return the words at the given indices as lowercase strings."""
        folded = self._folded.tobytes().decode("utf-32-le")
        return [
            folded[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]


@cache
def categories() -> np.ndarray:
    """Return the Unicode general category of each code point, such as ``Lu``."""
    return np.array(
        [unicodedata.category(chr(code_point)) for code_point in range(TABLE_SIZE)]
    )


def _hash_ranges(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of the symbols in each range from a single prefix sum array."""
    size = len(symbols)
    powers = np.cumprod(np.broadcast_to(np.uint64(HASH_BASE), size + 1))
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(symbols * powers[:-1], out=prefix_sums[1:])
    shifted = (prefix_sums[ends] - prefix_sums[starts]) * powers[size - starts]
    return splitmix64_mix(shifted * np.uint64(pow(HASH_BASE, -size, 1 << 64)))


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table that maps word characters to lowercase and all other code points to 0."""
    lowercase = np.array(
        [ord(chr(code_point).lower()[0]) for code_point in range(TABLE_SIZE)], np.uint32
    )
    return lowercase * np.isin(categories().astype("U1"), list("LMN"))
