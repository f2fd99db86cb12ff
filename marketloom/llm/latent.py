"""Latent semantic retrieval using passage TF-IDF vectors and a corpus-wide randomised SVD."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketloom.llm.arrays import Sparse, concat_ranges
from marketloom.llm.batches import sum_over_partitions, rebatch_by_text_bytes
from marketloom.llm.words import TokenizedTexts

# Feature hashing bounds the size of the term statistics regardless of vocabulary size.
TERM_BITS = 20
NUM_TERM_BUCKETS = 1 << TERM_BITS
OVERSAMPLING = 8


class PassageWindows:
    """Sliding windows of ``width`` words, ``stride`` apart. The last window of each text is aligned to its end.

    Passage i starts at word ``firsts[i]`` of text ``owners[i]``. ``counts`` is the sparse passage-by-term count matrix.
    """

    def __init__(self, words: TokenizedTexts, width: int, stride: int) -> None:
        last_starts = np.maximum(words.counts - width, 0)
        window_counts = np.where(words.counts > 0, -(-last_starts // stride) + 1, 0)
        self.owners = np.repeat(np.arange(len(window_counts)), window_counts)
        self.firsts = np.minimum(
            concat_ranges(np.zeros_like(window_counts), window_counts) * stride,
            last_starts[self.owners],
        )
        self.sizes = np.minimum(words.counts, width)[self.owners]

        term_ids = np.append(
            (words.hashes >> (64 - TERM_BITS)).astype(np.int32),
            np.zeros(width, np.int32),
        )
        terms = np.lib.stride_tricks.sliding_window_view(term_ids, width)[
            words.word_bounds[self.owners] + self.firsts
        ]
        terms[np.arange(width) >= self.sizes[:, None]] = NUM_TERM_BUCKETS
        terms.sort(axis=1)
        is_run_start = np.ones(terms.shape, bool)
        is_run_start[:, 1:] = terms[:, 1:] != terms[:, :-1]
        run_starts = np.flatnonzero(is_run_start)
        columns = terms.ravel()[run_starts]
        term_counts = np.diff(run_starts, append=terms.size).astype(np.float32)
        # Padding in short passages maps to a dedicated column whose weight is always zero.
        self.counts = Sparse(
            run_starts // width,
            columns,
            term_counts,
            (len(terms), NUM_TERM_BUCKETS + 1),
        )


def compute_idf(texts: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the IDF weight of each term across all corpus passages, and the passage count."""

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        frequencies = np.zeros(NUM_TERM_BUCKETS + 1, np.int64)
        num_passages = 0
        for batch in rebatch_by_text_bytes(batches):
            counts = PassageWindows(TokenizedTexts(batch["text"]), width, width).counts
            np.add.at(frequencies, counts.columns, 1)
            num_passages += counts.shape[0]
        frequencies[NUM_TERM_BUCKETS] = num_passages
        return frequencies

    frequencies = sum_over_partitions(
        texts.select("text"), count_doc_frequencies, (NUM_TERM_BUCKETS + 1,)
    )
    weights = np.log((frequencies[NUM_TERM_BUCKETS] + 2) / (frequencies + 1)).astype(
        np.float32
    )
    weights[NUM_TERM_BUCKETS] = 0
    return weights, int(frequencies[NUM_TERM_BUCKETS])


@dataclass(frozen=True)
class TermSpace:
    """Unit-length TF-IDF vectors projected onto the query vocabulary, since other terms cannot match a query."""

    weights: np.ndarray
    columns: np.ndarray
    size: int

    @classmethod
    def of(cls, queries: PassageWindows, weights: np.ndarray) -> "TermSpace":
        terms = np.setdiff1d(queries.counts.columns, [NUM_TERM_BUCKETS])
        columns = np.full(NUM_TERM_BUCKETS + 1, -1, np.int32)
        columns[terms] = np.arange(len(terms))
        return cls(weights, columns, len(terms))

    def vectors(self, passages: PassageWindows) -> Sparse:
        counts = passages.counts
        values = np.sqrt(counts.values) * self.weights.take(counts.columns)
        norms = np.sqrt(np.bincount(counts.rows, values**2)).astype(np.float32)
        columns = self.columns.take(counts.columns)
        in_vocab = np.flatnonzero(columns >= 0)
        rows = counts.rows[in_vocab]
        return Sparse(
            rows,
            columns[in_vocab],
            values[in_vocab] / norms[rows],
            (counts.shape[0], self.size),
        )


def compute_latent_basis(
    texts: DataFrame,
    space: TermSpace,
    queries: Sparse,
    query_weight: float,
    width: int,
    rank: int,
    passes: int,
) -> np.ndarray:
    """Compute the top right singular vectors of the matrix A of corpus passages and weighted query passages.

    Uses the randomised SVD of Halko, Martinsson and Tropp (2011). Each pass multiplies a thin probe matrix by A^T A,
    partition by partition, so A is never materialized. The probes start as random linear combinations of the queries,
    and the Nyström method recovers the singular vectors from the final product without an extra pass.
    """
    coefficients = np.random.default_rng(0).standard_normal(
        (queries.shape[0], min(rank + OVERSAMPLING, *queries.shape))
    )
    product = queries.transposed() @ coefficients
    for _ in range(passes):
        probes = np.linalg.qr(product).Q
        product = _gram_product(texts, space, probes, width)
        product += query_weight * (queries.transposed() @ (queries @ probes))
    eigenvalues, eigenvectors = np.linalg.eigh(probes.T @ product)
    above_tolerance = eigenvalues > 1e-6 * eigenvalues[-1]
    factor = product @ (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    )
    return np.ascontiguousarray(
        np.linalg.svd(factor, full_matrices=False).U[:, :rank], np.float32
    )


def _gram_product(
    texts: DataFrame, space: TermSpace, probes: np.ndarray, width: int
) -> np.ndarray:
    broadcast_inputs = texts.sparkSession.sparkContext.broadcast(
        (space, probes.astype(np.float32))
    )

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        term_space, probe_matrix = broadcast_inputs.value
        total = np.zeros(probe_matrix.shape)
        for batch in rebatch_by_text_bytes(batches):
            vectors = term_space.vectors(
                PassageWindows(TokenizedTexts(batch["text"]), width, width)
            )
            total += vectors.transposed() @ (vectors @ probe_matrix)
        return total

    try:
        return sum_over_partitions(
            texts.select("text"), multiply_partition, probes.shape
        )
    finally:
        broadcast_inputs.destroy()
