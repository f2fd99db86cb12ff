"""Pack documents into fixed-size token windows with online Sum-of-Squares bin packing (Csirik et al., 2006).

Each document is assigned to the fill level that minimises the sum of squared open-window counts across levels. This
keeps windows available at every remaining capacity, so most documents find an exact fit. Each partition is tokenized
and packed in one pass, without a shuffle.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.batches import (
    Columns,
    rows_to_columns,
    map_partitions,
    rebatch_by_text_bytes,
    select_texts,
)
from marketloom.llm.tokenizing import BATCH_BYTES, TOKEN_DTYPE, shared_encoder

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
WINDOWS_PER_PARTITION = 1 << 32
WINDOWS_PER_BATCH = 256
NO_WINDOW = 1 << 30


class Piece(NamedTuple):
    """A slice of ``length`` token ids from a document, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, begin: int, end: int) -> "Piece":
        ids = self.ids[begin * TOKEN_DTYPE.itemsize : end * TOKEN_DTYPE.itemsize]
        return Piece(
            self.doc_id,
            self.start + begin,
            len(ids) // TOKEN_DTYPE.itemsize,
            self.doc_tokens,
            ids,
        )


Window = list[Piece]


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window_size: int = 2048,
    max_padding: float = 0.005,
    max_open_windows: int = 8192,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its ``sequence_id`` and window ``offset``.

    ``end_id`` is appended to each document, and ``ids`` stores a piece's token ids as little-endian uint32 values. A
    document longer than a window fills whole windows, and the remainder is packed like a short document. Open windows
    are flushed at the end of the partition or when there are more than ``max_open_windows``. If their padding then
    exceeds ``max_padding`` times the packed token count, the least filled are merged. This is the only case in which
    a short document is split.

    Null or empty text produces only ``end_id``. Duplicate rows and rows with a null id are packed normally, and empty
    input returns no pieces. Each partition is sorted by id and text, so task retries produce the same windows.
    Sequence ids are unique but not consecutive.
    """
    sorted_df = select_texts(documents).sortWithinPartitions("doc_id", "text")
    build_windows = partial(
        fill_windows,
        size=window_size,
        max_padding=max_padding,
        max_open=max_open_windows,
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_sequence_id = TaskContext.get().partitionId() * WINDOWS_PER_PARTITION
        indexed_windows = enumerate(
            build_windows(_tokenize_batches(batches, tokenizer_path, end_id)),
            first_sequence_id,
        )
        return map(_windows_to_columns, batched(indexed_windows, WINDOWS_PER_BATCH))

    return map_partitions(sorted_df, pack_partition, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window_size: int = 2048
) -> DataFrame:
    """Aggregate :func:`pack_documents` output into one row per window: ``sequence_id``, ``ids`` and piece ``lengths``.

    Each window is padded to ``window_size`` unless its length is a power of two, which trainers batch without padding.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    windows_df = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("filled")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    target_size = (
        F.when(F.bit_count("filled") == 1, F.col("filled"))
        .otherwise(window_size)
        .cast("int")
    )
    padded_ids = F.rpad(
        ids,
        target_size * TOKEN_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    return windows_df.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def fill_windows(
    documents: Iterable[Piece], size: int, max_padding: float, max_open: int
) -> Iterator[Window]:
    """Pack a stream of documents, yielding each window as soon as it is full or flushed."""
    level_index, token_count = FillLevelIndex(size), 0
    for document in documents:
        token_count += document.length
        for begin in range(0, document.length, size):
            if full_window := level_index.place(document.part(begin, begin + size)):
                yield full_window
        if level_index.open_count > max_open:
            yield from _merge_open_windows(
                level_index.emptiest_first(), size, max_padding * token_count
            )
            level_index, token_count = FillLevelIndex(size), 0
    yield from _merge_open_windows(
        level_index.emptiest_first(), size, max_padding * token_count
    )


class FillLevelIndex:
    """Index of open windows by fill level, with each level's sum-of-squares delta for adding or removing a window."""

    def __init__(self, size: int) -> None:
        self.size, self.open_count = size, 0
        self.windows: list[list[Window]] = [[] for _ in range(size)]
        self._leaving = np.full(size + 1, NO_WINDOW, np.int32)
        self._joining = np.ones(size + 1, np.int32)
        # Empty and full windows are excluded from the sum of squares, and an empty window is always available.
        self._leaving[0] = self._joining[size] = 0

    def best_level(self, length: int) -> int:
        """Return the lowest-cost fill level for a piece of ``length`` tokens. Ties go to the highest level."""
        max_level = self.size - length
        return max_level - int(
            (self._leaving[max_level::-1] + self._joining[: length - 1 : -1]).argmin()
        )

    def place(self, piece: Piece) -> Window | None:
        """Add a piece to a window at the best fill level, and return that window if it is now full."""
        level, window = self.best_level(piece.length), []
        if level:
            window = self.windows[level].pop()
            self._recount(level, -1)
        window.append(piece)
        level += piece.length
        if level == self.size:
            return window
        self.windows[level].append(window)
        self._recount(level, +1)
        return None

    def emptiest_first(self) -> list[Window]:
        return list(chain.from_iterable(self.windows))

    def _recount(self, level: int, delta: int) -> None:
        count = len(self.windows[level])
        self._leaving[level], self._joining[level] = (
            1 - 2 * count if count else NO_WINDOW
        ), 2 * count + 1
        self.open_count += delta


def _merge_open_windows(
    windows: list[Window], size: int, allowed_padding: float
) -> Iterator[Window]:
    """Yield the windows, merging the fewest leading windows needed to meet ``allowed_padding`` where possible."""
    cumulative_padding = np.cumsum(
        [0, *(size - sum(piece.length for piece in window) for window in windows)]
    )
    num_to_eliminate = min(
        np.ceil((cumulative_padding[-1] - allowed_padding) / size),
        cumulative_padding[-1] // size,
    )
    num_to_merge = int(np.searchsorted(cumulative_padding, num_to_eliminate * size))
    yield from windows[num_to_merge:]
    window, remaining_capacity = [], size
    for piece in chain.from_iterable(windows[:num_to_merge]):
        if piece.length >= remaining_capacity:
            yield [*window, piece.part(0, remaining_capacity)]
            piece, window, remaining_capacity = (
                piece.part(remaining_capacity, piece.length),
                [],
                size,
            )
        if piece.length:
            window.append(piece)
            remaining_capacity -= piece.length
    if window:
        yield window


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int
) -> Iterator[Piece]:
    encoder = shared_encoder(tokenizer_path)
    end_id_bytes = np.array(end_id, TOKEN_DTYPE).tobytes()
    for batch in rebatch_by_text_bytes(batches, BATCH_BYTES):
        ids, offsets = encoder.ids(batch["text"])
        for doc_id, start, end in zip(
            batch["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
        ):
            yield Piece(
                doc_id,
                0,
                end - start + 1,
                end - start + 1,
                ids[start:end].tobytes() + end_id_bytes,
            )


def _windows_to_columns(windows: Iterable[tuple[int, Window]]) -> Columns:
    rows = []
    for sequence_id, window in windows:
        offset = 0
        for piece in window:
            rows.append((*piece, sequence_id, offset))
            offset += piece.length
    return rows_to_columns(rows, PIECE_SCHEMA)
