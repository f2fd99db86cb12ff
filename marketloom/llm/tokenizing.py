"""Text encoding with a pretrained tokenizer, in batches balanced by byte size.

Texts are split at boundaries that no token crosses, so a long text can span many batches. The resulting pieces are
short and repeat often, so each worker keeps their token ids in a bounded cache. The output is identical to encoding
the full text with the tokenizer library.
"""

import os
from array import array
from collections.abc import Callable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketloom.llm.arrays import balanced_slices, lengths_to_offsets, splitmix64_mix

TOKEN_DTYPE = np.dtype("<u4")
BATCH_BYTES = 1 << 20
# The tokenizer is fastest when each call's output fits in the CPU cache.
CALL_BYTES = 1 << 10
CACHE_SLOTS = 800_000

SPACE = 0x20
# The second-to-last UTF-8 byte of each non-ASCII whitespace character and of SentencePiece's space marker.
WHITESPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x96, 0x9A, 0xA0, 0xC2)
# Splitting is disabled unless the tokenizer produces the same ids for this text with and without splitting.
PROBE_TEXT = "It's one of the best,  isn't it? New York\n is 1 000 km .\tAway   été 東京 á ΟΔΟΣ of the end "

EncodeFn = Callable[[list[str]], list[list[int]]]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, defaulting to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts with a ``tokenizers`` .json or ``sentencepiece`` .model file that the executor can read.

    No BOS, EOS or padding tokens are added and nothing is truncated. Special tokens inside a text follow the library's
    default handling.
    """

    def __init__(
        self, path: str, batch_bytes: int = BATCH_BYTES, cache_slots: int = CACHE_SLOTS
    ) -> None:
        self._encode, self._restores_space, self._splittable = _load(path)
        self._batch_bytes = batch_bytes
        self._cache = PieceCache(cache_slots)
        if self._splittable:
            self._splittable = (
                self.ids(pa.array([PROBE_TEXT]))[0].tolist()
                == self._encode([PROBE_TEXT])[0]
            )

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pieces, first_piece_indices = self._split(texts)
        byte_counts = [
            _sizes(ids)[indices] for ids, indices in self._encoded_batches(pieces)
        ]
        return np.diff(_compute_token_offsets(byte_counts)[first_piece_indices])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        pieces, first_piece_indices = self._split(texts)
        batches = [ids.take(indices) for ids, indices in self._encoded_batches(pieces)]
        tokens = np.frombuffer(
            b"".join(_get_data_bytes(batch) for batch in batches), TOKEN_DTYPE
        )
        return (
            tokens,
            _compute_token_offsets(list(map(_sizes, batches)))[first_piece_indices],
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pieces and return them with the piece indices that delimit each text."""
        texts = texts.cast(pa.large_string())
        data = _get_data_bytes(texts)
        text_offsets = _get_offsets(texts) - _get_offsets(texts)[0]
        spaces = (
            find_safe_boundaries(data, text_offsets)
            if self._splittable
            else text_offsets[:0]
        )
        piece_offsets = np.sort(np.concatenate([text_offsets, spaces]), kind="stable")
        first_piece_indices = np.arange(len(text_offsets)) + np.searchsorted(
            spaces, text_offsets
        )
        if self._restores_space:
            data = np.delete(data, spaces)
            piece_offsets = piece_offsets - np.searchsorted(spaces, piece_offsets)
        return (
            _array_from_buffers(pa.large_string(), piece_offsets, data),
            first_piece_indices,
        )

    def _encoded_batches(
        self, pieces: pa.Array
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield the packed token ids of each batch's distinct pieces, along with the batch's dictionary indices."""
        for chunk in balanced_slices(_sizes(pieces), self._batch_bytes):
            dict_encoded = pieces[chunk].dictionary_encode()
            is_cached, ids = self._cache.look_up(dict_encoded.dictionary)
            new_pieces = dict_encoded.dictionary.filter(~is_cached)
            new_ids = self._packed_ids(new_pieces)
            self._cache.store(new_pieces, new_ids)
            yield pc.replace_with_mask(
                ids, ~is_cached, new_ids
            ), dict_encoded.indices.to_numpy()

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        texts = pieces.to_numpy(zero_copy_only=False).tolist()
        packed = []
        for chunk in balanced_slices(_sizes(pieces) + 1, CALL_BYTES):
            packed += [array("I", ids).tobytes() for ids in self._encode(texts[chunk])]
        return pa.array(packed, pa.large_binary())


class PieceCache:
    """A fixed-size, direct-mapped cache of packed token ids for short pieces.

    Uses second-chance eviction: a colliding piece replaces an entry unless it was hit since the last eviction attempt.
    """

    PIECE_BYTES, ID_BYTES = 24, 8 * TOKEN_DTYPE.itemsize

    def __init__(self, n_slots: int) -> None:
        self._keys = np.zeros((n_slots, self.PIECE_BYTES // 8), np.uint64)
        self._sizes = np.zeros(n_slots, np.uint8)
        self._ids = np.zeros((n_slots, self.ID_BYTES), np.uint8)
        self._used = np.zeros(n_slots, bool)

    def look_up(self, pieces: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a cache hit mask and packed token ids, which are only valid for the hits."""
        keys, slots = self._locate(pieces)
        is_cached = (_sizes(pieces) <= self.PIECE_BYTES) & (
            self._keys.take(slots, 0) == keys
        ).all(1)
        self._used[slots[is_cached]] = True
        sizes = self._sizes[slots]
        ids = self._ids.take(slots, 0)[
            np.arange(self.ID_BYTES, dtype=np.uint8) < sizes[:, None]
        ]
        return is_cached, _array_from_buffers(
            pa.large_binary(), lengths_to_offsets(sizes), ids
        )

    def store(self, pieces: pa.Array, ids: pa.Array) -> None:
        keys, slots = self._locate(pieces)
        cacheable = np.flatnonzero(
            (_sizes(pieces) <= self.PIECE_BYTES) & (_sizes(ids) <= self.ID_BYTES)
        )
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        is_evictable, self._used[slots] = ~self._used[slots], False
        slots = slots[is_evictable]
        to_store = cacheable[first_indices[is_evictable]]
        self._keys[slots], self._sizes[slots] = keys[to_store], _sizes(ids)[to_store]
        self._ids[slots] = _leading_bytes(ids, self.ID_BYTES)[to_store]

    def _locate(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # UTF-8 has no byte 255, so after adding 1 a zero can only be padding. An unused slot matches the empty piece.
        in_bounds = np.arange(self.PIECE_BYTES) < _sizes(pieces)[:, None]
        keys = ((_leading_bytes(pieces, self.PIECE_BYTES) + 1) * in_bounds).view(
            np.uint64
        )
        hashes = reduce(lambda acc, x: splitmix64_mix(acc + x), keys.T, np.uint64(0))
        return keys, (hashes % len(self._keys)).astype(np.int64)


@cache
def shared_encoder(path: str, batch_bytes: int = BATCH_BYTES) -> Encoder:
    """Return the per-process encoder for a tokenizer file, so its cache is reused across tasks."""
    return Encoder(path, batch_bytes)


def find_safe_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets in concatenated UTF-8 texts of single spaces after a visible character of the same text."""
    is_inner_space = np.append(data == SPACE, False)
    is_inner_space[text_offsets] = is_inner_space[text_offsets - 1] = False
    spaces = np.flatnonzero(is_inner_space)
    prev_bytes = data[spaces - 1]
    may_follow_whitespace = (prev_bytes >= 0x80) & np.isin(
        data[spaces - 2], WHITESPACE_PENULTIMATE_BYTES
    )
    return spaces[
        (prev_bytes > SPACE) & ~may_follow_whitespace & (data[spaces + 1] > SPACE)
    ]


@cache
def _load(path: str) -> tuple[EncodeFn, bool, bool]:
    """Load a tokenizer. Return its batch encoder, whether it adds a prefix space and whether no token spans a space."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        spans_spaces = any(
            "▁" in piece.lstrip("▁")
            for piece in model.id_to_piece(list(range(len(model))))
        )
        return (
            lambda texts: model.encode(texts, num_threads=1),
            model.normalize("a") != "a",
            not spans_spaces,
        )

    from tokenizers import Tokenizer

    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        encode,
        False,
        not any(" " in token.content or token.rstrip for token in added_tokens),
    )


def _array_from_buffers(
    data_type: pa.DataType, offsets: np.ndarray, data: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _leading_bytes(values: pa.Array, width: int) -> np.ndarray:
    """Return one row of ``width`` bytes from the start of each value. A row may extend past the end of its value."""
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(_get_data_bytes(values), (0, width)), width
    )
    return windows[_get_offsets(values)[:-1] - _get_offsets(values)[0]]


def _sizes(values: pa.Array) -> np.ndarray:
    return np.diff(_get_offsets(values))


def _get_offsets(values: pa.Array) -> np.ndarray:
    """Return the byte offsets of a large string or large binary array."""
    return np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, values.offset * 8
    )


def _get_data_bytes(values: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of a large string or large binary array."""
    offsets = _get_offsets(values)
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]


def _compute_token_offsets(byte_counts: list[np.ndarray]) -> np.ndarray:
    return (
        lengths_to_offsets(np.concatenate([np.zeros(0, np.int64), *byte_counts]))
        // TOKEN_DTYPE.itemsize
    )
