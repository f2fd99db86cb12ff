"""Detect documents that contain verbatim or paraphrased benchmark items.

Every corpus passage is compared with the benchmark passages by cosine similarity in a latent space. The text around
each candidate is then verified using its longest common subsequence (LCS) with the item and a search for the item's
answer. A paraphrase that replaces an item's rare words can have any cosine similarity, so candidates also come from
lexical prefilters that have no false negatives. No text is shuffled: the corpus is scanned once for IDF weights, and
then twice per benchmark block.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketloom.functions.scalars import zero_if_null
from marketloom.llm.arrays import concat_ranges
from marketloom.llm.batches import (
    Columns,
    rows_to_columns,
    map_texts,
    select_texts,
    sanitize_text,
)
from marketloom.llm.clues import Clues
from marketloom.llm.latent import (
    TERM_BITS,
    PassageWindows,
    TermSpace,
    compute_idf,
    compute_latent_basis,
)
from marketloom.llm.words import TokenizedTexts
from marketloom.operators.joins import materialize_lookup, union_all
from marketloom.workspace import materialize_as_table

LEAK_SCHEMA = (
    "doc_id long, item_id long, cosine double, overlap double, has_answer boolean"
)
COSINES_PER_BATCH = 1 << 19
# Maximum length of a paraphrase relative to its benchmark item.
MAX_SPAN_RATIO = 1.5
# Hits required by the rare-word prefilter: a base count plus a fraction of the minimum LCS. Affects cost, not results.
LEAST_CLUES, CLUE_SHARE = 3, 0.2

# (text index, item index, estimated start of the item in the text, in units of passage width)
MatchLocation = tuple[int, int, int]


@dataclass(frozen=True)
class Decontaminator:
    """Detect and remove documents that leak benchmark items.

    An item has leaked if a span of a document contains at least ``min_overlap`` of its words in the same order. The
    threshold drops to ``min_overlap_with_answer`` if the item's answer appears nearby. The answer comes from the
    benchmark's ``answer`` column, falling back to the last ``closing_words`` words of items longer than that. A match
    of fewer than ``min_words`` words counts only if it covers the whole item and the answer appears nearby. A verbatim
    run of ``quoted_words`` words counts regardless of item length. Case and punctuation are ignored.

    Passages have ``width`` words. The latent space has ``rank`` dimensions and is fitted in ``svd_passes`` scans. A
    passage is verified if its cosine similarity to an item passage, relative to a verbatim copy, reaches
    ``min_cosine``, or if it passes the lexical prefilters, so no leak is missed. The benchmark is broadcast in blocks
    of about ``block_bytes`` of text, which bounds the broadcast size.
    """

    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    closing_words: int = 4
    min_words: int = 8
    quoted_words: int = 13
    width: int = 32
    rank: int = 128
    svd_passes: int = 1
    min_cosine: float = 0.35
    block_bytes: int = 512 << 10

    def leaks(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per document and leaked item, with the best ``cosine``, ``overlap`` and ``has_answer``.

        ``benchmark`` must have ``item_id`` and ``text``. Null texts, empty texts and empty tables on either side yield
        no matches. Duplicate rows and rows with a null id are matched normally. All tied items are reported.
        """
        spark = documents.sparkSession
        texts = select_texts(documents)
        weights, passage_count = compute_idf(texts, self.width)
        leak_dfs = [spark.createDataFrame([], LEAK_SCHEMA).limit(0)]
        for block in self._blocks(benchmark):
            if index := BenchmarkIndex.build(
                self, block, texts, weights, passage_count
            ):
                leak_dfs.append(index.search(texts))
        return union_all(leak_dfs)

    def report(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` with that id's ``contaminated`` flag, leaked item count and maximum overlap."""
        leaks_by_doc = self.leaks(documents, benchmark).groupBy(
            F.col("doc_id").alias("leaky_id")
        )
        summary = leaks_by_doc.agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.max("overlap").alias("overlap"),
        )
        join_condition = F.col("doc_id").eqNullSafe(F.col("leaky_id"))
        joined = documents.select("doc_id").join(
            materialize_lookup(summary), join_condition, "left"
        )
        metrics = (zero_if_null(name).alias(name) for name in ("n_items", "overlap"))
        return joined.select(
            "doc_id", F.col("n_items").isNotNull().alias("contaminated"), *metrics
        )

    def drop_contaminated(
        self, documents: DataFrame, benchmark: DataFrame
    ) -> DataFrame:
        """Drop documents whose id has a leak, preserving all columns. Null ids are treated as a single id."""
        contaminated_ids = materialize_lookup(
            self.leaks(documents, benchmark).select("doc_id").distinct()
        )
        return documents.join(
            contaminated_ids,
            documents["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
            "left_anti",
        )

    def is_leak(self, lcs_length: int, item_length: int, has_answer: bool) -> bool:
        """Return whether an LCS of ``lcs_length`` words meets the leak threshold for an item."""
        threshold = self.min_overlap_with_answer if has_answer else self.min_overlap
        if lcs_length < self.min_words:
            return has_answer and 0 < lcs_length == item_length
        return lcs_length / item_length >= threshold

    def fewest_common(self, item: "Item", has_answer: bool) -> int:
        """Return the minimum LCS length that counts as a leak, or the item length plus one if none does."""
        item_length = len(item.words)
        return bisect_left(
            range(item_length + 1),
            True,
            1,
            key=lambda n: self.is_leak(n, item_length, has_answer),
        )

    def _blocks(self, benchmark: DataFrame) -> Iterator[list[Row]]:
        answer = sanitize_text("answer") if "answer" in benchmark.columns else F.lit("")
        items = benchmark.select(
            F.col("item_id").cast("long"), sanitize_text(), answer
        ).toDF("item_id", "text", "answer")
        block, size_bytes = [], 0
        for item in items.filter("text != ''").toLocalIterator():
            block.append(item)
            size_bytes += len(item.text.encode()) + len(item.answer.encode())
            if size_bytes >= self.block_bytes:
                yield block
                block, size_bytes = [], 0
        yield block


@dataclass(frozen=True)
class Item:
    """A benchmark item whose text and answer are stored as word hashes."""

    item_id: int | None
    words: list[int]
    answer: list[int]

    def common_words(self, text: Iterable[int]) -> int:
        """Return the length of the LCS with ``text``, using the bit-parallel algorithm of Hyyrö (2004)."""
        position_masks = self._places
        unmatched = (1 << len(self.words)) - 1
        for word in text:
            if matched := unmatched & position_masks.get(word, 0):
                unmatched = (unmatched + matched) | (unmatched - matched)
        return len(self.words) - (unmatched & (1 << len(self.words)) - 1).bit_count()

    def most_common_words(self, text: Sequence[int]) -> int:
        """Return the maximum :meth:`common_words` over all spans of ``text`` short enough to be a paraphrase."""
        max_span = int(MAX_SPAN_RATIO * len(self.words))
        step = len(self.words) // 8 + 1
        offsets = range(0, max(len(text) - max_span, 0) + 1, step)
        max_lcs = 0
        # The LCS of the union of neighbouring spans is an upper bound on the LCS of each span.
        upper_bounds = [
            (self.common_words(text[offset : offset + max_span + step - 1]), offset)
            for offset in offsets
        ]
        for upper_bound, offset in sorted(upper_bounds, reverse=True):
            for start in range(offset, offset + step):
                if max_lcs >= upper_bound:
                    return max_lcs
                max_lcs = max(
                    max_lcs, self.common_words(text[start : start + max_span])
                )
        return max_lcs

    def is_answered_in(self, text: list[int]) -> bool:
        return bool(self.answer) and tuple(self.answer) in _iter_ngrams(
            text, len(self.answer)
        )

    def is_quoted_in(self, text: list[int], length: int) -> bool:
        return not set(_iter_ngrams(self.words, length)).isdisjoint(
            _iter_ngrams(text, length)
        )

    @cached_property
    def _places(self) -> dict[int, int]:
        """Map each word to a bitmask of its positions in the item."""
        position_masks: dict[int, int] = {}
        for position, word in enumerate(self.words):
            position_masks[word] = position_masks.get(word, 0) | 1 << position
        return position_masks


@dataclass(frozen=True)
class BenchmarkIndex:
    """A search index over one block of benchmark items, with a latent vector per passage.

    Vectors are scaled so that their dot product with a passage containing a verbatim copy is about 1, even if the item
    is shorter than a passage or only partly captured by the latent space. Every leak passes at least one prefilter in
    ``clues``. ``reaches`` holds the start and end of each item's verification window, relative to a passage's first word.
    """

    settings: Decontaminator
    items: list[Item]
    passages: PassageWindows
    space: TermSpace
    basis: np.ndarray
    queries: np.ndarray
    clues: list[Clues]
    reaches: np.ndarray

    @classmethod
    def build(
        cls,
        settings: Decontaminator,
        block: list[Row],
        corpus: DataFrame,
        weights: np.ndarray,
        num_corpus_passages: int,
    ) -> "BenchmarkIndex | None":
        """Build the index for a block, or return None if the block has no words.

        The block's passages are upweighted so that their total weight is at least that of the corpus passages.
        """
        words, answers = (
            TokenizedTexts(pa.array([item[name] for item in block], pa.string()))
            for name in ("text", "answer")
        )
        if not words.counts.any():
            return None
        items = []
        for item_idx, item in enumerate(block):
            item_words, answer = (
                tokens.hashes[slice(*tokens.word_bounds[item_idx : item_idx + 2])]
                for tokens in (words, answers)
            )
            fallback_answer = (
                item_words[-settings.closing_words :].tolist()
                if len(item_words) > settings.closing_words
                else []
            )
            items.append(
                Item(
                    item.item_id,
                    item_words.tolist(),
                    answer.tolist() or fallback_answer,
                )
            )

        passages = PassageWindows(words, settings.width, settings.width)
        space = TermSpace.of(passages, weights)
        vectors = space.vectors(passages)
        query_weight = max(num_corpus_passages / vectors.shape[0], 1)
        basis = compute_latent_basis(
            corpus,
            space,
            vectors,
            query_weight,
            settings.width,
            settings.rank,
            settings.svd_passes,
        )
        latent = vectors @ basis
        verbatim_scores = np.maximum((latent**2).sum(1), 1e-12) * np.sqrt(
            passages.sizes / settings.width
        )
        queries = (latent / verbatim_scores[:, None]).astype(np.float32)
        prefilters = _build_prefilters(settings, items, words, answers, weights)
        padding = settings.width + ((MAX_SPAN_RATIO - 1) * words.counts).astype(
            np.int64
        )
        ends = (
            settings.width
            + words.counts
            + padding
            + [len(item.answer) for item in items]
        )
        return cls(
            settings,
            items,
            passages,
            space,
            basis,
            queries,
            prefilters,
            np.column_stack([-padding, ends]),
        )

    def search(self, texts: DataFrame) -> DataFrame:
        """Broadcast the index and find leaks of its items in ``texts``."""
        broadcast_index = texts.sparkSession.sparkContext.broadcast(self)
        try:
            return materialize_as_table(
                map_texts(
                    texts,
                    lambda batch: broadcast_index.value.leaks_in(batch),
                    LEAK_SCHEMA,
                )
            )
        finally:
            broadcast_index.destroy()

    def leaks_in(self, batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"])
        settings = self.settings
        best_matches = {}
        passages = PassageWindows(words, settings.width, settings.width // 2)
        latent = self.space.vectors(passages) @ self.basis
        for text_idx, item_idx, offset in self._close_places(
            passages, latent
        ) | self._suspect_places(words):
            item, (start, end) = (
                self.items[item_idx],
                self.reaches[item_idx] + offset * settings.width,
            )
            text = words.hashes[slice(*words.word_bounds[text_idx : text_idx + 2])]
            context = text[max(start, 0) : end].tolist()
            lcs_bound = item.common_words(context)
            is_quoted = lcs_bound >= settings.quoted_words and item.is_quoted_in(
                context, settings.quoted_words
            )
            if not is_quoted and not settings.is_leak(
                lcs_bound, len(item.words), has_answer=True
            ):
                continue
            lcs_length, has_answer = item.most_common_words(
                context
            ), item.is_answered_in(context)
            if is_quoted or settings.is_leak(lcs_length, len(item.words), has_answer):
                best_matches[text_idx, item_idx] = max(
                    best_matches.get((text_idx, item_idx), ()),
                    (lcs_length / len(item.words), has_answer),
                )

        def max_cosine(text_idx: int, item_idx: int) -> float:
            text_vectors = latent[
                slice(*passages.owners.searchsorted([text_idx, text_idx + 1]))
            ]
            queries = self.queries[
                slice(*self.passages.owners.searchsorted([item_idx, item_idx + 1]))
            ]
            return min(
                max(float((text_vectors @ query).max()) for query in queries), 1.0
            )

        doc_ids = batch["doc_id"].to_pylist()
        rows = [
            (
                doc_ids[text_idx],
                self.items[item_idx].item_id,
                max_cosine(text_idx, item_idx),
                overlap,
                has_answer,
            )
            for (text_idx, item_idx), (overlap, has_answer) in best_matches.items()
        ]
        return rows_to_columns(rows, LEAK_SCHEMA)

    def _close_places(
        self, passages: PassageWindows, latent: np.ndarray
    ) -> set[MatchLocation]:
        """Return candidate locations of passages that are similar to an item passage in the latent space."""
        batch_size = max(COSINES_PER_BATCH // len(self.queries), 1)
        candidates = set()
        for start in range(0, len(latent), batch_size):
            cosines = latent[start : start + batch_size] @ self.queries.T
            rows, columns = np.divmod(
                np.flatnonzero(cosines >= self.settings.min_cosine), cosines.shape[1]
            )
            offsets = (
                passages.firsts[start + rows] - self.passages.firsts[columns]
            ) // self.settings.width
            text_indices = passages.owners[start + rows]
            item_indices = self.passages.owners[columns]
            candidates.update(
                zip(text_indices.tolist(), item_indices.tolist(), offsets.tolist())
            )
        return candidates

    def _suspect_places(self, words: TokenizedTexts) -> set[MatchLocation]:
        """Return all candidate locations whose verification window contains enough prefilter hits for an item."""
        width, candidates = self.settings.width, set()
        for item_indices, first_hits, last_hits in (
            hits for prefilter in self.clues for hits in prefilter.suspects(words)
        ):
            text_indices, (starts, ends) = (
                words.owners[first_hits],
                self.reaches[item_indices].T,
            )
            min_offsets = (
                last_hits - words.word_bounds[text_indices] - ends
            ) // width + 1
            counts = (
                (first_hits - words.word_bounds[text_indices] - starts) // width
                - min_offsets
                + 1
            )
            text_indices, item_indices, min_offsets, counts = np.unique(
                [text_indices, item_indices, min_offsets, counts], axis=1
            )
            offsets = concat_ranges(min_offsets, counts)
            candidates.update(
                zip(
                    text_indices.repeat(counts).tolist(),
                    item_indices.repeat(counts).tolist(),
                    offsets.tolist(),
                )
            )
        return candidates


def _build_prefilters(
    settings: Decontaminator,
    items: list[Item],
    words: TokenizedTexts,
    answers: TokenizedTexts,
    weights: np.ndarray,
) -> list[Clues]:
    """Build prefilters for verbatim quotes, answer suffixes and rare words. Every leak passes at least one.

    A text missing at most m of an item's words contains at least c of any m + c of them, and choosing the rarest
    minimises false positives. If an answer is too short for the suffix prefilter, the rare-word prefilter must also
    cover the lower overlap threshold.
    """
    ones = np.ones(len(items), np.int64)
    starts, hashes = words.shingles(settings.quoted_words)
    quote_filter = Clues.of(
        settings.quoted_words, words.owners[starts], hashes, ones, ones
    )

    has_long_answer = np.array(
        [len(item.answer) >= settings.closing_words for item in items]
    )
    suffix_hashes = ones.astype(np.uint64)
    for tokens in (words, answers):
        starts, hashes = tokens.shingles(settings.closing_words)
        is_suffix = (
            starts + settings.closing_words
            == tokens.word_bounds[tokens.owners[starts] + 1]
        )
        suffix_hashes[tokens.owners[starts[is_suffix]]] = hashes[is_suffix]
    answer_filter = Clues.of(
        settings.closing_words,
        np.flatnonzero(has_long_answer),
        suffix_hashes[has_long_answer],
        ones,
        ones,
    )

    min_lcs = np.array(
        [
            settings.fewest_common(item, 0 < len(item.answer) < settings.closing_words)
            for item in items
        ]
    )
    min_hits = np.minimum(
        min_lcs, LEAST_CLUES + (CLUE_SHARE * min_lcs).astype(np.int64)
    )
    rarity_order = np.lexsort(
        [-weights[words.hashes >> (64 - TERM_BITS)], words.owners]
    )
    rare_indices = rarity_order[
        concat_ranges(words.word_bounds[:-1], words.counts - min_lcs + min_hits)
    ]
    max_spans = (MAX_SPAN_RATIO * words.counts).astype(np.int64)
    return [
        quote_filter,
        answer_filter,
        Clues.of(
            1,
            words.owners[rare_indices],
            words.shingles(1)[1][rare_indices],
            min_hits,
            max_spans,
        ),
    ]


def _iter_ngrams(words: list[int], length: int) -> Iterator[tuple[int, ...]]:
    return (
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    )
