"""Detection and removal of passages duplicated across documents, exactly or with small edits.

1. Winnowing (Schleimer et al., 2003) selects seeds from the word k-mers of each text. Short seeds tolerate edits. Long
   seeds, half a passage in length, stay selective in a corpus so large that every short phrase has occurred before.
2. Each seed is joined to its first occurrence in the corpus, so a passage in n documents costs n matches, not n².
3. The matches between two documents are chained with gap penalties.
4. Only the text around candidate chains is fetched and aligned word by word.
5. Long seeds that produced no passage are checked for exact matches against their other occurrences.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm import chaining, exact_repeats
from marketloom.llm.arrays import (
    run_start_per_element,
    splitmix64_mix,
    sliding_window_min,
    downsample_repeats,
)
from marketloom.llm.batches import (
    Columns,
    rows_to_columns,
    map_partitions,
    map_texts,
    select_texts,
)
from marketloom.llm.words import TokenizedTexts
from marketloom.operators.joins import null_safe_join, materialize_lookup, union_all
from marketloom.workspace import Scratch, materialize_as_table

SEED_SCHEMA = "seed long, doc_id long, position long, again boolean"
CHAIN_SCHEMA = "doc_id long, source_id long, first int, last int, source_first int, source_last int, runs array<array<int>>"
CHAIN_KEY = ["doc_id", "source_id", "first", "source_first"]
PASSAGE_SCHEMA = (
    "doc_id long, source_doc_id long, start long, end long, source_start long, source_end long, "
    "n_words long, similarity double"
)
# A position packs the word index into the upper 32 bits of a long and its code point offset into the lowest 31 bits.
# The remaining bit flags a strong seed: one that covers enough words to be worth aligning on its own.
STRONG_SEED_FLAG = 1 << 31
MARGIN_CHARACTERS_PER_WORD = 12
PAGE_SIZE = 1 << 15


@dataclass(frozen=True)
class DuplicatePassageFinder:
    """Finds duplicate passages of at least ``min_words`` words with word similarity of at least ``min_similarity``.

    Word comparison ignores case and punctuation. One of every ``window`` consecutive k-mers of ``seed_length`` words
    is a seed, so two texts share a seed wherever they match on ``window + seed_length - 1`` consecutive words. A chain
    allows gaps of at most ``max_gap`` words between seeds.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    seed_length: int = 5
    window: int = 8
    max_gap: int = 64

    def find(self, documents: DataFrame) -> DataFrame:
        """Return one row per passage that also appears in a document with a smaller id, ``source_doc_id``.

        The source is the first document containing one of the passage's seeds or, as a fallback, its exact words, so
        every document that duplicates ``min_words`` words exactly is reported. Ranges are end-exclusive code point
        offsets and may overlap. ``n_words`` is the word count, and ``similarity`` is 1 for an exact match.

        Null, empty and short texts produce no passages, nor do rows with a null id. Rows sharing an id are treated as
        one document, which is never its own source. Empty input returns no rows.
        """
        texts = select_texts(documents).dropna(subset="doc_id")
        with Scratch() as scratch:
            with Scratch() as seed_scratch:
                seeds = seed_scratch.table(map_texts(texts, self._seeds, SEED_SCHEMA))
                shared_seeds = scratch.table(
                    seeds.join(
                        seed_scratch.table(_find_first_occurrences(seeds)), "seed"
                    ).drop("again")
                )
            candidate_pairs = self._promising(
                shared_seeds.filter("doc_id != source_id")
            )
            chains = scratch.table(
                map_partitions(candidate_pairs, self._chains, CHAIN_SCHEMA)
            )
            aligned = scratch.table(
                map_texts(
                    self._with_excerpts(chains, texts), self._passages, PASSAGE_SCHEMA
                )
            )
            unresolved = _find_unresolved_seeds(shared_seeds, aligned, scratch)
            exact = exact_repeats.find_exact_passages(
                texts, unresolved, self._long_length, self.min_words, scratch
            )
            return materialize_as_table(
                aligned.distinct().unionByName(_filter_uncovered_ranges(exact, aligned))
            )

    @property
    def _long_length(self) -> int:
        """Length of a long seed in words. Any ``min_words`` consecutive words contain a long seed."""
        return self.min_words // 2 + 1

    @property
    def _min_span(self) -> int:
        """Minimum number of words a chain's seeds must span, allowing for edits that remove seeds at both ends."""
        return min(self.min_words // 3, self.min_words - 2 * (self.window - 1))

    @property
    def _margin(self) -> int:
        """Number of code points an alignment may extend on either side of its chain."""
        return MARGIN_CHARACTERS_PER_WORD * (
            self.min_words + self.window + self.seed_length
        )

    def _seeds(self, batch: pa.RecordBatch) -> Columns:
        """Extract the short and long seeds of each text, ordered by position."""
        words = TokenizedTexts(batch["text"])
        long_length = self._long_length
        tiers = [
            self._tier(words, self.seed_length, self.window),
            self._tier(words, long_length, self.min_words - long_length + 1),
        ]
        starts, seeds, is_strong, is_reemitted = map(np.concatenate, zip(*tiers))
        order = np.argsort(starts, kind="stable")
        starts, text_indices = starts[order], words.owners[starts[order]]
        word_indices = starts - words.word_bounds[text_indices]
        char_offsets = words.starts[starts] - words.text_bounds[text_indices]
        return {
            "seed": seeds[order].view(np.int64),
            "doc_id": batch["doc_id"].take(text_indices),
            "position": word_indices << 32
            | is_strong[order] * STRONG_SEED_FLAG
            | char_offsets,
            "again": is_reemitted[order],
        }

    def _tier(
        self, words: TokenizedTexts, length: int, window: int
    ) -> tuple[np.ndarray, ...]:
        """Return the start word indices, hashes, strong flags and re-emitted flags for seeds of one length.

        The n-th occurrence of a k-mer in a text is a separate seed, which keeps copies of repetitive text on one
        diagonal. An occurrence at least ``min_words`` after the previous one is also re-emitted as a first occurrence,
        in case the source contains that passage only once.
        """
        starts, hashes = words.shingles(length)
        selected = _winnow(hashes, words.owners[starts], window)
        starts = starts[selected]
        hashes = hashes[selected]

        # Winnowing selects all tied k-mers, but one per window is enough.
        sampled = downsample_repeats(hashes, words.owners[starts], starts, window)
        starts, hashes = starts[sampled], hashes[sampled]

        occurrences = np.arange(len(starts)) - run_start_per_element(
            hashes, words.owners[starts]
        )
        distant_repeats = np.flatnonzero(
            (occurrences > 0) & (np.diff(starts, prepend=0) >= self.min_words)
        )
        emitted = np.concatenate([np.arange(len(starts)), distant_repeats])
        occurrences = np.pad(occurrences, (0, len(distant_repeats)))
        is_reemitted = np.arange(len(emitted)) >= len(starts)
        is_strong = length + occurrences * window >= min(
            self._min_span + self.seed_length, self._long_length
        )
        return (
            starts[emitted],
            splitmix64_mix(hashes[emitted] + occurrences.astype(np.uint64)),
            is_strong,
            is_reemitted,
        )

    def _promising(self, matches: DataFrame) -> DataFrame:
        """Collect sorted matches per candidate document pair. Each array is bounded by one document's seed count."""
        word_index = F.shiftright("position", 32)
        pairs = matches.groupBy("doc_id", "source_id").agg(
            F.sort_array(F.collect_set(F.struct("position", "source_position"))).alias(
                "matches"
            ),
            (
                F.max(word_index) - F.min(word_index) + self.seed_length
                >= self._min_span
            ).alias("long"),
            F.bool_or(F.col("position").bitwiseAND(STRONG_SEED_FLAG) != 0).alias(
                "strong"
            ),
        )
        return pairs.filter("long OR strong").select("doc_id", "source_id", "matches")

    def _chains(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows, offset = [], 0
            positions = np.stack(
                [side.to_numpy() for side in batch["matches"].flatten().flatten()]
            )
            sizes = batch["matches"].value_lengths().to_pylist()
            for doc_id, source_id, size in zip(
                batch["doc_id"].to_pylist(), batch["source_id"].to_pylist(), sizes
            ):
                pair_positions, offset = (
                    positions[:, offset : offset + size],
                    offset + size,
                )
                rows += (
                    (doc_id, source_id, *chain)
                    for chain in self._chains_of_pair(pair_positions)
                )
            yield rows_to_columns(rows, CHAIN_SCHEMA)

    def _chains_of_pair(self, positions: np.ndarray) -> Iterator[tuple]:
        """Yield each candidate chain's first and last seed offsets in both texts and its runs relative to its start."""
        word_indices = (positions >> 32).tolist()
        char_offsets = (positions % STRONG_SEED_FLAG).tolist()
        strong_indices = set(
            compress(word_indices[0], (positions[0] & STRONG_SEED_FLAG).tolist())
        )
        runs = chaining.merge_diagonal_runs(zip(*word_indices), self.max_gap)
        offsets, source_offsets = (
            dict(zip(*side)) for side in zip(word_indices, char_offsets)
        )
        for chain in chaining.find_chains(runs, self.seed_length, self.max_gap):
            (first, source_first, _), (start, source_start, length) = (
                chain[0],
                chain[-1],
            )
            last = start + length - 1
            source_last = source_start + length - 1
            span = min(last - first, source_last - source_first) + self.seed_length
            if span >= self._min_span or not strong_indices.isdisjoint(
                range(first, last + 1)
            ):
                relative_runs = [
                    [run.start - first, run.source - source_first, run.length]
                    for run in chain
                ]
                yield offsets[first], offsets[last], source_offsets[
                    source_first
                ], source_offsets[source_last], relative_runs

    def _with_excerpts(self, chains: DataFrame, texts: DataFrame) -> DataFrame:
        """Add the ``text`` and ``source_text`` around each chain in a single scan of the corpus."""

        def build_page_requests(
            id_col: str, first_col: str, last_col: str
        ) -> DataFrame:
            begin = F.greatest(F.col(first_col) - self._margin, F.lit(0))
            end = F.col(last_col) + self._margin
            page = F.explode(
                F.sequence(F.floor(begin / PAGE_SIZE), F.floor(end / PAGE_SIZE))
            ).alias("page")
            return chains.select(
                *CHAIN_KEY,
                F.col(id_col).alias("owner"),
                begin.alias("begin"),
                end.alias("end"),
                page,
            )

        def assemble_excerpt(id_col: str) -> Column:
            parts = F.collect_set(
                F.when(F.col("owner") == F.col(id_col), F.struct("page", "part"))
            )
            return F.array_join(F.sort_array(parts)["part"], "")

        requests = [
            build_page_requests("doc_id", "first", "last"),
            build_page_requests("source_id", "source_first", "source_last"),
        ]
        pages = _split_into_pages(texts).join(
            materialize_lookup(union_all(requests)), ["owner", "page"]
        )
        part_start, part_end = (
            F.greatest(F.col(bound) - F.col("page") * PAGE_SIZE, F.lit(0))
            for bound in ("begin", "end")
        )
        fragments = pages.select(
            *CHAIN_KEY,
            "owner",
            "page",
            F.substr("text", part_start + 1, part_end - part_start).alias("part"),
        )
        return (
            union_all([fragments, chains.select(*CHAIN_KEY, "runs")])
            .groupBy(*CHAIN_KEY)
            .agg(
                assemble_excerpt("doc_id"), assemble_excerpt("source_id"), F.max("runs")
            )
            .toDF(*CHAIN_KEY, "text", "source_text", "runs")
        )

    def _passages(self, batch: pa.RecordBatch) -> Columns:
        rows = []
        texts = TokenizedTexts(batch["text"])
        source_texts = TokenizedTexts(batch["source_text"])
        for text_index, chain in enumerate(
            batch.select([*CHAIN_KEY, "runs"]).to_pylist()
        ):
            target = Excerpt.of(texts, text_index, chain["first"], self._margin)
            source = Excerpt.of(
                source_texts, text_index, chain["source_first"], self._margin
            )
            runs = [
                chaining.DiagonalRun(
                    target.anchor + run[0], source.anchor + run[1], run[2]
                )
                for run in chain["runs"]
            ]
            pairs = chaining.align(target.hashes, source.hashes, runs, self.seed_length)
            for first, last, similarity in chaining.find_similar_segments(
                pairs, self.min_words, self.min_similarity
            ):
                (begin, source_begin), (end, source_end) = pairs[first], pairs[last]
                ranges = (
                    target.starts[begin],
                    target.ends[end],
                    source.starts[source_begin],
                    source.ends[source_end],
                )
                rows.append(
                    (
                        chain["doc_id"],
                        chain["source_id"],
                        *ranges,
                        end - begin + 1,
                        similarity,
                    )
                )
        return rows_to_columns(rows, PASSAGE_SCHEMA)


@dataclass(frozen=True)
class Excerpt:
    """The words around a chain, with their code point offsets in the full text. The chain starts at word ``anchor``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchor: int

    @classmethod
    def of(
        cls, words: TokenizedTexts, text_index: int, chain_start: int, margin: int
    ) -> "Excerpt":
        word_slice = slice(*words.word_bounds[text_index : text_index + 2])
        shift = max(chain_start - margin, 0) - words.text_bounds[text_index]
        starts = words.starts[word_slice] + shift
        return cls(
            words.hashes[word_slice],
            starts,
            words.ends[word_slice] + shift,
            int(starts.searchsorted(chain_start)),
        )


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the ranges returned by :meth:`DuplicatePassageFinder.find` from each document's ``text``.

    The first occurrence of each passage is preserved, as are null texts, all rows and all other columns.
    """
    ranges = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts")
    )
    joined = documents.select("doc_id", F.struct("*").alias("row")).join(
        materialize_lookup(ranges), "doc_id", "left"
    )
    text = F.col("row.text")

    def remove_range(acc: Column, span: Column) -> Column:
        preceding_text = F.substr(
            text, acc["done"] + 1, F.greatest(span["start"] - acc["done"], F.lit(0))
        )
        return F.struct(
            F.concat(acc["kept"], preceding_text).alias("kept"),
            F.greatest(acc["done"], span["end"]).alias("done"),
        )

    initial = F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("done"))
    cleaned_text = F.aggregate(
        "cuts",
        initial,
        remove_range,
        lambda acc: F.concat(acc["kept"], F.substr(text, acc["done"] + 1)),
    )
    return joined.select(
        F.col("row").withField("text", F.coalesce(cleaned_text, text)).alias("row")
    ).select("row.*")


def _split_into_pages(texts: DataFrame) -> DataFrame:
    """Split texts into pages of ``PAGE_SIZE`` code points to bound substring cost, which grows with the offset."""
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PAGE_SIZE}}}"), 0)
    pages = F.when(F.octet_length("text") > PAGE_SIZE, chunks).otherwise(
        F.array("text")
    )
    return texts.select(
        F.col("doc_id").alias("owner"), F.posexplode(pages).alias("page", "text")
    )


def _winnow(hashes: np.ndarray, text_indices: np.ndarray, window: int) -> np.ndarray:
    """Return the indices of hashes that are the minimum of some ``window`` consecutive hashes in the same text."""
    minima = sliding_window_min(hashes, window)
    selected = np.zeros(len(hashes), bool)
    n_windows = len(minima)
    same_text = text_indices[:n_windows] == text_indices[window - 1 :]
    for offset in range(window):
        selected[offset : offset + n_windows] |= same_text & (
            hashes[offset : offset + n_windows] == minima
        )
    return np.flatnonzero(selected)


def _filter_uncovered_ranges(ranges: DataFrame, passages: DataFrame) -> DataFrame:
    """Return ranges not contained in any passage of their document. Joins by page to scale to long texts."""
    pages = F.explode(
        F.sequence(
            F.floor(F.col("start") / PAGE_SIZE), F.floor(F.col("end") / PAGE_SIZE)
        )
    )
    paged_passages = passages.select("doc_id", "start", "end", pages).toDF(
        "doc_id", "cover_start", "cover_end", "page"
    )
    is_covered = (F.col("cover_start") <= F.col("start")) & (
        F.col("end") <= F.col("cover_end")
    )
    paged_ranges = ranges.withColumn("page", F.floor(F.col("start") / PAGE_SIZE))
    return null_safe_join(
        paged_ranges, paged_passages, ["doc_id", "page"], "left_anti", where=is_covered
    ).drop("page")


def _find_unresolved_seeds(
    shared_seeds: DataFrame, passages: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return all documents for each strong seed with a match that no passage covers. ``open`` flags those matches."""
    strong_seeds = shared_seeds.filter(
        F.col("position").bitwiseAND(STRONG_SEED_FLAG) != 0
    )
    start = F.col("position") % STRONG_SEED_FLAG
    matches = strong_seeds.filter("doc_id != source_id").withColumns(
        {"start": start, "end": start + 1}
    )
    unresolved = scratch.table(
        _filter_uncovered_ranges(matches, passages).select(
            "seed", "doc_id", F.lit(True).alias("open")
        )
    )
    occurrences = null_safe_join(
        strong_seeds.select("seed", "doc_id"),
        unresolved.select("seed").distinct(),
        ["seed"],
        "left_semi",
    )
    return unresolved.unionByName(occurrences.withColumn("open", F.lit(False)))


def _find_first_occurrences(seeds: DataFrame) -> DataFrame:
    """Find the first occurrence of each seed shared across documents. Map-side aggregation handles hot seeds."""
    seed_stats = (
        seeds.filter("NOT again")
        .groupBy("seed")
        .agg(
            F.min("doc_id").alias("source_id"),
            F.min_by("position", "doc_id").alias("source_position"),
            F.max("doc_id").alias("latest_id"),
        )
    )
    return seed_stats.filter("source_id != latest_id").drop("latest_id")
