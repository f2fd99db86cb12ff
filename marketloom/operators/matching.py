"""Multi-pattern substring search over many texts without a cross join.

Matches can start mid-word, which rules out a word index. Instead, the phrases are compiled into an Aho-Corasick
automaton, so each task scans its texts once. Tasks reduce matches as they find them, so no row is emitted for a
(search, text) pair that the result does not need. Search sets too large for one broadcast are split into shards, with
one scan per shard.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.joins import get_broadcast_limit, total_bytes, union_all
from marketloom.workspace import (
    materialize,
    materialize_with_metrics,
    distribute_package,
)

AUTOMATON_SIZE_FACTOR = 8
MIN_SHARD_BYTES = 64 << 10
TEXT_BATCH_SIZE = 256
LABEL_COLUMNS = ("category", "brand")

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Searches:
    """A set of distinct searches, each with a ``search_id`` and a ``phrase``. An empty phrase matches every text.

    Texts must have a unique ``ordinal`` and a non-null ``text``. If the searches include ``LABEL_COLUMNS``, their
    non-null values act as additional equality filters.
    """

    rows: DataFrame
    shards: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Searches":
        """Assign search IDs and derive the shard count from the data size. Checkpointing keeps the IDs stable."""
        searches_df = rows.withColumn("search_id", F.monotonically_increasing_id())
        materialized_df, metrics = materialize_with_metrics(
            searches_df, size=total_bytes(rows)
        )
        shard_bytes = max(get_broadcast_limit(rows.sparkSession), MIN_SHARD_BYTES)
        return cls(
            materialized_df,
            max(math.ceil(metrics["size"] * AUTOMATON_SIZE_FACTOR / shard_bytes), 1),
        )

    def totals(self, texts: DataFrame) -> DataFrame:
        """Return ``hit_count`` and ``first_ordinal`` for each search with at least one match."""
        partial_counts = self._scan(
            texts,
            [],
            _count_by_search,
            "search_id long, hit_count long, first_ordinal long",
        )
        return partial_counts.groupBy("search_id").agg(
            F.sum("hit_count").alias("hit_count"),
            F.min("first_ordinal").alias("first_ordinal"),
        )

    def demand(self, texts: DataFrame) -> DataFrame:
        """Return the number of matching ``searches`` and their total ``weight`` for each matched text."""
        partial_counts = self._scan(
            texts,
            ["weight"],
            _count_by_text,
            "ordinal long, searches long, weight long",
        )
        return partial_counts.groupBy("ordinal").agg(
            F.sum("searches").alias("searches"), F.sum("weight").alias("weight")
        )

    def contenders(self, texts: DataFrame) -> DataFrame:
        """Return candidates for each search's first ``depth`` matches, for budgets from ``tightest`` to ``loosest``.

        Texts must have an ``amount``. Each partition prunes a match once ``depth`` earlier ones cost the same or less.
        """
        schema = "search_id long, ordinal long, amount double, depth int"
        return self._scan(
            texts.sortWithinPartitions("ordinal"),
            ["depth", "tightest", "loosest"],
            _select_top_k_candidates,
            schema,
        )

    def _scan(
        self,
        texts: DataFrame,
        extra_cols: list[str],
        reduce_matches: Callable[["Matcher", Batches], Batches],
        schema: str,
    ) -> DataFrame:
        def scan_shard(shard: int) -> DataFrame:
            shard_df = self.rows.filter(
                F.pmod(F.xxhash64("search_id"), F.lit(self.shards)) == shard
            )
            label_cols = [label for label in LABEL_COLUMNS if label in shard_df.columns]
            matcher = Matcher(
                shard_df.select(
                    "search_id", "phrase", *label_cols, *extra_cols
                ).toArrow()
            )
            broadcast_matcher = texts.sparkSession.sparkContext.broadcast(matcher)
            try:
                return materialize(
                    texts.mapInArrow(
                        lambda batches: reduce_matches(
                            broadcast_matcher.value, batches
                        ),
                        schema,
                    )
                )
            finally:
                broadcast_matcher.destroy()

        distribute_package(texts.sparkSession)
        return union_all(map(scan_shard, range(self.shards)))


class Matcher:
    """Aho-Corasick matcher for one shard of searches. ``columns`` holds their remaining columns as NumPy arrays."""

    def __init__(self, searches: pa.Table) -> None:
        phrases = searches["phrase"].combine_chunks().dictionary_encode()
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._everywhere = []
        for phrase_id, phrase in enumerate(phrases.dictionary.to_pylist()):
            if phrase:
                self._automaton.add_word(phrase, phrase_id)
            else:
                self._everywhere.append(phrase_id)
        self._automaton.make_automaton()

        self._labels = {
            name: searches[name].drop_null().unique()
            for name in LABEL_COLUMNS
            if name in searches.column_names
        }
        codes = self._label_codes(searches)
        self._scopes = np.unique(codes > 0, axis=0)
        keys = self._keys(phrases.indices.to_numpy(), codes)
        sort_order = np.argsort(keys)
        self._known = keys[sort_order]
        attributes = searches.drop_columns(["phrase", *self._labels])
        self.columns = {
            name: attributes[name].to_numpy()[sort_order]
            for name in attributes.column_names
        }

    def matches(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield small batches of texts with the text index and search index of each match, ordered by text."""
        for batch in batches if len(self._known) else ():
            for start in range(0, len(batch), TEXT_BATCH_SIZE):
                texts = batch.slice(start, TEXT_BATCH_SIZE)
                phrases_by_text = list(
                    map(self._phrases_in, texts["text"].to_numpy(zero_copy_only=False))
                )
                text_indices = np.repeat(
                    np.arange(len(texts)), list(map(len, phrases_by_text))
                )
                phrase_ids, codes = (
                    np.fromiter(chain.from_iterable(phrases_by_text), np.int64),
                    self._label_codes(texts)[text_indices],
                )
                keys = np.column_stack(
                    [self._keys(phrase_ids, codes * scope) for scope in self._scopes]
                )
                in_scope = np.column_stack(
                    [codes[:, scope].all(1) for scope in self._scopes]
                )
                search_indices = np.searchsorted(self._known, keys).clip(
                    max=len(self._known) - 1
                )
                is_match = in_scope & (self._known[search_indices] == keys)
                yield texts, text_indices[np.nonzero(is_match)[0]], search_indices[
                    is_match
                ]

    def _phrases_in(self, text: str) -> set[int]:
        return {
            *self._everywhere,
            *map(
                itemgetter(1),
                self._automaton.iter(text) if len(self._automaton) else (),
            ),
        }

    def _label_codes(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Encode each row's labels as 1-based indices into the searches' filter values, or 0 if absent."""
        codes = np.zeros((len(rows), len(self._labels)), np.int64)
        for label_idx, (name, filter_values) in enumerate(self._labels.items()):
            codes[:, label_idx] = (
                pc.index_in(rows[name], filter_values).fill_null(-1).to_numpy() + 1
            )
        return codes

    def _keys(self, phrase_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
        keys = phrase_ids.astype(np.int64)
        for label_idx, filter_values in enumerate(self._labels.values()):
            keys = keys * (len(filter_values) + 1) + codes[:, label_idx]
        return keys


def _count_by_search(matcher: Matcher, batches: Batches) -> Batches:
    search_ids = matcher.columns["search_id"]
    counts = np.zeros_like(search_ids)
    first_ordinals = np.full_like(search_ids, np.iinfo(np.int64).max)
    for texts, text_indices, search_indices in matcher.matches(batches):
        np.add.at(counts, search_indices, 1)
        np.minimum.at(
            first_ordinals, search_indices, texts["ordinal"].to_numpy()[text_indices]
        )
    yield pa.record_batch(
        {"search_id": search_ids, "hit_count": counts, "first_ordinal": first_ordinals}
    ).filter(counts > 0)


def _count_by_text(matcher: Matcher, batches: Batches) -> Batches:
    for texts, text_indices, search_indices in matcher.matches(batches):
        counts = np.bincount(text_indices, minlength=len(texts))
        weights = np.zeros(len(texts), np.int64)
        np.add.at(weights, text_indices, matcher.columns["weight"][search_indices])
        yield pa.record_batch(
            {"ordinal": texts["ordinal"], "searches": counts, "weight": weights}
        ).filter(counts > 0)


def _select_top_k_candidates(matcher: Matcher, batches: Batches) -> Batches:
    """Track each search's ``depth`` lowest amounts in a max-heap. Once it is full, emit only matches below its maximum."""
    search_ids, depths, min_budgets, max_budgets = itemgetter(
        "search_id", "depth", "tightest", "loosest"
    )(matcher.columns)
    heaps = defaultdict(list)
    thresholds = np.full(len(search_ids), np.nan)
    for texts, text_indices, search_indices in matcher.matches(batches):
        # Clamp to the minimum budget, since amounts within every budget are equivalent.
        amounts = np.maximum(
            texts["amount"].to_numpy()[text_indices], min_budgets[search_indices]
        )
        candidates = np.flatnonzero(
            (amounts <= max_budgets[search_indices])
            & ~(amounts >= thresholds[search_indices])
        )
        selected = []
        for match_idx, search_idx, amount in zip(
            candidates.tolist(),
            search_indices[candidates].tolist(),
            amounts[candidates].tolist(),
        ):
            heap = heaps[search_idx]
            depth = int(depths[search_idx])
            if len(heap) < depth:
                heapq.heappush(heap, -amount)
            elif heapq.heappushpop(heap, -amount) == -amount:
                continue
            selected.append(match_idx)
            if len(heap) == depth:
                thresholds[search_idx] = -heap[0]
        ordinals = texts["ordinal"].to_numpy()[text_indices[selected]]
        search_indices = search_indices[selected]
        yield pa.record_batch(
            {
                "search_id": search_ids[search_indices],
                "ordinal": ordinals,
                "amount": amounts[selected],
                "depth": depths[search_indices],
            }
        )
