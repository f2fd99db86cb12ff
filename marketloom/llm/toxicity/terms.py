"""Term matching and selection for toxicity detection. A term is a word or a stem such as ``insul*``."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.arrays import lengths_to_offsets, find_run_starts, splitmix64_mix
from marketloom.llm.batches import Columns, map_texts
from marketloom.llm.words import TokenizedTexts

STEM_LENGTHS = range(3, 9)
# Cap the distinct words one text contributes to a stem's support, so that no term depends on a single text.
MOST_WORDS_PER_TEXT = 3
MIN_LOG_LIKELIHOOD_RATIO = 6.0
PASSAGE_WORDS = 256
COUNT_BATCH_BYTES = 2 << 20
SKETCH_SIZE, SHINGLE_LENGTH = 5, 5


class TermIndex:
    """Indexes a batch of texts for term lookup. The word at position i belongs to text ``owners[i]``."""

    def __init__(self, texts: pa.Array) -> None:
        tokens = TokenizedTexts(texts)
        encoded = pa.array(tokens.hashes).dictionary_encode()
        self._word_ids = encoded.indices.to_numpy()
        word_positions = np.zeros(len(encoded.dictionary), np.int64)
        word_positions[self._word_ids] = np.arange(len(self._word_ids))
        self._spelled = pa.array(tokens.spelled(word_positions), pa.string())
        self.owners = tokens.owners
        self.text_sizes = tokens.counts

    def matches(self, vocabulary: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and vocabulary index of each term match, as parallel arrays."""
        vocab_array = pa.array(vocabulary, pa.string())
        term_ids = np.column_stack(
            [pc.index_in(form, vocab_array).fill_null(-1) for form in self._forms()]
        )
        matched_positions = np.flatnonzero((term_ids >= 0).any(1)[self._word_ids])
        term_ids = term_ids[self._word_ids[matched_positions]]
        rows, form_ids = np.nonzero(term_ids >= 0)
        return matched_positions[rows], term_ids[rows, form_ids]

    def bursts(
        self, positions: np.ndarray, group_ids: np.ndarray, num_groups: int
    ) -> np.ndarray:
        """Return the maximum number of distinct words in a single passage for each group of positions.

        Unlike term density, this is not diluted by the rest of a long text. Passages overlap by half.
        """
        stride_ids = (
            positions - lengths_to_offsets(self.text_sizes)[self.owners[positions]]
        ) // (PASSAGE_WORDS // 2)
        max_counts = np.zeros(num_groups, np.int64)
        for passage_ids in (stride_ids // 2, (stride_ids + 1) // 2):
            keys = np.stack([self._word_ids[positions], passage_ids, group_ids])
            keys = keys[:, np.lexsort(keys)]
            keys = keys[1:, find_run_starts(*keys)]
            starts = find_run_starts(*keys)
            np.maximum.at(
                max_counts, keys[1, starts], np.diff(starts, append=keys.shape[1])
            )
        return max_counts

    def tally(self, weights: np.ndarray, targets: np.ndarray) -> Columns:
        """Return each ``term`` with its weighted ``support`` and the ``toxic`` portion of that support."""
        batches = []
        text_word_keys = np.sort(self.owners << 32 | self._word_ids)
        text_ids, word_ids = np.divmod(
            text_word_keys[find_run_starts(text_word_keys)], 1 << 32
        )
        for form in self._forms():
            encoded = form.dictionary_encode()
            term_ids = encoded.indices.fill_null(-1).to_numpy()[word_ids]
            pair_keys, word_counts = np.unique(
                (text_ids << 32 | term_ids)[term_ids >= 0], return_counts=True
            )
            pair_text_ids, term_ids = pair_keys >> 32, pair_keys & 0xFFFFFFFF
            support = (
                np.minimum(word_counts, MOST_WORDS_PER_TEXT) * weights[pair_text_ids]
            )
            sums = (
                np.bincount(term_ids, values).astype(float)
                for values in (support, support * targets[pair_text_ids])
            )
            batches.append(
                pa.record_batch(
                    [encoded.dictionary, *sums], ["term", "support", "toxic"]
                )
            )
        return {
            name: pa.concat_arrays([batch[name] for batch in batches])
            for name in batches[0].column_names
        }

    def _forms(self) -> Iterator[pa.Array]:
        """Yield the distinct words, then their stems at each length, with null for words that are too short."""
        yield self._spelled
        lengths = pc.utf8_length(self._spelled)
        for length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self._spelled, 0, length), "*", ""
            )
            yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


class DiscriminativeTerm(NamedTuple):
    """A term and its precision, rescaled so that 0 is the toxic base rate and 1 is always toxic."""

    term: str
    precision: float


def find_discriminative_terms(
    examples: DataFrame, min_precision: float
) -> list[DiscriminativeTerm]:
    """Return all terms significantly associated with toxic texts, ordered by descending log-likelihood ratio.

    ``examples`` has ``text``, ``weight`` and ``target`` (the probability that the text is toxic). Larger samples
    produce more chance associations, so the threshold grows with the logarithm of the sample size.
    """
    total_weight, toxic_weight = examples.agg(
        F.sum("weight"), F.sum(F.col("weight") * F.col("target"))
    ).first()
    if not total_weight or not 0 < toxic_weight < total_weight:
        return []
    base_rate = toxic_weight / total_weight
    min_llr = max(math.log(total_weight) + 1, MIN_LOG_LIKELIHOOD_RATIO)

    def count_terms(batch: pa.RecordBatch) -> Columns:
        return TermIndex(batch["text"]).tally(
            batch["weight"].to_numpy(), batch["target"].to_numpy()
        )

    def compute_class_llr(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / F.col("support") / expected_rate)
        ).otherwise(0)

    partial_counts = map_texts(
        examples,
        count_terms,
        "term string, support double, toxic double",
        COUNT_BATCH_BYTES,
    )
    terms = partial_counts.groupBy("term").agg(
        F.sum("support").alias("support"), F.sum("toxic").alias("toxic")
    )
    toxic, support = F.col("toxic"), F.col("support")
    llr = F.round(
        compute_class_llr(toxic, base_rate)
        + compute_class_llr(support - toxic, 1 - base_rate),
        6,
    )
    precision = F.round((toxic / support - base_rate) / (1 - base_rate), 6)
    selected_terms = terms.filter(
        (precision >= min_precision) & (llr >= min_llr)
    ).orderBy(llr.desc(), "term")
    return [
        DiscriminativeTerm(*row)
        for row in selected_terms.select("term", precision).collect()
    ]


def downweight_near_duplicates(sample: DataFrame) -> DataFrame:
    """Add a ``weight`` to each text in a bounded sample, equal to the inverse of its near-duplicate count.

    Otherwise every word of a heavily duplicated toxic text would look toxic. The count is the number of sampled
    texts that share a MinHash of its shingles, taking the median over several hash functions.
    """
    minhashes = map_texts(
        sample.select("doc_id", "text"), _compute_minhashes, "doc_id long, mark long"
    )
    collision_counts = minhashes.join(
        F.broadcast(minhashes.groupBy("mark").count()), "mark"
    )
    weights = collision_counts.groupBy("doc_id").agg(
        (1 / F.median("count")).alias("weight")
    )
    return sample.join(F.broadcast(weights), "doc_id", "left").fillna({"weight": 1.0})


def _compute_minhashes(batch: pa.RecordBatch) -> Columns:
    tokens = TokenizedTexts(batch["text"])
    shingle_starts, hashes = tokens.shingles(SHINGLE_LENGTH)
    text_starts = find_run_starts(tokens.owners[shingle_starts])
    minhashes = [
        np.minimum.reduceat(splitmix64_mix(hashes + np.uint64(salt)), text_starts)
        for salt in range(SKETCH_SIZE)
    ]
    text_ids = np.tile(tokens.owners[shingle_starts[text_starts]], SKETCH_SIZE)
    return {
        "doc_id": batch["doc_id"].take(text_ids),
        "mark": np.concatenate(minhashes).view(np.int64),
    }
