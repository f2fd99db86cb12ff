"""Find exact duplicate passages around seeds that chaining leaves unresolved.

Chaining matches a seed only with its first occurrence. If that occurrence is a short quotation, two later documents
may still share a full passage around the seed. To catch these, every passage-length window around the seed is hashed
in all documents containing it and joined to the window's own first occurrence. This produces at most one row per word
and avoids pairwise comparisons.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.arrays import splitmix64_mix, sliding_window_min, downsample_repeats
from marketloom.llm.batches import Columns, map_texts
from marketloom.llm.words import TokenizedTexts
from marketloom.operators.joins import null_safe_join, materialize_lookup
from marketloom.workspace import Scratch

WINDOW_SCHEMA = (
    "seed long, content long, doc_id long, word int, start long, end long, open boolean"
)
CONTENT_KEY = ["seed", "content"]


def find_exact_passages(
    texts: DataFrame,
    seeds: DataFrame,
    seed_length: int,
    min_words: int,
    scratch: Scratch,
) -> DataFrame:
    """Find exact duplicate passages whose ``seed_length``-word minimizer is a ``seed`` flagged ``open`` in their document.

    ``seeds`` needs a row for every ``doc_id`` containing such a seed, open or not, since any of them can be the source.
    """
    seeds_by_doc = seeds.groupBy("doc_id").agg(
        F.collect_set("seed").alias("seeds"),
        F.collect_set(F.when(F.col("open"), F.col("seed"))).alias("open_seeds"),
    )
    candidate_texts = texts.join(materialize_lookup(seeds_by_doc), "doc_id")
    windows = scratch.table(
        map_texts(
            candidate_texts,
            partial(_extract_seed_windows, seed_length, min_words),
            WINDOW_SCHEMA,
        )
    )
    first_occurrences = windows.groupBy(*CONTENT_KEY).agg(
        F.min(F.struct("doc_id", "word", "start", "end")).alias("source")
    )
    return _merge_adjacent_windows(
        null_safe_join(windows.filter("open"), first_occurrences, CONTENT_KEY).filter(
            "doc_id != source.doc_id"
        ),
        min_words,
    )


def _extract_seed_windows(
    seed_length: int, min_words: int, batch: pa.RecordBatch
) -> Columns:
    """Extract the windows whose minimizer is in their document's ``seeds``.

    Identical overlapping windows are downsampled, keeping enough to cover the text.
    """
    words = TokenizedTexts(batch["text"])
    kmers, (positions, hashes) = np.zeros(len(words.starts), np.uint64), words.shingles(
        seed_length
    )
    kmers[positions] = hashes
    window_starts, content_hashes = words.shingles(min_words)
    seeds = splitmix64_mix(
        sliding_window_min(kmers, min_words - seed_length + 1)[window_starts]
    )
    text_indices = words.owners[window_starts]

    def is_seed_in(column: str, selection: np.ndarray | slice) -> np.ndarray:
        row_indices = np.repeat(np.arange(len(batch)), batch[column].value_lengths())
        return np.isin(
            seeds[selection].view(np.int64) ^ text_indices[selection],
            batch[column].flatten().to_numpy() ^ row_indices,
        )

    selected = np.flatnonzero(is_seed_in("seeds", slice(None)))
    selected = np.sort(
        selected[
            downsample_repeats(
                content_hashes[selected],
                text_indices[selected],
                window_starts[selected],
                min_words,
            )
        ]
    )
    start_idx = window_starts[selected]
    text_idx = text_indices[selected]
    return {
        "seed": seeds[selected].view(np.int64),
        "content": content_hashes[selected].view(np.int64),
        "doc_id": batch["doc_id"].take(text_idx),
        "word": start_idx - words.word_bounds[text_idx],
        "start": words.starts[start_idx] - words.text_bounds[text_idx],
        "end": words.ends[start_idx + min_words - 1] - words.text_bounds[text_idx],
        "open": is_seed_in("open_seeds", selected),
    }


def _merge_adjacent_windows(matches: DataFrame, min_words: int) -> DataFrame:
    """Merge each run of windows that are consecutive in both documents into one passage."""
    alignment_key = ["doc_id", "source_doc_id", "diagonal"]
    aligned = matches.selectExpr(
        "*", "source.doc_id AS source_doc_id", "word - source.word AS diagonal"
    )
    runs = aligned.withColumn(
        "run",
        F.col("word")
        - F.dense_rank().over(Window.partitionBy(*alignment_key).orderBy("word")),
    )
    passages = runs.groupBy(*alignment_key, "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("source.start").alias("source_start"),
        F.max("source.end").alias("source_end"),
        (F.max("word") - F.min("word") + min_words).cast("long").alias("n_words"),
    )
    return passages.drop("diagonal", "run").withColumn("similarity", F.lit(1.0))
