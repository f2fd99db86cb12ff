"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Manku et al., 2007).

If two fingerprints differ in at most ``d`` bits and are split into ``d + m`` blocks, at least ``m`` blocks are equal.
So fingerprints are joined on every choice of ``m`` blocks, and the Hamming distance is verified within each bucket.

Fingerprints are deduplicated before the join. Oversized buckets are split the same way on the bits that vary within
them, so no near-duplicate pair is lost. Each task emits a spanning forest of its matches rather than every pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketloom.functions.scalars import ColumnOrName
from marketloom.llm.arrays import balanced_slices, lengths_to_offsets, concat_ranges
from marketloom.llm.batches import Columns, map_partitions, apply_text_udf
from marketloom.operators.graph import find_connected_components, find_component_roots
from marketloom.operators.joins import null_safe_join, materialize_lookup, union_all
from marketloom.workspace import Scratch, materialize_as_table

BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 16
PAIRS_PER_BATCH = 1 << 20
BUCKET_KEY = ["mask", "key"]


def fingerprint(text: ColumnOrName = "text", shingle_length: int = 3) -> Column:
    """Compute the SimHash of a text as a long. A bit is set if more than half of the XXH64 shingle hashes set it.

    Words are split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_length`` words joined by spaces
    and is counted once per occurrence. A shorter text is a single shingle, and a null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> np.ndarray:
        packed = b"".join(
            _fingerprint(text, shingle_length)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return np.frombuffer(packed, np.int64)

    return apply_text_udf(compute_fingerprints, "long", text)


def find_near_duplicates(
    documents: DataFrame,
    shingle_length: int = 3,
    max_distance: int = 3,
    key_blocks: int = 3,
    bucket_limit: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints match if they differ in at most ``max_distance`` bits. ``key_blocks`` and ``bucket_limit`` only affect
    performance: the defaults produce 20 keys of about 32 bits, which keeps buckets small up to about 10^11 documents.

    Null and blank texts share fingerprint 0 and are matched normally. Duplicate rows are preserved. Rows with a null
    id are matched too, but ``component_id`` is null only if every id in the component is. Empty input returns no rows.
    """
    fingerprints = materialize_as_table(
        documents.select(
            "doc_id", fingerprint(shingle_length=shingle_length).alias("fingerprint")
        )
    )
    with Scratch() as scratch:
        distinct = scratch.table(fingerprints.select("fingerprint").distinct())
        components = find_connected_components(
            find_near_duplicate_edges(distinct, max_distance, key_blocks, bucket_limit)
        )
    joined = fingerprints.join(
        materialize_lookup(components.toDF("fingerprint", "group")),
        "fingerprint",
        "left",
    )
    members = joined.withColumn("group", F.coalesce("group", "fingerprint"))
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return null_safe_join(members, component_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_length: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the minimum id in each :func:`find_near_duplicates` component, with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id are kept once per distinct text.
    """
    components = find_near_duplicates(documents, shingle_length, max_distance)
    is_canonical = F.bool_or(
        F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id"))
    )
    id_stats = components.groupBy("doc_id").agg(
        is_canonical.alias("leads"), F.count("*").alias("rows")
    )
    flagged_ids = materialize_lookup(
        id_stats.filter("NOT leads OR rows > 1").select("doc_id", "leads")
    )
    same_id = documents["doc_id"].eqNullSafe(flagged_ids["doc_id"])
    unique_docs = documents.join(flagged_ids, same_id, "left_anti")
    duplicate_ids = flagged_ids.filter("leads")
    if duplicate_ids.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        documents.join(duplicate_ids, same_id, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, key_blocks: int, bucket_limit: int
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints that give the same components as all matching pairs."""
    if not 0 <= max_distance <= BITS - key_blocks:
        raise ValueError(f"max_distance must lie between 0 and {BITS - key_blocks}")
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in build_block_masks(-1, max_distance, key_blocks)
        )
    )
    keyed, completed_levels = _explode_bucket_keys(fingerprints, masks), []
    # More than 2**max_distance distinct fingerprints always vary in enough bits to allow another split.
    is_oversized = F.col("size") > max(bucket_limit, 2**max_distance)
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    while True:
        sizes = keyed.groupBy(*BUCKET_KEY).agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        refine = partial(_refine_masks, max_distance)
        splits = materialize_lookup(
            map_partitions(
                sizes.filter(is_oversized),
                refine,
                "mask long, key long, finer array<long>",
            )
        )
        if splits.isEmpty():
            break
        completed_levels.append(keyed.join(splits, BUCKET_KEY, "left_anti"))
        keyed = materialize_as_table(
            _explode_bucket_keys(
                keyed.join(splits, BUCKET_KEY), F.col("finer")
            ).distinct()
        )
    buckets = union_all(
        level.groupBy(*BUCKET_KEY).agg(F.collect_list("fingerprint").alias("members"))
        for level in [*completed_levels, keyed]
    )
    candidate_buckets = buckets.filter(F.size("members") > 1).select("members")
    return map_partitions(
        candidate_buckets, partial(_verify_buckets, max_distance), "a long, b long"
    )


def build_block_masks(
    varying_bits: int, max_distance: int, key_blocks: int
) -> list[int]:
    """Build signed masks of ``key_blocks`` blocks of ``varying_bits``. Any matching pair agrees on at least one."""
    bits = [1 << position for position in range(BITS - 1)] + [-(1 << BITS - 1)]
    bits, n_blocks = [
        bit for bit in bits if varying_bits & bit
    ], max_distance + key_blocks
    return [
        sum(blocks)
        for blocks in combinations(
            [sum(bits[i::n_blocks]) for i in range(n_blocks)], key_blocks
        )
    ]


def _fingerprint(text: bytes, shingle_length: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_length, len(words))))),
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), SHINGLES_PER_BATCH
    ):
        bit_counts += (
            np.unpackbits(np.array(hashes, np.uint64).view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _explode_bucket_keys(fingerprints: DataFrame, masks: Column) -> DataFrame:
    """Return one row per fingerprint and mask, repartitioning first because the explode multiplies the row count."""
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    exploded = fingerprints.repartition(n_partitions, "fingerprint").select(
        "fingerprint", F.explode(masks).alias("mask")
    )
    return exploded.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _refine_masks(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield finer masks for each bucket, each combining all of its constant bits with one block of varying bits."""
    for batch in batches:
        masks = [
            [~varying | block for block in build_block_masks(varying, max_distance, 1)]
            for varying in batch["varying"].tolist()
        ]
        yield {"mask": batch["mask"], "key": batch["key"], "finer": masks}


def _verify_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Check pairwise Hamming distances within each bucket and yield a spanning forest of the matches."""
    for batch in batches:
        fingerprints = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        distinct, nodes = np.unique(fingerprints, return_inverse=True)
        indices = np.arange(len(fingerprints))
        roots = np.arange(len(distinct))
        pair_counts = np.repeat(lengths_to_offsets(sizes)[1:], sizes) - indices - 1
        for chunk in balanced_slices(pair_counts, PAIRS_PER_BATCH):
            left = np.repeat(indices[chunk], pair_counts[chunk])
            right = concat_ranges(indices[chunk] + 1, pair_counts[chunk])
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = find_component_roots(
                len(roots), roots[nodes[left[is_match]]], roots[nodes[right[is_match]]]
            )[roots]
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield {"a": distinct[non_roots], "b": distinct[roots[non_roots]]}
