"""Count hits per denylist entry to find unused and redundant entries.

Records and stores are counted per key and combined by inclusion-exclusion (*by id + by SKU - by both*), so entries
that share a hot key are never joined to its individual records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.scalars import non_empty, zero_if_null
from marketloom.operators.denylist import explode_keys
from marketloom.operators.joins import null_safe_join, union_all
from marketloom.operators.moderation import Screen
from marketloom.schemas import PRODUCT_KEYS
from marketloom.workspace import materialize


def count_entry_hits(denylist: DataFrame, products: DataFrame) -> DataFrame:
    """Count the records and stores each entry blocks, and flag it as ``redundant`` if earlier entries cover its keys."""
    entries = denylist.select(
        "entry_seq", *(non_empty(key).alias(key) for key in PRODUCT_KEYS)
    )
    blocked = materialize(
        Screen.of(denylist)
        .banned(products)
        .groupBy(*PRODUCT_KEYS, "store_id")
        .agg(F.count("*").alias("hits"), F.max("msg_ts").alias("last_hit"))
    )
    key_pairs = materialize(_summarize_key_pairs(entries, blocked))
    shared_hits = blocked.groupBy(*PRODUCT_KEYS).agg(F.sum("hits").alias("shared_hits"))
    join_keys = list(PRODUCT_KEYS)
    overlaps = key_pairs.join(shared_hits, join_keys, "left").join(
        _count_shared_stores(key_pairs, blocked), join_keys, "left"
    )

    def count_union(measure: str) -> Column:
        return (
            zero_if_null(f"by_product_id.{measure}")
            + zero_if_null(f"by_sku.{measure}")
            - zero_if_null(f"shared_{measure}")
        )

    max_first_entry_seq = F.greatest("by_product_id.first_entry", "by_sku.first_entry")
    return null_safe_join(entries, overlaps, PRODUCT_KEYS).select(
        "entry_seq",
        count_union("hits").alias("hits"),
        count_union("stores").alias("stores"),
        F.greatest("by_product_id.last_hit", "by_sku.last_hit").alias("last_hit"),
        (~max_first_entry_seq.eqNullSafe(F.col("entry_seq"))).alias("redundant"),
    )


def _summarize_key_pairs(entries: DataFrame, blocked: DataFrame) -> DataFrame:
    """Return the entries' distinct key pairs, with each key's hit totals and the first entry that lists it."""
    totals = F.struct(
        zero_if_null(F.sum("hits")).alias("hits"),
        F.count_distinct("store_id").alias("stores"),
        F.max("last_hit").alias("last_hit"),
        F.min("entry_seq").alias("first_entry"),
    )
    key_pairs = entries.select(*PRODUCT_KEYS).distinct()
    for key in PRODUCT_KEYS:
        key_totals = (
            union_all([blocked, entries])
            .filter(F.col(key) != "")
            .groupBy(key)
            .agg(totals.alias(f"by_{key}"))
        )
        key_pairs = null_safe_join(key_pairs, key_totals, [key], "left")
    return key_pairs


def _count_shared_stores(key_pairs: DataFrame, blocked: DataFrame) -> DataFrame:
    """Count the stores blocked by both keys of a pair. Join on the key with fewer stores, then semi-join on the other."""
    stores = explode_keys(
        blocked.filter(F.col("store_id").isNotNull()), "store_id"
    ).distinct()
    key_structs = [
        F.struct(f"by_{key}.stores", F.lit(key).alias("kind"), F.col(key).alias("key"))
        for key in PRODUCT_KEYS
    ]
    ordered_pairs = key_pairs.select(
        *PRODUCT_KEYS,
        F.least(*key_structs).alias("fewer"),
        F.greatest(*key_structs).alias("more"),
    )
    expanded = null_safe_join(
        ordered_pairs.dropna().select(*PRODUCT_KEYS, "fewer.*", "more"),
        stores,
        ["kind", "key"],
    )
    probes = expanded.select(*PRODUCT_KEYS, "more.*", "store_id")
    shared_stores = null_safe_join(
        probes, stores, ["kind", "key", "store_id"], "left_semi"
    )
    return shared_stores.groupBy(*PRODUCT_KEYS).agg(F.count("*").alias("shared_stores"))
