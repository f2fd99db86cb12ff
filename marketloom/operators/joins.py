"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.scalars import zero_if_null
from marketloom.workspace import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.marketloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 << 20
FIELD_OVERHEAD_BYTES = 16
VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")
NUM_SALT_BUCKETS = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes that an operator may broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the uncompressed size of ``df``. Nested values are measured as strings."""
    string_cols = [
        F.col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype.startswith(VARIABLE_WIDTH_TYPES)
    ]
    row_overhead = F.lit(FIELD_OVERHEAD_BYTES * len(df.columns)).cast("long")
    return zero_if_null(
        F.sum(
            sum(
                (zero_if_null(F.octet_length(col)) for col in string_cols), row_overhead
            )
        )
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a stored table is within the broadcast limit, using a scan rather than an estimate."""
    return df.agg(total_bytes(df)).first()[0] <= get_broadcast_limit(df.sparkSession)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and hint a broadcast join if it fits the limit, or a sort-merge join otherwise."""
    materialized_df, metrics = materialize_with_metrics(df, size=total_bytes(df))
    return (
        F.broadcast(materialized_df)
        if metrics["size"] <= get_broadcast_limit(df.sparkSession)
        else materialized_df.hint("merge")
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table with one row per key, spreading each key across ``NUM_SALT_BUCKETS`` salt buckets.

    The salt is a hash of ``salt_cols`` rather than a random number, so a retried task sends each row to the same
    partition. This does not rely on adaptive query execution, which is unavailable in stateful streaming queries.
    """
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(NUM_SALT_BUCKETS)).cast("int")
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], "left").drop(
        "_salt"
    )


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``left_df``.

    Use this to join a per-key result back to that key's rows. Spark broadcasts ``right_df`` if it is small at
    runtime, and otherwise splits skewed partitions. Splitting requires a fresh shuffle on both sides; a plain join
    would reuse an aggregate's partitioning, but a null-safe join never does.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    elif how in ("left_semi", "left_anti"):
        right_df = right_df.select(*keys)
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
