"""Find the top-k items within each request's budget, without joining requests to items.

Each item has a group key (``shelf``), an ``amount`` and a rank given by ``(tier, ordinal)``, lowest first.
Its ``depth`` is the largest k requested for its group. With a group's items and requests sorted together by
amount, a single scan that maintains a running top-k answers every request.
"""

from bisect import insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from marketloom.functions.scalars import INFINITY, finite_or_null, normalize_case
from marketloom.operators.joins import union_all
from marketloom.operators.ordering import SLICE_COLUMN, Sliced
from marketloom.schemas import INT, LONG, build_struct
from marketloom.workspace import materialize

ITEM_COLUMNS = ("shelf", "amount", "tier", "ordinal", "depth")
SORT_COLUMNS = ("amount", "is_ask", "tier", "ordinal")
TOP_ITEMS_TYPE = ArrayType(build_struct(tier=INT, ordinal=LONG))


def normalized_catalog_columns() -> list[Column]:
    """Return case-normalized category and brand, plus amount. Unpriced rows fit only an unlimited budget."""
    amount = F.coalesce(finite_or_null("price.amount"), F.lit(INFINITY))
    return [
        normalize_case("category").alias("category"),
        normalize_case("brand").alias("brand"),
        amount.alias("amount"),
    ]


def apply_scope(df: DataFrame) -> DataFrame:
    """Null out ``category`` unless ``by_category`` is set, and ``brand`` unless ``by_brand`` is set.

    The remaining values identify the row's group. Rows with a null in a column that their scope requires are dropped.
    """
    for dimension in ("category", "brand"):
        in_scope = F.col(f"by_{dimension}")
        df = df.filter(~in_scope | F.col(dimension).isNotNull()).withColumn(
            dimension, F.when(in_scope, F.col(dimension))
        )
    return df


def contenders(items: DataFrame) -> DataFrame:
    """Prune items that can never be in the top-k because ``depth`` better-ranked items cost no more.

    Pruning is local to each partition, so it needs no shuffle. The result is checkpointed for :func:`top_k_within_budget`.
    """
    return materialize(
        _scan_top_k(
            items.select(*ITEM_COLUMNS, F.lit(False).alias("is_ask")), answering=False
        ).select(*ITEM_COLUMNS)
    )


def top_k_within_budget(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Add a ``best`` array to each request: the top ``depth`` items in its ``shelf`` priced within its ``amount``.

    A large group is range-partitioned into slices by amount, each seeded with the top items of the preceding slices.
    """
    combined = union_all(
        [
            items.withColumn("is_ask", F.lit(False)),
            requests.withColumn("is_ask", F.lit(True)),
        ]
    )
    sliced = Sliced.of(
        combined, ["shelf"], [*SORT_COLUMNS, F.xxhash64(*requests.columns)]
    )
    df = sliced.rows
    if sliced.count > 1:
        df = union_all([df, _get_carryover_items(df)]).repartitionById(
            sliced.count, SLICE_COLUMN
        )
    return _scan_top_k(df, answering=True).select(*requests.columns, "best")


def _get_carryover_items(df: DataFrame) -> DataFrame:
    """For each slice, return the top items of its group's earlier slices, priced at -infinity to fit any budget.

    This reuses the top-k scan on a smaller input: each slice's top items, with the slice index as their amount.
    """
    rank_window = Window.partitionBy(SLICE_COLUMN, "shelf").orderBy("tier", "ordinal")
    ranked = df.filter(~F.col("is_ask")).withColumn(
        "place", F.row_number().over(rank_window)
    )
    top_items = ranked.filter(F.col("place") <= F.col("depth")).select(
        *ITEM_COLUMNS, "is_ask", SLICE_COLUMN
    )
    slice_requests = (
        df.filter("is_ask")
        .groupBy("shelf", "is_ask", SLICE_COLUMN)
        .agg(F.max("depth").alias("depth"))
    )
    combined = union_all([top_items, slice_requests]).withColumn(
        "amount", F.col(SLICE_COLUMN) - F.col("is_ask").cast("double")
    )
    return _scan_top_k(combined.repartition("shelf"), answering=True).select(
        SLICE_COLUMN,
        "shelf",
        F.lit(-INFINITY).alias("amount"),
        F.lit(False).alias("is_ask"),
        "depth",
        F.inline("best"),
    )


def _scan_top_k(df: DataFrame, answering: bool) -> DataFrame:
    """Scan each partition in sorted order, maintaining a running top-k per group.

    If ``answering``, return the requests with their top items. Otherwise return the items that ever entered the top-k.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k_type = pa.list_(
            pa.struct([("tier", pa.int32()), ("ordinal", pa.int64())])
        )
        current_key, top_k = None, []
        for batch in batches:
            output_indices, request_results = [], []
            arrays = (
                batch["shelf"],
                batch["is_ask"],
                batch["tier"].fill_null(0),
                batch["ordinal"].fill_null(0),
                batch["depth"],
            )
            columns = (
                values.to_numpy(zero_copy_only=False).tolist() for values in arrays
            )
            for row_index, (group_key, is_request, tier, ordinal, k) in enumerate(
                zip(*columns)
            ):
                if group_key != current_key:
                    current_key, top_k = group_key, []
                if is_request:
                    output_indices.append(row_index)
                    request_results.append(top_k[:k])
                elif len(top_k) < k or (tier, ordinal) < top_k[-1]:
                    insort(top_k, (tier, ordinal))
                    del top_k[k:]
                    if not answering:
                        output_indices.append(row_index)
            result = batch.take(pa.array(output_indices, pa.int64()))
            yield (
                result.append_column("best", pa.array(request_results, top_k_type))
                if answering
                else result
            )

    schema = build_struct(*df.schema, best=TOP_ITEMS_TYPE) if answering else df.schema
    return df.sortWithinPartitions("shelf", *SORT_COLUMNS).mapInArrow(
        scan_partition, schema
    )
