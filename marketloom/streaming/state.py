"""Exact deduplication and distinct counts on a stream, with one small state row per value.

Both use a streaming aggregation, which partially aggregates duplicates before the shuffle. ``dropDuplicates`` would
send all duplicates of a hot key to one task, and ``collect_set`` would keep a whole group in one state row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions import clock
from marketloom.functions.scalars import ColumnOrName, zero_if_null
from marketloom.operators.joins import null_safe_join
from marketloom.sources.stores import KeyedTable


def aggregate_with_new_flag(
    stream_df: DataFrame, keys: Sequence[ColumnOrName], *agg_exprs: Column
) -> DataFrame:
    """Aggregate a stream by key, adding an ``is_new`` flag for groups first seen in the current micro-batch."""
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(is_new.alias("is_new"), *agg_exprs)
    )


def aggregate_with_members(
    stream_df: DataFrame,
    keys: Sequence[ColumnOrName],
    member_col: str,
    agg_exprs: Mapping[str, Column],
) -> DataFrame:
    """Apply :func:`aggregate_with_new_flag` per group (``member`` is null) and per distinct member of each group."""
    member_expr = F.explode(F.array_distinct(F.array(F.lit(None), member_col)))
    aliased_exprs = [expr.alias(name) for name, expr in agg_exprs.items()]
    return aggregate_with_new_flag(
        stream_df.withColumn("member", member_expr), [*keys, "member"], *aliased_exprs
    )


def upsert_member_counts(
    updates_df: DataFrame, table: KeyedTable, count_col: str, batch_no: int
) -> None:
    """Upsert a micro-batch of :func:`aggregate_with_members` updates, incrementing ``count_col`` per new member.

    The table's first key must be a timestamp. Existing rows are read only for the hours present in the batch.
    """
    is_group_row = F.col("member").isNull()
    metric_cols = [
        name
        for name in updates_df.columns
        if name not in (*table.keys, "member", "is_new")
    ]
    counts_df = updates_df.groupBy(*table.keys).agg(
        *(F.max(F.when(is_group_row, F.col(name))).alias(name) for name in metric_cols),
        F.count_if(~is_group_row & F.col("is_new")).alias(count_col),
    )
    if batch_no:
        hours = updates_df.agg(
            F.collect_set(
                F.unix_seconds(clock.floor_timestamp(table.keys[0], clock.HOUR))
            )
        ).first()[0]
        if not hours:
            return
        existing_df = table.read(before=batch_no).filter(
            _build_hour_filter(table.keys[0], set(hours))
        )
        counts_df = null_safe_join(
            counts_df,
            existing_df.select(*table.keys, F.col(count_col).alias("known")),
            table.keys,
            "left",
        )
        counts_df = counts_df.withColumn(
            count_col, F.col(count_col) + zero_if_null("known")
        ).drop("known")
    table.upsert(counts_df, batch_no)


def _build_hour_filter(time_col: str, hours: set[int]) -> Column:
    """Build a filter for the hours starting at the given epoch seconds, using ranges for Parquet data skipping."""
    starts = sorted(hour for hour in hours if hour - clock.HOUR not in hours)
    ends = sorted(hour + clock.HOUR for hour in hours if hour + clock.HOUR not in hours)
    range_template = f"({time_col} >= timestamp_seconds({{}}) AND {time_col} < timestamp_seconds({{}}))"
    return F.expr(" OR ".join(map(range_template.format, starts, ends)))
