"""Skew-resistant row numbers, running aggregates and as-of joins.

A window function sorts all rows of a key in one task. Here the rows are instead range-partitioned by key *and*
sort order, which splits a hot key across as many evenly sized partitions as needed. Each partition computes its own
running aggregates and then merges in the totals of the preceding partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.scalars import ColumnOrName, column, zero_if_null
from marketloom.operators.joins import null_safe_join, union_all
from marketloom.workspace import materialize

SLICE_COLUMN = "_slice"


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be merged."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[ColumnOrName, ColumnOrName], Column]


def sum_of(value: ColumnOrName) -> MergeableAggregate:
    """Build a mergeable sum, which is 0 for empty input."""
    return MergeableAggregate(
        column(value),
        F.sum,
        lambda left, right: zero_if_null(left) + zero_if_null(right),
    )


def max_of(value: ColumnOrName) -> MergeableAggregate:
    """Build a mergeable maximum, which is null for empty input."""
    return MergeableAggregate(column(value), F.max, F.greatest)


def min_of(value: ColumnOrName) -> MergeableAggregate:
    """Build a mergeable minimum, which is null for empty input."""
    return MergeableAggregate(column(value), F.min, F.least)


@dataclass(frozen=True)
class Sliced:
    """Rows range-partitioned by ``keys`` and ``order`` into ``count`` partitions, identified by ``SLICE_COLUMN``."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    count: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> "Sliced":
        """Range-partition ``df``. Tied rows share a partition, so ``order_by`` should include a tie-breaker.

        Range boundaries are sampled, so the input is read twice and the result is checkpointed to keep them fixed.
        """
        partitioned = materialize(
            df.repartitionByRange(*keys, *order_by).withColumn(
                SLICE_COLUMN, F.spark_partition_id()
            )
        )
        return cls(partitioned, keys, order_by, partitioned.rdd.getNumPartitions())

    def with_columns(self, **columns: Column) -> "Sliced":
        return replace(self, rows=self.rows.withColumns(columns))

    def with_preceding(self, **aggregates: MergeableAggregate) -> "Sliced":
        """Add a column for each aggregate, computed over the preceding rows of the same key."""
        preceding_window = (
            Window.partitionBy(SLICE_COLUMN, *self.keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        local_aggs = {
            name: agg.aggregate(agg.value).over(preceding_window)
            for name, agg in aggregates.items()
        }
        df, carry_over = self.rows.withColumns(local_aggs), dict.fromkeys(
            aggregates, F.lit(None)
        )
        if self.count > 1:
            df = null_safe_join(
                df,
                F.broadcast(self._carried(aggregates)),
                [SLICE_COLUMN, *self.keys],
                "left",
            )
            carry_over = {name: F.col("_carried")[name] for name in aggregates}
        merged_aggs = {
            name: agg.merge(name, carry_over[name]) for name, agg in aggregates.items()
        }
        return replace(self, rows=df.withColumns(merged_aggs).drop("_carried"))

    def result(self) -> DataFrame:
        return self.rows.drop(SLICE_COLUMN)

    def _carried(self, aggregates: dict[str, MergeableAggregate]) -> DataFrame:
        """Compute the aggregates that each partition carries over from the preceding partitions.

        Only a partition's first key can start in an earlier one, so there is at most one row per partition.
        """
        df = self.rows
        if self.keys:
            first_keys = (
                df.groupBy(SLICE_COLUMN)
                .agg(F.min(F.struct(*self.keys)).alias("key"))
                .select("key.*")
            )
            df = null_safe_join(df, F.broadcast(first_keys), self.keys, "left_semi")
        partition_totals = df.groupBy(SLICE_COLUMN, *self.keys).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        key_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_totals = F.struct(
            *(
                agg.aggregate(name).over(preceding_window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        carry_over = F.when(F.row_number().over(key_window) > 1, preceding_totals)
        return partition_totals.select(
            SLICE_COLUMN, *self.keys, carry_over.alias("_carried")
        ).filter(F.col("_carried").isNotNull())


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number, ordered by ``order_by`` within each group of ``keys``."""
    counted = Sliced.of(df, keys, order_by).with_preceding(
        **{output_col: sum_of(F.lit(1))}
    )
    return counted.result().withColumn(output_col, F.col(output_col) + 1)


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    forward: bool = False,
) -> DataFrame:
    """Join each probe row to the maximum ``match`` among events with the same key at or before its time.

    With ``forward``, use the minimum ``match`` at or after its time. ``events`` must contain ``keys``, ``time_col``
    and ``match``, usually a struct whose first field is the time. Both sides are unioned into one timeline, so the
    cost is that of a sort regardless of how many probes and events share a key.
    """
    tagged_inputs = [
        probes.withColumn("_is_probe", F.lit(True)),
        events.withColumn("_is_probe", F.lit(False)),
    ]
    timeline = materialize(union_all(tagged_inputs))
    order_by = [
        F.desc(time_col) if forward else F.asc(time_col),
        "_is_probe",
        F.xxhash64(*timeline.columns),
    ]
    nearest_match = min_of("match") if forward else max_of("match")
    matched = (
        Sliced.of(timeline, keys, order_by)
        .with_preceding(_nearest=nearest_match)
        .result()
    )
    return matched.filter("_is_probe").select(
        *probes.columns, F.col("_nearest").alias("match")
    )
