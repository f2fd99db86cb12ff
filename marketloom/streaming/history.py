"""Persisted stream history, used to recompute results when late data arrives.

Sessions, alert runs and response lookups depend on event order. A watermark would finalize them by dropping late
records. Instead, these jobs store their compacted input in a table and recompute only the keys and time ranges
affected by each batch, so no record is dropped and no state accumulates in memory.

The table is partitioned by hour, with files sorted by a hash bucket of the key. A batch reads only the affected
partitions, and Parquet statistics skip the unaffected buckets within them.

The first batch holds the entire backlog and has no prior results to update, so it goes directly to the batch operator.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions import clock
from marketloom.functions.scalars import ColumnOrName
from marketloom.operators.joins import null_safe_join
from marketloom.schemas import LONG, build_struct
from marketloom.sources.folders import Folder, read_parquet
from marketloom.workspace import materialize_with_count, materialize_with_metrics

BUCKETS = 256


@dataclass(frozen=True)
class Spans:
    """Per-key time ranges ``since``..``until``. ``first`` is the earliest ``since``, in epoch microseconds.

    The ranges are open-ended if there is no ``until`` column.
    """

    rows: DataFrame
    keys: Sequence[str]
    first: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "Spans":
        materialized_df, metrics = materialize_with_metrics(
            rows, first=F.min(F.unix_micros("since"))
        )
        return cls(materialized_df, keys, metrics["first"])


@dataclass(frozen=True)
class History:
    """Persisted rows from all batches so far. ``fresh`` holds the current batch's rows.

    A replayed batch is appended again, so downstream computations must ignore duplicate rows.
    """

    fresh: DataFrame
    folder: Folder
    keys: Sequence[str]
    time: str

    @classmethod
    def extended(
        cls, path: str, rows: DataFrame, keys: Sequence[str], time_col: str
    ) -> "History | None":
        """Append a batch to the history at ``path``. Return ``None`` if the batch is empty."""
        batch_df, count = materialize_with_count(rows)
        if not count:
            return None
        bucketed_df = (
            batch_df.withColumn("hour", _epoch_hour(time_col))
            .withColumn("cell", _hourly_bucket_id(keys))
            .hint("rebalance", "hour")
        )
        bucketed_df.sortWithinPartitions("hour", "cell").write.mode(
            "append"
        ).partitionBy("hour").parquet(path)
        return cls(batch_df, Folder(rows.sparkSession, path), keys, time_col)

    def touched(self, *keys: str) -> DataFrame:
        """Return the time range ``since``..``until`` of each key in the current batch."""
        return self.fresh.groupBy(*keys).agg(
            F.min(self.time).alias("since"), F.max(self.time).alias("until")
        )

    def within(self, spans: Spans, margin_seconds: int = 0) -> DataFrame:
        """Return the rows within their key's time range, padded by ``margin_seconds``, with the range columns."""
        stored_hours = {
            int(name.removeprefix("hour=")) for name in self.folder.names("hour=*")
        }
        start_ts = clock.add_seconds("since", -margin_seconds)
        in_range = F.col(self.time) >= start_ts
        last_hour = F.lit(max(stored_hours))
        if "until" in spans.rows.columns:
            end_ts = clock.add_seconds("until", margin_seconds)
            in_range = in_range & (F.col(self.time) <= end_ts)
            last_hour = _epoch_hour(end_ts)

        # Each (hour, bucket) pair maps to one ID, so this collects at most BUCKETS IDs per stored hour.
        hours_df = spans.rows.withColumn(
            "hour", F.explode(F.sequence(_epoch_hour(start_ts), last_hour))
        )
        bucket_ids = [
            bucket_id
            for (bucket_id,) in hours_df.filter(_is_in("hour", stored_hours))
            .select(_hourly_bucket_id(self.keys))
            .distinct()
            .collect()
        ]
        partition_paths = [
            (self.folder / f"hour={hour}").path
            for hour in {bucket_id // BUCKETS for bucket_id in bucket_ids}
        ]
        history_df = read_parquet(
            self.folder.spark,
            build_struct(*self.fresh.schema, cell=LONG),
            partition_paths,
        )
        return null_safe_join(
            history_df.filter(_is_in("cell", bucket_ids)).drop("cell"),
            spans.rows,
            spans.keys,
            where=in_range,
        )


def _epoch_hour(timestamp: ColumnOrName) -> Column:
    return F.floor(F.unix_seconds(timestamp) / clock.HOUR)


def _hourly_bucket_id(keys: Sequence[str]) -> Column:
    return F.col("hour") * BUCKETS + F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))


def _is_in(name: str, values: Iterable[int]) -> Column:
    """Build an IN predicate from SQL text, since ``isin`` would make one JVM call per value."""
    return F.expr(f"{name} IN ({', '.join(f'{value}L' for value in values) or 'NULL'})")
