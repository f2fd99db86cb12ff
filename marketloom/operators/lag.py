"""Compute consumer group lag from committed offsets.

Records and commits are first aggregated to one row per partition and 15-second tick, so downstream window sizes are
bounded by the length of the history regardless of partition or group throughput.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions import clock
from marketloom.operators.joins import null_safe_join, union_all
from marketloom.operators.metrics import TICK_SECONDS
from marketloom.operators.ordering import Sliced, max_of
from marketloom.workspace import materialize, materialize_with_metrics

PARTITION_KEYS = ("topic", "partition_no")
CONSUMER_KEYS = ("group_id", *PARTITION_KEYS)
LAG_LIMIT = 1000
HOLD_SECONDS = 5 * clock.MINUTE


def compute_consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute ``offset_lag`` per consumer group and partition at each tick with a new record or commit.

    Lag is the partition's ``end_offset`` minus the group's latest ``committed_offset`` (even after a rewind), floored
    at 0. It is reported only once both a record and a commit exist. Null and negative committed offsets are ignored.
    """
    latest_offset = F.max_by(
        "committed_offset", F.struct("committed_at", "commit_id")
    ).alias("committed_offset")
    committed_offsets = materialize(
        commits.filter(F.col("committed_offset") >= 0)
        .groupBy(
            *CONSUMER_KEYS,
            clock.ceil_timestamp("committed_at", TICK_SECONDS).alias("tick"),
        )
        .agg(latest_offset)
    )
    end_offsets = null_safe_join(
        compute_end_offsets(records),
        committed_offsets.select(*CONSUMER_KEYS).distinct(),
        PARTITION_KEYS,
    )
    offset_cols = ("end_offset", "committed_offset")
    tick_window = Window.partitionBy(*CONSUMER_KEYS).orderBy("tick")
    return (
        union_all([end_offsets, committed_offsets])
        .repartition(*CONSUMER_KEYS)
        .groupBy(*CONSUMER_KEYS, "tick")
        .agg(*(F.max(name).alias(name) for name in offset_cols))
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(tick_window)
                for name in offset_cols
            }
        )
        .dropna(subset=offset_cols)
        .withColumn(
            "offset_lag",
            F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0)),
        )
    )


def compute_end_offsets(records: DataFrame) -> DataFrame:
    """Compute each partition's log end offset (highest offset + 1) at each tick in which records arrive.

    Timestamps come from the producer's clock, so arrival time is taken as the running maximum in offset order.
    """
    ordered_records = Sliced.of(
        records.select(*PARTITION_KEYS, "msg_offset", "msg_ts"),
        PARTITION_KEYS,
        ["msg_offset"],
    )
    running_max_df = ordered_records.with_preceding(latest=max_of("msg_ts")).result()
    tick = clock.ceil_timestamp(F.greatest("msg_ts", "latest"), TICK_SECONDS).alias(
        "tick"
    )
    return running_max_df.groupBy(*PARTITION_KEYS, tick).agg(
        (F.max("msg_offset") + 1).alias("end_offset")
    )


def detect_lag_alerts(
    lags: DataFrame, threshold: int = LAG_LIMIT, hold_seconds: int = HOLD_SECONDS
) -> DataFrame:
    """Find intervals of at least ``hold_seconds`` where a group's lag exceeds ``threshold`` in any partition of a topic.

    Each value from :func:`compute_consumer_lag` applies until the next one for its partition. The last value applies
    until the final tick in the dataset.
    """
    lags, metrics = materialize_with_metrics(lags, final=F.max(F.unix_micros("tick")))
    final_tick = clock.from_epoch_micros(metrics["final"] or 0)
    next_tick = F.lead("tick").over(Window.partitionBy(*CONSUMER_KEYS).orderBy("tick"))
    intervals = lags.select(
        *CONSUMER_KEYS,
        F.col("tick").alias("active_since"),
        F.coalesce(clock.add_seconds(next_tick, -TICK_SECONDS), final_tick).alias(
            "last_tick"
        ),
        F.col("offset_lag").alias("peak_lag"),
    )
    # Merge per partition first to reduce the number of rows in the topic-level window.
    breaches = _merge_intervals(
        _merge_intervals(
            intervals.filter(F.col("peak_lag") > threshold), CONSUMER_KEYS
        ),
        ["group_id", "topic"],
    )
    return breaches.filter(
        clock.seconds_between("active_since", "last_tick") >= hold_seconds
    ).select(
        "group_id",
        "topic",
        "active_since",
        clock.add_seconds("active_since", hold_seconds).alias("fired_at"),
        "last_tick",
        "peak_lag",
        (F.col("last_tick") == final_tick).alias("ongoing"),
    )


def _merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's intervals that overlap or fall on consecutive ticks."""
    start_window = Window.partitionBy(*keys).orderBy("active_since")
    prev_max_end = F.max("last_tick").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals.withColumn(
        "opens", F.col("active_since") > clock.add_seconds(prev_max_end, TICK_SECONDS)
    )
    interval_groups = flagged_df.withColumn(
        "run", F.count_if("opens").over(start_window)
    ).groupBy(*keys, "run")
    aggregations = {"active_since": F.min, "last_tick": F.max, "peak_lag": F.max}
    return interval_groups.agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    ).drop("run")
