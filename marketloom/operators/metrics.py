"""Align metric samples to evaluation ticks and summarize them.

Alignment runs first as a plain aggregation. It leaves one row per series and tick regardless of scrape frequency, so
downstream window sizes are bounded by the length of the history rather than by sample volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketloom.functions import clock
from marketloom.functions.scalars import finite_or_null, zero_if_null
from marketloom.schemas import SERIES_KEYS, TARGET_KEYS

TICK_SECONDS = 15
ROLLUP_SECONDS = 5 * clock.MINUTE


def filter_finite_samples(samples: DataFrame) -> DataFrame:
    """Return the samples that have a finite value."""
    return samples.filter(finite_or_null("sample_value").isNotNull())


def align_to_ticks(samples: DataFrame) -> DataFrame:
    """Return the latest sample per series and tick interval, breaking ties by the highest value.

    Missing ticks are not forward-filled.
    """
    return (
        filter_finite_samples(samples)
        .groupBy(clock.ceil_timestamp("ts", TICK_SECONDS).alias("tick"), *SERIES_KEYS)
        .agg(F.max(F.struct("ts", "sample_value")).alias("latest"))
        .select(
            *SERIES_KEYS,
            "tick",
            F.col("latest.sample_value").alias("tick_value"),
            F.col("latest.ts").alias("sampled_at")
        )
    )


def merge_aligned_ticks(ticks: DataFrame) -> DataFrame:
    """Merge separately aligned batches of samples into one row per series and tick."""
    return align_to_ticks(
        ticks.select(
            *SERIES_KEYS,
            F.col("sampled_at").alias("ts"),
            F.col("tick_value").alias("sample_value")
        )
    )


def follows_previous_tick(tick_window: WindowSpec) -> Column:
    """Check whether the previous row in a window ordered by ``tick`` is exactly one tick earlier."""
    return clock.add_seconds(F.lag("tick").over(tick_window), TICK_SECONDS).eqNullSafe(
        F.col("tick")
    )


def with_streak_id(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``stretch`` column that identifies each streak of consecutive ticks per key (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("tick"))
    return ticks.withColumn(
        "stretch", F.unix_seconds("tick") - row_number.cast("long") * TICK_SECONDS
    )


def compute_uptime(samples: DataFrame) -> DataFrame:
    """Compute availability, outages and missed scrapes for each target from its ``up`` series."""
    ticks = align_to_ticks(samples.filter(F.col("metric") == "up")).withColumn(
        "down", F.col("tick_value") == 0
    )
    streaks = (
        with_streak_id(ticks.repartition(*TARGET_KEYS), [*TARGET_KEYS, "down"])
        .groupBy(*TARGET_KEYS, "down", "stretch")
        .agg(
            F.count("*").alias("length"),
            F.min("tick").alias("first"),
            F.max("tick").alias("last"),
        )
    )
    outage_length = F.when(F.col("down"), F.col("length"))
    observed_ticks = F.sum("length")
    down_ticks = zero_if_null(F.sum(outage_length))
    expected_ticks = (
        F.floor(clock.seconds_between(F.min("first"), F.max("last")) / TICK_SECONDS) + 1
    )
    return streaks.groupBy(*TARGET_KEYS).agg(
        observed_ticks.alias("ticks"),
        down_ticks.alias("down_ticks"),
        (expected_ticks - observed_ticks).alias("missing_ticks"),
        ((observed_ticks - down_ticks) / observed_ticks).alias("uptime"),
        F.count(outage_length).alias("outages"),
        (zero_if_null(F.max(outage_length)) * TICK_SECONDS).alias(
            "longest_outage_seconds"
        ),
    )


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate samples by series and timestamp, keeping the highest finite value."""
    return (
        filter_finite_samples(samples)
        .groupBy(*SERIES_KEYS, "ts")
        .agg(F.max("sample_value").alias("sample_value"))
    )


def downsample(samples: DataFrame, window_seconds: int = ROLLUP_SECONDS) -> DataFrame:
    """Compute the count, min, max, mean and latest value per series and window.

    Expects the output of :func:`deduplicate_samples`.
    """
    return samples.groupBy(
        *SERIES_KEYS, clock.floor_timestamp("ts", window_seconds).alias("window_start")
    ).agg(
        F.count("*").alias("samples"),
        F.min("sample_value").alias("min_value"),
        F.max("sample_value").alias("max_value"),
        F.avg("sample_value").alias("avg_value"),
        F.max_by("sample_value", "ts").alias("latest_value"),
    )
