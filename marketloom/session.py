"""Spark session settings."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Required for correct results. Without this, a payload with duplicate keys would be treated as malformed.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running streams checkpoint intermediate results in every batch; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "marketloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with the recommended settings. Master, memory and parallelism are left to ``spark-submit``.

    In local mode, shuffle partitions default to the number of cores, since a stream keeps a state store per partition.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and not spark.conf.get("spark.sql.shuffle.partitions", None):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def apply_required_settings(spark: SparkSession) -> None:
    """Apply the settings required for correct results to an externally created session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)


def get_streaming_query_id(spark: SparkSession) -> str | None:
    """Return the ID of the streaming query on this thread. It is stable across restarts from the same checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
