"""Helpers for starting streaming queries.

Every job takes a ``checkpoint`` directory and a trigger interval ``every``, such as ``"10 seconds"``. With
``every=None`` it processes the available data and stops. An error in a batch fails the query, and a restart replays
that batch. Sinks detect replays by batch number, so each is bound to one checkpoint and rejects streams using another.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketloom.session import overriding, get_streaming_query_id
from marketloom.sources.folders import Folder
from marketloom.workspace import materialize, generate_run_id

STREAM_SETTINGS = {
    # Store state in RocksDB rather than on the JVM heap, and upload only the changelog after each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The default INT96 type has no statistics, which prevents file skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


class Batch(NamedTuple):
    """A micro-batch's ``number`` within its stream, and a ``delivery`` ID that is unique across streams."""

    number: int
    delivery: str


BatchHandler = Callable[[DataFrame, Batch], object]


def start(
    stream_df: DataFrame, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query. Explicit session settings take precedence over ``STREAM_SETTINGS``."""
    spark = stream_df.sparkSession
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with overriding(
        spark,
        {
            name: spark.conf.get(name, None) or value
            for name, value in STREAM_SETTINGS.items()
        },
    ):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def for_each_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with the rows of each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        handler(
            batch_df,
            Batch(
                batch_no,
                f"{get_streaming_query_id(batch_df.sparkSession)}-{batch_no:012d}",
            ),
        )

    return start(
        stream_df,
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
        every,
    )


def for_each_update(
    agg_df: DataFrame, handler: BatchHandler, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Call ``handler`` with the groups of a streaming aggregation updated by each micro-batch.

    Updates are materialized first, so state advances exactly once whether the handler reads them twice or not at all.
    """
    return for_each_batch(
        agg_df,
        lambda batch_df, batch: handler(materialize(batch_df), batch),
        checkpoint,
        every,
        "update",
    )


def write_lines(
    lines_df: DataFrame, path: str, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Append a single-column stream to text files. Spark's file sink guarantees exactly-once output."""
    identity_dir = Folder(lines_df.sparkSession, checkpoint) / "identity"
    if identity_dir.is_vacant():
        (identity_dir / generate_run_id()).create()
    Folder(lines_df.sparkSession, path).claim(*identity_dir.names("*"))
    return start(
        lines_df,
        lines_df.writeStream.format("text").option("path", path),
        checkpoint,
        every,
    )
