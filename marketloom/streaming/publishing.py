"""Streaming job that publishes catalog snapshots to a topic."""

from itertools import groupby

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from marketloom.jobs.catalog import publish_feed
from marketloom.sources.topics import Topic
from marketloom.streaming.runner import Batch, for_each_batch
from marketloom.workspace import resolve_hadoop_path

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def start_publishing(
    snapshot_dir: str, topic: Topic, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Publish all products, including unchanged ones, from each new catalog snapshot under ``snapshot_dir``.

    A snapshot is a JSON array file or a directory of them, moved into place once complete. Each gets its own delivery
    and report, and pending snapshots are processed in name order. An empty or corrupt file fails the stream.
    """
    fs, path = resolve_hadoop_path(topic.spark, snapshot_dir)
    root = f"{fs.makeQualified(path).toString()}/"

    def get_snapshot_name(file_path: str) -> str:
        return file_path.removeprefix(root).partition("/")[0]

    def publish_snapshots(batch_df: DataFrame, batch: Batch) -> None:
        _validate_no_empty_files(topic.spark, snapshot_dir)
        files = sorted((row.path for row in batch_df.collect()), key=get_snapshot_name)
        for index, (snapshot_name, snapshot_files) in enumerate(
            groupby(files, get_snapshot_name)
        ):
            publish_feed(
                list(snapshot_files),
                topic,
                f"{batch.delivery}-{index}",
                f"publish snapshot {snapshot_name}",
            )

    return for_each_batch(
        _list_file_paths(topic.spark.readStream, snapshot_dir),
        publish_snapshots,
        checkpoint,
        every,
    )


def _list_file_paths(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    return reader.load(
        folder, "binaryFile", BINARY_FILE_SCHEMA, recursiveFileLookup=True
    ).select("path")


def _validate_no_empty_files(spark: SparkSession, folder: str) -> None:
    """Raise ``ValueError`` if any file is empty. Spark lists empty files as inputs but returns no rows for them."""
    files_df = _list_file_paths(spark.read, folder)
    if files_df.count() < len(files_df.inputFiles()):
        raise ValueError(f"{folder} has an empty file where a JSON array is expected")
