"""Streaming jobs that archive topics to files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketloom.functions import payload
from marketloom.operators import archive
from marketloom.session import get_streaming_query_id
from marketloom.sources.folders import Folder
from marketloom.streaming.runner import Batch, for_each_batch, write_lines
from marketloom.workspace import materialize_with_count


def start_archive(
    log: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    limit: int | None = None,
) -> StreamingQuery:
    """Append one envelope line per topic record to the files under ``path``.

    ``limit`` restricts output to the first N records over the checkpoint's lifetime; ``None`` and 0 mean no limit.
    """
    if not limit:
        return write_lines(
            archive.with_archive_line(log).select("line_text"), path, checkpoint, every
        )
    output_dir = Folder(log.sparkSession, path)

    # A streaming limit would send all records through one task. Track row counts in batch directory names instead.
    def write_up_to_limit(batch_df: DataFrame, batch: Batch) -> None:
        output_dir.claim(get_streaming_query_id(batch_df.sparkSession))
        batch_counts = (
            map(int, name.split("-")[1:]) for name in output_dir.names("batch-*")
        )
        remaining = limit - sum(
            count for batch_no, count in batch_counts if batch_no < batch.number
        )
        if remaining > 0:
            lines_df, count = materialize_with_count(
                archive.with_archive_line(
                    archive.get_first_records(batch_df, remaining)
                ).select("line_text")
            )
            (output_dir / f"batch-{batch.number:012d}-{count}").write_once(
                lines_df.write.text
            )

    return for_each_batch(log, write_up_to_limit, checkpoint, every)


def start_value_sink(
    log: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append each record's payload as a single line, without its key or metadata."""
    values_df = log.select(
        payload.to_single_line(F.coalesce("msg_value", F.lit("null")))
    )
    return write_lines(values_df, path, checkpoint, every)
