"""Jobs that write the JSON-lines archive and extract or restore records from it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions import clock
from marketloom.functions.scalars import or_empty
from marketloom.operators import archive
from marketloom.operators.joins import union_all
from marketloom.reporting import report
from marketloom.schemas import LOG, RECORD_ORDER
from marketloom.sources import topics
from marketloom.sources.folders import Folder
from marketloom.sources.lines import read_lines
from marketloom.workspace import materialize, materialize_with_metrics

DEFAULT_RECORD_LIMIT = 50


def write_archive(records: DataFrame, path: str) -> DataFrame:
    """Archive records under ``path``, partitioned by topic, then read back and return the parsed lines.

    Each file is sorted by timestamp and log position. The write is atomic and idempotent: archiving the same records
    to the same path is a no-op, and a directory with any other content raises an error.
    """

    def write_lines(df: DataFrame, staging_path: str) -> None:
        lines_df = (
            archive.with_archive_line(df)
            .sortWithinPartitions("topic", *RECORD_ORDER)
            .select("topic", "line_text")
        )
        lines_df.write.partitionBy("topic").text(staging_path)

    Folder(records.sparkSession, path).write_result(records, LOG.names, write_lines)
    return archive.parse_archive_lines(read_lines(records.sparkSession, path))


def archive_first_records(
    records_by_topic: Mapping[str, DataFrame],
    path: str,
    limit: int | None = DEFAULT_RECORD_LIMIT,
) -> DataFrame:
    """Archive the first ``limit`` records of each topic, or all records if ``limit`` is ``None`` or 0."""
    limited_dfs = (
        archive.get_first_records(df, limit).withColumn("topic", F.lit(topic))
        for topic, df in records_by_topic.items()
    )
    return write_archive(union_all(limited_dfs), path)


def archive_and_verify(records: DataFrame, path: str) -> DataFrame:
    """Archive all records and return per-partition statistics. Raise if the read and written counts differ."""
    partition_keys = ["topic", "partition_no"]
    source_counts_df = records.groupBy(*partition_keys).agg(
        F.count("*").alias("records_read")
    )
    archive_stats_df = (
        write_archive(records, path)
        .groupBy(*partition_keys)
        .agg(
            F.count("*").alias("lines_written"),
            F.count_if(F.col("msg_key").isNull()).alias("keyless_lines"),
            F.count_if(archive.DATA.is_object()).alias("object_lines"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    reconciliation_df, metrics = materialize_with_metrics(
        source_counts_df.join(archive_stats_df, partition_keys, "full"),
        records_read=F.sum("records_read"),
        lines_written=F.sum("lines_written"),
        uneven_partitions=F.count_if(
            ~F.col("records_read").eqNullSafe(F.col("lines_written"))
        ),
    )
    if report("archive topics", **metrics)["uneven_partitions"]:
        raise RuntimeError(
            f"The archive at {path} does not match the records read: {metrics}"
        )
    return reconciliation_df


def extract_products(lines_df: DataFrame) -> DataFrame:
    """Extract each archived product record's id, name and filter status. Malformed lines are counted and skipped."""
    parsed_df, metrics = materialize_with_metrics(
        archive.parse_archive_lines(lines_df).select(
            "whole",
            *archive.ARCHIVE_POSITION,
            *archive.extract_data_fields("product_id", "name", "filter_status"),
        ),
        lines=F.count("*"),
        skipped=F.count_if(~F.col("whole")),
    )
    report("extract products", **metrics)
    return archive.whole_lines(parsed_df, topics.PRODUCTS, topics.APPROVED).drop(
        "whole"
    )


def replay(lines_df: DataFrame, path: str) -> DataFrame:
    """Restore deduplicated records to ``path/records``, partitioned by topic and day, and return the stored table.

    Malformed lines go to ``path/quarantine``. Rerunning with the same input is idempotent and writes only missing
    output; rerunning with different input raises an error.
    """
    spark = lines_df.sparkSession
    output_dir = Folder(spark, path)
    parsed_df = materialize(
        archive.extract_payload(archive.parse_archive_lines(lines_df))
    )
    malformed_df = parsed_df.filter(~F.col("whole")).select(*lines_df.columns)
    (output_dir / "quarantine").write_result(
        malformed_df,
        ["line_text"],
        lambda df, staging_path: df.write.parquet(staging_path),
    )
    records = (
        archive.restore(parsed_df)
        .withColumn("day", clock.to_utc_date("msg_ts"))
        .hint("rebalance", "topic", "day")
    )
    (output_dir / "records").write_result(
        records,
        LOG.names,
        lambda df, staging_path: df.write.partitionBy("topic", "day").parquet(
            staging_path
        ),
    )
    stored_df = spark.read.schema(records.schema).parquet((output_dir / "records").path)
    # Partition directories don't distinguish empty from null. Valid lines always have a topic, so null means empty.
    return stored_df.withColumn("topic", or_empty("topic"))
