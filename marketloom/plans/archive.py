"""Queries that write to or read from the archive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.payload import PAYLOAD
from marketloom.functions.scalars import size_or_null
from marketloom.jobs import archiving
from marketloom.operators import archive, decode, moderation
from marketloom.operators.moderation import APPROVED, Screen
from marketloom.schemas import LOG, POSITION_COLUMNS, PRODUCT_KEYS
from marketloom.sources import topics
from marketloom.sources.lines import read_lines
from marketloom.sources.tables import TableReader
from marketloom.streaming.archiving import start_archive, start_value_sink
from marketloom.workspace import generate_temp_path


def stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the product stream and read the lines back."""
    work_dir = generate_temp_path(spark, "archive")
    start_archive(
        TableReader(spark, data_dir).stream("product_log"),
        f"{work_dir}/lines",
        f"{work_dir}/checkpoint",
    ).awaitTermination()
    return archive.parse_archive_lines(read_lines(spark, f"{work_dir}/lines")).select(
        *POSITION_COLUMNS,
        "topic",
        "timestamp_ms",
        "msg_key",
        archive.DATA.has_value().alias("has_data"),
        *archive.extract_data_fields("name"),
        "written_at",
    )


def stream_approved_file_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream only the message values of approved products to a file sink and read them back."""
    tables = TableReader(spark, data_dir)
    work_dir = generate_temp_path(spark, "approved-files")
    routed = moderation.route_products(
        tables.stream("product_log"), Screen.of(tables.read("denylist"))
    )
    start_value_sink(
        moderation.filter_by_outcome(routed, APPROVED),
        f"{work_dir}/lines",
        f"{work_dir}/checkpoint",
    ).awaitTermination()
    products = decode.products(
        read_lines(spark, f"{work_dir}/lines").withColumnRenamed(
            "line_text", "msg_value"
        )
    )
    field_count = F.size(PAYLOAD.names()).alias("field_count")
    return products.select("product_id", "name", "amount", "filter_status", field_count)


def archive_topic_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the first records of the four main topics and list the lines written."""
    tables = TableReader(spark, data_dir)
    denylist_filter = Screen.of(tables.read("denylist"))
    # Apply the limit before routing, since only the exported records need approval metadata.
    allowed = denylist_filter.allowed(
        decode.products(tables.read("product_log"))
    ).select(*LOG.names)
    routed = moderation.route_products(
        archive.get_first_records(allowed, archiving.DEFAULT_RECORD_LIMIT),
        denylist_filter,
    )
    logs = {
        topics.PRODUCTS: tables.scan("product_log"),
        topics.APPROVED: moderation.filter_by_outcome(routed, APPROVED),
        topics.SEARCHES: tables.scan("search_log"),
        topics.REQUESTS: tables.scan("request_log"),
    }
    lines = archiving.archive_first_records(logs, generate_temp_path(spark, "heads"))
    record_no = F.row_number().over(
        Window.partitionBy("topic").orderBy("file_name", "line_no")
    )
    return lines.select(
        "topic", record_no.alias("record_no"), *POSITION_COLUMNS, "msg_key"
    )


def archive_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every record of all topics and return a delivery report."""
    return archiving.archive_and_verify(
        TableReader(spark, data_dir).all_logs(), generate_temp_path(spark, "archive")
    )


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the topics from the archive, deduplicating records."""
    restored = archiving.replay(
        TableReader(spark, data_dir).read("archive_lines"),
        generate_temp_path(spark, "restored"),
    )
    field_count = size_or_null(F.json_object_keys("msg_value")).alias("field_count")
    return restored.select(
        *archive.ARCHIVE_POSITION,
        "msg_ts",
        "msg_key",
        "msg_value",
        field_count,
        "copies",
    )


def archive_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive writer's lag and duplicate write count per topic and day."""
    return archive.compute_writer_lag(
        archive.parse_archive_lines(TableReader(spark, data_dir).read("archive_lines"))
    )


def archive_remoderation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previously approved products in the archive that the current denylist bans."""
    tables = TableReader(spark, data_dir)
    lines = archive.whole_lines(
        archive.parse_archive_lines(tables.read("archive_lines")), topics.APPROVED
    )
    products = archive.first_copies(
        lines, *archive.extract_data_fields(*PRODUCT_KEYS, "store_id")
    )
    return moderation.find_recalled_products(products, tables.read("denylist"))
