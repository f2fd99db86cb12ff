"""Queries that decode topic records and run data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.scalars import size_or_null
from marketloom.jobs import moderation as jobs
from marketloom.jobs.transfer import load_and_verify
from marketloom.operators import audit, decode, sketches
from marketloom.operators.joins import union_all
from marketloom.schemas import POSITION_COLUMNS
from marketloom.sources import topics
from marketloom.sources.tables import LOG_TABLES, TableReader
from marketloom.sources.topics import FolderTopic, open_topic
from marketloom.streaming.requests import start_dropping_resends
from marketloom.workspace import generate_temp_path, generate_run_id


def parse_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the product topic into typed columns. Malformed records are retained with null fields."""
    return decode.products(
        TableReader(spark, data_dir).read("product_log"), keep_malformed=True
    ).select(
        *POSITION_COLUMNS,
        F.col("msg_key").alias("product_key"),
        "msg_ts",
        "product_id",
        "name",
        "description",
        "category",
        "brand",
        "price.*",
        F.array_join("tags", "|").alias("tags_text"),
        "store_id",
        "created_at",
        "filter_passed_at",
    )


def parse_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the search topic into typed columns."""
    return decode.searches(
        TableReader(spark, data_dir).read("search_log"), keep_malformed=True
    ).select(
        *POSITION_COLUMNS,
        F.col("msg_key").alias("user_key"),
        "msg_ts",
        "user_id",
        "query_text",
        F.col("timestamp").alias("sent_at"),
        "event_type",
        size_or_null("filters").alias("filter_count"),
        F.col("filters")["category"].alias("filter_category"),
        F.col("filters")["brand"].alias("filter_brand"),
    )


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the request topic into typed preference columns, including a numeric budget."""
    return decode.requests(
        TableReader(spark, data_dir).read("request_log"), keep_malformed=True
    ).select(
        *POSITION_COLUMNS,
        F.col("msg_key").alias("user_key"),
        "user_id",
        "request_id",
        F.col("timestamp").alias("sent_at"),
        "category",
        "brand",
        "max_price",
        size_or_null("preferences").alias("wish_count"),
    )


def split_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that are not JSON objects across all topics, with a failure reason for each."""
    quarantined = jobs.split_malformed(
        TableReader(spark, data_dir).all_logs(), generate_temp_path(spark, "split")
    )
    return quarantined.select(
        "log_name", *POSITION_COLUMNS, "msg_key", "msg_value", "fault"
    )


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing offsets, late records and duplicates per topic partition."""
    return audit.compute_partition_health(TableReader(spark, data_dir).all_logs())


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in each topic to reveal schema drift."""
    return audit.profile_json_fields(TableReader(spark, data_dir).all_logs())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which product and user keys account for at least 1% of a topic's records."""
    tables = TableReader(spark, data_dir)
    return union_all(
        sketches.find_hot_keys(tables.scan(log_name)).select(
            F.lit(log_name).alias("log_name"), "*"
        )
        for log_name in LOG_TABLES
    )


def broker_topic_io(
    spark: SparkSession, data_dir: str, bus: str | None = None
) -> DataFrame:
    """Publish each log to its topic on a message bus and verify the topic's contents.

    ``bus`` may specify a broker as ``kafka://host:port``. If omitted, topics use new temporary directories instead.
    """
    tables, bus, run_id = (
        TableReader(spark, data_dir),
        bus or generate_temp_path(spark, "bus"),
        generate_run_id(),
    )
    topic_names = (topics.PRODUCTS, topics.SEARCHES, topics.REQUESTS, topics.RESPONSES)
    return union_all(
        load_and_verify(
            tables.scan(log_name), open_topic(spark, bus, topic_name), run_id
        )
        for log_name, topic_name in zip(LOG_TABLES, topic_names)
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by producer retries from the request stream."""
    work_dir = generate_temp_path(spark, "resends")
    output_topic = FolderTopic(spark, work_dir, topics.REQUESTS)
    start_dropping_resends(
        TableReader(spark, data_dir).stream("request_log"),
        output_topic,
        f"{work_dir}/checkpoint",
    ).awaitTermination()
    return decode.requests(output_topic.read()).select(
        "msg_key", "msg_ts", "msg_value", "request_id", *POSITION_COLUMNS
    )
