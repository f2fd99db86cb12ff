"""Queries that serve and analyse catalog searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions import clock
from marketloom.functions.scalars import non_empty
from marketloom.jobs import shopping
from marketloom.operators import decode, events, search, spelling
from marketloom.operators.moderation import filter_allowed_catalog
from marketloom.sources import topics
from marketloom.sources.tables import TableReader
from marketloom.sources.topics import FolderTopic
from marketloom.streaming import searches as streams
from marketloom.workspace import materialize, generate_temp_path, generate_run_id


def search_catalog(
    spark: SparkSession, data_dir: str, query: str = "НАДЁЖН"
) -> DataFrame:
    """Return all catalog products whose text contains the query."""
    matches = search.find(TableReader(spark, data_dir).read("catalog_products"), query)
    return matches.select("ordinal", "product_id", "name", "brand", "category")


def search_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the shoppers' search calls to the search topic and read the events back."""
    calls = TableReader(spark, data_dir).read("shopper_calls")
    topic = FolderTopic(
        spark, generate_temp_path(spark, "search-events"), topics.SEARCHES
    )
    shopping.send_searches(calls, topic, generate_run_id())
    callers = calls.select("call_id", non_empty("user_id").isNull().alias("anonymous"))
    return callers.join(
        decode.searches(topic.read()), F.col("call_id") == F.col("msg_offset")
    ).select(
        "call_id",
        "anonymous",
        "user_id",
        "query_text",
        F.size("filters").alias("filter_count"),
        "event_type",
        clock.parse_iso_timestamp("timestamp").alias("sent_at"),
    )


def shopper_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each shopper search and return its first hits in catalog order."""
    tables = TableReader(spark, data_dir)
    work_dir = generate_temp_path(spark, "search")
    topic = FolderTopic(spark, work_dir, topics.SEARCHES)
    hits = shopping.serve_searches(
        tables.read("shopper_calls"),
        tables.read("catalog_products"),
        topic,
        f"{work_dir}/hits",
        generate_run_id(),
    )
    return hits.drop("product_id")


def search_with_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the searches from the moderated catalog, applying the shoppers' filters."""
    tables = TableReader(spark, data_dir)
    catalog = tables.read("catalog_products")
    calls = events.filter_calls_by_command(tables.read("shopper_calls"), events.SEARCH)
    hits = search.search_catalog_with_filters(
        calls, filter_allowed_catalog(catalog, tables.read("denylist"))
    )
    return search.with_listing_details(hits, catalog).select(
        "call_id", "hit_no", "ordinal", "product_id"
    )


def zero_hit_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search queries that match no catalog products."""
    return (
        _load_query_outcomes(TableReader(spark, data_dir))
        .filter(~F.col("answered"))
        .drop("answered")
    )


def search_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each zero-hit query, suggest the most popular query at edit distance 1 that has hits."""
    return spelling.suggest_corrections(
        materialize(_load_query_outcomes(TableReader(spark, data_dir)))
    )


def product_search_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching searches and first-page impressions per product."""
    tables = TableReader(spark, data_dir)
    return search.compute_product_popularity(
        decode.searches(tables.read("search_log")), tables.read("catalog_products")
    )


def stream_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching products for each event in the search stream."""
    tables = TableReader(spark, data_dir)
    work_dir = generate_temp_path(spark, "search-hits")
    table = streams.hit_table(spark, f"{work_dir}/hits")
    searches = decode.searches(tables.stream("search_log"))
    streams.start_search_hits(
        searches, tables.path("catalog_products"), table.path, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return table.read()


def stream_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally sessionize the search stream by shopper."""
    work_dir = generate_temp_path(spark, "sessions")
    table = streams.session_table(spark, f"{work_dir}/sessions")
    searches = decode.searches(TableReader(spark, data_dir).stream("search_log"))
    streams.start_sessions(
        searches, table.path, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return table.read()


def _load_query_outcomes(tables: TableReader) -> DataFrame:
    return search.summarize_query_outcomes(
        decode.searches(tables.read("search_log")), tables.read("catalog_products")
    )
