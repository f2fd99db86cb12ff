"""Queries that summarise products and searches."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators import decode, sketches, statistics
from marketloom.operators.joins import union_all
from marketloom.operators.moderation import filter_allowed_products
from marketloom.sources.stores import save
from marketloom.sources.tables import TableReader
from marketloom.streaming import statistics as streams
from marketloom.workspace import generate_temp_path


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate approved record count, average price and brands per category."""
    return statistics.aggregate_by_category(_read_approved_products(spark, data_dir))


def brand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate approved record count and average price per brand."""
    return statistics.aggregate_by_brand(_read_approved_products(spark, data_dir))


def category_brand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate approved record count and price range per category and brand."""
    return statistics.aggregate_by_category_and_brand(
        _read_approved_products(spark, data_dir)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price quantiles, which are less sensitive to outliers than the mean."""
    return sketches.estimate_price_quantiles(_read_approved_products(spark, data_dir))


def search_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches and distinct users per query."""
    return statistics.compute_search_popularity(
        decode.searches(TableReader(spark, data_dir).read("search_log"))
    )


def trending_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten queries by day-over-day growth."""
    return statistics.find_trending_queries(
        decode.searches(TableReader(spark, data_dir).read("search_log"))
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active users from stored daily sketches."""
    tables = TableReader(spark, data_dir)
    logs = (
        decode.searches(tables.read("search_log")),
        decode.requests(tables.read("request_log")),
    )
    daily_sketches = sketches.build_daily_user_sketches(
        union_all(log.select("user_id", "msg_ts") for log in logs)
    )
    return sketches.active_users(
        save(daily_sketches, generate_temp_path(spark, "daily-users"))
    )


def stream_dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard statistics per micro-batch of the product stream and merge them."""
    work_dir = generate_temp_path(spark, "dashboard")
    table = streams.dashboard_table(spark, f"{work_dir}/figures")
    streams.start_dashboard(
        _stream_approved_products(spark, data_dir),
        table.path,
        f"{work_dir}/checkpoint",
        every=None,
    ).awaitTermination()
    return statistics.merge_dashboard_stats(table.read())


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category statistics over 30-second event-time windows."""
    work_dir = generate_temp_path(spark, "window-stats")
    table = streams.window_table(spark, f"{work_dir}/figures")
    streams.start_window_stats(
        _stream_approved_products(spark, data_dir), table.path, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return table.read()


def stream_search_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count hourly searches and distinct users per query from the search stream."""
    work_dir = generate_temp_path(spark, "search-popularity")
    table = streams.hourly_search_table(spark, f"{work_dir}/figures")
    streams.start_search_popularity(
        _stream_searches(spark, data_dir), table.path, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return table.read()


def approx_search_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per query over the entire search stream."""
    work_dir = generate_temp_path(spark, "search-users")
    table = streams.search_user_table(spark, f"{work_dir}/estimates")
    streams.start_search_users(
        _stream_searches(spark, data_dir), table.path, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return table.read()


def _read_approved_products(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableReader(spark, data_dir)
    return filter_allowed_products(tables.read("product_log"), tables.read("denylist"))


def _stream_approved_products(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableReader(spark, data_dir)
    return filter_allowed_products(
        tables.stream("product_log"), tables.read("denylist")
    )


def _stream_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.searches(TableReader(spark, data_dir).stream("search_log"))
