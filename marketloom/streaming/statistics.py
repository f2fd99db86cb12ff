"""Streaming statistics for products and searches. All jobs expect decoded records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketloom.operators import sketches, statistics
from marketloom.sources.stores import BatchTable, KeyedTable
from marketloom.streaming import state
from marketloom.streaming.runner import Batch, for_each_batch, for_each_update
from marketloom.workspace import materialize_with_count

DASHBOARD_INTERVAL = "30 seconds"


def dashboard_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the output table of :func:`start_dashboard`."""
    metrics_ddl = (
        "total_products long, priced_products long, avg_price double, brands_count long"
    )
    return BatchTable(
        spark, path, f"batch_no long, dimension string, label string, {metrics_ddl}"
    )


def start_dashboard(
    products: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = DASHBOARD_INTERVAL,
) -> StreamingQuery:
    """Write category and brand metrics for each non-empty micro-batch of approved products (not running totals)."""
    table = dashboard_table(products.sparkSession, path)

    def write_batch_stats(batch_df: DataFrame, batch: Batch) -> None:
        stats_df, row_count = materialize_with_count(statistics.dashboard(batch_df))
        if row_count:
            table.append(
                stats_df.withColumn("batch_no", F.lit(batch.number).cast("long")),
                batch.number,
            )

    return for_each_batch(
        products.select("category", "brand", "amount"),
        write_batch_stats,
        checkpoint,
        every,
    )


def window_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`start_window_stats`."""
    schema = "window_start timestamp, category string, total_products long, avg_price double, brands_count long"
    return KeyedTable(spark, path, schema, ["window_start", "category"])


def start_window_stats(
    products: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain category metrics per 30-second event-time window, so that a replay gives identical results."""
    table = window_table(products.sparkSession, path)
    keys = [F.window("msg_ts", DASHBOARD_INTERVAL), "category"]
    agg_exprs = {"total_products": F.count("*"), "avg_price": F.avg("amount")}
    aggregated_df = state.aggregate_with_members(products, keys, "brand", agg_exprs)
    return _start_member_count_upserts(
        aggregated_df, table, "brands_count", checkpoint, every
    )


def hourly_search_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`start_search_popularity`."""
    schema = (
        "hour_start timestamp, query_text string, search_count long, unique_users long"
    )
    return KeyedTable(spark, path, schema, ["hour_start", "query_text"])


def start_search_popularity(
    searches: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the search count and exact distinct user count per query and hour."""
    table = hourly_search_table(searches.sparkSession, path)
    valid_searches_df = searches.filter(F.col("query_text").isNotNull())
    aggregated_df = state.aggregate_with_members(
        valid_searches_df,
        [F.window("msg_ts", "1 hour"), "query_text"],
        "user_id",
        {"search_count": F.count("*")},
    )
    return _start_member_count_upserts(
        aggregated_df, table, "unique_users", checkpoint, every
    )


def search_user_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`start_search_users`."""
    return KeyedTable(
        spark,
        path,
        "query_text string, search_count long, approx_users long",
        ["query_text"],
    )


def start_search_users(
    searches: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a running approximate distinct user count per query. The state holds a sketch, not user IDs."""
    table = search_user_table(searches.sparkSession, path)
    estimates_df = sketches.estimate_users_per_query(searches)
    return for_each_update(
        estimates_df,
        lambda updates_df, batch: table.upsert(updates_df, batch.number),
        checkpoint,
        every,
    )


def _start_member_count_upserts(
    aggregated_df: DataFrame,
    table: KeyedTable,
    count_col: str,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    def upsert_batch(updates_df: DataFrame, batch: Batch) -> None:
        keyed_df = updates_df.withColumn(table.keys[0], F.col("window.start")).drop(
            "window"
        )
        state.upsert_member_counts(keyed_df, table, count_col, batch.number)

    return for_each_update(aggregated_df, upsert_batch, checkpoint, every)
