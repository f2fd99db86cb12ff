"""Streaming jobs for search events. Input records must already be decoded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketloom.functions import clock
from marketloom.operators import search, shoppers
from marketloom.operators.joins import null_safe_join
from marketloom.schemas import POSITION_COLUMNS, RECORD_ORDER
from marketloom.sources.catalog import load_catalog
from marketloom.sources.folders import Folder, ReloadingCache
from marketloom.sources.stores import BatchTable, KeyedTable
from marketloom.streaming.history import History, Spans
from marketloom.streaming.runner import Batch, for_each_batch
from marketloom.workspace import materialize


def hit_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the output table of :func:`start_search_hits`."""
    return BatchTable(
        spark,
        path,
        "partition_no int, msg_offset long, query_text string, hit_count long, first_ordinal long",
    )


def start_search_hits(
    searches: DataFrame,
    catalog: str,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each search with the number of matching products in the catalog at processing time."""
    spark = searches.sparkSession
    table = hit_table(spark, path)
    catalog_cache = ReloadingCache(
        Folder(spark, catalog), lambda: load_catalog(spark, catalog)
    )

    def count_hits(batch_df: DataFrame, batch: Batch) -> None:
        table.append(
            search.with_hit_counts(batch_df, catalog_cache.current()), batch.number
        )

    return for_each_batch(
        searches.select(*POSITION_COLUMNS, "query_text"), count_hits, checkpoint, every
    )


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`start_sessions`."""
    session_columns = "user_id string, session_start timestamp, session_end timestamp"
    schema = f"{session_columns}, searches long, distinct_queries long, first_query string, last_query string"
    return KeyedTable(spark, path, schema, ["user_id", "session_start"])


def start_sessions(
    searches: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    gap_seconds: int = shoppers.SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Sessionize searches per user. Each batch recomputes only the sessions it may extend or merge."""
    table = session_table(searches.sparkSession, path)

    def upsert_sessions(batch_df: DataFrame, batch: Batch) -> None:
        batch_aggs_df = shoppers.preaggregate_searches(batch_df, gap_seconds)
        history = History.extended(
            f"{checkpoint}/history", batch_aggs_df, ["user_id"], "slot"
        )
        if history is None:
            return
        partial_aggs_df = history.fresh
        stale_sessions_df = None
        if batch.number:
            partial_aggs_df, stale_sessions_df = _get_affected_sessions(
                history, table.read(before=batch.number), gap_seconds
            )
        table.upsert(
            shoppers.sessionize(partial_aggs_df, gap_seconds),
            batch.number,
            replacing=stale_sessions_df,
        )

    return for_each_batch(
        searches.select(*RECORD_ORDER, "user_id", "query_text"),
        upsert_sessions,
        checkpoint,
        every,
    )


def _get_affected_sessions(
    history: History, sessions_df: DataFrame, gap_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Find the stored sessions whose time slots overlap or are adjacent to those of the new searches.

    Return a tuple of the partial aggregates covering both, and the affected sessions.
    """
    batch_spans = Spans.of(history.touched("user_id"), ["user_id"])
    recent_df = sessions_df.filter(
        F.col("session_end")
        >= clock.add_seconds(clock.from_epoch_micros(batch_spans.first), -gap_seconds)
    )
    is_affected = (F.col("session_end") >= clock.add_seconds("since", -gap_seconds)) & (
        F.col("session_start") < clock.add_seconds("until", 2 * gap_seconds)
    )
    stale_sessions_df = materialize(
        null_safe_join(
            recent_df, batch_spans.rows, ["user_id"], "left_semi", where=is_affected
        )
    )
    session_spans_df = stale_sessions_df.select(
        "user_id",
        clock.floor_timestamp("session_start", gap_seconds),
        clock.floor_timestamp("session_end", gap_seconds),
    )
    merged_spans_df = (
        batch_spans.rows.union(session_spans_df)
        .groupBy("user_id")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )
    return (
        history.within(Spans.of(merged_spans_df, ["user_id"]))
        .select(*history.fresh.columns)
        .distinct(),
        stale_sessions_df,
    )
