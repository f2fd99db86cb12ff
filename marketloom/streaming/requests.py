"""Streaming jobs for recommendation requests and responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from marketloom.operators import decode, shoppers
from marketloom.operators.joins import union_all
from marketloom.operators.recommend import Recommender, ScoringConfig
from marketloom.reporting import report
from marketloom.schemas import (
    LOG,
    OFFER,
    POSITION_COLUMNS,
    RECORD_ORDER,
    STRING,
    build_struct,
)
from marketloom.sources.catalog import load_catalog
from marketloom.sources.folders import Folder, ReloadingCache
from marketloom.sources.stores import BatchTable, KeyedTable
from marketloom.sources.topics import Topic
from marketloom.streaming.history import History, Spans
from marketloom.streaming.runner import Batch, for_each_batch
from marketloom.workspace import materialize

RECOMMENDATION_INTERVAL = "10 seconds"


def start_recommendations(
    log: DataFrame,
    catalog: str,
    responses: Topic,
    checkpoint: str,
    every: str | None = RECOMMENDATION_INTERVAL,
    scoring: ScoringConfig = ScoringConfig(),
) -> StreamingQuery:
    """Respond to each request using the current catalog. The recommender is rebuilt only when the catalog changes."""
    spark = log.sparkSession
    recommender_cache = ReloadingCache(
        Folder(spark, catalog),
        lambda: Recommender.of(load_catalog(spark, catalog), scoring),
    )

    def publish_responses(batch_df: DataFrame, batch: Batch) -> None:
        sent_count = responses.append(
            recommender_cache.current().responses(decode.requests(batch_df)),
            batch.delivery,
        )
        report("answer requests", batch=batch.number, sent=sent_count)

    return for_each_batch(log, publish_responses, checkpoint, every)


def start_dropping_resends(
    log: DataFrame, output: Topic, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate decodable records by key, timestamp and payload, and forward them to ``output``.

    History stores digests rather than full records. Duplicates share a timestamp, so a batch scans only its own hours.
    """
    dedup_key = F.concat_ws(
        ":", F.unix_micros("msg_ts"), F.to_json(F.array("msg_key", "msg_value"))
    )
    hashed_df = decode.decode(log).select(
        F.unhex(F.sha2(dedup_key, 256)).alias("digest"), *LOG.names
    )

    def deduplicate_batch(batch_df: DataFrame, batch: Batch) -> None:
        first_record = F.min(
            F.struct(*POSITION_COLUMNS, "msg_ts", "msg_key", "msg_value")
        ).alias("first")
        deduplicated_df = materialize(
            batch_df.groupBy("digest").agg(first_record).select("digest", "first.*")
        )
        digests_df = deduplicated_df.select(
            "digest", "msg_ts", F.lit(batch.number).cast("long").alias("batch_no")
        )
        history = History.extended(
            f"{checkpoint}/history", digests_df, ["digest"], "msg_ts"
        )
        if history is None:
            return
        if batch.number:
            history_df = history.within(Spans.of(history.touched("digest"), ["digest"]))
            deduplicated_df = deduplicated_df.join(
                history_df.filter(F.col("batch_no") < batch.number),
                "digest",
                "left_anti",
            )
        report(
            "drop resends",
            batch=batch.number,
            sent=output.append(deduplicated_df, batch.delivery),
        )

    return for_each_batch(hashed_df, deduplicate_batch, checkpoint, every)


def delivery_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the output table of :func:`start_response_delivery`."""
    order_fields = (LOG[name] for name in RECORD_ORDER)
    return BatchTable(
        spark,
        path,
        build_struct(*order_fields, user_id=STRING, recommendations=ArrayType(OFFER)),
    )


def start_response_delivery(
    responses: Topic,
    path: str,
    checkpoint: str,
    every: str | None = None,
    user_id: str | None = None,
) -> StreamingQuery:
    """Append responses that arrive after the checkpoint's first use to the delivery table, optionally for one user.

    The message key identifies the recipient. Responses with a null or empty key are dropped.
    """
    table = delivery_table(responses.spark, path)
    keyed_df = responses.stream_new(checkpoint).filter(F.col("msg_key") != "")
    if user_id is not None:
        keyed_df = keyed_df.filter(F.col("msg_key") == user_id)
    decoded_df = decode.responses(keyed_df, *OFFER.names)
    deliveries_df = decoded_df.select(
        *RECORD_ORDER, F.col("msg_key").alias("user_id"), "recommendations"
    )
    return for_each_batch(
        deliveries_df,
        lambda batch_df, batch: table.append(batch_df, batch.number),
        checkpoint,
        every,
    )


def outcome_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`start_response_lookup`."""
    request_columns = (
        "msg_ts timestamp, partition_no int, msg_offset long, user_id string"
    )
    return KeyedTable(
        spark,
        path,
        f"{request_columns}, reply_partition int, reply_offset long, wait_ms long, offers int",
        RECORD_ORDER,
    )


def start_response_lookup(
    requests: DataFrame,
    responses: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    timeout_seconds: int = shoppers.REPLY_TIMEOUT_SECONDS,
) -> StreamingQuery:
    """Upsert each request with its user's first response within the timeout, or with nulls if there is none.

    A request stays unmatched until its response is ingested, regardless of ingestion delay or arrival order.
    """
    table = outcome_table(requests.sparkSession, path)
    request_events_df = decode.requests(requests).select(*RECORD_ORDER, "user_id")
    combined_df = union_all(
        [request_events_df, shoppers.select_reply_headers(decode.responses(responses))]
    )
    is_response = F.col("offers").isNotNull()

    def match_responses(batch_df: DataFrame, batch: Batch) -> None:
        history = History.extended(
            f"{checkpoint}/history", batch_df, ["user_id"], "msg_ts"
        )
        if history is None:
            return
        events_df = history.fresh
        is_affected_request = ~is_response
        if batch.number:
            events_df = history.within(
                Spans.of(history.touched("user_id"), ["user_id"]), timeout_seconds
            ).distinct()
            is_affected_request &= F.col("msg_ts") <= F.col("until")
        table.upsert(
            shoppers.match_first_replies(
                events_df.filter(is_affected_request),
                events_df.filter(is_response),
                timeout_seconds,
            ),
            batch.number,
        )

    return for_each_batch(combined_df, match_responses, checkpoint, every)
