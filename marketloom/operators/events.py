"""Serialize catalog rows and shopper calls as keyed JSON topic records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.functions import clock, payload
from marketloom.functions.payload import PAYLOAD
from marketloom.functions.scalars import (
    ColumnOrName,
    column,
    deterministic_uuid,
    finite_or_null,
    non_empty,
)

SEARCH = "search"
RECOMMENDATIONS = "recommendations"
SEARCH_EVENT_TYPE = "product_search"

# Partition counts for the product topic and the shopper topics.
PRODUCT_PARTITIONS = 6
SHOPPER_PARTITIONS = 3


def product_json_columns() -> list[Column]:
    """Return catalog columns aliased to their JSON names. NaN and infinite prices become null, as JSON lacks them."""
    overrides = {
        "index": F.col("index_name"),
        "price": F.col("price").withField("amount", finite_or_null("price.amount")),
    }
    return [
        overrides.get(name, F.col(name)).alias(name) for name in schemas.PRODUCT.names
    ]


def build_product_records(
    catalog: DataFrame, first_offset: int = 0, now: Column | None = None
) -> DataFrame:
    """Build one record per catalog row, keyed by product ID, with ``broker_sent_at`` and offsets in catalog order."""
    sent_at = clock.timestamp_or_now(now)
    value = payload.to_json_object(
        *product_json_columns(),
        clock.format_iso_timestamp(sent_at).alias("broker_sent_at"),
    )
    return _build_topic_records(
        catalog,
        "product_id",
        value,
        sent_at,
        F.col("ordinal") + first_offset,
        PRODUCT_PARTITIONS,
    )


def build_feed_records(
    elements: DataFrame, first_offset: int = 0, now: Column | None = None
) -> DataFrame:
    """Build one record per feed element whose ``text`` is a JSON object.

    Sets the key and ``broker_sent_at`` as in :func:`build_product_records` and preserves all other fields.
    """
    sent_at = clock.timestamp_or_now(now)
    objects_df = payload.with_parsed_payload(elements, "text").filter(
        PAYLOAD.is_object()
    )
    keyed_df = objects_df.withColumn("product_id", PAYLOAD["product_id"].text())
    value = payload.set_json_fields(
        "text", PAYLOAD, broker_sent_at=clock.format_iso_timestamp(sent_at)
    )
    return _build_topic_records(
        keyed_df,
        "product_id",
        value,
        sent_at,
        F.col("place") + first_offset,
        PRODUCT_PARTITIONS,
    )


def filter_calls_by_command(calls: DataFrame, command: str) -> DataFrame:
    """Return the calls with the given command."""
    return calls.filter(F.col("command") == command)


def assign_call_ids(calls: DataFrame, run_name: str) -> DataFrame:
    """Assign a ``request_id`` to every call and a ``user_id`` to anonymous calls, both seeded by ``run_name``."""
    return calls.withColumns(
        {
            "user_id": F.coalesce(
                non_empty("user_id"), deterministic_uuid(f"{run_name}/user", "call_id")
            ),
            "request_id": deterministic_uuid(f"{run_name}/request", "call_id"),
        }
    )


def preference_columns() -> dict[str, Column]:
    """Return a call's preference columns, treating empty strings and a zero or non-finite budget as null."""
    return {
        "category": non_empty("category"),
        "brand": non_empty("brand"),
        "max_price": F.when(F.col("max_price") != 0, finite_or_null("max_price")),
    }


def build_search_records(calls: DataFrame, first_offset: int = 0) -> DataFrame:
    """Build one event per search call, keyed by user, at offset ``first_offset + call_id``.

    Expects the output of :func:`assign_call_ids`.
    """
    value = payload.to_json_object(
        "user_id",
        F.col("query_text").alias("query"),
        F.coalesce("filters", F.create_map().cast(schemas.STRING_MAP)).alias("filters"),
        clock.format_iso_timestamp("called_at").alias("timestamp"),
        F.lit(SEARCH_EVENT_TYPE).alias("event_type"),
    )
    search_calls = filter_calls_by_command(calls, SEARCH)
    return _build_topic_records(
        search_calls,
        "user_id",
        value,
        "called_at",
        F.col("call_id") + first_offset,
        SHOPPER_PARTITIONS,
    )


def build_request_records(calls: DataFrame, first_offset: int = 0) -> DataFrame:
    """Build one request per recommendation call, with keys and offsets as in :func:`build_search_records`."""
    preferences = F.struct(
        *(expr.alias(name) for name, expr in preference_columns().items())
    ).alias("preferences")
    request = F.struct(
        "user_id",
        preferences,
        clock.format_iso_timestamp("called_at").alias("timestamp"),
        "request_id",
    )
    value = F.to_json(request, {"ignoreNullFields": "true"})
    request_calls = filter_calls_by_command(calls, RECOMMENDATIONS)
    return _build_topic_records(
        request_calls,
        "user_id",
        value,
        "called_at",
        F.col("call_id") + first_offset,
        SHOPPER_PARTITIONS,
    )


def _build_topic_records(
    df: DataFrame,
    key: str,
    value: Column,
    timestamp: ColumnOrName,
    offset: Column,
    num_partitions: int,
) -> DataFrame:
    """Build topic records hash-partitioned by key, falling back to the offset to distribute null keys."""
    return df.select(
        offset.alias("msg_offset"),
        F.pmod(
            F.hash(F.coalesce(key, offset.cast("string"))), F.lit(num_partitions)
        ).alias("partition_no"),
        column(timestamp).alias("msg_ts"),
        F.col(key).alias("msg_key"),
        value.alias("msg_value"),
    )
