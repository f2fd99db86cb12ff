"""Decode topic records into typed columns. Works on both batch and streaming DataFrames.

A record is valid (``readable``) if its payload is exactly one JSON object, and *malformed* otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from marketloom import schemas
from marketloom.functions.payload import PAYLOAD, with_parsed_payload
from marketloom.functions.scalars import or_empty


def decode(
    log: DataFrame, schema: StructType | None = None, keep_malformed: bool = False
) -> DataFrame:
    """Add the parsed ``payload``, the ``readable`` flag and a column for each field of ``schema``.

    Malformed records are dropped, or kept with null fields if ``keep_malformed`` is set.
    """
    fields = PAYLOAD.fields(schema) if schema else []
    records = with_parsed_payload(log, "msg_value").select(
        "*", PAYLOAD.is_object().alias("readable"), *fields
    )
    return records if keep_malformed else records.filter("readable")


def products(log: DataFrame, keep_malformed: bool = False) -> DataFrame:
    """Product records, with ``price.amount`` also as ``amount``."""
    records = decode(log, schemas.PRODUCT_EVENT, keep_malformed)
    return records.withColumn("amount", PAYLOAD["price"]["amount"].number())


def searches(log: DataFrame, keep_malformed: bool = False) -> DataFrame:
    """Decode search records, renaming ``query`` to ``query_text``."""
    return decode(log, schemas.SEARCH, keep_malformed).withColumnRenamed(
        "query", "query_text"
    )


def requests(log: DataFrame, keep_malformed: bool = False) -> DataFrame:
    """Decode recommendation requests, flattening preferences to ``category``, ``brand`` and a numeric ``max_price``."""
    preferences = PAYLOAD["preferences"]
    return decode(log, schemas.REQUEST, keep_malformed).withColumns(
        {
            "category": preferences["category"].text(),
            "brand": preferences["brand"].text(),
            "max_price": preferences["max_price"].budget(),
        }
    )


def responses(log: DataFrame, *offer_fields: str) -> DataFrame:
    """Decode recommendation responses, reading only the named offer fields, as Catalyst cannot prune inside offers."""
    offer_schema = StructType([schemas.OFFER[name] for name in offer_fields])
    return decode(log, schemas.RESPONSE).withColumn(
        "recommendations", PAYLOAD["recommendations"].read(ArrayType(offer_schema))
    )


def offers(log: DataFrame, *offer_fields: str) -> DataFrame:
    """Return one row per offer: the named fields, ``rank_no`` and the response's position, time, user and request."""
    response_columns = [*schemas.RECORD_ORDER, "user_id", "request_id"]
    exploded = responses(log, *offer_fields).select(
        *response_columns, F.posexplode("recommendations").alias("place", "offer")
    )
    return exploded.select(
        *response_columns, (F.col("place") + 1).alias("rank_no"), "offer.*"
    )


def fault() -> Column:
    """Return a decoded record's error reason: ``empty``, ``invalid_json``, ``not_object``, or null if it is valid."""
    return (
        F.when(or_empty("msg_value") == "", "empty")
        .when(F.col("payload").isNull(), "invalid_json")
        .when(~F.col("readable"), "not_object")
    )
