"""Screen products against the denylist.

A product is *banned* if its non-empty ``product_id`` or ``sku`` exactly matches that field of any denylist entry.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions import clock, payload
from marketloom.functions.payload import PAYLOAD
from marketloom.functions.scalars import non_empty
from marketloom.operators import decode
from marketloom.operators.joins import fits_broadcast, salted_left_join
from marketloom.schemas import POSITION_COLUMNS, PRODUCT_KEYS, RECORD_ORDER

APPROVED, REJECTED, MALFORMED = OUTCOMES = ("approved", "rejected", "malformed")

# Constant field values for rejection events.
UNKNOWN = "Unknown"
REJECTION_REASON = "banned_product"


@dataclass(frozen=True)
class Screen:
    """A denylist lookup that uses a broadcast join if it fits the broadcast limit, and a salted join otherwise."""

    entries: DataFrame
    small: bool

    @classmethod
    def of(cls, denylist: DataFrame) -> "Screen":
        entries = denylist.select("entry_seq", *PRODUCT_KEYS)
        return cls(entries, fits_broadcast(entries))

    def flag(
        self, products: DataFrame, salt_cols: Sequence[str] = POSITION_COLUMNS
    ) -> DataFrame:
        """Add a ``banned`` flag and the first matching entry for each key, as ``product_id_entry`` and ``sku_entry``.

        Each key uses a separate equi-join, since a single join on ``id OR sku`` would compare every pair of rows.
        ``salt_cols`` should distinguish rows of the same product.
        """
        for key in PRODUCT_KEYS:
            lookup_df = (
                self.entries.filter(F.col(key) != "")
                .groupBy(key)
                .agg(F.min("entry_seq").alias(f"{key}_entry"))
            )
            if self.small:
                products = products.join(F.broadcast(lookup_df), key, "left")
            else:
                products = salted_left_join(products, lookup_df, key, salt_cols)
        return products.withColumn(
            "banned", F.coalesce("product_id_entry", "sku_entry").isNotNull()
        )

    def allowed(
        self, products: DataFrame, salt_cols: Sequence[str] = POSITION_COLUMNS
    ) -> DataFrame:
        """Return the rows that are not banned."""
        return (
            self.flag(products, salt_cols)
            .filter(~F.col("banned"))
            .drop("banned", "product_id_entry", "sku_entry")
        )

    def banned(
        self, products: DataFrame, salt_cols: Sequence[str] = POSITION_COLUMNS
    ) -> DataFrame:
        """Return each banned row once, even if it matches multiple entries."""
        return self.flag(products, salt_cols).filter("banned")


def filter_allowed_products(records: DataFrame, denylist: DataFrame) -> DataFrame:
    """Decode product records and return those that are not banned."""
    return Screen.of(denylist).allowed(decode.products(records))


def filter_allowed_catalog(catalog: DataFrame, denylist: DataFrame) -> DataFrame:
    """Return the catalog rows that are not banned."""
    return Screen.of(denylist).allowed(catalog, ["ordinal"])


def route_products(
    records: DataFrame, screen: Screen, now: Column | None = None
) -> DataFrame:
    """Build the output record and its ``outcome`` for each product record.

    Approved records keep their key and all fields, including unknown ones, and gain an approval timestamp and status.
    Rejected records become audit events keyed by product ID. Malformed records pass through unchanged. All records
    keep their log position and timestamp.
    """
    processed_at = clock.epoch_seconds(clock.timestamp_or_now(now))
    product_id = F.coalesce("product_id", F.lit(UNKNOWN))
    rejection_json = payload.to_json_object(
        product_id.alias("product_id"),
        F.coalesce("name", F.lit(UNKNOWN)).alias("product_name"),
        "sku",
        "store_id",
        processed_at.alias("filtered_at"),
        F.lit(REJECTION_REASON).alias("reason"),
    )
    approval_json = payload.set_json_fields(
        "msg_value",
        PAYLOAD,
        filter_passed_at=processed_at,
        filter_status=F.lit(APPROVED),
    )
    is_readable = F.col("readable")
    is_banned = F.col("banned")
    # Add the approval fields first, so a salted join does not shuffle both the parsed payload and the raw JSON.
    annotated_df = decode.products(records, keep_malformed=True).withColumns(
        {
            "msg_key": F.when(is_readable, non_empty("msg_key")).otherwise(
                F.col("msg_key")
            ),
            "msg_value": F.when(is_readable, approval_json).otherwise(
                F.col("msg_value")
            ),
        }
    )
    return screen.flag(annotated_df).select(
        *RECORD_ORDER,
        F.when(is_banned, REJECTED)
        .when(is_readable, APPROVED)
        .otherwise(MALFORMED)
        .alias("outcome"),
        F.when(is_banned, product_id).otherwise(F.col("msg_key")).alias("msg_key"),
        F.when(is_banned, rejection_json)
        .otherwise(F.col("msg_value"))
        .alias("msg_value"),
    )


def filter_by_outcome(routed_df: DataFrame, outcome: str) -> DataFrame:
    """Return the routed records with the given outcome."""
    return routed_df.filter(F.col("outcome") == outcome).drop("outcome")


def count_outcomes(records: DataFrame, screen: Screen) -> DataFrame:
    """Return one row of outcome counts. ``processed`` is ``filtered`` plus ``passed`` and excludes malformed records."""
    return screen.flag(decode.products(records, keep_malformed=True)).agg(
        F.count_if("readable").alias("processed"),
        F.count_if("banned").alias("filtered"),
        F.count_if(F.col("readable") & ~F.col("banned")).alias("passed"),
        F.count_if(~F.col("readable")).alias("malformed"),
    )


def build_store_report(products: DataFrame, screen: Screen) -> DataFrame:
    """Report each store's rejection count and rate, with a breakdown by matching key."""
    id_matched = F.col("product_id_entry").isNotNull()
    sku_matched = F.col("sku_entry").isNotNull()
    return (
        screen.flag(products)
        .groupBy("store_id")
        .agg(
            F.count("*").alias("processed"),
            F.count_if("banned").alias("filtered"),
            F.count_if(id_matched & ~sku_matched).alias("by_id_only"),
            F.count_if(sku_matched & ~id_matched).alias("by_sku_only"),
            F.count_if(id_matched & sku_matched).alias("by_both"),
            F.count_distinct(F.when(F.col("banned"), non_empty("product_id"))).alias(
                "banned_products"
            ),
        )
        .withColumn("filtered_share", F.col("filtered") / F.col("processed"))
    )


def summarize_banned_offers(offers: DataFrame, screen: Screen) -> DataFrame:
    """Summarize recommendations of each banned product: total and top-ranked counts, distinct users and time range."""
    return (
        screen.banned(offers)
        .groupBy(*PRODUCT_KEYS)
        .agg(
            F.count("*").alias("offers"),
            F.count_if(F.col("rank_no") == 1).alias("first_places"),
            F.count_distinct("user_id").alias("users"),
            F.min("msg_ts").alias("first_offered"),
            F.max("msg_ts").alias("last_offered"),
        )
    )


def find_recalled_products(products: DataFrame, denylist: DataFrame) -> DataFrame:
    """Return each banned product record with its first matching denylist entry and that entry's reason."""
    banned_df = Screen.of(denylist).banned(products)
    first_match_df = banned_df.select(
        *POSITION_COLUMNS,
        *PRODUCT_KEYS,
        "store_id",
        F.least("product_id_entry", "sku_entry").alias("entry_seq"),
    )
    return first_match_df.join(
        denylist.select("entry_seq", "reason"), "entry_seq", "left"
    ).select(*first_match_df.columns, "reason")
