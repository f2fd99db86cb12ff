"""Sync the catalog with the product topic, reconcile the two and run data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.functions.scalars import (
    ColumnOrName,
    finite_or_null,
    non_empty,
    zero_if_null,
)
from marketloom.operators import decode
from marketloom.operators.joins import null_safe_join
from marketloom.operators.ordering import with_row_number
from marketloom.schemas import POSITION_COLUMNS, RECORD_ORDER

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"
REQUIRED_FIELDS = ("product_id", "sku", "name", "category", "brand")


def filter_with_product_id(df: DataFrame) -> DataFrame:
    """Keep the rows that have a non-empty ``product_id``."""
    return df.filter(F.col("product_id") != "")


def latest_value(value: ColumnOrName) -> Column:
    """Return the value from a group's latest record, by producer timestamp and then by position."""
    return F.max_by(value, F.struct(*RECORD_ORDER))


def get_latest_records(log: DataFrame) -> DataFrame:
    """Return the latest record per product id, plus all records without one, tagged with their ``fault``.

    Payloads are returned as raw text, so that only the deduplicated records need to be fully decoded.
    """
    error_reason = F.coalesce(
        decode.fault(), F.when(non_empty("product_id").isNull(), "no_product_id")
    )
    invalid_record_key = F.when(F.col("fault").isNotNull(), F.struct(*POSITION_COLUMNS))
    return (
        decode.products(log, keep_malformed=True)
        .withColumn("fault", error_reason)
        .groupBy("product_id", "fault", invalid_record_key)
        .agg(latest_value(F.struct(*schemas.LOG.names)).alias("record"))
        .select("record.*", "fault")
    )


def merge(catalog: DataFrame, products: DataFrame) -> DataFrame:
    """Upsert ``products``, which must be unique by product id, into the catalog, replacing matched rows in full.

    The catalog is deduplicated to the last row per id. ``outcome`` records the action taken on each row. Inserted rows
    have no ``ordinal`` yet; see :func:`assign_insert_ordinals`.
    """
    product = F.struct(
        *(
            name
            for name in schemas.CATALOG.names
            if name not in ("ordinal", "product_id")
        )
    )
    existing = (
        filter_with_product_id(catalog)
        .groupBy("product_id")
        .agg(
            F.max_by(product, "ordinal").alias("stored"),
            F.max("ordinal").alias("ordinal"),
        )
    )
    incoming = products.withColumnRenamed("index", "index_name").select(
        "product_id", product.alias("sent")
    )
    outcome = (
        F.when(F.col("ordinal").isNull(), INSERTED)
        .when(F.col("sent").isNull(), KEPT)
        .otherwise(UPDATED)
    )
    return (
        existing.join(incoming, "product_id", "full")
        .select(
            "ordinal",
            "product_id",
            F.coalesce("sent", "stored").alias("product"),
            outcome.alias("outcome"),
        )
        .select("ordinal", "product_id", "product.*", "outcome")
    )


def assign_insert_ordinals(merged: DataFrame, after: int) -> DataFrame:
    """Assign ordinals to the rows inserted by :func:`merge`, in product id order starting at ``after + 1``."""
    inserted = with_row_number(
        merged.filter(F.col("ordinal").isNull()), ["product_id"], "place"
    )
    with_ordinals = inserted.withColumn("ordinal", F.col("place") + after).drop("place")
    return merged.filter(F.col("ordinal").isNotNull()).unionByName(with_ordinals)


def reconcile(catalog: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each product id's catalog rows with its topic records and report the sync status."""
    catalog_summary = (
        filter_with_product_id(catalog)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("catalog_rows"),
            F.max_by(finite_or_null("price.amount"), "ordinal").alias("catalog_amount"),
        )
    )
    log_summary = (
        filter_with_product_id(products)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("log_records"),
            latest_value("amount").alias("log_amount"),
        )
    )
    status = (
        F.when(F.col("log_records").isNull(), "never_sent")
        .when(F.col("catalog_rows").isNull(), "not_in_catalog")
        .when(F.col("catalog_amount").eqNullSafe(F.col("log_amount")), "in_sync")
        .otherwise("price_differs")
    )
    return catalog_summary.join(log_summary, "product_id", "full").select(
        "product_id",
        zero_if_null("catalog_rows").alias("catalog_rows"),
        zero_if_null("log_records").alias("log_records"),
        "catalog_amount",
        "log_amount",
        status.alias("status"),
    )


def find_quality_issues(catalog: DataFrame) -> DataFrame:
    """Return one row per catalog row and failed check: missing field, invalid price, duplicate id or shared SKU."""
    duplicate_ids = (
        filter_with_product_id(catalog)
        .groupBy("product_id")
        .agg(F.min("ordinal").alias("first_ordinal"), F.count("*").alias("listings"))
        .filter(F.col("listings") > 1)
    )
    shared_skus = (
        filter_with_product_id(catalog)
        .filter(F.col("sku") != "")
        .groupBy("sku")
        .agg(F.count_distinct("product_id").alias("ids"))
        .filter(F.col("ids") > 1)
    )
    amount = finite_or_null("price.amount")
    checks = {
        **{f"no_{name}": non_empty(name).isNull() for name in REQUIRED_FIELDS},
        "no_price": amount.isNull(),
        "bad_price": amount <= 0,
        "repeated_id": F.col("ordinal") > F.col("first_ordinal"),
        "shared_sku": F.col("ids").isNotNull(),
    }
    issue = F.explode(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    joined = null_safe_join(
        null_safe_join(catalog, duplicate_ids, ["product_id"], "left"),
        shared_skus,
        ["sku"],
        "left",
    )
    return joined.select(
        "ordinal", issue.alias("problem"), "product_id", "store_id"
    ).filter(F.col("problem").isNotNull())
