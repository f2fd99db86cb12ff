"""Queries that update and validate the catalog."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.scalars import finite_or_null
from marketloom.jobs.catalog import upsert_catalog
from marketloom.operators import catalog, decode, versions
from marketloom.sources.stores import VersionedTable, save
from marketloom.sources.tables import TableReader
from marketloom.workspace import generate_temp_path


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product topic into the catalog and return each product's merge outcome."""
    tables = TableReader(spark, data_dir)
    work_dir = generate_temp_path(spark, "catalog")
    table = VersionedTable(spark, f"{work_dir}/catalog")
    upsert_catalog(
        tables.scan("catalog_products"),
        tables.read("product_log"),
        tables.read("denylist"),
        table.path,
        f"{work_dir}/set-aside",
    )
    amount = finite_or_null("price.amount").alias("amount")
    return table.read().select(
        "product_id", "outcome", "name", "sku", "category", amount, "stock.available"
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's prices with their validity intervals."""
    products = decode.products(TableReader(spark, data_dir).read("product_log"))
    return save(
        versions.build_price_history(products),
        generate_temp_path(spark, "price-history"),
    )


def stock_out_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times at which each product sold out and was restocked."""
    return versions.find_stockouts(
        decode.products(TableReader(spark, data_dir).read("product_log"))
    )


def offer_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recommended products per day that had a stale price, were sold out or were not yet published."""
    tables = TableReader(spark, data_dir)
    offers = decode.offers(tables.read("response_log"), "product_id", "price")
    return versions.compute_offer_freshness(
        offers, decode.products(tables.read("product_log"))
    )


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog with the product log, flagging price mismatches and products missing from either side."""
    tables = TableReader(spark, data_dir)
    return catalog.reconcile(
        tables.scan("catalog_products"), decode.products(tables.read("product_log"))
    )


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog rows with data quality issues that affect publishing, moderation or scoring."""
    return save(
        catalog.find_quality_issues(
            TableReader(spark, data_dir).scan("catalog_products")
        ),
        generate_temp_path(spark, "findings"),
    )
