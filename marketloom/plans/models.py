"""Queries that train a model, save it and return its output."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.models.ban_risk import rank_by_risk
from marketloom.models.brand_affinity import suggest_brands
from marketloom.models.category import suggest_categories
from marketloom.models.price import estimate_prices
from marketloom.models.segments import segment_shoppers
from marketloom.operators import decode
from marketloom.sources.tables import TableReader
from marketloom.workspace import generate_temp_path


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each held-out or uncategorized product."""
    return suggest_categories(
        TableReader(spark, data_dir).read("catalog_products"),
        generate_temp_path(spark, "category-model"),
    )


def ban_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's risk of being banned."""
    tables = TableReader(spark, data_dir)
    return rank_by_risk(
        tables.read("catalog_products"),
        tables.read("denylist"),
        generate_temp_path(spark, "ban-risk-model"),
    )


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's price."""
    return estimate_prices(
        TableReader(spark, data_dir).read("catalog_products"),
        generate_temp_path(spark, "price-model"),
    )


def brand_affinity_model(
    spark: SparkSession, data_dir: str, train_before: str = "2025-03-09T00:00:00Z"
) -> DataFrame:
    """Recommend five additional brands for each shopper."""
    requests = decode.requests(TableReader(spark, data_dir).read("request_log"))
    return suggest_brands(
        requests, train_before, generate_temp_path(spark, "brand-suggestions")
    )


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment shoppers by the categories they request."""
    requests = decode.requests(TableReader(spark, data_dir).read("request_log"))
    return segment_shoppers(requests, generate_temp_path(spark, "segment-centres"))
