"""Compare shopper demand and recommendations with catalog supply."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.scalars import finite_or_null, normalize_case, zero_if_null
from marketloom.operators.catalog import filter_with_product_id
from marketloom.operators.joins import union_all
from marketloom.operators.ordering import Sliced, sum_of


def compare_demand_and_supply(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count requests and products per lower-cased category, with the average number of products within budget.

    Budgets and prices are sorted together, so one running count gives the affordable products for every budget.
    """
    category = normalize_case("category").alias("category")
    demand_and_supply = [
        requests.select(
            category, F.col("max_price").alias("amount"), F.lit(1).alias("request")
        ),
        catalog.select(
            category,
            finite_or_null("price.amount").alias("amount"),
            F.lit(1).alias("product"),
        ),
    ]
    price_levels = (
        union_all(demand_and_supply)
        .dropna(subset="category")
        .groupBy("category", "amount")
        .agg(F.count("request").alias("requests"), F.count("product").alias("products"))
    )
    has_amount = F.col("amount").isNotNull()
    priced_count = F.when(has_amount, F.col("products"))
    budget_count = F.when(has_amount, F.col("requests"))
    running_counts = (
        Sliced.of(price_levels, ["category"], ["amount"])
        .with_preceding(cheaper=sum_of(priced_count))
        .result()
    )
    affordable_count = F.col("cheaper") + priced_count
    return running_counts.groupBy("category").agg(
        F.sum("requests").alias("requests"),
        F.sum("products").alias("products"),
        zero_if_null(F.sum(budget_count)).alias("budget_requests"),
        F.try_divide(
            F.sum(budget_count * affordable_count.cast("double")), F.sum(budget_count)
        ).alias("avg_affordable"),
        zero_if_null(F.sum(F.when(affordable_count == 0, budget_count))).alias(
            "priced_out"
        ),
    )


def compute_recommendation_coverage(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the share of each category's products ever recommended, using each product's last catalog row."""
    products = (
        filter_with_product_id(catalog)
        .groupBy("product_id")
        .agg(F.max_by("category", "ordinal").alias("category"))
    )
    offer_counts = offers.groupBy("product_id").agg(F.count("*").alias("offers"))
    return (
        products.join(offer_counts, "product_id", "left")
        .groupBy("category")
        .agg(
            F.count("*").alias("products"),
            F.count("offers").alias("offered_products"),
            zero_if_null(F.sum("offers")).alias("offers"),
            zero_if_null(F.max("offers")).alias("top_offers"),
        )
        .withColumn("coverage", F.col("offered_products") / F.col("products"))
    )
