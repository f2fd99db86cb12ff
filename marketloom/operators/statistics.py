"""Dashboard metrics computed from decoded product and search records.

Records are not deduplicated, so a product sent twice is counted twice. Prices are averaged without currency
conversion. A null category or brand forms its own group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions import clock
from marketloom.functions.scalars import normalize_case, zero_if_null


def aggregate_by_category(products: DataFrame) -> DataFrame:
    """Compute the record count, average price and distinct brand count per category."""
    return products.groupBy("category").agg(
        F.count("*").alias("total_products"),
        F.avg("amount").alias("avg_price"),
        F.count_distinct("brand").alias("brands_count"),
    )


def aggregate_by_brand(products: DataFrame) -> DataFrame:
    """Compute the record count and average price per brand."""
    return products.groupBy("brand").agg(
        F.count("*").alias("total_products"), F.avg("amount").alias("avg_price")
    )


def aggregate_by_category_and_brand(products: DataFrame) -> DataFrame:
    """Compute the record count and the average, minimum and maximum price per category and brand."""
    return products.groupBy("category", "brand").agg(
        F.count("*").alias("product_count"),
        F.avg("amount").alias("avg_price"),
        F.min("amount").alias("min_price"),
        F.max("amount").alias("max_price"),
    )


def dashboard(products: DataFrame) -> DataFrame:
    """Compute category and brand metrics in a single pass, with one row per ``dimension`` and ``label``."""
    partial_aggregates = products.groupBy("category", "brand").agg(
        F.count("*").alias("records"),
        F.count("amount").alias("priced"),
        F.sum("amount").alias("amounts"),
    )
    unpivoted = partial_aggregates.withColumn(
        "branded", F.col("brand").isNotNull()
    ).unpivot(
        ["records", "priced", "amounts", "branded"],
        ["category", "brand"],
        "dimension",
        "label",
    )
    return unpivoted.groupBy("dimension", "label").agg(
        F.sum("records").alias("total_products"),
        F.sum("priced").alias("priced_products"),
        F.try_divide(F.sum("amounts"), F.sum("priced")).alias("avg_price"),
        F.when(F.col("dimension") == "category", F.count_if("branded")).alias(
            "brands_count"
        ),
    )


def merge_dashboard_stats(batch_stats: DataFrame) -> DataFrame:
    """Merge per-batch :func:`dashboard` rows, weighting each average by its count of priced records."""
    total_amount = F.sum(F.col("avg_price") * F.col("priced_products"))
    return batch_stats.groupBy("dimension", "label").agg(
        F.sum("total_products").alias("total_products"),
        F.sum("priced_products").alias("priced_products"),
        F.try_divide(total_amount, F.sum("priced_products")).alias("avg_price"),
        F.count("*").alias("batches"),
    )


def compute_search_popularity(searches: DataFrame) -> DataFrame:
    """Count searches and distinct users per query, without normalizing the query text."""
    return (
        searches.filter(F.col("query_text").isNotNull())
        .groupBy("query_text")
        .agg(
            F.count("*").alias("search_count"),
            F.count_distinct("user_id").alias("unique_users"),
        )
    )


def find_trending_queries(searches: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` lowercased queries, ranked by increase in searches over the previous calendar day."""
    daily_counts = (
        searches.filter(F.col("query_text") != "")
        .groupBy(
            clock.to_utc_date("msg_ts").alias("search_day"),
            normalize_case("query_text").alias("query_text"),
        )
        .agg(F.count("*").alias("searches"))
    )
    previous_day_window = (
        Window.partitionBy("query_text")
        .orderBy(F.unix_date("search_day"))
        .rangeBetween(-1, -1)
    )
    increase = F.col("searches") - F.col("previous_searches")
    return (
        daily_counts.withColumn(
            "previous_searches",
            zero_if_null(F.sum("searches").over(previous_day_window)),
        )
        .filter(increase > 0)
        .withColumn(
            "rank_no",
            F.row_number().over(
                Window.partitionBy("search_day").orderBy(increase.desc(), "query_text")
            ),
        )
        .filter(F.col("rank_no") <= top_n)
        .select("search_day", "rank_no", "query_text", "searches", "previous_searches")
    )
