"""Queries that serve and analyse recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.jobs import shopping
from marketloom.operators import decode, demand, recommend, shoppers
from marketloom.operators.moderation import filter_allowed_catalog
from marketloom.operators.recommend import PREFERENCE_COLUMNS, Recommender
from marketloom.schemas import POSITION_COLUMNS
from marketloom.sources import topics
from marketloom.sources.stores import save
from marketloom.sources.tables import TableReader
from marketloom.sources.topics import FolderTopic
from marketloom.streaming import requests as streams
from marketloom.workspace import generate_temp_path, generate_run_id


def recommend_preview(
    spark: SparkSession,
    data_dir: str,
    category: str = "посуда",
    brand: str = "VORLULEQO",
    max_price: float = 3000,
) -> DataFrame:
    """Return the top five products for one set of preferences, with explanations."""
    catalog = TableReader(spark, data_dir).read("catalog_products")
    return recommend.preview_recommendations(
        catalog, category=category, brand=brand, max_price=max_price
    ).drop("user_id")


def request_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the shoppers' recommendation calls to the request topic and read them back."""
    topic = FolderTopic(
        spark, generate_temp_path(spark, "request-events"), topics.REQUESTS
    )
    shopping.send_requests(
        TableReader(spark, data_dir).read("shopper_calls"), topic, generate_run_id()
    )
    preference_names = F.concat_ws(
        ",",
        *(
            F.when(F.map_contains_key("preferences", name), name)
            for name in PREFERENCE_COLUMNS
        ),
    )
    return decode.requests(topic.read()).select(
        F.col("msg_offset").alias("call_id"),
        "user_id",
        "request_id",
        preference_names.alias("wish_names"),
        *PREFERENCE_COLUMNS,
    )


def shopper_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and serve each call's recommendation request, returning the offers per call."""
    tables = TableReader(spark, data_dir)
    work_dir = generate_temp_path(spark, "recommendations")
    request_topic = FolderTopic(spark, work_dir, topics.REQUESTS)
    response_topic = FolderTopic(spark, work_dir, topics.RESPONSES)
    offers = shopping.serve_recommendations(
        tables.read("shopper_calls"),
        tables.read("catalog_products"),
        request_topic,
        response_topic,
        generate_run_id(),
    )
    return offers.select(
        "call_id",
        "rank_no",
        "ordinal",
        "product_id",
        F.col("recommendation_score").alias("score"),
    )


def recommend_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all stored requests from the moderated catalog, so that no banned product is recommended."""
    tables = TableReader(spark, data_dir)
    recommender = Recommender.of(
        filter_allowed_catalog(tables.read("catalog_products"), tables.read("denylist"))
    )
    offers = recommender.offers(
        decode.requests(tables.read("request_log")).select(
            *POSITION_COLUMNS, *PREFERENCE_COLUMNS
        )
    )
    return offers.select(*POSITION_COLUMNS, "rank_no", "ordinal", "product_id", "score")


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the request stream and return the offers written to the response topic."""
    tables = TableReader(spark, data_dir)
    work_dir = generate_temp_path(spark, "recommendations")
    response_topic = FolderTopic(spark, work_dir, topics.RESPONSES)
    streams.start_recommendations(
        tables.stream("request_log"),
        tables.path("catalog_products"),
        response_topic,
        f"{work_dir}/checkpoint",
        every=None,
    ).awaitTermination()
    score = F.col("recommendation_score").alias("score")
    return decode.offers(
        response_topic.read(),
        "ordinal",
        "product_id",
        "recommendation_score",
        "matched",
    ).select(
        *POSITION_COLUMNS,
        "rank_no",
        "request_id",
        "user_id",
        "ordinal",
        "product_id",
        score,
        "matched",
    )


def stream_response_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed request to the first response for the same user within 30 seconds."""
    tables = TableReader(spark, data_dir)
    work_dir = generate_temp_path(spark, "response-lookup")
    table = streams.outcome_table(spark, f"{work_dir}/outcomes")
    requests = tables.stream("request_log")
    responses = tables.stream("response_log")
    streams.start_response_lookup(
        requests, responses, table.path, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return table.read().drop("msg_ts")


def response_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly response latency and counts of answered and timed-out requests."""
    tables = TableReader(spark, data_dir)
    replies = shoppers.select_reply_headers(
        decode.responses(tables.read("response_log"))
    )
    return shoppers.compute_hourly_latency(
        shoppers.match_first_replies(
            decode.requests(tables.read("request_log")), replies
        )
    )


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each category's products recommended at least once."""
    tables = TableReader(spark, data_dir)
    return demand.compute_recommendation_coverage(
        decode.offers(tables.read("response_log"), "product_id"),
        tables.scan("catalog_products"),
    )


def category_demand_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare requested categories and budgets with the moderated catalog."""
    tables = TableReader(spark, data_dir)
    allowed_catalog = filter_allowed_catalog(
        tables.read("catalog_products"), tables.read("denylist")
    )
    return demand.compare_demand_and_supply(
        decode.requests(tables.read("request_log")), allowed_catalog
    )


def user_preference_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile of each shopper's activity, top category and brand, and median budget."""
    tables = TableReader(spark, data_dir)
    profiles = shoppers.build_shopper_profiles(
        decode.searches(tables.read("search_log")),
        decode.requests(tables.read("request_log")),
    )
    return save(profiles, generate_temp_path(spark, "profiles"))


def search_before_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the same shopper's latest search in the preceding 30 minutes."""
    tables = TableReader(spark, data_dir)
    return shoppers.match_preceding_searches(
        decode.requests(tables.read("request_log")),
        decode.searches(tables.read("search_log")),
    )
