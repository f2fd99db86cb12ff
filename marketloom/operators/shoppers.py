"""Shopper analytics: profiles, sessions and time-based matching of searches, requests and replies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions import clock
from marketloom.functions.scalars import normalize_case, zero_if_null, size_or_null
from marketloom.operators.joins import null_safe_join, union_all
from marketloom.operators.ordering import Sliced, as_of_join, sum_of
from marketloom.schemas import POSITION_COLUMNS, RECORD_ORDER
from marketloom.workspace import materialize

REPLY_TIMEOUT_SECONDS = 30
SESSION_GAP_SECONDS = 30 * clock.MINUTE


def select_reply_headers(responses: DataFrame) -> DataFrame:
    """Select the decoded response columns that :func:`match_first_replies` needs. The record key is the recipient."""
    offer_count = zero_if_null(size_or_null("recommendations")).alias("offers")
    return responses.select(
        *RECORD_ORDER, F.col("msg_key").alias("user_id"), offer_count
    )


def match_first_replies(
    requests: DataFrame,
    replies: DataFrame,
    timeout_seconds: int = REPLY_TIMEOUT_SECONDS,
) -> DataFrame:
    """Match each request to the first reply to its user within the timeout. A reply may match multiple requests."""
    reply_events = replies.filter(F.col("user_id") != "").select(
        "user_id", "msg_ts", F.struct(*RECORD_ORDER, "offers").alias("match")
    )
    matched = as_of_join(
        requests.select(*RECORD_ORDER, "user_id"),
        reply_events,
        ["user_id"],
        "msg_ts",
        forward=True,
    )
    reply = F.when(
        F.col("match.msg_ts") <= clock.add_seconds("msg_ts", timeout_seconds),
        F.col("match"),
    )
    return matched.select(
        *RECORD_ORDER,
        "user_id",
        reply["partition_no"].alias("reply_partition"),
        reply["msg_offset"].alias("reply_offset"),
        clock.millis_between("msg_ts", reply["msg_ts"]).alias("wait_ms"),
        zero_if_null(reply["offers"]).alias("offers"),
    )


def compute_hourly_latency(outcomes: DataFrame) -> DataFrame:
    """Compute hourly counts of answered and timed-out requests, with exact latency percentiles.

    The percentiles come from a histogram with one-millisecond buckets, whose size is bounded by the timeout.
    """
    histogram = outcomes.groupBy(
        clock.floor_timestamp("msg_ts", clock.HOUR).alias("hour_start"), "wait_ms"
    ).agg(F.count("*").alias("requests"), F.count("wait_ms").alias("answered"))
    hour_window = Window.partitionBy("hour_start")
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("answered").over(hour_window.orderBy("wait_ms")),
            "total": F.sum("answered").over(hour_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col("wait_ms"))
        )

    return cumulative_counts.groupBy("hour_start").agg(
        F.sum("requests").alias("requests"),
        F.sum("answered").alias("answered"),
        F.sum(F.col("requests") - F.col("answered")).alias("timed_out"),
        percentile(50).alias("median_wait_ms"),
        percentile(95).alias("p95_wait_ms"),
    )


def match_preceding_searches(
    requests: DataFrame,
    searches: DataFrame,
    lookback_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Match each request to its user's latest search within the preceding ``lookback_seconds``."""
    valid_searches = searches.filter(
        (F.col("user_id") != "") & F.col("query_text").isNotNull()
    )
    search_events = valid_searches.select(
        "user_id", "msg_ts", F.struct(*RECORD_ORDER, "query_text").alias("match")
    )
    matched = as_of_join(
        requests.select(*RECORD_ORDER, "user_id"), search_events, ["user_id"], "msg_ts"
    )
    search = F.when(
        F.col("match.msg_ts") >= clock.add_seconds("msg_ts", -lookback_seconds),
        F.col("match"),
    )
    return matched.select(
        *POSITION_COLUMNS,
        "user_id",
        search["query_text"].alias("query_text"),
        clock.millis_between(search["msg_ts"], "msg_ts").alias("gap_ms"),
    )


def preaggregate_searches(
    searches: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate searches to one row per user, query and time bucket (``slot``).

    The bucket width equals the session gap, so a bucket never spans two sessions.
    """
    sort_key = F.struct(*RECORD_ORDER)
    return (
        searches.filter(F.col("user_id") != "")
        .groupBy(
            clock.floor_timestamp("msg_ts", gap_seconds).alias("slot"),
            "user_id",
            "query_text",
        )
        .agg(
            F.count("*").alias("searches"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )


def sessionize(
    search_aggregates: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group :func:`preaggregate_searches` output into sessions, split on inactivity longer than ``gap_seconds``.

    Only each user's time buckets are sorted, and their number is bounded by the time range, not by search volume.
    """
    time_buckets = search_aggregates.groupBy("user_id", "slot").agg(
        F.min("first.msg_ts").alias("start"), F.max("last.msg_ts").alias("end")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = F.col("start") <= clock.add_seconds(
        F.lag("end").over(user_window), gap_seconds
    )
    session_starts = time_buckets.withColumn(
        "opened", F.when(is_same_session, None).otherwise(F.col("start"))
    ).select(
        "user_id", "slot", F.max("opened").over(user_window).alias("session_start")
    )
    query_stats = (
        search_aggregates.join(session_starts, ["user_id", "slot"])
        .groupBy("session_start", "user_id", "query_text")
        .agg(
            F.sum("searches").alias("searches"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    return query_stats.groupBy("user_id", "session_start").agg(
        F.max("last.msg_ts").alias("session_end"),
        F.sum("searches").alias("searches"),
        F.count("query_text").alias("distinct_queries"),
        F.min_by("query_text", "first").alias("first_query"),
        F.max_by("query_text", "last").alias("last_query"),
    )


def build_shopper_profiles(searches: DataFrame, requests: DataFrame) -> DataFrame:
    """Summarize each shopper's activity, most frequent preferences and median budget."""
    preference_cols = [
        normalize_case("category").alias("category"),
        normalize_case("brand").alias("brand"),
        "max_price",
    ]
    user_requests = materialize(
        requests.filter(F.col("user_id") != "").select(
            "user_id", "msg_ts", *preference_cols
        )
    )
    user_searches = searches.filter(F.col("user_id") != "").select(
        "user_id", "msg_ts", F.lit(1).alias("search")
    )
    activity = (
        union_all(
            [
                user_searches,
                user_requests.select("user_id", "msg_ts", F.lit(1).alias("request")),
            ]
        )
        .groupBy("user_id")
        .agg(
            F.count("search").alias("searches"),
            F.count("request").alias("requests"),
            F.max("msg_ts").alias("last_seen"),
        )
    )
    return (
        activity.join(_compute_top_preferences(user_requests), "user_id", "left")
        .join(_compute_median_budgets(user_requests), "user_id", "left")
        .select(
            "user_id",
            "searches",
            "requests",
            "top_category",
            "top_brand",
            "median_budget",
            "last_seen",
        )
    )


def _compute_top_preferences(requests: DataFrame) -> DataFrame:
    """Return each user's most frequent category and brand, breaking ties in ascending lexicographic order."""

    def most_frequent_value(preference: str) -> Column:
        top_entry = F.min(
            F.when(F.col("wish") == preference, F.struct(-F.col("count"), "value"))
        )
        return top_entry["value"].alias(f"top_{preference}")

    preferences = requests.unpivot(
        "user_id", ["category", "brand"], "wish", "value"
    ).dropna()
    counts = preferences.groupBy("user_id", "wish", "value").count()
    return counts.groupBy("user_id").agg(
        most_frequent_value("category"), most_frequent_value("brand")
    )


def _compute_median_budgets(requests: DataFrame) -> DataFrame:
    """Compute the exact median per user. The built-in ``median`` would hold all of a user's budgets in one task."""
    budgets = requests.filter(F.col("max_price").isNotNull())
    counts = budgets.groupBy("user_id", "max_price").count()
    cumulative_counts = (
        Sliced.of(counts, ["user_id"], ["max_price"])
        .with_preceding(below=sum_of("count"))
        .result()
    )
    totals = budgets.groupBy("user_id").agg(F.count("*").alias("total"))
    is_middle_value = F.col("total").between(
        2 * F.col("below"), 2 * (F.col("below") + F.col("count"))
    )
    middle_values = null_safe_join(
        cumulative_counts, totals, ["user_id"], where=is_middle_value
    )
    return middle_values.groupBy("user_id").agg(
        F.avg("max_price").alias("median_budget")
    )
