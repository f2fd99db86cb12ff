"""Approximate aggregations using small mergeable sketches, where an exact result would shuffle every value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions import clock
from marketloom.functions.scalars import non_empty

# 2**14 registers: at most 8 KB per sketch and a standard error of 0.8%.
USER_SKETCH_BITS = 14
QUANTILE_ACCURACY = 2_000


def user_sketch() -> Column:
    """Build a HyperLogLog sketch of ``user_id``. Ids are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id")), USER_SKETCH_BITS
    )


def estimate_users_per_query(searches: DataFrame) -> DataFrame:
    """Return the exact search count and approximate distinct user count per query."""
    return (
        searches.filter(F.col("query_text").isNotNull())
        .groupBy("query_text")
        .agg(
            F.count("*").alias("search_count"),
            F.hll_sketch_estimate(user_sketch()).alias("approx_users"),
        )
    )


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """For each UTC day, count the events that have a user and build a sketch of those users."""
    return (
        events.filter(F.col("user_id") != "")
        .groupBy(clock.to_utc_date("msg_ts").alias("active_day"))
        .agg(F.count("*").alias("records"), user_sketch().alias("users"))
    )


def active_users(daily_sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate active users for each day and for the rolling window of ``window_days`` ending on that day."""
    is_current_day = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("active_day", F.col("age")).alias("active_day"))
        .agg(
            F.max(F.when(is_current_day, F.col("records"))).alias("records"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("users"))).alias(
                "daily_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("weekly_users"),
        )
        .filter(F.col("records").isNotNull())
    )


def estimate_users_between(
    daily_sketches: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    """Estimate distinct users over an inclusive date range by merging the daily sketches."""
    sketches_in_range = daily_sketches.filter(
        F.col("active_day").between(start_date, end_date)
    )
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users")
    )


def estimate_price_quantiles(products: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th price percentiles per category. Each estimate is an observed price."""
    quantiles = F.percentile_approx("amount", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        products.filter(F.col("amount").isNotNull())
        .groupBy("category")
        .agg(
            F.count("*").alias("priced_products"),
            quantiles[0].alias("p10"),
            quantiles[1].alias("p50"),
            quantiles[2].alias("p90"),
        )
    )


def find_hot_keys(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the keys that account for at least ``min_share`` of a log's records.

    A frequent-items sketch returns at most ``2 / min_share`` candidates with no false negatives. A second scan of the
    key column counts only those candidates, so the other keys are never shuffled.
    """
    keys = log.select(non_empty("msg_key").alias("msg_key"))
    candidates = keys.freqItems(["msg_key"], min_share / 2).select(
        F.explode("msg_key_freqItems").alias("candidate")
    )
    is_candidate = F.col("msg_key") == F.col("candidate")
    counts = (
        keys.join(F.broadcast(candidates), is_candidate, "left")
        .groupBy("candidate")
        .count()
    )
    collected_counts = F.collect_list(
        F.struct(
            F.col("candidate").alias("msg_key"), F.col("count").alias("approx_records")
        )
    )
    return (
        counts.agg(F.sum("count").alias("log_records"), collected_counts.alias("found"))
        .select("log_records", F.inline("found"))
        .filter(
            F.col("msg_key").isNotNull()
            & (F.col("approx_records") / F.col("log_records") >= min_share)
        )
        .select("msg_key", "log_records", "approx_records")
    )
