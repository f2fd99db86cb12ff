"""Tests that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from marketloom.operators import sketches
from marketloom.plans import statistics, statistics_sql
from tests.support import collect_sorted_rows, run_sql


def test_approx_price_quantiles_are_actual_prices_within_rank_error(spark, data_dir):
    prices = {
        row["category"]: row["amounts"]
        for row in run_sql(statistics_sql.SORTED_PRICES, data_dir).to_pylist()
    }
    for category, size, *quantiles in collect_sorted_rows(
        statistics.approx_price_quantiles(spark, data_dir)
    ):
        amounts = prices.pop(category)
        assert size == len(amounts)
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = bisect_left(amounts, quantile) + 1
            max_rank = bisect_right(amounts, quantile)
            tolerance = 0.01 * size + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * size <= max_rank + tolerance
            )
    assert not prices


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (statistics.approx_active_users, statistics_sql.ACTIVE_USERS),
        (statistics.approx_search_users, statistics_sql.SEARCH_POPULARITY),
    ],
    ids=["active_users", "search_users"],
)
def test_counts_are_exact_and_user_estimates_are_within_tolerance(
    spark, data_dir, query, sql
):
    for estimated, exact in zip(
        collect_sorted_rows(query(spark, data_dir)),
        collect_sorted_rows(run_sql(sql, data_dir)),
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.03)


def test_daily_user_sketches_stay_small_and_merge_across_date_range(spark):
    day = F.floor(F.col("id") / 100_000)
    user = (F.col("id") - day * 50_000).cast("string")
    events = spark.range(400_000).select(
        user.alias("user_id"), F.timestamp_seconds(day * 86400).alias("msg_ts")
    )
    daily_sketches = sketches.build_daily_user_sketches(events)
    assert daily_sketches.agg(F.max(F.length("users"))).first()[0] < 20_000
    three_day_estimate = sketches.estimate_users_between(
        daily_sketches, "1970-01-02", "1970-01-04"
    )
    assert three_day_estimate.first().users == pytest.approx(200_000, rel=0.03)
