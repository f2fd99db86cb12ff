"""Check that physical plans use execution strategies that scale to large inputs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from marketloom.operators.joins import (
    null_safe_join,
    materialize_lookup,
    salted_left_join,
)
from marketloom.plans import moderation, monitoring, recommendations, search, statistics
from marketloom.session import overriding
from marketloom.streaming.history import History, Spans
from tests.support import at, make_df, collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one key accounts for a third of the rows."""
    return spark.range(30_000, numPartitions=8).withColumn(
        "key", F.expr("IF(id % 3 = 0, 0, id)")
    )


@pytest.mark.parametrize(
    "query",
    [
        moderation.denylist_entry_hits,
        moderation.moderation_as_of,
        monitoring.alert_sustained,
        recommendations.category_demand_supply,
        recommendations.recommend_allowed,
        recommendations.search_before_request,
        search.search_with_filters,
    ],
)
def test_plans_avoid_cross_joins_row_udfs_and_single_partition_shuffles(
    spark, awkward_dir, as_if_large, plan_of, monkeypatch, query
):
    plans = []
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_spy(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
    plans.append(plan_of(query(spark, awkward_dir)))
    for operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "SinglePartition",
    ):
        assert not any(operator in plan for plan in plans)


def test_payload_is_parsed_once_and_unused_fields_are_pruned(
    spark, awkward_dir, plan_of
):
    plan = plan_of(statistics.category_stats(spark, awkward_dir))
    assert plan.count("parseJson") == 1
    assert "ReadSchema: struct<msg_value:string>" in plan and "description" not in plan


def test_denylist_is_broadcast_only_within_size_limit(spark, awkward_dir, plan_of):
    assert "BroadcastHashJoin" in plan_of(statistics.category_stats(spark, awkward_dir))
    with overriding(spark, {"spark.marketloom.broadcastLimitBytes": "100"}):
        assert "Broadcast" not in plan_of(statistics.category_stats(spark, awkward_dir))


def test_materialized_lookup_is_broadcast_based_on_measured_size(
    spark, skewed, plan_of
):
    lookup_df = spark.range(10).select(
        F.col("id").alias("key"), F.array(F.repeat(F.lit("x"), 1000)).alias("texts")
    )
    for limit, expect_broadcast in (("10000", False), ("11000", True)):
        with overriding(spark, {"spark.marketloom.broadcastLimitBytes": limit}):
            assert (
                "Broadcast"
                in plan_of(
                    null_safe_join(skewed, materialize_lookup(lookup_df), ["key"])
                )
            ) == expect_broadcast


def test_rule_metric_filter_is_pushed_down_to_scan(
    spark, awkward_dir, plan_of, either_size
):
    assert "EqualTo(metric,errors)" in plan_of(
        monitoring.alert_rate(spark, awkward_dir)
    )


def test_history_scan_is_pruned_to_hour_and_bucket_of_late_record(
    spark, tmp_path, plan_of
):
    def append_history(*rows):
        return History.extended(
            str(tmp_path),
            make_df(spark, "key string, time timestamp", rows),
            ["key"],
            "time",
        )

    append_history(*((key, at(hour * 3600)) for key in "abc" for hour in range(8)))
    history = append_history(("a", at(3600)), ("b", at(7 * 3600)))
    affected_df = history.within(Spans.of(history.touched("key"), ["key"]))
    assert (
        collect_sorted_rows(affected_df, "key", "time")
        == [("a", at(3600))] * 2 + [("b", at(7 * 3600))] * 2
    )
    assert len(
        {uri.split("/")[-2] for uri in affected_df.inputFiles()}
    ) == 2 and "In(cell" in plan_of(affected_df)


def test_salted_join_reduces_skew_without_aqe(spark, skewed):
    with overriding(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined_df = salted_left_join(
            skewed,
            spark.range(5).toDF("key").withColumn("found", F.lit(1)),
            "key",
            ["id"],
        )
        partition_counts = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("found"))
            .collect()
        )
    assert sum(row[2] for row in partition_counts) == 10_003
    assert max(row[1] for row in partition_counts) < 3_000


def test_aqe_splits_skewed_partition_when_joining_to_aggregate(
    spark, skewed, as_if_large, plan_of
):
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overriding(spark, small_thresholds):
        joined_df = null_safe_join(
            skewed, skewed.groupBy("key").count(), ["key"], "left"
        )
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in plan_of(joined_df)
