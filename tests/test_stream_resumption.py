"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketloom.jobs.moderation import get_outcome_topics
from marketloom.operators import archive, decode, statistics
from marketloom.operators.joins import union_all
from marketloom.operators.moderation import filter_allowed_products
from marketloom.plans import (
    archive_sql,
    moderation_sql,
    monitoring_sql,
    recommendations_sql,
    records_sql,
    search_sql,
    statistics_sql,
)
from marketloom.sources.lines import read_lines
from marketloom.sources.tables import SCHEMAS, TableReader
from marketloom.sources.topics import FolderTopic
from marketloom.streaming import archiving, moderation, monitoring, requests, searches
from marketloom.streaming import statistics as statistic_streams
from tests.support import assert_matches_sql, remove_last_commit, read_in_chunks

NUM_CHUNKS = 3


class StreamReplayHarness:
    """Streams the edge-case tables in chunks, restarting the query for each chunk and replaying one micro-batch."""

    def __init__(self, spark, data_dir: str, folder: Path):
        self.spark = spark
        self.tables = TableReader(spark, data_dir)
        self.folder = folder
        self.output = str(folder / "output")
        self.checkpoint = str(folder / "checkpoint")
        self.pieces = {}

    def stream(self, table_name, order_by=None):
        (self.folder / table_name).mkdir()
        self.pieces[table_name] = read_in_chunks(
            self.tables.folder, table_name, NUM_CHUNKS, order_by
        )
        return self.spark.readStream.schema(SCHEMAS[table_name]).parquet(
            str(self.folder / table_name)
        )

    def run(self, start_query, *args, **kwargs):
        for chunk_no in range(NUM_CHUNKS):
            for table_name, chunks in self.pieces.items():
                pq.write_table(
                    chunks[chunk_no], self.folder / table_name / f"{chunk_no}.parquet"
                )
            if chunk_no == NUM_CHUNKS - 1:
                remove_last_commit(Path(self.checkpoint))
            query = start_query(*args, checkpoint=self.checkpoint, every=None, **kwargs)
            query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == [
            NUM_CHUNKS - 2,
            NUM_CHUNKS - 1,
        ]

    def check(self, result, sql):
        assert not result.isEmpty()
        assert_matches_sql(result, sql, self.tables.folder)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    return StreamReplayHarness(spark, awkward_dir, tmp_path)


def test_moderation(spark, feed):
    outputs = get_outcome_topics(partial(FolderTopic, spark, feed.output))
    feed.run(
        moderation.start_moderation,
        feed.stream("product_log"),
        outputs,
        feed.tables.path("denylist"),
    )
    outcomes = union_all(
        topic.read().withColumn("outcome", F.lit(outcome))
        for outcome, topic in outputs.items()
    )
    feed.check(
        outcomes,
        f"SELECT partition_no, msg_offset, outcome FROM ({moderation_sql.MODERATION_OUTCOMES})",
    )


def test_counters(spark, feed):
    feed.run(
        moderation.start_counters,
        feed.stream("product_log"),
        feed.tables.read("denylist"),
        feed.output,
    )
    table = moderation.counter_table(spark, feed.output)
    assert table.read().count() == NUM_CHUNKS
    feed.check(table.read_latest(), moderation_sql.MODERATION_TOTALS)


def test_latest_products(spark, feed):
    feed.run(
        moderation.start_latest_products,
        feed.stream("product_log"),
        feed.tables.read("denylist"),
        feed.output,
    )
    feed.check(
        moderation.latest_product_table(spark, feed.output).read(),
        moderation_sql.LATEST_PRODUCTS,
    )


def test_archive(spark, feed):
    feed.run(archiving.start_archive, feed.stream("product_log"), feed.output)
    lines = archive.parse_archive_lines(read_lines(spark, feed.output))
    archived_products = lines.select(
        "*",
        archive.DATA.has_value().alias("has_data"),
        *archive.extract_data_fields("name"),
    )
    feed.check(archived_products, archive_sql.ARCHIVED_PRODUCTS)


def test_dashboard(spark, feed):
    products = filter_allowed_products(
        feed.stream("product_log"), feed.tables.read("denylist")
    )
    feed.run(statistic_streams.start_dashboard, products, feed.output)
    totals = statistics.merge_dashboard_stats(
        statistic_streams.dashboard_table(spark, feed.output).read()
    )
    assert totals.agg(F.max("batches")).first()[0] == NUM_CHUNKS
    feed.check(totals, statistics_sql.DASHBOARD_TOTALS)


def test_window_stats(spark, feed, either_size):
    products = filter_allowed_products(
        feed.stream("product_log"), feed.tables.read("denylist")
    )
    feed.run(statistic_streams.start_window_stats, products, feed.output)
    feed.check(
        statistic_streams.window_table(spark, feed.output).read(),
        statistics_sql.WINDOW_STATS,
    )


def test_search_popularity(spark, feed):
    feed.run(
        statistic_streams.start_search_popularity,
        decode.searches(feed.stream("search_log")),
        feed.output,
    )
    feed.check(
        statistic_streams.hourly_search_table(spark, feed.output).read(),
        statistics_sql.HOURLY_SEARCH_POPULARITY,
    )


def test_search_user_estimates_are_exact_at_low_cardinality(spark, feed):
    feed.run(
        statistic_streams.start_search_users,
        decode.searches(feed.stream("search_log")),
        feed.output,
    )
    estimates = statistic_streams.search_user_table(spark, feed.output).read()
    feed.check(
        estimates.withColumnRenamed("approx_users", "unique_users"),
        statistics_sql.SEARCH_POPULARITY,
    )


def test_search_hits(spark, feed):
    stream = decode.searches(feed.stream("search_log"))
    feed.run(
        searches.start_search_hits,
        stream,
        feed.tables.path("catalog_products"),
        feed.output,
    )
    feed.check(searches.hit_table(spark, feed.output).read(), search_sql.HIT_COUNTS)


@pytest.mark.parametrize("order", [None, "msg_ts"])
def test_sessions(spark, feed, order):
    feed.run(
        searches.start_sessions,
        decode.searches(feed.stream("search_log", order)),
        feed.output,
    )
    feed.check(searches.session_table(spark, feed.output).read(), search_sql.SESSIONS)


def test_recommendations(spark, feed):
    responses = FolderTopic(spark, feed.output, "responses")
    feed.run(
        requests.start_recommendations,
        feed.stream("request_log"),
        feed.tables.path("catalog_products"),
        responses,
    )
    offers = decode.offers(
        responses.read(), "ordinal", "product_id", "recommendation_score", "matched"
    )
    feed.check(
        offers.withColumnRenamed("recommendation_score", "score"),
        recommendations_sql.OFFERS_TO_REQUESTS,
    )


def test_request_deduplication(spark, feed):
    output = FolderTopic(spark, feed.output, "requests")
    feed.run(requests.start_dropping_resends, feed.stream("request_log"), output)
    feed.check(
        output.read(),
        f"SELECT msg_key, msg_ts, msg_value FROM ({records_sql.DISTINCT_REQUESTS})",
    )


@pytest.mark.parametrize("order", [None, "msg_ts"])
def test_response_lookup(spark, feed, order):
    streams = feed.stream("request_log", order), feed.stream("response_log", order)
    feed.run(requests.start_response_lookup, *streams, feed.output)
    feed.check(
        requests.outcome_table(spark, feed.output).read(),
        recommendations_sql.FIRST_REPLIES,
    )


@pytest.mark.parametrize("order", [None, "ts"])
def test_rollup(spark, feed, order):
    feed.run(monitoring.start_rollup, feed.stream("metric_samples", order), feed.output)
    feed.check(
        monitoring.rollup_table(spark, feed.output).read(), monitoring_sql.ROLLUP
    )


@pytest.mark.parametrize("order", [None, "ts"])
def test_alerts_and_notifications(spark, feed, order):
    samples = feed.stream("metric_samples", order)
    notifications_path = str(feed.folder / "notices")
    feed.run(
        monitoring.start_alerting,
        samples,
        feed.tables.read("alert_rules"),
        feed.output,
        notices=notifications_path,
    )
    feed.check(
        monitoring.alert_table(spark, feed.output).read(), monitoring_sql.FIRED_ALERTS
    )
    notifications = monitoring.notification_table(spark, notifications_path).read()
    assert {row.cause for row in notifications.collect()} == {
        "start",
        "change",
        "repeat",
    }
    feed.check(notifications, monitoring_sql.NOTIFICATIONS)
