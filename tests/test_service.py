"""Tests for the combined dashboard and recommender service, and for guarantees shared by all streams."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from marketloom import schemas
from marketloom.operators import decode
from marketloom.sources.tables import TableReader
from marketloom.sources.topics import FolderTopic
from marketloom.streaming import statistics
from marketloom.streaming.archiving import start_archive
from marketloom.streaming.requests import start_dropping_resends
from marketloom.streaming.service import start_analytics
from tests.support import make_df, log, make_record, collect_sorted_rows


@pytest.fixture
def topic(spark, tmp_path):
    return partial(FolderTopic, spark, str(tmp_path))


@pytest.fixture
def start(spark, tmp_path, topic):
    topic("products").append(
        log(
            spark,
            {"category": "toys", "brand": "a"},
            {"category": "toys", "brand": "b"},
        ),
        "all",
    )
    topic("requests").append(log(spark, {"preferences": {"category": "toys"}}), "all")
    inputs = decode.products(topic("products").stream()), topic("requests").stream()
    outputs = (
        str(tmp_path / "dashboard"),
        topic("responses"),
        str(tmp_path / "checkpoint"),
    )
    return lambda catalog_path, drain: start_analytics(
        *inputs, catalog_path, *outputs, drain
    )


def test_service_stopped_mid_batch_resumes_without_data_loss(
    spark, awkward_dir, tmp_path, topic, start
):
    catalog_path = TableReader(spark, awkward_dir).path("catalog_products")
    service = start(catalog_path, drain=False)
    while not (tmp_path / "checkpoint" / "recommendations" / "offsets" / "0").exists():
        assert not service.queries["recommendations"].awaitTermination(0.3)
    service.request_stop()
    service.wait()
    assert not spark.streams.active

    start(catalog_path, drain=True).wait()
    dashboard_df = statistics.dashboard_table(spark, str(tmp_path / "dashboard")).read()
    expected = [("toys", 2, 2), ("a", 1, None), ("b", 1, None)]
    assert (
        collect_sorted_rows(dashboard_df, "label", "total_products", "brands_count")
        == expected
    )
    assert topic("responses").read().count() == 1


def test_single_stream_failure_stops_service(spark, tmp_path, start):
    with pytest.raises(StreamingQueryException, match="There is no catalog"):
        start(str(tmp_path / "absent"), drain=False).wait()
    assert not spark.streams.active


def test_dashboard_skips_write_for_empty_batch(spark, tmp_path, topic):
    topic("products").append(log(spark, None), "malformed")
    products_df = decode.products(topic("products").stream())
    statistics.start_dashboard(
        products_df, str(tmp_path / "dashboard"), str(tmp_path / "checkpoint"), None
    ).awaitTermination()
    assert not (tmp_path / "dashboard").exists()


def test_late_records_are_not_dropped(spark, tmp_path, topic):
    table = statistics.hourly_search_table(spark, str(tmp_path / "hours"))
    for offset, day in enumerate([5, 6, 7, 0]):
        topic("searches").append(
            make_df(
                spark, schemas.LOG, [make_record(offset, {"query": "cup"}, day * 86400)]
            ).coalesce(1),
            str(offset),
        )
    stream_df = topic("searches", files_per_batch=1).stream()
    for query in (
        statistics.start_search_popularity(
            decode.searches(stream_df), table.path, str(tmp_path / "counting")
        ),
        start_dropping_resends(stream_df, topic("once"), str(tmp_path / "dropping")),
    ):
        query.awaitTermination()
    assert table.read().count() == topic("once").read().count() == 4


@pytest.mark.parametrize(
    "start", [statistics.start_dashboard, statistics.start_window_stats, start_archive]
)
def test_sink_rejects_stream_with_different_checkpoint(spark, tmp_path, topic, start):
    topic("products").append(log(spark, {"category": "toys"}), "all")
    start_query = partial(
        start,
        decode.products(topic("products").stream()),
        str(tmp_path / "output"),
        every=None,
    )
    start_query(str(tmp_path / "first")).awaitTermination()
    with pytest.raises(
        (StreamingQueryException, FileExistsError), match="another checkpoint"
    ):
        start_query(str(tmp_path / "second")).awaitTermination()
