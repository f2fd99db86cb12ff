"""Tests for the Kafka adapter, using a fake connector that stores records in a local directory."""

import pickle
import uuid
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from marketloom import schemas
from marketloom.jobs.transfer import load_and_verify
from marketloom.plans.records import broker_topic_io
from marketloom.sources.topics import open_topic, tls_properties
from tests.support import (
    START,
    assert_matches_sql,
    make_df,
    make_record,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def stand_in_connector(spark, monkeypatch):
    def get_topic_dir(options, topic):
        return Path(options["kafka.bootstrap.servers"], topic)

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, rows):
            path = get_topic_dir(self.options, self.options["topic"])
            path.mkdir(exist_ok=True)
            (path / uuid.uuid4().hex).write_bytes(
                pickle.dumps((self.options, [row.asDict(True) for row in rows]))
            )
            return WriterCommitMessage()

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            topic = self.options["subscribe"]
            files = (
                sorted(get_topic_dir(self.options, topic).iterdir())
                if self.options["startingoffsets"] == "earliest"
                else []
            )
            for offset, row in enumerate(
                row for path in files for row in pickle.loads(path.read_bytes())[1]
            ):
                yield row["key"], row["value"], topic, 0, offset, START, row["headers"]

    class Connector(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            metadata_ddl = (
                "topic string, partition int, offset long, timestamp timestamp"
            )
            return f"key binary, value binary, {metadata_ddl}, headers array<struct<key: string, value: binary>>"

        def reader(self, schema):
            return Reader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    spark.dataSource.register(Connector)
    monkeypatch.setattr("marketloom.sources.topics.CONNECTOR", Connector.name())


def test_records_are_produced_as_utf8_with_acks_all(spark, tmp_path):
    topic = open_topic(
        spark, f"kafka://{tmp_path}", "events", tls_properties("ca.pem", "me.pem")
    )
    records = make_df(
        spark,
        schemas.LOG,
        [make_record(0, {"name": "ёж"}, key="ключ"), make_record(1, None)],
    )
    assert collect_sorted_rows(load_and_verify(records, topic, "run")) == [
        ("events", 2, 2, 0)
    ]
    assert topic.read().dtypes == records.dtypes

    writes = [
        pickle.loads(path.read_bytes()) for path in (tmp_path / "events").iterdir()
    ]
    options = writes[0][0]
    sent_rows = [row for _, rows in writes for row in rows]
    assert {row["key"] for row in sent_rows} == {"ключ".encode(), None}
    assert {row["headers"][0]["value"] for row in sent_rows} == {b"run/0/0", b"run/0/1"}
    expected = {
        "acks": "all",
        "retries": "3",
        "security.protocol": "SSL",
        "ssl.keystore.location": "me.pem",
    }
    assert {name: options[f"kafka.{name}"] for name in expected} == expected


def test_repeated_delivery_is_deduplicated_on_read(spark, tmp_path):
    topic = open_topic(spark, f"kafka://{tmp_path}", "events")
    for delivery_id in ("run", "run", "rerun"):
        topic.append(
            make_df(spark, schemas.LOG, [make_record(0, delivery_id)]), delivery_id
        )
    assert topic.read().count() == 3 and collect_sorted_rows(
        topic.read_delivery("run"), "msg_value"
    ) == [("run",)]


def test_all_logs_are_delivered_without_record_loss(spark, awkward_dir, tmp_path):
    counts_sql = " UNION ALL ".join(
        f"SELECT topic, count(*) AS records_sent, count(*) AS records_held, 0 AS records_missing "
        f"FROM {name}_log GROUP BY ALL"
        for name in ("product", "search", "request", "response")
    )
    for bus in (None, f"kafka://{tmp_path}"):
        assert_matches_sql(
            broker_topic_io(spark, awkward_dir, bus), counts_sql, awkward_dir
        )
