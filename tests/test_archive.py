"""Tests for writing and replaying the archive."""

import json

import pytest
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.jobs import archiving
from marketloom.jobs.moderation import split_malformed
from marketloom.operators import archive
from marketloom.sources.lines import read_lines
from marketloom.sources.tables import TableReader
from marketloom.sources.topics import FolderTopic
from marketloom.streaming.archiving import start_archive, start_value_sink
from tests.support import (
    at,
    remove_last_commit,
    make_df,
    log,
    make_record,
    collect_sorted_rows,
)


def try_parse_json(text):
    try:
        return json.loads(text or "")
    except json.JSONDecodeError:
        return None


def test_envelope_is_single_line_of_nested_unescaped_json(spark):
    records = make_df(
        spark,
        schemas.LOG,
        [
            make_record(
                7, '{\n"name": "\\u0451\\ud83d\\ude42"}', 1.0009, key="", partition=2
            )
        ],
    )
    line = archive.with_archive_line(records, now=F.lit(at(5))).first().line_text
    assert "ё🙂" in line and "\n" not in line
    assert json.loads(line) == {
        "broker_metadata": {
            "topic": "test",
            "partition": 2,
            "offset": 7,
            "timestamp": at(1).timestamp() * 1000,
            "key": None,
        },
        "data": {"name": "ё🙂"},
        "written_at": "2025-03-03T00:00:05.000000",
    }


def test_archive_and_replay_are_idempotent(spark, awkward_dir, tmp_path):
    records = TableReader(spark, awkward_dir).read("product_log")
    for _ in range(2):
        archiving.archive_and_verify(records, str(tmp_path / "archive"))
        restored = archiving.replay(
            read_lines(spark, str(tmp_path / "archive")), str(tmp_path / "restored")
        )
    before, after = (
        sorted(collect_sorted_rows(df, *archive.ARCHIVE_POSITION, "msg_value"))
        for df in (records, restored)
    )
    assert [(row[:3], try_parse_json(row[3])) for row in before] == [
        (row[:3], try_parse_json(row[3])) for row in after
    ]
    assert (
        tmp_path / "restored" / "records" / "topic=shop-products" / "day=2025-03-03"
    ).is_dir()


def test_incomplete_archive_fails_verification(spark, tmp_path):
    records = log(spark, {}, {})
    archiving.write_archive(records, str(tmp_path / "archive"))
    next(tmp_path.glob("archive/topic=*/part-*")).unlink()
    with pytest.raises(RuntimeError, match="does not match"):
        archiving.archive_and_verify(records, str(tmp_path / "archive"))


def replay_records(records, path):
    lines = archive.with_archive_line(records).select(
        F.col("msg_offset").alias("line_no"), "line_text"
    )
    return archiving.replay(lines.withColumn("file_name", F.lit("a.jsonl")), path)


@pytest.mark.parametrize(
    "job", [archiving.write_archive, replay_records, split_malformed]
)
def test_job_writes_to_empty_dir_idempotently_and_rejects_different_input(
    spark, tmp_path, job
):
    assert [job(log(spark, "1", "2"), str(tmp_path)).count() for _ in range(2)] == [
        2,
        2,
    ]
    for different_input in (log(spark, "1", "2", "3"), log(spark, "1", "3")):
        with pytest.raises(FileExistsError, match="other than the result"):
            job(different_input, str(tmp_path))


def test_archive_round_trip_preserves_large_numbers(spark, tmp_path):
    payload = '{"a":"\\u0451 \\"1e5\\" 7","b":' + "1234567" * 6 + ',"c":[1e400,-0.5]}'
    assert collect_sorted_rows(
        replay_records(log(spark, payload), str(tmp_path)), "msg_value"
    ) == [(payload.replace("\\u0451", "ё"),)]


def test_malformed_lines_are_quarantined(spark, tmp_path):
    # Synthetic lines that are truncated or have no envelope.
    malformed = [
        "",
        '{"broker_metadata": {"topic": "t", "partition": 0, "off',
        '{"name": "bare"}',
    ]
    lines = make_df(
        spark,
        schemas.ARCHIVE_LINES,
        [(line_no, "a.jsonl", text) for line_no, text in enumerate(malformed)],
    )
    assert archiving.replay(lines, str(tmp_path)).isEmpty()
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine"))
    ) == collect_sorted_rows(lines)


@pytest.mark.parametrize("largest_top_k", [1, archive.LARGEST_TOP_K])
@pytest.mark.parametrize(("limit", "expected"), [(None, 4), (0, 4), (2, 2), (50, 4)])
def test_get_first_records_respects_limit(
    spark, monkeypatch, largest_top_k, limit, expected
):
    monkeypatch.setattr(archive, "LARGEST_TOP_K", largest_top_k)
    assert collect_sorted_rows(
        archive.get_first_records(log(spark, {}, {}, {}, {}), limit), "msg_offset"
    ) == list(zip(range(expected)))


def test_streaming_archive_stops_at_limit(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path), "products")
    topic.append(log(spark, {}, {}, {}), "all")
    start_archive(
        topic.stream(), str(tmp_path / "lines"), str(tmp_path / "checkpoint"), limit=2
    ).awaitTermination()
    assert read_lines(spark, str(tmp_path / "lines")).count() == 2


def test_limit_is_enforced_across_batches_restarts_and_replays(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path), "products")
    checkpoint = tmp_path / "checkpoint"
    for start_offset in (0, 3, 6):
        topic.append(
            make_df(
                spark,
                schemas.LOG,
                [make_record(start_offset + i, {}) for i in range(3)],
            ),
            str(start_offset),
        )
        start_archive(
            topic.stream(), str(tmp_path / "lines"), str(checkpoint), limit=5
        ).awaitTermination()
        remove_last_commit(checkpoint)
    lines = archive.parse_archive_lines(read_lines(spark, str(tmp_path / "lines")))
    assert collect_sorted_rows(lines, "msg_offset") == list(zip(range(5)))


def test_value_sink_writes_each_payload_exactly_once_on_one_line(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path), "products")
    checkpoint = tmp_path / "checkpoint"
    for batch_id in range(2):
        topic.append(log(spark, f'{{\r\n"number": {batch_id}}}'), str(batch_id))
        start_value_sink(
            topic.stream(), str(tmp_path / "lines"), str(checkpoint)
        ).awaitTermination()
        remove_last_commit(checkpoint)
    lines = collect_sorted_rows(read_lines(spark, str(tmp_path / "lines")), "line_text")
    assert [json.loads(text) for (text,) in lines] == [{"number": 0}, {"number": 1}]
