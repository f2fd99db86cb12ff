"""Tests for product moderation, denylist edits and the related jobs."""

import json
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.jobs import moderation as jobs
from marketloom.operators import denylist, moderation
from marketloom.operators.moderation import Screen
from marketloom.plans.moderation import approve_products
from marketloom.sources.denylist import load_denylist
from marketloom.sources.stores import VersionedTable
from marketloom.sources.tables import TableReader
from marketloom.sources.topics import FolderTopic
from marketloom.streaming.moderation import (
    start_moderation,
    start_moderation_verdicts,
    verdict_table,
)
from tests.support import make_arrow_table, at, make_df, log, collect_sorted_rows


def entries(spark, *keys):
    return make_df(
        spark, schemas.DENYLIST, ((seq, *pair) for seq, pair in enumerate(keys))
    )


def edits(spark, *commands):
    return make_df(
        spark,
        schemas.DENYLIST_EDITS,
        ((edit_id, at(edit_id), *command) for edit_id, command in enumerate(commands)),
    )


def test_match_on_product_id_or_sku_rejects_product_once(spark, either_size):
    screen = Screen.of(
        entries(spark, ("1", "A"), ("1", None), (None, "B"), ("", ""), (None, None))
    )
    products = [
        ("1", "x"),
        ("2", "A"),
        ("1", "B"),
        ("A", "1"),
        ("2", "a"),
        ("", ""),
        (None, None),
    ]
    routed_df = moderation.route_products(
        log(spark, *({"product_id": key, "sku": sku} for key, sku in products)), screen
    )
    assert collect_sorted_rows(routed_df, "msg_offset", "outcome") == list(
        enumerate(["rejected"] * 3 + ["approved"] * 4)
    )


def test_rejection_event_applies_defaults_and_preserves_nulls(spark):
    event = moderation.route_products(
        log(spark, {"sku": "B"}),
        Screen.of(entries(spark, (None, "B"))),
        now=F.lit(at(0.5)),
    ).first()
    assert event.msg_key == "Unknown"
    assert json.loads(event.msg_value) == {
        "product_id": "Unknown",
        "product_name": "Unknown",
        "sku": "B",
        "store_id": None,
        "filtered_at": at(0.5).timestamp(),
        "reason": "banned_product",
    }


def test_approval_only_adds_status_and_timestamp_to_payload(spark, data_dir):
    input_payloads = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            TableReader(spark, data_dir).read("product_log"),
            *schemas.POSITION_COLUMNS,
            "msg_value",
        )
    }
    for partition, offset, payload in collect_sorted_rows(
        approve_products(spark, data_dir), *schemas.POSITION_COLUMNS, "payload"
    ):
        approved = json.loads(payload)
        added_fields = {
            "filter_status": "approved",
            "filter_passed_at": approved["filter_passed_at"],
        }
        assert approved == json.loads(input_payloads[partition, offset]) | added_fields
        assert approved["filter_passed_at"] > at(7 * 86400).timestamp()


def test_apply_edits_matches_sequential_application(spark, awkward_dir):
    def read_sorted(name, *sort_columns):
        return (
            pq.read_table(Path(awkward_dir, f"{name}.parquet"))
            .sort_by([(column, "ascending") for column in sort_columns])
            .to_pylist()
        )

    expected = [
        ("stored", entry["entry_seq"], entry)
        for entry in read_sorted("denylist", "entry_seq")
    ]
    for edit in read_sorted("denylist_edits", "edited_at", "edit_id"):
        keys = [key for key in schemas.PRODUCT_KEYS if edit[key]]
        if keys and edit["command"] == "ban":
            expected.append(("edit", edit["edit_id"], edit))
        elif edit["command"] == "unban":
            expected = [
                item
                for item in expected
                if all(item[2][key] != edit[key] for key in keys)
            ]

    reader = TableReader(spark, awkward_dir)
    edited_df = denylist.apply_edits(
        reader.read("denylist"), reader.read("denylist_edits")
    )
    assert collect_sorted_rows(edited_df, "entry_seq", "origin", "source_id") == [
        (seq, *item[:2]) for seq, item in enumerate(expected, 1)
    ]


def test_edit_denylist_saves_version_and_reports_counts(spark, tmp_path):
    (tmp_path / "start.json").write_text(
        '[{"product_id": "1", "sku": "A"}, {"sku": "B"}]'
    )
    denylist_path = str(tmp_path / "list")
    edits_df = edits(
        spark,
        ("unban", "1"),
        ("ban", "2"),
        ("ban", "2"),
        ("ban", "", None),
        ("block", "3"),
    )
    report = jobs.edit_denylist(
        denylist_path, edits_df, start_from=str(tmp_path / "start.json")
    )
    assert report == {
        "version": 1,
        "entries": 3,
        "added": 2,
        "removed": 1,
        "refused": 2,
    }
    saved_rows = sorted(
        collect_sorted_rows(
            load_denylist(spark, denylist_path), "entry_seq", "product_id", "sku"
        )
    )
    assert saved_rows == [(1, None, "B"), (2, "2", None), (3, "2", None)]
    rejected_df = VersionedTable(spark, f"{denylist_path}/refused").read()
    assert collect_sorted_rows(rejected_df, "edit_id", "refusal") == [
        (3, "no_key"),
        (4, "unknown_command"),
    ]
    with pytest.raises(ValueError, match="name a folder"):
        jobs.edit_denylist(str(tmp_path / "start.json"), edits_df)


def test_running_stream_applies_new_ban_without_changing_past_verdicts(
    spark, tmp_path, caplog
):
    topic = FolderTopic(spark, str(tmp_path), "products")
    denylist_path = str(tmp_path / "list")
    records_df = log(spark, {"product_id": "1"}, {"product_id": "1"})
    table = verdict_table(spark, str(tmp_path / "verdicts"))
    topic.append(records_df.filter("msg_offset = 0"), "before")
    with caplog.at_level("INFO", "marketloom"):
        query = start_moderation_verdicts(
            topic.stream(),
            denylist_path,
            table.path,
            str(tmp_path / "checkpoint"),
            every="0 seconds",
        )
        try:
            query.processAllAvailable()
            jobs.edit_denylist(denylist_path, edits(spark, ("ban", "1")))
            topic.append(records_df.filter("msg_offset = 1"), "after")
            while table.read().count() < 2:
                query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(
        table.read(), "msg_offset", "list_version", "banned"
    ) == [(0, 0, False), (1, 1, True)]
    assert "old_keys=0, new_keys=1" in caplog.text


def test_partially_written_batch_replays_with_original_denylist(spark, tmp_path):
    make_topic = partial(FolderTopic, spark, str(tmp_path))
    denylist_path = str(tmp_path / "list")
    make_topic("products").append(
        log(spark, {"product_id": "1"}, {"product_id": "2"}), "all"
    )
    outputs = jobs.get_outcome_topics(make_topic)

    def run_moderation(sinks):
        start_moderation(
            make_topic("products").stream(),
            sinks,
            denylist_path,
            str(tmp_path / "checkpoint"),
        ).awaitTermination()

    with pytest.raises(StreamingQueryException):
        run_moderation({"approved": outputs["approved"]})
    jobs.edit_denylist(denylist_path, edits(spark, ("ban", "1")))
    run_moderation(outputs)
    assert [output.read().count() for output in outputs.values()] == [2, 0, 0]


@pytest.mark.parametrize("name", ["list.json", "list.parquet"])
@pytest.mark.parametrize("last_written", moderation.OUTCOMES)
def test_replay_after_in_place_denylist_edit_writes_each_record_once(
    spark, tmp_path, name, last_written
):
    class FailingTopic(FolderTopic):
        def append(self, records, delivery):
            super().append(records, delivery)
            raise ConnectionError

    make_topic = partial(FolderTopic, spark, str(tmp_path))
    make_topic("products").append(
        log(spark, {"product_id": "a"}, {"product_id": "b"}, "[]"), "all"
    )
    outputs = jobs.get_outcome_topics(make_topic)

    def run_moderation(banned_id, sinks):
        denylist_rows = [{"entry_seq": 1, "product_id": banned_id}]
        (tmp_path / "list.json").write_text(json.dumps(denylist_rows))
        pq.write_table(
            make_arrow_table(schemas.DENYLIST, denylist_rows), tmp_path / "list.parquet"
        )
        stream_df = make_topic("products").stream()
        start_moderation(
            stream_df, sinks, str(tmp_path / name), str(tmp_path / "checkpoint")
        ).awaitTermination()

    with pytest.raises(StreamingQueryException):
        run_moderation(
            "a",
            outputs
            | {
                last_written: FailingTopic(
                    spark, str(tmp_path), outputs[last_written].name
                )
            },
        )
    run_moderation("b", outputs)
    assert [
        collect_sorted_rows(output.read(), "msg_offset") for output in outputs.values()
    ] == [[(1,)], [(0,)], [(2,)]]


def test_denylist_file_is_saved_as_indented_unescaped_json(
    spark, tmp_path, either_size
):
    path = tmp_path / "list.json"
    retained_entries = [{}, {"product_id": "", "name": 'Ёж "🙂"\n', "added_at": 1.5}]
    path.write_text(json.dumps([{"sku": "A"}, *retained_entries]))
    report = jobs.edit_denylist_file(
        str(path), edits(spark, ("unban", None, "A"), ("block", "3"))
    )
    assert report == {"entries": 2, "added": 0, "removed": 1, "refused": 1}
    assert (
        path.read_text()
        == json.dumps(retained_entries, ensure_ascii=False, indent=2) + "\n"
    )
    assert list(tmp_path.iterdir()) == [path]


def test_corrupt_denylist_file_is_not_modified(spark, tmp_path):
    # Synthetic JSON file, intentionally truncated.
    (tmp_path / "list.json").write_text('[{"sku": ')
    with pytest.raises(ValueError, match="JSON array"):
        jobs.edit_denylist_file(str(tmp_path / "list.json"), edits(spark, ("ban", "1")))
    assert (tmp_path / "list.json").read_text() == '[{"sku": '


def test_moderation_fails_to_start_with_corrupt_denylist(spark, tmp_path):
    # Synthetic JSON file, intentionally truncated.
    (tmp_path / "list.json").write_text('[{"product_id": ')
    make_topic = partial(FolderTopic, spark, str(tmp_path))
    with pytest.raises(Exception, match="JSON array"):
        start_moderation(
            make_topic("products").stream(),
            jobs.get_outcome_topics(make_topic),
            str(tmp_path / "list.json"),
            str(tmp_path / "checkpoint"),
        )
    assert not spark.streams.active


def test_union_of_valid_and_quarantined_records_equals_input(
    spark, awkward_dir, tmp_path
):
    logs_df = TableReader(spark, awkward_dir).all_logs()
    path = tmp_path / "split"
    quarantined_df = jobs.split_malformed(logs_df, str(path))
    valid_df = spark.read.parquet(str(path / "verdict=good"))
    assert collect_sorted_rows(
        valid_df.unionByName(quarantined_df), *logs_df.columns
    ) == collect_sorted_rows(logs_df)
