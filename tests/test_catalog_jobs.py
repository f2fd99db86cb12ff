"""Tests for the catalog publish, upsert and full-cycle jobs."""

import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from marketloom import schemas
from marketloom.jobs.catalog import import_catalog, publish_catalog, upsert_catalog
from marketloom.jobs.full_cycle import run_full_cycle
from marketloom.operators import archive
from marketloom.sources.catalog import load_catalog
from marketloom.sources.stores import VersionedTable
from marketloom.sources.topics import FolderTopic
from marketloom.streaming.publishing import start_publishing
from tests.support import remove_last_commit, make_df, log, collect_sorted_rows

SAMPLE_PRODUCT = {
    "product_id": "1",
    "name": 'Чайник "Ёж" 🙂',
    "description": "two\nlines",
    "price": {"amount": 1830.25, "currency": "RUB"},
    "category": "",
    "brand": None,
    "stock": {"available": 3, "reserved": None},
    "sku": "K-1",
    "tags": ["кухня", None],
    "images": [{"url": "k.png", "alt": None}],
    "specifications": {"max.load": "2 l"},
    "created_at": "never",
    "updated_at": None,
    "index": "goods",
    "store_id": "s",
}


@pytest.fixture
def catalog_file(tmp_path):
    path = tmp_path / "catalog.json"
    path.write_text(
        json.dumps([SAMPLE_PRODUCT, SAMPLE_PRODUCT, {"product_id": "2"}, {}], indent=2)
    )
    return path


def test_published_product_is_unchanged_except_for_timestamp(
    spark, tmp_path, catalog_file
):
    topic = FolderTopic(spark, str(tmp_path), "products")
    assert publish_catalog(str(catalog_file), topic, "run") == {"read": 4, "sent": 4}
    records = topic.read().orderBy("msg_offset").collect()
    assert [record.msg_key for record in records] == ["1", "1", "2", None]
    assert "Чайник" in records[0].msg_value and "🙂" in records[0].msg_value
    published = json.loads(records[0].msg_value)
    assert datetime.fromisoformat(published.pop("broker_sent_at")).tzinfo is None
    assert published == SAMPLE_PRODUCT


def test_publish_preserves_unknown_and_mistyped_fields_and_skips_non_objects(
    spark, tmp_path
):
    off_schema_product = {
        "product_id": 17,
        "price": "free",
        "promo": {"code": "Ё", "ends": None},
        "specifications": {"w": 10**45},
    }
    (tmp_path / "feed.json").write_text(
        json.dumps(
            [
                7,
                off_schema_product | {"broker_sent_at": 1},
                None,
                [{}],
                off_schema_product,
            ]
        )
    )
    topic = FolderTopic(spark, str(tmp_path), "products")
    assert publish_catalog(str(tmp_path / "feed.json"), topic, "run") == {
        "read": 5,
        "sent": 2,
    }
    for key, payload in collect_sorted_rows(topic.read(), "msg_key", "msg_value"):
        published = json.loads(payload)
        assert (
            datetime.fromisoformat(published.pop("broker_sent_at"))
            and payload.count("broker_sent_at") == 1
        )
        assert (key, published) == ("17", off_schema_product) and "Ё" in payload


def test_pending_snapshots_are_logged_separately_and_empty_snapshot_fails(
    spark, tmp_path, caplog
):
    topic = FolderTopic(spark, str(tmp_path), "products")
    snapshots = tmp_path / "snap shots"
    (snapshots / "tuesday").mkdir(parents=True)
    for name, size in (
        ("monday.json", 1),
        ("tuesday/a.json", 2),
        ("tuesday/b.json", 3),
    ):
        (snapshots / name).write_text(json.dumps([SAMPLE_PRODUCT] * size))
    with caplog.at_level("INFO", "marketloom"):
        start_publishing(
            str(snapshots), topic, str(tmp_path / "checkpoint")
        ).awaitTermination()
    reports = [message.removeprefix("publish snapshot ") for message in caplog.messages]
    assert reports == ["monday.json: read=1, sent=1", "tuesday: read=5, sent=5"]
    (snapshots / "wednesday.json").touch()
    with pytest.raises(StreamingQueryException, match="empty file"):
        start_publishing(
            str(snapshots), topic, str(tmp_path / "checkpoint")
        ).awaitTermination()


def test_imported_catalog_matches_source_files(spark, tmp_path, catalog_file):
    import_catalog(spark, str(catalog_file), str(tmp_path / "table"))
    imported_rows, source_rows = (
        load_catalog(spark, str(path)).orderBy("ordinal").collect()
        for path in (tmp_path / "table", catalog_file)
    )
    assert imported_rows == source_rows


def test_each_snapshot_is_published_once_at_new_offsets(spark, tmp_path, catalog_file):
    topic = FolderTopic(spark, str(tmp_path), "products")
    snapshots = tmp_path / "snapshots"
    checkpoint = tmp_path / "checkpoint"
    snapshots.mkdir()
    for snapshot_id in range(2):
        (snapshots / f"{snapshot_id}.json").write_text(catalog_file.read_text())
        start_publishing(str(snapshots), topic, str(checkpoint)).awaitTermination()
        remove_last_commit(checkpoint)
    assert (
        topic.read().count()
        == topic.read().select("msg_offset").distinct().count()
        == 8
    )


def test_full_cycle_is_idempotent(spark, tmp_path, catalog_file):
    (tmp_path / "denylist.json").write_text('[{"product_id": "2"}]')
    for _ in range(2):
        lines = run_full_cycle(
            spark,
            str(catalog_file),
            str(tmp_path / "denylist.json"),
            str(tmp_path / "cycle"),
        )
        archived = collect_sorted_rows(
            lines.select(*archive.extract_data_fields("name", "filter_status"))
        )
        assert archived == [
            (SAMPLE_PRODUCT["name"], "approved"),
            (SAMPLE_PRODUCT["name"], "approved"),
            (None, "approved"),
        ]


def test_upsert_reports_changes_and_is_idempotent(spark, tmp_path):
    rows = [
        (1, "kept", "a"),
        (2, "updated", "b"),
        (3, "updated", "c"),
        (4, "banned", "d"),
        (5, "", "e"),
    ]
    records = log(
        spark, {"product_id": "updated"}, SAMPLE_PRODUCT, {"name": "no id"}, "[]"
    )
    denylist = make_df(spark, schemas.DENYLIST, [(1, "banned")])
    table = VersionedTable(spark, str(tmp_path / "catalog"), schemas.CATALOG)
    quarantine_dir = str(tmp_path / "aside")

    report = upsert_catalog(
        make_df(spark, schemas.CATALOG, rows),
        records,
        denylist,
        table.path,
        quarantine_dir,
    )
    assert report == {
        "version": 1,
        "inserted": 1,
        "updated": 1,
        "deleted": 1,
        "refused": 0,
    }
    merged = table.read().orderBy("ordinal").collect()
    assert [(row.product_id, row.name) for row in merged] == [
        ("kept", "a"),
        ("updated", None),
        ("1", SAMPLE_PRODUCT["name"]),
    ]
    assert list(merged[-1].asDict(True).values())[1:] == list(SAMPLE_PRODUCT.values())
    assert collect_sorted_rows(
        VersionedTable(spark, f"{quarantine_dir}/records").read(), "fault"
    ) == [("no_product_id",), ("not_object",)]
    assert collect_sorted_rows(
        VersionedTable(spark, f"{quarantine_dir}/rows").read(), "ordinal"
    ) == [(5,)]

    upsert_catalog(table.read(), records, denylist, table.path, quarantine_dir)
    assert table.read().orderBy("ordinal").collect() == merged
