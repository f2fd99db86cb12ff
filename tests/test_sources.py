"""Tests for file sources, folders and result tables. All corrupt files are synthetic test data."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.session import overriding
from marketloom.sources import json_arrays
from marketloom.sources.catalog import load_catalog
from marketloom.sources.denylist import load_denylist
from marketloom.sources.folders import Folder
from marketloom.sources.lines import read_lines
from marketloom.sources.rules import load_rules
from marketloom.sources.stores import KeyedTable, VersionedTable
from marketloom.sources.tables import TableReader
from marketloom.sources.topics import FolderTopic
from marketloom.workspace import generate_temp_path
from tests.support import make_df, log, collect_sorted_rows

CORRUPT_SNAPSHOTS = [
    "",
    " \n",
    '[{"product_id": "1"}',
    '{"product_id": "1"}',
    "null",
    "[] []",
    "[7]",
]
INVALID_JSON_ARRAYS = [
    "{}",
    "[,]",
    "[1,]",
    "[,1]",
    "[1],",
    "[1],[2]",
    "[1}",
    "[[1]",
    "[1]]",
    '["a]',
    "[1 2]",
    "x[1]",
    "[{]}]",
]


def test_catalog_is_ordered_by_file_name_and_array_position(
    spark, tmp_path, either_size
):
    (tmp_path / "b.json").write_text('[{"product_id": "3", "index": "goods"}]')
    (tmp_path / "ab.json").write_text("[]")
    (tmp_path / "a.json").write_text(
        '[\n{"product_id": "2"},\n{"product_id": 1}\n]\n', encoding="utf-8-sig"
    )
    catalog = load_catalog(spark, str(tmp_path))
    assert catalog.columns == schemas.CATALOG.names
    expected = [(1, "2", None), (2, "1", None), (3, "3", "goods")]
    assert (
        sorted(collect_sorted_rows(catalog, "ordinal", "product_id", "index_name"))
        == expected
    )


def test_missing_catalog_raises_but_missing_denylist_is_empty(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_catalog(spark, str(tmp_path / "absent"))
    assert load_denylist(spark, str(tmp_path / "absent")).isEmpty()
    assert load_denylist(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("text", CORRUPT_SNAPSHOTS)
@pytest.mark.parametrize("load", [load_catalog, load_denylist])
def test_load_fails_if_any_file_is_corrupt(spark, tmp_path, load, text):
    (tmp_path / "good.json").write_text('[{"product_id": "1"}]')
    (tmp_path / "other.json").write_text(text)
    with pytest.raises(Exception, match="JSON array"):
        load(spark, str(tmp_path))


@pytest.mark.parametrize("text", INVALID_JSON_ARRAYS)
def test_json_reader_requires_exactly_one_valid_array(spark, tmp_path, text):
    (tmp_path / "file.json").write_text(text)
    with pytest.raises(ValueError, match="exactly one JSON array"):
        json_arrays.read_raw_elements(spark.read, str(tmp_path))


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows"), [(1500, 7), (10**6, 1), (10**6, 10_000)]
)
def test_json_reader_handles_split_and_batch_boundaries(
    spark, tmp_path, split_bytes, batch_rows
):
    rng = Random(1)

    def generate_value(depth):
        text = "".join(rng.choices(',,"\\[]{}ё🙂\n ', k=rng.randrange(9)))
        if depth == 0 or rng.random() < 0.3:
            return rng.choice([text, text, 1.5, None])
        members = [generate_value(depth - 1) for _ in range(rng.randrange(4))]
        return rng.choice(
            [members, {f"{text}{i}": member for i, member in enumerate(members)}]
        )

    elements = [
        *(generate_value(4) for _ in range(100)),
        "a," * 2000,
        *(generate_value(2) for _ in range(20)),
    ]
    (tmp_path / "file.json").write_text(
        json.dumps(elements, ensure_ascii=False, indent=1), encoding="utf-8-sig"
    )
    (tmp_path / "next.json").write_text('["last"]')
    elements.append("last")
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    with overriding(
        spark, {"spark.sql.files.maxPartitionBytes": split_bytes, **arrow_conf}
    ):
        raw_elements, count = json_arrays.read_raw_elements(spark.read, str(tmp_path))
    assert [
        (ordinal, json.loads(text))
        for ordinal, text in collect_sorted_rows(raw_elements)
    ] == list(enumerate(elements, 1))
    assert count == len(elements)


def test_large_file_is_split_across_partitions(spark, tmp_path, as_if_large):
    (tmp_path / "file.json").write_text(
        json.dumps([{"product_id": i} for i in range(2000)])
    )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        partition_sizes = collect_sorted_rows(
            load_catalog(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count(),
            "count",
        )
    assert sum(size for (size,) in partition_sizes) == 2000 and max(partition_sizes) < (
        1000,
    )


def test_read_lines_preserves_order_across_splits(spark, tmp_path):
    (tmp_path / "lines.jsonl").write_text("".join(f"{i}\n" for i in range(500)))
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines = read_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [int(row.line_text) for row in lines] == list(range(500))


def test_topic_append_is_atomic_and_idempotent(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path), "events")
    records = log(spark, {}, {})
    with pytest.raises(Exception, match="lost"):
        topic.append(
            records.filter("assert_true(msg_offset = 0, 'lost') IS NULL"), "first"
        )
    assert topic.read().isEmpty()
    assert [topic.append(records, "first"), topic.append(records, "first")] == [2, 2]
    assert topic.read().count() == 2


def test_write_once_raises_if_concurrent_writer_commits_first(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "result"))

    def write_with_conflict(path):
        spark.range(1).write.parquet(path)
        folder.write_once(spark.range(5).write.parquet)

    with pytest.raises(FileExistsError):
        folder.write_once(write_with_conflict)
    assert spark.read.parquet(folder.path).count() == 5


def test_publish_rejects_stale_base_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id long")
    assert [table.publish(spark.range(1)), table.publish(spark.range(2))] == [1, 2]
    with pytest.raises(FileExistsError):
        table.publish(spark.range(3), replacing=1)
    assert [table.read().count(), table.read(1).count()] == [2, 1]


@pytest.mark.parametrize(
    "base_size", [3, 50_000], ids=["folding_all", "folding_only_changes"]
)
def test_keyed_table_applies_upserts_and_deletes(spark, tmp_path, base_size):
    schema = "key long, value long"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], max_folders=3)
    expected = {key: key for key in range(base_size)}
    table.upsert(make_df(spark, schema, expected.items()), 0)
    for batch_no in range(1, 7):
        previous, deleted_keys, updates = (
            dict(expected),
            [batch_no % 3, None],
            {None: batch_no, (batch_no + 1) % 4: None},
        )
        expected = {
            key: value for key, value in previous.items() if key not in deleted_keys
        } | updates
        table.upsert(
            make_df(spark, schema, updates.items()),
            batch_no,
            replacing=make_df(spark, "key long", zip(deleted_keys)),
        )
        table.upsert(make_df(spark, schema, [(-1, -1)]), batch_no)
        current = collect_sorted_rows(table.read())
        assert (len(current), dict(current)) == (len(expected), expected)
    assert dict(collect_sorted_rows(table.read(before=6))) == previous


def test_default_rule_conditions_match_sample_rules(spark, sample_root):
    condition_columns = [
        name
        for name in schemas.ALERT_RULES.names
        if name not in ("summary", "description")
    ]
    sample_path = TableReader(spark, str(sample_root / "sf0.001")).path("alert_rules")
    assert collect_sorted_rows(
        load_rules(spark, None), *condition_columns
    ) == collect_sorted_rows(load_rules(spark, sample_path), *condition_columns)


def test_loads_rules_from_json_file(spark, tmp_path):
    (tmp_path / "rules.json").write_text(
        json.dumps([{"rule_name": "busy", "threshold": 3}])
    )
    assert collect_sorted_rows(
        load_rules(spark, str(tmp_path / "rules.json")), "rule_name", "threshold"
    ) == [("busy", 3.0)]


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    first = generate_temp_path(spark, "job")
    second = generate_temp_path(spark, "job")
    assert first != second
    assert first.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
