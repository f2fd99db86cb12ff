"""End-to-end tests that run CLI commands in sequence, as an operator would."""

import json
import shlex

import pyarrow.parquet as pq
import pytest

from marketloom.cli import build_parser, main
from marketloom.cli.context import CommandContext
from marketloom.sources.tables import TableReader

CATALOG = [
    {
        "product_id": "1",
        "name": "Песочные часы",
        "category": "Сувениры",
        "price": {"amount": 640.5, "currency": "RUB"},
    },
    {"product_id": "2", "name": "Часы с кукушкой", "sku": "FAKE-2"},
]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the parsed JSON lines from stdout."""
    (tmp_path / "catalog.json").write_text(json.dumps(CATALOG))

    def run_command(line):
        main(
            [
                arg.replace("@", f"{tmp_path}/")
                for arg in shlex.split(f"--bus @bus {line}")
            ],
            spark,
        )
        return [
            json.loads(output_line)
            for output_line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_catalog_to_archive_pipeline(run):
    run("ban --denylist @list --product-id 1 --reason mistake")
    run("ban --denylist @list --sku FAKE-2")
    assert run("unban --denylist @list --product-id 1")[0]["removed"] == 1
    assert [
        (entry["list_no"], entry["product_id"])
        for entry in run("list-denylist --denylist @list")
    ] == [(1, "N/A")]

    assert run("publish --catalog @catalog.json") == [{"read": 2, "sent": 2}]
    run("moderate --denylist @list --checkpoint @moderating")
    run("archive --output @lines --checkpoint @archiving")
    (extracted,) = run("extract --archive @lines")
    assert (extracted["name"], extracted["filter_status"]) == (
        "Песочные часы",
        "approved",
    )
    assert run("replay --archive @lines --output @restored") == [
        {"topic": "filtered-products", "count": 1}
    ]
    assert {
        line["count"] for line in run("archive-heads --limit 1 --output @heads")
    } == {1}
    assert sum(line["lines_written"] for line in run("archive-all --output @all")) == 3


def test_denylist_changes_persist_to_json_file(run, tmp_path):
    assert (
        run("ban --denylist @list.json --sku FAKE-2 --reason подделка")[0]["entries"]
        == 1
    )
    run("publish --catalog @catalog.json")
    assert run("backfill --denylist @list.json")[0]["filtered"] == 1
    run("unban --denylist @list.json --sku FAKE-2")
    assert (tmp_path / "list.json").read_text() == "[]\n"


def test_client_settings_and_batch_size_are_passed_to_topic(spark, tmp_path):
    # Dummy password.
    (tmp_path / "client").write_text("# comment\n\nssl.key.password = a=b\n")
    line = f"--bus kafka://broker:9093 --client-settings {tmp_path}/client --batch-size 50 list-queries"
    topic = CommandContext(spark, build_parser().parse_args(line.split())).topic(
        "events"
    )
    assert (topic.client, topic.records_per_batch) == ({"ssl.key.password": "a=b"}, 50)


def test_query_accepts_parameters(run, awkward_dir):
    results = run(f"query search_catalog --data {awkward_dir} --set query=LULEQ")
    assert {row["brand"] for row in results} == {"Vorluleqo", "vorluleqo"}


def test_catalog_maintenance(run):
    assert run("import-catalog --catalog @catalog.json --output @table") == [
        {"products": 2}
    ]
    run("publish --catalog @table")
    assert run("backfill --denylist @list")[0]["passed"] == 2
    assert (
        run("upsert-catalog --catalog @table --denylist @list --output @table")[0][
            "version"
        ]
        == 2
    )
    assert run("full-cycle --catalog @table --denylist @list --output @cycle") == [
        {"archived": 2}
    ]


def test_search_and_recommendation_flow(run):
    assert [
        hit["product_id"]
        for hit in run("search ЧАСЫ --catalog @catalog.json --limit 1")
    ] == ["1"]
    assert run("request --user u --category сувениры --run first") == [{"sent": 1}]
    run(
        "analytics --catalog @catalog.json --output @dashboard --checkpoint @analytics --drain"
    )
    (recommendation,) = run("request --user u --category сувениры --run first --wait")
    (preview,) = run("preview --catalog @catalog.json --user u --category сувениры")
    assert (recommendation["product_id"], recommendation["recommendation_score"]) == (
        "1",
        preview["score"],
    )


def test_serve_calls_produces_hits_and_recommendations(spark, run, awkward_dir):
    calls_path, catalog_path = map(
        TableReader(spark, awkward_dir).path, ("shopper_calls", "catalog_products")
    )
    (report,) = run(
        f"serve-calls --calls {calls_path} --catalog {catalog_path} --output @served"
    )
    assert report["hits"] > 0 and report["offers"] > 0


@pytest.mark.parametrize(
    ("table", "topic", "line"),
    [
        (
            "product_log",
            "shop-products",
            "record-verdicts --denylist @list --output @result",
        ),
        (
            "product_log",
            "shop-products",
            "count-products --denylist @list --output @result",
        ),
        (
            "product_log",
            "shop-products",
            "latest-products --denylist @list --output @result",
        ),
        ("product_log", "filtered-products", "copy-values --output @result"),
        ("product_log", "filtered-products", "window-stats --output @result"),
        ("search_log", "client-searches", "search-popularity --output @result"),
        ("search_log", "client-searches", "search-users --output @result"),
        (
            "search_log",
            "client-searches",
            "search-hits --catalog @catalog.json --output @result",
        ),
        ("search_log", "client-searches", "search-sessions --output @result"),
        ("request_log", "client-recommendations", "match-replies --output @result"),
        ("request_log", "client-recommendations", "drop-resends --output-topic result"),
        ("metric_samples", None, "alerts --samples @input --output @result"),
        ("metric_samples", None, "rollup --samples @input --output @result"),
    ],
)
def test_streaming_command_writes_output(
    run, tmp_path, awkward_dir, table, topic, line
):
    input_dir = tmp_path / (f"bus/{topic}/segment-all" if topic else "input")
    input_dir.mkdir(parents=True)
    pq.write_table(
        pq.read_table(f"{awkward_dir}/{table}.parquet"), input_dir / "all.parquet"
    )
    run(f"{line} --checkpoint @checkpoint")
    assert list(tmp_path.glob("**/result/**/part-*"))


def test_query_result_is_printed_or_saved(run, tmp_path, awkward_dir):
    assert {"category", "total_products"} <= run(
        f"query category_stats --data {awkward_dir}"
    )[0].keys()
    assert run(f"query category_stats --data {awkward_dir} --save-to @saved") == []
    assert list(tmp_path.glob("saved/version-*/part-*"))


def test_every_query_has_description(run):
    (descriptions,) = run("list-queries")
    assert "category_stats" in descriptions and all(
        description.endswith(".") for description in descriptions.values()
    )


def test_ban_requires_product_key(run):
    with pytest.raises(SystemExit, match="--product-id"):
        run("ban --denylist @list --reason none")


def test_help_lists_commands():
    assert "publish-snapshots" in build_parser().format_help()
