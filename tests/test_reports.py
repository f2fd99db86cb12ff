"""Test reports against manually computed results."""

import json
from datetime import date
from itertools import product

from marketloom import schemas
from marketloom.operators import alerts, archive, decode, spelling, versions
from tests.support import at, make_df, log, make_record, collect_sorted_rows

QUERY_SCHEMA = "query_text string, search_count long, answered boolean"


def test_each_typo_type_is_corrected_to_most_searched_query(spark):
    long_query = "ab" * 2000
    queries_with_hits = [
        ("cup", 5),
        ("cap", 9),
        ("kettle", 1),
        ("чай🙂", 2),
        (long_query, 3),
    ]
    expected = {
        "cp": "cap",
        "cupp": "cup",
        "cip": "cap",
        "ekttle": "kettle",
        "ча🙂й": "чай🙂",
        long_query[:-2] + "ba": long_query,
    }
    rows = [(*query, True) for query in queries_with_hits] + [
        (text, 1, False) for text in (*expected, "pcu", "ketl", "")
    ]
    assert (
        dict(
            collect_sorted_rows(
                spelling.suggest_corrections(make_df(spark, QUERY_SCHEMA, rows)),
                "query_text",
                "correction",
            )
        )
        == expected
    )


def test_corrections_match_brute_force(spark, as_if_large):
    texts = [
        "".join(letters)
        for length in range(6)
        for letters in product("abc", repeat=length)
    ]
    queries_with_hits, expected = set(texts[::17]), {}
    for text in set(texts) - queries_with_hits:
        splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
        variants = {
            prefix + char + suffix[skip:]
            for prefix, suffix in splits
            for char in ("", *"abc")
            for skip in (0, 1)
        }
        if candidates := queries_with_hits & (
            variants
            | {prefix + suffix[1::-1] + suffix[2:] for prefix, suffix in splits}
        ):
            expected[text] = min(candidates)
    queries_df = make_df(
        spark, QUERY_SCHEMA, ((text, 1, text in queries_with_hits) for text in texts)
    )
    assert (
        dict(
            collect_sorted_rows(
                spelling.suggest_corrections(queries_df), "query_text", "correction"
            )
        )
        == expected
    )


def test_stockout_lasts_until_restock_is_reported(spark):
    records_df = log(
        spark,
        *(
            {"product_id": "p", "stock": {"available": quantity}}
            for quantity in (3, 0, None, -1, 5, 0)
        ),
    )
    assert collect_sorted_rows(
        versions.find_stockouts(decode.products(records_df))
    ) == [("p", at(1), at(4), 2), ("p", at(5), None, 1)]


def test_offer_freshness_uses_product_version_as_of_offer_time(spark):
    def make_product(amount, **fields):
        return {"product_id": "p", "price": {"amount": amount}, **fields}

    products_df = make_df(
        spark,
        schemas.LOG,
        [
            make_record(0, make_product(10), 5),
            make_record(1, make_product(12, stock={"available": 0}), 20),
        ],
    )
    offers_by_time = {
        0: [make_product(10)],
        10: [make_product(10), make_product("99"), {"product_id": "other"}],
        20: [make_product(10)],
    }
    responses_df = make_df(
        spark,
        schemas.LOG,
        [
            make_record(time, {"recommendations": offers}, time)
            for time, offers in offers_by_time.items()
        ],
    )
    freshness_df = versions.compute_offer_freshness(
        decode.offers(responses_df, "product_id", "price"), decode.products(products_df)
    )
    assert collect_sorted_rows(
        freshness_df, "offers", "unannounced", "stale_price", "sold_out"
    ) == [(5, 2, 1, 1)]


def test_overlapping_or_adjacent_alerts_merge_into_one_incident(spark):
    periods = [
        ("disk", None, 0, 300),
        ("down", "critical", 30, 60),
        ("lag", None, 315, 330),
        ("lag", None, 360, 360),
    ]
    alerts_df = make_df(
        spark,
        "instance string, rule_name string, severity string, fired_at timestamp, last_tick timestamp",
        [
            ("db", rule, severity, at(start), at(end))
            for rule, severity, start, end in periods
        ],
    )
    assert collect_sorted_rows(alerts.group_into_incidents(alerts_df)) == [
        ("db", at(0), at(330), 3, 1, "disk,down,lag"),
        ("db", at(360), at(360), 1, 0, "lag"),
    ]


def test_archive_lag_uses_first_write_of_each_record(spark):
    def make_archive_line(offset, lag_seconds):
        metadata = {
            "topic": "t",
            "partition": 0,
            "offset": offset,
            "timestamp": int(at(0).timestamp() * 1000),
        }
        return json.dumps(
            {
                "broker_metadata": metadata,
                "written_at": f"2025-03-03T00:00:{lag_seconds:02}",
            }
        )

    lines = [
        make_archive_line(0, 1),
        make_archive_line(1, 4),
        make_archive_line(1, 50),
        "torn",
    ]
    lines_df = make_df(
        spark,
        schemas.ARCHIVE_LINES,
        [(line_no, "a.jsonl", line) for line_no, line in enumerate(lines)],
    )
    assert collect_sorted_rows(
        archive.compute_writer_lag(archive.parse_archive_lines(lines_df))
    ) == [("t", date(2025, 3, 3), 2, 1, 2500.0, 4000)]
