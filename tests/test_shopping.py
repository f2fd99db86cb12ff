"""Tests for product search, recommendations and shopper event generation."""

import hashlib
import json
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.jobs.shopping import await_offers
from marketloom.operators import decode, events, recommend, search, shoppers
from marketloom.operators.recommend import Recommender, ScoringConfig
from marketloom.sources.stores import save
from marketloom.sources.topics import FolderTopic
from marketloom.streaming.requests import (
    delivery_table,
    start_response_delivery,
    start_recommendations,
)
from tests.support import (
    at,
    remove_last_commit,
    make_df,
    log,
    make_record,
    collect_sorted_rows,
)

PREFERENCE_SCHEMA = "number int, category string, brand string, max_price double"


def listing(ordinal, category=None, brand=None, amount=None, **fields):
    attributes = {"product_id": f"p{ordinal}", "category": category, "brand": brand}
    return {"ordinal": ordinal, **attributes, "price": {"amount": amount}, **fields}


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        ("", [0, 1, 2]),
        ("УМНЫЕ часы", [0]),
        ("xyz умные", [0]),
        ("0%", [1]),
        ("_", []),
        ("cup  50", [1]),
        ("bluetooth", []),
        ("еж", []),
    ],
)
def test_search_matches_literal_substring_across_fields(spark, query, expected):
    rows = [
        listing(
            0,
            name="Часы XYZ",
            description="Умные часы",
            specifications=[("link", "bluetooth")],
        ),
        listing(1, brand="Ёж", name="Cup", tags=[None, "50%"]),
        listing(2),
    ]
    assert collect_sorted_rows(
        search.find(make_df(spark, schemas.CATALOG, rows), query), "ordinal"
    ) == list(zip(expected))


@pytest.mark.parametrize(
    "scoring",
    [
        ScoringConfig(),
        ScoringConfig(category=5, brand=0, price=9, variety=3, threshold=1, offers=7),
    ],
    ids=["standard", "bonus_alone_passes"],
)
def test_offers_match_brute_force_scoring(spark, either_size, scoring):
    rng, labels = Random(1), [None, "", "a", "A", "b"]
    rows = [
        listing(
            n,
            rng.choice(labels),
            rng.choice(labels),
            rng.choice([None, *map(float, range(30))]),
        )
        for n in range(150)
    ]
    preferences = list(product([*labels, "c"], labels, [None, -1.0, 0.0, 7.0, 99.0]))

    def compute_expected_offers(category, brand, max_price):
        scored = []
        for row in rows:
            amount = row["price"]["amount"]
            matches = (
                bool(category) and category.lower() == (row["category"] or "").lower(),
                bool(brand) and brand.lower() == (row["brand"] or "").lower(),
                None not in (amount, max_price) and amount <= max_price,
            )
            bonus = (
                int(hashlib.md5(row["product_id"].encode()).hexdigest()[:8], 16)
                % scoring.variety
            )
            score = (
                matches[0] * scoring.category
                + matches[1] * scoring.brand
                + matches[2] * scoring.price
                + bonus
            )
            scored.append((row["ordinal"], score, *matches))
        return sorted(
            (offer for offer in scored if offer[1] > scoring.threshold),
            key=lambda offer: -offer[1],
        )[: scoring.offers]

    requests = make_df(
        spark,
        PREFERENCE_SCHEMA,
        ((i, *preference) for i, preference in enumerate(preferences)),
    )
    offers = Recommender.of(make_df(spark, schemas.CATALOG, rows), scoring).offers(
        requests
    )
    assert collect_sorted_rows(
        offers, "number", "rank_no", "ordinal", "score", *recommend.MATCH_FLAG_COLUMNS
    ) == [
        (i, rank_no, *offer)
        for i, preference in enumerate(preferences)
        for rank_no, offer in enumerate(compute_expected_offers(*preference), 1)
    ]


def test_scoring_config_rejects_negative_weights():
    with pytest.raises(ValueError):
        ScoringConfig(brand=-1)


def test_response_contains_full_products_with_reasons_in_rank_order(spark):
    catalog = make_df(
        spark,
        schemas.CATALOG,
        [listing(1, "toys"), listing(2, "Toys", "Ёж", 12e6, index_name="goods")],
    )
    preferences = {"category": "TOYS", "brand": "ёж", "max_price": "12000000"}
    requests = log(
        spark,
        {"user_id": 'u"1', "request_id": "r", "preferences": preferences},
        {"user_id": "no wishes"},
    )
    (response,) = (
        Recommender.of(catalog)
        .responses(decode.requests(requests), now=F.lit(at(0)))
        .collect()
    )
    body = json.loads(response.msg_value)
    best, second = body.pop("recommendations")
    assert response.msg_key == 'u"1'
    assert body == {
        "user_id": 'u"1',
        "request_id": "r",
        "generated_at": "2025-03-03T00:00:00.000000",
    }
    assert list(best) == list(second) == schemas.OFFER.names
    assert (best["product_id"], best["index"], best["user_id"]) == (
        "p2",
        "goods",
        'u"1',
    )
    assert [
        reason.split()[-1] for reason in best["recommendation_reason"].split("; ")
    ] == ["TOYS", "ёж", "12000000.0"]
    preview = recommend.preview_recommendations(catalog, "u", "TOYS", "ёж", 12e6)
    assert collect_sorted_rows(preview, "rank_no", "recommendation_reason") == [
        (1, best["recommendation_reason"]),
        (2, second["recommendation_reason"]),
    ]


def test_recommendation_stream_picks_up_catalog_updates(spark, tmp_path):
    requests, responses = (
        FolderTopic(spark, str(tmp_path), name) for name in ("requests", "responses")
    )
    catalog_path = str(tmp_path / "catalog")
    query = start_recommendations(
        requests.stream(),
        catalog_path,
        responses,
        str(tmp_path / "checkpoint"),
        every="0 seconds",
    )
    try:
        for i in range(2):
            save(make_df(spark, schemas.CATALOG, [listing(i, "toys")]), catalog_path)
            requests.append(
                make_df(
                    spark,
                    schemas.LOG,
                    [make_record(i, {"preferences": {"category": "toys"}})],
                ),
                str(i),
            )
            while responses.read().count() <= i:
                query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        decode.offers(responses.read(), "product_id"), "msg_offset", "product_id"
    ) == [(0, "p0"), (1, "p1")]


def test_recommender_does_not_rescan_catalog_files(spark, tmp_path):
    rows = [listing(i, "toys", amount=float(i % 7)) for i in range(2000)]
    recommender = Recommender.of(
        save(make_df(spark, schemas.CATALOG, rows).coalesce(1), str(tmp_path))
    )
    assert recommender.catalog.count() < 100
    assert recommender.catalog.inputFiles() == recommender.contenders.inputFiles() == []


def test_poll_returns_only_new_replies(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path), "responses")
    topic.append(log(spark, {}, {}, {}), "old")
    poll = topic.subscribe()
    topic.append(log(spark, {}), "new")
    assert [poll().count(), poll().count()] == [1, 0]


def test_await_offers_accumulates_replies_across_polls(spark):
    calls = make_df(
        spark,
        schemas.SHOPPER_CALLS,
        [(i, at(0), "u", "recommendations") for i in range(2)],
    )
    replies = (
        log(
            spark,
            {"request_id": request_id, "recommendations": [{"ordinal": 10 + call_id}]},
        )
        for call_id, request_id in collect_sorted_rows(
            events.assign_call_ids(calls, "run"), "call_id", "request_id"
        )
    )
    offers = await_offers(calls, replies.__next__, "run", timeout_seconds=60)
    assert collect_sorted_rows(offers, "call_id", "ordinal") == [(0, 10), (1, 11)]


def test_subscriber_receives_only_own_new_replies_exactly_once(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path), "responses")
    table = delivery_table(spark, str(tmp_path / "deliveries"))
    for batch_no, batch_name in enumerate(["back log+1", "second", "third"]):
        replies = [
            make_record(3 * batch_no + i, {}, key=key)
            for i, key in enumerate(["u", "other", None])
        ]
        topic.append(make_df(spark, schemas.LOG, replies), batch_name)
        start_response_delivery(
            topic, table.path, str(tmp_path / "checkpoint"), user_id="u"
        ).awaitTermination()
        remove_last_commit(tmp_path / "checkpoint")
    assert collect_sorted_rows(table.read(), "msg_offset", "user_id") == [
        (3, "u"),
        (6, "u"),
    ]


def test_generated_ids_are_unique_and_deterministic_per_run(spark):
    calls = make_df(
        spark,
        schemas.SHOPPER_CALLS,
        [(0, at(0), None), (1, at(0), ""), (2, at(0), "known")],
    )
    first_run, rerun, other_run = (
        collect_sorted_rows(
            events.assign_call_ids(calls, run_id), "user_id", "request_id"
        )
        for run_id in "aab"
    )
    assert first_run == rerun
    assert len({value for row in first_run + other_run for value in row}) == 11


def test_events_keep_null_queries_and_omit_unset_preferences(spark):
    call = {
        "call_id": 0,
        "called_at": at(0),
        "user_id": "ю",
        "category": "",
        "brand": " ",
        "max_price": 0.0,
    }
    calls = events.assign_call_ids(
        make_df(
            spark,
            schemas.SHOPPER_CALLS,
            [call | {"command": name} for name in ("search", "recommendations")],
        ),
        "run",
    )
    (search_record,), (request_record,) = (
        events.build_search_records(calls).collect(),
        events.build_request_records(calls).collect(),
    )
    assert search_record.msg_key == request_record.msg_key == "ю"
    assert search_record.msg_value.startswith(
        '{"user_id":"ю","query":null,"filters":{},'
    )
    assert json.loads(request_record.msg_value)["preferences"] == {"brand": " "}


@pytest.mark.parametrize(
    ("delay", "wait_ms"),
    [(-0.001, None), (0, 0), (0.0019, 1), (30, 30_000), (30.000001, None)],
)
def test_reply_matches_only_within_thirty_seconds_after_request(spark, delay, wait_ms):
    replies = shoppers.select_reply_headers(
        decode.responses(
            make_df(spark, schemas.LOG, [make_record(0, {}, delay, key="u")])
        )
    )
    assert (
        shoppers.match_first_replies(
            decode.requests(log(spark, {"user_id": "u"})), replies
        )
        .first()
        .wait_ms
        == wait_ms
    )
