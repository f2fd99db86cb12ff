"""Tests for JSON payload parsing and serialization. The malformed payloads are synthetic test data."""

import json

import pytest
from pyspark.sql import functions as F

from marketloom.functions import clock, payload
from marketloom.operators import decode
from tests.support import at, make_df, log, collect_sorted_rows

EXPECTED_ERRORS = {
    None: "empty",
    "": "empty",
    " ": "invalid_json",
    "{bad": "invalid_json",
    "{} junk": "invalid_json",
    "{}{}": "invalid_json",
    "{},{}": "invalid_json",
    "{},0] junk": "invalid_json",
    "{'a': 1}": "invalid_json",
    '{"a": 1,}': "invalid_json",
    '{"a": NaN}': "invalid_json",
    "null": "not_object",
    "42": "not_object",
    '"{}"': "not_object",
    "[{}]": "not_object",
    "{}": None,
    ' {"a": [1]}\n': None,
    '{"a": 1, "a": 2}': None,
}


def test_payload_must_be_single_complete_json_object(spark):
    decoded_df = decode.decode(
        log(spark, *EXPECTED_ERRORS), keep_malformed=True
    ).withColumn("fault", decode.fault())
    assert (
        dict(collect_sorted_rows(decoded_df, "msg_value", "fault")) == EXPECTED_ERRORS
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    records_df = log(
        spark,
        {"product_id": 17, "price": "cheap", "name": "a"},
        {
            "product_id": True,
            "price": {"amount": "5", "currency": "RUB"},
            "tags": "x",
            "name": "b",
        },
        '{"price": {"amount": 1e999}, "tags": ["x", null, 3], "name": "\\u0451"}',
        {"price": {"amount": 5}, "name": None},
    )
    assert collect_sorted_rows(
        decode.products(records_df),
        "product_id",
        "amount",
        "price.currency",
        "tags",
        "name",
    ) == [
        ("true", None, "RUB", None, "b"),
        ("17", None, None, None, "a"),
        (None, 5.0, None, None, None),
        (None, None, None, ["x", None, "3"], "ё"),
    ]


def test_type_checks_apply_to_array_elements(spark):
    amounts = ["12.5", True, 12.5]
    responses_df = log(
        spark,
        {
            "recommendations": [
                *({"price": {"amount": amount}} for amount in amounts),
                7,
            ]
        },
    )
    offers_df = decode.offers(responses_df, "price")
    assert collect_sorted_rows(offers_df, "rank_no", "price.amount") == [
        (3, 12.5),
        (1, None),
        (2, None),
        (4, None),
    ]


def test_integer_field_accepts_whole_numbers_in_any_numeric_notation(spark):
    expected = {"5": 5, "5.0": 5, "5e2": 500, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(["5.5", '"5"', "true", "1e30", str(2**63)])
    products_df = decode.products(
        log(spark, *(f'{{"stock": {{"available": {text}}}}}' for text in expected))
    )
    assert dict(
        collect_sorted_rows(products_df, "msg_offset", "stock.available")
    ) == dict(enumerate(expected.values()))


def test_max_price_accepts_numbers_and_plain_decimal_strings(spark):
    budgets = [30000.0, "99.5", 0, "-5", "abc", "1e3", " 7", "7\n", "NaN", True]
    requests_df = decode.requests(
        log(spark, *({"preferences": {"max_price": budget}} for budget in budgets))
    )
    max_prices = [
        row.max_price
        for row in requests_df.orderBy("msg_offset").select("max_price").collect()
    ]
    assert max_prices == [30000.0, 99.5, 0.0, -5.0, *[None] * 6]


def test_set_json_fields_preserves_other_fields(spark):
    payloads = [
        "{}",
        " { } ",
        '{"a": {"b": [null, 1.5]}, "ё": null}\n',
        '{"status": null}',
        '{"st\\u0061tus": 1, "z": "}"}',
    ]
    updated_df = decode.decode(log(spark, *payloads)).select(
        "msg_value",
        payload.set_json_fields("msg_value", payload.PAYLOAD, status=F.lit("ok")),
    )
    for before, after in updated_df.collect():
        pairs = json.loads(after, object_pairs_hook=list)
        assert len(pairs) == len(dict(pairs))
        assert json.loads(after) == json.loads(before) | {"status": "ok"}


@pytest.mark.parametrize("seconds", [0, 6 * 86400 + 9000.000123])
def test_iso_timestamp_round_trips_in_utc_even_in_session_dst_gap(spark, seconds):
    formatted_df = make_df(spark, "time timestamp", [(at(seconds),)]).select(
        clock.format_iso_timestamp("time").alias("text")
    )
    expected = at(seconds).replace(tzinfo=None).isoformat(timespec="microseconds")
    assert collect_sorted_rows(
        formatted_df.withColumn("back", clock.parse_iso_timestamp("text"))
    ) == [(expected, at(seconds))]
