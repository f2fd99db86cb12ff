"""Jobs that serve shoppers' search and recommendation calls.

``run_id`` identifies a batch of calls. Reruns are idempotent: they generate the same IDs and send no duplicates.
"""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators import decode, events, search
from marketloom.operators.joins import union_all
from marketloom.operators.recommend import Recommender
from marketloom.reporting import Report, report
from marketloom.sources.stores import save
from marketloom.sources.topics import Topic
from marketloom.workspace import materialize_with_metrics

POLL_SECONDS = 1
OFFER_COLUMNS = (
    "ordinal",
    "product_id",
    "name",
    "price",
    "recommendation_score",
    "recommendation_reason",
)


def send_searches(calls: DataFrame, topic: Topic, run_id: str) -> Report:
    """Publish an event for each search call."""
    records = events.build_search_records(
        events.assign_call_ids(calls, run_id), topic.free_offset()
    )
    return report("send searches", sent=topic.append(records, run_id))


def send_requests(calls: DataFrame, topic: Topic, run_id: str) -> Report:
    """Publish a request for each recommendation call."""
    records = events.build_request_records(
        events.assign_call_ids(calls, run_id), topic.free_offset()
    )
    return report("send requests", sent=topic.append(records, run_id))


def serve_searches(
    calls: DataFrame, catalog: DataFrame, topic: Topic, hits_table: str, run_id: str
) -> DataFrame:
    """Log every search call, including those with no results, then save and return the hits."""
    send_searches(calls, topic, run_id)
    hits = search.search_catalog(
        events.filter_calls_by_command(calls, events.SEARCH), catalog
    )
    return save(search.with_listing_details(hits, catalog), hits_table)


def serve_recommendations(
    calls: DataFrame,
    catalog: DataFrame,
    request_topic: Topic,
    response_topic: Topic,
    run_id: str,
) -> DataFrame:
    """Publish requests, answer them from the request topic and return the offers (see :func:`get_received_offers`)."""
    send_requests(calls, request_topic, run_id)
    requests = decode.requests(request_topic.read_delivery(run_id))
    report(
        "answer requests",
        sent=response_topic.append(Recommender.of(catalog).responses(requests), run_id),
    )
    return get_received_offers(calls, response_topic.read_delivery(run_id), run_id)


def get_received_offers(
    calls: DataFrame, responses: DataFrame, run_id: str
) -> DataFrame:
    """Return the offers received for each recommendation call.

    A call with no offers produces one row in which only ``call_id`` is non-null.
    """
    return (
        _get_request_ids(calls, run_id)
        .join(decode.offers(responses, *OFFER_COLUMNS), "request_id", "left")
        .drop("request_id")
    )


def await_offers(
    calls: DataFrame, poll: Callable[[], DataFrame], run_id: str, timeout_seconds: float
) -> DataFrame:
    """Wait for a running service to answer the calls and return the offers received before the timeout.

    ``poll`` must be subscribed to the response topic before the requests are sent. Older responses are never read.
    """
    deadline = time.monotonic() + timeout_seconds
    pending_calls = calls
    offer_batches = []
    while True:
        offers, metrics = materialize_with_metrics(
            get_received_offers(pending_calls, poll(), run_id),
            unanswered=F.count_if(F.col("rank_no").isNull()),
        )
        offer_batches.append(offers.dropna(subset="rank_no"))
        if not metrics["unanswered"] or time.monotonic() >= deadline:
            return union_all(offer_batches)
        pending_calls = calls.join(
            offers.filter(F.col("rank_no").isNull()), "call_id", "left_semi"
        )
        time.sleep(POLL_SECONDS)


def _get_request_ids(calls: DataFrame, run_id: str) -> DataFrame:
    return events.assign_call_ids(
        events.filter_calls_by_command(calls, events.RECOMMENDATIONS), run_id
    ).select("call_id", "request_id")
