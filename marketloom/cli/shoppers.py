"""Commands for shopper searches and recommendations."""

from datetime import UTC, datetime

from marketloom import schemas
from marketloom.cli.context import (
    CATALOG_OPTION,
    OUTPUT_OPTION,
    RUN_OPTION,
    STREAM_OPTIONS,
    CommandRegistry,
    option,
    topic_option,
)
from marketloom.jobs import shopping
from marketloom.operators import events, recommend, shoppers
from marketloom.operators import search as searching
from marketloom.sources import topics
from marketloom.sources.catalog import load_catalog
from marketloom.sources.stores import save
from marketloom.streaming.requests import start_response_delivery

command = CommandRegistry()

USER_OPTION = option("--user", "id of the shopper; without it they are anonymous")
PREFERENCE_OPTIONS = (
    option("--category", "wished category"),
    option("--brand", "wished brand"),
    option("--max-price", "budget", type=float),
)


@command(
    option("query", "text to find"),
    CATALOG_OPTION,
    USER_OPTION,
    option("--limit", "most hits", type=int, default=searching.PAGE_SIZE),
    RUN_OPTION,
)
def search(context, args):
    """Log a search event and show its top hits."""
    call_df = _create_call_df(
        context, args, events.SEARCH, query_text=args.query, hit_limit=args.limit
    )
    shopping.send_searches(call_df, context.topic(topics.SEARCHES), context.run_name())
    catalog_df = load_catalog(context.spark, args.catalog)
    return (
        searching.with_listing_details(
            searching.search_catalog(call_df, catalog_df), catalog_df
        )
        .drop("call_id")
        .orderBy("hit_no")
    )


@command(
    USER_OPTION,
    *PREFERENCE_OPTIONS,
    option("--wait", "wait for the reply and show it", action="store_true"),
    RUN_OPTION,
)
def request(context, args):
    """Request recommendations from the running analytics service."""
    call_df = _create_call_df(
        context,
        args,
        events.RECOMMENDATIONS,
        category=args.category,
        brand=args.brand,
        max_price=args.max_price,
    )
    run_id = context.run_name()
    # A named run may already have a response, so only unnamed runs start from the latest offset.
    subscription = context.topic(topics.RESPONSES).subscribe(newest=not args.run)
    send_result = shopping.send_requests(
        call_df, context.topic(topics.REQUESTS), run_id
    )
    if not args.wait:
        return send_result
    offers_df = shopping.await_offers(
        call_df, subscription, run_id, shoppers.REPLY_TIMEOUT_SECONDS
    )
    return offers_df.select(
        "rank_no",
        "product_id",
        "name",
        "price.*",
        "recommendation_score",
        "recommendation_reason",
    ).orderBy("rank_no")


@command(
    topic_option(topics.RESPONSES),
    option("--user", "id of the shopper; without it, all"),
    OUTPUT_OPTION,
    *STREAM_OPTIONS,
)
def new_replies(context, args):
    """Deliver responses to shoppers, skipping any that arrived before the stream first started."""
    return start_response_delivery(
        context.topic(args.topic), args.output, args.checkpoint, args.every, args.user
    )


@command(CATALOG_OPTION, USER_OPTION, *PREFERENCE_OPTIONS)
def preview(context, args):
    """Preview a shopper's recommendations and their reasons without publishing anything."""
    catalog_df = load_catalog(context.spark, args.catalog)
    return recommend.preview_recommendations(
        catalog_df, args.user, args.category, args.brand, args.max_price
    )


@command(
    option("--calls", "Parquet table of shoppers' calls", required=True),
    CATALOG_OPTION,
    OUTPUT_OPTION,
    RUN_OPTION,
)
def serve_calls(context, args):
    """Process a table of shopper calls and save the search hits and recommended offers."""
    calls_df = context.spark.read.schema(schemas.SHOPPER_CALLS).parquet(args.calls)
    catalog_df = load_catalog(context.spark, args.catalog)
    run_id = context.run_name()
    search_topic, request_topic, response_topic = map(
        context.topic, (topics.SEARCHES, topics.REQUESTS, topics.RESPONSES)
    )
    hits_df = shopping.serve_searches(
        calls_df, catalog_df, search_topic, f"{args.output}/hits", run_id
    )
    offers_df = save(
        shopping.serve_recommendations(
            calls_df, catalog_df, request_topic, response_topic, run_id
        ),
        f"{args.output}/offers",
    )
    return {
        "hits": hits_df.count(),
        "offers": offers_df.dropna(subset="rank_no").count(),
    }


def _create_call_df(context, args, action, **extra_fields):
    call = {
        "call_id": 0,
        "called_at": datetime.now(UTC),
        "user_id": args.user,
        "command": action,
        **extra_fields,
    }
    return context.spark.createDataFrame([call], schemas.SHOPPER_CALLS)
