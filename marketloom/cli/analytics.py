"""Commands for statistics, monitoring and the predefined queries."""

import inspect
from collections.abc import Callable

from marketloom import schemas
from marketloom.cli.context import (
    CATALOG_OPTION,
    CHECKPOINT_OPTION,
    OUTPUT_OPTION,
    SAVE_TO_OPTION,
    STREAM_OPTIONS,
    CommandRegistry,
    parse_properties,
    option,
    topic_option,
)
from marketloom.operators import decode
from marketloom.plans import (
    archive,
    catalog,
    models,
    moderation,
    monitoring,
    recommendations,
    records,
    search,
    statistics,
)
from marketloom.sources import topics
from marketloom.sources.rules import load_rules
from marketloom.streaming import monitoring as metric_streams
from marketloom.streaming import requests as request_streams
from marketloom.streaming import searches as search_streams
from marketloom.streaming import statistics as statistic_streams
from marketloom.streaming.service import start_analytics

command = CommandRegistry()

PLAN_MODULES = (
    archive,
    catalog,
    models,
    moderation,
    monitoring,
    recommendations,
    records,
    search,
    statistics,
)
QUERIES: dict[str, Callable] = {
    name: function
    for module in PLAN_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

SAMPLES_OPTION = option(
    "--samples", "folder in which Parquet files of metric samples arrive", required=True
)


@command(
    option("name", "one of: %(choices)s", choices=sorted(QUERIES), metavar="name"),
    option("--data", "folder of the tables", required=True),
    option(
        "--set",
        "a parameter of the query as name=value, such as query=kettle",
        action="append",
    ),
    SAVE_TO_OPTION,
)
def query(context, args):
    """Run a predefined query against a directory of tables."""
    return QUERIES[args.name](
        context.spark, args.data, **parse_properties(args.set or ())
    )


@command()
def list_queries(context, args):
    """List the predefined queries with a one-line description of each."""
    return {
        name: inspect.getdoc(function).partition("\n")[0]
        for name, function in QUERIES.items()
    }


@command(
    CATALOG_OPTION,
    OUTPUT_OPTION,
    CHECKPOINT_OPTION,
    option("--drain", "process what is there and stop", action="store_true"),
)
def analytics(context, args):
    """Start the service that writes dashboard metrics for approved products and serves recommendation requests."""
    products = decode.products(context.topic(topics.APPROVED).stream())
    requests = context.topic(topics.REQUESTS).stream()
    response_topic = context.topic(topics.RESPONSES)
    return start_analytics(
        products,
        requests,
        args.catalog,
        args.output,
        response_topic,
        args.checkpoint,
        args.drain,
    )


@command(OUTPUT_OPTION, *STREAM_OPTIONS)
def window_stats(context, args):
    """Maintain per-category statistics for approved products over 30-second windows."""
    products = decode.products(context.topic(topics.APPROVED).stream())
    return statistic_streams.start_window_stats(products, *_get_sink_args(args))


@command(OUTPUT_OPTION, *STREAM_OPTIONS)
def search_popularity(context, args):
    """Maintain hourly search and distinct user counts per query."""
    return statistic_streams.start_search_popularity(
        _read_search_stream(context), *_get_sink_args(args)
    )


@command(OUTPUT_OPTION, *STREAM_OPTIONS)
def search_users(context, args):
    """Maintain an approximate distinct user count per query."""
    return statistic_streams.start_search_users(
        _read_search_stream(context), *_get_sink_args(args)
    )


@command(CATALOG_OPTION, OUTPUT_OPTION, *STREAM_OPTIONS)
def search_hits(context, args):
    """Record the number of products that match each search."""
    return search_streams.start_search_hits(
        _read_search_stream(context), args.catalog, *_get_sink_args(args)
    )


@command(OUTPUT_OPTION, *STREAM_OPTIONS)
def search_sessions(context, args):
    """Sessionize the search stream by shopper."""
    return search_streams.start_sessions(
        _read_search_stream(context), *_get_sink_args(args)
    )


@command(OUTPUT_OPTION, *STREAM_OPTIONS)
def match_replies(context, args):
    """Record the first response, or a timeout, for each recommendation request."""
    requests = context.topic(topics.REQUESTS).stream()
    responses = context.topic(topics.RESPONSES).stream()
    return request_streams.start_response_lookup(
        requests, responses, *_get_sink_args(args)
    )


@command(
    topic_option(topics.REQUESTS),
    option("--output-topic", "topic to forward to", required=True),
    *STREAM_OPTIONS,
)
def drop_resends(context, args):
    """Forward a topic's records, dropping duplicates caused by producer retries."""
    records_df = context.topic(args.topic).stream()
    output_topic = context.topic(args.output_topic)
    return request_streams.start_dropping_resends(
        records_df, output_topic, args.checkpoint, args.every
    )


@command(
    SAMPLES_OPTION,
    option(
        "--rules",
        "JSON array or .parquet table of rules; without it, the standard ones",
    ),
    OUTPUT_OPTION,
    option("--notices", "also keep grouped notifications in this folder"),
    *STREAM_OPTIONS,
)
def alerts(context, args):
    """Evaluate alert rules over the metric stream and record the alerts that fire."""
    rules = load_rules(context.spark, args.rules)
    return metric_streams.start_alerting(
        _read_sample_stream(context, args),
        rules,
        *_get_sink_args(args),
        notices=args.notices,
    )


@command(SAMPLES_OPTION, OUTPUT_OPTION, *STREAM_OPTIONS)
def rollup(context, args):
    """Maintain five-minute rollups of the metric stream."""
    return metric_streams.start_rollup(
        _read_sample_stream(context, args), *_get_sink_args(args)
    )


def _get_sink_args(args):
    return args.output, args.checkpoint, args.every


def _read_search_stream(context):
    return decode.searches(context.topic(topics.SEARCHES).stream())


def _read_sample_stream(context, args):
    return context.spark.readStream.schema(schemas.METRIC_SAMPLES).parquet(
        args.samples, recursiveFileLookup=True
    )
