"""Commands that archive topics to files and restore them."""

from marketloom import schemas
from marketloom.cli.context import (
    OUTPUT_OPTION,
    RUN_OPTION,
    SAVE_TO_OPTION,
    STREAM_OPTIONS,
    CommandRegistry,
    option,
    topic_option,
)
from marketloom.jobs import archiving
from marketloom.jobs.transfer import load_and_verify
from marketloom.operators.joins import union_all
from marketloom.sources import topics
from marketloom.sources.lines import read_lines
from marketloom.streaming.archiving import start_archive, start_value_sink

command = CommandRegistry()

DEFAULT_TOPICS = [topics.PRODUCTS, topics.APPROVED, topics.SEARCHES, topics.REQUESTS]
TOPICS_OPTION = option(
    "--topics", "names of the topics", nargs="+", default=DEFAULT_TOPICS
)
ARCHIVE_OPTION = option("--archive", "folder of JSON-lines files", required=True)


@command(
    topic_option(topics.APPROVED),
    OUTPUT_OPTION,
    option("--limit", "most records to write; 0 means all", type=int),
    *STREAM_OPTIONS
)
def archive(context, args):
    """Append a topic's records and their metadata to JSON-lines files."""
    return start_archive(
        context.topic(args.topic).stream(),
        args.output,
        args.checkpoint,
        args.every,
        args.limit,
    )


@command(topic_option(topics.APPROVED), OUTPUT_OPTION, *STREAM_OPTIONS)
def copy_values(context, args):
    """Append a topic's payloads to files, without metadata."""
    return start_value_sink(
        context.topic(args.topic).stream(), args.output, args.checkpoint, args.every
    )


@command(
    TOPICS_OPTION,
    OUTPUT_OPTION,
    option(
        "--limit",
        "records per topic; 0 means all",
        type=int,
        default=archiving.DEFAULT_RECORD_LIMIT,
    ),
)
def archive_heads(context, args):
    """Export the first records of several topics, one directory per topic."""
    records_by_topic = {name: context.topic(name).read() for name in args.topics}
    return (
        archiving.archive_first_records(records_by_topic, args.output, args.limit)
        .groupBy("topic")
        .count()
    )


@command(TOPICS_OPTION, OUTPUT_OPTION)
def archive_all(context, args):
    """Archive all records of several topics and reconcile record counts with the source."""
    return archiving.archive_and_verify(
        union_all(context.topic(name).read() for name in args.topics), args.output
    )


@command(ARCHIVE_OPTION, SAVE_TO_OPTION)
def extract(context, args):
    """List the id, name and filter status of each archived product."""
    return archiving.extract_products(read_lines(context.spark, args.archive))


@command(ARCHIVE_OPTION, OUTPUT_OPTION)
def replay(context, args):
    """Deduplicate the archived records and restore them to a table."""
    return (
        archiving.replay(read_lines(context.spark, args.archive), args.output)
        .groupBy("topic")
        .count()
    )


@command(
    option("--log", "Parquet table of topic records", required=True),
    option("--topic", "name of the topic", required=True),
    RUN_OPTION,
)
def load_topic(context, args):
    """Publish stored records to a topic and verify that all were delivered."""
    records_df = context.spark.read.schema(schemas.LOG).parquet(args.log)
    return load_and_verify(records_df, context.topic(args.topic), context.run_name())
