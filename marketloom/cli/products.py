"""Commands for the catalog, moderation and the denylist."""

from datetime import UTC, datetime

from marketloom import schemas
from marketloom.cli.context import (
    CATALOG_OPTION,
    DENYLIST_OPTION,
    OUTPUT_OPTION,
    RUN_OPTION,
    SAVE_TO_OPTION,
    STREAM_OPTIONS,
    CommandRegistry,
    option,
    topic_option,
)
from marketloom.jobs import catalog as catalog_jobs
from marketloom.jobs import moderation as moderation_jobs
from marketloom.jobs.full_cycle import run_full_cycle
from marketloom.operators import denylist
from marketloom.operators.moderation import Screen
from marketloom.sources import topics
from marketloom.sources.catalog import load_catalog
from marketloom.sources.denylist import load_denylist
from marketloom.streaming import moderation as streams
from marketloom.streaming.publishing import start_publishing

command = CommandRegistry()

PRODUCT_TOPIC_OPTION = topic_option(topics.PRODUCTS)
PRODUCT_KEY_OPTIONS = (
    option("--product-id", "id of the product"),
    option("--sku", "SKU of the product"),
)
START_FROM_OPTION = option(
    "--start-from", "list to begin with if no version has been saved yet"
)


@command(CATALOG_OPTION, OUTPUT_OPTION)
def import_catalog(context, args):
    """Load JSON array files as the next version of a typed catalog table."""
    return {
        "products": catalog_jobs.import_catalog(
            context.spark, args.catalog, args.output
        ).count()
    }


@command(CATALOG_OPTION, PRODUCT_TOPIC_OPTION, RUN_OPTION)
def publish(context, args):
    """Publish every catalog product to the product topic. Products from JSON files are sent unchanged."""
    return catalog_jobs.publish_catalog(
        args.catalog, context.topic(args.topic), context.run_name()
    )


@command(
    option("--snapshots", "folder in which catalog snapshots arrive", required=True),
    PRODUCT_TOPIC_OPTION,
    *STREAM_OPTIONS,
)
def publish_snapshots(context, args):
    """Republish the full catalog for each new snapshot."""
    return start_publishing(
        args.snapshots, context.topic(args.topic), args.checkpoint, args.every
    )


@command(CATALOG_OPTION, DENYLIST_OPTION, PRODUCT_TOPIC_OPTION, OUTPUT_OPTION)
def upsert_catalog(context, args):
    """Upsert records from the product topic into the catalog and save the result as a new version."""
    catalog_df = load_catalog(context.spark, args.catalog)
    denylist_df = load_denylist(context.spark, args.denylist)
    records_df = context.topic(args.topic).read()
    return catalog_jobs.upsert_catalog(
        catalog_df, records_df, denylist_df, args.output, f"{args.output}/set-aside"
    )


@command(
    DENYLIST_OPTION,
    PRODUCT_TOPIC_OPTION,
    option("--output-topic", "topic of approved products", default=topics.APPROVED),
    *STREAM_OPTIONS,
)
def moderate(context, args):
    """Route each streamed product to the approved topic, the rejection topic or quarantine."""
    output_topics = moderation_jobs.get_outcome_topics(context.topic, args.output_topic)
    records_df = context.topic(args.topic).stream()
    return streams.start_moderation(
        records_df, output_topics, args.denylist, args.checkpoint, args.every
    )


@command(DENYLIST_OPTION, PRODUCT_TOPIC_OPTION, RUN_OPTION)
def backfill(context, args):
    """Moderate all records currently in the product topic in one batch."""
    screen = Screen.of(load_denylist(context.spark, args.denylist))
    output_topics = moderation_jobs.get_outcome_topics(context.topic)
    return moderation_jobs.moderate(
        context.topic(args.topic).read(), screen, output_topics, context.run_name()
    )


@command(DENYLIST_OPTION, PRODUCT_TOPIC_OPTION, OUTPUT_OPTION, *STREAM_OPTIONS)
def record_verdicts(context, args):
    """Record each streamed product's moderation verdict and the denylist version used."""
    records_df = context.topic(args.topic).stream()
    return streams.start_moderation_verdicts(
        records_df, args.denylist, args.output, args.checkpoint, args.every
    )


@command(DENYLIST_OPTION, PRODUCT_TOPIC_OPTION, OUTPUT_OPTION, *STREAM_OPTIONS)
def count_products(context, args):
    """Maintain running totals of processed, rejected and approved products."""
    records_df = context.topic(args.topic).stream()
    denylist_df = load_denylist(context.spark, args.denylist)
    return streams.start_counters(
        records_df, denylist_df, args.output, args.checkpoint, args.every
    )


@command(DENYLIST_OPTION, PRODUCT_TOPIC_OPTION, OUTPUT_OPTION, *STREAM_OPTIONS)
def latest_products(context, args):
    """Maintain a table of each product's latest version and moderation verdict."""
    records_df = context.topic(args.topic).stream()
    denylist_df = load_denylist(context.spark, args.denylist)
    return streams.start_latest_products(
        records_df, denylist_df, args.output, args.checkpoint, args.every
    )


@command(CATALOG_OPTION, DENYLIST_OPTION, OUTPUT_OPTION)
def full_cycle(context, args):
    """Publish the catalog, moderate it and archive the approved products, all under one directory."""
    return {
        "archived": run_full_cycle(
            context.spark, args.catalog, args.denylist, args.output
        ).count()
    }


@command(
    DENYLIST_OPTION,
    START_FROM_OPTION,
    *PRODUCT_KEY_OPTIONS,
    option("--name", "name of the product"),
    option("--reason", "why it is banned"),
)
def ban(context, args):
    """Add an entry to the denylist."""
    return _apply_single_edit(context, args, denylist.BAN, args.name, args.reason)


@command(DENYLIST_OPTION, START_FROM_OPTION, *PRODUCT_KEY_OPTIONS)
def unban(context, args):
    """Delete every denylist entry that matches the product id or SKU."""
    return _apply_single_edit(context, args, denylist.UNBAN)


@command(
    DENYLIST_OPTION,
    START_FROM_OPTION,
    option("--edits", "Parquet table of ban and unban commands", required=True),
)
def edit_denylist(context, args):
    """Apply a table of ban and unban commands in order."""
    edits = context.spark.read.schema(schemas.DENYLIST_EDITS).parquet(args.edits)
    return _apply_denylist_edits(args, edits)


@command(DENYLIST_OPTION, SAVE_TO_OPTION)
def list_denylist(context, args):
    """List the denylist entries in insertion order."""
    return denylist.listing(load_denylist(context.spark, args.denylist)).orderBy(
        "list_no"
    )


def _apply_single_edit(context, args, action, name=None, reason=None):
    if not (args.product_id or args.sku):
        raise SystemExit("Give --product-id, --sku or both")
    edit = (0, datetime.now(UTC), action, args.product_id, args.sku, name, reason)
    edits = context.spark.createDataFrame([edit], schemas.DENYLIST_EDITS)
    return _apply_denylist_edits(args, edits)


def _apply_denylist_edits(args, edits):
    if args.denylist.endswith(".json"):
        return moderation_jobs.edit_denylist_file(args.denylist, edits)
    return moderation_jobs.edit_denylist(args.denylist, edits, args.start_from)
