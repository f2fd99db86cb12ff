"""Moderation and denylist queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.functions.payload import PAYLOAD
from marketloom.functions.scalars import zero_if_null
from marketloom.jobs import moderation as jobs
from marketloom.operators import decode, denylist, entry_usage, moderation, relisting
from marketloom.operators.joins import union_all
from marketloom.operators.moderation import APPROVED, MALFORMED, REJECTED, Screen
from marketloom.schemas import POSITION_COLUMNS
from marketloom.sources import topics
from marketloom.sources.stores import VersionedTable
from marketloom.sources.tables import TableReader
from marketloom.sources.topics import FolderTopic
from marketloom.streaming import moderation as streams
from marketloom.workspace import generate_temp_path


def approve_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the approved topic and return each record with its field names to show that all were preserved."""
    return decode.decode(
        _run_backfill(spark, data_dir, APPROVED, topics.APPROVED)
    ).select(
        *POSITION_COLUMNS,
        "msg_key",
        F.col("msg_value").alias("payload"),
        F.array_join(F.sort_array(PAYLOAD.names()), ",").alias("field_names"),
        PAYLOAD["promo"]["code"].text().alias("promo_code"),
        PAYLOAD["filter_status"].text().alias("filter_status"),
    )


def rejection_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the audit topic with one event for each banned record."""
    events = decode.decode(
        _run_backfill(spark, data_dir, REJECTED, topics.REJECTIONS), schemas.REJECTION
    )
    return events.select(
        *POSITION_COLUMNS,
        "msg_key",
        "product_id",
        "product_name",
        "sku",
        "store_id",
        "reason",
        "filtered_at",
    )


def stream_moderation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderate the product stream and return each record's routing outcome."""
    tables = TableReader(spark, data_dir)
    work_dir = generate_temp_path(spark, "moderation")
    output_topics = jobs.get_outcome_topics(partial(FolderTopic, spark, work_dir))
    streams.start_moderation(
        tables.stream("product_log"),
        output_topics,
        tables.path("denylist"),
        f"{work_dir}/checkpoint",
    ).awaitTermination()

    def read_output(outcome: str, **fields: str) -> DataFrame:
        payload_cols = (
            PAYLOAD[field].text().alias(name) for name, field in fields.items()
        )
        key = F.col("msg_key").alias("out_key")
        return decode.decode(output_topics[outcome].read()).select(
            *POSITION_COLUMNS, F.lit(outcome).alias("outcome"), key, *payload_cols
        )

    return union_all(
        [
            read_output(
                APPROVED, product_id="product_id", name="name", note="filter_status"
            ),
            read_output(
                REJECTED, product_id="product_id", name="product_name", note="reason"
            ),
            output_topics[MALFORMED]
            .read()
            .select(*POSITION_COLUMNS, F.lit(MALFORMED).alias("outcome")),
        ]
    )


def stream_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the entire product stream and return the final moderation totals."""
    tables = TableReader(spark, data_dir)
    work_dir = generate_temp_path(spark, "counters")
    table = streams.counter_table(spark, f"{work_dir}/totals")
    streams.start_counters(
        tables.stream("product_log"),
        tables.read("denylist"),
        table.path,
        f"{work_dir}/checkpoint",
    ).awaitTermination()
    latest_totals = table.read_latest()
    return latest_totals.agg(
        *(
            zero_if_null(F.max(col_name)).alias(col_name)
            for col_name in latest_totals.columns
        )
    )


def stream_latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest version and ban status, updated incrementally from the product stream."""
    tables = TableReader(spark, data_dir)
    work_dir = generate_temp_path(spark, "latest-products")
    table = streams.latest_product_table(spark, f"{work_dir}/products")
    product_stream = tables.stream("product_log")
    streams.start_latest_products(
        product_stream, tables.read("denylist"), table.path, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return table.read()


def store_moderation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's rejection rate, with rejection counts broken down by the matching denylist key."""
    tables = TableReader(spark, data_dir)
    return moderation.build_store_report(
        decode.products(tables.read("product_log")), Screen.of(tables.read("denylist"))
    )


def banned_in_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often banned products were recommended, and to how many distinct shoppers."""
    tables = TableReader(spark, data_dir)
    offers = decode.offers(tables.read("response_log"), *schemas.PRODUCT_KEYS)
    return moderation.summarize_banned_offers(
        offers, Screen.of(tables.read("denylist"))
    )


def denylist_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the moderators' edits and return the saved denylist."""
    tables = TableReader(spark, data_dir)
    output_path = generate_temp_path(spark, "denylist")
    jobs.edit_denylist(
        output_path, tables.read("denylist_edits"), start_from=tables.path("denylist")
    )
    saved_entries = VersionedTable(spark, output_path).read()
    return saved_entries.select(
        "origin",
        "source_id",
        F.col("entry_seq").alias("list_no"),
        *schemas.DENYLIST_ENTRY.names,
    )


def denylist_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the denylist entries, numbered in insertion order."""
    return denylist.listing(TableReader(spark, data_dir).read("denylist"))


def denylist_entry_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches per denylist entry to identify unused and redundant entries."""
    tables = TableReader(spark, data_dir)
    return entry_usage.count_entry_hits(
        tables.read("denylist"), decode.products(tables.read("product_log"))
    )


def denylist_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the catalog rows to take down or restore once the denylist edits are applied."""
    tables = TableReader(spark, data_dir)
    return denylist.compute_change_impact(
        tables.scan("catalog_products"),
        tables.read("denylist"),
        tables.read("denylist_edits"),
    )


def moderation_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each record's point-in-time ban status with its status under the initial denylist snapshot."""
    tables = TableReader(spark, data_dir)
    products = decode.products(tables.read("product_log"))
    return denylist.get_verdicts_as_of(
        products, tables.read("denylist"), tables.read("denylist_edits")
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product IDs that resolve to the same product through shared SKUs."""
    return relisting.summarize_identity_groups(
        _load_component_links(TableReader(spark, data_dir))
    )


def ban_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product IDs and SKUs that evade a ban through relisting."""
    tables = TableReader(spark, data_dir)
    return relisting.find_ban_evasion_keys(
        _load_component_links(tables), tables.read("denylist")
    )


def _load_component_links(tables: TableReader) -> DataFrame:
    return relisting.build_component_links(
        tables.scan("catalog_products"), decode.products(tables.read("product_log"))
    )


def _run_backfill(
    spark: SparkSession, data_dir: str, outcome: str, topic_name: str
) -> DataFrame:
    tables = TableReader(spark, data_dir)
    topic = FolderTopic(spark, generate_temp_path(spark, "backfill"), topic_name)
    jobs.backfill(
        tables.read("product_log"), tables.read("denylist"), outcome, topic, "backfill"
    )
    return topic.read()
