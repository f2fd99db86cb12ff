"""Jobs that import, publish and upsert the product catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.functions.scalars import non_empty, zero_if_null
from marketloom.operators import catalog as catalogs
from marketloom.operators import decode, events
from marketloom.operators.moderation import Screen
from marketloom.reporting import Report, report
from marketloom.sources.catalog import (
    is_table,
    load_catalog,
    read_catalog_files,
    read_feed,
)
from marketloom.sources.stores import VersionedTable, save
from marketloom.sources.topics import Topic
from marketloom.workspace import materialize, materialize_with_metrics


def import_catalog(spark: SparkSession, source_path: str, table: str) -> DataFrame:
    """Import JSON array files as a new version of a typed catalog table and return the saved rows."""
    return save(read_catalog_files(spark, source_path), table)


def publish_catalog(location: str, topic: Topic, run_id: str) -> Report:
    """Publish every catalog product to a topic. Nothing is published if the catalog is missing or corrupt."""
    if not is_table(topic.spark, location):
        return publish_feed([location], topic, run_id)
    catalog = load_catalog(topic.spark, location)
    sent_count = topic.append(
        events.build_product_records(catalog, topic.free_offset()), run_id
    )
    return report("publish catalog", read=catalog.count(), sent=sent_count)


def publish_feed(
    paths: Sequence[str], topic: Topic, run_id: str, job_name: str = "publish catalog"
) -> Report:
    """Publish each object in the given JSON array files as is, without schema validation.

    Non-object elements are skipped and account for the difference between ``read`` and ``sent``. Nothing is published
    if any file is missing, empty or corrupt.
    """
    elements, count = read_feed(topic.spark, *paths)
    return report(
        job_name,
        read=count,
        sent=topic.append(
            events.build_feed_records(elements, topic.free_offset()), run_id
        ),
    )


def upsert_catalog(
    catalog: DataFrame,
    log: DataFrame,
    denylist: DataFrame,
    table: str,
    quarantine_path: str,
) -> Report:
    """Upsert product topic records into the catalog, delete banned products and save the result as a new version.

    Records and catalog rows that cannot be merged are written to the ``records`` and ``rows`` tables under
    ``quarantine_path``.
    """
    latest_records = materialize(catalogs.get_latest_records(log))
    products = decode.products(latest_records.filter(F.col("fault").isNull()))
    save(
        latest_records.filter(F.col("fault").isNotNull()), f"{quarantine_path}/records"
    )
    save(catalog.filter(non_empty("product_id").isNull()), f"{quarantine_path}/rows")

    outcome = F.col("outcome")
    is_banned = F.col("banned")
    merged, metrics = materialize_with_metrics(
        Screen.of(denylist).flag(catalogs.merge(catalog, products), ["product_id"]),
        inserted=F.count_if(~is_banned & (outcome == catalogs.INSERTED)),
        updated=F.count_if(~is_banned & (outcome == catalogs.UPDATED)),
        deleted=F.count_if(is_banned & (outcome != catalogs.INSERTED)),
        refused=F.count_if(is_banned & (outcome == catalogs.INSERTED)),
        last_ordinal=zero_if_null(F.max("ordinal")),
    )
    allowed = merged.filter(~is_banned).select(*schemas.CATALOG.names, outcome)
    rows = catalogs.assign_insert_ordinals(allowed, after=metrics.pop("last_ordinal"))
    return report(
        "upsert catalog",
        version=VersionedTable(log.sparkSession, table).publish(rows),
        **metrics,
    )
