"""Streaming jobs for product moderation."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketloom.jobs.moderation import moderate
from marketloom.operators import catalog, decode, moderation
from marketloom.operators.denylist import explode_keys
from marketloom.operators.moderation import Screen
from marketloom.reporting import report
from marketloom.schemas import POSITION_COLUMNS, PRODUCT_KEYS
from marketloom.sources.denylist import open_denylist_table, load_denylist
from marketloom.sources.folders import Folder, ReloadingCache
from marketloom.sources.stores import BatchTable, KeyedTable, VersionedTable
from marketloom.sources.topics import Topic
from marketloom.streaming.runner import Batch, for_each_batch, for_each_update


class LoadedDenylist(NamedTuple):
    """A denylist's ``version`` (0 if unversioned) and the :class:`Screen` built from it."""

    version: int
    screen: Screen


def watch_denylist(
    spark: SparkSession, path: str, snapshot_table: VersionedTable | None = None
) -> ReloadingCache[LoadedDenylist]:
    """Return a reloading cache of the latest complete denylist. Each load reports the old and new banned key counts.

    If ``snapshot_table`` is given, each load is first published there and takes the snapshot's version.
    """
    key_count = 0

    def load() -> LoadedDenylist:
        nonlocal key_count
        version = open_denylist_table(spark, path).version()
        entries_df = load_denylist(spark, path, version)
        if snapshot_table:
            version = snapshot_table.publish(
                entries_df.select("entry_seq", *PRODUCT_KEYS)
            )
            entries_df = snapshot_table.read(version)
        old_key_count, key_count = (
            key_count,
            explode_keys(entries_df).distinct().count(),
        )
        report(
            "load denylist", version=version, old_keys=old_key_count, new_keys=key_count
        )
        return LoadedDenylist(version, Screen.of(entries_df))

    return ReloadingCache(Folder(spark, path), load)


def start_moderation(
    log: DataFrame,
    outputs: Mapping[str, Topic],
    denylist: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Route each product record to the topic for its outcome: approved, rejected or malformed.

    Each batch is checked against the current denylist. A replayed batch reuses the version from its first attempt,
    since some of its outputs may already be written. A denylist file can be edited in place, so that version is a
    snapshot stored with the checkpoint. A corrupt denylist raises an error before the stream starts.
    """
    spark = log.sparkSession
    snapshot_table = open_denylist_table(spark, f"{checkpoint}/denylist-snapshots")
    denylist_cache = watch_denylist(spark, denylist, snapshot_table)
    denylist_cache.current()

    def moderate_batch(batch_df: DataFrame, batch: Batch) -> None:
        latest_version, screen = denylist_cache.current()
        marker_dir = snapshot_table.folder / "used" / str(batch.number)
        version = int(min(marker_dir.names("*"), default=latest_version))
        (marker_dir / str(version)).create()
        moderate(
            batch_df,
            (
                screen
                if version == latest_version
                else Screen.of(snapshot_table.read(version))
            ),
            outputs,
            batch.delivery,
        )

    return for_each_batch(log, moderate_batch, checkpoint, every)


def verdict_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the output table of :func:`start_moderation_verdicts`."""
    return BatchTable(
        spark,
        path,
        "partition_no int, msg_offset long, list_version int, product_id string, banned boolean",
    )


def start_moderation_verdicts(
    log: DataFrame, denylist: str, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append each product's verdict and the denylist version used. New versions never change existing verdicts."""
    table = verdict_table(log.sparkSession, path)
    denylist_cache = watch_denylist(log.sparkSession, denylist)

    def append_verdicts(batch_df: DataFrame, batch: Batch) -> None:
        version, screen = denylist_cache.current()
        verdicts_df = screen.flag(decode.products(batch_df)).withColumn(
            "list_version", F.lit(version)
        )
        table.append(
            verdicts_df.select(
                *POSITION_COLUMNS, "list_version", "product_id", "banned"
            ),
            batch.number,
        )

    return for_each_batch(log, append_verdicts, checkpoint, every)


def counter_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the output table of :func:`start_counters`. Its latest batch holds the current totals."""
    return BatchTable(
        spark, path, "processed long, filtered long, passed long, malformed long"
    )


def start_counters(
    log: DataFrame,
    denylist: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Publish cumulative moderation totals after each batch."""
    table = counter_table(log.sparkSession, path)
    totals_df = moderation.count_outcomes(log, Screen.of(denylist))
    return for_each_update(
        totals_df,
        lambda batch_df, batch: table.append(batch_df, batch.number),
        checkpoint,
        every,
    )


def latest_product_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`start_latest_products`."""
    columns = "name string, sku string, amount double, available long, msg_ts timestamp, banned boolean, records long"
    return KeyedTable(spark, path, f"product_id string, {columns}", ["product_id"])


def start_latest_products(
    log: DataFrame,
    denylist: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each product's latest version and verdict. An older record that arrives late only increments the count."""
    table = latest_product_table(log.sparkSession, path)
    screen = Screen.of(denylist)
    latest_version = catalog.latest_value(
        F.struct("name", "sku", "amount", "stock.available", "msg_ts")
    )
    latest_df = (
        catalog.filter_with_product_id(decode.products(log))
        .groupBy("product_id")
        .agg(latest_version.alias("version"), F.count("*").alias("records"))
    )

    def upsert_products(updates_df: DataFrame, batch: Batch) -> None:
        products_df = updates_df.select("product_id", "version.*", "records")
        table.upsert(
            screen.flag(products_df, ["product_id"]).select(
                *products_df.columns, "banned"
            ),
            batch.number,
        )

    return for_each_update(latest_df, upsert_products, checkpoint, every)
