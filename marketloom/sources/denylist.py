"""Denylist readers. A missing list reads as empty, but a corrupt one raises to avoid approving every product."""

from pyspark.sql import DataFrame, SparkSession

from marketloom import schemas
from marketloom.sources import json_arrays
from marketloom.sources.stores import VersionedTable


def open_denylist_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table that denylist edits are saved to."""
    return VersionedTable(spark, path, schemas.DENYLIST)


def load_denylist(
    spark: SparkSession, path: str, version: int | None = None
) -> DataFrame:
    """Load the given version of the denylist, or the latest by default.

    If no version has been saved yet, read ``path`` directly, either as a ``.parquet`` table
    or as JSON array files whose entries are numbered in order.
    """
    table = open_denylist_table(spark, path)
    version = table.version() if version is None else version
    if version or not table.folder.exists():
        return table.read(version)
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.DENYLIST).parquet(path)
    return json_arrays.read_elements(
        spark.read, path, schemas.DENYLIST_ENTRY, "entry_seq"
    )
