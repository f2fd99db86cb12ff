"""Product catalog readers."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from marketloom import schemas
from marketloom.sources import json_arrays
from marketloom.sources.folders import Folder, repartition_small_input
from marketloom.sources.stores import VersionedTable


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Read products from JSON array files, numbered by ``ordinal``. Raise if the catalog is missing or corrupt."""
    products = json_arrays.read_elements(
        _recursive_reader(spark, path), path, schemas.PRODUCT, "ordinal"
    )
    return products.withColumnRenamed("index", "index_name")


def read_feed(spark: SparkSession, *paths: str) -> tuple[DataFrame, int]:
    """Like :func:`read_catalog_files`, but return rows of position (``place``) and raw ``text``, and their count."""
    return json_arrays.read_raw_elements(_recursive_reader(spark, *paths), list(paths))


def load_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Load the catalog from a ``.parquet`` table, the latest version of a versioned table, or JSON files."""
    if not is_table(spark, path):
        return read_catalog_files(spark, path)
    table = VersionedTable(spark, path, schemas.CATALOG)
    if version := table.version():
        return table.read(version)
    return repartition_small_input(
        spark.read.schema(schemas.CATALOG).parquet(path), path, ["ordinal"]
    )


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether the path refers to a Parquet or versioned table rather than JSON files."""
    return (
        path.rstrip("/").endswith(".parquet")
        or VersionedTable(spark, path).version() > 0
    )


def _recursive_reader(spark: SparkSession, *paths: str) -> DataFrameReader:
    for folder in (Folder(spark, path) for path in paths):
        if not folder.exists() or not folder.size():
            raise FileNotFoundError(f"There is no catalog at {folder.path}")
    return spark.read.option("recursiveFileLookup", True)
