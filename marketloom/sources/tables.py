"""Reader for a folder of marketplace tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.operators.joins import union_all
from marketloom.session import apply_required_settings
from marketloom.sources.folders import repartition_small_input

LOG_TABLES = ("product_log", "search_log", "request_log", "response_log")
SCHEMAS = {
    "catalog_products": schemas.CATALOG,
    "denylist": schemas.DENYLIST,
    "denylist_edits": schemas.DENYLIST_EDITS,
    "shopper_calls": schemas.SHOPPER_CALLS,
    "archive_lines": schemas.ARCHIVE_LINES,
    "metric_samples": schemas.METRIC_SAMPLES,
    "alert_rules": schemas.ALERT_RULES,
    "consumer_offsets": schemas.CONSUMER_OFFSETS,
    **dict.fromkeys(LOG_TABLES, schemas.LOG),
}
REPARTITION_KEYS = {
    "catalog_products": ["ordinal"],
    "archive_lines": ["file_name", "line_no"],
    "metric_samples": schemas.SERIES_KEYS,
    **dict.fromkeys(LOG_TABLES, schemas.POSITION_COLUMNS),
}


@dataclass(frozen=True)
class TableReader:
    """Reads the tables with their declared schemas. A table may be one file or a folder of files."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_required_settings(self.spark)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def scan(self, name: str) -> DataFrame:
        """Read a table without repartitioning it."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a table, applying :func:`repartition_small_input` if it has repartition keys."""
        return self._spread(name, self.scan(name))

    def stream(self, name: str) -> DataFrame:
        """Like :meth:`read`, but return a streaming DataFrame over the table's files."""
        # The file stream source accepts a single file only if the path is a glob.
        pattern = self.path("{" + name + "}")
        return self._spread(
            name, self.spark.readStream.schema(SCHEMAS[name]).parquet(pattern)
        )

    def all_logs(self) -> DataFrame:
        """Union the four log tables, adding the source table's name as ``log_name``."""
        return union_all(
            self.read(name).withColumn("log_name", F.lit(name)) for name in LOG_TABLES
        )

    def _spread(self, name: str, df: DataFrame) -> DataFrame:
        return (
            repartition_small_input(df, self.path(name), REPARTITION_KEYS[name])
            if name in REPARTITION_KEYS
            else df
        )
