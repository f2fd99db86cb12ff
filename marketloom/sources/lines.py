"""Reader for JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under ``path`` as ``line_text``, with its ``file_name`` and a per-file sort key, ``line_no``.

    Files are read in splits, so ``line_no`` is a struct of the split offset and a counter rather than a single number.
    """
    line_no = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("counter")
    )
    return spark.read.text(path, recursiveFileLookup=True).select(
        line_no.alias("line_no"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line_text"),
    )
