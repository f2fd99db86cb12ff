"""Helpers for running vectorised code over a DataFrame in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.functions.scalars import ColumnOrName, column, or_empty
from marketloom.llm.arrays import balanced_slices
from marketloom.workspace import distribute_package

# Vectorised code uses tens of bytes of memory per byte of text and is fastest when that fits in the CPU cache.
BATCH_BYTES = 512 << 10
TRANSFER_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 4 << 20
VALUES_PER_CHUNK = 8192
TASKS_PER_PARTIAL_SUM = 1024

Columns = Mapping[str, Any]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size unless the session already sets it.

    With Spark's 64 MB default, each running task holds several times that amount off-heap.
    """
    distribute_package(spark)
    if spark.conf.get(TRANSFER_BYTES_SETTING, None) is None:
        spark.conf.set(TRANSFER_BYTES_SETTING, TRANSFER_BYTES)


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return or_empty(F.make_valid_utf8(column(text).cast("string")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` (via :func:`sanitize_text`) to avoid collisions with operator columns."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def slice_texts_by_bytes(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Return consecutive slices that each cover about ``batch_bytes`` of text."""
    return balanced_slices(pc.binary_length(texts).to_numpy() + 1, batch_bytes)


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``batch_bytes`` of ``text``."""
    return (
        batch[part]
        for batch in batches
        for part in slice_texts_by_bytes(batch["text"], batch_bytes)
    )


def apply_text_udf(
    func: Callable[[pa.Array], Any], return_type: str, text: ColumnOrName = "text"
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. It takes an array of texts and returns one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(texts[part])) for part in slice_texts_by_bytes(texts)]
        )

    prepare_workers(SparkSession.active())
    return F.arrow_udf(apply, return_type)(sanitize_text(text))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches. It yields mappings from column name to array."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    prepare_workers(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch produced by :func:`rebatch_by_text_bytes`."""
    return map_partitions(
        df,
        lambda batches: map(func, rebatch_by_text_bytes(batches, batch_bytes)),
        schema,
    )


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    prepare_workers(groups.session)
    return groups.applyInArrow(apply, schema)


def rows_to_columns(rows: Sequence[tuple], schema: str) -> Columns:
    """Transpose row tuples into columns named by a DDL schema. The schema's types must not contain commas."""
    names = [field.split()[0] for field in schema.split(",")]
    return {name: [row[index] for row in rows] for index, name in enumerate(names)}


def sum_over_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``func`` to each partition's record batches and sum the resulting arrays, which must all have ``shape``.

    The arrays are shuffled in chunks and summed in a two-level tree aggregation, so only the total reaches the driver
    and no task receives data from every partition.
    """

    def compute_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        values = func(batches).astype(np.float64).ravel()
        chunks = {
            start: values[start : start + VALUES_PER_CHUNK]
            for start in range(0, len(values), VALUES_PER_CHUNK)
        }
        yield _serialize_chunks(
            {start: chunk for start, chunk in chunks.items() if chunk.any()}
        )

    schema = "start long, chunk binary"
    partials = map_partitions(df, compute_chunks, schema)
    grouped = partials.withColumn(
        "group", F.floor(F.spark_partition_id() / TASKS_PER_PARTIAL_SUM)
    )
    subtotals = map_partitions(
        grouped.repartition("start", "group"), _sum_chunks, schema
    )
    total = np.zeros(shape)
    for start, chunk in map_partitions(
        subtotals.repartition("start"), _sum_chunks, schema
    ).collect():
        total.reshape(-1)[start : start + VALUES_PER_CHUNK] = np.frombuffer(chunk)
    return total


def _sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, chunk in zip(batch["start"].to_pylist(), batch["chunk"]):
            totals[start] = totals.get(start, 0) + np.frombuffer(chunk.as_buffer())
    yield _serialize_chunks(totals)


def _serialize_chunks(chunks: dict[int, np.ndarray]) -> Columns:
    return {
        "start": list(chunks),
        "chunk": [chunk.tobytes() for chunk in chunks.values()],
    }
