"""Helpers for building small inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom import schemas

START = datetime(2025, 3, 3, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the start of the test week."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from dicts, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(make_arrow_table(schema, row_dicts), schema)


def make_record(
    offset: int,
    value: dict | str | None,
    seconds: float = 0,
    key: str | None = None,
    partition: int = 0,
) -> dict:
    """Build a topic record. Dict values are serialized as JSON; other values are used unchanged."""
    payload = (
        json.dumps(value, ensure_ascii=False) if isinstance(value, dict) else value
    )
    return {
        "msg_offset": offset,
        "partition_no": partition,
        "topic": "test",
        "msg_ts": at(seconds),
        "msg_key": key,
        "msg_value": payload,
    }


def log(spark: SparkSession, *values: dict | str | None) -> DataFrame:
    """Build a topic log from the given payloads, one second apart and starting at offset 0."""
    return make_df(
        spark,
        schemas.LOG,
        (make_record(offset, value, offset) for offset, value in enumerate(values)),
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting ``columns`` from a DataFrame."""
    table = (
        result.select(*columns or result.columns).toArrow()
        if isinstance(result, DataFrame)
        else result
    )
    return sorted(zip(*(values.to_pylist() for values in table.columns)), key=_sort_key)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point summation order."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, unstated: Sequence[str] | None = None
) -> None:
    """Assert that ``result`` matches the SQL. If given, ``unstated`` must list exactly the columns the SQL omits."""
    expected = run_sql(sql, data_dir)
    assert len(expected), "the SQL gives no rows, so the comparison would prove nothing"
    assert unstated is None or set(result.columns) - set(expected.column_names) == set(
        unstated
    )
    assert_same_rows(
        collect_sorted_rows(result, *expected.column_names),
        collect_sorted_rows(expected),
    )


def read_in_chunks(
    data_dir: str, name: str, num_chunks: int, order_by: str | None = None
) -> list[pa.Table]:
    """Read a table in chunks. With ``order_by``, sort by that column and simulate late data.

    After the first third of the sorted table, every 50th row is moved to the end.
    """
    table = pq.read_table(Path(data_dir, f"{name}.parquet"))
    indices = range(len(table))
    if order_by:
        table = table.sort_by(order_by).take(
            sorted(indices, key=lambda i: i % 50 == 49 and i > len(table) / 3)
        )
    return [
        table.take(chunk_indices)
        for chunk_indices in np.array_split(indices, num_chunks)
    ]


def remove_last_commit(checkpoint: Path) -> None:
    """Delete the latest commit to simulate a crash between a batch's write and its commit, forcing a replay."""
    last_batch_id = max(
        int(path.name)
        for path in (checkpoint / "commits").iterdir()
        if path.name.isdigit()
    )
    for path in list((checkpoint / "commits").iterdir()):
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | None)
    ]
    return (
        [value is None for value in row],
        exact_values,
        [value for value in row if isinstance(value, float)],
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
