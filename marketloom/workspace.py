"""Materialize intermediate results on shared storage so that they survive executor loss."""

import io
import tempfile
import uuid
import zipfile
from pathlib import Path
from typing import Any
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketloom.session import is_local, overriding

_CONTEXTS_WITH_LIBRARY: WeakSet = WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="marketloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def generate_run_id() -> str:
    """Generate a unique run ID."""
    return uuid.uuid4().hex


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/marketloom/{prefix}-{generate_run_id()}"


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` eagerly and truncate its lineage with a reliable checkpoint."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **agg_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` with :func:`materialize` and compute the given aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    return materialized_df, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` with :func:`materialize` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, rows_seen=F.count("*"))
    return materialized_df, metrics["rows_seen"]


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared directory and read it back. The table is deleted on application exit.

    Iterative algorithms need this instead of :func:`materialize`. A checkpoint retains its source plan's size
    estimate, joins multiply those estimates, and after a dozen iterations query planning alone takes minutes. A table
    reports its actual size.
    """
    return Scratch().table(df)


class Scratch:
    """Manages the temporary tables of one computation. When used as a context manager, deletes them on exit."""

    def __init__(self) -> None:
        self._made: list[tuple[Any, Any]] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        for fs, path in self._made:
            fs.cancelDeleteOnExit(path)
            fs.delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new Parquet table in the shared directory and read it back."""
        spark = df.sparkSession
        table_dir = generate_temp_path(spark, "pass")
        # Shuffle files are not needed after the write, so clean them up without waiting for garbage collection.
        with overriding(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ):
            df.write.parquet(table_dir)
        fs, path = resolve_hadoop_path(spark, table_dir)
        fs.deleteOnExit(path)
        self._made.append((fs, path))
        return spark.read.schema(df.schema).parquet(table_dir)

    def counted_table(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``df`` with :meth:`table` and also return its row count, read from the Parquet footers."""
        materialized_df = self.table(df)
        return materialized_df, materialized_df.count()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc in _CONTEXTS_WITH_LIBRARY or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{generate_temp_path(spark, 'library')}.zip"
    fs, path = resolve_hadoop_path(spark, zip_path)
    stream = fs.create(path)
    stream.write(zip_buffer.getvalue())
    stream.close()
    fs.deleteOnExit(path)
    sc.addPyFile(zip_path)
    _CONTEXTS_WITH_LIBRARY.add(sc)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
