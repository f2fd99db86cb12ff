"""Folder operations and atomic writes on any Hadoop file system."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.workspace import resolve_hadoop_path, generate_temp_path

Value = TypeVar("Value")

MIN_SPLIT_BYTES = 4 << 20
BYTES_PER_TASK_SETTING = "spark.marketloom.smallInputBytesPerTask"
COPY_BUFFER_BYTES = 1 << 16


@dataclass(frozen=True)
class Folder:
    """A path on the file system that Spark reads and writes."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path) and fs.getFileStatus(path).isFile()

    def is_vacant(self) -> bool:
        """Return whether the path is missing or an empty folder."""
        fs, path = self._resolve()
        return not fs.exists(path) or not fs.listStatusIterator(path).hasNext()

    def create(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def fingerprint(self) -> tuple:
        """Return a value that changes when files at or below the path are added, removed or rewritten."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return ()
        children = (
            (status.getPath().getName(), status.getModificationTime())
            for status in fs.listStatus(path)
        )
        return self.size(), *sorted(children)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the children that match a glob, or an empty list if the folder is missing."""
        fs, path = (self / pattern)._resolve()
        return sorted(
            status.getPath().getName() for status in fs.globStatus(path) or []
        )

    def write_once(self, write_fn: Callable[[str], object]) -> bool:
        """Write this folder by calling ``write_fn`` with a path, unless it has data. Return whether it was written.

        Data is staged in a hidden sibling folder that is renamed on completion, so the write is atomic and
        idempotent. Like a streaming checkpoint, this requires atomic renames. If the target already exists as an
        empty folder, the entries are moved in one by one, with the completion markers last.
        """
        fs, path = self._resolve()
        if not self.is_vacant():
            return False
        staging_name = f"_staged-{uuid.uuid4().hex}"
        staging_dir = Folder(self.spark, path.getParent().toString()) / staging_name
        write_fn(staging_dir.path)
        if self.exists() and self.is_vacant():
            self._move_in(staging_dir)
            return True
        # If a concurrent writer created the target, the rename moves the staging folder into it, where it stays hidden.
        if (
            not fs.rename(staging_dir._resolve()[1], path)
            or (self / staging_name).exists()
        ):
            raise FileExistsError(f"Another writer created {self.path} first")
        return True

    def write_result(
        self,
        df: DataFrame,
        hash_cols: Sequence[str],
        write_fn: Callable[[DataFrame, str], object],
    ) -> bool:
        """Like :meth:`write_once`, but raise if the folder already contains anything other than the same rows.

        A completed write is marked with a checksum of ``hash_cols``, computed as an observed metric during the write.
        """
        row_hash = F.xxhash64(*hash_cols).cast("decimal(38, 0)")
        marker = F.concat_ws("-", F.lit("_input"), F.count("*"), F.sum(row_hash)).alias(
            "mark"
        )
        observation = Observation()

        def write_with_marker(path: str) -> None:
            write_fn(df.observe(observation, marker), path)
            (Folder(self.spark, path) / observation.get["mark"]).create()

        if self.write_once(write_with_marker):
            return True
        if not (self / df.agg(marker).first()[0]).exists():
            raise FileExistsError(
                f"{self.path} holds something other than the result of this input"
            )
        return False

    def claim(self, owner: str) -> None:
        """Mark the folder as owned by one stream, since a second stream's batch numbers would collide with its own."""
        if not self.names("_owner-*"):
            (self / f"_owner-{owner}").create()
        if self.names("_owner-*") != [f"_owner-{owner}"]:
            raise FileExistsError(
                f"{self.path} is the output of a stream with another checkpoint"
            )

    def replace_file(self, header: str, lines: DataFrame, footer: str) -> None:
        """Atomically replace this path with a single file containing the header, the lines in order, and the footer.

        The executors write the lines as part files, which are then concatenated with a buffered copy.
        """
        fs, path = self._resolve()
        parts_dir = Folder(self.spark, generate_temp_path(self.spark, "lines"))
        lines.write.text(parts_dir.path)
        staging_file = (
            Folder(self.spark, path.getParent().toString() or ".")
            / f"_staged-{uuid.uuid4().hex}"
        )
        # Use the raw file system locally: a checksum sidecar would make the file unreadable after a manual edit.
        output_fs = fs.getRaw() if fs.getScheme() == "file" else fs
        output_stream = output_fs.create(staging_file._resolve()[1])
        output_stream.write(header.encode())
        for name in sorted(
            parts_dir.names("part-*"), key=lambda name: int(name.split("-")[1])
        ):
            parts_fs, part_path = (parts_dir / name)._resolve()
            input_stream = parts_fs.open(part_path)
            self.spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                input_stream, output_stream, COPY_BUFFER_BYTES
            )
            input_stream.close()
        output_stream.write(footer.encode())
        output_stream.close()
        if not fs.rename(staging_file._resolve()[1], path):
            self._rename_over(staging_file)
        parts_fs, parts_dir_path = parts_dir._resolve()
        parts_fs.delete(parts_dir_path, True)

    def _move_in(self, staging_dir: "Folder") -> None:
        fs, staging_path = staging_dir._resolve()
        for name in sorted(
            staging_dir.names("[^.]*"), key=lambda name: name.startswith("_")
        ):
            if not fs.rename(
                (staging_dir / name)._resolve()[1], (self / name)._resolve()[1]
            ):
                raise FileExistsError(f"Another writer is filling {self.path}")
        fs.delete(staging_path, True)

    def _rename_over(self, staging_file: "Folder") -> None:
        hadoop, (fs, path) = self.spark._jvm.org.apache.hadoop.fs, self._resolve()
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            staging_file._resolve()[1], path, options
        )

    def _resolve(self):
        return resolve_hadoop_path(self.spark, self.path)


class ReloadingCache(Generic[Value]):
    """Caches a value loaded from a folder and reloads it whenever the folder has changed."""

    def __init__(self, folder: Folder, load_fn: Callable[[], Value]) -> None:
        self._folder, self._load = folder, load_fn
        self._fingerprint: tuple | None = None

    def current(self) -> Value:
        fingerprint = self._folder.fingerprint()
        if fingerprint != self._fingerprint:
            self._value, self._fingerprint = self._load(), fingerprint
        return self._value


def repartition_small_input(
    df: DataFrame, path: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Repartition an input that is too small for its scan to use the available cores, if enabled for the session.

    Enable it by setting BYTES_PER_TASK_SETTING to the target number of input bytes per task.
    """
    spark = df.sparkSession
    if not (bytes_per_task := spark.conf.get(BYTES_PER_TASK_SETTING, None)):
        return df
    input_bytes = Folder(spark, path).size()
    cores = spark.sparkContext.defaultParallelism
    target_partitions = min(cores, input_bytes // int(bytes_per_task))
    scan_partitions = input_bytes // MIN_SPLIT_BYTES + 1
    return (
        df.repartition(target_partitions, *partition_cols)
        if target_partitions >= 2 * scan_partitions
        else df
    )


def read_parquet(
    spark: SparkSession, schema: StructType | str, paths: list[str]
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema).limit(0)
    )
