"""Result tables on plain Parquet. Every write adds a folder; nothing is overwritten or deleted."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.operators.joins import null_safe_join
from marketloom.session import get_streaming_query_id
from marketloom.sources.folders import Folder, read_parquet


@dataclass(frozen=True)
class _Table:
    spark: SparkSession
    path: str
    schema: StructType | str | None = None

    @property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _read(self, names: Sequence[str]) -> DataFrame:
        """Read the named subfolders. If no schema is declared, it is inferred, which requires at least one folder."""
        paths = [(self.folder / name).path for name in names]
        if self.schema is not None:
            return read_parquet(self.spark, self.schema, paths)
        if not paths:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return self.spark.read.parquet(*paths)


class VersionedTable(_Table):
    """A table stored as full snapshots. Readers get the latest complete version."""

    def version(self) -> int:
        """Return the latest version number (1-based), or 0 if there is none."""
        names = self.folder.names("version-*")
        return int(names[-1].removeprefix("version-")) if names else 0

    def read(self, version: int | None = None) -> DataFrame:
        version = self.version() if version is None else version
        return self._read([f"version-{version:012d}"] if version else [])

    def publish(self, df: DataFrame, replacing: int | None = None) -> int:
        """Write the next version and return its number. Raise if ``replacing`` is no longer the latest version."""
        version = (self.version() if replacing is None else replacing) + 1
        if not (self.folder / f"version-{version:012d}").write_once(df.write.parquet):
            raise FileExistsError(
                f"Version {version} of {self.path} was published by someone else"
            )
        return version


def save(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as the next version of the table at ``path`` and read it back."""
    table = VersionedTable(df.sparkSession, path, df.schema)
    return table.read(table.publish(df))


def _claim_for_running_stream(folder: Folder) -> None:
    if query_id := get_streaming_query_id(folder.spark):
        folder.claim(query_id)


class BatchTable(_Table):
    """An append-only table of one stream's micro-batches. Appends are idempotent per batch."""

    def append(self, df: DataFrame, batch_no: int) -> None:
        _claim_for_running_stream(self.folder)
        (self.folder / f"batch-{batch_no:012d}").write_once(df.write.parquet)

    def read(self) -> DataFrame:
        return self._read(self.folder.names("batch-*"))

    def read_latest(self) -> DataFrame:
        """Read the rows of the latest batch."""
        return self._read(self.folder.names("batch-*")[-1:])


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, maintained by a single stream.

    A micro-batch writes only its changed rows, to a folder named after the batch range it covers, and readers merge
    them over the older rows. Once ``max_folders`` are active, the next write also compacts the most recent folders,
    stopping at the first that is more than twice their combined size. A large base is therefore rarely rewritten.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    max_folders: int = 16

    @property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just before the given batch."""
        batch_ranges = self._chain(before)
        df = self._read(batch_ranges[:1])
        if len(batch_ranges) > 1:
            df = self._overlay(df, self._newest(self._read(batch_ranges[1:])))
        return df.filter(~F.col("_removed")).drop("_batch_no", "_removed")

    def upsert(
        self, df: DataFrame, batch_no: int, replacing: DataFrame | None = None
    ) -> None:
        """Atomically upsert ``df`` and delete the keys in ``replacing`` that are not in ``df``.

        Replaying a batch that was already applied is a no-op.
        """
        _claim_for_running_stream(self.folder)
        batch_ranges = self._chain()
        if batch_ranges and batch_ranges[-1][1] >= batch_no:
            return
        changes = df.withColumn("_removed", F.lit(False))
        if replacing is not None:
            tombstones = replacing.select(*self.keys, F.lit(True).alias("_removed"))
            changes = self._pick(
                changes.unionByName(tombstones, allowMissingColumns=True),
                ~F.col("_removed"),
            )
        changes = changes.withColumn("_batch_no", F.lit(batch_no).cast("long"))
        to_compact = self._due_for_folding(batch_ranges)
        if to_compact:
            changes = self._newest(self._read(to_compact).unionByName(changes))
        if to_compact == batch_ranges:
            changes = changes.filter(~F.col("_removed"))
        self._folder(
            (to_compact[0][0] if to_compact else batch_no, batch_no)
        ).write_once(changes.write.parquet)

    def _folder(self, batch_range: tuple[int, int]) -> Folder:
        return self.folder / f"batches-{batch_range[0]:012d}-{batch_range[1]:012d}"

    def _chain(self, before: int | None = None) -> list[tuple[int, int]]:
        """Return the (first, last) batch range of each active folder, oldest first."""
        all_ranges = [
            tuple(map(int, name.split("-")[1:]))
            for name in self.folder.names("batches-*")
        ]
        active_ranges = []
        for first, last in sorted(all_ranges, key=lambda batch_range: -batch_range[1]):
            if before is None or last < before:
                active_ranges.insert(0, (first, last))
                before = first
        return active_ranges

    def _due_for_folding(
        self, batch_ranges: list[tuple[int, int]]
    ) -> list[tuple[int, int]]:
        if len(batch_ranges) < self.max_folders:
            return []
        start = len(batch_ranges) - 1
        total_size = self._folder(batch_ranges[-1]).size()
        while (
            start
            and (previous_size := self._folder(batch_ranges[start - 1]).size())
            <= 2 * total_size
        ):
            start = start - 1
            total_size = total_size + previous_size
        return batch_ranges[start:]

    def _read(self, batch_ranges: list[tuple[int, int]]) -> DataFrame:
        schema = f"{self.schema}, _removed boolean, _batch_no long"
        return read_parquet(
            self.spark,
            schema,
            [self._folder(batch_range).path for batch_range in batch_ranges],
        )

    def _overlay(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        return null_safe_join(base, changes, self.keys, "left_anti").unionByName(
            changes
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        return self._pick(changes, F.col("_batch_no"))

    def _pick(self, df: DataFrame, priority: Column) -> DataFrame:
        value_cols = [name for name in df.columns if name not in self.keys]
        deduplicated = df.groupBy(*self.keys).agg(
            F.max_by(F.struct(*value_cols), priority).alias("_row")
        )
        return deduplicated.select(*self.keys, "_row.*")
