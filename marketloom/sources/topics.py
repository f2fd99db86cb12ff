"""Topic abstractions for keyed JSON records, backed by Kafka or a Parquet directory.

Both backends read and write the ``schemas.LOG`` schema, so jobs can run against either one.
"""

import time
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.sources.folders import Folder, read_parquet
from marketloom.workspace import materialize_with_count

# Default topic names.
PRODUCTS = "shop-products"
APPROVED = "filtered-products"
REJECTIONS = "filtered-events"
SEARCHES = "client-searches"
REQUESTS = "client-recommendations"
RESPONSES = "recommendations-results"
QUARANTINE = "quarantined-products"

CONNECTOR = "kafka"
BROKER_SCHEME = "kafka://"
OFFSETS_PER_SEGMENT = 1 << 40

# Producer settings: wait for every in-sync replica and retry three times.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.request.timeout.ms": "30000",
    "kafka.retry.backoff.ms": "100",
    "kafka.enable.idempotence": "true",
}


class Topic(Protocol):
    """Interface for reading from and writing to a topic."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""

    def read_delivery(self, delivery_id: str) -> DataFrame:
        """Read the records written under ``delivery_id``, without duplicates."""

    def subscribe(self, newest: bool = True) -> Callable[[], DataFrame]:
        """Return a function that polls from the latest or earliest offset. Successive polls may repeat records."""

    def stream(self) -> DataFrame:
        """Stream records from the earliest offset."""

    def stream_new(self, checkpoint: str) -> DataFrame:
        """Stream only the records that arrived after the checkpoint was first used."""

    def append(self, records_df: DataFrame, delivery_id: str) -> int:
        """Append records under ``delivery_id`` and return the delivery's record count."""

    def free_offset(self) -> int:
        """Return a base offset that a producer can use to number a new delivery."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored under ``root/name``, with one Parquet segment per delivery.

    Input partitions and offsets are preserved, so a derived record can be traced to its source. Appends are
    idempotent per delivery ID, which makes writes exactly-once.
    """

    spark: SparkSession
    root: str
    name: str
    files_per_batch: int | None = None

    @property
    def folder(self) -> Folder:
        return Folder(self.spark, self.root) / self.name

    def read(self) -> DataFrame:
        return self._read(self.folder.names("segment-*"))

    def read_delivery(self, delivery_id: str) -> DataFrame:
        return self._read([f"segment-{delivery_id}"])

    def subscribe(self, newest: bool = True) -> Callable[[], DataFrame]:
        seen_segments = set(self.folder.names("segment-*") if newest else ())

        def poll() -> DataFrame:
            new_segments = set(self.folder.names("segment-*")) - seen_segments
            seen_segments.update(new_segments)
            return self._read(new_segments)

        return poll

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(schemas.LOG)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet((self.folder / "segment-*").path)

    def stream_new(self, checkpoint: str) -> DataFrame:
        backlog_dir = Folder(self.spark, checkpoint) / "backlog" / self.name
        segments_df = self.spark.createDataFrame(
            zip(self.folder.names("segment-*")), "segment string"
        )
        backlog_dir.write_once(segments_df.write.parquet)
        skipped_segments = [
            row.segment
            for row in read_parquet(
                self.spark, segments_df.schema, [backlog_dir.path]
            ).collect()
        ]
        # Filtering on the file path prunes whole files before they are opened.
        file_path = F.url_decode(
            F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
        )
        return self.stream().filter(
            ~F.split_part(file_path, F.lit("/"), F.lit(-2)).isin(skipped_segments)
        )

    def append(self, records_df: DataFrame, delivery_id: str) -> int:
        segment = self.folder / f"segment-{delivery_id}"
        observation = Observation()
        output_df = records_df.withColumn("topic", F.lit(self.name)).select(
            *schemas.LOG.names
        )
        if segment.write_once(
            output_df.observe(observation, F.count("*").alias("records")).write.parquet
        ):
            return observation.get["records"]
        return self.read_delivery(delivery_id).count()

    def free_offset(self) -> int:
        return len(self.folder.names("segment-*")) * OFFSETS_PER_SEGMENT

    def _read(self, segments: Iterable[str]) -> DataFrame:
        return read_parquet(
            self.spark, schemas.LOG, [(self.folder / name).path for name in segments]
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the ``spark-sql-kafka`` package.

    ``client`` holds Kafka client properties, such as those from :func:`tls_properties`. The broker assigns offsets
    and cannot detect a repeated delivery, so writes are at-least-once. Duplicates share the same ``source`` header:
    :meth:`read_delivery` deduplicates on it, while the other read methods return the duplicates.
    """

    spark: SparkSession
    brokers: str
    name: str
    client: Mapping[str, str] = field(default_factory=dict, repr=False)
    records_per_batch: int | None = None

    def read(self) -> DataFrame:
        return _kafka_to_log(self._wire(self.spark.read))

    def read_delivery(self, delivery_id: str) -> DataFrame:
        source_id = F.get(
            F.filter("headers", lambda header: header["key"] == "source"), 0
        )["value"].cast("string")
        kafka_df = self._wire(self.spark.read, includeHeaders=True).withColumn(
            "source", source_id
        )
        return _kafka_to_log(
            kafka_df.filter(
                F.col("source").startswith(f"{delivery_id}/")
            ).dropDuplicates(["source"])
        )

    def subscribe(self, newest: bool = True) -> Callable[[], DataFrame]:
        options = {
            "startingTimestamp": time.time_ns() // 1_000_000,
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return lambda: (
            _kafka_to_log(self._wire(self.spark.read, **options))
            if newest
            else self.read()
        )

    def stream(self) -> DataFrame:
        return _kafka_to_log(self._wire(self.spark.readStream))

    def stream_new(self, checkpoint: str) -> DataFrame:
        return _kafka_to_log(
            self._wire(self.spark.readStream, startingOffsets="latest")
        )

    def append(self, records_df: DataFrame, delivery_id: str) -> int:
        source_id = F.concat_ws(
            "/", F.lit(delivery_id), *schemas.POSITION_COLUMNS
        ).cast("binary")
        # Kafka writes cannot be rolled back, so materialize all records before sending any.
        materialized_df, count = materialize_with_count(records_df)
        kafka_df = materialized_df.select(
            F.col("msg_key").cast("binary").alias("key"),
            F.col("msg_value").cast("binary").alias("value"),
            F.array(
                F.struct(F.lit("source").alias("key"), source_id.alias("value"))
            ).alias("headers"),
        )
        options = {**PRODUCER_OPTIONS, **self._connection(), "topic": self.name}
        kafka_df.write.format(CONNECTOR).options(**options).mode("append").save()
        return count

    def free_offset(self) -> int:
        return 0

    def _connection(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            **{f"kafka.{k}": v for k, v in self.client.items()},
        }

    def _wire(self, reader, **options: object) -> DataFrame:
        defaults = {"subscribe": self.name, "startingOffsets": "earliest"}
        if self.records_per_batch:
            defaults["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return (
            reader.format(CONNECTOR)
            .options(**self._connection() | defaults | options)
            .load()
        )


def _kafka_to_log(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("partition_no"),
        "topic",
        F.col("timestamp").alias("msg_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def open_topic(
    spark: SparkSession,
    bus: str,
    name: str,
    client: Mapping[str, str] | None = None,
    batch_size: int | None = None,
) -> Topic:
    """Open topic ``name`` on ``bus``, which is either ``kafka://host:port[,host:port]`` or a directory path.

    ``batch_size`` limits each micro-batch, measured in records for Kafka and in files for a directory.
    """
    if bus.startswith(BROKER_SCHEME):
        return KafkaTopic(
            spark, bus.removeprefix(BROKER_SCHEME), name, client or {}, batch_size
        )
    return FolderTopic(spark, bus, name, batch_size)


def tls_properties(
    truststore_path: str, keystore_path: str | None = None
) -> dict[str, str]:
    """Build Kafka TLS client properties from PEM files, which must be readable by every executor.

    ``keystore_path`` holds the client key and certificate, for brokers that require mutual TLS.
    """
    properties = {
        "security.protocol": "SSL",
        "ssl.truststore.type": "PEM",
        "ssl.truststore.location": truststore_path,
    }
    if keystore_path:
        properties |= {
            "ssl.keystore.type": "PEM",
            "ssl.keystore.location": keystore_path,
        }
    return properties
