"""The JSON Lines archive: one ``{broker_metadata, data, written_at}`` envelope per topic record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.functions import clock, payload
from marketloom.functions.payload import PAYLOAD
from marketloom.functions.scalars import non_empty
from marketloom.operators.ordering import with_row_number
from marketloom.schemas import POSITION_COLUMNS, RECORD_ORDER

DATA = PAYLOAD["data"]
LARGEST_TOP_K = 10_000
ARCHIVE_POSITION = ("topic", *POSITION_COLUMNS)


def get_first_records(log: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` records of a topic by timestamp and position. ``None`` and 0 mean no limit."""
    if not limit:
        return log
    if limit <= LARGEST_TOP_K:
        return log.orderBy(*RECORD_ORDER).limit(limit)
    return (
        with_row_number(log, RECORD_ORDER, "place")
        .filter(F.col("place") <= limit)
        .drop("place")
    )


def with_archive_line(log: DataFrame, now: Column | None = None) -> DataFrame:
    """Add each record's archive line as ``line_text``. A payload that is not valid JSON becomes null data.

    The raw payload text is embedded in the line. It is re-encoded only to decode ``\\u`` escapes, so that the files
    stay searchable as plain text.
    """
    metadata = payload.to_json_object(
        "topic",
        F.col("partition_no").alias("partition"),
        F.col("msg_offset").alias("offset"),
        F.unix_millis("msg_ts").alias("timestamp"),
        non_empty("msg_key").alias("key"),
    )
    data = (
        F.when(F.col("payload").isNull(), "null")
        .when(
            F.col("msg_value").contains("\\u"),
            payload.reencode_losslessly("msg_value", PAYLOAD),
        )
        .otherwise(payload.to_single_line("msg_value"))
    )
    written_at = clock.format_iso_timestamp(clock.timestamp_or_now(now))
    parts = (
        '{"broker_metadata":',
        metadata,
        ',"data":',
        data,
        ',"written_at":"',
        written_at,
        '"}',
    )
    return (
        payload.with_parsed_payload(log, "msg_value")
        .withColumn("line_text", F.concat(*map(F.lit, parts)))
        .drop("payload")
    )


def parse_archive_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, setting ``whole`` if it has a topic, position and timestamp. Use ``DATA`` to access its data."""
    parsed = payload.with_parsed_payload(lines, "line_text").select(
        "*", *PAYLOAD.fields(schemas.ENVELOPE)
    )
    metadata = F.col("broker_metadata")
    not_null_checks = F.array(
        *(
            metadata[name].isNotNull()
            for name in ("topic", "partition", "offset", "timestamp")
        )
    )
    return parsed.select(
        *lines.columns,
        F.array_min(not_null_checks).alias("whole"),
        metadata["topic"].alias("topic"),
        metadata["partition"].alias("partition_no"),
        metadata["offset"].alias("msg_offset"),
        metadata["timestamp"].alias("timestamp_ms"),
        metadata["key"].alias("msg_key"),
        "payload",
        "written_at",
    )


def whole_lines(opened: DataFrame, *topics: str) -> DataFrame:
    """Return the lines with complete metadata for the given topics, or for all topics if none is given."""
    valid_lines = opened.filter("whole")
    return valid_lines.filter(F.col("topic").isin(*topics)) if topics else valid_lines


def extract_data_fields(*names: str) -> list[Column]:
    """Extract the named fields of a parsed line's data as string columns."""
    return [DATA[name].text().alias(name) for name in names]


def first_copies(whole: DataFrame, *values: Column) -> DataFrame:
    """Deduplicate by topic, partition and offset, keeping the first line's ``values`` and a count of ``copies``.

    A restarted writer archives some records again; file name and line number determine which line came first.
    """
    first_values = F.min_by(F.struct(*values), F.struct("file_name", "line_no"))
    deduplicated = whole.groupBy(*reversed(ARCHIVE_POSITION)).agg(
        first_values.alias("first"), F.count("*").alias("copies")
    )
    return deduplicated.select(*ARCHIVE_POSITION, "first.*", "copies")


def compute_writer_lag(opened: DataFrame) -> DataFrame:
    """Compute the lag between a record's send time and its first archive write, aggregated by topic and day."""
    lag = clock.millis_between(_sent_at(), clock.parse_iso_timestamp("written_at"))
    records = first_copies(
        whole_lines(opened),
        clock.to_utc_date(_sent_at()).alias("record_day"),
        lag.alias("lag_ms"),
    )
    return records.groupBy("topic", "record_day").agg(
        F.count("*").alias("records"),
        F.sum(F.col("copies") - 1).alias("rewritten_lines"),
        F.avg("lag_ms").alias("avg_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
    )


def extract_payload(opened: DataFrame) -> DataFrame:
    """Extract each valid line's data into ``msg_value``, keeping ``line_text`` only for invalid lines."""
    value = F.when(
        F.col("whole") & DATA.has_value(),
        payload.reencode_losslessly("line_text", DATA),
    )
    invalid_text = F.when(~F.col("whole"), F.col("line_text"))
    return (
        opened.withColumn("msg_value", value)
        .withColumn("line_text", invalid_text)
        .drop("payload")
    )


def restore(extracted: DataFrame) -> DataFrame:
    """Rebuild a deduplicated topic log from the archived records."""
    return first_copies(
        whole_lines(extracted),
        _sent_at().alias("msg_ts"),
        F.col("msg_key"),
        F.col("msg_value"),
    )


def _sent_at() -> Column:
    return F.timestamp_micros(F.try_multiply("timestamp_ms", F.lit(1000)))
