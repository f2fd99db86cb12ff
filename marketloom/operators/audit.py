"""Topic health checks. Each takes records with a ``log_name`` column that identifies their source log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions import clock
from marketloom.functions.payload import PAYLOAD, Json
from marketloom.operators import decode
from marketloom.operators.ordering import Sliced, max_of

PARTITION_KEY = ["log_name", "partition_no"]


def compute_partition_health(
    logs: DataFrame, late_after_seconds: int = 30
) -> DataFrame:
    """Count missing offsets, late records and producer resends in each partition.

    A record is late if one at a lower offset is more than ``late_after_seconds`` newer, and a resend if one at a
    lower offset has the same key, timestamp and payload. Payloads are compared by hash to keep them out of the shuffle.
    """
    sliced = Sliced.of(
        logs.select(*PARTITION_KEY, "msg_offset", "msg_ts"),
        PARTITION_KEY,
        ["msg_offset"],
    )
    with_running_max = sliced.with_preceding(
        previous=max_of("msg_offset"), newest=max_of("msg_ts")
    ).result()
    partition_stats = with_running_max.groupBy(*PARTITION_KEY).agg(
        F.count("*").alias("records"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        (F.max("msg_offset") - F.min("msg_offset") - F.count("*") + 1).alias(
            "missing_offsets"
        ),
        F.count_if(F.col("msg_offset") > F.col("previous") + 1).alias("gaps"),
        F.count_if(
            clock.add_seconds("msg_ts", late_after_seconds) < F.col("newest")
        ).alias("late_records"),
    )
    distinct_records = logs.select(
        *PARTITION_KEY, "msg_key", "msg_ts", F.unhex(F.sha2("msg_value", 256))
    ).distinct()
    distinct_counts = distinct_records.groupBy(*PARTITION_KEY).agg(
        F.count("*").alias("originals")
    )
    return (
        partition_stats.join(distinct_counts, PARTITION_KEY)
        .withColumn("resends", F.col("records") - F.col("originals"))
        .drop("originals")
    )


def profile_json_fields(logs: DataFrame) -> DataFrame:
    """Profile each log's top-level fields by JSON type, with record counts and first and last seen timestamps."""
    members = F.explode(PAYLOAD.members()).alias("field_name", "value")
    return (
        decode.decode(logs)
        .select("log_name", "msg_ts", members)
        .groupBy("log_name", "field_name", Json("value").type_name().alias("json_type"))
        .agg(
            F.count("*").alias("records"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
    )
