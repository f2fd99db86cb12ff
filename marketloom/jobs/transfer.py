"""Job that loads stored records into a topic, for example to migrate from folders to a broker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.scalars import zero_if_null
from marketloom.operators.joins import union_all
from marketloom.sources.topics import Topic


def load_and_verify(records: DataFrame, topic: Topic, run_id: str) -> DataFrame:
    """Publish records to a topic, read it back and return reconciliation counts, matching on key and payload."""
    topic.append(records, run_id)
    content_hash = F.xxhash64(F.col("msg_key").isNull(), "msg_key", "msg_value").alias(
        "content"
    )
    tagged = [
        records.select(content_hash, F.lit(1).alias("sent")),
        topic.read().select(content_hash, F.lit(1).alias("held")),
    ]
    counts = (
        union_all(tagged)
        .groupBy("content")
        .agg(F.count("sent").alias("sent"), F.count("held").alias("held"))
    )
    return counts.agg(
        F.lit(topic.name).alias("topic"),
        zero_if_null(F.sum("sent")).alias("records_sent"),
        zero_if_null(F.sum("held")).alias("records_held"),
        zero_if_null(F.sum(F.greatest(F.col("sent") - F.col("held"), F.lit(0)))).alias(
            "records_missing"
        ),
    )
