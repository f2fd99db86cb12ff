"""Jobs that moderate stored records and edit the denylist."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.operators import decode, moderation
from marketloom.operators import denylist as denylists
from marketloom.operators.moderation import APPROVED, MALFORMED, REJECTED, Screen
from marketloom.reporting import Report, report
from marketloom.sources import json_arrays, topics
from marketloom.sources.denylist import open_denylist_table, load_denylist
from marketloom.sources.folders import Folder
from marketloom.sources.stores import save
from marketloom.sources.topics import Topic
from marketloom.workspace import materialize_with_metrics

GOOD, QUARANTINE = "good", "quarantine"


def get_outcome_topics(
    open_topic: Callable[[str], Topic], approved_name: str = topics.APPROVED
) -> dict[str, Topic]:
    """Map each moderation outcome to its standard topic, using ``open_topic`` to open topics by name."""
    return {
        APPROVED: open_topic(approved_name),
        REJECTED: open_topic(topics.REJECTIONS),
        MALFORMED: open_topic(topics.QUARANTINE),
    }


def moderate(
    log: DataFrame, screen: Screen, output_topics: Mapping[str, Topic], delivery_id: str
) -> Report:
    """Route each product record to the topic in ``output_topics`` for its moderation outcome."""
    routed = moderation.route_products(log, screen).persist()
    try:
        counts = {
            outcome: output_topics[outcome].append(
                moderation.filter_by_outcome(routed, outcome), delivery_id
            )
            for outcome in moderation.OUTCOMES
        }
    finally:
        routed.unpersist()
    passed = counts[APPROVED]
    filtered = counts[REJECTED]
    return report(
        "moderate",
        processed=passed + filtered,
        filtered=filtered,
        passed=passed,
        malformed=counts[MALFORMED],
    )


def backfill(
    log: DataFrame, denylist: DataFrame, outcome: str, topic: Topic, run_id: str
) -> Report:
    """Backfill the topic for one moderation outcome from stored product records."""
    records = moderation.filter_by_outcome(
        moderation.route_products(log, Screen.of(denylist)), outcome
    )
    return report(f"backfill {topic.name}", sent=topic.append(records, run_id))


def split_malformed(logs: DataFrame, path: str) -> DataFrame:
    """Write records unchanged to ``verdict=good`` or ``verdict=quarantine``; return the latter with their faults."""
    verdict = F.when(F.col("readable"), GOOD).otherwise(QUARANTINE)
    classified = decode.decode(logs, keep_malformed=True).select(
        *logs.columns, decode.fault().alias("fault"), verdict.alias("verdict")
    )
    counts = Observation()
    observed = classified.observe(
        counts, F.count("*").alias("records"), F.count("fault").alias("quarantined")
    )
    folder = Folder(logs.sparkSession, path)
    if folder.write_result(
        observed,
        logs.columns,
        lambda df, dest: df.write.partitionBy("verdict").parquet(dest),
    ):
        report("split malformed", **counts.get)
    stored = logs.sparkSession.read.schema(classified.schema).parquet(path)
    return stored.filter(F.col("verdict") == QUARANTINE).drop("verdict")


def edit_denylist(
    location: str, edits: DataFrame, start_from: str | None = None
) -> Report:
    """Apply ban and unban commands to the denylist at ``location`` and save the result there as a new version.

    ``start_from`` is the initial denylist to use if no version exists yet. Rejected commands are written to the
    ``refused`` table under ``location``. If a concurrent writer saves a version first, this fails instead of
    overwriting it.
    """
    spark = edits.sparkSession
    table = open_denylist_table(spark, location)
    if table.folder.is_file():
        raise ValueError(
            f"Versions cannot be saved in the file {location}; name a folder and start from the file"
        )
    version = table.version()
    current = (
        load_denylist(spark, start_from)
        if start_from and not version
        else load_denylist(spark, location, version)
    )
    edited, metrics = _apply_edits_with_report(current, edits)
    version = table.publish(edited, replacing=version)
    rejected_count = save(
        denylists.get_rejected_edits(edits), f"{location}/refused"
    ).count()
    return report("edit denylist", version=version, **metrics, refused=rejected_count)


def edit_denylist_file(path: str, edits: DataFrame) -> Report:
    """Apply ban and unban commands to a JSON denylist file and atomically replace it with the result.

    A missing file is treated as an empty list. A corrupt file raises an error and is left unchanged. Moderation jobs
    watching the file never see a partial write. Rejected commands are counted and skipped.
    """
    file = Folder(edits.sparkSession, path)
    if file.exists() and not file.is_file():
        raise ValueError(f"{path} is a folder, not a JSON file")
    original_fingerprint = file.fingerprint()
    edited, metrics = _apply_edits_with_report(load_denylist(file.spark, path), edits)
    if file.fingerprint() != original_fingerprint:
        raise FileExistsError(f"{path} was changed by someone else during the edit")
    json_arrays.write_elements(edited, "entry_seq", schemas.DENYLIST_ENTRY.names, path)
    return report(
        "edit denylist", **metrics, refused=denylists.get_rejected_edits(edits).count()
    )


def _apply_edits_with_report(
    current: DataFrame, edits: DataFrame
) -> tuple[DataFrame, Report]:
    edited, metrics = materialize_with_metrics(
        denylists.apply_edits(current, edits),
        entries=F.count("*"),
        added=F.count_if(F.col("origin") == denylists.EDIT),
    )
    return edited, {
        **metrics,
        "removed": current.count() - (metrics["entries"] - metrics["added"]),
    }
