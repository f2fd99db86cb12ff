"""End-to-end product pipeline: publish the catalog, moderate it and archive the approved products."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.jobs.archiving import write_archive
from marketloom.jobs.catalog import publish_catalog
from marketloom.jobs.moderation import moderate, get_outcome_topics
from marketloom.operators.moderation import APPROVED, Screen
from marketloom.reporting import report
from marketloom.sources import topics
from marketloom.sources.denylist import load_denylist
from marketloom.sources.lines import read_lines
from marketloom.sources.topics import FolderTopic

DELIVERY_ID = "cycle"


def run_full_cycle(
    spark: SparkSession, catalog_path: str, denylist_path: str, output_dir: str
) -> DataFrame:
    """Run all stages, storing the topics and archive under ``output_dir``, and return the archived lines.

    Each stage reads the previous stage's output. Rerunning with the same directory skips completed writes.
    """

    def open_topic(name: str) -> FolderTopic:
        return FolderTopic(spark, f"{output_dir}/topics", name)

    screen = Screen.of(load_denylist(spark, denylist_path))
    output_topics = get_outcome_topics(open_topic)
    publish_report = publish_catalog(
        catalog_path, open_topic(topics.PRODUCTS), DELIVERY_ID
    )
    moderation_report = moderate(
        open_topic(topics.PRODUCTS).read(), screen, output_topics, DELIVERY_ID
    )
    lines = write_archive(output_topics[APPROVED].read(), f"{output_dir}/archive")

    archived_count = read_lines(spark, f"{output_dir}/archive").count()
    rejected_count = moderation_report["filtered"]
    metrics = report(
        "full cycle", **publish_report, archived=archived_count, rejected=rejected_count
    )
    if (
        not publish_report["read"]
        == publish_report["sent"]
        == archived_count + rejected_count
    ):
        raise RuntimeError(f"The stages under {output_dir} do not add up: {metrics}")
    return lines
