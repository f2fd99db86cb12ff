"""Read corpus tables stored as ``<name>.parquet`` and define the classifiers' labels and train/test splits."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class ClassificationTask:
    """A task that predicts one column of the ``labels`` table.

    Documents are hashed by ID into ``folds`` folds, and one fold is held out for testing.
    """

    label: str
    folds: int
    held_out_fold: int
    threshold: float = 0.3

    def is_held_out(self) -> Column:
        """Return whether a row is held out from training. False for rows with a null ID, which have no label."""
        fold = F.crc32(F.col("doc_id").cast("string")) % self.folds
        return fold.eqNullSafe(self.held_out_fold)

    def training_labels(self, spark: SparkSession, corpus_dir: str) -> DataFrame:
        labels = read_table(spark, corpus_dir, "labels").filter(~self.is_held_out())
        return labels.select("doc_id", F.col(self.label).alias("label"))

    def predictions(self, documents: DataFrame, score: Column) -> DataFrame:
        """Return each document's ``score``, ``held_out`` flag and ``predicted`` label."""
        scored = documents.select(
            "doc_id", self.is_held_out().alias("held_out"), score.alias("score")
        )
        return scored.withColumn(
            "predicted", (F.col("score") >= self.threshold).cast("int")
        )


TOXICITY_TASK = ClassificationTask("toxic", folds=4, held_out_fold=2)
QUALITY_TASK = ClassificationTask("quality", folds=5, held_out_fold=0)
