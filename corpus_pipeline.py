"""Pipeline that turns a raw corpus into packed training windows.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the ``labels`` and
``benchmark`` tables. Every stage but the last returns the retained documents with their input columns. See the
operators' docstrings for null and duplicate handling; every stage returns an empty table for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm import packing, simhash
from marketloom.llm.corpus import QUALITY_TASK, read_table
from marketloom.llm.decontamination import Decontaminator
from marketloom.llm.pii import PiiModel
from marketloom.llm.quality import QualityModel
from marketloom.llm.queries import CONTEXT_TOKENS, training_pieces
from marketloom.session import build_session
from marketloom.workspace import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null text is scored as an empty string."""
    model = QualityModel.fit(docs, QUALITY_TASK.training_labels(spark, sf_dir))
    return docs.filter(model.score() >= QUALITY_TASK.threshold)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash group. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(docs, shingle_length=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return Decontaminator().drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return (
        PiiModel.fit(docs)
        .redact(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per window segment. Null text yields only the end token."""
    return training_pieces(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output stays in shared storage until the next one is written."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dirs = [Scratch() for _ in STAGES]
    for (_, stage), previous_scratch, current_scratch in zip(
        STAGES, [Scratch(), *scratch_dirs], scratch_dirs
    ):
        with previous_scratch:
            docs = current_scratch.table(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Convert a corpus directory into a Parquet table of padded training windows."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the windows")
    parser.add_argument(
        "--pad-id",
        type=int,
        default=0,
        help="token that fills a window up (default: %(default)s)",
    )
    args = parser.parse_args(argv)
    segments_df = run(spark or build_session("corpus-pipeline"), args.corpus)
    packing.assemble_sequences(segments_df, args.pad_id, CONTEXT_TOKENS).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
