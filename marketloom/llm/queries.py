"""Predefined queries that each apply one operator, with production settings, to a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm import embedding_dedup, packing, simhash
from marketloom.llm.corpus import QUALITY_TASK, TOXICITY_TASK, read_table
from marketloom.llm.decontamination import Decontaminator
from marketloom.llm.pii import PiiModel
from marketloom.llm.pii.base import BASE_KINDS
from marketloom.llm.quality import QualityModel
from marketloom.llm.substring_dedup import DuplicatePassageFinder
from marketloom.llm.token_counts import count_tokens
from marketloom.llm.tokenizing import resolve_tokenizer_path
from marketloom.llm.toxicity import ToxicityModel

CONTEXT_TOKENS = 2048
COUNTING_VOCABULARY = "word_bpe_49k.json"
PACKING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, using a classifier trained on weak labels."""
    documents = read_table(spark, sf_dir, "documents")
    model = ToxicityModel.fit(documents, TOXICITY_TASK.training_labels(spark, sf_dir))
    return TOXICITY_TASK.predictions(documents, model.score())


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count (cosine similarity >= 0.9) and its connected component."""
    return embedding_dedup.near_duplicates(
        read_table(spark, sf_dir, "embeddings"), threshold=0.9
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-type counts and a SHA-256 digest of the pattern-based spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    documents = read_table(spark, sf_dir, "documents")
    return documents.select(
        "doc_id", PiiModel.fit(documents).spans().alias("found")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(serialize_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("found")).alias("spans"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a quadratic discriminant on text statistics."""
    documents = read_table(spark, sf_dir, "documents")
    model = QualityModel.fit(documents, QUALITY_TASK.training_labels(spark, sf_dir))
    return QUALITY_TASK.predictions(documents, model.score())


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the training context window."""
    counts_df = count_tokens(
        read_table(spark, sf_dir, "documents"),
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group (Hamming distance <= 3)."""
    groups_df = simhash.find_near_duplicates(
        read_table(spark, sf_dir, "documents"), shingle_length=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training windows, with a checksum of its token ids."""
    return training_pieces(read_table(spark, sf_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of a passage in an earlier document."""
    return DuplicatePassageFinder().find(read_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains verbatim or paraphrased benchmark items."""
    return Decontaminator().report(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the production vocabulary and window size, returning pieces with token ids and checksums."""
    tokenizer_path = resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    return packing.pack_documents(
        documents, tokenizer_path, END_OF_DOCUMENT, CONTEXT_TOKENS
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
