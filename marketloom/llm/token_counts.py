"""Per-document token counts."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.scalars import ColumnOrName
from marketloom.llm.batches import prepare_workers, slice_texts_by_bytes, sanitize_text
from marketloom.llm.tokenizing import BATCH_BYTES, shared_encoder


def token_count(
    tokenizer_path: str, text: ColumnOrName = "text", batch_bytes: int = BATCH_BYTES
) -> Column:
    """Count the tokens in the full text. Python workers return only the counts, not the token ids."""

    def compute_lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared_encoder(tokenizer_path, batch_bytes)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    pa.array(encoder.lengths(texts[chunk]))
                    for chunk in slice_texts_by_bytes(texts, batch_bytes)
                ]
            )

    prepare_workers(SparkSession.active())
    return F.arrow_udf(compute_lengths, "long")(sanitize_text(text))


def count_tokens(
    documents: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, in a single scan with no shuffle.

    Null and empty texts have zero bytes and tokens. Texts longer than ``batch_bytes`` are encoded in multiple batches.
    Duplicate rows and rows with a null id are counted normally. Empty input returns no rows.
    """
    return documents.select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        token_count(tokenizer_path, batch_bytes=batch_bytes).alias("n_tokens"),
    )
