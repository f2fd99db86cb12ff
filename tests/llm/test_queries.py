"""Integration tests for the built-in queries and the pipeline on the sample corpus."""

import re
import shutil
import zlib
from hashlib import sha256
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketloom.llm import queries
from marketloom.llm.pii.base import BASE_KINDS
from marketloom.llm.tokenizing import TOKEN_DTYPE, resolve_tokenizer_path
from marketloom.workspace import materialize_as_table
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df
from tests.llm.test_embedding_dedup import brute_force_dedup
from tests.llm.test_pii import plain_base_spans
from tests.llm.test_simhash import distance, plain_fingerprint
from tests.llm.test_tokens import whole_text_encoder
from tests.support import collect_sorted_rows


@pytest.fixture
def small(sample_root):
    return str(sample_root / "sf0.001")


def read_texts(data_dir, table_name="documents"):
    return dict(
        pd.read_parquet(f"{data_dir}/{table_name}.parquet")
        .iloc[:, :2]
        .itertuples(index=False)
    )


def get_word_ngrams(text, n):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(*(words[offset:] for offset in range(n))))


def find_contaminated_doc_ids(data_dir):
    benchmark_ngrams = set().union(
        *(
            get_word_ngrams(text, 12)
            for text in read_texts(data_dir, "benchmark").values()
        )
    )
    return {
        doc_id
        for doc_id, text in read_texts(data_dir).items()
        if get_word_ngrams(text, 12) & benchmark_ngrams
    }


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "least_f1"),
    [
        (queries.toxicity_scores, "toxic", 4, 2, 0.93),
        (queries.quality_scores, "quality", 5, 0, 0.99),
    ],
)
def test_classifiers_are_accurate_on_held_out_documents(
    spark, sample_root, query, label, folds, fold, least_f1
):
    scored_pdf = query(spark, str(sample_root / "sf0.1")).toPandas()
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scored_pdf.doc_id
    ]
    test_pdf = scored_pdf[scored_pdf.held_out].merge(
        pd.read_parquet(sample_root / "sf0.1" / "labels.parquet")
    )
    assert (
        2
        * (test_pdf.predicted & test_pdf[label]).sum()
        / (test_pdf.predicted + test_pdf[label]).sum()
        >= least_f1
    )


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_affect_scores(spark, small, tmp_path, query):
    baseline_pdf = query(spark, small).toPandas()
    labels_pdf = pd.read_parquet(f"{small}/labels.parquet")
    labels_pdf.loc[
        labels_pdf.doc_id.isin(baseline_pdf.doc_id[baseline_pdf.held_out]),
        ["quality", "toxic"],
    ] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    shutil.copy(f"{small}/documents.parquet", tmp_path)
    assert query(spark, str(tmp_path)).toPandas().score.tolist() == pytest.approx(
        baseline_pdf.score.tolist()
    )


def test_pii_counts_and_digests_match_reference(spark, small):
    expected = []
    for doc_id, text in read_texts(small).items():
        spans = sorted(plain_base_spans(text), key=lambda span: span[1])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *map(serialized_spans.count, BASE_KINDS),
                sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert collect_sorted_rows(
        queries.personal_data(spark, small).drop("spans")
    ) == sorted(expected)


def test_token_counts_and_packed_checksums(spark, small):
    texts = read_texts(small)
    encode_for_counting, encode_for_packing = (
        whole_text_encoder(resolve_tokenizer_path(name))
        for name in (queries.COUNTING_VOCABULARY, queries.PACKING_VOCABULARY)
    )
    counts = {doc_id: len(encode_for_counting(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert collect_sorted_rows(queries.token_counts(spark, small)) == sorted(expected)

    token_ids = {
        doc_id: np.array([*encode_for_packing(text), 1], TOKEN_DTYPE)
        for doc_id, text in texts.items()
    }
    pieces = collect_sorted_rows(
        queries.packed_pieces(spark, small), "doc_id", "start", "length", "ids_crc32"
    )
    assert all(
        zlib.crc32(token_ids[doc_id][start : start + length]) == crc
        for doc_id, start, length, crc in pieces
    )
    assert sum(piece[2] for piece in pieces) == sum(map(len, token_ids.values()))


def test_embedding_duplicates_match_brute_force(spark, small):
    vectors = np.stack(
        pd.read_parquet(f"{small}/embeddings.parquet").sort_values("vec_id").embedding
    )
    assert collect_sorted_rows(
        queries.embedding_duplicates(spark, small)
    ) == brute_force_dedup(vectors)


def test_fingerprints_are_hexadecimal(spark, small):
    expected = [
        (doc_id, f"{plain_fingerprint(text) % 2**64:016x}")
        for doc_id, text in read_texts(small).items()
    ]
    assert collect_sorted_rows(
        queries.simhash_duplicates(spark, small), "doc_id", "fingerprint"
    ) == sorted(expected)


def test_repeated_passages_include_all_documents_repeating_a_50_gram(spark, small):
    seen_ngrams, expected_ids = set(), set()
    for doc_id, text in sorted(read_texts(small).items()):
        if not seen_ngrams.isdisjoint(doc_ngrams := get_word_ngrams(text, 50)):
            expected_ids.add((doc_id,))
        seen_ngrams |= doc_ngrams
    assert expected_ids and expected_ids <= set(
        collect_sorted_rows(queries.repeated_passages(spark, small), "doc_id")
    )


def test_contamination_flags_only_documents_with_benchmark_text(spark, small):
    flagged_ids = collect_sorted_rows(
        queries.benchmark_contamination(spark, small).where("contaminated"), "doc_id"
    )
    assert flagged_ids and flagged_ids == sorted(zip(find_contaminated_doc_ids(small)))


def test_packed_output_reflects_every_pipeline_stage(spark, small):
    pieces_pdf = corpus_pipeline.run(spark, small).toPandas().sort_values("start")
    texts = read_texts(small)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_VOCABULARY))
    token_bytes_by_doc = pieces_pdf.groupby("doc_id").ids.agg(b"".join)
    output_texts = {
        doc_id: tokenizer.decode(np.frombuffer(token_bytes, TOKEN_DTYPE)[:-1])
        for doc_id, token_bytes in token_bytes_by_doc.items()
    }

    high_quality_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            queries.quality_scores(spark, small).where("predicted = 1"), "doc_id"
        )
    }
    fingerprints = {
        doc_id: plain_fingerprint(texts[doc_id]) for doc_id in sorted(high_quality_ids)
    }
    duplicate_ids = {
        later_id
        for earlier_id, later_id in combinations(fingerprints, 2)
        if distance(fingerprints[earlier_id], fingerprints[later_id]) <= 3
    }
    assert (
        duplicate_ids
        and high_quality_ids < texts.keys()
        and output_texts.keys()
        == high_quality_ids - duplicate_ids - find_contaminated_doc_ids(small)
    )
    redacted_ids = {
        doc_id for doc_id, text in output_texts.items() if text != texts[doc_id]
    }
    assert redacted_ids and all(
        re.search("<[A-Z]+>", output_texts[doc_id]) for doc_id in redacted_ids
    )
    assert not any(map(plain_base_spans, output_texts.values()))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_and_empty_input(spark, small, rows, name, stage):
    null_col = F.lit(None).cast("string")
    documents_df = make_documents_df(spark, rows).withColumns(
        {"lang": null_col, "source": null_col, "n_chars": null_col.cast("long")}
    )
    result_df = materialize_as_table(stage(spark, documents_df.coalesce(2), small))
    assert name == "packing" or result_df.dtypes == documents_df.dtypes
    assert set(collect_sorted_rows(result_df, "doc_id")) <= set(
        collect_sorted_rows(documents_df, "doc_id")
    ) and result_df.isEmpty() == (not rows)
