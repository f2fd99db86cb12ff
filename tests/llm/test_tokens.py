"""Tests that token counts and IDs match the reference tokenizers' output on unsplit text."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from marketloom.llm.token_counts import count_tokens
from marketloom.llm.tokenizing import Encoder, shared_encoder, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, TextGenerator, make_documents_df
from tests.support import assert_same_rows, collect_sorted_rows

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
# Synthetic fragments that exercise edge cases at split boundaries.
FRAGMENTS = [
    *"     \n\t\r\x1c\x85\xa0    　́▁éßΣ東🙂1.'<\0",
    "the",
    "'s",
    "<|endoftext|>",
    "</s>",
]


@cache
def whole_text_encoder(path):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def assert_matches_reference_tokenizer(encoder, path, texts):
    expected = list(map(whole_text_encoder(path), texts))
    sliced_array = pa.array(["skipped", *texts])[1:]
    token_ids, offsets = encoder.ids(sliced_array)
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected
    assert encoder.lengths(sliced_array).tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_splitting_does_not_change_tokens(name, texts):
    assert_matches_reference_tokenizer(
        shared_encoder(resolve_tokenizer_path(name), 16),
        resolve_tokenizer_path(name),
        texts,
    )


def test_full_cache_does_not_change_tokens():
    path = resolve_tokenizer_path(FILES[1])
    shared_prefix_text = " ".join("x" * length for length in [*range(40), *range(40)])
    encoder = Encoder(path, batch_bytes=200, cache_slots=50)
    assert_matches_reference_tokenizer(
        encoder, path, [TextGenerator(1).text(3000), shared_prefix_text, "\0" * 24, ""]
    )


def test_texts_are_not_split_when_tokenizer_has_no_safe_boundaries(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(FILES[1]))
    path = str(tmp_path / "stripping.json")
    tokenizer.normalizer = normalizers.Strip()
    tokenizer.save(path)
    assert_matches_reference_tokenizer(Encoder(path), path, [" one two three ", ""])


@pytest.mark.parametrize("name", FILES)
def test_counts_tokens_in_edge_case_rows(spark, name):
    encode = whole_text_encoder(resolve_tokenizer_path(name))
    counts_df = count_tokens(
        make_documents_df(spark, EDGE_CASE_ROWS).coalesce(2),
        resolve_tokenizer_path(name),
        batch_bytes=10_000,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(collect_sorted_rows(counts_df), expected)


def test_empty_input_returns_no_counts(spark):
    assert (
        collect_sorted_rows(
            count_tokens(make_documents_df(spark, []), resolve_tokenizer_path(FILES[0]))
        )
        == []
    )
