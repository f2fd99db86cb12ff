"""Tests for PII detection and redaction. All names, numbers, addresses and keys are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm.pii import PiiModel
from marketloom.llm.pii.base import find_base_spans
from marketloom.llm.pii.model import estimate_reliabilities
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
)
from tests.support import assert_same_rows, collect_sorted_rows

FRAGMENTS = [
    *"a_@.-+( )90٣🙂",
    "b@c.d",
    "1.2.",
    "255",
    "256",
    "4111 1111 1111 1111",
    "+1 (555) 010-",
]
PII_CASES = {
    "write to jo.doe [at] mail [dot] org today": (
        "mailbox",
        "jo.doe [at] mail [dot] org",
    ),
    "call me on (415) 555-0134 tonight": ("telephone", "(415) 555-0134"),
    "paid by card 4539.1488.0343.6467 today": ("account", "4539.1488.0343.6467"),
    "their SSN is 219-09-9999": ("ssn", "219-09-9999"),
    "transfer to DE89 3704 0044 0532 0130 00 now": (
        "iban",
        "DE89 3704 0044 0532 0130 00",
    ),
    "born on 03.11.1984 by the sea": ("birthdate", "03.11.1984"),
    'api_key = "q7Lm2Zx9Tb4Rc8Vn1Kd6Hs3W"': ("secret", "q7Lm2Zx9Tb4Rc8Vn1Kd6Hs3W"),
    "deliver to 42 Quiet Maple Street please": ("address", "42 Quiet Maple Street"),
    "yesterday Maria Schneider came by": ("person", "Maria Schneider"),
    "ask Dr. Zolvenka about it": ("person", "Zolvenka"),
}
NON_PII_TEXTS = [
    "released on 2021-03-04 at last",
    "commit 9f8e7d6c5b4a39281706f5e4d3c2b1a098765432 fixed it",
    "order number 4539 1488 0343 6468 has shipped",
    "the totals were 120 340 560 in all",
    "the David Hilbert Institute opened",
    "we met at noon.then a dot appeared",
]


def plain_base_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        weighted_digits = (
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            12 <= len(extract_digits(value)) <= 19
            and sum(number - 9 * (number > 9) for number in weighted_digits) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert list(find_base_spans(text)) == plain_base_spans(text)


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([1, -1], (20_000, 1))
    votes = np.where(
        rng.random((20_000, 4)) < true_reliabilities, true_labels, -true_labels
    ) * (rng.random((20_000, 4)) < 0.7)
    estimated = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(true_reliabilities, abs=0.03)


@pytest.mark.parametrize(
    "seen", [True, False], ids=["trained_on_these", "trained_on_emails_alone"]
)
def test_detects_additional_pii_without_false_positives(spark, seen):
    generator = TextGenerator(2)
    texts = [*PII_CASES, *NON_PII_TEXTS]
    corpus = [
        f"{generator.text(9)} {generator.text(1)}@mail.example.com {generator.text(9)}"
        for _ in range(200)
    ] + texts * seen
    model = PiiModel.fit(make_documents_df(spark, enumerate(corpus)))
    span_rows = (
        make_documents_df(spark, enumerate(texts))
        .select("text", model.spans())
        .collect()
    )
    pii_by_text = {
        text: [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in span_rows
    }
    assert pii_by_text == {
        text: [PII_CASES[text]] if text in PII_CASES else [] for text in texts
    }


def test_redacts_edge_case_rows_without_truncation(spark):
    expected_redactions = {
        f"{LONG_TEXT} 🙂 jo@mail.example.com": f"{LONG_TEXT} 🙂 <EMAIL>",
        "7" * 100_000 + " 10.0.0.1 4539148803436467": "7" * 100_000 + " <IP> <ACCOUNT>",
        "jo@10.0.0.1 and +1 (555) 010-7788": "<EMAIL> and <PHONE>",
    }
    documents_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *enumerate(expected_redactions, 20)]
    )
    redacted_df = PiiModel.fit(documents_df).redact(documents_df)
    assert redacted_df.columns == documents_df.columns
    assert_same_rows(
        collect_sorted_rows(redacted_df, "doc_id", "text"),
        [*EDGE_CASE_ROWS, *enumerate(expected_redactions.values(), 20)],
    )


def test_model_fit_on_empty_input_redacts_only_base_spans(spark):
    model = PiiModel.fit(make_documents_df(spark, []))
    assert collect_sorted_rows(model.redact(make_documents_df(spark, []))) == []
    redacted_df = model.redact(
        make_documents_df(spark, [(1, "Maria Schneider, 10.0.0.1")])
    )
    assert collect_sorted_rows(redacted_df, "text") == [("Maria Schneider, <IP>",)]
