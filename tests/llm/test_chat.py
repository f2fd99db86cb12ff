"""Tests for prefix-target expansion. All conversations are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from marketloom.llm import chat
from marketloom.llm.chat import ChatTemplate
from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_sorted_rows

CHATML = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ())
EDGE_CASE_FRAGMENTS = [
    "<s>",
    "</s>",
    "<|says|>",
    "[INST]",
    "[/INST]",
    "<|im_end|>",
    "<",
    "\\",
    "/s>",
    "s>",
    "$1",
    "\n",
    "🙂",
    "a",
]


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "conv_id long, turn long, role string, text string", rows)
    )


def compute_expected_digests(conversation):
    transcript = "".join(f"{role}\n{text}\n" for role, text in conversation)
    replies = "".join(text for role, text in conversation if role == "assistant")
    transcript_digest, replies_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, replies)
    )
    return len(conversation), transcript_digest, len(replies), replies_digest


def test_each_reply_is_an_example_with_all_earlier_turns(spark):
    conversation = [
        ("user", "hi"),
        ("assistant", "a</s>"),
        ("user", "more"),
        ("assistant", "b"),
        ("user", "bye"),
    ]
    turns_df = make_turns_df(
        spark, [(7, i, *turn) for i, turn in reversed(list(enumerate(conversation)))]
    )
    first = r"<s>user<|says|>hi</s><s>assistant<|says|>a<\/s></s>"
    second = first + "<s>user<|says|>more</s><s>assistant<|says|>b</s>"
    examples = chat.expand_conversations(turns_df).orderBy("n_turns").collect()
    assert [
        (row.text, row.text[row.loss_start : row.loss_end], row.is_last)
        for row in examples
    ] == [
        (first, r"a<\/s>", False),
        (second, "b", False),
        (second + "<s>user<|says|>bye</s>", "", True),
    ]
    assert collect_sorted_rows(
        chat.expand_conversations(turns_df, keep_unanswered=False), "text"
    ) == [(first,), (second,)]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), CHATML], ids=["standard", "other"]
)
def test_special_tokens_in_roles_and_texts_round_trip(spark, template):
    rng = Random(1)

    def make_edge_case_text():
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(8)))

    conversations = [
        [
            (rng.choice(["assistant", make_edge_case_text()]), make_edge_case_text())
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    examples_df = chat.expand_conversations(make_turns_df(spark, rows), template)
    for num_turns, text in collect_sorted_rows(examples_df, "n_turns", "text"):
        assert text.count(template.begin) == text.count(template.end) == num_turns
        assert not any(token in text for token in template.reserved)
    digests_df = chat.compute_conversation_digests(examples_df, template).drop(
        "formatted_chars"
    )
    assert collect_sorted_rows(digests_df) == [
        (conv_id, *compute_expected_digests(turns))
        for conv_id, turns in enumerate(conversations)
    ]


def test_edge_case_rows_are_ordered_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [
        (1, 2, "assistant", LONG_TEXT),
        (1, 2, "assistant", LONG_TEXT),
        (None, 0, "assistant", None),
    ]
    expected_turns = [
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        *[("assistant", LONG_TEXT)] * 2,
        ("user", "last"),
    ]
    digests_df = chat.compute_conversation_digests(
        chat.expand_conversations(make_turns_df(spark, rows))
    ).drop("formatted_chars")
    assert_same_rows(
        collect_sorted_rows(digests_df),
        [
            (1, *compute_expected_digests(expected_turns)),
            (None, *compute_expected_digests([("assistant", "")])),
        ],
    )


def test_long_conversation_is_expanded_across_partitions(spark, as_if_large):
    rows = [(1, i, ("user", "assistant")[i % 2], "word " * 20) for i in range(200)]
    examples_df = chat.expand_conversations(
        make_turns_df(spark, rows), share_bytes=100_000
    ).withColumn("task", F.spark_partition_id())
    assert collect_sorted_rows(examples_df, "n_turns") == list(zip(range(2, 201, 2)))
    assert len(set(collect_sorted_rows(examples_df, "task"))) > 3


def test_empty_input_returns_no_examples(spark):
    assert (
        collect_sorted_rows(
            chat.compute_conversation_digests(
                chat.expand_conversations(make_turns_df(spark, []))
            )
        )
        == []
    )


def test_rejects_special_tokens_that_could_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(begin="<<s>")
