"""Formatting conversations for training by prefix-target expansion, with built-in functions only.

Every assistant turn becomes an example of its own. It holds all earlier turns as context, and only that reply lies
under the loss mask.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.scalars import ColumnOrName
from marketloom.llm.batches import sanitize_text

ASSISTANT = "assistant"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``begin``, its role, ``separator``, its text and ``end``.

    Where a role or text holds one of these or a ``reserved`` control string, a backslash is put after the string's
    first character, or one more if there are some already. All other text stays as it is.
    """

    begin: str = "<s>"
    separator: str = "<|says|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        openers = {control[:1] for control in self._controls}
        if any(
            len(control) < 2 or "\\" in control or openers & set(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "A control string needs an opening character that is used nowhere else, and no backslash"
            )

    def turn(self, role: Column, text: Column) -> Column:
        return F.concat(
            F.lit(self.begin),
            self.escape(role),
            F.lit(self.separator),
            self.escape(text),
            F.lit(self.end),
        )

    def escape(self, text: ColumnOrName) -> Column:
        return F.regexp_replace(text, self._opener_pattern, r"$1\\")

    def unescape(self, text: ColumnOrName) -> Column:
        return F.regexp_replace(text, self._opener_pattern + r"\\", "$1")

    def parse(self, example: ColumnOrName) -> Column:
        """The turns of a formatted example, as an array of ``role`` and ``text``."""

        def fields(turn: Column) -> Column:
            role = F.substr(
                F.substring_index(turn, self.separator, 1), F.lit(len(self.begin) + 1)
            )
            text = F.substring_index(turn, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(example, re.escape(self.end)), ""), fields
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.begin, self.separator, self.end, *self.reserved

    @property
    def _opener_pattern(self) -> str:
        """Captures the first character of a control string, escaped or not."""
        openers = (
            rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
            for control in self._controls
        )
        return f"({'|'.join(openers)})"


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = True,
    share_bytes: int = 4 << 20,
) -> DataFrame:
    """The examples of the conversations in rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    An example has its ``conv_id``, its number of turns ``n_turns``, its ``text``, the loss mask as code points from
    ``loss_start`` up to ``loss_end``, and whether it ``is_last``. With ``keep_unanswered``, a conversation that does
    not end in a reply gets a last example with an empty mask, so that no turn is lost.

    A null role or text is empty. Turns are ordered by number with null last, and ties by role and text. Repeated rows
    are separate turns, rows without an id form one conversation, and an empty table gives no examples.

    A conversation must fit in one row, since its last example is all of it. Its examples, whose size is quadratic in
    its length, are written by as many tasks as keep each one's share near ``share_bytes``.
    """
    role = sanitize_text("role")
    text = sanitize_text("text")
    entry = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    gathered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(entry)).alias("turns")
    )

    def rendered(turn: Column) -> Column:
        trained = F.when(
            turn["role"] == ASSISTANT, F.length(template.escape(turn["text"]))
        )
        return F.struct(
            template.turn(turn["role"], turn["text"]).alias("text"),
            trained.alias("trained"),
        )

    count = F.size("turns")
    markup = len(template.begin + ASSISTANT + template.separator + template.end)
    size = F.aggregate(
        "turns.text",
        count.cast("long") * markup,
        lambda total, text: total + F.octet_length(text),
    )
    sized = gathered.withColumn(
        "shares",
        F.least(count, F.floor(size * count / 2 / share_bytes) + 1).cast("int"),
    )
    shares = sized.withColumn("share", F.explode(F.sequence(F.lit(1), "shares")))
    dealt = shares.filter("shares = 1").unionByName(
        shares.filter("shares > 1").repartition("conv_id", "share")
    )
    prefixes = dealt.withColumn("turns", F.transform("turns", rendered)).withColumn(
        "n_turns", F.explode(F.sequence("share", count, "shares"))
    )
    trained = F.element_at("turns", F.col("n_turns"))["trained"]
    is_last = F.col("n_turns") == count
    examples = prefixes.filter(
        trained.isNotNull() | (is_last & F.lit(keep_unanswered))
    ).select(
        "conv_id",
        "n_turns",
        F.array_join(F.slice("turns.text", 1, "n_turns"), "").alias("text"),
        F.coalesce(trained, F.lit(0)).alias("trained"),
        is_last.alias("is_last"),
    )
    loss_end = F.length("text") - len(template.end)
    mask = [
        (loss_end - F.col("trained")).alias("loss_start"),
        loss_end.alias("loss_end"),
    ]
    return examples.select("conv_id", "n_turns", "text", *mask, "is_last")


def compute_conversation_digests(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Digests of each conversation, read back from its examples alone, to prove that formatting lost nothing.

    ``turns_sha256`` covers the role and text of each turn, each followed by a line break. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the masks, in order. ``formatted_chars`` adds up all examples.
    """
    masked = F.substr(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    read = examples.select(
        "conv_id",
        F.when(F.col("is_last"), template.parse("text")).alias("turns"),
        F.struct("n_turns", template.unescape(masked).alias("text")).alias("target"),
        F.length("text").alias("characters"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    totals = read.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("target"))["text"], "").alias(
            "trained"
        ),
        F.sum("characters").alias("formatted_chars"),
    )
    loss = [
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
    ]
    return totals.select("conv_id", "n_turns", "turns_sha256", *loss, "formatted_chars")
