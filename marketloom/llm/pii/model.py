"""Aggregating the labelers' votes, and the span classifier that learns from the result."""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from marketloom.functions.scalars import ColumnOrName
from marketloom.llm.arrays import Sparse, sigmoid
from marketloom.llm.batches import Columns, map_texts, apply_text_udf, select_texts
from marketloom.llm.pii.base import BASE_KINDS, Span
from marketloom.llm.pii.labelers import (
    ENTITY_SPECS,
    LABELERS,
    Candidate,
    find_candidates,
)
from marketloom.llm.training import Logistic, bounded_sample
from marketloom.workspace import Scratch

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
FEATURE_BUCKETS = 1 << 14
L2_PENALTY = 1.0
EM_ITERATIONS = 200
# A labeler is taken to be right this often, with the weight of so many votes, until the corpus says otherwise.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 20
RELIABILITY_RANGE = (0.5, 0.97)


@dataclass(frozen=True)
class PiiModel:
    """The estimated ``reliabilities`` of the labelers, by name, and the classifier of candidate spans."""

    reliabilities: dict[str, float]
    classifier: Logistic
    threshold: float

    @classmethod
    def fit(
        cls, documents: DataFrame, max_examples: int = 100_000, threshold: float = 0.6
    ) -> "PiiModel":
        """Learn from a corpus without any labels.

        The labelers vote on the candidates of all documents, and their reliabilities are estimated from the counts of
        the patterns of votes. The classifier then learns the resulting probabilities, from the shape and context of
        at most ``max_examples`` distinct candidates. A corpus without candidates gives a model that adds no spans.
        """

        def describe(batch: pa.RecordBatch) -> Columns:
            found = list(chain.from_iterable(find_candidates(batch["text"])))
            return {
                "votes": list(map(_votes, found)),
                "traits": list(map(_traits, found)),
            }

        with Scratch() as scratch:
            texts = select_texts(documents).select("text")
            voted = scratch.table(
                map_texts(texts, describe, "votes array<tinyint>, traits array<int>")
            )
            patterns = sorted(voted.groupBy("votes").count().collect())
            examples = (
                bounded_sample(voted.distinct(), max_examples).toArrow().to_pydict()
            )
        counts = np.array([count for _, count in patterns], float)
        reliabilities = estimate_reliabilities(
            _to_vote_matrix([votes for votes, _ in patterns]), counts
        )
        evidence = _log_odds(_to_vote_matrix(examples["votes"]), reliabilities)
        features = _build_feature_matrix(examples["traits"], evidence)
        # Most candidates of a corpus may be true ones, so a free bias would accept kinds that it has never seen.
        classifier = Logistic.fit(
            features,
            sigmoid(evidence),
            np.ones(len(evidence)),
            L2_PENALTY,
            bias_penalty=1e6,
        )
        return cls(
            dict(
                zip((labeler.__name__ for labeler in LABELERS), reliabilities.tolist())
            ),
            classifier,
            threshold,
        )

    def spans(self, text: ColumnOrName = "text") -> Column:
        """The personal data in a whole text, as an array of ``kind``, ``start`` and ``end`` in code points.

        Every base span is there, and each other candidate whose probability reaches the threshold, unless it overlaps
        a likelier one. Spans are ordered by start and then by kind. A null or empty text has none.
        """
        arrow_type = to_arrow_type(DataType.fromDDL(SPANS_TYPE))
        return apply_text_udf(
            lambda texts: pa.array(list(self._find(texts)), arrow_type),
            SPANS_TYPE,
            text,
        )

    def redact(self, documents: DataFrame) -> DataFrame:
        """The documents with each span of ``text`` replaced by a tag such as ``<EMAIL>``.

        Spans that overlap share the first one's tag. A null text stays null. Repeated rows and all other columns stay
        as they are, and an empty table gives an empty result.
        """

        def redacted(texts: pa.Array) -> pa.Array:
            pairs = zip(texts, self._find(texts))
            return pa.array(
                [
                    _mask_spans(text.as_py(), spans) if spans else None
                    for text, spans in pairs
                ],
                pa.string(),
            )

        return documents.withColumn(
            "text", F.coalesce(apply_text_udf(redacted, "string"), "text")
        )

    def _find(self, texts: pa.Array) -> Iterator[list[Span]]:
        by_text = list(find_candidates(texts))
        found = list(chain.from_iterable(by_text))
        evidence = _log_odds(
            _to_vote_matrix(list(map(_votes, found))),
            np.array(list(self.reliabilities.values())),
        )
        probabilities = iter(
            self.classifier.probabilities(
                _build_feature_matrix(list(map(_traits, found)), evidence)
            )
        )
        for own in by_text:
            yield self._accepted(
                [candidate.span for candidate in own],
                list(islice(probabilities, len(own))),
            )

    def _accepted(self, spans: list[Span], probabilities: list[float]) -> list[Span]:
        accepted, taken = [], set()
        for probability, span in sorted(zip(probabilities, spans), reverse=True):
            if span.kind in BASE_KINDS:
                accepted.append(span)
            elif probability >= self.threshold and taken.isdisjoint(
                range(span.start, span.end)
            ):
                accepted.append(span)
                taken.update(range(span.start, span.end))
        return sorted(
            accepted, key=lambda span: (span.start, list(ENTITY_SPECS).index(span.kind))
        )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each labeler is right when it votes, by expectation-maximisation (Dawid and Skene, 1979).

    ``votes`` has a row of 1, 0 and -1 for each distinct pattern, and ``counts`` says how often each was seen.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(EM_ITERATIONS):
        true = sigmoid(_log_odds(votes, reliabilities))
        right = (counts * true) @ (votes > 0) + (counts * (1 - true)) @ (votes < 0)
        smoothed = (right + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        reliabilities = smoothed.clip(*RELIABILITY_RANGE)
    return reliabilities


def _votes(candidate: Candidate) -> list[int]:
    return [labeler(candidate) for labeler in LABELERS]


def _to_vote_matrix(votes: Sequence[Sequence[int]]) -> np.ndarray:
    return np.array(votes, float).reshape(-1, len(LABELERS))


def _log_odds(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return votes @ np.log(reliabilities / (1 - reliabilities))


def _traits(candidate: Candidate) -> list[int]:
    """The hashed shape, length and neighbouring words of a candidate, each specific to its kind."""
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d+", "9", candidate.value))
    before, after = (
        re.findall(r"\w+|\S", side.lower())
        for side in (candidate.before, candidate.after)
    )
    traits = ["", f"shape {shape}", f"length {len(candidate.value)}"]
    traits += [f"before {word}" for word in before[-3:]] + [
        f"after {word}" for word in after[:1]
    ]
    return [
        zlib.crc32(f"{candidate.span.kind} {trait}".encode()) % FEATURE_BUCKETS
        for trait in traits
    ]


def _build_feature_matrix(
    traits: Sequence[Sequence[int]], evidence: np.ndarray
) -> Sparse:
    """A row for each candidate: its traits, and in the last column the log odds that its votes add up to."""
    rows = np.arange(len(traits))
    columns = np.fromiter(chain.from_iterable(traits), np.int64)
    return Sparse(
        np.concatenate(
            [np.repeat(rows, np.fromiter(map(len, traits), np.int64)), rows]
        ),
        np.concatenate([columns, np.full(len(rows), FEATURE_BUCKETS)]),
        np.concatenate([np.ones(len(columns)), evidence]),
        (len(rows), FEATURE_BUCKETS + 1),
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
