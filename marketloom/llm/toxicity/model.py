"""Training and scoring for the weakly supervised toxicity classifier."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.scalars import ColumnOrName
from marketloom.llm.arrays import Sparse
from marketloom.llm.batches import Columns, map_texts, apply_text_udf, select_texts
from marketloom.llm.toxicity.label_model import LabelModel
from marketloom.llm.toxicity.terms import (
    TermIndex,
    find_discriminative_terms,
    downweight_near_duplicates,
)
from marketloom.llm.toxicity.voters import (
    DEFAULT_LABELERS,
    Labeler,
    apply_labelers,
    build_learned_labelers,
)
from marketloom.llm.training import (
    FEATURE_LIST_SCHEMA,
    Logistic,
    to_feature_lists,
    bounded_sample,
    clean_labels,
    from_feature_lists,
)
from marketloom.operators.joins import union_all
from marketloom.workspace import Scratch

# Bounds the number of distinct vote patterns, which are counted on the executors.
MAX_LABELERS = 20
# Lexicons need high-precision terms. The classifier can also use weaker ones because it learns their weights.
LEXICON_PRECISION, CLASSIFIER_PRECISION = 0.5, 0.4
L2_PENALTY = 0.3


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts presence, density and maximum burst features per term, followed by the hand-written labelers' votes."""

    vocabulary: Sequence[str]
    voters: Sequence[Labeler]

    def __len__(self) -> int:
        return 3 * len(self.vocabulary) + len(self.voters)

    def of(self, texts: pa.Array) -> Sparse:
        term_index = TermIndex(texts)
        vocab_size = len(self.vocabulary)
        positions, term_ids = term_index.matches(self.vocabulary)
        pair_keys, pair_ids = np.unique(
            term_index.owners[positions] << 32 | term_ids, return_inverse=True
        )
        rows, columns = np.divmod(pair_keys, 1 << 32)
        density = np.log1p(100 * np.bincount(pair_ids) / term_index.text_sizes[rows])
        burst = np.log(term_index.bursts(positions, pair_ids, len(pair_keys)))
        vote_rows, labeler_ids = np.nonzero(
            apply_labelers(self.voters, texts, term_index)
        )
        return Sparse(
            np.concatenate([rows, rows, rows, vote_rows]),
            np.concatenate(
                [
                    columns,
                    vocab_size + columns,
                    2 * vocab_size + columns,
                    3 * vocab_size + labeler_ids,
                ]
            ),
            np.concatenate(
                [np.ones(len(rows)), density, burst, np.ones(len(labeler_ids))]
            ),
            (len(texts), len(self)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier, with the labelers and label model used to train it."""

    voters: Sequence[Labeler]
    label_model: LabelModel
    features: FeatureExtractor
    classifier: Logistic

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame | None = None,
        labelers: Sequence[Labeler] = DEFAULT_LABELERS,
        max_examples: int = 20_000,
    ) -> "ToxicityModel":
        """Train on a corpus and optional ``labels``, which map a ``doc_id`` to a ``label`` of 0 or 1.

        1. Extract a lexicon of all discriminative terms from at most ``max_examples`` labelled documents, and use
           it to build additional labelers.
        2. Apply the labelers to all documents and fit the label model to the vote pattern counts.
        3. Fit the classifier to the label model's posteriors on at most ``max_examples`` documents, of which up to
           half are likely to be toxic.

        Null labels and rows without an id are ignored, and training examples are deduplicated by id. Without
        labels, only the supplied labelers are used. An empty corpus gives a model that scores every text 0.5.
        """
        texts = select_texts(documents)
        if labels is None:
            labels = documents.sparkSession.createDataFrame(
                [], "doc_id long, label int"
            )
        with Scratch() as scratch:
            sampled_labels = scratch.table(
                bounded_sample(clean_labels(labels), max_examples)
            )
            labelled = _build_training_examples(
                texts,
                sampled_labels.select(
                    "doc_id", F.col("label").cast("double").alias("target")
                ),
                scratch,
            )
            all_labelers = [
                *labelers,
                *build_learned_labelers(
                    find_discriminative_terms(labelled, LEXICON_PRECISION)
                ),
            ]
            if len(all_labelers) > MAX_LABELERS:
                raise ValueError(
                    f"At most {MAX_LABELERS} voters can be modelled, the learnt ones included"
                )

            votes = scratch.table(
                texts.select("doc_id", _pack_votes(all_labelers).alias("votes"))
            )
            label_model = _fit_label_model(
                votes.join(F.broadcast(sampled_labels), "doc_id", "left"), all_labelers
            )

            posterior_udf = F.arrow_udf(
                lambda bitmasks: pa.array(
                    label_model.posteriors(_unpack_votes(bitmasks, all_labelers))
                ),
                "double",
            )
            targets = scratch.table(
                votes.select("doc_id", posterior_udf("votes").alias("target"))
            )
            strata = targets.filter("target < 0.5"), targets.filter("target >= 0.5")
            examples = _build_training_examples(
                texts,
                union_all(
                    bounded_sample(stratum, max_examples // 2) for stratum in strata
                ),
                scratch,
            )
            vocabulary = [
                term
                for term, _ in find_discriminative_terms(examples, CLASSIFIER_PRECISION)
            ]
            extractor = FeatureExtractor(vocabulary, labelers)
            return cls(
                all_labelers,
                label_model,
                extractor,
                _fit_classifier(examples, extractor, label_model.toxic_share),
            )

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that a whole text is toxic. Null is treated as empty; equal texts score equally."""
        extractor = self.features
        classifier = self.classifier
        return apply_text_udf(
            lambda texts: classifier.probabilities(extractor.of(texts)), "double", text
        )


def _build_training_examples(
    texts: DataFrame, sample: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add ``text`` and ``weight`` to a bounded sample of ``doc_id`` and ``target``, deduplicating by ``doc_id``."""
    grouped = texts.join(F.broadcast(sample), "doc_id").groupBy("doc_id")
    deduplicated = grouped.agg(F.max(F.struct("target", "text")).alias("one"))
    return scratch.table(
        downweight_near_duplicates(
            scratch.table(deduplicated.select("doc_id", "one.*"))
        )
    )


def _pack_votes(labelers: Sequence[Labeler]) -> Column:
    return apply_text_udf(
        lambda texts: apply_labelers(labelers, texts, TermIndex(texts))
        @ (1 << np.arange(len(labelers))),
        "long",
    )


def _unpack_votes(bitmasks: pa.Array, labelers: Sequence[Labeler]) -> np.ndarray:
    return (bitmasks.to_numpy()[:, None] >> np.arange(len(labelers)) & 1).astype(bool)


def _fit_label_model(votes: DataFrame, labelers: Sequence[Labeler]) -> LabelModel:
    pattern_counts = votes.groupBy(
        "votes", F.col("label").cast("double").alias("label")
    ).count()
    patterns = pattern_counts.toArrow().sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    counts = patterns["count"].to_numpy().astype(float)
    labels = patterns["label"].to_numpy()
    predicts_toxic = np.array([labeler.says_toxic for labeler in labelers], bool)
    return LabelModel.fit(
        _unpack_votes(patterns["votes"], labelers), counts, labels, predicts_toxic
    )


def _fit_classifier(
    examples: DataFrame, extractor: FeatureExtractor, toxic_prior: float
) -> Logistic:
    """Fit the classifier, then adjust its bias from the sample's class prior to that of the corpus."""

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        passthrough = {name: batch[name] for name in ("doc_id", "target", "weight")}
        return passthrough | to_feature_lists(extractor.of(batch["text"]))

    featurized = map_texts(
        examples,
        featurize_batch,
        f"doc_id long, target double, weight double, {FEATURE_LIST_SCHEMA}",
    )
    table = featurized.toArrow().sort_by("doc_id")
    targets = table["target"].to_numpy()
    weights = table["weight"].to_numpy()
    model = Logistic.fit(
        from_feature_lists(table, len(extractor)), targets, weights, L2_PENALTY
    )
    sample_odds = (weights @ targets + toxic_prior) / (
        weights @ (1 - targets) + 1 - toxic_prior
    )
    return Logistic(
        model.weights,
        model.bias + float(np.log(toxic_prior / (1 - toxic_prior) / sample_odds)),
    )
