"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed text statistics. Its covariance is shrunk towards the pooled
covariance and the identity, with shrinkage parameters selected by cross-validation. Scores are based on the difference
between the two log densities, using Mahalanobis distances with precomputed Cholesky factors.
"""

from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.scalars import ColumnOrName
from marketloom.llm.arrays import sigmoid
from marketloom.llm.batches import apply_text_udf, select_texts
from marketloom.llm.training import bounded_sample, clean_labels
from marketloom.llm.words import TokenizedTexts, categories

CHARACTER_CLASSES = (
    "symbol",
    "letter",
    "capital",
    "digit",
    "space",
    "line_break",
    "punctuation",
    "exclamation",
)
STATISTICS = (
    "words",
    "word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_phrases",
    "capital",
    "digit",
    "line_break",
    "punctuation",
    "exclamation",
    "symbol",
)
# Pseudo-counts added to the ratio denominators, so that very short texts do not produce extreme values.
PRIOR_WORDS, PRIOR_CHARACTERS = 8, 48
POOLINGS = (0.0, 0.03, 0.1, 0.3, 0.6)
RIDGES = (0.001, 0.01, 0.03, 0.1, 0.3)
NUM_FOLDS = 4


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of STATISTICS per text. Sizes use a log transform and ratios an arcsine square root transform."""
    words = TokenizedTexts(texts)
    num_texts = len(texts)
    char_counts = np.diff(words.text_bounds)
    word_lengths = words.ends - words.starts
    bin_indices = np.repeat(np.arange(num_texts) * len(CHARACTER_CLASSES), char_counts)
    bin_indices += _build_char_class_table().take(words.points, mode="clip")
    char_class_counts = np.bincount(
        bin_indices, minlength=num_texts * len(CHARACTER_CLASSES)
    ).reshape(num_texts, -1)

    def sum_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, num_texts)

    word_text_indices, word_counts = _count_hashes_per_text(words.owners, words.hashes)
    max_word_repeats = np.zeros(num_texts)
    np.maximum.at(max_word_repeats, word_text_indices, word_counts - 1.0)
    shingle_starts, shingle_hashes = words.shingles(3)
    shingle_text_indices, shingle_counts = _count_hashes_per_text(
        words.owners[shingle_starts], shingle_hashes
    )
    is_adjacent_duplicate = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    word_stats = {
        "short_words": sum_per_text(words.owners[word_lengths <= 3]) + PRIOR_WORDS / 3,
        "distinct_words": sum_per_text(word_text_indices) + PRIOR_WORDS * 0.8,
        "commonest_word": max_word_repeats,
        "doubled_words": sum_per_text(words.owners[1:][is_adjacent_duplicate]),
        "repeated_phrases": sum_per_text(shingle_text_indices, shingle_counts - 1),
    }
    ratios = {
        name: value / (words.counts + PRIOR_WORDS) for name, value in word_stats.items()
    }
    ratios |= dict(
        zip(CHARACTER_CLASSES, char_class_counts.T / (char_counts + PRIOR_CHARACTERS))
    )
    features = {name: np.arcsin(np.sqrt(ratio)) for name, ratio in ratios.items()}
    features["words"] = np.log(words.counts + PRIOR_WORDS)
    features["word_length"] = (
        np.log(sum_per_text(words.owners, word_lengths) + PRIOR_CHARACTERS)
        - features["words"]
    )
    return np.column_stack([features[name] for name in STATISTICS])


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian.

    ``whitening`` is the inverse Cholesky factor of the covariance, and ``offset`` is the log prior minus half the log
    determinant of the covariance.
    """

    mean: np.ndarray
    whitening: np.ndarray
    offset: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            float(np.log(prior) - np.log(np.diag(cholesky_factor)).sum()),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        whitened = np.einsum("ij,nj->ni", self.whitening, features - self.mean)
        return self.offset - (whitened**2).sum(1) / 2


@dataclass(frozen=True)
class QualityModel:
    """Quadratic discriminant classifier for low-quality (label 0) and high-quality (label 1) documents."""

    poor: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_labelled: int = 100_000
    ) -> "QualityModel":
        """Fit the model on at most ``max_labelled`` documents that have a ``label`` of 0 or 1 in ``labels``.

        Null labels and labels with no matching document are ignored, and rows are deduplicated. If either class has
        no examples, every score equals the smoothed positive rate, which is 0.5 when there are no labels.
        """
        sampled_labels_df = F.broadcast(
            bounded_sample(clean_labels(labels), max_labelled)
        )
        feature_bytes = apply_text_udf(
            lambda texts: [row.tobytes() for row in compute_document_statistics(texts)],
            "binary",
        )
        features_df = (
            select_texts(documents)
            .join(sampled_labels_df, "doc_id")
            .select("doc_id", "label", feature_bytes.alias("row"))
        )
        examples = (
            features_df.groupBy("doc_id", "label")
            .agg(F.min("row").alias("row"))
            .toArrow()
            .sort_by("doc_id")
        )
        features = np.frombuffer(b"".join(examples["row"].to_pylist())).reshape(
            -1, len(STATISTICS)
        )
        is_positive = examples["label"].to_numpy() == 1
        pooling, ridge = min(
            product(POOLINGS, RIDGES),
            key=lambda params: _cross_validation_error(features, is_positive, *params),
        )
        return cls.of(features, is_positive, pooling, ridge)

    @classmethod
    def of(
        cls, features: np.ndarray, is_positive: np.ndarray, pooling: float, ridge: float
    ) -> "QualityModel":
        """Fit the discriminant on a feature matrix with the given shrinkage parameters."""
        class_samples = (features[~is_positive], features[is_positive])
        num_features = features.shape[1]
        priors = [(len(samples) + 1) / (len(features) + 2) for samples in class_samples]
        if not all(map(len, class_samples)):
            return cls(
                *(
                    Gaussian.of(np.zeros(num_features), np.eye(num_features), prior)
                    for prior in priors
                )
            )
        class_covs = [np.cov(samples.T, bias=True) for samples in class_samples]
        pooled_cov = np.average(class_covs, axis=0, weights=priors)
        # Equivalent to the identity matrix on standardised features; the variance floor handles constant features.
        diagonal_cov = np.diag(np.maximum(features.var(0), 1e-3))
        shrunk_covs = [
            (1 - ridge) * ((1 - pooling) * cov + pooling * pooled_cov)
            + ridge * diagonal_cov
            for cov in class_covs
        ]
        return cls(
            *map(
                Gaussian.of,
                (samples.mean(0) for samples in class_samples),
                shrunk_covs,
                priors,
            )
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(
            self.good.log_density(features) - self.poor.log_density(features)
        )

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the full text is high quality.

        Null text is scored as an empty string, and identical texts get identical scores.
        """
        return apply_text_udf(
            lambda texts: self.probabilities(compute_document_statistics(texts)),
            "double",
            text,
        )


def _cross_validation_error(
    features: np.ndarray, is_positive: np.ndarray, pooling: float, ridge: float
) -> float:
    """Return the sum of squared errors of the out-of-fold predicted probabilities."""
    error = 0.0
    for fold in range(NUM_FOLDS):
        holdout_mask = np.arange(len(features)) % NUM_FOLDS == fold
        model = QualityModel.of(
            features[~holdout_mask], is_positive[~holdout_mask], pooling, ridge
        )
        error += (
            (model.probabilities(features[holdout_mask]) - is_positive[holdout_mask])
            ** 2
        ).sum()
    return error


def _count_hashes_per_text(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count for each distinct (text, hash) pair."""
    keys, counts = np.unique(
        (text_indices.astype(np.uint64) << 40) | (hashes >> 24), return_counts=True
    )
    return (keys >> 40).astype(np.int64), counts


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from each code point to its index in CHARACTER_CLASSES."""
    major_categories = categories().astype("U1")
    table = np.zeros(len(categories()), np.uint8)
    class_selectors = {
        "letter": np.isin(major_categories, ["L", "M"]),
        "capital": categories() == "Lu",
        "digit": major_categories == "N",
        "space": (major_categories == "Z")
        | np.isin(np.arange(len(table)), [*map(ord, "\t\r")]),
        "line_break": [ord("\n")],
        "punctuation": [*map(ord, ".,;:'\"()-’“”«»–—。，、")],
        "exclamation": [*map(ord, "!?¡¿！？")],
    }
    for name, selector in class_selectors.items():
        table[selector] = CHARACTER_CLASSES.index(name)
    return table
