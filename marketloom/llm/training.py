"""Shared classifier training utilities: bounded sampling and logistic regression on soft labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.arrays import Sparse, lengths_to_offsets, sigmoid
from marketloom.llm.batches import Columns

SAMPLE_HASH_BUCKETS = 1 << 40
FEATURE_LIST_SCHEMA = "columns array<int>, values array<float>"
NEWTON_STEPS = 50
TOLERANCE = 1e-6


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by row hash, so the result is deterministic across runs and retries."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(SAMPLE_HASH_BUCKETS))
    # Pre-filter to keep the final top-k small regardless of the number of partitions.
    fraction = min(1.0, (2 * limit + 100) / max(df.count(), 1))
    return (
        df.filter(bucket < fraction * SAMPLE_HASH_BUCKETS)
        .orderBy(bucket, *df.columns)
        .limit(limit)
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id`` by majority vote, ignoring other values and dropping ties."""
    typed = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("label").cast("int").alias("label"),
    )
    votes = (
        typed.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("share"))
    )
    return votes.filter("share != 0.5").select(
        "doc_id", (F.col("share") > 0.5).cast("int").alias("label")
    )


def to_feature_lists(features: Sparse) -> Columns:
    """Convert the rows of a sparse matrix to list columns matching FEATURE_LIST_SCHEMA."""
    order = np.lexsort([features.columns, features.rows])
    offsets = lengths_to_offsets(
        np.bincount(features.rows, minlength=features.shape[0])
    )
    return {
        "columns": pa.ListArray.from_arrays(
            offsets, features.columns[order].astype(np.int32)
        ),
        "values": pa.ListArray.from_arrays(
            offsets, features.values[order].astype(np.float32)
        ),
    }


def from_feature_lists(table: pa.Table, num_features: int) -> Sparse:
    """Rebuild a sparse matrix from the list columns produced by :func:`to_feature_lists`."""
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    row_indices = np.repeat(np.arange(len(table)), columns.value_lengths())
    return Sparse(
        row_indices,
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
        (len(table), num_features),
    )


@dataclass(frozen=True)
class Logistic:
    """A binary logistic regression model."""

    weights: np.ndarray
    bias: float

    def probabilities(self, features: Sparse) -> np.ndarray:
        return sigmoid(features @ self.weights + self.bias)

    @classmethod
    def fit(
        cls,
        features: Sparse,
        targets: np.ndarray,
        sample_weights: np.ndarray,
        penalty: float,
        bias_penalty: float = 0.01,
    ) -> "Logistic":
        """Minimise the L2-regularised cross-entropy on soft labels using Newton's method.

        The bias penalty keeps the bias finite if only one class occurs. With no rows, every probability is 0.5.
        """
        num_rows, num_features = features.shape
        design = Sparse(
            np.concatenate([features.rows, np.arange(num_rows)]),
            np.concatenate([features.columns, np.full(num_rows, num_features)]),
            np.concatenate([features.values, np.ones(num_rows)]),
            (num_rows, num_features + 1),
        )
        penalties = np.append(np.full(num_features, penalty), bias_penalty)

        def compute_loss(params: np.ndarray) -> float:
            log_odds = design @ params
            return (
                sample_weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
                + penalties @ params**2 / 2
            )

        params = np.zeros(num_features + 1)
        for _ in range(NEWTON_STEPS):
            probs = sigmoid(design @ params)
            gradient = (
                design.transposed() @ (sample_weights * (probs - targets))
                + penalties * params
            )
            step = _newton_step(
                design, sample_weights * probs * (1 - probs), penalties, gradient
            )
            if gradient @ step < TOLERANCE:
                break
            while compute_loss(params - step) > compute_loss(params):
                step /= 2
            params -= step
        return cls(params[:-1], float(params[-1]))


def _newton_step(
    design: Sparse, curvature: np.ndarray, penalties: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve ``Hessian @ step = gradient`` by the conjugate gradient method, without forming the Hessian."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    for _ in range(len(gradient)):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-4 * (gradient @ gradient):
            break
        hessian_product = (
            design.transposed() @ (curvature * (design @ direction))
            + penalties * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step
