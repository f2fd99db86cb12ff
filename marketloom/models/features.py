"""Hashed token features for products, and the holdout split used for evaluation.

Tokens are defined in SQL so that they are saved with a model: ``PipelineModel.load(path).transform(catalog)`` scores
raw catalog rows without this package.
"""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5
NUM_FEATURES = 1 << 16


def is_held_out() -> Column:
    """Return whether a catalog row is held out from training for evaluation."""
    return F.col("ordinal") % HOLDOUT_MODULUS == 0


def words(field: str) -> str:
    """Build SQL that extracts a text field's lowercase words, prefixed with the field name. Numbers are excluded."""
    return _prefix_tokens(
        field, rf"regexp_extract_all(lower(coalesce({field}, '')), r'\p{{L}}{{3,}}', 0)"
    )


def values(prefix: str, array_expr: str) -> str:
    """Build SQL that lowercases and trims each element of a string array and prepends ``prefix``."""
    return _prefix_tokens(
        prefix,
        f"transform(array_compact(coalesce({array_expr}, array())), value -> lower(trim(value)))",
    )


def _prefix_tokens(prefix: str, array_expr: str) -> str:
    return f"transform({array_expr}, token -> concat('{prefix}:', token))"


TEXT_TOKENS = [
    words("name"),
    words("description"),
    values("tag", "tags"),
    values("brand", "array(brand)"),
]
TEXT_COLUMNS = ["name", "description", "tags", "brand"]
CATEGORY_TOKEN = values("category", "array(category)")


def build_featurizer(
    token_exprs: list[str], num_features: int = NUM_FEATURES
) -> PipelineModel:
    """Build the pipeline from raw catalog columns to ``features``. Hashing bounds model size for any vocabulary."""
    tokenizer = SQLTransformer(
        statement=f"SELECT *, concat({', '.join(token_exprs)}) AS tokens FROM __THIS__"
    )
    return PipelineModel(
        [
            tokenizer,
            HashingTF(
                inputCol="tokens",
                outputCol="features",
                numFeatures=num_features,
                binary=True,
            ),
        ]
    )


def save_model(featurizer: PipelineModel, stages: list[Transformer], path: str) -> None:
    """Save the featurizer and the fitted stages as a single pipeline."""
    PipelineModel([*featurizer.stages, *stages]).save(path)
