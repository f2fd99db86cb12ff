"""Predict a category for products that lack one."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.scalars import normalize_case
from marketloom.models import features
from marketloom.reporting import report
from marketloom.workspace import materialize_with_metrics


def fit(
    labelled: DataFrame, num_features: int = features.NUM_FEATURES
) -> PipelineModel:
    """Train a complement naive Bayes model to predict ``label`` from product text.

    The algorithm needs only one aggregation and handles class imbalance well. Tokens are hashed to ``num_features``
    features, and the model has that many weights for each label.
    """
    indexer = StringIndexer(inputCol="label", outputCol="label_no").fit(labelled)
    featurizer = features.build_featurizer(features.TEXT_TOKENS, num_features)
    estimator = NaiveBayes(labelCol="label_no", modelType="complement")
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    return PipelineModel(
        [
            *featurizer.stages,
            estimator.fit(featurizer.transform(indexer.transform(labelled))),
            label_decoder,
        ]
    )


def suggest_categories(
    catalog: DataFrame, model_path: str, num_features: int = features.NUM_FEATURES
) -> DataFrame:
    """Train and save the model, and return its ``predicted`` category for the held-out and unlabelled rows."""
    dataset = catalog.select(
        "ordinal",
        F.trim(normalize_case("category")).alias("label"),
        *features.TEXT_COLUMNS
    )
    is_training_row = F.col("label").isNotNull() & ~features.is_held_out()
    if dataset.filter(is_training_row).isEmpty():
        return dataset.select(
            "ordinal", "label", F.lit(None).cast("string").alias("predicted")
        )
    model = fit(dataset.filter(is_training_row), num_features)
    model.save(model_path)
    predictions, metrics = materialize_with_metrics(
        model.transform(dataset.filter(~is_training_row)).select(
            "ordinal", "label", "predicted"
        ),
        held_out=F.count("label"),
        accuracy=F.avg((F.col("predicted") == F.col("label")).cast("int")),
    )
    report("category classifier", **metrics)
    return predictions
