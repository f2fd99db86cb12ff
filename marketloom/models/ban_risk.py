"""Rank products for the moderation queue by predicted ban risk.

The model is a logistic regression on a product's text, category, price band and seller.
"""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.models import features
from marketloom.operators.moderation import Screen
from marketloom.reporting import report
from marketloom.workspace import materialize_with_metrics

PRICE_BAND_TOKEN = features.values(
    "price", "array(concat(price.currency, try_cast(2 * log2(price.amount) AS int)))"
)
TOKENS = [
    *features.TEXT_TOKENS,
    features.CATEGORY_TOKEN,
    PRICE_BAND_TOKEN,
    features.values("store", "array(store_id)"),
]


def score(model: Transformer, products: DataFrame) -> DataFrame:
    """Add each product's ``risk``, between 0 and 1."""
    return model.transform(products).select(
        *products.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def rank_by_risk(catalog: DataFrame, denylist: DataFrame, model_path: str) -> DataFrame:
    """Train and save the model, report its holdout ROC AUC, and return a risk score for every catalog row."""
    featurizer = features.build_featurizer(TOKENS)
    target = F.col("banned").cast("double").alias("target")
    labelled = featurizer.transform(Screen.of(denylist).flag(catalog, ["ordinal"]))
    dataset, metrics = materialize_with_metrics(
        labelled.select(
            "ordinal",
            features.is_held_out().alias("held_out"),
            "banned",
            target,
            "features",
        ),
        training=F.count_if(~F.col("held_out")),
    )
    if not metrics["training"]:
        return dataset.drop("target", "features").withColumn("risk", F.lit(0.5))
    estimator = LogisticRegression(labelCol="target", regParam=0.1, maxIter=15)
    features.save_model(
        featurizer, [estimator.fit(dataset.filter(~F.col("held_out")))], model_path
    )
    # Reload the model to drop its training summary, which cannot be sent to executors.
    scored = score(PipelineModel.load(model_path).stages[-1], dataset)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="target"
    )
    report(
        "ban risk model",
        **metrics,
        held_out_auc=evaluator.evaluate(scored.filter("held_out"))
    )
    return scored.drop("target", "features")
