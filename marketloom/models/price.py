"""Estimate a product's expected price, to impute missing prices and detect mistyped ones.

The model is a ridge regression on log price, so errors are relative and outliers have little influence.
"""

from pyspark.ml import Transformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.scalars import finite_or_null
from marketloom.models import features
from marketloom.reporting import report
from marketloom.workspace import materialize_with_metrics

TOKENS = [*features.TEXT_TOKENS, features.CATEGORY_TOKEN]
DEFAULT_CURRENCY = "RUB"
TRAIN = "train"
HELD_OUT = "held_out"
UNPRICED = "unpriced"
# exp() of anything within this bound is a positive, finite double.
MAX_LOG_PRICE = 700.0


def score(model: Transformer, products: DataFrame) -> DataFrame:
    """Add each product's ``expected_amount``."""
    clipped_log_price = F.greatest(
        F.least("prediction", F.lit(MAX_LOG_PRICE)), F.lit(-MAX_LOG_PRICE)
    )
    return model.transform(products).select(
        *products.columns, F.exp(clipped_log_price).alias("expected_amount")
    )


def estimate_prices(
    catalog: DataFrame, model_path: str, currency: str = DEFAULT_CURRENCY
) -> DataFrame:
    """Train on the rows with a positive price in ``currency``, save the model, and return every row's estimate."""
    featurizer = features.build_featurizer(TOKENS)
    amount = finite_or_null("price.amount")
    has_valid_price = (amount > 0) & (F.col("price.currency") == currency)
    split = F.when(
        has_valid_price, F.when(features.is_held_out(), HELD_OUT).otherwise(TRAIN)
    ).otherwise(UNPRICED)
    dataset, metrics = materialize_with_metrics(
        featurizer.transform(catalog).select(
            "ordinal", split.alias("role"), amount.alias("amount"), "features"
        ),
        training=F.count_if(F.col("role") == TRAIN),
    )
    if not metrics["training"]:
        return dataset.drop("features").withColumn(
            "expected_amount", F.lit(None).cast("double")
        )
    training = dataset.filter(F.col("role") == TRAIN).withColumn(
        "log_amount", F.log("amount")
    )
    model = LinearRegression(labelCol="log_amount", regParam=0.1, maxIter=15).fit(
        training
    )
    features.save_model(featurizer, [model], model_path)
    estimates = score(model, dataset).drop("features")
    median_error = F.percentile_approx(
        F.abs(F.log("expected_amount") - F.log("amount")), 0.5
    )
    report(
        "price model",
        **metrics,
        median_log_error=estimates.filter(F.col("role") == HELD_OUT)
        .agg(median_error)
        .first()[0]
    )
    return estimates
