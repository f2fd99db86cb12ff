"""Product version history and point-in-time comparisons derived from the product log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions import clock
from marketloom.operators.catalog import filter_with_product_id
from marketloom.operators.ordering import Sliced, as_of_join, max_of, sum_of
from marketloom.schemas import RECORD_ORDER
from marketloom.workspace import materialize


def build_version_history(
    products: DataFrame, *tracked_cols: Column | str
) -> DataFrame:
    """Build an SCD Type 2 history of ``tracked_cols``, with one row and validity interval per product version.

    Consecutive records with equal values form one version, and late records are ordered by event time. Comparisons
    are null-safe, and reverting to earlier values starts a new version.
    """
    records = materialize(
        filter_with_product_id(products).select(
            "product_id", *RECORD_ORDER, F.struct(*tracked_cols).alias("state")
        )
    )
    versioned = (
        Sliced.of(records, ["product_id"], RECORD_ORDER)
        .with_preceding(previous=max_of(F.struct(*RECORD_ORDER, "state")))
        .with_columns(
            opens=(~F.col("state").eqNullSafe(F.col("previous.state"))).cast("int")
        )
        .with_preceding(opened=sum_of("opens"))
        .result()
    )
    # The first record of a version is also assigned to the previous version, to set that version's valid_to.
    is_own_version = F.col("back") == 0
    return (
        versioned.withColumn("back", F.explode(F.sequence(F.lit(0), "opens")))
        .withColumn(
            "version_no", (F.col("opened") + F.col("opens") - F.col("back")).cast("int")
        )
        .filter(F.col("version_no") > 0)
        .groupBy("product_id", "version_no")
        .agg(
            F.max(F.when(is_own_version, F.col("state"))).alias("state"),
            F.min(F.when(is_own_version, F.col("msg_ts"))).alias("valid_from"),
            F.min(F.when(~is_own_version, F.col("msg_ts"))).alias("valid_to"),
            F.count_if(is_own_version).alias("records"),
        )
        .select(
            "product_id", "version_no", "state.*", "valid_from", "valid_to", "records"
        )
    )


def build_price_history(products: DataFrame) -> DataFrame:
    """Build each product's amount and currency history using :func:`build_version_history`."""
    return build_version_history(products, "amount", "price.currency")


def find_stockouts(products: DataFrame) -> DataFrame:
    """Find the periods in which a product was reported out of stock, ignoring records without a stock level."""
    is_sold_out = (F.col("stock.available") <= 0).alias("sold_out")
    periods = build_version_history(
        products.filter(F.col("stock.available").isNotNull()), is_sold_out
    ).filter("sold_out")
    return periods.select(
        "product_id",
        F.col("valid_from").alias("sold_out_at"),
        F.col("valid_to").alias("restocked_at"),
        "records",
    )


def compute_offer_freshness(offers: DataFrame, products: DataFrame) -> DataFrame:
    """Count the offers per day that were inconsistent with the latest product record as of the offer time."""
    state = F.struct(*RECORD_ORDER, "amount", "stock.available")
    product_states = filter_with_product_id(products).select(
        "product_id", "msg_ts", state.alias("match")
    )
    joined = as_of_join(
        offers.select(*RECORD_ORDER, "product_id", "price.amount"),
        product_states,
        ["product_id"],
        "msg_ts",
    )
    return joined.groupBy(clock.to_utc_date("msg_ts").alias("offer_day")).agg(
        F.count("*").alias("offers"),
        F.count_if(F.col("match").isNull()).alias("unannounced"),
        F.count_if(F.col("amount") != F.col("match.amount")).alias("stale_price"),
        F.count_if(F.col("match.available") <= 0).alias("sold_out"),
    )
