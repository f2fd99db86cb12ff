"""Segment shoppers by the categories they request.

A shopper's feature vector holds each category's share of their requests.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.scalars import normalize_case
from marketloom.operators.joins import null_safe_join, materialize_lookup
from marketloom.operators.ordering import with_row_number
from marketloom.schemas import build_struct
from marketloom.sources.stores import save
from marketloom.workspace import materialize

NUM_SEGMENTS = 8


def segment_shoppers(
    requests: DataFrame, centroids_table: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster the shoppers, save the centroids, and return each shopper's squared distance to their centroid."""
    valid_requests = requests.filter(
        (F.col("user_id") != "") & (F.col("category") != "")
    )
    counts = materialize(
        valid_requests.groupBy(
            "user_id", normalize_case("category").alias("category")
        ).count()
    )
    totals = counts.groupBy("user_id").agg(F.sum("count").alias("requests"))
    shares = materialize(
        null_safe_join(counts, totals, ["user_id"]).withColumn(
            "share", F.col("count") / F.col("requests")
        )
    )
    assignments = materialize(_cluster(shares, num_segments))
    segmented_shares = null_safe_join(shares, assignments, ["user_id"])
    return _compute_squared_distances(
        segmented_shares,
        save(_compute_centroids(segmented_shares, assignments), centroids_table),
    )


def _cluster(shares: DataFrame, num_segments: int) -> DataFrame:
    """Assign each shopper a ``segment`` by running k-means to convergence."""
    vocabulary = materialize_lookup(
        with_row_number(shares.select("category").distinct(), ["category"], "number")
    )
    vocab_size = vocabulary.count()
    if not vocab_size:
        return shares.select("user_id", F.lit(0).alias("segment"))
    vectors = materialize(_build_feature_vectors(shares, vocabulary, vocab_size))
    model = KMeans(
        k=num_segments, predictionCol="segment", maxIter=100, tol=1e-9, seed=1
    ).fit(vectors)
    return model.transform(vectors).select("user_id", "segment")


def _build_feature_vectors(
    shares: DataFrame, vocabulary: DataFrame, size: int
) -> DataFrame:
    """Build a sparse ``features`` vector for each shopper, with one dimension per category."""
    entries = (
        null_safe_join(shares, vocabulary, ["category"])
        .withColumn("dimension", F.col("number") - 1)
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "share"))).alias(
                "entries"
            )
        )
    )
    # A JSON round trip is the only way to build a sparse vector without leaving the JVM.
    sparse_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        F.col("entries.dimension").alias("indices"),
        F.col("entries.share").alias("values"),
    )
    parsed = F.from_json(
        F.to_json(F.struct(sparse_struct.alias("features"))),
        build_struct(features=VectorUDT()),
    )
    return entries.select("user_id", parsed["features"].alias("features"))


def _compute_centroids(
    segmented_shares: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Compute the mean share of each category per segment."""
    segment_sizes = assignments.groupBy("segment").agg(F.count("*").alias("shoppers"))
    share_sums = segmented_shares.groupBy("segment", "category").agg(
        F.sum("share").alias("shares")
    )
    centroid = (F.col("shares") / F.col("shoppers")).alias("centre")
    return share_sums.join(F.broadcast(segment_sizes), "segment").select(
        "segment", "shoppers", "category", centroid
    )


def _compute_squared_distances(
    segmented_shares: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Compute |u - c|^2 as u.(u - 2c) + |c|^2, which needs only the categories that the shopper requested."""
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(F.col("centre") ** 2).alias("norm")
    )
    squared_distance = F.greatest(F.col("own") + F.col("norm"), F.lit(0.0))
    return (
        null_safe_join(segmented_shares, centroids, ["segment", "category"])
        .groupBy("user_id", "requests", "segment")
        .agg(
            F.sum(F.col("share") * (F.col("share") - 2 * F.col("centre"))).alias("own")
        )
        .join(F.broadcast(squared_norms), "segment")
        .select("user_id", "requests", "segment", squared_distance.alias("distance"))
    )
