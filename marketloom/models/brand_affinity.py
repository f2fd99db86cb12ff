"""Recommend brands that a shopper has not requested yet.

A brand's primary category (``home``) is the one it is most often requested with. A shopper's interest in a category
is its share of their requests, smoothed towards the global share when they have few. Their affinity for a brand is
that interest multiplied by the brand's share of its category.

Shoppers are not scored against every brand. Brands rank the same within a category for all shoppers, so candidates
are limited to the top brands in the shopper's own categories and in the global ranking.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.scalars import normalize_case, or_empty, zero_if_null
from marketloom.operators.joins import null_safe_join, union_all
from marketloom.operators.ordering import with_row_number
from marketloom.reporting import Report, report
from marketloom.sources.stores import save
from marketloom.workspace import materialize, materialize_with_count

USER_BRAND_KEY = ["user_id", "brand"]
NUM_SUGGESTIONS = 5
# Weight of the global popularity prior, as a pseudo-count of the shopper's own requests.
POPULARITY_WEIGHT = 1.0


@dataclass(frozen=True)
class AffinityModel:
    """A brand affinity model fitted to shopper requests.

    ``known`` holds the distinct shopper-brand pairs, and ``pairs`` is its row count. ``rankings`` holds each brand's
    rank (``place``) by shopper count (``fans``), within its primary category and globally. ``interests`` holds the
    ``interest`` and the number of previously requested brands for each shopper and category.
    """

    known: DataFrame
    pairs: int
    rankings: DataFrame
    interests: DataFrame

    @classmethod
    def fit(cls, interactions: DataFrame) -> "AffinityModel":
        """Fit the model to rows with ``user_id``, ``brand`` and a nullable ``category``."""
        user_brands, num_pairs = materialize_with_count(
            interactions.select(*USER_BRAND_KEY).distinct()
        )
        brand_stats = materialize(_compute_brand_stats(user_brands, interactions))
        scoped_brands = brand_stats.withColumn("ranking", _explode_ranking_scopes())
        rankings = with_row_number(
            scoped_brands, [F.desc("fans"), "brand"], "place", keys=["ranking"]
        )

        implicit_signals = null_safe_join(
            user_brands, brand_stats.select("brand", "home"), ["brand"]
        )
        explicit_signals = interactions.select(
            "user_id", F.col("category").alias("home")
        ).dropna()
        signals = union_all([implicit_signals, explicit_signals]).groupBy(
            "user_id", "home"
        )
        interests = materialize(
            signals.agg(F.count("*").alias("interest"), F.count("brand").alias("known"))
        )
        return cls(user_brands, num_pairs, rankings, interests)

    def suggest(self, top_k: int = NUM_SUGGESTIONS) -> DataFrame:
        """Return each shopper's top new brands, with ``rank_no`` and ``affinity``."""
        candidates = null_safe_join(
            self._candidates(_explode_ranking_scopes(), top_k),
            self.interests,
            ["user_id", "home"],
            "left",
        )
        totals = self.interests.groupBy("user_id").agg(F.sum("interest").alias("total"))
        category_prior = F.col("home_fans") / max(self.pairs, 1)
        interest = (zero_if_null("interest") + POPULARITY_WEIGHT * category_prior) / (
            F.col("total") + POPULARITY_WEIGHT
        )
        return _select_top_brands(
            null_safe_join(candidates, totals, ["user_id"]),
            interest * F.col("fans") / F.col("home_fans"),
            top_k,
        )

    def most_popular(self, top_k: int = NUM_SUGGESTIONS) -> DataFrame:
        """Return the most popular brands that each shopper has not requested yet, as a baseline."""
        return _select_top_brands(
            self._candidates(F.lit(None).cast("string"), top_k), F.col("fans"), top_k
        )

    def hit_rates(self, suggestions: DataFrame, test_interactions: DataFrame) -> Report:
        """Compute model and baseline hit rates over known shoppers who request a new brand in the test set."""
        new_pairs = (
            test_interactions.select(*USER_BRAND_KEY)
            .distinct()
            .join(self.known, USER_BRAND_KEY, "left_anti")
        )
        test_pairs = null_safe_join(
            new_pairs, self.known.select("user_id").distinct(), ["user_id"], "left_semi"
        )
        methods = {"hit_rate": suggestions, "popularity_hit_rate": self.most_popular()}
        for name, predictions in methods.items():
            test_pairs = test_pairs.join(
                predictions.select(*USER_BRAND_KEY, F.lit(1).alias(name)),
                USER_BRAND_KEY,
                "left",
            )
        hits = test_pairs.groupBy("user_id").agg(
            *(zero_if_null(F.max(name)).alias(name) for name in methods)
        )
        rates = hits.agg(
            F.count("*").alias("test_users"),
            *(F.avg(name).alias(name) for name in methods)
        )
        return rates.first().asDict()

    def _candidates(self, ranking_scope: Column, top_k: int) -> DataFrame:
        """Return new brands from the top of each ranking, extending the cutoff by the shopper's known brands in it."""
        candidate_ranks = (
            self.interests.withColumn("ranking", ranking_scope)
            .groupBy("user_id", "ranking")
            .agg(F.sum("known").alias("known"))
            .select(
                "user_id",
                "ranking",
                F.explode(F.sequence(F.lit(1), F.col("known") + top_k)).alias("place"),
            )
        )
        candidates = (
            null_safe_join(candidate_ranks, self.rankings, ["ranking", "place"])
            .drop("ranking", "place")
            .distinct()
        )
        return candidates.join(self.known, USER_BRAND_KEY, "left_anti")


def suggest_brands(requests: DataFrame, train_before: str, table: str) -> DataFrame:
    """Train on requests before an ISO timestamp, save the suggestions and report hit rates on later requests."""
    interactions = materialize(
        requests.filter((F.col("user_id") != "") & (F.col("brand") != ""))
        .select(
            "user_id",
            normalize_case("brand").alias("brand"),
            normalize_case("category").alias("category"),
            (F.col("msg_ts") < F.lit(train_before).cast("timestamp")).alias("trains"),
        )
        .distinct()
    )
    model = AffinityModel.fit(interactions.filter("trains"))
    suggestions = save(model.suggest(), table)
    report(
        "brand affinity",
        **model.hit_rates(suggestions, interactions.filter(~F.col("trains")))
    )
    return suggestions


def _compute_brand_stats(user_brands: DataFrame, interactions: DataFrame) -> DataFrame:
    """Compute each brand's shopper count, its primary category (empty if none) and that category's summed counts."""
    cooccurrences = interactions.groupBy("brand", "category").agg(
        F.count_distinct("user_id").alias("users")
    )
    primary_category = F.max(
        F.when(F.col("category").isNotNull(), F.struct("users", "category"))
    )["category"]
    brand_categories = cooccurrences.groupBy("brand").agg(
        or_empty(primary_category).alias("home")
    )
    brand_stats = (
        user_brands.groupBy("brand")
        .agg(F.count("*").alias("fans"))
        .join(brand_categories, "brand")
    )
    return null_safe_join(
        brand_stats,
        brand_stats.groupBy("home").agg(F.sum("fans").alias("home_fans")),
        ["home"],
    )


def _explode_ranking_scopes() -> Column:
    """Explode each row into two ranking scopes: its primary category, and null for the global ranking."""
    return F.explode(F.array("home", F.lit(None)))


def _select_top_brands(
    candidates: DataFrame, affinity: Column, top_k: int
) -> DataFrame:
    rank_no = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("affinity"), "brand")
    )
    scored = candidates.withColumn("affinity", affinity)
    return scored.select(
        "user_id", rank_no.alias("rank_no"), "brand", "affinity"
    ).filter(F.col("rank_no") <= top_k)
