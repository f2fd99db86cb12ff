"""Recommend products based on shopper preferences.

A product scores points for each preference it matches, plus a small deterministic *variety* bonus derived from its
id. The top-scoring products above a threshold are recommended, with ties broken by catalog order.

Requests are never scored against the whole catalog. For each subset of its preferences, a request retrieves only the
top k products that match at least that subset. This pruning is exact: a product outside the top k for its own subset
is outranked by k others, each of which matches every preference that it matches.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions import clock, payload
from marketloom.functions.scalars import (
    INFINITY,
    finite_or_null,
    normalize_case,
    or_empty,
)
from marketloom.operators import budget, events
from marketloom.operators.joins import null_safe_join, materialize_lookup
from marketloom.schemas import RECORD_ORDER
from marketloom.workspace import materialize

PREFERENCE_COLUMNS = ("category", "brand", "max_price")
MATCH_FLAG_COLUMNS = ("category_met", "brand_met", "price_met")


@dataclass(frozen=True)
class ScoringConfig:
    """Preference weights, variety bonus range, exclusive score threshold and maximum number of recommendations."""

    category: int = 50
    brand: int = 30
    price: int = 20
    variety: int = 20
    threshold: int = 30
    offers: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.category, self.brand, self.price) < 0
            or min(self.variety, self.offers) < 1
        ):
            raise ValueError(
                "Points must not be negative, and variety and offers must be at least 1"
            )

    def bonus(self) -> Column:
        """Compute the variety bonus from an MD5 digest, so it is deterministic across runs and machines."""
        hash_prefix = F.substring(F.md5(or_empty("product_id")), 1, 8)
        return (F.conv(hash_prefix, 16, 10).cast("long") % self.variety).cast("int")

    def points(self) -> Column:
        """Sum the weights of the preferences flagged in ``MATCH_FLAG_COLUMNS``."""
        weights = (self.category, self.brand, self.price)
        return sum(
            F.col(flag).cast("int") * weight
            for flag, weight in zip(MATCH_FLAG_COLUMNS, weights)
        )


@dataclass(frozen=True)
class Recommender:
    """Precomputed candidates for serving requests. Build once and reuse until the catalog changes.

    Only products that could be recommended for some request are retained, so serving never rescans the full catalog.
    """

    catalog: DataFrame
    contenders: DataFrame
    scoring: ScoringConfig

    @classmethod
    def of(
        cls, catalog: DataFrame, scoring: ScoringConfig = ScoringConfig()
    ) -> "Recommender":
        """Build a recommender with four candidate groups per product: global, by category, by brand and by both."""
        products = catalog.select(
            "ordinal",
            *budget.normalized_catalog_columns(),
            (-scoring.bonus()).alias("tier"),
        )
        exploded_products = products.select(
            "*", _explode_flag_combinations("by_category", "by_brand")
        )
        candidates = budget.contenders(
            _with_candidate_group(exploded_products, scoring)
        )
        pruned_catalog = catalog.join(
            materialize_lookup(candidates.select("ordinal").distinct()),
            "ordinal",
            "left_semi",
        )
        return cls(materialize(pruned_catalog), candidates, scoring)

    def offers(self, requests: DataFrame) -> DataFrame:
        """Return one row per request and recommendation, with the request columns, ``rank_no``, product and score."""
        requests = materialize(requests)
        ranked = self._ranked(requests).join(
            self.catalog.select("ordinal", "product_id"), "ordinal"
        )
        return null_safe_join(requests, materialize_lookup(ranked), PREFERENCE_COLUMNS)

    def responses(self, requests: DataFrame, now: Column | None = None) -> DataFrame:
        """Build a response record for each decoded request with recommendations, at the same partition and offset.

        A response is keyed by user and includes the request id. Each recommendation contains the full product and
        the reason it was chosen. Recommendations are serialized once per distinct preference set; only the timestamps
        and ids are added per request.
        """
        requests = materialize(
            requests.select(*RECORD_ORDER, "user_id", "request_id", *PREFERENCE_COLUMNS)
        )
        sent_at = clock.timestamp_or_now(now)
        metadata = payload.to_json_object(
            clock.format_iso_timestamp(sent_at).alias("recommended_at"), "user_id"
        )
        header = payload.to_json_object(
            "user_id",
            "request_id",
            clock.format_iso_timestamp(sent_at).alias("generated_at"),
        )
        recommendations = F.transform(
            "offers",
            lambda offer_json: payload.merge_json_objects(offer_json, metadata),
        )
        body = F.concat(
            F.lit('{"recommendations":['),
            F.array_join(recommendations, ","),
            F.lit("]}"),
        )
        return null_safe_join(
            requests, materialize_lookup(self._encoded(requests)), PREFERENCE_COLUMNS
        ).select(
            "partition_no",
            "msg_offset",
            sent_at.alias("msg_ts"),
            F.col("user_id").alias("msg_key"),
            payload.merge_json_objects(header, body).alias("msg_value"),
        )

    def _encoded(self, requests: DataFrame) -> DataFrame:
        """Serialize the ``offers`` for each distinct preference set as JSON strings in rank order."""
        ranked = (
            self._ranked(requests)
            .withColumn("wishes", F.struct(*PREFERENCE_COLUMNS))
            .drop(*PREFERENCE_COLUMNS)
        )
        offer_json = payload.to_json_object(
            *events.product_json_columns(),
            "ordinal",
            F.col("score").alias("recommendation_score"),
            recommendation_reason(
                F.col("wishes.category"), F.col("wishes.brand")
            ).alias("recommendation_reason"),
            F.concat_ws(
                "; ",
                *(
                    F.when(F.col(flag), flag.removesuffix("_met"))
                    for flag in MATCH_FLAG_COLUMNS
                ),
            ).alias("matched"),
        )
        return (
            ranked.join(
                self.catalog.withColumn("amount", F.col("price.amount")), "ordinal"
            )
            .select(
                "wishes.*", F.struct("rank_no", offer_json.alias("text")).alias("offer")
            )
            .groupBy(*PREFERENCE_COLUMNS)
            .agg(F.sort_array(F.collect_list("offer"))["text"].alias("offers"))
        )

    def _ranked(self, requests: DataFrame) -> DataFrame:
        """Return the ranked recommendations for each distinct preference set."""
        preferences = (
            requests.select(*PREFERENCE_COLUMNS)
            .distinct()
            .select(
                F.struct(*PREFERENCE_COLUMNS).alias("wishes"),
                normalize_case("category").alias("category"),
                normalize_case("brand").alias("brand"),
                "max_price",
                _explode_flag_combinations("by_category", "by_brand", "price_met"),
            )
        )
        budget_queries = (
            _with_candidate_group(preferences, self.scoring)
            .withColumnsRenamed(
                {"by_category": "category_met", "by_brand": "brand_met"}
            )
            .withColumn(
                "amount",
                F.when(F.col("price_met"), F.col("max_price")).otherwise(INFINITY),
            )
            .filter(F.col("amount").isNotNull())
            .filter(
                self.scoring.points() + self.scoring.variety - 1
                > self.scoring.threshold
            )
            .select("wishes", *MATCH_FLAG_COLUMNS, "shelf", "amount", "depth")
        )
        candidates = self.contenders.join(
            materialize_lookup(budget_queries.select("shelf").distinct()),
            "shelf",
            "left_semi",
        )
        scored_candidates = (
            budget.top_k_within_budget(candidates, budget_queries)
            .select("wishes.*", *MATCH_FLAG_COLUMNS, F.inline("best"))
            .withColumn("score", self.scoring.points() - F.col("tier"))
            .filter(F.col("score") > self.scoring.threshold)
        )
        # A preference set has at most eight subsets. A product retrieved by several is scored by the largest one.
        rank_no = F.row_number().over(
            Window.partitionBy(*PREFERENCE_COLUMNS).orderBy(F.desc("score"), "ordinal")
        )
        return (
            scored_candidates.groupBy(*PREFERENCE_COLUMNS, "ordinal")
            .agg(
                F.max("score").alias("score"),
                *(F.bool_or(flag).alias(flag) for flag in MATCH_FLAG_COLUMNS),
            )
            .withColumn("rank_no", rank_no)
            .filter(F.col("rank_no") <= self.scoring.offers)
        )


def preview_recommendations(
    catalog: DataFrame,
    user_id: str | None = None,
    category: str | None = None,
    brand: str | None = None,
    max_price: float | None = None,
    scoring: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Score the full catalog for one preference set and explain the top results. Scores ignore ``user_id``."""
    preferred_category = F.lit(category).cast("string")
    preferred_brand = F.lit(brand).cast("string")
    match_conditions = (
        normalize_case("category") == normalize_case(preferred_category),
        normalize_case("brand") == normalize_case(preferred_brand),
        F.col("amount") <= finite_or_null(F.lit(max_price).cast("double")),
    )
    top_products = (
        catalog.withColumn("amount", finite_or_null("price.amount"))
        .withColumns(
            {
                flag: F.coalesce(condition, F.lit(False))
                for flag, condition in zip(MATCH_FLAG_COLUMNS, match_conditions)
            }
        )
        .withColumn("score", scoring.points() + scoring.bonus())
        .filter(F.col("score") > scoring.threshold)
        .orderBy(F.desc("score"), "ordinal")
        .limit(scoring.offers)
    )
    output_cols = [
        "ordinal",
        "product_id",
        "name",
        "amount",
        "score",
        *MATCH_FLAG_COLUMNS,
    ]
    sorted_offers = F.sort_array(
        F.collect_list(F.struct(-F.col("score"), *output_cols))
    )
    return (
        top_products.agg(sorted_offers.alias("offers"))
        .select(F.posexplode("offers").alias("place", "offer"))
        .select(
            (F.col("place") + 1).alias("rank_no"),
            *(f"offer.{name}" for name in output_cols),
        )
        .withColumn(
            "recommendation_reason",
            recommendation_reason(preferred_category, preferred_brand),
        )
        .withColumn("user_id", F.lit(user_id).cast("string"))
    )


def recommendation_reason(
    preferred_category: Column, preferred_brand: Column
) -> Column:
    """Build an explanation with one phrase per matched preference."""
    phrases = (
        F.concat(F.lit("In the category you asked for: "), preferred_category),
        F.concat(F.lit("From the brand you asked for: "), preferred_brand),
        F.concat(
            F.lit("Within your budget at "),
            F.expr("format_number(amount, '0.0#########')"),
        ),
    )
    return F.concat_ws(
        "; ",
        *(
            F.when(F.col(flag), phrase)
            for flag, phrase in zip(MATCH_FLAG_COLUMNS, phrases)
        ),
    )


def _explode_flag_combinations(*flags: str) -> Column:
    """Build a generator expression that emits one row per true/false combination of the named flags."""
    combinations = product((False, True), repeat=len(flags))
    structs = (
        ", ".join(f"{value} AS {flag}" for flag, value in zip(flags, values))
        for values in combinations
    )
    return F.expr(
        f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"
    )


def _with_candidate_group(df: DataFrame, scoring: ScoringConfig) -> DataFrame:
    group_key = F.concat_ws(
        ":", F.length(or_empty("category")), or_empty("category"), or_empty("brand")
    )
    return budget.apply_scope(df).withColumns(
        {"shelf": group_key, "depth": F.lit(scoring.offers)}
    )
