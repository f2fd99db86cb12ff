"""Catalog search.

A product matches a query if the lower-cased, untrimmed query is a literal substring of its :func:`search_text`.
An empty query matches everything and a null query matches nothing. Hits are unranked and returned in catalog order.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from marketloom.functions.scalars import (
    INFINITY,
    finite_or_null,
    normalize_case,
    or_empty,
    parse_plain_decimal,
)
from marketloom.operators import budget
from marketloom.operators.joins import null_safe_join, materialize_lookup
from marketloom.operators.matching import LABEL_COLUMNS, Searches
from marketloom.schemas import POSITION_COLUMNS
from marketloom.workspace import materialize

PAGE_SIZE = 10


def search_text() -> Column:
    """Concatenate a product's name, description, tags, brand and category, lower-cased and space-separated."""
    fields = ["name", "description", F.array_join("tags", " "), "brand", "category"]
    return F.lower(F.concat_ws(" ", *map(or_empty, fields)))


def find(catalog: DataFrame, query: str) -> DataFrame:
    """Return the catalog rows that match a single query."""
    return catalog.filter(search_text().contains(F.lower(F.lit(query))))


def search_catalog(calls: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the first ``hit_limit`` hits per call as ``call_id``, ``hit_no`` and ``ordinal``. Filters are ignored.

    Each distinct query is evaluated once, using the largest limit among its calls.
    """
    normalized_calls = _normalize_search_calls(calls).select(
        "call_id", "phrase", "hit_limit"
    )
    searches = Searches.of(
        normalized_calls.groupBy("phrase").agg(
            F.max("hit_limit").alias("depth"), *_unbounded_price_limits()
        )
    )
    hits = _find_first_hits(searches, catalog).join(
        searches.rows.select("search_id", "phrase"), "search_id"
    )
    return _join_hits_to_calls(normalized_calls, hits, ["phrase"])


def search_catalog_with_filters(calls: DataFrame, catalog: DataFrame) -> DataFrame:
    """Like :func:`search_catalog`, but also apply each call's ``category``, ``brand`` and ``max_price`` filters.

    Products that match a query and its two text filters form a candidate group, from which the first products within
    each budget are selected. A call without a budget accepts any price, including a missing one.
    """
    filters = F.col("filters")
    search_keys = ["phrase", *LABEL_COLUMNS]
    normalized_calls = _normalize_search_calls(calls).select(
        "call_id",
        "phrase",
        "hit_limit",
        normalize_case(filters["category"]).alias("category"),
        normalize_case(filters["brand"]).alias("brand"),
        F.coalesce(parse_plain_decimal(filters["max_price"]), F.lit(INFINITY)).alias(
            "amount"
        ),
    )
    agg_exprs = (
        F.max("hit_limit").alias("depth"),
        F.min("amount").alias("tightest"),
        F.max("amount").alias("loosest"),
    )
    searches = Searches.of(normalized_calls.groupBy(*search_keys).agg(*agg_exprs))
    calls_with_group = null_safe_join(
        normalized_calls,
        searches.rows.select(*search_keys, F.col("search_id").alias("shelf")),
        search_keys,
    )
    candidates = searches.contenders(
        _select_search_text(catalog, *budget.normalized_catalog_columns())
    ).withColumnRenamed("search_id", "shelf")

    budget_queries = calls_with_group.groupBy("shelf", "amount").agg(
        F.max("hit_limit").alias("depth")
    )
    top_products = budget.top_k_within_budget(
        candidates.withColumn("tier", F.lit(0)), budget_queries
    )
    hits = top_products.select(
        "shelf", "amount", F.posexplode("best.ordinal").alias("place", "ordinal")
    )
    return _join_hits_to_calls(
        calls_with_group,
        hits.withColumn("hit_no", F.col("place") + 1),
        ["shelf", "amount"],
    )


def with_listing_details(hits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enrich hits with the product fields displayed on a results page."""
    amount = finite_or_null("price.amount").alias("amount")
    listing_details = catalog.select(
        "ordinal", "product_id", "name", amount, "price.currency", "brand", "category"
    )
    return null_safe_join(hits, listing_details, ["ordinal"])


def with_hit_counts(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the hit count and first matching product for each search record."""
    normalized_searches = materialize(
        searches.select(*POSITION_COLUMNS, "query_text")
    ).withColumn("phrase", F.lower("query_text"))
    distinct_searches = Searches.of(
        normalized_searches.select("phrase").dropna().distinct()
    )
    hit_counts = null_safe_join(
        normalized_searches,
        distinct_searches.rows.join(
            distinct_searches.totals(_select_search_text(catalog)), "search_id"
        ),
        ["phrase"],
        "left",
    )
    return hit_counts.drop("phrase", "search_id").fillna({"hit_count": 0})


def summarize_query_outcomes(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return search count, distinct users, last search time and ``answered`` (has hits) per lower-cased query."""
    distinct_searches = Searches.of(
        _group_by_phrase(searches).agg(
            F.count("*").alias("search_count"),
            F.count_distinct("user_id").alias("unique_users"),
            F.max("msg_ts").alias("last_searched"),
        )
    )
    searches_with_hits = distinct_searches.totals(_select_search_text(catalog)).select(
        "search_id", F.lit(True).alias("answered")
    )
    outcomes = distinct_searches.rows.join(
        searches_with_hits, "search_id", "left"
    ).fillna(False)
    return outcomes.drop("search_id").withColumnRenamed("phrase", "query_text")


def compute_product_popularity(
    searches: DataFrame, catalog: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Count the matching searches, matching distinct queries and first-page impressions of each catalog row."""
    agg_exprs = (
        F.count("*").alias("weight"),
        F.lit(page_size).alias("depth"),
        *_unbounded_price_limits(),
    )
    distinct_searches = Searches.of(_group_by_phrase(searches).agg(*agg_exprs))
    match_counts = distinct_searches.demand(_select_search_text(catalog)).select(
        "ordinal",
        F.col("weight").alias("matched_searches"),
        F.col("searches").alias("matched_queries"),
    )
    impressions = (
        _find_first_hits(distinct_searches, catalog)
        .join(distinct_searches.rows.select("search_id", "weight"), "search_id")
        .groupBy("ordinal")
        .agg(F.sum("weight").alias("shown_searches"))
    )
    return (
        catalog.select("ordinal", "product_id")
        .join(match_counts, "ordinal", "left")
        .join(impressions, "ordinal", "left")
        .fillna(0)
    )


def _select_search_text(catalog: DataFrame, *extra_cols: Column) -> DataFrame:
    return catalog.select("ordinal", search_text().alias("text"), *extra_cols)


def _group_by_phrase(searches: DataFrame) -> GroupedData:
    return searches.filter(F.col("query_text").isNotNull()).groupBy(
        F.lower("query_text").alias("phrase")
    )


def _normalize_search_calls(calls: DataFrame) -> DataFrame:
    """Add the lower-cased ``phrase``, apply the default limit and drop calls that cannot return hits."""
    normalized_calls = calls.withColumns(
        {
            "phrase": F.lower("query_text"),
            "hit_limit": F.coalesce("hit_limit", F.lit(PAGE_SIZE)),
        }
    )
    return normalized_calls.filter(
        F.col("phrase").isNotNull() & (F.col("hit_limit") > 0)
    )


def _unbounded_price_limits() -> list[Column]:
    return [F.lit(INFINITY).alias("tightest"), F.lit(INFINITY).alias("loosest")]


def _find_first_hits(searches: Searches, catalog: DataFrame) -> DataFrame:
    """Return the first ``depth`` hits per search, numbered by ``hit_no``. Partitions emit only their local top k."""
    candidates = searches.contenders(
        _select_search_text(catalog, F.lit(INFINITY).alias("amount"))
    )
    hits = candidates.withColumn(
        "hit_no",
        F.row_number().over(Window.partitionBy("search_id").orderBy("ordinal")),
    )
    return hits.filter(F.col("hit_no") <= F.col("depth")).select(
        "search_id", "hit_no", "ordinal"
    )


def _join_hits_to_calls(
    calls: DataFrame, hits: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join each call to the hits of its search, up to the call's own limit.

    The digit count of ``hit_no`` is an extra join key. This caps each call's fan-out at ten times its limit, even if
    another call requests every hit of the same search.
    """

    def count_digits(col_name: str) -> Column:
        return F.length(F.col(col_name).cast("string"))

    exploded_calls = calls.select(
        "call_id",
        "hit_limit",
        *join_keys,
        F.explode(F.sequence(F.lit(1), count_digits("hit_limit"))).alias("digits")
    )
    within_limit = F.col("hit_no") <= F.col("hit_limit")
    hits_lookup = materialize_lookup(
        hits.select(
            *join_keys, "hit_no", "ordinal", count_digits("hit_no").alias("digits")
        )
    )
    call_hits = null_safe_join(
        exploded_calls, hits_lookup, [*join_keys, "digits"], where=within_limit
    )
    return call_hits.select("call_id", F.col("hit_no").cast("int"), "ordinal")
