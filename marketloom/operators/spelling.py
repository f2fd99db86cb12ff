"""Suggesting corrections for searches that find nothing."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.operators.joins import null_safe_join
from marketloom.operators.ordering import with_row_number
from marketloom.workspace import materialize


def suggest_corrections(queries: DataFrame) -> DataFrame:
    """For each query that is not ``answered``, the most-searched answered one that is a single slip away.

    A slip is a missing, extra or wrong character, or two neighbours swapped. Texts differ by one of the first three
    exactly if cutting at most one character out of each leaves the same start and end. So queries meet in an
    equi-join on their cuts, after the answered ones have been reduced to the best for each cut. A cut is a hash and a
    query is its rank, so the work is linear in the length of the queries.
    """
    asked = queries.select("query_text", "search_count", "answered")
    ranked = materialize(
        with_row_number(asked, [F.desc("search_count"), "query_text"], "rank")
    )
    cuts = materialize(_hash_deletion_variants(ranked))
    # Size estimates ignore ``explode`` and could have the cuts broadcast.
    best = (
        cuts.filter("answered")
        .groupBy("cut")
        .agg(F.min("rank").alias("best"))
        .hint("merge")
    )
    chosen = (
        null_safe_join(cuts.filter("NOT answered"), best, ["cut"])
        .groupBy("rank")
        .agg(F.min("best").alias("best"))
    )
    suggestions = ranked.select("rank", "query_text", "search_count").toDF(
        "best", "correction", "correction_searches"
    )
    return (
        null_safe_join(ranked.join(chosen, "rank"), suggestions, ["best"])
        .filter(F.levenshtein("query_text", "correction", 2) >= 0)
        .select("query_text", "search_count", "correction", "correction_searches")
    )


def _hash_deletion_variants(queries: DataFrame) -> DataFrame:
    """Each way to cut no or one character out of a query.

    A cut is the XOR of a hash of each character before it, placed from the start, and of each one after it, placed
    from the end. Running XORs give all cuts of a query in one pass. An answered query also gets the complement of its
    whole hash, which only a swap of an unanswered one can meet.
    """
    characters = F.array_append(
        F.regexp_extract_all("query_text", F.lit("(?s)(.)")), F.lit(None).cast("string")
    )
    length = F.length("query_text").alias("length")
    places = queries.select("*", length).select(
        "rank",
        "answered",
        "length",
        F.posexplode(characters).alias("place", "character"),
    )

    def from_end(character: Column, shift: int = 0) -> Column:
        return F.xxhash64(F.col("place") + shift - F.col("length") - 1, character)

    query = Window.partitionBy("rank")
    own = F.col("character")
    so_far = query.orderBy("place")
    from_start = F.xxhash64("place", own)
    following = F.lead(own).over(so_far)
    whole = F.bit_xor(from_end(own)).over(query)
    without = _xor(
        F.bit_xor(_xor(from_start, from_end(own))).over(so_far), from_start, whole
    )
    swapped = _xor(
        whole,
        from_end(own),
        from_end(following, 1),
        from_end(following),
        from_end(own, 1),
    )
    kinds = F.array(
        _xor(without, from_end(own)),
        F.when(own.isNotNull(), without),
        F.when(F.col("answered") & own.isNull(), F.bitwise_not(whole)),
        F.when(~F.col("answered") & following.isNotNull(), F.bitwise_not(swapped)),
    )
    listed = places.select("rank", "answered", kinds.alias("cuts"))
    return listed.select("rank", "answered", F.explode("cuts").alias("cut")).dropna()


def _xor(*values: Column) -> Column:
    return reduce(lambda first, second: first.bitwiseXOR(second), values)
