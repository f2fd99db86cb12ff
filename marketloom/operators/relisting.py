"""Entity resolution for products that sellers relist under a new id or SKU.

Each listing links a product id to a SKU. Keys in the same connected component identify the same product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.scalars import ColumnOrName
from marketloom.operators import graph
from marketloom.operators.denylist import explode_keys
from marketloom.operators.joins import null_safe_join, union_all
from marketloom.schemas import PRODUCT_KEYS
from marketloom.workspace import materialize

# Placeholders that sellers use for a missing key. They are treated as null and never link listings.
PLACEHOLDER_KEYS = ("", "-")


def build_component_links(*listings: DataFrame) -> DataFrame:
    """Return the distinct ``product_id`` and ``sku`` pairs with their connected ``component``. A missing SKU is null.

    Only SKUs shared by multiple ids produce edges, so the graph covers a small subset of the links.
    """
    key_cols = [
        F.when(~F.col(key).isin(*PLACEHOLDER_KEYS), F.col(key)).alias(key)
        for key in PRODUCT_KEYS
    ]
    links = materialize(
        union_all(df.select(*key_cols) for df in listings)
        .dropna(subset="product_id")
        .distinct()
    )
    shared_skus = (
        links.dropna()
        .groupBy("sku")
        .agg(F.min("product_id").alias("b"), F.count("*").alias("ids"))
        .filter("ids > 1")
    )
    edges = null_safe_join(
        links, shared_skus, ["sku"], where=F.col("product_id") != F.col("b")
    ).withColumnRenamed("product_id", "a")
    labelled_links = null_safe_join(
        links,
        graph.find_connected_components(edges).withColumnRenamed("node", "product_id"),
        ["product_id"],
        "left",
    )
    return labelled_links.withColumn("component", F.coalesce("component", "product_id"))


def summarize_identity_groups(links: DataFrame) -> DataFrame:
    """For each product id in :func:`build_component_links`, return its group's minimum id, id count and SKU count."""
    members = links.select("product_id", "component").distinct()
    groups = members.groupBy("component").agg(
        F.min("product_id").alias("group_id"), F.count("*").alias("ids")
    )
    sku_counts = links.groupBy("component").agg(F.count_distinct("sku").alias("skus"))
    return null_safe_join(
        members, groups.join(sku_counts, "component"), ["component"]
    ).drop("component")


def find_ban_evasion_keys(
    links: DataFrame,
    denylist: DataFrame,
    max_local_size: int = graph.MAX_LOCAL_COMPONENT_SIZE,
) -> DataFrame:
    """Find keys that are not denylisted but are connected to a denylisted key by :func:`build_component_links`.

    Each key is returned with its nearest denylist entry and the number of hops to it.
    """

    def build_node_id(kind: Column, key: ColumnOrName) -> Column:
        return F.concat(kind, F.lit(":"), key)

    endpoints = (
        build_node_id(F.lit(key), key).alias(endpoint)
        for key, endpoint in zip(PRODUCT_KEYS, "ab")
    )
    edges = links.dropna().select("component", *endpoints)
    entries_by_node = explode_keys(denylist, "entry_seq").groupBy(
        build_node_id(F.col("kind"), "key").alias("node")
    )
    reachable_nodes = graph.find_nearest_sources(
        edges, entries_by_node.agg(F.min("entry_seq").alias("source")), max_local_size
    )
    node_parts = F.split("node", ":", 2)
    return reachable_nodes.filter(F.col("hops") > 0).select(
        node_parts[0].alias("kind"),
        node_parts[1].alias("linked_key"),
        "hops",
        F.col("source").alias("entry_seq"),
    )
