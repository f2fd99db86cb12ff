"""Connected components and shortest distances over undirected edges ``(a, b)``.

Each iteration is materialized as a table, so query plans stay short and executor loss recomputes at most one iteration.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.scalars import INFINITY
from marketloom.operators.joins import null_safe_join, union_all
from marketloom.workspace import Scratch, materialize_as_table, distribute_package

EDGES_PER_BLOCK = 1_000_000
MAX_LOCAL_COMPONENT_SIZE = 100_000
SHRINK_RATIO_THRESHOLD = 0.95


def find_connected_components(
    edges: DataFrame, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, identified by the component's smallest node.

    Each iteration draws a new random ranking and merges every node into the lowest-ranked node it is connected to
    within a block of edges. This removes a constant fraction of the nodes, so even long chains take a logarithmic
    number of iterations, and high-degree nodes are spread across tasks. The final iteration runs once the edges fit
    in a single block. No task holds more than ``block_size`` edges at a time.
    """
    distribute_package(edges.sparkSession)
    with Scratch() as scratch:
        merge_history: list[DataFrame] = []
        edges, edge_count = scratch.counted_table(edges.select("a", "b"))
        while edge_count > block_size:
            rank = partial(F.xxhash64, F.lit(len(merge_history)))
            roots = _find_block_components(edges, rank, block_size).groupBy("node")
            min_rank_root = F.min(F.struct(rank("component"), "component"))["component"]
            merge_history.append(
                scratch.table(roots.agg(min_rank_root.alias("component")))
            )
            edges, edge_count = scratch.counted_table(
                _contract_edges(edges, merge_history[-1])
            )
        labels = _find_block_components(edges.coalesce(1), F.col, block_size)
        for merges in reversed(merge_history):
            joined_df = null_safe_join(
                merges, labels.toDF("component", "final"), ["component"], "left"
            )
            labels = scratch.table(
                joined_df.select(
                    "node", F.coalesce("final", "component").alias("component")
                )
            )
        if merge_history:
            min_nodes = labels.groupBy("component").agg(F.min("node").alias("least"))
            labels = null_safe_join(labels, min_nodes, ["component"]).select(
                "node", F.col("least").alias("component")
            )
        return materialize_as_table(labels)


def find_component_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node 0 to ``size - 1``, given edges ``(a[i], b[i])``."""
    roots = np.arange(size)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return roots


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, local_limit: int = MAX_LOCAL_COMPONENT_SIZE
) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``node``.

    Ties go to the smallest source. ``edges`` must include a ``component`` column; ``sources`` has a unique string
    ``node`` and a long ``source``. Components with at most ``local_limit`` edges are searched within a single task,
    and larger ones with distributed joins.
    """
    distribute_package(edges.sparkSession)
    for endpoint in ("a", "b"):
        edges = null_safe_join(
            edges, sources.toDF(endpoint, f"{endpoint}_source"), [endpoint], "left"
        )
    edges = materialize_as_table(edges)
    has_source = F.bool_or(F.coalesce("a_source", "b_source").isNotNull())
    sizes = materialize_as_table(
        edges.groupBy("component")
        .agg(F.count("*").alias("size"), has_source.alias("sourced"))
        .filter("sourced")
    )
    small_components = sizes.filter(F.col("size") <= local_limit)
    large_components = sizes.filter(F.col("size") > local_limit)
    edges_by_component = (
        null_safe_join(edges, small_components, ["component"], "left_semi")
        .groupBy("component")
        .agg(F.collect_list(F.struct("a", "b", "a_source", "b_source")).alias("edges"))
    )
    local_results = edges_by_component.mapInArrow(
        _run_local_bfs, "node string, hops int, source long"
    )
    if large_components.isEmpty():
        return local_results
    return local_results.unionByName(
        _run_distributed_shortest_paths(
            null_safe_join(edges, large_components, ["component"], "left_semi")
        )
    )


def _find_block_components(
    edges: DataFrame, rank: Callable[[str], Column], block_size: int
) -> DataFrame:
    """Label each node with the lowest-ranked node it is connected to within each block of edges."""
    node_type = edges.schema["a"].dataType.simpleString()
    ranked_edges = edges.select(
        "a", "b", rank("a").alias("a_rank"), rank("b").alias("b_rank")
    )
    return ranked_edges.mapInArrow(
        partial(_label_block_components, block_size),
        f"node {node_type}, component {node_type}",
    )


def _label_block_components(
    block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches, block_size):
        endpoints = pa.concat_tables(
            block.select([f"{endpoint}_rank", endpoint]).rename_columns(
                ["rank", "node"]
            )
            for endpoint in "ab"
        )
        distinct_nodes = endpoints.group_by(
            ["rank", "node"], use_threads=False
        ).aggregate([])
        nodes = distinct_nodes.sort_by([("rank", "ascending"), ("node", "ascending")])[
            "node"
        ].combine_chunks()
        a, b = (pc.index_in(block[endpoint], nodes).to_numpy() for endpoint in "ab")
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes.take(find_component_roots(len(nodes), a, b)),
            }
        )


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Rechunk record batches into tables of at most ``size`` rows."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        while len(table) > size:
            yield table.slice(0, size)
            table = table.slice(size)
        pending_batches = table.to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each endpoint with its component, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        joined_df = null_safe_join(
            edges, merges.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined_df.withColumn(endpoint, F.col("component")).drop("component")
    cross_edges = edges.filter(F.col("a") != F.col("b"))
    return cross_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _run_local_bfs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run a multi-source breadth-first search over each batch of small components."""
    for batch in batches:
        a, b, a_source, b_source = batch["edges"].flatten().flatten()
        endpoints = pa.concat_arrays([a, b]).dictionary_encode()
        sources = pa.concat_arrays([a_source, b_source])
        node_ids = endpoints.indices.to_numpy()
        num_nodes = len(endpoints.dictionary)
        sort_order = np.argsort(node_ids, kind="stable")
        offsets = np.searchsorted(node_ids[sort_order], np.arange(num_nodes + 1))
        adjacency = pa.LargeListArray.from_arrays(
            offsets, np.roll(node_ids, len(a))[sort_order]
        )

        hops = np.full(num_nodes, -1, np.int32)
        nearest_source = np.full(num_nodes, np.iinfo(np.int64).max)
        next_nodes = node_ids[sources.is_valid().to_numpy(zero_copy_only=False)]
        candidate_sources = sources.drop_null().to_numpy()
        distance = 0
        while len(next_nodes):
            np.minimum.at(nearest_source, next_nodes, candidate_sources)
            frontier = np.unique(next_nodes)
            hops[frontier], distance = distance, distance + 1
            neighbours = adjacency.take(frontier)
            next_nodes = neighbours.flatten().to_numpy()
            candidate_sources = np.repeat(
                nearest_source[frontier], neighbours.value_lengths()
            )
            unvisited = hops[next_nodes] < 0
            next_nodes = next_nodes[unvisited]
            candidate_sources = candidate_sources[unvisited]
        yield pa.record_batch(
            {"node": endpoints.dictionary, "hops": hops, "source": nearest_source}
        ).filter(hops >= 0)


def _run_distributed_shortest_paths(edges: DataFrame) -> DataFrame:
    """Relax ``(hops, source)`` labels along arcs until convergence, writing only improved labels in each iteration.

    Relaxation alone takes one iteration per hop, so chains and trees are first shortened by contracting nodes of
    degree at most two, a constant fraction per iteration. Contracted nodes are labelled afterwards in reverse order.
    """
    bidirectional_edges = union_all(
        edges.select(src, dst, f"{src}_source").toDF("node", "to", "source")
        for src, dst in ("ab", "ba")
    )
    initial_label = F.struct(F.lit(0).alias("hops"), "source").alias("label")
    with Scratch() as scratch:
        labels = [
            scratch.table(
                _get_min_labels(
                    bidirectional_edges.filter(F.col("source").isNotNull()).select(
                        "node", initial_label
                    )
                )
            )
        ]
        arcs, arc_count = scratch.counted_table(
            bidirectional_edges.select(
                "node", "to", F.lit(1).alias("length")
            ).distinct()
        )

        def relax(known_labels: DataFrame, active_arcs: DataFrame) -> DataFrame:
            current_labels = union_all(labels).toDF("node", "held")
            not_improved = F.col("held") <= F.col("label")
            improved_labels = null_safe_join(
                _get_min_labels(_propagate_labels(known_labels, active_arcs)),
                current_labels,
                ["node"],
                "left_anti",
                where=not_improved,
            )
            labels.append(scratch.table(improved_labels))
            return labels[-1]

        contractions, prev_arc_count = [], INFINITY
        while 0 < arc_count <= SHRINK_RATIO_THRESHOLD * prev_arc_count:
            outgoing_arcs = scratch.table(
                null_safe_join(
                    arcs,
                    _find_contractible_nodes(arcs, seed=len(contractions)),
                    ["node"],
                    "left_semi",
                )
            )
            relax(union_all(labels), outgoing_arcs)
            contractions.append(
                outgoing_arcs.select(
                    F.col("to").alias("node"), F.col("node").alias("to"), "length"
                )
            )
            prev_arc_count, (arcs, arc_count) = arc_count, scratch.counted_table(
                _contract_nodes(arcs, outgoing_arcs)
            )

        frontier = union_all(labels)
        while not frontier.isEmpty():
            frontier = relax(frontier, arcs)
        for incoming_arcs in reversed(contractions):
            relax(union_all(labels), incoming_arcs)
        return materialize_as_table(
            _get_min_labels(union_all(labels)).select("node", "label.*")
        )


def _find_contractible_nodes(arcs: DataFrame, seed: int) -> DataFrame:
    """Return an independent set of nodes with degree at most two."""
    low_degree_nodes = (
        arcs.groupBy("node").count().filter(F.col("count") <= 2).select("node")
    )

    def rank(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(seed)).alias("draw"),
            F.col(node_col).alias("name"),
        )

    outranked_df = null_safe_join(
        arcs.filter(rank("to") < rank("node")),
        low_degree_nodes.toDF("to"),
        ["to"],
        "left_semi",
    )
    return null_safe_join(
        low_degree_nodes, outranked_df.select("node").distinct(), ["node"], "left_anti"
    )


def _contract_nodes(arcs: DataFrame, outgoing_arcs: DataFrame) -> DataFrame:
    """Remove the start nodes of ``outgoing_arcs`` and connect each one's neighbours with shortcut arcs."""
    removed_nodes = outgoing_arcs.select("node")
    remaining_arcs = null_safe_join(
        null_safe_join(arcs, removed_nodes, ["node"], "left_anti"),
        removed_nodes.toDF("to"),
        ["to"],
        "left_anti",
    )
    neighbour = F.struct("to", "length")
    neighbour_pairs = (
        outgoing_arcs.groupBy("node")
        .agg(F.min(neighbour).alias("a"), F.max(neighbour).alias("b"))
        .filter(F.col("a.to") != F.col("b.to"))
    )
    length = F.col("a.length") + F.col("b.length")
    shortcuts = [
        neighbour_pairs.select(f"{src}.to", f"{dst}.to", length).toDF(*arcs.columns)
        for src, dst in ("ab", "ba")
    ]
    return (
        union_all([remaining_arcs, *shortcuts])
        .groupBy("node", "to")
        .agg(F.min("length").alias("length"))
    )


def _propagate_labels(labels: DataFrame, arcs: DataFrame) -> DataFrame:
    propagated_label = F.col("label").withField(
        "hops", F.col("label.hops") + F.col("length")
    )
    return null_safe_join(arcs, labels, ["node"]).select(
        F.col("to").alias("node"), propagated_label.alias("label")
    )


def _get_min_labels(candidate_labels: DataFrame) -> DataFrame:
    return candidate_labels.groupBy("node").agg(F.min("label").alias("label"))
