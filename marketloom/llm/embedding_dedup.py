"""Near-duplicate detection for embeddings using sorted random projections (Charikar, 2002).

Each pass sorts the vectors lexicographically by the sign bits of new random projections and compares each vector with
a bounded window of its successors. Verified pairs from all passes are merged into connected components.

Identical vectors are deduplicated first. Each pass shuffles int8-quantized vectors with a bound on the quantization
error, and only pairs that remain uncertain under that bound are joined back to the full-precision vectors. The sort is
range-partitioned, so a large duplicate cluster is spread across many tasks, each emitting a spanning forest of its
pairs. A window can miss pairs in a cluster larger than itself, so vectors in a prefix bucket that exceeds the window
size are compared exactly unless already connected. Edges within each component are then counted exactly.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from marketloom.functions.scalars import finite_or_null, zero_if_null
from marketloom.llm.arrays import find_run_starts
from marketloom.llm.batches import Columns, map_groups, map_partitions
from marketloom.operators.graph import find_connected_components, find_component_roots
from marketloom.operators.joins import null_safe_join, materialize_lookup, union_all
from marketloom.workspace import Scratch, materialize_as_table

SORT_COLUMNS = ["pass", "dimensions", "key", "node"]
PREFIX_KEY = ["pass", "dimensions", "prefix"]
QUANTIZED_SCHEMA = (
    "pass int, dimensions int, key long, node binary, code binary, error float"
)
PAIR_SCHEMA = "a binary, b binary, sure boolean"
KEY_BITS = 63
# Each pass shuffles every quantized vector, so limit the number of passes that run at once.
PASSES_PER_SHUFFLE = 8
WINDOWS_PER_BATCH = 8
ROUNDING_MARGIN = 1e-9


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    window: int = 256,
    recall: float = 0.99,
    tile_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each (``vec_id``, ``embedding``) row.

    Two rows are linked only if their double-precision cosine similarity is at least ``threshold``. The number of
    passes is chosen so that a pair at the threshold is found with probability ``recall`` (higher for more similar
    pairs), regardless of data skew. ``component_id`` is the minimum id in the connected component, and the row with
    that id is kept.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Neither are vectors
    of different dimensions. Duplicate rows link to each other. A row with a null id can be linked, but never supplies
    the component id and is never kept. Sort ties are broken by content hash. Empty input gives an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    hashed = vectors.select(
        "vec_id",
        _hash_vector("embedding").alias("node"),
        F.col("embedding").alias("vector"),
    )
    with Scratch() as scratch:
        agg_exprs = [
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("least_id"),
        ]
        unique_vectors, num_vectors = scratch.counted_table(
            hashed.dropna(subset="node").groupBy("node").agg(*agg_exprs)
        )
        passes = range(estimate_num_passes(num_vectors, window, threshold, recall))
        pairs = union_all(
            _find_neighbour_pairs(
                _hash_and_quantize(unique_vectors, pass_batch, seed),
                window,
                threshold,
                scratch,
            )
            for pass_batch in batched(passes, PASSES_PER_SHUFFLE)
        )
        uncertain_pairs = pairs.filter("NOT sure").drop("sure").distinct()
        edges = (
            pairs.filter("sure")
            .drop("sure")
            .unionByName(_verify_pairs(uncertain_pairs, unique_vectors, threshold))
        )
        labels = find_connected_components(edges)
        prefixed = scratch.table(
            _with_hash_prefixes(
                unique_vectors, labels, passes, prefix_bits(num_vectors, window), seed
            )
        )
        if missed_edges := _find_hot_prefix_edges(
            prefixed, passes, window, threshold, tile_size, scratch
        ):
            labels = find_connected_components(
                union_all(
                    [labels.select("node", "component").toDF("a", "b"), *missed_edges]
                )
            )
        members = scratch.table(
            _with_core_flag(unique_vectors.join(labels, "node"), threshold)
        )
        degrees = materialize_as_table(
            _compute_degrees(members, threshold, tile_size, scratch)
        )
        isolated_duplicates = unique_vectors.filter("copies > 1").join(
            degrees, "node", "left_anti"
        )
        isolated_degrees = materialize_as_table(
            isolated_duplicates.select(
                "node", (F.col("copies") - 1).alias("n_links"), "least_id"
            )
        )
    joined = hashed.drop("vector").join(
        degrees.unionByName(isolated_degrees), "node", "left"
    )
    component_id = F.coalesce("least_id", "vec_id")
    is_kept = F.coalesce(F.col("vec_id") == component_id, F.lit(False))
    return joined.select(
        "vec_id",
        zero_if_null("n_links").alias("n_links"),
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def estimate_num_passes(
    num_vectors: int, window: int, threshold: float, recall: float
) -> int:
    """Return the number of passes needed to find a pair at the threshold with probability ``recall``.

    A pass always finds a pair whose keys share the first :func:`prefix_bits` bits. The probability of that collision
    depends only on the angle between the vectors.
    """
    collision_prob = (1 - math.acos(threshold) / math.pi) ** prefix_bits(
        num_vectors, window
    )
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def prefix_bits(num_vectors: int, window: int) -> int:
    """Return the prefix length at which uniformly distributed vectors fill at most a quarter window per bucket."""
    return math.ceil(math.log2(max(num_vectors / window, 1))) + 2


def _hash_vector(vector_col: str) -> Column:
    """Return a 128-bit hash of the vector, or null unless all its values are finite and at least one is non-zero."""
    is_valid = F.forall(
        vector_col, lambda value: finite_or_null(value).isNotNull()
    ) & F.exists(vector_col, lambda value: value != 0)
    hash_parts = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), vector_col)), 16, "0") for salt in range(2)
    )
    return F.when(is_valid, F.unhex(F.concat(*hash_parts)))


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Scale vectors of the same dimension to unit length in double precision."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_by_dimension(
    batches: Iterator[pa.RecordBatch], vector_col: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch[vector_col].value_lengths().to_numpy()
        yield from (batch.filter(lengths == length) for length in np.unique(lengths))


def _dequantize(codes: np.ndarray) -> np.ndarray:
    return codes / np.linalg.norm(codes.astype(np.float32), axis=1, keepdims=True)


def _keys(unit_vectors: np.ndarray, pass_idx: int, seed: int) -> np.ndarray:
    hyperplanes = np.random.default_rng([seed, pass_idx]).standard_normal(
        (unit_vectors.shape[1], KEY_BITS)
    )
    return (unit_vectors @ hyperplanes > 0) @ (1 << np.arange(KEY_BITS))


def _hash_and_quantize(
    unique_vectors: DataFrame, passes: Sequence[int], seed: int
) -> DataFrame:
    """Compute an LSH sort ``key`` and an int8 ``code`` for each vector and pass.

    The key packs the projection sign bits, so numeric order equals lexicographic order. The cosine similarity of two
    codes differs from that of the original vectors by at most the sum of their ``error`` values.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _split_by_dimension(batches, "vector"):
            unit_vectors = _l2_normalize(batch["vector"])
            constant_column = partial(np.full, len(batch))
            dimensions = unit_vectors.shape[1]
            codes = np.rint(
                127 * unit_vectors / np.abs(unit_vectors).max(1)[:, None]
            ).astype(np.int8)
            errors = (
                np.linalg.norm(unit_vectors - _dequantize(codes), axis=1)
                + (dimensions + 2) * np.finfo(np.float32).eps
            )
            common_columns = {
                "dimensions": constant_column(dimensions),
                "node": batch["node"],
                "code": pa.array(map(bytes, codes)),
            }
            for pass_idx in passes:
                keys = _keys(unit_vectors, pass_idx, seed)
                yield {
                    **common_columns,
                    "error": errors.astype(np.float32),
                    "pass": constant_column(pass_idx),
                    "key": keys,
                }

    return map_partitions(
        unique_vectors.select("node", "vector"), project, QUANTIZED_SCHEMA
    )


def _find_neighbour_pairs(
    quantized: DataFrame, window: int, threshold: float, scratch: Scratch
) -> DataFrame:
    """Apply :func:`_find_pairs_in_window` across the global sort order.

    Each range partition also emits its first and last window of rows. The two windows at each partition boundary are
    compared in a second step, so pairs that span partitions are not missed.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        def tag_boundary_rows(rows: pa.RecordBatch, boundary_id: int) -> Columns:
            return {
                "pair": pa.nulls(len(rows)),
                "row": rows.to_struct_array(),
                "seam": np.full(len(rows), boundary_id),
            }

        partition_id, chunk_size, rows_seen, carryover = (
            TaskContext.get().partitionId(),
            window * WINDOWS_PER_BATCH,
            0,
            [],
        )
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            yield tag_boundary_rows(chunk[: max(window - rows_seen, 0)], partition_id)
            rows = pa.concat_batches([*carryover, chunk])
            pairs = pa.record_batch(
                _find_pairs_in_window(rows, window, threshold)
            ).to_struct_array()
            yield {
                "pair": pairs,
                "row": pa.nulls(len(pairs)),
                "seam": pa.nulls(len(pairs)),
            }
            rows_seen, carryover = rows_seen + len(chunk), [rows[-window:]]
        yield from (tag_boundary_rows(rows, partition_id + 1) for rows in carryover)

    def scan_boundary(rows: pa.Table) -> Columns:
        (sorted_rows,) = (
            rows.sort_by([(name, "ascending") for name in SORT_COLUMNS])
            .combine_chunks()
            .to_batches()
        )
        return _find_pairs_in_window(sorted_rows, window, threshold)

    partitioned = quantized.repartitionByRange(*SORT_COLUMNS).sortWithinPartitions(
        *SORT_COLUMNS
    )
    scanned = scratch.table(
        map_partitions(
            partitioned,
            scan_partition,
            f"pair struct<{PAIR_SCHEMA}>, row struct<{QUANTIZED_SCHEMA}>, seam int",
        )
    )
    boundaries = scanned.dropna(subset="seam").select("seam", "row.*").groupBy("seam")
    return (
        scanned.dropna(subset="pair")
        .select("pair.*")
        .unionByName(scratch.table(map_groups(boundaries, scan_boundary, PAIR_SCHEMA)))
    )


def _find_pairs_in_window(
    rows: pa.RecordBatch, window: int, threshold: float
) -> Columns:
    """Find similar pairs at most ``window`` rows apart.

    Return a spanning forest of the definite matches (flagged ``sure``), plus uncertain pairs that could merge its trees.
    """
    errors = rows["error"].to_numpy()
    codes = rows["code"].to_numpy(zero_copy_only=False)
    candidates = []
    for run_start, run_end in pairwise(
        [
            *find_run_starts(rows["pass"].to_numpy(), rows["dimensions"].to_numpy()),
            len(rows),
        ]
    ):
        unit_vectors = _dequantize(
            np.frombuffer(b"".join(codes[run_start:run_end]), np.int8).reshape(
                run_end - run_start, -1
            )
        )
        for offset in range(0, len(unit_vectors), window):
            cosines = (
                unit_vectors[offset : offset + window]
                @ unit_vectors[offset : offset + 2 * window].T
            )
            a, b = np.divmod(
                np.flatnonzero(cosines >= threshold - 2 * errors.max()),
                cosines.shape[1],
            )
            a, b = (side[(a < b) & (b <= a + window)] for side in (a, b))
            candidates.append(
                (
                    run_start + offset + a,
                    run_start + offset + b,
                    cosines[a, b] - threshold,
                )
            )
    a, b, margins = map(np.concatenate, zip(*candidates))
    is_definite = margins >= errors[a] + errors[b]
    is_possible = margins >= -errors[a] - errors[b]
    roots = find_component_roots(len(rows), a[is_definite], b[is_definite])
    non_roots = np.flatnonzero(roots != np.arange(len(rows)))
    is_uncertain = is_possible & (roots[a] != roots[b])
    a, b = np.concatenate([non_roots, a[is_uncertain]]), np.concatenate(
        [roots[non_roots], b[is_uncertain]]
    )
    return {
        "a": rows["node"].take(a),
        "b": rows["node"].take(b),
        "sure": np.arange(len(a)) < len(non_roots),
    }


def _verify_pairs(
    pairs: DataFrame, unique_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Keep the pairs whose full-precision cosine similarity is at least ``threshold``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _split_by_dimension(batches, "a_vector"):
            matches = batch.filter(
                (
                    _l2_normalize(batch["a_vector"]) * _l2_normalize(batch["b_vector"])
                ).sum(1)
                >= threshold
            )
            yield {"a": matches["a"], "b": matches["b"]}

    for side in "ab":
        pairs = (
            unique_vectors.select("node", "vector")
            .toDF(side, f"{side}_vector")
            .join(materialize_lookup(pairs), side)
        )
    return map_partitions(pairs, verify, "a binary, b binary")


def _with_hash_prefixes(
    unique_vectors: DataFrame,
    labels: DataFrame,
    passes: range,
    num_bits: int,
    seed: int,
) -> DataFrame:
    """Return each ``vector`` with its current ``component`` and ``prefixes``, the leading bits of its key per pass."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _split_by_dimension(batches, "vector"):
            unit_vectors = _l2_normalize(batch["vector"])
            keys = np.column_stack(
                [_keys(unit_vectors, pass_idx, seed) for pass_idx in passes]
            ) >> (KEY_BITS - num_bits)
            prefixes = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(passes), keys.ravel()
            )
            yield {
                "component": batch["component"],
                "vector": batch["vector"],
                "prefixes": prefixes,
            }

    labelled = unique_vectors.join(labels, "node", "left").select(
        F.coalesce("component", "node").alias("component"), "vector"
    )
    vector_type = labelled.schema["vector"].dataType.simpleString()
    return map_partitions(
        labelled,
        project,
        f"component binary, vector {vector_type}, prefixes array<long>",
    )


def _find_hot_prefix_edges(
    prefixed: DataFrame,
    passes: range,
    window: int,
    threshold: float,
    tile_size: int,
    scratch: Scratch,
) -> list[DataFrame]:
    """Return non-empty DataFrames of cross-component edges in prefix buckets with more than ``window`` vectors.

    Members of a bucket's largest component need not be compared with each other, so a large near-duplicate cluster
    costs only its size times the number of other vectors in the bucket.
    """

    def find_tile_edges(tile: pa.Table) -> Columns:
        unit_vectors = _l2_normalize(tile["vector"].combine_chunks())
        is_row = tile["as_row"].to_numpy()
        encoded = tile["component"].combine_chunks().dictionary_encode()
        components = encoded.dictionary
        codes = encoded.indices.to_numpy()
        a, b = np.nonzero(
            (unit_vectors[is_row] @ unit_vectors[~is_row].T >= threshold)
            & (codes[is_row, None] != codes[~is_row])
        )
        roots = find_component_roots(
            len(components), codes[is_row][a], codes[~is_row][b]
        )
        non_roots = np.flatnonzero(roots != np.arange(len(components)))
        return {"a": components.take(non_roots), "b": components.take(roots[non_roots])}

    prefix_per_pass = F.posexplode("prefixes").alias("pass", "prefix")
    exploded = prefixed.select(
        "component", "vector", F.size("vector").alias("dimensions"), prefix_per_pass
    )
    counts_by_bucket = (
        exploded.groupBy(*PREFIX_KEY, "component").count().groupBy(*PREFIX_KEY)
    )
    hot_buckets = scratch.table(
        counts_by_bucket.agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.ceil((F.sum("count") - F.max("count")) / tile_size).alias("tile_rows"),
            F.ceil(F.sum("count") / tile_size).alias("tile_columns"),
        ).filter((F.col("size") > window) & (F.col("tile_rows") > 0))
    )
    edge_dfs = []
    for pass_batch in (
        () if hot_buckets.isEmpty() else batched(passes, PASSES_PER_SHUFFLE)
    ):
        members = exploded.join(
            hot_buckets.filter(F.col("pass").isin(*pass_batch)), PREFIX_KEY
        )
        tiles = _group_into_tiles(
            members,
            F.col("component") != F.col("largest"),
            PREFIX_KEY,
            ["component", "vector"],
        )
        edge_dfs.append(
            scratch.table(map_groups(tiles, find_tile_edges, "a binary, b binary"))
        )
    return [edges for edges in edge_dfs if not edges.isEmpty()]


def _group_into_tiles(
    members: DataFrame,
    is_row: Column,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
) -> GroupedData:
    """Split each group's comparison matrix (``is_row`` members by all members) into ``tile_rows`` by ``tile_columns`` tiles."""

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        """Hash each member to one tile along ``hash_axis`` and replicate it to every tile along ``replica_axis``."""
        hash_idx = F.pmod(F.xxhash64("vector"), f"tile_{hash_axis}s").alias(hash_axis)
        replica_idx = F.explode(
            F.sequence(F.lit(0), F.col(f"tile_{replica_axis}s") - 1)
        ).alias(replica_axis)
        return df.select(
            *group_cols,
            *value_cols,
            F.lit(hash_axis == "row").alias("as_row"),
            hash_idx,
            replica_idx,
        )

    tiles = assign_tiles(members.filter(is_row), "row", "column").unionByName(
        assign_tiles(members, "column", "row")
    )
    return tiles.groupBy(*group_cols, "row", "column")


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    """Flag members as ``core`` if they lie within half the threshold angle of their component's centroid.

    By the triangle inequality any two core members are linked, so they need not be compared with each other.
    """

    def dot(left_col: str, right_col: str) -> Column:
        products = F.zip_with(left_col, right_col, lambda a, b: a.cast("double") * b)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    scaled = members.withColumn(
        "scale", F.try_divide(F.lit(1), F.sqrt(dot("vector", "vector")))
    )
    exploded = scaled.select(
        "component", "copies", "scale", F.posexplode("vector").alias("axis", "value")
    )
    sums = exploded.groupBy("component", "axis").agg(
        F.expr("sum(copies * scale * value)").alias("value")
    )
    sorted_by_axis = F.sort_array(F.collect_list(F.struct("axis", "value")))
    centroids = sums.groupBy("component").agg(sorted_by_axis["value"].alias("mean"))
    cosine = finite_or_null(
        F.try_divide(
            dot("vector", "mean") * F.col("scale"), F.sqrt(dot("mean", "mean"))
        )
    )
    is_core = F.coalesce(
        cosine >= math.cos(math.acos(threshold) / 2) + ROUNDING_MARGIN, F.lit(False)
    )
    return null_safe_join(scaled, centroids, ["component"]).select(
        *members.columns, is_core.alias("core")
    )


def _compute_degrees(
    members: DataFrame, threshold: float, tile_size: int, scratch: Scratch
) -> DataFrame:
    """Compute each member's degree (``n_links``) and its component's ``least_id``, comparing non-core members in tiles."""
    component_stats = scratch.table(
        members.groupBy("component").agg(
            F.min("least_id").alias("least_id"),
            F.sum(F.when(F.col("core"), F.col("copies"))).alias("core_copies"),
            F.ceil(F.count_if(~F.col("core")) / tile_size).alias("tile_rows"),
            F.ceil(F.count("*") / tile_size).alias("tile_columns"),
        )
    )
    members = members.drop("least_id")
    implied_links = (
        F.when(F.col("core"), F.col("core_copies")).otherwise(F.col("copies")) - 1
    )
    base_degrees = members.join(component_stats, "component").select(
        "node", implied_links.alias("n_links"), "least_id"
    )
    components_to_tile = component_stats.filter("tile_rows > 0")
    if components_to_tile.isEmpty():
        return base_degrees

    def count_tile_edges(tile: pa.Table) -> Columns:
        unit_vectors = _l2_normalize(tile["vector"].combine_chunks())
        nodes = tile["node"].combine_chunks()
        is_row, is_core, copies = (
            tile[name].to_numpy() for name in ("as_row", "core", "copies")
        )
        codes = nodes.dictionary_encode().indices.to_numpy()
        adjacency = (unit_vectors[is_row] @ unit_vectors[~is_row].T >= threshold) & (
            codes[is_row, None] != codes[~is_row]
        )
        degrees = np.zeros(len(tile), np.int64)
        degrees[is_row], degrees[~is_row] = (
            adjacency @ copies[~is_row],
            (copies[is_row] @ adjacency) * is_core[~is_row],
        )
        return {"node": nodes, "n_links": degrees}

    members_to_tile = members.join(components_to_tile, "component")
    tiles = _group_into_tiles(
        members_to_tile,
        ~F.col("core"),
        ["component"],
        ["node", "vector", "copies", "core"],
    )
    tile_degrees = map_groups(tiles, count_tile_edges, "node binary, n_links long")
    degrees_by_node = union_all([base_degrees, tile_degrees]).groupBy("node")
    return degrees_by_node.agg(
        F.sum("n_links").alias("n_links"), F.min("least_id").alias("least_id")
    )
