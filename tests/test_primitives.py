"""Compare the skew-resistant primitives with brute-force reference implementations."""

from collections import Counter, defaultdict, deque
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from marketloom.operators import budget, graph, matching
from marketloom.operators.ordering import (
    SLICE_COLUMN,
    Sliced,
    as_of_join,
    max_of,
    with_row_number,
    sum_of,
)
from marketloom.workspace import Scratch
from tests.support import make_df, collect_sorted_rows

SEARCH_SCHEMA = "phrase string, weight long, depth int, tightest double, loosest double"


def test_hot_key_is_split_and_running_aggregates_span_slices(spark, as_if_large):
    rng = Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "z", None]), position, rng.randrange(100))
        for position in range(600)
    ]
    sliced = Sliced.of(
        make_df(spark, "key string, place int, value int", rows), ["key"], ["place"]
    )
    assert (
        sliced.rows.filter("key = 'hot'").select(SLICE_COLUMN).distinct().count() >= 5
    )

    expected = {}
    for key in ("hot", "a", "z", None):
        positions, values = zip(*(row[1:] for row in rows if row[0] == key))
        expected |= zip(
            positions,
            zip(accumulate(values, initial=0), [None, *accumulate(values, max)]),
        )
    totals_df = sliced.with_preceding(
        total=sum_of("value"), top=max_of("value")
    ).result()
    assert {row.place: (row.total, row.top) for row in totals_df.collect()} == expected


def test_row_numbers_are_consecutive(spark, either_size):
    values = Random(2).sample(range(-(2**61), 2**61), 300)
    result_df = with_row_number(
        make_df(spark, "value long", zip(values)), ["value"], "place"
    )
    assert collect_sorted_rows(result_df, "place", "value") == list(
        enumerate(sorted(values), 1)
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_event(spark, as_if_large, forward):
    rng = Random(3)
    probes = [
        (rng.choice("aaab"), rng.choice([20] * 20 + list(range(40))), probe_id)
        for probe_id in range(200)
    ]
    events = [
        (rng.choice("aac"), time, time) for time in rng.choices(range(5, 35), k=12)
    ]
    joined_df = as_of_join(
        make_df(spark, "key string, time int, number int", probes),
        make_df(spark, "key string, time int, match int", events),
        ["key"],
        "time",
        forward,
    )

    def find_nearest_time(key, time):
        times = [
            ts
            for event_key, ts, _ in events
            if event_key == key and (ts >= time if forward else ts <= time)
        ]
        return (min if forward else max)(times, default=None)

    assert dict(collect_sorted_rows(joined_df, "number", "match")) == {
        probe_id: find_nearest_time(key, time) for key, time, probe_id in probes
    }


@pytest.mark.parametrize("shards", [1, 3])
def test_each_matching_text_phrase_pair_is_returned_once(spark, shards):
    rng = Random(4)
    texts = [
        "",
        "a" * 5000 + "the very end",
        *("".join(rng.choices("abё🙂 .\n", k=rng.randrange(30))) for _ in range(80)),
    ]
    phrases = {
        "",
        "the very end",
        "absent",
        *(
            text[start : start + rng.randrange(12)]
            for text in texts
            for start in (0, 7)
        ),
    }
    phrases_df = make_df(
        spark, SEARCH_SCHEMA, ((phrase, 2, 1000, 0.0, 0.0) for phrase in phrases)
    )
    searches = replace(matching.Searches.of(phrases_df), shards=shards)
    texts_df = make_df(spark, "ordinal long, text string", enumerate(texts)).withColumn(
        "amount", F.lit(0.0)
    )
    expected = sorted(
        (ordinal, phrase)
        for ordinal, text in enumerate(texts)
        for phrase in phrases
        if phrase in text
    )
    assert (
        collect_sorted_rows(
            searches.rows.join(searches.contenders(texts_df), "search_id"),
            "ordinal",
            "phrase",
        )
        == expected
    )

    hits_by_text, hits_by_phrase = (Counter(column) for column in zip(*expected))
    first_ordinals = {phrase: ordinal for ordinal, phrase in reversed(expected)}
    totals = collect_sorted_rows(
        searches.rows.join(searches.totals(texts_df), "search_id"),
        "phrase",
        "hit_count",
        "first_ordinal",
    )
    assert totals == sorted(
        (phrase, count, first_ordinals[phrase])
        for phrase, count in hits_by_phrase.items()
    )
    assert collect_sorted_rows(searches.demand(texts_df)) == sorted(
        (ordinal, count, 2 * count) for ordinal, count in hits_by_text.items()
    )


@pytest.mark.parametrize("size", [100, 1000])
def test_scan_output_grows_linearly_when_all_pairs_match(spark, monkeypatch, size):
    searches = matching.Searches.of(
        make_df(
            spark, SEARCH_SCHEMA, (("a" * n, 1, 3, 0.0, 0.0) for n in range(size // 10))
        )
    )
    texts_df = spark.range(size, numPartitions=2).selectExpr(
        "id AS ordinal", "repeat('a', 100) AS text", "0D AS amount"
    )
    output_counts = []
    monkeypatch.setattr(
        matching, "materialize", lambda df: output_counts.append(df.count()) or df
    )
    for scan in (searches.totals, searches.demand, searches.contenders):
        scan(texts_df)
    assert output_counts == [2 * size // 10, size, 2 * 3 * size // 10]


@pytest.mark.parametrize(
    "dearer_is_better", [False, True], ids=["random", "nothing_can_be_pruned"]
)
def test_top_k_within_budget_matches_brute_force(spark, either_size, dearer_is_better):
    rng = Random(5)
    max_k_by_group = {"big": 4, "small": 30, "bare": 2}
    items = [
        (
            group,
            float(300 - ordinal if dearer_is_better else rng.randrange(300)),
            0 if dearer_is_better else rng.randrange(3),
            ordinal,
            max_k_by_group[group],
        )
        for ordinal, group in enumerate(rng.choices(["big", "small"], [10, 1], k=300))
    ]
    requests = [
        (
            request_id,
            group,
            float(rng.randrange(-9, 310)),
            rng.randint(1, max_k_by_group[group]),
        )
        for request_id, group in enumerate(rng.choices(list(max_k_by_group), k=90))
    ]
    top_k_df = budget.top_k_within_budget(
        budget.contenders(
            make_df(
                spark,
                "shelf string, amount double, tier int, ordinal long, depth int",
                items,
            )
        ),
        make_df(spark, "number int, shelf string, amount double, depth int", requests),
    )
    assert {row.number: list(map(tuple, row.best)) for row in top_k_df.collect()} == {
        request_id: sorted(
            item[2:4] for item in items if item[0] == group and item[1] <= max_price
        )[:k]
        for request_id, group, max_price, k in requests
    }


def make_mixed_graph_edges():
    """Return edges and sources for a long chain, a star, a ring, a dense cluster and pairs, with random node IDs."""
    rng = Random(6)
    nodes = [f"n{number}" for number in rng.sample(range(10_000), 400)]
    chain = nodes[:200]
    star = nodes[200:300]
    ring = nodes[300:340]
    cluster = nodes[340:360]
    pairs = nodes[360:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *(tuple(rng.sample(cluster, 2)) for _ in range(50)),
        (ring[9], cluster[0]),
        *zip(pairs[::2], pairs[1::2]),
    ]
    rng.shuffle(edges)
    return edges, {
        chain[0]: 5,
        chain[60]: 2,
        star[4]: 9,
        star[5]: 8,
        ring[0]: 1,
        pairs[0]: 7,
        "alone": 3,
    }


def compute_hop_distances(edges, start):
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    hops, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour in set(neighbours[node]) - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


@pytest.fixture
def written_tables(monkeypatch):
    """Record the columns, row count, estimated size and files of each scratch table, in write order."""
    table_stats, original_table = [], Scratch.table

    def table_spy(scratch, df):
        stored_df = original_table(scratch, df)
        estimated_bytes = (
            stored_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        table_stats.append(
            SimpleNamespace(
                columns=stored_df.columns,
                rows=stored_df.count(),
                estimate=estimated_bytes,
            )
        )
        table_stats[-1].files = [
            Path(urlparse(uri).path) for uri in stored_df.inputFiles()
        ]
        return stored_df

    monkeypatch.setattr(Scratch, "table", table_spy)
    return table_stats


@pytest.mark.parametrize("block_size", [20, 10_000])
def test_finds_connected_components_across_partitions(spark, as_if_large, block_size):
    edges, _ = make_mixed_graph_edges()
    nodes_by_component = defaultdict(set)
    edges_df = make_df(spark, "a string, b string", edges).repartition(8)
    for node, component in collect_sorted_rows(
        graph.find_connected_components(edges_df, block_size)
    ):
        nodes_by_component[component].add(node)
    assert sum(map(len, nodes_by_component.values())) == len(
        {node for edge in edges for node in edge}
    )
    assert all(
        nodes == compute_hop_distances(edges, root).keys() and root == min(nodes)
        for root, nodes in nodes_by_component.items()
    )


def test_long_chain_converges_quickly_with_small_size_estimates_and_scratch_cleanup(
    spark, written_tables
):
    chain_df = (
        spark.range(5000).selectExpr("id AS a", "id + 1 AS b").orderBy(F.hash("a"))
    )
    assert collect_sorted_rows(
        graph.find_connected_components(chain_df, block_size=200)
        .groupBy("component")
        .count()
    ) == [(0, 5001)]
    assert (
        3 < len(written_tables) < 30
        and max(table.estimate for table in written_tables) < 1_000_000
    )
    assert not any(
        path.exists() for table in written_tables[:-1] for path in table.files
    )


def test_bfs_writes_only_frontier_per_iteration(spark, written_tables):
    num_layers = 10
    edges = [
        (f"{a}{layer}", f"{b}{layer + 1}", "ladder")
        for layer in range(num_layers - 1)
        for a in "xyz"
        for b in "xyz"
    ]
    nearest_df = graph.find_nearest_sources(
        make_df(spark, "a string, b string, component string", edges),
        make_df(spark, "node string, source long", [("x0", 7), ("y0", 7), ("z0", 7)]),
        local_limit=1,
    )
    assert collect_sorted_rows(nearest_df) == sorted(
        (f"{prefix}{layer}", layer, 7)
        for layer in range(num_layers)
        for prefix in "xyz"
    )
    assert (
        sum(
            table.rows for table in written_tables if table.columns == ["node", "label"]
        )
        == 3 * num_layers
    )


@pytest.mark.parametrize("local_limit", [1, 1000], ids=["with_joins", "in_tasks"])
def test_nearest_sources_match_brute_force(spark, local_limit):
    edges, sources = make_mixed_graph_edges()
    expected = {}
    for start in sources.keys() - {"alone"}:
        for node, hops in compute_hop_distances(edges, start).items():
            expected[node] = min(
                expected.get(node, (hops, sources[start])), (hops, sources[start])
            )
    labelled_edges = [(a, b, min(compute_hop_distances(edges, a))) for a, b in edges]
    nearest_df = graph.find_nearest_sources(
        make_df(spark, "a string, b string, component string", labelled_edges),
        make_df(spark, "node string, source long", sources.items()),
        local_limit,
    )
    assert collect_sorted_rows(nearest_df) == sorted(
        (node, *label) for node, label in expected.items()
    )
