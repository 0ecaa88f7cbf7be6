"""Frontier traversals against plain-Python breadth-first search and union-find."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from tidemark.operators import traverse


def _random_graph(seed: int, n: int = 40, m: int = 70):
    rng = random.Random(seed)
    edges = set()
    for _ in range(m):
        a, b = rng.randrange(n), rng.randrange(n)
        edges.add((f"n{a:02d}", f"n{b:02d}", rng.choice(["produces", "consumes"])))
    return sorted(edges)


def _edge_df(spark, edges, graph="g"):
    return spark.createDataFrame([(graph, *e) for e in edges], "graph_id string, src_id string, dst_id string, edge_type string")


def _bfs(edges, origin, up, max_hops):
    adj = defaultdict(set)
    for s, d, _ in edges:
        if up:
            adj[d].add(s)
        else:
            adj[s].add(d)
    dist = {origin: 0}
    q = deque([origin])
    while q:
        x = q.popleft()
        if max_hops is not None and dist[x] == max_hops:
            continue
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    dist.pop(origin)
    return dist


def test_bounded_reach_matches_bfs_on_random_graphs(spark):
    for seed in (1, 2):
        edges = _random_graph(seed)
        df = _edge_df(spark, edges)
        origins = spark.createDataFrame([("g", f"n{i:02d}") for i in range(0, 40, 7)], "graph_id string, origin_id string")
        for up, hops in ((True, 3), (False, None)):
            got = traverse.bounded_reach(spark, traverse.hop_links(df, "up" if up else "down"), origins, hops).collect()
            got = {(r.origin_id, r.node_id): r.hops for r in got}
            want = {}
            for i in range(0, 40, 7):
                o = f"n{i:02d}"
                want.update({(o, k): v for k, v in _bfs(edges, o, up, hops).items()})
            assert got == want


def test_provenance_cycle_and_diamond(spark):
    # a -> b -> d, a -> c -> d (diamond), d -> a (cycle back to the top)
    edges = [("a", "b", "produces"), ("a", "c", "produces"), ("b", "d", "consumes"), ("c", "d", "produces"), ("d", "a", "transforms")]
    df = _edge_df(spark, edges)
    origins = spark.createDataFrame([("g", "d")], "graph_id string, origin_id string")
    rows = traverse.bounded_reach(spark, traverse.hop_links(df, "up", with_type=True), origins, 10, with_via=True).collect()
    got = {r.node_id: (r.hops, r.via_id, r.edge_type) for r in rows}
    # Origin absent though it lies on a cycle; each ancestor once; ties to the smallest via.
    assert got == {"b": (1, "d", "consumes"), "c": (1, "d", "produces"), "a": (2, "b", "produces")}


def test_weak_components_match_union_find(spark):
    edges = _random_graph(5, n=60, m=45)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, _ in edges:
        parent[find(s)] = find(d)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    want = {x: min(members) for members in groups.values() for x in members}
    pairs = _edge_df(spark, edges).select("graph_id", F.col("src_id").alias("a"), F.col("dst_id").alias("b"))
    got = {r.node_id: r.component_id for r in traverse.weak_components(spark, pairs).collect()}
    assert got == want


def test_longest_path_depth_flags_cycles(spark):
    edges = [("r", "x", "p"), ("x", "y", "p"), ("r", "y", "p"), ("y", "z", "p"), ("c1", "c2", "p"), ("c2", "c1", "p"), ("c2", "w", "p")]
    nodes = spark.createDataFrame([("g", n) for n in ["r", "x", "y", "z", "c1", "c2", "w", "alone"]], "graph_id string, node_id string")
    got = {r.node_id: (r.depth, r.in_cycle) for r in traverse.longest_path_depth(spark, nodes, _edge_df(spark, edges)).collect()}
    assert got == {
        "r": (0, False), "x": (1, False), "y": (2, False), "z": (3, False), "alone": (0, False),
        "c1": (None, True), "c2": (None, True), "w": (None, True),
    }


def test_reach_sketches_close_to_exact(spark):
    edges = _random_graph(9, n=50, m=90)
    df = _edge_df(spark, edges)
    sk = traverse.reach_sketches(spark, traverse.hop_links(df, "down"))
    got = {r.node_id: r.e for r in sk.select("node_id", F.hll_sketch_estimate("sketch").alias("e")).collect()}
    for node, est in got.items():
        reach = set(_bfs(edges, node, False, None))
        # The sketched set holds the node itself when a cycle leads back to it.
        on_cycle = any(d == node and (s in reach or s == node) for s, d, _ in edges)
        assert abs(est - (len(reach) + on_cycle)) <= 1


def test_reach_counts_exact_below_the_bound(spark):
    edges = _random_graph(11, n=60, m=110)
    df = _edge_df(spark, edges)
    got = {r.node_id: (r.reach, r.exact) for r in traverse.reach_counts(spark, traverse.hop_links(df, "down"), exact_below=20).collect()}
    for node, (reach, exact) in got.items():
        want = len(_bfs(edges, node, False, None))
        if want <= 20:
            assert exact and reach == want
        else:
            assert not exact and abs(reach - want) <= max(2, 0.05 * want)


@pytest.fixture
def rounds(monkeypatch):
    """Column types and row count of every table that a loop stores."""
    kept = []
    store = traverse.RoundCutter.__call__

    def keep(self, df, **metrics):
        out = store(self, df, **metrics)
        kept.append((dict(df.dtypes), self.rows))
        return out

    monkeypatch.setattr(traverse.RoundCutter, "__call__", keep)
    return kept


def test_search_rounds_hold_numbers_only(spark, rounds):
    df = _edge_df(spark, [("a", "b", "p"), ("b", "c", "p")])
    origins = spark.createDataFrame([("g", "a")], "graph_id string, origin_id string")
    found = traverse.bounded_reach(spark, traverse.hop_links(df, "down"), origins, None)
    assert {(r.node_id, r.hops) for r in found.collect()} == {("b", 1), ("c", 2)}
    assert {t for types, _ in rounds if "hops" in types for t in types.values()} == {"bigint", "int"}


def test_nearest_source_rounds_hold_no_ids(spark, rounds):
    df = _edge_df(spark, [("a", "c", "p"), ("b", "c", "p")])
    seeds = spark.createDataFrame([("g", n, "PII", n) for n in "ab"], "graph_id string, node_id string, label string, source_id string")
    found = traverse.nearest_sources(spark, traverse.hop_links(df, "down"), seeds).collect()
    assert {(r.node_id, r.hops, r.source_id) for r in found} == {("a", 0, "a"), ("b", 0, "b"), ("c", 1, "a")}
    assert all(types["node"] == "bigint" for types, _ in rounds if "hops" in types)


def test_components_of_a_long_chain_take_few_rounds(spark, rounds):
    order = random.Random(3).sample(range(64), 64)
    pairs = spark.createDataFrame([("g", f"n{a:02d}", f"n{b:02d}") for a, b in zip(order, order[1:])], "graph_id string, a string, b string")
    assert {r.component_id for r in traverse.weak_components(spark, pairs).collect()} == {"n00"}
    steps = [types for types, _ in rounds if "old" in types]
    assert 0 < len(steps) <= 10 and set(steps[0].values()) == {"bigint"}


def test_depth_rounds_read_only_what_is_left(spark, rounds):
    edges = [("r", f"leaf{k}", "p") for k in range(30)] + [("r", "x", "p"), ("x", "y", "p"), ("y", "z", "p")]
    nodes = spark.createDataFrame([("g", n) for n in sorted({e for s, d, _ in edges for e in (s, d)})], "graph_id string, node_id string")
    depths = {r.node_id: r.depth for r in traverse.longest_path_depth(spark, nodes, _edge_df(spark, edges)).collect()}
    assert (depths["r"], depths["leaf3"], depths["z"]) == (0, 1, 3)
    assert [rows for _, rows in rounds][1:] == [33, 2, 1, 0]


def test_small_reaches_store_no_sketches_and_leave_the_rounds_early(spark, rounds):
    # One chain of 12 nodes and 40 single links: only the chain is left after the first rounds.
    chain = [(f"c{k:02d}", f"c{k + 1:02d}", "p") for k in range(11)]
    df = _edge_df(spark, chain + [(f"s{k:02d}", f"t{k:02d}", "p") for k in range(40)] + [("hub", f"t{k:02d}", "p") for k in range(40)])
    got = {r.node_id: (r.reach, r.exact) for r in traverse.reach_counts(spark, traverse.hop_links(df, "down"), exact_below=20).collect()}
    assert got["c00"] == (11, True) and got["s07"] == (1, True)
    assert not got["hub"][1] and abs(got["hub"][0] - 40) <= 2
    assert {rows for types, rows in rounds if "sketch" in types} == {1}
    assert [rows for types, rows in rounds if "fresh" in types][:4] == [52, 51, 10, 9]


def test_late_search_rounds_read_no_more_tables_than_early_ones(spark, monkeypatch):
    files = []
    store = traverse.RoundCutter.__call__

    def count(self, df, **metrics):
        if "hops" in df.columns:
            files.append(len(df.inputFiles()))
        return store(self, df, **metrics)

    monkeypatch.setattr(traverse.RoundCutter, "__call__", count)
    df = _edge_df(spark, [(f"n{k:02d}", f"n{k + 1:02d}", "p") for k in range(24)])
    origins = spark.createDataFrame([("g", "n00")], "graph_id string, origin_id string")
    found = traverse.bounded_reach(spark, traverse.hop_links(df, "down"), origins, None)
    assert {r.node_id: r.hops for r in found.collect()} == {f"n{k:02d}": k for k in range(1, 25)}
    assert max(files[16:24]) <= max(files[8:16])


def test_component_rounds_hold_only_links_between_groups(spark, rounds):
    # The numbers of a chain rise along it; each round leaves far fewer links than the one before.
    pairs = spark.createDataFrame([("g", f"n{k:03d}", f"n{k + 1:03d}") for k in range(200)] + [("g", "z", "z")], "graph_id string, a string, b string")
    found = {r.node_id: r.component_id for r in traverse.weak_components(spark, pairs).collect()}
    assert found == {f"n{k:03d}": "n000" for k in range(201)} | {"z": "z"}
    links = [rows for types, rows in rounds if set(types) == {"a", "b"}]
    assert sum(links[1:]) < links[0] and links[-1] == 0
