"""Jobs compared with plain-Python versions of their rules on the smallest data.

Each test restates the job's rules in ordinary Python (dicts, queues, union-find) over
the same tables and compares the Spark job's whole result with it.
"""

from __future__ import annotations

import collections
import json
import os
import uuid

import pyarrow.parquet as pq
import pytest

from tidemark.plans import graphs
from tidemark.plans import events as evp


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def _conv(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return json.dumps(v)


def _strip(t):
    return t.replace(tzinfo=None) if t is not None else t


def _replay(sf):
    """Merge the write log by its rules, one write at a time."""
    rows = sorted(pq.read_table(f"{sf}/graph_changes.parquet").to_pylist(), key=lambda r: (r["graph_id"], r["seq"]))
    nodes, edges = {}, {}
    for r in rows:
        if r["op"] == "add_node" and r["node_id"] is not None:
            n = nodes.setdefault((r["graph_id"], r["node_id"]), {"attributes": {}, "tags": set(), "first_seen": r["first_seen"]})
            try:
                a = json.loads(r["attributes_json"]) if r["attributes_json"] is not None else None
            except ValueError:
                a = None
            if isinstance(a, dict):
                n["attributes"].update({k: _conv(v) for k, v in a.items()})
            n["tags"] |= {t for t in (r["tags"] or []) if t is not None}
            for c in ("system", "node_type", "qualified_name", "display_name", "last_seen"):
                n[c] = r[c]
            for c in ("environment_id", "environment_name", "cluster_id", "cluster_name", "catalog_type", "url"):
                if r[c] is not None or c not in n:
                    n[c] = r[c] if r[c] is not None else n.get(c)
        elif r["op"] in ("add_edge", "remove_edge") and r["src_id"] is not None and r["dst_id"] is not None:
            e = edges.setdefault((r["graph_id"], r["src_id"], r["dst_id"], r["edge_type"]), {"live": False})
            if r["op"] == "remove_edge":
                e["live"] = False
                e.pop("first_seen", None)
            else:
                if not e["live"] or "first_seen" not in e:
                    e["first_seen"] = r["first_seen"]
                e.update(live=True, confidence=r["confidence"])
    live = {k: v for k, v in edges.items() if v["live"]}
    good = {k for k in live if (k[0], k[1]) in nodes and (k[0], k[2]) in nodes}
    return nodes, live, good


def test_merge_nodes_edges_and_read_graph(spark, sf):
    nodes, live, good = _replay(sf)
    got = {(r.graph_id, r.node_id): r for r in graphs.merge_nodes(spark, sf).collect()}
    assert set(got) == set(nodes)
    for k, n in nodes.items():
        r = got[k]
        assert (r.system, r.node_type, r.qualified_name, r.display_name, r.environment_id, r.environment_name,
                r.cluster_id, r.cluster_name, r.catalog_type, r.url, dict(r.attributes), list(r.tags),
                r.first_seen, r.last_seen) == (
            n["system"], n["node_type"], n["qualified_name"], n["display_name"], n["environment_id"], n["environment_name"],
            n["cluster_id"], n["cluster_name"], n["catalog_type"], n["url"], n["attributes"], sorted(n["tags"]),
            _strip(n["first_seen"]), _strip(n["last_seen"]))
    merged = {(r.graph_id, r.src_id, r.dst_id, r.edge_type): (r.confidence, r.first_seen) for r in graphs.merge_edges(spark, sf).collect()}
    assert merged == {k: (v["confidence"], _strip(v["first_seen"])) for k, v in live.items()}
    counts = collections.defaultdict(lambda: [0, 0, 0])
    for k in nodes:
        counts[k[0]][0] += 1
    for k in live:
        counts[k[0]][1 if k in good else 2] += 1
    assert {r.graph_id: [r.nodes, r.edges, r.dangling_edges] for r in graphs.read_graph(spark, sf).collect()} == dict(counts)


def _adjacency(good, up):
    adj = collections.defaultdict(set)
    typed = collections.defaultdict(set)
    for g, s, d, t in good:
        adj[(g, d if up else s)].add(s if up else d)
        typed[(g, s, d)].add(t)
    return adj, typed


def _bfs(adj, g, o, hops):
    dist = {o: 0}
    q = collections.deque([o])
    while q:
        x = q.popleft()
        if hops is not None and dist[x] == hops:
            continue
        for y in sorted(adj[(g, x)]):
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    dist.pop(o)
    return dist


def test_upstream_and_provenance(spark, sf):
    nodes, _, good = _replay(sf)
    up, typed = _adjacency(good, up=True)
    origins = [k for k, n in nodes.items() if n["node_type"] == "catalog_table"]
    want = {(g, o, x) for g, o in origins for x in _bfs(up, g, o, 3)}
    assert {(r.graph_id, r.origin_id, r.node_id) for r in graphs.upstream(spark, sf).collect()} == want
    want = {}
    for g, o in origins:
        dist = _bfs(up, g, o, 10)
        dist[o] = 0
        for a, h in dist.items():
            if a != o:
                via = min((v, t) for v in dist if dist[v] == h - 1 and a in up[(g, v)] for t in typed[(g, a, v)])
                want[(g, o, a)] = (h, *via)
    got = {(r.graph_id, r.origin_id, r.node_id): (r.hops, r.via_id, r.edge_type) for r in graphs.provenance(spark, sf).collect()}
    assert got == want


def test_components_and_stage_depth(spark, sf):
    nodes, _, good = _replay(sf)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g, s, d, t in good:
        if t != "has_schema":
            parent[find((g, s))] = find((g, d))
    groups = collections.defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    want = {x: min(m[1] for m in members) for members in groups.values() for x in members}
    assert {(r.graph_id, r.node_id): r.component_id for r in graphs.lineage_components(spark, sf).collect()} == want

    keep = {k for k, n in nodes.items() if n["node_type"] != "schema"}
    preds, succ = collections.defaultdict(set), collections.defaultdict(set)
    for g, s, d, t in good:
        if t != "has_schema" and (g, s) in keep and (g, d) in keep:
            preds[(g, d)].add((g, s))
            succ[(g, s)].add((g, d))
    indeg = {k: len(preds[k]) for k in keep}
    order, frontier = [], [k for k in keep if indeg[k] == 0]
    while frontier:
        order += frontier
        nxt = []
        for k in frontier:
            for y in succ[k]:
                indeg[y] -= 1
                if indeg[y] == 0:
                    nxt.append(y)
        frontier = nxt
    longest = {}
    for k in order:
        longest[k] = max((longest[p] + 1 for p in preds[k]), default=0)
    want = {k: (longest.get(k), k not in longest) for k in keep}
    assert {(r.graph_id, r.node_id): (r.depth, r.in_cycle) for r in graphs.stage_depth(spark, sf).collect()} == want


def test_event_log_views(spark, sf):
    evs = sorted(evp.valid_events(spark, sf).collect(), key=lambda r: r.seq)
    seen = {}
    for r in evs:
        for lst in (r.inputs, r.outputs):
            for d in lst:
                k = (d.namespace, d.name)
                seen.setdefault(k, [r.seq, sorted((d.facets or {}).keys()), 0])[2] += 1
    got = {(x.namespace, x.name): [x.first_seq, list(x.facet_names), x.occurrences] for x in evp.list_datasets(spark, sf).collect()}
    assert got == seen
    latest, runs = {}, {}
    for r in evs:
        k = (r.job_namespace, r.job_name)
        if k not in latest or (r.event_time, r.seq) > (latest[k].event_time, latest[k].seq):
            latest[k] = r
        rk = (*k, r.run_id)
        if rk not in runs or (r.event_time, r.seq) > (runs[rk].event_time, runs[rk].seq):
            runs[rk] = r
    want = {k: (v.seq, [f"{d.namespace}|{d.name}" for d in v.inputs], [f"{d.namespace}|{d.name}" for d in v.outputs]) for k, v in latest.items()}
    assert {(x.job_namespace, x.job_name): (x.seq, list(x.inputs), list(x.outputs)) for x in evp.job_io(spark, sf).collect()} == want
    outcome = collections.defaultdict(collections.Counter)
    for (ns, name, _), r in runs.items():
        outcome[(ns, name)][r.event_type] += 1
    got = {(x.job_namespace, x.job_name): (x.runs, x.completed, x.failed, x.aborted, x.open) for x in evp.run_outcomes(spark, sf).collect()}
    assert got == {k: (sum(c.values()), c["COMPLETE"], c["FAIL"], c["ABORT"], c["START"] + c["RUNNING"]) for k, c in outcome.items()}
    first = {}
    for r in evs:
        first.setdefault((r.job_namespace, r.job_name), r)
    links = collections.defaultdict(set)
    for r in first.values():
        for i in r.inputs:
            for o in r.outputs:
                links[(i.namespace, i.name)].add((o.namespace, o.name))
    adj = collections.defaultdict(set, {(None, k): v for k, v in links.items()})
    want = set()
    for o in {(d.namespace, d.name) for r in evs for d in list(r.inputs) + list(r.outputs)}:
        if o[0].startswith("confluent://"):
            for y, depth in _bfs(adj, None, o, 5).items():
                want.add((*o, *y, depth))
    got = {(r.origin_namespace, r.origin_name, r.namespace, r.name, r.depth) for r in evp.dataset_lineage(spark, sf).collect()}
    assert got == want


def test_graph_to_events_and_identity_events(spark, sf):
    graph = graphs.saved_graphs(spark, sf)
    nodes = {(r.graph_id, r.node_id): r for r in graph.nodes.collect()}

    def ns(n):
        env, cl, a = n.environment_id or "unknown", n.cluster_id or "default", n.attributes or {}
        if n.system == "confluent":
            return f"confluent://{env}/{cl}"
        if n.system == "databricks":
            return f"databricks://{a.get('workspace_url') or 'default'}"
        if n.system == "aws":
            return f"aws://{a.get('aws_region') or 'us-east-1'}/{a.get('database') or cl}"
        if n.system == "google":
            return f"google://{a.get('project_id') or env}/{a.get('dataset_id') or cl}"
        return f"{n.system}://{env}/{cl}"

    jobs = {"connector", "ksqldb_query", "flink_job", "consumer_group"}
    datasets = {"kafka_topic", "tableflow_table", "catalog_table", "external_dataset"}
    ins, outs, used = collections.defaultdict(list), collections.defaultdict(list), set()
    for e in graph.edges.collect():
        s, d = nodes[(e.graph_id, e.src_id)], nodes[(e.graph_id, e.dst_id)]
        if e.edge_type in ("consumes", "transforms") and s.node_type in datasets and d.node_type in jobs:
            ins[(e.graph_id, d.node_id)].append(f"{ns(s)}|{s.qualified_name}")
            used.add((e.graph_id, s.node_id))
        if e.edge_type in ("produces", "transforms", "materializes") and s.node_type in jobs and d.node_type in datasets:
            outs[(e.graph_id, s.node_id)].append(f"{ns(d)}|{d.qualified_name}")
            used.add((e.graph_id, d.node_id))
    want = {
        (g, str(uuid.uuid5(uuid.NAMESPACE_DNS, nid))): (ns(n), n.qualified_name, sorted(ins[(g, nid)]), sorted(outs[(g, nid)]))
        for (g, nid), n in nodes.items() if n.node_type in jobs
    }
    got = {(x.graph_id, x.run_id): (x.job_namespace, x.job_name, list(x.inputs), list(x.outputs)) for x in evp.graph_to_events(spark, sf).collect()}
    assert got == want
    want = {
        (g, str(uuid.uuid5(uuid.NAMESPACE_DNS, "identity:" + nid))): (ns(n), "_identity_" + n.qualified_name, f"{ns(n)}|{n.qualified_name}")
        for (g, nid), n in nodes.items() if n.node_type in datasets and (g, nid) not in used
    }
    assert {(x.graph_id, x.run_id): (x.job_namespace, x.job_name, x.output) for x in evp.identity_events(spark, sf).collect()} == want
