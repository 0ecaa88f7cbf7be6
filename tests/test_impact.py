"""Impact reviews against plain-Python versions of their rules, on the odd tables."""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tidemark.plans import estate, graphs, impact, metrics


def _table(odd, name):
    return pq.read_table(f"{odd}/{name}.parquet").to_pylist()


def _distances(starts, after):
    """Fewest steps from any start, level by level."""
    found, level, hops = {}, set(starts), 0
    while level:
        found.update(dict.fromkeys(level, hops))
        level = {n for node in level for n in after.get(node, ())} - found.keys()
        hops += 1
    return found


def _fields(schema):
    """First type of every top-level field of an Avro or JSON schema."""
    body, kind = json.loads(schema["schema_text"]), schema["schema_type"] or "AVRO"
    said = lambda v: v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    out = {}
    if kind == "AVRO":
        for f in body.get("fields") or []:
            out.setdefault(f.get("name"), said(f.get("type")))
    else:
        for name, spec in (body.get("properties") or {}).items():
            out.setdefault(name, said(spec.get("type")))
    return out


def test_failed_job_impact(spark, odd):
    latest = {}
    for run in _table(odd, "job_runs"):
        order = (run["start_time_ms"], run["run_id"])
        if run["job_id"] not in latest or order > latest[run["job_id"]][0]:
            latest[run["job_id"]] = (order, run["states"]["result_state"])
    failed = {job: state for job, (_, state) in latest.items() if state not in (None, "SUCCESS")}
    names = {j["job_id"]: j["name"] for j in _table(odd, "jobs")}
    after, written = defaultdict(set), defaultdict(set)
    for row in _table(odd, "catalog_listing"):
        for link in row["upstreams"]:
            after[link["source_table"]].add(row["qualified_name"])
            for job in link["job_ids"] or []:
                written[job].add(row["qualified_name"])
    wanted = {
        (job, table, names.get(job), state, hops)
        for job, state in failed.items()
        for table, hops in _distances(written.get(job, ()), after).items()
    }
    found = [tuple(r) for r in impact.failed_job_impact(spark, odd).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_unused_topics_have_no_reader(spark, odd):
    found = {r["node_id"] for r in impact.unused_topics(spark, odd).collect()}
    busy = {(m["cluster_id"], m["resource"]) for m in _table(odd, "metric_points") if m["resource_kind"] == "topic" and (m["value"] or 0) > 0}
    topics = defaultdict(set)
    for t in _table(odd, "topic_inventory"):
        if t["topic_name"] and not t["topic_name"].startswith(("_", "confluent")):
            topics[t["environment_id"], t["topic_name"]].add(t["cluster_id"])
    idle = {f"confluent:kafka_topic:{e}:{n}" for (e, n), clusters in topics.items() if not any((c, n) in busy for c in clusters)}
    read = {r["dst_id"] for r in estate.consumer_membership(spark, odd).collect()}
    read |= {r["src_id"] for r in estate.materialized_tables(spark, odd).collect()}
    for job in (estate.connector_lineage, estate.ksql_query_lineage, estate.flink_statement_lineage):
        read |= {r["src_id"] for r in job(spark, odd).collect() if r["edge_type"] == "consumes"}
    assert found == idle - read


def test_graph_diff(spark, odd, tmp_path):
    before = tmp_path / "before"
    changes = spark.read.parquet(f"{odd}/graph_changes.parquet")
    changes.where(f"written_at < '{impact.COMPARED_WITH}'").write.parquet(f"{before}/graph_changes.parquet")

    def state(folder):
        out = {}
        for item, job, size in (("node", graphs.merge_nodes, 1), ("edge", graphs.merge_edges, 3)):
            for r in job(spark, str(folder)).collect():
                value = r.asDict()
                keys = [value.pop(k) for k in (["graph_id", "node_id"] if size == 1 else ["graph_id", "src_id", "dst_id", "edge_type"])]
                del value["first_seen"], value["last_seen"]
                out[item, *keys] = value
        return out

    old, new = state(before), state(odd)
    wanted = {k: "added" for k in new.keys() - old.keys()} | {k: "removed" for k in old.keys() - new.keys()}
    wanted |= {k: "changed" for k in old.keys() & new.keys() if old[k] != new[k]}
    found = impact.graph_diff(spark, odd).collect()
    keyed = {
        ("node", r["graph_id"], r["node_id"]) if r["item"] == "node"
        else ("edge", r["graph_id"], r["src_id"], r["dst_id"], r["edge_type"]): r["change"]
        for r in found
    }
    assert len(found) == len(wanted) and keyed == wanted
