"""Jobs that read governance entries, notebook jobs and warehouse processes."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.plans import estate, metrics, publish
from tidemark.sources.tables import read_table


def _values(df, column):
    return {r[0] for r in df.select(column).distinct().collect()} - {None, ""}


def test_owners_come_from_the_governance_table(spark, data_root):
    data = f"{data_root}/sf0.01"
    found = _values(metrics.apply_governance(spark, data), F.col("attributes")["owner"])
    assert found & _values(read_table(spark, data, "governance"), "owner")


def test_notebooks_have_the_jobs_and_latest_runs_of_the_tables(spark, data_root):
    data = f"{data_root}/sf0.01"
    found = metrics.apply_notebook_jobs(spark, data).where("job_id is not null").collect()
    jobs = {r["job_id"]: r for r in read_table(spark, data, "jobs").collect()}
    runs = {}
    for r in read_table(spark, data, "job_runs").collect():
        runs[r["job_id"]] = max(runs.get(r["job_id"], (-1,)), (r["start_time_ms"], r["run_id"], r["states"]["result_state"] or r["states"]["life_cycle_state"]))
    assert found
    for row in found:
        job = jobs.get(row["job_id"])
        assert row["notebook_path"] == (job and job["notebook_path"])
        assert row["last_run_state"] == runs.get(row["job_id"], (None,))[-1]


def test_warehouse_processes_come_from_their_table(spark, data_root):
    data = f"{data_root}/sf0.01"
    processes = _values(read_table(spark, data, "process_links"), "process")
    queries = estate.catalog_query_hops(spark, data).where("node_type = 'catalog_query'").collect()
    assert queries and all(any(r["node_id"].endswith(p) for p in processes) for r in queries)
    matched = publish.process_links(spark, data)
    assert _values(matched, "process") == processes
    assert matched.where("status = 'matched'").count() > 0
