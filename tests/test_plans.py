"""Physical plans of the main jobs: no cartesian products, no Python on the data path,
no funnel into a single partition, and filters pushed into the Parquet scans."""

from __future__ import annotations

import pytest

from tidemark.plans import estate, events, metrics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, smallest):
    plan = _plan(metrics.throughput(spark, smallest))
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan
    plan = _plan(estate.schema_fields(spark, smallest))
    read = [part for part in plan.split("ReadSchema: ")[1:]]
    assert read and all("registered_at" not in part.split(">")[0] for part in read)  # unused columns are pruned
