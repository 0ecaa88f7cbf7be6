"""Snapshots brought up to date in steps against a replay of the whole write log."""

from __future__ import annotations

import random

import pytest

from tidemark.plans import graphs


def _rows(frame):
    return sorted((r.asDict(recursive=True) for r in frame.select(*sorted(frame.columns)).collect()), key=repr)


def test_refreshed_counts_equal_read_graph(spark, smallest):
    found = {r["graph_id"]: tuple(r)[2:] for r in graphs.refresh_snapshot(spark, smallest).collect()}
    assert found == {r["graph_id"]: tuple(r)[1:] for r in graphs.read_graph(spark, smallest).collect()}
