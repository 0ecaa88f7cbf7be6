"""Refreshing on change, lasting stores, delivery, polls and chains of derived tables."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timedelta

import pytest
from tidemark.operators.graph import Graph
from tidemark.plans import build, events
from tidemark.sources.deliver import FolderTransport, deliver
from tidemark.sources.tables import read_table

START = datetime(2026, 11, 1, 12)
EVENT = "environment_id string, time timestamp, kafka_partition int, kafka_offset long, method_name string"


def _at(*seconds):
    return [("env-1", START + timedelta(seconds=s), 0, s, "kafka.CreateTopics") for s in seconds]


def test_second_run_adds_no_event(spark, smallest, odd):
    assert events.append_run_events(spark, smallest).first().appended == events.valid_events(spark, smallest).count()
    assert events.append_run_events(spark, smallest).first().appended == 0
    assert events.append_run_events(spark, odd).first().appended > 0


def test_transport_errors_are_retried(spark):
    class FailsOnce:
        def __init__(self):
            self.calls = 0

        def __call__(self, target, key, payload):
            self.calls += 1
            if self.calls == 1:
                raise TimeoutError("no answer")
            return 200

    rows = spark.createDataFrame([("t", "k", "{}")], "target string, key string, payload string")
    got = deliver(rows, FailsOnce(), backoff=0).first()
    assert (got.status, got.attempts, got.error) == ("sent", 2, None)


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_folder_keeps_keys_apart(spark, scheme):
    root = tempfile.mkdtemp(prefix="drop-")
    rows = [("t", "a/b", json.dumps(1)), ("t", "a_b", json.dumps(2))]
    sent = deliver(spark.createDataFrame(rows, "target string, key string, payload string"), FolderTransport(scheme + root))
    assert {r.status for r in sent.collect()} == {"sent"}
    assert {open(f"{root}/t/{name}.json").read() for name in ("a%2Fb", "a_b")} == {"1", "2"}


def test_derived_tables_belong_to_the_nearest_seed(spark):
    links = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d"), ("z", "d"), ("d", "b")], "source_table string, target_table string")
    seeds = spark.createDataFrame([("a", "e1", "k1"), ("z", "e2", None), ("a", "e3", "k3")], "source_table string, env string, cl string")
    places = {tuple(r) for r in build.table_places(spark, links, seeds).collect()}
    assert places == {("a", "e1", "k1"), ("z", "e2", None), ("b", "e1", "k1"), ("c", "e1", "k1"), ("d", "e2", None)}
