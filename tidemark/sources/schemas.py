"""Declared schemas of the input tables.

Every reader passes these to Spark, so no job infers a schema from the data and a
scan reads only the columns a query selects.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_DDL = {
    # --- estate inventory -------------------------------------------------------
    "kafka_clusters": (
        "cluster_id string, environment_id string, environment_name string, "
        "display_name string, cloud string, region string, availability string, "
        "services array<struct<kind:string,service_id:string>>, "
        "integrations array<struct<integration_id:string,kind:string,config_json:string>>, "
        "listed_at timestamp"
    ),
    "topic_inventory": (
        "cluster_id string, environment_id string, topic_name string, partitions_count int, "
        "replication_factor int, is_internal boolean, listed_at timestamp"
    ),
    "consumer_offsets": (
        "cluster_id string, consumer_group_id string, group_state string, is_simple boolean, "
        "topic_name string, partition_id int, lag bigint, observed_at timestamp"
    ),
    "connector_configs": (
        "cluster_id string, environment_id string, name string, connector_type string, "
        "state string, resource_id string, config_json string, listed_at timestamp"
    ),
    "sql_statements": (
        "statement_id string, engine string, environment_id string, cluster_id string, "
        "runtime_id string, kind string, object_name string, bound_topic string, "
        "statement_text string, state string, principal string, sink_topics array<string>, "
        "created_at timestamp, seq bigint"
    ),
    "schema_versions": (
        "schema_id bigint, environment_id string, subject string, version int, "
        "schema_type string, schema_text string, registered_at timestamp"
    ),
    "tableflow_topics": (
        "tableflow_id string, cluster_id string, environment_id string, display_name string, "
        "topic_name string, table_formats array<string>, storage_kind string, "
        "table_path string, phase string, suspended boolean, updated_at timestamp"
    ),
    "catalog_listing": (
        "qualified_name string, catalog_type string, owner string, table_type string, "
        "storage_location string, num_rows bigint, num_bytes bigint, "
        "last_modified_time string, updated_at string, update_time string, create_time string, "
        "columns array<struct<name:string,type:string,comment:string>>, "
        "upstreams array<struct<source_table:string,"
        "notebooks:array<struct<notebook_id:bigint,workspace_id:bigint>>,job_ids:array<bigint>>>, "
        "fetched_at timestamp"
    ),
    # --- telemetry and logs -----------------------------------------------------
    "metric_points": (
        "cluster_id string, resource_kind string, resource string, metric string, "
        "ts timestamp, value double, received_at timestamp"
    ),
    "run_event_log": "seq bigint, received_at timestamp, body string",
    "audit_log": "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string",
    "graph_changes": (
        "graph_id string, seq bigint, written_at timestamp, op string, node_id string, "
        "system string, node_type string, qualified_name string, display_name string, "
        "environment_id string, environment_name string, cluster_id string, "
        "cluster_name string, catalog_type string, url string, src_id string, dst_id string, "
        "edge_type string, confidence double, attributes_json string, tags array<string>, "
        "first_seen timestamp, last_seen timestamp"
    ),
    # --- business rows of the demo pipelines -------------------------------------
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "governance": (
        "environment_id string, name string, owner string, description string, classifications array<string>"
    ),
    "jobs": (
        "job_id bigint, name string, "
        "schedule struct<quartz_cron_expression: string, timezone_id: string, pause_status: string>, "
        "creator string, notebook_path string"
    ),
    "job_runs": (
        "job_id bigint, run_id bigint, "
        "states struct<life_cycle_state: string, result_state: string, state_message: string>, start_time_ms bigint"
    ),
    "process_links": (
        "process string, source_fqn string, target_fqn string, display_name string, origin_name string"
    ),
}

# Declared schemas as DDL text, which Spark's readers take directly.
SCHEMAS: dict[str, str] = dict(_DDL)


def struct_of(name: str) -> StructType:
    """The declared schema of a table as a ``StructType`` (needs an active session)."""
    return StructType.fromDDL(SCHEMAS[name])

# The eight inventory tables that lineage extraction reads.
INVENTORY_TABLES = (
    "kafka_clusters",
    "topic_inventory",
    "consumer_offsets",
    "connector_configs",
    "sql_statements",
    "schema_versions",
    "tableflow_topics",
    "catalog_listing",
)
