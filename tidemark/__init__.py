"""tidemark: data lineage of a streaming data estate, computed as Spark jobs.

Metadata tables of an event-streaming estate (topics, consumer groups, connectors,
stream-SQL statements, schemas, table materialisations, catalog listings, metrics,
run events and audit messages) go in; lineage nodes and edges come out, and every
lineage question is answered for a whole table of assets at once.

Sub-packages:

* ``sources``   -- typed readers and writers of the estate tables, saved graphs and event logs
* ``functions`` -- column-expression helpers (node ids, JSON attributes, SQL name mining, UUIDs)
* ``operators`` -- DataFrame-to-DataFrame building blocks (merge, traverse, extract, enrich, ...)
* ``plans``     -- complete jobs that read a data folder and return one result table each
* ``streaming`` -- Structured Streaming versions of the change-watching and metric jobs
"""

from tidemark.context import AS_OF, LOOKBACK_START

__all__ = ["AS_OF", "LOOKBACK_START"]
