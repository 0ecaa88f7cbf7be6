"""Session settings and the lineage-cutting helper shared by iterative jobs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Time the estate listings were taken; jobs that look back ("last hour") measure from here.
AS_OF = "2026-11-09 00:00:00"
# Start of the default one-hour lookback window that ends at AS_OF.
LOOKBACK_START = "2026-11-08 23:00:00"


def use_utc(spark: SparkSession) -> None:
    """All timestamps in the estate are UTC instants; texts without a zone are read as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` (a path every executor can reach).
    The library never invents one: on a cluster a driver-local folder would lose data.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir"
    )
    if not configured:
        raise RuntimeError(
            "iterative lineage jobs need spark.checkpoint.dir set to a shared folder"
        )
    sc.setCheckpointDir(configured)
    return configured


class RoundCutter:
    """Keeps the plan of a loop short and counts each round's rows.

    A round's frame is written once, as Parquet in the shared checkpoint folder, and its rows
    (with any extra metrics) are counted by the same job. The next round starts from the written
    table, not from a plan that grows every round, and a long loop survives lost executors.
    """

    def __init__(self, spark: SparkSession):
        self.folder = f"{checkpoint_dir(spark)}/rounds/{uuid.uuid4().hex}"
        self.spark = spark
        self.tables = 0
        self.rows = 0
        self.metrics: dict = {}

    def __call__(self, df: DataFrame, **metrics) -> DataFrame:
        """Store one round; ``metrics`` are aggregate expressions observed while writing."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        seen = Observation(f"round-{uuid.uuid4().hex}")
        exprs = [F.count(F.lit(1)).alias("rows")] + [e.alias(k) for k, e in metrics.items()]
        df.observe(seen, *exprs).write.parquet(path)
        self.metrics = seen.get
        self.rows = int(self.metrics["rows"])
        return self.spark.read.schema(df.schema).parquet(path)

    def pin(self, df: DataFrame) -> DataFrame:
        """Store a loop input once, so no round re-plans how it was computed."""
        return self(df)

    def merged(self, df: DataFrame) -> DataFrame:
        """Store the rows of many rounds as one table of few files; the count of the last round stays."""
        rows = self.rows
        table = self(df.hint("rebalance"))
        self.rows = rows
        return table

    def finish(self, df: DataFrame) -> DataFrame:
        """Store the loop's result."""
        return self(df)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.tidemark.output.dir`` when set, else ``tidemark`` inside the session's warehouse
    folder (the shared location a cluster keeps its tables in).
    """
    configured = spark.conf.get("spark.tidemark.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tidemark"


def lasting_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder in which ``job`` keeps its state over ``data_dir`` from one run to the next."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:32]
    return f"{output_root(spark)}/{job}/{name}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that holds it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isDirectory(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
