"""Session settings and the shared work folder.

Jobs that write intermediate or versioned tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. It is read from the session; only a
local-mode session without the setting gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this package expects; the cluster may override any of them.
RECOMMENDED_CONF = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed join
    # partitions (one product holds a large share of all order lines), and turn
    # joins into broadcasts when a side proves small at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    # Start wide and let adaptive execution coalesce: at ~100 TB of order
    # lines, 256 MB partitions need tens of thousands of shuffle partitions.
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Dimension tables (products, subjects, addresses, accounts) under this
    # size are broadcast; anything larger is shuffled.
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
}


def build_session(app_name: str = "spokes", master: str | None = None) -> SparkSession:
    """A session with the package's recommended settings (for command-line use).

    An already running session is returned unchanged, so settings chosen by
    its owner (a notebook, a test run, a cluster profile) are not overridden.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir``. A local-mode session without it gets a
    private folder; a cluster session without it is an error, because a
    machine-local folder is not visible to the executors. It stays the same for
    the whole session. The optional session
    setting ``spokes.work.subdir`` puts job folders in a named subfolder, so
    separate environments (or test runs) sharing one checkpoint folder never
    see each other's job versions.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not root and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="spokes-"))
    root = root or sc.getCheckpointDir()
    subdir = spark.conf.get("spokes.work.subdir", None)
    return root.rstrip("/") + (f"/{subdir}" if subdir else "")


#: Rows that a task should sort or group at a time.
ROWS_PER_TASK = 500_000


def tasks_for(table: DataFrame) -> int:
    """Into how many tasks to deal out a table's rows where each task sorts or groups all of its own.

    Left to itself, Spark joins shuffled rows into tasks by their compressed size. A few columns of numbers shrink so much
    that a task then gets millions of rows, and needs gigabytes for them.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // ROWS_PER_TASK))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder and read back: its lineage starts anew."""
    work_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder as Parquet and read back, for results that a loop joins again and again.

    A checkpoint keeps Spark's estimate of the size, which joins multiply from round to round until it can't be computed
    any more. Files have a size of their own.
    """
    path = f"{work_root(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
