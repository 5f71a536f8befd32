"""Spark session settings and the shared work folder.

Jobs that store tables, checkpoint lineage or keep streaming state write under the folder
named by ``spark.checkpoint.dir``. On a cluster that folder must be shared storage
(HDFS, object store); it is never replaced by a machine-local folder there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time, adaptive execution with skew-join
# splitting and partition coalescing, Arrow for pandas interchange.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files of DataFrames that are no longer referenced are removed.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (line keys, windows, first sales) lives in RocksDB on local
    # disk with snapshots in the checkpoint, instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "vitrine",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing on a local master (tests, a laptop) a fresh temporary
    folder is set as the checkpoint directory. On a cluster a missing setting is an
    error, since a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="vitrine-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back (lineage cut there).

    A reliable checkpoint survives the loss of the executors that computed it, unlike a
    local one. The session's checkpoint folder is set first if the context has none yet.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    try:
        context = spark.sparkContext
    except Exception:  # Spark Connect: the server applies spark.checkpoint.dir itself
        context = None
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return df.checkpoint()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/vitrine/{purpose}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table under the work folder and read back.

    Like a checkpoint, this fixes the rows and cuts the lineage. For wide rows of text it takes
    a fraction of the space, as checkpoint files are neither columnar nor compressed, and later
    steps read only the columns they use.
    """
    path = work_dir(df.sparkSession, "rows")
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
