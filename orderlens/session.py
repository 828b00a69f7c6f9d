"""Session helpers: a tuned SparkSession builder and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and
# partition counts at runtime, splits skewed join partitions, and the
# broadcast threshold is the only size check a broadcast ever passes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Target size of a shuffle partition after coalescing or skew splits;
    # large enough to keep task counts sane at terabytes, small enough to
    # sort and aggregate in executor memory without spilling much.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "orderlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and stored tables.

    It is the session's ``spark.checkpoint.dir``, or else the folder given to
    ``setCheckpointDir``. Only a local session may run without one; it then
    gets one private folder for its lifetime, so that tests and single-machine
    runs work without configuration.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every "
                "executor can reach before running jobs that store tables")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, inside the shared folder."""
    return f"{shared_dir(spark)}/orderlens/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the rows only
    once (a checkpoint of an unpersisted plan runs it twice), survives lost
    executors, and later reads prune columns and push filters down.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, job)}/stored"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open the path."""
    return path[len("file:"):] if path.startswith("file:") else path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_local_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(local_path(path), exist_ok=True)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the cluster uses."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
