"""Tables that readers find at a place known beforehand, replaced whole and together.

A run writes each table into a new folder and then publishes all of them with
one record in a log. Readers follow the latest record, so they see the tables of
one run or of the next, never a mix and never half a table, and a run that fails
changes nothing. A query that has begun keeps reading the folders it started
with; nothing is removed here. Folders that no record of interest names can be
deleted by whoever runs the store, once no reader uses them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.session import path_exists, shared_dir

RECORD = "published_at long, run string, table_name string, path string"


def published_root(spark: SparkSession) -> str:
    """Where a session's published tables live unless a job is told otherwise."""
    return f"{shared_dir(spark)}/orderlens/published"


def new_version(root: str, table: str) -> str:
    """A folder for the next version of a table, unknown to readers until published."""
    return f"{root.rstrip('/')}/tables/{table}/{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, versions: dict[str, str]) -> None:
    """Show readers these versions (table name to folder) from now on, all at once.

    The record is one file, which Spark moves into the log when it is complete.
    """
    now, run = time.time_ns(), uuid.uuid4().hex
    rows = [(now, run, table, path) for table, path in versions.items()]
    spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/log")


def published_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder that readers are to use, by table name; empty if nothing is published."""
    log = f"{root.rstrip('/')}/log"
    if not path_exists(spark, log):
        return {}
    latest = (spark.read.schema(RECORD).json(log).groupBy("table_name")
              .agg(F.max_by("path", F.struct("published_at", "run")).alias("path")))
    return {r.table_name: r.path for r in latest.collect()}


def read_published(spark: SparkSession, table: str, root: str | None = None, schema: StructType | None = None) -> DataFrame:
    """The latest published version of a table."""
    root = root or published_root(spark)
    versions = published_versions(spark, root)
    if table not in versions:
        raise FileNotFoundError(f"no table {table!r} is published in {root}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(versions[table])


def write_and_publish(df: DataFrame, table: str, root: str | None = None) -> DataFrame:
    """Replace a published table by ``df``; returns the stored rows."""
    spark = df.sparkSession
    root = root or published_root(spark)
    path = new_version(root, table)
    df.write.parquet(path)
    publish(spark, root, {table: path})
    return spark.read.schema(df.schema).parquet(path)
