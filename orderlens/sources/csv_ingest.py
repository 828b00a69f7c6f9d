"""Ingest of raw CSV exports into typed Parquet tables.

Exports carry free text with quotes, backslashes, tabs and line breaks, so
records may span lines. The schema is built from each file's header (types
by column name, unknown columns as text), never inferred; a malformed record
fails the load instead of being dropped. Multi-line CSV cannot be split, so
each file is one task: convert once, then work from Parquet.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import model
from orderlens.operators.profiling import union_all
from orderlens.session import is_directory

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _first_file(spark: SparkSession, path: str) -> str:
    if not is_directory(spark, path):
        return path
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(str(s.getPath().toString()) for s in fs.listStatus(p)
                   if s.isFile() and not s.getPath().getName().startswith(("_", ".")))
    if not names:
        raise FileNotFoundError(f"no CSV file under {path}")
    return names[0]


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of the first file under ``path``."""
    first = spark.read.text(_first_file(spark, path)).limit(1).collect()
    if not first:
        raise ValueError(f"{path} has no header line")
    return next(csv.reader(io.StringIO(first[0][0].lstrip("\ufeff"))))


def header_schema(header: list[str], table: str) -> T.StructType:
    """The table's declared type for every known column, text for the rest,
    in the header's order."""
    known = {f.name: f.dataType for f in model.SCHEMAS[table].fields}
    return T.StructType([T.StructField(name, known.get(name, T.StringType()), True)
                         for name in header])


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one table's CSV export with the schema its header implies."""
    schema = header_schema(csv_header(spark, path), table)
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def ingest_csv_tables(spark: SparkSession, sources: dict[str, str], out_dir: str) -> DataFrame:
    """Load each table's CSV export and write it as Parquet under its short
    name in ``out_dir``; return ``table_name`` and ``loaded_rows`` per table,
    counted from what was written."""
    counts = []
    for table, path in sources.items():
        target = f"{out_dir.rstrip('/')}/{table}.parquet"
        read_csv_table(spark, path, table).write.mode("overwrite").parquet(target)
        counts.append(spark.read.parquet(target)
                      .agg(F.count(F.lit(1)).alias("loaded_rows"))
                      .select(F.lit(table).alias("table_name"), "loaded_rows"))
    return union_all(counts)
