"""Structured Streaming file sources for the marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens import model
from orderlens.session import is_directory


def table_stream(spark: SparkSession, source: str, table: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Read Parquet files of one table as a stream, with the declared schema.

    ``source`` is a folder that receives files, or one Parquet file (read
    through a one-file glob, since a stream source must list a folder).
    """
    path = source if is_directory(spark, source) else f"{source[:-1]}[{source[-1]}]"
    reader = spark.readStream.schema(model.SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
