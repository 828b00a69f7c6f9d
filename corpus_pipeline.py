"""From crawled documents to a training mix, stage by stage.

Each stage takes the documents that the one before kept, with the same columns,
and is written as Parquet before the next begins, so a lost executor or a
stopped run costs one stage. The last stage returns the mix itself, in which a
document may occur more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.decontamination import drop_contaminated
from orderlens.llm.line_cleaning import clean_documents
from orderlens.llm.mixing import mixed_documents
from orderlens.llm.near_duplicates import drop_near_duplicates
from orderlens.llm.quality_model import THRESHOLD, learn_quality, quality_score
from orderlens.session import stored


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove menus, notices and symbol rows; reject documents that are mostly that."""
    return clean_documents(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that the quality model scores low.

    It learns from the documents as they came in: few of those labelled as bad
    are left at this stage.
    """
    model = learn_quality(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(quality_score(model, F.col("text")) >= THRESHOLD)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents as often as their source's target asks for."""
    return mixed_documents(docs)


STAGES = [
    ("clean_lines", clean_lines),
    ("keep_good_quality", keep_good_quality),
    ("keep_one_copy", keep_one_copy),
    ("remove_benchmark_text", remove_benchmark_text),
    ("mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
