"""Streaming review jobs: a restart-safe table of the latest reviews, and daily counts.

Both read review files as a Structured Streaming file source with the
declared schema, keep their progress in a checkpoint, and produce the same
final result whatever the file order and wherever the job was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import model
from orderlens.functions import parse_ts
from orderlens.session import path_exists, run_dir
from orderlens.sources.published import new_version, publish, published_versions, read_published
from orderlens.streaming.sources import table_stream

REVIEWS, VERSIONS, MERGED = "latest_reviews", "review_versions", "merged_batches"
REVIEW_KEY = ("review_id", "order_id")
RAW_COLUMNS = ("review_score", "review_comment_title", "review_comment_message",
               "review_creation_date", "review_answer_timestamp")


def version_struct():
    """One version of a review. Field order is the precedence of versions:
    latest answer time, then greatest score, then message in binary order,
    NULL lowest; the remaining raw fields only break exact ties."""
    return F.struct(
        parse_ts("review_answer_timestamp").alias("answered_at"),
        F.col("review_score").alias("review_score"),
        F.col("review_comment_message").alias("review_comment_message"),
        F.col("review_comment_title").alias("review_comment_title"),
        F.col("review_creation_date").alias("review_creation_date"),
        F.col("review_answer_timestamp").alias("review_answer_timestamp"))


def arrivals_path(root: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/arrivals/{epoch:09d}"


def append_arrivals(batch: DataFrame, root: str, epoch: int) -> None:
    """Store the distinct review rows of one micro-batch until they are merged.

    A batch replayed after a stop adds rows that are there already, and those
    count once when they are merged.
    """
    keyed = batch.where(F.col("review_id").isNotNull() & F.col("order_id").isNotNull())
    keyed.select(*REVIEW_KEY, *RAW_COLUMNS).distinct().write.mode("append").parquet(arrivals_path(root, epoch))


def merge_arrivals(spark: SparkSession, root: str) -> None:
    """Upsert all stored micro-batches into the review table and show readers the result.

    The table has one row per review and order, its latest version. A digest per
    version is kept beside it, so a version that comes again isn't counted again.
    The number of merged batches is published together with the tables: a stop at
    any point leaves the old tables with all their batches still to be merged.
    """
    before = published_versions(spark, root)
    merged = epoch = int(before.get(MERGED, 0))
    while path_exists(spark, arrivals_path(root, epoch)):
        epoch += 1
    if epoch == merged:
        return
    rows = spark.read.parquet(*[arrivals_path(root, e) for e in range(merged, epoch)]).distinct()
    latest = rows.select(*REVIEW_KEY, version_struct().alias("kept"))
    digest = F.sha2(F.to_json(F.struct(*RAW_COLUMNS)), 256)
    seen = rows.select(*REVIEW_KEY, digest.alias("digest"))
    if merged:
        latest = latest.unionByName(spark.read.parquet(before[REVIEWS]).select(*REVIEW_KEY, version_struct().alias("kept")))
        seen = seen.unionByName(spark.read.parquet(before[VERSIONS]))
    versions = {VERSIONS: new_version(root, VERSIONS), REVIEWS: new_version(root, REVIEWS)}
    seen.distinct().write.parquet(versions[VERSIONS])
    counts = spark.read.parquet(versions[VERSIONS]).groupBy(*REVIEW_KEY).agg(F.count(F.lit(1)).alias("version_cnt"))
    table = latest.groupBy(*REVIEW_KEY).agg(F.max("kept").alias("kept")).join(counts, list(REVIEW_KEY))
    table.select(*REVIEW_KEY, *[F.col("kept")[c].alias(c) for c in RAW_COLUMNS], "version_cnt").write.parquet(versions[REVIEWS])
    publish(spark, root, {**versions, MERGED: str(epoch)})


def ingest_review_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                         files_per_batch: int | None = None) -> None:
    """Merge every review file now available under ``source`` into the table at ``root``,
    then stop. Rerunning with the same checkpoint picks up only new files."""
    stream = table_stream(spark, source, model.REVIEWS, files_per_batch)
    query = (stream.writeStream
                   .foreachBatch(lambda batch, epoch: append_arrivals(batch, root, epoch))
                   .option("checkpointLocation", f"{checkpoint}/state")
                   .trigger(availableNow=True).start())
    query.awaitTermination()
    merge_arrivals(spark, root)


def read_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each review per order, with its version count."""
    return read_published(spark, REVIEWS, root)


# ---------------------------------------------------------------- daily counts


def daily_review_counts(stream: DataFrame) -> DataFrame:
    """Exact duplicates once, then per creation day: reviews, mean score, low scores.

    Without a watermark the state keeps a digest of every distinct row, so a late
    copy of an old row is still recognised; the day aggregate is small.
    """
    return (stream.select(F.to_date(parse_ts("review_creation_date")).alias("day"), "review_score",
                          F.sha2(F.to_json(F.struct(*stream.columns)), 256).alias("digest"))
                  .dropDuplicates(["digest"])
                  .groupBy("day")
                  .agg(F.count(F.lit(1)).alias("review_cnt"),
                       F.avg("review_score").alias("avg_score"),
                       F.count_if(F.col("review_score") <= 2).alias("low_cnt")))


def run_daily_reviews(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      files_per_batch: int | None = None) -> None:
    """Update the daily counts at ``sink`` from the review files now available."""
    counts = daily_review_counts(table_stream(spark, source, model.REVIEWS, files_per_batch))

    def publish(batch: DataFrame, epoch: int) -> None:
        # Complete mode hands every day to each batch: replace the sink whole.
        batch.write.mode("overwrite").parquet(sink)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()


def streaming_daily_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running review count and mean score per creation day, from order_reviews
    read as a stream."""
    work = run_dir(spark, "streaming_daily_reviews")
    run_daily_reviews(spark, f"{data_dir.rstrip('/')}/{model.REVIEWS}.parquet",
                      f"{work}/sink", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/sink").select("day", "review_cnt", "avg_score", "low_cnt")


STREAMING_DAILY_REVIEWS_SQL = """
SELECT CAST(strptime(nullif(trim(review_creation_date, ' '), ''), '%Y-%m-%d %H:%M:%S') AS DATE)
         AS day,
       count(*) AS review_cnt, avg(review_score) AS avg_score,
       count(*) FILTER (WHERE review_score <= 2) AS low_cnt
FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1
"""
