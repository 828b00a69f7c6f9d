"""Mix sources to target weights by pivotal dependent rounding.

Every source has a target number of words, so each of its documents should be
taken target / size times: some whole copies and a fraction. Fractions can't be
taken, and rounding each alone would leave a source off its target by chance.
Pivotal rounding pairs two documents and moves words from one's fraction to the
other's until one of them is taken wholly or not at all; the other goes on to
meet the next. Expected copies stay exact for every document, and the words of
the source stay the same to the last pair.

Pairing runs as a reduction tree: blocks of a source's documents are settled at
the same time, each leaves one document with a fraction, and those meet in
blocks one level up, until one per source is left. It is taken if its fraction
is at least a half. Large documents last longest, so that alone could miss the
target by half of a large document; the settled document whose size comes
nearest to what is missing then changes sides. The random choices are hashes of
the documents, so reruns agree.

All steps are DataFrame expressions. Blocks are bounded, so a source holding
most rows is only more blocks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.broadcasts import broadcast_if_small
from orderlens.llm.keys import document_key
from orderlens.session import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
BLOCK_ROWS = 64
# Fractions are held as whole numbers of these parts of a word, so sums are exact.
PARTS = 1024
# Where a document was settled: the tree's level, the block and the position in it.
PLACE = "struct<level:int,block:long,at:int>"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, source_rows, target) from rows (source, size).

    Sources by code point, null last, take the weights in turn and share
    ``total_share`` of all words. A target stops at ``max_copies`` times the
    source's size; what it can't take goes to the others by weight. That is one
    level of words per weight, cut off at each source's limit; the window runs
    over one row per source.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    per_source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
                  .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                     ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
                  .withColumn("cap", max_copies * F.col("source_size")))
    left_words = total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = F.when(left_words * F.col("weight") <= F.col("cap") * left_weight, left_words / left_weight)
    return (per_source.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "source_rows",
                    F.coalesce(F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")),
                               F.col("cap").cast("double")).alias("target")))


def _settle(items: Column, seed: int) -> Column:
    """Run through a block: struct of the settled items and the one still carried.

    Items hold ``part``, the part of ``full`` that is to be taken; settled ones
    have none or all of it.
    """
    def meet(state: Column, b: Column) -> Column:
        a = state["carried"]
        to_a = F.least(a["full"] - a["part"], b["part"])
        to_b = F.least(b["full"] - b["part"], a["part"])
        chance = F.pmod(F.xxhash64(a["doc_id"], a["twin"], b["doc_id"], b["twin"], F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
        moved = F.when(chance * (to_a + to_b) < to_b, to_a).otherwise(-to_b)
        new_a, new_b = a.withField("part", a["part"] + moved), b.withField("part", b["part"] - moved)
        b_settled = (new_b["part"] == 0) | (new_b["part"] == new_b["full"])
        return F.struct(F.when(b_settled, new_a).otherwise(new_b).alias("carried"),
                        F.concat(state["settled"], F.array(F.when(b_settled, new_b).otherwise(new_a))).alias("settled"))

    first, rest = F.element_at(items, 1), F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0)))
    return F.aggregate(rest, F.struct(first.alias("carried"), F.slice(items, 1, 0).alias("settled")), meet)


def _corrections(last: DataFrame, settled: DataFrame) -> DataFrame:
    """(__source, change): the place of the settled document that makes up for the last one.

    ``last`` has the one document per source that still has a fraction. Taking or
    leaving it leaves ``missing`` words too few, or too many if negative. The
    change that comes nearest counts, if it at least halves what is missing.
    """
    item = F.col("item")
    missing = item["part"] - F.when(_is_taken(item), item["full"]).otherwise(0)
    ends = last.select(F.col("source").alias("__source"), missing.alias("missing")).where("missing <> 0")
    gained = F.when(item["part"] == 0, item["full"]).otherwise(-item["full"])
    return (settled.join(broadcast_if_small(stored(ends, "mixing_ends")), F.col("source").eqNullSafe(F.col("__source")))
            .select("__source", "missing", "place", F.abs(F.col("missing") - gained).alias("miss"))
            .where(2 * F.col("miss") <= F.abs("missing"))
            .groupBy("__source").agg(F.min(F.struct("miss", "place"))["place"].alias("change")))


def _is_taken(item: Column) -> Column:
    return (item["part"] > 0) & (2 * item["part"] >= item["full"])


def round_copies(rows: DataFrame, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``copies``, how often each document is taken.

    ``rows`` has doc_id, source, size, source_size, source_rows and target, and may
    have ``twin``, which numbers equal rows so that they meet in different blocks. A
    document without words weighs nothing and is taken its whole number of times.
    """
    if "twin" not in rows.columns:
        rows = rows.withColumn("twin", F.lit(1))
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    full = F.col("size") * PARTS
    item = F.struct((-F.col("size")).alias("order"), "doc_id", "twin", "size", "source_size", "target",
                    F.floor(rate).alias("whole"), full.alias("full"),
                    F.round((rate - F.floor(rate)) * full).cast("long").alias("part"))
    blocks = F.ceil(F.col("source_rows") / block_rows)
    level = rows.select("source", F.pmod(F.xxhash64("doc_id", "twin", F.lit(seed)), blocks).alias("block"), item.alias("item"))
    most = rows.agg(F.max("source_rows")).first()[0] or 0
    settled, n_blocks = [], -(-most // block_rows)
    while True:
        ended = stored(level.groupBy("source", "block").agg(F.array_sort(F.collect_list("item")).alias("items"))
                       .select("source", "block", _settle(F.col("items"), seed).alias("r")), "mixing")
        settled.append(ended.select("source", "block", F.posexplode("r.settled").alias("at", "item"))
                       .select("source", F.struct(F.lit(len(settled)).alias("level"), "block", "at").cast(PLACE).alias("place"), "item"))
        level = ended.select("source", F.floor(F.col("block") / block_rows).alias("block"), F.col("r.carried").alias("item"))
        if n_blocks <= 1:
            break
        n_blocks = -(-n_blocks // block_rows)
    last = level.select("source", F.lit(None).cast(PLACE).alias("place"), "item")
    done = reduce(DataFrame.unionByName, settled)
    changes = broadcast_if_small(stored(_corrections(last, done), "mixing_corrections"))
    changed = F.coalesce(F.col("place") == F.col("change"), F.lit(False))
    return (done.unionByName(last).join(changes, F.col("source").eqNullSafe(F.col("__source")), "left")
            .withColumn("taken", (_is_taken(F.col("item")) != changed).cast("int"))
            .select("source", "taken", "item.*")
            .select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("taken")).alias("copies")))


def mix_sources(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source",
                seed: int = 0) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, doc) per row of ``docs``.

    ``doc`` is the document key, on which the random choices rest. A null text
    has size 0; null is a source of its own. The text is read once, to count its
    words and hash it.
    """
    sizes = stored(docs.select(document_key(doc_id, text).alias("doc_id"),
                               F.col(f"`{source}`").alias("source"),
                               F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                   "mixing_sizes")
    targets = broadcast_if_small(stored(source_targets(sizes), "mixing_targets"))
    own = targets.withColumnRenamed("source", "__source")
    # Equal rows are counted where they are, then numbered.
    rows = (sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("twins"))
            .withColumn("twin", F.explode(F.sequence(F.lit(1), F.col("twins")))).drop("twins")
            .join(own, F.col("source").eqNullSafe(F.col("__source"))).drop("__source"))
    return (round_copies(rows, seed).withColumnRenamed("doc_id", "doc")
            .select("doc.doc_id", "source", "size", "source_size", "target", "copies", "doc"))


def mixed_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """The mix itself: each document as often as it is taken, in the columns of ``docs``.

    Rows that repeat both id and text are all taken as often as the one taken most.
    """
    copies = (mix_sources(docs, text, doc_id, source).groupBy(F.col("doc").alias("__doc"))
              .agg(F.max("copies").cast("int").alias("__copies")).where("__copies > 0"))
    return (docs.join(broadcast_if_small(stored(copies, "mixing_copies")), document_key(doc_id, text) == F.col("__doc"))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
