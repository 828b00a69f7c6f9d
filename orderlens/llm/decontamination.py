"""Find benchmark passages in documents with a prefix-filtered set join.

An item occurs in a document if ``WINDOW_WORDS`` of its words in a row do (all
of them, if it has fewer). Such a window is a set of overlapping shingles, all
of which the document must hold, so a single one is enough to look for: the one
rarest over the whole corpus. Windows with a shingle that occurs nowhere are
out at once. Where a document has a window's rarest shingle, the two texts are
laid side by side at that place; the window has to fit into the document, and
then every shingle must match at its own position. Runs of matches as long as a
window are occurrences.

All steps are DataFrame expressions. Documents are cut into shingles once, and
only places that hold a shingle of the benchmark go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.broadcasts import MAX_BROADCAST_ROWS, broadcast_if_small
from orderlens.llm.keys import document_key
from orderlens.session import stored

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
# Letters, digits and everything beyond ASCII; capitals are lower-cased before.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_hashes(text: Column) -> Column:
    """One hash per word of the text, in order; empty for null."""
    words = F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), F.lit(WORD), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def shingles(hashes: Column, width: int) -> Column:
    """A hash per word position, of the ``width`` words from there on.

    Near the end fewer are left; the width is part of the hash, so those match nothing.
    """
    return F.transform(hashes, lambda _, i: F.xxhash64(F.slice(hashes, i + 1, width), F.lit(width)))


def _items(benchmark: DataFrame) -> DataFrame:
    """Items with a word: item (row key), item_id, window and width in words, and shingle hashes."""
    hashes = benchmark.select(F.col("item_id").cast("string").alias("item_id"), word_hashes(F.col("text")).alias("hashes"))
    n = F.size("hashes")
    sized = (hashes.where(n > 0).distinct().withColumn("window", F.least(n, F.lit(WINDOW_WORDS)))
             .withColumn("width", F.least(n, F.lit(SHINGLE_WORDS))))
    own = F.coalesce(*[F.when(F.col("width") == k, F.slice(shingles(F.col("hashes"), k), 1, n - k + 1))
                       for k in range(1, SHINGLE_WORDS + 1)])
    return sized.select(F.xxhash64("item_id", "hashes").alias("item"), "item_id", "window", "width", own.alias("shingles"))


def _rarest_places(items: DataFrame, places: DataFrame) -> DataFrame:
    """Per item, where its windows have their rarest shingle: (shingle, item, at, first, last).

    ``first`` and ``last`` are the starts of the windows that rely on the place.
    """
    counts = places.groupBy("shingle").agg(F.count("*").alias("n"))
    own = items.select("item", "window", "width", F.posexplode("shingles").alias("at", "shingle"))
    counted = own.join(counts, "shingle", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    span = F.col("window") - F.col("width")
    per_window = (counted.withColumn("start", F.explode(F.sequence(F.greatest(F.col("at") - span, F.lit(0)), F.col("at"))))
                  .groupBy("item", "start", "window", "width")
                  .agg(F.count("*").alias("held"), F.min(F.struct("n", "at", "shingle")).alias("rarest"))
                  .where((F.col("held") == span + 1) & (F.col("rarest.n") > 0)))
    return (per_window.groupBy("item", "rarest.at", "rarest.shingle", "window")
            .agg(F.min("start").alias("first"), F.max("start").alias("last")))


def benchmark_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Occurrences of benchmark windows: (doc, item_id, first_word, last_word), counted from 0.

    ``doc`` is the document key. Neighbouring windows of one item make one span.
    Null texts and items without words match nothing.
    """
    items = stored(_items(benchmark), "benchmark_items")
    widths = sorted(r[0] for r in items.select("width").distinct().collect())
    wanted = broadcast_if_small(stored(items.select(F.explode("shingles").alias("shingle")).distinct(), "benchmark_shingles"))
    cut = docs.select(document_key().alias("doc"), word_hashes(F.col("text")).alias("hashes"))
    each = [cut.select("doc", F.size("hashes").alias("n_words"), F.posexplode(shingles(F.col("hashes"), k)).alias("at", "shingle"))
            for k in widths] or [cut.select("doc", F.lit(0).alias("n_words"), F.lit(0).alias("at"), F.lit(0).cast("long").alias("shingle"))]
    places = each[0]
    for more in each[1:]:
        places = places.unionByName(more)
    places = stored(places.join(wanted, "shingle", "left_semi"), "benchmark_places")

    rare = broadcast_if_small(stored(_rarest_places(items, places), "benchmark_prefixes"))
    offset = F.col("p.at") - F.col("r.at")
    laid = (places.alias("p").join(rare.alias("r"), F.col("p.shingle") == F.col("r.shingle"))
            .where((offset + F.col("r.last") >= 0) & (offset + F.col("r.first") + F.col("r.window") <= F.col("p.n_words")))
            .select("doc", "item", offset.alias("offset")).distinct())
    # Items are as long as their texts, so their shingles are counted, not their rows.
    n_shingles = items.agg(F.sum(F.size("shingles"))).first()[0] or 0
    expected = (laid.join(F.broadcast(items) if n_shingles <= MAX_BROADCAST_ROWS else items, "item")
                .select("doc", "item", "item_id", "offset", "window", "width", F.posexplode("shingles").alias("i", "shingle"))
                .withColumn("at", F.col("offset") + F.col("i")))
    matched = expected.join(places.select("doc", "at", "shingle").distinct(), ["doc", "at", "shingle"])
    side = ["doc", "item", "item_id", "offset", "window", "width"]
    run = F.col("i") - F.row_number().over(Window.partitionBy("doc", "item", "offset").orderBy("i"))
    return (matched.withColumn("run", run).groupBy(*side, "run")
            .agg(F.min("at").alias("first_word"), (F.max("at") + F.col("width") - 1).alias("last_word"))
            .where(F.col("last_word") - F.col("first_word") + 1 >= F.col("window"))
            .select("doc", "item_id", "first_word", "last_word"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc, n_hit, item_ids) of documents that hold a benchmark passage.

    ``n_hit`` counts the words inside any occurrence once, however many cover them.
    """
    spans = stored(benchmark_spans(docs, benchmark), "benchmark_spans")
    seen = F.max("last_word").over(Window.partitionBy("doc").orderBy("first_word", "last_word", "item_id")
                                   .rowsBetween(Window.unboundedPreceding, -1))
    new = F.col("last_word") - F.greatest(F.col("first_word") - 1, F.coalesce(seen, F.lit(-1)))
    return (spans.withColumn("new", F.greatest(new, F.lit(0))).groupBy("doc")
            .agg(F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, in the columns of ``docs``."""
    hit = stored(contamination(docs, benchmark).select(F.col("doc").alias("__contaminated")), "contaminated_documents")
    return docs.join(broadcast_if_small(hit), document_key() == F.col("__contaminated"), "left_anti")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and items of benchmark text in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    hits = contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    any_case = WORD.replace(r"\x3A-\x60", r"\x3A-\x40\x5B-\x60")
    n_words = F.coalesce(F.regexp_count("text", F.lit(any_case)), F.lit(0)).cast("long")
    counted = docs.select("doc_id", document_key().alias("doc"), n_words.alias("n_words"))
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return (counted.join(hits, "doc", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(item_ids).cast("long").alias("n_items"),
                    F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))
