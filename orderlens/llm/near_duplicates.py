"""Near-duplicate texts by SimHash fingerprints and pivot distance tables.

A fingerprint keeps, per bit, what the hashes of most word shingles have there,
so texts that differ little differ in few bits. Exact copies share a
fingerprint and are folded into one before any search.

Finding all fingerprints within ``max_bits`` of each other rests on distances
to pivots, reference fingerprints chosen once: by the triangle inequality two
fingerprints within ``max_bits`` are nearly equally far from every pivot. The
table of pivot distances discards a pair on its largest coordinate difference,
and only survivors are compared bit by bit. To meet at all, a pair must agree in
some blocks of bits (with 5 blocks and at most 2 differing bits, 3 of them are
equal), so pairs form within small groups that share three blocks.

A page copied thousands of times with small edits puts thousands of distinct
fingerprints in one such group. Groups beyond ``GROUP_PAIRS`` members are linked
exactly without forming pairs: each member names itself and all fingerprints
one bit away, and those that name a common one are at most two bits apart.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orderlens.llm.broadcasts import broadcast_if_small
from orderlens.llm.components import connected_components
from orderlens.llm.keys import document_key
from orderlens.session import stored

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCKS = 5
GROUP_PAIRS = 16
N_PIVOTS = 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash as a signed number; 0 for a text without words.

    A-Z are lower-cased and words are split at ASCII blanks; every shingle
    counts as often as it occurs. A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), HASH_SEED) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _pivots() -> list[int]:
    """Reference fingerprints: square waves over the bit positions and their shifts.

    Half of the bits differ between any two, so their distances tell much apart.
    """
    waves = [sum(1 << i for i in range(64) if (i + shift) // width % 2)
             for width in (1, 2, 4, 8, 16, 32) for shift in sorted({0, width // 2})]
    mixed = [waves[i] ^ waves[j] for i, j in combinations(range(len(waves)), 2)]
    chosen = list(dict.fromkeys([0, *waves, *mixed]))[:N_PIVOTS]
    return [p - (1 << 64) if p >> 63 else p for p in chosen]


def _pivot_distances(fp: Column) -> list[Column]:
    return [_differing_bits(fp, F.lit(p)).cast("byte").alias(f"d{i}") for i, p in enumerate(_pivots())]


def _block_keys(fp: Column, max_bits: int) -> Column:
    """Array of (which blocks, their bits): two fingerprints within ``max_bits`` share one."""
    edges = [round(i * 64 / BLOCKS) for i in range(BLOCKS + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return F.array(*[F.struct(F.lit(i).cast("byte").alias("blocks"), fp.bitwiseAND(F.lit(signed(sum(chosen)))).alias("bits"))
                     for i, chosen in enumerate(combinations(masks, BLOCKS - max_bits))])


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join the same fingerprints as all pairs within ``max_bits`` do.

    ``prints`` has distinct values in its column ``fp``. ``max_bits`` is 1 or 2.
    Within small groups every close pair is a link; members of large groups are
    linked through the smallest fingerprint that shares a neighbour with them.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    keyed = prints.select("fp", F.explode(_block_keys(F.col("fp"), max_bits)).alias("k")).select("fp", "k.*")
    sizes = keyed.groupBy("blocks", "bits").agg(F.count("*").alias("n")).where("n > 1")
    grouped = stored(keyed.join(sizes, ["blocks", "bits"]), "near_fingerprints")

    small = grouped.where(F.col("n") <= GROUP_PAIRS).select("blocks", "bits", "fp", *_pivot_distances(F.col("fp")))
    a, b = small.alias("a"), small.alias("b")
    coordinates = [F.abs(F.col(f"a.d{i}") - F.col(f"b.d{i}")) <= max_bits for i in range(N_PIVOTS)]
    pairs = (a.join(b, (F.col("a.blocks") == F.col("b.blocks")) & (F.col("a.bits") == F.col("b.bits"))
                    & (F.col("a.fp") < F.col("b.fp")) & reduce(Column.__and__, coordinates))
             .where(_differing_bits(F.col("a.fp"), F.col("b.fp")) <= max_bits)
             .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")))

    crowded = grouped.where(F.col("n") > GROUP_PAIRS).select("fp").distinct()
    flips = [1 << i for i in range(63)] + [-(1 << 63)]
    near = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(f)) for f in flips])
    # At one bit, only a fingerprint itself and its neighbours may meet, not two neighbours.
    named = crowded.select("fp", F.posexplode(near).alias("place", "hub"))
    if max_bits == 1:
        own = crowded.select(F.col("fp").alias("hub"))
        links = named.where("place > 0").join(own, "hub", "left_semi").select(F.col("hub").alias("a"), F.col("fp").alias("b"))
    else:
        first = named.groupBy("hub").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1")
        links = named.join(first, "hub").where("fp <> a").select("a", F.col("fp").alias("b"))
    return pairs.unionByName(links).distinct()


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id, doc, kept) per row of ``docs``.

    component_id is the group's smallest id. ``doc`` is the row's document key and
    ``kept`` that of the one document that stands for the group. Texts without
    words share fingerprint 0 and are grouped like any others. A row with a null
    id is grouped too, but never names a group unless all ids in it are null;
    then component_id is null.
    """
    prints = stored(docs.select(document_key(doc_id, text).alias("doc"), simhash(F.col(f"`{text}`"), shingle_words).alias("fp")),
                    "fingerprints")
    ids_first = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc")
    folded = stored(prints.groupBy("fp").agg(F.min(ids_first).alias("first")), "distinct_fingerprints")
    linked = connected_components(near_fingerprints(folded, max_bits), "a", "b")
    placed = folded.join(linked.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    names = placed.groupBy("component").agg(F.min("first").alias("kept"))
    return (prints.join(placed.join(names, "component").select("fp", F.col("kept.doc").alias("kept")), "fp")
            .select("doc.doc_id", "fp", F.col("kept.doc_id").alias("component_id"), "doc", "kept"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One document of each group, that with the smallest id, in the columns of ``docs``.

    Rows without an id go if any other of their group stays. Of rows that repeat
    both id and text one stays.
    """
    groups = near_duplicate_groups(docs, text, doc_id)
    marked = stored(groups.groupBy(F.col("doc").alias("__doc"))
                    .agg(F.max(F.col("doc") != F.col("kept")).alias("__copy"), F.count("*").alias("__rows"))
                    .where("__copy OR __rows > 1").select("__doc", "__copy"), "dropped_copies")
    same = document_key(doc_id, text) == F.col("__doc")
    single = docs.join(broadcast_if_small(marked), same, "left_anti")
    repeated = marked.where("NOT __copy")
    if repeated.isEmpty():
        return single
    return single.unionByName(docs.join(broadcast_if_small(repeated), same, "left_semi").dropDuplicates([doc_id, text]))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
