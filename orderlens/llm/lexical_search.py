"""Rank all documents for each query text by the words they share, exactly.

A shared word counts more the fewer documents hold it, and the oftener it stands
in this one for the document's length (a BM25 weighting in whole numbers). The
score is an inner product of two sparse vectors, so the best documents are found
with ball trees: similar documents stand together, and each node knows the
centre of its documents and how far they lie from it. No document below a node
can score higher than the query's product with the centre plus what the
distance allows. The search opens the most promising node first, scores leaves
in whole numbers, and stops when no node left can reach the list.

The distance is kept twice: as one radius of the ball, and as a reach per word.
Documents share so few words that all lie about equally far from any centre; the
reach per word is what lets most nodes go unopened. The lower bound counts. All
bounds are sums of halves below 2**52 and so exact in doubles, except for the
radius, which is rounded up.

Queries are taken in blocks of bounded size, each against all documents. Texts
are cut into words once per block; only words of the block's queries matter for
the product. Every task builds trees over its own rows and passes on its best
``k`` documents per query.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from orderlens.session import stored

K = 10
# A block holds about as many (query, word) pairs, and its words the driver and every task.
BLOCK_PAIRS = 200_000
LEAF_ROWS = 16
# A tree's rows times the block's words; bounds the memory of a task.
TREE_CELLS = 8_000_000
TREE_ROWS = 2048
# More than all rounding in a root of a sum of squares.
ROUND_UP = 1 + 1e-9

COUNTS = StructType([StructField("n_words", LongType()), StructField("words", ArrayType(IntegerType())),
                     StructField("counts", ArrayType(IntegerType()))])
FOUND = "query int, no_id boolean, doc_id long, score long"
# Letters, digits and all bytes of characters beyond ASCII belong to words; capitals are lower-cased.
BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(BYTES).split()


@F.pandas_udf(ArrayType(StringType()))
def distinct_words(texts: pd.Series) -> pd.Series:
    return pd.Series([[w.decode() for w in set(words_of(t))] for t in texts], dtype=object)


def count_words(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(no_id, doc_id, n_words, words, counts): all words counted, those of the vocabulary also singly."""

    @F.pandas_udf(COUNTS)
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            counts = Counter(map(vocabulary.get, words))
            counts.pop(None, None)
            rows.append((len(words), np.fromiter(counts.keys(), np.int32), np.fromiter(counts.values(), np.int32)))
        return pd.DataFrame(rows, columns=COUNTS.fieldNames())

    return (docs.select(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"),
                        count("text").alias("c")).select("no_id", "doc_id", "c.*"))


def shares(counts: np.ndarray, n_words: np.ndarray, n_docs: int, all_words: int) -> np.ndarray:
    """What each count contributes per unit of its word's weight, in documents of ``n_words`` words."""
    lengths = 10 + 90 * n_words * n_docs // all_words
    return 1_000_000_000 * counts // (1000 * counts + 8 * lengths)


class BallTree:
    """Documents as rows of whole numbers, and nodes over stretches of them.

    The children of node i are ``children[i]``; leaves have none.
    """

    def __init__(self, rows: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.order = np.arange(len(rows))
        self.stretches: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        close = rows.astype(np.float32)
        self._split(close, (close * close).sum(axis=1), 0, leaf_rows)
        self.rows = rows[self.order]
        self._measure()

    def _split(self, rows: np.ndarray, squares: np.ndarray, start: int, leaf_rows: int) -> int:
        """Halve the rows between two that lie far apart; exactness doesn't matter here."""
        node = len(self.stretches)
        self.stretches.append((start, start + len(rows)))
        self.children.append(None)
        if len(rows) > leaf_rows:
            one = rows @ rows[np.argmax(squares - 2 * (rows @ rows[0]))]
            other = rows @ rows[np.argmax(squares - 2 * one)]
            order = np.argsort(other - one, kind="stable")
            self.order[start:start + len(rows)] = self.order[start:start + len(rows)][order]
            first, second = np.split(order, [len(rows) // 2])
            self.children[node] = (self._split(rows[first], squares[first], start, leaf_rows),
                                   self._split(rows[second], squares[second], start + len(first), leaf_rows))
        return node

    def _measure(self) -> None:
        """Centre, reach per word and radius of every node, from the leaves up."""
        shape = (len(self.stretches), self.rows.shape[1])
        self.centres, self.reaches, self.radii = np.empty(shape), np.empty(shape), np.zeros(len(self.stretches))
        for node in range(len(self.stretches) - 1, -1, -1):
            if self.children[node] is None:
                below = self.rows[slice(*self.stretches[node])]
                least, most = below.min(axis=0), below.max(axis=0)
                radii = 0
            else:
                below = self.centres[list(self.children[node])]
                reaches = self.reaches[list(self.children[node])]
                least, most = (below - reaches).min(axis=0), (below + reaches).max(axis=0)
                radii = self.radii[list(self.children[node])]
            self.centres[node], self.reaches[node] = (most + least) / 2, (most - least) / 2
            away = below - self.centres[node]
            self.radii[node] = (np.sqrt((away * away).sum(axis=1)) + radii).max() * ROUND_UP

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score that each query (column) could have below each node (row)."""
        at_centre = self.centres @ queries
        lengths = np.sqrt((queries ** 2).sum(axis=0)) * ROUND_UP
        return np.minimum(at_centre + self.reaches @ queries, (at_centre + self.radii[:, None] * lengths) * ROUND_UP)


def search(tree: BallTree, ids: list[tuple[bool, int]], bounds: list[float], words: np.ndarray, weights: np.ndarray,
           best: list[tuple], k: int) -> tuple[list[tuple], int]:
    """``best`` with the tree's documents: the ``k`` first (-score, no_id, doc_id); and the number of leaves opened.

    Only scores above 0 count. Nodes that could only tie with the last of the
    list are opened too, since the smaller id wins.
    """
    opened, queue = 0, [(-bounds[0], 0)]
    while queue:
        bound, node = heappop(queue)
        if -bound < (-best[-1][0] if len(best) == k else 1):
            break
        if tree.children[node]:
            for child in tree.children[node]:
                heappush(queue, (max(bound, -bounds[child]), child))
            continue
        opened += 1
        start, end = tree.stretches[node]
        scores = tree.rows[start:end, words] @ weights
        least = -best[-1][0] if len(best) == k else 1
        hits = np.flatnonzero(scores >= least).tolist()
        if hits:
            best = sorted(best + [(-int(scores[i]), *ids[tree.order[start + i]]) for i in hits])[:k]
    return best, opened


def _best_of_block(docs: DataFrame, pairs: list[tuple[int, str]], k: int) -> DataFrame:
    """``FOUND`` rows: every task's best documents for each query of (query, word) pairs."""
    vocabulary: dict[bytes, int] = {}
    words_by_query = defaultdict(list)
    for query, word in pairs:
        words_by_query[query].append(vocabulary.setdefault(word.encode("utf-8"), len(vocabulary)))
    counted = stored(count_words(docs, vocabulary), "search_counts")
    n_docs, all_words = counted.where("n_words > 0").agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    held_by = np.zeros(len(vocabulary), np.int64)
    for word, n in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        held_by[word] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held_by.tolist()])
    queries = [(query, np.array(words), weights[words]) for query, words in sorted(words_by_query.items())]
    tree_rows = max(1, min(TREE_ROWS, TREE_CELLS // max(1, len(vocabulary))))

    def best_of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = np.zeros((len(vocabulary), len(queries)))
        for i, (_, words, own) in enumerate(queries):
            columns[words, i] = own
        best: list[list[tuple]] = [[] for _ in queries]
        for batch in batches:
            batch = batch[batch["words"].map(len) > 0]
            for at in range(0, len(batch), tree_rows):
                part = batch.iloc[at:at + tree_rows]
                row = np.repeat(np.arange(len(part)), part["words"].map(len))
                dense = np.zeros((len(part), len(vocabulary)), np.int32)
                dense[row, np.concatenate(part["words"].tolist())] = shares(
                    np.concatenate(part["counts"].tolist()).astype(np.int64), part["n_words"].to_numpy()[row], n_docs, all_words)
                tree = BallTree(dense)
                ids = list(zip(part["no_id"].tolist(), part["doc_id"].tolist()))
                for i, bounds in enumerate(tree.bounds(columns).T.tolist()):
                    best[i], _ = search(tree, ids, bounds, queries[i][1], queries[i][2], best[i], k)
        yield pd.DataFrame([(queries[i][0], no_id, doc_id, -score) for i, found in enumerate(best) for score, no_id, doc_id in found],
                           columns=["query", "no_id", "doc_id", "score"])

    return counted.mapInPandas(best_of_task, FOUND)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = K, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents with a score above 0 per item of ``queries``.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns are
    ignored. Each word of an item counts once. Rows that share an item_id, null
    included, are one item with the words of all. Every row of ``docs`` is a
    document, whatever ids repeat; equal scores rank by id, null last. Null and
    empty texts have no words, find nothing and aren't found.
    """
    words = stored(queries.select("item_id", F.explode(distinct_words("text")).alias("word")).distinct(), "search_words")
    n_blocks = max(1, -(-words.count() // block_pairs))
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "no_id", "doc_id")
    id_type = queries.schema["item_id"].dataType
    ranked = []
    for block in range(n_blocks):
        pairs = words.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).collect()
        numbers: dict = {}
        found = _best_of_block(docs, [(numbers.setdefault(r.item_id, len(numbers)), r.word) for r in pairs], k)
        items = docs.sparkSession.createDataFrame([(n, i) for i, n in numbers.items()],
                                                  StructType([StructField("query", IntegerType()), StructField("item_id", id_type)]))
        ranked.append(found.join(items, "query").withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k))
    return reduce(DataFrame.unionByName, ranked).select(
        "item_id", "rank", F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
