"""Text quality as a generalised additive model with pairwise interactions.

Each text becomes a dozen surface figures (lengths, character classes,
repetition). Boosting goes round the figures in turn and lets a shallow tree on
one figure at a time correct what is still wrong; the trees of one figure add
up to a lookup table over its bins. The pairs of figures that explain most of
the rest get two-dimensional tables. Scoring is then binning and additions over
whole batches, and every table can be read to see why a text scored as it did.

The model is fitted on the driver from a bounded sample of labelled rows
(``FIT_ROWS``); every document is measured and scored in full on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from orderlens.llm.broadcasts import broadcast_if_small

FIGURES = ("log_words", "word_length", "distinct_words", "repeated_neighbours", "line_words",
           "upper_case", "digits", "symbols", "separators", "stops", "shouts", "other_marks")
FIT_ROWS = 20_000
THRESHOLD = 0.3
FOLDS = 5


def _byte_classes() -> np.ndarray:
    """One row per character class, one column per byte value."""
    classes = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&<>@^~=+_\\{}[]", "|", ".,;:", "!?", "\"'()-/`")
    table = np.zeros((len(classes), 256))
    for row, chars in zip(table, classes):
        row[list(chars.encode())] = 1
    return table


BYTE_CLASSES = _byte_classes()


def measure(text: str | None) -> np.ndarray:
    """The ``FIGURES`` of one text; a null or empty text measures zero throughout."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n = len(words)
    if not n:
        return np.zeros(len(FIGURES))
    per_class = BYTE_CLASSES @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, digits, symbols, separators, stops, shouts, other = per_class / n
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    return np.array([np.log1p(n), len(data) / n, len(set(words)) / n, repeats / n,
                     np.log1p(n / (1 + data.count(b"\n"))),
                     upper, digits, symbols, separators, stops, shouts, other])


@F.pandas_udf(ArrayType(DoubleType()))
def figures(texts: pd.Series) -> pd.Series:
    return pd.Series([measure(t) for t in texts], dtype=object)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int, ridge: float = 5.0) -> tuple[np.ndarray, float]:
    """Values over the bins of a tree of ``depth`` splits per path, and the loss it saves.

    ``gradient`` and ``weight`` hold sums per bin, in one dimension per figure.
    """
    total, mass = gradient.sum(), weight.sum()
    gain_here = total * total / (mass + ridge)
    best = (1e-9, None, None)
    if depth:
        for axis in range(gradient.ndim):
            others = tuple(a for a in range(gradient.ndim) if a != axis)
            left_g = gradient.sum(axis=others).cumsum()[:-1]
            left_w = weight.sum(axis=others).cumsum()[:-1]
            if len(left_g):
                gains = (left_g ** 2 / (left_w + ridge)
                         + (total - left_g) ** 2 / (mass - left_w + ridge) - gain_here)
                cut = int(gains.argmax())
                if gains[cut] > best[0]:
                    best = (gains[cut], axis, cut + 1)
    _, axis, cut = best
    if axis is None:
        return np.full(gradient.shape, -total / (mass + ridge)), gain_here
    halves = [shallow_tree(g, w, depth - 1, ridge) for g, w in
              zip(np.split(gradient, [cut], axis), np.split(weight, [cut], axis))]
    return np.concatenate([h[0] for h in halves], axis), sum(h[1] for h in halves)


@dataclass
class AdditiveModel:
    """Lookup tables over binned figures; the log-odds of a text is the sum of its entries."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, rows[:, i], side="right") for i, e in enumerate(self.edges)]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of good quality, for a matrix with one row per text."""
        odds = np.full(len(rows), self.intercept)
        at = self.bins(rows)
        for figures_of, table in self.tables.items():
            odds += table[tuple(at[i] for i in figures_of)]
        return 1 / (1 + np.exp(-odds))


def fit_additive_model(rows: np.ndarray, good: np.ndarray, rounds: int = 120, rate: float = 0.15,
                       depth: int = 2, n_bins: int = 32, n_pairs: int = 6) -> AdditiveModel:
    """Fit by cyclic boosting on the logistic loss.

    Without rows the model scores 0.5; with labels of one kind only it scores
    close to that label for every text.
    """
    share = (good.sum() + 0.5) / (len(good) + 1)
    model = AdditiveModel(intercept=float(np.log(share / (1 - share))))
    if not len(rows) or good.min() == good.max():
        return model
    cuts = np.linspace(0, 1, n_bins + 1)[1:-1]
    model.edges = [np.unique(np.quantile(column, cuts)) for column in rows.T]
    at = model.bins(rows)
    odds = np.full(len(rows), model.intercept)

    def tree(figures_of: tuple[int, ...]) -> tuple[np.ndarray, float]:
        shape = tuple(len(model.edges[i]) + 1 for i in figures_of)
        where = np.ravel_multi_index(tuple(at[i] for i in figures_of), shape)
        p = 1 / (1 + np.exp(-odds))
        sums = [np.bincount(where, w, int(np.prod(shape))).reshape(shape) for w in (p - good, p * (1 - p))]
        return shallow_tree(*sums, depth)

    def boost(terms: list[tuple[int, ...]]) -> None:
        for _ in range(rounds):
            for term in terms:
                step = rate * tree(term)[0]
                model.tables[term] = model.tables.get(term, 0) + step
                odds[:] += step[tuple(at[i] for i in term)]

    boost([(i,) for i in range(rows.shape[1])])
    pairs = sorted(combinations(range(rows.shape[1]), 2), key=lambda pair: -tree(pair)[1])
    boost(pairs[:n_pairs])
    return model


def held_out(doc_id: Column) -> Column:
    """The fifth of documents, by checksum of their id, whose labels no model sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> AdditiveModel:
    """Fit on documents with a label ``quality`` of 0 or 1, outside the held-out fifth.

    Of more than ``fit_rows`` labels, a share that gives about as many is taken
    by a hash of the id, and only their texts are measured here. Null labels and
    null ids are left out.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    share = fit_rows / max(fit_rows, known.count())
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = (docs.select("doc_id", "text").join(broadcast_if_small(known), "doc_id").select("doc_id", "quality", figures("text").alias("figures"))
              .toPandas().sort_values(["doc_id", "quality"]))
    rows = np.array(sample["figures"].tolist(), dtype=float).reshape(-1, len(FIGURES))
    return fit_additive_model(rows, sample["quality"].to_numpy(dtype=float))


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """Score of each text between 0 and 1; empty and null texts are scored like any other."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([measure(t) for t in texts]).reshape(-1, len(FIGURES))
        return pd.Series(model.score(rows))

    return score(text)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and prediction of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
