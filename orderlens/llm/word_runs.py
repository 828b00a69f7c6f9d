"""Find passages that repeat themselves, and collapse them to one copy.

A run is a stretch of words with a period: words one period apart are equal, at
least two periods long, and no neighbouring word carries on the pattern. Loops
of a text generator, tables of one value and pages glued together look so.

Runs are found on a compressed text. Re-Pair replaces the most frequent pair of
neighbouring symbols by a new one until no pair occurs twice, so equal passages
become equal symbols and are searched once. A run lies within the expansion of
one symbol and crosses the seam between its two halves; the runs over a seam
follow from how far each half matches itself, in time proportional to its
length. Translated to every place where the symbol stands, they are all runs of
the text, and parts of longer ones, which are dropped.

Every run of ``MIN_RUN`` words holds a window of half as many words that the text
has elsewhere too, so only such stretches are compressed. Most texts have none.

Each text is judged whole and alone. A null or empty text has no words and no runs.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

MIN_RUN = 12

RUN = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])
REPORT = StructType([StructField("runs", ArrayType(RUN)), StructField("collapsed_text", StringType())])


def repeated_stretches(ids: np.ndarray, window: int) -> list[tuple[int, int]]:
    """(start, end) of the stretches covered by windows of words that occur twice or more.

    Windows are compared by hash; a chance match only adds a stretch in vain.
    """
    n = len(ids) - window + 1
    if n < 2:
        return []
    hashes = np.zeros(n, np.uint64)
    for i in range(window):
        hashes = (hashes ^ ids[i:i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return []
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    breaks = np.flatnonzero(np.diff(starts) > window)
    return list(zip(starts[np.r_[0, breaks + 1]].tolist(), (starts[np.r_[breaks, len(starts) - 1]] + window).tolist()))


class Grammar:
    """Symbols that stand for two others each, with the place of one copy in the text."""

    def __init__(self, n_words: int):
        self.first_symbol = n_words
        self.halves: list[tuple[int, int]] = []
        self.lengths: list[int] = []
        self.copies: list[int] = []

    def length(self, symbol: int) -> int:
        return 1 if symbol < self.first_symbol else self.lengths[symbol - self.first_symbol]

    def add(self, left: int, right: int, at: int) -> int:
        self.halves.append((left, right))
        self.lengths.append(self.length(left) + self.length(right))
        self.copies.append(at)
        return self.first_symbol + len(self.halves) - 1


def pair_up(ids: list[int], grammar: Grammar) -> list[tuple[int, int]]:
    """Re-Pair: (symbol, place) for what is left when no pair of neighbours occurs twice.

    The heap holds upper bounds of how often a pair occurs. The true number is
    counted when a pair comes up; if it is lower, the pair has to queue again.
    """
    n = len(ids)
    symbols = [*ids, -1]
    after, before = list(range(1, n + 2)), list(range(-1, n))
    places = defaultdict(list)
    for i in range(n - 1):
        places[ids[i], ids[i + 1]].append(i)
    queue = [(-len(p), pair) for pair, p in places.items() if len(p) > 1]
    heapify(queue)
    while queue:
        bound, pair = heappop(queue)
        found, end = [], -1
        for i in sorted(set(places.pop(pair, ()))):
            if i >= end and symbols[i] == pair[0] and symbols[after[i]] == pair[1]:
                found.append(i)
                end = after[after[i]]
        if len(found) < -bound or len(found) < 2:
            places[pair] = found
            if len(found) > 1:
                heappush(queue, (-len(found), pair))
            continue
        new, touched = grammar.add(*pair, found[0]), set()
        for i in found:
            gone = after[i]
            symbols[i], symbols[gone] = new, -2
            after[i] = after[gone]
            before[after[i]] = i
        for i in found:
            for j in (before[i], i):
                if j >= 0 and after[j] < n:
                    around = symbols[j], symbols[after[j]]
                    places[around].append(j)
                    touched.add(around)
        for around in touched:
            if len(places[around]) > 1:
                heappush(queue, (-len(places[around]), around))
    left, i = [], 0
    while i < n:
        left.append((symbols[i], i))
        i = after[i]
    return left


def self_matches(ids: list[int]) -> list[int]:
    """For each place, how many words from there on equal the first ones of the list."""
    n = len(ids)
    match = [0] * n
    left = right = 0
    for i in range(1, n):
        k = min(match[i - left], right - i) if i < right else 0
        if i + k >= right:
            while i + k < n and ids[k] == ids[i + k]:
                k += 1
            if i + k > right:
                left, right = i, i + k
        match[i] = k
    return match


def _one_side(left: list[int], right: list[int]) -> np.ndarray:
    """Rows (start, end, period) of repetitions over the seam with a period of words after it."""
    n, periods = len(left), np.arange(1, len(right) + 1)
    onward = np.array([*self_matches(right)[1:], 0])
    whole = (left + right)[::-1]
    back = np.array(self_matches([*left[::-1], -1, *whole])[n + 1:n + 1 + len(right)][::-1])
    back = np.minimum(back, n)
    rows = np.stack([n - back, n + periods + onward, periods], axis=1)
    return rows[(back > 0) & (back + onward >= periods)]


def runs_over_seam(left: list[int], right: list[int], min_run: int = MIN_RUN) -> np.ndarray:
    """Rows (start, end, period) of the runs that have words in both lists, counted from the first one."""
    n = len(left) + len(right)
    mirrored = _one_side(right[::-1], left[::-1])
    rows = np.concatenate([_one_side(left, right), np.stack([n - mirrored[:, 1], n - mirrored[:, 0], mirrored[:, 2]], axis=1)])
    rows = rows[rows[:, 1] - rows[:, 0] >= np.maximum(min_run, 2 * rows[:, 2])]
    # A multiple of the period gives the same stretch again.
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    return rows[np.r_[True, (np.diff(rows[:, :2], axis=0) != 0).any(axis=1)]] if len(rows) else rows


def longest_only(rows: np.ndarray) -> np.ndarray:
    """The rows (start, end, period) that lie in no other of the same period, by start, then period."""
    if not len(rows):
        return rows
    rows = rows[np.lexsort((-rows[:, 1], rows[:, 0], rows[:, 2]))]
    # Ends are compared within a period; each period's are lifted above those of the one before.
    lifted = rows[:, 1] + rows[:, 2] * (rows[:, 1].max() + 1)
    rows = rows[np.r_[True, lifted[1:] > np.maximum.accumulate(lifted)[:-1]]]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def find_runs(ids: np.ndarray, min_run: int = MIN_RUN) -> np.ndarray:
    """Rows (start, end, period) of all runs of a text given as word numbers from 0."""
    stretches = repeated_stretches(ids, (min_run + 1) // 2)
    if not stretches:
        return np.empty((0, 3), np.int64)
    n_words = int(ids.max()) + 1 + len(stretches)
    grammar = Grammar(n_words)
    # A word of its own after each stretch keeps pairs from reaching into the next one.
    joined, begins = [], []
    for i, (start, end) in enumerate(stretches):
        begins.append(len(joined))
        joined += [*ids[start:end].tolist(), n_words - 1 - i]
    left = pair_up(joined, grammar)

    tops, at = [], 0
    for (start, end), begin in zip(stretches, begins):
        level = []
        while left[at][1] < begin + end - start:
            level.append(left[at])
            at += 1
        at += 1
        while len(level) > 1:
            pairs = [(grammar.add(a[0], b[0], a[1]), a[1]) for a, b in zip(level[::2], level[1::2])]
            level = pairs + level[len(pairs) * 2:]
        tops.append((level[0][0], start))

    placed = defaultdict(list)
    for symbol, start in tops:
        placed[symbol].append(np.array([start]))
    found = []
    for symbol in range(n_words + len(grammar.halves) - 1, n_words - 1, -1):
        i = symbol - n_words
        if grammar.lengths[i] < min_run or symbol not in placed:
            continue
        starts = np.concatenate(placed.pop(symbol))
        (a, b), copy = grammar.halves[i], grammar.copies[i]
        seam, end = copy + grammar.length(a), copy + grammar.lengths[i]
        rows = runs_over_seam(joined[copy:seam], joined[seam:end], min_run)
        if len(rows):
            shifts = np.repeat(starts, len(rows))[:, None] * np.array([1, 1, 0])
            found.append(np.tile(rows, (len(starts), 1)) + shifts)
        placed[a].append(starts)
        placed[b].append(starts + grammar.length(a))
    return longest_only(np.concatenate(found)) if found else np.empty((0, 3), np.int64)


def repeats_of(runs: np.ndarray, n_words: int) -> np.ndarray:
    """Whether each word only repeats: it stands in a run, after the run's first period."""
    steps = np.zeros(n_words + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 1], -1)
    return steps[:-1].cumsum() > 0


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A number for each word, the same for equal ones."""
    numbers: dict[bytes, int] = {}
    return np.array([numbers.setdefault(w, len(numbers)) for w in words])


def collapse(text: str | None, min_run: int = MIN_RUN) -> tuple[list[dict[str, int]], str]:
    """The runs of a text, and its words without those that only repeat, joined by single blanks."""
    words = (text or "").encode("utf-8").split()
    if len(words) < min_run:
        return [], b" ".join(words).decode()
    runs = find_runs(word_numbers(words), min_run)
    if len(runs):
        words = [w for w, dropped in zip(words, repeats_of(runs, len(words)).tolist()) if not dropped]
    return [{"start": s, "length": e - s, "period": p} for s, e, p in runs.tolist()], b" ".join(words).decode()


@F.pandas_udf(REPORT)
def run_report(texts: pd.Series) -> pd.DataFrame:
    """Struct of a text's runs, by start, then period, and the collapsed text."""
    return pd.DataFrame([collapse(t) for t in texts], columns=REPORT.fieldNames())


# Several columns are made of the report; each text is still to be searched once.
run_report = run_report.asNondeterministic()
