"""Runs of repeated words, against trying every period at every place. All texts are made up."""

import random

import numpy as np
import pytest

from orderlens.llm import word_runs


def all_runs(words, min_run=word_runs.MIN_RUN):
    """(start, length, period) of every run, by start, then period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(min_run, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def looping_words(rng):
    """Random words with loops in loops, and passages that come again later."""
    words = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randint(0, 80))]
    for _ in range(rng.randint(0, 4)):
        at = rng.randint(0, len(words))
        words[at:at] = words[:rng.randint(0, 12)] * rng.randint(1, 5)
    return words


@pytest.mark.parametrize("min_run", [3, 4, 7, 12])
def test_runs_are_those_found_by_trying_every_period(min_run):
    rng = random.Random(min_run)
    for _ in range(700):
        words = looping_words(rng)
        got = word_runs.find_runs(np.array(words, dtype=np.int64), min_run)
        assert [(s, e - s, q) for s, e, q in got.tolist()] == all_runs(words, min_run), words


def test_pairing_leaves_no_pair_twice_and_loses_no_word():
    rng = random.Random(2)
    for _ in range(200):
        words = looping_words(rng)
        grammar = word_runs.Grammar(30)
        left = word_runs.pair_up(words, grammar)

        def spelled(symbol):
            if symbol < grammar.first_symbol:
                return [symbol]
            return [w for half in grammar.halves[symbol - grammar.first_symbol] for w in spelled(half)]

        assert [w for symbol, _ in left for w in spelled(symbol)] == words
        pairs = [(a, b) for (a, _), (b, _) in zip(left, left[1:]) if a != b]
        assert len(set(pairs)) == len(pairs)


def test_long_texts_are_searched_whole():
    rng = random.Random(1)
    passage = [rng.randrange(10_000) for _ in range(50_000)]
    assert word_runs.find_runs(np.array(passage * 4)).tolist() == [[0, 200_000, 50_000]]
    assert word_runs.find_runs(np.zeros(200_000, np.int64)).tolist() == [[0, 200_000, 1]]


def test_collapsed_text_keeps_one_period():
    loop = "the same five words again " * 4
    runs, text = word_runs.collapse(f"before \n\t {loop} after")
    assert runs == [{"start": 1, "length": 20, "period": 5}]
    assert text == "before the same five words again after"
    assert word_runs.collapse(None) == word_runs.collapse(" \n") == ([], "")
    assert word_runs.collapse("a b  c") == ([], "a b c")


def test_reports_of_odd_rows(spark, documents):
    docs = documents((1, "x " * 12), (1, "x " * 12), (2, None), (None, ""), (3, "x " * 11))
    got = sorted((r.doc_id or 0, len(r.r.runs), r.r.collapsed_text)
                 for r in docs.select("doc_id", word_runs.run_report("text").alias("r")).collect())
    assert got == [(0, 0, ""), (1, 1, "x"), (1, 1, "x"), (2, 0, ""), (3, 0, " ".join("x" * 11))]
