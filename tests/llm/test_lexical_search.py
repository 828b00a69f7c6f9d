"""The search for lexically similar documents, against scoring every document by definition. All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from orderlens.llm import lexical_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(SMALL) for t in TERM.findall(text or "")]


def scored_one_by_one(docs, items, k=10):
    """{(item_id, rank, doc_id, score)} from (doc_id, text) and (item_id, text) rows."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(bool(c) for _, c in counts)
    all_terms = sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    words = {}
    for item_id, text in items:
        words.setdefault(item_id, set()).update(terms(text))
    rows = []
    for item_id, own in words.items():
        scores = []
        for doc_id, c in counts:
            score = 0
            for t in own & c.keys():
                m = 100 - 90 + (90 * c.total() * n_docs) // all_terms
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score:
                scores.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, s[2], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return rows


def found(spark, docs, items, **options):
    got = search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                spark.createDataFrame(items, "item_id long, text string"), **options)
    return [tuple(r) for r in got.collect()]


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


ODD_DOCS = [(1, "Red fox, red FOX"), (2, "red fox red fox"), (2, "red fox red fox"), (3, None), (4, ""), (5, "!?"), (6, "É é red"),
            (None, "fox"), (9_007_199_254_740_993, "fox"), (7, "x" * 70_000 + " fox"), (8, "grey " * 30_000)]


@pytest.mark.parametrize("items", [
    [(1, "the red fox"), (2, "é É"), (3, None), (4, "?"), (5, "absent"), (None, "grey"), (6, "fox fox"), (6, "red")],
    [(1, None)], []])
def test_odd_rows_rank_as_defined(spark, items):
    assert in_order(found(spark, ODD_DOCS, items)) == in_order(scored_one_by_one(ODD_DOCS, items))


def test_no_documents_are_found_in_an_empty_table(spark):
    assert found(spark, [], [(1, "red")]) == found(spark, [(1, None)], [(1, "red")]) == []


def test_many_ties_and_blocks_rank_as_defined(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)]
    docs = [(rng.randrange(400), " ".join(rng.choices(vocabulary[:rng.randint(1, 60)], k=rng.randint(0, 12)))) for _ in range(500)]
    items = [(i, " ".join(rng.choices(vocabulary, k=6))) for i in range(30)]
    want = in_order(scored_one_by_one(docs, items, 7))
    assert in_order(found(spark, docs, items, k=7)) == want
    assert in_order(found(spark, docs, items, k=7, block_pairs=40)) == want


def test_no_document_scores_above_the_bound_of_its_nodes():
    rng = np.random.default_rng(5)
    rows = (rng.integers(0, 1_000_000, (300, 40)) * (rng.random((300, 40)) < 0.15)).astype(np.int32)
    queries = (rng.integers(0, 15_000, (40, 25)) * (rng.random((40, 25)) < 0.3)).astype(float)
    tree = search.BallTree(rows, leaf_rows=8)
    assert sorted(tree.order) == list(range(300)) and (tree.rows == rows[tree.order]).all()
    scores = tree.rows.astype(np.int64) @ queries.astype(np.int64)
    for (start, end), bound in zip(tree.stretches, tree.bounds(queries)):
        assert (scores[start:end].max(axis=0) <= bound).all()


def test_the_search_leaves_most_leaves_closed_once_it_has_good_documents():
    rng = np.random.default_rng(6)
    rows = np.zeros((1024, 200), np.int32)
    for i, row in enumerate(rows):
        row[i % 32 * 6:i % 32 * 6 + 6] = rng.integers(400_000, 600_000, 6)
    tree = search.BallTree(rows)
    query = np.zeros((200, 1))
    query[30:36] = 5000
    best, opened = search.search(tree, [(False, i) for i in range(1024)], tree.bounds(query)[:, 0].tolist(),
                                 np.arange(30, 36), np.full(6, 5000), [], 10)
    scores = rows[:, 30:36].astype(np.int64).sum(axis=1) * 5000
    assert best == sorted((-int(s), False, i) for i, s in enumerate(scores))[:10]
    assert opened < sum(c is None for c in tree.children) / 4


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_documents_rank_as_defined(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{data_dir}/{t}.parquet").select(c, "text").collect()]
                   for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = search.ranked_documents(spark, data_dir)
    assert dict(got.dtypes) == {"item_id": "bigint", "rank": "int", "doc_id": "bigint", "score": "bigint"}
    assert in_order(map(tuple, got.collect())) == in_order(scored_one_by_one(docs, items))
