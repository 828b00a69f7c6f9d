"""Near duplicates, decontamination, mixing and the pipeline, against brute force."""

import random
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import components, decontamination, mixing, near_duplicates
from orderlens.session import stored


def brute_groups(values, max_bits):
    group = {v: v for v in values}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v
    for a in values:
        for b in values:
            if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= max_bits:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {v: root(v) for v in values}


@pytest.mark.parametrize("max_bits", [1, 2])
def test_near_fingerprints_link_the_same_groups(spark, max_bits):
    """Lone pairs at every distance, and a crowd around one fingerprint that shares its blocks."""
    rng = random.Random(max_bits)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    flip = lambda v, n: v ^ sum(1 << b for b in rng.sample(range(64), n))
    centre = rng.getrandbits(64)
    values = {0, 1 << 63, centre} | {flip(centre, rng.randint(1, 4)) for _ in range(250)}
    for distance in (1, 2, 3):
        for _ in range(40):
            v = rng.getrandbits(64)
            values |= {v, flip(v, distance)}
    values = {signed(v) for v in values}
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    links = near_duplicates.near_fingerprints(prints, max_bits)
    found = {r.node: r.component for r in components.connected_components(links, "a", "b").collect()}
    assert {v: found.get(v, v) for v in values} == brute_groups(values, max_bits)


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100)] + [(200, i) for i in range(201, 400)] + [(5, 5), (None, 7), (1, 0), (1, 0)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(101), 0), **dict.fromkeys(range(200, 400), 200)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_fingerprint_by_definition():
    words = "The cat\tsat on THE mat ÄÖ".translate({ord(c): ord(c) + 32 for c in "THE"}).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert near_duplicates.fingerprint("The cat\tsat on THE mat ÄÖ") % 2 ** 64 == want
    assert near_duplicates.fingerprint(None) == near_duplicates.fingerprint(" \n") == 0


def test_one_of_each_group_stays(documents):
    text = " ".join(f"word{i}" for i in range(300))
    docs = documents((4, text), (2, text), (9, text + " more"), (5, None), (6, ""), (7, "other text"), (None, text))
    docs = docs.withColumn("fp", F.lit("kept"))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 7]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids_leave_one_document_a_group(documents):
    first, second, third = (" ".join(f"{w}{i}" for i in range(300)) for w in "abc")
    docs = documents((1, first), (2, first), (2, second), (2, second), (3, second), (None, third), (None, third))
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(r.text for r in kept) == [first, second, third]
    assert {r.text: r.doc_id for r in kept} == {first: 1, second: 2, third: None}


def brute_hits(docs, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item_id, text in items:
        w = words(text)
        for i in range(max(0, len(w) - 10) + 1 if w else 0):
            windows[tuple(w[i:i + 10])].add(str(item_id))
    out = {}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= ids
        if hit:
            out[doc_id] = (len(hit), sorted(found))
    return out


def test_contamination_matches_brute_force(spark, documents):
    rng = random.Random(3)
    text = lambda n, letters="abc": " ".join(rng.choice(letters) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([30, 12, 10, 9, 6, 5, 4, 3, 25])] + [(10, "x y"), (11, "Zed"), (12, None), (13, "--"), (1, "x y")]
    rows = [(i, text(rng.randint(0, 60))) for i in range(40)]
    rows += [(100 + i, f"{text(7)}, {rng.choice(items[:9])[1].upper()}! {text(7)}") for i in range(30)]
    rows += [(200, None), (201, ""), (202, "a zed x, Y"), (203, "zed " * 40), (204, items[0][1][10:45])]
    got = decontamination.contamination(documents(*rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc.doc_id: (r.n_hit, r.item_ids) for r in got} == brute_hits(rows, items)


def test_no_benchmark_means_no_contamination(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents((1, "some text"), (2, None))
    assert decontamination.drop_contaminated(docs, none).count() == 2
    assert decontamination.drop_contaminated(docs.limit(0), none).count() == 0


def test_targets_stop_at_twice_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 500), ("zero", 0)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a, zero and null stop at their limits; b and c share what is left, two to one.
    assert got == pytest.approx({"a": 20, "b": 1830, "c": 915, "zero": 0, None: 1000})
    assert mixing.source_targets(sizes.limit(0)).count() == 0


def test_mix_meets_targets_and_repeats_itself(spark, documents):
    rng = random.Random(5)
    docs = documents(*[(i, "w " * rng.randint(0, 80), "hot" if i % 3 else rng.choice("abc")) for i in range(3000)],
                     (None, "x y", None), (9999, None, None)).withColumn("copies", F.lit(7))
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in rows)


def test_a_large_document_does_not_spoil_the_target(documents):
    docs = documents(*[(i, "w " * (1200 if i == 7 else 10 * i), s) for i in range(60) for s in "abc"])
    taken, target = defaultdict(int), {}
    for r in mixing.mix_sources(docs).collect():
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in target.items())


def test_rounding_keeps_expected_copies(spark):
    rows = spark.createDataFrame([(i, "s", 10 + i, 0, 9, 0.0) for i in range(9)],
                                 "doc_id long, source string, size long, source_size long, source_rows long, target double")
    total = sum(10 + i for i in range(9))
    rows = rows.withColumns({"source_size": F.lit(total), "target": F.lit(0.4 * total)})
    mean = defaultdict(float)
    for seed in range(60):
        for r in mixing.round_copies(rows, seed).collect():
            mean[r.doc_id] += r.copies / 60
    assert all(0.15 < m < 0.7 for m in mean.values())


def test_equal_rows_are_spread_and_meet_the_target(documents):
    docs = documents((1, "some five words of text", "a")).selectExpr("*", "explode(sequence(1, 20000)) AS n").drop("n")
    rows = mixing.mix_sources(docs.unionByName(documents((2, "one more", "b")))).where("source = 'a'").collect()
    assert len(rows) == 20_000
    assert sum(r.copies * r.size for r in rows) == pytest.approx(rows[0].target, abs=5)


def test_stages_accept_columns_of_any_name(spark, sf0001, tmp_path):
    names = ("doc", "quality", "hashes", "text_hash", "line_report", "copies", "item", "target", "twin", "score", "node")
    for table in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{sf0001}/{table}.parquet")
        extra = {n: F.lit(n) for n in names} if table == "documents" else {}
        df.withColumns(extra).write.parquet(f"{tmp_path}/{table}.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns[-len(names):] == list(names)
        assert docs.count() > 0 and docs.where(" AND ".join(f"{n} = '{n}'" for n in names)).count() == docs.count()


def test_pipeline_runs_on_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    mixed = corpus_pipeline.run(spark, odd)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixed.select("doc_id").distinct().join(docs, "doc_id", "left_anti").count() == 0
