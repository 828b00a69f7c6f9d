"""Line cleaning, the quality model and the url filter."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import line_cleaning, quality_model, url_filter

PROSE = "The quick brown fox jumps over the lazy dog, and then it sleeps for a very long while."


def slow_repeats(words, window=5):
    grams = [tuple(words[i:i + window]) for i in range(len(words) - window + 1)]
    return len({i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(window)})


def test_repeated_words_match_brute_force():
    rng = random.Random(1)
    for length in (0, 4, 5, 6, 40, 90):
        for letters in (b"a", b"ab", b"abcdefgh"):
            words = [bytes([rng.choice(letters)]) for _ in range(length)]
            assert line_cleaning.repeated_words(words) == slow_repeats(words)


def test_lines_fall_and_documents_lose_too_much(documents):
    menu = "Home | News | Sport | Contact"
    docs = documents((1, f"{PROSE}\n{menu}"), (2, f"Good words here.\n{menu}\n" * 3), (3, None), (4, ""),
                     (5, f"{PROSE}\nWe use cookies on this site."), (6, " ".join(["again"] * 50) + "."))
    docs = docs.withColumn("line_report", F.lit("x")).withColumn("n_words", F.lit(0))
    kept = {r.doc_id: r for r in line_cleaning.clean_documents(docs).collect()}
    assert set(kept) == {1, 5}
    assert kept[1].text == PROSE == kept[5].text and kept[1].n_chars == len(PROSE)
    assert kept[1].line_report == "x"
    assert line_cleaning.clean_documents(docs.limit(0)).columns == docs.columns


@pytest.mark.parametrize("line, fails", [
    ("And is erer. Ereaes oftheshare onstor.", False), ("Earnings per share on average rose.", False),
    ("We counted the catalog in total.", False), ("The court found their privacy policy unclear.", False),
    ("All rights reserved.", True), ("© 2020 Some Company Inc. All rights reserved.", True), ("Log in to comment", True),
    ("Privacy policy | Terms of use", True), ("Read more. " * 30, True)])
def test_boilerplate_is_most_of_a_line(line, fails):
    assert line_cleaning.fails_boilerplate(line, len(line.split())) == fails


@pytest.mark.parametrize("line, fails", [
    ("### My heading here", False), ("**Note:** read this first.", False), ("#include <stdio.h>", False), ("> a *quoted* **line**", False),
    ("### $$$ ||| here", True), ("#$% *** && <<>> | |", True), ("** ** ** **", True)])
def test_markup_is_not_taken_for_symbols(line, fails):
    assert line_cleaning.fails_punctuation(line, len(line.split())) == fails


def test_figures_of_a_text():
    text, n, chars, symbols, duplicates, repeated, kept = line_cleaning.assess("a# b\n\na# b\n\u00a0 \nc")
    assert (n, chars, symbols, duplicates, repeated, kept) == (6, 8, 2, 1, 0, 6)


def test_quality_on_held_out_documents(spark, sf001):
    scores = quality_model.quality_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.97
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert scores.where("score IS NULL OR score < 0 OR score > 1").count() == 0


def test_additive_model_needs_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.uniform(size=(4000, 3))
    good = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    model = quality_model.fit_additive_model(rows[:3000], good[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == good[3000:]).mean() > 0.95
    assert quality_model.fit_additive_model(rows, good, n_pairs=0).score(rows).std() < 0.2


def test_quality_without_labels(spark, documents):
    docs = documents((1, PROSE), (2, None), (None, ""))
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    model = quality_model.learn_quality(docs, labels)
    assert [r[0] for r in docs.select(quality_model.quality_score(model, F.col("text"))).collect()] == [0.5] * 3


@pytest.mark.parametrize("url, host, path, rule", [
    ("http://A.Example.NET/en/1?x=/fr/", "a.example.net", "/en/1", "example.net/en/"),
    ("http://b.net/fr/", "b.net", "/fr/", "net/"), ("http://b.net", "b.net", "", None),
    ("http://internet/x", "internet", "/x", None), ("x://y.org/fr/#a", "y.org", "/fr/", "org/fr/"),
    ("http://example.com/de/a\n", "example.com", "/de/a\n", "example.com/de/"),
    ("no scheme.net/", "", "", None), (None, "", "", None), ("", "", "", None), ("://#", "", "", None)])
def test_url_parts_and_rules(spark, url, host, path, rule):
    one = spark.createDataFrame([(url,)], "url string")
    parts = one.select(url_filter.url_host(F.col("url")).alias("h"), url_filter.url_path(F.col("url")).alias("p"))
    row = parts.select("h", "p", url_filter.matching_rule(F.col("h"), F.col("p"), url_filter.RULES)).first()
    assert tuple(row) == (host, path, rule)


def test_url_model_learns_from_ruled_urls(spark):
    rules = {"good.org/": "allow", "bad.org/": "block"}
    rng = random.Random(0)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(12))
    rows = [(f"http://{word('abcdef')}.good.org/{word('abcdef')}",) for _ in range(150)]
    rows += [(f"http://{word('uvwxyz')}.bad.org/{word('uvwxyz')}",) for _ in range(150)]
    new = [(f"http://{word(letters)}.com/{word(letters)}",) for letters in ("abcdef", "uvwxyz") for _ in range(10)]
    pages = spark.createDataFrame(rows + new + [(None,), ("",)], "url string").withColumn("score", F.lit("old"))
    verdicts = {r.url: r.verdict for r in url_filter.judge_urls(pages, rules=rules).collect()}
    assert [verdicts[u] for u, in new] == ["allow"] * 10 + ["block"] * 10
    assert verdicts[None] == verdicts[""] == "allow"
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_model_reads_query_fragment_and_numbers(spark):
    rules = {"good.org/": "allow", "bad.org/": "block"}
    rng = random.Random(0)
    number = lambda digits: "".join(rng.choice(digits) for _ in range(8))
    # Urls made up for this test.
    ends = {"good": lambda: f"?to=news-{number('123')}#top", "bad": lambda: f"?to=casino-{number('789')}#win"}
    rows = [(f"http://{side}.org/out{end()}",) for side, end in ends.items() for _ in range(150)]
    new = [ends["good"](), ends["bad"](), "#top", "#win", "/12312312", "/78978978"]
    pages = spark.createDataFrame(rows + [(f"http://new.com/out{end}",) for end in new], "url string")
    verdicts = {r.url: r for r in url_filter.judge_urls(pages, rules=rules).collect()}
    scores = [verdicts[f"http://new.com/out{end}"].score for end in new]
    assert all(good > bad for good, bad in zip(scores[::2], scores[1::2]))
    assert [verdicts[f"http://new.com/out{end}"].verdict for end in new[:2]] == ["allow", "block"]


def test_url_verdicts_do_not_follow_from_the_domain(spark, data_root):
    """Each given site has one domain, and rules judge domains: the models must not give the rules back."""
    rows = url_filter.url_verdicts(spark, f"{data_root}/sf0.1").where("rule IS NULL").select("host", "verdict").collect()
    blocked = {}
    for r in rows:
        blocked.setdefault(r.host.rpartition(".")[2], []).append(r.verdict == "block")
    shares = [sum(b) / len(b) for b in blocked.values()]
    assert len(shares) > 1 and max(shares) - min(shares) < 0.5


def test_models_do_not_see_what_rules_name(spark):
    urls = ["https://a.b.example.net/en/x/y?q=1#z", "http://org/fr/", "http://c.org", "no scheme/en/"]
    site, text = url_filter.unruled_text(F.col("url"), url_filter.RULES)
    got = spark.createDataFrame([(u,) for u in urls], "url string").select(site, text).collect()
    assert [tuple(r) for r in got] == [("a.b", "https://a.b/x/y?q=1#z"), ("http:///", "http:///"), ("http://", "http://"), ("no scheme/en/",) * 2]


def test_urls_without_scheme_are_judged_by_examples(spark):
    rng = random.Random(2)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(12))
    # Urls made up for this test.
    examples = [(word("abcdef"), True) for _ in range(150)] + [(word("uvwxyz"), False) for _ in range(150)]
    pages = spark.createDataFrame([(word("abcdef"),), (word("uvwxyz"),), ("",)], "url string")
    judged = url_filter.judge_urls(pages, examples=spark.createDataFrame(examples, "url string, accepted boolean"))
    verdicts = {r.url: r.verdict for r in judged.collect()}
    assert [verdicts[r.url] for r in pages.collect()] == ["allow", "block", "allow"]
