"""Web archives, main text, license notices and tool calls."""

import base64
import hashlib
import json
import random
import re
from collections import Counter

import pytest

from orderlens.llm import license_scan, main_text, tool_calls, warc
from orderlens.llm.license_templates import TEMPLATES
from orderlens.session import run_dir


def test_archives_round_trip(spark):
    pages = [(1, "http://a/\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c/", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"),
             (4, "http://d/", None), (5, "http://e/", ""), (6, "http://f/", "long " * 50_000), (None, "http://g/", "<p>é</p>"), (3, "http://c/", "other")]
    path = run_dir(spark, "test_archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, archive_bytes=100_000)
    got = {(r.record_id, r.payload_digest): r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(pages)
    for page_id, url, html in pages:
        body = (html or "").encode()
        r = got[None if page_id is None else str(page_id), base64.b32encode(hashlib.sha1(body).digest()).decode()]
        same = [i for i, _, h in pages if (h or "") == (html or "") and i is not None]
        assert r.payload_bytes == len(body) and r.url == (url and url.replace("\r\n", ""))
        if page_id == max(same):
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, body)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", str(max(same)), None)


def test_equal_rows_store_their_payload_once(spark):
    pages = [(1, "http://a/", "<p>x</p>")] * 3 + [(2, "http://b/", "<p>x</p>")] * 2 + [(2, None, "<p>x</p>")] + [(None, None, "<p>y</p>")] * 2
    path = run_dir(spark, "test_archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    text = "".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    names = re.findall(r"WARC-Record-ID: <(.*)>", text)
    assert len(names) == len(set(names)) == len(pages)
    got = warc.read_archives(spark, path).collect()
    assert Counter((r.record_id, r.record_type, r.refers_to) for r in got) == {
        ("1", "revisit", "2"): 3, ("2", "revisit", "2"): 2, ("2", "response", None): 1, (None, "response", None): 2}
    response, = [n for n in names if re.search(rf"WARC-Type: response\r\nWARC-Record-ID: <{re.escape(n)}>", text) and n.endswith(":2")]
    assert set(re.findall(r"WARC-Refers-To: <(.*)>", text)) == {response}


def test_page_archive_of_odd_pages_matches_plain_python(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "html").collect()
    bodies = [(r.page_id, (r.html or "").encode()) for r in pages]
    largest = {}
    for page_id, body in bodies:
        largest[body] = max(largest.get(body, page_id), page_id)
    seen, want = set(), Counter()
    for page_id, body in bodies:
        first = page_id == largest[body] and body not in seen
        seen.update([body] if first else [])
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        want[page_id, len(body), digest, *(("response", None) if first else ("revisit", largest[body]))] += 1
    got = warc.page_archive(spark, odd).collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == want


def test_small_payloads_are_not_revisits(spark):
    headers = spark.createDataFrame([(1, "u", "d", 5), (2, "u", "d", 5), (3, "u", "e", 9), (4, "u", "e", 9)],
                                    "id long, url string, digest string, payload_bytes long")
    kinds = {r.id: r.record_type for r in warc.resolve_revisits(headers, min_bytes=6).collect()}
    assert kinds == {1: "response", 2: "response", 3: "revisit", 4: "response"}


def test_no_pages_make_no_records(spark):
    path = run_dir(spark, "test_archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


ARTICLE = "<h2>Title</h2><p>Long text, with marks. And more of it, really.</p><p>Short<ul><li>One, noted.<li>Two</ul>"
TEXT = "Title\n\nLong text, with marks. And more of it, really.\n\nShort\n\nOne, noted.\n\nTwo"


@pytest.mark.parametrize("html, text", [
    (f"<html><body><nav><a>Menu</a></nav><article>{ARTICLE}</article><footer>(c) Us. All, rights.</footer></body></html>", TEXT),
    (f'<body class="has-sidebar"><header><h1>Site</h1></header><div class="post">{ARTICLE}</div><div id="sidebar"><p>Side, text. Yes, yes.</p></div>'
     '<div class="comments"><p>Great post, thanks. I agree, wholly.</p></div>', TEXT),
    (f'<main>{ARTICLE}<div class="cookie-notice">We use, cookies.</div><form>Name, please.</form></main>', TEXT),
    ("<p>a &amp; b&nbsp;\n c<br>d<script>if (a<b) {'</p>'}</script><style>p{}</style><!-- no --></p>", "a & b c d"),
    ('<article><h1><a href="/1">Title</a></h1><p>Long text, with marks.</p><ul><li><a href="/2">Source</a></ul></article>',
     "Title\n\nLong text, with marks.\n\nSource"),
    ('<div><a href="/">Home</a></div><div><h1><a href="/1">Title</a></h1><p>Long text, with marks. And more, really.</p></div>',
     "Title\n\nLong text, with marks. And more, really."),
    ("plain text", "plain text"), ("", ""), (None, ""), ("<p>ends within a tag <a hre", "ends within a tag")])
def test_main_text(html, text):
    assert main_text.extract_main_text(html) == text


PROSE = "<p>Long text, with marks. And more of it, really.</p>"
SAID = "Long text, with marks. And more of it, really."


@pytest.mark.parametrize("html, text", [
    ("<p>b</p><![ endif]-->", "b"), (f"<article>{PROSE}<![foo[x]]><![CDATA[y]]></article>", SAID),
    (f'<article>{PROSE}<h2 id="related-work">Related work</h2><h2 id="social-effects">Effects</h2></article>', f"{SAID}\n\nRelated work\n\nEffects"),
    (f'<article>{PROSE}<section id="search-methods"><p>How we searched.</p></section><p class="notice">Note this.</p></article>',
     f"{SAID}\n\nHow we searched.\n\nNote this."),
    (f'<article>{PROSE}<div class="related-posts"><p>More, to read. Yes, more.</p></div><div id="ad-1">Buy, now.</div></article>', SAID),
    (f'<article>{PROSE}</article><article class="sponsored ad"><p>Buy this, buy that. Now, please, today.</p></article>', SAID),
    (f'<div>{PROSE * 3}</div><article><a href="/">See all</a></article>', "\n\n".join([SAID] * 3)),
    ("<article><p>No marks here</p></article>", "No marks here")])
def test_articles_stay_whole_and_furniture_goes(html, text):
    assert main_text.extract_main_text(html) == text


def test_any_markup_gives_a_text():
    rng = random.Random(1)
    pieces = ["<![ endif]-->", "<![foo[", "<![CDATA[a]]>", "<!", "<!DOCTYPE x [", "]>", "<p>", "</p>", "<div class='ad'>", "</div>", "<", "&#x110000;",
              "&#xD800;", "&foo", "<a href=x", "'", '"', ">", "text, yes. ", "<script>", "</script", "<!--", "-->", "<?php", "?>", "</", "<svg/>", "\0",
              "<li>", "<table>", "<td>", "</table>", "<article>", "</article>", "<title>", "<plaintext>"]
    for _ in range(5000):
        main_text.extract_main_text("".join(rng.choices(pieces, k=rng.randint(1, 12)))).encode("utf-8")


@pytest.mark.parametrize("html", ["<div>" * 20_000 + "x", "<ul><li>" * 20_000 + "x", "<p><table><td>" + "<div>" * 20_000 + "x"])
def test_deeply_nested_pages_are_read(html):
    assert main_text.extract_main_text(html) == "x"


def test_tag_paths_find_the_article_without_its_name(spark, data_root):
    pages = [r.html for r in spark.read.parquet(f"{data_root}/sf0.1/pages.parquet").collect() if r.html]
    texts = [main_text.extract_main_text(html) for html in pages]
    assert texts == [main_text.extract_main_text(re.sub("(</?)article", r"\1div", html)) for html in pages]


def test_main_text_of_every_page_is_its_article(spark, sf001):
    rows = main_text.page_texts(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/pages.parquet").count()
    assert all(r.n_chars == len(r.text) > 0 for r in rows)


def test_license_alignment_survives_edits():
    notice = " ".join(TEMPLATES["MIT"][2].split())
    edited = notice.replace("hereby ", "").replace("Software", "Program", 1)
    hits = license_scan.find_licenses("Some words before it. " * 40 + edited + " And words after." * 40)
    assert [h[0] for h in hits] == ["MIT"] and 0.9 < hits[0][1] < 1 and hits[0][2] >= 159
    assert license_scan.find_licenses(notice + " " + notice)[0][1] == 1
    scattered = " filler words in between ".join(notice.split())
    assert license_scan.find_licenses(scattered) == []
    assert license_scan.find_licenses(None) == license_scan.find_licenses("") == []


@pytest.mark.parametrize("notice, names", [
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("This work is licensed under the GNU General Public License, version 1.", []),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3.0"]),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", []),
    ("This work is licensed under a Creative Commons Attribution NoDerivatives 4.0 International License.", []),
    (TEMPLATES["GPL-3.0"][1].replace("version 3", "version 2"), ["GPL-2.0"]),
    ("This work is licensed under the GNU General Public License, version 3.0.", ["GPL-3.0"]),
    ("This book is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
    ("Licensed under the Apache Software License, Version 2.0.", ["Apache-2.0"])])
def test_identifying_words_decide_the_license(notice, names):
    assert [h[0] for h in license_scan.find_licenses(f"Intro here. {notice} The end.")] == names


@pytest.mark.parametrize("between", ["", "Copyright 2020 of another part. "])
def test_every_notice_of_a_text_is_found(between):
    for name, texts in TEMPLATES.items():
        for text in texts:
            assert [h[:2] for h in license_scan.find_licenses((between + text + " ") * 4)] == [(name, 1.0)] * 4
    both = between.join([TEMPLATES["MIT"][0] + " ", TEMPLATES["Apache-2.0"][1] + " ", TEMPLATES["MIT"][2] + " "])
    assert [h[0] for h in license_scan.find_licenses(both)] == ["MIT", "Apache-2.0", "MIT"]


@pytest.mark.parametrize("name, holder", [("BSD-4-Clause", "the copyright holder"), ("BSD-3-Clause", "the copyright holder")])
def test_added_clauses_count_when_names_differ(name, holder):
    text = TEMPLATES[name][0]
    assert holder in " ".join(text.split())
    edited = " ".join(text.split()).replace(holder, "Example Works Inc.")
    assert [h[0] for h in license_scan.find_licenses(edited)] == [name]


def test_every_template_finds_itself():
    for name, texts in TEMPLATES.items():
        for text in texts:
            assert [h[:2] for h in license_scan.find_licenses(f"Intro here. {text} The end.")] == [(name, 1.0)]


# Chat turns made up for this test.
LOG = [(1, 0, "user", "hi", None, None), (1, 1, "tool", "early", None, "c1"),
       (1, 2, "assistant", None, [("c1", "add", '{"b": 2, "a": 1}'), ("c2", "add", '{"a": "x"}')], None),
       (1, 3, "tool", "late", None, "c2"), (1, 4, "tool", "lost", None, "c9"), (1, 5, "assistant", "done", None, None),
       (2, 0, "assistant", None, [("c1", "gone", "not json"), (None, None, None)], None), (None, None, None, None, None, None)]
SCHEMAS = {"add": {"type": "object", "required": ["a", "b"], "properties": {"a": {"type": "integer"}, "b": {"type": "integer"}}}}


@pytest.mark.parametrize("arguments, schema, problems", [
    ('{"a": null}', {"properties": {"a": {"type": ["string", "null"]}}}, []),
    ('{"a": 1}', {"properties": {"a": {"type": ["string", "null"]}}}, ["arguments.a is not of type string or null"]),
    ('{"a": 1.0}', {"properties": {"a": {"type": "integer"}}}, []),
    ('{"a": true}', {"properties": {"a": {"enum": [1]}}}, ["arguments.a is not one of the allowed values"]),
    ('{"a": "x"}', {"properties": {"a": {"const": "y"}}}, ["arguments.a is not one of the allowed values"]),
    ('{"a": "x"}', {"properties": {"a": {"anyOf": [{"type": "null"}, {"minLength": 2}]}}}, ["arguments.a fits none of the alternatives"]),
    ('{"a": "x"}', {"properties": {"a": {"pattern": "y"}}}, ["arguments.a: schema keyword pattern is not supported"]),
    ('{"a": NaN}', {}, ["arguments are not JSON"]), ('{"a": "\\ud800"}', {}, []),
    ("[" * 200_000 + "]" * 200_000, {}, ["arguments are nested too deeply"])])
def test_bad_arguments_are_problems_and_stop_nothing(arguments, schema, problems):
    calls = json.dumps([{"id": "c1", "name": "add", "arguments": arguments}])
    line, found = tool_calls.format_message("assistant", None, calls, None, {"add": schema})
    assert found == problems
    line.encode("utf-8")
    same = json.loads(line)["tool_calls"][0]["function"]["arguments"]
    assert same == arguments if problems and "arguments are" in problems[0] else json.loads(same) == json.loads(arguments)


def test_results_follow_their_calls(spark):
    messages = spark.createDataFrame(LOG, "conv_id long, turn long, role string, text string, "
                                          "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    rows = tool_calls.link_tool_calls(messages, SCHEMAS).orderBy("conv_id", "turn", "place").collect()
    assert len(rows) == len(LOG)
    first = [r for r in rows if r.conv_id == 1]
    assert [json.loads(r.json)["content"] for r in first] == ["hi", None, "early", "late", "lost", "done"]
    assert [r.linked for r in first] == [None, True, True, True, False, None]
    assert first[1].problems == ["arguments.b is missing", "arguments.a is not of type integer"]
    assert r'"arguments":"{\"a\":1,\"b\":2}"' in first[1].json
    other = next(r for r in rows if r.conv_id == 2)
    assert other.linked is False and other.problems[0] == "arguments are not JSON"
    assert tool_calls.link_tool_calls(messages.limit(0), SCHEMAS).count() == 0
