"""Secrets in texts. All credentials here are made up for the tests."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from orderlens.llm import secret_scan as scan

KEY = "Zx8Qw2Lm9Rt4Vb7Ny3Kc"
FORMS = (
    ("assign", r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
               r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)


def plain_forms(text):
    """The three forms as defined: all leftmost matches, short ones dropped afterwards."""
    spans = [(m.start(), i, kind, m.end()) for i, (kind, form, group, least) in enumerate(FORMS)
             for m in re.finditer(form, text or "") if len(m.group(group)) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.mark.parametrize("text", [
    None, "", "token", "password: hunter2", "password = 'hunter2hunter2'", "secret: token: abcdefghijk",
    "PASSWD=\"aaaaaaaa\" api_key:bbbbbbbb Api-Key: cccccccc apikey cccccccc", "paſſword = abcdefghijk",
    "token=" + "0f" * 20, "AKIA" + "B" * 11, "AKIA" + "B" * 12, "AKIAAKIA" + "C" * 20, "f" * 31, "é" * 5 + "f" * 32 + "g" + "0" * 40,
    "🙂 token\t= abcdefghijk", "🙂 token  =  abcdefghijk", "token" * 500 + "=" * 500,
])
def test_forms_match_their_definition(text):
    assert [s for s in scan.find_secrets(text) if s[0] != "entropy"] == plain_forms(text)


def test_moving_counts_give_the_entropy_of_every_window():
    rng = random.Random(7)
    for _ in range(300):
        text = "".join(rng.choices(string.ascii_letters[:rng.randint(2, 40)], k=rng.randint(1, 60)))
        windows = [Counter(text[i:i + scan.WINDOW]) for i in range(len(text) - scan.WINDOW + 1)]
        highest = max((-sum(n / scan.WINDOW * math.log2(n / scan.WINDOW) for n in w.values()) for w in windows), default=-1)
        assert scan.looks_random(text, highest - 1e-4) == bool(windows)
        assert not scan.looks_random(text, highest + 1e-4)


@pytest.mark.parametrize("alphabet, length", [("0123456789abcdef", 28), ("0123456789ABCDEF", 32),
                                              (string.ascii_letters + string.digits, 32), (string.ascii_letters + string.digits + "+/", 40)])
def test_drawn_keys_are_found_without_a_name(alphabet, length):
    rng = random.Random(3)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(500)]
    assert sum(bool(scan.find_secrets(f"see {key} there")) for key in keys) >= 475


@pytest.mark.parametrize("text", [
    "Donaudampfschifffahrtsgesellschaft", "getUserAccountNameFromRequest2", "2024-05-17_12-30-45_000123456",
    "abcdefghijklmnopqrstuvwxyz0123456789", "3f2504e0-4f89-41d3-9a0c-0305e82c3301", f"sha256: {KEY}", f"data:image/png;base64,{KEY}{KEY}",
    "https://example.com/2024/05/a-quick-fox-jumps-over-13-dogs", "x" * 400])
def test_harmless_strings_are_left_alone(text):
    assert scan.find_secrets(text) == []


def test_a_key_hides_neither_in_a_long_string_nor_in_a_long_text():
    text = "word " * 50_000 + "A" * 100 + KEY + "A" * 100
    assert scan.find_secrets(text) == [("entropy", 250_000, 250_000 + 200 + len(KEY))]


def test_masking_removes_every_secret_once():
    assert scan.mask(f"a token={'0f' * 20}, b {KEY}!") == "a [SECRET], b [SECRET]!"
    assert scan.mask(None) is None and scan.mask("") == "" and scan.mask("none here") == "none here"


def test_every_document_has_its_counts_and_spans(spark, documents, tmp_path):
    rows = [(1, f"token = {'0f' * 20} {KEY}"), (2, None), (3, ""), (3, ""), (None, "AKIA" + "B" * 16)]
    documents(*rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {(r.doc_id, r.spans): r for r in scan.secrets_per_document(spark, str(tmp_path)).collect()}
    assert len(got) == 4
    found = got[1, "assign:0:48,hex:8:48,entropy:49:69"]
    assert (found.n_assign, found.n_access, found.n_hex) == (1, 0, 1)
    assert found.base_sha256 == hashlib.sha256(b"assign:0:48,hex:8:48").hexdigest()
    assert got[2, ""].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[None, "access:0:20"].n_access == 1


def test_given_documents_have_the_defined_spans(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in scan.secrets_per_document(spark, sf0001).collect():
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in plain_forms(texts[r.doc_id]))
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
