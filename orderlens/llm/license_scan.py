"""Find license notices in documents by patience alignment.

A notice is rarely verbatim: line breaks, names and single words change. The
alignment first ties the words that occur once in the passage and once in the
template, keeps the longest run of them in the same order, and then does the same
between neighbouring ties, where more words are unique. The share of template
words tied is the coverage. The words that tell licenses apart (name, variant,
version) must be tied without exception and with no foreign word among them.

To reach ``MIN_COVERAGE``, a passage must hold nearly all template words, so at
least one of the few that are rarest in the document. Only passages around those
words are aligned; documents without them can't match and cost a few lookups.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from orderlens.llm.license_templates import IDENTIFYING, NEUTRAL, TEMPLATES

MIN_COVERAGE = 0.85
WORD = re.compile(r"\w+(?:[.-]\w+)*")
MATCH = StructType([StructField("license", StringType()), StructField("coverage", DoubleType()),
                    StructField("first_word", IntegerType()), StructField("last_word", IntegerType())])


def words_of(text: str | None) -> list[str]:
    """Words in small letters; a version's closing .0 is left out, as 3 and 3.0 are the same."""
    words = WORD.findall((text or "").lower())
    return [w[:-2] if w.endswith(".0") and w[:-2].isdigit() else w for w in words] if text and ".0" in text else words


def phrase_places(template: list[str], phrase: list[str]) -> list[int] | None:
    """Where the phrase's words stand in the template, with none but neutral words between them."""
    for start, word in enumerate(template):
        if word != phrase[0]:
            continue
        places = [start]
        for i in range(start + 1, len(template)):
            if len(places) == len(phrase):
                break
            if template[i] == phrase[len(places)]:
                places.append(i)
            elif template[i] not in NEUTRAL:
                break
        if len(places) == len(phrase):
            return places
    return None


def identifying_places(name: str, template: list[str]) -> list[list[int]]:
    for phrases in IDENTIFYING.get(name, ()):
        places = [phrase_places(template, words_of(p)) for p in phrases]
        if all(places):
            return places
    return []


def is_identified(text: list[str], ties: list[tuple[int, int]], identifying: list[list[int]]) -> bool:
    """Whether all identifying words are tied, with none but neutral words between those of a phrase."""
    tied = {m: t for t, m in ties}
    return all(all(m in tied for m in places)
               and all(NEUTRAL.issuperset(text[tied[a] + 1:tied[b]]) for a, b in zip(places, places[1:]))
               for places in identifying)


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, sorted by their first, whose second increases."""
    tops: list[int] = []
    ends: list[int] = []
    previous: list[int] = []
    for k, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        previous.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [b]
        ends[pile:pile + 1] = [k]
    chain, k = [], ends[-1] if ends else -1
    while k >= 0:
        chain.append(pairs[k])
        k = previous[k]
    return chain[::-1]


def align(text: list[str], template: list[str], t0: int = 0, m0: int = 0) -> list[tuple[int, int]]:
    """Pairs of positions (in text, in template) of tied words, both increasing.

    Equal words at the start and end of a gap are tied even if they repeat.
    """
    ties, head = [], 0
    while head < min(len(text), len(template)) and text[head] == template[head]:
        ties.append((t0 + head, m0 + head))
        head += 1
    text, template, t0, m0 = text[head:], template[head:], t0 + head, m0 + head
    tail = 0
    while tail < min(len(text), len(template)) and text[-1 - tail] == template[-1 - tail]:
        tail += 1
    ends = [(t0 + len(text) - k, m0 + len(template) - k) for k in range(tail, 0, -1)]
    text, template = text[:len(text) - tail], template[:len(template) - tail]
    if text and template:
        in_text, in_template = Counter(text), Counter(template)
        place = {w: i for i, w in enumerate(template) if in_template[w] == 1}
        anchors = _in_order([(i, place[w]) for i, w in enumerate(text) if in_text[w] == 1 and w in place])
        t, m = 0, 0
        for i, j in [*anchors, (len(text), len(template))] if anchors else []:
            ties += align(text[t:i], template[m:j], t0 + t, m0 + m)
            if i < len(text):
                ties.append((t0 + i, m0 + j))
            t, m = i + 1, j + 1
    return ties + ends


def passages(text: list[str], counts: Counter, places: dict[str, list[int]], template: list[str],
             identifying: list[list[int]], min_coverage: float = MIN_COVERAGE) -> Iterator[tuple[int, int, int]]:
    """(tied words, first, last word) of all passages close to the template, none overlapping another.

    Of overlapping passages the one with most words tied counts, the first of equals.
    Passages in which the template's ``identifying`` words aren't all tied don't count.
    """
    needed = -(-len(template) * min_coverage // 1)
    own = Counter(template)
    if sum(min(n, counts[w]) for w, n in own.items()) < needed:
        return
    spare, starts = len(template) - needed, set()
    for w in sorted(own, key=lambda w: (counts[w], w)):
        starts.update(places.get(w, ()))
        spare -= own[w]
        if spare < 0:
            break
    best, free, reach = None, 0, len(template)
    for at in sorted(starts):
        if best and at > best[2]:
            yield best
            best, free = None, best[2] + 1
        if at < free or best and best[0] == len(template):
            continue
        low = max(free, at - reach)
        ties = align(text[low:at + reach], template, low)
        if len(ties) >= needed and (best is None or len(ties) > best[0]) and is_identified(text, ties, identifying):
            best = (len(ties), ties[0][0], ties[-1][0])
    if best:
        yield best


TEMPLATE_WORDS = [(name, words_of(t)) for name, texts in TEMPLATES.items() for t in texts]
TEMPLATE_WORDS = [(name, t, identifying_places(name, t)) for name, t in TEMPLATE_WORDS]
TEMPLATE_VOCABULARY = {w for _, t, _ in TEMPLATE_WORDS for w in t}


def find_licenses(text: str | None) -> list[tuple[str, float, int, int]]:
    """All notices by place in the text, with their coverage; none for null and empty texts.

    Where notices overlap, only the one with most words tied counts, so a license
    that adds a clause to another isn't taken for that; then the better covered
    one, then the first by name.
    """
    words = words_of(text)
    counts = Counter(words)
    places: dict[str, list[int]] = {}
    if len(TEMPLATE_VOCABULARY & counts.keys()) >= 4:
        for i, w in enumerate(words):
            if w in TEMPLATE_VOCABULARY:
                places.setdefault(w, []).append(i)
    found = [(tied, tied / len(template), name, first, last) for name, template, identifying in TEMPLATE_WORDS if places
             for tied, first, last in passages(words, counts, places, template, identifying)]
    covered = bytearray(len(words))
    kept: list[tuple[str, float, int, int]] = []
    for _, coverage, name, first, last in sorted(found, key=lambda h: (-h[0], -h[1], h[2], h[3])):
        if not any(covered[first:last + 1]):
            covered[first:last + 1] = b"\1" * (last + 1 - first)
            kept.append((name, coverage, first, last))
    return sorted(kept, key=lambda h: h[2])


@F.pandas_udf(ArrayType(MATCH))
def licenses(texts: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(MATCH.fieldNames(), hit)) for hit in find_licenses(t)] for t in texts], dtype=object)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and notice found; documents without one have a null license."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return docs.select("doc_id", F.explode_outer(licenses("text")).alias("found")).select("doc_id", "found.*")
