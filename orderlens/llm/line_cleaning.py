"""Line-first cleaning: judge each line, drop the failures, then judge what is left.

A page that was scraped badly is rarely bad throughout: a menu, a consent
notice or a row of symbols sits between good sentences. So every line is held
against punctuation, navigation and boilerplate rules, failing lines go, and a
document is rejected only when it loses too large a share of its words, or
when it is too short or repeats itself too much to begin with.

A null or empty text has no words, so it fails the base rules and is rejected.
Texts are judged whole; each row is judged alone, so no data is shuffled.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MAX_LOST_SHARE = 0.5

SYMBOLS = "#*$%&|<>"
# Blanks between words; other Unicode spaces belong to the word they stand in.
BLANKS = " \t\n\v\f\r"
# Marks that separate the entries of a menu or breadcrumb trail.
SEPARATORS = re.compile(r"(?:^|\s)(?:[|/>»›·•–—]|::)(?=\s|$)")
# Symbols that mark up a heading, an entry or stressed words, or begin a line of code.
MARKUP = re.compile(r"^\s*(?:#{1,6}|[*|>])\s|^\s*#(?:include|define|if\w*|endif|else|pragma|!)|\*{1,3}(?=\w)|(?<=[\w.:,;!?)])\*{1,3}")
SENTENCE_MARK = re.compile(r"[.,;:!?…。、，！？；：؟،।]")
SHOUT = re.compile(r"[!?]{2,}")
# Phrases of site furniture rather than of text, with the words that usually go with them.
BOILERPLATE = re.compile(
    r"\b(?:accept (?:all )?cookies|(?:(?:we|(?:this|our) (?:web)?site) )?uses? cookies(?: on (?:this|our) (?:web)?site)?"
    r"|cookie (?:policy|settings)|privacy policy|terms (?:of (?:use|service)|and conditions)"
    r"|(?:copyright\b.{0,60}?)?all rights reserved|skip to (?:main )?content|(?:please )?enable javascript"
    r"|sign up for(?: (?:our|free|weekly|daily|newsletter|updates))*|subscribe to our(?: (?:free|weekly|daily|newsletter))*"
    r"|log ?in to(?: (?:your account|comment|reply|continue))?|click here(?: to \w+)?|read more"
    r"|share (?:this )?on(?: (?:facebook|twitter|linkedin|whatsapp|pinterest|reddit))*|back to top|lorem ipsum)\b"
    r"|(?:©|\(c\)).{0,60}?\ball rights reserved\b", re.IGNORECASE)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_kept_words")
REPORT = StructType([StructField("clean_text", StringType()), *[StructField(c, LongType()) for c in COUNTS]])


def fails_punctuation(line: str, words: int) -> bool:
    """Symbols, shouting or capitals in place of prose, or many words without a sentence mark."""
    symbols = sum(line.count(c) for c in SYMBOLS)
    if symbols * 3 >= words and symbols >= 3:
        unmarked = MARKUP.sub("", line)
        symbols = sum(unmarked.count(c) for c in SYMBOLS)
        if symbols * 3 >= words and symbols >= 3:
            return True
    if len(SHOUT.findall(line)) * 4 >= words and words >= 3:
        return True
    if words < 8:
        return False
    return line.isupper() or (words >= 30 and not SENTENCE_MARK.search(line))


def fails_navigation(line: str, words: int) -> bool:
    """A menu or breadcrumb: separators stand between most entries."""
    separators = len(SEPARATORS.findall(line))
    return separators >= 2 and separators * 5 >= words


def fails_boilerplate(line: str, words: int) -> bool:
    """Notices and calls to action make up most words; lines that merely mention one are text."""
    return 2 * sum(len(m.group().split()) for m in BOILERPLATE.finditer(line)) > words


LINE_RULES = (fails_punctuation, fails_navigation, fails_boilerplate)


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words standing in a window of words that occurs twice or more in the text."""
    grams = list(zip(*(words[i:] for i in range(window))))
    first: dict[tuple, int] = dict(zip(reversed(grams), range(len(grams) - 1, -1, -1)))
    if len(first) == len(grams):
        return 0
    starts = set()
    for i, gram in enumerate(grams):
        if first[gram] != i:
            starts.update((first[gram], i))
    total, covered = 0, 0
    for start in sorted(starts):
        total += start + window - max(start, covered)
        covered = start + window
    return total


def assess(text: str | None) -> tuple:
    """The cleaned text and the figures of one document, in the order of ``REPORT``."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    seen, duplicates, kept, kept_words = set(), 0, [], 0
    for line in text.split("\n"):
        if not line.strip(BLANKS):
            kept.append(line)
            continue
        duplicates += line in seen
        seen.add(line)
        n = len(line.encode("utf-8", "replace").split())
        if not any(fails(line, n) for fails in LINE_RULES):
            kept.append(line)
            kept_words += n
    return ("\n".join(kept), len(words), len(text) - sum(text.count(b) for b in BLANKS),
            sum(text.count(c) for c in SYMBOLS), duplicates, repeated_words(words), kept_words)


@F.pandas_udf(REPORT)
def line_report(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([assess(t) for t in texts], columns=REPORT.fieldNames())


# A filter on the report would otherwise make Spark assess every text a second time.
line_report = line_report.asNondeterministic()


def base_failed(report: Column) -> Column:
    """Too short, or too many words in repeated passages."""
    return ((report["n_words"] < MIN_WORDS)
            | (100 * report["n_repeat_words"] > MAX_REPEAT_PERCENT * report["n_words"]))


def lost_too_much(report: Column, max_lost_share: float = MAX_LOST_SHARE) -> Column:
    return report["n_words"] - report["n_kept_words"] > max_lost_share * report["n_words"]


def assess_documents(docs: DataFrame, text: str = "text", report: str = "line_report") -> DataFrame:
    """``docs`` with a struct column ``report`` of cleaned text and figures.

    The struct replaces a column of the same name; all other columns stay.
    """
    return docs.withColumn(report, line_report(F.col(f"`{text}`")))


def clean_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, without their failing lines, in the columns of ``docs``."""
    report = "__line_report"
    passed = assess_documents(docs, text, report)
    r = F.col(report)
    passed = passed.where(~base_failed(r) & ~lost_too_much(r)).withColumn(text, r["clean_text"])
    if "n_chars" in docs.columns:
        passed = passed.withColumn("n_chars", F.length(F.col(f"`{text}`")).cast("long"))
    return passed.select(*[F.col(f"`{c}`") for c in docs.columns])


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict of the line rules for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    r = F.col("line_report")
    judged = assess_documents(docs).withColumn("base_failed", base_failed(r))
    return judged.select(
        "doc_id", *[r[c].alias(c) for c in COUNTS],
        "base_failed", (~F.col("base_failed") & ~lost_too_much(r)).alias("kept"))
