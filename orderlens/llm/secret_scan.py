"""Find credentials in texts, by their form and by how random they look.

Three kinds have a form of their own: values assigned to a name like "password",
cloud access keys and long hexadecimal numbers. Other keys have none, but are
drawn at random, and text isn't. So every long string without blanks is a
candidate; a window slides over its stretches of hexadecimal, alphanumeric and
base-64 characters, and a window whose Shannon entropy reaches the class's
threshold marks the whole stretch, since half a key is still a leak. Characters
enter and leave a count, so a text costs time in proportion to its length.
What looks random but is harmless is on an allow-list: plain words and numbers,
listed alphabets, UUIDs, published checksums and embedded files.

Each text is judged whole and alone. A null or empty text has no secrets.
Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

# A match is dropped if the group given here is shorter than the length beside it.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    # Shorter numbers would be dropped, so the pattern doesn't stop at them.
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}"), 0, 32),
}
ENTROPY = "entropy"
KINDS = (*FORMS, ENTROPY)

WINDOW = 20
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}")
# Stretches of each character class, and the bits per character from which a window of them counts as random.
CLASSES = (
    (re.compile(rf"[0-9a-f]{{{WINDOW},}}|[0-9A-F]{{{WINDOW},}}"), 3.0),
    (re.compile(rf"[A-Za-z0-9]{{{WINDOW},}}"), 3.7),
    (re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"), 3.9),
)
# Strings that aren't secrets, however random they look.
ALLOWED = (
    re.compile(r"[A-Za-z+/_=-]+"),  # words, names and paths
    # The same with numbers in between; drawn characters seldom form runs of three letters or more throughout.
    re.compile(r"(?:[A-Z]?[a-z]{3,}+|[A-Z]{3,}+|[vV]?[0-9]++|(?<![A-Za-z0-9])[A-Za-z]{1,2}(?![A-Za-z0-9])|[+/_=-])++"),
    re.compile(r"[0-9+/_=-]+"),  # numbers, dates and telephone numbers
    re.compile(r".*(?:abcdefgh|ABCDEFGH|01234567|12345678).*"),  # listed alphabets
    re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"),  # UUIDs
    re.compile(r"(?:sha(?:1|256|384|512)|md5)-.*"),  # checksums of files to load
)
# What stands before a published checksum or an embedded file.
ALLOWED_BEFORE = re.compile(r"(?:\b(?:sha-?(?:1|256|384|512)|md5|checksum|digest)[:=]\s?|;base64,)$", re.IGNORECASE)
BEFORE_CHARS = 16

SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])

# Adding the n-th equal character raises the sum of count * log2(count) by GROWTH[n]. Whole
# numbers, so that sums stay exact however often characters come and go.
SCALE = 1 << 20
GROWTH = [0, 0] + [round(SCALE * (n * math.log2(n) - (n - 1) * math.log2(n - 1))) for n in range(2, WINDOW + 1)]


def looks_random(text: str, bits: float) -> bool:
    """Whether any ``WINDOW`` characters in a row have an entropy of ``bits`` each or more."""
    most = SCALE * WINDOW * (math.log2(WINDOW) - bits)
    counts = dict.fromkeys(text, 0)
    total = 0
    for i, char in enumerate(text):
        if i >= WINDOW:
            gone = text[i - WINDOW]
            total -= GROWTH[counts[gone]]
            counts[gone] -= 1
        counts[char] += 1
        total += GROWTH[counts[char]]
        if i >= WINDOW - 1 and total <= most:
            return True
    return False


def random_stretches(text: str, allowed: tuple[re.Pattern, ...] = ALLOWED) -> list[tuple[int, int]]:
    """(start, end) of stretches that look random and aren't allowed; overlapping ones are joined."""
    found = []
    for candidate in CANDIDATE.finditer(text):
        at = candidate.start()
        if (any(a.fullmatch(candidate.group()) for a in allowed)
                or ALLOWED_BEFORE.search(text, max(0, at - BEFORE_CHARS), at)):
            continue
        marked = sorted((at + s.start(), at + s.end()) for stretches, bits in CLASSES
                        for s in stretches.finditer(candidate.group())
                        if not any(a.fullmatch(s.group()) for a in allowed) and looks_random(s.group(), bits))
        for start, end in marked:
            if found and start < found[-1][1]:
                found[-1] = (found[-1][0], max(end, found[-1][1]))
            else:
                found.append((start, end))
    return found


def find_secrets(text: str | None, allowed: tuple[re.Pattern, ...] = ALLOWED) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets in a text, by start, then in the order of ``KINDS``.

    Secrets of different kinds may overlap. A random stretch within another secret adds nothing and is left out.
    """
    text = text or ""
    spans = [(kind, *m.span()) for kind, (form, group, least) in FORMS.items()
             for m in form.finditer(text) if m.end(group) - m.start(group) >= least]
    spans += [(ENTROPY, start, end) for start, end in random_stretches(text, allowed)
              if not any(s <= start and end <= e for _, s, e in spans)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def mask(text: str | None, mark: str = "[SECRET]") -> str | None:
    """The text with ``mark`` in place of each secret, or of several that overlap."""
    if not text:
        return text
    parts, done = [], 0
    for _, start, end in find_secrets(text):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:]


@F.pandas_udf(ArrayType(SPAN))
def secret_spans(texts: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(SPAN.fieldNames(), s)) for s in find_secrets(t)] for t in texts], dtype=object)


# Several columns are made of the spans; each text is still to be scanned once.
secret_spans = secret_spans.asNondeterministic()


@F.pandas_udf(StringType())
def masked_text(texts: pd.Series) -> pd.Series:
    return texts.map(mask, na_action="ignore")


def joined_spans(spans: Column) -> Column:
    """The spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", secret_spans("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("found", lambda s: s["kind"] != ENTROPY)
    return docs.select("doc_id", *map(count, FORMS), F.sha2(joined_spans(by_form), 256).alias("base_sha256"),
                       joined_spans(F.col("found")).alias("spans"))
