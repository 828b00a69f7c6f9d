"""Main text of web pages by tag-path ratios.

The blocks of an article repeat one path of tags from the root (body, article,
p), while menus, notices and adverts have paths of their own. Per path the text
outside links and the punctuation are set against the number of blocks; both
figures are smoothed over neighbouring blocks, fused by multiplication, and
paths that come near the page's best are content. The content region is the
article or main elements that hold most of this content, else the smallest
element that holds all of it. All its blocks are kept, short or linked ones too,
except for parts that name themselves as something else: menus, headers,
footers, sidebars, notices, adverts, forms and reader comments. Within an article
only a container is taken at its name, and only if the whole name says so: a
heading "related-work" and a section "search-methods" stay.

Pages are judged whole and one by one; a null or empty page has no text. Broken
markup is read as browsers do in the common cases: a new paragraph ends the open
one, an end tag closes what was left open inside it, and an unknown declaration
is a comment. A page takes time in proportion to its length, however deep it nests.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Content paths reach this share of the best path's fused ratio.
PATH_SHARE = 0.1

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements within a line of text; all others start and end a block.
INLINE = frozenset(("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s "
                    "samp small span strike strong sub sup time tt u var label output picture map").split())
# Elements whose content is never running text.
MUTE = frozenset(("script style noscript template title svg math button select textarea object iframe canvas audio "
                  "video datalist").split())
FURNITURE = frozenset("nav footer aside form dialog menu".split())
# An open element of the first kind ends when one of the second starts, unless the third lies between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
PARAGRAPH_SCOPE = {"td", "th", "table", "button", "object", "caption"}
# Words in a class, id or role by which a part of a page names itself.
FURNITURE_NAMES = frozenset((
    "ad ads adv advert advertisement advertising adsense banner sponsor sponsored promo promotion nav navbar navigation "
    "menu breadcrumb breadcrumbs footer sidebar cookie cookies consent gdpr notice popup modal overlay share sharing "
    "social related recommended newsletter subscribe login signup search pagination pager contentinfo complementary "
    "widget toolbar").split())
COMMENT_NAMES = frozenset("comment comments commentlist disqus respond reply replies".split())
HEADER_NAMES = frozenset("header masthead topbar".split())
ADVERT_NAMES = frozenset("ad ads adv advert advertisement advertising adsense sponsor sponsored promo promotion".split())
# Elements within an article that are taken at their name.
CONTAINERS = frozenset("div section ul ol dl table center".split())
# Words that say nothing of a part but that it is one.
PART_NAMES = frozenset(("area bar block body bottom box buttons container content group icons inline inner item items left "
                        "link links list middle module outer panel posts right section slot top unit wrap wrapper").split())
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
MARKS = re.compile(r"[.,;:!?…。、，！？；：؟،।]")
# What is left of a page that ends within a tag.
CUT_OFF_TAG = re.compile(r"<[a-zA-Z/!?][^>]*")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def _names(attrs: dict[str, str | None]) -> list[set[str]]:
    """The words of each name that an element has: its classes, id and role."""
    names = " ".join(filter(None, (attrs.get("class"), attrs.get("id"), attrs.get("role")))).split()
    return [{w.lower() for w in NAME_WORD.findall(name)} for name in names]


def _wholly(names: list[set[str]], kind: frozenset[str]) -> bool:
    """Whether any name consists of words of this kind and of words for parts."""
    return any(words & kind and words <= kind | PART_NAMES for words in names)


class Element:
    """An open element; what holds for a parent holds for its children.

    ``path`` numbers the path of tags and classes from the root. ``article`` is
    the outermost article or main element around it. Elements are numbered as
    they open, so those within one have the numbers from ``at`` to ``last``.
    """

    __slots__ = ("tag", "parent", "path", "at", "last", "furniture", "mute", "article", "in_paragraph")

    def __init__(self, tag: str, parent: Element | None, attrs: dict[str, str | None], path: int, at: int):
        self.tag, self.parent, self.path, self.at, self.last = tag, parent, path, at, None
        self.mute = tag in MUTE or (parent is not None and parent.mute)
        self.in_paragraph = tag == "p" or (parent is not None and parent.in_paragraph and tag not in PARAGRAPH_SCOPE)
        self.article = parent.article if parent else None
        self.furniture = bool(parent and parent.furniture) or tag in FURNITURE or self._is_named_furniture(attrs)
        if self.article is None and not self.furniture and (tag in ("article", "main") or attrs.get("role") == "main"):
            self.article = self

    def _is_named_furniture(self, attrs: dict[str, str | None]) -> bool:
        if self.tag in ("", "html", "body"):
            return False
        if "hidden" in attrs or attrs.get("aria-hidden") == "true" or HIDDEN.search(attrs.get("style") or ""):
            return True
        names = _names(attrs)
        if self.tag in ("article", "main"):
            return any(words & COMMENT_NAMES for words in names) or _wholly(names, ADVERT_NAMES)
        if self.article:
            return self.tag in CONTAINERS and _wholly(names, FURNITURE_NAMES | COMMENT_NAMES)
        return self.tag == "header" or any(words & (FURNITURE_NAMES | COMMENT_NAMES | HEADER_NAMES) for words in names)


class PageReader(HTMLParser):
    """Collects the page's blocks of text: (element, text, characters in links)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.paths: dict[tuple, int] = {}
        self.n_elements, self.open_tags = 0, Counter()
        self.here: Element | None = None
        self.start_element("", {})
        self.blocks: list[tuple[Element, str, int]] = []
        self.parts: list[str] = []
        self.linked, self.in_link = 0, False

    def start_element(self, tag: str, attrs: dict[str, str | None]) -> None:
        path = self.paths.setdefault((self.here and self.here.path, tag, attrs.get("class")), len(self.paths))
        self.here = Element(tag, self.here, attrs, path, self.n_elements)
        self.n_elements += 1
        self.open_tags[tag] += 1

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.here, text, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def end_element(self, tags: set[str], scope: set[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``scope`` is nearer."""
        if not any(self.open_tags[tag] for tag in tags):
            return
        at = self.here
        while at.parent and at.tag not in tags:
            if at.tag in scope:
                return
            at = at.parent
        if at.parent:
            if not self.here.mute:
                self.end_block()
            while self.here is not at.parent:
                self.here.last = self.n_elements - 1
                self.open_tags[self.here.tag] -= 1
                self.here = self.here.parent

    def parse_html_declaration(self, i: int) -> int:
        # The base class knows a few declarations of this form and fails on others.
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE or tag in VOID:
            if tag == "a":
                self.in_link = True
            elif tag == "br":
                self.parts.append("\n")
            elif tag == "hr":
                self.end_block()
            return
        if tag not in MUTE:
            if self.here.in_paragraph:
                self.end_element({"p"}, PARAGRAPH_SCOPE)
            if tag in IMPLIED_ENDS:
                self.end_element(*IMPLIED_ENDS[tag])
            self.end_block()
        self.start_element(tag, dict(attrs))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in MUTE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag not in INLINE and tag not in VOID:
            self.end_element({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.here.mute:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data.strip())


def _smoothed(values: np.ndarray) -> np.ndarray:
    """Each value with its neighbours, which count half."""
    padded = np.pad(values, 1, mode="edge")
    return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4


def content_paths(blocks: list[tuple[Element, str, int]], share: float = PATH_SHARE) -> set[int]:
    """Tag paths whose text and punctuation per block mark them as content."""
    if not blocks:
        return set()
    paths, at = np.unique([b[0].path for b in blocks], return_inverse=True)
    n = np.bincount(at)
    chars = np.bincount(at, [len(text) - linked for _, text, linked in blocks]) / n
    marks = np.bincount(at, [len(MARKS.findall(text)) * (1 - linked / len(text)) for _, text, linked in blocks]) / n
    fused = _smoothed(chars[at]) * _smoothed(marks[at]) * (chars[at] > 0)
    per_path = np.bincount(at, fused) / n
    return set(paths[(per_path >= share * per_path.max()) & (per_path > 0)].tolist())


def _smallest_around(first: Element, last: Element) -> Element:
    """The smallest element that holds both; they are given in page order."""
    while first.last is not None and first.last < last.at:
        first = first.parent
    # A lone paragraph's neighbours, such as its heading, belong to it.
    return first.parent if first.tag == "p" and first.parent else first


def content_blocks(blocks: list[tuple[Element, str, int]]) -> list[tuple[Element, str, int]]:
    """The blocks of the region that holds the blocks on content paths.

    Without any such path, as on a page of a few words, all blocks but links are content.
    """
    paths = content_paths(blocks)
    content = [b for b in blocks if b[0].path in paths]
    if not content:
        return [b for b in blocks if 2 * b[2] <= len(b[1])]
    articles = {id(e.article) for e, _, _ in content if e.article}
    if 2 * sum(len(text) for e, text, _ in content if e.article) >= sum(len(text) for _, text, _ in content):
        return [b for b in blocks if id(b[0].article) in articles]
    region = _smallest_around(content[0][0], content[-1][0])
    return [b for b in blocks if region.at <= b[0].at and (region.last is None or b[0].at <= region.last)]


def extract_main_text(html: str | None) -> str:
    """The main text of one page: blocks in page order, a blank line between them."""
    reader = PageReader()
    reader.feed(html or "")
    if CUT_OFF_TAG.fullmatch(reader.rawdata):
        reader.rawdata = ""
    reader.close()
    reader.end_block()
    return "\n\n".join(text for _, text, _ in content_blocks([b for b in reader.blocks if not b[0].furniture]))


@F.pandas_udf(StringType())
def main_text(pages: pd.Series) -> pd.Series:
    return pages.map(extract_main_text, na_action=None)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return (pages.select("page_id", "url", main_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
