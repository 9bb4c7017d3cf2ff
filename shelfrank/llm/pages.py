"""The main text of web pages, as the best-scoring stretch of the page.

A page is a row of words and tags. Words score above zero and tags below it,
the more so the more often labelled pages have that tag outside of their
article. One pass finds the contiguous stretch with the highest sum. Elements
that are never article text (menus, adverts, forms, scripts and the like) have
no words and no tags that count, and inside the stretch their text is left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.storage import load

# Pages that the tag weights are learned from, at most about so many.
SAMPLE_PAGES = 2_000
WORD_SCORE = 1.0
LOWEST_SCORE = -2.0
# How far up an end tag finds its element. Only pages with that many elements
# left open inside each other are that deep, such as hundreds of unclosed "<b>".
MAX_DEPTH = 100

# Quotes hold a value only after "="; a tag that is never closed lasts until
# the end. No part is tried twice, so damaged pages take no longer.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)"""
                    r"|<[!?][^>]*(?:>|\Z)", re.S)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements whose text is not parsed for tags.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
# Elements that never hold article text.
_ASIDE = _RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
# Words in class, id or role that mark such elements.
_ASIDE_MARKS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "contentinfo", "cookie", "cookies", "consent", "disqus", "footer", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies",
    "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "widget",
}
# Words that may stand beside them in one name: "comment-list" is no article
# text, but "has-comments", "content-sidebar" and "related-work" may be.
_PLACES = set("area articles bar block bottom box buttons container form global inner items left links list main "
              "page posts primary right secondary section site slot stories thread top unit wrapper".split())
# Elements that do not end a block of text.
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span "
              "strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements whose start ends an open paragraph.
_ENDS_P = set("address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer "
              "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table "
              "ul".split())
_CELLS = {"td", "th", "caption", "table"}
_LISTS = {"ul", "ol", "menu"}
# A paragraph outside of these is not ended from inside them.
_NO_P = _ENDS_P | _CELLS | {"button"}
# Elements whose start ends an open one of these, unless one of those is between them.
_ENDS = {"li": ({"li"}, _LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "option": ({"option"}, {"select"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
         "th": ({"td", "th"}, {"tr", "table"})} | {
             part: ({"thead", "tbody", "tfoot"}, {"table"}) for part in ("thead", "tbody", "tfoot")}


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in _ASIDE or (name == "header" and not in_article):
        return True
    if name in ("html", "body", "article", "main") or not attributes:
        return False
    marks = " ".join("".join(m) for m in _MARKS.findall(attributes)).lower()
    names = [set(re.findall(r"[a-z]+", name)) for name in marks.split()]
    return any(n & _ASIDE_MARKS and n <= _ASIDE_MARKS | _PLACES for n in names)


def _innermost(opened: list[str], names: set[str], until: set[str]) -> int:
    """The place of the innermost open element of ``names``, or the end of
    ``opened`` if there is none inside the innermost of ``until``. Elements
    deeper than ``MAX_DEPTH`` below the innermost are not looked at."""
    for i in range(len(opened) - 1, max(-1, len(opened) - 1 - MAX_DEPTH), -1):
        if opened[i] in names:
            return i
        if opened[i] in until:
            break
    return len(opened)


def _ended(opened: list[str], name: str, closing: bool) -> int:
    """The place in ``opened`` from which a tag ends the open elements."""
    if closing:
        until = {"table"} if name in _ENDS and name not in ("li", "dt", "dd") else _LISTS if name == "li" else _CELLS
        if name in _INLINE:
            until = _NO_P
        return _innermost(opened, {name}, until)
    at = _innermost(opened, *_ENDS[name]) if name in _ENDS else len(opened)
    return min(at, _innermost(opened, {"p"}, _NO_P)) if name in _ENDS_P else at


def tokens(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """(tag, text, counts, in_article) in page order: tags have a name and no
    text, texts no name. ``counts`` is false inside elements that never hold
    article text. An element without an end tag lasts until a tag that cannot
    be inside it, the end of its parent or the end of the page."""
    at, article = 0, 0
    # The open elements, and the place there of one that is left out.
    opened: list[str] = []
    skip = None
    while at < len(page):
        m = _TOKEN.search(page, at)
        text = page[at:m.start() if m else len(page)]
        if text:
            yield "", text, skip is None, article > 0
        if not m:
            break
        at, name, closing = m.end(), (m[2] or "").lower(), bool(m[1])
        if not name:
            continue
        end = _ended(opened, name, closing)
        article -= opened[end:skip].count("article")
        del opened[end:]
        counts = skip is None or end < skip or (end == skip and not closing)
        if skip is not None and end <= skip:
            skip = None
        if not closing and name in _RAW:
            last = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = last.end() if last else len(page)
        elif not closing and name not in _VOID:
            if skip is None:
                article += name == "article"
                if _is_aside(name, m[3] or "", article > 0):
                    skip = len(opened)
            opened.append(name)
        yield name, "", counts, article > 0


def tag_scores(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """The score of each tag, learned from about ``sample_pages`` pages that
    mark their article; a tag that they do not have scores just below zero."""
    labelled = pages.where(F.col("html").rlike("(?i)<article[ >]"))
    share = min(1.0, sample_pages / max(1, pages.count()))
    chosen = F.pmod(F.xxhash64(F.lit("pages"), "page_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                for tag, _, _, article in tokens(page):
                    (inside if article else outside)[tag] += 1
        tags = sorted((inside | outside).keys() - {""})
        yield pa.RecordBatch.from_arrays(
            [pa.array(tags, pa.string()), pa.array([inside[t] for t in tags], pa.int64()),
             pa.array([outside[t] for t in tags], pa.int64())], ["tag", "inside", "outside"])

    counts = (labelled.where(chosen).select("html").mapInArrow(count, "tag string, inside long, outside long")
              .groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
              .collect())
    return {r["tag"]: float(np.clip(np.log((r["inside"] + 1) / (r["outside"] + 1)), LOWEST_SCORE, -0.01))
            for r in counts}


def main_text(page: str, scores: dict[str, float]) -> str:
    """The text of the best-scoring stretch. Character references are decoded,
    white space becomes one space, and so does the border of two blocks."""
    parts, best, total, start, span = [], 0.0, 0.0, 0, (0, 0)
    for tag, text, counts, _ in tokens(page):
        if tag:
            score = scores.get(tag, -0.01) if counts else 0.0
            parts.append("" if tag in _INLINE else " ")
        else:
            text = html.unescape(text) if counts else ""
            score = WORD_SCORE * len(text.split())
            parts.append(text)
        if total <= 0:
            total, start = 0.0, len(parts) - 1
        total += score
        if total > best:
            best, span = total, (start, len(parts))
    return " ".join("".join(parts[slice(*span)]).split())


def extract(pages: DataFrame, scores: dict[str, float] | None = None) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).
    A null or empty page, or one without article text, has an empty text."""
    scores = scores if scores is not None else tag_scores(pages)

    @F.arrow_udf("string")
    def text_of(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page or "", scores) for page in column.to_pylist()], pa.string())

    return pages.select("page_id", "url", text_of("html").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page and its length."""
    found = extract(load(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
