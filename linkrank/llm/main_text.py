"""The main text of web pages, without menus, adverts and other page furniture.

A page is cut into blocks of text. Each block gets a cost for being called content and
one for being called furniture, from a linear classifier over the elements and names it
stands in, its length and its share of linked letters. Its weights are set by hand, as
there are no labelled pages to learn from. Blocks that follow each other, and more so those
of one parent element, cost something if called differently. The cheapest labelling is a
minimum cut, so no single name decides: an article stays one in a wrapper named after
its sidebar.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.arrow_text import chunks
from linkrank.llm.minimum_cut import label

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>)",
    re.DOTALL)
#: Elements whose content is no text of the page.
SILENT = frozenset(("script", "style", "title", "noscript", "template", "iframe", "object", "svg",
                    "canvas", "textarea", "select", "audio", "video", "annotation", "annotation-xml"))
#: Elements that don't end a block.
INLINE = frozenset(("a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em",
                    "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span",
                    "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
                    # Formulas.
                    "math", "semantics", "mrow", "mi", "mn", "mo", "ms", "mtext", "msub", "msup",
                    "msubsup", "mfrac", "msqrt", "mroot", "mover", "munder", "munderover", "mstyle"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "input", "link", "meta", "param",
                  "source", "track"))
FURNITURE = frozenset(("nav", "footer", "aside", "form", "menu", "dialog", "button"))
CONTENT = frozenset(("article", "main"))
#: Words in a class, id or role that give an element away.
FURNITURE_NAMES = frozenset((
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "related",
    "replies", "respond", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget"))
CONTENT_NAMES = frozenset(("article", "content", "entry", "main", "post", "story"))
#: Words that make a name tell of the page's state ("has-sidebar", "comments-open"),
#: not of what the element holds.
STATE_NAMES = frozenset(("has", "with", "without", "no", "not", "free", "open", "closed", "enabled", "disabled"))
#: What speaks for content in an element (or against it), and how much of what its
#: surroundings say still counts then.
FURNITURE_NAME, FURNITURE_TAG, CONTENT_TAG, CONTENT_NAME, OUTER_SHARE = -14.0, -10.0, 6.0, 3.0, 0.4
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _evidence(tag: str, attributes: str, outside: float) -> float:
    """What speaks for content inside an element, given what does outside of it. An
    element that says nothing itself is what its surroundings are."""
    own = CONTENT_TAG * (tag in CONTENT)
    if tag in FURNITURE or (tag == "header" and outside <= 0):
        own += FURNITURE_TAG
    if "=" in attributes and tag not in ("html", "body"):
        names = set()
        for found in NAMES.findall(attributes):
            for name in "".join(found).split():
                parts = {part.lower() for part in NAME_PARTS.findall(name)}
                names |= parts - FURNITURE_NAMES if parts & STATE_NAMES else parts
        own += FURNITURE_NAME * bool(names & FURNITURE_NAMES) + CONTENT_NAME * bool(names & CONTENT_NAMES)
    return own + OUTER_SHARE * outside if own else outside


def blocks(html: str) -> list[tuple[str, float, int, float]]:
    """Text, evidence for content, number of the parent element and share of linked
    letters of each block, in page order. Unclosed elements end with their parent."""
    found = []
    open_: list[tuple[str, float, int]] = [("", 0.0, 0)]
    count: Counter[str] = Counter()
    parts: list[str] = []
    at = number = linked = 0
    in_link = False

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            _, evidence, parent = open_[-1]
            found.append((text, evidence, parent, min(linked / len(text), 1.0)))
        parts.clear()
        linked = 0

    while match := TAG.search(html, at):
        if match.start() > at:
            parts.append(html[at:match.start()])
            linked += in_link * (match.start() - at)
        at = match.end()
        if not match[2]:
            continue
        tag, ends = match[2].lower(), match[1]
        if tag in SILENT:
            if not ends and not match[3].endswith("/"):
                stop = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
                at = stop.end() if stop else len(html) if tag in ("script", "style") else at
        elif tag in INLINE:
            if tag == "a":
                in_link = not ends
        else:
            close()
            if tag in VOID:
                continue
            if ends:
                # An end tag without a start ends nothing.
                while count[tag]:
                    last = open_.pop()[0]
                    count[last] -= 1
                    if last == tag:
                        break
            else:
                if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and open_[-1][0] == tag:
                    open_.pop()
                    count[tag] -= 1
                number += 1
                count[tag] += 1
                # Paragraphs are leaves: their blocks belong to the element around them.
                open_.append((tag, _evidence(tag, match[3], open_[-1][1]), open_[-1][2] if tag == "p" else number))
    if at < len(html) and html[at] != "<":
        parts.append(html[at:])
    close()
    return found


def main_text(html: str | None) -> str:
    """The content blocks of a page, joined by spaces; '' if there is none."""
    found = blocks(html or "")
    yes, no, edges = [], [], {}
    last_of: dict[int, int] = {}
    for i, (text, evidence, parent, linked) in enumerate(found):
        yes.append(1.0 + 0.15 * min(text.count(" ") + 1, 40) + max(evidence, 0.0))
        no.append(1.0 + 4.0 * linked + max(-evidence, 0.0))
        if i:
            edges[i - 1, i] = 0.5
        if parent in last_of:
            edges[last_of[parent], i] = edges.get((last_of[parent], i), 0.0) + 1.0
        last_of[parent] = i
    return " ".join(block[0] for block, content in zip(found, label(yes, no, edges)) if content)


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns in ``keep``, ``text`` and ``n_chars`` of every row. Pages that
    are null, empty or all furniture have text ''; cut-off and badly nested
    markup is read as far as it goes; repeated rows each get their own line."""
    source = pages.select(*keep, F.col(html_col).alias("_html"))

    def extract(batches):
        for batch in chunks(batches, "_html"):
            texts = [main_text(html) for html in batch.column("_html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], [*keep, "text", "n_chars"])

    kinds = [f"`{c}` {source.schema[c].dataType.simpleString()}" for c in keep]
    return source.mapInArrow(extract, ", ".join([*kinds, "text string", "n_chars long"]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
