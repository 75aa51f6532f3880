"""Main text of web pages, agreed on by all pages of a host.

Every page scores its containers by the text they hold that is neither link nor
boilerplate.  The scores are added up per host under a generalised path (tags
and classes without numbers), and each page is extracted again from the path
that won on its host, with the title, summary and other parts that stand beside
it.
"""

from __future__ import annotations

import html
import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.settings import materialize
from sensorflow.shipping import ship_by_value

ship_by_value(__name__)

RAW = "script|style|noscript|template|textarea|iframe|svg|title"
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?:{RAW})\b[^>]*/>|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^"'>]|"[^"]*"|'[^']*')*)>""",
    re.I | re.S,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var".split()
)
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre td th tr figcaption caption".split())
LEFT_OUT = frozenset("nav header footer aside button select dialog menu head".split())
BOILERPLATE_WORDS = (
    "ads?|adverts?|advertisement|alert|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav|navbar|"
    "navigation|newsletter|notices?|popup|promo|related|replies|share|sharing|sidebar|signup|social|sponsored|subscribe|toolbar"
)
BOILERPLATE = re.compile(rf"(?:^|[\s_-])(?:{BOILERPLATE_WORDS})(?=$|[\s_\d-])", re.I)
# Words that place or shape an element and say nothing of what it holds.
PLACES = "area|bar|block|bottom|box|buttons?|container|content|form|inner|left|links?|list|main|outer|page|posts?|right|section|site|top|widget|wrapper"
BOILERPLATE_ID = re.compile(rf"(?:(?:{PLACES}|\d+)[_-]?)*(?:{BOILERPLATE_WORDS})(?:[_-]?(?:{BOILERPLATE_WORDS}|{PLACES}|\d+))*", re.I)
BOILERPLATE_WORD = re.compile(BOILERPLATE_WORDS, re.I)
# What a layout says about itself, as in "has-sidebar" or "page-with-banner".
LAYOUT = re.compile(r"(?<![^\s_-])(?:has|no|with|without)[_-]\S*", re.I)
# The part of an article or section that holds its title.
TITLE_PART = re.compile(r"(?<!\S)(?:article|content|entry|page|post|section|story)[_-]+header(?!\S)", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Levels of containers that paths tell apart; what lies deeper belongs to the last.
DEPTH = 128
OUTER = 0.9
# Share of links above which the text beside an article leads to other pages.
LINKED = 0.2
# Characters of host paths sent to every task; more are joined by shuffle, each
# host in so many parts.
MAX_BROADCAST_CHARS = 64 << 20
HOST_PARTS = 64


class Element(NamedTuple):
    tag: str
    path: str
    left_out: bool
    doubt: int
    in_article: bool
    outer: int


class Block(NamedTuple):
    path: str
    text: str
    linked: int


def named_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's class, role or id says that it is boilerplate.

    Site generators make ids, and some classes, from the words of a heading.  So
    an id counts only if all of it names boilerplate or its place, and of a
    paragraph or heading only a class that is such a word and no more.
    """
    found = [(kind.lower(), "".join(value)) for kind, *value in NAMES.findall(attributes)]
    names = " ".join(value for kind, value in found if kind != "id")
    if tag == "p" or tag in HEADINGS:
        return any(BOILERPLATE_WORD.fullmatch(name) for name in names.split())
    names = TITLE_PART.sub("", LAYOUT.sub("", names))
    ids = [name for kind, value in found if kind == "id" for name in TITLE_PART.sub("", LAYOUT.sub("", value)).split()]
    if in_article:  # its header holds its title
        names = re.sub("header", "", names, flags=re.I)
        ids = [name for name in ids if "header" not in name.lower()]
    return bool(BOILERPLATE.search(names)) or any(BOILERPLATE_ID.fullmatch(name) for name in ids)


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order, without boilerplate elements, each with
    the path of the container it stands in and its characters inside links.

    A form, or an element named like boilerplate, is kept where it wraps the
    page's main text: all text there is, or most of it with the main heading or
    article.  A heading right before a form belongs to the form.
    """
    out: list[Block] = []
    # The innermost doubted element around each block, and that around each such
    # element; number 0 stands for none.
    doubts: list[int] = []
    around, holds_main = [0], [True]
    stack = [Element("", "", False, 0, False, 0)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    links = linked = at = 0
    after_heading = False

    def close() -> None:
        nonlocal linked, after_heading
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            top = stack[-1]
            after_heading = top.tag in HEADINGS and top.tag != "h1" and not top.left_out
            if not top.left_out:
                # A main heading often links to its own page.
                out.append(Block(top.path, text, 0 if top.tag == "h1" else linked))
                doubts.append(top.doubt)
        parts.clear()
        linked = 0

    def leave(depth: int) -> None:
        nonlocal links
        for element in stack[depth:]:
            opened[element.tag] -= 1
            links -= element.tag == "a"
        del stack[depth:]

    for mark in MARKUP.finditer(page):
        piece = page[at : mark.start()]
        parts.append(piece)
        linked += len(piece) if links else 0
        at = mark.end()
        if mark[3] is None:
            continue
        tag = mark[3].lower()
        if tag == "br":
            parts.append(" ")
        elif tag not in INLINE:
            close()
        if mark[2]:
            if opened[tag] > 0:
                # An inline element ends only inside its own block.
                last = stack[-1].outer if tag in INLINE else 0
                depth = next((d for d in range(len(stack) - 1, last, -1) if stack[d].tag == tag), None)
                if depth:
                    leave(depth)
        elif tag not in VOID and not mark[4].endswith("/"):
            if tag not in INLINE:
                inner = stack[-1].outer
                if stack[inner].tag == "p" or stack[inner].tag in HEADINGS or stack[inner].tag == tag in TEXT_BLOCKS:
                    leave(inner)
            top = stack[-1]
            path = top.path
            if tag not in INLINE and tag not in TEXT_BLOCKS and path.count("/") < DEPTH:
                names = " ".join("".join(value) for _, *value in NAMES.findall(mark[4]))
                kinds = sorted({re.sub(r"\d+", "", n).lower() for n in names.split()})
                # A slash in a class name would look like another level.
                path += "/" + ".".join([tag, *kinds]).replace("/", "|")
            named = named_boilerplate(tag, mark[4], top.in_article)
            doubt = top.doubt
            if tag in ("h1", "main") or tag == "article" and not named:
                holds_main[doubt] = True
            if tag == "form" or named and tag not in ("html", "body", "article", "main"):
                around.append(doubt)
                holds_main.append(False)
                doubt = len(around) - 1
                if tag == "form" and after_heading and doubts[-1] == top.doubt:
                    doubts[-1] = doubt
            skip = tag in LEFT_OUT and not (tag == "header" and top.in_article)
            outer = top.outer if tag in INLINE else len(stack)
            stack.append(Element(tag, path, top.left_out or skip, doubt, top.in_article or tag == "article", outer))
            opened[tag] += 1
            links += tag == "a"
    parts.append(page[at:] if at or "<" not in page else re.sub(r"<[^>]*\Z", "", page))
    close()
    sizes = [0] * len(around)
    for block, doubt in zip(out, doubts, strict=True):
        sizes[doubt] += len(block.text)
    for number in range(len(around) - 1, 0, -1):
        sizes[around[number]] += sizes[number]
        holds_main[around[number]] |= holds_main[number]
    kept = [True]
    for number in range(1, len(around)):
        wraps = sizes[number] == sizes[0] or holds_main[number] and 2 * sizes[number] > sizes[0]
        kept.append(wraps and kept[around[number]])
    return [b for b, doubt in zip(out, doubts, strict=True) if kept[doubt]]


def container_scores(found: list[Block]) -> dict[str, float]:
    """Characters outside links that each container holds, less for each level
    between."""
    scores: dict[str, float] = defaultdict(float)
    for block in found:
        if block.path:
            scores[block.path] += max(0, len(block.text) - 2 * block.linked)
    levels: dict[int, list[str]] = defaultdict(list)
    for path in scores:
        levels[path.count("/")].append(path)
    for level in range(max(levels, default=0), 1, -1):
        for path in levels[level]:
            outer = path.rpartition("/")[0]
            if outer not in scores:
                levels[level - 1].append(outer)
            scores[outer] += scores[path] * OUTER
    return scores


def _inside(block: Block, path: str) -> bool:
    return (block.path + "/").startswith(path + "/")


def whole_article(found: list[Block], path: str, fixed: Collection[str] = ()) -> str:
    """The outermost container around ``path`` that adds only article text.

    All of an ``article`` element belongs together.  Further out, a container
    is taken if it adds text of which few characters are links.  Text of the
    containers ``fixed``, the same on every page, is no reason to take one.
    """
    levels = path.split("/")
    article = next((i for i, level in enumerate(levels) if level.split(".")[0] == "article"), len(levels))
    levels = levels[: article + 1]
    added, linked = Counter(), Counter()
    for block in found:
        if block.path not in fixed:
            depth = len(os.path.commonprefix([block.path.split("/"), levels]))
            added[depth] += len(block.text)
            linked[depth] += block.linked
    best = len(levels)
    for depth in range(best - 1, 0, -1):
        if linked[depth] > LINKED * added[depth]:
            break
        if added[depth]:
            best = depth
    return "/".join(levels[:best])


def extract(page: str, path: str | None, fixed: Collection[str] = ()) -> str:
    """The article around ``path``, or around the page's own best container
    where the page has no such path."""
    found = blocks(page)
    if not path or not any(_inside(b, path) for b in found):
        scores = container_scores(found)
        path = max(scores, key=lambda p: (scores[p], p), default="")
    outer = whole_article(found, path, fixed)
    return "\n".join(b.text for b in found if _inside(b, outer))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every page.

    A null page is empty, and a page without text has an empty text.  Pages
    without a host agree among themselves.  Repeated rows stay.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^/?#]*//([^/?#:]*)", 1), F.lit("")))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: dict[tuple[str, str], float] = defaultdict(float)
            sums: dict[tuple[str, str], list[int]] = defaultdict(list)
            for own, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                found, texts = blocks(page), defaultdict(int)
                for path, score in container_scores(found).items():
                    total[own, path] += score
                for block in found:
                    texts[block.path] = zlib.crc32(block.text.encode("utf-8", "replace"), texts[block.path])
                for path, value in texts.items():
                    sums[own, path].append(value)
            keys = list(total.keys() | sums.keys())
            columns = [pa.array([k[i] for k in keys], pa.string()) for i in (0, 1)]
            columns.append(pa.array([total.get(k, 0.0) for k in keys], pa.float64()))
            columns += [pa.array([f(sums[k]) if k in sums else None for k in keys], pa.int64()) for f in (len, min, max)]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "path", "score", "pages", "low", "high"])

    votes = rows.select("host", "html").mapInArrow(vote, "host string, path string, score double, pages long, low long, high long")
    sums = votes.groupBy("host", "path").agg(
        F.round(F.sum("score")).alias("score"), F.sum("pages").alias("pages"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    # Where all pages of a host are copies, text that repeats says nothing.
    same = F.collect_list(F.when(F.expr("pages > 1 and low = high"), F.col("path")))
    winners = sums.groupBy("host").agg(
        F.max_by("path", F.struct("score", "path")).alias("path"),
        F.when(F.max(F.expr("low < high")), same).otherwise(F.array().cast("array<string>")).alias("fixed"),
    )
    winners = materialize(winners)

    def again(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = (batch.column(c).to_pylist() for c in ("html", "path", "fixed"))
            texts = [extract(h, p, f or ()) for h, p, f in zip(*inputs, strict=True)]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            columns.append(pa.array([len(t) for t in texts], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    return _with_winners(rows, winners).mapInArrow(again, "page_id long, url string, text string, n_chars long")


def _with_winners(rows: DataFrame, winners: DataFrame) -> DataFrame:
    """``rows`` with ``path`` and ``fixed`` of their host.

    Up to a checked size, ``winners`` go to every task.  Beyond it, both sides
    are dealt by host and a part of the page's id, so that the pages of a large
    host spread over tasks.
    """
    size = F.length("host") + F.length(F.coalesce("path", F.lit(""))) + F.length(F.array_join("fixed", "/"))
    total = winners.agg(F.sum(size + 64)).first()[0] or 0
    if total <= MAX_BROADCAST_CHARS:
        joined = rows.join(F.broadcast(winners), "host", "left")
    else:
        parts = winners.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
        dealt = rows.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).cast("int"))
        joined = dealt.join(parts, ["host", "part"], "left")
    return joined.select("page_id", "url", "html", "path", "fixed")
