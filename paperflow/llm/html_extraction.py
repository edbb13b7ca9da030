"""Main-text extraction from web pages with site style trees.

The pages of a host share a layout.  Their element trees are merged into one tree for the host,
whose nodes are the paths of block elements.  Each node records how its presentation (the tags
below it) and its content (the text below it) vary from page to page.  The entropy of either,
relative to that of as many pages that all differ, is the node's importance: what repeats on page
after page is layout, what differs is content.  Copies of a page count once.  Branches of low importance are removed from every page,
together with the elements that HTML or common naming marks as menus, adverts and the like.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperflow.sources.tables import read_table, spread

# A branch goes when its importance (0 to 1) is below this ...
MIN_IMPORTANCE = 0.2
# ... and enough different pages of the host have it to tell.
MIN_PAGES = 8
# Parts into which the pages of each host are dealt.
SLICES = 64

# Elements that hold text as it is, up to their end tag, none of it main text.
RAW = ("script", "style", "noscript", "template", "iframe", "svg", "textarea", "title")
# Elements that never hold main text.
CHROME = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "object", "audio", "video", "canvas"}
CHROME_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "menu", "menubar", "dialog", "alert", "form"}
# Class and id words of page parts around the main text; "has-sidebar" and the like only speak of them.
CHROME_WORD = (
    r"(?:ads?|advert\w*|sponsor\w*|promo(?:s|ted|tions?)?|banner|sidebar|menu\w*|nav(?:s|bar|igation)?|breadcrumbs?|cookies?|consent|notices?|gdpr|"
    r"popup|modal|overlay|newsletter|subscri\w*|signup|login|share|sharing|social|related|recommended|comments?|replies|disqus|"
    r"footer|masthead|toolbar|widget|pagination|pager|skip|hidden)")
CHROME_NAMES = re.compile(rf"(?:^|[\s_-])(?<!has-)(?<!with-)(?<!no-)(?<!overflow-)(?:{CHROME_WORD}|side)(?:$|[\s_-])", re.I)
# In an article, a name may speak of its subject ("related-work").  There all words of a name have to be
# such words or words for boxes and lists ("related-posts").
BOX_WORD = r"(?:posts?|articles?|stories|links?|buttons?|icons?|bar|box|block|list|items?|section|container|wrapper|area|slot|unit|form|inline)"
CHROME_IN_ARTICLE = re.compile(rf"(?:^|\s)(?:{BOX_WORD}[_-]+)*{CHROME_WORD}(?:[_-]+(?:{CHROME_WORD}|{BOX_WORD}))*(?:$|\s)", re.I)
# Headers belong to the page, unless they are those of the article itself.
HEADER_NAMES = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)
# Elements that begin a new block of text.
BLOCKS = {
    "html", "body", "main", "article", "section", "header", "hgroup", "div", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol",
    "li", "dl", "dt", "dd", "table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th", "blockquote", "pre", "figure",
    "figcaption", "address", "details", "summary", "fieldset", "center", "hr",
} | CHROME
VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "col", "embed", "area", "base", "track", "param"}
# Elements that a new one of the same group ends, unless one of the containers lies between.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = {"ul", "ol", "dl", "table", "article", "section", "div", "body"}

# A drawing may end in its own tag.  The slash after an unquoted value belongs to the value.
_markup = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?:[\s/]+[^\s=>/]++(?:\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*+))?+)*+\s*/>|<(?P<raw>%s)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>|"
    r"<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>" % "|".join(RAW), re.I | re.S)
_attribute = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")


@dataclass
class Node:
    """A block element with the pieces of text and elements in it.

    ``path`` is a hash of the tags and classes from the root down to it, so it stays small at any depth.
    """

    tag: str
    path: int
    chrome: bool
    parts: list[str | Node] = field(default_factory=list)


def parse(page: str | None) -> Node:
    """The tree of block elements of a page.  Inline elements leave their text in their block."""
    root = Node("", 0, False)
    stack, at, page = [root], 0, page or ""
    opened: Counter[str] = Counter()

    def close(depth: int) -> None:
        opened.subtract(n.tag for n in stack[depth:])
        del stack[depth:]

    for found in _markup.finditer(page):
        if found.start() > at:
            stack[-1].parts.append(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "br":
            stack[-1].parts.append(" ")
        if tag not in BLOCKS:
            continue
        if found["end"]:
            if opened[tag] > 0:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth].tag == tag))
            continue
        if stack[-1].tag == "p":  # a paragraph holds no blocks
            close(-1)
        closes = CLOSED_BY.get(tag, ())
        for depth in range(len(stack) - 1, 0, -1) if closes else ():
            if stack[depth].tag in closes:
                close(depth)
                break
            if stack[depth].tag in CONTAINERS:
                break
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _attribute.finditer(found["rest"])} if found["rest"].strip() else {}
        label = " ".join((names.get("class", ""), names.get("id", ""))).strip()
        in_article = opened["article"] > 0 or opened["main"] > 0
        chrome_names = CHROME_IN_ARTICLE if in_article or tag == "article" else CHROME_NAMES
        chrome = (tag in CHROME or names.get("role", "").lower() in CHROME_ROLES or "hidden" in names
                  or names.get("aria-hidden") == "true" or tag not in ("html", "body", "main") and bool(chrome_names.search(label))
                  or not in_article and (
                      tag == "header" or tag not in ("html", "body", "main", "article") and bool(HEADER_NAMES.search(label))))
        kind = re.sub(r"\d+", "0", names.get("class", "")).strip().replace(" ", ".")
        path = xxhash.xxh64_intdigest(f"{tag}.{kind}".encode("utf-8", "surrogatepass"), stack[-1].path) >> 1
        node = Node(tag, path, chrome)
        stack[-1].parts.append(node)
        if tag not in VOID:
            stack.append(node)
            opened[tag] += 1
    # A tag that is cut off at the end of the page is no text.
    stack[-1].parts.append(re.sub(r"<[A-Za-z/!][^>]*\Z", "", page[at:]))
    return root


def texts(node: Node, removed: frozenset[int] = frozenset()) -> list[str]:
    """Text blocks below a node in page order, without page chrome and removed branches."""
    blocks, run = [], []

    def end() -> None:
        if text := " ".join(html.unescape("".join(run)).split()):
            blocks.append(text)
        run.clear()

    # Pages may nest elements deeper than functions can call themselves.
    opened = [iter(node.parts)]
    while opened:
        part = next(opened[-1], None)
        if isinstance(part, str):
            run.append(part)
            continue
        end()
        if part is None:
            opened.pop()
        elif not part.chrome and part.path not in removed:
            opened.append(iter(part.parts))
    return blocks


def shown_below(node: Node) -> list[Node]:
    """The elements directly in a node that are no page chrome."""
    return [p for p in node.parts if isinstance(p, Node) and not p.chrome]


def main_text(page: str | None, removed: frozenset[int] = frozenset()) -> str:
    """The article of a page, one block a line; the whole body if no element is marked as one."""
    root = parse(page)
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if node.tag in ("article", "main"):
            found += texts(node, removed)
        else:
            waiting += reversed(shown_below(node))
    return "\n".join(found or texts(root, removed))


def style_rows(page: str | None) -> list[tuple[int, int, int]]:
    """(path, presentation, content) of every block path of a page, the latter two as checksums.
    Elements on one path count as one node.  The root, path 0, stands for the whole page."""
    nodes = [parse(page)]
    for node in nodes:  # grows on the way: parents come before what is in them
        nodes += shown_below(node)
    sums: dict[int, tuple[int, int]] = {}
    shown: dict[int, tuple[int, int]] = {}
    for node in reversed(nodes):
        style = content = 0
        for part in node.parts:
            if isinstance(part, str):
                if part := part.strip():
                    content = zlib.crc32(part.encode("utf-8", "surrogatepass"), content)
            elif not part.chrome:
                below = sums[id(part)]
                style = zlib.crc32(f"{part.tag}{below[0]}".encode(), style)
                content = zlib.crc32(str(below[1]).encode(), content)
        sums[id(node)] = style, content
        before = shown.get(node.path, (0, 0))
        shown[node.path] = zlib.crc32(str(style).encode(), before[0]), zlib.crc32(str(content).encode(), before[1])
    return [(path, *both) for path, both in shown.items()]


def host(url: Column) -> Column:
    """Lower-case host of a URL; null and malformed ones share the empty host."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))


def low_importance(pages: DataFrame) -> DataFrame:
    """(host, removed): paths of the host's style tree whose branches hold layout, not content."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            trees = [np.array(style_rows(page), np.int64) for page in frame["html"]]
            yield pd.DataFrame({
                "host": frame["host"], "page": [xxhash.xxh64_intdigest(t.tobytes()) >> 1 for t in trees],
                **{name: [t[:, k] for t in trees] for k, name in enumerate(("path", "style", "content"))}})

    trees = pages.select("host", "html").mapInPandas(
        run, "host string, page long, path array<long>, style array<long>, content array<long>")
    nodes = trees.dropDuplicates(["host", "page"]).select("host", F.inline(F.arrays_zip("path", "style", "content"))).where("path != 0")
    # Counting each value first keeps large hosts apart over many tasks.
    kinds = nodes.select("host", "path", F.explode(F.create_map(F.lit("style"), "style", F.lit("content"), "content")).alias("kind", "value"))
    counts = kinds.groupBy("host", "path", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    entropy = counts.groupBy("host", "path", "kind").agg(
        F.sum("n").alias("pages"), (F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias("entropy"))
    tree = entropy.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.max("entropy").alias("entropy"))
    low = tree.where((F.col("pages") >= MIN_PAGES) & (F.col("entropy") < MIN_IMPORTANCE * F.log("pages")))
    return low.groupBy("host").agg(F.collect_set("path").alias("removed"))


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).

    Null, empty and text-free pages give an empty text.  Repeated rows are returned as often as
    they occur.  Pages without a host share one style tree.
    """
    rows = spread(pages.select("page_id", "url", "html", host(F.col("url")).alias("host")))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["text"] = [main_text(page, frozenset(removed if removed is not None else ()))
                             for page, removed in zip(frame["html"], frame["removed"], strict=True)]
            yield frame[["page_id", "url", "text"]].astype({"page_id": "Int64"})

    # A large host is dealt out over many tasks, each with its own copy of the host's few paths.
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64("page_id"), F.lit(SLICES)).cast("int"))
    low = low_importance(rows).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    return sliced.join(low, ["host", "slice"], "left").select("page_id", "url", "html", "removed").mapInPandas(
        run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    found = extract(read_table(spark, folder, "pages", ["page_id", "url", "html"]))
    return found.withColumn("n_chars", F.length("text").cast("long"))
