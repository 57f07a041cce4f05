"""Main text of web pages, by what the pages of a site have in common.

The pages of a host are merged into a site style tree: elements with the same
tags and classes from the root down are one node. A node matters as far as its
presentation (the kinds of its children) and its content differ from page to
page, measured by their entropy; branches that look and read the same everywhere
are furniture. Menus and footers by tag are left out as well, and so are elements
whose class says that they are adverts, comments and the like, however long. Only
one that holds the page's heading or article with most of its text is the page itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.llm.tables import read_table, stored
from covisit.llm.text_arrays import text_chunks

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[!?/a-z][^>]*>?|(?P<text>[^<]++|<)", re.S | re.I)
CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split())
# An element that is open is closed by the start of these.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"},
             "p": BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "body", "html"}}
MAIN_TAGS = frozenset(("article", "main"))
FURNITURE_TAGS = frozenset("head nav footer button dialog menu".split())
# Tags, and whole names in classes, ids and roles, of elements that are seldom part
# of an article.
FURNITURE_NAMES = frozenset("""aside form ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs
    comment comments commentlist consent cookie cookies disqus footer header masthead menu modal nav navbar
    navigation newsletter notice notices pagination popup promo promoted promotion reactions related replies
    respond share sharing sidebar signup skyscraper social sponsor sponsored subscribe toolbar widget
    widgets""".split())
# Of these, names that parts of an article have too.
ARTICLE_NAMES = frozenset("banner header menu notice notices widget widgets".split())
# Names that say so also within an article, and as the first or last word of a name.
SURE_NAMES = frozenset("""ad ads advert advertisement comment comments commentlist cookie newsletter promo sidebar
    sponsored""".split())
# Names that begin with these tell what an element has or is like, not what it is.
STATES = frozenset("has is no not with without".split())
# Text in an article counts so many times when parts of a page are weighed.
ARTICLE_WEIGHT = 4
NUMBERS = re.compile(r"[0-9]{3,}")


@lru_cache(10_000)
def named_furniture(tag: str, names: str, in_article: bool) -> bool:
    """Whether tag and names (classes, ids and roles) say that an element is furniture."""
    whole, words = {tag, *names.split()}, set()
    for name in names.split():
        parts = re.split("[-_]+", name)
        if parts[0] not in STATES:
            words |= {parts[0], parts[-1]}
    if tag in ("html", "body"):
        return False
    if tag in MAIN_TAGS:  # of an article, or of a single comment
        return not SURE_NAMES.isdisjoint(whole) or "comment" in words
    if re.fullmatch("h[1-6]", tag):  # named after what they say
        words.clear()
    if tag not in BLOCKS:
        return not SURE_NAMES.isdisjoint(whole | words)
    if in_article:
        return not (FURNITURE_NAMES - ARTICLE_NAMES).isdisjoint(whole) or not SURE_NAMES.isdisjoint(words)
    return not FURNITURE_NAMES.isdisjoint(whole | words)


class Element:
    __slots__ = ("tag", "path", "out", "doubtful", "main", "core", "skipped", "children", "content", "size")

    def __init__(self, tag: str, path: int, out: bool, doubtful: bool, main: bool, core: bool, skipped: bool):
        self.tag, self.path, self.out, self.doubtful, self.main = tag, path, out, doubtful, main
        self.core, self.skipped = core, skipped  # holds a heading or article; text is left out at once
        self.children = self.content = self.size = 0


def read_page(html: str) -> tuple[list[tuple], list[tuple]]:
    """The nodes and text blocks of a page.

    Nodes are (path, presentation, content, share): checksums of the labels from
    the root down, of the children's labels and of the text within, and the percent
    of the page's text that they hold, 100 in an article. Blocks are (text, paths
    from the root down, in furniture)."""
    stack = [Element("", 0, False, False, False, False, False)]
    nodes: list[Element] = []
    blocks: list[tuple] = []
    parts: list[str] = []

    def end_block() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            parts.clear()
            if text:
                top = stack[-1]
                top.content = crc32(text.encode("utf-8", "replace"), top.content)
                top.size += len(text) * (ARTICLE_WEIGHT if top.main else 1)
                blocks.append((text, stack.copy()))

    def close() -> None:
        element = stack.pop()
        nodes.append(element)
        stack[-1].size += element.size
        stack[-1].core |= element.core
        if element.content:
            stack[-1].content = crc32(element.content.to_bytes(4, "little"), stack[-1].content)

    for token in TOKEN.finditer(html):
        if token["text"]:
            if not stack[-1].skipped:
                parts.append(token["text"])
            continue
        tag = (token["tag"] or "").lower()
        if tag == "br":
            parts.append("\n")
        if not tag or tag not in BLOCKS and (tag in VOID or not CLASS.search(token["attributes"])
                                             and tag not in FURNITURE_TAGS and not token["end"]):
            if tag and tag not in VOID and stack[-1].tag:
                stack[-1].children = crc32(tag.encode(), stack[-1].children)
            continue
        if token["end"]:
            if any(e.tag == tag for e in stack):
                if tag in BLOCKS:
                    end_block()
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        if tag in BLOCKS:
            end_block()
            open_tags = [e.tag for e in stack]
            for below in range(len(stack) - 1, 0, -1):
                if tag in CLOSED_BY.get(open_tags[below], ()):
                    while len(stack) > below:
                        close()
                    break
                if open_tags[below] in BLOCKS:
                    break
            if tag in VOID:
                continue
        names = " ".join(sorted(x for found in CLASS.findall(token["attributes"]) for x in found if x)).lower()
        top = stack[-1]
        # Elements that differ only in a long number, as of a post, are one node.
        label = NUMBERS.sub("0", f"{tag} {names}").encode("utf-8", "replace")
        top.children = crc32(label, top.children)
        named = named_furniture(tag, names, top.main)
        article = tag in MAIN_TAGS and not named
        # An advert within a line; in program code, comments are part of the text.
        skipped = top.skipped or named and tag not in BLOCKS and not any(e.tag in ("pre", "code") for e in stack)
        stack.append(Element(tag, crc32(label, top.path), tag in FURNITURE_TAGS, named and tag in BLOCKS,
                             top.main or article, article or tag == "h1", skipped))
    end_block()
    while len(stack) > 1:
        close()
    total = stack[0].size
    for element in nodes:
        element.out |= element.doubtful and not (element.core and 2 * element.size > total)
    return ([(e.path, e.children, e.content, 100 if e.main else 100 * e.size // max(1, total)) for e in nodes],
            [(text, [e.path for e in within], any(e.out for e in within)) for text, within in blocks])


def main_text(html: str, furniture: frozenset[int]) -> str:
    """Blocks of the page that are neither furniture by name nor in a branch of
    the site's style tree that is; if that leaves none, names alone count."""
    _, blocks = read_page(html)
    named = [b for b in blocks if not b[2]]
    kept = [b for b in named if furniture.isdisjoint(b[1])] if furniture else named
    return "\n\n".join(b[0] for b in kept or named)


def _host(url_col: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url_col, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def style_tree(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, path, pages, importance) of each node of the sites' style trees.

    Importance is the mean of two entropies, of presentation and of content,
    each from 0 (the same on all pages) to 1 (different on each). What few pages
    show may be alike by chance, as two copies of an article are: the rest up to 1
    is added in part, by the node's share of the text over the number of pages.
    Pages with equal HTML count once."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "html"):
            rows = [(host, page, *node)
                    for host, page, html in zip(*(chunk.column(c).to_pylist() for c in ("host", "page", "html")))
                    for node in set(read_page(html)[0])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["host", "page", "path", "presentation", "content", "share"])

    seen = pages.select(F.xxhash64(_host(url_col)).alias("host"), F.xxhash64(html_col).alias("page"),
                        F.col(html_col).alias("html"))
    nodes = seen.mapInArrow(read, "host long, page long, path long, presentation long, content long, "
                                  "share long").distinct()
    # Look and content of a node on one page; sums by feature, then by node.
    features = nodes.select("host", "path", "share", F.explode(F.array(
        F.struct(F.lit(0).alias("kind"), F.col("presentation").alias("value")),
        F.struct(F.lit(1).alias("kind"), F.col("content").alias("value")))).alias("f"))
    counts = features.groupBy("host", "path", "f").agg(F.count("*").alias("n"), F.sum("share").alias("shares"))
    alike = F.sum(F.col("n") * F.log("n")) / (F.sum("n") * F.log(F.greatest(F.sum("n"), F.lit(2))))
    return (counts.groupBy("host", "path", F.col("f.kind").alias("kind"))
            .agg(F.sum("n").alias("pages"), (1 - alike).alias("entropy"),
                 (F.sum("shares") / (100 * F.sum("n"))).alias("share"))
            .groupBy("host", "path").agg(F.max("pages").alias("pages"), F.avg("entropy").alias("entropy"),
                                         F.max("share").alias("share"))
            .select("host", "path", "pages", (F.col("entropy") + (1 - F.col("entropy")) * F.col("share") / F.col("pages"))
                    .alias("importance")))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                      least_importance: float = 0.2) -> DataFrame:
    """All rows and columns, with ``main_text`` added in place of any such column.

    A branch goes if its importance is below ``least_importance``; a host with a
    single page has none. Null HTML and pages of menus and footers alone have an
    empty text; pages without a host count as one site."""
    furniture = stored(style_tree(pages, url_col, html_col)
                       .where((F.col("importance") < least_importance) & (F.col("pages") > 1))
                       .groupBy(F.col("host").alias("of host")).agg(F.collect_set("path").alias("furniture paths")),
                       "site-furniture")
    pages = pages.drop("main_text")
    schema = pages.select("*", F.lit("").alias("main_text")).schema
    joined = (pages.withColumn("html to read", F.col(html_col))
              .join(furniture, F.xxhash64(_host(url_col)) == F.col("of host"), "left").drop("of host"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "html to read"):
            texts = [main_text(html, frozenset(paths or ())) for html, paths in zip(
                chunk.column("html to read").to_pylist(), chunk.column("furniture paths").to_pylist())]
            kept = chunk.drop_columns(["html to read", "furniture paths"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(texts, pa.string())],
                                             [*kept.schema.names, "main_text"])

    return joined.mapInArrow(read, schema)


def page_texts(spark, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    pages = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))
