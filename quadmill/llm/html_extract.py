"""Main text of web pages, found by deducing the template that pages of a host share.

A page is read as elements with their paths.  Per host, each path gets an
occurrence vector: how often it stands on each page.  Paths with equal vectors
form a class; a class that occurs exactly once wherever it occurs is part of the
template, and such classes nest by their paths.  What varies lies in the slots
between them.  Each slot is judged once per host, from all its pages: menus,
adverts and other furniture by their markup, fixed notices by their constant
text.  The slots that remain are the article; where a page has text inside an
article or main element, only that.

Vectors are compared by an order-free hash sum, so a host with a large share of
all pages is aggregated map-side and never gathered in one place.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmill.llm.text import read_table
from quadmill.llm.url_filter import url_parts

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
RAW = frozenset("script style title textarea noscript template iframe svg select".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Start tags that close an open element of their group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
FURNITURE_TAGS = frozenset("nav header footer aside form menu dialog button".split())
# Words of class, id and role attributes that mark page furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form header login masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo promoted recommended related replies reply respond share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE = frozenset({"article", "main"})
# Bits of the hash of a page's other texts: its square fits a long.
REST_BITS = 30
NEVER_FURNITURE = ARTICLE | {"html", "body"}


def is_furniture(tag: str, attributes: str, in_article: bool = False) -> bool:
    """Whether markup marks page furniture; inside an article only by whole names, so ``related-work`` is content there."""
    between = r"\s+" if in_article else r"[\W_]+"
    words = {w for m in NAMES.finditer(attributes) for w in re.split(between, "".join(filter(None, m.groups())).lower())}
    return tag in FURNITURE_TAGS or bool(words & FURNITURE_WORDS)


def text_blocks(page: str | None) -> Iterator[tuple[str, str, int]]:
    """Blocks in page order as (path, text, characters in links).

    Furniture is marked with ``!`` in the path.  What encloses the page's main
    element, or without one its first article, is a wrapper and never furniture.
    """
    # Open elements as [tag, mark]; the marks are final at the end of the page only.
    stack: list[list[str]] = []
    blocks: list[tuple[list[list[str]], str, int]] = []
    wrappers: dict[str, list[list[str]]] = {}
    parts: list[str] = []
    links = in_link = at = 0
    page = page or ""

    def leave_head() -> None:
        """Text and elements other than metadata end the head, with or without its end tag."""
        if stack and stack[-1][0] == "head":
            stack.pop()

    def flush() -> None:
        nonlocal links
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                leave_head()
                blocks.append((stack[:], text, links))
            parts.clear()
        links = 0

    while tag := TAG.search(page, at):
        if tag.start() > at:
            parts.append(page[at : tag.start()])
            links += in_link * (tag.start() - at)
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = int(not tag[1])
        if name == "br":
            parts.append(" ")
        elif name in RAW:
            if not tag[1] and not tag[3].endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif name not in INLINE:
            flush()
            if name in VOID:
                continue
            if tag[1]:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == name:
                        del stack[i:]
                        break
            else:
                leave_head()
                if stack and stack[-1] == ["p", ""]:
                    stack.pop()
                if stack and stack[-1][0] in CLOSES.get(name, ()):
                    stack.pop()
                marked = is_furniture(name, tag[3], any(t in ARTICLE for t, _ in stack))
                # Comments and teasers can be articles too, but stand in furniture or are named so.
                if name == "main" or name == "article" and not marked and not any(t in FURNITURE_TAGS - {"form"} for t, _ in stack):
                    wrappers.setdefault(name, stack[:])
                stack.append([name, "!" if marked and name not in NEVER_FURNITURE else ""])
                in_link = 0
    parts.append(page[at:])
    flush()
    for element in wrappers.get("main", wrappers.get("article", ())):
        element[1] = ""
    for path, text, links_in in blocks:
        yield ">".join(tag + mark for tag, mark in path), text, links_in


def text_hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little")


def three_values(c: str) -> Column:
    """Whether a column of whole numbers under 2^REST_BITS has three distinct values or more in a group.

    The sum of (c - min) * (max - c) is positive just when some value lies between
    the ends, and it follows from sums that are built map-side.
    """
    exact = lambda x: x.cast("decimal(18,0)")
    low, high, n = exact(F.min(c)), exact(F.max(c)), exact(F.count(c))
    squares = F.sum((F.col(c) * F.col(c)).cast("decimal(19,0)"))
    return (low + high) * exact(F.sum(c)) - squares - n * (low * high) > 0


def page_paths(pages: DataFrame, page: str) -> DataFrame:
    """One row per page and path with text: count, characters, characters in links, hashes of the text and of the page's other texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, number, source in zip(*(c.to_pylist() for c in batch.columns)):
                paths: dict[str, list] = {}
                for path, text, links in text_blocks(source):
                    entry = paths.setdefault(path, [0, 0, 0, 0])
                    entry[0] += 1
                    entry[1] += len(text)
                    entry[2] += links
                    entry[3] = (entry[3] * 31 + text_hash(text)) % (2**61 - 1)
                total = sum(entry[3] for path, entry in paths.items() if "!" not in path)
                rows += [(host, number, path, *entry, (total - entry[3]) % 2**REST_BITS) for path, entry in paths.items()]
            names = ("host", "page", "path", "n", "chars", "links", "said", "rest")
            types = (pa.string(), pa.int64(), pa.string(), *[pa.int64()] * 5)
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.record_batch([pa.array(c, type=t) for c, t in zip(columns, types)], names=list(names))

    schema = "host string, page long, path string, n long, chars long, links long, said long, rest long"
    return pages.select("host", F.xxhash64("row").alias("page"), F.col("row")[page].alias("html")).mapInArrow(run, schema)


def article_paths(paths: DataFrame, max_links: float = 0.5) -> DataFrame:
    """Per host, the paths whose text belongs to the article: those inside article elements, and those of plain prose."""
    per_path = paths.groupBy("host", "path").agg(
        F.sum(F.xxhash64("page", "n") % 2**40).alias("vector"),
        F.max("n").alias("most"),
        F.sum("chars").alias("chars"),
        F.sum("links").alias("links"),
        # A notice stands beside different texts; copies of one page do not make their text a notice.
        ((F.min("said") == F.max("said")) & three_values("rest")).alias("constant"),
    )
    # Classes of paths with one vector; those that stand once per page frame the slots.
    classes = per_path.groupBy("host", "vector").agg(
        F.collect_list(F.struct("path", "chars", "links", "constant")).alias("members"), F.max("most").alias("most")
    )
    template = classes.groupBy("host").agg(F.flatten(F.collect_list(F.transform("members", with_frame(F.col("most"))))).alias("slots"))
    labels = lambda s: F.split(s["path"], ">")
    furniture = lambda s: s["path"].contains("!")
    fixed = lambda s: s["framed"] & s["constant"]
    # Headings that every article of a site repeats are text; only outside of articles is constant text a notice.
    text = F.filter("slots", lambda s: ~furniture(s))
    inside = F.filter("text", lambda s: F.arrays_overlap(labels(s), F.array(*map(F.lit, sorted(ARTICLE)))))
    prose = F.filter("text", lambda s: ~fixed(s) & (s["links"] <= max_links * s["chars"]))
    paths_of = lambda slots: F.transform(slots, lambda s: s["path"])
    slots = template.withColumn("text", text)
    return slots.select(F.col("host").alias("of"), F.struct(paths_of(inside).alias("inside"), paths_of(prose).alias("prose")).alias("slots"))


def with_frame(most: Column):
    return lambda m: F.struct(
        m["path"].alias("path"), m["chars"].alias("chars"), m["links"].alias("links"),
        m["constant"].alias("constant"), (most == 1).alias("framed"),
    )


def extract_articles(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with the page source replaced by a column ``article``: its main text.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by one space.  Null and empty pages
    give an empty text.  Pages without a host are taken as pages of one site.
    Repeated pages each keep their text; other columns pass through.
    """
    kept = [c for c in pages.columns if c not in (page, "article")]
    rows = pages.select(url_parts(F.col(url))[0].alias("host"), F.struct(*kept, page).alias("row"))
    sites = article_paths(page_paths(rows, page))
    joined = rows.join(sites, F.col("host") == F.col("of"), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for source, slots in zip(batch.column(0), batch.column(1)):
                blocks, slots = list(text_blocks(source.as_py())), slots.as_py() or {"inside": (), "prose": ()}
                chosen = set(slots["inside"])
                if not any(path in chosen for path, *_ in blocks):
                    chosen = set(slots["prose"])
                found.append(" ".join(text for path, text, _ in blocks if path in chosen))
            yield pa.RecordBatch.from_arrays([pa.array(found, type=pa.string()), *batch.columns[2:]], names=out.names)

    out = pages.select(F.lit("").alias("article"), *kept).schema
    asked = joined.select(F.col("row")[page].alias("html"), "slots", *[F.col("row")[c].alias(c) for c in kept])
    return asked.mapInArrow(run, out)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = extract_articles(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("article").alias("text"), F.length("article").cast("long").alias("n_chars"))
