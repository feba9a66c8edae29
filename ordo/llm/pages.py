"""The main text of web pages, without what the pages of a site share."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ordo.operators.joins import split_join
from ordo.session import checkpoint_root

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>|<(script|style|noscript|template|svg|textarea|iframe|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.I | re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
SPACE = re.compile(r"\s+")
#: A line that so many different pages of a host have may be the site's, not the page's.
SITE_PAGES = 3

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements, and words of a class, id or role, that hold no main text.
CHROME = frozenset("nav aside footer form menu select button dialog".split())
CHROME_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar aside footer ad ads advert adverts advertisement advertising sponsor sponsored promo "
    "banner cookie cookies consent notice notices alert popup modal newsletter subscribe share sharing social related recommended "
    "comment comments disqus replies login signup search contentinfo complementary".split()
)
#: Parts of a class or id that say what a page has, as in has-sidebar, not what the element is.
LAYOUT_WORDS = frozenset("has with without no".split())


def _names_chrome(names: str) -> bool:
    """Whether one of the names in a class, id or role marks its element as no main text."""
    parts = (set(re.split(r"[^a-z]+", name)) for name in names.lower().strip("\"'").split())
    return any(p & CHROME_WORDS and not p & LAYOUT_WORDS for p in parts)


def page_lines(html: str | None) -> list[tuple[str, bool, bool]]:
    """The text blocks of a page in order: text, whether it stands inside an article, whether its markup names it as no main text.

    References are decoded and white space inside a block is one space. Open
    elements end with the element around them, so missing end tags do no harm.
    The class of a wrapper does not count against an article or main element in it.
    """
    lines: list[tuple[str, bool, bool]] = []
    stack: list[tuple[str, bool, bool, bool]] = []
    held: list[str] = []
    article = chrome = named = False  # named: no main text by its class, id or role only

    def flush() -> None:
        if held:
            text = SPACE.sub(" ", unescape("".join(held))).strip()
            held.clear()
            if text:
                lines.append((text, article, chrome or named))

    at = 0
    html = html or ""
    for m in TOKEN.finditer(html):
        held.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            flush()
        elif tag == "br":
            held.append(" ")
        if m[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    if tag not in BLOCKS and any(x[0] in BLOCKS for x in stack[i:]):
                        break  # an inline end tag does not end blocks
                    _, article, chrome, named = stack[i]
                    del stack[i:]
                    break
        elif tag not in VOID and not m[4].endswith("/"):
            stack.append((tag, article, chrome, named))
            outermost = tag in ("article", "main") and all(x[0] != "article" for x in stack[:-1])
            names = [v for _, v in ATTRIBUTE.findall(m[4])] if m[4] else []
            chrome = chrome or tag in CHROME or tag == "header" and not article
            named = named and not outermost or tag not in ("html", "body", "head") and any(map(_names_chrome, names))
            article = article or tag in ("article", "main") or any("main" in re.split(r"[^a-z]+", v.lower()) for v in names)
    held.append(html[at:])
    flush()
    return lines


def shared_lines(page: list, neighbour: list) -> list[bool]:
    """Which lines of ``page`` lie on a longest common subsequence with ``neighbour``.

    Works on whole rows of the usual table at once: bit j of a row's integer
    is 0 where the subsequence grows with the neighbour's line j.
    """
    at: dict = {}
    known = set(page)
    other = [x for x in neighbour if x in known]
    for j, x in enumerate(other):
        at[x] = at.get(x, 0) | 1 << j
    lines = [i for i, x in enumerate(page) if x in at]  # others lie on no common subsequence
    full = (1 << len(other)) - 1
    rows = [full]
    for i in lines:
        v = rows[-1]
        u = v & at[page[i]]
        rows.append(((v + u) | (v - u)) & full)
    shared = [False] * len(page)
    n, j = len(lines), len(other)
    while n and j:
        if rows[n] >> (j - 1) & 1:
            j -= 1
        elif rows[n - 1] >> (j - 1) & 1:
            n, j = n - 1, j - 1
            shared[lines[n]] = True
        else:
            n -= 1
    return shared


def _signature(line: str) -> int:
    return xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass")) - (1 << 63)


def _place(url: Column) -> Column:
    """Host and path of a URL."""
    return F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")


def nearest_urls(pages: DataFrame) -> DataFrame:
    """``page, nearest``: for each URL the one beside it in URL order on its host that shares the longer start.

    URLs without scheme, query and fragment are sorted over the whole table,
    so a host with a third of all pages spans many tasks. Only the first and
    last URL of each piece are looked at together.
    """
    pieces = pages.select(F.struct(_place(F.col("url")).alias("u"), "page_id").alias("page")).distinct().repartitionByRange("page").withColumn("piece", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("piece").orderBy("page")
    beside = pieces.select("*", F.lag("page").over(inside).alias("before"), F.lead("page").over(inside).alias("after"))
    ends = Window.orderBy("piece")
    edges = pieces.groupBy("piece").agg(F.min("page").alias("first"), F.max("page").alias("last")).select("piece", F.lag("last").over(ends).alias("left"), F.lead("first").over(ends).alias("right"))
    host = lambda p: F.substring_index(p["u"], "/", 1)
    near = beside.join(edges, "piece").select("page", F.coalesce("before", "left").alias("before"), F.coalesce("after", "right").alias("after"))
    near = near.select("page", *(F.when(host(F.col(c)) == host(F.col("page")), F.col(c)).alias(c) for c in ("before", "after")))
    both = lambda c: F.expr(f"coalesce(size(filter(zip_with(split(page.u, '/'), split({c}.u, '/'), (a, b) -> a = b), x -> x)), -1)")
    return near.select(F.col("page.page_id").alias("page_id"), F.when(both("after") > both("before"), F.col("after")).otherwise(F.coalesce("before", "after"))["page_id"].alias("nearest"))


def _site_lines(lines: DataFrame) -> DataFrame:
    """``page_id, common``: the lines of each page that at least three different pages of its host have.

    ``lines`` has ``page_id, host, theirs``. Copies of a page count once, so what they repeat is not taken for the site's.
    """
    told = lines.groupBy("host", F.xxhash64("theirs").alias("copy")).agg(F.first("theirs").alias("theirs"))
    often = told.select("host", F.explode(F.array_distinct("theirs")).alias("line")).groupBy("host", "line").count().where(F.col("count") >= SITE_PAGES).drop("count")
    each = lines.select("page_id", "host", F.explode(F.array_distinct("theirs")).alias("line"))
    return split_join(each, often, ["host", "line"]).groupBy("page_id").agg(F.collect_list("line").alias("common"))


@F.pandas_udf(BinaryType())
def packed(html: pd.Series) -> pd.Series:
    """Pages as they are shuffled: each compressed by itself, which leaves a quarter less than Spark's LZ4 does."""
    compress = zstandard.ZstdCompressor(level=3).compress
    return html.map(lambda h: compress(h.encode()), na_action="ignore")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_shared``: the main text of every page, its blocks joined by line ends.

    Each page is compared with the page of the nearest URL on its host. Lines
    on a longest common subsequence of both are what the site repeats, and
    go if a third page has them too; two pages may just tell the same story.
    The markup then settles what a comparison of texts cannot. Lines inside an article or main element are kept though other pages have them
    too, as copied articles do; lines that markup names as menu, footer,
    advert, form, notice or comments go though their text differs from page
    to page. ``n_shared`` counts the lines found on both pages.

    Null, empty or textless pages give an empty text. A page alone on its
    host has nothing to be compared with. Copies of a page count as one. Rows
    repeated under one page_id are compared with the same neighbour and each
    return a row. Only ``page_id``, ``url`` and ``html`` are read.
    """
    checkpoint_root(pages.sparkSession)
    key = pages.schema["page_id"].dataType.simpleString()

    def signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"page_id": b["page_id"], "host": b["host"], "theirs": [[_signature(x) for x, _, _ in page_lines(h)] for h in b["html"]]})

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts, counts = [], []
            for html, theirs, common in zip(b["html"], b["theirs"], b["common"]):
                lines = page_lines(None if html is None else zstandard.decompress(html).decode())
                signed = [_signature(x) for x, _, _ in lines]
                shared = shared_lines(signed, [] if theirs is None else theirs.tolist())
                site = set() if common is None else set(common.tolist())
                texts.append("\n".join(x for (x, article, chrome), s, sign in zip(lines, shared, signed) if not chrome and (article or not (s and sign in site))))
                counts.append(sum(shared))
            yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "text": texts, "n_shared": counts})

    host = F.substring_index(_place(F.col("url")), "/", 1).alias("host")
    lines = pages.select("page_id", host, "html").mapInPandas(signatures, f"page_id {key}, host string, theirs array<bigint>").dropDuplicates(["page_id"]).checkpoint()
    theirs = nearest_urls(pages).join(lines.select(F.col("page_id").alias("nearest"), "theirs"), "nearest").select("page_id", "theirs").dropDuplicates(["page_id"])
    compared = theirs.join(_site_lines(lines), "page_id")  # a page with neither loses no line
    return pages.select("page_id", "url", packed("html").alias("html")).join(compared, "page_id", "left").mapInPandas(extract, f"page_id {key}, url string, text string, n_shared int")
