"""Main text of web pages: the article's blocks, with what a host repeats taken out by a suffix array.

All text of a host's pages goes into streams of tokens, whose suffix arrays
count how many pages share each string; digests add up the counts of a large
host's streams. Blocks that consist of widely shared strings are boilerplate,
the others stay whole. Markup then checks this: what a page marks as its
article (``<article>``, ``<main>`` or the like) stays even if repeated, and
menus, adverts, forms and comments go even if unique. So repetition decides
where a name leaves doubt, such as ``notice-period``, and on pages that mark
no article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.batches import free_name, saved, with_python_columns

#: Strings of so many tokens, and shorter blocks, are boilerplate if so many pages of a host share them, and such a part of its pages.
REPEATED_TOKENS = 10
REPEATED_PAGES = 3
REPEATED_SHARE = 0.05
#: Pages and characters of HTML that share a suffix array; a larger host has several.
HOST_PAGES = 2000
HOST_CHARACTERS = 16 << 20

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|select|iframe|svg|object)\b.*?(?:</\1\s*>|$)"
                    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^<>]*>", re.S | re.I)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements that hold no article text, and values of class, id or role that mark others like them; a longer name with such a word may do so.
_ASIDE = {"nav", "footer", "aside", "form", "menu", "button", "dialog", "head", "title"}
_ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "contentinfo", "cookie", "cookies", "discussion", "disqus", "footer", "gdpr", "masthead", "menu", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "popup", "promo", "related", "replies", "reply", "respond", "search", "share",
    "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
_ARTICLE_NAMES = {"article", "main", "post", "entry", "story"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
           "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
ARTICLE, OTHER, ASIDE, DOUBTFUL = range(4)


def page_blocks(page: str | None) -> list[tuple[int, str]]:
    """Kind and text of each block of a page, in order, with references decoded and white space joined."""
    page = page or ""
    blocks: list[tuple[int, str]] = []
    text: list[str] = []
    open_tags: list[tuple[str, int]] = []
    n_open: Counter[str] = Counter()
    kind, at = OTHER, 0

    def close() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            blocks.append((kind, joined))
        text.clear()

    for token in _TOKEN.finditer(page):
        text.append(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        inline = name in _INLINE
        if name == "br":
            text.append(" ")
        if not inline:
            close()
        if token[2]:
            outer, last = kind, None
            while n_open[name] and last != name:
                last, outer = open_tags.pop()
                n_open[last] -= 1
            if outer != kind:
                close()
            kind = outer
            continue
        if name in _VOID or inline and "=" not in token[4] or token[4].endswith("/"):
            continue
        if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and open_tags and open_tags[-1][0] == name:
            kind = open_tags.pop()[1]  # these end where the next one begins
            n_open[name] -= 1
        names = {w for found in _NAMES.findall(token[4]) for w in "".join(found).lower().split()} if "=" in token[4] else set()
        inner = kind
        if (name in _ASIDE or names & _ASIDE_NAMES and name not in ("html", "body", "main")
                or name == "header" and kind in (OTHER, ASIDE)):
            inner = ASIDE
        elif kind == OTHER and (name in ("article", "main") or names & _ARTICLE_NAMES and name in ("div", "section")):
            inner = ARTICLE
        elif kind == ARTICLE and any(not _ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", w)) for w in names):
            inner = DOUBTFUL
        if inner != kind:
            close()
        open_tags.append((name, kind))
        n_open[name] += 1
        kind = inner
    text.append(page[at:])
    close()
    return blocks


def strings_of(tokens: list[str]) -> list[str]:
    """All runs of ``REPEATED_TOKENS`` tokens of a block, or a shorter block itself."""
    size = min(REPEATED_TOKENS, len(tokens))
    return [" ".join(tokens[i:i + size]) for i in range(len(tokens) - size + 1)]


def _digest(string: str) -> int:
    return int.from_bytes(blake2b(string.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def count_pages(stream: np.ndarray, starts: np.ndarray, page: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """One start of each distinct string of ``length`` tokens that begins at ``starts``, and how many pages hold it.

    ``page`` is the page of each start. The suffix array is built by doubling
    the sorted prefix until it covers ``length`` tokens; equal ranks are equal
    strings.
    """
    rank, known = np.unique(stream, return_inverse=True)[1].astype(np.int64) + 1, 1
    while known < length:
        step = min(known, length - known)
        follow = np.append(rank[step:], np.zeros(step, np.int64))[:len(rank)]
        rank = np.unique(rank * (len(stream) + 2) + follow, return_inverse=True)[1].astype(np.int64) + 1
        known += step
    order = np.lexsort((page, rank[starts]))
    suffixes, owners = starts[order], page[order]
    new = np.ones(len(suffixes), bool)
    new[1:] = rank[suffixes[1:]] != rank[suffixes[:-1]]
    fresh = new.copy()
    fresh[1:] |= owners[1:] != owners[:-1]
    return suffixes[new], np.bincount(np.cumsum(new) - 1, fresh).astype(np.int64)


def _all_blocks(pages):
    return ([[{"block": i, "kind": kind, "text": text} for i, (kind, text) in enumerate(page_blocks(p))] for p in pages],)


def _wanted(kinds: set[int]) -> tuple[int, ...]:
    """Kinds of blocks that may be main text of a page with such ``kinds``."""
    return (ARTICLE, DOUBTFUL) if kinds & {ARTICLE, DOUBTFUL} else (OTHER,)


def _count_strings(table: pa.Table) -> pa.Table:
    """Digests of the strings that pages in a part of a host share, with their number of pages.

    A row without a string has the number of all pages. Further rows have the
    blocks that markup leaves open. Pages are dealt to parts by hash, so a
    string on enough pages of the host is on a quarter of that share in each
    part of usual size, and rarer ones are left out.
    """
    words, starts, page, unsettled = [], [], [], []
    for number, blocks in enumerate(table.column("blocks").to_pylist()):
        wanted = _wanted({block["kind"] for block in blocks})
        unsettled.append([block for block in blocks if block["kind"] in wanted and block["kind"] != ARTICLE])
        for block in blocks:
            tokens = block["text"].split(" ")
            n = max(len(tokens) - REPEATED_TOKENS + 1, 1)
            starts += range(len(words), len(words) + n)
            page += [number] * n
            words += tokens
            words += [""] * (REPEATED_TOKENS - 1)  # no string runs into the next block
    known: dict[str, int] = {}
    stream = np.array([known.setdefault(w, len(known)) for w in words])
    first, pages = count_pages(stream, np.array(starts), np.array(page), REPEATED_TOKENS)
    whole = table.column("parts")[0].as_py() == 1
    shared = pages >= (max(REPEATED_PAGES, REPEATED_SHARE * table.num_rows) if whole else REPEATED_SHARE * table.num_rows / 4)
    digests = [_digest(" ".join(words[i:i + REPEATED_TOKENS]).rstrip(" ")) for i in first[shared].tolist()]
    left = [i for i, blocks in enumerate(unsettled) if blocks]
    n, none = len(digests) + 1, [None] * len(left)
    return pa.table({
        "host": pa.array([table.column("host")[0].as_py()] * (n + len(left)), pa.string()),
        "part": pa.array([table.column("part")[0].as_py()] * (n + len(left)), pa.int32()),
        "string": pa.array([None, *digests, *none], pa.int64()),
        "pages": pa.array([table.num_rows, *pages[shared].tolist(), *none], pa.int64()),
        "page": pa.array([None] * n + [table.column("page")[i].as_py() for i in left], pa.int64()),
        "blocks": pa.array([None] * n + [unsettled[i] for i in left], table.schema.field("blocks").type)})


def _repeated_blocks(table: pa.Table, strings: pa.Table) -> pa.Table:
    """For each page, the blocks in which every token lies in one of the host's repeated ``strings``."""
    repeated = set(strings.column("string").to_pylist())
    found = []
    for blocks in table.column("blocks").to_pylist() if repeated else [[]] * table.num_rows:
        gone = []
        for block in blocks:
            tokens, covered = block["text"].split(" "), 0
            for i, string in enumerate(strings_of(tokens)):
                if i > covered:
                    break
                if _digest(string) in repeated:
                    covered = i + REPEATED_TOKENS
            if covered >= len(tokens):
                gone.append(block["block"])
        found.append(gone)
    return pa.table({"page": table.column("page"), "repeated": pa.array(found, pa.list_(pa.int32()))})


def _main_text(pages, repeated):
    texts = []
    for page, gone in zip(pages, repeated, strict=True):
        blocks = page_blocks(page)
        wanted = _wanted({kind for kind, _ in blocks})
        gone = set(gone or [])
        texts.append("\n\n".join(text for i, (kind, text) in enumerate(blocks) if kind in wanted and i not in gone))
    return (texts,)


def main_text(pages: DataFrame, *, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Replace the HTML of each page by ``text``, its main text: its blocks with an empty line between them, or nothing.

    Missing pages are empty; pages without a host share one. Repeated rows
    count as one page when repetition is measured. A column named ``text`` is
    replaced.
    """
    spark = pages.sparkSession
    key, repeated = free_name(pages, "_page"), free_name(pages, "_repeated")
    pages = pages.withColumn(key, F.xxhash64(url_column, html_column))
    host = F.coalesce(F.lower(F.regexp_extract(url_column, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    # Parts are dealt out once; copies of a page share its part.
    hosts = pages.groupBy(host.alias("host")).agg(F.ceil(F.greatest(
        F.count("*") / HOST_PAGES, F.sum(F.coalesce(F.length(html_column), F.lit(0))) / HOST_CHARACTERS)).cast("int").alias("parts"))
    dealt = pages.select(host.alias("host"), F.col(key).alias("page"), F.col(html_column).alias("html")).join(
        F.broadcast(hosts.where("parts > 1")), "host", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn(
        "part", F.pmod(F.col("page"), F.col("parts")).cast("int"))
    streams = with_python_columns(dealt, ["html"], "blocks array<struct<block: int, kind: int, text: string>>", _all_blocks, drop=("html",))
    streams = streams.where(F.size("blocks") > 0).repartition("host", "part").dropDuplicates(["host", "part", "page"])
    counted = saved(spark, streams.groupBy("host", "part").applyInArrow(
        _count_strings, "host string, part int, string long, pages long, page long, "
                        "blocks array<struct<block: int, kind: int, text: string>>"), "host-strings")
    sizes = counted.where("string IS NULL AND page IS NULL").groupBy("host").agg(F.sum("pages").alias("n"))
    unsettled = counted.where("page IS NOT NULL").select("host", "part", "page", "blocks")
    asking = unsettled.groupBy("host", "part").count().select(*[F.col(c).alias(c) for c in ("host", "part")])
    common = (counted.where("string IS NOT NULL").groupBy("host", "string").agg(F.sum("pages").alias("pages")).join(sizes, "host")
              .where((F.col("pages") >= REPEATED_PAGES) & (F.col("pages") >= REPEATED_SHARE * F.col("n")))
              .join(asking, "host").select(F.col("host").alias("host"), "part", "string"))
    found = (unsettled.groupBy("host", "part").cogroup(common.groupBy("host", "part"))
             .applyInArrow(_repeated_blocks, "page long, repeated array<int>"))
    found = saved(spark, found, "repeated-blocks").groupBy(F.col("page").alias(key)).agg(F.first("repeated").alias(repeated))
    return with_python_columns(pages.join(found, key, "left"), [html_column, repeated], "text string", _main_text,
                               drop=(html_column, repeated, key))
