"""Main text of web pages by the templates of their hosts.

Pages of a host come from one template.  Every container element, told apart
by its path from the root and its place among equal siblings, is a token with
an occurrence vector: how often each page of the host has it.  Tokens with
equal vectors form a class; a class is valid when its containers occur once on
each of its pages, are closed there and appear on at least half of the host's
pages.  Paths nest the valid classes into the template, whose slots hold what
differs from page to page.

The content chooses the main slot.  The slots with at least half of the host's
text lie within each other; of these the innermost one counts that is an article
or main element, else the innermost one with a heading of its own on each page,
else the innermost.  Divisions in it that say the same on page after page
belong to the template and go.  So do menus, headers, adverts and the like
wherever they stand, told by their element or a class name.  Names never mark
the page itself, its main part or its only article.

A vector is never written out: the exclusive-or of a hash of (page, count)
over all pages equals that of another token exactly when the vectors do, up to
chance.  It is summed up before the shuffle, so a host may have any share of
all pages.

Defined results: null and empty pages have an empty text, and so have pages
whose main slot is empty.  A page without its host's main slot gives its own
article, or all its text without one.  If class names would leave nothing of a
page, only elements tell what is left out.  Broken or unclosed markup is read as
far as it goes.  Repeated rows give equal texts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Collection, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.tables import map_arrow, read_corpus, save
from bizlens.llm.url_reputation import url_parts

#: Comments, elements without readable text, tags and declarations.  A head ends at the first tag
#: that can't stand in it, closed or not; its title and scripts are then left out one by one.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|textarea|select|svg|iframe)\b[^>]*+>.*?(?:</\1\s*+>|\Z)
    |<head\b[^>]*+>(?:[^<]*+(?:<(?!/?(?:head|body|main|article|section|header|nav|div|p|h[1-6]|ul|table)\b)
        [^<]*+)*+</head\s*+>)?
    |<title\b[^>]*+>.*?(?:</title\s*+>|(?=</head\b|<body\b)|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<[!?/][^>]*+>""", re.S | re.I | re.X)
NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Characters after which a path starts anew with a hash of what it had.
LONG_PATH = 1000
#: Elements that others can stand in, and that end a block of text.
CONTAINERS = frozenset("html body main article section div nav header footer aside form table ul ol dl "
                       "figure details dialog fieldset menu".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre address "
                                "figcaption hr summary legend".split())
ARTICLE = frozenset(("article", "main"))
#: Elements, and words in class names, that mark what is not part of an article.
ASIDE = frozenset("nav header footer aside form menu dialog button".split())
#: Names such as has-sidebar or no-comments tell what a container holds and not what it is.
NAMED = r"(?:^|\s)(?!(?:has|with|no|without)[_-])(?:\S*[_-])?(?:%s)(?:$|[\s_-])"
#: Parts of the layout; wrappers around the whole article are sometimes called after them.
LAYOUT_NAMES = re.compile(NAMED % r"banner|footer|header|menu|nav\w*|sidebar|toolbar", re.I)
ASIDE_NAMES = re.compile(
    NAMED % (r"ads?|advert\w*|breadcrumbs?|comments?|consent|cookies?|disqus|modal|newsletter|notices?|popup|"
             r"promo\w*|related|share|sharing|social|sponsor\w*|subscribe|widget"), re.I)
#: How something is known to be aside from the article; 0 if it isn't.
BY_LAYOUT, BY_NAME, BY_ELEMENT = 1, 2, 3
#: Elements that no class name puts aside.
NEVER_ASIDE = ARTICLE | {"html", "body"}
#: Equal siblings told apart by their place; those after them count as one token.
PLACES = 32
#: Page texts that must differ around a container before its constant text counts as template.
FIXED_TEXTS = 5


def read_page(html: str) -> Iterator[tuple[str, str, int]]:
    """Events (kind, path or text, how it is aside from the article).

    Kinds: open and close for containers, heading before the page's titles, block where a block of text ends, text.
    """
    stack: list[tuple[str, str, int, Counter]] = [("", "", 0, Counter())]  # tag, path, aside, steps below
    at = 0
    for mark in MARKUP.finditer(html):
        if mark.start() > at:
            yield "text", html[at:mark.start()], stack[-1][2]
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            yield "block", "", 0
        elif tag == "br":
            yield "text", " ", stack[-1][2]
        if tag == "h1" and not mark[2]:
            yield "heading", "", stack[-1][2]
        if tag not in CONTAINERS and tag not in ASIDE:
            continue
        if mark[2]:
            if any(tag == entry[0] for entry in stack):
                while True:
                    name, path, *_ = stack.pop()
                    if name == tag:
                        yield "close", path, 0
                        break
        elif not mark[4].endswith("/"):
            names = " ".join(a or b or c for a, b, c in NAME.findall(mark[4]))
            _, above, aside, steps = stack[-1]
            if len(above) > LONG_PATH:  # keeps deeply nested pages from writing out every path
                above = f"/{zlib.crc32(above.encode()):08x}"
            step = f"/{tag}" + (f".{names}" if names else "")
            steps[step] += 1
            path = above + step + (f"[{min(steps[step], PLACES)}]" if steps[step] > 1 else "")
            if tag in ASIDE:
                aside = BY_ELEMENT
            elif tag == "main" and aside < BY_ELEMENT:  # a named container around the main part
                aside = 0
            elif tag not in NEVER_ASIDE and ASIDE_NAMES.search(names):
                aside = max(aside, BY_NAME)
            elif tag not in NEVER_ASIDE and LAYOUT_NAMES.search(names):
                aside = max(aside, BY_LAYOUT)
            stack.append((tag, path, aside, Counter()))
            yield "open", path, aside
    if at < len(html):
        yield "text", html[at:], stack[-1][2]


def path_tag(path: str) -> str:
    return re.match(r"[^.\[]*", path.rpartition("/")[2])[0]


def aside_from(events: list[tuple[str, str, int]]) -> int:
    """The lowest level that is left out of a page: layout names don't count if they surround its only articles."""
    levels = {aside for kind, path, aside in events if kind == "open" and path_tag(path) in ARTICLE}
    return BY_NAME if min(levels, default=0) == BY_LAYOUT else BY_LAYOUT


def extract(html: str | None, main: str | None, fixed: Collection[str] = ()) -> str:
    """Text of the slot `main`, without the containers in `fixed`; else that of the article, else of the page."""
    events = list(read_page(html or ""))
    text = _slot_text(events, main, fixed, aside_from(events))
    return _slot_text(events, None, (), BY_ELEMENT) or "" if text is None else text


def _slot_text(events: list[tuple[str, str, int]], main: str | None, fixed: Collection[str], left_out: int) -> str | None:
    """The text to extract, without what is aside at the level `left_out` or above; None if no slot has any."""
    blocks: dict[str, list[list[str]]] = {"main": [[]], "article": [[]], "page": [[]]}
    inside: dict[str, str] = {}  # slots that are open now, by the path that opened them
    met: set[str] = set()
    hidden = None  # the container of the template that is open now
    for kind, value, level in events:
        aside = level >= left_out
        if kind == "open":
            if value == main:
                inside.setdefault("main", value)
            if path_tag(value) in ARTICLE and not aside:
                inside.setdefault("article", value)
            if value in fixed and hidden is None:
                hidden = value
            met.update(inside)
        elif kind == "close":
            inside = {slot: path for slot, path in inside.items() if path != value}
            hidden = None if value == hidden else hidden
        elif kind == "block":
            for slot in blocks.values():
                slot.append([])
        elif kind == "text" and not aside and hidden is None:
            for slot in (*inside, "page"):
                blocks[slot][-1].append(value)
    for slot in blocks.values():
        lines = [" ".join(unescape("".join(parts)).split()) for parts in slot if parts]
        if text := "\n\n".join(filter(None, lines)):
            return text
        if "main" in met or "article" in met and slot is blocks["article"]:
            return ""
    return None


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of each page's containers: how often opened and closed, and hashes of their text, first heading and page."""
    names = ["host", "path", "row", "opened", "closed", "chars", "text", "heading", "page"]
    for batch in batches:
        rows = []
        for host, row, html in zip(*(c.to_pylist() for c in batch.columns)):
            seen: dict[str, list] = {}
            around: list[str] = []
            events = list(read_page(html or ""))
            left_out, heading, page = aside_from(events), False, 0
            for kind, value, aside in events:
                if kind == "close" and value in around:
                    seen[value][1] += 1
                    del around[around.index(value):]
                elif aside >= left_out:
                    continue
                elif kind == "open":
                    seen.setdefault(value, [0, 0, 0, 0, None])[0] += 1
                    around.append(value)
                elif kind == "heading":
                    heading = True
                elif kind == "text" and (value := value.strip()):
                    code = zlib.crc32(value.encode(errors="replace"))
                    page = (page * 31 + code) % (1 << 61)
                    for path in set(around):
                        counts = seen[path]
                        counts[2] += len(value)
                        counts[3] = (counts[3] * 31 + code) % (1 << 61)
                        if heading and counts[4] is None:
                            counts[4] = code
                    heading = False
            rows += [(host, path, row, *counts, page) for path, counts in seen.items()]
        columns = list(zip(*rows)) or [[]] * len(names)
        kinds = [pa.string(), pa.string()] + [pa.int64()] * 7
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def main_slots(pages: DataFrame) -> DataFrame:
    """Template deduction: host, the path of its main slot (`main`) and of containers in it that never change (`fixed`).

    pages: host, row (unique), html.
    """
    found = map_arrow(pages.select("host", "row", "html"), _occurrences,
                      "host string, path string, row long, opened long, closed long, chars long, text long, "
                      "heading long, page long")
    differ = lambda name: F.coalesce(F.min(name) != F.max(name), F.lit(False))
    tokens = save(found.groupBy("host", "path").agg(
        F.bit_xor(F.xxhash64("row", "opened")).alias("vector"), F.count("*").alias("pages"),
        F.every(F.expr("opened = 1 AND closed <= 1")).alias("once"), F.sum("closed").alias("closed"),
        F.sum("chars").alias("chars"), F.count("heading").alias("headings"), differ("heading").alias("own_heading"),
        (~differ("text") & (F.approx_count_distinct("page") >= FIXED_TEXTS)).alias("fixed")), "page-tokens")
    hosts = tokens.groupBy("host").agg(F.max("pages").alias("host_pages"), F.max("chars").alias("host_chars"))
    classes = tokens.groupBy("host", "vector").agg((F.every("once") & (F.sum("closed") > 0)).alias("valid"))
    slots = (tokens.join(classes, ["host", "vector"]).join(hosts, "host")
             .where("valid AND 2 * pages >= host_pages"))
    tag = F.regexp_extract("path", r"/([^/.\[]+)[^/]*$", 1)
    titled = F.col("own_heading") | (F.col("host_pages") == 1) & (F.col("headings") > 0)
    rank = F.struct(2 * F.col("chars") >= F.col("host_chars"), tag.isin(*ARTICLE), titled,
                    F.length(F.regexp_replace("path", "[^/]", "")), "chars", "path")
    notices = F.when(F.col("fixed") & tag.isin("div", "section"), F.col("path"))
    chosen = slots.groupBy("host").agg(F.max_by("path", rank).alias("main"), F.collect_list(notices).alias("fixed"))
    return chosen.withColumn("fixed", F.filter("fixed", lambda path: path.startswith(F.concat("main", F.lit("/")))))


def extract_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text, n_chars."""
    host, _ = url_parts(F.col("url"))
    named = pages.select("page_id", "url", "html", host.alias("host"))
    slots = save(main_slots(named.withColumn("row", F.monotonically_increasing_id())), "page-templates")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(html, main, fixed or ()) for html, main, fixed in zip(
                *(batch.column(k).to_pylist() for k in (2, 3, 4)))]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                  ["page_id", "url", "text"])

    rows = named.join(slots, "host", "left").select("page_id", "url", "html", "main", "fixed")
    return (map_arrow(rows, read, "page_id long, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))


def run_text_extraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_corpus(spark, base_dir, "pages"))
