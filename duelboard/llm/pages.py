"""Extract the main text of web pages by deducing each site's page template.

Elements of a site's pages that occur equally often on every page (with one occurrence
vector) form a class; classes of elements that most pages hold, and that nest, are the site's
template. What stands between the template's elements fills its slots. Slots whose container says
the same on every page, or holds mostly links, are no main text, and how long a slot's text is
doesn't matter. Names of elements are evidence about the rest: menus are left out, and a marked
article is the main text. Names of classes are weaker: they don't count for an element that holds
the page's own title or is its only article, nor where nothing else has text.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from duelboard.llm.columns import table

# Quotes count only after an equals sign, as in browsers. Every part matches possessively and a tag
# that never closes reaches to the end of the page, so no character is read more than a few times.
ATTRIBUTES = r"((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)"
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(script|style|noscript|template|textarea|title|svg|iframe)(?=[\s/>]){ATTRIBUTES}(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+){ATTRIBUTES}(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"(?<![\w-])(?:class|id|role)\s*+=\s*+(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
# Elements nested deeper than this lie side by side, as in browsers.
DEEPEST = 512

# Elements that stand in a line of text and part no blocks.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}
# Elements, and words in an element's class, id or role, that mark what isn't the article.
ASIDE_ELEMENTS = set("nav footer aside form head button select dialog menu header".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related respond"
    " share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# An element that opens while one of these is open closes it.
CLOSES = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
ENDS_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that hold text of the container around them.
TEXTUAL = HEADINGS | set("address blockquote dd dl dt figcaption figure header hgroup hr li ol p pre table tbody td tfoot th thead tr ul".split())
# Part of a site's pages that hold a template element.
COMMON = 0.5
LINKED = 0.5
# Pages that must say the same for a container to be the site's and not the article's.
REPEATS = 3
# A site with at least this part (one in ...) of all pages is large; there can't be more such sites.
LARGE_SITES = 1000
TASK_PAGES = 1000


def blocks_of(page: str) -> tuple[list[tuple[str, str, int]], Counter]:
    """A page's blocks of text (path of elements, text, characters in links) in order, and how
    often each path of elements opens."""
    stack: list[tuple[str, str]] = []
    blocks: list[tuple[str, str, int]] = []
    opened: Counter = Counter()
    still_open: Counter = Counter()
    text: list[str] = []
    path, linked, in_link, at = "", 0, False, 0

    def close_block() -> None:
        nonlocal linked, in_link
        if text:
            if whole := " ".join(html.unescape("".join(text)).split()):
                blocks.append((path, whole, linked))
            text.clear()
        linked, in_link = 0, False

    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            text.append(page[at : tag.start()])
            linked += (tag.start() - at) * in_link
        at = tag.end()
        closing, name, attributes = tag[3], (tag[4] or "").lower(), tag[5]
        if not name or name in INLINE:
            if name == "br":
                text.append(" ")
            elif name == "a":
                in_link = not closing
            continue
        close_block()
        if closing:
            while still_open[name]:
                last = stack.pop()[0]
                still_open[last] -= 1
                if last == name:
                    break
        else:
            ends = CLOSES.get(name, {"p"} if name in ENDS_P else set())
            while stack and (stack[-1][0] in ends or len(stack) >= DEEPEST):
                still_open[stack.pop()[0]] -= 1
            # numbers in names tell pages of a site apart, not elements
            marks = " ".join(x.strip("\"'") for x in NAMED.findall(attributes)).lower()
            element = ".".join([name.replace(".", ""), *sorted(set(re.findall(r"[a-z]+", marks)))])
            own = f"{stack[-1][1]}/{element}" if stack else element
            opened[own] += 1
            if name not in VOID and not attributes.endswith("/"):
                stack.append((name, own))
                still_open[name] += 1
        path = stack[-1][1] if stack else ""
    if at < len(page):
        text.append(page[at:])
    close_block()
    return blocks, opened


def parts_above(path: str) -> list[str]:
    """A path and the paths of all elements around it, outermost first."""
    return [path[:at] for at, char in enumerate(path) if char == "/"] + [path] if path else []


def _is_aside(path: str, kept: set[str]) -> bool:
    """Whether a path leaves the article. A header inside an article belongs to it, and the
    classes of elements in `kept` don't count."""
    inside = False
    for part in parts_above(path):
        name, *words = part.rpartition("/")[2].split(".")
        if name in ASIDE_ELEMENTS and not (inside and name == "header"):
            return True
        if ASIDE_WORDS & set(words) and name not in ("html", "body", "main") and part not in kept:
            return True
        inside = inside or name in ARTICLE
    return False


def container(path: str) -> str:
    """The innermost element of a path that isn't a heading, a paragraph or the like."""
    while path and path.rpartition("/")[2].split(".", 1)[0] in TEXTUAL:
        path = path.rpartition("/")[0]
    return path


def site_of(url: Column) -> Column:
    """The host name of a URL in lower case, or an empty text."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def site_templates(pages: DataFrame) -> DataFrame:
    """Each site's template from all its pages (page_id, site, html): its elements' paths, each
    with the characters of text and of links that its slot holds on all pages, and whether it
    holds the same text on all of at least REPEATS pages."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            keys, sites, sources = (x.to_pylist() for x in batch.columns)
            for key, site, source in zip(keys, sites, sources, strict=True):
                blocks, opened = blocks_of(source or "")
                chars, links, said = Counter(), Counter(), Counter()
                for path, text, linked in blocks:
                    chars[path] += len(text)
                    links[path] += linked
                    said[path] = zlib.crc32(text.encode("utf-8", "replace"), said[path])
                rows += [(key, site, path, n, chars[path], links[path], said[path]) for path, n in opened.items()]
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["page_id", "site", "path", "n", "chars", "links", "said"])

    counted = pages.select("page_id", "site", "html").mapInArrow(
        count, "page_id long, site string, path string, n long, chars long, links long, said long"
    )
    # two elements with one occurrence vector over a site's pages have one sum of hashes
    vector = F.sum(F.xxhash64("page_id", "n").cast("decimal(20,0)"))
    elements = counted.groupBy("site", "path").agg(
        vector.alias("vector"), F.count("*").alias("pages"), F.sum("chars").alias("chars"), F.sum("links").alias("links"),
        ((F.min("said") == F.max("said")) & (F.count("*") >= REPEATS)).alias("fixed"),
    )
    sizes = pages.groupBy("site").agg(F.count("*").alias("of"))
    same = Window.partitionBy("site", "vector")
    return (
        elements.join(sizes, "site")
        .filter(F.col("pages") >= COMMON * F.col("of"))
        .withColumn("alike", F.count("*").over(same))
        .filter((F.col("alike") > 1) | (F.col("pages") == F.col("of")))
        .groupBy("site")
        .agg(F.sort_array(F.collect_list(F.struct("path", "chars", "links", "fixed"))).alias("template"))
    )


class Template:
    """A site's template: which of its slots hold main text."""

    def __init__(self, elements: list[dict]):
        held = {x["path"]: x for x in elements}
        # valid classes nest: every element above one is in the template too
        self.slots = {}
        for path in sorted(held, key=len):
            above = path.rpartition("/")[0]
            if not above or above in self.slots:
                self.slots[path] = held[path]
        # characters of text and links in each container and all within it, and whether its text
        # differs between pages
        self.held: dict[str, list[int]] = {}
        for path, use in self.slots.items():
            around = container(path)
            while around:
                sums = self.held.setdefault(around, [0, 0, 0])
                sums[0] += use["chars"]
                sums[1] += use["links"]
                sums[2] |= use["chars"] > 0 and not use["fixed"]
                around = around.rpartition("/")[0]
        # pages that are all alike don't tell the site's text from the article's
        filled = {p: x for p, x in self.slots.items() if x["chars"] > 0}
        named = [x for p, x in filled.items() if not _is_aside(p, set())]
        self.differ = any(not x["fixed"] for x in named or filled.values())

    def slot(self, path: str) -> str:
        """The innermost template element that a path leads through."""
        while path and path not in self.slots:
            path = path.rpartition("/")[0]
        return path

    def is_fixed(self, path: str) -> bool:
        """Whether a path's container says the same on every page of a site whose pages differ.

        Text that stands in a container itself, not in a paragraph or the like, counts alone.
        """
        if not self.differ or path not in self.slots:
            return False
        around = container(path)
        return self.slots[path]["fixed"] if around == path else not self.held.get(around, (0, 0, 1))[2]

    def is_main(self, path: str) -> bool:
        """Whether the slot that a path leads to holds text rather than links.

        A linked heading is judged by the links of the container around it.
        """
        slot = self.slot(path)
        use = self.slots.get(slot)
        if use is None:
            return True
        chars, links = use["chars"], use["links"]
        if slot.rpartition("/")[2].split(".", 1)[0] in HEADINGS and links > LINKED * chars:
            chars, links, _ = self.held.get(container(slot), (chars, links, 0))
        return links <= LINKED * chars

    def main_text(self, page: str) -> str:
        """The main text of one page of the site."""
        blocks, opened = blocks_of(page)
        own = {path for path, _, _ in blocks if not self.is_fixed(path)}
        articles = {path: n for path, n in opened.items() if path.rpartition("/")[2].split(".", 1)[0] == "article"}
        outer = [x for x in articles if not any(y in articles for y in parts_above(x)[:-1])]
        # classes say little about what holds the page's own title, or about its only article
        kept = {part for path in own if path.rpartition("/")[2].split(".", 1)[0] == "h1" for part in parts_above(path)}
        if len(outer) == 1 and articles[outer[0]] == 1:
            kept.add(outer[0])
        named = {path for path in own if not _is_aside(path, kept)}
        # several articles side by side are teasers for other pages, unless there is no other text
        teasers = {x for x in outer if len(outer) > 1 or articles[x] > 1}
        cards = {path for path in named if teasers.intersection(parts_above(path))}
        marked = {path for path in named - cards if any(x.split(".", 1)[0] in ARTICLE for x in path.split("/"))}
        main = marked or {path for path in named - cards if self.is_main(path)} or cards
        if not main and self.differ:
            # the names mislead where the only text that differs between pages is in such elements
            main = {path for path in own if path in self.slots and self.is_main(path)}
        return "\n\n".join(text for path, text, _ in blocks if path in main)


def extract_text(pages: DataFrame) -> DataFrame:
    """Pages (page_id, url, html) with their main text and its length in characters.

    A NULL or empty page has an empty text. Pages without a URL are taken as one site.
    Repeated rows are extracted alike; other columns are ignored.
    """
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html", site_of(F.col("url")).alias("site"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates: dict[str, Template] = {}
        for batch in batches:
            texts = []
            sites, sources = batch.column(3).to_pylist(), batch.column(2).to_pylist()
            for row, (site, source) in enumerate(zip(sites, sources, strict=True)):
                if site not in templates:
                    if len(templates) > 1000:
                        templates.clear()
                    templates[site] = Template(batch.column(4)[row].as_py() or [])
                texts.append(templates[site].main_text(source or ""))
            lengths = pa.array(np.fromiter(map(len, texts), np.int64, len(texts)))
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), lengths]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    # a large site's pages are dealt over several tasks, each with a copy of its template
    sizes = own.groupBy("site").agg(F.count("*").alias("of"))
    total = F.broadcast(sizes.agg(F.sum("of").alias("total")))
    share = F.least(F.col("of") * LARGE_SITES / F.col("total"), F.col("of") / TASK_PAGES)
    large = sizes.join(total).filter(F.col("of") * LARGE_SITES >= F.col("total")).select("site", F.ceil(share).cast("int").alias("tasks"))
    dealt = own.join(F.broadcast(large), "site", "left").withColumn(
        "part", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("tasks", F.lit(1))).cast("int")
    )
    templates = site_templates(own).join(F.broadcast(large), "site", "left")
    copies = templates.select("site", "template", F.explode(F.sequence(F.lit(0), F.coalesce("tasks", F.lit(1)) - 1)).alias("part"))
    return (
        dealt.join(copies, ["site", "part"], "left")
        .select("page_id", "url", "html", "site", "template")
        .mapInArrow(extract, "page_id long, url string, text string, n_chars long")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(table(spark, data_dir, "pages"))
