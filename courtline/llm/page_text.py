"""Main text of web pages, by what all pages of a host's layouts have in common.

Menus, notices and the like are told by their elements and class names, unless
they hold nearly all of a page. Pages of one host come from a few templates. A
wrapper is a regular expression without alternatives over a page's tags, with
optional and repeated groups; pages whose sections have the same wrapper are of
one layout. Figures over all pages of a layout tell where its articles are and
which texts before and after them are the template's own, as they stay the same
from page to page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from difflib import SequenceMatcher
from hashlib import blake2b
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import materialize

#: Up to so many layouts and slots, what is known of them is sent to every task; more are joined by a shuffle.
MOST_SENT = 100_000
#: One page alone doesn't tell its template's text from its own.
FEWEST_PAGES = 2

# Elements whose content is no text of the page; then tags. A quote in a tag opens a value only after "=".
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|svg|iframe|select|button|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>", re.S | re.I)
#: Elements within a line of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var wbr br".split())
#: Elements that hold others and are closed explicitly.
HOLDERS = set("html body nav header footer aside article main section div form ul ol dl table blockquote figure details dialog menu fieldset".split())
#: Holders that make a page's layout; the others are part of a text.
SECTIONS = set("body nav header footer aside article main section div form".split())
#: Elements, and words in class names or ids, of what is not part of an article.
ASIDE = set("nav footer aside form menu dialog header".split())
#: Elements that are no asides whatever their class.
PAGE_WIDE = set("html body main".split())
NAMES = "header|ads?|advert\\w*|sponsor\\w*|promo\\w*|banner|cookies?|consent|notices?|menu|nav\\w*|sidebar|comments?|footer|" \
        "popup|modal|newsletter|subscribe|share|sharing|social|related|breadcrumbs?"
ASIDE_NAMES, ASIDE_IN_ARTICLES = (re.compile(rf"(?:^|[\s_-])(?:{names})(?=$|[\s_-])", re.I) for names in (NAMES, NAMES.partition("|")[2]))
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Element:
    """An element that holds text, with keys for the elements around it, so that no path is walked again and again."""

    def __init__(self, at: int, name: str, names: str, parent: Element | None):
        self.at, self.name, self.names, self.parent = at, name, names, parent
        above = parent.inside if parent else False
        self.inside = above or name in ("article", "main")
        self.path = key_of(str(parent.path if parent else 0), name)
        self.section = parent.section if parent else 0
        if name in SECTIONS and not above:
            self.section = key_of(str(self.section), name)
        self.size, self.headed, self.aside = 0, False, False

    def is_named_aside(self) -> bool:
        """By its element or its class names; the header of an article is a part of it."""
        above = bool(self.parent and self.parent.inside)
        names = ASIDE_IN_ARTICLES if above else ASIDE_NAMES
        return self.name in ASIDE and not (above and self.name == "header") or self.name not in PAGE_WIDE and bool(
            self.names and names.search(self.names))


class Block(NamedTuple):
    """Text between block tags, with the element that holds it."""

    holder: Element | None
    tag: str
    text: str

    @property
    def path(self) -> tuple[str, ...]:
        names, at = [], self.holder
        while at:
            names.append(at.name)
            at = at.parent
        return tuple(reversed(names))


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order; references are decoded and white space is made single."""
    out: list[Block] = []
    holder: Element | None = None
    opened, made = Counter(), 0
    tag, parts, at = "", [], 0

    def end() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block(holder, tag, text))
        parts.clear()

    page = page or ""
    for found in TOKEN.finditer(page):
        parts.append(page[at:found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if not name or name in INLINE:
            parts.append(" " * (name in ("br", "img")))
            continue
        end()
        tag = "" if found[2] else name
        if name in HOLDERS:
            if not found[2]:
                made += 1
                holder = Element(made, name, " ".join("".join(m) for m in NAMED.findall(found[4])), holder)
                opened[name] += 1
            elif opened[name]:
                while True:
                    left, holder = holder, holder.parent
                    opened[left.name] -= 1
                    if left.name == name:
                        break
    parts.append(page[at:])
    end()
    return out


def main_blocks(page: list[Block]) -> list[Block]:
    """The blocks outside menus, notices and the like.

    A form or a telling class name doesn't make an aside of an element that holds
    nearly all of the page's text, or most of it with the main heading.
    """
    elements: dict[int, Element] = {}
    for b in page:
        if b.holder:
            b.holder.size += len(b.text)
            b.holder.headed |= b.tag == "h1"
        at = b.holder
        while at and at.at not in elements:
            elements[at.at] = at
            at = at.parent
    outer_first = [elements[at] for at in sorted(elements)]
    for e in reversed(outer_first):
        if e.parent:
            e.parent.size += e.size
            e.parent.headed |= e.headed
    total = sum(len(b.text) for b in page)
    for e in outer_first:
        wide = e.size >= 0.9 * total or e.headed and e.size >= 0.5 * total
        named = e.is_named_aside() and not (wide and e.name not in ASIDE - {"form"})
        e.aside = named or bool(e.parent and e.parent.aside)
    return [b for b in page if not (b.holder and b.holder.aside)]


class Group(NamedTuple):
    """A part of a wrapper: ``mark`` is "" for a single slot, "?" for an optional and "+" for a repeated group."""

    items: tuple
    mark: str = ""

    def __str__(self) -> str:
        inner = " ".join(str(i) if isinstance(i, Group) else f"{'/'.join(i[0])}>{i[1]}" for i in self.items)
        return f"({inner}){self.mark}" if self.mark else inner


def fold(items: list[Group], longest: int = 8) -> list[Group]:
    """Repeats in a row as repeated groups, shortest first."""
    for size in range(1, longest + 1):
        out: list[Group] = []
        at = 0
        while at < len(items):
            unit, end = items[at:at + size], at + size
            while len(unit) == size and items[end:end + size] == unit:
                end += size
            if end > at + size:
                inner = unit[0].items if size == 1 else tuple(unit)
                out.append(Group(inner, "+"))
            else:
                out.append(items[at])
                end = at + 1
            at = end
        items = out
    return items


def merge(wrapper: list[Group], page: list[Group]) -> list[Group]:
    """The wrapper that also fits one more page."""
    bare = lambda items: [g.items for g in items]
    out: list[Group] = []
    for kind, a, b, c, d in SequenceMatcher(None, bare(wrapper), bare(page), autojunk=False).get_opcodes():
        if kind == "equal":
            out += [Group(w.items, max(w.mark, p.mark, key="+? ".find if "?" in (w.mark, p.mark) else len))
                    if w.mark != p.mark else w for w, p in zip(wrapper[a:b], page[c:d])]
        else:
            out += [g if g.mark == "?" else Group((g,), "?") for g in (*wrapper[a:b], *page[c:d])]
    return out


def infer(pages: list[list[Block]]) -> list[Group]:
    """A wrapper for the pages of one template."""
    wrapper: list[Group] | None = None
    for page in pages:
        folded = fold([Group(((b.path, b.tag),)) for b in page])
        wrapper = folded if wrapper is None else merge(wrapper, folded)
    return wrapper or []


def layout(page: list[Block]) -> str:
    """The wrapper of a page's sections; what an article is made of doesn't count."""
    sections = (str(b.holder.section) if b.holder else "" for b in page)
    return str(Group(tuple(fold([Group((((), section),)) for section, _ in groupby(sections)]))))


def key_of(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def read(pages: pd.Series) -> pd.DataFrame:
    """Each page's layout and its text blocks outside asides.

    A block's slot stands for its place in the wrapper and its text; a text that
    a place repeats has a slot for each time.
    """
    out = []
    for page in pages:
        kept, times, slots = main_blocks(blocks(page)), Counter(), []
        for b in kept:
            slot = (str(b.holder.path if b.holder else 0), b.tag, b.text)
            times[slot] += 1
            slots.append(key_of(*slot, str(times[slot])))
        out.append((key_of(layout(kept)), [b.text for b in kept], [bool(b.holder and b.holder.inside) for b in kept], slots))
    return pd.DataFrame(out, columns=["layout", "texts", "inside", "slots"])


def host_of(url):
    """Column of a URL's host in lower case."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def sent(table: DataFrame) -> DataFrame:
    """A stored table, to be sent to every task if it is small, its arrays counted by their length."""
    size = F.lit(1) + (F.size("fixed") if "fixed" in table.columns else 0)
    return F.broadcast(table) if (table.agg(F.sum(size)).first()[0] or 0) <= MOST_SENT else table


def layouts(pages: DataFrame) -> DataFrame:
    """What all pages (host, page, read) of each host and layout tell; copies of a page count once.

    ``only_marked`` is whether article and main elements have most of the text.
    ``fixed`` are the slots of the template's own text: those on nearly all pages,
    if most of the text varies. Few pages, or ones that are nearly copies of each
    other, don't tell a template's text from an article's.
    """
    seen = materialize(pages.select("host", "page", "read.layout", F.arrays_zip(
        F.col("read.slots").alias("slot"), F.transform("read.texts", lambda t: F.length(t)).alias("size"), F.col("read.inside").alias("inside")).alias("held"))
        .dropDuplicates(["host", "page"]), "outlines")
    size = lambda held: F.aggregate(held, F.lit(0).cast("long"), lambda n, b: n + b["size"])
    whole = sent(materialize(seen.groupBy("host", "layout").agg(
        F.count("*").alias("pages"), F.sum(size(F.col("held"))).alias("size"),
        F.sum(size(F.filter("held", lambda b: b["inside"]))).alias("marked")), "layouts"))
    often = seen.select("host", "layout", F.inline("held")).groupBy("host", "layout", "slot").agg(
        F.count("*").alias("times"), F.sum("size").alias("fixed_size")).where(F.col("times") >= FEWEST_PAGES)
    fixed = often.join(whole.select("host", "layout", "pages"), ["host", "layout"]).where(F.col("times") >= 0.9 * F.col("pages")).groupBy(
        "host", "layout").agg(F.collect_list("slot").alias("fixed"), F.sum("fixed_size").alias("fixed_size"))
    return whole.join(fixed, ["host", "layout"], "left").select(
        "host", "layout", (2 * F.col("marked") >= F.col("size")).alias("only_marked"),
        F.when(2 * F.col("fixed_size") < F.col("size"), F.col("fixed")).otherwise(F.array().cast("array<long>")).alias("fixed"))


def extract(pages: DataFrame, page: str = "html", url: str = "url", carry: list[str] | None = None) -> DataFrame:
    """Each page with its main text.

    Returns ``document`` (a struct of the columns in ``carry``, all by default)
    and ``text``: blocks in page order, joined by an empty line, or empty if
    there is none. Pages without a URL count as one host's.
    """
    reader = F.pandas_udf(read, "layout long, texts array<string>, inside array<boolean>, slots array<long>")
    rows = materialize(pages.select(F.struct(*(F.col(f"`{c}`") for c in carry or pages.columns)).alias("document"),
                        F.coalesce(host_of(F.col(url)), F.lit("")).alias("host"), F.xxhash64(page).alias("page"), reader(page).alias("read")), "read-pages")
    known = sent(materialize(layouts(rows).withColumnsRenamed({"host": "known_host", "layout": "known_layout"}), "wrappers"))
    kept = F.filter(F.arrays_zip("read.texts", "read.inside", "read.slots"), lambda b: b["inside"] | ~F.col("only_marked"))
    found = rows.join(known, (F.col("host") == F.col("known_host")) & (F.col("read.layout") == F.col("known_layout")), "left").select(
        "document", kept.alias("kept"), "fixed").withColumn("own", F.transform("kept", lambda b: b["inside"] | ~F.array_contains("fixed", b["slots"])))
    # Text within articles stays, also if it is the same on all pages. Fixed text between an article's own, such as a set heading, belongs to it. Both positions are 0 if all is fixed, and all stays.
    first, last = F.array_position("own", True), F.size("own") + 1 - F.array_position(F.reverse("own"), True)
    whole = F.filter("kept", lambda b, i: (i + 1 >= first) & (i + 1 <= last))
    return found.select("document", F.array_join(F.transform(whole, lambda b: b["texts"]), "\n\n").alias("text"))
