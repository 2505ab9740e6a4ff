"""The main text of web pages, found through the template that a site's pages share.

Elements, told apart by their paths, and blocks of text are the tokens of a page.
Tokens that occur equally often on each page of a host, page by page, are one
equivalence class. A class nests in another where its elements lie below that one's.
An element whose class holds every text below it says the same on all pages that have
it: it is part of the template. What the template leaves open are the slots, and the
article is the text in them that no markup sets aside. Occurrence vectors are compared
by a hash that adds up over pages, so that a host may have any number of them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemma.context import materialize
from stemma.llm.words import mixed
from stemma.workers import ship_by_value

ship_by_value(__name__)

_UNREAD = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|button|title)\b[^>]*>.*?(?:</\1\s*>|\Z)",
    re.S | re.I,
)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""")
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# elements inside a line of text, and those without content
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())
_EMPTY = frozenset("area base col embed hr img input link meta param source track wbr".split())
_CLOSES_ITSELF = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
_HOLDS_ITEMS = frozenset("ul ol dl table".split())
# elements that are not the article, unless they hold it
_ASIDE_TAGS = frozenset("nav aside footer form menu dialog".split())
# words that name surroundings in a class, id or role, and words that may stand beside them
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus"
    " footer gdpr login menu modal nav navbar navigation newsletter notice popup promo promotion related respond search share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_BESIDE_WORDS = frozenset(
    "area articles bar block body bottom box buttons container content form group header inner item left links list main"
    " page policy posts primary right secondary section site slot thread top unit wrap wrapper".split()
)
_COMMENT_WORDS = frozenset(["comment", "comments"])
_TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre html body".split())
_MAIN_TAGS = frozenset(["article", "main"])
_DEPTH = 64


class Element(NamedTuple):
    """An element of a page: where it lies, the hash of its path, and whether it is aside."""

    parent: int
    tag: str
    path: int
    aside: bool


class Page(NamedTuple):
    """Elements in page order, the first being the page itself, and blocks: stretches of
    text without a break, each with the number of its element."""

    elements: list[Element]
    blocks: list[tuple[int, str]]

def _is_aside(tag: str, names: list[str]) -> bool:
    """Whether markup sets an element aside. A name counts only as a whole: ``ad-box`` does, ``ad-hoc`` does not."""
    if tag in _ASIDE_TAGS:
        return True
    if tag in _TEXT_TAGS:
        return False
    marks = _COMMENT_WORDS if tag in _MAIN_TAGS else _ASIDE_WORDS
    for name in names:
        words = {w.lower() for w in _WORD.findall(name)}
        if words & marks and words <= _ASIDE_WORDS | _BESIDE_WORDS:
            return True
    return False


def _hashed(text: str) -> int:
    """64 bits that are equal in every process."""
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


@lru_cache(1 << 16)
def _path(above: int, tag: str, attributes: str) -> tuple[int, bool]:
    """The hashed path of an element below ``above``, and whether it is aside. Names count
    without their digits, which often number the pages."""
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).split()
    return _hashed(f"{above} {tag} " + re.sub(r"\d+", "", " ".join(names))), _is_aside(tag, names)


def read_page(source: str) -> Page:
    """The elements and blocks of a page. Those deeper than 64 levels share a path."""
    source = _UNREAD.sub(" ", source)
    page = Page([Element(-1, "", 0, False)], [])
    stack, open_tags, line = [0], [""], []

    def flush():
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            page.blocks.append((stack[-1], text))

    at = 0
    for match in _TAG.finditer(source):
        line.append(source[at : match.start()])
        at = match.end()
        closing, tag = match[1], (match[2] or "").lower()
        if not tag or tag in _INLINE:
            continue
        if tag == "br":
            line.append(" ")
            continue
        flush()
        if tag in _EMPTY:
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if open_tags[i] == tag), 0)
            if depth:
                del stack[depth:], open_tags[depth:]
            continue
        ends = _CLOSES_ITSELF.get(tag, {"p"})
        depth = len(stack)
        for i in range(len(stack) - 1, 0, -1):
            if open_tags[i] in ends:
                depth = i
            elif open_tags[i] in _HOLDS_ITEMS or tag not in _CLOSES_ITSELF:
                break
        del stack[depth:], open_tags[depth:]
        above = page.elements[stack[-1]].path
        path, aside = _path(above, tag, match[3])
        if len(stack) > _DEPTH:
            path = above
        aside = aside or (tag == "header" and _MAIN_TAGS.isdisjoint(open_tags))
        page.elements.append(Element(stack[-1], tag, path, aside))
        stack.append(len(page.elements) - 1)
        open_tags.append(tag)
    line.append(source[at:])
    flush()
    return page


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Elements and blocks by host: the hashed paths down to them, a hash of the text
    for blocks, the number of pages that have them, and a hash of their occurrence vector."""
    for batch in batches:
        found: dict[tuple, list[int]] = {}
        for host, number, source in zip(*(batch.column(i).to_pylist() for i in range(3))):
            page = read_page(source or "")
            if len(page.elements) == 1:
                continue  # no elements: no page of the template
            chains: list[tuple[int, ...]] = []
            counts: dict[tuple, int] = {}
            for element in page.elements:
                above = chains[element.parent] if element.parent >= 0 else ()
                chains.append(above if above and above[-1] == element.path else (*above, element.path))
                counts[chains[-1], None] = counts.get((chains[-1], None), 0) + 1
            for at, text in page.blocks:
                token = chains[at], _hashed(text)
                counts[token] = counts.get(token, 0) + 1
            marks = mixed(np.fromiter(counts.values(), np.uint64) + np.uint64(number & ((1 << 64) - 1))) >> np.uint64(32)
            for token, mark in zip(counts, marks.tolist()):
                entry = found.setdefault((host, *token), [0, 0])
                entry[0] += 1
                entry[1] += mark
        columns = [*zip(*found)] or [(), (), ()]
        kinds = [pa.string(), pa.list_(pa.int64()), pa.int64()]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
        arrays += [pa.array(n, pa.int64()) for n in [*zip(*found.values())] or [(), ()]]
        yield pa.record_batch(arrays, ["host", "chain", "text", "pages", "vector"])


def site_templates(pages: DataFrame, least_pages: int = 4, least_share: float = 0.01) -> DataFrame:
    """``host, fixed``: hashed paths of the elements that say the same on all pages that have them.

    ``pages`` has the columns host, page and html. A class is valid from ``least_pages``
    pages and ``least_share`` of its host's pages on. A host thus has at most as many
    paths as ``1 / least_share`` of its pages have elements on average.
    """
    tokens = pages.mapInArrow(_tokens, "host string, chain array<long>, text long, pages long, vector long")
    classes = materialize(
        tokens.groupBy("host", "chain", "text").agg(F.sum("pages").alias("pages"), F.sum("vector").alias("vector")), "page-classes"
    )
    elements = classes.filter("text is null").select("host", F.element_at("chain", -1).alias("path"), "pages", "vector")
    sizes = elements.filter("path = 0").select("host", F.col("pages").alias("whole"))
    below = (
        classes.filter("text is not null")
        .select("host", F.explode("chain").alias("path"), F.struct("pages", "vector").alias("class"))
        .groupBy("host", "path")
        .agg(F.min("class").alias("first"), F.max("class").alias("last"))
    )
    valid = elements.join(sizes, "host").filter((F.col("pages") >= least_pages) & (F.col("pages") >= least_share * F.col("whole")))
    own = F.struct("pages", "vector")
    fixed = valid.join(below, ["host", "path"]).filter((own == F.col("first")) & (own == F.col("last")))
    return fixed.groupBy("host").agg(F.collect_list("path").alias("fixed"))


def page_text(source: str, fixed: frozenset[int] = frozenset()) -> str:
    """The article's blocks, one a line.

    A page's ``article`` elements are read, or ``main`` where it has none or where only
    that holds the title (``h1``), or else the whole page. Left out is what markup sets aside and
    what the site's template fixes. Elements around the article are neither, nor are
    those around the title that hold most of the text. Where the template would
    leave no more than a title, as on a site of equal pages, it is not applied.
    """
    page = read_page(source)
    sizes = [0] * len(page.elements)
    for at, text in page.blocks:
        sizes[at] += len(text)
    holds_title, holds_main = [False] * len(sizes), [False] * len(sizes)
    for at in range(len(sizes) - 1, -1, -1):
        element = page.elements[at]
        holds_title[at] |= element.tag == "h1"
        if element.parent >= 0:
            sizes[element.parent] += sizes[at]
            holds_title[element.parent] |= holds_title[at]
            holds_main[element.parent] |= holds_main[at] or (element.tag in _MAIN_TAGS and not element.aside)
    within: dict[str, list[bool]] = {tag: [] for tag in _MAIN_TAGS}
    aside, template = [], []
    for at, element in enumerate(page.elements):
        up = element.parent
        around = holds_main[at] or (holds_title[at] and 2 * sizes[at] > sizes[0])
        aside.append((element.aside and not around) or (up >= 0 and aside[up]))
        own = element.path in fixed and not holds_title[at] and not holds_main[at] and element.tag not in _MAIN_TAGS
        template.append(own or (up >= 0 and template[up]))
        for tag, inside in within.items():
            inside.append((element.tag == tag and not aside[at]) or (up >= 0 and inside[up]))
    titled = {tag: any(i and e.tag == "h1" for i, e in zip(inside, page.elements)) for tag, inside in within.items()}
    slot = within["article"]
    if not any(slot) or (titled["main"] and not titled["article"]):
        slot = within["main"] if any(within["main"]) else [True] * len(sizes)
    blocks = [(at, text) for at, text in page.blocks if slot[at] and not aside[at]]
    open_blocks = [(at, text) for at, text in blocks if not template[at]]
    if any(page.elements[at].tag != "h1" for at, _ in open_blocks):
        blocks = open_blocks
    return "\n".join(text for _, text in blocks)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sources, fixed = batch.column("html").to_pylist(), batch.column("fixed").to_pylist()
        texts = [page_text(source or "", frozenset(paths or ())) for source, paths in zip(sources, fixed)]
        yield pa.record_batch([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])


def main_texts(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """``id, url, text`` for every page: the text of its article.

    Pages of a host are compared with each other; those without a url are one
    group. A null or empty page has an empty text, repeated rows are kept, pages of any
    length are read whole, and an empty table gives an empty one. Other columns are not read.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(host.alias("host"), F.xxhash64(key, url).alias("page"), F.col(key).alias("id"), F.col(url).alias("url"), F.col(source).alias("html"))
    templates = materialize(site_templates(rows.select("host", "page", "html")), "page-templates")
    kind = pages.schema[key].dataType.simpleString()
    return rows.drop("page").join(templates, "host", "left").mapInArrow(_extract, f"id {kind}, url string, text string")
