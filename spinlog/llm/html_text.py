"""Main text of web pages, with the templates of their sites removed."""

from __future__ import annotations

import hashlib
import html
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinlog.session import job_dir

_MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|[!?][^>]*>)""", re.DOTALL)
_RAW = {t: re.compile(rf"</{t}\s*>", re.IGNORECASE) for t in ("script", "style", "textarea", "title", "noscript", "template", "iframe")}
_ATTRIBUTE = re.compile(r"""(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open paragraph, and elements that end one of their own kind.
_ENDS_P = frozenset("address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
_ENDS_SAME = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_SCOPES = frozenset("article aside body div footer form header li main nav ol section table td th ul".split())

#: Elements and names of classes, ids and roles that never hold main text.
_NEVER = frozenset("nav footer aside button select head menu dialog svg canvas object audio video".split()) | frozenset(_RAW)
_NEVER_NAMED = re.compile(r"(?i)(?:^|[\s_-])(?:breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|nav|navbar|navigation|newsletter|notice|related|replies|respond|skip|sponsor\w*|subscribe|complementary|contentinfo)(?:$|[\s_-])")
#: Those that don't hold it either, unless most of the page lies inside: then they are
#: named for what the page has besides its text, or are a form around everything.
_RARELY_NAMED = re.compile(r"(?i)(?:^|[\s_-])(?:ad|ads|advert\w*|banner|masthead|modal|popup|promo|search|share|sharing|sidebar|social|toolbar|widget)(?:$|[\s_-])")
_MAIN = frozenset(("article", "main"))
_CONTAINERS = frozenset(("div", "section", "ul", "ol", "table", "article", "main"))
#: How far an element is from main text.
_TEXT, _RARE, _OTHER = range(3)


@dataclass(slots=True, eq=False)
class Element:
    """An element: its opening tag and children (texts as written, and elements),
    and what its name and attributes say about it. ``letters`` counts its text but
    for parts that never are main text. ``skipped`` elements are left out, and
    ``has_main`` tells whether an article or main element lies inside otherwise."""

    tag: str
    opening: str = ""
    parent: Element | None = None
    kind: int = _TEXT
    letters: int = 0
    skipped: bool = False
    has_main: bool = False
    digest: int = 0
    children: list[str | Element] = field(default_factory=list)


def _kind(tag: str, names: str, in_main: bool) -> int:
    if tag in _NEVER or (tag == "header" and not in_main) or (names and tag not in _MAIN and _NEVER_NAMED.search(names)):
        return _OTHER
    if tag == "form" or (names and tag not in _MAIN and _RARELY_NAMED.search(names)):
        return _RARE
    return _TEXT


def parse(source: str) -> list[Element]:
    """A page's elements in the order they open, the root first. Unclosed elements
    end where their parent ends or where HTML ends them implicitly; stray end tags
    are skipped. Takes time in proportion to the source, however broken it is."""
    root = Element("html")
    elements, stack, at = [root], [root], 0
    # Where in the stack elements of each name are, and those that others can't cross.
    places: defaultdict[str, list[int]] = defaultdict(lambda: [0])
    blocks, scopes = [0], [0]

    def close(depth: int) -> None:
        while len(stack) > depth:
            tag = stack.pop().tag
            places[tag].pop()
            if tag not in _INLINE:
                blocks.pop()
            if tag in _SCOPES:
                scopes.pop()

    while at < len(source):
        m = _MARKUP.search(source, at)
        text = source[at : m.start() if m else len(source)]
        if text:
            stack[-1].children.append(text)
        if not m:
            break
        at, tag = m.end(), (m[2] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if m[1]:
            depth = places[tag][-1]
            if depth and (tag not in _INLINE or depth > blocks[-1]):
                close(depth)
            continue
        ends = ("p",) if tag in _ENDS_P else _ENDS_SAME.get(tag, ())
        depth = max((places[t][-1] for t in ends), default=0)
        if depth and depth >= scopes[-1]:
            close(depth)
        names = " ".join(a.strip("\"'") for a in _ATTRIBUTE.findall(m[3])) if m[3] else ""
        in_main = any(places[t][-1] for t in _MAIN)
        element = Element(tag, m[0], stack[-1], _kind(tag, names, in_main))
        stack[-1].children.append(element)
        elements.append(element)
        if tag in _RAW:
            end = _RAW[tag].search(source, at)
            at = end.end() if end else len(source)
        elif tag not in _VOID and not m[3].endswith("/"):
            for kept in (places[tag], *([blocks] if tag not in _INLINE else ()), *([scopes] if tag in _SCOPES else ())):
                kept.append(len(stack))
            stack.append(element)
    return elements


def _judge(elements: list[Element]) -> None:
    """Decides which elements are left out, and hashes all subtrees."""
    root = elements[0]
    for e in reversed(elements):
        texts = [" ".join(c.split()) if isinstance(c, str) else c.digest.to_bytes(8, "little", signed=True).hex() for c in e.children]
        e.digest = int.from_bytes(hashlib.blake2b("\0".join([e.opening, *texts]).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
        e.letters += sum(len(t) for t, c in zip(texts, e.children, strict=True) if isinstance(c, str))
        if e.parent and e.kind != _OTHER:
            e.parent.letters += e.letters
    for e in elements:
        e.skipped = e.kind == _OTHER or (e.kind == _RARE and 2 * e.letters <= root.letters)
    _find_main(elements)


def _find_main(elements: list[Element]) -> None:
    for e in reversed(elements):
        if e.parent and not e.skipped and (e.has_main or e.tag in _MAIN):
            e.parent.has_main = True


@dataclass(slots=True)
class PageText:
    """A page's blocks of text, and the subtrees that may belong to its site's
    template: the hash of each, its first block and the one after its last."""

    blocks: list[str] = field(default_factory=list)
    subtrees: list[int] = field(default_factory=list)
    first: list[int] = field(default_factory=list)
    last: list[int] = field(default_factory=list)


def page_text(source: str) -> PageText:
    """Text blocks of the page in order, without elements that are something else.
    Where the page has an article or main element, only text inside it counts.

    If nothing is left, the longest article is the page's text, whatever the
    elements around it are called."""
    elements = parse(source)
    _judge(elements)
    found = _blocks(elements[0])
    if not found.blocks:
        longest = max((e for e in elements if e.tag in _MAIN), key=lambda e: e.letters, default=None)
        if longest:
            while longest:
                longest.skipped, longest = False, longest.parent
            _find_main(elements)
            found = _blocks(elements[0])
    return found


def _blocks(root: Element) -> PageText:
    out, parts = PageText(), []

    def end_block() -> None:
        block = " ".join("".join(parts).split())
        parts.clear()
        if block:
            out.blocks.append(block)

    # Numbers in the list say which subtree ends there; -1 is one that isn't noted.
    todo: list[tuple[str | Element | int, bool]] = [(root, not root.has_main)]
    while todo:
        node, inside = todo.pop()
        if isinstance(node, str):
            if inside:
                parts.append(html.unescape(node))
        elif isinstance(node, int):
            end_block()
            if node >= 0:
                out.last[node] = len(out.blocks)
        elif node.skipped:
            if node.tag not in _INLINE and node.tag not in _RAW:
                end_block()
        elif inside or node.has_main or node.tag in _MAIN:
            if node.tag == "br":
                parts.append(" ")
            if node.tag not in _INLINE:
                end_block()
                # Neither what holds the main element nor running text inside it is a template.
                noted = node is not root and not node.has_main and node.tag not in _MAIN and (not root.has_main or node.tag in _CONTAINERS)
                todo.append((len(out.subtrees) if noted else -1, False))
                if noted:
                    out.subtrees.append(node.digest)
                    out.first.append(len(out.blocks))
                    out.last.append(len(out.blocks))
            inside = inside or node.tag in _MAIN
            todo += [(c, inside) for c in reversed(node.children)]
    end_block()
    return out


def without_template(page: PageText, template: frozenset[int] = frozenset()) -> str:
    """The page's blocks, one a line, but for those in subtrees of the template."""
    cut: set[int] = set()
    end = 0
    for subtree, first, last in zip(page.subtrees, page.first, page.last, strict=True):
        # Subtrees come in the order they open, so what lies in one cut already is passed over.
        if subtree in template and last > end:
            cut.update(range(max(first, end), last))
            end = last
    return "\n".join(b for i, b in enumerate(page.blocks) if i not in cut)


def main_text(source: str) -> str:
    """The main text of a single page, whose site is not known."""
    return without_template(page_text(source))


def _host(url: str) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


_PARSED = T.StructType([T.StructField("__blocks", T.ArrayType(T.StringType())), T.StructField("__subtrees", T.ArrayType(T.LongType())), *(T.StructField(n, T.ArrayType(T.IntegerType())) for n in ("__first", "__last"))])
_ARROW = [pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32())]


def extract_text(pages: DataFrame, min_pages: int = 10, page_id: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """Puts ``text``, the main text of each page, and ``n_chars`` in the place of its
    source.

    Subtrees of elements are hashed and counted per host. Those that recur on
    ``min_pages`` or more different pages of a host are its template and are cut
    out. Copies of one page count once, so a page that a site serves under many
    addresses is not its own template. Elements that name themselves as menus,
    adverts, forms, comments and the like go on every page, since a host may have
    too few pages to show its template.

    Pages are parsed once; their text blocks are written below
    ``spark.checkpoint.dir`` and only these are joined with the templates. Parsing
    takes time in proportion to a page's length.

    A null or empty page has empty text; pages without url form one host. A page
    without ``page_id`` keeps its site's template. Repeated rows stay. An empty
    table gives an empty table. Columns ``text`` and ``n_chars`` are replaced.
    """
    kept = [f for f in pages.schema if f.name not in ("text", "n_chars", source)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_text(p.as_py() or "") for p in batch.column("__source")]
            columns = zip(*((p.blocks, p.subtrees, p.first, p.last) for p in found), strict=True) if found else [[]] * 4
            arrays = [pa.array(c, kind) for c, kind in zip(columns, _ARROW, strict=True)]
            names = [*(f.name for f in kept), "__host", "__content"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *arrays], names=[*names, *_PARSED.names])

    about = [_host(url).alias("__host"), F.xxhash64(source).alias("__content")]
    inputs = pages.select(*(F.col(f"`{f.name}`") for f in kept), *about, F.col(source).alias("__source"))
    schema = T.StructType([*kept, T.StructField("__host", T.StringType()), T.StructField("__content", T.LongType()), *_PARSED])
    path = os.path.join(job_dir(pages.sparkSession, "page-text"), "blocks")
    inputs.mapInArrow(read, schema).write.option("compression", "zstd").parquet(path)
    parsed = pages.sparkSession.read.schema(schema).parquet(path)

    found = parsed.select(F.col(page_id).alias("__page"), "__host", "__content", F.explode("__subtrees").alias("subtree"))
    recurring = found.select("__host", "subtree", "__content").distinct().groupBy("__host", "subtree").count().where(F.col("count") >= min_pages)
    # A subtree of a very large host would meet all its pages in one task. Repeated this
    # often, the recurring subtrees are still no more than the found ones.
    part = F.pmod(F.xxhash64("__page"), F.lit(min_pages))
    recurring = recurring.select("__host", "subtree", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(min_pages - 1).cast("long"))).alias("part"))
    templates = found.withColumn("part", part).join(recurring, ["__host", "subtree", "part"]).groupBy("__page").agg(F.collect_set("subtree").alias("__template"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = zip(*(batch.column(n).to_pylist() for n in (*_PARSED.names, "__template")), strict=True)
            texts = [without_template(PageText(*page), frozenset(template or ())) for *page, template in pages]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(texts, pa.string())], names=[*(f.name for f in kept), "text"])

    # Only pages with such subtrees can hold a template; the others aren't shuffled.
    blocks, some = parsed.drop("__host", "__content"), F.size("__subtrees") > 0
    joined = blocks.where(some).join(templates, F.col(page_id) == F.col("__page"), "left").drop("__page")
    every = joined.union(blocks.where(~some).withColumn("__template", F.lit(None).cast("array<bigint>")))
    return every.mapInArrow(cut, T.StructType([*kept, T.StructField("text", T.StringType())])).withColumn("n_chars", F.char_length("text").cast("long"))
