"""Main text of web pages by wrapper induction.

Pages of one host share a template. For every host and page layout one small page becomes the
wrapper; every other page's element tree is aligned with it by simple tree matching. What stands in
the same place of the wrapper on many pages and hardly ever changes is template; places whose text
varies, and elements that the wrapper doesn't have, are content. Regions that pages mark as menus,
adverts, comments and the like are template whatever they say.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

# A place is template if its text takes at most this share of different values over pages with
# different articles, and at least so many such pages have the place.
MAX_VARIETY = 0.2
MIN_PAGES = 5

# Elements without end tags, elements whose text is never shown, and elements that start a block.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset(
    "title script style noscript template svg math iframe object canvas audio video select textarea button".split()
)
BLOCKS = frozenset(
    "html head body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tfoot"
    " tr td th caption figure figcaption address details summary hr nav header footer aside form fieldset dialog menu"
    " center".split()
)
# Start tags that end open elements of the first kinds, unless one of the second kinds lies between.
_ITEM_ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
    "td": ("td th", "tr table"), "th": ("td th", "tr table"), "tbody": ("thead tbody tfoot tr td th", "table"),
    "tfoot": ("thead tbody tfoot tr td th", "table"), "body": ("head", "html"),
}
CLOSES = {tag: (frozenset(ends.split()), frozenset(limits.split())) for tag, (ends, limits) in _ITEM_ENDS.items()}
_PARAGRAPH, _PARAGRAPH_LIMITS = frozenset(("p",)), frozenset(("td", "th", "caption"))

# Regions that are no article text: elements, ARIA roles, and words in a class or id.
TEMPLATE_TAGS = frozenset("nav footer aside form dialog menu".split())
TEMPLATE_ROLES = frozenset("navigation banner contentinfo complementary search alert dialog menu form".split())
TEMPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer form gdpr login masthead menu menus modal nav navbar navigation newsletter notice notices pagination"
    " pager popup promo promoted related replies respond search share sharing sidebar signup skip social sponsor"
    " sponsored subscribe subscription teaser toolbar widget".split()
)
# A class such as "has-sidebar" describes what lies inside an element, not the element.
_ABOUT_OTHERS = frozenset("has with without no".split())
ARTICLE_MARKS = frozenset(("article", "main"))
_NAME_WORD = re.compile(r"[a-z]+")


@dataclass
class Node:
    """An element that starts a block; inline elements leave only their text."""

    label: str
    region: str  # "template", "article" or ""
    children: list[Node] = field(default_factory=list)
    # Own text, in pieces between children: (number of children before it, text).
    texts: list[tuple[int, str]] = field(default_factory=list)


def _region(tag: str, attrs: dict[str, str | None], in_article: bool) -> str:
    if tag in ("html", "head", "body"):
        return ""
    words: set[str] = set()
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split():
        parts = _NAME_WORD.findall(name)
        if parts and parts[0] not in _ABOUT_OTHERS:
            words.update(parts)
    role = (attrs.get("role") or "").lower()
    # The header of a page is template, the header of an article holds its title.
    header = not in_article and (tag == "header" or "header" in words)
    if header or tag in TEMPLATE_TAGS or role in TEMPLATE_ROLES or words & TEMPLATE_WORDS or "hidden" in attrs:
        return "template"
    return "article" if tag in ARTICLE_MARKS or role in ARTICLE_MARKS else ""


class _TreeBuilder(HTMLParser):
    """Builds the tree of block elements, mending what browsers mend: open paragraphs and items."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("", "")
        self.open: list[tuple[str, Node]] = [("", self.root)]
        self.hidden: list[str] = []
        self.articles = 0
        self.text: list[str] = []

    def _flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            node = self.open[-1][1]
            node.texts.append((len(node.children), text))

    def _end(self, at: int) -> None:
        self._flush()
        self.articles -= sum(node.region == "article" for _, node in self.open[at:])
        del self.open[at:]

    def _end_open(self, ends: frozenset[str], limits: frozenset[str]) -> None:
        """End the open elements of the kinds ``ends`` that lie inside the nearest limit."""
        outermost = None
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in limits:
                break
            if self.open[at][0] in ends:
                outermost = at
        if outermost:
            self._end(outermost)

    def handle_starttag(self, tag, attrs):
        if self.hidden:
            if tag == self.hidden[0]:
                self.hidden.append(tag)
        elif tag in HIDDEN:
            self.text.append(" ")
            self.hidden.append(tag)
        elif tag in ("br", "img", "input"):
            self.text.append(" ")
        elif tag in BLOCKS and not (tag in ("html", "body") and any(t == tag for t, _ in self.open)):
            self._end_open(_PARAGRAPH, _PARAGRAPH_LIMITS)
            if tag in CLOSES:
                self._end_open(*CLOSES[tag])
            self._flush()
            named = dict(attrs)
            region = _region(tag, named, self.articles > 0)
            if region == "article" or tag == "h1":
                # Some sites wrap the whole page in a form.
                for _, node in (o for o in self.open if o[0] == "form"):
                    node.region = ""
            node = Node(" ".join([tag, *sorted((named.get("class") or "").split())]), region)
            self.open[-1][1].children.append(node)
            if tag not in VOID:
                self.open.append((tag, node))
                self.articles += region == "article"

    def handle_startendtag(self, tag, attrs):
        # A slash doesn't end an element in HTML.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.hidden:
            if tag == self.hidden[0]:
                self.hidden.pop()
        elif tag in BLOCKS:
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] == tag:
                    return self._end(at)

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)


def parse(html: str | None) -> Node:
    """The tree of a page's block elements; any text makes a tree, be it HTML or not."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    builder._flush()
    return builder.root


def _walk(root: Node) -> Iterator[tuple[Node, int]]:
    """All nodes with their depth, parents first."""
    todo = [(root, 0)]
    while todo:
        node, depth = todo.pop()
        yield node, depth
        todo.extend((child, depth + 1) for child in reversed(node.children))


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def outline(root: Node) -> list[tuple[int, str]]:
    """Depth and label of every node, parents first; a node is numbered by its place here."""
    return [(depth, node.label) for node, depth in _walk(root)]


def _tree(labels: str) -> list[Node]:
    """The nodes of an outline written as JSON."""
    nodes: list[Node] = []
    above: list[Node] = []
    for depth, label in json.loads(labels):
        node = Node(label, "")
        del above[depth:]
        if above:
            above[-1].children.append(node)
        above.append(node)
        nodes.append(node)
    return nodes


def match_trees(page: Node, wrapper: Node) -> list[tuple[Node, Node]]:
    """Pairs of nodes that simple tree matching aligns, the two roots first.

    The best alignment of two child lists keeps their order and has the most aligned nodes below.
    """
    scores: dict[tuple[int, int], tuple[int, np.ndarray | None]] = {}

    def ready(a: Node, b: Node) -> list[tuple[Node, Node]]:
        """Pairs of inner children still to be scored."""
        return [
            (x, y) for y in b.children if y.children for x in a.children
            if x.children and x.label == y.label and (id(x), id(y)) not in scores
        ]

    todo = [(page, wrapper)]
    while todo:
        a, b = todo[-1]
        if (id(a), id(b)) in scores:
            todo.pop()
            continue
        if missing := ready(a, b):
            todo.extend(missing)
            continue
        todo.pop()
        best = np.zeros((len(b.children) + 1, len(a.children) + 1), np.int32)
        labels = np.array([x.label for x in a.children], object)
        for i, y in enumerate(b.children, 1):
            gain = (labels == y.label).astype(np.int32)
            if y.children:
                for j in np.flatnonzero(gain):
                    gain[j] = scores.get((id(a.children[j]), id(y)), (1, None))[0]
            meets = np.where(gain > 0, best[i - 1, :-1] + gain, 0)
            best[i, 1:] = np.maximum(best[i - 1, 1:], meets)
            np.maximum.accumulate(best[i], out=best[i])
        scores[id(a), id(b)] = int(best[-1, -1]) + 1, best
    pairs, todo = [], [(page, wrapper)]
    while todo:
        a, b = todo.pop()
        pairs.append((a, b))
        best = scores.get((id(a), id(b)), (1, None))[1]
        if best is None:
            continue
        i, j = len(b.children), len(a.children)
        while i and j:
            if best[i, j] == best[i, j - 1]:
                j -= 1
            elif best[i, j] == best[i - 1, j]:
                i -= 1
            else:
                i, j = i - 1, j - 1
                todo.append((a.children[j], b.children[i]))
    return pairs


@lru_cache(maxsize=4096)
def aligned(page: str, wrapper: str) -> dict[int, int]:
    """For the outlines of a page and a wrapper: the wrapper's node for every page node that has one."""
    trees = _tree(page), _tree(wrapper)
    numbers = [{id(node): k for k, node in enumerate(tree)} for tree in trees]
    return {numbers[0][id(a)]: numbers[1][id(b)] for a, b in match_trees(trees[0][0], trees[1][0])}


def main_text(page: Node, wrapper: str | None = None, template: list[int] | None = None) -> str:
    """Join the text blocks of a page that belong neither to the template nor to a marked region."""
    dropped: set[int] = set()
    if template:
        known = aligned(json.dumps(outline(page)), wrapper)
        dropped = {id(node) for k, (node, _) in enumerate(_walk(page)) if known.get(k) in template}
    blocks: list[tuple[bool, str]] = []
    todo: list[tuple[Node | str, bool]] = [(page, False)]
    while todo:
        item, in_article = todo.pop()
        if isinstance(item, str):
            blocks.append((in_article, item))
        elif item.region != "template":
            in_article = in_article or item.region == "article"
            parts: list[Node | str] = []
            done = 0
            for before, text in item.texts:
                parts += item.children[done:before]
                done = before
                if id(item) not in dropped:
                    parts.append(text)
            parts += item.children[done:]
            todo.extend((part, in_article) for part in reversed(parts))
    marked = any(inside for inside, _ in blocks)
    return "\n".join(text for inside, text in blocks if inside or not marked)


def _outlined(html: Column) -> Column:
    kind = (
        "struct<layout: long, size: long, labels: string, article: long, texts: array<struct<node: int, text: long>>>"
    )

    @F.arrow_udf(kind)
    def outline_all(pages: pa.Array) -> pa.Array:
        rows = []
        for page in pages:
            root = parse(page.as_py())
            lines = outline(root)
            own = [(k, "\n".join(t for _, t in node.texts)) for k, (node, _) in enumerate(_walk(root)) if node.texts]
            rows.append({
                # Pages with the same kinds of elements near the root have one layout.
                "layout": _hash(repr(sorted({line for line in lines if line[0] <= 3}))),
                "size": len(lines),
                "labels": json.dumps(lines),
                # The longest text tells different articles apart from copies of one.
                "article": _hash(max((t for _, t in own), key=lambda t: (len(t), t), default="")),
                "texts": [{"node": k, "text": _hash(t)} for k, t in own],
            })
        return pa.array(rows, _OUTLINE)

    return outline_all(html)


_TEXT = pa.struct({"node": pa.int32(), "text": pa.int64()})
_OUTLINE = pa.struct(
    {"layout": pa.int64(), "size": pa.int64(), "labels": pa.string(), "article": pa.int64(), "texts": pa.list_(_TEXT)}
)


def _places(labels: Column, wrapper: Column) -> Column:
    """The wrapper's node for every node of a page, or null."""

    @F.arrow_udf("array<int>")
    def place_all(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
        out = []
        for page, wrapper in zip(pages, wrappers):
            known = aligned(page.as_py(), wrapper.as_py())
            out.append([known.get(k) for k in range(max(known) + 1)])
        return pa.array(out, pa.list_(pa.int32()))

    return place_all(labels, wrapper)


def _main_text(html: Column, labels: Column, template: Column) -> Column:
    @F.arrow_udf("string")
    def extract(pages: pa.Array, wrappers: pa.Array, templates: pa.Array) -> pa.Array:
        rows = zip(pages, wrappers, templates)
        return pa.array([main_text(parse(p.as_py()), w.as_py(), t.as_py()) for p, w, t in rows], pa.string())

    return extract(html, labels, template)


def host_of(url: Column) -> Column:
    """The host name of an address in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def induce_wrappers(pages: DataFrame, max_variety: float = MAX_VARIETY, min_pages: int = MIN_PAGES) -> DataFrame:
    """One wrapper per ``host``: its outline as ``wrapper`` and the numbers of its ``template`` elements.

    ``pages`` has ``host`` and ``html``. The wrapper is the smallest page of the host's commonest
    layout. Texts are compared by hashes, and only sketches of how many differ leave a task, so a
    host may have any number of pages.
    """
    outlined = stored(pages.select("host", _outlined(F.col("html")).alias("o")).select("host", "o.*"))
    layouts = outlined.groupBy("host", "layout").agg(
        F.count(F.lit(1)).alias("pages"), F.min_by("labels", F.struct("size", "labels")).alias("wrapper")
    )
    wrappers = stored(layouts.groupBy("host").agg(F.max_by("wrapper", F.struct("pages", "layout")).alias("wrapper")))
    placed = outlined.join(wrappers, "host").withColumn("places", _places(F.col("labels"), F.col("wrapper")))
    template = (
        placed.select("host", "article", "places", F.inline("texts"))
        .select("host", "article", "text", F.get("places", F.col("node")).alias("place"))
        .where("place is not null")
        .groupBy("host", "place")
        .agg(F.approx_count_distinct("text").alias("texts"), F.approx_count_distinct("article").alias("articles"))
        .where((F.col("articles") >= min_pages) & (F.col("texts") <= F.greatest(F.lit(1), max_variety * F.col("articles"))))
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("place")).alias("template"))
    )
    return stored(wrappers.join(template, "host", "left"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``, one row per input row.

    The text is that of the article, without menus, headers, footers, sidebars, notices, adverts,
    forms, scripts and reader comments. Every block is one line, in page order, with single spaces.

    * Null, empty and textless pages have an empty text. Text without any markup is kept.
    * Broken HTML is read as browsers read it: missing end tags are added, stray ones ignored.
    * Pages without a host are compared with each other; a host with few pages has no learned
      template, so only marked regions are left out.
    * Repeated pages count once when the template is learned, and each is returned.
    """
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    wrappers = induce_wrappers(pages.select("host", "html"))
    text = _main_text(F.col("html"), F.col("wrapper"), F.col("template"))
    found = pages.join(wrappers, "host", "left").select("page_id", "url", text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return extract_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
