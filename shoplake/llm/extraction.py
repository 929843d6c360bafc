"""Main text of web pages by site style trees.

The element trees of a host's pages are merged into one: elements with the same
chain of tags and classes are one node of it. A node matters if its pages
differ there, in the kinds of elements below it (presentation) or in the text
(content): the entropy of either over the pages, scaled to 1, is its importance.
What a site repeats on page after page has next to none, and goes from each
page, also from within its article; only headings, table heads and other labels
stay there, which articles of a kind share. Pages with the same main text
count once, however often a site stores them. What a part's importance means depends on the
host: where pages are near copies of each other, all of their text repeats and none of it
is boilerplate, so a part goes only if it matters far less than the host's text does on
average. A few pages say little, so every part starts as important and has to be seen
repeating. HTML itself also says what some
elements are for: menus, footers, asides, forms and the like never matter, and
neither do elements whose class, role or id is the name of such a purpose. A
name that only contains such a word, as ``has-sidebar`` or ``related-work``, says
nothing, and nor does an id that was made from a heading.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import pieces, stored, table

#: Elements without content, elements that don't interrupt a line, and elements whose content is no text to read.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
UNREAD = set("head script style noscript template iframe object svg canvas audio video map math select button textarea datalist".split())
#: Elements for everything around the main text, and words for it in classes, ids and roles.
AROUND = set("nav footer aside form menu dialog search".split())
PURPOSES = set("""ad ads adv advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion cookie cookies
consent gdpr notice notices notification alert popup modal overlay newsletter subscribe subscription signup login paywall nav navbar
navigation menu menubar breadcrumb breadcrumbs sidebar widget widgets related recommended recommendations share sharing social
comment comments disqus reply replies respond footer contentinfo complementary copyright pagination pager toolbar search dialog""".split())
#: Words that may stand beside a purpose in its name, as in ``site-footer``, and those that may only follow it, as in ``comment-body``.
PLACES = set("""area articles bar block bottom box button buttons col column container desktop entry fixed floating form global group inline inner
item items left link links list lower main mobile module outer page panel post posts primary right row secondary section site slot small
sticky stories text title top unit upper wide wrap wrapper""".split())
DETAILS = set("author avatar body content header meta".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that belong to the text around them, so that an article keeps them even if others have the same.
LABELS = HEADINGS | INLINE | set("header hgroup thead tbody tfoot tr th td caption colgroup li dt dd figcaption legend summary".split())
#: Elements that end when one of the same kind begins.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "body": {"head"}}
SCOPES = set("ul ol table dl article section div main body html".split())
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe)\b[^>]*+>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[a-z/!?][^>]*+>""", re.I | re.S)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: A part of a page goes if it matters less than this share of what the host's text matters on average.
LEAST = 0.3
#: Pages that a part is taken to matter on before any is seen; the more pages there are, the less these count.
ASSUMED = 2


@lru_cache(maxsize=10_000)
def purpose(names: str) -> bool:
    """Whether one of the names, parted by white space, stands for something around the text."""
    for name in names.split():
        words = [w.lower() for w in WORD.findall(name)]
        if not PURPOSES.isdisjoint(words) and PURPOSES | PLACES >= set(words) - (DETAILS if words[0] in PURPOSES else set()):
            return True
    return False


@dataclass
class Node:
    """An element of a page: its chain of tags and classes as a hash, and what HTML says of it.

    It may be around the text by its tag or name, be the main part, or be a frame that holds the main part or the page.
    """

    tag: str
    parent: int
    path: int
    around: bool = False
    named: bool = False
    main: bool = False
    frame: bool = False
    below: list[int] = field(default_factory=list)


def headings(nodes: list[Node], texts: list[tuple[int, str]]) -> list[str]:
    """Text of the first heading of each element; empty where there is none."""
    under, first, text = [0] * len(nodes), [0] * len(nodes), {0: []}
    for i, node in enumerate(nodes):
        under[i] = i if node.tag in HEADINGS else under[node.parent] if i else 0
    for i in range(len(nodes) - 1, 0, -1):  # children come after their parents, and the first of them has the last say
        first[i] = i if nodes[i].tag in HEADINGS else first[i]
        first[nodes[i].parent] = first[i] or first[nodes[i].parent]
    for i, t in texts:
        if under[i]:
            text.setdefault(under[i], []).append(t)
    return ["".join(text.get(i, ())) for i in first]


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The page's elements, and its text in order as (element, text); a text of a line break parts blocks.

    Takes time in proportion to the page, however broken its markup is.
    """
    nodes, texts, ids, at, end, m = [Node("", -1, 0)], [], {}, 0, 0, None
    open_ = Counter()  # elements of each tag that the present place is in
    marked = html.rfind(">") + 1  # no element begins after it

    def close(up: int) -> int:
        """Leave all elements up to ``up``."""
        now = at
        while now != up:
            open_[nodes[now].tag] -= 1
            now = nodes[now].parent
        return up

    for m in MARKUP.finditer(html, 0, marked):
        if m.start() > end:
            texts.append((at, unescape(html[end : m.start()])))
        end = m.end()
        closing, tag = m[2], (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            texts.append((at, "\n"))
        if closing:
            if open_[tag]:
                up = at
                while nodes[up].tag != tag:
                    up = nodes[up].parent
                at = close(nodes[up].parent)
        elif tag not in VOID:
            up, top, left = at, at, sum(open_[t] for t in SIBLINGS.get(tag, ()))
            while left and up > 0 and nodes[up].tag not in SCOPES - SIBLINGS[tag]:
                if nodes[up].tag in SIBLINGS[tag]:
                    top, left = nodes[up].parent, left - 1
                up = nodes[up].parent
            at = close(top)
            named = [(kind.lower(), a or b or c) for kind, a, b, c in NAMED.findall(m[4])] if "=" in m[4] else []
            names = [n for _, n in named]
            node = Node(tag, at, xxhash.xxh3_64_intdigest(f"{nodes[at].path} {tag} {' '.join(names)}") >> 1)
            node.around = tag in AROUND or tag in UNREAD
            if tag not in ("html", "body", "main"):
                node.named = any(kind != "id" and purpose(n) for kind, n in named)
                if not node.named and tag not in HEADINGS:
                    ids.update((len(nodes), n) for kind, n in named if kind == "id" and purpose(n))
            node.frame = tag in ("html", "body")
            nodes[at].below.append(len(nodes))
            nodes.append(node)
            if not m[4].endswith("/") or tag in INLINE or tag in SCOPES:
                at = len(nodes) - 1
                open_[tag] += 1
    # A comment or script that never ends takes the rest of the page with it.
    unended = m and end == marked and (m[0].startswith("<!--") and not m[0].endswith("-->") or m[1] and not re.search(r"</[a-z]+\s*>\Z", m[0][-99:], re.I))
    if end < len(html) and not unended:
        texts.append((at, unescape(html[end:].partition("<!--")[0])))
    titles = headings(nodes, texts) if ids else []
    for i, name in ids.items():
        nodes[i].named = WORD.findall(name.lower()) != WORD.findall(titles[i].lower())
    around_main = {0}
    for node in nodes:
        node.main = node.tag in ("article", "main") and not node.named
        node.frame |= node.main
        up = node.parent
        while node.main and up not in around_main:  # a frame around the article is no sidebar, whatever its classes say
            nodes[up].named, nodes[up].frame = False, True
            around_main.add(up)
            up = nodes[up].parent
    return nodes, texts


def read(nodes: list[Node], texts: list[tuple[int, str]], unimportant: frozenset[int] | set[int] = frozenset()) -> str:
    """Text of the parts that neither HTML nor ``unimportant`` rules out: blocks in order, all white space as single spaces."""
    marked = False
    kept, inside = [True], [False]
    for node in nodes[1:]:
        inside.append(inside[node.parent] or node.main)
        header = node.tag == "header" and not inside[node.parent]
        out = node.around or node.named or header or (node.path in unimportant and not node.frame and not (inside[-1] and node.tag in LABELS))
        kept.append(kept[node.parent] and not out)
        marked |= node.main and kept[-1]
    return " ".join("".join(t for i, t in texts if t == "\n" or kept[i] and (inside[i] or not marked)).split())


def main_text(html: str, unimportant: frozenset[int] | set[int] = frozenset()) -> str:
    """The page's text without its unimportant parts.

    If the page marks an article or a main part, only text in there counts.
    """
    return read(*parse(html), unimportant)


def style_nodes(html: str) -> list[tuple[int, int, int, int, int]]:
    """Main text, path, content and presentation of each kind of element of a page, all as hashes, and the length of its own text.

    Only what can be read counts: scripts, styles, the title and the like make no difference.
    """
    nodes, texts = parse(html)
    page = xxhash.xxh3_64_intdigest(read(nodes, texts)) >> 1
    text = [[] for _ in nodes]
    for i, t in texts:
        text[i].append(t.strip())
    content, shape, found = [0] * len(nodes), [0] * len(nodes), {}
    for i in range(len(nodes) - 1, 0, -1):  # children come after their parents
        if nodes[i].tag in UNREAD:
            continue
        below = [c for c in nodes[i].below if nodes[c].tag not in UNREAD]
        content[i] = xxhash.xxh3_64_intdigest(f"{' '.join(filter(None, text[i]))} {[content[c] for c in below]}")
        shape[i] = xxhash.xxh3_64_intdigest(f"{nodes[i].tag} {[shape[c] for c in below]}")
        old = found.get(nodes[i].path, (0, 0, 0))
        found[nodes[i].path] = (old[0] * 31 + content[i]) % (1 << 63), (old[1] * 31 + shape[i]) % (1 << 63), old[2] + sum(map(len, text[i]))
    return [(page, path, *both) for path, both in found.items()]


def host(url: Column) -> Column:
    """Host of an address in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def unimportant_nodes(pages: DataFrame, least: float = LEAST, assumed: int = ASSUMED) -> DataFrame:
    """(host, paths): nodes of each host's style tree that matter less than ``least`` of what its text matters on average.

    Pages with the same main text count once. A node's importance is averaged with ``assumed`` pages on which it matters.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "html"):
                rows = [(h, *n) for h, t in zip(*(c.to_pylist() for c in piece.columns), strict=True) for n in style_nodes(t)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.string() if i == 0 else pa.int64()) for i, x in enumerate(zip(*rows, strict=True))],
                                                     names=["host", "page", "path", "content", "shape", "size"])

    found = pages.select(host(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html")).where("host <> ''")
    nodes = found.mapInArrow(run, "host string, page bigint, path bigint, content bigint, shape bigint, size bigint")
    nodes = nodes.groupBy("host", "page", "path").agg(F.min(F.struct("content", "shape", "size")).alias("one")).select("host", "path", "one.*")

    def importance(kind: str) -> DataFrame:
        seen = nodes.groupBy("host", "path", kind).agg(F.count("*").alias("n"), F.sum("size").alias("size"))
        total, spread = F.sum("n"), F.sum(F.col("n") * F.log("n"))
        entropy = F.when(total > 1, (F.log(total) - spread / total) / F.log(total)).otherwise(1.0)
        return seen.groupBy("host", "path").agg(((total * entropy + assumed) / (total + assumed)).alias("importance"), F.sum("size").alias("size"))

    both = importance("content").union(importance("shape")).groupBy("host", "path").agg(
        F.max("importance").alias("importance"), F.max("size").alias("size"))
    average = both.groupBy("host").agg((F.sum(F.col("importance") * F.col("size")) / F.sum("size")).alias("average")).where("average > 0")
    return both.join(average, "host").where(F.col("importance") < least * F.col("average")).groupBy("host").agg(F.collect_set("path").alias("paths"))


def extract(pages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``pages`` (url, html) and ``text``, the main text of the whole page; empty if it has none.

    Null and empty pages have no text. Pages without a host are judged by their own markup alone.
    """
    rows = pages.withColumn("__host", host(F.col("url"))).join(stored(unimportant_nodes(pages)).withColumnRenamed("host", "__host"), "__host", "left")
    rows = rows.select(*keep, F.col("paths").alias("__paths"), F.coalesce("html", F.lit("")).alias("__html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "__html"):
                texts = [main_text(h, set(p or ())) for p, h in zip(piece.column("__paths").to_pylist(), piece.column("__html").to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*piece.columns[:-2], pa.array(texts, pa.string())], names=[*keep, "text"])

    return rows.mapInArrow(run, ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep), "text string"]))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page."""
    return extract(table(spark, root, "pages"), ["page_id", "url"]).withColumn("n_chars", F.char_length("text").cast("long"))
