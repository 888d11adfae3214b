"""Main text of web pages by wrapper induction over the pages of a host.

Pages of one host come from few templates. Each page's tree is reduced to a
template (tags with their class and id, alike siblings as one), the templates
of a host are aligned by simple tree matching, and every aligned node gathers whether its text ever varied. Nodes whose text is the same on
pages with different content are the template; the slots that vary hold the
content. Elements that say what they are (navigation, adverts, comments and
so on) are left out wherever they stand.
"""

from __future__ import annotations

import functools
import html
import json
import re
import zlib
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.llm.tables import join_stored, store

# Different page contents a host must show before a constant node counts as template.
MIN_CONTENTS = 5
# Parts into which the templates of a host are dealt before they meet.
MERGE_PARTS = 32

_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*)>",
    re.S)
# Every attribute with its value, so that no value is taken for an attribute.
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAMING = frozenset(("class", "id", "role"))

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe xmp noembed".split())
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I | re.A) for tag in RAW}
# Elements that lie inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp "
    "math small span strike strong sub sup svg time tt u var wbr".split())
# Elements that are never main text.
CHROME = frozenset(
    "head script style noscript template nav footer aside form button select option textarea input iframe object "
    "embed svg canvas audio video dialog menu title xmp noembed".split())
# Elements of other languages, which a slash at the end of the start tag closes.
SELF_CLOSING = frozenset(("svg", "math"))
# Classes, ids and roles that mark an element as no main text.
CHROME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer masthead comment comments disqus reply replies cookie cookies consent gdpr "
    "notice notification alert popup modal newsletter subscribe signup login share sharing social related recommended "
    "pagination pager widget toolbar complementary contentinfo search".split())
# Marked elements that hold the page itself are main text after all: of these tags if most of its text lies in them, and
# any marked by their names if an article does.
WRAPPING_TAGS = frozenset(("form",))
# Of the names, the ones that mark even an article element as no main text.
COMMENT_WORDS = frozenset("comment comments reply replies related recommended".split())
# Headings, paragraphs and sections often have an id made from their text, so fewer ids mark them, or none.
MARKING_IDS = {"section": COMMENT_WORDS} | dict.fromkeys("h1 h2 h3 h4 h5 h6 p".split(), frozenset())
# Classes into which the names of a tag's elements fall.
LABELS = 64
# Start tags that end an open element of the given kinds, as browsers do.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Slot:
    """Siblings of one label: the blocks of text that lie directly in them, and their own children."""

    label: str
    blocks: list[int] = field(default_factory=list)
    children: dict[str, Slot] = field(default_factory=dict)


@functools.lru_cache(maxsize=4096)
def _kind(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """(label, chrome, may wrap) of an element, from its tag and its class, id and role.

    Names fall into LABELS classes, so generated class names cannot make a
    host's template grow with its pages.
    """
    found = [(m[0].lower(), "".join(m[1:]).lower()) for m in _ATTRIBUTE.findall(attributes)] if "=" in attributes else []
    found = [(name, value) for name, value in found if name in _NAMING]
    names = " ".join(x for _, x in found if x)
    marks = COMMENT_WORDS if tag in ("article", "main") else CHROME_WORDS
    marking = {x for kind, value in found for x in value.split()
               if x in (MARKING_IDS.get(tag, marks) if kind == "id" else marks)}
    may_wrap = tag not in INLINE and (tag not in CHROME or tag in WRAPPING_TAGS) and marking.isdisjoint(COMMENT_WORDS)
    return f"{tag} {zlib.crc32(names.encode()) % LABELS}" if names else tag, tag in CHROME or bool(marking), may_wrap


@dataclass
class _Wrap:
    """An element marked as no main text that may yet hold the whole page."""

    tag: str
    parent: Slot
    label: str
    chars: int = 0
    article: bool = False

    def holds_page(self, chars: int) -> bool:
        return self.article or self.tag in WRAPPING_TAGS and 2 * self.chars > chars


def outline(page: str) -> tuple[Slot, list[str], list[bool]]:
    """The page's slots, its blocks of text in order, and which of them lie in an article.

    Chrome elements and their content are left out, unless they wrap the page.
    Unclosed, stray and cut
    off tags are tolerated. Character references are decoded and white space
    in a block becomes one space.
    """
    root = Slot("html")
    stack = [("html", root, False, False, ())]  # tag, slot, chrome, in an article, marked elements around
    wraps: list[_Wrap] = []
    around: list[tuple[_Wrap, ...]] = []
    parts: list[str] = []
    texts: list[str] = []
    articles: list[bool] = []

    def end_block() -> None:
        if parts and not stack[-1][2]:  # nothing inside a hidden element ends the text around it
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                _, slot, _, article, marked = stack[-1]
                slot.blocks.append(len(texts))
                texts.append(text)
                articles.append(article)
                around.append(marked)
                for wrap in marked:
                    wrap.chars += len(text)

    def close(tag: str, within: frozenset[str] | None = None) -> None:
        """End the innermost open ``tag``, if only elements of ``within`` lie inside it."""
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] == tag:
                if tag not in INLINE:
                    end_block()
                del stack[k:]
                return
            if within is not None and stack[k][0] not in within:
                return

    at, end = 0, len(page)
    while at < end:
        found = _TOKEN.search(page, at)
        if not stack[-1][2]:
            parts.append(page[at : found.start() if found else end])
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in ("html", "body"):
            continue
        if closing:
            close(tag)
            continue
        if tag in INLINE:
            if tag == "br" and not stack[-1][2]:
                parts.append(" ")
        else:
            end_block()
            close("p", INLINE - SELF_CLOSING)
            for open_tag in CLOSED_BY.get(tag, ()):
                close(open_tag, INLINE - SELF_CLOSING)
        label, chrome, may_wrap = _kind(tag, attributes)
        _, slot, hidden, article, marked = stack[-1]
        if tag in RAW:
            stop = _RAW_END[tag].search(page, at)
            at = stop.end() if stop else end
        elif tag not in VOID and not (tag in SELF_CLOSING and attributes.endswith("/")):
            if chrome and may_wrap and not hidden:
                wraps.append(_Wrap(tag, slot, label))
                marked, chrome = (*marked, wraps[-1]), False
            chrome = hidden or chrome or tag == "header" and not article
            if tag not in INLINE and not chrome:
                slot = slot.children.setdefault(label, Slot(label))
            if tag in ("article", "main") and not chrome:
                article = True
                for wrap in marked:
                    wrap.article = True
            stack.append((tag, slot, chrome, article, marked))
    end_block()
    chars = sum(map(len, texts))
    dropped = {id(w) for w in wraps if not w.holds_page(chars)}
    for wrap in wraps:
        if id(wrap) in dropped:
            wrap.parent.children.pop(wrap.label, None)
    kept = [k for k, marked in enumerate(around) if not any(id(w) in dropped for w in marked)]
    if len(kept) < len(texts):
        number = {k: n for n, k in enumerate(kept)}
        left = [root]
        while left:
            slot = left.pop()
            slot.blocks = [number[k] for k in slot.blocks if k in number]
            left += slot.children.values()
        texts, articles = [texts[k] for k in kept], [articles[k] for k in kept]
    return root, texts, articles


def _deep(call: Generator) -> Any:
    """The result of a generator that yields the calls it depends on, however deeply they nest."""
    calls, value = [call], None
    while calls:
        try:
            calls.append(calls[-1].send(value))
            value = None
        except StopIteration as done:
            calls.pop()
            value = done.value
    return value


def match(a: list, b: list) -> list[tuple[list, list]]:
    """Simple tree matching of two templates: the pairs of the largest set of nodes that pair up in order."""
    def best_pairs(a: list, b: list) -> Generator:
        """The score of two nodes of one label, and (a, b, chain of their children's results)."""
        best = [[(0, None)] * (len(b[2]) + 1) for _ in range(len(a[2]) + 1)]
        for i, x in enumerate(a[2], 1):
            for j, y in enumerate(b[2], 1):
                best[i][j] = max(best[i - 1][j], best[i][j - 1], key=_score)
                if x[0] == y[0]:
                    score, pair = yield best_pairs(x, y)
                    before, others = best[i - 1][j - 1]
                    if score + before > best[i][j][0]:
                        best[i][j] = score + before, (pair, others)
        score, chain = best[-1][-1]
        return score + 1, (a, b, chain)

    if a[0] != b[0]:
        return []
    pairs, left = [], [_deep(best_pairs(a, b))[1]]
    while left:
        x, y, chain = left.pop()
        pairs.append((x, y))
        while chain:
            left.append(chain[0])
            chain = chain[1]
    return pairs


def _score(x: tuple[int, Any]) -> int:
    return x[0]


def _plain(slot: Slot, state: Callable[[Slot], Any]) -> list:
    """A slot as nested [label, state, children]."""
    root = [slot.label, state(slot), []]
    left = [(slot, root)]
    while left:
        slot, node = left.pop()
        for child in slot.children.values():
            node[2].append([child.label, state(child), []])
            left.append((child, node[2][-1]))
    return root


def template(slot: Slot, texts: list[str], content: int) -> list:
    """One page as a template: nested [label, state, children].

    A state is [hash of the text or null if it varied, up to MIN_CONTENTS
    hashes of the page contents that had the node].
    """
    return _plain(slot, lambda x: [zlib.crc32("\n".join([texts[k] for k in x.blocks]).encode()), [content]])


def merge(a: list, b: list) -> list:
    """The template that covers ``a`` and ``b``; nodes of ``b`` without a partner follow their neighbours."""
    paired = {id(y): x for x, y in match(a, b)}
    left = [(a, b)]
    while left:
        x, y = left.pop()
        if x[1][0] != y[1][0]:
            x[1][0] = None
        x[1][1] = sorted({*x[1][1], *y[1][1]})[:MIN_CONTENTS]
        at = 0
        for child in y[2]:
            if id(child) in paired:
                partner = paired[id(child)]
                left.append((partner, child))
                at = next(k for k, c in enumerate(x[2]) if c is partner) + 1
            else:
                x[2].insert(at, child)
                at += 1
    return a


def write_wrapper(wrapper: list) -> str:
    """A template as text: its nodes in page order, each with its depth."""
    rows, left = [], [(0, wrapper)]
    while left:
        depth, (label, state, children) = left.pop()
        rows.append([depth, label, state])
        left += [(depth + 1, c) for c in reversed(children)]
    return json.dumps(rows)


def read_wrapper(text: str) -> list:
    """The template that ``write_wrapper`` wrote."""
    path: list[list] = []
    for depth, label, state in json.loads(text):
        node = [label, state, []]
        del path[depth:]
        if path:
            path[-1][2].append(node)
        path.append(node)
    return path[0]


def constant_blocks(slot: Slot, wrapper: list) -> set[int]:
    """Numbers of the blocks that lie in nodes whose text never varied between page contents."""
    return {k for node, own in match(wrapper, _plain(slot, lambda x: x.blocks))
            if node[1][0] is not None and len(node[1][1]) >= MIN_CONTENTS for k in own[1]}


@functools.lru_cache(maxsize=256)
def _read_wrapper(text: str) -> list:
    return read_wrapper(text)


def main_text(page: str, wrapper: str | None) -> str:
    """The page's main text, one line for each block, given its host's wrapper.

    The wrapper decides alone once its host has shown MIN_CONTENTS different
    pages: constant blocks before and after all varying ones are template, while
    those between them, such as a heading that every article has, are content.
    Before that, blocks outside article and main elements are left out if these elements hold most of the page's text.
    """
    slots, texts, articles = outline(page)
    known = _read_wrapper(wrapper) if wrapper else None
    if known and len(known[1][1]) >= MIN_CONTENTS:
        constant = constant_blocks(slots, known)
        varying = [k for k in range(len(texts)) if k not in constant]
        left_out = {k for k in constant if not varying or not varying[0] < k < varying[-1]}
    else:
        outside = {k for k, inside in enumerate(articles) if not inside}
        left_out = outside if 2 * sum(len(texts[k]) for k in outside) < sum(map(len, texts)) else set()
    return "\n".join(t for k, t in enumerate(texts) if k not in left_out)


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) of every host in ``pages`` (host, html).

    Templates are merged within each input task first, then in MERGE_PARTS
    parts of a host, then whole, so a host with very many pages costs one
    task a few small templates.
    """
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[str, list] = {}
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                slots, texts, _ = outline(page or "")
                if texts:
                    one = template(slots, texts, zlib.crc32("\n".join(texts).encode()))
                    merged[host] = merge(merged[host], one) if host in merged else one
            if len(merged) > 10_000:
                yield rows(merged)
                merged = {}
        if merged:
            yield rows(merged)

    def rows(merged: dict[str, list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"host": list(merged), "wrapper": [write_wrapper(w) for w in merged.values()]})

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, wrapper = None, None
        for batch in batches:
            for key, text in zip(batch.column("host").to_pylist(), batch.column("wrapper").to_pylist()):
                if wrapper is not None and key != host:
                    yield rows({host: wrapper})
                    wrapper = None
                wrapper = read_wrapper(text) if wrapper is None else merge(wrapper, read_wrapper(text))
                host = key
        if wrapper is not None:
            yield rows({host: wrapper})

    schema = "host string, wrapper string"
    parts = pages.select("host", "html").mapInArrow(first, schema).withColumn(
        "part", F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_PARTS)))
    parts = parts.repartition("host", "part").sortWithinPartitions("host", "part", "wrapper").select("host", "wrapper")
    parts = parts.mapInArrow(again, schema)
    return parts.repartition("host").sortWithinPartitions("host", "wrapper").mapInArrow(again, schema)


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``pages`` with a column ``main_text`` in place of ``html_column``.

    main_text has the article's blocks in page order, joined by a line break;
    it is empty if the page is null, empty or has no main text. Pages without
    a url or host form one host of their own. Rows that repeat are extracted
    each; an existing column ``main_text`` is replaced.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_column, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    wrappers = store(induce_wrappers(pages.select(host.alias("host"), F.col(html_column).alias("html"))), "wrappers")
    others = [c for c in pages.columns if c not in (html_column, "main_text")]
    named = pages.select(F.struct(*others).alias("page"), host.alias("host"), F.col(html_column).alias("html"))
    joined = join_stored(named, wrappers, "host", "left", F.length("wrapper") + 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", wrapper) for page, wrapper in
                     zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(texts, pa.string())], ["page", "main_text"])

    kept = joined.schema["page"].dataType.simpleString()
    return joined.select("page", "html", "wrapper").mapInArrow(run, f"page {kept}, main_text string").select(
        "page.*", "main_text")
