"""Main text of web pages by inferred wrappers.

Pages of one host mostly come from one template. Its wrapper is a regular expression over tags and
texts without alternatives, inferred by aligning the pages one after another: where two differ in a
text, that becomes a slot; where one has an element that the other lacks, it becomes optional; and
where elements of one kind follow each other, they become a repeated group.

The wrapper then tells content from template: a text that stands in the same place on all of several
differing pages belongs to the template, and what fills a slot is content. Headings that recur between
content, such as "Ingredients", are content too. Elements made for the article are read alone if they
hold the main share of a page's content; else all content is read. Menus, adverts and the like are left
aside by their tags and names, unless such an element holds the page's main heading and most of its text.

Each task first aligns its own pages, so a host sends one wrapper per task however many pages it has.
These are aligned in two steps, first in groups and then by host.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.hosts import url_host
from panelspark.session import materialize, ship_package
from panelspark.sources.tables import read_table

# Comments, elements whose content is no text, and tags. Unquoted parts of a tag hold no "<", so that a
# tag without an end is given up at the next one.
_INSIDE = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b{_INSIDE}>.*?(?:</\1\s*>|\Z)"
    rf"|<[!?][^<>]*+>|<(/?)([a-zA-Z][\w:-]*+)({_INSIDE})>", re.S | re.I)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NUMBERS = re.compile(r"\d+")
# Class names that say what a page has or lacks, such as has-header-image or no-sidebar.
_ABOUT_PAGE = re.compile(r"(?:^|(?<=\s))(?:no|has|have|with|without|is|hide|show)[_-]\S*", re.I)
_VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "area", "base", "col", "embed", "source", "track"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
           "var", "wbr"}
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Elements that wrappers tell apart; all others count as one kind, so that wrappers stay small.
_KINDS = {"html", "body", "main", "article", "section", "header", "div", "p", *_HEADINGS, "ul", "ol", "li", "dl", "dt", "dd", "table",
          "tbody", "thead", "tr", "td", "th", "blockquote", "pre", "figure", "figcaption", "address", "center", "details", "summary"}
# Elements further down count as part of the one above them when wrappers are inferred.
MAX_DEPTH = 60
# So many differing pages must share a text before it counts as part of the template.
SEVERAL = 3
# Within an article, template texts are left out only up to this share of it; beyond, the pages are copies.
TEMPLATE_SHARE = 0.2
# An element of the first kind ends at a tag of the second.
_ENDED_BY = {"p": {"p", "div", "ul", "ol", "dl", "table", "h1", "h2", "h3", "h4", "h5", "h6", "section", "article", "footer",
                   "header", "nav", "aside", "form", "blockquote", "pre", "hr", "main", "figure", "address"},
             "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
_ASIDE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "object", "canvas"}
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav|"
    r"navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
_ARTICLE = re.compile(r"^(?:article|main)\b|(?:^|[\s._-])(?:article(?:-?body)?|entry-content|post-content|story)(?:$|[\s_-])", re.I)


def walk(page: str) -> Iterator[tuple[str, str, str]]:
    """("open", tag, names), ("close", tag, "") and ("text", raw text, "") of a page, with left-out ends put in.

    The names are an element's class, id and role.
    """
    stack: list[str] = []
    opened: Counter[str] = Counter()
    at = 0

    def end(count: int) -> Iterator[tuple[str, str, str]]:
        for _ in range(count):
            opened[stack[-1]] -= 1
            yield "close", stack.pop(), ""

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            yield "text", page[at:found.start()], ""
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag or tag in _VOID:
            if tag in ("br", "hr", "img") or not tag:
                yield "text", " " if tag == "br" else "", ""
            continue
        if found[2]:
            if opened[tag]:
                yield from end(next(n for n, x in enumerate(reversed(stack), 1) if x == tag))
            continue
        for count, above in enumerate(reversed(stack[-MAX_DEPTH:]), 1):
            if tag in _ENDED_BY.get(above, ()):
                yield from end(count)
                break
            if above not in _INLINE:
                break
        stack.append(tag)
        opened[tag] += 1
        yield "open", tag, " ".join(a or b or c for _, a, b, c in _NAMES.findall(found[4])) if found[4] else ""
    if at < len(page):
        yield "text", page[at:], ""
    yield from end(len(stack))


def is_aside(tag: str, names: str) -> bool:
    """Whether an element is a menu, advert or the like, going by its tag and names."""
    if tag in ("html", "body", "main"):
        return False
    return tag in _ASIDE_TAGS or bool(names and _ASIDE_NAMES.search(_ABOUT_PAGE.sub("", names)))


def read_parts(page: str) -> list[tuple[str, str, str, bool]]:
    """The parts of a page as ``walk`` gives them, each with whether it opens an element to leave out.

    An element that looks like an aside is content all the same if it has more running text (outside of
    links and other asides) than the rest of the page, and the page's main heading or article stands in
    it. On a page that has neither, it must have all of the running text.
    """
    parts = list(walk(page))
    order = {"h1": 0, "article": 1, "main": 1} | dict.fromkeys(_HEADINGS[1:], 2)
    begin = min((i for i, x in enumerate(parts) if x[0] == "open" and x[1] in order), key=lambda i: (order[parts[i][1]], i), default=None)
    asides: dict[int, list[int]] = {-1: [0, len(parts)]}  # begin: [running text, end]
    stack, links = [-1], 0  # the aside that each open element belongs to
    for i, (kind, value, names) in enumerate(parts):
        if kind == "text":
            asides[stack[-1]][0] += 0 if links else len(value.strip())
        elif kind == "open":
            links += value == "a"
            stack.append(i if is_aside(value, names) else stack[-1])
            if stack[-1] == i:
                asides[i] = [0, i]
        else:
            links -= value == "a"
            ended = stack.pop()
            asides[ended][1] = max(asides[ended][1], i)
    rest = asides[-1][0]
    left_out = {i for i, (text, end) in asides.items() if not (text > rest and (not rest if begin is None else i < begin < end))}
    return [(*x, i in left_out) for i, x in enumerate(parts)]


def _clean(block: list[str]) -> str:
    """The text of a block with white space made single spaces."""
    return " ".join(html.unescape("".join(block)).split())


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace"))


# A wrapper item is [label, optional, repeated, pages, items]. A text has the label "#", and instead of
# items the text itself, or None once it is a slot. Its last member holds the hashes of the texts that
# every page has in this place. ``pages`` are hashes of up to SEVERAL differing pages that have the text.

def wrapper_of(page: str) -> list:
    """The wrapper of one page; elements of one kind in the same place are already a repeated group.

    Menus and the like are left out.
    """
    root, pages, whole = ["", False, False, None, []], [], xxhash.xxh64()
    stack: list[list | None] = [root]
    block: list[str] = []
    owner = root  # the element that the block stands in

    def end_block() -> None:
        if text := _clean(block):
            whole.update(_NUMBERS.sub("", text).encode("utf-8", "replace"))
            _append(owner[4], ["#", False, False, pages, text[:80], {_hash(text)}])
        block.clear()

    for kind, tag, _, aside in read_parts(page):
        if kind == "text":
            if stack[-1] is not None:
                owner = stack[-1]
                block.append(tag)
            continue
        if tag not in _INLINE:
            end_block()
        if kind == "close":
            done = stack.pop()
            if done is not None and done is not stack[-1]:
                _append(stack[-1][4], done)
        elif stack[-1] is None or aside:
            stack.append(None)
        elif tag not in _INLINE and len(stack) < MAX_DEPTH:
            stack.append([_kind(tag), False, False, None, []])
        else:
            stack.append(stack[-1])
    end_block()
    pages.append(whole.intdigest())
    return root


def _kind(tag: str) -> str:
    return tag if tag in _KINDS else "other"


def _append(items: list, item: list) -> None:
    """Add an item; one of the same label makes a repeated group with it, also from further off."""
    for at, known in enumerate(items):
        if known[0] == item[0]:
            items[at] = align(known, item, True)
            items[at][2] = True
            return
    items.append(item)


def align(a: list, b: list, same_page: bool = False) -> list:
    """One wrapper item for two of the same label.

    Of two pages, the texts that both have stay known; of one page, all its texts.
    """
    out = [a[0], a[1] or b[1], a[2] or b[2], None, None]
    if a[0] == "#":
        out[4] = a[4] if a[4] == b[4] else None
        if same_page:
            a[5].update(b[5])
            return [*out[:3], a[3], out[4], a[5]]
        return [*out[:3], sorted({*a[3], *b[3]})[:SEVERAL], out[4], set(a[5]).intersection(b[5])]
    # What only one side has is optional; it goes before the next item that both have.
    left, right, items, done = {x[0] for x in a[4]}, {x[0]: i for i, x in enumerate(b[4])}, [], 0
    only = lambda part: [[x[0], True, *x[2:]] for x in part if x[0] not in left]
    for item in a[4]:
        at = right.get(item[0])
        if at is None:
            items.append([item[0], True, *item[2:]])
            continue
        items += only(b[4][done:at])
        items.append(align(item, b[4][at], same_page))
        done = max(done, at + 1)
    out[4] = items + only(b[4][done:])
    return out


def _place(above: int, label: str) -> int:
    """A number for an element's place, from that of the element above it."""
    return _hash(f"{above} {label}")


def template_texts(wrapper: list) -> dict[int, list[int]]:
    """The hashes of the texts that belong to the template, by place.

    Places in a ``header`` are listed even if all they hold is slots, which tells a title from a site's name.
    """
    found: dict[int, list[int]] = {}

    def visit(item: list, place: int, header: bool) -> None:
        for x in item[4]:
            if x[0] != "#":
                visit(x, _place(place, x[0]), header or x[0] == "header")
            elif len(x[3]) >= SEVERAL and (x[5] or header):
                found[place] = sorted(x[5])

    visit(wrapper, 0, False)
    return found


class Block(NamedTuple):
    """A block of text and what is known of the element that it stands in."""
    text: str
    marked: bool  # within an element made for the article
    header: bool  # within a header outside of these
    heading: bool
    fixed: bool  # part of the template
    slot: bool  # in a place of the template, but with another text
    above: tuple[int, ...]  # the elements above it


def extract(page: str | None, template: dict[int, list[int]] | None) -> str:
    """A page's main text, one block a line, without the texts of its host's ``template``.

    Elements made for the article are read alone if they hold over half of the content. Otherwise all
    content is read. A ``header`` outside of them is content if its text is known to fill a slot, or if
    it stands within the smallest element that holds all other content and that is not the whole body.
    Headings of the template stay where they stand between content.
    """
    if not page:
        return ""
    template = template or {}
    blocks: list[Block] = []
    block: list[str] = []
    # (place, in an article element, in a header, in a heading, left out, elements above)
    stack: list[tuple] = [(0, False, False, False, False, ())]
    owner, count = stack[0], 0

    def end_block() -> None:
        if text := _clean(block):
            place, marked, header, heading, _, above = owner
            known = template.get(place)
            fixed = bool(known) and _hash(text) in known
            blocks.append(Block(text, marked, header, heading, fixed, known is not None and not fixed, above))
        block.clear()

    for kind, tag, names, aside in read_parts(page):
        state = stack[-1]
        place, marked, header, heading, out, above = state
        if kind == "text":
            if not out:
                owner = state
                block.append(tag)
            continue
        if tag not in _INLINE:
            end_block()
        if kind == "close":
            stack.pop()
        elif out or aside:
            stack.append((place, marked, header, heading, True, above))
        elif tag in _INLINE:
            stack.append(state)
        else:
            header = header or (tag == "header" and not marked)
            marked = marked or (not header and bool(_ARTICLE.search(f"{tag}.{names}")))
            if len(stack) < MAX_DEPTH:
                count += 1
                place, above = _place(place, _kind(tag)), above if tag in ("html", "body") else (*above, count)
            stack.append((place, marked, header, heading or tag in _HEADINGS, False, above))
    end_block()

    content = [x for x in blocks if not x.header and not x.fixed]
    length = lambda part: sum(len(x.text) for x in part)
    if 2 * length(x for x in content if x.marked) > length(content):
        chosen, most = [x for x in blocks if x.marked], TEMPLATE_SHARE
    elif not content:  # nothing but template: such a page is its own content
        return "\n".join(x.text for x in blocks if not x.header)
    else:
        low, high = min(x.above for x in content), max(x.above for x in content)
        shared = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
        within = lambda x: shared > 0 and x.above[:shared] == low[:shared]
        chosen, most = [x for x in blocks if not x.header or x.slot or within(x)], 1
    own = [i for i, x in enumerate(chosen) if not x.fixed]
    kept = [x for i, x in enumerate(chosen) if not x.fixed or (x.heading and own[0] < i < own[-1])]
    return "\n".join(x.text for x in (kept if length(kept) >= (1 - most) * length(chosen) else chosen))


def host_wrappers(pages: DataFrame, held_hosts: int = 2_000) -> DataFrame:
    """(host, wrapper): the wrapper of each host's pages as JSON. ``pages`` has host and html.

    A task holds the wrappers of at most ``held_hosts`` hosts and passes them on when there are more.
    """
    ship_package(pages.sparkSession)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = lambda: pd.DataFrame({"host": list(known), "wrapper": [json.dumps(x, default=sorted) for x in known.values()]})
        known: dict[str, list] = {}
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"]):
                own = wrapper_of(page)
                known[host] = align(known[host], own) if host in known else own
                if len(known) > held_hosts:
                    yield table()
                    known.clear()
        if known:
            yield table()

    def whole(parts: pd.DataFrame) -> pd.DataFrame:
        wrappers = [json.loads(x) for x in sorted(parts["wrapper"])]
        merged = wrappers[0]
        for other in wrappers[1:]:
            merged = align(merged, other)
        return pd.DataFrame({"host": [parts["host"].iloc[0]], "wrapper": [json.dumps(merged, default=sorted)]})

    schema = "host string, wrapper string"
    parts = pages.where("html IS NOT NULL").select("host", "html").mapInPandas(partial, schema)
    grouped = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(64)).alias("part")).applyInPandas(whole, schema)
    return grouped.groupBy("host").applyInPandas(whole, schema)


def main_texts(pages: DataFrame, broadcast_chars: int = 16_000_000) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    Null and empty pages have an empty text. Pages without a readable host share one wrapper. The
    template texts of all hosts are sent to every task while they have at most ``broadcast_chars``
    characters; beyond that, pages are joined with them by host.
    """
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), url_host(F.col("url")).alias("host"))

    @F.pandas_udf("string")
    def template_of(wrappers: pd.Series) -> pd.Series:
        return pd.Series([json.dumps(list(template_texts(json.loads(x)).items())) for x in wrappers], dtype=object)

    templates = materialize(host_wrappers(pages).select("host", template_of("wrapper").alias("template")))
    size = templates.agg(F.sum(F.length("template") + F.length("host"))).first()[0] or 0

    @F.pandas_udf("string")
    def text_of(page: pd.Series, template: pd.Series) -> pd.Series:
        known = {x: dict(json.loads(x)) for x in template.dropna().unique()}
        return pd.Series([extract(a, known.get(b)) for a, b in zip(page, template)], dtype=object)

    joined = pages.join(F.broadcast(templates) if size <= broadcast_chars else templates, "host", "left")
    return (joined.select("page_id", "url", text_of("html", "template").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(read_table(spark, data_dir, "pages"))
