"""Main text of web pages through wrappers inferred for each host."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.llm.tables import stored, unit_hash

PAGES_PER_HOST = 25
LONGEST_GROUP = 12  # tokens in a repeated group
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*')*+)>|([^<]+|<)""", re.S
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset(("script", "style", "textarea", "title"))
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
NOT_CONTENT = frozenset(
    "head nav footer aside form script style noscript template button select textarea iframe svg menu dialog object".split()
)
CONTAINERS = frozenset("article body div form html main section table td".split())
# Words in class names, ids and roles that mark what surrounds an article.
SURROUNDINGS = re.compile(
    r"(?:^|[-_\s])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|footer|menu|"
    r"nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|"
    r"social|sponsor\w*|subscribe|toolbar|widgets?)(?:[-_\s]|$)",
    re.I,
)


def tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """The page as ``(kind, tag, detail)``: open tags with their class, id and role, close tags, and texts."""
    at = 0
    while found := TOKEN.match(html, at):
        at = found.end()
        if found[4]:
            yield "text", "", found[4]
        elif found[2]:
            tag = found[2].lower()
            if found[1]:
                yield "close", tag, ""
                continue
            yield "open", tag, " ".join(filter(None, (n for names in NAMES.findall(found[3]) for n in names)))
            if tag in RAW:
                end = re.compile(f"</{re.escape(tag)}", re.I).search(html, at)
                at = end.start() if end else len(html)


@dataclass
class Part:
    """One token, or a repeated group of them, of a union-free expression."""

    key: str  # what must match: the tag, or # for text
    text: str | None = None  # the constant text; None is a slot
    size: int = 0  # characters seen here
    optional: bool = False
    group: list[Part] = field(default_factory=list)

    def merged(self, other: Part) -> Part:
        text = self.text if self.text == other.text else None
        group = [a.merged(b) for a, b in zip(self.group, other.group)]
        return Part(self.key, text, self.size + other.size, self.optional or other.optional, group)

    def __str__(self) -> str:
        inner = "(" + "".join(map(str, self.group)) + ")+" if self.group else self.text or self.key
        return f"({inner})?" if self.optional else inner


def folded(parts: list[Part]) -> list[Part]:
    """Write neighbouring equal groups as one repeated group, shortest groups first."""
    for length in range(1, LONGEST_GROUP + 1):
        out: list[Part] = []
        for part in parts:
            out.append(part)
            last, before = out[-length:], out[-2 * length : -length]
            if len(before) == length and [p.key for p in last] == [p.key for p in before] and (length > 1 or last[0].group):
                out[-2 * length :] = [Part("", group=[a.merged(b) for a, b in zip(before, last)])]
                out[-1].key = "(" + "".join(p.key for p in last) + ")+"
            elif len(out) > length and out[-length - 1].key == "(" + "".join(p.key for p in last) + ")+":
                group = out[-length - 1].group
                out[-length - 1 :] = [Part(out[-length - 1].key, group=[a.merged(b) for a, b in zip(group, last)])]
        parts = out
    return parts


def expression(html: str) -> list[Part]:
    parts = []
    for kind, tag, detail in tokens(html):
        if kind == "text":
            text = " ".join(unescape(detail).split())
            if text:
                parts.append(Part("#", text, len(text)))
        elif tag not in INLINE:
            parts.append(Part(f"</{tag}>" if kind == "close" else f"<{tag} {detail}>" if detail else f"<{tag}>"))
    return folded(parts)


def aligned(wrapper: list[Part], page: list[Part]) -> list[Part]:
    """The least general expression, of this kind, for both: what only one of them has becomes optional."""
    out = []
    matcher = SequenceMatcher(None, [p.key for p in wrapper], [p.key for p in page], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            out += [x.merged(y) for x, y in zip(wrapper[a:b], page[c:d])]
        else:
            for part in wrapper[a:b] + page[c:d]:
                part.optional = True
                out.append(part)
    return out


@dataclass
class Element:
    """An element at its own place in a page or wrapper."""

    parent: int
    tag: str
    names: str
    path: str  # the open tags down to this one, inline ones left out
    size: int = 0  # characters in it
    leads: bool = False  # whether it holds an article, a main element or a top heading
    hidden: bool = False  # whether it surrounds the article

    @property
    def key(self) -> str:
        return f"<{self.tag} {self.names}>" if self.names else f"<{self.tag}>"


def outline(page: Iterable[tuple[str, str, str, int]]) -> tuple[list[Element], list[int]]:
    """The elements, after one that holds them all, and which one each token leaves open.

    Tokens come with the number of characters that count.  A marked element
    that holds the article's heading and half of all text is a layout around
    the article, not its surroundings.
    """
    elements, open_now, owner = [Element(-1, "", "", "")], [0], []
    for kind, tag, names, size in page:
        if kind == "text":
            elements[open_now[-1]].size += size
        elif kind == "open" and tag not in VOID:
            # A block ends the paragraph it follows, an item the item before it.
            block = max((k for k, e in enumerate(open_now) if k and elements[e].tag not in INLINE), default=None)
            last = None if block is None or tag in INLINE else elements[open_now[block]].tag
            if last == "p" or last == tag in CLOSED_BY_NEXT:
                del open_now[block:]
            new = Element(open_now[-1], tag, names, elements[open_now[-1]].path, leads=tag in ("article", "main", "h1"))
            new.path += new.key * (tag not in INLINE)
            open_now.append(len(elements))
            elements.append(new)
        elif kind == "close":
            tags = [elements[e].tag for e in open_now]
            if tag in tags:
                del open_now[len(tags) - 1 - tags[::-1].index(tag) :]
        owner.append(open_now[-1])
    for e in reversed(elements[1:]):
        elements[e.parent].size += e.size
        elements[e.parent].leads |= e.leads
    for e in elements[1:]:
        around = e.tag in ("html", "body") or e.leads and 2 * e.size >= elements[0].size
        e.hidden = elements[e.parent].hidden or not around and surrounds(e.tag, e.names)
    return elements, owner


def content_root(wrapper: list[Part]) -> str:
    """Which element holds the text that changes from page to page.

    The open tag of an ``article`` or ``main`` element with half of that text,
    or else the path of the smallest container with all of it.
    """

    def flat(parts: list[Part]) -> Iterator[tuple[str, str, str, int]]:
        for part in parts:
            if part.group:
                yield from flat(part.group)
            elif part.key == "#":
                yield "text", "", "", part.size * (part.text is None)
            elif part.key.startswith("</"):
                yield "close", part.key[2:-1], "", 0
            else:
                yield "open", *element_of(part.key), 0

    page = list(flat(wrapper))
    elements, owner = outline(page)
    slots = [(e, size) for e, (*_, size) in zip(owner, page) if size and not elements[e].hidden]
    held = [0] * len(elements)
    for e, size in slots:
        while e >= 0:
            held[e] += size
            e = elements[e].parent
    for e, size in zip(elements, held):  # outer elements come first
        if e.tag in ("article", "main") and 2 * size >= held[0] > 0:
            return e.key
    whole = [e for e, size in zip(elements, held) if size == held[0] > 0 and e.tag in CONTAINERS]
    return whole[-1].path if whole else ""


def element_of(key: str) -> tuple[str, str]:
    tag, _, names = key[1:-1].partition(" ")
    return tag, names


def surrounds(tag: str, names: str) -> bool:
    return tag in NOT_CONTENT or bool(names and SURROUNDINGS.search(names))


def main_text(html: str, root: str) -> str:
    """The blocks of text inside the element ``root``, without what surrounds an article.

    A page without that element is read from its ``article``, ``main`` or
    ``body`` element, or else as a whole.
    """
    page = [(*token, len(token[2].strip()) * (token[0] == "text")) for token in tokens(html)]
    elements, owner = outline(page)
    for found in (lambda e: root != "" and root in (e.key, e.path), *(lambda e, t=t: e.tag == t for t in ("article", "main", "body", ""))):
        within = [found(e) and e.tag not in INLINE for e in elements]
        if any(inside and not e.hidden for inside, e in zip(within, elements)):
            break
    for i, e in enumerate(elements[1:], 1):
        within[i] |= within[e.parent]
    blocks: list[str] = []
    current: list[str] = []

    def end_block() -> None:
        text = " ".join("".join(current).split())
        if text:
            blocks.append(text)
        current.clear()

    for e, (kind, tag, detail, _) in zip(owner, page):
        if kind == "text":
            if within[e] and not elements[e].hidden:
                current.append(unescape(detail))
        elif tag == "br":
            current.append(" ")
        elif tag not in INLINE:
            end_block()
    end_block()
    return "\n\n".join(blocks)


def _wrapper_of(sample: pa.Table) -> pa.Table:
    pages = [expression(h) for h in sample["html"].to_pylist() if h]
    wrapper: list[Part] = pages[0] if pages else []
    for page in pages[1:]:
        wrapper = aligned(wrapper, page)
    columns = {"host": [sample["host"][0].as_py()], "root": [content_root(wrapper)], "wrapper": ["".join(map(str, wrapper))]}
    return pa.table(columns, schema=pa.schema([(c, pa.string()) for c in columns]))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each host (columns ``id``, ``host`` and ``html``), from about ``PAGES_PER_HOST`` pages.

    The token streams of a host's pages are aligned one after another.  A
    mismatch of texts becomes a slot, one of tags an optional part, and
    neighbouring equal groups a repeated group.  Returns ``host``, ``wrapper``
    (the expression) and ``root`` (see ``content_root``).
    """

    def wrapper_of(sample: pa.Table) -> pa.Table:
        return _wrapper_of(sample)

    counts = stored(pages.groupBy("host").count(), "hosts")
    sample = pages.join(counts, "host").where(unit_hash("id") * F.col("count") < PAGES_PER_HOST)
    return sample.select("host", "html").groupBy("host").applyInArrow(
        wrapper_of, "host string, root string, wrapper string"
    )


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rules = zip(*(batch.column(c).to_pylist() for c in ("html", "root")))
        text = [main_text(html, root or "") if html else "" for html, root in rules]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(text, pa.string())], names=["id", "url", "text"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The id, URL and main text of every page; NULL or empty html gives an empty text.

    Pages without a readable host share one wrapper.  Other columns are ignored.
    """
    kind = pages.schema[id_col].dataType.simpleString()
    host = F.coalesce(F.lower(F.regexp_extract(url_col, "^[A-Za-z]+://([^/:?#]+)", 1)), F.lit(""))
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    wrappers = stored(infer_wrappers(source), "wrappers").select("host", "root")
    rows = source.join(wrappers, "host", "left").select("id", "url", "html", "root")
    return rows.mapInArrow(_text_batches, f"id {kind}, url string, text string").withColumnRenamed("id", id_col)
