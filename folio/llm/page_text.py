"""Main text of web pages, read through wrappers inferred from all pages of a host.

A wrapper is a regular expression without unions.  Each page's stream of
elements and texts is aligned with what is known of its host: an element that
some pages lack becomes optional, one that comes again becomes a repeated
group, and a text that differs becomes a slot.  Wrappers of parts of a host
align with each other in the same way, so tasks work on their own pages first.
Tag and class names then only help to choose the slots that hold the article.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.batches import pieces
from folio.session import broadcast_if_small, settle, ship_package

#: Elements of wrappers that a task holds before it hands them on.
HELD_ELEMENTS = 200_000
#: Groups that the parts of one host's wrapper are first joined in.
GROUPS = 64
#: Wrappers sent to every executor at most; more are joined by a shuffle.
MOST_BROADCAST = 20_000
#: Pages from which an unchanging text outside articles counts as part of the template.
LEAST_PAGES = 3

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|textarea|noscript|template|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^>])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)|[^<]++|<",
                   re.S | re.I)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when the next one of these begins.
CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
             "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
ASIDE_TAGS = frozenset("head title nav footer aside form button select dialog menu object audio video".split())
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion "
                        "cookie cookies consent notice notices alert popup modal overlay breadcrumb breadcrumbs "
                        "toolbar share sharing social related recommended newsletter subscribe subscription signup "
                        "login comment comments reply replies discussion disqus respond complementary contentinfo "
                        "pagination pager masthead topbar".split())
#: Names of parts that also name whole layouts, such as a page with a sidebar.
LAYOUT_NAMES = frozenset("sidebar side menu nav navbar navigation search footer widget widgets".split())
#: Words that turn such a name into a setting: ``no-sidebar``, ``comments-closed``.
SETTINGS = frozenset("no non not without with has off on open closed hide disabled enabled".split())
MAIN_NAMES = frozenset("article main".split())
TEXT = "#"
#: Letters of an unchanging text that a wrapper keeps; longer ones are kept as their beginning and a digest.
LONGEST_TEXT = 200


@lru_cache(maxsize=1 << 14)
def _key(tag: str, attributes: str) -> str:
    """An element's tag with its class, id and role names, without numbers."""
    found = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()
    return " ".join([tag, *sorted(set(re.sub(r"\d+", "", found).split()))])


@lru_cache(maxsize=1 << 14)
def _role(key: str) -> tuple[bool, bool, bool, bool]:
    """Whether an element is set aside, is so outside articles only, may be a layout, or holds an article."""
    tag, *names = key.split(" ")
    words = [set(re.split(r"[^a-z]+", name)) for name in names]
    words = set().union(*(w for w in words if not w & SETTINGS))
    main = tag in MAIN_NAMES or "main" in names
    named = tag not in ("html", "body") and not main
    return (tag in ASIDE_TAGS or named and bool(words & ASIDE_NAMES), tag == "header",
            named and bool(words & LAYOUT_NAMES), main)


@lru_cache(maxsize=1 << 16)
def _below(place: int, key: str) -> int:
    """Number of the place that ``key`` has below another place."""
    return int.from_bytes(blake2b(f"{place} {key}".encode("utf-8", "replace"), digest_size=8).digest(), "big",
                          signed=True)


def _standing(above: tuple[bool, bool, bool], key: str) -> tuple[bool, bool, bool]:
    """Whether a place is set aside, lies in something named like a sidebar, and lies in an article."""
    aside, boxed, main = above
    out, header, layout, holds = _role(key)
    return aside or out or header and not main or layout and main, boxed or layout and not main, main or holds


def events(page: str) -> Iterator[tuple[str | None, str | None]]:
    """A page in one pass: ``(key, None)`` opens an element, ``(None, None)`` ends one, ``(None, text)`` is a block.

    White space inside a block is one blank.  Paragraphs, list items and
    table cells left open end where a browser ends them.
    """
    stack: list[str] = []
    opened: Counter[str] = Counter()
    words: list[str] = []
    for token in TOKEN.finditer(page):
        tag = token.group(3)
        if tag is None:
            if not token.group().startswith("<") or token.group() == "<":
                words.append(token.group())
            continue
        tag = tag.lower()
        if tag in INLINE:
            continue
        if tag == "br":
            words.append(" ")
            continue
        text = " ".join(entities.unescape("".join(words)).split())
        words.clear()
        if text:
            yield None, text
        if tag in VOID:
            continue
        if token.group(2):
            while opened[tag]:
                last = stack.pop()
                opened[last] -= 1
                yield None, None
                if last == tag:
                    break
            continue
        while stack and stack[-1] in CLOSED_BY and (CLOSED_BY[stack[-1]] is None or tag in CLOSED_BY[stack[-1]]):
            opened[stack.pop()] -= 1
            yield None, None
        stack.append(tag)
        opened[tag] += 1
        yield _key(tag, token.group(4)), None
    text = " ".join(entities.unescape("".join(words)).split())
    if text:
        yield None, text
    for _ in stack:
        yield None, None


class Element:
    """An element of a wrapper, or a text slot, with what its parents hold in order."""

    __slots__ = ("kids", "order", "loops", "seen", "within", "repeated", "pages", "chars", "article", "text")

    def __init__(self):
        self.kids: dict[str, Element] = {}
        self.order: dict[str, int] = {}
        self.loops: dict[str, str] = {}  # first to last element of a group that comes again
        self.seen = self.within = 0      # times it occurred; parents that have it
        self.repeated = False
        self.pages = self.chars = self.article = 0  # of slots; ``article``: letters in articles of these pages
        self.text: str | None = None     # of slots: the only text met so far, or "" once texts differ

    def align(self, keys: list[str]) -> None:
        """Fit a stream of children into the known order."""
        new: dict[str | None, list[str]] = {}
        met, before = set(), None
        for key in keys:
            if key not in self.order and key not in met:
                met.add(key)
                new.setdefault(before, []).append(key)
            before = key
        if new:
            todo, order = [*new.get(None, ()), *self.order][::-1], []
            while todo:
                order.append(todo.pop())
                todo += reversed(new.get(order[-1], ()))
            self.order = {key: i for i, key in enumerate(order)}
        for last, first in zip(keys, keys[1:]):
            if self.order[first] < self.order[last] and (
                    self.order[last] > self.order.get(self.loops.get(first), -1)):
                self.loops[first] = last

    def note(self, text: str | None, pages: int, chars: int, article: int) -> None:
        if text and len(text) > LONGEST_TEXT:
            text = f"{text[:LONGEST_TEXT // 2]}... {blake2b(text.encode(), digest_size=16).hexdigest()}"
        self.text = text if self.text in (None, text) else ""
        self.pages, self.chars, self.article = self.pages + pages, self.chars + chars, self.article + article


class Wrapper:
    """What the pages of one host have in common."""

    def __init__(self):
        self.root, self.size = Element(), 1

    def add(self, page: str) -> None:
        """Align one more page."""
        slots: dict[int, tuple[Element, list[str], bool]] = {}
        streams = self._streams(page)
        for element, keys, standing, texts in streams:
            for key, n in Counter(keys).items():
                element.kids[key].within += 1
                element.kids[key].repeated |= n > 1
            if texts:
                slot = element.kids[TEXT]
                slots.setdefault(id(slot), (slot, [], standing == (False, False, True)))[1].extend(texts)
        article = sum(len(t) for _, texts, proper in slots.values() if proper for t in texts)
        for slot, texts, _ in slots.values():
            slot.note(texts[0] if len(set(texts)) == 1 else "", 1, sum(map(len, texts)), article)

    def _kid(self, element: Element, key: str) -> Element:
        if key not in element.kids:
            element.kids[key] = Element()
            self.size += 1
        return element.kids[key]

    def _streams(self, page: str):
        """Each element of a page once it ends and is aligned: its place, children, standing and texts."""
        self.root.seen += 1
        stack = [(self.root, [], (False, False, False), [])]
        for key, text in events(page):
            if key is None and text is None:
                yield self._ended(stack.pop())
                continue
            element, keys, standing, texts = stack[-1]
            keys.append(key or TEXT)
            kid = self._kid(element, keys[-1])
            if key is None:
                texts.append(text)
            else:
                kid.seen += 1
                stack.append((kid, [], _standing(standing, key), []))
        yield self._ended(stack.pop())

    @staticmethod
    def _ended(item):
        item[0].align(item[1])
        return item

    def join(self, rows: list[list]) -> None:
        """Align another wrapper of the same host, as given by ``rows``."""
        places = [self.root]
        for own, (keys, loops, seen, within, repeated, text, pages, chars, article) in enumerate(rows):
            element = places[own]
            element.align(keys)
            for first, last in loops.items():
                if element.order[last] > element.order.get(element.loops.get(first), -1):
                    element.loops[first] = last
            element.seen, element.within = element.seen + seen, element.within + within
            element.repeated |= repeated
            if pages:
                element.note(text, pages, chars, article)
            places += [self._kid(element, key) for key in keys]

    def rows(self) -> list[list]:
        """The wrapper as a flat list, parents before children."""
        out, places = [], [self.root]
        for e in places:
            out.append([list(e.order), e.loops, e.seen, e.within, e.repeated, e.text, e.pages, e.chars, e.article])
            places += [e.kids[key] for key in e.order]
        return out

    def expression(self) -> str:
        """The wrapper as a regular expression over elements; ``#`` is a text slot."""
        out, todo = [], [self.root]
        while todo:
            item = todo.pop()
            if isinstance(item, str):
                out.append(item)
                continue
            order, parts, until = list(item.order), [], -1
            ends = {item.order[a]: item.order[b] for a, b in item.loops.items()}
            for at, key in enumerate(order):
                if at in ends and until < 0:
                    parts.append("(")
                    until = ends[at]
                until = max(until, ends.get(at, -1)) if until >= 0 else until
                kid = item.kids[key]
                missing = kid.within < item.seen
                mark = ("*" if missing else "+") if kid.repeated else "?" if missing else ""
                body = [kid.text or TEXT] if key == TEXT else [f"<{key}>", kid, "</>"]
                parts += ["(", *body, f"){mark}"] if mark else body
                if at == until:
                    parts.append(")+")
                    until = -1
            todo += reversed(parts)
        return "".join(out)

    def article_slots(self) -> list[int]:
        """Places of the slots that hold main text.

        Those are the slots in articles.  A slot elsewhere is one if it holds
        more text than the articles of its pages and isn't the same on all of
        them; an article in something named like a sidebar counts if its
        pages have no other.
        """
        sure, fixed = [], []
        todo = [(self.root, 0, (False, False, False))]
        while todo:
            element, place, standing = todo.pop()
            for key, kid in element.kids.items():
                if key != TEXT:
                    todo.append((kid, _below(place, key), _standing(standing, key)))
                    continue
                aside, boxed, main = standing
                if aside or boxed and (not main or kid.article):
                    continue
                if main:
                    sure.append(place)
                elif kid.chars > kid.article:
                    (fixed if kid.text and kid.pages >= LEAST_PAGES else sure).append(place)
        return sorted(sure or fixed)


def main_text(page: str, slots: Iterable[int]) -> str:
    """The texts of a page in the given slots, one block a line."""
    out, stack = [], [0]
    for key, text in events(page):
        if key is not None:
            stack.append(_below(stack[-1], key))
        elif text is None:
            stack.pop()
        elif stack[-1] in slots:
            out.append(text)
    return "\n".join(out)


def _handed_on(wrappers: dict[str, Wrapper]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "host": pa.array(list(wrappers), pa.string()),
        "wrapper": pa.array([json.dumps(w.rows()) for w in wrappers.values()], pa.string())})


def _infer(batches):
    wrappers: dict[str, Wrapper] = {}
    held = 0
    for batch in pieces(batches, "html"):
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            wrapper = wrappers.setdefault(host, Wrapper())
            held -= wrapper.size
            wrapper.add(page)
            held += wrapper.size
            if held > HELD_ELEMENTS:
                yield _handed_on(wrappers)
                wrappers, held = {}, 0
    if wrappers:
        yield _handed_on(wrappers)


def _joined(batches: Iterator[pa.RecordBatch]) -> tuple[str, Wrapper]:
    whole, host = Wrapper(), ""
    for batch in batches:
        for host, rows in zip(batch.column("host").to_pylist(), batch.column("wrapper").to_pylist()):
            whole.join(json.loads(rows))
    return host, whole


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _handed_on(dict([_joined(batches)]))


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    host, whole = _joined(batches)
    yield pa.RecordBatch.from_pydict({
        "host": pa.array([host], pa.string()), "slots": pa.array([whole.article_slots()], pa.list_(pa.int64())),
        "wrapper": pa.array([whole.expression()], pa.string())})


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, slots, wrapper)`` for every host of ``pages(host, html)``, from all its pages.

    ``slots`` are the places that hold main text; ``wrapper`` is the regular expression.
    """
    ship_package(pages.sparkSession)
    parts = (pages.where("html IS NOT NULL").select("host", "html").mapInArrow(_infer, "host string, wrapper string")
             .withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(GROUPS))))
    joined = parts.groupBy("host", "part").applyInArrow(_join_parts, "host string, wrapper string")
    return settle(joined.groupBy("host").applyInArrow(
        _finish, "host string, slots array<bigint>, wrapper string"), "wrappers")


def _extract(batches):
    for batch in pieces(batches, "html"):
        texts = [main_text(page or "", frozenset(slots or ()))
                 for slots, page in zip(batch.column("slots").to_pylist(), batch.column("html").to_pylist())]
        kept = [c for c in batch.schema.names if c not in ("slots", "html")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())],
                                         names=[*kept, "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``.

    A NULL or empty page, or one without an article, has an empty text.
    Pages without a readable url share one wrapper.
    """
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    wrappers = infer_wrappers(rows).select("host", "slots")
    return (rows.join(broadcast_if_small(wrappers, MOST_BROADCAST), "host", "left")
            .select("page_id", "url", "slots", "html")
            .mapInArrow(_extract, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
