"""Main text of web pages, read through templates inferred per host.

A page is a stream of block tags and text slots.  Runs that repeat are folded
into repeated groups, which leaves few distinct streams per host.  These are
aligned one after the other: tokens that only some streams have become
optional groups, and the result is a union-free expression, the host's
template.  An article mark counts where it holds most of the text on the host's
pages that have it.  Other pages are read by the template of those that count:
their text slots belong to the article where their counterparts do.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.key_filter import key_bits, may_contain
from tracksmith.llm.tables import read_table, stored
from tracksmith.llm.url_rules import url_host
from tracksmith.session import ship_package

#: Streams of one host are first aligned in this many groups, then the groups' templates.
GROUPS = 32
SLOT = "#"
#: Tags that do not end a piece of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Parts of tables; only a table around them keeps their tags from ending elements further out.
TABLE_PARTS = frozenset("table caption colgroup thead tbody tfoot tr td th".split())
#: Elements whose end tag may be left out, by the tags that end them.
ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}, "a": {"a"},
         "option": {"option"}, "optgroup": {"option", "optgroup"},
         **dict.fromkeys(("thead", "tbody", "tfoot"), {"caption", "colgroup", "thead", "tbody", "tfoot", "tr"})}
#: Tags that end an open paragraph.
BLOCKS = frozenset("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 "
                   "h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split())
#: Elements that keep the tags within them from ending elements around them.
SCOPES = frozenset("table caption td th button object template".split())
SIBLING_SCOPES = SCOPES | frozenset("article aside blockquote dl figure footer form header main menu nav ol section select ul".split())
HEAD_PARTS = frozenset("head title base link meta noscript template".split())
#: Elements whose text is never part of an article.
OUTSIDE = frozenset("head nav footer aside form noscript template iframe button select svg canvas dialog menu object".split())
#: Words that mark menus, adverts, reader comments and the like in any class or id that has them.
OUTSIDE_NAMES = frozenset("ad ads advert advertisement advertising adverts breadcrumb breadcrumbs comments footer masthead nav navbar navigation "
                          "newsletter pager pagination popup promo replies respond sidebar signup sponsor sponsored toolbar".split())
#: Words that can also name what an article is about; they count where only layout words stand beside them.
TOPIC_NAMES = frozenset("alert banner comment consent cookie cookies copyright disclaimer header legal login menu modal notice notices promotion "
                        "recommended related reply search share sharing social subscribe widget".split())
LAYOUT_NAMES = frozenset("area articles author bar block body bottom box button buttons container content form global icons inner item items left "
                         "link links list main meta module outer overlay panel posts right row site slot stories text top wrap wrapper".split())
#: Elements and names that mark the article.
ARTICLE, ARTICLE_NAMES = frozenset(["article", "main"]), frozenset(["article", "content", "main", "post", "entry", "story"])
#: Elements that a name can mark as the article; on others it tells of a title or another part.
CONTAINERS = frozenset("body center div section table tbody td tr".split())

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)", re.S | re.I)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _names_outside(attribute: str, words: list[str]) -> bool:
    """Whether a name, given as its words, marks a part outside the article."""
    if not OUTSIDE_NAMES.isdisjoint(words):
        return True
    # An id such as ``legal`` is the anchor of a section on that topic.
    return (not TOPIC_NAMES.isdisjoint(words) and all(w in TOPIC_NAMES or w in LAYOUT_NAMES or w.isdigit() for w in words)
            and (attribute != "id" or len(words) > 1))


@lru_cache(maxsize=50_000)
def _token(tag: str, attributes: str) -> tuple[str, str]:
    """(tag, mark): the mark is ``-`` outside articles, ``+`` for an article and empty otherwise."""
    names = [(m[0].lower(), re.findall(r"[^_-]+", name)) for m in _NAMED.findall(attributes) for name in "".join(m[1:]).lower().split()]
    if tag in OUTSIDE or tag not in ("body", "html", "article", "main") and any(_names_outside(*n) for n in names):
        return tag, "-"
    return tag, "+" if tag in ARTICLE or tag in CONTAINERS and any(not ARTICLE_NAMES.isdisjoint(words) for _, words in names) else ""


class _Stream:
    """Tokens and texts of a page as they are read; every element that has a token gets a closing one too."""

    def __init__(self) -> None:
        self.tokens: list[str] = []
        self.texts: list[str] = []
        self.buffer: list[str] = []
        # Tag and token of the open elements; inline ones without a mark have no token.
        self._open: list[tuple[str, str]] = []
        self._count: Counter[str] = Counter()

    def flush(self) -> None:
        text = " ".join(unescape("".join(self.buffer)).split())
        self.buffer.clear()
        if text:
            if self._open and self._open[-1][0] == "head":
                self._close(len(self._open) - 1)
            self.tokens.append(SLOT)
            self.texts.append(text)

    def _push(self, tag: str, token: str) -> None:
        if token:
            self.tokens.append(token)
        self._open.append((tag, token))
        self._count[tag] += 1

    def _close(self, at: int) -> None:
        while len(self._open) > at:
            if self._open[-1][1]:
                self.flush()
            tag, token = self._open.pop()
            self._count[tag] -= 1
            if token:
                self.tokens.append(f"/{tag}")

    def _find(self, tags: set[str], scopes: frozenset[str]) -> int | None:
        """Place of the innermost open element among ``tags``, not looking beyond ``scopes``."""
        if any(self._count[t] for t in tags):
            for k in range(len(self._open) - 1, -1, -1):
                if self._open[k][0] in tags:
                    return k
                if self._open[k][0] in scopes:
                    break
        return None

    def start(self, tag: str, token: str) -> None:
        if self._count["head"] and tag not in HEAD_PARTS and (at := self._find({"head"}, HEAD_PARTS - {"head"})) is not None:
            self._close(at)
        if tag in BLOCKS and (at := self._find({"p"}, SCOPES)) is not None:
            self._close(at)
        if tag == "a":
            self.end(tag)
        elif tag in ENDED:
            scopes = frozenset(["table"]) if tag in TABLE_PARTS else SIBLING_SCOPES
            while (at := self._find(ENDED[tag], scopes)) is not None:
                self._close(at)
        if tag not in VOID:
            self._push(tag, token)
        elif token:
            self.tokens.append(token)

    def end(self, tag: str) -> None:
        scopes = frozenset(["table"]) if tag in TABLE_PARTS else SIBLING_SCOPES if tag in ENDED and tag != "a" else SCOPES
        at = self._find({tag}, scopes)
        if at is None:
            return
        if tag not in INLINE:
            self._close(at)
        elif self._open[at][1]:
            # Blocks opened within an inline element go on after its end.
            within = self._open[at + 1:]
            self._close(at)
            for element in within:
                self._push(*element)
        else:
            del self._open[at]
            self._count[tag] -= 1

    def finish(self) -> tuple[list[str], list[str]]:
        self.flush()
        self._close(0)
        return self.tokens, self.texts


def page_stream(html: str) -> tuple[list[str], list[str]]:
    """(tokens, texts): block tags and slots of a page, and the text of each slot in turn.

    Inline tags join the text around them unless they are marked as no part of
    the article; scripts, styles and comments vanish.  End tags that the page
    leaves out are added where HTML implies them, stray ones are dropped.
    """
    page = _Stream()
    at = 0
    for m in _PIECE.finditer(html):
        page.buffer.append(html[at: m.start()])
        at = m.end()
        if m.group(3) is None:
            continue
        tag, attributes = m.group(3).lower(), m.group(4) or ""
        if tag not in INLINE:
            page.flush()
        if m.group(2):
            page.end(tag)
        elif tag not in ("svg", "math") or not attributes.endswith("/"):
            token = "".join(_token(tag, attributes)) if attributes or tag not in INLINE else ""
            if tag in INLINE and not token.endswith("-"):
                token = ""
            elif tag in INLINE:
                page.flush()
            page.start(tag, token)
    page.buffer.append(html[at:])
    return page.finish()


@lru_cache(maxsize=100_000)
def _closed(group: tuple[str, ...]) -> bool:
    """Whether a group ends in the element where it starts, so that its repeats are siblings."""
    depth: dict[str, int] = {}
    for token in group:
        tag = token.strip("/+-~")
        if token == SLOT or tag in VOID:
            continue
        depth[tag] = depth.get(tag, 0) + (-1 if token.startswith("/") else 1)
        if depth[tag] < 0:
            return False
    return not any(depth.values())


def fold(tokens: list[str]) -> tuple[tuple[str, ...], list[int]]:
    """(stream, places): runs of an equal group are folded into one, marked by ``*``.

    ``places`` gives each token's place in the folded stream.
    """
    out: list[str] = []
    repeated: list[bool] = []
    place: list[list[int]] = []
    for i, token in enumerate(tokens):
        out.append(token)
        repeated.append(False)
        place.append([i])
        size = 1
        while size <= min(12, len(out) // 2):
            if out[-1] == out[-1 - size] and out[-size:] == out[-2 * size: -size] and _closed(tuple(out[-size:])):
                for k in range(-size, 0):
                    place[k - size] += place[k]
                    repeated[k - size] = True
                del out[-size:], repeated[-size:], place[-size:]
                size = 0
            size += 1
    where = [0] * len(tokens)
    for k, members in enumerate(place):
        for i in members:
            where[i] = k
    return tuple(t + "*" * r for t, r in zip(out, repeated)), where


@lru_cache(maxsize=10_000)
def slots_inside(stream: tuple[str, ...]) -> tuple[bool | None, ...]:
    """For each token: None unless it is a slot, else whether the slot lies in the article.

    A page without a marked article counts as one as a whole, but for the
    parts that are marked as something else; so does one whose marks do not
    count, which end in ``~``.
    """
    plain = [t.rstrip("*?") for t in stream]
    marked = any(t.endswith("+") for t in plain)
    out: list[bool | None] = []
    opened: list[str] = []
    # Number of elements around the one that is skipped, and around the article.
    skip: int | None = None
    inside: int | None = None
    for token in plain:
        tag = token.strip("/+-~")
        if token == SLOT:
            out.append(skip is None and (inside is not None or not marked))
            continue
        out.append(None)
        if tag in VOID:
            continue
        if token.startswith("/"):
            if opened and opened[-1] == tag or tag in opened:
                while opened.pop() != tag:
                    pass
            skip = None if skip is not None and len(opened) <= skip else skip
            inside = None if inside is not None and len(opened) <= inside else inside
            continue
        if skip is None:
            if token.endswith(("+", "~")) and inside is None:
                inside = len(opened)
            # A header within the article holds its title, any other one the site's.
            if token.endswith("-") or tag == "header" and inside is None:
                skip = len(opened)
        opened.append(tag)
    return tuple(out)


def align(template: tuple[str, ...], stream: tuple[str, ...]) -> tuple[str, ...]:
    """The template extended to cover ``stream``; ``?`` marks tokens that only some pages have."""
    bare = [t.rstrip("*?") for t in template]
    new = [t.rstrip("*?") for t in stream]
    out: list[str] = []
    for op, a, b, c, d in SequenceMatcher(None, bare, new, autojunk=False).get_opcodes():
        if op == "equal":
            out += [t + "".join(x for x in "*?" if x in template[a + k][len(t):] + stream[c + k][len(t):]) for k, t in enumerate(bare[a:b])]
        else:
            out += [t.rstrip("?") + "?" for t in (*template[a:b], *stream[c:d])]
    return tuple(out)


def template_decisions(template: tuple[str, ...], stream: tuple[str, ...]) -> tuple[bool | None, ...]:
    """Whether each slot of ``stream`` lies in the article.

    A page whose article mark counts is taken at its word; on others each slot
    follows its counterpart in the template, provided that the template's
    article has a counterpart on the page at all.
    """
    if any(t.rstrip("*").endswith("+") for t in stream):
        return slots_inside(stream)
    own, known = list(slots_inside(stream)), slots_inside(template)
    matcher = SequenceMatcher(None, [t.rstrip("*?") for t in template], [t.rstrip("*?") for t in stream], autojunk=False)
    # A slot's counterpart also follows the same tag.
    same = [(a + 1, b + 1, n - 1) for a, b, n in matcher.get_matching_blocks() if n > 1]
    if any(any(known[a: a + n]) for a, _, n in same):
        for a, b, n in same:
            own[b: b + n] = known[a: a + n]
    return tuple(own)


def _merge(streams: list[tuple[str, ...]], counts: list[int]) -> tuple[str, ...]:
    order = sorted(range(len(streams)), key=lambda i: (-counts[i], streams[i]))
    template = streams[order[0]]
    for i in order[1:]:
        template = align(template, streams[i])
    return template


def _merge_group(rows: pd.DataFrame) -> pd.DataFrame:
    streams = [tuple(s.split(" ")) for s in rows["stream"]]
    return pd.DataFrame({"host": rows["host"].iloc[:1], "stream": [" ".join(_merge(streams, rows["n"].tolist()))], "n": [int(rows["n"].sum())]})


def host_templates(streams: DataFrame) -> DataFrame:
    """(host, stream, n): one template per host from its distinct streams (host, stream, n)."""
    schema = "host string, stream string, n long"
    parts = streams.groupBy("host", F.pmod(F.xxhash64("stream"), F.lit(GROUPS))).applyInPandas(lambda rows: _merge_group(rows), schema)
    return parts.groupBy("host").applyInPandas(lambda rows: _merge_group(rows), schema)


def _key(host: str, stream: str) -> int:
    return xxhash.xxh64_intdigest(f"{host} {stream}") - (1 << 63)


_STREAM_SCHEMA = "host string, stream string, marks string, inside long, outside long"


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's stream, its article marks, and the characters within these and in the rest that may be the article."""
    for batch in batches:
        rows = []
        for html in batch.column(1).to_pylist():
            tokens, texts = page_stream(html or "")
            stream, where = fold(tokens)
            marks = sorted({t.rstrip("*") for t in stream if t.rstrip("*").endswith("+")})
            inside = len(_article(texts, tokens, where, slots_inside(stream)))
            every = len(_article(texts, tokens, where, slots_inside(tuple(t.replace("+", "~") for t in stream)))) if marks else inside
            rows.append((" ".join(stream), " ".join(marks), inside, every - inside))
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(
            columns, (pa.string(), pa.string(), pa.int64(), pa.int64())))], names=["host", "stream", "marks", "inside", "outside"])


def weigh_marks(streams: DataFrame) -> DataFrame:
    """``streams`` with the column ``read``: the stream, with ``~`` for article marks that hold less than half of the host's text."""
    held = streams.groupBy("host", "marks").agg((F.sum("inside") >= F.sum("outside")).alias("count"))
    return streams.join(held, ["host", "marks"]).withColumn("read", F.when(F.col("count"), F.col("stream"))
                                                            .otherwise(F.translate("stream", "+", "~"))).drop("count")


def _changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Streams for which the host's pages decide otherwise than the page alone."""
    for batch in batches:
        out = []
        for host, stream, read, template in zip(*(c.to_pylist() for c in batch.columns)):
            tokens = tuple(read.split(" "))
            decided = slots_inside(tokens) if template is None else template_decisions(tuple(template.split(" ")), tokens)
            if decided != slots_inside(tuple(stream.split(" "))):
                out.append((_key(host, stream), "".join("1" if x else "0" for x in decided)))
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in out], pa.int64()), pa.array([m for _, m in out], pa.string())],
                                         names=["key", "mask"])


def _article(texts: list[str], tokens: list[str], where: list[int], inside: tuple[bool | None, ...] | str) -> str:
    slots = (where[i] for i, t in enumerate(tokens) if t == SLOT)
    return " ".join(text for text, k in zip(texts, slots) if inside[k] in (True, "1"))


def _extract(bits):
    names = ["page_id", "url", "key", "html", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, pages, texts = [], [], []
            for host, html in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                tokens, slots = page_stream(html or "")
                stream, where = fold(tokens)
                key = _key(host, " ".join(stream))
                changed = bool(may_contain(bits.value, np.array([key]))[0])
                keys.append(key if changed else None)
                pages.append(html if changed else None)
                texts.append(_article(slots, tokens, where, slots_inside(stream)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keys, pa.int64()), pa.array(pages, pa.string()),
                                              pa.array(texts, pa.string())], names=names)

    return run


def _extract_masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages whose host's template overrules them, with the template's decisions in ``mask``."""
    for batch in batches:
        texts = []
        for html, text, mask in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
            if mask is not None:
                tokens, slots = page_stream(html)
                text = _article(slots, tokens, fold(tokens)[1], mask)
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the article of every row of ``pages`` as one line.

    Text in menus, headers, footers, sidebars, notices, adverts, forms, scripts
    and reader comments is left out; nothing else is.  A null page has an empty
    text.  Pages without a host share one template.  Ids and URLs are passed on
    as they are, null and repeated ones too; other columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rows = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), "html")
    streams = stored(weigh_marks(stored(
        rows.select("host", "html").mapInArrow(_streams, _STREAM_SCHEMA).groupBy("host", "stream", "marks")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("inside").alias("inside"), F.sum("outside").alias("outside")), "page_streams")), "weighed_streams")
    marked = streams.where(F.contains("read", F.lit("+"))).select("host", F.col("read").alias("stream"), "n")
    templates = host_templates(marked).select("host", F.col("stream").alias("template"))
    changed = stored(streams.select("host", "stream", "read").join(templates, "host", "left").select("host", "stream", "read", "template")
                     .mapInArrow(_changed, "key long, mask string"), "page_decisions")
    bits = spark.sparkContext.broadcast(key_bits(changed, "key"))
    kind = lambda c: rows.schema[c].dataType.simpleString()
    read = stored(rows.mapInArrow(_extract(bits), f"page_id {kind('page_id')}, url {kind('url')}, key long, html string, text string"),
                  "page_texts")
    overruled = (read.where("key is not null").join(changed, "key", "left").select("page_id", "url", "html", "text", "mask")
                 .mapInArrow(_extract_masked, f"page_id {kind('page_id')}, url {kind('url')}, text string"))
    out = read.where("key is null").select("page_id", "url", "text").unionByName(overruled)
    return out.withColumn("n_chars", F.length("text").cast("long"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page."""
    return main_texts(read_table(spark, data_dir, "pages"))
