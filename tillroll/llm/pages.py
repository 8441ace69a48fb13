"""Main text of web pages, by comparing each page with its nearest neighbours in URL order.

Pages of one host whose paths are close usually come from one template. Pages are laid out by host and path;
each is aligned with the nearest page before and after it that has other text, by the longest common subsequence of
their text lines, and lines found in both are the template's: they go. Copies of a page are passed over, since they
share the main text too. Lines inside an article element are exempt, since a story that
two pages carry is still their main text. What a page says about itself is used as well: lines inside menus,
headers, footers, sidebars, forms, notices, adverts and reader comments never count as main text, and a page with
an article has its main text there.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape
from math import isqrt
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")

# Elements whose content is code or is shown nowhere on the page.
_HIDDEN = frozenset("script style template noscript title textarea select option svg math iframe object canvas".split())
# Elements whose content has no tags; only their own end tag ends them.
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in ("script", "style", "title", "textarea", "iframe")}
# Elements that hold a page's frame instead of its main text.
_FRAME = frozenset("nav header footer aside form button menu dialog".split())
# Words of a class, id or role that mark such a frame on a general element.
_FRAME_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies disqus footer header menu navbar navigation newsletter notice notices popup promo replies reply search share sidebar"
    " social sponsor sponsored subscribe widget".split()
)
_MAIN = frozenset(("article", "main"))
# Elements without content; they never close.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose end tag is often left out; unless marked as a frame, they need not be followed.
_OPTIONAL = frozenset("a b i em strong span font u p li dt dd tr td th thead tbody tfoot option".split())
# Elements that run on inside a line.
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub"
    " sup time tt u var wbr".split()
)


class Line(NamedTuple):
    text: str
    main: bool
    frame: bool


def page_lines(html: str) -> list[Line]:
    """Text lines of a page in order, one per block element, with character references decoded."""
    lines: list[Line] = []
    open_tags: list[tuple[str, bool, bool]] = []
    main = frame = False
    begin, pieces, hidden = 0, [], ""

    def close() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            lines.append(Line(text, main, frame))

    at = 0
    while token := _TOKEN.search(html, at):
        at = token.end()
        ending, name = token[1], (token[2] or "").lower()
        if name in _RAW_END and not ending and not token[3].endswith("/"):
            end = _RAW_END[name].search(html, at)
            at = end.start() if end else len(html)
        if hidden:
            if not (ending and name == hidden):
                continue
            hidden, begin = "", token.end()
            continue
        pieces.append(html[begin : token.start()])
        begin = token.end()
        if not name:
            continue
        if name == "br":
            pieces.append(" ")
        elif name not in _INLINE:
            close()
        if name in _HIDDEN:
            hidden = "" if ending or token[3].endswith("/") else name
        elif ending:
            if any(name == tag for tag, _, _ in open_tags):
                while open_tags[-1][0] != name:
                    open_tags.pop()
                _, main, frame = open_tags.pop()
        elif name not in _VOID and not token[3].endswith("/"):
            marked = name not in ("html", "body", *_MAIN) and _marks_frame(token[3])
            # An article's own header holds its headline.
            framed = marked or name in _FRAME and not (main and name == "header")
            if name in _MAIN or framed or name not in _OPTIONAL:
                open_tags.append((name, main, frame))
                main, frame = main or name in _MAIN, frame or framed
    if not hidden:
        pieces.append(html[begin:])
    close()
    return lines


def _marks_frame(attributes: str) -> bool:
    return bool(attributes) and any(not _FRAME_WORDS.isdisjoint(_WORD.findall("".join(names).lower())) for names in _NAMES.findall(attributes))


def shared_lines(lines: list[str], others: list[str]) -> set[int]:
    """Places in `lines` of a longest common subsequence with `others`.

    A row of the usual table is one number with a bit per line of `others`, 0 where the common part grows, so lines that
    come thousands of times cost no more than others. Every so many rows one is kept, and those between are made again.
    """
    places: dict[str, list[int]] = {}
    for place, line in enumerate(others):
        places.setdefault(line, []).append(place)
    known = [place for place, line in enumerate(lines) if line in places]
    step, every = isqrt(len(known)) + 1, (1 << len(others)) - 1

    def bits(line: str) -> int:
        spots = bytearray(len(others) // 8 + 1)
        for place in places[line]:
            spots[place >> 3] |= 1 << (place & 7)
        return int.from_bytes(spots, "little")

    frequent = {line: bits(line) for line, found in places.items() if len(found) ** 2 > len(others)}

    def after(row: int, place: int) -> int:
        line = lines[place]
        grown = row & (frequent.get(line) or bits(line))
        return (row + grown | row - grown) & every

    kept, row = [], every
    for count, place in enumerate(known):
        if count % step == 0:
            kept.append(row)
        row = after(row, place)
    shared, column = set(), len(others) - 1
    for block in reversed(range(len(kept))):
        own, rows = known[block * step : (block + 1) * step], [kept[block]]
        for place in own:
            rows.append(after(rows[-1], place))
        while own and column >= 0:
            if rows[-1] >> column & 1:
                column -= 1
                continue
            rows.pop()
            place = own.pop()
            if rows[-1] >> column & 1:
                shared.add(place)
                column -= 1
    return shared


def main_text(lines: list[Line], neighbours: list[list[Line]]) -> str:
    """Lines of the page's article; without one, those that are neither its frame's nor shared with a neighbour."""
    outside = [line.text for line in lines if not line.main]
    template = set().union(*(shared_lines(outside, [x.text for x in other if not x.main]) for other in neighbours))
    own, at, article = [], 0, any(line.main and not line.frame for line in lines)
    for line in lines:
        shared = not line.main and at in template
        at += not line.main
        if not line.frame and not shared and line.main == article:
            own.append(line.text)
    return "\n".join(own)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL: what follows its first "://"; both empty where there is none."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def _bounds(keys: DataFrame, ranges: int) -> list[tuple]:
    """Keys that cut all rows into about equal ranges of URL order, from a sample of some hundred keys a range."""
    rows = max(keys.count(), 1)
    share = min(1.0, 100 * ranges / rows)
    drawn = sorted(tuple(x) for x in keys.where(F.pmod(F.xxhash64("*"), F.lit(1_000_003)) < share * 1_000_003).collect())
    return [drawn[len(drawn) * cut // ranges] for cut in range(1, ranges)] if drawn else []


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", ranges: int | None = None) -> DataFrame:
    """Main text of every page: columns page_id, url, text (empty if there is none) and n_chars.

    Each page is compared with its nearest neighbours with other lines in the order of host, path and id, so a host with
    very many pages spreads over many tasks; the first page of a range has its neighbour on one side only. Null html is an empty
    page; null URLs count as one host. Repeated rows stay and get the same text.
    """
    ranges = ranges or 4 * pages.sparkSession.sparkContext.defaultParallelism
    host, path = url_parts(F.col(url))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"), path.alias("path"))
    bounds = _bounds(rows.select("host", "path", F.coalesce("page_id", F.lit(-1)).alias("id")), ranges)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        for whole in batches:
            for begin in range(0, whole.num_rows, 256):
                batch = whole.slice(begin, 256)
                hosts, paths, ids = (batch.column(x).to_pylist() for x in ("host", "path", "page_id"))
                keys = zip(hosts, paths, (-1 if x is None else x for x in ids))
                places = pa.array([bisect_left(bounds, key) for key in keys], pa.int32())
                packed = [pack.compress("\n".join(f"{x.main:d}{x.frame:d}{x.text}" for x in page_lines(text or "")).encode()) for text in batch.column("html").to_pylist()]
                columns = [batch.column("page_id"), batch.column("url"), batch.column("host"), batch.column("path"), places, pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "host", "path", "place", "lines"])

    kind = rows.schema["page_id"].dataType.simpleString()
    parsed = rows.mapInArrow(parse, f"page_id {kind}, url string, host string, path string, place int, lines binary")
    ordered = parsed.repartition(ranges, "place").sortWithinPartitions("place", "host", "path", "page_id", "lines")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = here = None
        copies: list[tuple] = []
        for page, url, *after in _unpacked(batches):
            if after != here:
                yield from _compared(before, here, after, copies)
                before, here, copies = here, after, []
            copies.append((page, url))
        yield from _compared(before, here, None, copies)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in compare(batches):
            held.append(row)
            size += len(row[2])
            if size > 1 << 22:
                yield _answers(held, kind_of)
                held, size = [], 0
        if held:
            yield _answers(held, kind_of)

    kind_of = pa.string() if kind == "string" else pa.int64() if kind == "bigint" else pa.int32()
    return ordered.mapInArrow(joined, f"page_id {kind}, url string, text string, n_chars long")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        for page, url, host, place, packed in zip(*(batch.column(x) for x in ("page_id", "url", "host", "place", "lines"))):
            text = unpack.decompress(packed.as_py()).decode()
            lines = [Line(x[2:], x[0] == "1", x[1] == "1") for x in text.split("\n")] if text else []
            yield page.as_py(), url.as_py(), (place.as_py(), host.as_py()), lines


def _compared(before: list | None, here: list | None, after: list | None, copies: list[tuple]) -> Iterator[tuple]:
    """Id, URL and main text of all copies of a page, given as range with host, and lines."""
    if here:
        text = main_text(here[1], [other[1] for other in (before, after) if other and other[0] == here[0]])
        yield from ((page, url, text) for page, url in copies)


def _answers(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    ids, urls, texts = zip(*rows)
    values = [pa.array(ids, kind), pa.array(urls, pa.string()), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())]
    return pa.RecordBatch.from_arrays(values, ["page_id", "url", "text", "n_chars"])
