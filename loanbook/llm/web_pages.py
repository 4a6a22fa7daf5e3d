"""The main text of web pages: what the markup declares as boilerplate goes, and so do lines that a neighbouring page shares.

Pages of a host are ordered by their URL path, and each is compared with its nearest neighbour. Their
lines are aligned by longest common subsequence, and shared lines are deleted, since templates repeat
and articles do not. Paragraphs inside an article element stay even if shared: licence notes and
quotations are repeated there too, and the markup already says that they are text.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.tables import partitions, workers_import_this

_TAG = re.compile(r"""<(?:!--(?:>|->|.*?(?:--!?>|\Z))|(/?)([A-Za-z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+)>|[!?/][^>]*>)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that do not interrupt a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
             "strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag, never markup.
RAW = set("script style textarea title iframe noembed noframes xmp".split())
#: Elements that are never part of the main text.
BOILERPLATE = set("nav aside footer form dialog menu head script style noscript noembed noframes template svg math iframe object canvas "
                  "audio video map button select textarea datalist fieldset title".split())
ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
#: Words in a class or id that name boilerplate. A wrapper of the whole page may have such a name too, so an article inside counts again.
NAMES = set("nav navbar navigation menu menus breadcrumb breadcrumbs masthead footer sidebar banner notice share sharing social login search "
            "pagination pager toolbar widget".split())
#: Words that name what is no part of the article, even if it looks like one.
STRANGE = set("comment comments disqus replies respond ad ads adv advert adverts advertisement adsense sponsor sponsored promo promotion cookie "
              "cookies consent gdpr popup modal overlay newsletter subscribe signup related recommended".split())
#: Elements that hold running text; inside an article their lines are kept even if a neighbour shares them.
TEXT = set("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th figcaption caption".split())
#: A start tag ends an open element of the first set that is not beyond one of the second.
_IMPLIED_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
                 "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
_IN_HEAD = set("meta link title script style base noscript template html head".split())

_LINE = "array<struct<text:string,fixed:boolean>>"


def _kind(tag: str, attributes: str, in_article: bool) -> int:
    """0 for text, 1 for boilerplate by name, which an article inside ends, and 2 for what nothing inside brings back."""
    if tag in BOILERPLATE or (tag == "header" and not in_article):
        return 2
    if not attributes or tag in ("html", "body", "main"):
        return 0
    values = {k.lower(): (v[1:-1] if v[:1] in ("'", '"') else v) for k, v in _ATTRIBUTE.findall(attributes)}
    if "hidden" in values or values.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", values.get("style", "")):
        return 2
    names = {w.lower() for key in ("class", "id") for w in _WORD.findall(values.get(key, ""))}
    if names & STRANGE:
        return 2
    return int(tag != "article" and (values.get("role", "").lower() in ROLES or bool(names & NAMES) or ("header" in names and not in_article)))


def page_lines(page: str | None) -> list[tuple[str, bool]]:
    """The lines of a page that its markup does not exclude, each with whether it is a paragraph of an article.

    Where a page has an article element with text, only its lines are returned; else those of the main
    element, if any; else all. Character references are decoded and white space is one blank.
    """
    page = page or ""
    lines: tuple[list, list, list] = ([], [], [])
    parts: list[str] = []
    stack: list[tuple] = []  # of open elements: tag and the state outside
    kind, depth, block = 0, 0, ""

    def flush() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                lines[depth].append((text, depth > 0 and block in TEXT))

    def close(until: int) -> None:
        nonlocal kind, depth, block
        if any(tag not in INLINE for tag, *_ in stack[until:]):
            flush()
        _, kind, depth, block = stack[until]
        del stack[until:]

    def close_open(tags: set[str], bounds: set[str]) -> None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in tags:
                return close(i)
            if stack[i][0] in bounds:
                return

    at = 0
    while found := _TAG.search(page, at):
        if kind == 0 and found.start() > at:
            parts.append(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    close(i)
                    break
            continue
        if tag not in INLINE:
            close_open({"p"}, {"table", "td", "th", "button", "object"})
            if tag in _IMPLIED_ENDS:
                close_open(*_IMPLIED_ENDS[tag])
            if tag not in _IN_HEAD:
                close_open({"head"}, set())
            flush()
        elif tag == "br" and kind == 0:
            parts.append(" ")
        if tag in EMPTY:
            continue
        stack.append((tag, kind, depth, block))
        found_kind = _kind(tag, found[3], depth == 2)
        if tag in ("article", "main") and kind < 2:
            kind = found_kind
            depth = max(depth, 2 if tag == "article" else 1)
        else:
            kind = max(kind, found_kind)
        if tag not in INLINE:
            block = tag
        if tag in RAW:
            end = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(page, at)
            at = end.start() if end else len(page)
    if kind == 0:
        parts.append(page[at:])
    flush()
    return lines[2] or lines[1] or lines[0]


def common_lines(a: list[str], b: list[str]) -> list[int]:
    """The places in ``a`` of a longest common subsequence of both lists.

    The table of subsequence lengths has one row for each line of ``b``, held as the bits of one number that
    say where the length does not grow. Only every so many rows are kept, and those between are made again.
    """
    both = set(a) & set(b)
    places = [i for i, line in enumerate(a) if line in both]
    b = [line for line in b if line in both]
    bits: dict[str, int] = {}
    for i, place in enumerate(places):
        bits[a[place]] = bits.get(a[place], 0) | 1 << i
    full = (1 << len(places)) - 1

    def rows(row: int, some: list[str]) -> list[int]:
        out = [row]
        for line in some:
            same = row & bits[line]
            row = (row + same | row - same) & full
            out.append(row)
        return out

    step = int(len(b) ** 0.5) + 1
    starts = [full]
    for i in range(0, len(b), step):
        starts.append(rows(starts[-1], b[i:i + step])[-1])
    found, col = [], len(places)
    for i in range((len(b) - 1) // step, -1, -1):
        table = rows(starts[i], b[i * step:(i + 1) * step])
        row = len(table) - 1
        while row and col:
            if table[row] >> col - 1 & 1:
                col -= 1
            elif not table[row - 1] >> col - 1 & 1:
                row -= 1
            else:
                row, col = row - 1, col - 1
                found.append(places[col])
    return found[::-1]


def without_shared(lines: list[tuple[str, bool]], neighbours: list[list[str]], copy_share: float) -> list[str]:
    """The lines that stay after those shared with the first neighbour that is no copy are deleted.

    A neighbour that shares more than ``copy_share`` of the text between them is a copy of the page and says nothing about its template.
    """
    size = sum(len(text) for text, _ in lines)
    loose = [i for i, (_, fixed) in enumerate(lines) if not fixed]
    for other in neighbours if loose else []:
        shared = {loose[i] for i in common_lines([lines[i][0] for i in loose], other)}
        if sum(len(lines[i][0]) for i in shared) <= copy_share * size:
            return [text for i, (text, _) in enumerate(lines) if i not in shared]
    return [text for text, _ in lines]


def _place(url: str | None) -> tuple[str, str]:
    """Host, without port, and path of a URL; a URL that cannot be read has its whole text as path."""
    try:
        parts = urlsplit(url or "")
        return (parts.hostname or "", parts.path)
    except ValueError:
        return ("", url or "")


def _alike(a: str, b: str) -> int:
    """How many leading characters two paths have in common."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _ranges(pages: DataFrame, buckets: int) -> list[tuple]:
    """The first and last (host, path, page_id) of ranges of about equal size, in order."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            host, path = zip(*map(_place, batch.column("url").to_pylist())) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(host, pa.string()), pa.array(path, pa.string()), batch.column("page_id")], ["host", "path", "page_id"])

    keys = pages.select("url", F.coalesce(F.col("page_id").cast("long"), F.lit(-(1 << 63))).alias("page_id")).mapInArrow(
        place, "host string, path string, page_id long")
    key = F.struct("host", "path", "page_id")
    ends = (keys.repartitionByRange(buckets, "host", "path", "page_id").groupBy(F.spark_partition_id().alias("range"))
            .agg(F.min(key).alias("first"), F.max(key).alias("last")).collect())
    return sorted((tuple(r.first), tuple(r.last)) for r in ends)


def extract_text(pages: DataFrame, copy_share: float = 0.8, buckets: int | None = None) -> DataFrame:
    """Add text, the main text of each row of ``pages`` (page_id, url, html), in place of html; blocks are joined by two line feeds.

    The nearest page of a host is that before or after in the order of URL paths (equal ones by page_id)
    whose path begins most alike; that before on a tie. Pages without a neighbour, and copies of both their
    neighbours, lose no line by comparison. A null html or one without text gives an empty text. Rows with a null
    or unreadable url count as pages of one nameless host. Repeated rows each give a result; further columns are
    ignored, and an empty table gives an empty one.
    """
    spark = pages.sparkSession
    workers_import_this(spark)
    ranges = _ranges(pages, buckets or 2 * partitions(spark))
    firsts, lasts = [r[0] for r in ranges], [r[1] for r in ranges]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each page's lines, sent to its range; the outermost pages of a range also go, as guests, to the range beside it."""
        kind = pa.list_(pa.struct([("text", pa.string()), ("fixed", pa.bool_())]))
        names = ["bucket", "guest", "host", "path", "page_id", "url", "lines"]
        types = [pa.int64(), pa.bool_(), pa.string(), pa.string(), pa.int64(), pa.string(), kind]
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                rows = []
                for page_id, url, page in zip(*(c.to_pylist() for c in batch.slice(start, 64).columns)):
                    key = (*_place(url), -(1 << 63) if page_id is None else page_id)
                    lines = [{"text": text, "fixed": fixed} for text, fixed in page_lines(page)]
                    at = max(bisect_right(firsts, key) - 1, 0)
                    rows.append((at, False, *key[:2], page_id, url, lines))
                    rows += [(to, True, *key[:2], page_id, None, lines)
                             for to, there in ((at - 1, key == firsts[at]), (at + 1, key == lasts[at])) if there and 0 <= to < len(firsts)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for batch in batches:
                for start in range(0, batch.num_rows, 64):
                    yield from batch.slice(start, 64).to_pylist()

        def result(before: dict | None, page: dict, after: dict | None) -> tuple:
            near = [x for x in (before, after) if x and (x["bucket"], x["host"]) == (page["bucket"], page["host"])]
            near.sort(key=lambda x: -_alike(x["path"], page["path"]))
            text = "\n\n".join(without_shared([(x["text"], x["fixed"]) for x in page["lines"]],
                                              [[line["text"] for line in x["lines"]] for x in near], copy_share))
            return page["page_id"], page["url"], text

        def results() -> Iterator[tuple]:
            before, page = None, None
            for after in rows():
                if page and not page["guest"]:
                    yield result(before, page, after)
                before, page = page, after
            if page and not page["guest"]:
                yield result(before, page, None)

        done, size = [], 0
        for row in results():
            done.append(row)
            size += len(row[2])
            if size > 1 << 22 or len(done) == 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (pa.int64(), pa.string(), pa.string()))], ["page_id", "url", "text"])
                done, size = [], 0
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (pa.int64(), pa.string(), pa.string()))], ["page_id", "url", "text"])

    lined = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        read, f"bucket long, guest boolean, host string, path string, page_id long, url string, lines {_LINE}")
    return (lined.repartition("bucket").sortWithinPartitions("bucket", "host", "path", F.col("page_id").asc_nulls_first(), F.xxhash64("lines"))
            .mapInArrow(compare, "page_id long, url string, text string"))
