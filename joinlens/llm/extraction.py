"""Main text of web pages, by comparing each page with its neighbour on the same host.

Pages of a site are sorted by URL path, and each is compared with the nearest one before it
that isn't a copy of it: lines that both have, found by their longest common subsequence,
belong to the site and are deleted.  Sites quote and repeat their own articles, and menus and adverts
differ from page to page, so markup comes first where it is plain: menus, headers, footers, sidebars, forms, adverts,
notices and comments go, and paragraphs, headings, lists and tables of an article stay.  The comparison decides
on all other lines, inside articles too, unless the neighbour is the same article with changes.  Class names and forms also
stand on wrappers of whole pages, so an article or main element inside them counts as such.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinlens.checkpoints import checkpointed

# Elements that are no text of the page, or never part of its main text.
UNREAD = {"title", "script", "style", "noscript", "template", "head", "svg", "iframe", "object", "canvas"}
ASIDE = {"nav", "footer", "aside", "button", "select", "textarea", "dialog", "menu"}
# Parts of a whole page: a form around one of them is no form to fill in but wraps the page.
PAGE_PARTS = {"nav", "header", "footer", "aside", "main", "article", "h1"}
# What ends an open element of which the end tag was left out: start tag, elements it ends, and elements it doesn't look beyond.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "blockquote", "pre", "caption", "figcaption", "summary"}
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
ENDS_P = PROSE - {"li", "dt", "dd", "td", "th", "caption", "summary"} | {
    "address", "article", "aside", "center", "details", "dialog", "dir", "div", "dl", "fieldset", "figure", "footer", "form", "header", "hgroup", "hr", "main",
    "menu", "nav", "ol", "search", "section", "table", "ul",
}
TABLE = {"table", "template"}
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"} | TABLE),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"} | TABLE)),
    "option": ({"option"}, {"select", "datalist", "optgroup"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    **dict.fromkeys(("td", "th"), ({"td", "th", "caption"}, {"tr"} | TABLE)),
    "tr": ({"tr", "caption", "colgroup"}, {"tbody", "thead", "tfoot"} | TABLE),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "tr", "caption", "colgroup"}, TABLE)),
    **dict.fromkeys(ENDS_P, ({"p"}, {"button", "td", "th", "caption", "object"} | TABLE)),
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Whole names in class, id and role of parts beside the main text.  Names such as has-sidebar or article-header say something else.
NAMES = re.compile(
    r"(?:(?:site|global|main|primary|secondary|top)[_-])?"
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|respond|sidebar|menu|nav\w*|breadcrumbs?|footer|header|cookies?"
    r"|consent|gdpr|notices?|newsletter|subscribe|popup|modal|share|social|related|widget|complementary|contentinfo|search)"
    r"(?:[_-](?:area|articles|banner|bar|block|body|box|buttons|form|icons|links|list|menu|notice|posts|slot|unit|\d+))?",
    re.I,
)
BLANK = re.compile(r"\s+")
# Lines of an article's prose, other lines of an article, and lines outside articles.
KEEP, INNER, LOOSE = 2, 1, 0
# Why a place is left out: for the name of an element around it, which an article inside overrules, or for good.
NAMED, GONE = 1, 2


def named_aside(tag: str, attrs: list[tuple[str, str | None]], kept: bool) -> bool:
    """Whether an element's names say that it is beside the main text; the header of an article (``kept``) belongs to it.

    Marks inside a sentence are never beside it, and the id of a section or heading names its subject.
    """
    if tag in INLINE or tag in ("html", "body"):
        return False
    told = ("class", "role") if tag == "section" or tag in PROSE else ("class", "id", "role")
    names = " ".join(v or "" for k, v in attrs if k in told).split()
    return any(NAMES.fullmatch(x) and not (kept and "header" in x.lower()) for x in names)


class PageLines(HTMLParser):
    """The lines of a page outside boilerplate markup: ``lines`` of ``(text, KEEP, INNER or LOOSE)``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.open: list[tuple[str, int, str]] = []
        self.words: list[str] = []
        # How many elements and lines came before the open form, if there is one that doesn't wrap the page.
        self.form: tuple[int, int] | None = None
        self.form_lines: list[tuple[str, int]] = []

    @property
    def state(self) -> tuple[int, str]:
        """Why the place is left out (0 if it isn't), and the article or main element that it is in."""
        return self.open[-1][1:] if self.open else (0, "")

    def end_line(self) -> None:
        text = BLANK.sub(" ", "".join(self.words)).strip()
        if text:
            around = next((tag for tag, *_ in reversed(self.open) if tag in PROSE or tag in PAGE_PARTS or tag in ("div", "section", "ul", "ol", "table")), "")
            self.lines.append((text, LOOSE if not self.state[1] else INNER if around in ("div", "section") else KEEP))
        self.words = []

    def end_implied(self, tag: str) -> None:
        """End the elements that the start of ``tag`` ends."""
        if tag not in IN_HEAD and tag != "head" and self.open and self.open[-1][0] == "head":
            self.open.pop()
        if tag not in IMPLIED_ENDS:
            return
        ended, beyond = IMPLIED_ENDS[tag]
        first = len(self.open)
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in beyond:
                break
            if self.open[k][0] in ended:
                first = k
        if first < len(self.open):
            del self.open[first:]
            self.end_form()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "wbr", "img"):
            self.words.append(" " * (tag == "br"))
        if tag not in INLINE:
            self.end_line()
        self.end_implied(tag)
        if tag in VOID:
            return
        if tag in PAGE_PARTS:
            self.form = None
        elif tag == "form" and self.form is None:
            self.form = len(self.open), len(self.lines)
        skipped, inside = self.state
        named = named_aside(tag, attrs, bool(inside))
        if tag in UNREAD or tag in ASIDE or (tag == "header" and not inside):
            skipped = GONE
        elif tag in ("article", "main"):
            # Comments and teasers can be articles too: by their own name, or inside another article.
            if skipped == NAMED and inside != "article" and not (tag == "article" and named):
                skipped = 0
            inside = inside if inside == "article" else tag
        elif named:
            skipped = max(skipped, NAMED)
        self.open.append((tag, skipped, inside))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        # An end tag closes what was left open inside its element, but inline marks close nothing else.
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                self.end_form()
                return
            if tag in INLINE and self.open[k][0] not in INLINE:
                return

    def end_form(self) -> None:
        """Leave out the lines of the form if it is closed."""
        if self.form and len(self.open) <= self.form[0]:
            self.form_lines += self.lines[self.form[1] :]
            del self.lines[self.form[1] :]
            self.form = None

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and not data.isspace():
            self.open.pop()
        if not self.state[0]:
            self.words.append(data)


def page_lines(html: str) -> list[tuple[str, int]]:
    parser = PageLines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    parser.open = []
    parser.end_form()
    # A page with no other text is wrapped in its form.
    return parser.lines or parser.form_lines


def common_lines(a: list, b: list) -> set[int]:
    """The numbers of the lines of ``a`` in a longest common subsequence with ``b``.

    Each row of the alignment is the bits of one integer.  Only every k-th row is kept and the
    others are made again, so memory grows with the length of the pages and not with its square.
    """
    where: dict = {}
    for j, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << j
    kept = [i for i, line in enumerate(a) if line in where]
    full, step = (1 << len(b)) - 1, int(len(kept) ** 0.5) + 1

    def following(row: int, i: int) -> int:
        hit = row & where[a[kept[i]]]
        return (row + hit | row - hit) & full

    marks, row = [full], full
    for i in range(len(kept)):
        row = following(row, i)
        if (i + 1) % step == 0:
            marks.append(row)
    found, j = set(), len(b)
    for block in range(len(marks) - 1, -1, -1):
        first = block * step
        rows = [marks[block]]
        for i in range(first, min(first + step, len(kept))):
            rows.append(following(rows[-1], i))
        for i in range(len(rows) - 2, -1, -1):
            # A zero bit is where the length grows; the line is matched if its row has one more up to j.
            low = (1 << j) - 1
            if j and (~rows[i + 1] & low).bit_count() > (~rows[i] & low).bit_count():
                found.add(kept[first + i])
                j = (~rows[i + 1] & low).bit_length() - 1
    return found


def _next(before: tuple, page: tuple) -> tuple:
    """``page`` as ``(host, digest, page_id, other)``, where ``before`` is the page sorted before it, in the same form.

    ``other`` is the last earlier page on the host with another digest, or None.
    """
    host, digest, last, other = before
    return (*page[:3], None if host != page[0] else other if digest == page[1] else last)


def earlier_pages(pages: DataFrame, descending: bool = False) -> DataFrame:
    """``(page_id, neighbour)``: the last page before each page ``(page_id, host, path, digest)`` by path on its host with another digest.

    Pages without one are left out.  Pages are sorted over the whole cluster, so a host of any size, or
    any number of copies, is shared by many tasks; only the end of each task is passed on to the next one.
    """
    order = [F.desc(c) if descending else F.asc(c) for c in ("host", "path", "page_id")]
    ordered = checkpointed(pages.select("host", "path", "page_id", "digest").sort(*order))
    kind = ordered.schema["page_id"].dataType.simpleString()
    start = (None,) * 4

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(*(batch[c].to_pylist() for c in ("host", "digest", "page_id")), strict=True)

    def last(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, alike, of = start, True, None
        for batch in batches:
            of = batch["page_id"].type
            for page in rows(batch):
                alike = alike and end[:2] in (page[:2], start[:2])
                end = _next(end, page)
        if end != start:
            columns = zip((_task(), *end, alike), (pa.int32(), pa.string(), pa.int64(), of, of, pa.bool_()), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in columns], ["task", "host", "digest", "page_id", "other", "alike"])

    ends = ordered.mapInArrow(last, f"task int, host string, digest long, page_id {kind}, other {kind}, alike boolean").collect()
    before, begins = start, {}
    for task, *end, alike in sorted(ends, key=lambda r: r.task):
        begins[task] = before
        # If all pages of a task are copies, the page that differs is in an earlier task.
        before = _next(before, tuple(end)) if alike else tuple(end)

    def paired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = begins.get(_task(), start)
        for batch in batches:
            found = []
            for page in rows(batch):
                at = _next(at, page)
                found.append(at[3])
            out = pa.RecordBatch.from_arrays([batch["page_id"], pa.array(found, batch["page_id"].type)], ["page_id", "neighbour"])
            yield out.filter(out["neighbour"].is_valid())

    return checkpointed(ordered.mapInArrow(paired, f"page_id {kind}, neighbour {kind}"))


def different_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, neighbour)``: the nearest page with another digest before each page on its host, or after it if there is none before."""
    earlier = earlier_pages(pages)
    return earlier.unionByName(earlier_pages(pages, descending=True).join(earlier.select("page_id"), "page_id", "left_anti"))


def _task() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId()


def _site(url: str | None) -> tuple[str, str]:
    try:
        parts = urlsplit((url or "").strip())
        return (parts.hostname or "").removeprefix("www."), parts.path
    except ValueError:
        return "", url or ""


def _parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for html, url in zip(batch["html"], batch["url"].to_pylist(), strict=True):
            lines = page_lines(html.as_py() or "")
            texts, told = [t for t, _ in lines], all(kind == KEEP for _, kind in lines)
            loose = [] if told else [xxhash.xxh64_intdigest(t) >> 1 for t in texts]
            rows.append((*_site(url), texts, [k for _, k in lines], loose, xxhash.xxh64_intdigest("\n".join(texts)) >> 1))
        columns = zip(*rows, strict=True) if rows else [()] * 6
        kinds = [pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
            ["page_id", "url", "host", "path", "lines", "kinds", "loose", "digest"],
        )


def _cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for row in batch.select(["lines", "kinds", "loose", "other"]).to_pylist():
            shared, kinds = common_lines(row["loose"], row["other"] or []), row["kinds"]
            article = sum(kind != LOOSE for kind in kinds)
            # A neighbour with most of the article is the same one with changes, and says nothing about its lines.
            least = INNER if 2 * sum(kinds[i] != LOOSE for i in shared) > article else KEEP
            texts.append("\n".join(t for i, t in enumerate(row["lines"]) if i not in shared or kinds[i] >= least))
        text = pa.array(texts, pa.string())
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], text, pc.utf8_length(text).cast(pa.int64())], ["page_id", "url", "text", "n_chars"])


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for each row ``(page_id, url, html)`` of ``pages``.

    The blocks of the main text stand on lines of their own, white space inside them is one
    blank, and character references are decoded.  A null html has no text.  Pages without a
    URL count as one host.  ``page_id`` must be unique.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    parsed = pages.select("page_id", "url", "html").mapInArrow(
        _parsed, f"page_id {kind}, url string, host string, path string, lines array<string>, kinds array<int>, loose array<long>, digest long"
    )
    # Only pages with lines that markup doesn't decide on have something to compare.  Pages are parsed again later, which
    # takes less than storing their lines.
    loose = checkpointed(parsed.where(F.size("loose") > 0).select("page_id", "host", "path", "loose", "digest"))
    others = loose.select(F.col("page_id").alias("neighbour"), F.col("loose").alias("other"))
    # Many copies can have one neighbour, so they are joined with it in groups.
    group = F.pmod(F.xxhash64("page_id"), F.lit(256)).alias("part")
    groups = different_pages(loose).groupBy("neighbour", group).agg(F.collect_list("page_id").alias("page_ids"))
    compared = groups.join(others, "neighbour").select(F.explode("page_ids").alias("page_id"), "other")
    rows = parsed.join(compared, "page_id", "left").select("page_id", "url", "lines", "kinds", "loose", "other")
    return rows.mapInArrow(_cleaned, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of each web page."""
    return main_text(spark.read.parquet(f"{source}/pages.parquet"))
