"""Main text of web pages, with each site's template taken out.

What a site puts around its articles recurs on its pages.  Every element
subtree is hashed, and Spark counts on how many different pages of its host it
stands.  Subtrees that several of them share are deleted where they stand
around a page's own text.  Between its first and its last own words a page
keeps all it says, as authors repeat themselves too: "Ingredients:" stands on
every recipe.  What is left of menus, headers, adverts and the like goes by its
element or by the names in its class, id and role.  The text is that of the
page's articles, or of its main part or its body if it has none.

Pages are read in time proportional to their length, broken ones too.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.session import run_location

hash_of = xxhash.xxh3_64_intdigest
#: A subtree belongs to a template if it stands on this many different pages of a host.
LEAST_PAGES = 5

_TAG = re.compile(r"</?[a-zA-Z][^\s/>]*")
_ATTRIBUTES = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+""")
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PART = re.compile(r"[a-z]+")
#: Elements whose content is not markup, and those that have none.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stand within a line of text; all others end it.
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
           "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
           "tt", "u", "var", "wbr", "img"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_TEXT = _HEADINGS | {"p", "blockquote", "pre", "li", "dt", "dd", "td", "th", "figcaption"}
#: Parts of lists and tables, and headings: pages with different texts have equal ones.
_ITEMS = _HEADINGS | {"li", "dt", "dd", "td", "th", "tr", "thead", "tbody", "tfoot", "caption"}
#: What authors write in, next to their paragraphs.
_WRITTEN = {"p", "blockquote", "pre", "ul", "ol", "dl", "table", "figure"}
_ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "svg", "object", "canvas", "head"}
_ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
                "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal",
                "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "related", "respond",
                "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe"}
#: Those of them that comments and teasers have, which can be articles too.
_TEASER_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "comment", "comments", "disqus", "promo",
                 "related", "respond", "sponsor", "sponsored"}
#: Words that only say what kind of box a name stands for: ad-box is an advert, share-price is not for sharing.
_BOX_NAMES = {"area", "bar", "block", "bottom", "box", "buttons", "container", "content", "footer", "global", "header", "inner",
              "left", "links", "list", "main", "outer", "panel", "right", "section", "site", "slot", "thread", "top", "unit",
              "widget", "wrap", "wrapper"}
#: Why an element is beside the main text: a name for parts of a layout or a form, a name for teasers, or its tag.
LAYOUT, TEASER, TAG = 1, 2, 3
_WHOLE = {"html", "body", "main", "article"}
#: Subtree hashes are taken from running sums of the marks, modulo this prime.
_PRIME, _BASE = (1 << 61) - 1, 1_000_003


def named_aside(attributes: str) -> int:
    """Whether a class, id or role names a part that is beside the main text, all its words taken together."""
    found = 0
    for match in _NAMES.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").lower().split():
            words = set(_NAME_PART.findall(name))
            if words <= _ASIDE_NAMES | _BOX_NAMES and not words.isdisjoint(_ASIDE_NAMES):
                found = max(found, LAYOUT if words.isdisjoint(_TEASER_NAMES) else TEASER)
    return found


class Element:
    __slots__ = ("tag", "start", "end", "aside", "within", "whole", "around")

    def __init__(self, tag: str, start: int, aside: int, within: bool, around: Element | None):
        self.tag, self.start, self.end, self.aside, self.within = tag, start, start, aside, within
        self.whole = tag in _WHOLE
        self.around = around  # the innermost aside that it stands in


class Page:
    """A page as a list of marks, which are opened elements and texts, and what each mark shows in print."""

    def __init__(self, source: str):
        self.shown: list[str] = []
        self.elements: list[Element] = []
        self._open: list[Element] = []
        self._tags: defaultdict[str, int] = defaultdict(int)
        self._sums, self._powers = [0], [1]  # the latter by the number of marks that aren't blank
        self._counts, self._unlinked = [0], [0]
        self._headings, self._in_heading = bytearray(), 0
        self._read(source)
        while self._open:
            self._end()
        self._uncover()

    def _read(self, source: str) -> None:
        at, size, quotes = 0, len(source), True
        while at < size:
            begin = source.find("<", at)
            tag = _TAG.match(source, begin) if begin >= 0 else None
            if begin < 0:
                return self._text(source[at:])
            if not tag and source[begin + 1:begin + 2] not in ("!", "?"):
                self._text(source[at:begin + 1])
                at = begin + 1
                continue
            if begin > at:
                self._text(source[at:begin])
            if not tag:
                comment = source.startswith("<!--", begin)
                end = source.find("-->" if comment else ">", begin + 4 if comment else begin)
                at = size if end < 0 else end + (3 if comment else 1)
                continue
            end = _ATTRIBUTES.match(source, tag.end()).end() if quotes else size
            if end == size or source[end] != ">":
                # A quote is never closed; from here on they mean nothing.
                quotes, end = False, source.find(">", tag.end())
                if end < 0:
                    return self._text(source[begin:])
            name, at = tag[0].lstrip("</").lower(), end + 1
            if tag[0][1] == "/":
                self._close(name)
            elif name in _RAW:
                close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(source, at)
                at = close.end() if close else size
            else:
                self._start(name, source[tag.end():end])

    def _mark(self, mark: str, shown: str) -> None:
        self.shown.append(shown)
        self._headings.append(self._in_heading > 0)
        count = self._counts[-1]
        if mark:
            count += 1
            self._sums.append((self._sums[-1] * _BASE + hash_of(mark)) % _PRIME)
            if len(self._powers) <= count:
                self._powers.append(self._powers[-1] * _BASE % _PRIME)
        else:
            self._sums.append(self._sums[-1])
        self._counts.append(count)
        self._unlinked.append(self._unlinked[-1] + (1 if mark and shown and not self._tags["a"] else 0))

    def _text(self, text: str) -> None:
        text = html.unescape(text) if "&" in text else text
        self._mark(" ".join(text.split()), text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE:
            self._mark("", " ")
        if tag in _VOID or attributes.endswith("/") and tag not in _TEXT and tag not in _WHOLE:
            return
        if tag in _INLINE and not self._open:
            return
        if tag in _TEXT:  # a paragraph, heading or item ends the one before it
            self._close(tag)
        within = self._tags["article"] > 0
        aside = LAYOUT if tag == "form" else TAG if tag in _ASIDE or tag == "header" and not within else 0
        # The paragraphs of an article are its own, whatever they are called.
        if aside != TAG and attributes and tag not in ("html", "body", "main") and not (within and tag in _TEXT):
            named = named_aside(attributes)
            aside = max(aside, named if tag != "article" or named == TEASER else 0)
        above = self._open[-1] if self._open else None
        element = Element(tag, len(self.shown), aside, within, above if above is None or above.aside else above.around)
        self._mark("<" + tag, "")
        self.elements.append(element)
        self._open.append(element)
        self._tags[tag] += 1
        self._in_heading += tag in _HEADINGS

    def _close(self, tag: str) -> None:
        """End the innermost open ``tag``; text elements and those within a line don't end what holds them."""
        for i in range(len(self._open) - 1, -1, -1) if self._tags[tag] else ():
            if self._open[i].tag == tag:
                while len(self._open) > i:
                    self._end()
                break
            if (tag in _INLINE or tag in _TEXT) and self._open[i].tag not in _INLINE and self._open[i].tag not in _TEXT:
                break
        if tag not in _INLINE:
            self._mark("", " ")

    def _end(self) -> None:
        element = self._open.pop()
        element.end = len(self.shown)
        self._tags[element.tag] -= 1
        self._in_heading -= element.tag in _HEADINGS
        if self._open and (element.whole or element.tag == "h1"):
            self._open[-1].whole = True

    def _uncover(self) -> None:
        """Take nothing for an aside by its names or as a form that holds the page's article or main heading.

        Names such as masthead stand on what surrounds an article as well.
        Comments and teasers can be articles, but have no main heading.
        """
        if not any(e.aside for e in self.elements):
            return
        articles, headings, mains = ([e for e in self.elements if e.tag == tag] for tag in ("article", "h1", "main"))
        starts = [h.start for h in headings]
        headed = [a for a in articles if bisect_left(starts, a.start) < bisect_left(starts, a.end)]
        for sought, most in ((headed, TEASER), (articles, LAYOUT), (headings, TEASER), (mains, TEASER)):
            best: list[list[Element]] = []
            for element in sought:
                held, at = [], element if element.aside else element.around
                while at and at.aside <= most and (not best or len(held) < len(best[0])):
                    held.append(at)
                    at = at.around
                if at is None:
                    best = [held] if not best or len(held) < len(best[0]) else [*best, held]
            if best:
                for e in [e for held in best for e in held]:
                    e.aside = 0
                return

    def subtrees(self) -> Iterator[tuple[Element, int]]:
        """Elements that a template could own, with the hash of their tags and text.

        An element around a whole article or a main heading is not one, nor is
        a paragraph of an article.  Items and headings go only with the list,
        table or section that they are in.
        """
        for e in self.elements:
            if not (e.whole or e.tag in _INLINE or e.tag in _ITEMS or e.within and (e.tag in _TEXT or e.tag == "header")):
                length = self._counts[e.end] - self._counts[e.start]
                yield e, (self._sums[e.end] - self._sums[e.start] * self._powers[length]) % _PRIME

    def _hidden(self, elements: list[Element]) -> bytearray:
        """The marks inside any of the elements, which come in page order."""
        hidden, upto = bytearray(len(self.shown)), 0
        for e in elements:
            if e.end > upto:
                start = max(e.start, upto)
                hidden[start:e.end] = b"\1" * (e.end - start)
                upto = e.end
        return hidden

    def _template(self, shared: list[Element], beside: bytearray) -> list[Element]:
        """Those of the subtrees shared with other pages that stand around the page's own text."""
        covered = self._hidden(shared)
        own = [i for i, text in enumerate(self.shown) if not covered[i] and not beside[i] and text and not text.isspace()]
        if not own:
            return []
        says_more = any(not self._headings[i] for i in own)  # than headings

        def belongs(e: Element) -> bool:
            if e.start < own[0]:
                return False
            if e.end <= own[-1]:
                return True
            links_only = self._unlinked[e.end] == self._unlinked[e.start]
            return e.tag in _WRITTEN and not links_only or e.within and not says_more

        return [e for e in shared if not belongs(e)]

    def text(self, template: frozenset[int] | set[int] = frozenset()) -> str:
        """The main text without elements beside it and without what stands around it and is of ``template``."""
        asides = [e for e in self.elements if e.aside]
        skip = self._hidden(asides)
        for tag in ("article", "main", "body"):
            parts = [e for e in self.elements if e.tag == tag and not skip[e.start] and not (tag == "article" and e.within)]
            if parts:
                break
        spans = [(e.start, e.end) for e in parts] or [(0, len(self.shown))]
        if template:
            outside = bytearray(b"\1" * len(self.shown))
            for a, b in spans:
                outside[a:b] = skip[a:b]
            dropped = self._template([e for e, h in self.subtrees() if h in template], outside)
            skip = self._hidden(sorted([*asides, *dropped], key=lambda e: e.start))
        parts = ["".join([m for m, hidden in zip(self.shown[a:b], skip[a:b]) if not hidden]) for a, b in spans]
        return " ".join(" ".join(parts).split())


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, contents, found = [], [], []
        for i, source in enumerate(batch.column("html").to_pylist()):
            page = Page(source)
            own = {h for _, h in page.subtrees()}
            rows += [i] * len(own)
            contents += [hash_of(page.text()) - (1 << 63)] * len(own)
            found += own
        at = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("page_id").take(at), batch.column("host").take(at),
                                          pa.array(contents, pa.int64()), pa.array(found, pa.int64())],
                                         names=["page_id", "host", "content", "subtree"])


def site_templates(found: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``host`` and ``subtree`` of all templates among the subtrees of pages.

    The number of pages it takes is the same for hosts of any size.  Pages with
    the same text count as one: copies don't make it a template.
    """
    return (found.select("host", "subtree", "content").distinct().groupBy("host", "subtree").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_pages).select("host", "subtree"))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, main text and its number of code points for every page.

    Character references are decoded, white space becomes single spaces, and
    blocks follow in page order.  Null and empty pages have an empty text;
    pages without a url share one host.
    """
    spark = pages.sparkSession
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", host.alias("host"), "html")
    folder = run_location(spark, "site_templates")

    def written(table: DataFrame, name: str) -> DataFrame:
        # Read back, so that Spark knows the table's size and broadcasts it only if it is small.
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    found = written(pages.where("html is not null").select("page_id", "host", "html")
                    .mapInArrow(_hashes, "page_id long, host string, content long, subtree long"), "subtrees")
    templates = written(site_templates(found), "templates")
    own = written(found.join(templates, ["host", "subtree"], "left_semi").groupBy("page_id", "host")
                  .agg(F.collect_set("subtree").alias("template")), "pages")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(source).text(set(template or ())) if source else ""
                     for source, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    own = own.select(F.col("page_id").alias("page"), F.col("host").alias("site"), "template")
    return (pages.join(own, F.col("page_id").eqNullSafe(F.col("page")) & (F.col("host") == F.col("site")), "left")
            .select("page_id", "url", "html", "template")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
