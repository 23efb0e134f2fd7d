"""Main text of web pages by deducing each host's page templates.

The tokens of a page are its boxes (elements that hold other content, with their
place in the page) and what each box says. Every token has an occurrence vector:
how often it stands on each page of the host. Tokens with equal vectors form an
equivalence class. A class is valid if at least MIN_PAGES different pages have it,
it holds a box, and its boxes come in one order on all of them. Boxes are elements,
so valid classes nest by themselves. Together they are the host's templates, one
for each layout. A text whose class is valid belongs to the template; every other
text fills a slot. Vectors are compared by digests that add up in any order, so the
pages of a host never meet in one task, and a page is only sent its own boxes.

The main text lies in the article or main element, or plain box, whose slots hold
most text outside links. All slots of that part are given, in page order. Menus,
footers, forms, adverts and reader comments in it are left out, and, where there is
no article or main element, boxes that hold mostly links on the host's pages. Pages
whose whole text belongs to the template are copies of others and keep it. Null and
empty pages give an empty text; null urls form one host. Repeated rows count once in
the template and each get their text.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

MIN_PAGES = 3  # pages that show a template

_SKIPPED = ("script", "style", "noscript", "template", "svg", "iframe", "object", "select", "button", "textarea", "title")
# Attributes as browsers read them: a quote only counts at the start of a value.
_VALUE = r"\"[^\"]*+\"|'[^']*+'|[^\s>]*+"
_REST = rf"(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?>{_VALUE}))?+)*+"
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?P<raw>{'|'.join(_SKIPPED)})(?=[\s/>]){_REST}>.*?(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z)"
    rf"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>{_REST})(?:>|\Z)|<[!?/][^>]*>|(?P<text>[^<]+|<)",
    re.S | re.I)
_ATTRIBUTE = re.compile(rf"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+((?>{_VALUE})))?+")
_HOLDERS = {"html", "body", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "ul", "ol",
            "dl", "table", "tr", "td", "th", "figure", "blockquote", "details", "dialog", "menu", "fieldset", "head"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
           "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_FURNITURE = {"nav", "footer", "aside", "menu", "dialog", "head", "fieldset"}
# Names of boxes whose text differs from page to page without being the page's own.
_NAMED = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|newsletter|subscribe|comments?|replies|disqus|respond"
    r"|related|share|social|sidebar|footer|nav\w*|menu|breadcrumbs?|complementary|contentinfo)(?=$|[\s_-])"
    r"|[_-](?:ads?|advert\w*|banner|cookies|newsletter|comments|sidebar|footer|nav\w*|menu|breadcrumbs?)(?=$|\s)", re.I)
_FORM, _BY_NAME, _BY_ELEMENT = 1, 2, 3  # how surely a box is furniture; 0: it is not


class Box(NamedTuple):
    element: str = ""
    path: int = 0     # digest of the elements and names around it, which tells it apart at its host
    furniture: int = 0
    region: int = 0   # path of the outermost article or main element around it
    article: int = 0  # path of the outermost article element around it

    def inner(self, element: str, rest: str) -> Box:
        """The box that an opening tag starts inside this one."""
        marks = " ".join(value.strip("\"'") for name, value in _ATTRIBUTE.findall(rest) if name.lower() in ("class", "id", "role"))
        place = f"{self.path}/{element}.{re.sub(r'[0-9]+', '0', marks)}".encode("utf-8", "replace")
        path = int.from_bytes(hashlib.md5(place).digest()[:8], "little", signed=True)
        own, outer = 0, self.furniture
        if element in _FURNITURE or element == "header" and not self.region:
            own = _BY_ELEMENT
        elif element == "form":
            own = _FORM
        elif element not in ("html", "body", "article", "main") and _NAMED.search(marks):
            own = _BY_NAME
        if element == "main" and outer <= _BY_NAME or element == "article" and outer == _FORM:
            outer = 0  # what surrounds the article is no furniture
        return Box(element, path, max(own, outer), self.region or (path if element in ("article", "main") else 0),
                   self.article or (path if element == "article" else 0))


def blocks(page: str):
    """``(box, text, linked)`` of each run of text."""
    boxes, opened, linked = [Box()], Counter(), False
    for token in _TOKEN.finditer(page):
        if token["text"]:
            yield boxes[-1], html.unescape(token["text"]), linked
        elif token["name"]:
            name = token["name"].lower()
            if name == "a":
                linked = not token["close"]
            if name not in _INLINE:
                yield boxes[-1], " ", False
            if name not in _HOLDERS:
                continue
            if not token["close"]:
                boxes.append(boxes[-1].inner(name, token["rest"]))
                opened[name] += 1
            while token["close"] and opened[name]:
                last = boxes.pop().element
                opened[last] -= 1
                if last == name:
                    break


def _tokens(batches):
    """Per page and box with text: its place, how many runs of text it has, their checksum, and letters outside and inside links."""
    names = ["host", "page", "box", "place", "times", "said", "letters", "linked"]
    kinds = [pa.string(), pa.binary(), *[pa.int64()] * 6]
    for batch in batches:
        rows = []
        for host, number, page in zip(*(batch.column(c).to_pylist() for c in ("host", "page", "html"))):
            said, times, letters, linked = {}, Counter(), Counter(), Counter()
            for box, text, link in blocks(page or ""):
                if box.furniture < _BY_ELEMENT and (text := text.strip()):  # menus and footers go in any case
                    said[box.path] = zlib.crc32(text.encode("utf-8", "replace"), said.get(box.path, 0))
                    times[box.path] += 1
                    (linked if link else letters)[box.path] += len(text)
            rows += [(host, number, path, place, times[path], crc, letters[path], linked[path])
                     for place, (path, crc) in enumerate(said.items())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * len(kinds), kinds)], names)


def deduce_templates(pages: DataFrame) -> DataFrame:
    """Per ``host`` and ``page``: its boxes whose text is in the template (``frame``) and those that hold ``links``.

    ``pages`` has ``host``, ``page`` (a digest of the html) and ``html``.
    """
    tokens = stored(pages.mapInArrow(
        _tokens, "host string, page binary, box long, place long, times long, said long, letters long, linked long")
        .dropDuplicates(["host", "page", "box"]), "page_tokens")
    # Equal vectors have equal digests, whatever the order in which pages are added.
    vector = F.struct(F.bit_xor(F.xxhash64("page", "times")).alias("a"), F.bit_xor(F.xxhash64("times", "page")).alias("b"))
    boxes = tokens.groupBy("host", "box").agg(
        vector.alias("vector"), F.count("*").alias("pages"), (F.sum("linked") > F.sum("letters")).alias("links")
    ).where(F.col("pages") >= MIN_PAGES)
    texts = tokens.groupBy("host", "box", "said").agg(vector.alias("vector"), F.count("*").alias("pages")).where(
        F.col("pages") >= MIN_PAGES)
    order = F.hash(F.transform(F.sort_array(F.collect_list(F.struct("place", "box"))), lambda x: x["box"]))
    classes = (tokens.join(boxes.select("host", "box", "vector"), ["host", "box"])
               .groupBy("host", "vector", "page").agg(order.alias("order"))
               .groupBy("host", "vector").agg((F.min("order") == F.max("order")).alias("valid")).where("valid"))
    framed = texts.join(classes, ["host", "vector"]).select("host", "box", "said", F.lit(True).alias("framed"))
    return (tokens.select("host", "page", "box", "said")
            .join(framed, ["host", "box", "said"], "left").join(boxes.select("host", "box", "links"), ["host", "box"], "left")
            .where("framed OR links").groupBy("host", "page")
            .agg(F.collect_list(F.when(F.col("framed"), F.col("box"))).alias("frame"),
                 F.collect_list(F.when(F.col("links"), F.col("box"))).alias("links")))


def main_text(page: str | None, frame: list[int] | None = None, links: list[int] | None = None) -> str:
    """The text in the slots of the page's main part."""
    found = list(blocks(page or ""))
    letters = Counter()
    for box, text, linked in found:
        if text.strip():
            letters[box] += 0 if linked else len(text.strip())
    if not letters:
        return ""
    least = min(box.furniture for box in letters)
    own = [box for box in letters if box.furniture == least]
    frame, links = set(frame or ()), set(links or ())
    slots = [box for box in own if box.path not in frame and (box.region or box.path not in links)]
    filled = {box.region for box in slots}
    slots += [box for box in own if box.region and box.region not in filled]  # a copied article
    slots = slots or own
    regions, articles = Counter(), Counter()
    for box in slots:
        regions[box.region] += letters[box]
        articles[box.article] += letters[box]
    # Plain boxes count singly, since many short ones make no story.
    best = max(slots, key=lambda box: (regions[box.region] if box.region else letters[box], box.article != 0, articles[box.article]))
    kept = {box for box in slots if box.region == best.region and box.article in (0, best.article)}
    return " ".join("".join(text if box in kept else " " for box, text, _ in found).split())


def extract_text(pages: DataFrame, url: str = "url", page: str = "html", carry: list[str] | None = None) -> DataFrame:
    """``row`` and the main ``text`` of every page."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))
    rows = pages.select(F.struct(*(carry or ["*"])).alias("row"), host.alias("host"),
                        F.unhex(F.md5(F.col(page).cast("string").cast("binary"))).alias("page"), F.col(page).cast("string").alias("html"))
    templates = stored(deduce_templates(rows.select("host", "page", "html")), "page_templates")

    def extract(batches):
        for batch in batches:
            texts = [main_text(*x) for x in zip(*(batch.column(c).to_pylist() for c in ("html", "frame", "links")))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    joined = rows.join(templates, ["host", "page"], "left").select("row", "html", "frame", "links")
    return joined.mapInArrow(extract, joined.select("row", F.lit(None).cast("string").alias("text")).schema)
