"""Main text of web pages, by comparison with neighbouring pages and by mark-up.

Every page is compared with the page of the nearest URL path on the same host that
has another text: their text lines are aligned by longest common subsequence, and the
lines both share, such as menus and notices, are deleted.

Mark-up then corrects what a comparison alone gets wrong. Elements that are never part
of an article go even if no other page has them. Where an ``article`` or ``main``
element holds most of the text that is the page's own, the page's text is what is
inside it, shared lines included: two articles may quote the same passage.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import defaultdict
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skewer.llm.storage import stored

#: Elements whose content is raw text or never shown.
RAW = frozenset("script style noscript template textarea iframe svg math title object".split())
#: Elements that are not part of an article.
ASIDE = frozenset("nav footer aside form menu dialog button select header".split())
#: Words of which a class, id or role is made up that marks an element as not part of an article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr menu modal nav navbar "
    "navigation newsletter notice notices popup promo promoted related replies respond search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: The same for page headers; an article's own header holds its headline.
HEADER_WORDS = frozenset("header masthead topbar".split())
#: Words that may stand beside them in such a name.
NEUTRAL_WORDS = frozenset(
    "area bar block bottom box container form global inner left links list main outer page primary "
    "right secondary section site thread top wrapper".split())
#: Elements that run on within a line; all others end the block of text around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
    "output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(("article", "main"))
#: Places of text blocks, one letter each.
IN_ARTICLE, IN_ASIDE, ELSEWHERE = "a", "x", "e"

#: A comment, a declaration or a tag. A tag without its ``>`` ends where the next one begins.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>?|<(/?)([a-zA-Z][^\s/<>]*)"""
                  r"""((?:"[^"]*"|'[^']*'|[^<>])*+>?)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=>]|$)|display\s*:\s*none""", re.I)
_WORD = re.compile(r"[a-z]+")


def _is_aside(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in ASIDE and not (in_main and tag == "header"):
        return True
    if len(attributes) < 5 or tag in ("html", "body") or tag in MAIN and "comment" not in attributes:
        return False
    if _HIDDEN.search(attributes):
        return True
    telling = ASIDE_WORDS if in_main else ASIDE_WORDS | HEADER_WORDS
    for names in _NAMES.findall(attributes):
        for name in names.strip("\"'").lower().split():
            words = set(_WORD.findall(name))
            if words & telling and words <= telling | NEUTRAL_WORDS:
                return True
    return False


def parsed(html: str) -> list[tuple[str, str]]:
    """Text blocks of a page in order, each with its place: in an article, in an aside or elsewhere."""
    found, parts, aside_parts = [], [], []
    at, depth = 0, 0
    skip, nested = None, 0

    def close(parts: list[str], place: str) -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append((text, place))
        parts.clear()

    def close_own() -> None:
        close(parts, IN_ARTICLE if depth else ELSEWHERE)

    while True:
        tag = _TAG.search(html, at)
        (parts if skip is None else aside_parts).append(html[at:tag.start() if tag else len(html)])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in RAW:
            if not closing and not tag[3].endswith("/>"):
                end = re.compile(rf"</{re.escape(name)}\b[^<>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if skip is not None:
            if name == skip:
                nested += -1 if closing else 1
                if not nested:
                    skip = None
            if skip is None or name not in INLINE:
                close(aside_parts, IN_ASIDE)
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
        else:
            close_own()
        if not closing and name not in VOID and _is_aside(name, tag[3], depth > 0):
            skip, nested = name, 1
        elif name in MAIN:
            depth = max(0, depth + (-1 if closing else 1))
    close(aside_parts, IN_ASIDE)
    close_own()
    return found


def main_lines(page: list[tuple[str, str]], shared: set[int]) -> tuple[list[str], bool]:
    """Lines of the main text, without those at the places ``shared``, and whether they are a marked article.

    An article that holds less than half of the page's own text is a teaser of another page.
    """
    article = [text for text, place in page if place == IN_ARTICLE]
    own = [(text, place) for i, (text, place) in enumerate(page) if place != IN_ASIDE and i not in shared]
    outside = sum(len(text) for text, place in own if place == ELSEWHERE)
    if article and sum(map(len, article)) >= outside:
        return article, True
    return [text for text, _ in own], False


def blocks(html: str) -> tuple[list[str], bool]:
    """:func:`main_lines` of a page that has no neighbour."""
    return main_lines(parsed(html), set())


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of both lists of lines."""
    places = defaultdict(list)
    for j, line in enumerate(b):
        places[line].append(j)
    ends: list[int] = []
    links: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[k], links[k] = j, link
    out, link = set(), links[-1] if links else None
    while link:
        out.add(link[0])
        link = link[1]
    return out


def _neighbours(places: DataFrame) -> DataFrame:
    """For each page (``host``, ``digest``) the ``other`` digest of its nearest neighbour.

    ``places`` has one row for each different page of a host, with ``path`` and
    ``page_id``. Rows are numbered in order across the cluster, so the last page
    of one task and the first of the next are neighbours like any two others.
    """
    order = ["host", "path", "page_id", "digest"]
    ordered = stored(places.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("n", F.monotonically_increasing_id()), "places")
    tasks = ordered.groupBy(F.shiftright("n", 33).alias("task")).agg(
        F.min("n").alias("first"), F.max("n").alias("last"))
    edges = tasks.select("last", F.lead("first").over(Window.orderBy("task")).alias("next_first"))
    one = ordered.join(edges, F.col("n") == F.col("last"), "left").select(
        "host", "digest", "path",
        F.when(F.col("last").isNull(), F.col("n") + 1).otherwise(F.col("next_first")).alias("n"))
    two = ordered.select("n", F.col("host").alias("next_host"), F.col("digest").alias("next_digest"),
                         F.col("path").alias("next_path"))
    # leading path segments that both share
    a, b = F.split("path", "/"), F.split("next_path", "/")
    parts = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    near = F.when(parts == 0, F.size(a)).otherwise(parts - 1)
    pairs = one.join(two, "n").where("host = next_host").withColumn("near", near)
    return (pairs.select("host", "digest", "near", F.lit(0).alias("before"), F.col("next_digest").alias("other"))
            .union(pairs.select("host", "next_digest", "near", F.lit(1), "digest"))
            .groupBy("host", "digest").agg(F.max(F.struct("near", "before", "other"))["other"].alias("other")))


def _shared(pages: DataFrame) -> DataFrame:
    """For each different page (``host``, ``digest``) the places of lines ``shared`` with its neighbour.

    Pages of a host with the same ``story``, the text outside asides, count as
    one neighbour, as a copy of a page shows no template. Only digests of lines
    are compared.
    """
    pages = pages.where("host <> ''")
    stories = stored(pages.groupBy("host", "story").agg(F.min(F.struct("path", "page_id", "marks")).alias("first"))
                     .select("host", F.col("story").alias("digest"), "first.*"), "stories")
    near = _neighbours(stories.drop("marks")).withColumnRenamed("digest", "story")
    others = stories.select("host", F.col("digest").alias("other"), F.col("marks").alias("other_marks"))

    def compare(batches):
        for batch in batches:
            shared = [sorted(shared_lines(a, b)) for a, b in zip(
                batch.column("marks").to_pylist(), batch.column("other_marks").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), batch.column("digest"), pa.array(shared, pa.list_(pa.int32()))],
                ["host", "digest", "shared"])

    return (pages.groupBy("host", "digest").agg(F.any_value("story").alias("story"), F.any_value("marks").alias("marks"))
            .join(near, ["host", "story"]).join(others, ["host", "other"])
            .select("host", "digest", "marks", "other_marks")
            .mapInArrow(compare, "host string, digest binary, shared array<int>"))


def _digest(lines: list[str], size: int = 16) -> bytes:
    return blake2b("\n".join(lines).encode(), digest_size=size).digest()


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page row, and its ``n_shared`` lines.

    ``n_shared`` counts the lines of the whole page, asides included, that its
    neighbour has too. A null or empty page has an empty text; repeated rows are
    each extracted. Pages without a host are not compared. The others are put in
    the order of host and path across the cluster, so a host may spread over many
    tasks; the result does not depend on how pages are dealt out.
    """
    address = r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)([^?#]*)"
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                         F.coalesce(F.lower(F.regexp_extract("url", address, 1)), F.lit("")).alias("host"),
                         F.coalesce(F.regexp_extract("url", address, 2), F.lit("")).alias("path"))

    def marks(batches):
        for batch in batches:
            found = [parsed(x.as_py()) for x in batch.column("html")]
            marks = [[int.from_bytes(_digest([text], 8), "little", signed=True) for text, _ in page] for page in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("host"), batch.column("path"),
                 pa.array(marks, pa.list_(pa.int64())),
                 pa.array([_digest([text for text, _ in page]) for page in found], pa.binary()),
                 pa.array([_digest([text for text, place in page if place != IN_ASIDE]) for page in found], pa.binary())],
                ["page_id", "host", "path", "marks", "digest", "story"])

    def lines(batches):
        for batch in batches:
            found = [parsed(x.as_py()) for x in batch.column("html")]
            # asides are never part of the result, so only their places are moved
            texts = ["\n".join("" if place == IN_ASIDE else text for text, place in page) for page in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), batch.column("host"),
                 pa.array([_digest([text for text, _ in page]) for page in found], pa.binary()),
                 pa.array([zlib.compress(text.encode()) for text in texts], pa.binary()),
                 pa.array(["".join(place for _, place in page) for page in found], pa.string())],
                ["page_id", "url", "host", "digest", "lines", "places"])

    def choose(batches):
        for batch in batches:
            lines, places, shared = (batch.column(name).to_pylist() for name in ("lines", "places", "shared"))
            texts = ["\n".join(main_lines(list(zip(zlib.decompress(page).decode().split("\n"), where)),
                                          set(known or ()))[0]) for page, where, known in zip(lines, places, shared)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(known or ()) for known in shared], pa.int32())], ["page_id", "url", "text", "n_shared"])

    marked = stored(pages.drop("url").mapInArrow(
        marks, "page_id long, host string, path string, marks array<long>, digest binary, story binary"), "marks")
    texts = pages.drop("path").mapInArrow(
        lines, "page_id long, url string, host string, digest binary, lines binary, places string")
    return (texts.join(_shared(marked), ["host", "digest"], "left")
            .mapInArrow(choose, "page_id long, url string, text string, n_shared int"))
