"""The main text of web pages, by comparing each page with its neighbours.

Pages of one host that lie next to each other by URL path come from the same
template, so the text lines that they share are the template's. Each page is
aligned with the nearest different article on either side by a longest common
subsequence of lines, and shared lines are deleted.

Markup that states what a text is then checks the outcome: lines in navigation,
adverts and the like are never the article, and an ``article`` element that has
lines of its own stays whole, with the lines that another page quotes. One that
neighbouring pages repeat from its first line to its last, such as a teaser of
another story, is the template's.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import map_rows, materialize, read

#: Elements that never hold an article's text.
NOT_ARTICLE = {"head", "title", "nav", "header", "footer", "aside", "form", "script", "style", "noscript", "template", "svg",
               "math", "iframe", "object", "video", "audio", "canvas", "dialog", "menu", "select", "button", "textarea"}
#: Words in an element's class or id that say the same.
NOT_ARTICLE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
                     "comments", "consent", "cookie", "cookies", "disqus", "footer", "header", "login", "menu", "modal", "nav",
                     "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "respond", "share", "sharing",
                     "sidebar", "social", "sponsored", "subscribe", "toolbar", "widget"}
#: Elements that don't break a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: What a line is part of, by how surely it belongs to the article. Lines of a
#: page's second article element have ARTICLE + 1, and so on.
SKIPPED, BODY, MAIN, ARTICLE = range(4)
#: Neighbouring pages that one task looks at.
BLOCK = 4096


class _Lines(HTMLParser):
    """Collects the text lines of a page, each with the part it stands in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.headings: list[str] = []
        self._text: list[str] = []
        self._heading: list[str] | None = None
        # Elements that decide on a part: name, open elements of that name, part.
        self._parts: list[list] = []
        self._found = False  # an article or main element so far
        self._articles = 0

    @property
    def part(self) -> int:
        return self._parts[-1][2] if self._parts else BODY

    def _end_line(self) -> None:
        if line := " ".join("".join(self._text).split()):
            self.lines.append((line, self.part))
        self._text.clear()

    def _part_of(self, tag: str, attrs) -> int | None:
        """The part that an element begins, if any."""
        if tag in ("article", "main"):
            return max(MAIN if tag == "main" or self.part >= ARTICLE else ARTICLE + self._articles, self.part)
        if tag in ("html", "body"):
            return None
        if tag in NOT_ARTICLE and not (tag == "header" and self.part >= ARTICLE):
            return SKIPPED
        named = [v for k, v in attrs if k in ("class", "id") and v]
        words = set(re.split(r"[^a-z0-9]+", " ".join(named).lower())) if named else set()
        if self.part >= ARTICLE:
            words.discard("header")
        return SKIPPED if words & NOT_ARTICLE_NAMES or any(k == "hidden" for k, _ in attrs) else None

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag in INLINE or tag in VOID:
            if tag == "hr":
                self._end_line()
            return
        self._end_line()
        if self._parts and self._parts[-1][0] == "p":
            self._parts.pop()  # a block ends an open paragraph
        if tag in ("title", "h1"):
            self._heading = []
        if tag in ("article", "main") and self.part == SKIPPED and not self._found and self._parts[0][0] != "aside":
            self._parts.clear()  # left open by mistake, or a form around the whole page
        part = SKIPPED if self.part == SKIPPED else self._part_of(tag, attrs)
        self._found |= (part or SKIPPED) >= MAIN
        if part is not None and part != self.part:
            self._articles += part >= ARTICLE
            self._parts.append([tag, 1, part])
        else:
            for entry in reversed(self._parts):
                if entry[0] == tag:
                    entry[1] += 1
                    break

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in VOID:
            return
        self._end_line()
        if tag in ("title", "h1") and self._heading is not None:
            self.headings.append(" ".join("".join(self._heading).split()))
            self._heading = None
        for i in range(len(self._parts) - 1, -1, -1):
            if self._parts[i][0] == tag:
                self._parts[i][1] -= 1
                if not self._parts[i][1]:
                    del self._parts[i:]
                break

    def handle_data(self, data: str) -> None:
        if self._heading is not None:
            self._heading.append(data)
        if self.part != SKIPPED or self.cdata_elem is None:
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def page_lines(html: str) -> tuple[list[tuple[str, int]], str]:
    """The page's text lines with their parts, and its title and headings."""
    page = _Lines()
    page.feed(html)
    page.close()
    return page.lines, "\n".join(page.headings)


def place_of(url: str | None) -> tuple[str | None, str]:
    """Host and path of a URL. Numbers in the path are padded, so that sorted
    paths have pages with close numbers side by side."""
    found = re.match(r"\s*(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)([^?#]*)", url or "")
    if not found:
        return None, ""
    return found[1].lower(), re.sub("[0-9]+", lambda n: n[0].zfill(20), found[2].rstrip("/"))


def _lengths(a: Sequence, b: Sequence) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each prefix of ``b``,
    with one bit for each element of ``b``."""
    places: dict = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    full = row = (1 << len(b)) - 1
    for x in a:
        met = row & places.get(x, 0)
        row = (row + met | row - met) & full
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[:len(b)]
    return np.concatenate([[0], np.cumsum(bits == 0)])


def common_lines(a: Sequence, b: Sequence) -> list[int]:
    """Positions in ``a`` of a longest common subsequence of ``a`` and ``b``.

    Halves ``a`` and splits ``b`` where both halves align best, so memory grows
    with the longer sequence only, also for pages of very many lines.
    """
    in_a, in_b = set(a), set(b)
    at = [i for i, x in enumerate(a) if x in in_b]
    a, b = [a[i] for i in at], [x for x in b if x in in_a]
    if not a or len(a) == 1:
        return at
    half = len(a) // 2
    split = int(np.argmax(_lengths(a[:half], b) + _lengths(a[half:][::-1], b[::-1])[::-1]))
    return [at[i] for i in common_lines(a[:half], b[:split])] + [at[half + i] for i in common_lines(a[half:], b[split:])]


def _read(row: dict) -> tuple[tuple, str, list[int], list[tuple[str, int]]]:
    """A page's key, path, line hashes and lines. The key is the host, a digest
    of title and headings, and one of the lines with their parts."""
    lines, title = page_lines(row["html"] or "")
    host, path = place_of(row["url"])
    hashes = [xxhash.xxh3_64_intdigest(text) - (1 << 63) for text, _ in lines]
    version = xxhash.xxh3_128_digest(np.array([hashes, [part for _, part in lines]], np.int64).tobytes())
    return (host, xxhash.xxh3_128_digest(title or path), version), path, hashes, lines


def _candidates(parts: Sequence[int]) -> list[int]:
    """Positions of the lines that markup takes for the article most surely."""
    level = min(max(parts, default=BODY), ARTICLE)
    return [i for i, part in enumerate(parts) if part >= level and part != SKIPPED]


def _read_lines(rows: Iterator[dict]) -> Iterator[tuple]:
    for row in rows:
        key, path, hashes, lines = _read(row)
        if key[0] is not None:
            yield *key, path, hashes, [part for _, part in lines]


def _read_texts(rows: Iterator[dict]) -> Iterator[tuple]:
    for row in rows:
        key, _, _, lines = _read(row)
        yield row["page_id"], row["url"], *key, [lines[i][0] for i in _candidates([part for _, part in lines])]


def neighbours(articles: DataFrame) -> DataFrame:
    """For each article (host, path, title, lines), the lines of the articles
    before and after it on its host, in the order of paths.

    Articles are numbered in one global order and looked at in blocks that
    overlap by one, so a host of any size is spread over many tasks.
    """
    order = ["host", "path", "title"]
    placed = materialize(
        articles.where("host IS NOT NULL").repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id())
        .withColumn("at", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))), "ordered-articles")
    counts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("size"))  # a row for each partition
    before = counts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    number = F.col("before") + F.col("at")
    blocks = F.array_distinct(F.array(F.floor((number - 1) / BLOCK), F.floor(number / BLOCK), F.floor((number + 1) / BLOCK)))
    rows = (placed.join(F.broadcast(before), "part").withColumn("number", number).withColumn("block", F.explode(blocks)))
    near = Window.partitionBy("block").orderBy("number")

    def beside(step):
        other = F.lag(F.struct("host", "lines"), step).over(near)
        return F.when(other["host"] == F.col("host"), other["lines"])

    return (rows.withColumn("previous", beside(1)).withColumn("next", beside(-1))
            .where("block = number DIV {}".format(BLOCK)).select("host", "title", "previous", "next"))


def _delete_shared(rows: Iterator[dict]) -> Iterator[tuple]:
    """For pages that lose lines to the template, which candidates stay."""
    for row in rows:
        shared = set()
        for other in (row["previous"], row["next"]):
            if other:
                shared.update(common_lines(row["lines"], other))
        parts = row["parts"]
        at = _candidates(parts)
        stays = [i not in shared for i in at]
        if at and parts[at[0]] >= ARTICLE:
            own = {parts[i] for i, stay in zip(at, stays) if stay}  # article elements with lines of their own
            stays = [not own or parts[i] in own for i in at]
        if not all(stays):
            yield row["host"], row["title"], row["version"], stays


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of each of ``pages`` (page_id, url, html): page_id, url, text.

    A row gives a row, also if it is repeated or has no page_id. Character
    references are decoded, white space within a block becomes one space, and
    blocks are joined by line ends. A page without html or article has the text
    ''. Pages with the same title and heading count as versions of one article
    and are not compared with each other; pages without a host in their URL
    have no neighbours, so that only their markup is judged.
    """
    pages = pages.select("page_id", "url", "html")
    key = "host string, title binary, version binary"
    # Lines are compared by their hashes. Texts are read again at the end, which is cheaper than keeping them meanwhile.
    versions = materialize(
        map_rows(pages.select("url", "html"), _read_lines, f"{key}, path string, lines array<long>, parts array<int>", 200)
        .groupBy("host", "title", "version").agg(F.min(F.struct("path", "lines", "parts")).alias("first"))
        .select("host", "title", "version", "first.*"), "page-lines")
    articles = versions.groupBy("host", "title").agg(F.min(F.struct("path", "lines")).alias("first")).select(
        "host", "title", "first.path", "first.lines")
    stays = materialize(map_rows(versions.drop("path").join(neighbours(articles), ["host", "title"]), _delete_shared,
                                 f"{key}, stays array<boolean>", 200), "template-lines")
    texts = map_rows(pages, _read_texts, f"page_id long, url string, {key}, texts array<string>", 200)
    own = F.filter("texts", lambda _, i: F.coalesce(F.get("stays", i), F.lit(True)))
    return texts.join(stays, ["host", "title", "version"], "left").select("page_id", "url", F.array_join(own, "\n").alias("text"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_texts(read(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
