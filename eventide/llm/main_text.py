"""The main text of web pages.

Markup tells much: an article element holds the main text, while menus, adverts and comments
stand in elements that say so.  The page nearest by URL on the same host shows what else is
template: the text lines of both are aligned by their longest common subsequence, and shared lines
go.  Articles also quote and repeat each other, so a line of a marked article goes only where most
pages of the host share it in this way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventide.llm.texts import per_text, store
from eventide.operators.ranking import rank_rows

# Elements whose text is a block of its own.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section
    summary table tbody td tfoot th thead title tr ul""".split())

# Elements without content, which no end tag follows.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements that never hold main text.
ASIDE = frozenset("""aside audio button canvas dialog footer head iframe menu nav noscript object script select style
    svg template textarea title video""".split())

# Names of classes, ids and roles that say the same, alone or as first or last part, as in "ad-slot".
ASIDE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())

# A name that begins so speaks of the page's layout, as in "has-sidebar".
LAYOUT = frozenset("has hide no not with without".split())

# Rows of an alignment table that are held at once.
ROWS_KEPT = 1000

# Pages that must share a line of their marked articles before it can count as template.
FEWEST_PAGES = 5

# What a line stands in, from least to most likely to be the main text.
SIDE, FORM, OPEN, MAIN, ARTICLE = range(5)


def _says_aside(attributes: list[tuple[str, str | None]]) -> bool:
    for key, value in attributes:
        if key in ("class", "id", "role"):
            for name in (value or "").lower().split():
                parts = re.split(r"[-_:]+", name)
                if parts[0] not in LAYOUT and (parts[0] in ASIDE_NAMES or parts[-1] in ASIDE_NAMES):
                    return True
    return False


class PageLines(HTMLParser):
    """Collects the text lines of one page: ``(place, text)``, white space made single."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, str]] = []
        self._text: list[str] = []
        self._open: list[tuple[str, int]] = []
        self._names: dict[str, int] = {}
        self._place = OPEN
        self.feed(html)
        self.close()
        self._end_line()

    def _end_line(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.lines.append((self._place, text))
        self._text.clear()

    def _inside(self, tag: str, attributes: list) -> int:
        """Where text within this element stands."""
        place = self._place
        if place == SIDE or tag in ASIDE or tag == "header" and place != ARTICLE:
            return SIDE
        if tag not in ("html", "body", "article", "main") and _says_aside(attributes):
            return SIDE
        # Some pages are one form as a whole; an article in it counts all the same.
        return {"article": ARTICLE, "main": max(place, MAIN)}.get(tag, FORM if tag == "form" else place)

    def handle_starttag(self, tag: str, attributes: list) -> None:
        place = self._inside(tag, attributes)
        if tag in BLOCKS or place != self._place:
            self._end_line()
        elif tag == "br":
            self._text.append(" ")
        if tag not in VOID:
            self._open.append((tag, self._place))
            self._names[tag] = self._names.get(tag, 0) + 1
            self._place = place

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        # As in browsers, the slash says nothing.
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        if not self._names.get(tag):
            return
        closed = None
        while closed != tag:
            closed, place = self._open.pop()
            self._names[closed] -= 1
            if place != self._place:
                self._end_line()
                self._place = place

    def handle_data(self, data: str) -> None:
        if self._place != SIDE:
            self._text.append(data)


def page_text(html: str | None) -> tuple[str, bool, list[int], list[int]]:
    """A page's likely main text, whether its article is marked, a hash of each line that stands in no
    aside or form, and which of these lines make up the text.

    The text is that of its articles; without any, of its ``main`` element; else of all those lines.
    """
    lines = [line for line in PageLines(html or "").lines if line[0] >= OPEN]
    level = max((place for place, _ in lines), default=OPEN)
    chosen = [at for at, (place, _) in enumerate(lines) if place == level]
    return ("\n".join(lines[at][1] for at in chosen), level == ARTICLE,
            [(xxh64_intdigest(text) ^ 1 << 63) - (1 << 63) for _, text in lines], chosen)


def common_lines(ours: list[int], theirs: list[int]) -> set[int]:
    """Positions in ``ours`` of a longest common subsequence with ``theirs``.

    Each row of the alignment table is one integer with a bit per line of ``theirs``: zero
    where the common length grows.  Only every ``ROWS_KEPT``-th row is kept on the way down.
    """
    places: dict[int, int] = {}
    for at, line in enumerate(theirs):
        places[line] = places.get(line, 0) | 1 << at
    known = [at for at, line in enumerate(ours) if line in places]
    everything = (1 << len(theirs)) - 1

    def rows_after(row: int, steps: list[int]) -> list[int]:
        rows = [row]
        for at in steps:
            match = row & places[ours[at]]
            row = (row + match | row - match) & everything
            rows.append(row)
        return rows

    starts = [everything]
    blocks = [known[at:at + ROWS_KEPT] for at in range(0, len(known), ROWS_KEPT)]
    for block in blocks:
        starts.append(rows_after(starts[-1], block)[-1])

    found, end = set(), len(theirs)
    for block, start in zip(reversed(blocks), reversed(starts[:-1])):
        rows = rows_after(start, block)
        for step in range(len(block), 0, -1):
            grows, grew = (~rows[row] & (1 << end) - 1 for row in (step, step - 1))
            if grows.bit_count() > grew.bit_count():
                found.add(block[step - 1])
                end = grows.bit_length() - 1
    return found


def template_lines(path: str, lines: list[int], neighbours: list[tuple[str, list[int]]]) -> set[int]:
    """Positions of the lines that the page shares with the neighbour whose path begins most like its own.

    A page that has all of its lines in common with that neighbour is a copy of it, which says nothing.
    """
    _, nearest = max(neighbours, key=lambda other: len(commonprefix([path, other[0]])))
    shared = common_lines(lines, nearest)
    return shared if len(shared) < len(lines) else set()


def extract_main_text(pages: DataFrame, page_id: str, url: str, html: str) -> DataFrame:
    """``page_id, url, text, n_chars`` for each page; the text is empty where a page has none.

    Blocks are joined in page order by one line end; white space within a block is one space.
    Pages are neighbours by the path of their URL, without query and fragment; pages of the
    same path are the same page.  Pages without a URL, and hosts with one path only, have no
    neighbour.  Null html counts as empty.  Repeated rows stay, and other columns are not read.
    """
    parsed = per_text(pages.sparkSession, lambda: lambda texts: dict(zip(
        ("text", "marked", "lines", "chosen"), zip(*map(page_text, texts), strict=True))),
        "text string, marked boolean, lines array<bigint>, chosen array<int>")
    address = F.coalesce(F.col(url), F.lit(""))
    rows = store(pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(page_id).alias("page_id"), F.col(url).alias("url"),
        F.lower(F.regexp_extract(address, r"^\w+://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(address, r"^\w+://[^/?#]*([^?#]*?)/*(?:[?#]|$)", 1).alias("path"),
        parsed(F.col(html)).alias("p")).select("row", "page_id", "url", "host", "path", "p.*"), "page_lines")

    # Of pages with the same path, the lines of one stand for all.
    paths = rows.where("host != ''").groupBy("host", "path").agg(F.min("lines").alias("lines"))
    places = rank_rows(paths, [F.col("host"), F.col("path")], "place")
    around = places.select("host", F.explode(F.array(F.col("place") - 1, F.col("place") + 1)).alias("place"),
                           F.struct("path", "lines").alias("page"))
    neighbours = places.select("host", "place", "path").join(around, ["host", "place"]) \
        .groupBy("host", "path").agg(F.sort_array(F.collect_list("page")).alias("neighbours"))  # two at most
    aligned = rows.select("row", "host", "path", "marked", "lines", "chosen").join(neighbours, ["host", "path"])
    shared = store(aligned.mapInPandas(
        _shared_lines, "row bigint, host string, path string, marked boolean, at int, line bigint"), "shared_lines")

    # A host has few such lines: no more than two pages of average length.
    usual = shared.where("marked").groupBy("host", "line").agg(F.count_distinct("path").alias("n_sharing")) \
        .where(F.col("n_sharing") >= FEWEST_PAGES) \
        .join(places.groupBy("host").agg(F.count("*").alias("n_paths")), "host").where("2 * n_sharing > n_paths")
    template = shared.where("not marked").unionByName(
        shared.where("marked").join(usual.select("host", "line"), ["host", "line"], "left_semi"))
    # Stored, so that Spark knows its size and moves no texts where few pages lose a line.
    cuts = store(template.groupBy("row").agg(F.collect_list("at").alias("cuts")), "template_lines")

    found = rows.select("row", "page_id", "url", "text").join(cuts, "row", "left")
    cut = found.where("cuts is not null").select("page_id", "url", "text", "cuts")
    cleaned = cut.mapInPandas(_without_template, cut.select("page_id", "url", "text").schema)
    return found.where("cuts is null").select("page_id", "url", "text").unionByName(cleaned) \
        .select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def _shared_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each line of a page's text that its nearest neighbour has too, with its position in the text.

    A marked article that has most of its lines in common with the neighbour's page is published
    twice: none of its lines count.
    """
    for batch in batches:
        found = []
        for page in batch.itertuples():
            lines = page.lines.tolist()
            template = template_lines(page.path, lines, [(other["path"], list(other["lines"]))
                                                         for other in page.neighbours])
            shared = [(at, lines[line]) for at, line in enumerate(page.chosen) if line in template]
            if not page.marked or 2 * len(shared) <= len(page.chosen):
                found += [(page.row, page.host, page.path, page.marked, *line) for line in shared]
        yield pd.DataFrame(found, columns=["row", "host", "path", "marked", "at", "line"])


def _without_template(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pages without the lines of their text at the positions ``cuts``."""
    for batch in batches:
        texts = []
        for text, cuts in zip(batch["text"], map(set, batch["cuts"])):
            texts.append("\n".join(line for at, line in enumerate(text.split("\n")) if at not in cuts))
        yield batch[["page_id", "url"]].assign(text=texts)
