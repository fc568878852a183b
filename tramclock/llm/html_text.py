"""Main text of web pages, with a style tree per site.

The pages of one host are merged into a style tree: every element path holds the child sequences seen under
it (its presentation) and the text blocks below it (its content). Entropy over the host's pages gives each
path an importance: blocks that return on page after page count little, blocks of one page count fully.
Branches and single blocks of low importance are cut from each page, as are elements that mark themselves as page
furniture. Pages with the same main text count as one, so copies of an article don't make it look like boilerplate.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramclock.llm.scratch import stored
from tramclock.runtime import ship_package

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
    "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
MAIN = {"article", "main"}
#: Elements that hold the page's text whatever their class, id or role says.
NEVER_FURNITURE = {"html", "body", *MAIN}
#: What may stand in a page's head; anything else ends it.
HEAD_CONTENT = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
FURNITURE = {
    "aside", "button", "datalist", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object",
    "script", "select", "style", "svg", "template", "textarea", "title",
}
#: Words in an element's class, id or role that mark it as page furniture.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "navbar", "nav", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "respond", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
    "widget",
}
#: An element that one of these starts ends an open paragraph.
ENDS_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4", "h5",
    "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul",
}
#: Elements whose end tag may be left out: what they end when they start, and the elements that this never reaches beyond.
ENDS_LIKE = {
    **dict.fromkeys(["li"], ({"li"}, {"ul", "ol", "menu"})),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["option", "optgroup"], ({"option"}, {"select", "datalist"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"tr", "table"})),
    **dict.fromkeys(["tr"], ({"tr"}, {"table"})),
    **dict.fromkeys(["thead", "tbody", "tfoot"], ({"thead", "tbody", "tfoot", "tr"}, {"table"})),
}
#: Elements nested deeper than this count as part of the one at this depth when sites are compared.
DEPTH = 64
#: Share of the importance that further presentations of a path leave to its content.
ATTENUATION = 0.9
LOW_IMPORTANCE = 0.2
#: Entropy says little about paths seen on fewer pages; they keep full importance.
LEAST_PAGES = 10
#: Tasks that share the pages of one host.
HOST_PARTS = 32


class Page(HTMLParser):
    """Collects the page's text with the element path of each piece, furniture left out."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
        self.tags: Counter[str] = Counter()
        self.started, self.blocks = 0, [0]
        self.pieces: list[tuple[str, int, bool, str]] = []
        self.children: dict[str, list[str]] = {}
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open[-1][0] == "head" and tag not in HEAD_CONTENT:
            self.handle_endtag("head")
        if tag in ENDS_PARAGRAPH:
            self.handle_endtag("p")
        if tag in ENDS_LIKE:
            self.end_like(*ENDS_LIKE[tag])
        if tag not in INLINE:
            self.handle_data(" ")
        if tag in VOID:
            return
        _, path, inside, hidden = self.open[-1]
        found = dict(attributes)
        names = f"{found.get('class') or ''} {found.get('id') or ''} {found.get('role') or ''}".lower()
        words = set(names.replace("-", " ").replace("_", " ").split())
        name = tag + "".join(f".{w}" for w in sorted((found.get("class") or "").lower().split()))
        named = tag not in NEVER_FURNITURE and bool(words & FURNITURE_NAMES)
        hidden |= tag in FURNITURE or named or "hidden" in found or tag == "header" and not inside
        if tag not in INLINE:
            siblings = self.children.setdefault(path, [])
            if siblings[-1:] != [name]:
                siblings.append(name)
            if path.count("/") < DEPTH:
                path = f"{path}/{name}"
            self.started += 1
        self.blocks.append(self.blocks[-1] if tag in INLINE else self.started)
        self.open.append((tag, path, inside or tag in MAIN, hidden))
        self.tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.tags[tag]:
            self.end(next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag))

    def end_like(self, alike: set[str], limits: set[str]) -> None:
        """End the outermost open element of the given kinds inside the nearest limit."""
        if any(self.tags[tag] for tag in alike):
            found = 0
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in limits:
                    break
                if self.open[i][0] in alike:
                    found = i
            if found:
                self.end(found)

    def end(self, at: int) -> None:
        """End the open element at this place, and all within it."""
        if any(e[0] not in INLINE for e in self.open[at:]):
            self.handle_data(" ")
        self.tags.subtract(e[0] for e in self.open[at:])
        del self.open[at:], self.blocks[at:]

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        _, path, inside, hidden = self.open[-1]
        if not hidden:
            self.pieces.append((path, self.blocks[-1], inside, data))

    def texts(self) -> dict[tuple[str, int], str]:
        """The text of each block, by its path and number."""
        parts: dict[tuple[str, int], list[str]] = {}
        for path, block, _, data in self.pieces:
            parts.setdefault((path, block), []).append(data)
        return {key: " ".join("".join(found).split()) for key, found in parts.items()}

    def text(self, cut: set[str]) -> str:
        """Text outside the ``cut`` branches and blocks: that of the article if it holds most of the text, else all."""
        gone = {key for key, text in self.texts().items() if cut & {block_name(key[0], text), *branches(key[0])}} if cut else set()
        kept = [(inside, data) for path, block, inside, data in self.pieces if (path, block) not in gone]
        main = " ".join("".join(data for inside, data in kept if inside).split())
        whole = " ".join("".join(data for _, data in kept).split())
        return main if 2 * len(main) >= len(whole) else whole


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


def block_name(path: str, text: str) -> str:
    return f"{path} {digest(text)}"


def branches(path: str) -> Iterator[str]:
    """The path and all paths above it, the page itself left out."""
    while path:
        yield path
        path = path.rpartition("/")[0]


def style_nodes(html: str | None) -> list[tuple[str, bool, int, int]]:
    """What one page adds to its site's tree: for each path digests of its child sequence and of the blocks below it.

    Each comes with a digest of the page's main text.
    """
    page = Page(html or "")
    main, found = digest(page.text(set())), set()
    styles = {path: digest(" ".join(names)) for path, names in page.children.items()}
    childless = digest("")
    for (path, _), text in page.texts().items():
        if text:
            value = digest(text)
            for branch in branches(path):
                found.add((branch, True, value, main))
                found.add((branch, False, styles.get(branch, childless), main))
    return sorted(found)


def low_branches(pages: DataFrame) -> DataFrame:
    """Per host, the element paths and single blocks whose importance is low: ``host``, ``low`` (array of names)."""
    fields = [("path", pa.string()), ("is_content", pa.bool_()), ("value", pa.int64()), ("page", pa.int64())]

    def read_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            nodes = [style_nodes(html.as_py()) for html in batch]
            yield pa.array([[dict(zip(("path", "is_content", "value", "page"), n)) for n in page] for page in nodes], pa.list_(pa.struct(fields)))

    read = F.arrow_udf(read_batches, "array<struct<path: string, is_content: boolean, value: long, page: long>>")
    nodes = pages.select("host", F.explode(read("html")).alias("node")).select("host", "node.*").distinct()
    seen = stored(nodes.groupBy("host", "path", "is_content", "value").agg(F.count("*").alias("k")), "style-tree")
    path = seen.groupBy("host", "path").agg(
        F.sum(F.when(~F.col("is_content"), F.col("k"))).alias("pages"),
        F.count(F.when(~F.col("is_content"), 1)).alias("styles"),
        F.sum(F.when(~F.col("is_content"), F.col("k") * F.log("k"))).alias("style_sum"),
        F.avg(F.when(F.col("is_content"), F.log("k"))).alias("repeats"),
    ).where(F.col("pages") >= LEAST_PAGES)
    pages_log = F.log("pages")
    presentation = 1 - F.col("style_sum") / F.col("pages") / pages_log
    content = 1 - F.col("repeats") / pages_log
    kept = F.pow(F.lit(ATTENUATION), F.col("styles"))
    importance = (1 - kept) * presentation + kept * content
    low = path.where(importance < LOW_IMPORTANCE).select("host", F.col("path").alias("name"))
    # A block on fewer pages than this can't be of low importance on any path.
    common = seen.where(F.col("is_content") & (F.col("k") >= LEAST_PAGES ** (1 - LOW_IMPORTANCE)))
    blocks = common.join(path.select("host", "path", "pages"), ["host", "path"]).where(1 - F.log("k") / pages_log < LOW_IMPORTANCE)
    low = low.union(blocks.select("host", F.concat_ws(" ", "path", F.col("value").cast("string"))))
    return low.groupBy("host").agg(F.collect_set("name").alias("low"))


def host_of(url: Column) -> Column:
    """Lower-cased host of an address; pages without one share the empty host."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each row of ``pages`` (page_id, url, html).

    Null, empty and text-free pages give an empty text; repeated rows stay. Character references are decoded
    and white space becomes single spaces.
    """
    ship_package(pages.sparkSession)
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))

    def extract_batches(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for html, low in batches:
            yield pa.array([Page(h.as_py() or "").text(set(cut.as_py() or ())) for h, cut in zip(html, low)], pa.string())

    extract = F.arrow_udf(extract_batches, "string")
    # A host may hold a large share of all pages: its one row of branches is repeated, and its pages meet the copies.
    low = low_branches(pages).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    parted = pages.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(HOST_PARTS)).cast("int"))
    return parted.join(low, ["host", "part"], "left").select("page_id", "url", extract("html", "low").alias("text"))
