"""The main text of web pages, found by scoring the page's tree.

Every paragraph gives points for its length and commas to the elements around it, fewer to those
further out, and less for text inside links. The element with the most points holds the article; all
its neighbours belong to it, unless they are mostly links. Menus, forms, adverts and comments never count.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricebars.sources.tables import read_table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role|style|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no markup, or no text of the page.
RAW = set("script style noscript template iframe svg math textarea title object canvas audio video select button xmp".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never belong to an article.
OUTSIDE = set("nav footer aside menu dialog head".split())
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
#: Words that say the same in class, id or role: as a whole name, or as its first or last part ('cookie-notice').
_COMMENTS = r"comments?|disqus|discussion|replies|respond"
_ASIDE = (
    r"ads?|advert\w*|banner|breadcrumbs?|complementary|contentinfo|consent|cookies?|footer|gdpr|menu|modal|nav|navbar|navigation|newsletter|"
    r"notices?|notification|alert|popup|promo\w*|related|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar"
)
OUTSIDE_NAMES, COMMENT_NAMES = (re.compile(rf"(?:{words})(?:[^a-z].*)?|.*[^a-z](?:{words})[^a-z]*{more}") for words, more in ((_ASIDE, "|widget"), (_COMMENTS, "")))
#: Names that tell what a page has, not what an element is: 'has-sidebar', 'no-comments', 'comments-open'.
STATES = re.compile(r"(?:has|no|with|without|hide|show)[-_].*|.*[-_](?:open|closed|enabled|disabled)")
#: Of these, the words that also begin headings of articles, such as 'share-price' or 'related-work'. An element
#: with such a name counts as side matter only if it looks like it: mostly links, or with a form, comments or several articles in it.
UNSURE_NAMES = re.compile(r"(?:discussion|replies|respond|related|search|share|sharing|social|notices?|alert|notification|menu|complementary)(?:[^a-z].*)?")
ARTICLE = {"article", "main"}
#: A start tag of the first kind ends open elements of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Node:
    """An element: where it stands, what it is, and the points that its paragraphs gave it.

    ``named`` is the nearest element, itself included, whose name says that it is no part of an article;
    ``article`` is the outermost article around it.
    """

    __slots__ = ("article", "articles", "comments", "linked", "named", "outside", "points", "side", "size", "tag", "unsure", "up", "weight")

    def __init__(self, tag: str, up: Node | None, attributes: str = ""):
        self.tag, self.up = tag, up
        self.article = (up and up.article) or (self if tag in ARTICLE else None)
        self.outside = up is not None and (up.outside or tag in OUTSIDE or (tag == "header" and not up.article))
        named, self.comments, self.unsure, self.side, self.articles = tag == "form", False, tag != "form", False, 0
        if attributes and tag not in ("html", "body", *ARTICLE):
            for match in _NAMES.finditer(attributes):
                name, value = match[0][:6].lower(), (match[1] or "").strip("\"'").lower()
                if name.startswith("hidden") or (name == "aria-h" and value == "true") or (name.startswith("style") and HIDDEN.search(value)):
                    self.outside = True
                elif name.startswith(("class", "id", "role")):
                    words = [word for word in value.split() if not STATES.fullmatch(word)]
                    self.comments = self.comments or any(map(COMMENT_NAMES.fullmatch, words))
                    side = [word for word in words if COMMENT_NAMES.fullmatch(word) or OUTSIDE_NAMES.fullmatch(word)]
                    named = named or bool(side)
                    self.unsure = self.unsure and all(map(UNSURE_NAMES.fullmatch, side))
        around = up and up.named
        if around and around.unsure:
            around.articles += tag in ("article", "li")
            around.side = around.side or tag == "form" or (named and not self.unsure) or (around.articles > 1 and around.comments)
        self.named = self if named else around
        self.points, self.weight, self.size, self.linked = 0.0, 0.0, 0, 0


def _points(text: str, linked: int) -> float:
    return (1 + text.count(",") + min(len(text) / 100, 10)) * (1 - linked / len(text))


def _without_named(blocks: list[tuple[str, int, Node]]) -> list[tuple[str, int, Node]]:
    """Drop the blocks in elements that are no part of an article by their names.

    An element that holds the page's main article, or most of its points, is a wrapper and stays, whatever
    its name. Comments can outweigh an article and be articles themselves; only <main> makes them a wrapper.
    """
    if not any(owner.named for _, _, owner in blocks):
        return blocks
    total, articles = 0.0, {}
    for text, linked, owner in blocks:
        points = _points(text, linked)
        total += points
        if owner.article:
            articles[id(owner.article)] = owner.article
            owner.article.weight += points
        around = owner.named
        while around:
            around.points += points
            around.size += len(text)
            around.linked += linked
            around = around.up and around.up.named
    wrappers = set()
    heart = max(articles.values(), key=lambda node: (node.tag == "main", node.weight), default=None)
    around = heart and heart.named
    while around:
        if heart.tag == "main" or not around.comments:
            wrappers.add(id(around))
        around = around.up and around.up.named

    def stays(owner: Node) -> bool:
        around = owner.named
        while around:
            heading = around.unsure and not around.side and around.linked < 0.5 * around.size
            if not heading and id(around) not in wrappers and (around.comments or around.points <= total / 2):
                return False
            around = around.up and around.up.named
        return True

    kept = [block for block in blocks if stays(block[2])]
    for _, _, owner in blocks:
        around = owner.named
        while around:
            around.points, around.size, around.linked = 0.0, 0, 0
            around = around.up and around.up.named
    return kept


def page_blocks(page: str) -> list[tuple[str, int, Node]]:
    """The text blocks of a page in order: text with single spaces, how much of it is in links, and its element."""
    root = node = Node("html", None)
    blocks: list[tuple[str, int, Node]] = []
    text: list[str] = []
    at = links = linked = 0

    def close_block() -> None:
        nonlocal linked
        joined = " ".join("".join(text).split())
        if joined:
            owner = node
            while owner.tag in INLINE and owner.up:
                owner = owner.up
            blocks.append((joined, min(linked, len(joined)), owner))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece and not node.outside:
            piece = html.unescape(piece)
            text.append(piece)
            linked += len(piece) if links else 0

    while match := _TOKEN.search(page, at):
        add(page[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if tag not in INLINE:
            close_block()
        if match[1]:
            opened = node
            while opened and opened.tag != tag:
                opened = opened.up
            if opened and opened.up:
                node = opened.up
                links = 0 if tag == "a" or tag not in INLINE else links
        elif tag in RAW and not (tag in ("svg", "math") and match[3].endswith("/")):
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else (len(page) if tag in ("script", "style") else at)
        elif tag not in VOID:
            if tag not in INLINE:
                ended = CLOSES.get(tag, set()) | {"p"}
                above = node
                while above.up and (above.tag in INLINE or above.tag in ended):
                    node = above.up if above.tag in ended else node
                    above = above.up
            links = 1 if tag == "a" else links
            if not match[3].endswith("/"):
                node = Node(tag, node, match[3])
    add(page[at:])
    close_block()
    return _without_named([block for block in blocks if not block[2].outside]) if root else []


def main_text(page: str | None) -> str:
    """The article of an HTML page as text, its blocks joined by single spaces; '' without one.

    Character references are decoded, white space is collapsed. Broken markup is read as browsers do: an
    unclosed paragraph ends where the next block begins, an unclosed comment at the end of the page.
    """
    blocks = page_blocks(page or "")
    if not blocks:
        return ""
    nodes: dict[int, Node] = {}
    for text, linked, owner in blocks:
        points = _points(text, linked)
        holder = owner.up if owner.tag in ("p", "pre", "blockquote", "li", "h1", "h2", "h3", "h4", "h5", "h6") and owner.up else owner
        share, around = 1.0, holder
        while around:
            nodes[id(around)] = around
            around.points += points * share
            around.size += len(text)
            around.linked += linked
            share, around = share * 0.6, around.up
    best = max(nodes.values(), key=lambda node: node.points * (1 - node.linked / node.size))
    whole, around = best, best
    while around:
        whole = around if around.tag in ARTICLE else whole
        around = around.up
    parent = whole if whole.tag in ARTICLE or not whole.up else whole.up
    parts: list[Node | None] = []
    sizes: dict[int, list[int]] = {}
    for text, linked, owner in blocks:
        part, around = owner, owner
        while around and around is not parent:
            part, around = around, around.up
        parts.append(part if around else None)
        size = sizes.setdefault(id(part), [0, 0])
        size[0] += len(text)
        size[1] += linked

    def belongs(part: Node | None) -> bool:
        if part is None:
            return False
        size, linked = sizes[id(part)]
        return parent is whole or part is whole or part.tag == "h1" or linked < 0.5 * size

    return " ".join(text for (text, _, _), part in zip(blocks, parts, strict=True) if belongs(part))


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html; more columns are ignored).

    Null and empty pages have an empty text. n_chars counts code points.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column(2).to_pylist()]
            sizes = pa.array([len(text) for text in texts], pa.int64())
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extracted(read_table(spark, data_dir, "pages"))
