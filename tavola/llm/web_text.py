"""The main text of web pages by composite text density.

Articles hold much text in few tags, menus little text in many, most of it links.  Each element of a
page gets a density: characters per tag, lowered by the share of links.  The element whose children's
densities add up to most is the core of the article.  The lowest density between it and the page's
body is the threshold that any other part must reach to belong to the article too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from tavola.llm.work import text_batches

#: A comment, a declaration or a tag with its attributes; quotes may hold angle brackets.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+[^>]*)>?""", re.S
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Tags around and before the page's content; their own text is not shown.
OUTER = frozenset("html head body base link meta".split())
#: Elements without content, without an end tag.
VOID = frozenset("area br col embed hr img input param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
#: Elements that never belong to an article.
APART = frozenset("nav footer aside noscript template button select svg dialog menu object".split()) | RAW
#: Elements that stand inside a line; all others begin and end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr main menu nav ol p pre section table ul".split()
)
#: Elements that end an open one of these kinds, and where to stop looking for it.
REPEATS = {
    name: (ends.split(), stops.split())
    for names, ends, stops in (
        ("li", "li", "ul ol menu"), ("dt dd", "dt dd", "dl"), ("tr", "tr", "table"), ("td th", "td th", "table tr"),
        ("thead tbody tfoot", "thead tbody tfoot", "table"), ("option", "option", "select"),
    )
    for name in names.split()
} | {name: (["p"], ENDS_PARAGRAPH - {"p"}) for name in ENDS_PARAGRAPH}
#: Words in class, id and role that mark menus, notices, adverts and comments.
HINTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.I,
)
#: The names of comment lists, which often hold more text than the article above them.
COMMENTS = re.compile(r"comments?(?:[_-](?:area|list|section|thread|wrapper|body|content))?|repl(?:y|ies)|disqus_thread", re.I)
#: Blocks of running text.  Inside an article no name speaks against them; elsewhere only the last part of a
#: name tells what they are, so a "share-price" is a price.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: Elements that name an article; no other hint counts for them.
NAMED = frozenset(("main", "article"))
#: What an element's tag and names say of it: it belongs, the page's text decides, readers' comments, never an article's.
BELONGS, DOUBTFUL, COMMENT, NEVER = range(4)
#: So many characters outside the comments make a text of their own.
OWN_TEXT = 100


class Element:
    """An element with its children (elements and texts) and the sums its density needs.

    ``apart`` tells whether it may be left out, ``names`` which of its names say so, and ``own_chars``
    how much unlinked text it has outside the parts that surely are.  ``within`` tells whether it is, or
    lies in, an element that names an article.
    """

    __slots__ = ("tag", "parent", "within", "apart", "names", "children", "own_chars", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Element | None, apart: int = BELONGS, names: frozenset[str] = frozenset()):
        self.tag, self.parent, self.apart, self.names, self.children = tag, parent, apart, names, []
        self.within = tag in NAMED or parent is not None and parent.within


def _judged(tag: str, attributes: str, inside: Element) -> tuple[int, frozenset[str]]:
    """What tag and attributes say of an element, and the names that make it doubtful, each up to its telling word."""
    if tag in APART or (tag == "header" and inside.tag != "section" and not inside.within):
        return NEVER, frozenset()
    # Names of elements inside a line tell how it looks, such as comments in code.
    if tag in NAMED or tag in INLINE or (tag in TEXT and inside.within):
        return BELONGS, frozenset()
    words = [word for value in ATTRIBUTE.findall(attributes) for word in unescape(value.strip("\"'")).lower().split()]
    names = frozenset(word[: hint.end()] for word in words for hint in HINTS.finditer(word)
                      if tag not in TEXT or hint.end() == len(word))
    if any(map(COMMENTS.fullmatch, words)):
        return COMMENT, names
    return DOUBTFUL if names or tag == "form" else BELONGS, names


def parse(html: str) -> Element:
    """The page's elements, each with what its tag and names say of it.  Missing end tags are implied."""
    root = here = Element("body", None)
    at = 0
    while at < len(html):
        tag = MARKUP.search(html, at)
        if text := html[at : tag.start() if tag else len(html)]:
            here.children.append(unescape(text))
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name or name in OUTER:
            continue
        if tag[1]:
            node = here
            while node is not root and node.tag != name:
                node = node.parent
            here = node.parent if node is not root else here
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in VOID or tag[3].endswith("/") and name not in ENDS_PARAGRAPH:
            here.children.append(" " if name == "br" else Element(name, here))
            continue
        if name in REPEATS:
            ends, stops = REPEATS[name]
            node = here
            while node is not root and node.tag not in ends and node.tag not in stops:
                node = node.parent
            here = node.parent if node.tag in ends and node is not root else here
        here.children.append(inner := Element(name, here, *_judged(name, tag[3], here)))
        here = inner
    return root


def _elements(root: Element, most: int = NEVER) -> list[Element]:
    """All elements outside those marked higher than ``most``, parents before their children."""
    found = [root]
    for element in found:
        found.extend(x for x in element.children if isinstance(x, Element) and x.apart <= most)
    return found


def _loose(x: Element) -> int:
    """Characters that stand directly in an element."""
    return sum(len(y.strip()) for y in x.children if isinstance(y, str))


def measure(root: Element) -> None:
    """Set the density of every element, left out or not."""
    found = _elements(root)
    for x in reversed(found):
        inner = [y for y in x.children if isinstance(y, Element)]
        loose = _loose(x)
        x.chars = sum(y.chars for y in inner) + loose
        x.tags = sum(y.tags + 1 for y in inner)
        x.link_chars = x.chars if x.tag == "a" else sum(y.link_chars for y in inner)
        x.link_tags = sum(y.link_tags + (y.tag == "a") for y in inner)
        x.own_chars = 0 if x.tag == "a" else sum(y.own_chars for y in inner if y.apart <= DOUBTFUL) + loose
    body_links = root.link_chars / max(1, root.chars)
    for x in found:
        chars, tags, link_chars, link_tags = (max(1, n) for n in (x.chars, x.tags, x.link_chars, x.link_tags))
        base = log(chars / max(1, x.chars - x.link_chars) * link_chars + body_links * chars + e)
        x.density = x.chars / tags * log(max(1.0, chars / link_chars * tags / link_tags) + 1e-9) / log(max(base, 1.0001)) if x.chars else 0.0


def path_to_core(root: Element) -> list[Element]:
    """The element whose children's densities add up to most, left-out ones aside, and all around it."""
    found = _elements(root, DOUBTFUL)
    for x in found:
        # Text that stands directly in an element counts like a child with one tag.
        x.total = sum(y.density for y in x.children if isinstance(y, Element) and y.apart <= DOUBTFUL) + _loose(x)
    path = [max(found, key=lambda x: x.total)]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def settle(root: Element) -> None:
    """Decide on the doubtful elements of a measured page.

    One that holds the core or most of the unlinked text is a wrapper and stays, and so do others
    whose doubtful names are all borne by wrappers.
    """
    if root.own_chars < OWN_TEXT:
        # Nothing else is there to read, so the comments are the page, or its wrapper is named so.
        for x in _elements(root):
            x.apart = DOUBTFUL if x.apart == COMMENT else x.apart
        measure(root)
    around = set(path_to_core(root))
    doubtful = [x for x in _elements(root, DOUBTFUL) if x.apart == DOUBTFUL]
    wrappers = [x for x in doubtful if x in around or 2 * x.own_chars > root.own_chars]
    names = frozenset().union(*(x.names for x in wrappers))
    for x in doubtful:
        x.apart = BELONGS if x.names and x.names <= names else NEVER
    for x in wrappers:
        x.apart = BELONGS


def article_parts(root: Element) -> list[Element]:
    """The elements that make up the article, in page order.

    Those are the core, everything that reaches the threshold, and every ``article`` or ``main`` that
    holds the core or is no list of links.  On pages without these, so are the page's title and text that
    stands beside the core, for headings and last words are too short for the threshold.
    """
    measure(root)
    settle(root)
    path = path_to_core(root)
    core, around = path[0], set(path)
    threshold = min(x.density for x in path)
    parts: list[Element] = []
    open_ = [root]
    while open_:
        x = open_.pop()
        named = x.tag in NAMED and (x in around or 2 * x.link_chars < x.chars)
        beside = x not in around and x.parent in around
        text = x.tag in TEXT and 2 * x.link_chars < x.chars and (beside or x.tag == "h1") and not core.within
        if x is core or named or text or (beside and x.density >= threshold):
            parts.append(x)
        else:
            open_.extend(y for y in reversed(x.children) if isinstance(y, Element) and y.apart == BELONGS)
    return parts


def blocks(part: Element) -> Iterator[str]:
    """The texts of a part's blocks, with white space turned into single blanks."""
    line: list[str] = []
    open_: list[Element | str | None] = [part]
    while open_:
        x = open_.pop()
        if isinstance(x, str):
            line.append(x)
            continue
        if x is None or x.tag not in INLINE:
            if text := " ".join("".join(line).split()):
                yield text
            line = []
        if x is not None:
            if x.tag not in INLINE:
                open_.append(None)  # the block ends after its children
            open_.extend(y for y in reversed(x.children) if isinstance(y, str) or y.apart == BELONGS)


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty for a page without text."""
    return "\n".join(text for part in article_parts(parse(html or "")) for text in blocks(part))


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) of every row of ``pages``.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  The whole page is read; a null or empty one, or
    one without an article, gives an empty text.
    """
    text_batches(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )
