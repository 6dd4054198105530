"""Main text of web pages by composite text density.

A page becomes a tree of elements. Menus, headers, footers and other elements that are
no content by their tag are left out. So are forms and elements whose labels speak of something beside the
article, unless they hold so much of the page's text that they must be around it. Each remaining element gets a density:
its characters per tag, lowered by the share of them that stand in links. The element whose
children have the largest sum of densities is the core of the text; an ``<article>`` or else a ``<main>`` around it
belongs to it whole. The lowest density on the core's path up to the body is the threshold: siblings
along that path that reach it belong to the text as well, such as a part in a box of its own, and
so do headings and further articles that are not mostly links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm.arrays import slices, texts_as_bytes

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(?=[!?])|<(/?)([A-Za-z][^\s/>]*)", re.S)
#: The rest of a tag, up to the first ``>`` outside quotes.
_REST = re.compile(r"""((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript template iframe svg math".split())
#: Elements that hold no part of an article.
NO_CONTENT = RAW | frozenset("head nav footer aside button select menu dialog object canvas audio video".split())
#: Words in a class, id or role that mark an element as something beside the article.
BESIDE = frozenset(
    "ad ads advert advertisement advertising adsense banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo promoted related replies "
    "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words beside these in such a label that leave no doubt about it. Others may turn its meaning, as in "social-impact".
LAYOUT = frozenset(
    "area aside bar block body bottom box btn button buttons center container content div entry fixed foot form global head hidden icon icons "
    "id inner item items label left link links list main mobile module outer page panel post posts right row section signup site slot small "
    "sticky text title top unit wrap wrapper".split())
#: What a character counts in a form or in an element with such a word, against one outside.
DOUBT = 0.1
#: Elements inside a line of text; all others start and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Open elements that a start tag closes, for the tags that often lack their end tag.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
#: Elements that keep an end tag or a start tag within them from closing what is outside.
SCOPES = frozenset("ul ol dl table article section main div body html".split())


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    content: bool
    beside: bool = False
    doubtful: bool = False
    children: list[Element | str] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0

    def elements(self) -> list[Element]:
        return [x for x in self.children if isinstance(x, Element)]


def _beside(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether a form or a label makes it likely that an element is beside the article, and whether that is in doubt."""
    if tag == "form":
        return True, False
    likely = False
    for found in _LABELS.findall(attributes) if "=" in attributes and tag not in ("html", "body", "article", "main") else ():
        for label in "".join(found).lower().split():
            words = {word for word in re.split(r"[^a-z]+", label) if word}
            if not BESIDE.isdisjoint(words):
                likely = True
                if words <= BESIDE | LAYOUT:
                    return True, False
    return likely, likely


def _within(element: Element | None, tag: str) -> Element | None:
    while element and element.tag != tag:
        element = element.parent
    return element


class OpenElements:
    """The innermost open element, with counts that tell at once whether a tag is open around it.

    ``inner`` counts the open tags since each open element in SCOPES, ``scopes`` those elements themselves.
    """

    def __init__(self, root: Element):
        self.at, self.inner, self.scopes = root, [Counter()], Counter()

    def enter(self, element: Element) -> None:
        self.at = element
        if element.tag in SCOPES:
            self.scopes[element.tag] += 1
            self.inner.append(Counter())
        else:
            self.inner[-1][element.tag] += 1

    def close(self, *tags: str) -> None:
        """Leave the innermost open element with one of the tags; without one in reach, stay."""
        if any(self.scopes[tag] if tag in SCOPES else self.inner[-1][tag] for tag in tags):
            while self._leave() not in tags:
                pass

    def _leave(self) -> str:
        tag, self.at = self.at.tag, self.at.parent
        if tag in SCOPES:
            self.scopes[tag] -= 1
            self.inner.pop()
        else:
            self.inner[-1][tag] -= 1
        return tag


def _rest_of_tag(html: str, start: int, last: int, quoted: bool) -> tuple[str, int, bool] | None:
    """What stands in a tag from ``start`` on, where it ends, and whether quotes still count.

    After a quote that never ends, tags end at the next ``>``, whatever is quoted.
    """
    if start > last:
        return None
    if quoted and (found := _REST.match(html, start)):
        return found[1], found.end(), True
    end = html.index(">", start)
    return html[start:end], end + 1, False


def parse(html: str) -> tuple[Element, list[Element]]:
    """The root and all elements in page order. Missing and stray end tags are put up with."""
    root = Element("", None, True)
    open_, position, order = OpenElements(root), 0, [root]
    text_from, last, quoted = 0, html.rfind(">"), True
    while found := _MARKUP.search(html, position):
        position = found.end()
        end, tag, attributes = found[1], (found[2] or "").lower(), ""
        if not found[0].startswith("<!--"):
            rest = _rest_of_tag(html, position, last, quoted and bool(tag))
            if rest is None:
                break
            attributes, position = rest[:2]
            quoted = rest[2] if tag else quoted
        if open_.at.content and found.start() > text_from:
            open_.at.children.append(html[text_from : found.start()])
        text_from = position
        if not tag:
            continue
        if end:
            open_.close(tag)
            continue
        if tag not in INLINE and tag not in VOID:
            open_.close("p")
        if tag in CLOSES:
            open_.close(*CLOSES[tag])
        no_content = tag in NO_CONTENT or tag == "header" and not open_.scopes["article"] and not open_.scopes["main"]
        element = Element(tag, open_.at, open_.at.content and not no_content)
        if element.content:
            element.beside, element.doubtful = _beside(tag, attributes)
            open_.at.children.append(element)
            order.append(element)
        if tag in RAW:
            stop = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, position)
            text_from = position = stop.end() if stop else len(html)
        elif tag not in VOID and not attributes.endswith("/"):
            open_.enter(element)
    if open_.at.content and text_from < len(html):
        open_.at.children.append(html[text_from:])
    return root, order


def _marked(element: Element) -> Iterator[Element]:
    """The outermost elements within one that are likely to be beside the article."""
    open_ = element.elements()
    while open_:
        x = open_.pop()
        if x.beside:
            yield x
        else:
            open_ += x.elements()


def without_beside(root: Element, order: list[Element]) -> list[Element]:
    """Take what is beside the article out of the tree; return the elements that stay.

    An element that outweighs all text outside such elements, even in doubt, is a wrapper of
    the article. It stays, and what is inside it is judged in the same way.
    """
    free, weight, links = {}, {}, {}
    for x in reversed(order):
        own = sum(len("".join(part.split())) for part in x.children if isinstance(part, str))
        links[id(x)] = sum(links[id(y)] for y in x.elements()) + (own if x.tag == "a" else 0)
        own = 0 if x.tag == "a" else own
        inner = x.elements() if x.tag != "a" else []
        if x.doubtful:
            # Such a part of an article holds plain text in paragraphs.
            plain = own + sum(free[id(y)] for y in inner if not y.beside)
            x.beside = plain < 4 * links[id(x)] or not any(y.tag == "p" for y in inner)
        free[id(x)] = own + sum(free[id(y)] for y in inner if not y.beside)
        weight[id(x)] = (own + sum(weight[id(y)] for y in inner)) * (DOUBT if x.beside else 1)
    outside, heap, at = free[id(root)], [], {id(x): k for k, x in enumerate(order)}
    judged = [root]
    while judged:
        for x in _marked(judged.pop()):
            heappush(heap, (-weight[id(x)], at[id(x)]))
        if heap and -heap[0][0] > outside:
            wrapper = order[heappop(heap)[1]]
            wrapper.beside = False
            outside += free[id(wrapper)]
            judged.append(wrapper)
    for x in order:
        x.content = not x.beside and (x.parent is None or x.parent.content)
        x.children = [y for y in x.children if isinstance(y, str) or not y.beside]
    return [x for x in order if x.content]


def weigh(root: Element, order: list[Element]) -> None:
    """Fill in characters, tags and the composite density of every element."""
    for element in reversed(order):
        own = sum(len("".join(x.split())) for x in element.children if isinstance(x, str))
        inner = element.elements()
        element.chars = own + sum(x.chars for x in inner)
        element.tags = sum(x.tags + 1 for x in inner)
        link = element.tag == "a"
        element.link_chars = element.chars if link else sum(x.link_chars for x in inner)
        element.link_tags = link + sum(x.link_tags for x in inner)
    in_links = root.link_chars / max(1, root.chars)
    for x in order:
        if x.chars:
            tags, plain = max(1, x.tags), max(1, x.chars - x.link_chars)
            base = log(log(x.chars / plain * x.link_chars + in_links * x.chars + e) + 1)
            x.density = x.chars / tags * log(1 + x.chars / max(1, x.link_chars) * tags / max(1, x.link_tags)) / base


def core(root: Element, order: list[Element]) -> list[Element]:
    """The elements that hold the text, in page order."""
    best = max(order, key=lambda x: sum(child.density for child in x.elements()) or x.density / 2)
    best = _within(best, "article") or _within(best, "main") or best
    while article := _within(best.parent, "article"):
        best = article
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold, chosen = min(x.density for x in path), {id(best)}
    for below, above in zip(path, path[1:], strict=False):
        beside = above.elements()
        for x, after in zip(beside, [*beside[1:], None], strict=True):
            if x is not below and (x.density >= threshold and x.tag not in HEADINGS or _part(x, after)):
                chosen.add(id(x))
    return [x for x in order if id(x) in chosen]


def _part(element: Element, after: Element | None) -> bool:
    """Whether an element next to the core belongs to the text however short it is."""
    if element.tag in HEADINGS:
        # A heading goes with what it introduces.
        return after is None or not after.chars or 2 * after.link_chars < after.chars
    plain = 2 * element.link_chars < element.chars
    return plain and (element.tag in ("article", "header", "hgroup") or any(x.tag == "p" for x in element.elements()))


def _blocks(element: Element) -> Iterator[str]:
    """Texts of an element, with a line feed of its own wherever a block starts or ends."""
    stack: list[Element | str] = [element]
    while stack:
        x = stack.pop()
        if isinstance(x, str):
            yield x
        elif x.tag == "br":
            yield " "
        elif x.tag in INLINE:
            stack.extend(reversed(x.children))
        else:
            yield "\0"
            stack.append("\0")
            stack.extend(reversed(x.children))


def main_text(html: str) -> str:
    """The blocks of the page's main text, one per line."""
    root, order = parse(html.replace("\0", " "))
    order = without_beside(root, order)
    weigh(root, order)
    if not root.chars:
        return ""
    text = "".join(part for element in core(root, order) for part in _blocks(element))
    return "\n".join(block for part in text.split("\0") if (block := " ".join(unescape(part).split())))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page, from its whole ``html``.

    ``pages`` needs ``page_id, url`` and ``html``; other columns are left out. Returns
    ``page_id, url, text`` for every row. Text without any markup is one block. A page that is null,
    empty or has no text beside menus and the like has an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [main_text(html.decode("utf-8", "replace")) if html else "" for html in texts_as_bytes(batch, "html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(extract, "page_id long, url string, text string")


def extract_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the folder, with its length."""
    texts = extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
