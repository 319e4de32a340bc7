"""Main text of web pages by tree scoring.

A page is read into a tree of elements.  Menus, scripts and the like
are left out by element.  The words of an element's class, id and role are only a
hint, as layout names such as "sidebar-left" stand on whole pages too: adverts,
comments and also forms are left out unless they hold an article or most of the
page's prose.  Every paragraph then passes points to the elements around it, for its length
and its commas: all to its parent, half to its grandparent, and so on.  An
element's points are discounted by its link density, the share of its text that
is in links.  The element with the best score is the article's container.  If it
lies in an article or main element, all of that is the text, with the prose beside
it.  Otherwise everything beside the container joins it, however short, unless it
is mostly links.

Pages are parsed one at a time in plain Python inside the scan's own tasks: no
shuffle, and a lost executor costs only its pages.

Defined results: NULL or empty html gives an empty text; text outside any tag
is a paragraph; unclosed and crossed tags are closed where browsers would.
"""

import html
import re
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMENT, OTHER = r"<!--.*?(?:-->|\Z)", r"<!\[CDATA\[.*?\]\]>|<[!?][^>]*>"
#: A quote opens a value only right after '='; elsewhere it is part of a name or of a plain value.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
TOKEN = re.compile(rf"{COMMENT}|{OTHER}|<(/?)([a-zA-Z][^\s/>]*+)(?:({ATTRIBUTES})>|([^>]*+)>)", re.S)
#: The same for the rest of a page in which quotes stay open: each tag ends at its first '>'.
PLAIN_TOKEN = re.compile(rf"{COMMENT}|{OTHER}|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(>)", re.S)
NAMED = re.compile(r"""(?:^|\s)(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)

#: Their content is not markup.
RAW = {"script", "style", "noscript", "textarea", "template", "title", "iframe", "xmp", "noembed", "noframes"}
#: Never part of an article.
DROPPED = RAW | {
    "nav", "footer", "aside", "button", "select", "input", "option", "label", "fieldset", "menu", "dialog",
    "svg", "canvas", "object", "embed", "applet", "map", "audio", "video", "head",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: A block of text ends where one of these begins or ends.
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "figcaption",
    "figure", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main", "ol", "p", "pre",
    "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
} | DROPPED
#: Elements that close an open one of the same kind when they begin.
SIBLINGS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
SCOPES = {"ul", "ol", "dl", "table", "html", "body", "article", "section", "main", "div"}
#: Words in a class, id or role that hint at parts around an article.
AROUND = re.compile(
    r"(?:^|[\s_-])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|sidebar\w*|side|aside"
    r"|footer|foot|masthead|site-?header|page-?header|top-?bar|toolbar|cookies?\w*|consent|gdpr|notice|popup|modal|overlay"
    r"|newsletter\w*|subscri\w*|signup|login|comments?|commentlist|disqus\w*|respond|replies|related|recommend\w*"
    r"|share|sharing|social|widgets?|search\w*|pagination|pager|copyright|legal|disclaimer|navigation|complementary"
    r"|contentinfo)(?=$|[\s_-])",
    re.I,
)
#: Elements that earn points, and siblings of the container that belong to it unless they are mostly links.
PARAGRAPHS = {"p", "pre", "blockquote", "td", "li", "h1", "h2", "h3"}
PROSE = {"p", "h1", "h2", "h3", "h4", "blockquote", "pre", "ul", "ol", "table", "figure"}
#: Elements that hold an article whatever their other names say.
MAIN = {"article", "main", "body", "html"}
#: Only the id and label of these tell their purpose; on sections, headings and text they repeat a title.
LAYOUT = {"div", "ul", "ol", "table", "td", "center", "header"}
SECTION = re.compile(r"(?:^|\s)(?:sections?|sect\d|chapter)(?=$|\s)", re.I)


class Element:
    __slots__ = ("tag", "parent", "children", "hinted", "article", "points", "prose", "text", "linked", "commas")

    def __init__(self, tag, parent, hinted=False):
        self.tag, self.parent, self.children = tag, parent, []
        self.hinted, self.article = hinted, 0.0
        self.clear()

    def clear(self):
        self.points, self.prose, self.text, self.linked, self.commas = 0.0, 0.0, 0, 0, 0


def is_around(tag: str, attributes: str, within_article: bool) -> bool:
    """Whether an element is surely a part around the article: a menu, a button, something hidden."""
    if tag in DROPPED or (tag == "header" and not within_article):
        return True
    return bool(attributes) and tag not in MAIN and bool(HIDDEN.search(attributes))


def is_hinted(tag: str, attributes: str) -> bool:
    """Whether an element seems to be a part around the article: a form, or named as an advert, a notice, comments."""
    if tag == "form":  # some sites put the whole page into one
        return True
    if not attributes or tag in MAIN:
        return False
    names = [(kind.lower(), a or b or c) for kind, a, b, c in NAMED.findall(attributes)]
    titled = tag not in LAYOUT or any(kind == "class" and SECTION.search(name) for kind, name in names)
    return any(AROUND.search(name) for kind, name in names if not titled or kind in ("class", "role"))


def parse(page: str) -> Element:
    """The tree of the page's elements without those surely around the article; leaves are strings."""
    root = node = Element("html", None)
    at, skipped, depth, articles = 0, "", 0, 0

    def close(to):
        nonlocal articles
        at_node = node
        while at_node is not to:
            articles -= at_node.tag in ("article", "main")
            at_node = at_node.parent
        return to

    lowered, token, last = None, TOKEN, page.rfind(">") + 1
    while True:
        m = token.search(page, at, last)  # no tag begins after the last '>'
        comment = -1 if m else page.find("<!--", at)
        text = page[at : m.start() if m else comment if comment >= 0 else len(page)]
        if text and not skipped:
            node.children.append(text)
        if not m or m.end() == last and m[0].startswith("<!--") and not m[0].endswith("-->"):
            return root
        at = m.end()
        if not m[2]:
            continue
        if m[3] is None:
            token = PLAIN_TOKEN
        tag, ending, attributes = m[2].lower(), bool(m[1]), m[4] if m[3] is None else m[3]
        if skipped:  # until the element that is left out ends
            if tag == skipped and tag not in VOID:
                depth += -1 if ending else not attributes.endswith("/")
                skipped = skipped if depth else ""
            elif ending and tag in ("body", "html", "article", "main") and skipped != tag:
                skipped = ""
            if skipped or tag in DROPPED or ending and tag not in MAIN:
                continue
        if ending:
            up = node
            while up.parent and up.tag != tag:
                up = up.parent
            if up.parent:
                node = close(up.parent)
            continue
        if tag in BLOCKS:  # a block ends an open paragraph
            up = node
            while up.parent and up.tag != "p" and up.tag not in SCOPES:
                up = up.parent
            if up.tag == "p":
                node = close(up.parent)
        if tag in SIBLINGS:
            up = node
            while up.parent and up.tag not in SIBLINGS[tag] and up.tag not in SCOPES:
                up = up.parent
            if up.tag in SIBLINGS[tag]:
                node = close(up.parent)
        if tag in RAW:
            lowered = lowered or page.lower()
            end = lowered.find(f"</{tag}", at) if len(lowered) == len(page) else -1
            if end < 0:
                found = re.compile(f"</{tag}", re.I).search(page, at)
                end = found.start() if found else len(page)
            at = page.find(">", end) + 1 or len(page)
            node.children.append(Element("cut", node))
        elif is_around(tag, attributes, articles > 0):
            node.children.append(Element("cut", node))
            if tag not in VOID and not attributes.endswith("/"):
                skipped, depth = tag, 1
        elif tag in VOID:
            node.children.append(Element(tag, node))
        else:
            node.children.append(child := Element(tag, node, is_hinted(tag, attributes)))
            node = child
            articles += tag in ("article", "main")


def blocks_of(element: Element) -> list:
    """The element's text blocks in page order: references decoded, white space as one space."""
    blocks, pieces = [], []

    def flush():
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(text)
        pieces.clear()

    stack = [element]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            pieces.append(item)
        elif item is None:
            flush()
        elif item.tag == "br":
            pieces.append(" ")
        elif item.tag in BLOCKS or item.tag == "cut":
            flush()
            stack.append(None)
            stack.extend(reversed(item.children))
        else:
            stack.extend(reversed(item.children))
    flush()
    return blocks


def score(root: Element) -> list:
    """Gives every element its text measures and points; returns the elements in page order."""
    order, stack = [], [root]
    while stack:
        element = stack.pop()
        order.append(element)
        stack.extend(c for c in reversed(element.children) if not isinstance(c, str))
        element.clear()
    for element in reversed(order):
        own = [c for c in element.children if isinstance(c, str)]
        element.text += sum(len(t.strip()) for t in own)
        element.commas += sum(t.count(",") + t.count("，") + t.count("、") for t in own)
        if element.tag == "a":
            element.linked = element.text
        if element.parent:
            element.parent.text += element.text
            element.parent.linked += element.linked
            element.parent.commas += element.commas
        if element.text and (element.tag in PARAGRAPHS or element.tag in BLOCKS and any(t.strip() for t in own)):
            points = (1 + element.commas + min(element.text / 100, 3)) * (1 - density(element))
            element.prose += points
            up, share = element.parent or element, 1.0
            while up and share >= 0.125:
                up.points += points * share
                up, share = up.parent, share / 2
        if element.parent:
            element.parent.prose += element.prose
    return order


def leave_out_hinted(order: list) -> bool:
    """Empties the hinted elements that are not the article's own surroundings; tells if there were any.

    Those stay that hold most of the page's prose, a main element, or an article, unless a
    longer article stands clear of all hints: then theirs are comments or other stories.
    """
    if not any(e.hinted for e in order):
        return False
    clear = 0.0
    for element in order:
        if element.tag in ("article", "main"):
            size = element.prose + 1 if element.tag == "article" else float("inf")
            hinted = hints_over(element)
            for up in hinted:
                up.article = max(up.article, size)
            if not hinted and element.tag == "article":
                clear = max(clear, size)
    most = order[0].prose / 2
    out = [e for e in order if e.hinted and e.article <= clear and e.prose <= most]
    for element in out:
        element.tag, element.children = "cut", []
    return bool(out)


def hints_over(element: Element) -> list:
    """The hinted elements that the element is or lies in."""
    out = []
    while element:
        if element.hinted:
            out.append(element)
        element = element.parent
    return out


def clear_of_hints(order: list) -> list:
    """The elements outside the hinted ones if an article is among them, or else all."""
    hinted, clear = set(), []
    for element in order:
        if element.hinted or element.parent in hinted:
            hinted.add(element)
        else:
            clear.append(element)
    return clear if any(e.tag == "article" and e.text for e in clear) else order


def density(element: Element) -> float:
    """Share of the element's text that is in links."""
    return element.linked / element.text if element.text else 0.0


def main_text(page: str) -> str:
    """The text of the page's article, its blocks joined by line ends."""
    root = parse(page)
    order = score(root)
    if leave_out_hinted(order):
        order = score(root)
    best = max(clear_of_hints(order), key=lambda e: e.points * (1 - density(e)))
    whole, up = None, best
    while up:  # the outermost article, or else the outermost main element
        if up.tag == "article" or up.tag == "main" and (not whole or whole.tag == "main"):
            whole = up
        up = up.parent
    return "\n".join(blocks_of(with_siblings(whole or best, best.points * 0.2, bool(whole))))


def with_siblings(container: Element, enough: float, complete: bool) -> Element:
    """The container and what belongs to it of its siblings; a ``complete`` one needs only prose and large parts."""
    if not container.parent:
        return container
    out = Element("div", None)
    is_loose = lambda c: isinstance(c, str) or c is not container and c.tag not in BLOCKS and c.tag != "cut"
    for loose, group in groupby(container.parent.children, is_loose):
        group = list(group)
        if loose:  # text and the inline elements in it are one passage
            text = sum(len(c.strip()) if isinstance(c, str) else c.text for c in group)
            linked = sum(c.linked for c in group if not isinstance(c, str))
            out.children += group if linked <= text / 2 else [Element("cut", out)]
            continue
        for sibling in group:
            links = density(sibling)
            if complete:
                joins = sibling.tag in PROSE and links < 0.25
            else:
                joins = links <= 0.5
            joins = joins or sibling.points * (1 - links) >= max(10.0, enough)
            out.children.append(sibling if sibling is container or joins else Element("cut", out))
    return out


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text, n_chars."""

    def run(batches):
        for batch in batches:
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.record_batch(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    texts = pages.mapInArrow(run, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
