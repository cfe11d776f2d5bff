"""Main text of web pages by composite text density.

Every element's density is its number of characters per tag, lowered where
links hold much of the text.  The body's density is a threshold: on the path
from the body to the element with the largest sum of child densities, the
smallest density is what a content element must reach.  An article or main
element on that path is the article.  Without one, it is the smallest element
that holds the densest subtree and all other running text, less its menus.

Elements that never hold article text (menus, headers of the page, scripts and so
on) are left out before densities are computed.  Reader comments and forms go
whole, unless they are only a wrapper around the article.  Names such as "sidebar"
or "related" merely make an element suspect: it is left out if its text is also
thin, and stays if it holds the article or one of its headings.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<data>.*?)(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)",
    re.DOTALL,
)
# One attribute after the other, so that words within a value are no names.
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S+)))?""")

# Elements whose content is text up to their own end tag.
RAW_TEXT = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "annotation", "annotation-xml"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that never hold article text: blocks, and those that stand within a line.
LEFT_OUT_BLOCKS = {"aside", "dialog", "footer", "head", "menu", "nav"}
NOT_CONTENT = LEFT_OUT_BLOCKS | {"audio", "canvas", "datalist", "object", "select", "video"}
FORMS = {"form", "fieldset"}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li",
    "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that hold running text.
RUNNING_TEXT = HEADINGS | {"blockquote", "p", "pre"}
# Words in class, id or role that hint at boilerplate.
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|consent|cookies?|disqus|"
    r"footer|login|masthead|menu|modal|nav\w*|newsletter|notice|pagination|popup|promo\w*|related|replies|"
    r"reviews?|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
# A class or id of reader comments.
COMMENTS = re.compile(
    r"(?:^|\s)(?:(?:reader|user|post|article|blog)?[-_]?comments?(?:[-_]?(?:area|body|box|container|content|form|item|"
    r"list|section|thread|wrap|wrapper))?|disqus(?:[-_]thread)?|respond|replies)(?:$|\s)",
    re.I,
)
# An open element of the first kind ends where one of the second begins.
ENDED_BY = {
    "p": BLOCKS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "option": {"option", "optgroup"},
}


@dataclass(slots=True)
class Node:
    tag: str
    skipped: bool = False
    in_article: bool = False
    suspect: bool = False
    comments: bool = False
    children: list[Node | str] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def _signs(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool, bool]:
    """Whether an element never holds article text, whether its names hint at
    boilerplate, and whether they say that it holds reader comments."""
    if tag in NOT_CONTENT or tag == "header" and not in_article:
        return True, False, False
    if "=" not in attributes and "hidden" not in attributes.lower():
        return False, tag in FORMS, False
    suspect, comments = tag in FORMS, False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return True, False, False
        if name in ("class", "id") and COMMENTS.search(value):
            comments = True
        if name in ("class", "id", "role") and BOILERPLATE.search(value):
            suspect = True
    if tag in HEADINGS or tag in ("html", "body", "main"):
        return False, False, False
    return False, suspect and tag != "article", comments


def parse(page: str) -> tuple[Node, list[Node]]:
    """The tree of a page, and its elements in page order."""
    root = Node("html")
    nodes, path, at = [root], [root], 0
    opened: Counter[str] = Counter()

    def close(depth: int) -> None:
        opened.subtract(node.tag for node in path[depth:])
        del path[depth:]

    def add_text(text: str) -> None:
        if text and not path[-1].skipped:
            path[-1].children.append(html.unescape(text))

    while at < len(page):
        found = _MARKUP.search(page, at)
        if not found:
            break
        add_text(page[at : found.start()])
        at = found.end()
        if found["data"]:
            add_text(found["data"])
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if found["close"]:
            block = tag in BLOCKS or tag in LEFT_OUT_BLOCKS
            for i in range(len(path) - 1, 0, -1) if opened[tag] else ():
                if path[i].tag == tag:
                    close(i)
                    break
                if not block and path[i].tag in BLOCKS:
                    # An inline end tag does not close the blocks around it.
                    break
            continue
        if tag in RAW_TEXT:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in ("html", "body"):
            continue
        if tag in BLOCKS or tag in ENDED_BY or tag in LEFT_OUT_BLOCKS:
            for i in range(len(path) - 1, 0, -1):
                if tag in ENDED_BY.get(path[i].tag, ()) or path[i].tag == "p" and tag in LEFT_OUT_BLOCKS:
                    close(i)
                    break
                if path[i].tag in BLOCKS:
                    break
        parent = path[-1]
        node = Node(tag, parent.skipped, parent.in_article or tag in ("article", "main"))
        if not node.skipped:
            node.skipped, node.suspect, node.comments = _signs(tag, found["attributes"], parent.in_article)
            # A button is text only where a sentence names it.
            node.skipped |= tag == "button" and not any(opened[t] for t in RUNNING_TEXT)
        if not node.skipped:
            parent.children.append(node)
            nodes.append(node)
        if tag not in VOID and not found["attributes"].endswith("/"):
            path.append(node)
            opened[tag] += 1
    else:
        return root, nodes
    add_text(page[at:])
    return root, nodes


def measure(nodes: list[Node]) -> None:
    """Composite text density of every element, and the sum over its children.

    With c characters, t tags, lc of the characters in links and lt link tags,
    the density is c/t * log(c/lc * t/lt) to the base
    ln(c/(c - lc) * lc + lc_body/c_body * c + e).
    """
    for node in reversed(nodes):
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        node.density = 0.0
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child) - child.count("\n")
            else:
                node.chars += child.chars
                node.tags += child.tags + 1
                node.link_chars += child.link_chars
                node.link_tags += child.link_tags + (child.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    body = nodes[0]
    linked = body.link_chars / max(body.chars, 1)
    for node in reversed(nodes):
        if node.chars:
            c, t, lc, lt = node.chars, max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
            base = math.log(c / max(c - node.link_chars, 1) * node.link_chars + linked * c + math.e)
            node.density = max(c / t * math.log(max(c / lc * t / lt, 1.0)) / math.log(max(base, 1.0) + math.e - 1), 0.0)
        node.density_sum = sum(child.density for child in node.children if isinstance(child, Node))


def without_boilerplate(nodes: list[Node]) -> list[Node]:
    """The measured ``nodes`` less comments, forms and suspect elements of thin
    text, measured anew."""
    if not any(n.suspect or n.comments for n in nodes):
        return nodes
    body = nodes[0]
    # Comments may be articles of their own, but never the page's.
    commented: set[int] = set()
    for n in nodes:
        if n.comments or id(n) in commented:
            commented.update(id(c) for c in n.children)
            if n.tag == "article":
                commented.add(id(n))
    longest = max((n.chars for n in nodes if n.tag in ("article", "main") and id(n) not in commented), default=0)
    # Elements that hold the article or the title, and those that hold a heading.
    articles: set[int] = set()
    headed: set[int] = set()
    for n in reversed(nodes):
        below = [id(c) for c in n.children if isinstance(c, Node)]
        article = n.tag in ("article", "main") and id(n) not in commented and 2 * n.chars > longest
        if n.tag == "h1" or article or not articles.isdisjoint(below):
            articles.add(id(n))
        if n.tag in HEADINGS or not headed.isdisjoint(below):
            headed.add(id(n))

    paragraphs: set[int] = set()
    for n in reversed(nodes):
        if n.tag == "p" or any(id(c) in paragraphs for c in n.children):
            paragraphs.add(id(n))

    def stays(n: Node) -> bool:
        if not (n.suspect or n.comments) or id(n) in articles:
            return True
        if n.comments:
            return False
        if n.tag in FORMS:
            return not longest and id(n) in paragraphs and 2 * n.chars > body.chars
        # Characters per tag against those of the page.
        share = n.chars / (n.tags + 1) * max(body.tags, 1) / max(body.chars, 1)
        if n.in_article:
            return id(n) in headed or share >= 1
        # Beside an article, comments can be as dense as the article.
        return not longest and (n.density >= body.density or id(n) in headed and share >= 0.5)

    kept, dropped = [], set()
    for n in nodes:
        if id(n) in dropped or not stays(n):
            dropped.update(id(c) for c in (n, *n.children))
        else:
            kept.append(n)
    for n in kept:
        elements = [c for c in n.children if isinstance(c, Node)]
        for heading, after in zip(elements, elements[1:]):
            # The heading of comments that stand beside it.
            if heading.tag in HEADINGS and heading.tag != "h1" and after.comments and id(after) in dropped:
                dropped.add(id(heading))
        n.children = [c for c in n.children if isinstance(c, str) or id(c) not in dropped]
    kept = [n for n in kept if id(n) not in dropped]
    if dropped:
        measure(kept)
    return kept


def content_root(root: Node, nodes: list[Node]) -> Node:
    """The subtree that holds the article."""
    holders = [n for n in nodes if any(isinstance(c, Node) and c.tag in BLOCKS for c in n.children)]
    if not holders:
        return root
    best = max(holders, key=lambda n: n.density_sum)
    parent = {id(child): n for n in nodes for child in n.children if isinstance(child, Node)}
    threshold, node = best.density, best
    while node is not root:
        if node.tag in ("article", "main"):
            return node
        node = parent[id(node)]
        threshold = min(threshold, node.density)
    # Elements with running text of their own or below, and those dense enough.
    texts: set[int] = set()
    for n in reversed(nodes):
        plain = n.chars > 2 * n.link_chars
        if plain and (n.tag in RUNNING_TEXT or n.density >= threshold) or any(id(c) in texts for c in n.children):
            texts.add(id(n))
    # Go outwards to the last element that adds such text.
    path, whole = [best], 0
    while path[-1] is not root:
        above = parent[id(path[-1])]
        if any(id(c) in texts and c is not path[-1] for c in above.children):
            whole = len(path)
        path.append(above)
    texts.update(id(n) for n in path[:whole])
    for node in path if best is root else path[1 : whole + 1]:
        node.children = _without_menus(node.children, texts)
    return path[whole]


def _without_menus(children: list[Node | str], texts: set[int]) -> list[Node | str]:
    """``children`` less those of mostly links, unless a heading or a paragraph
    leads up to them."""
    kept: list[Node | str] = []
    before = ""
    for child in children:
        if isinstance(child, Node):
            menu = child.link_tags > 1 and child.chars <= 2 * child.link_chars
            if menu and id(child) not in texts and before not in RUNNING_TEXT:
                continue
            if not menu:
                before = child.tag
        kept.append(child)
    return kept


def blocks(node: Node) -> list[str]:
    """Texts of the blocks of a subtree in page order, white space collapsed."""
    out: list[str] = []
    parts: list[str] = []

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            out.append(text)

    pending: list[Node | str | None] = [node]
    while pending:
        item = pending.pop()
        if item is None:
            end_block()
        elif isinstance(item, str):
            parts.append(item)
        elif item.tag == "br":
            parts.append(" ")
        else:
            if item.tag in BLOCKS:
                end_block()
                pending.append(None)
            pending.extend(reversed(item.children))
    end_block()
    return out


def main_text(page: str | None) -> str:
    """Article text of a page: blocks joined by an empty line; '' if none."""
    if not page:
        return ""
    root, nodes = parse(page)
    measure(nodes)
    nodes = without_boilerplate(nodes)
    return "\n\n".join(blocks(content_root(root, nodes)))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    A NULL or empty page, and one without article text, has an empty text.
    Repeated rows stay; other columns are ignored.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(page.as_py()) for page in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        texts, f"page_id {id_type}, url string, text string, n_chars long"
    )
