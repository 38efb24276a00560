"""Main text of web pages by scoring the tree of their elements.

Every paragraph earns points for its length and its commas and passes them to its
ancestors, less with each level. Link-heavy containers lose points. The best
container is the article; neighbours whose text is not mostly links are kept with it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from typoclock.llm.tables import extended
from typoclock.llm.words import text_slices

_PIECE = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S)
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object"}
_ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in _RAW}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
_DROPPED = {"nav", "header", "footer", "aside", "form", "button", "select", "head", "dialog", "menu", "input", "canvas", "audio", "video"}
_BAD_ROLES = re.compile(r"role\s*=\s*[\"']?(navigation|banner|contentinfo|complementary|search|dialog|alert|form)", re.I)
_HIDDEN = re.compile(r"\shidden\b(?!\s*=\s*[\"']?until)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
_NAMES = re.compile(r"\b(?:class|id)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_BAD_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|modal|nav\w*|newsletter|notice|pagination|pager|popup|promo\w*|related|repl(?:y|ies)|respond|share|sharing|shoutbox|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
_DISCUSSION = re.compile(r"(?:^|\s)(?:comments?|disqus|repl(?:y|ies)|respond|shoutbox)(?:$|[\s_-])", re.I)
_SPACE = re.compile(r"\s+")


class Node:
    __slots__ = ("name", "attrs", "parent", "children", "points")

    def __init__(self, name: str, attrs: str, parent: Node | None):
        self.name, self.attrs, self.parent = name, attrs, parent
        self.children: list[Node | str] = []
        self.points = 0.0


def parse(page: str) -> Node:
    """A tree of the page's elements and texts; unclosed and misnested tags are closed where their parent ends."""
    root = node = Node("body", "", None)
    at = 0
    while m := _PIECE.search(page, at):
        if m.start() > at:
            node.children.append(page[at : m.start()])
        at = m.end()
        name = (m[2] or m[5] or "").lower()
        if not name:
            continue
        if m[1] or m[4]:
            up = node
            while up is not None and up.name != name:
                up = up.parent
            if up is not None and up.parent is not None:
                node = up.parent
        elif name in _RAW:
            end = _ENDS[name].search(page, at)
            at = end.end() if end else len(page)
        else:
            if name == "p" or name == "li":  # both end where the next one begins
                up = node
                while up is not root and up.name != name and up.name in _INLINE:
                    up = up.parent
                if up.name == name and up.parent is not None:
                    node = up.parent
            child = Node(name, m[3] or m[6] or "", node)
            node.children.append(child)
            if name not in _VOID and not child.attrs.endswith("/"):
                node = child
    if at < len(page):
        node.children.append(page[at:])
    return root


def _unwanted(node: Node) -> bool:
    if node.name == "header" and node.parent is not None and node.parent.name == "article":
        return False
    if node.name in _DROPPED:
        return True
    if not node.attrs or node.name in ("article", "main", "html", "body"):
        return False
    return bool(_BAD_ROLES.search(node.attrs) or _HIDDEN.search(node.attrs) or any(_BAD_NAMES.search(m.strip("\"'")) for m in _NAMES.findall(node.attrs)))


def blocks(root: Node) -> list[tuple[Node, str, int]]:
    """(block element, text, characters in links) in page order; white space inside a block is one space."""
    out: list[tuple[Node, str, int]] = []
    parts: list[str] = []
    linked = 0
    holder = root

    def end(new: Node) -> None:
        nonlocal parts, linked, holder
        if parts:
            text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
            if text:
                out.append((holder, text, linked))
        parts, linked, holder = [], 0, new

    stack: list[tuple[Node, int, Node, bool]] = [(root, 0, root, False)]
    while stack:
        node, k, block, link = stack.pop()
        if k == len(node.children):
            if node.name not in _INLINE and node.parent is not None:
                end(stack[-1][2] if stack else root)
            continue
        stack.append((node, k + 1, block, link))
        child = node.children[k]
        if isinstance(child, str):
            parts.append(child)
            linked += len(child) * link
        elif child.name in _INLINE:
            stack.append((child, 0, block, link or child.name == "a"))
        else:
            end(child if child.name != "br" else block)
            if child.name == "br":
                continue
            stack.append((child, 0, child, link))
    end(root)
    return out


def _ancestors(node: Node | None) -> Iterator[Node]:
    while node is not None:
        yield node
        node = node.parent


def _is_discussion(node: Node) -> bool:
    return any(_DISCUSSION.search(m.strip("\"'")) for m in _NAMES.findall(node.attrs))


def prune(root: Node) -> None:
    """Take out what is never part of an article.

    Names such as ``has-sidebar`` and forms also stand around whole articles. An
    unwanted element stays, without the unwanted ones in it, if it holds the
    largest article or main element or most of the text outside links.
    """
    sizes: dict[Node, int] = {}
    for node, text, linked in blocks(root):
        if len(text) >= 25:
            for up in _ancestors(node):
                sizes[up] = sizes.get(up, 0) + len(text) - linked
    largest: dict[str, Node] = {}
    for node in sorted(sizes, key=sizes.get):
        if node.name in ("article", "main") and not any(map(_is_discussion, _ancestors(node))):
            largest[node.name] = node
    around = {up for node in largest.values() for up in _ancestors(node)}
    open_nodes = [(root, sizes.get(root, 0))]
    while open_nodes:
        node, size = open_nodes.pop()
        if node is largest.get(node.name):
            size = sizes[node]
        node.children = [
            c for c in node.children
            if isinstance(c, str) or not _unwanted(c)
            or not _HIDDEN.search(c.attrs) and (c in around or 2 * sizes.get(c, 0) > size and not _is_discussion(c))
        ]
        open_nodes += [(c, size) for c in node.children if not isinstance(c, str)]


def _within(node: Node | None, top: Node) -> bool:
    while node is not None and node is not top:
        node = node.parent
    return node is top


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty if the page has no text."""
    root = parse(page or "")
    prune(root)
    found = blocks(root)
    if not found:
        return ""
    sizes: dict[Node, list[int]] = {}
    for node, text, linked in found:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(linked / len(text), 1)) if len(text) >= 25 else 0
        up, share = (node.parent or node), 1.0
        level = 0
        while up is not None:
            up.points += points * share
            total = sizes.setdefault(up, [0, 0])
            total[0] += len(text)
            total[1] += linked
            level += 1
            share = 1 / (level * 2)
            up = up.parent
    score = {n: n.points * (1 - min(linked / max(size, 1), 1)) for n, (size, linked) in sizes.items()}
    best = max(score, key=lambda n: score[n])
    if not score[best]:
        return "\n".join(text for _, text, linked in found if linked <= len(text) / 2)
    while best.parent is not None and best.name not in ("article", "main") and any(
        _within(best.parent, up) for up in score if up.name == "article"
    ):
        best = best.parent  # the article element holds all of the article
    if best.name in ("article", "main") or best.parent is None:
        return "\n".join(text for node, text, _ in found if _within(node, best))
    sections = lambda node: sum(n.name == "section" and n.parent is node for n in sizes)
    while best.parent.parent is not None and best.parent.name not in ("article", "main") and (
        sizes[best.parent] == sizes[best] or best.parent.name == "section" and sections(best.parent.parent) > 1
    ):
        best = best.parent  # a part of the article, with others beside it
    parts: dict[Node | int, list[tuple[str, int]]] = {}  # texts straight in the parent are parts of their own
    for k, (node, text, linked) in enumerate(found):
        part = k if node is best.parent else next((up for up in _ancestors(node) if up.parent is best.parent), None)
        if part is not None:
            parts.setdefault(part, []).append((text, linked))
    few_links = lambda own: 2 * sum(linked for _, linked in own) <= sum(len(text) for text, _ in own)
    return "\n".join(text for part, own in parts.items() if part is best or few_links(own) for text, _ in own)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page; a column of that name is replaced.

    Whole pages are read. Null and empty pages, and pages without an article,
    give an empty text.
    """
    pages = pages.drop("text")
    schema = extended(pages.schema, text="string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, html_col):
            texts = pa.array([main_text(page) for page in batch.column(html_col).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    return pages.mapInArrow(run, schema)
