"""Parse the block structure of HTML pages in linear time, tolerating malformed markup as browsers do."""

import re
import zlib
from collections import Counter
from collections.abc import Iterable
from enum import IntEnum
from html import unescape
from typing import NamedTuple

import numpy as np

NodeKind = IntEnum(
    "Kind",
    "TEXT ROOT BOX MAIN HEADER ASIDE FORM H1 HEADING PARAGRAPH LIST ITEM TABLE CELL QUOTE",
    start=0,
)
# Content or boilerplate (CHROME) hint from an element's class, id or role. BOTH equals CONTENT + CHROME.
ContentHint = IntEnum("Hint", "NONE CONTENT CHROME BOTH", start=0)

_KIND_BY_TAG = {
    tag: kind
    for kind, tags in {
        NodeKind.BOX: "div section center details hgroup",
        NodeKind.MAIN: "article main",
        NodeKind.HEADER: "header",
        NodeKind.ASIDE: "nav aside footer menu dialog address",
        NodeKind.FORM: "form fieldset",
        NodeKind.H1: "h1",
        NodeKind.HEADING: "h2 h3 h4 h5 h6 summary legend",
        NodeKind.PARAGRAPH: "p pre caption figcaption",
        NodeKind.LIST: "ul ol dl",
        NodeKind.ITEM: "li dt dd",
        NodeKind.TABLE: "table tr",
        NodeKind.CELL: "td th",
        NodeKind.QUOTE: "blockquote figure",
    }.items()
    for tag in tags.split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg video".split()
)
# Start tag -> open elements it implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Keywords commonly used in element classes, IDs and roles.
_CONTENT_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement alert aside banner breadcrumb breadcrumbs byline comment comments complementary
    consent contentinfo cookie cookies copyright discussion feedback foot footer gdpr legal login masthead menu meta
    modal nav navbar navigation newsletter notice pager pagination popular popup promo rail recommended related
    replies reply respond responses search share sharing side sidebar signup social sponsor sponsored subscribe tags
    teaser toolbar topbar trending widget""".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: (script|style|title|textarea|noscript|iframe|template)(?=[\s>]){_ATTRIBUTES}(?<!/)>(.*?)(?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
            | !--(?:-?>|.*?(?:--!?>|\Z))
            | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes like `has-sidebar` or `tag-cookies` describe layout state or taxonomy, not the element's role.
_LAYOUT_STATE = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Forest(NamedTuple):
    """Columnar representation of the block elements and text blocks of several pages, in document order.

    The subtree of node `i` spans indices `[i, end[i])`. A root is its own parent. `look` is a hash of an
    element's tag and class, and is odd if it has a class. `texts` entries are empty except for text blocks, and
    `titles` has one entry per page.
    """

    page: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    hint: np.ndarray
    look: np.ndarray
    link_chars: np.ndarray
    end: np.ndarray
    texts: list[str]
    titles: list[str]

    def holds(self, other: np.ndarray) -> np.ndarray:
        """Return whether each node `i` is `other[i]` or one of its ancestors."""
        return (np.arange(len(other)) <= other) & (other < self.end)

    def lies_in(self, other: np.ndarray) -> np.ndarray:
        """Return whether each node `i` is `other[i]` or one of its descendants."""
        node_ids = np.arange(len(other))
        return (other <= node_ids) & (node_ids < self.end[other])

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def enclosing(self, values: np.ndarray) -> np.ndarray:
        """Sum the integer `values` over each node and its ancestors."""
        deltas = np.append(values, 0)
        np.subtract.at(deltas, self.end, values.astype(np.int64))
        return np.cumsum(deltas[:-1])

    def join_blocks(self, mask: np.ndarray) -> list[str]:
        """Join the text blocks selected by `mask` into one newline-separated string per page."""
        lines = [[] for _ in self.titles]
        blocks = np.flatnonzero(mask & (self.kind == NodeKind.TEXT))
        for page, node in zip(self.page[blocks].tolist(), blocks.tolist()):
            lines[page].append(self.texts[node])
        return ["\n".join(page_lines) for page_lines in lines]


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse HTML pages into a `Forest`, decoding entities, collapsing whitespace and dropping hidden text."""
    builder = _ForestBuilder()
    for html in pages:
        builder.add_page(html.removeprefix("\N{BYTE ORDER MARK}"))
    columns = np.array(builder.nodes, np.int64).reshape(-1, 7).T
    return Forest(
        *np.ascontiguousarray(columns),
        np.array(builder.ends, np.int64),
        builder.texts,
        builder.titles,
    )


class _OpenElement(NamedTuple):
    """An element on the parser stack. `block` is its node index, or the enclosing block's for an inline element."""

    tag: str
    block_tag: str
    block: int
    depth: int
    in_link: bool
    unshown: bool


class _ForestBuilder:
    def __init__(self):
        self.nodes = []
        self.ends = []
        self.texts = []
        self.titles = []
        self._stack = []
        self._open_tags = Counter()
        self._described = {}
        self._run, self._link_chars = [], 0

    def add_page(self, html: str) -> None:
        self.titles.append("")
        self._stack = [_OpenElement("", "", len(self.nodes), -1, False, False)]
        root = self._add_node(NodeKind.ROOT)
        self._stack, position = [_OpenElement("", "", root, 0, False, False)], 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position = markup.end()
            raw_tag, raw_text, closing, tag, attributes = markup.groups()
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title" and not self.titles[-1]:
                self.titles[-1] = " ".join(_unescape_html(raw_text).split())
        self._text(html[position:])
        while len(self._stack) > 1:
            self._pop()
        self._end_block()
        self.ends[root] = len(self.nodes)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self._end_block()
            return
        kind, hint, signature, hidden = self._described.get(
            (tag, attributes)
        ) or self._describe(tag, attributes)
        if kind is None and hint == ContentHint.CHROME and self._is_between_blocks():
            kind = NodeKind.BOX
        if kind is not None:
            self._end_block()
            while self._stack[-1].block_tag == "p" or self._stack[
                -1
            ].block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        elif tag == "a" and "href" in attributes.lower():
            self._end_tag(tag)
        elif attributes.endswith("/") or not (hidden or self._open_tags[tag]):
            # Inline formatting tags are not tracked, so misnested ones cannot close a block.
            return
        _, block_tag, block, depth, in_link, parent_hidden = self._stack[-1]
        if kind is not None:
            block_tag = tag
            block = self._add_node(kind, hint, signature)
            depth = depth + 1
        self._stack.append(
            _OpenElement(
                tag,
                block_tag,
                block,
                depth,
                in_link or tag == "a",
                parent_hidden or hidden,
            )
        )
        self._open_tags[tag] += 1

    def _is_between_blocks(self) -> bool:
        """Return whether the parser is between blocks, where inline boilerplate (ads, menus) is treated as a block."""
        in_container = _KIND_BY_TAG.get(self._stack[-1].block_tag, NodeKind.BOX) in (
            NodeKind.BOX,
            NodeKind.MAIN,
        )
        return in_container and all(map(str.isspace, self._run))

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in _KIND_BY_TAG:
            self._end_block()

    def _pop(self) -> str:
        element = self._stack[-1]
        if element.tag == element.block_tag:
            self._end_block()
            self.ends[element.block] = len(self.nodes)
        self._open_tags[element.tag] -= 1
        return self._stack.pop().tag

    def _text(self, text: str) -> None:
        if not self._stack[-1].unshown:
            self._run.append(_unescape_html(text))
            if self._stack[-1].in_link:
                self._link_chars += len(self._run[-1].strip())

    def _end_block(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._add_node(
                    NodeKind.TEXT,
                    link_chars=min(self._link_chars, len(text)),
                    text=text,
                )
            self._run, self._link_chars = [], 0

    def _add_node(
        self,
        kind: NodeKind,
        hint: int = 0,
        signature: int = 0,
        link_chars: int = 0,
        text: str = "",
    ) -> int:
        parent = self._stack[-1]
        self.nodes.append(
            (
                len(self.titles) - 1,
                parent.block,
                parent.depth + 1,
                int(kind),
                hint,
                signature,
                link_chars,
            )
        )
        self.ends.append(len(self.nodes))
        self.texts.append(text)
        return len(self.nodes) - 1

    def _describe(
        self, tag: str, attributes: str
    ) -> tuple[NodeKind | None, int, int, bool]:
        attr_values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        names = " ".join(
            attr_values.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        names = _LAYOUT_STATE.sub("", f"{names} {tag}" if "-" in tag else names)
        words = {word.lower() for word in _NAME_WORD.findall(names)}
        hint = ContentHint.CONTENT * bool(
            words & _CONTENT_WORDS
        ) + ContentHint.CHROME * bool(words & _BOILERPLATE_WORDS)
        kind = _KIND_BY_TAG.get(tag, NodeKind.BOX if "-" in tag else None)
        if kind == NodeKind.BOX and words & {"header", "head", "top"}:
            kind = NodeKind.HEADER
        signature = 2 * zlib.crc32(f"{tag} {attr_values.get('class')}".encode()) + (
            "class" in attr_values
        )
        hidden = (
            tag in _SKIPPED_TAGS
            or "hidden" in attr_values
            or bool(_HIDDEN_STYLE.search(attr_values.get("style", "")))
        )
        self._described[tag, attributes] = kind, hint, signature, hidden
        return kind, hint, signature, hidden


def _unescape_html(text: str) -> str:
    """Decode HTML character references, including numeric ones that exceed the `int` conversion digit limit."""
    if "&#" in text:
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return unescape(text)
