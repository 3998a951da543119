"""Parse HTML into a sequence of leaf blocks: runs of visible text between block-level tags."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by how they are rendered.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noembed noframes noscript object script select style svg template
    textarea title video""".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Maximum number of tags, ids, classes and roles in a tag path. The innermost are kept.
MAX_PATH_NAMES = 48

_NAME_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# State classes such as "has-sidebar" describe an element's contents rather than its role.
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element with its own ``names`` and a ``path`` that adds its ancestors' names.

    A name is a tag or a dot-prefixed word from an id, class or role. ``depth`` counts only block
    elements. ``block`` is the element itself or, if it is inline, its enclosing block, and
    ``container`` is that block's nearest block ancestor.
    """

    tag: str
    names: tuple[str, ...] = ()
    path: tuple[str, ...] = ()
    parent: "Element | None" = None
    block: "Element | None" = None
    container: "Element | None" = None
    depth: int = 0
    unread: bool = False


class Leaf(NamedTuple):
    """A text block. ``shared_depth`` counts the enclosing blocks shared with the previous leaf."""

    text: str
    element: Element
    link_share: float
    shared_depth: int


def parse_leaves(html: str) -> list[Leaf]:
    """Return the leaf blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _LeafParser()
    parser.feed(html)
    parser.close()
    parser.end_leaf()
    return parser.leaves


class _LeafParser(HTMLParser):
    """Tracks the stack of open elements, tolerating missing and unmatched end tags like a browser."""

    def __init__(self) -> None:
        super().__init__()
        self.leaves: list[Leaf] = []
        self._top = root = Element("")
        root.block = root.container = root
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._parts: list[str] = []
        self._holder: Element | None = None
        self._linked = self._shared_depth = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block and not (self._top.unread and self._top.block.tag != tag):
            self.end_leaf()
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (block := self._top.block).tag == "p" or block.tag in tags_to_close:
                self._close(block)
        if tag == "br":
            # A single <br> is whitespace; two in a row are a paragraph break.
            if self._after_break:
                self.end_leaf()
            self.handle_data(" ")
            self._after_break = True
        if tag not in VOID_TAGS:
            self._push(tag, attrs, is_block)

    def handle_endtag(self, tag: str) -> None:
        if not self._open[tag]:
            return
        element = self._open[tag][-1]
        if tag in BLOCK_TAGS and not element.unread:
            self.end_leaf()
        # The end tag of an inline element opened outside the current block must not close the block.
        if tag in BLOCK_TAGS or element.unread or element.depth == self._top.depth:
            self._close(element)

    def handle_data(self, data: str) -> None:
        if self._top.unread:
            return
        self._parts.append(data)
        if not data.isspace():
            self._after_break = False
            if self._open["a"]:
                self._linked += len(data)
            self._holder = (
                self._top if self._holder in (None, self._top) else self._top.block
            )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class can raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_leaf(self) -> None:
        if self._holder:
            text = " ".join("".join(self._parts).split())
            if text:
                link_density = min(self._linked / len(text), 1)
                self.leaves.append(
                    Leaf(text, self._holder, link_density, self._shared_depth)
                )
                self._shared_depth = self._top.depth
        self._parts, self._holder, self._linked = [], None, 0

    def _push(
        self, tag: str, attrs: list[tuple[str, str | None]], is_block: bool
    ) -> None:
        parent, names = self._top, [tag]
        is_skipped = parent.unread or tag in SKIPPED_TAGS
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop") and value:
                names += (
                    f".{word.lower()}"
                    for word in _NAME_PATTERN.findall(
                        _STATE_CLASS_PATTERN.sub("", value)
                    )
                )
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                # Some pages hide everything until their scripts have run.
                is_skipped = is_skipped or tag not in ("html", "body")
        path = tuple(dict.fromkeys([*names, *parent.path]))[:MAX_PATH_NAMES]
        container = parent.block if is_block else parent.container
        depth = parent.depth + is_block
        self._top = Element(
            tag, tuple(names), path, parent, parent.block, container, depth, is_skipped
        )
        if is_block:
            self._top.block = self._top
        self._open[tag].append(self._top)

    def _close(self, element: Element) -> None:
        while self._top is not element.parent:
            self._open[self._top.tag].pop()
            self._top = self._top.parent
        self._shared_depth = min(self._shared_depth, self._top.depth)
