"""A lenient, linear-time HTML parser that builds a tree of the nodes that can hold page text."""

import re
from dataclasses import dataclass, field
from html import unescape

TEXT_NODE = "#text"
# HTML tag names, grouped by parsing and layout behaviour.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "caption dd dt figcaption legend li p pre summary".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | frozenset(
    "address article aside blockquote center details dialog div dl fieldset figure footer form "
    "header hgroup main menu nav ol search section table tbody td tfoot th thead tr ul".split()
)
CONTROL_TAGS = frozenset(
    "audio button canvas input label object select svg video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style template textarea title".split()
)
IMPLIED_TAGS = frozenset("html head body".split())
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.DOTALL,
)
END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE)
    for name in NON_RENDERED_TAGS
}
# Python refuses to parse integers with thousands of digits; valid code points have at most seven.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(\d{8,})")


@dataclass
class Page:
    """A parsed page: nodes in document order, rooted at node 0, and their text fragments.

    Block elements, controls and non-link inline elements with attributes become nodes. Text
    directly inside a container gets a ``#text`` node. Fragments sharing a block id form a line.
    """

    tags: list[str] = field(default_factory=lambda: ["body"])
    attributes: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    fragments: list[tuple[int, int, bool, str]] = field(default_factory=list)

    def add_node(self, tag: str, attributes: str, parent: int) -> int:
        self.tags.append(tag)
        self.attributes.append(attributes)
        self.parents.append(parent)
        return len(self.tags) - 1

    def lines(self, keep_mask: list[bool]) -> list[str]:
        """Return the selected nodes' text lines in document order, with whitespace collapsed."""
        blocks: dict[int, list[str]] = {}
        for node, block_id, _, text in self.fragments:
            if keep_mask[node] or text.isspace():
                blocks.setdefault(block_id, []).append(text)
        return [
            line
            for texts in blocks.values()
            if (line := " ".join("".join(texts).split()))
        ]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, skipping scripts, styles and comments.

    Unclosed elements are closed at the end of the input.
    """
    builder, position = _TreeBuilder(), 0
    while match := MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.text(html[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups()
        if not tag or (tag := tag.lower()) in IMPLIED_TAGS:
            continue
        if is_end_tag:
            builder.end(tag)
        elif tag not in NON_RENDERED_TAGS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            end_tag = END_TAG_PATTERNS[tag].search(html, position)
            position = end_tag.start() if end_tag else len(html)
    builder.text(html[position:])
    return builder.page


class _TreeBuilder:
    """Builds a page using a stack of open elements, each ``(tag, node, in_link, block_depth)``."""

    def __init__(self) -> None:
        self.page = Page()
        self._open = [("body", 0, False, 0)]
        self._depths: dict[str, list[int]] = {}
        self._block = 0
        self._text_node = (-1, -1, -1)

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._block += 1
            tags_to_close = IMPLICITLY_CLOSED_TAGS.get(tag, ())
            while (block := self._open[self._open[-1][3]])[0] == "p" or block[
                0
            ] in tags_to_close:
                self._close_from(block[3])
        elif tag in ("br", "hr"):
            self._block += 1
        _, node, in_link, block_depth = self._open[-1]
        if tag in BLOCK_TAGS:
            block_depth = len(self._open)
        if (
            tag in BLOCK_TAGS
            or tag in CONTROL_TAGS
            or (attributes and tag != "a" and tag not in VOID_TAGS)
        ):
            node = self.page.add_node(tag, attributes, node)
        if tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append((tag, node, in_link or tag == "a", block_depth))

    def end(self, tag: str) -> None:
        depths = self._depths.get(tag)
        if tag in BLOCK_TAGS:
            self._block += 1
        if depths and (tag in BLOCK_TAGS or depths[-1] > self._open[-1][3]):
            self._close_from(depths[-1])

    def text(self, text: str) -> None:
        if "&" in text:
            text = unescape(OVERLONG_CHAR_REF_PATTERN.sub(_truncate_char_ref, text))
        if not text:
            return
        _, node, in_link, _ = self._open[-1]
        tag = self.page.tags[node]
        if (
            tag not in TEXT_BLOCK_TAGS
            and (tag in BLOCK_TAGS or not node)
            and not text.isspace()
        ):
            if self._text_node[:2] != (node, self._block):
                self._text_node = (
                    node,
                    self._block,
                    self.page.add_node(TEXT_NODE, "", node),
                )
            node = self._text_node[2]
        self.page.fragments.append((node, self._block, in_link, text))

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()


def _truncate_char_ref(match: re.Match) -> str:
    return "&#" + (match[1].lstrip("0")[:8] or "0")
