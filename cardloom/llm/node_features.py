"""DOM node features: tag, attribute tokens, subtree density, depth and sibling statistics.

Features are computed for a batch of pages at once. Nodes are stored in document order, so each
subtree is a contiguous row range, and both subtree and ancestor sums reduce to prefix sums.
"""

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np

from cardloom.llm.dom import BLOCK_TAGS, CONTROL_TAGS, HEADING_TAGS, TEXT_NODE, Page
from cardloom.llm.text_arrays import lengths_to_offsets

# Groups of tags, and of keywords commonly used in class, id and role attributes.
TAG_GROUPS = {
    "main_tag": {"article", "main"},
    "section_tag": {"section"},
    "furniture_tag": {"aside", "dialog", "footer", "menu", "nav", "search"}
    | CONTROL_TAGS,
    "header_tag": {"header"},
    "form_tag": {"form"},
    "control_tag": CONTROL_TAGS,
    "title_tag": {"h1"},
    "heading_tag": HEADING_TAGS,
    "prose_tag": {"blockquote", "p", "pre"},
    "code_tag": {"code", "pre"},
    "list_tag": {"dd", "dl", "dt", "li", "ol", "ul"},
    "table_tag": {"table", "tbody", "td", "tfoot", "th", "thead", "tr"},
    "text_node": {TEXT_NODE},
    "block_tag": BLOCK_TAGS,
}
# These boilerplate keywords are also common words, so they can appear in heading anchors.
TOPIC_WORDS = (
    "advertising alert banner complementary consent cookie cookies copyright dialog discussion "
    "foot gdpr legal login menu modal navigation notice popular rail recommended related responses "
    "search share sharing side skip social tags trending"
)
WORD_GROUPS = {
    "main_word": "article blog body content entry main post story text",
    "furniture_word": (
        "ad ads adsbygoogle adslot advert advertisement adverts aside breadcrumb breadcrumbs "
        "comment commentlist comments contentinfo cta disclaimer disqus footer masthead nav navbar "
        "newsletter pager pagination paywall popup promo replies reply respond sidebar signup "
        f"sponsor sponsored subscribe toolbar topbar widget {TOPIC_WORDS}"
    ),
    "header_word": "head header top",
}
NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.I,
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"""display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden=["']?true"""
)
HIDDEN_ATTRIBUTE_PATTERN = re.compile(r"""[\s"'=]hidden(?![\w-])""")
FLAG_NAMES = (*TAG_GROUPS, *WORD_GROUPS, "hidden", "only_in_id", "only_topics")


@dataclass(frozen=True)
class Forest:
    """The DOM nodes of several pages in one index space; each root is its own parent."""

    pages: list[Page]
    offsets: np.ndarray
    parents: np.ndarray
    roots: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, pages: list[Page]) -> "Forest":
        offsets = lengths_to_offsets([len(page.tags) for page in pages])
        roots = np.repeat(offsets[:-1], np.diff(offsets))
        parents = roots + np.fromiter(
            chain.from_iterable(p.parents for p in pages), np.int64
        )
        ends = list(range(1, len(parents) + 1))
        for node, parent in reversed(list(enumerate(parents.tolist()))):
            ends[parent] = max(ends[parent], ends[node])
        return cls(pages, offsets, parents, roots, np.array(ends))

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's direct children."""
        is_child = self.parents != np.arange(len(values))
        return np.bincount(self.parents, values * is_child, len(values))

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the preceding nodes of the same page."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.roots]

    def own_text(self) -> np.ndarray:
        """Count the characters, link characters, and periods and commas in each node's own text."""
        fragment_stats = [
            (
                page_offset + node,
                n_chars,
                n_chars * in_link,
                text.count(".") + text.count(","),
            )
            for page_offset, page in zip(self.offsets.tolist(), self.pages)
            for node, _, in_link, text in page.fragments
            if (n_chars := len(text.strip()))
        ]
        nodes, *counts = np.array(fragment_stats, np.int64).reshape(-1, 4).T
        return np.array(
            [np.bincount(nodes, c, len(self.parents)) for c in counts], np.int64
        )


def node_features(forest: Forest) -> dict[str, np.ndarray]:
    """Return a mapping from feature name to an array with one value per node."""
    flags = dict(zip(FLAG_NAMES, _compute_node_flags(forest.pages).T))
    parents = forest.parents
    roots = forest.roots
    ones = np.ones(len(forest.parents), np.int64)
    own_chars, own_link_chars, own_punctuation = forest.own_text()
    chars = forest.below(own_chars)
    link_chars = forest.below(own_link_chars)
    n_nodes = forest.below(ones)

    is_header = flags["header_tag"] | flags["header_word"]
    is_main = flags["main_tag"] | flags["main_word"]

    # Keywords in highlighted code or in heading and section anchors do not indicate boilerplate.
    is_content_section = (
        (forest.above(is_main | (forest.children(flags["title_tag"]) > 0))[parents] > 0)
        & (flags["section_tag"] | (forest.children(flags["heading_tag"]) > 0))
        & (forest.children(flags["prose_tag"]) > 0)
        & (forest.below(flags["control_tag"]) == 0)
        & (2 * link_chars < chars)
    )
    is_anchor = flags["only_in_id"] & (
        flags["heading_tag"] | is_content_section & flags["only_topics"]
    )
    in_code = forest.above(flags["code_tag"]) > 0
    flags["furniture_word"] = flags["furniture_word"] & ~is_anchor & ~in_code

    # A wrapper named after its sidebar, or a form around the whole page, is not itself boilerplate.
    has_boilerplate_hint = (
        flags["furniture_tag"]
        | flags["furniture_word"]
        | flags["form_tag"]
        | flags["hidden"]
    )
    n_titles = forest.below(flags["title_tag"])
    is_boilerplate = has_boilerplate_hint & ~(
        (n_titles > 0) & (2 * chars > chars[roots])
    )
    in_boilerplate = forest.above(is_boilerplate) > 0
    is_title = flags["title_tag"] & ~in_boilerplate & (link_chars < chars)
    prose_chars = forest.below((own_chars - own_link_chars) * ~in_boilerplate)
    is_leaf_prose = (own_chars > 0) & ~in_boilerplate
    child_prose = forest.children((own_chars - own_link_chars) * is_leaf_prose)
    max_child_prose = np.maximum.reduceat(child_prose, forest.offsets[:-1]).repeat(
        np.diff(forest.offsets)
    )
    is_densest = (child_prose == max_child_prose) & (child_prose > 0)
    max_sibling_prose = np.zeros_like(prose_chars)
    np.maximum.at(
        max_sibling_prose,
        parents,
        prose_chars * (parents != np.arange(len(prose_chars))),
    )

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    subtree_features = {
        "chars": chars,
        "nodes": n_nodes,
        "density": safe_divide(chars, n_nodes),
        "link_share": safe_divide(link_chars, chars),
        "mark_share": safe_divide(forest.below(own_punctuation), chars),
        "prose_share": safe_divide(prose_chars, chars),
        "page_share": safe_divide(prose_chars, prose_chars[roots]),
        "titles": forest.below(is_title),
        "main_marks": forest.below(is_main & ~in_boilerplate),
        "has_densest": forest.below(is_densest),
        "controls": forest.below(flags["control_tag"]),
        "children": forest.children(ones),
        "prose_children": forest.children(flags["prose_tag"]),
        "title_children": forest.children(is_title),
        "sibling_share": safe_divide(prose_chars, max_sibling_prose[parents]),
    }
    titles_before = forest.before(is_title)
    return {
        **flags,
        **subtree_features,
        **{
            f"parent_{name}": values[parents]
            for name, values in subtree_features.items()
        },
        "grandparent_titles": subtree_features["titles"][parents[parents]],
        "grandparent_page_share": subtree_features["page_share"][parents[parents]],
        "depth": forest.above(ones),
        "in_furniture": in_boilerplate,
        "in_anchored": forest.above(is_anchor),
        "in_code": in_code,
        "in_header": forest.above(is_header),
        "in_main": forest.above(is_main),
        "in_densest": forest.above(is_densest),
        "in_titled": forest.above(subtree_features["title_children"] > 0),
        "page_main_marks": subtree_features["main_marks"][roots],
        "titles_before": titles_before,
        "titles_after": subtree_features["titles"][roots]
        - titles_before
        - subtree_features["titles"],
        "densest_before": forest.before(is_densest),
        "place": safe_divide(forest.before(own_chars), chars[roots]),
        "chars_after": chars[roots] - forest.before(own_chars) - chars,
    }


def _compute_node_flags(pages: list[Page]) -> np.ndarray:
    word_groups = [set(words.split()) for words in WORD_GROUPS.values()]
    boilerplate_words = set(WORD_GROUPS["furniture_word"].split())
    topic_words = set(TOPIC_WORDS.split())
    element_to_index: dict[tuple[str, str], int] = {}
    elements = chain.from_iterable(zip(page.tags, page.attributes) for page in pages)
    row_indices = [
        element_to_index.setdefault(element, len(element_to_index))
        for element in elements
    ]
    rows = []
    for tag, attributes in element_to_index:
        attribute_words = [
            (attribute.lower(), word.lower())
            for attribute, value in NAMING_ATTRIBUTE_PATTERN.findall(attributes)
            for word in NAME_TOKEN_PATTERN.findall(value)
        ]
        words = {word for _, word in attribute_words}
        matched_attributes = {
            attribute
            for attribute, word in attribute_words
            if word in boilerplate_words
        }
        rows.append(
            [
                *(tag in group for group in TAG_GROUPS.values()),
                *(bool(words & group) for group in word_groups),
                bool(
                    HIDDEN_STYLE_PATTERN.search(attributes)
                    or HIDDEN_ATTRIBUTE_PATTERN.search(attributes)
                ),
                matched_attributes == {"id"},
                bool(matched_attributes) and words & boilerplate_words <= topic_words,
            ]
        )
    return np.array(rows, bool)[row_indices]
