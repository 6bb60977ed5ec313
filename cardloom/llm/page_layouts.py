"""Generate labelled synthetic pages by rendering an unlabelled crawl's text in varied layouts.

A layout identifies its regions with semantic tags, descriptive class names or neither, and
surrounds the article with random menus, notices, adverts, forms, sidebars and comments. The article
is labelled ``data-main="1"`` and any boilerplate inside it ``data-main="0"``. As on real pages, the
article's headings, sections and code can have ids and classes that resemble boilerplate.
"""

import random
from collections.abc import Callable
from html import escape

from cardloom.llm.node_features import TOPIC_WORDS

# Typical tags and class names for each region type.
PAGE_REGIONS = {
    "article": (
        "article main",
        "article-body content entry-content main-content post story",
    ),
    "menu": ("nav", "breadcrumbs main-nav menu navbar pagination"),
    "header": ("header", "header masthead site-header topbar"),
    "footer": ("footer", "copyright footer page-footer site-footer"),
    "sidebar": ("aside", "related-posts sidebar sidebar-content widget"),
    "notice": ("dialog div", "alert consent cookie-banner notice"),
    "advert": ("aside div", "ad ad-slot advert promo sponsored"),
    "sharing": ("footer div", "post-tags share social-links"),
    "form": ("form", "login newsletter search-box"),
    "comments": ("section div", "comment-list comments discussion post-comments"),
}
WRAPPER_CLASSES = (
    "container",
    "page",
    "row",
    "wrap",
    "content",
    "layout has-sidebar",
    "site-main",
    "",
)
PLACEHOLDER_LINE = (
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor."
)


class SyntheticPageBuilder:
    """Builds one HTML page from lines of text. The output is deterministic for a given seed."""

    def __init__(self, lines: list[str], seed: int):
        self._random = random.Random(seed)
        self._words = " ".join(lines).split() or PLACEHOLDER_LINE.split()
        self._naming = self._random.choices(("tags", "classes", "none"), (4, 3, 3))[0]

    def page(self) -> str:
        """Generate the HTML for the full page."""
        top = self._some(self._notice, self._header, self._menu, self._advert)
        bottom = self._some(self._advert, self._form, self._notice) + self._maybe(
            0.85, self._footer
        )
        content = self._maybe(0.96, self._article) + self._maybe(0.4, self._comments)
        columns = [self._wrapped(content), self._maybe(0.5, self._sidebar)]
        self._random.shuffle(columns)
        if self._naming != "tags" and self._chance(0.15):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        body = self._wrapped(top + self._wrapped("".join(columns)) + bottom)
        return f"<form>{body}</form>" if self._chance(0.03) else body

    def _article(self) -> str:
        title_tag = "h1" if self._chance(0.85) else "h2"
        title = (
            f"<{title_tag}>{self._text(1, 14)}</{title_tag}>"
            if self._chance(0.9)
            else ""
        )
        if self._naming == "tags" and self._chance(0.15):
            title = f"<header>{title}</header>"
        template = self._random.choices(
            ("<p>{}</p>", "<div>{}</div>", "{}<br>"), (8, 1, 1)
        )[0]
        blocks = [template.format(self._paragraph())]
        for _ in range(self._size(1, 24) - 1):
            is_plain = self._chance(0.8)
            blocks.append(
                template.format(self._paragraph()) if is_plain else self._rich_block()
            )
            boilerplate_builders = (
                self._sharing,
                self._form,
                self._advert,
                self._sidebar,
                self._notice,
            )
            builder = self._random.choice(
                boilerplate_builders[: 2 if self._naming == "none" else None]
            )
            blocks[-1] += self._maybe(0.08, builder)
        if self._chance(0.12):
            chunks = (
                "".join(blocks[start : start + 3]) for start in range(0, len(blocks), 3)
            )
            tag = self._random.choice(("section", "div"))
            blocks = [f"<{tag}>{chunk}</{tag}>" for chunk in chunks]
        if self._chance(0.2):
            blocks += [self._chapter() for _ in range(self._size(1, 4))]
        body = self._wrapped(
            "".join(blocks), 0.25, ("body", "entry-content", "text", "")
        )
        comments = self._maybe(0.15, self._comments) if self._naming != "none" else ""
        return self._region("article", title + body + comments)

    def _chapter(self) -> str:
        tag = self._random.choice(("section", "div"))
        title = (
            ""
            if tag == "section" and self._chance(0.2)
            else f"<h2>{self._text(1, 6)}</h2>"
        )
        inner_html = title + self._repeat("<p>{}</p>", 1, 4, 5, 120)
        return f"<{tag}{self._anchor()}>{inner_html}</{tag}>"

    def _anchor(self) -> str:
        return f' id="{self._random.choice(TOPIC_WORDS.split())}-matters"'

    def _code(self) -> str:
        class_name = self._random.choice(("hljs-comment", "token comment", "keyword"))
        lines = [
            self._text(1, 30),
            f'<span class="{class_name}">{self._text(1, 12)}</span>',
        ]
        return f"<pre><code>{' '.join(self._random.sample(lines, 2))}</code></pre>"

    def _paragraph(self) -> str:
        inline_template = self._random.choices(
            (
                "",
                ' <a href="/">{}</a> ',
                " <b>{}</b> ",
                ' <span class="em">{}</span> ',
                ' <span hidden data-main="0">{}</span> ',
            ),
            (28, 6, 2, 3, 1),
        )[0]
        return self._text(1, 150) + inline_template.format(self._text(1, 6))

    def _rich_block(self) -> str:
        def build_row() -> str:
            return f"<tr>{self._repeat('<td>{}</td>', 2, 3, 1, 5)}</tr>"

        return self._random.choice(
            (
                f"<h2{self._maybe(0.3, self._anchor)}>{self._text(1, 10)}</h2>",
                f"<h3{self._maybe(0.3, self._anchor)}>{self._text(1, 10)}</h3>",
                self._code(),
                f"<ul>{self._repeat('<li>{}</li>', 2, 5, 1, 40)}</ul>",
                f"<blockquote>{self._repeat('<p>{}</p>', 1, 2, 3, 60)}</blockquote>",
                f"<blockquote>{self._text(3, 60)}</blockquote>",
                f"<pre>{self._text(3, 60)}</pre>",
                f'<figure><img src="/"><figcaption>{self._text(2, 14)}</figcaption></figure>',
                f"<table>{build_row()}{build_row()}</table>",
            )
        )

    def _links(self, max_words: int) -> str:
        if self._chance(0.6):
            items = self._repeat('<li><a href="/">{}</a></li>', 2, 6, 1, max_words)
            return f"<ul>{items}</ul>"
        return self._repeat('<a href="/">{}</a> | ', 2, 8, 1, max_words)

    def _note(self, max_words: int) -> str:
        text = self._text(2, max_words) + self._maybe(
            0.4, lambda: f" <a>{self._text(1, 4)}</a>"
        )
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _heading(self) -> str:
        return self._random.choice(("<h2>{}</h2>", "<h3>{}</h3>", "")).format(
            self._text(1, 4)
        )

    def _menu(self) -> str:
        return self._region("menu", self._links(2))

    def _header(self) -> str:
        template = self._random.choice(
            ("<h1>{}</h1>", "<h1><a>{}</a></h1>", "<a>{}</a>", "<p>{}</p>")
        )
        return self._region(
            "header", template.format(self._text(1, 4)) + self._maybe(0.5, self._menu)
        )

    def _footer(self) -> str:
        return self._region(
            "footer", self._note(40) + self._maybe(0.4, lambda: self._links(3))
        )

    def _sidebar(self) -> str:
        links = self._maybe(
            0.8 if self._naming != "none" else 1, lambda: self._links(10)
        )
        description = self._maybe(0.4 if links else 1, lambda: self._note(90))
        return self._region("sidebar", self._heading() + description + links)

    def _notice(self) -> str:
        button = self._maybe(0.6, lambda: f"<button>{self._text(1, 2)}</button>")
        return self._region("notice", self._note(50) + button)

    def _advert(self) -> str:
        return self._region("advert", self._note(30))

    def _sharing(self) -> str:
        return self._region("sharing", self._links(2))

    def _form(self) -> str:
        fields = f"<label>{self._text(1, 3)}</label><input><button>{self._text(1, 2)}</button>"
        return self._region("form", self._maybe(0.5, lambda: self._note(25)) + fields)

    def _comments(self) -> str:
        tag = self._random.choice(
            ("div", "li", "article" if self._naming == "tags" else "div")
        )
        author_template = self._random.choice(
            ("<b>{}</b>", "<div><a>{}</a></div>", "<h4>{}</h4>")
        )
        comments = (
            author_template.format(self._text(1, 3))
            + self._repeat("<p>{}</p>", 1, 2, 3, 120)
            for _ in range(self._size(1, 6))
        )
        items = "".join(f"<{tag}>{comment}</{tag}>" for comment in comments)
        return self._region("comments", self._heading() + items)

    def _region(self, region_type: str, inner_html: str) -> str:
        tag, name = (
            self._random.choice(choices.split())
            for choices in PAGE_REGIONS[region_type]
        )
        if self._naming != "tags":
            tag = "form" if region_type == "form" else "div"
        if self._naming == "none" or (
            tag not in ("div", "section") and self._chance(0.7)
        ):
            name = ""
        attribute = "id" if self._chance(0.25) else "class"
        return f'<{tag} {attribute}="{name}" data-main="{int(region_type == "article")}">{inner_html}</{tag}>'

    def _wrapped(
        self,
        inner_html: str,
        probability: float = 0.35,
        class_names: tuple = WRAPPER_CLASSES,
    ) -> str:
        class_name = self._random.choice(class_names) if self._naming != "none" else ""
        return (
            f'<div class="{class_name}">{inner_html}</div>'
            if self._chance(probability)
            else inner_html
        )

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(
            self._maybe(0.5, builder)
            for builder in self._random.sample(builders, len(builders))
        )

    def _maybe(self, probability: float, builder: Callable[[], str]) -> str:
        return builder() if self._chance(probability) else ""

    def _repeat(
        self, template: str, min_count: int, max_count: int, *word_range: int
    ) -> str:
        return "".join(
            template.format(self._text(*word_range))
            for _ in range(self._size(min_count, max_count))
        )

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        indices = range(start, start + self._size(min_words, max_words))
        return escape(" ".join(self._words[i % len(self._words)] for i in indices))

    def _size(self, min_size: int, max_size: int) -> int:
        """Sample a size from the inclusive range, skewed towards small values as on real pages."""
        return min_size + int((max_size - min_size + 1) * self._random.random() ** 2)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
