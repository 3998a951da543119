"""Generate training labels for page blocks without manual annotation.

Many pages identify the article in their markup, so labels can be derived from it directly. To help
the model generalize beyond those pages, their text is also reused in synthetic layouts, where each
section is identified by a semantic tag, by a class name, or not at all.
"""

import html
import random
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import compress

from meterlake.llm.html_blocks import Element, Leaf, parse_leaves

# Common selectors for each page section: tag names, or dot-prefixed id, class and role tokens.
CONTENT_SELECTORS = {
    "article": "article .article .post .entry .story".split(),
    "main": "main .main .content .primary".split(),
}
BOILERPLATE_SELECTORS = {
    "menu": "nav menu .nav .navbar .navigation .menu .breadcrumb .breadcrumbs .pagination".split(),
    "header": "header .header .masthead .topbar .logo".split(),
    "footer": "footer .footer .foot .contentinfo .copyright .legal".split(),
    "sidebar": "aside .aside .sidebar .side .complementary .widget .related .teaser".split(),
    "notice": "dialog .cookie .cookies .consent .gdpr .notice .alert .modal .popup".split(),
    "advert": ".ad .ads .advert .advertisement .banner .sponsor .sponsored .promo".split(),
    "form": "form .form .search .newsletter .subscribe .signup .login".split(),
    "comments": ".comment .comments .reply .replies .responses .discussion".split(),
    "tools": ".share .sharing .social .tags .byline .meta".split(),
}
# Typical phrases for each type of boilerplate section.
BOILERPLATE_PHRASES = {
    "footer": [
        "© 2024 All rights reserved.",
        "Copyright · Privacy · Terms of use · Contact",
    ],
    "sidebar": ["Related articles", "Most read", "You may also like", "About us"],
    "notice": [
        "We use cookies to improve your experience.",
        "Please accept our privacy policy.",
    ],
    "advert": ["Advertisement", "Sponsored:", "Buy now!"],
    "form": ["Subscribe to our newsletter", "Search", "Sign in", "Your email address"],
    "comments": ["Comments", "Leave a reply", "12 responses"],
    "tools": ["Share this", "Tags:", "Posted by"],
}
NEUTRAL_NAMES = (
    "box col column container grid inner item layout page row section text wrap".split()
)

_BOILERPLATE_NAMES = frozenset(
    name for names in BOILERPLATE_SELECTORS.values() for name in names
)
_WRAPPER_SHARE = 0.9
_LINK_SHARE = 0.8
_MAIN_TEXT_MARKER = ""

LabelledPage = tuple[list[Leaf], list[bool]]


def labels_from_markup(leaves: Sequence[Leaf]) -> list[bool] | None:
    """Return whether each leaf is article content according to the markup.

    Returns None unless exactly one article element contains non-boilerplate prose and it holds at
    least half of that prose, since teasers and comments are often marked up as articles too.
    """
    boilerplate_ancestors = [
        set(_iter_boilerplate_ancestors(leaf.element)) for leaf in leaves
    ]
    # Ignore page-wide wrappers, such as an enclosing form: they don't indicate boilerplate.
    leaf_counts = Counter(
        ancestor for ancestors in boilerplate_ancestors for ancestor in ancestors
    )
    is_prose = [
        leaf.link_share < _LINK_SHARE
        and all(
            leaf_counts[ancestor] > _WRAPPER_SHARE * len(leaves)
            for ancestor in ancestors
        )
        for leaf, ancestors in zip(leaves, boilerplate_ancestors)
    ]
    articles = [_find_article_ancestor(leaf.element) for leaf in leaves]
    text_lengths = Counter()
    for leaf, article in compress(zip(leaves, articles), is_prose):
        text_lengths[article] += len(leaf.text)
    if (
        len(text_lengths.keys() - {None}) != 1
        or 2 * text_lengths[None] > text_lengths.total()
    ):
        return None
    return [prose and article is not None for prose, article in zip(is_prose, articles)]


def generate_page(words: Sequence[str], seed: int) -> LabelledPage:
    """Generate a random page from spans of ``words`` and return its leaves and labels."""
    leaves = parse_leaves(_SyntheticPage(words, seed).page())
    clean_leaves = [
        leaf._replace(text=leaf.text.lstrip(_MAIN_TEXT_MARKER)) for leaf in leaves
    ]
    return clean_leaves, [leaf.text.startswith(_MAIN_TEXT_MARKER) for leaf in leaves]


def _find_article_ancestor(element: Element | None) -> Element | None:
    """Return the outermost ancestor (or the element itself) that matches an article selector."""
    article = None
    while element:
        if any(selector in element.names for selector in CONTENT_SELECTORS["article"]):
            article = element
        element = element.parent
    return article


def _iter_boilerplate_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        matched_selectors = _BOILERPLATE_NAMES.intersection(element.names)
        in_article = any(
            selector in element.path for selector in CONTENT_SELECTORS["article"]
        )
        if matched_selectors.difference(
            BOILERPLATE_SELECTORS["header"] if in_article else ()
        ):
            yield element
        element = element.parent


class _SyntheticPage:
    """Builder for a random HTML page. Article blocks are prefixed with ``_MAIN_TEXT_MARKER``."""

    def __init__(self, words: Sequence[str], seed: int) -> None:
        self._words = words
        self._rng = random.Random(seed)
        self._styles = self._rng.choice(
            [["tag"], ["class"], ["none"], ["tag", "class", "none"]]
        )
        self._paragraph = self._rng.choice(["p", "p", "p", "div"])
        self._wrappers = self._rng.choices([0, 1, 2], [12, 1, 1])[0]
        self._uses_breaks, self._is_table = (
            self._rng.random() < 0.08,
            self._rng.random() < 0.2,
        )
        # Probability that a section has no wrapper element. In table layouts, the cell acts as one.
        self._bareness = 0.7 if self._is_table else 0.25

    def page(self) -> str:
        rng = self._rng
        maybe = self._some
        wrap = self._box
        content = maybe(0.97, self._article) + maybe(
            0.2, self._tools, self._advert, self._sidebar
        )
        content += maybe(0.3, self._lookalike, self._comments, self._lookalike) + maybe(
            0.1, self._form
        )
        columns = [
            self._maybe_box("main", content),
            maybe(0.5, self._sidebar),
            maybe(0.15, self._menu),
        ]
        columns += maybe(0.3, self._lookalike), maybe(self._bareness, self._remark)
        rng.shuffle(columns)
        top = maybe(0.2, self._notice) + maybe(0.6, self._header, self._menu)
        top += maybe(0.25, self._advert, self._notice)
        bottom = maybe(self._bareness, self._remark) or maybe(0.85, self._footer)
        bottom += maybe(0.15, self._notice)
        if self._is_table:
            body = f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>"
        else:
            body = (
                top
                + rng.choice(["".join(columns), wrap("", "".join(columns))])
                + bottom
            )
        return f"<html><body>{rng.choice([body, body, wrap('', body)])}</body></html>"

    def _article(self) -> str:
        rng, maybe = self._rng, self._some
        title = self._main(rng.choice(["h1", "h1", "h2"]), 2, 12)
        title = rng.choice([title, title, title, "", f"<header>{title}</header>"])
        sections = [
            "".join(self._passage() for _ in range(rng.choice([1, 2, 3, 6])))
            + maybe(0.1, self._advert, self._sidebar, self._form)
            + maybe(0.35, self._lookalike)
            for _ in range(rng.choice([1, 1, 2, 3]))
        ]
        if rng.random() < 0.25:
            sections = [self._box("", section) for section in sections]
        boilerplate = maybe(0.12, self._tools, self._footer, self._comments)
        content = title + maybe(0.1, self._tools) + "".join(sections) + boilerplate
        return self._maybe_box("article", content)

    def _passage(self) -> str:
        rng, main_block = self._rng, self._main
        item_range = range(rng.randint(2, 4))
        block_builders = [
            lambda: main_block(rng.choice(["h2", "h3"]), 1, 8),
            lambda: "<{0}>{1}</{0}>".format(
                rng.choice(["ul", "ol"]),
                "".join(main_block("li", 2, 40) for _ in item_range),
            ),
            lambda: f"<blockquote>{main_block('p', 5, 80)}</blockquote>",
            lambda: main_block(rng.choice(["pre", "blockquote"]), 3, 80),
            lambda: f"<table><tr>{''.join(main_block('td', 1, 20) for _ in item_range)}</tr></table>",
        ]
        prefix = self._some(0.25, rng.choice(block_builders))
        min_words = rng.choice([1, 20, 20])
        if self._uses_breaks:
            return f"{prefix}{_MAIN_TEXT_MARKER}{self._text(min_words, 200)}<br><br>"
        paragraph = main_block(self._paragraph, min_words, 200)
        return prefix + "<div>" * self._wrappers + paragraph + "</div>" * self._wrappers

    def _menu(self) -> str:
        return self._box("menu", self._links(1, 2))

    def _header(self) -> str:
        site_name = self._line(["div", "h1", "a"], 1, 4)
        tagline = self._some(0.4, lambda: self._line(["p"], 3, 20))
        return self._box(
            "header", site_name + tagline + self._some(0.3, self._menu, self._form)
        )

    def _footer(self) -> str:
        note = self._line(["p", "div", "span"], 2, 60, "footer")
        return self._box("footer", self._some(0.4, lambda: self._links(1, 3)) + note)

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            link = self._some(0.7, lambda: f"<h4>{self._line(['a'], 2, 9)}</h4>")
            return self._box(
                section_type if link else "", link + self._line(["p"], 8, 70)
            )

        section_type = self._rng.choice(["", "", "article"])
        teasers = "".join(build_teaser() for _ in range(self._rng.randint(1, 3)))
        content = self._rng.choice(
            [teasers, self._links(1, 10), self._line(["p"], 10, 70)]
        )
        return self._box("sidebar", self._heading("sidebar") + content)

    def _notice(self) -> str:
        text = self._line(["p", "span"], 5, 50, "notice")
        return self._box(
            "notice", text + self._some(0.5, lambda: self._line(["a"], 1, 2))
        )

    def _advert(self) -> str:
        return self._box("advert", self._line(["a", "a", "span", "p"], 2, 30, "advert"))

    def _form(self) -> str:
        return self._box("form", self._line(["label", "p"], 1, 20, "form"))

    def _tools(self) -> str:
        return self._box(
            "tools", self._line(["span"], 1, 2, "tools") + self._links(1, 1)
        )

    def _comments(self) -> str:
        author_tags = self._rng.choice(
            [["b"], ["span"], ["a"], ["div"], ["h4"], ["cite"]]
        )
        section_type = self._rng.choice(["comments", ""])
        n_comments = self._rng.randint(1, 5)
        comments = (
            self._box(
                section_type,
                self._line(author_tags, 1, 4) + self._line([self._paragraph], 4, 120),
            )
            for _ in range(n_comments)
        )
        template = self._rng.choice(
            ["{}", "{}", "{}", "<li>{}</li>", "<article>{}</article>"]
        )
        thread = "".join(map(template.format, comments))
        return self._box("comments", self._heading("comments") + thread)

    def _lookalike(self) -> str:
        """Generate a hard negative: prose that differs from article text only in its markup."""
        rng = self._rng
        paragraphs = (
            self._line([self._paragraph], 5, 150) for _ in range(rng.randint(1, 3))
        )
        content = rng.choice(["".join(paragraphs), self._text(3, 100)])
        return self._box(
            rng.choice([*BOILERPLATE_PHRASES]), content, ["tag", "class", "class"]
        )

    def _remark(self) -> str:
        """Generate a line with no identifying markup, such as a copyright notice."""
        text = f"{self._text(3, 30)} {self._some(0.3, lambda: self._line(['a'], 1, 5))}"
        return text if self._is_table else f"<div>{text}</div>"

    def _heading(self, section_type: str) -> str:
        return self._some(
            0.6, lambda: self._line(["h2", "h3", "h4"], 1, 3, section_type)
        )

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            self._line(["a"], min_words, max_words)
            for _ in range(self._rng.randint(2, 6))
        ]
        return self._rng.choice([" ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>"])

    def _maybe_box(self, section_type: str, content: str) -> str:
        return (
            content
            if self._rng.random() < self._bareness
            else self._box(section_type, content)
        )

    def _box(self, section_type: str, content: str, styles: Sequence[str] = ()) -> str:
        rng = self._rng
        selectors = (CONTENT_SELECTORS | BOILERPLATE_SELECTORS).get(section_type, [])
        style = rng.choice(styles or self._styles)
        if selectors and style == "tag" and selectors[0][0] != ".":
            return f"<{selectors[0]}>{content}</{selectors[0]}>"
        class_names = rng.sample(NEUTRAL_NAMES, rng.choice([0, 0, 1]))
        if selectors and style != "none":
            class_names.append(
                rng.choice(
                    [selector[1:] for selector in selectors if selector[0] == "."]
                )
            )
        tag = rng.choice(["div", "div", "div", "section"])
        return f'<{tag} class="{" ".join(class_names)}">{content}</{tag}>'

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        inline = self._some(0.2, lambda: self._line(["a", "b", "em"], 1, 3))
        return f"<{tag}>{_MAIN_TEXT_MARKER}{self._text(min_words, max_words)} {inline}</{tag}>"

    def _line(
        self,
        tags: Sequence[str],
        min_words: int,
        max_words: int,
        section_type: str = "",
    ) -> str:
        tag = self._rng.choice(tags)
        text = self._text(min_words, max_words)
        if section_type and self._rng.random() < 0.4:
            text = f"{self._rng.choice(BOILERPLATE_PHRASES[section_type])} {text if max_words > 3 else ''}"
        return f"<{tag}>{text}</{tag}> "

    def _text(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self._rng.random())
        start = self._rng.randrange(len(self._words))
        period = self._rng.choices([n_words, 2], [30, 1])[0]
        words = (
            self._words[(start + i % period) % len(self._words)] for i in range(n_words)
        )
        return html.escape(" ".join(words))

    def _some(self, probability: float, *builders) -> str:
        """Call each builder independently with the given probability and concatenate the output."""
        return "".join(
            build() for build in builders if self._rng.random() < probability
        )
