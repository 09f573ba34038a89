"""Synthetic training pages for the block labeller, built from corpus words in random layouts.

Crawls are rarely labelled, and training only on pages with semantic markup does not generalize to
other layouts. Here the main text is known by construction, and page sections are identified by
tag, by class or not at all.
"""

import random
import string
from html import escape

from aulastat.llm.html_blocks import CUES

# The semantic HTML tag for each page section, where one exists.
_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
# Typical boilerplate phrases for each page section.
_PHRASES = {
    "menu": ("Home", "About us", "Contact", "News", "Next page", "Skip to content"),
    "header": ("Sign in", "Posted by admin on Monday", "5 min read"),
    "footer": (
        "Copyright 2020. All rights reserved.",
        "Privacy policy",
        "Terms of use",
    ),
    "sidebar": (
        "Related articles",
        "Most read",
        "Share this",
        "Follow us",
        "Read more",
    ),
    "notice": (
        "We use cookies to improve your experience.",
        "Accept all",
        "Enable JavaScript",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save"),
    "form": ("Subscribe to our newsletter", "Your email address", "Search", "Submit"),
    "comments": ("Comments", "Reply", "Leave a comment", "2 days ago"),
}

# An HTML string and one label per block, which is True for main text.
HtmlFragment = tuple[str, list[bool]]


class SyntheticPage:
    """A randomly generated page. `labels` has one entry for each block in `html`."""

    def __init__(self, words: list[str], seed: int):
        self._random = random.Random(seed)
        self._words = words or ["word"]
        self._tagged = self._random.choice((0.0, 0.5, 1.0))
        self._named = self._random.choice((0.0, 0.6, 1.0, 1.0))
        self._linked = self._random.choice((0.0, 0.0, 0.3))
        maybe = self._maybe
        column = [self._article(), maybe(0.2, self._advert), maybe(0.3, self._sidebar)]
        column += [maybe(0.5, self._comments), maybe(0.2, self._form)]
        column = self._wrapper(*column, tags=("main", "div", "section", "td"))
        middle = self._wrapper(
            maybe(0.3, self._sidebar), column, maybe(0.4, self._sidebar)
        )
        top = [
            maybe(0.3, self._notice),
            maybe(0.6, self._header),
            maybe(0.6, self._menu),
        ]
        bottom = [
            maybe(0.2, self._form),
            maybe(0.8, self._footer),
            maybe(0.2, self._notice),
        ]
        parts = [*top, maybe(0.4, self._advert), middle, *bottom]
        if self._chance(0.08):
            parts = [self._article()] if self._chance(0.5) else self._paragraphs()
        elif self._chance(0.08):
            parts = [
                _tagged(
                    "table", *(_tagged("tr", _tagged("td", part)) for part in parts)
                )
            ]
        page = (
            _tagged("html", _tagged("body", *parts))
            if self._chance(0.9)
            else _concat_fragments(*parts)
        )
        self.html, self.labels = page

    def _article(self) -> HtmlFragment:
        title = self._maybe(0.75, lambda: self._prose("h1", 2, 14, True))
        if self._chance(0.2):
            title = _tagged(
                "header", title, self._maybe(0.6, lambda: self._line("header", "p", 8))
            )
        body = self._paragraphs()
        for _ in range(self._random.choice((0, 0, 1, 2))):
            make_boilerplate = self._random.choice(
                (self._advert, self._sidebar, self._form, self._notice)
            )
            body.insert(self._random.randint(0, len(body)), make_boilerplate())
        if self._chance(0.3):
            body = [self._part("content", *body, tagged=False)]
        elif self._chance(0.2):
            body = [
                _tagged("section", *body[i : i + 3]) for i in range(0, len(body), 3)
            ]
        trailing_parts = self._maybe(0.1, self._footer), self._maybe(
            0.15, self._comments
        )
        return self._part("content", title, *body, *trailing_parts)

    def _paragraphs(self) -> list[HtmlFragment]:
        tag = "p" if self._chance(0.8) else "div"
        max_words = self._random.choice((6, 20, 60, 150, 150))
        if self._chance(0.12):
            return [(self._text(1, max_words), [True])]
        body = []
        for _ in range(self._random.choice((1, 2, 3, 4, 6, 9, 14))):
            body.append(self._prose(tag, 1, max_words, True))
            if self._chance(0.2):
                extra_tag = self._random.choice(
                    ("h2", "h2", "h3", "h4", "blockquote", "pre", "p")
                )
                body.append(
                    self._prose(extra_tag, 1, 8 if extra_tag[0] == "h" else 40, True)
                )
            if self._chance(0.12):
                body.append(self._listing())
        return body

    def _listing(self) -> HtmlFragment:
        *outer_tags, item_tag = self._random.choice(
            (
                "ul li",
                "ol li",
                "dl dd",
                "table tr td",
                "table tr th",
                "blockquote p",
                "div p",
            )
        ).split()
        fragment = _concat_fragments(
            *self._several(1, 5, lambda: self._prose(item_tag, 1, 30, True))
        )
        for tag in reversed(outer_tags):
            fragment = _tagged(tag, fragment)
        return fragment

    def _menu(self) -> HtmlFragment:
        return self._part("menu", self._links("menu", 3))

    def _header(self) -> HtmlFragment:
        site_name = self._line("header", self._random.choice(("h1", "div", "p")), 5)
        tagline = self._maybe(0.4, lambda: self._line("header", "p", 20))
        return self._part("header", site_name, tagline, self._maybe(0.5, self._menu))

    def _footer(self) -> HtmlFragment:
        links = self._maybe(0.4, lambda: self._links("footer", 3))
        copyright_notice = _tagged("span", (f"© {self._text(1, 20)}", [False]))
        footer_text = (
            copyright_notice if self._chance(0.4) else self._remarks("footer", 40)
        )
        return self._part("footer", links, footer_text)

    def _sidebar(self) -> HtmlFragment:
        heading = self._heading("sidebar")
        if self._chance(0.5):
            return self._part("sidebar", heading, self._links("sidebar", 10))
        teaser = self._wrapper(self._remarks("sidebar", 80), tags=("div", "article"))
        return self._part("sidebar", heading, teaser)

    def _notice(self) -> HtmlFragment:
        button = self._maybe(0.5, lambda: self._line("notice", "button", 2))
        return self._part("notice", self._remarks("notice", 50), button)

    def _advert(self) -> HtmlFragment:
        return self._part("advert", self._remarks("advert", 40))

    def _form(self) -> HtmlFragment:
        tags = self._random.sample(("h3", "p", "label", "option", "button"), 2)
        lines = (self._line("form", tag, 30 if tag == "p" else 6) for tag in tags)
        return self._part("form", *lines)

    def _comments(self) -> HtmlFragment:
        tag = self._random.choice(("div", "div", "li", "article", ""))
        has_author = self._chance(0.7)
        class_name = self._name("comments") if self._chance(0.7) else ""

        def make_comment() -> HtmlFragment:
            author = (
                self._line("comments", "div", 4) if has_author else _concat_fragments()
            )
            body = self._several(1, 2, lambda: self._prose("p", 3, 120, False))
            return (
                _tagged(tag, author, *body, name=class_name)
                if tag
                else _concat_fragments(author, *body)
            )

        heading = self._heading("comments")
        return self._part("comments", heading, *self._several(1, 5, make_comment))

    def _heading(self, cue: str) -> HtmlFragment:
        return self._maybe(
            0.6, lambda: self._line(cue, f"h{self._random.randint(2, 4)}", 4)
        )

    def _links(self, cue: str, max_words: int) -> HtmlFragment:
        links = self._several(2, 6, lambda: self._line(cue, "a", max_words))
        if self._chance(0.3):
            return _tagged("div", (" | ".join(html for html, _ in links), [False]))
        return _tagged("ul", *(_tagged("li", link) for link in links))

    def _remarks(self, cue: str, max_words: int) -> HtmlFragment:
        if self._chance(0.4):
            return self._line(
                cue, self._random.choice(("span", "span", "a")), max_words
            )
        return _concat_fragments(
            *self._several(1, 2, lambda: self._line(cue, "p", max_words))
        )

    def _line(self, cue: str, tag: str, max_words: int) -> HtmlFragment:
        if self._chance(0.25):
            return _tagged(tag, (self._random.choice(_PHRASES[cue]), [False]))
        return self._prose(tag, 1, max_words, False)

    def _prose(
        self, tag: str, min_words: int, max_words: int, is_main: bool
    ) -> HtmlFragment:
        link = f"<a>{self._text(1, 5)}</a> " if self._chance(self._linked) else ""
        return _tagged(tag, (link + self._text(min_words, max_words), [is_main]))

    def _text(self, min_words: int, max_words: int) -> str:
        num_words = min_words + int(
            (max_words - min_words + 1) * self._random.random() ** 1.5
        )
        start = self._random.randrange(len(self._words))
        punctuation = "." if max_words > 10 and self._chance(0.8) else ""
        return escape(" ".join(self._words[start : start + num_words])) + punctuation

    def _part(
        self, cue: str, *fragments: HtmlFragment, tagged: bool = True
    ) -> HtmlFragment:
        if tagged and cue in _TAGS and self._chance(self._tagged):
            return _tagged(
                _TAGS[cue],
                *fragments,
                name=self._name(cue) if self._chance(0.3) else "",
            )
        [tag] = self._random.choices(("div", "section", "td"), (6, 2, 1))
        return _tagged(tag, *fragments, name=self._name(cue))

    def _wrapper(
        self, *fragments: HtmlFragment, tags: tuple[str, ...] = ("div",)
    ) -> HtmlFragment:
        """Randomly add a wrapper element. As on real pages, its class may describe only one child."""
        [cue] = self._random.choices(
            ("content", "sidebar", "form", ""), (8, 1, 0.5, 12)
        )
        wrapped = _tagged(self._random.choice(tags), *fragments, name=self._name(cue))
        return wrapped if self._chance(0.5) else _concat_fragments(*fragments)

    def _name(self, cue: str) -> str:
        noise = "".join(
            self._random.choices(string.ascii_lowercase, k=6)
        ) * self._chance(0.5)
        include_cue = cue and self._chance(self._named)
        return f"{noise} {self._random.choice(CUES[cue])}" if include_cue else noise

    def _several(self, min_count: int, max_count: int, factory) -> list[HtmlFragment]:
        return [factory() for _ in range(self._random.randint(min_count, max_count))]

    def _maybe(self, probability: float, factory) -> HtmlFragment:
        return factory() if self._chance(probability) else _concat_fragments()

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _concat_fragments(*fragments: HtmlFragment) -> HtmlFragment:
    return "".join(html for html, _ in fragments), [
        label for _, labels in fragments for label in labels
    ]


def _tagged(tag: str, *fragments: HtmlFragment, name: str = "") -> HtmlFragment:
    html, labels = _concat_fragments(*fragments)
    attribute = f' class="{name}"' if name else ""
    return f"<{tag}{attribute}>{html}</{tag}>", labels
