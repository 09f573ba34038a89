"""Parse an HTML page into leaf text blocks, each with its ancestor tag path."""

import re
import zlib
from dataclasses import dataclass
from html import unescape

# Block-level elements, which delimit text blocks. All other tags are treated as inline.
BLOCK_TAGS = (
    *(
        "html",
        "body",
        "main",
        "article",
        "section",
        "div",
        "nav",
        "aside",
        "header",
        "footer",
    ),
    *(
        "h1",
        "h2",
        "h3",
        "h4",
        "h5",
        "h6",
        "p",
        "pre",
        "blockquote",
        "address",
        "center",
        "hr",
    ),
    *("ul", "ol", "li", "dl", "dt", "dd", "menu", "table", "caption", "tr", "td", "th"),
    *("figure", "figcaption", "details", "summary", "dialog"),
    *("form", "fieldset", "legend", "label", "button", "select", "option"),
)
# Page regions, mapped to the tags and class, id or role keywords that identify them.
CUES = {
    "content": (
        "article",
        "main",
        "content",
        "post",
        "entry",
        "story",
        "text",
        "prose",
    ),
    "menu": (
        "nav",
        "menu",
        "navbar",
        "navigation",
        "breadcrumb",
        "breadcrumbs",
        "pagination",
    ),
    "header": ("header", "masthead", "topbar", "logo", "byline"),
    "footer": ("footer", "copyright", "contentinfo", "legal", "foot"),
    "sidebar": (
        *("aside", "sidebar", "side", "widget", "complementary"),
        *("related", "recommended", "share", "social"),
    ),
    "notice": (
        "dialog",
        "notice",
        "cookie",
        "cookies",
        "consent",
        "alert",
        "popup",
        "modal",
    ),
    "advert": (
        "ad",
        "ads",
        "advert",
        "advertisement",
        "sponsor",
        "sponsored",
        "promo",
        "banner",
    ),
    "form": (
        "form",
        "newsletter",
        "subscribe",
        "signup",
        "login",
        "search",
        "button",
        "select",
    ),
    "comments": ("comments", "comment", "reply", "replies", "discussion", "responses"),
}
# Path vector layout: one bit per ancestor tag and cue, then hash buckets for other names, then a
# second set of tag and cue bits for the block's own element and its nearest cue.
PATH_BITS = 192

_SLOTS = {
    name: slot for slot, name in enumerate([*BLOCK_TAGS, *(f".{cue}" for cue in CUES)])
}
_OWN_BITS_OFFSET = PATH_BITS - len(_SLOTS)
_WORD_TO_CUE = {word: cue for cue, words in CUES.items() for word in words}
# Innermost open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_NON_CONTENT_TAGS = "script|style|title|noscript|template|textarea|iframe|svg"
# Matches comments, non-content elements, tags and declarations, even if truncated at end of input.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|svg\b[^<>]*+(?<=/)>"
    rf"|({_NON_CONTENT_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Cap character references at eight digits: that is already out of range, and Python refuses to
# parse integers with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_QUOTED = re.compile(r"""("[^"]*"|'[^']*')""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An open block element. `chars` counts non-link characters in it and its direct children."""

    tag: str = ""
    parent: "Element | None" = None
    depth: int = 0
    path: int = 0
    cue: str | None = None
    is_hidden: bool = False
    chars: int = 0

    def is_under(self, name: str) -> bool:
        """Return whether a tag or dot-prefixed cue occurs on the path to this element."""
        return bool(self.path >> _SLOTS[name] & 1)

    def path_vector(self) -> bytes:
        """Return the packed vector of `PATH_BITS` bits for a block directly inside this element."""
        own_bits = (
            1 << _SLOTS[name] for name in (self.tag, f".{self.cue}") if name in _SLOTS
        )
        return (self.path | sum(own_bits) << _OWN_BITS_OFFSET).to_bytes(
            PATH_BITS // 8, "little"
        )


@dataclass
class Block:
    """A text block, with the number of elements `closed` and `opened` since the previous block."""

    text: str
    element: Element
    link_chars: int
    closed: int
    opened: int


def extract_text_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed.

    Unmatched end tags are ignored and missing ones are inferred. Runs in linear time.
    """
    parser = _BlockParser()
    leading_text, *tokens = _MARKUP.split(html)
    parser.add_text(leading_text)
    for slash, tag, attributes, text in zip(
        tokens[1::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if tag:
            parser.add_tag(tag.lower(), bool(slash), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


def _is_hidden(attributes: str) -> bool:
    names = _QUOTED.sub("", attributes).lower().replace("=", " ").split()
    return "hidden" in names or bool(_HIDDEN_STYLE.search(attributes))


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._element = Element(parent=Element())
        self._open = dict.fromkeys(BLOCK_TAGS, 0)
        self._pieces: list[str] = []
        self._in_link = False
        self._hidden_spans = 0
        self._link_chars = self._last_depth = self._least_depth = 0

    def add_text(self, text: str) -> None:
        if self._hidden_spans:
            return
        self._pieces.append(
            unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
        )
        if self._in_link:
            self._link_chars += len(text)

    def add_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag in self._open:
            self.end_block()
            if not is_end:
                self._start(tag, attributes)
            elif self._open[tag]:
                self._in_link = False
                while self._close() != tag:
                    pass
        elif tag == "a":
            self._in_link = not is_end
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "span" and (
            self._hidden_spans or (not is_end and _is_hidden(attributes))
        ):
            self._hidden_spans += -1 if is_end else 1

    def end_block(self) -> None:
        element = self._element
        if (
            self._pieces
            and not element.is_hidden
            and (words := "".join(self._pieces).split())
        ):
            text = " ".join(words)
            min_depth = self._least_depth
            link_chars = min(self._link_chars, len(text))
            block = Block(
                text,
                element,
                link_chars,
                self._last_depth - min_depth,
                element.depth - min_depth,
            )
            self.blocks.append(block)
            element.chars += len(text) - link_chars
            element.parent.chars += len(text) - link_chars
            self._last_depth = self._least_depth = element.depth
        self._pieces, self._link_chars, self._hidden_spans = [], 0, 0

    def _start(self, tag: str, attributes: str) -> None:
        while self._element.tag == "p" or self._element.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        if tag == "hr":
            return
        parent = self._element
        names = []
        is_hidden = False
        # Skip <html> and <body>: their classes describe the page layout, and scripts unhide them.
        if attributes and tag not in ("html", "body"):
            values = " ".join(_NAME_ATTRIBUTES.findall(attributes))
            names = [word.lower() for word in _NAME_WORDS.findall(values)]
            is_hidden = _is_hidden(attributes)
        path, cue = parent.path | 1 << _SLOTS[tag], None
        for name in (tag, *names):
            if name in _WORD_TO_CUE:
                cue = _WORD_TO_CUE[name] if cue in (None, "content") else cue
            elif name != tag:
                path |= 1 << len(_SLOTS) + zlib.crc32(name.encode()) % (
                    _OWN_BITS_OFFSET - len(_SLOTS)
                )
        if cue:
            path |= 1 << _SLOTS[f".{cue}"]
        inherited = cue or parent.cue, is_hidden or parent.is_hidden
        self._element = Element(tag, parent, parent.depth + 1, path, *inherited)
        self._open[tag] += 1

    def _close(self) -> str:
        closed, self._element = self._element, self._element.parent
        self._open[closed.tag] -= 1
        self._least_depth = min(self._least_depth, self._element.depth)
        return closed.tag
