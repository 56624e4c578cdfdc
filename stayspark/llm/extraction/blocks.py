"""Parse an HTML page into a sequence of leaf text blocks, each with its ancestor tag path.

HTML on the web is rarely well formed, so the parser never raises. Unclosed elements are closed
where a browser would close them, unmatched end tags are ignored, and parsing takes linear time.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
SECTION_TAGS = "article aside dialog figure footer form header main menu nav".split()
BLOCK_TAGS = """address blockquote body button caption center dd details div dl dt fieldset figcaption
    h1 h2 h3 h4 h5 h6 html label legend li ol option p pre section select summary table tbody td
    tfoot th thead tr ul""".split()
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
NON_TEXT_TAGS = set("audio canvas datalist object svg template video".split())

# Keywords in class, id and role attributes that indicate an element's role on the page.
ROLE_KEYWORDS = {
    "content": "article articlebody content entry main post prose story",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "comments": "comment commentlist comments discussion disqus replies reply respond responses",
    "edge": "banner colophon contentinfo copyright foot footer header masthead topbar",
    "form": "login newsletter search signup subscribe",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "side": "aside complementary recommended related share sharing side sidebar social widget",
}
# Classes with these prefixes describe an element's state or topic rather than its role.
_MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

PATH_TOKENS = (*SECTION_TAGS, *(f".{role}" for role in ROLE_KEYWORDS), *BLOCK_TAGS)
TOKEN_BITS = {token: 1 << index for index, token in enumerate(PATH_TOKENS)}
LANDMARK_BITS = (1 << (len(SECTION_TAGS) + len(ROLE_KEYWORDS))) - 1
_ROLE_BITS = {
    word: TOKEN_BITS[f".{role}"]
    for role in ROLE_KEYWORDS
    for word in ROLE_KEYWORDS[role].split()
}
# Layout containers, as opposed to elements that hold running text.
_CONTAINER_TAGS = {*SECTION_TAGS, "", "body", "div", "section"}

# Maps a start tag to the elements it implicitly closes, besides paragraphs and inline elements.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


class Path(NamedTuple):
    """Bitmasks of the ``PATH_TOKENS`` enclosing a block, at three scopes."""

    own: int = 0  # innermost block element
    landmark: int = 0  # innermost element that is a section or has a role
    ancestors: int = 0  # all enclosing elements


class Block(NamedTuple):
    """A text block with HTML entities decoded and whitespace normalized."""

    text: str
    link_share: float
    path: Path
    distance: int  # tree distance from the previous block; 2 for a sibling


class Page(NamedTuple):
    """A page's visible blocks and the language declared on its root element."""

    blocks: list[Block]
    language: str | None


class _Element(NamedTuple):
    tag: str
    block_tag: str
    path: Path
    is_link: bool
    is_hidden: bool
    is_block: bool


def parse_page(html: str) -> Page:
    """Parse HTML into blocks, concatenating inline text and replacing line breaks with spaces.

    Outside running text, any element with a boilerplate role is treated as a ``<div>``.
    """
    parser, position = _PageParser(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            if not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        else:
            parser.open(tag, attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return Page(parser.blocks, parser.language)


def _parse_role_bits(name: str) -> int:
    """The bits of the roles that a class, an id or the tag of a custom element mentions."""
    if name.startswith(_MODIFIER_PREFIXES):
        return 0
    return sum(
        {_ROLE_BITS.get(part.lower(), 0) for part in _NAME_PART_PATTERN.findall(name)}
    )


class _PageParser:
    """Tracks the stack of open elements and accumulates blocks while parsing a page."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.language: str | None = None
        self._stack = [_Element("", "", Path(), False, False, True)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._has_text = False
        self._linked = self._moves = 0

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.is_hidden:
            self._parts.append(text := unescape(text))
            self._has_text = self._has_text or bool(text.strip())
            if element.is_link:
                self._linked += len(text.strip())

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_share = min(self._linked / len(text), 1)
                self.blocks.append(
                    Block(text, link_share, self._stack[-1].path, self._moves)
                )
                self._moves = 0
            self._parts, self._has_text, self._linked = [], False, 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self.end_block()
        is_block = tag in TOKEN_BITS
        if tag in VOID_TAGS or (
            not is_block and attributes.endswith(('"/', "'/", " /"))
        ):
            return
        if is_block:
            self.end_block()
            tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
            while (
                inner_tag := self._stack[-1].block_tag
            ) == "p" or inner_tag in tags_to_close:
                self.close(inner_tag)
        role_bits, is_hidden = (
            self._read_attributes(tag, attributes) if attributes else (0, False)
        )
        if "-" in tag:
            role_bits |= _parse_role_bits(tag)
        _, block_tag, path, in_link, in_hidden, _ = self._stack[-1]
        if not is_block and role_bits & ~TOKEN_BITS[".content"]:
            is_block = block_tag in _CONTAINER_TAGS and not self._has_text
        if is_block:
            block_tag = tag if tag in TOKEN_BITS else "div"
            bits = TOKEN_BITS[block_tag] | role_bits
            self._moves += 1
            path = Path(
                bits, bits & LANDMARK_BITS or path.landmark, bits | path.ancestors
            )
        is_hidden = is_hidden or in_hidden or tag in NON_TEXT_TAGS
        is_link = in_link or tag == "a"
        self._stack.append(_Element(tag, block_tag, path, is_link, is_hidden, is_block))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if not self._open[tag]:
            return
        while True:
            inner_tag = self._stack[-1].tag
            if self._stack[-1].is_block:
                self.end_block()
                self._moves += 1
            self._stack.pop()
            self._open[inner_tag] -= 1
            if inner_tag == tag:
                return

    def _read_attributes(self, tag: str, attributes: str) -> tuple[int, bool]:
        """Return an element's role bitmask and hidden flag. Record the root element's language."""
        pairs = _ATTRIBUTE_PATTERN.findall(attributes)
        values = {name.lower(): value.strip("\"'") for name, value in pairs}
        if tag in ("html", "body"):
            self.language = (
                self.language or values.get("lang") or values.get("xml:lang") or None
            )
            return 0, False
        role_bits = 0
        for attribute in ("class", "id", "role", "itemprop"):
            for name in values.get(attribute, "").split():
                role_bits |= _parse_role_bits(name)
        return role_bits, "hidden" in values or bool(
            _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
        )
