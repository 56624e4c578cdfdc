"""Generate training examples for the block labeller from unlabelled pages.

Pages that use ``<article>`` or ``<main>`` provide weak labels through their markup. Training on
those alone would overfit to these tags, so the sampled words are also used to build synthetic pages
with semantic tags, descriptive class names or plain ``<div>`` elements. Their labels are known by
construction, and they force the model to learn from structural features and context.
"""

from collections.abc import Sequence
from random import Random

from stayspark.llm.extraction.blocks import ROLE_KEYWORDS, TOKEN_BITS, Block, parse_page

Example = tuple[list[Block], list[bool]]

# Semantic HTML tags for the roles that have them.
_SEMANTIC_TAGS = {
    "content": ("article", "main"),
    "edge": ("header", "footer"),
    "form": ("form",),
    "menu": ("nav", "menu"),
    "notice": ("dialog",),
    "side": ("aside",),
}
# Common boilerplate phrases by role.
_BOILERPLATE_PHRASES = {
    "advert": ("Advertisement", "Sponsored", "Buy now and save"),
    "comments": ("Reply", "says:", "wrote 2 days ago", "Comments"),
    "edge": (
        "© 2024 All rights reserved.",
        "Copyright",
        "Privacy policy | Terms of use",
    ),
    "form": ("Subscribe to our newsletter", "Your email address", "Search", "Sign in"),
    "notice": ("We use cookies to improve your experience.", "Accept all cookies"),
    "side": ("Related articles", "Share this", "Most popular", "Read more"),
}
# Sentinel prefix for main-text blocks in synthetic pages, stripped after parsing.
_MARKER = "\ue000"


def _token_mask(tokens: str) -> int:
    return sum(TOKEN_BITS[token] for token in tokens.split())


_BOILERPLATE_BITS = _token_mask(
    "aside button dialog footer form menu nav select"
) | _token_mask(".advert .comments .form .menu .notice .side")


def self_labelled(blocks: list[Block]) -> Example | None:
    """Return the blocks with labels derived from their markup, or None if no article is marked."""
    masks = [
        0 if block.path.ancestors & _BOILERPLATE_BITS else block.path.ancestors
        for block in blocks
    ]
    for landmark in ("article", "main"):
        labels = [bool(ancestors & TOKEN_BITS[landmark]) for ancestors in masks]
        if any(labels):
            return blocks, labels
    return None


class SyntheticPageGenerator:
    """Generates random labelled pages with text sampled from a word list."""

    def __init__(self, words: Sequence[str], seed: int) -> None:
        self._random = Random(seed)
        # Include boilerplate words in articles too, so that no single word determines the label.
        boilerplate_words = " ".join(
            phrase for phrases in _BOILERPLATE_PHRASES.values() for phrase in phrases
        ).split()
        filler = [f"word{index}" for index in range(2000)] + 8 * boilerplate_words
        self._random.shuffle(filler)
        self._words = [
            word for word in (*words, *filler) if word.rstrip(".,").isalnum()
        ]
        self._hint_chance = 1.0

    def draw(self) -> Example:
        """Generate a labelled page, usually an article surrounded by boilerplate."""
        self._hint_chance = self._random.choice((1, 1, 1, 1, 0.7, 0, 0))
        # Some pages have role hints on the article, but on only half or none of the boilerplate.
        no_hint_prob = (
            self._random.choice((0, 0, 0, 0.5, 0.5, 1)) if self._hint_chance == 1 else 0
        )
        boilerplate_prob = self._random.choice((0, 0.2, 0.4, 0.6))
        before = self._some(
            "notice edge menu advert form side", boilerplate_prob, no_hint_prob
        )
        after = self._some(
            "advert side comments form menu edge notice", boilerplate_prob, no_hint_prob
        )
        wrappers = self._random.choice(
            ("", "<body>", "<html><body>", "<html><body><div>")
        )
        # Some web frameworks wrap the whole page in a single form.
        wrappers += "<form>" if self._hint_chance == 1 and self._chance(0.05) else ""
        if not no_hint_prob and self._chance(0.3):
            before += self._random.choice(
                ("<main>", '<div id="content">', "<div>", "<section>")
            )
        is_index_page = (
            self._hint_chance == 1 and after and not no_hint_prob and self._chance(0.1)
        )
        article = "" if is_index_page else self._article()
        blocks = parse_page(wrappers + before + article + after).blocks
        labels = [block.text.startswith(_MARKER) for block in blocks]
        blocks = [block._replace(text=block.text.lstrip(_MARKER)) for block in blocks]
        has_hints = self._hint_chance == 1
        return (
            self.with_texts_swapped(blocks)
            if has_hints and self._chance(0.4)
            else blocks
        ), labels

    def with_texts_swapped(self, blocks: list[Block]) -> list[Block]:
        """Resample texts while keeping paths, so the model learns to trust markup over text."""
        sampled_blocks = self._random.choices(blocks, k=len(blocks))
        return [
            block._replace(text=sampled.text, link_share=sampled.link_share)
            for block, sampled in zip(blocks, sampled_blocks)
        ]

    def _article(self) -> str:
        title = self._block(
            self._random.choice(("h1", "h1", "h2")), _MARKER + self._text(2, 14)
        )
        if self._hint_chance == 1 and self._chance(0.2):
            header_div = f'<div class="entry-header">{title}</div>'
            title = self._random.choice((self._block("header", title), header_div))
        parts = [title] if self._chance(0.75) else []
        # When the markup identifies the article, its text can be atypical, such as a poem.
        use_short_lines = self._hint_chance == 1 and self._chance(0.3)
        nesting_depth = self._random.choice((0, 0, 0, 1, 1, 2))
        for _ in range(self._random.choice((1, 2, 3, 4, 6, 9, 14))):
            passage = (
                self._verses()
                if use_short_lines and self._chance(0.7)
                else self._passage()
            )
            parts.append("<div>" * nesting_depth + passage + "</div>" * nesting_depth)
            if self._hint_chance == 1:
                parts.append(self._some("advert side form menu notice", 0.03))
        if self._chance(0.04):
            num_distinct = 1 if self._hint_chance == 1 else 6
            parts += [self._passage() for _ in range(num_distinct)] * (
                60 // num_distinct
            )
        if self._hint_chance == 1:
            parts.append(
                self._block("footer", self._text(2, 20)) if self._chance(0.15) else ""
            )
            parts.append(self._some("advert side comments form notice", 0.12))
        return self._as("content", "".join(parts))

    def _passage(self) -> str:
        kind = self._random.choice(
            (*"p" * 12, "div", "section", "heading", "list", "quote")
        )
        if kind == "list":
            list_tag, item_tag = self._random.choice(
                (
                    "ul li",
                    "ol li",
                    "dl dd",
                    "dl dt",
                    "table td",
                    "table th",
                    "figure figcaption",
                )
            ).split()
            items = "".join(
                self._block(item_tag, _MARKER + self._text(1, 15)) for _ in self._few()
            )
            return self._block(
                list_tag, f"<tbody><tr>{items}" if list_tag == "table" else items
            )
        link = f" {self._link()}" if self._chance(0.15) else ""
        min_words, max_words = self._random.choice(
            ((1, 8), (8, 40), (20, 90), (40, 250))
        )
        text = (
            _MARKER
            + self._text(min_words, max_words)
            + link
            + ("." if self._chance(0.8) else "")
        )
        if kind == "heading":
            heading = self._block(
                f"h{self._random.randint(2, 6)}", _MARKER + self._text(1, 8)
            )
            return heading + self._block("p", text)
        if kind == "quote":
            return self._block(self._random.choice(("blockquote", "pre")), text)
        return self._block(
            kind, text if self._chance(0.5) or kind == "p" else f"<p>{text}"
        )

    def _verses(self) -> str:
        line = _MARKER + self._text(1, self._random.choice((1, 3, 9)))
        line += self._random.choice(("", "."))
        return self._block("p", line) * self._random.choice((1, 1, 1, 2, 8))

    def _some(self, roles: str, probability: float, no_hint_prob: float = 0) -> str:
        """Generate boilerplate for a random subset of ``roles``, in random order.

        Each section is wrapped in a plain ``<div>`` with probability ``no_hint_prob``.
        """
        sampled_roles = [role for role in roles.split() if self._chance(probability)]
        self._random.shuffle(sampled_roles)
        return "".join(
            self._box(role, self._chance(no_hint_prob)) for role in sampled_roles
        )

    def _box(self, role: str, omit_hint: bool) -> str:
        has_hint = self._hint_chance == 1 and not omit_hint
        html = self._furniture(role, has_hint)
        if has_hint and self._chance(0.025):
            html += f"<p>{self._text(5, 90)}.</p>" * 40
        return self._block("div", html) if omit_hint else self._as(role, html)

    def _furniture(self, role: str, has_hint: bool) -> str:
        links = self._block("ul", "".join(f"<li>{self._link()}" for _ in self._few()))
        if role == "menu":
            return (
                links
                if self._chance(0.7)
                else " | ".join(self._link() for _ in self._few())
            )
        # When the markup provides role hints, boilerplate can resemble article text.
        is_prose = self._hint_chance == 1 and self._chance(0.6)
        phrase = "" if is_prose else self._random.choice(_BOILERPLATE_PHRASES[role])
        line = f"{phrase} {self._text(1, self._random.choice((12, 90)) if is_prose else 6)}"
        line += "." if self._chance(0.4) else ""
        if self._chance(0.8):
            line = self._block(self._random.choice(("p", "p", "div", "h3")), line)
        if is_prose and self._chance(0.3):
            return "".join(f"<p>{self._text(5, 90)}.</p>" for _ in self._few())
        if role == "comments":
            tag = self._random.choice(("div", "li", "article" if has_hint else "div"))
            byline = line if is_prose else f"{self._link()} {phrase}"
            comments = (f"{byline}<p>{self._text(3, 70)}.</p>" for _ in self._few())
            return "".join(self._block(tag, comment) for comment in comments)
        if role in ("form", "notice"):
            control = self._random.choice(("button", "label", "select", "a"))
            return line + self._block(control, self._text(1, 3))
        title = (
            self._block("h1", self._text(1, 4)) if role == "edge" and is_prose else ""
        )
        return (
            (title if self._chance(0.6) else "")
            + line
            + (links if self._chance(0.5) else "")
        )

    def _as(self, role: str, html: str) -> str:
        """Wrap HTML in an element, randomly adding a role hint as a semantic tag or class name."""
        if not self._chance(self._hint_chance):
            return self._block(self._random.choice(("div", "div", "div", "td")), html)
        if role in _SEMANTIC_TAGS and self._chance(0.6):
            return self._block(self._random.choice(_SEMANTIC_TAGS[role]), html)
        tag = self._random.choice(("div", "div", "section"))
        class_name = self._random.choice(("{}", "{}", "{}", "post-{}")).format(
            ROLE_KEYWORDS[role].split()[0]
        )
        inner_html = f'<div class="content">{html}</div>' if self._chance(0.1) else html
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _link(self) -> str:
        return f"<a>{self._text(1, 4)}</a>"

    def _text(self, min_words: int, max_words: int) -> str:
        length = self._random.randint(min_words, max_words)
        start = self._random.randrange(len(self._words) - length)
        return " ".join(self._words[start : start + length])

    def _few(self) -> range:
        return range(self._random.randint(1, 6))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    @staticmethod
    def _block(tag: str, html: str) -> str:
        return f"<{tag}>{html}</{tag}>"
