"""Event-driven HTML parser that produces text lines and their enclosing block elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML elements grouped by role.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset(
    """p pre blockquote address ul ol li dl dt dd table thead tbody tfoot tr th caption figure
    figcaption details summary hgroup section""".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form fieldset dialog".split()
)
_CONTAINER_TAGS = frozenset("html body main article div center td".split())
_BLOCK_TAGS = TEXT_BLOCKS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_SKIPPED_TAGS = frozenset(
    """title script style noscript template svg iframe object canvas audio video button select
    textarea""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role that commonly indicate boilerplate, followed by layout-only words
# that are ignored when matching.
_BOILERPLATE_WORDS = frozenset(
    """comment comments commentlist reply replies respond disqus nav navbar navigation menu menubar
    topbar toolbar breadcrumb breadcrumbs pagination pager header masthead footer contentinfo
    copyright sidebar aside complementary widget related recommended share sharing social cookie
    cookies consent gdpr notice alert banner popup modal dialog newsletter subscribe signup login
    search ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored
    promo""".split()
)
_LAYOUT_WORDS = frozenset(
    """top bottom left right site user reader area bar block box container list section slot
    wrapper""".split()
)

# Text weights for blocks whose class, id or role fully or partially matches the boilerplate words.
NAMED, PARTLY_NAMED = 0.01, 0.5

# Captions that commonly introduce comment sections and ads.
_COMMENTS_CAPTION = re.compile(
    r"(\d+ |all |top |user |readers?'? )?(comments?|replies|responses)( \(?\d+\)?)?:?"
    r"|(leave|add|post) a (comment|reply):?|join the (discussion|conversation)",
    re.IGNORECASE,
)
_ADVERT_CAPTION = re.compile(
    r"advertisements?:?|sponsored( content| links)?:?", re.IGNORECASE
)

_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Block:
    """A block element spanning the line range [`first`, `end`).

    `worth` is the weight of its text, based only on its own tag and attributes.
    """

    tag: str
    parent: "Block | None"
    first: int
    end: int = 0
    worth: float = 1

    def __contains__(self, line_number: int | None) -> bool:
        return line_number is not None and self.first <= line_number < self.end

    @property
    def line_count(self) -> int:
        return self.end - self.first

    def lineage(self) -> list["Block"]:
        """Return this block and its ancestors, innermost first."""
        blocks = [self]
        while blocks[-1].parent:
            blocks.append(blocks[-1].parent)
        return blocks


@dataclass(frozen=True)
class Line:
    """The text between two line breaks, with its link text length and start tag count.

    `titular` is true if the line makes up more than half of the page title.
    """

    text: str
    linked: int
    tags: int
    block: Block
    titular: bool

    @property
    def heads_comments(self) -> bool:
        return bool(_COMMENTS_CAPTION.fullmatch(self.text))

    @property
    def heads_advert(self) -> bool:
        return bool(_ADVERT_CAPTION.fullmatch(self.text))


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Parse HTML into visible lines and blocks, both in document order. Accepts any string."""
    parser = _LineParser()
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._block = Block("body", None, 0)
        self.lines, self.blocks = [], [self._block]
        self._open: list[tuple[str, bool]] = []
        self._open_counts = Counter()
        self._title = ""
        self._anchor_is_link = False
        self._parts = []
        self._linked = 0
        self._tags = 0
        self._unread = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close_through(self._block.tag)
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_line()
        # Don't count tags inside `<pre>`: syntax highlighting is unrelated to page layout.
        self._tags = 0 if tag == "body" else self._tags + (not self._open_counts["pre"])
        if tag not in _VOID_TAGS:
            self._open_element(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if self._open_counts[tag]:
            self._close_through(tag)
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if self._open_counts["title"] and not self._title:
            self._title = " ".join(data.split())
        if not self._unread:
            self._parts.append(data)
            if self._open_counts["a"] and self._anchor_is_link:
                self._linked += len(" ".join(data.split())) + 1

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment regardless of its contents, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_through(self._open[-1][0])
        self._end_line()
        self._block.end = len(self.lines)

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        is_skipped = tag in _SKIPPED_TAGS
        if tag in ("html", "body"):
            attributes = {}
        elif attributes:
            is_skipped |= (
                "hidden" in attributes or attributes.get("aria-hidden") == "true"
            )
            is_skipped |= bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        if tag == "a":
            self._anchor_is_link = "href" in attributes or not attributes.keys() & {
                "name",
                "id",
            }
        if tag in _BLOCK_TAGS:
            self._block = Block(
                tag,
                self._block,
                len(self.lines),
                worth=_element_weight(tag, attributes),
            )
            self.blocks.append(self._block)
        self._open.append((tag, is_skipped))
        self._open_counts[tag] += 1
        self._unread += is_skipped

    def _close_through(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, is_skipped = self._open.pop()
            self._open_counts[closed_tag] -= 1
            self._unread -= is_skipped
            if closed_tag in _BLOCK_TAGS:
                self._end_line()
                self._block.end = len(self.lines)
                self._block = self._block.parent

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            matches_title = 2 * len(text) > len(self._title) and text in self._title
            link_length = min(self._linked, len(text))
            tag_count = max(self._tags, 1)
            self.lines.append(
                Line(text, link_length, tag_count, self._block, matches_title)
            )
            self._tags = 0
        self._parts, self._linked = [], 0


def _element_weight(tag: str, attributes: dict[str, str]) -> float:
    if tag in _BOILERPLATE_TAGS:
        return 0
    weight = 1
    for attribute in attributes.keys() & {
        "class",
        "id",
        "role",
        "itemprop",
        "aria-label",
    }:
        # Section and heading IDs are title slugs, so they may contain boilerplate words by chance.
        is_slug = attribute == "id" and (tag == "section" or tag in HEADINGS)
        for name in attributes[attribute].split():
            words = (
                set(map(str.lower, _NAME_WORD_PATTERN.findall(name))) - _LAYOUT_WORDS
            )
            if words & _BOILERPLATE_WORDS and not (is_slug and words != {"comments"}):
                weight = min(
                    weight, NAMED if words <= _BOILERPLATE_WORDS else PARTLY_NAMED
                )
    return weight
