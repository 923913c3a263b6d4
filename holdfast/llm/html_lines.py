"""Parse a web page into lines of text using the standard library's event-based HTML parser.

A line is the text between two block boundaries, regardless of line wrapping in the HTML source.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
CONTAINERS = frozenset("article body center div form html main section td".split())
LANDMARKS = frozenset({"article", "main"})

_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_OTHER_BLOCKS = frozenset(
    "address br details dl fieldset figure hgroup hr ol summary table tr ul".split()
)
_BLOCKS = PROSE | CONTAINERS | _BOILERPLATE_TAGS | _OTHER_BLOCKS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text is not visible page content.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_CONTROLS = frozenset("button input select textarea".split())
# These start tags implicitly close an open element with the same tag if only inline markup separates them.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# ARIA roles and class/id keywords that identify boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright disclaimer footer gdpr header login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget
    """.split())
# Prefixes of modifier classes ("has-sidebar", "tag-social"), which do not identify the element's own role.
_MODIFIER_WORDS = frozenset("category has is no tag with without".split())
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])").findall
_HIDDEN_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
).search
# The parser raises on character references with thousands of digits. Truncating them is safe because
# eight significant digits already exceed the Unicode range.
_OVERLONG_CHAR_REF = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MAX_LINK_DENSITY = 0.7


@dataclass(eq=False)
class Element:
    """A block element spanning the page's lines from ``start`` (inclusive) to ``stop`` (exclusive)."""

    tag: str
    classes: str
    parent: "Element | None"
    is_furniture: bool
    start: int
    stop: int = 0
    has_control: bool = False

    @property
    def kind(self) -> tuple[str, str]:
        return self.tag, self.classes

    def holds(self, line_no: int) -> bool:
        return self.start <= line_no < self.stop


@dataclass
class Line:
    text: str
    element: Element
    tags: int
    link_chars: int

    @property
    def is_mostly_links(self) -> bool:
        return self.link_chars > _MAX_LINK_DENSITY * len(self.text)


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and block elements. The root element comes first, and parents precede children."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHAR_REF.sub(r"&#\1", html))
    parser.close()
    return parser.lines, parser.elements


def _resolve_semantic_tag(tag: str, attributes: dict[str, str | None]) -> str:
    """Map a generic container to a landmark tag by its ARIA role or microdata, falling back to ``tag``."""
    role = (
        "main"
        if attributes.get("itemprop") == "articleBody"
        else attributes.get("role")
    )
    return role if role in LANDMARKS and tag in ("div", "section") else tag


def _has_boilerplate_attributes(attributes: dict[str, str | None]) -> bool:
    if (
        attributes.get("role") in _BOILERPLATE_ROLES
        or attributes.get("aria-hidden") == "true"
    ):
        return True
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = [word.lower() for word in _NAME_WORDS(name)]
        if not _BOILERPLATE_WORDS.isdisjoint(words) and words[0] not in _MODIFIER_WORDS:
            return True
    return False


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.block = Element("html", "", None, False, 0)
        self.elements = [self.block]
        self.lines: list[Line] = []
        # One entry per open tag: (tag, enclosing block, whether its text is hidden).
        self.stack: list[tuple[str, Element, bool]] = []
        self.open_tags = Counter()
        self.hidden = 0
        self.parts: list[str] = []
        self.tags = self.link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCKS
        if is_block and tag != "br" and self.block.tag == "p":
            self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and (self.block.tag == tag or not is_block):
            self._close(tag)
        if is_block:
            self._end_line()
        self.tags += 1
        self.block.has_control |= tag in _CONTROLS
        if tag in _VOID_TAGS:
            return

        attributes = dict(attrs)
        is_hidden = (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE(attributes.get("style") or ""))
        )
        # Skip headings: their ids and classes often mirror the heading text, which can match any keyword.
        has_boilerplate_attrs = (
            bool(attributes)
            and tag not in HEADINGS
            and _has_boilerplate_attributes(attributes)
        )
        # Inside <pre>, classes such as "comment" are for syntax highlighting.
        is_hidden = is_hidden or (
            has_boilerplate_attrs
            and tag in ("a", "ins", "span")
            and not self.open_tags["pre"]
        )
        self.stack.append((tag, self.block, is_hidden))
        self.open_tags[tag] += 1
        self.hidden += is_hidden
        # Treat custom elements (hyphenated tag names) as blocks when they are marked as boilerplate.
        if is_block or (has_boilerplate_attrs and "-" in tag):
            self._end_line()
            tag = _resolve_semantic_tag(tag, attributes)
            is_boilerplate = tag in _BOILERPLATE_TAGS or (
                has_boilerplate_attrs and tag not in ("html", "body", "main")
            )
            self.block = Element(
                tag,
                attributes.get("class") or "",
                self.block,
                is_boilerplate,
                len(self.lines),
            )
            self.elements.append(self.block)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in _BLOCKS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.link_chars += len(data.strip()) if self.open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Drop a truncated tag or comment at the end of the input, which would otherwise be emitted as text.
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        while self.stack:
            self._close(self.stack[-1][0])
        self._end_line()
        self.block.stop = len(self.lines)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its unclosed descendants."""
        closed_tag = None
        while self.open_tags[tag] and closed_tag != tag:
            closed_tag, parent_block, is_hidden = self.stack.pop()
            self.open_tags[closed_tag] -= 1
            self.hidden -= is_hidden
            if parent_block is not self.block:
                self._end_line()
                self.block.stop, self.block = len(self.lines), parent_block

    def _end_line(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            self.lines.append(
                Line(text, self.block, self.tags, min(self.link_chars, len(text)))
            )
            self.tags = 0
        self.parts, self.link_chars = [], 0
