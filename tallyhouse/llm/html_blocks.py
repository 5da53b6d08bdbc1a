"""Parse HTML, including malformed markup, into an element tree and blocks of visible text."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

# HTML tags, grouped by how they affect visible text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
NON_BREAKING_TAGS = INLINE_TAGS | NON_CONTENT_TAGS | VOID_TAGS - {"hr"}
PARAGRAPH_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Tags that structure body text and are therefore not treated as separate containers.
TEXT_TAGS = PARAGRAPH_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol pre ul".split()
)

# Tags, ARIA roles and class/id keywords that indicate boilerplate or article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
ARTICLE_TAGS = frozenset({"article", "main"})
ARTICLE_WORDS = frozenset("article content entry main post story".split())

NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
INCOMPLETE_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")

# HTMLParser raises on these sequences. Browsers treat them as the start of a comment and as U+FFFD, respectively.
UNPARSABLE_MARKUP_PATTERN = re.compile(r"<!\[|&#[0-9]{99,}")


class Element:
    """A node in the element tree. ``prose`` is the number of non-link characters in all descendant blocks.

    ``box`` is the nearest block-level element. ``badge`` is the enclosing inline element within ``box`` whose
    attributes mark it as boilerplate, if any.
    """

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: Element | None
    ) -> None:
        self.tag, self.parent = tag, parent
        self.words: frozenset[str] = frozenset()
        self.badge: Element | None = None
        self.is_unseen = tag in NON_CONTENT_TAGS
        self.is_link = tag == "a" and "href" in attributes
        self.box = self
        self.depth = 0
        self.prose = 0
        self.has_headline = tag in ("h1", "main")
        if attributes and tag not in ("html", "body"):
            attribute_text = " ".join(
                attributes.get(name) or ""
                for name in ("class", "id", "role", "itemprop")
            )
            self.words = frozenset(
                map(str.lower, NAME_TOKEN_PATTERN.findall(attribute_text))
            )
            self.is_unseen |= "hidden" in attributes or bool(
                HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
        if parent:
            self.is_unseen |= parent.is_unseen
            self.is_link |= parent.is_link
            self.box, self.depth = (
                (parent.box, parent.depth)
                if tag in INLINE_TAGS
                else (self, parent.depth + 1)
            )
            if tag in INLINE_TAGS and self.box.tag not in TEXT_TAGS:
                self.badge = parent.badge or (
                    self if self.words & BOILERPLATE_WORDS else None
                )

    @property
    def container(self) -> Element:
        """The nearest non-inline ancestor, or the element itself if it is the root."""
        return self.parent.box if self.parent else self


class Block:
    """Text between block-level tags, with character references decoded and whitespace collapsed.

    ``element`` is the enclosing block-level element. If all of the text is inside inline boilerplate elements, it is
    the first of those instead.
    """

    def __init__(self, text: str, link_share: float, element: Element) -> None:
        self.text = text
        self.link_share = link_share
        self.element = element
        self.prose = len(text) * (1 - link_share)


class Page(HTMLParser):
    """A parsed page's ``title``, ``blocks`` and ``elements``, in document order. Omitted end tags are inferred."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.title = ""
        self.blocks = []
        self.elements = [Element("", {}, None)]
        self._open = [self.elements[0]]
        self._open_tags = Counter()
        self._texts: list[str] = []
        self._badges: list[Element | None] = []
        self._linked = 0
        self.feed(
            UNPARSABLE_MARKUP_PATTERN.sub(
                lambda match: "<!x" if match[0] == "<![" else "&#0", html
            )
        )
        # Flush trailing text from the parser's buffer, but skip unterminated markup, which browsers do not render.
        if not INCOMPLETE_MARKUP_PATTERN.match(self.rawdata):
            self.close()
        self._end_block()
        for element in reversed(self.elements[1:]):
            element.parent.prose += element.prose
            element.parent.has_headline |= element.has_headline

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._texts.append(" ")
        elif tag == "a" and self._open[-1].tag == "a":
            self._close("a")
        elif tag not in NON_BREAKING_TAGS and not self._open[-1].is_unseen:
            self._end_block()
            while (
                open_tag := self._open[-1].box.tag
            ) in PARAGRAPH_TAGS or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        if tag not in VOID_TAGS:
            self._open.append(Element(tag, dict(attrs), self._open[-1]))
            self._open_tags[tag] += 1
            self.elements.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in ("br", "p"):
            # Browsers render a line break for these end tags even without a matching start tag.
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._texts.append(data)
            self._linked += len(data.strip()) if element.is_link else 0
            if data.strip():
                self._badges.append(element.badge)
        elif element.tag == "title":
            self.title = self.title or " ".join(data.split())

    def _close(self, tag: str) -> None:
        """Close the innermost ``tag`` and its open descendants. A misnested inline end tag never closes a block."""
        while tag not in INLINE_TAGS or self._open[-1].tag in INLINE_TAGS:
            if self._open[-1].tag not in INLINE_TAGS and not self._open[-1].is_unseen:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            element = self._badges[0] if all(self._badges) else self._open[-1].box
            self.blocks.append(Block(text, min(self._linked / len(text), 1.0), element))
            element.prose += self.blocks[-1].prose
        self._texts, self._badges, self._linked = [], [], 0
