"""Parse a web page into blocks of visible text, each with its position in the element tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPH_TAGS = {"p", "pre", "blockquote"}
BLOCK_TAGS = {
    *HEADING_TAGS,
    *PARAGRAPH_TAGS,
    *"address article aside caption center dd details dialog div dl dt fieldset figcaption figure footer form".split(),
    *"header hgroup hr legend li main menu nav ol section summary table tbody td tfoot th thead tr ul".split(),
}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# These tags do not affect blocks and are often left unclosed. A formatting tag may hide text, such as an icon's name,
# whereas a document-level tag is only hidden until a script reveals the page.
DOCUMENT_TAGS = {"body", "head", "html"}
FORMATTING_TAGS = set("b big em font i s small strike strong tt u".split())
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# Element categories, inferred from the tag, the ARIA role or keywords in the class or id.
ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
COMMENT_WORDS = set(
    "comment comments discussion replies reply respond responses".split()
)
BOILERPLATE_WORDS = {
    *"breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar topbar".split(),
    *"aside copyright foot footer recommended related side sidebar tags trending widget".split(),
    *"alert banner consent cookie cookies disclaimer gdpr modal notice popup".split(),
    *"ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split(),
    *"login newsletter search share sharing signup social subscribe".split(),
    *COMMENT_WORDS,
}
HEADER_WORDS = {"header", "masthead"}

NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "has-sidebar" or "tag-cookies" describe an element's content or layout, not its role.
MODIFIER_CLASS = re.compile(r"(?<![A-Za-z])(?:has|no|with|without|tag|category)[-_]\S*")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Character references with thousands of digits exceed Python's integer string conversion limit.
OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `block` is its nearest block-starting ancestor or itself, and `cue` its inferred category.

    `anchor` holds the words of a section's id when only they can set the cue and they may just repeat its heading.
    """

    tag: str
    parent: "Element | None" = None
    block: "Element | None" = None
    depth: int = 0
    cue: str | None = None
    hidden: bool = False
    linked: bool = False
    anchor: list[str] | None = None


class Block(NamedTuple):
    """A text block. `links` is its link density, and `distance` its tree distance from the previous block."""

    text: str
    element: Element
    links: float
    distance: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements, parents first, and its text blocks in document order. Tolerates malformed HTML.

    Character references are decoded, and whitespace within a block collapses to one space. So does a single `<br>`,
    while two in a row end the block. Text in scripts, styles, controls and hidden elements is dropped.
    """
    parser = _BlockParser()
    parser.feed(
        OVERLONG_REFERENCE.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


def _classify_element(tag: str, attributes: dict[str, str]) -> str | None:
    role = attributes.get("role")
    class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    words = set(_words(MODIFIER_CLASS.sub("", class_and_id))) if attributes else set()
    if (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or words & BOILERPLATE_WORDS
    ):
        return FURNITURE
    if ARTICLE in (tag, role) or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    if MAIN in (tag, role):
        return MAIN
    return HEADER if tag == HEADER or words & HEADER_WORDS else None


def _words(text: str) -> list[str]:
    return [word.lower() for word in NAME_WORDS.findall(text)]


def _anchor_words(tag: str, attributes: dict[str, str]) -> list[str] | None:
    """Return the words of a section id that may be a generated heading slug, such as "side-effects".

    Single-word ids and ids with comment keywords are treated as real cues, so they return None.
    """
    if tag != "section" or _classify_element(tag, attributes | {"id": ""}):
        return None
    words = _words(attributes.get("id", ""))
    return words if len(words) > 1 and COMMENT_WORDS.isdisjoint(words) else None


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    css_hidden = (
        "style" in attributes and HIDING_STYLE.search(attributes["style"]) is not None
    )
    return (
        tag in HIDDEN_TAGS
        or css_hidden
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._current = Element("body")
        self._current.block = self._current
        self.elements, self.blocks = [self._current], []
        self._open_tags = Counter()
        self._pieces = []
        self._link_length = 0
        self._after_break = False
        # Depth of the previous block, and the minimum depth reached since.
        self._last_depth = self._least_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Ignore a heading's id: it is a link anchor derived from the heading text.
        attributes = {
            name: value or ""
            for name, value in attrs
            if name != "id" or tag not in HEADING_TAGS
        }
        if tag in DOCUMENT_TAGS or (
            tag in FORMATTING_TAGS
            and not self._open_tags[tag]
            and not _is_hidden(tag, attributes)
        ):
            return
        # In inline text, a class such as "comment" is only styling.
        is_inline = tag not in BLOCK_TAGS and (
            self._pieces or self._current.block.tag in PARAGRAPH_TAGS | HEADING_TAGS
        )
        cue = None if is_inline else _classify_element(tag, attributes)
        starts_block = (tag in BLOCK_TAGS or cue is not None) and not any(
            map(self._open_tags.get, HIDDEN_TAGS)
        )
        if starts_block:
            self.end_block()
            while (
                block := self._current.block
            ).tag == "p" or block.tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block.tag)
        if tag == "br":
            self._line_break()
        if tag in VOID_TAGS:
            return
        parent = self._current
        is_link = tag == "a" and "href" in attributes
        hidden = parent.hidden or _is_hidden(tag, attributes)
        linked = parent.linked or is_link
        self._current = Element(
            tag, parent, parent.block, parent.depth + starts_block, cue, hidden, linked
        )
        if starts_block:
            self._current.block, self._current.anchor = self._current, _anchor_words(
                tag, attributes
            )
        self.elements.append(self._current)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._current.block is self._current:
                self.end_block()
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open_tags[closed_tag] -= 1
            self._least_depth = min(self._least_depth, self._current.depth)

    def handle_data(self, data: str) -> None:
        is_blank = not data.strip()
        if not self._current.hidden and (self._pieces or not is_blank):
            self._pieces.append(data)
            self._link_length += len(data.strip()) if self._current.linked else 0
            self._after_break &= is_blank

    def end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            element = self._current.block
            distance = self._last_depth + element.depth - 2 * self._least_depth
            self.blocks.append(
                Block(text, element, min(self._link_length / len(text), 1.0), distance)
            )
            self._pieces, self._link_length = [], 0
            self._last_depth = self._least_depth = element.depth
            if (
                element.tag in HEADING_TAGS
                and element.parent.anchor
                and element.parent.anchor == _words(text.lower())
            ):
                element.parent.cue = None

    def _line_break(self) -> None:
        if not self._current.hidden:
            if self._after_break:
                self.end_block()
            self.handle_data(" ")
            self._after_break = True
