"""Parse an HTML page into a sequence of text blocks, each with its DOM path features."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements whose content is never rendered as page text.
_NON_CONTENT_TAGS = set(
    "script style title noscript template svg iframe textarea select button".split()
)
# Elements without content.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that delimit a block. All others are inline, and their text joins the enclosing block.
BLOCK_TAGS = """
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that commonly indicate boilerplate.
BOILERPLATE_TAGS = "aside dialog footer form header menu nav".split()
BOILERPLATE_NAMES = """
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disqus footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
# Keywords that commonly indicate the main content.
CONTENT_NAMES = "article content entry main post story".split()

# A path is a bitmask of features: cues, tags and hashed names. `FURNITURE` flags boilerplate,
# `DISPUTED` an element named as both boilerplate and content, and `LOOKALIKE` an unknown name that
# fuzzy-matches a boilerplate keyword. The network learns how to treat the last two.
FURNITURE = 1
CONTENT = 2
ARTICLE = 4
DISPUTED = 8
LOOKALIKE = 16
CUE_BITS, NAME_BITS = 5, 32
PATH_BITS = CUE_BITS + len(BLOCK_TAGS) + NAME_BITS
_NAME_MASK = 2**PATH_BITS - 2 ** (PATH_BITS - NAME_BITS)
# Generic containers that differ only by name. `span` represents any inline wrapper of a full block.
_CONTAINER_TAGS = {"div", "ol", "section", "span", "ul"}
_TAG_BITS = {tag: 1 << CUE_BITS + index for index, tag in enumerate(BLOCK_TAGS)}
_TAG_CUES = dict.fromkeys(BOILERPLATE_TAGS, FURNITURE) | {
    "main": CONTENT,
    "article": ARTICLE,
}
_NAME_CUES = dict.fromkeys(BOILERPLATE_NAMES, FURNITURE) | dict.fromkeys(
    CONTENT_NAMES, CONTENT
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block-level element.

    Attributes:
        path: Feature bitmask of the element and all its ancestors.
        running_text: Number of characters in its direct child paragraphs.
        inset: Outermost enclosing named container that has sibling paragraphs with text.
    """

    tag: str
    parent: Element | None
    path: int
    depth: int
    characters: int = 0
    has_title: bool = False
    running_text: int = 0
    inset: Element | None = None


@dataclass
class Block:
    """The text between two block-level tags, along with its link density."""

    text: str
    link_share: float
    element: Element

    @property
    def holder(self) -> Element:
        """The enclosing block-level element, skipping any inline wrapper around the whole text."""
        return self.element.parent if self.element.tag == "span" else self.element


def parse_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTML has no marked sections, and the standard parser fails on unknown ones.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    _propagate_path_features(parser.elements)
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("", None, 0, 0)]
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked, self._in_link = 0, False
        self._unshown_depth: int | None = None
        # Stack of open inline elements: (tag, enclosing element, cumulative features).
        self._inline: list[tuple[str, Element | None, int]] = [("", None, 0)]
        self._around_all_text = -1

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is not needed here."""
        return end

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr":
                self.end_block()
            elif tag == "br":
                self.handle_data(" ")
            return
        self._in_link |= tag == "a" and "href" in dict(attributes)
        features, is_hidden = _extract_element_features(tag, attributes)
        if tag in _TAG_BITS:
            self.end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ())
            ):
                self._leave()
        elif not is_hidden:
            self._inline.append(
                (tag, self._current, features | self._inline_features())
            )
            return
        self._current = self._new_child(tag, features | self._inline_features())
        self._open_tags[tag] += 1
        if is_hidden and self._unshown_depth is None:
            self._unshown_depth = self._current.depth

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a" and tag != "li"
        if tag in _TAG_BITS:
            self.end_block()
        if self._inline[-1][:2] == (tag, self._current):
            self._inline.pop()
        elif self._open_tags[tag]:
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._unshown_depth is None:
            self._parts.append(data)
            self._linked += len(data) * self._in_link
            if not data.isspace():
                self._around_all_text &= self._inline_features()

    def end_block(self) -> None:
        if not self._parts:
            return
        raw_text = "".join(self._parts)
        if text := " ".join(raw_text.split()):
            wrapper_bits = self._around_all_text
            element = (
                self._new_child("span", wrapper_bits) if wrapper_bits else self._current
            )
            self.blocks.append(Block(text, min(self._linked / len(text), 1), element))
            element.characters += len(text)
        self._parts, self._linked, self._around_all_text = [], 0, -1

    def _inline_features(self) -> int:
        _, element, features = self._inline[-1]
        return features if element is self._current else 0

    def _new_child(self, tag: str, features: int) -> Element:
        self.elements.append(
            Element(tag, self._current, features, self._current.depth + 1)
        )
        return self.elements[-1]

    def _leave(self) -> str:
        while self._inline[-1][1] is self._current:
            self._inline.pop()
        closed, self._current = self._current, self._current.parent
        self._open_tags[closed.tag] -= 1
        if closed.depth == self._unshown_depth:
            self._unshown_depth = None
        return closed.tag


def _extract_element_features(
    tag: str, attributes: list[tuple[str, str | None]]
) -> tuple[int, bool]:
    """Return an element's own path features and whether its content is hidden."""
    features = _TAG_BITS.get(tag, 0) | _TAG_CUES.get(tag, 0)
    is_hidden = tag in _NON_CONTENT_TAGS
    is_content = tag in ("article", "main")
    for attribute, value in attributes:
        if attribute in ("class", "id", "role", "itemprop") and value:
            for token_features in map(_name_features, value.split()):
                features |= token_features
                is_content |= (
                    token_features & (CONTENT | FURNITURE | LOOKALIKE) == CONTENT
                )
        elif (
            attribute == "hidden"
            or attribute == "style"
            and _HIDDEN_STYLE.search(value or "")
        ):
            is_hidden = tag not in ("html", "body")
    if (
        is_content
        and features & (FURNITURE | LOOKALIKE)
        and tag not in BOILERPLATE_TAGS
    ):
        features = features & ~(FURNITURE | LOOKALIKE) | DISPUTED
    return features, is_hidden


def _name_features(name: str) -> int:
    features = 0
    for word in map(str.lower, _NAME_WORD.findall(name)):
        bit_index = PATH_BITS - 1 - zlib.crc32(word.encode()) % NAME_BITS
        features |= 1 << bit_index | (_NAME_CUES.get(word) or _fuzzy_match_cue(word))
    return features


def _trigrams(word: str) -> set[str]:
    padded = f"^{word}"
    return {padded[i : i + 3] for i in range(len(word) - 1)}


_BOILERPLATE_TRIGRAMS = list(map(_trigrams, BOILERPLATE_NAMES))
_ALL_BOILERPLATE_TRIGRAMS = set().union(*_BOILERPLATE_TRIGRAMS)


def _fuzzy_match_cue(word: str) -> int:
    """Return ``LOOKALIKE`` if the word has at least 2/3 of any boilerplate keyword's trigrams."""
    shared = _trigrams(word) & _ALL_BOILERPLATE_TRIGRAMS
    is_match = shared and any(
        3 * len(shared & known) >= 2 * len(known) for known in _BOILERPLATE_TRIGRAMS
    )
    return LOOKALIKE if is_match else 0


def _propagate_path_features(elements: list[Element]) -> None:
    """Propagate features to descendants, ignoring boilerplate cues on page-level wrappers."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.characters += element.characters
        element.parent.running_text += element.characters * (element.tag == "p")
        element.parent.has_title |= element.has_title or element.tag in ("h1", "main")
    for element in descendants:
        wraps_page = element.has_title and 2 * element.characters > root.characters
        if element.tag in ("html", "body"):
            element.path &= ~(FURNITURE | CONTENT | DISPUTED | LOOKALIKE)
        elif wraps_page and element.tag != "header":
            element.path &= ~(FURNITURE | LOOKALIKE)
        is_named_container = (
            element.tag in _CONTAINER_TAGS and element.path & _NAME_MASK
        )
        is_inset = is_named_container and element.parent.running_text and not wraps_page
        element.inset = element.parent.inset or (element if is_inset else None)
        element.path |= element.parent.path
        # An article's title often has its own <header>, which should not make it boilerplate.
        if (
            element.tag == "h1"
            and element.path & ARTICLE
            and element.parent.tag == "header"
        ):
            element.path &= element.parent.parent.path | ~FURNITURE
