"""Parse an HTML page into text blocks and their enclosing block elements. Any string is accepted as HTML."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Standard HTML tags, grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_LINE_BREAK_TAGS = frozenset(["br", "hr"])
_NON_NESTING_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object search select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in classes, ids and roles that mark content that is never part of an article.
_BOILERPLATE_WORD_RE = re.compile(
    r"ads?|adsense|adsbygoogle|advert\w*|sponsor\w*|promo\w*|breadcrumbs?|pagination|related|share|sharing|social|"
    r"comments?|commentlist|reply|replies|disqus|cookies?|consent|gdpr|notice|alert|newsletter|subscribe|signup|popup"
)
# Keywords for layout components. They also appear on wrappers that merely contain such a component.
_LAYOUT_WORD_RE = re.compile(
    r"banner|nav|navbar|navigation|menu\w*|masthead|footer|contentinfo|sidebar|aside|complementary|widgets?|modal|"
    r"dialog|search"
)
# Generic words that describe only position or presentation, plus any word of up to three letters.
_GENERIC_WORD_RE = re.compile(
    r"(area|article|block|body|bottom|button|container|content|entry|form|global|google|header|icon|inline|inner|item|"
    r"left|link|list|main|media|middle|mobile|page|panel|post|primary|right|secondary|section|site|slot|sticky|stories|"
    r"text|this|thread|tool|unit|user|wrap|wrapper)s?|.{1,3}"
)
# Tags, classes and roles that mark an article. A header inside an article contains its headline.
_ARTICLE_WORDS = frozenset(["article", "content", "entry", "main", "post", "story"])
_MARKUP_RE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Classes such as "has-sidebar" and "tag-social" describe an element's context or topic, not the element itself.
_MODIFIER_CLASS_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")


class BoilerplateSignal(IntEnum):
    """How strongly the markup alone indicates that an element is boilerplate."""

    NONE = 0
    # A boilerplate keyword appears in a name that may mean something else, e.g. "related-work".
    HINT = 1
    HEADER = 2
    # A full class, id or role names a layout component, e.g. "sidebar-right".
    LAYOUT = 3
    # The tag or a full class, id or role marks boilerplate, e.g. "comment-list", or the element is hidden.
    SURE = 4


def _hash_path(label: str, parent_hash: int) -> int:
    return xxh64_intdigest(label.encode(errors="replace"), parent_hash) >> 1


@dataclass(eq=False)
class Element:
    """All block elements on a page that share a path of tags and classes. ``token`` is the hash of that path.

    ``is_article`` is true if the markup suggests an article; ``in_article`` if that holds for it or for any ancestor.
    """

    token: int
    tag: str
    parent: Element | None
    cue: int = BoilerplateSignal.NONE
    is_article: bool = False
    count: int = 0

    def __post_init__(self) -> None:
        self.in_article = (
            self.is_article or self.parent is not None and self.parent.in_article
        )

    def and_ancestors(self) -> Iterator[Element]:
        element = self
        while element:
            yield element
            element = element.parent


class TextBlock(NamedTuple):
    """A run of text. ``prose`` is its length minus 1.25 times its link text length, so menus score negative."""

    element: Element
    text: str
    prose: int

    @property
    def token(self) -> int:
        """Hash of the text and its element path, since the same text under a different path has a different role."""
        return _hash_path(self.text, self.element.token + 1)


class Page(NamedTuple):
    """A parsed page. ``elements`` lists parents before children, and ``blocks`` are in document order."""

    elements: list[Element]
    blocks: list[TextBlock]

    def own_prose(self) -> Counter[Element]:
        prose = Counter()
        for block in self.blocks:
            prose[block.element] += block.prose
        return prose

    def packed(self) -> str:
        """Serialise the page to JSON, which is much smaller than the HTML and avoids parsing the HTML again."""
        indices = {element: index for index, element in enumerate(self.elements)}
        elements = [
            (e.token, e.tag, indices.get(e.parent), e.cue, int(e.is_article), e.count)
            for e in self.elements
        ]
        blocks = [(indices[element], *rest) for element, *rest in self.blocks]
        return json.dumps([elements, blocks], ensure_ascii=False, separators=(",", ":"))

    @classmethod
    def unpacked(cls, serialised: str) -> Page:
        (element_rows, block_rows), elements = json.loads(serialised), []
        for token, tag, parent_index, *rest in element_rows:
            elements.append(
                Element(
                    token,
                    tag,
                    None if parent_index is None else elements[parent_index],
                    *rest,
                )
            )
        return cls(
            elements, [TextBlock(elements[index], *rest) for index, *rest in block_rows]
        )


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    muted: bool
    linked: bool


def _parse_attributes(tag: str, raw_attributes: str) -> tuple[str, BoilerplateSignal]:
    """Return an element's path label and its boilerplate signal."""
    signal = (
        BoilerplateSignal.SURE
        if tag in _BOILERPLATE_TAGS
        else BoilerplateSignal.HEADER if tag == "header" else BoilerplateSignal.NONE
    )
    if not raw_attributes:
        return tag, signal
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(raw_attributes)
    }
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    ):
        return f"{tag} hidden", BoilerplateSignal.SURE
    # Ignore heading ids, which are usually generated from the heading text.
    name_attrs = ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    names = [
        name
        for key in name_attrs
        for name in attrs.get(key, "").split()
        if not name.startswith(_MODIFIER_CLASS_PREFIXES)
    ]
    name_words = [
        [word.lower() for word in _NAME_WORD_RE.findall(name)] for name in names
    ]
    return " ".join([tag, *(word for words in name_words for word in words)]), max(
        [signal, *map(_classify_name, name_words)]
    )


def _classify_name(words: list[str]) -> BoilerplateSignal:
    keywords = [
        word
        for word in words
        if _BOILERPLATE_WORD_RE.fullmatch(word) or _LAYOUT_WORD_RE.fullmatch(word)
    ]
    if not keywords:
        return BoilerplateSignal.HEADER if "header" in words else BoilerplateSignal.NONE
    if not all(word in keywords or _GENERIC_WORD_RE.fullmatch(word) for word in words):
        return BoilerplateSignal.HINT
    return (
        BoilerplateSignal.SURE
        if any(map(_BOILERPLATE_WORD_RE.fullmatch, keywords))
        else BoilerplateSignal.LAYOUT
    )


class _PageParser:
    """Parser state for a single pass over a page's tags."""

    def __init__(self) -> None:
        root = Element(0, "body", None, count=1)
        self.elements: dict[tuple[Element | None, str], Element] = {(None, ""): root}
        self.blocks: list[TextBlock] = []
        self.stack = [_OpenElement("", root, False, False)]
        self.depths: defaultdict[str, list[int]] = defaultdict(list)
        self.pieces: list[str] = []
        self.linked = 0

    def text(self, fragment: str) -> None:
        if not self.stack[-1].muted:
            self.pieces.append(unescape(fragment))
            if self.stack[-1].linked:
                self.linked += len(self.pieces[-1].strip())

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append(
                    TextBlock(
                        self.stack[-1].element, text, len(text) - 5 * self.linked // 4
                    )
                )
            self.pieces, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        label, signal = _parse_attributes(tag, attributes)
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self.stack[-1].element.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_tag)
            _, parent, skip_text, in_link = self.stack[-1]
            if not (element := self.elements.get((parent, label))):
                token = _hash_path(label, parent.token)
                is_article = not _ARTICLE_WORDS.isdisjoint(label.split())
                element = self.elements[parent, label] = Element(
                    token, tag, parent, signal, is_article
                )
            element.count += 1
        elif attributes.endswith("/") and tag != "a":
            return
        else:
            _, element, skip_text, in_link = self.stack[-1]
            # Inside code, classes such as "comment" come from the syntax highlighter and do not mark boilerplate.
            is_code = (
                tag == "span"
                and (self.depths["pre"] or self.depths["code"])
                and not label.endswith(" hidden")
            )
            skip_text = skip_text or signal >= BoilerplateSignal.LAYOUT and not is_code
            in_link = in_link or tag == "a"
        self.depths[tag].append(len(self.stack))
        self.stack.append(_OpenElement(tag, element, skip_text, in_link))

    def end(self, tag: str) -> None:
        if not (depths := self.depths[tag]):
            return
        depth = depths[-1]
        if (
            tag in _BLOCK_TAGS
            or self.stack[depth].element is not self.stack[-1].element
        ):
            self.end_block()
        while len(self.stack) > depth:
            self.depths[self.stack.pop().tag].pop()


def read_page(html: str | None) -> Page:
    """Parse ``html`` into a ``Page``, decoding character references and collapsing whitespace."""
    parser = _PageParser()
    parts = iter(_MARKUP_RE.split((html or "").removeprefix("\N{BYTE ORDER MARK}")))
    parser.text(next(parts))
    for _, closing, name, attributes, text in zip(*[parts] * 5, strict=True):
        if name and (tag := name.lower()) not in _NON_NESTING_TAGS:
            if tag in _LINE_BREAK_TAGS:
                parser.end_block()
            elif closing:
                parser.end(tag)
            else:
                parser.start(tag, attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return Page(list(parser.elements.values()), parser.blocks)


def subtree_sums(
    elements: list[Element], values: dict[Element, float]
) -> dict[Element, float]:
    """Sum ``values`` over each element and all its descendants."""
    sums = {element: values.get(element, 0) for element in elements}
    for element in reversed(elements[1:]):
        sums[element.parent] += sums[element]
    return sums
