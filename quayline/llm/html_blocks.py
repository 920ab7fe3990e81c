"""Split an HTML page into text blocks, each tagged with the hash of its enclosing element subtree.

Sites fill their template slots with short strings that vary from page to page. Outside the main content,
a subtree is therefore hashed by its tags, classes and ids, with those short strings excluded.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

import xxhash

# Block zones inferred from the markup. ``FURNITURE`` is boilerplate; ``TITLED`` is the fallback for
# content that is not explicitly marked as an article.
FURNITURE, UNMARKED, TITLED, ARTICLE = range(4)

_MAX_SLOT_TEXT_LENGTH = 200

# Tags grouped by role. A container can be removed on its own; a container part, such as a heading or a
# table cell, only together with its container. All other elements are inline.
_CONTAINER_TAGS = frozenset(
    "address article aside blockquote body center details dialog div dl fieldset figure footer form header "
    "main menu nav ol p pre section table ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_PART_TAGS = _HEADING_TAGS | set(
    "caption dd dt figcaption hgroup legend li summary tbody td tfoot th thead tr".split()
)
_BLOCK_BOUNDARY_TAGS = _CONTAINER_TAGS | _CONTAINER_PART_TAGS | {"br", "hr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
# Maps a start tag to (open elements it implicitly closes, ancestors that bound the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags, and keywords in role, class and id attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu menubar modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Classes such as "has-sidebar" or "tag-social" describe an article and do not indicate boilerplate.
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LABEL_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Block:
    text: str
    zone: int
    subtree: int = 0
    shape: int = 0


@dataclass(slots=True)
class _ContainerState:
    """State of an open container: its direct blocks and the inputs to its content and shape hashes."""

    content: list[str]
    shape: list[str]
    first_block: int = 0
    blocks: list[Block] = field(default_factory=list)
    links: int = 0
    has_plain_text: bool = False


@dataclass(slots=True)
class _Element:
    name: str
    unit: _ContainerState
    # Stack depth of the nearest block-level element, which may be this element itself.
    block_depth: int = 0
    zone: int = UNMARKED
    heading_zone: int = UNMARKED
    in_link: bool = False
    is_unseen: bool = False


def page_blocks(html: str) -> list[Block]:
    """Return the page's non-empty blocks in order, with entities decoded and whitespace collapsed.

    Accepts any string. Missing end tags are inferred and unmatched ones are ignored.
    """
    parser, position = _PageParser(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            parser.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        else:
            parser.start(tag, attributes)
    parser.add_text(html[position:])
    return parser.finish()


class _PageParser:
    """Stack-based parser that builds no DOM: each subtree is hashed from its children when it closes."""

    def __init__(self):
        self._blocks: list[Block] = []
        self._texts: list[str] = []
        self._stack = [_Element("body", _ContainerState(["body"], ["body"]))]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._titles: list[int] = []
        self._closed_units: list[tuple[str, range]] = []

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.is_unseen:
            self._texts.append(_decode_entities(text))
            if not element.in_link and not element.unit.has_plain_text:
                element.unit.has_plain_text = any(map(str.isalnum, self._texts[-1]))

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_BOUNDARY_TAGS:
            self._end_block()
            if tag != "br":
                self._end_implied(tag)
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or tag == "svg"
            and attributes.endswith("/")
        ):
            return
        parent, depth = self._stack[-1], len(self._stack)
        element = _Element(
            tag,
            (
                _ContainerState([tag], [tag], len(self._blocks))
                if tag in _CONTAINER_TAGS
                else parent.unit
            ),
            depth if tag in _BLOCK_BOUNDARY_TAGS else parent.block_depth,
            parent.zone,
            parent.heading_zone,
            parent.in_link,
            parent.is_unseen,
        )
        _apply_markup(element, attributes)
        self._stack.append(element)
        self._depths[tag].append(depth)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_BOUNDARY_TAGS:
            self._end_block()
        if not (depths := self._depths.get(tag)):
            return
        # An inline end tag does not close block-level elements opened after its start tag.
        if (
            tag in _BLOCK_BOUNDARY_TAGS
            or tag in _HIDDEN_TAGS
            or depths[-1] > self._stack[-1].block_depth
        ):
            while self._close() != tag:
                pass

    def finish(self) -> list[Block]:
        self._depths["body"].append(0)
        while self._stack:
            self._close()
        zone = max([UNMARKED, *(block.zone for block in self._blocks)])
        content_range, has_title = self._story(zone)
        inner_zone, outer_zone = (
            (TITLED, UNMARKED) if zone == UNMARKED else (ARTICLE, TITLED)
        )
        for i, block in enumerate(self._blocks):
            if block.zone < zone or i not in content_range:
                block.subtree = block.shape
            if block.zone == zone and has_title:
                block.zone = inner_zone if i in content_range else outer_zone
        return self._blocks

    def _story(self, zone: int) -> tuple[range, bool]:
        """Return the block range of the main content and whether it was identified by a title.

        The main content is the smallest container that holds the zone's longest text block and its titles.
        If there is no title, it must hold more than that block and at least half of the zone's text. If the
        page marks up its main section, only an ``article`` element with a title can narrow it further.
        Falls back to all blocks when no container qualifies.
        """
        lengths = [len(block.text) * (block.zone == zone) for block in self._blocks]
        title_indices = {i for i in self._titles if lengths[i]}
        body_indices = [
            i for i, length in enumerate(lengths) if length and i not in title_indices
        ]
        if body_indices and (title_indices or zone == UNMARKED):
            longest_index = max(body_indices, key=lengths.__getitem__)
            offsets = [0, *accumulate(lengths)]
            first = min({longest_index, *title_indices})
            last = max({longest_index, *title_indices})
            min_length = (
                0 if title_indices else max(offsets[-1] / 2, lengths[longest_index] + 1)
            )
            for tag, span in self._closed_units:
                qualifies = (
                    first in span
                    and last in span
                    and offsets[span.stop] - offsets[span.start] >= min_length
                )
                if qualifies and (zone == UNMARKED or tag == "article"):
                    return span, bool(title_indices)
        return range(len(self._blocks)), False

    def _end_implied(self, tag: str) -> None:
        if self._depths["p"]:
            self.end("p")
        if tag in _IMPLIED_END_TAGS:
            sibling_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if sibling_depth > scope_depth:
                self.end(self._stack[sibling_depth].name)

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _end_block(self) -> None:
        if self._texts:
            element = self._stack[-1]
            if text := " ".join("".join(self._texts).split()):
                if self._depths["h1"]:
                    self._titles.append(len(self._blocks))
                self._blocks.append(Block(text, element.zone))
                element.unit.blocks.append(self._blocks[-1])
                element.unit.content.append(text)
                element.unit.shape.append(
                    text if len(text) > _MAX_SLOT_TEXT_LENGTH else ""
                )
            self._texts.clear()

    def _close(self) -> str:
        tag = self._stack[-1].name
        container = self._stack[-1].unit
        if tag in _BLOCK_BOUNDARY_TAGS:
            self._end_block()
        self._stack.pop()
        self._depths[tag].pop()
        if tag in _CONTAINER_TAGS and len(container.content) > 1:
            subtree_hash = _hash(container.content)
            shape_hash = _hash(dict.fromkeys(container.shape))
            is_menu = (
                container.links > 2 and not container.has_plain_text and tag != "p"
            )
            for block in container.blocks:
                block.subtree, block.shape = subtree_hash, shape_hash
                if is_menu and block.zone == UNMARKED:
                    block.zone = FURNITURE
            self._closed_units.append(
                (tag, range(container.first_block, len(self._blocks)))
            )
            if self._stack:
                self._stack[-1].unit.content.append(str(subtree_hash))
                self._stack[-1].unit.shape.append(str(shape_hash))
        return tag


def _apply_markup(element: _Element, attributes: str) -> None:
    """Update the state that ``element`` inherited from its parent using its own tag and attributes."""
    tag = element.name
    attrs = {
        key.lower(): a or b or c
        for key, a, b, c in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    boilerplate_markers = _find_boilerplate_keywords(attrs) if attrs else set()
    if tag in _BOILERPLATE_TAGS:
        boilerplate_markers.add(tag)
    if tag in _BLOCK_BOUNDARY_TAGS:
        element.unit.shape.append(f"{tag} {attrs.get('class')} {attrs.get('id')}")
    if tag == "a" and "href" in attrs:
        element.in_link = True
        element.unit.links += 1

    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if (
        tag in _HIDDEN_TAGS
        or is_hidden
        or boilerplate_markers
        and tag not in _BLOCK_BOUNDARY_TAGS
    ):
        element.is_unseen = True
    elif (
        tag == "main"
        or attrs.get("role") == "main"
        or attrs.get("itemprop") == "articleBody"
    ):
        element.zone = element.heading_zone = ARTICLE
    elif boilerplate_markers - {"header"}:
        element.zone = element.heading_zone = FURNITURE
    elif tag in _HEADING_TAGS:
        element.zone = element.heading_zone
    elif boilerplate_markers:
        # A header is boilerplate, but headings in an article's own header count as content.
        element.zone = FURNITURE
        element.heading_zone = ARTICLE if element.heading_zone == ARTICLE else FURNITURE
    elif tag == "article" and element.zone != FURNITURE:
        element.zone = element.heading_zone = ARTICLE


def _find_boilerplate_keywords(attributes: dict[str, str]) -> set[str]:
    keywords = set()
    for key in attributes.keys() & {"class", "id", "role"}:
        for label in attributes[key].split():
            words = {word.lower() for word in _LABEL_WORD_PATTERN.findall(label)}
            if words.isdisjoint(_MODIFIER_KEYWORDS):
                keywords |= words & _BOILERPLATE_KEYWORDS
    return keywords


def _hash(parts: Iterable[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(parts).encode()) - 2**63


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integer strings with thousands of digits, which are not valid code points anyway.
        return unescape(re.sub("&#[0-9]{100,};?", "�", text))
