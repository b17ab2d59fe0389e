"""Split HTML, including malformed HTML, into blocks of visible text.

Tags and class names mark some elements as boilerplate, such as menus, sidebars and adverts. These marks are evaluated
only after the whole page is parsed. An element containing the article is never boilerplate, regardless of its name,
and a name that merely includes a boilerplate keyword is a hint that other pages from the same host can override.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32


class BlockRole(IntEnum):
    """A block's role according to the markup, ordered from least to most likely to be main content."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    """A block of visible text. ``slot`` is a hash of its DOM path, identifying its position in the site template.

    A ``hinted`` block is prose inside an element whose name suggests boilerplate, such as "side-effects".
    """

    text: str
    slot: int
    role: int
    hinted: bool


class _BoilerplateLevel(IntEnum):
    """How strongly an element's markup indicates boilerplate."""

    NONE = 0
    # The name contains a boilerplate keyword alongside other words.
    HINT = 1
    # Some frameworks wrap the whole page in a form.
    FORM = 2
    FIRM = 3
    # Adverts and comments often differ on every page, so cross-page repetition cannot detect them.
    FOREIGN = 4


_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/).*?(?:</\1[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Void elements have no content; inline elements appear within a line of text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
# Maps each tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "head": {"body"},
} | dict.fromkeys(("td", "th"), {"td", "th", "tr"})
_HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
# Tags, ARIA roles and class or id name parts that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav object select svg template".split()
)
_THIRD_PARTY_NAMES = frozenset(
    "ad ads advert adverts advertisement comment comments promo replies reply sponsor sponsored".split()
)
_BOILERPLATE_NAMES = _THIRD_PARTY_NAMES | frozenset(
    "alert aside banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright dialog "
    "discussion foot footer header login masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup recommended related share side sidebar signup social subscribe topbar widget".split()
)
# Class name prefixes that describe a layout or topic rather than the element: "has-sidebar", "tag-social".
_QUALIFIERS = frozenset("category has layout no tag with".split())
# Name parts that distinguish an article header from the site header.
_ARTICLE_NAMES = frozenset("article entry post section story".split())
# Minimum number of characters for a block to count as a paragraph of prose.
_MIN_PARAGRAPH_LENGTH = 80
# A single paragraph in a hinted element counts as a section if it is at least this fraction of the article's size.
_SECTION_SHARE = 0.2


@dataclass(slots=True, eq=False)
class _Region:
    """A marked element or the page root, with statistics on its non-link text, excluding nested regions."""

    parent: _Region | None = None
    mark: int = _BoilerplateLevel.NONE
    # The highest boilerplate level of this region and its ancestors.
    firmest: int = _BoilerplateLevel.NONE
    size: int = 0
    blocks: int = 0
    paragraphs: int = 0
    has_title: bool = False
    has_article: bool = False

    def claim(self, page: _Region) -> tuple[int, int]:
        """Return a sort key for how likely this region is to contain the article, relative to the root ``page``."""
        is_eligible = self.firmest < _BoilerplateLevel.FIRM
        if self.has_article and self.has_title:
            return 3, self.size
        if self.has_article and is_eligible and self.size >= page.size:
            return 2, self.size
        is_fallback = (
            (self.has_article or self.has_title)
            and not page.paragraphs
            and self.firmest < _BoilerplateLevel.FOREIGN
        )
        return (
            int(self is page or bool(self.paragraphs and (is_eligible or is_fallback))),
            self.size,
        )


@dataclass(slots=True)
class _Element:
    """A parsed element. Its text belongs to ``region``, its headings to ``heading_region``; ``span`` indexes its blocks."""

    parent: _Element | None
    tag: str
    slot: int
    role: int
    region: _Region
    heading_region: _Region
    span: slice


class _TextFragment(NamedTuple):
    text: str
    element: _Element
    is_title: bool
    is_linked: bool


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, attribute_text: str
) -> tuple[bytes, BlockRole | None, _BoilerplateLevel, BlockRole | None]:
    """Return an element's DOM path segment, role, boilerplate level, and the minimum role that exempts its headings."""
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    # A heading's id is usually derived from its text, and an article's compound class names describe its state.
    name_attributes = (
        ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
    )
    names = " ".join(
        attributes.get(attribute, "") for attribute in name_attributes
    ).split()
    names = [
        name
        for name in names
        if tag != "article" or name.isalpha() or name.startswith("comment-")
    ]
    split_names = (
        [part.lower() for part in _NAME_PART_PATTERN.findall(name)] for name in names
    )
    word_sets = [
        set(name) for name in split_names if name and name[0] not in _QUALIFIERS
    ]
    name_parts = set().union(*word_sets)
    matched_keywords = (name_parts & _BOILERPLATE_NAMES) | ({tag} & _BOILERPLATE_TAGS)
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")

    role = next(
        (
            BlockRole[name.upper()]
            for name in ("main", "article")
            if name in (tag, attributes.get("role"))
        ),
        None,
    )
    if role == BlockRole.MAIN or tag in ("html", "body"):
        level = _BoilerplateLevel.NONE
    elif name_parts & _THIRD_PARTY_NAMES:
        level = _BoilerplateLevel.FOREIGN
    elif (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or any(words <= _BOILERPLATE_NAMES for words in word_sets)
    ):
        level = _BoilerplateLevel.FIRM
    elif tag == "form":
        level = _BoilerplateLevel.FORM
    else:
        level = (
            _BoilerplateLevel.HINT
            if matched_keywords and tag not in _INLINE_TAGS
            else _BoilerplateLevel.NONE
        )
    path_segment = " ".join(
        [tag, *_NAME_PART_PATTERN.findall(attributes.get("class", ""))[:2]]
    )
    min_heading_role = (
        BlockRole.UNMARKED if name_parts & _ARTICLE_NAMES else BlockRole.MAIN
    )
    return (
        path_segment.encode(),
        role,
        level,
        min_heading_role if matched_keywords == {"header"} else None,
    )


class _BlockParser:
    def __init__(self) -> None:
        page = _Region()
        self.blocks: list[_TextFragment] = []
        self.regions = [page]
        self._open = [
            _Element(None, "", 0, BlockRole.UNMARKED, page, page, slice(0, None))
        ]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._linked = 0
        self._after_break = False

    def text(self, raw_text: str) -> None:
        self._texts.append(unescape(raw_text))
        self._after_break &= raw_text.isspace()
        if self._open_tags["a"]:
            self._linked += len(self._texts[-1].strip())

    def start(self, tag: str, attribute_text: str) -> None:
        if tag == "br":
            self._line_break()
            return
        if tag not in _INLINE_TAGS:
            self.end_block()
            self._close("p")
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
                self._close(self._open[-1].tag)
        if (
            tag not in _VOID_TAGS
            and not attribute_text.endswith(('"/', "'/", " /"))
            and attribute_text != "/"
        ):
            self._push(tag, *_classify_element(tag, attribute_text))

    def end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        self._close(tag)

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            element = self._open[-1]
            is_title = self._open_tags["h1"] > 0
            is_linked = self._linked >= 0.7 * len(text) and not is_title
            self.blocks.append(_TextFragment(text, element, is_title, is_linked))
            if not is_linked:
                region = element.region
                region.size += len(text)
                region.blocks += 1
                region.paragraphs += len(text) >= _MIN_PARAGRAPH_LENGTH
                region.has_title |= is_title
                region.has_article |= element.role >= BlockRole.MAIN
        self._texts, self._linked, self._after_break = [], 0, False

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as the end of a paragraph."""
        if self._after_break:
            self.end_block()
        self._texts.append(" ")
        self._after_break = True

    def _push(
        self,
        tag: str,
        path_segment: bytes,
        declared_role: BlockRole | None,
        level: _BoilerplateLevel,
        min_heading_role: BlockRole | None,
    ) -> None:
        parent = self._open[-1]
        role = max(declared_role, parent.role) if declared_role else parent.role
        region = parent.heading_region if tag in _HEADING_TAGS else parent.region
        # An article's header is boilerplate except for its title.
        headings_exempt = min_heading_role and role >= min_heading_role
        if declared_role == BlockRole.MAIN:
            region = self.regions[0]
        elif level and not (headings_exempt and tag in _HEADING_TAGS):
            region = _Region(region, level, max(level, region.firmest))
            self.regions.append(region)
        heading_region = (
            region
            if declared_role or (level and not headings_exempt)
            else parent.heading_region
        )
        if role != parent.role or region is not parent.region:
            self.end_block()
        slot = parent.slot if tag in _INLINE_TAGS else crc32(path_segment, parent.slot)
        self._open.append(
            _Element(
                parent,
                tag,
                slot,
                role,
                region,
                heading_region,
                slice(len(self.blocks), None),
            )
        )
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with any unclosed elements inside it."""
        target_count = self._open_tags[tag] - 1
        while 0 <= target_count < self._open_tags[tag] and (
            tag not in _INLINE_TAGS or self._open[-1].tag in _INLINE_TAGS
        ):
            element = self._open[-1]
            if (
                element.role != element.parent.role
                or element.region is not element.parent.region
            ):
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1
            element.span = slice(element.span.start, len(self.blocks))


def _select_content_regions(regions: list[_Region]) -> dict[_Region, bool]:
    """Map each content region to whether it is hinted. ``regions`` must list parents before children.

    Content regions are the article's region, its ancestors, and regions with substantial prose marked only by hints.
    """
    content_regions = {}
    main_region = max(regions, key=lambda region: region.claim(regions[0]))
    ancestor = main_region
    while ancestor:
        content_regions[ancestor], ancestor = False, ancestor.parent
    hinted_regions = [
        region
        for region in regions
        if region.mark == _BoilerplateLevel.HINT and region not in content_regions
    ]
    prose_regions = set()
    for region in reversed(hinted_regions):
        is_large = region.blocks > 1 or region.size >= _SECTION_SHARE * main_region.size
        if region in prose_regions or (region.paragraphs and is_large):
            prose_regions |= {region, region.parent}
    for region in hinted_regions:
        if region in prose_regions and region.parent in content_regions:
            content_regions[region] = True
    return content_regions


def _infer_article_blocks(blocks: list[Block], title: _Element) -> list[Block]:
    """Assign the article role to content blocks sharing a slot with the title's innermost container that has prose."""
    total_length = sum(len(block.text) for block in blocks if block.role)
    container = title
    while len(contained_blocks := blocks[container.span]) < len(blocks):
        lengths = [len(block.text) for block in contained_blocks if block.role]
        if (
            sum(length >= _MIN_PARAGRAPH_LENGTH for length in lengths[1:]) >= 2
            or 2 * sum(lengths[1:]) >= total_length
        ):
            slots = {block.slot for block in contained_blocks if block.role}
            return [
                (
                    block._replace(role=BlockRole.ARTICLE)
                    if block.role and block.slot in slots
                    else block
                )
                for block in blocks
            ]
        container = container.parent
    return blocks


def extract_text_blocks(html: str) -> list[Block]:
    """Return blocks in page order, with entities decoded and whitespace collapsed. Skip scripts, styles and ``<title>``."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attribute_text = markup.groups()
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attribute_text)
    parser.text(html[position:])
    parser.end_block()

    content_regions = _select_content_regions(parser.regions)
    blocks = []
    titles = []
    for text, element, is_title, is_linked in parser.blocks:
        is_hinted = content_regions.get(element.region, False)
        if element.region not in content_regions or (
            is_linked and (is_hinted or element.role < BlockRole.ARTICLE)
        ):
            blocks.append(Block(text, element.slot, int(BlockRole.FURNITURE), False))
            continue
        blocks.append(Block(text, element.slot, int(element.role), is_hinted))
        if is_title:
            titles.append(element)
    if len(titles) != 1 or any(block.role == BlockRole.ARTICLE for block in blocks):
        return blocks
    return _infer_article_blocks(blocks, titles[0])
