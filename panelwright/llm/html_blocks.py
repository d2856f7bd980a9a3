"""Parse an HTML page into text blocks, each with its tag path from the root."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Tag categories that determine how an element is parsed.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Class, id and role tokens that identify an advert, even on an inline element.
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block-level tag also closes an open paragraph.
IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead", "tbody"),
    "tfoot": ("td", "th", "tr", "thead", "tbody"),
    "p": tuple(HEADING_TAGS),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,}")
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "with-sidebar" and "tag-legal" describe an element's contents or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")


@dataclass(eq=False, slots=True)
class TagPath:
    """A DOM path shared by one or more elements. Each segment has a tag, a class, and class, id and role tokens."""

    tag: str
    style_class: str
    names: tuple[str, ...]
    parent: "TagPath | None" = field(repr=False)
    n_elements: int = 0


@dataclass(slots=True)
class Block:
    path: TagPath
    text: str
    link_chars: int

    @property
    def plain_chars(self) -> int:
        return len(self.text) - self.link_chars


def parse_blocks(html: str) -> tuple[list[Block], list[TagPath]]:
    """Return the visible blocks in document order, and all tag paths, parents first. Tolerates malformed markup.

    A heading of any level that makes up most of the page title is treated as the headline and retagged ``h1``.
    """
    parser = _BlockParser()
    # HTMLParser rejects unknown marked sections and overlong numeric character references, which browsers accept.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("&#0", html.replace("<![", "<!-[")))
    parser.close()
    parser.end_block()
    title = " ".join("".join(parser.title_pieces).split())
    for block in parser.blocks:
        if (
            block.path.tag in HEADING_TAGS
            and 2 * len(block.text) >= len(title)
            and block.text in title
        ):
            block.path.tag = "h1"
    paths = _canonicalise_paths(parser.elements)
    blocks = [
        Block(paths[block.path], block.text, block.link_chars)
        for block in parser.blocks
    ]
    return blocks, list(dict.fromkeys(paths.values()))


def _canonicalise_paths(elements: list[TagPath]) -> dict[TagPath, TagPath]:
    """Map each element to a canonical path, shared by all elements with the same path segments.

    Table cells are also keyed by position, since nothing else distinguishes them in table-based layouts.
    Classless divs that contain a headline are kept separate from other classless divs.
    """
    root, *descendants = elements
    headline_ancestors = set()
    for element in reversed(descendants):
        if element.tag == "h1" or element in headline_ancestors:
            headline_ancestors.add(element.parent)

    path_cache, paths = {}, {root: root}
    for position, element in enumerate(descendants):
        segment = (
            element.tag,
            element.style_class,
            element.names,
            paths[element.parent],
        )
        is_headline_div = (
            element.tag == "div"
            and not element.style_class
            and element in headline_ancestors
        )
        paths[element] = path_cache.setdefault(
            (*segment, position if element.tag == "td" else is_headline_div),
            TagPath(*segment),
        )
        paths[element].n_elements += 1
    return paths


class _BlockParser(HTMLParser):
    """Collects text blocks, creating a separate ``TagPath`` for each element."""

    def __init__(self) -> None:
        super().__init__()
        self.path = TagPath("body", "", (), None)
        self.elements = [self.path]
        self.open_tags: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.title_pieces: list[str] = []
        self.link_chars = 0
        self.in_link = False
        self.unread: TagPath | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        labels = _MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        )
        names = tuple(part.lower() for part in _NAME_PART_PATTERN.findall(labels))
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        is_ignored = (
            tag in IGNORED_TAGS
            or is_hidden
            or (tag in INLINE_TAGS and not ADVERT_NAMES.isdisjoint(names))
        )
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            self.handle_data(" " if tag in ("br", "hr") else "")
        elif tag in INLINE_TAGS and not is_ignored and not self.unread:
            self.in_link = "href" in attributes if tag == "a" else self.in_link
        else:
            if tag not in INLINE_TAGS and tag not in IGNORED_TAGS:
                self.end_block()
                while (
                    self.path.tag == "p"
                    or self.path.tag in IMPLICITLY_CLOSED_TAGS.get(tag, ())
                ):
                    self.leave()
            self.path = TagPath(tag, attributes.get("class", ""), names, self.path)
            self.elements.append(self.path)
            self.open_tags[tag] += 1
            self.unread = self.unread or (self.path if is_ignored else None)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag not in INLINE_TAGS and tag not in IGNORED_TAGS:
            self.end_block()
        target_depth = self.open_tags[tag] - 1
        while 0 <= target_depth < self.open_tags[tag]:
            self.leave()

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.pieces.append(data)
            self.link_chars += len(" ".join(data.split())) if self.in_link else 0
        elif self.unread.tag == "title":
            self.title_pieces.append(data)

    def leave(self) -> None:
        if self.path is self.unread:
            self.unread = None
        # End any unclosed link here so that the rest of the page is not counted as link text.
        self.in_link = self.in_link and self.path.tag not in (
            "p",
            "li",
            "td",
            "nav",
            "header",
        )
        self.open_tags[self.path.tag] -= 1
        self.path = self.path.parent

    def end_block(self) -> None:
        if self.unread:
            return
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append(Block(self.path, text, min(self.link_chars, len(text))))
        self.pieces, self.link_chars = [], 0
