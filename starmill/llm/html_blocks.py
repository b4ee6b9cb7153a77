"""Parse possibly malformed HTML into text blocks, each with its tag path from the root."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field, replace
from functools import cached_property, lru_cache
from html import unescape
from typing import NamedTuple

# Tags grouped by their role in a page.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LAYOUT_TAGS = frozenset("article center div main".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BLOCK_TAGS = (
    HEADINGS
    | LAYOUT_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup legend li ol p "
        "pre section summary table tbody td tfoot th thead tr ul".split()
    )
)
CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset("body head html".split())

# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# Keywords in a class, id or role attribute that indicate an element's purpose.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer foot "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo recommended related replies reply share side sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
ARTICLE_KEYWORDS = frozenset("article articlebody entry post story".split())
MAIN_CONTENT_KEYWORDS = frozenset("content main".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Modifier classes describe an element's surroundings or topic rather than its purpose.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S*")
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False)
class TagPath:
    """A path shared by elements with the same sequence of tags and class names from the root.

    `region` is the nearest ancestor-or-self layout element. An entire article is a single region.
    """

    tag: str = ""
    region: TagPath | None = None
    outer_region: TagPath | None = None
    in_article: bool = False
    in_main: bool = False
    is_link: bool = False
    children: dict[tuple[str, str], TagPath] = field(default_factory=dict)

    @cached_property
    def linked(self) -> TagPath:
        """The link (`<a>`) variant of this path, used for blocks that are mostly link text."""
        return replace(self, is_link=True)


class Block(NamedTuple):
    path: TagPath
    text: str


class _ElementTraits(NamedTuple):
    names: str
    is_furniture: bool
    is_header: bool
    is_article: bool
    is_main: bool


class _Element(NamedTuple):
    tag: str
    path: TagPath
    # Base path for child elements. It separates unnamed wrappers from their siblings.
    stem: TagPath
    is_furniture: bool = False
    in_form: bool = False


def parse_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, excluding those marked as boilerplate."""
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        if tag := match["tag"]:
            if match["end"]:
                parser.end(tag.lower())
            else:
                parser.start(tag.lower(), match["attributes"])
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        root = TagPath()
        root.region = root
        self.blocks: list[Block] = []
        self._open = [_Element("", root, root)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars, self._in_link = 0, False

    def add_text(self, text: str) -> None:
        if self._open[-1].is_furniture or self._open[-1].in_form:
            return
        text = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text)
        self._parts.append(text)
        if self._in_link:
            self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                path = self._open[-1].path
                is_link = 2 * self._link_chars > len(text)
                self.blocks.append(Block(path.linked if is_link else path, text))
            self._parts, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or tag in IGNORED_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
            return
        traits = _classify_element(tag, attributes)
        if tag in BLOCK_TAGS:
            self.end_block()
            if self._open_tags["p"]:
                self.end("p")
            while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._push(_build_block_element(self._open[-1], tag, traits))
            return
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        # Track an inline element only if it is boilerplate or nested in boilerplate of that tag.
        if (traits.is_furniture or self._open_tags[tag]) and not attributes.endswith(
            "/"
        ):
            self._push(self._open[-1]._replace(tag=tag, is_furniture=True))

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag == "a" or tag in BLOCK_TAGS:
            self._in_link = False
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _push(self, element: _Element) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag


def _build_block_element(
    parent: _Element, tag: str, traits: _ElementTraits
) -> _Element:
    base = parent.stem

    def build_path(is_layout: bool) -> TagPath:
        path = TagPath(
            tag,
            base.region,
            base.region,
            base.in_article or traits.is_article,
            base.in_main or traits.is_main,
        )
        if is_layout and not base.in_article:
            path.region = path
        return path

    key = (tag, traits.names)
    if key not in base.children:
        base.children[key] = build_path(
            tag in LAYOUT_TAGS or (tag == "section" and traits.names)
        )
    path = base.children[key]
    is_wrapper = tag == "td" or (tag == "div" and not traits.names)
    return _Element(
        tag,
        path,
        build_path(is_layout=True) if is_wrapper else path,
        parent.is_furniture
        or traits.is_furniture
        or (traits.is_header and not base.in_article),
        # Some sites wrap the whole page, article included, in a form.
        tag == "form"
        or (parent.in_form and not traits.is_article and not traits.is_main),
    )


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> _ElementTraits:
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    # The id of a heading or section is usually generated from its title.
    semantic_attrs = (
        "class",
        "role",
        "itemprop",
        *(() if tag in HEADINGS else ("id",)),
    )
    names = _MODIFIER_CLASS.sub(
        "", " ".join(attrs.get(name, "") for name in semantic_attrs)
    )
    keywords = set(re.findall("[a-z]+", names))
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    return _ElementTraits(
        " ".join(sorted(keywords)),
        is_hidden
        or tag in CONTROL_TAGS
        or (tag in BOILERPLATE_TAGS and tag not in ("form", "header"))
        or (tag != "main" and not keywords.isdisjoint(BOILERPLATE_KEYWORDS)),
        tag == "header" or "header" in keywords,
        tag == "article" or not keywords.isdisjoint(ARTICLE_KEYWORDS),
        tag == "main" or not keywords.isdisjoint(MAIN_CONTENT_KEYWORDS),
    )
