"""HTML stripping that produces one line per text block and blank lines in place of layout elements.

Real-world pages are minified and have unclosed tags, so lines are split on block tags rather than on line
breaks in the source, and malformed input never raises an error.
"""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their role in a page.
CODE_TAGS = "script style title textarea noscript iframe".split()
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
ARTICLE_TAGS = {"article", "main"}
CONTAINER_TAGS = set("body center div header html section".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
ITEM_TAGS = set("dd dt li td th tr".split())
BLOCK_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
BOILERPLATE_TAGS = BLOCK_BOILERPLATE_TAGS | set(
    "audio button canvas label object select svg template video".split()
)
OTHER_BLOCK_TAGS = set(
    "address caption details dl fieldset figcaption figure hr ol summary table ul".split()
)
BLOCK_TAGS = (
    ARTICLE_TAGS
    | CONTAINER_TAGS
    | PROSE_TAGS
    | ITEM_TAGS
    | BLOCK_BOILERPLATE_TAGS
    | OTHER_BLOCK_TAGS
)

# Words in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_NAMES = set(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu menubar nav navbar navigation
    newsletter pager pagination popup promo sidebar signup sponsor sponsored subscribe toolbar topbar""".split()
)
# Words that can indicate boilerplate but are just as likely part of a topic, as in "binary-search" or "side-effects".
AMBIGUOUS_BOILERPLATE_NAMES = set(
    """alert copyright dialog disclaimer foot login modal notice related replies reply search share sharing side
    social widget""".split()
)
# Neutral words that only describe an element's shape, position or owner.
GENERIC_NAMES = set(
    """area article articles bar block bottom box button buttons container form global icons item left links list
    page panel post posts reader right section site slot thread top user wrap wrapper""".split()
)
# Words that make a name describe a layout, topic or state instead: "has-sidebar", "tag-social", "comments-open".
NAME_QUALIFIERS = {"category", "has", "no", "tag", "with", "without", "open", "closed"}

ARTICLE_GAP = 10
MAX_LINK_SHARE = 0.5
CONTENT_SHARE = 0.5

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(?P<code>{"|".join(CODE_TAGS)})(?=[\s/>]).*?(?:</(?P=code)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python raises ValueError when parsing an integer with thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


class ContentSignal(IntEnum):
    """How strongly the markup indicates that a line is main content."""

    NONE = 0
    MAIN = 1
    OWN_ARTICLE = 2


class Line(NamedTuple):
    """A block's text (empty for a blank line) and its content signal."""

    text: str
    marking: ContentSignal = ContentSignal.NONE


class _BoilerplateStatus(IntEnum):
    """Whether an element is boilerplate. A ``MAYBE`` element can turn out to wrap the main content."""

    NO = 0
    MAYBE = 1
    YES = 2


@dataclass
class _Element:
    """An HTML element. ``chars``, ``titles`` and ``mains`` count its contents and are valid only once it is closed."""

    tag: str
    block: "_Element | None" = None
    article: "_Element | None" = None
    furniture: _BoilerplateStatus = _BoilerplateStatus.NO
    in_article: bool = False
    in_link: bool = False
    in_code: bool = False
    has_blocks: bool = False
    chars: int = 0
    titles: int = 0
    mains: int = 0


def _classify_boilerplate(
    tag: str, attributes: dict[str, str], parent: _Element
) -> _BoilerplateStatus:
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return _BoilerplateStatus.YES
    if tag in BOILERPLATE_TAGS:
        return _BoilerplateStatus.MAYBE if tag == "form" else _BoilerplateStatus.YES
    status = _BoilerplateStatus.NO
    if tag in ("html", "body") or parent.in_code:
        return status
    names = [
        (key, name)
        for key in ("class", "id", "role")
        for name in attributes.get(key, "").split()
    ]
    for key, name in (("tag", tag), *names):
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        boilerplate_words = words & BOILERPLATE_NAMES
        # A header inside an article contains its title, so it is not boilerplate.
        if "header" in words and not parent.in_article and tag not in PROSE_TAGS:
            boilerplate_words.add("header")
        # Heading and section ids are usually generated from the title, so they are unreliable indicators.
        if words & NAME_QUALIFIERS or (key == "id" and tag in HEADING_TAGS):
            continue
        if (
            words - GENERIC_NAMES
            and words - GENERIC_NAMES <= boilerplate_words | AMBIGUOUS_BOILERPLATE_NAMES
        ):
            return _BoilerplateStatus.YES
        if boilerplate_words and (key, tag) != ("id", "section"):
            status = _BoilerplateStatus.MAYBE
    return status


class _PageParser:
    """Parses a page into lines, tracking a stack of open elements.

    ``wrapper_indices`` lists the ``MAYBE`` elements, numbered in document order, that are not boilerplate.
    """

    def __init__(self, html: str, wrapper_indices: Collection[int] = ()):
        self._lines: list[tuple[str, _Element]] = []
        self._root = _Element("")
        self._root.block = self._root
        self._open = [self._root]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._linked = 0
        self._suspects: list[_Element] = []
        self._cleared = wrapper_indices

        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            self.add_text(html[position : match.start()])
            position = match.end()
            if match["end"]:
                self.close(match["tag"].lower())
            elif match["tag"]:
                self.open(match["tag"].lower(), match["attributes"])
        self.add_text(html[position:])
        self.end_line()
        while self._open[-1] is not self._root:
            self.close(self._open[-1].tag)

    def _is_content(self, element: _Element) -> bool:
        return element.titles > 0 or element.chars > CONTENT_SHARE * self._root.chars

    def wrappers(self) -> set[int]:
        """Return the indices of ``MAYBE`` elements that contain the page title or most of its text, but no ``main``."""
        return {
            i
            for i, element in enumerate(self._suspects)
            if self._is_content(element) and not element.mains
        }

    def lines(self) -> list[Line]:
        def get_content_signal(element: _Element) -> ContentSignal:
            if element.article and self._is_content(element.article):
                return ContentSignal.OWN_ARTICLE
            return ContentSignal.MAIN if element.in_article else ContentSignal.NONE

        return [
            Line(text, get_content_signal(element)) for text, element in self._lines
        ]

    def add_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if element.furniture < _BoilerplateStatus.YES and not element.in_link:
            self._root.chars += len(raw_text.strip())
        if raw_text and not element.furniture:
            text = unescape(
                _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", raw_text)
            )
            self._texts.append(text)
            self._linked += len(text.strip()) if element.in_link else 0

    def end_line(self) -> None:
        element = self._open[-1]
        text = " ".join("".join(self._texts).split())
        is_prose = element.in_article and element.block.tag in PROSE_TAGS
        if text and (is_prose or self._linked <= MAX_LINK_SHARE * len(text)):
            self._lines.append((text, element))
        elif text:
            self._leave_blank(1)
        self._texts, self._linked = [], 0

    def _leave_blank(self, count: int) -> None:
        """Append blank lines, except inside boilerplate or an article, so an inline ad does not split the article."""
        if not (self._open[-1].in_article or self._open[-1].furniture):
            self._lines += [("", self._root)] * count

    def _mark_edge(self, element: _Element) -> None:
        if element.tag in ARTICLE_TAGS and not element.furniture:
            self._leave_blank(ARTICLE_GAP)
        elif element.furniture or element.tag in CONTAINER_TAGS:
            self._leave_blank(2 if element.has_blocks and not element.furniture else 1)

    def _start_block(self, tag: str) -> None:
        self.end_line()
        enclosing_tag = self._open[-1].block.tag
        if enclosing_tag == "p" or (
            enclosing_tag in ITEM_TAGS and tag == enclosing_tag
        ):
            self.close(enclosing_tag)
        container = self._open[-1].block
        if container.tag in CONTAINER_TAGS and not container.has_blocks:
            self._leave_blank(1)
        container.has_blocks = True

    def _judge(
        self, element: _Element, status: _BoilerplateStatus
    ) -> _BoilerplateStatus:
        if status != _BoilerplateStatus.MAYBE:
            return status
        self._suspects.append(element)
        return (
            _BoilerplateStatus.NO
            if len(self._suspects) - 1 in self._cleared
            else status
        )

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._start_block(tag)
        elif tag == "br":
            self.add_text(" ")
        if tag in VOID_TAGS or (
            raw_attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        parent = self._open[-1]
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        is_main = tag == "main" or attributes.get("role") == "main"
        element = _Element(
            tag,
            parent.block,
            parent.article,
            in_article=parent.in_article or is_main or tag in ARTICLE_TAGS,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            in_code=parent.in_code or tag in ("code", "pre"),
            chars=-self._root.chars,
            titles=-self._root.titles,
            mains=-self._root.mains,
        )
        if not is_main:
            element.furniture = max(
                parent.furniture,
                self._judge(element, _classify_boilerplate(tag, attributes, parent)),
            )
        self._root.titles += tag == "h1" and element.furniture < _BoilerplateStatus.YES
        self._root.mains += is_main
        if tag == "article":
            element.article = element
        if tag in BLOCK_TAGS:
            element.block = element
            self._mark_edge(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost ``tag`` and any unclosed elements inside it."""
        if tag in BLOCK_TAGS:
            self.end_line()
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            if self._open[-1].tag in BLOCK_TAGS:
                self.end_line()
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            element.chars += self._root.chars
            element.titles += self._root.titles
            element.mains += self._root.mains
            if element.tag == "article" and not element.furniture:
                # Add a gap even inside <main>, so text after an article must meet the density threshold on its own.
                self._lines += [("", self._root)] * ARTICLE_GAP
            elif element.tag in BLOCK_TAGS:
                self._mark_edge(element)


def parse_page_lines(html: str) -> list[Line]:
    """Return a page's text blocks in order, with character references decoded and whitespace collapsed.

    Scripts, styles and tags are removed. Containers, link lists and boilerplate (menus, forms, ads, comments,
    etc.) produce blank lines, so the distance between two lines reflects the layout. A form or an element with
    an ambiguous name is treated as boilerplate unless it contains the page's title or most of its text.
    """
    parser = _PageParser(html)
    return (
        _PageParser(html, wrapper_indices)
        if (wrapper_indices := parser.wrappers())
        else parser
    ).lines()
