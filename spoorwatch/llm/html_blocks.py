"""A lenient, single-pass HTML parser that splits a page into blocks of visible text."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Content zones, ordered by how specifically the enclosing markup identifies the main text.
UNMARKED, IN_MAIN, IN_ARTICLE = range(3)

# Elements that start a new block of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Elements without content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
_ITEM_TAGS = frozenset("a dd dt li td th tr".split())
# Elements, and keywords in a class, id or role, that indicate boilerplate around the main text.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header iframe menu nav noscript object select
    svg template video""".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe""".split()
)

# Every branch also matches at the end of input, so malformed HTML causes no backtracking.
_MARKUP_REGEX = re.compile(
    r"""<(?: (script|style|title|textarea) (?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
           | !--.*?(?:-->|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_REGEX = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
# Modifier classes such as has-sidebar describe a wrapper and do not indicate boilerplate.
_MODIFIER_CLASS_REGEX = re.compile(r"\b(?:has|with|no|tag|category)[-_][\w-]*")


class Block(NamedTuple):
    """Whitespace-normalized text, with the tag that started it and its markup-derived features."""

    tag: str
    text: str
    zone: int
    is_furniture: bool
    is_links: bool


class Page(NamedTuple):
    """A page's blocks in document order and its most specific zone, even if that zone is empty."""

    blocks: list[Block]
    zone: int


class _Element(NamedTuple):
    name: str
    zone: int
    is_furniture: bool


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks.

    Unmatched end tags are ignored, and unclosed elements are closed with their parent.
    """
    parser = _Parser()
    parts = _MARKUP_REGEX.split(html)
    parser.add_text(parts[0])
    for slash, name, attributes, text in zip(
        *(parts[group::5] for group in (2, 3, 4, 5))
    ):
        if slash:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block("")
    return Page(parser.blocks, parser.zone)


class _Parser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.zone = UNMARKED
        self._stack = [_Element("", UNMARKED, False)]
        self._n_open: Counter[str] = Counter(a=0, p=0)
        self._tag = ""
        self._texts = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        self._texts.append(text := _unescape_html(text))
        if self._n_open["a"]:
            self._link_chars += len(text.strip())

    def end_block(self, next_tag: str) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            _, zone, is_boilerplate = self._stack[-1]
            is_link_dense = 2 * self._link_chars > len(text)
            self.blocks.append(
                Block(self._tag, text, zone, is_boilerplate, is_link_dense)
            )
        self._tag, self._texts, self._link_chars = next_tag, [], 0

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            if name != "br":
                self.close("p")
            self.end_block(name)
        if name in _VOID_TAGS or attributes.endswith(('"/', " /")) or attributes == "/":
            return
        if name in _ITEM_TAGS and self._stack[-1].name == name:
            self.close(name)
        element = self._element(name, attributes)
        if element.is_furniture != self._stack[-1].is_furniture:
            self.end_block(name)
        if not element.is_furniture:
            self.zone = max(self.zone, element.zone)
        self._stack.append(element)
        self._n_open[name] += 1

    def close(self, name: str) -> None:
        target_depth = max(self._n_open[name] - 1, 0)
        while self._n_open[name] > target_depth:
            parent, element = self._stack[-2:]
            if (
                element.name in _BLOCK_TAGS
                or element.is_furniture != parent.is_furniture
            ):
                self.end_block(f"/{element.name}")
            self._n_open[self._stack.pop().name] -= 1

    def _element(self, name: str, attributes: str) -> _Element:
        parent_name, zone, is_boilerplate = self._stack[-1]
        if name in ("html", "body", "main"):
            return _Element(name, max(zone, IN_MAIN) if name == "main" else zone, False)
        if name == "h1" and parent_name == "header" and zone == IN_ARTICLE:
            # The headline in an article's <header> is part of the main text.
            is_boilerplate = self._stack[-2].is_furniture
        is_boilerplate = (
            is_boilerplate
            or name in _BOILERPLATE_TAGS
            or _has_boilerplate_attributes(attributes)
        )
        return _Element(name, IN_ARTICLE if name == "article" else zone, is_boilerplate)


def _has_boilerplate_attributes(attributes: str) -> bool:
    for name, value in _ATTRIBUTE_REGEX.findall(attributes.lower()):
        if (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            return True
        if name in ("class", "id", "role"):
            if _BOILERPLATE_KEYWORDS.intersection(
                re.findall("[a-z]+", _MODIFIER_CLASS_REGEX.sub("", value))
            ):
                return True
    return False


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Character references with thousands of digits exceed Python's integer conversion limit.
        return unescape(re.sub(r"&#[0-9]{100,};?", "�", text))
