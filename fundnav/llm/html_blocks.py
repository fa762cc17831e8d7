"""Flatten a web page into its visible text blocks.

The standard library's parser raises on some malformed markup and takes quadratic time on unterminated tags, and crawl
data contains both. The patterns here accept any input in one pass: an unterminated token runs to the end of the page.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

_TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?
    | <[!?/][^>]*+>?
    | (?P<text>.[^<]*+)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)

# Python's int() rejects strings with thousands of digits. The first eight significant digits are enough to determine
# whether a reference is a valid code point.
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)

# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {"p": _BLOCK_TAGS, "li": {"li"}, "tr": {"tr"}}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(["dd", "dt"], {"dd", "dt"}) | dict.fromkeys(
    ["td", "th"], {"td", "th", "tr"}
)


class Element(NamedTuple):
    """An HTML element, indexed in document order with 0 as the root. ``block`` indexes the innermost block element."""

    tag: str = ""
    classes: str = ""
    id: str = ""
    parent: int = 0
    block: int = 0
    in_link: bool = False
    unseen: bool = False


class Block(NamedTuple):
    words: list[str]
    linked_words: int
    element: int


class _BlockParser:
    def __init__(self):
        self.elements, self.blocks = [Element()], []
        self._stack, self._open_tags = [0], Counter()
        self._pieces, self._linked_words = [], 0

    @property
    def _innermost(self) -> Element:
        return self.elements[self._stack[-1]]

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and not self._innermost.unseen:
            self._end_block()
        while tag in _IMPLICITLY_CLOSED_BY.get(
            enclosing_tag := self.elements[self._innermost.block].tag, ()
        ):
            self.end_tag(enclosing_tag)
        if tag == "br":
            self.add_text(" ")
        if tag not in _VOID_TAGS and not (
            tag in _HIDDEN_TAGS and attributes.endswith("/")
        ):
            self._open(
                tag,
                {
                    name.lower(): value.strip("\"'")
                    for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
                },
            )

    def end_tag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._close_innermost()

    def add_text(self, text: str) -> None:
        if not self._innermost.unseen:
            self._pieces.append(text)
            self._linked_words += len(text.split()) if self._innermost.in_link else 0

    def close(self) -> None:
        while len(self._stack) > 1:
            self._close_innermost()
        self._end_block()

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._innermost
        index = len(self.elements)
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        element = Element(
            tag,
            classes=" ".join(filter(None, map(attributes.get, ("class", "role")))),
            id=attributes.get("id", ""),
            parent=self._stack[-1],
            block=index if tag in _BLOCK_TAGS else parent.block,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            unseen=parent.unseen or tag in _HIDDEN_TAGS or is_hidden,
        )
        self.elements.append(element)
        self._stack.append(index)
        self._open_tags[tag] += 1

    def _close_innermost(self) -> str:
        element = self._innermost
        if element.tag in _BLOCK_TAGS and not element.unseen:
            self._end_block()
        self._stack.pop()
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            self.blocks.append(
                Block(words, min(self._linked_words, len(words)), self._innermost.block)
            )
        self._pieces, self._linked_words = [], 0


def flatten(html: str) -> tuple[list[Element], list[Block]]:
    parser = _BlockParser()
    for token in _TOKEN_PATTERN.finditer(html):
        if token["text"]:
            parser.add_text(
                unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", token["text"]))
            )
        elif token["end"]:
            parser.end_tag(token["tag"].lower())
        elif token["tag"]:
            parser.start_tag(token["tag"].lower(), token["attributes"])
    parser.close()
    return parser.elements, parser.blocks
