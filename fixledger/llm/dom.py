"""Lenient HTML parser that builds a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from collections.abc import Callable
from html import unescape
from itertools import batched
from typing import NamedTuple

PAGE, TEXT = "#page", "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, which start a new text block: paragraph-like, list-like and generic containers.
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p li dt dd td th pre blockquote caption figcaption summary legend address hr".split()
)
LIST_TAGS = frozenset(
    "ul ol dl table thead tbody tfoot tr figure details hgroup".split()
)
CONTAINER_TAGS = frozenset(
    "div section article main header footer nav aside form fieldset dialog menu center".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | LIST_TAGS | CONTAINER_TAGS
# Elements whose content is not body text.
SKIPPED_TAGS = frozenset(
    "svg template select datalist button object video audio canvas".split()
)
# Elements that never have content.
VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Maps each element to the start tags that implicitly close it when its end tag is omitted.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th", "tr", "tbody", "tfoot"}),
    "tr": {"tr", "tbody", "tfoot"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>])
        (?![^>]*/>(?:(?!</\1).)*?(?:<\1[\s>]|\Z))  # A final slash counts only if no end tag follows.
        .*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
# Python refuses to parse integers with thousands of digits, and a number this long is not a valid code point.
_OVERSIZED_ENTITY = re.compile(r"&#[0-9]{100,};?")
_PLAIN, _LINKED, _UNREAD = range(3)


class Node(NamedTuple):
    """An element, or a text block with ``link_chars`` characters of link text. The root's parent is -1."""

    parent: int
    tag: str
    attributes: str = ""
    text: str = ""
    link_chars: int = 0


def parse_blocks(
    html: str, is_standalone: Callable[[str, str], bool] = lambda tag, attributes: False
) -> list[Node]:
    """Parse HTML into nodes in document order, decoding entities and collapsing whitespace within each block.

    A single ``br`` becomes a space; two in a row end the block. An inline element gets its own node only if it matches
    ``is_standalone`` and is not inside code. Its text is then extracted without splitting the enclosing block.
    """
    builder = _TreeBuilder(is_standalone)
    parts = _MARKUP.split(_OVERSIZED_ENTITY.sub("\ufffd", html.removeprefix("\ufeff")))
    builder.add_text(parts[0])
    for _, is_end_tag, tag, attributes, text in batched(parts[1:], 5):
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    return builder.nodes


class _TreeBuilder:
    def __init__(self, is_standalone: Callable[[str, str], bool]):
        self.nodes = [Node(-1, PAGE)]
        self.pieces = []
        self.link_chars = 0
        self.is_after_break = False
        self.stands_apart = is_standalone
        # Unfinished blocks that enclose open inline nodes, as (node index, text fragments, link character count).
        self.interrupted = []
        # One stack entry per open element: (tag, index of the node receiving its text, text mode, innermost block tag).
        self.stack = [(PAGE, 0, _PLAIN, PAGE)]
        self.open = Counter()

    def add_text(self, text: str) -> None:
        mode = self.stack[-1][2]
        if mode != _UNREAD:
            self.pieces.append(unescape(text))
            self.is_after_break &= text.isspace()
            self.link_chars += len(text.strip()) if mode == _LINKED else 0

    def end_block(self) -> None:
        if self.pieces or self.interrupted:
            for block in (
                *self.interrupted,
                (self.stack[-1][1], self.pieces, self.link_chars),
            ):
                self._add_block(*block)
            self.interrupted, self.pieces, self.link_chars = [], [], 0

    def start(self, tag: str, attributes: str) -> None:
        _, node_id, mode, _ = self.stack[-1]
        if tag == "hr" or (tag == "br" and self.is_after_break):
            self.end_block()
        elif tag == "br":
            self.add_text(" ")
            self.is_after_break = True
        elif tag in BLOCK_TAGS and mode != _UNREAD:
            self.end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(
                enclosing_tag := self.stack[-1][3], ()
            ):
                self.end(enclosing_tag)
            self.nodes.append(Node(self.stack[-1][1], tag, attributes))
            self._push(tag, len(self.nodes) - 1, self.stack[-1][2])
        elif tag in BLOCK_TAGS or (
            tag in SKIPPED_TAGS and not attributes.endswith("/")
        ):
            self._push(tag, node_id, _UNREAD)
        elif mode != _UNREAD and self._is_own_node(tag, attributes):
            self.interrupted.append((node_id, self.pieces, self.link_chars))
            self.pieces, self.link_chars = [], 0
            self.nodes.append(Node(node_id, tag, attributes))
            self._push(
                tag, len(self.nodes) - 1, max(mode, _LINKED) if tag == "a" else mode
            )
        elif tag == "a" and self.stack[-1][0] != "a" and "href" in attributes.lower():
            self._push(tag, node_id, max(mode, _LINKED))
        elif tag == "code":
            self._push(tag, node_id, mode)

    def end(self, tag: str) -> None:
        closed_tag = None if self.open[tag] else tag
        while closed_tag != tag:
            closed_tag, node_id, *_ = self.stack[-1]
            if node_id != self.stack[-2][1] and self.interrupted:
                self._add_block(node_id, self.pieces, self.link_chars)
                _, self.pieces, self.link_chars = self.interrupted.pop()
            elif node_id != self.stack[-2][1]:
                self.end_block()
            self.stack.pop()
            self.open[closed_tag] -= 1

    def _is_own_node(self, tag: str, attributes: str) -> bool:
        if tag in VOID_TAGS or not self.stands_apart(tag, attributes):
            return False
        return not (attributes.endswith("/") or self.open["pre"] or self.open["code"])

    def _add_block(self, parent: int, fragments: list[str], link_chars: int) -> None:
        if text := " ".join("".join(fragments).split()):
            self.nodes.append(Node(parent, TEXT, "", text, min(link_chars, len(text))))

    def _push(self, tag: str, node_id: int, mode: int) -> None:
        self.stack.append(
            (
                tag,
                node_id,
                mode,
                tag if tag in BLOCK_TAGS and mode != _UNREAD else self.stack[-1][3],
            )
        )
        self.open[tag] += 1
