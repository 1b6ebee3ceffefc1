"""A lenient parser that splits HTML into visible text blocks, each linked to its tree element.

The tree only contains elements that break the text flow, so unclosed or misnested inline tags have
no effect. Parsing time is linear in the page size, and there is no limit on nesting depth.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*>?
      | <(/?)([a-z][^\s/>]*) ((?:=\s*"[^"]*" | =\s*'[^']*' | [^>])*+) >?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")

# Standard HTML elements: block-level elements, raw text elements whose content is neither parsed
# nor rendered as text, and controls and graphics whose text is not prose.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(eq=False)
class Element:
    """An HTML element. ``kind`` is its class, or else its id; ``names`` joins class, id and role."""

    tag: str
    parent: Element | None = None
    kind: str = ""
    names: str = ""
    is_hidden: bool = False


@dataclass(eq=False)
class Block:
    """Text rendered as one paragraph, with the number of its characters that are inside links."""

    element: Element
    text: str
    link_chars: int


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into its elements and non-empty text blocks, both in document order."""
    builder, position = _PageBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup[2] or "").lower()
        if markup[1]:
            builder.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not markup[3].endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        elif tag:
            builder.start(tag, markup[3])
    builder.add_text(html[position:])
    builder.end_block()
    return builder.elements, builder.blocks


class _PageBuilder:
    """Accumulates the element tree and text blocks during parsing."""

    def __init__(self) -> None:
        self.current = Element("html")
        self.elements = [self.current]
        self.blocks = []
        self.open_tags = Counter()
        self.runs = []
        self.link_chars = 0
        self.link_holder = None
        self.after_break = False

    def add_text(self, raw: str) -> None:
        if raw and not self.current.is_hidden:
            text = unescape(_OVERLONG_CHAR_REF.sub("�", raw)) if "&" in raw else raw
            self.runs.append(text)
            self.after_break &= text.isspace()
            if self.link_holder:
                self.link_chars += len(text.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self.runs).split()):
            self.blocks.append(
                Block(self.current, text, min(self.link_chars, len(text)))
            )
        self.runs, self.link_chars = [], 0

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag == "hr" or (tag == "br" and self.after_break):
            self.end_block()
        elif tag == "br":
            self.runs.append(" ")
            self.after_break = True
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and raw_attrs.endswith("/")
        ):
            return
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attrs
            or _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self.current.tag == "p" or self.current.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave()
        if tag in _BLOCK_TAGS or is_hidden or self.current.is_hidden:
            self._enter(tag, attrs, bool(is_hidden))
        elif tag == "a" and "href" in attrs:
            self.link_holder = self.current

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        elif tag == "a":
            self.link_holder = None
        if self.open_tags[tag]:
            while self._leave() != tag:
                pass

    def _enter(self, tag: str, attrs: dict[str, str], is_hidden: bool) -> None:
        parent = self.current
        kind = attrs.get("class") or attrs.get("id", "")
        names = " ".join(
            attrs[name] for name in ("class", "id", "role") if name in attrs
        )
        self.current = Element(tag, parent, kind, names, is_hidden or parent.is_hidden)
        self.elements.append(self.current)
        self.open_tags[tag] += 1

    def _leave(self) -> str:
        closed, self.current = self.current, self.current.parent
        self.open_tags[closed.tag] -= 1
        if self.link_holder is closed:
            self.link_holder = None
        return closed.tag
