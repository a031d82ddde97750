"""Parse HTML into a tree of block elements and text, tolerating malformed markup."""

from __future__ import annotations

import re
import zlib
from html import unescape

from ledgerflow.llm.furniture import HIDDEN, is_modifier_class, is_inline_boilerplate
from ledgerflow.llm.wrappers import (
    HEADING_TAGS,
    PROSE_TAGS,
    TEXT_TAG,
    Term,
    make_element,
)

# Elements that end a text block. Other elements, such as b and span, do not produce a term.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup li main menu nav ol p pre search section select
    summary table td th tr ul""".split()
)
_BREAK_TAGS = ("br", "hr")

# Void and document-level elements, whose names are no signal for classifying text.
_NEUTRAL_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)

# Inline boilerplate that contains one of these is either unclosed or wraps the whole page.
_ARTICLE_TAGS = ("article", "h1", "main")

# Elements with optional end tags: the open tags each one closes, and the ancestors that limit scope.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Deeper elements still split blocks, but their text is attached to the ancestor at this depth.
_MAX_DEPTH = 48

# Matches a comment, an element with no readable text, a declaration or a tag. Each alternative also
# matches when truncated by the end of the input, so nothing is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | svg\b[^<>]*/>
      | (?P<opaque>iframe|noscript|script|style|svg|template|textarea|title)(?=[\s/>])
        .*?(?:</(?P=opaque)\s*>|\Z)
      | [!?][^>]*>?
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# A numeric character reference far outside Unicode, which may exceed Python's int conversion limit.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


def parse_html(html: str, number_blocks: bool = True) -> tuple[Term, list[str]]:
    """Parse HTML into a term tree and its text blocks, unescaped and with whitespace collapsed."""
    builder = _PageBuilder(number_blocks)
    position = 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        if match["tag"]:
            builder.add_tag(
                match["tag"].lower(), match["attributes"], bool(match["end"])
            )
    builder.add_text(html[position:])
    return builder.finish(), builder.blocks


def _extract_element_names(attributes: str) -> str:
    """Extract class, role, itemprop and id names, stripping numbers that vary between pages."""
    names = set()
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "role", "itemprop"):
            classes = re.sub(r"(?<=[-_])\d{3,}", "", value).split()
            names.update(
                class_name
                for class_name in classes
                if not is_modifier_class(class_name)
            )
        elif name == "id":
            names.update(re.sub(r"\d+", "", value).split())
        elif name == "hidden" or (
            name == "style" and re.search(r"display:\s*none", value)
        ):
            names.add(HIDDEN)
        elif name == "aria-hidden" and value == "true":
            names.add(HIDDEN)
    return " ".join(sorted(names))


class _PageBuilder:
    """Tree builder that tracks the stack of open elements, their children and the current block."""

    def __init__(self, number_blocks: bool) -> None:
        self.number_blocks = number_blocks
        self.open: list[tuple[str, str, list[Term]]] = [("body", "", [])]
        self.blocks: list[str] = []
        self.pieces: list[str] = []
        self.link_chars = 0
        self.in_link = False
        self.too_deep = 0
        # Inline boilerplate being skipped: its tag once per nesting level, and its parent's depth.
        self.skipped: list[str] = []
        self.skipped_under = 0

    def add_text(self, text: str) -> None:
        if self.skipped or not (self.pieces or text.strip()):
            return
        self.pieces.append(unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text)))
        if self.in_link:
            self.link_chars += len(text.strip())

    def add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag == "a":
            self.in_link = not is_end_tag and "href" in attributes.lower()
        if tag in _BREAK_TAGS:
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            if not is_end_tag:
                self._open(tag, attributes)
            elif self.too_deep:
                self.too_deep -= 1
            else:
                self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        elif tag not in _NEUTRAL_TAGS and not attributes.endswith("/"):
            self._pass_inline(tag, attributes, is_end_tag)

    def finish(self) -> Term:
        self._end_block()
        self._close_from(1)
        return make_element(*self.open[0])

    def _pass_inline(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        """Skip inline boilerplate text until its end tag, or its parent's if it is unclosed."""
        if self.skipped:
            if tag == self.skipped[0] and is_end_tag:
                self.skipped.pop()
            elif tag == self.skipped[0]:
                self.skipped.append(tag)
        elif not is_end_tag:
            in_sentence = self.open[-1][0] in PROSE_TAGS or bool(self.pieces)
            if is_inline_boilerplate(
                tag, _extract_element_names(attributes), in_sentence
            ):
                self.skipped, self.skipped_under = [tag], len(self.open)

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            term = Term(
                TEXT_TAG,
                literal=zlib.crc32(text.encode()),
                chars=len(text),
                link_chars=min(self.link_chars, len(text)),
                blocks=(len(self.blocks),) * self.number_blocks,
            )
            self.open[-1][2].append(term)
            self.blocks.append(text)
        self.pieces, self.link_chars = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        if tag in _ARTICLE_TAGS:
            self.skipped = []
        if self.open[-1][0] == "p":
            self._close_from(len(self.open) - 1)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if len(self.open) < _MAX_DEPTH:
            self.open.append(
                (tag, _extract_element_names(attributes) if attributes else "", [])
            )
        else:
            self.too_deep += 1

    def _close(
        self, tags: tuple[str, ...] | frozenset[str], scope_tags: tuple[str, ...] = ()
    ) -> None:
        """Close the innermost open element in ``tags``, if any, without crossing ``scope_tags``."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth][0]
            if tag in tags:
                self._close_from(depth)
            if tag in tags or tag in scope_tags:
                return

    def _close_from(self, depth: int) -> None:
        if depth < self.skipped_under:
            self.skipped = []
        while len(self.open) > depth:
            tag, names, children = self.open.pop()
            if children:
                self.open[-1][2].append(make_element(tag, names, children))
