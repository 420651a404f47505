"""Tokenize an HTML page into a balanced stream of block-level tokens and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from functools import cache, lru_cache
from html import unescape
from typing import NamedTuple

from profitloom.llm.html.roles import ASIDE, CHROME, role_of

# An opening token is the tag name plus its role, if it has one, e.g. `div/aside`.
TEXT, CLOSE = "#text", "/"

# Tags grouped by HTML parsing and rendering behaviour.
_UNRENDERED_TAGS = set(
    "script style title textarea noscript template iframe svg select".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = _VOID_TAGS - {"br", "hr"} | set(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr
    picture q rp rt ruby s samp small span strike strong sub sup time tt u var""".split()
)
_IMPLIED_TAGS = {"html", "head", "body", "br", "hr"}
_AUTO_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?
    |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL | re.VERBOSE,
)
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/\Z""")
# Python rejects integer strings with thousands of digits, so truncate long character references.
# Eight significant digits are enough to detect an out-of-range code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Page(NamedTuple):
    """A tokenized page: opening, `CLOSE` and `TEXT` tokens, with one text block per `TEXT`."""

    tokens: tuple[str, ...]
    blocks: list[str]
    unlinked_chars: list[int]


def tokenize(html: str) -> Page:
    """Tokenize any string as HTML, closing unclosed elements and ignoring unmatched end tags."""
    builder, pos = _PageBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            builder.text(html[pos : match.start()])
        pos = match.end()
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _UNRENDERED_TAGS:
            if not closing and (
                tag == "script" or not _SELF_CLOSING_PATTERN.search(attributes)
            ):
                pos = _find_content_end(tag, html, pos)
        elif closing:
            builder.close(tag)
        elif tag:
            builder.open(tag, attributes)
    builder.text(html[pos:])
    return builder.finish()


class _PageBuilder:
    def __init__(self) -> None:
        self._tokens: list[str] = []
        self._blocks: list[str] = []
        self._unlinked_chars: list[int] = []
        self._stack: list[str] = []
        self._open: Counter[str] = Counter()
        self._run: list[str] = []
        self._linked = 0
        self._in_link = False
        self._in_code = False
        self._muted: list[str] = []

    def text(self, raw: str) -> None:
        if not self._muted:
            text = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._run.append(text)
            self._linked += self._in_link * (len(text.strip()) + 1)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link |= tag == "a"
            self._in_code |= tag == "code"
            # Inside code, names such as `comment` are only used for syntax highlighting.
            is_code = self._in_code or self._open["pre"]
            is_boilerplate = (
                _cached_role(tag, attributes) in (ASIDE, CHROME) and not is_code
            )
            if tag not in _VOID_TAGS and (self._muted or is_boilerplate):
                self._muted.append(tag)
            return
        self._end_block()
        if tag in _IMPLIED_TAGS:
            return
        while self._stack and self._stack[-1] in ("p", *_AUTO_CLOSE_RULES.get(tag, ())):
            self._pop()
        self._stack.append(tag)
        self._open[tag] += 1
        self._tokens.append(
            f"{tag}/{role}" if (role := _cached_role(tag, attributes)) else tag
        )

    def close(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link &= tag != "a"
            self._in_code &= tag != "code"
            if self._muted and self._muted.pop() != tag and tag in self._muted[:1]:
                self._muted.clear()
        elif self._open[tag]:
            self._end_block()
            self._muted.clear()
            while self._pop() != tag:
                pass

    def finish(self) -> Page:
        self._end_block()
        tokens = *self._tokens, *[CLOSE] * len(self._stack)
        return Page(tokens, self._blocks, self._unlinked_chars)

    def _pop(self) -> str:
        self._open[tag := self._stack.pop()] -= 1
        self._tokens.append(CLOSE)
        return tag

    def _end_block(self) -> None:
        if self._run:
            if block := " ".join("".join(self._run).split()):
                self._tokens.append(TEXT)
                self._blocks.append(block)
                self._unlinked_chars.append(max(len(block) - self._linked, 0))
            self._run, self._linked = [], 0


_cached_role = lru_cache(maxsize=4096)(role_of)


def _find_content_end(tag: str, html: str, pos: int) -> int:
    """Return the end offset of an unrendered element's content. Only `svg` and `template` nest."""
    depth = 1
    for match in _compile_tag_pattern(tag).finditer(html, pos):
        if match[1]:
            depth -= 1
        elif tag in ("svg", "template"):
            depth += not _SELF_CLOSING_PATTERN.search(match[2])
        if not depth:
            return match.start()
    return len(html)


@cache
def _compile_tag_pattern(tag: str) -> re.Pattern:
    return re.compile(rf"<(/?){tag}(?=[\s/>])([^<>]*+)", re.IGNORECASE)
