"""Split an HTML page into leaf blocks of visible text, each with its ancestor path.

A path is a bitmask of the tag kinds that enclose the block and the roles those elements declare through
their tag name, class, id or ARIA role. Roles declared outside the nearest article or main element use
separate bits, which distinguishes an article in a form from a form in an article. Malformed markup is
handled in a single pass with browser-style error recovery.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

# Maps each role to the tags and the class, id or ARIA role keywords that declare it.
ROLES = {
    "article": ("article", ""),
    "main": ("main", ""),
    "content": ("", "article articlebody content entry main post story"),
    "menu": (
        "menu nav",
        "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination skip toolbar",
    ),
    "header": ("header", "banner header logo masthead topbar"),
    "footer": ("footer", "colophon contentinfo copyright foot footer legal"),
    "sidebar": (
        "aside",
        "aside complementary popular rail recommended related side sidebar trending widget",
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookies dialog gdpr modal newsletter notice paywall popup share sharing social subscribe",
    ),
    "advert": (
        "",
        "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored",
    ),
    "form": ("button fieldset form label select", "form login search signup"),
    "comments": (
        "",
        "comment commentlist comments discussion disqus replies reply respond",
    ),
    "hidden": ("", "hidden"),
}
# The tag kinds encoded in a path.
TAG_KINDS = {
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "list": "dd dl dt li ol ul",
    "table": "caption table tbody td tfoot th thead tr",
    "quote": "blockquote pre",
    "figure": "figcaption figure",
    "division": "address center details div hgroup section summary",
}
PATH_BITS = 2 * len(ROLES) + len(TAG_KINDS)
BIT_BY_NAME = {
    name: 1 << n
    for n, name in enumerate([*ROLES, *(f"outer {role}" for role in ROLES), *TAG_KINDS])
}
ROLE_MASK = (1 << len(ROLES)) - 1
CONTENT_MASK = BIT_BY_NAME["article"] | BIT_BY_NAME["main"] | BIT_BY_NAME["content"]

_LINK_BIT = 1 << PATH_BITS
_BITS_BY_TAG = {
    tag: BIT_BY_NAME[kind] for kind, tags in TAG_KINDS.items() for tag in tags.split()
}
_BITS_BY_TAG |= {
    tag: BIT_BY_NAME[role] for role, (tags, _) in ROLES.items() for tag in tags.split()
}
_BITS_BY_WORD = {
    word: BIT_BY_NAME[role]
    for role, (_, words) in ROLES.items()
    for word in words.split()
}
# Void elements, plus the document-level html, head and body elements.
_NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dd", "dt"},
    "dd": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(iframe|noscript|script|style|svg|template|textarea|title)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes, which describe an element's context or topic rather than its role.
_MODIFIER = re.compile(r"(?<![\w-])(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"(?<!\d)(?:[A-Z]?[a-z]+|[A-Z]+(?![a-z]))")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Cap numeric references at 8 digits: no code point needs more, and int() rejects thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


class Block(NamedTuple):
    """A leaf block. ``text`` is non-empty, with character references decoded and whitespace collapsed."""

    text: str
    path: int
    link_share: float


def extract_leaf_blocks(page: str) -> list[Block]:
    """Return a page's blocks in document order, excluding scripts, styles, comments and the title."""
    stack = _OpenElementStack()
    leading_text, *parts = _MARKUP.split(page)
    stack.add_text(leading_text)
    for closing, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5], strict=True
    ):
        if closing:
            stack.close(tag.lower())
        elif tag:
            stack.open(tag.lower(), attributes)
        if text:
            stack.add_text(text)
    stack.end_block()
    return stack.blocks


class _OpenElementStack:
    """A stack of open elements, each stored as (tag, path, depth of the nearest block element)."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open: list[tuple[str, int, int]] = [("", 0, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._texts: list[str] = []
        self._n_linked = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
        self._texts.append(text)
        if self._open[-1][1] & _LINK_BIT:
            self._n_linked += len(text)

    def end_block(self) -> None:
        if self._texts:
            raw = "".join(self._texts)
            if text := " ".join(raw.split()):
                self.blocks.append(
                    Block(
                        text,
                        self._open[self._open[-1][2]][1] & ~_LINK_BIT,
                        self._n_linked / len(raw),
                    )
                )
            self._texts, self._n_linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _NON_NESTING_TAGS:
            if tag in ("br", "hr"):
                self._texts.append(" ")
            return
        bits = _BITS_BY_TAG.get(tag, 0)
        if bits:
            self.end_block()
            tags_to_close = (
                ("p", *_IMPLIED_END_TAGS.get(tag, ()))
                if tag not in ("button", "label", "select")
                else ()
            )
            while self._open[self._open[-1][2]][0] in tags_to_close:
                self._unwind(self._open[-1][2])
        if (
            attributes
            and (role_bits := _parse_declared_roles(attributes))
            and (bits or role_bits & ~CONTENT_MASK)
        ):
            self.end_block()
            bits |= role_bits

        _, path, block_depth = self._open[-1]
        if tag in ("article", "main"):
            path = path & ~ROLE_MASK | (path & ROLE_MASK) << len(ROLES)
        self._depths[tag].append(len(self._open))
        self._open.append(
            (
                tag,
                path | bits | (_LINK_BIT if tag == "a" else 0),
                len(self._open) if bits else block_depth,
            )
        )

    def close(self, tag: str) -> None:
        """Close an element and any unclosed descendants. An inline end tag cannot close a block element."""
        if tag in _BITS_BY_TAG or tag == "br":
            self.end_block()
        if depths := self._depths.get(tag):
            depth = depths[-1]
            if self._open[depth][2] == depth:
                self.end_block()
                self._unwind(depth)
            elif depth > self._open[-1][2]:
                self._unwind(depth)

    def _unwind(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()


def _parse_declared_roles(attributes: str) -> int:
    roles = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "itemprop", "role"):
            for word in _NAME_WORD.findall(_MODIFIER.sub("", value)):
                roles |= _BITS_BY_WORD.get(word.lower(), 0)
        elif name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            roles |= BIT_BY_NAME["hidden"]
    return roles
