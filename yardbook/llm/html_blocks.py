"""Parse HTML, including malformed HTML, into leaf text blocks in linear time."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Inline and void elements, as defined by the HTML standard.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)

# An inline element with one of these marks is split from the surrounding text as its own block.
_AD_OR_HIDDEN_MARKS = frozenset(
    ".ad .ads .adsbygoogle .advert .advertisement .hidden .sponsored".split()
)

# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>])
        .*?(?:</(?P=raw)\s*>|\Z)
      | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S*)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as "has-sidebar" or "tag-cookies" describe an element's state or topic, not its role.
_STATE_NAME_PATTERN = re.compile(
    r"(?<![A-Za-z])(?:category|has|no|tag|with|without)[-_A-Z]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"(?<![\w-])(?:display: *none|visibility: *hidden)", re.IGNORECASE
)
_ATTRIBUTE_VALUE_PATTERN = re.compile(r"""=\s*(?:"[^"]*"|'[^']*'|\S*)""")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Page(NamedTuple):
    """A page's text blocks in document order, and its element tree. Element 0 is the root.

    An element's ``marks`` are its tag, the words in its class, id and role attributes, and
    ``.hidden`` if its attributes hide it.
    """

    texts: list[str]
    leaves: list[int]
    linked_shares: list[float]
    parents: list[int]
    marks: list[tuple[str, ...]]


def parse_page(html: str | None) -> Page:
    """Parse HTML into blocks. Decode entities, collapse whitespace, and skip scripts and styles."""
    html = html or ""
    page = Page([], [], [], [0], [("",)])
    stack, open_tags = [0], Counter()
    parts, linked_chars, in_link, pos = [], 0, False, 0

    def flush_block() -> None:
        if text := " ".join("".join(map(_decode_entities, parts)).split()):
            page.texts.append(text)
            page.leaves.append(stack[-1])
            page.linked_shares.append(linked_chars / sum(map(len, parts)))

    def close_innermost() -> str:
        tag = page.marks[stack.pop()][0]
        open_tags[tag] -= 1
        return tag

    for markup in _MARKUP_PATTERN.finditer(html):
        start, end = markup.span()
        if start > pos:
            parts.append(html[pos:start])
            linked_chars += in_link * (start - pos)
        pos, (_, closing_slash, tag, attributes) = end, markup.groups("")
        tag = tag.lower()
        if tag == "a":
            in_link = not closing_slash
        elif tag == "br":
            parts.append(" ")
        elif tag and (
            tag not in _INLINE_TAGS or open_tags[tag] or _is_ad_or_hidden(attributes)
        ):
            if parts:
                flush_block()
                parts, linked_chars = [], 0
            if closing_slash:
                in_link = False
                while open_tags[tag] and close_innermost() != tag:
                    pass
            elif tag not in _VOID_TAGS and not attributes.endswith("/"):
                while _is_implicitly_closed(page.marks[stack[-1]][0], tag):
                    close_innermost()
                page.parents.append(stack[-1])
                stack.append(len(page.marks))
                names = (
                    () if tag in ("html", "body") else _extract_name_words(attributes)
                )
                page.marks.append((tag, *names))
                open_tags[tag] += 1
    parts.append(html[pos:])
    flush_block()
    return page


def _is_implicitly_closed(current_tag: str, next_tag: str) -> bool:
    return current_tag in ("p", "head") or next_tag in _IMPLICITLY_CLOSED_BY.get(
        current_tag, ()
    )


def _is_ad_or_hidden(attributes: str) -> bool:
    return bool(attributes) and not _AD_OR_HIDDEN_MARKS.isdisjoint(
        _extract_name_words(attributes)
    )


@lru_cache(maxsize=4096)
def _extract_name_words(attributes: str) -> tuple[str, ...]:
    words = _NAME_WORD_PATTERN.findall(
        _STATE_NAME_PATTERN.sub(
            "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
        )
    )
    # Classes such as "overflow-hidden" or "hidden-print" do not hide the element.
    words = [word for word in words if word.lower() != "hidden"]
    if (
        _HIDDEN_STYLE_PATTERN.search(attributes)
        or "hidden" in _ATTRIBUTE_VALUE_PATTERN.sub(" ", attributes).lower().split()
    ):
        words.append("hidden")
    return tuple(f".{word.lower()}" for word in words)


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )
