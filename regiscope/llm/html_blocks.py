"""Web pages as sequences of text blocks with the path of elements around each."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

#: Elements whose start or end begins a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button center caption dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html "
    "legend li main menu nav ol optgroup option p pre section select summary table tbody td tfoot th thead tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
_RAW = "script|style|title|template|noscript|textarea|iframe|object|svg|math"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})(?=[\s/>])[^>]*+(?:>.*?(?:</(?P=raw)\s*+[^>]*+>|\Z)|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<more>(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-z][^<>]*+(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)|(?P<text>[^<]++|<)", re.S | re.I)
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements end others of these kinds that were left open.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: So many of the outermost and of the innermost elements around a block describe it.
PATH_ENDS = 6


class Block(NamedTuple):
    """A block's text, what its path of elements is called, and how much of the text is links."""

    text: str
    path: tuple[str, ...]
    linked: float


@lru_cache(20_000)
def element_names(tag: str, more: str) -> tuple[str, ...]:
    """What an element is called: its tag, and the words of its class, id and role, each also by its first five letters."""
    words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", " ".join("".join(found) for found in _NAMED.findall(more))).lower())
    return (f"<{tag}>", *dict.fromkeys(part for word in words[:20] for part in (word, word[:5] + "~")))


def blocks(page: str | None) -> list[Block]:
    """The blocks of a page that hold text, in order; character references are decoded and white space inside is one space.

    Unclosed and stray tags are accepted, and a page may end anywhere. A null page has no blocks.
    """
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    opened: Counter = Counter()
    texts: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        if texts:
            text = " ".join(html.unescape("".join(texts)).split())
            if text:
                around = [name for _, name in (stack if len(stack) <= 2 * PATH_ENDS else stack[:PATH_ENDS] + stack[-PATH_ENDS:])]
                found.append(Block(text, tuple(dict.fromkeys(part for name in around for part in name)), min(1.0, linked / len(text))))
            texts.clear()
        linked = 0

    def close(tag: str) -> None:
        while stack:
            last = stack.pop()[0]
            opened[last] -= 1
            if last == tag:
                return

    for token in _TOKEN.finditer(page or ""):
        if (text := token["text"]) is not None:
            texts.append(text)
            if opened["a"] > 0:
                linked += len(text)
            continue
        if (tag := token["tag"]) is None:
            continue
        tag = tag.lower()
        block = tag in BLOCK_TAGS
        if block:
            flush()
        elif tag == "br":
            texts.append(" ")
        if token["close"]:
            if opened[tag] > 0:
                close(tag)
            continue
        for ended in ("p",) if block else ():
            if opened[ended] > 0:
                close(ended)
        for ended in _ENDS.get(tag, ()):
            if opened[ended] > 0 and stack[-1][0] == ended:
                close(ended)
        if tag not in VOID_TAGS and not token["more"].endswith("/") and (block or tag == "a"):
            stack.append((tag, element_names(tag, token["more"])))
            opened[tag] += 1
    flush()
    return found
