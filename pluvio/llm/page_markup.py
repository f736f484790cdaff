"""Reading HTML as a tree of blocks, however badly it is nested."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

#: Elements that start a line of their own. All others run within a line.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe legend li main menu nav object ol optgroup option p pre "
    "search section select summary svg table tbody td template tfoot th thead tr ul video audio canvas".split())
EMPTY = frozenset(["hr"])
PARAGRAPH, OTHER_BLOCKS, NONE = frozenset(["p"]), BLOCKS - {"p"}, frozenset()
#: An element that starts ends an open one of these kinds, unless one of the bounds lies between them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, NONE),
}
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|textarea|noscript|xmp)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+|[^>]*)>
    |<[!?/][^>]*>""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Field:
    """Text of a block between other blocks, with its white space as one space, and how much of it links elsewhere."""

    text: str
    link_chars: int


@dataclass
class Block:
    tag: str
    names: str = ""  # words of its class, id and role, without digits
    parts: list[Block | Field] = field(default_factory=list)

    @property
    def label(self) -> str:
        return f"{self.tag}.{self.names}" if self.names else self.tag


@lru_cache(4096)
def _names(attributes: str) -> str:
    found = " ".join("".join(groups) for groups in NAMES.findall(attributes))
    return " ".join(sorted(set(re.sub(r"\d+", "", found.lower()).split())))


def read_blocks(html: str) -> Block:
    """The blocks of a page. Comments, scripts, styles and titles are left out, character references decoded."""
    root = Block("")
    stack, texts, links, linked, at = [root], [], 0, False, 0

    def end_line():
        nonlocal links
        if texts:
            if text := " ".join("".join(texts).split()):
                stack[-1].parts.append(Field(text, min(links, len(text))))
            texts.clear()
            links = 0

    def end(kinds: Collection, bounds: Collection):
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in kinds:
                del stack[i:]
                return
            if stack[i].tag in bounds:
                return

    for token in TOKEN.finditer(html):
        if token.start() > at:
            text = unescape(html[at:token.start()])
            texts.append(text)
            links += linked * len(text)
        at = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if tag == "a":
            linked = not closing
        elif tag == "br":
            texts.append(" ")
        elif tag in BLOCKS:
            end_line()
            if closing:
                end((tag,), NONE)
                continue
            end(PARAGRAPH, OTHER_BLOCKS)
            if tag in ENDS:
                end(*ENDS[tag])
            block = Block(tag, _names(token[4]) if token[4] else "")
            stack[-1].parts.append(block)
            if tag not in EMPTY:
                stack.append(block)
    texts.append(unescape(html[at:]))
    end_line()
    return root
