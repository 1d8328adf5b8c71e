"""Web pages as trees of block elements, with the measures of each block."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

#: Elements whose content is never text of the page.
HIDDEN = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button", "canvas", "title", "noframes"}
#: Of those, the ones that hold no markup: they last until their own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "noframes"}
#: What can stand in a page's head. Anything else, text too, ends a head left open.
IN_HEAD = {"html", "head", "base", "basefont", "bgsound", "link", "meta", "title", "script", "style", "noscript", "noframes", "template"}
BLOCKS = {
    "html", "body", "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "legend", "li",
    "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", "caption",
}
#: Block elements that a new one of the same kind ends, if no list or table lies between.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPES = {"ul", "ol", "dl", "table", "html", "body"}
_CONTROLS = {"input", "button", "select", "textarea", "label"}

# As in browsers, a comment, a tag or a quoted value that is never closed lasts until the page ends.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    """One block element. Counts cover its own text until ``measure`` adds the
    blocks inside."""

    tag: str
    parent: int
    depth: int
    tokens: list[str]
    marked: bool = False
    children: list[int] = field(default_factory=list)
    own_chars: int = 0
    chars: int = 0
    linked: int = 0
    points: int = 0
    tags: int = 1
    controls: int = 0
    prose: int = 0
    start: int = 0


def parse_page(page: str, mark: str | None = None) -> tuple[list[Block], list[tuple[int, str]]]:
    """The page's blocks in order, parents first, and its texts as (block, text).

    Unclosed and misplaced tags are taken as browsers take them where it matters
    for text: a block ends an open paragraph, and an end tag closes what is open
    inside it. ``mark`` names an attribute to note on blocks.
    """
    blocks = [Block("html", -1, 0, [])]
    stack, links, hidden, texts = [0], 0, [], []
    at, end = 0, len(page)

    def write(text: str) -> None:
        if hidden == ["head"] and text.strip(" \t\n\f\r"):
            hidden.clear()
        if not text or hidden:
            return
        if "&" in text:
            text = html.unescape(text)
        block = blocks[stack[-1]]
        size = len(text) if not text.isspace() else 0
        block.own_chars += size
        block.linked += size if links else 0
        block.points += text.count(".") + text.count(",") if size else 0
        texts.append((stack[-1], text))

    def close(names: set[str], scopes: set[str]) -> None:
        for k in range(len(stack) - 1, 0, -1):
            tag = blocks[stack[k]].tag
            if tag in names:
                del stack[k:]
                return
            if tag in scopes:
                return

    while at < end:
        m = _TOKEN.search(page, at)
        if not m:
            write(page[at:])
            break
        write(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag, closing, rest = m[2].lower(), bool(m[1]), m[3]
        if hidden == ["head"] and not closing and tag not in IN_HEAD:
            hidden.clear()
        if hidden:
            if closing and tag in hidden:
                del hidden[hidden.index(tag) :]
            elif tag == "body" and not closing:
                hidden.clear()
            elif tag in HIDDEN and not closing and not rest.endswith("/"):
                hidden.append(tag)
        elif tag in HIDDEN:
            if not closing:
                blocks[stack[-1]].controls += tag in _CONTROLS
                if not rest.endswith("/"):
                    hidden.append(tag)
        if hidden and not closing and hidden[-1] == tag and tag in RAW:
            stop = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = stop.end() if stop else end
            hidden.pop()
            continue
        if hidden:
            continue
        if tag not in BLOCKS:
            blocks[stack[-1]].tags += not closing
            blocks[stack[-1]].controls += tag in _CONTROLS and not closing
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                texts.append((stack[-1], " "))
            continue
        links = 0
        if closing:
            close({tag}, set())
            texts.append((stack[-1], ""))
            continue
        if tag == "html":
            continue
        close({"p"}, BLOCKS - {"p"})
        if tag in _ENDED_BY:
            close(_ENDED_BY[tag], _SCOPES if tag != "tr" else {"table"})
        tokens = [f"<{tag}>"]
        for a in _ATTRIBUTE.finditer(rest):
            tokens += _WORD.findall((a[1] or a[2] or a[3] or "").lower())
        blocks.append(Block(tag, stack[-1], len(stack), tokens, bool(mark) and mark in rest))
        blocks[stack[-1]].children.append(len(blocks) - 1)
        texts.append((len(blocks) - 1, ""))
        if tag != "hr":
            stack.append(len(blocks) - 1)
    return blocks, texts


def measure(blocks: list[Block]) -> None:
    """Sum up each block's counts with those of the blocks inside it."""
    before = 0
    for b in blocks:
        b.start = before
        before += b.own_chars
        b.chars = b.own_chars
        b.prose = b.own_chars - b.linked if b.tag in ("p", "blockquote", "pre") else 0
    for b in reversed(blocks[1:]):
        p = blocks[b.parent]
        p.chars += b.chars
        p.linked += b.linked
        p.points += b.points
        p.tags += b.tags
        p.controls += b.controls
        p.prose += b.prose


def join_text(texts: list[tuple[int, str]], kept: list[bool]) -> str:
    """The kept blocks' texts, one line each, white space as single spaces.

    Text on either side of an inner block makes lines of its own."""
    lines, line, of = [], [], -1
    for block, text in [*texts, (-1, "")]:
        if (block != of or not text) and line:
            if joined := " ".join("".join(line).split()):
                lines.append(joined)
            line = []
        of = block
        if text and block >= 0 and kept[block]:
            line.append(text)
    return "\n".join(lines)
