"""Text blocks of an HTML page, each with the names on its tag path."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

#: Elements that start a block of their own.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section select summary table tbody "
    "td tfoot th thead tr ul".split()
)
#: Elements whose content is no text of the page: up to the next closing tag, whatever stands before it ...
RAW = frozenset("script style title textarea iframe".split())
#: ... and with elements inside; the notes of a formula repeat it in another language and aren't shown.
SKIPPED = frozenset("template noscript svg object canvas annotation annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[a-zA-Z/!?][^>]*+>""", re.S
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
#: Where tags are no tags: comments and raw text.
_NO_TAGS = rf"<!--.*?(?:-->|\Z)|<({'|'.join(sorted(RAW))})\b(?:[^>]*[^>/])?>.*?(?:</\1\b|\Z)"
_RAW_END = {tag: re.compile(rf"</{tag}\b[^>]*>", re.I) for tag in RAW}
_SAME = {
    tag: re.compile(rf"""{_NO_TAGS}|<(/?){tag}(?![\w:-])((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.I | re.S) for tag in SKIPPED
}


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: float  # share of the text that lies in links


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    if "=" not in attributes:
        return (tag,)
    found = (part for m in _NAMED.finditer(attributes) for part in _WORD.findall((m[1] or m[2] or m[3] or "").lower()))
    return (tag, *("." + f for f in found))


def _ends(page: str, tag: str) -> dict[int, int]:
    """Where the content of each closed element of this kind starts, and where its closing tag ends."""
    ends, opened = {}, []
    for m in _SAME[tag].finditer(page):
        if m[2] is None:
            continue
        if not m[2]:
            if not _closes_itself(tag, m[3]):
                opened.append(m.end())
        elif opened:
            ends[opened.pop()] = m.end()
    return ends


def _closes_itself(tag: str, attributes: str) -> bool:
    return tag in ("svg", "annotation", "annotation-xml") and attributes.endswith("/")


def page_blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space made single blanks.

    Scripts, styles, comments and other content that is never shown are left
    out; nothing else is.  Unclosed and stray tags are put up with: of an
    element that is never closed only the tag is left out, unless it holds raw text.
    """
    page = page or ""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    ends: dict[str, dict[int, int]] = {}
    linked = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            path = tuple(n for _, names in stack for n in names)
            blocks.append(Block(path, text, min(1.0, linked / max(1, sum(map(len, parts))))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if any(t == "a" for t, _ in stack[-4:]):
                linked += len(text)

    while m := _TAG.search(page, at):
        add(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in RAW and not m[1]:
            end = _RAW_END[tag].search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in SKIPPED:
            if not m[1]:
                if tag not in ends:
                    ends[tag] = _ends(page, tag)
                at = ends[tag].get(at, at)
            continue
        if tag in BLOCK_TAGS:
            close()
        elif tag == "br":
            parts.append(" ")
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag not in VOID and not m[3].endswith("/"):
            if tag in SELF_CLOSING or tag in BLOCK_TAGS:
                # an open paragraph ends where another block starts; a list item where the next does
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == "p" or stack[i][0] == tag and tag in SELF_CLOSING:
                        del stack[i:]
                        break
                    if stack[i][0] in BLOCK_TAGS:
                        break
            stack.append((tag, _names(tag, m[3])))
    add(page[at:])
    close()
    return blocks
