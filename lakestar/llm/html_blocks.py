"""Web pages as a tree of block elements and the text blocks in it.

This reads pages as they are found, not as they should be: tags are left open, closed twice or
nested wrongly, and a page may break off anywhere.  Elements inside a line, such as links and
emphasis, don't count as parts of the tree.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

#: Elements that hold no text of the page; what is in them is read over, markup included.
RAW = "script style textarea title xmp iframe noembed noframes noscript"
#: The same, for elements that hold other elements.
UNREAD = frozenset("head template svg math select button object video audio canvas datalist map".split())
BLOCKS = frozenset(
    "html body address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th"
    " thead tr ul".split()
) | UNREAD
#: Elements that end when another one of the second group begins beside them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
#: Elements that are never part of an article's text.
SIDE = frozenset("nav aside footer menu dialog search".split()) | UNREAD
#: Words in the class, id or role of an element that say the same.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies copyright disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices"
    " pager pagination popup promo promoted recommended related replies reply respond search share sharing sidebar signup"
    " social sponsor sponsored subscribe toolbar".split()
)
#: Marks behind a label: the element is named as something beside the article, or as a heading of the page.
BESIDE, HEADER = "!", "^"
#: Elements nested deeper than this hang on the last level.
DEEPEST = 60

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{RAW.replace(' ', '|')})(?=[\s/>]).*?(?:</(?:{RAW.replace(' ', '|')})\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)|(?P<text>[^<]++|<)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?<![\w-])hidden(?![\w-])|display\s*:\s*none|aria-hidden\s*=\s*\"?true", re.IGNORECASE)


class Block(NamedTuple):
    """Text between two borders of block elements; ``linked`` says how many of its characters are links."""

    node: int
    text: str
    linked: int


def _label(tag: str, attributes: str) -> str:
    """The tag and first class of an element, and the mark that its names give it."""
    if not attributes or attributes.isspace():
        return tag + HEADER * (tag == "header")
    first, words = "", set()
    for kind, *values in NAMES.findall(attributes):
        value = "".join(values).lower()
        words |= set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", "".join(values)).lower()))
        if kind.lower() == "class":
            first = re.sub(r"[^a-z-]+", "", value.split()[0]) if value.split() else ""
    label = f"{tag}.{first}" if first else tag
    if tag not in ("html", "body") and (words & SIDE_WORDS or HIDDEN.search(attributes)):
        return label + BESIDE
    return label + HEADER * (tag == "header" or bool(words & {"header", "masthead"}))


def read_page(html: str) -> tuple[list[int], list[str], list[Block]]:
    """Parent and label of every block element in page order, the first being a root, and the blocks."""
    parents, labels, blocks = [-1], ["page"], []
    path, parts, linked, in_link = [(0, "page")], [], 0, False

    def flush() -> None:
        nonlocal parts, linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append(Block(path[-1][0], text, min(linked, len(text))))
        parts, linked = [], 0

    def close(tags: set, until: frozenset | set = frozenset()) -> None:
        """End the innermost element in ``tags`` and all in it, unless one in ``until`` is nearer."""
        for depth in range(len(path) - 1, 0, -1):
            if path[depth][1] in tags:
                del path[depth:]
                return
            if path[depth][1] in until:
                return

    for token in TOKEN.finditer(html):
        text, tag = token["text"], (token["tag"] or "").lower()
        if text is not None:
            parts.append(text)
            linked += len(text) * in_link
        elif tag == "a":
            in_link = not token["end"]
        elif tag in ("br", "hr", "img"):
            parts.append(" ")
        elif tag in BLOCKS:
            flush()
            in_link = in_link and not token["end"]
            if token["end"]:
                close({tag}, {"td", "th"} if tag in ("p", "li") else frozenset())
                continue
            if path[-1][1] == "p":
                path.pop()
            if tag in ENDED_BY:
                close({t for t, others in ENDED_BY.items() if tag in others}, {"ul", "ol", "menu", "dl", "table"})
            parents.append(path[min(len(path), DEEPEST) - 1][0])
            labels.append(_label(tag, token["attributes"]))
            path.append((len(labels) - 1, tag))
    flush()
    return parents, labels, blocks
