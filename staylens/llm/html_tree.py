"""Parse possibly malformed HTML into a tree of block elements with visible text at the leaves."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

TEXT_TAG = "#text"
CONTENT = "content"
HEADER = "header"
BOILERPLATE = "boilerplate"

# Tag names, grouped by how browsers render them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption summary legend".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "address article aside blockquote center details dialog div dl fieldset figure footer form header hgroup "
    "main menu nav ol search section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

# Keywords that classify an element by its tag name, class, id or role, highest priority first.
_CUE_WORDS = {
    BOILERPLATE: frozenset(
        "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
        "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
        "discussion foot footer form gdpr legal login menu modal nav navbar navigation newsletter notice pager "
        "pagination popular popup promo rail recommended related replies reply respond search share sharing side "
        "sidebar signup social sponsor sponsored subscribe toolbar trending widget".split()
    ),
    HEADER: frozenset("head header masthead topbar".split()),
    CONTENT: frozenset("article body content entry main post prose story text".split()),
}

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Modifier classes such as `has-sidebar` or `tag-social` do not describe the element itself.
_MODIFIER = re.compile(r"(?<![a-z])(?:has|no|with|without|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_RAW_END = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.I) for name in _RAW_TEXT_TAGS
}


@dataclass
class Node:
    """An element, or a text node if `tag` is `TEXT_TAG`. `link_chars` counts the characters of `text` inside links."""

    parent: int
    tag: str
    cue: str | None = None
    text: str = ""
    link_chars: int = 0


class _OpenElement(NamedTuple):
    """An entry on the open-element stack, with the innermost node's index and the state its children inherit."""

    tag: str
    node: int
    in_link: bool
    hidden: bool


def _classify_element(tag: str, attribute_text: str) -> tuple[str | None, bool]:
    """Return the element's cue (content, header, boilerplate or None) and whether it is hidden."""
    words, hidden = {tag}, tag in _IGNORED_TAGS
    if attribute_text:
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(attribute_text)
        }
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        words.update(
            word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", names))
        )
        hidden = (
            hidden
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
    for cue, keywords in _CUE_WORDS.items():
        if not keywords.isdisjoint(words):
            return cue, hidden
    return None, hidden


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(-1, "body")]
        self._open = [_OpenElement("body", 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].hidden:
            self._parts.append(unescape(text))
            self._link_chars += (
                len(self._parts[-1].strip()) if self._open[-1].in_link else 0
            )

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.nodes.append(
                Node(
                    self._open[-1].node,
                    TEXT_TAG,
                    None,
                    text,
                    min(self._link_chars, len(text)),
                )
            )
        self._parts, self._link_chars = [], 0

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end("p")
            while (
                open_tag := self.nodes[self._open[-1].node].tag
            ) in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_tag)
        elif tag == "a":
            self.end("a")
        cue, hidden = _classify_element(tag, attribute_text)
        parent = self._open[-1]
        hidden = hidden or parent.hidden
        node = parent.node
        # Ignore misleading cues: headings are named after their topic, and highlighted code has classes like `comment`.
        if tag in HEADING_TAGS or self._depths["pre"] or self._depths["code"]:
            cue = None
        is_boilerplate_block = (
            cue == BOILERPLATE and self.nodes[node].tag not in PARAGRAPH_TAGS
        )
        if not hidden and (tag in _BLOCK_TAGS or is_boilerplate_block):
            self.end_block()
            self.nodes.append(Node(node, tag, cue))
            node = len(self.nodes) - 1
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag,
                node,
                parent.in_link or (tag == "a" and "href" in attribute_text.lower()),
                hidden,
            )
        )

    def end(self, tag: str) -> None:
        """Close the innermost open `tag`, if any. A misnested formatting tag does not close blocks inside it."""
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if self._open[-1].node != self._open[depth - 1].node:
            if self._open[depth][1:] == self._open[depth - 1][1:]:
                return
            self.end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def parse_html(html: str | None) -> list[Node]:
    """Parse a page in linear time and return its nodes in document order (pre-order), with the root at index 0.

    Text in scripts, styles, comments, form controls and hidden elements is dropped. Character references are
    decoded, and whitespace within a block is collapsed to a single space.
    """
    html = (html or "").removeprefix("\ufeff")
    builder = _TreeBuilder()
    position = 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        is_end_tag, name, attribute_text = markup.groups()
        position, tag = markup.end(), (name or "").lower()
        if not tag or tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            continue
        if tag in ("br", "hr"):
            builder.add_text(" ")
        elif is_end_tag:
            builder.add_text(" " if tag in _BLOCK_TAGS else "")
            builder.end(tag)
        elif tag not in _BLOCK_TAGS and tag != "a" and attribute_text.endswith("/"):
            continue
        elif tag in _RAW_TEXT_TAGS:
            position = _RAW_END[tag].search(html, position).end()
        else:
            builder.start(tag, attribute_text)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.nodes
