"""Parse HTML into a tree of block elements and hinted inline elements, with their visible text."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby
from operator import itemgetter
from zlib import crc32

# Tags that start a new text block. The model treats all tags in a group as equivalent.
TAG_GROUPS = {
    "article": "article",
    "main": "main",
    "furniture": "nav aside footer menu dialog address search",
    "header": "header",
    "form": "form fieldset legend",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "paragraph": "p",
    "quote": "blockquote pre figure figcaption details summary",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "box": "div center",
    "section": "section",
    "loose_text": "#text",
    "inline": "#inline",
}
# Keywords in class, id and role attributes that hint at an element's purpose.
HINT_GROUPS = {
    "content": "article blog body content entry main post prose story text",
    "navigation": """
        breadcrumb breadcrumbs crumbs links menu menubar nav navbar navigation pager pagination skip
        tabs toc toolbar topbar""",
    "frame": "bottom colophon contentinfo copyright foot footer legal masthead",
    "header": "head header top",
    "aside": """
        aside complementary more popular rail recommended related share sharing side sidebar social
        tags teaser trending widget""",
    "advert": """
        ad ads adsbygoogle adsense adslot adunit advert advertisement advertising banner promo
        sponsor sponsored""",
    "notice": """
        alert consent cookie cookies dialog disclaimer gdpr login modal newsletter notice overlay
        popup search signup subscribe""",
    "comment": "comment comments discussion feedback replies reply respond responses thread",
}
# Hint keywords specific to page layout. The rest are ambiguous, as they can also be article topics.
BOILERPLATE_TERMS = set(
    """ad ads adsbygoogle adsense adslot adunit advert advertisement breadcrumb breadcrumbs comment
    comments contentinfo footer masthead menubar nav navbar newsletter pager popup promo replies
    sidebar signup sponsored subscribe topbar""".split()
)
# Each group is one bit in the Node.marks bitmask. "jargon" flags a boilerplate term, and "only_id"
# flags hints that come only from the id attribute, which is often generated from a heading.
NODE_FLAGS = [
    *TAG_GROUPS,
    *(f"hint_{name}" for name in HINT_GROUPS),
    "jargon",
    "only_id",
]
FLAG_BITS = {name: 1 << position for position, name in enumerate(NODE_FLAGS)}
_TAG_BITS = {
    tag: FLAG_BITS[name] for name, tags in TAG_GROUPS.items() for tag in tags.split()
}
_HINT_BITS = {
    word: FLAG_BITS[f"hint_{name}"]
    for name, words in HINT_GROUPS.items()
    for word in words.split()
}

# Tags whose content is not rendered as prose, and void tags, which have no end tag.
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tags that implicitly close other open elements in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Number of hash buckets for attribute words, which bounds the model's vocabulary size.
N_TOKENS = 2**18
_ATTRIBUTE_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Node:
    """A DOM element that contains text. Its subtree spans ``page.blocks[first:end]``."""

    parent: int
    depth: int
    marks: int
    ancestor_marks: int
    first: int
    end: int = 0
    tokens: tuple[int, ...] = ()


@dataclass
class Block:
    """A text run that crosses no node boundary. ``node`` indexes its innermost enclosing node.

    ``gap`` is the separator from the previous block: a newline, a space or an empty string.
    """

    text: str
    link_chars: int
    n_tags: int
    node: int
    gap: str


@dataclass
class Page:
    """A parsed page: ``nodes`` in document order (root first) and ``blocks``. Both may be empty."""

    nodes: list[Node] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse ``html``, tolerating missing or unmatched end tags and dropping a truncated tag."""
    builder = _PageBuilder()
    # Marked sections are comments in HTML, but some Python versions reject unknown ones.
    builder.feed(html.removeprefix("\ufeff").replace("<![", "<!_["))
    if not builder.rawdata.startswith("<"):
        builder.close()
    return builder.finish()


def join_block_text(blocks: Iterable[Block], keep_mask: Iterable[bool]) -> str:
    """Join the text selected by ``keep_mask``, using the widest separator across dropped blocks."""
    parts, separator = [], ""
    for block, is_kept in zip(blocks, keep_mask):
        separator = max(separator, block.gap, key=("", " ", "\n").index)
        if is_kept:
            parts += [separator, block.text]
            separator = ""
    return "".join(parts[1:])


@dataclass(eq=False)
class _Open:
    """An open element on the parser stack. A block element gets a ``node`` once it contains text.

    ``named`` is the innermost hinted inline element enclosing this one within the same block.
    """

    tag: str
    marks: int
    muted: bool
    linked: bool
    tokens: tuple[int, ...] = ()
    node: int | None = None
    named: "_Open | None" = None


class _PageBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._page = Page()
        self._open = [_Open("#root", FLAG_BITS["box"], False, False)]
        self._open_blocks = self._open[:]
        self._open_tags = Counter()
        self._start_run()

    def finish(self) -> Page:
        while self._open:
            self._close_innermost()
        return self._page

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _TAG_BITS
        if is_block or tag == "hr":
            tags_to_close = _IMPLIED_END_TAGS.get(tag, {"p"})
            while (
                self._open_blocks[-1].tag in tags_to_close
                and not self._is_in_muted_inline()
            ):
                self.handle_endtag(self._open_blocks[-1].tag)
            if not self._open[-1].muted:
                self._end_run(closing=False)
        self._n_tags += 1
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        hint_flags, tokens, is_hidden = _parse_attributes(attrs)
        parent = self._open[-1]
        is_skipped = parent.muted or is_hidden or tag in _SKIPPED_TAGS
        in_link = parent.linked or tag == "a"
        element = _Open(
            tag,
            _TAG_BITS.get(tag, FLAG_BITS["inline"]) | hint_flags,
            is_skipped,
            in_link,
            tokens,
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(element)
        else:
            element.marks |= parent.named.marks if parent.named else 0
            element.named = element if hint_flags else parent.named

    def handle_endtag(self, tag: str) -> None:
        # An inline end tag cannot close an element outside the current block.
        if (
            tag in _TAG_BITS
            or tag in _SKIPPED_TAGS
            or self._open[-1].muted
            or self._is_open_inline(tag)
        ):
            remaining = self._open_tags[tag] - 1
            while self._open_tags[tag] > remaining >= 0:
                self._close_innermost()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.muted:
            self._texts.append(
                (element.named, data, len(data.strip()) * element.linked)
            )

    def _is_in_muted_inline(self) -> bool:
        return self._open[-1].muted and not self._open_blocks[-1].muted

    def _is_open_inline(self, tag: str) -> bool:
        if self._open_tags[tag]:
            for element in reversed(self._open):
                if element.tag == tag or element is self._open_blocks[-1]:
                    return element.tag == tag
        return False

    def _close_innermost(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._open_blocks[-1]:
            if not element.muted:
                self._end_run(closing=True)
            if element.node is not None:
                self._page.nodes[element.node].end = len(self._page.blocks)
            self._open_blocks.pop()

    def _start_run(self) -> None:
        self._texts, self._n_tags = [], 0

    def _end_run(self, closing: bool) -> None:
        """Flush the buffered line, giving it its own node if its element contains other blocks."""
        if not any(data.strip() for _, data, _ in self._texts):
            self._texts = []
            return
        nodes = self._page.nodes
        blocks = self._page.blocks
        separator = "\n"
        is_only_line = closing and self._open_blocks[-1].node is None
        line_node = self._innermost_node()
        if not is_only_line:
            line_node = self._add_node(line_node, FLAG_BITS["loose_text"])
        for inline, parts in groupby(self._texts, itemgetter(0)):
            _, data, link_chars = zip(*parts)
            raw_text = "".join(data)
            separator = separator or " " * raw_text[:1].isspace()
            if text := " ".join(raw_text.split()):
                node = (
                    self._add_node(line_node, inline.marks, inline.tokens)
                    if inline
                    else line_node
                )
                blocks.append(
                    Block(
                        text,
                        min(sum(link_chars), len(text)),
                        self._n_tags,
                        node,
                        separator,
                    )
                )
                nodes[node].end = nodes[line_node].end = len(blocks)
                separator, self._n_tags = " " * raw_text[-1].isspace(), 0
        self._start_run()

    def _innermost_node(self) -> int:
        first_new = len(self._open_blocks)
        while first_new and self._open_blocks[first_new - 1].node is None:
            first_new -= 1
        node = self._open_blocks[first_new - 1].node if first_new else -1
        for element in self._open_blocks[first_new:]:
            node = element.node = self._add_node(node, element.marks, element.tokens)
        return node

    def _add_node(self, parent: int, flags: int, tokens: tuple[int, ...] = ()) -> int:
        nodes = self._page.nodes
        first_block = len(self._page.blocks)
        parent_node = nodes[parent] if nodes else Node(-1, -1, 0, 0, 0)
        ancestor_flags = parent_node.marks | parent_node.ancestor_marks
        nodes.append(
            Node(
                parent,
                parent_node.depth + 1,
                flags,
                ancestor_flags,
                first_block,
                tokens=tokens,
            )
        )
        return len(nodes) - 1


def _parse_attributes(
    attrs: list[tuple[str, str | None]],
) -> tuple[int, tuple[int, ...], bool]:
    """Return an element's hint flags, its hashed attribute tokens, and whether it is hidden."""
    hint_flags = 0
    tokens = ()
    hint_sources = set()
    is_hidden = False
    for name, value in attrs:
        if name in ("class", "id", "role", "itemprop"):
            words = [word.lower() for word in _ATTRIBUTE_WORD.findall(value or "")]
            tokens += tuple(crc32(word.encode()) % N_TOKENS for word in words)
            for word in _HINT_BITS.keys() & words:
                hint_flags |= _HINT_BITS[word] | FLAG_BITS["jargon"] * (
                    word in BOILERPLATE_TERMS
                )
                hint_sources.add(name)
        elif name == "hidden" or (
            name == "style" and _INVISIBLE_STYLE.search(value or "")
        ):
            is_hidden = True
    return (
        hint_flags | FLAG_BITS["only_id"] * (hint_sources == {"id"}),
        tokens,
        is_hidden,
    )
