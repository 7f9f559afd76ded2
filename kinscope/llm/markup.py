"""Parse possibly malformed HTML into a tree of block elements and text blocks.

Each node has a token that identifies its role: a hash of the tag and class path for an element, or
of that path and the text for a text block. Pages generated from the same template share tokens.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass

import xxhash

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Layout containers and other block-level elements. All remaining elements are treated as inline.
CONTAINERS = frozenset(
    "html body main article section div center form table tbody tr td".split()
)
BLOCKS = (
    CONTAINERS
    | HEADINGS
    | frozenset(
        """p pre blockquote address ul ol li dl dt dd figure figcaption details summary caption thead tfoot th
    hgroup header footer nav aside menu dialog fieldset""".split()
    )
)
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "header footer nav aside menu dialog form fieldset button label".split()
)
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer contentinfo
    sidebar aside complementary widget related share social ad ads advert adverts advertisement sponsor sponsored
    promo cookie cookies consent notice popup modal newsletter subscribe comment comments replies""".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SELF_CLOSING = ('"/', "'/", " /")
# Maps a start tag to the open elements it implicitly closes. Any block element also closes a paragraph.
_IMPLIED_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|template|iframe|select|svg)(?![^\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|hidden|style")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_CONTENT_TAGS = frozenset(["main", "article", "h1"])


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a text block if ``tag`` is empty. ``place`` is its index in document order.

    ``prose`` counts the characters in its subtree, excluding links and boilerplate (flagged by ``furniture``).
    """

    token: int
    place: int
    parent: "Node | None"
    tag: str = ""
    text: str = ""
    furniture: bool = False
    prose: int = 0
    link_characters: int = 0
    links: int = 0


def _classify_tag(tag: str, attributes: str) -> tuple[str, bool]:
    """Return the words in a tag's class, id and role, and whether they or a hidden state mark it as boilerplate."""
    if (
        not attributes
        or tag in ("html", "body", "main")
        or not _RELEVANT_ATTRIBUTE.search(attributes.lower())
    ):
        return "", False
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = [word.lower() for word in _NAME_WORD.findall(names)]
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return " ".join(words), is_hidden or not BOILERPLATE_WORDS.isdisjoint(words)


def _collapse_whitespace(fragments: list[str]) -> str:
    """Join and trim the fragments, collapsing each run of whitespace to a single space."""
    text = "".join(fragments).strip()
    # The ASCII space is the only printable whitespace character, so most texts can skip the split.
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


@dataclass
class _InlineBoilerplate:
    """An open inline boilerplate element and its enclosing ``block``.

    ``depth`` counts open tags with the same name, including its own. Nested blocks start at node index ``first``.
    """

    tag: str
    block: Node
    depth: int = 1
    first: int | None = None


class _PageParser:
    def __init__(self) -> None:
        self.nodes = [Node(0, 0, None, "html")]
        self._open = self.nodes[0]
        self._open_tags = defaultdict(int)
        self._siblings = defaultdict(int)
        self._pieces = []
        self._linked = []
        self._links = 0
        self._in_link, self._muted = False, False
        self._inline: list[_InlineBoilerplate] = []

    def text(self, fragment: str) -> None:
        if not self._muted:
            self._pieces.append(html.unescape(fragment))
            if self._in_link:
                self._linked.append(self._pieces[-1])

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._start_block(tag, *_classify_tag(tag, attributes))
        elif tag == "hr":
            self.end_text()
        elif tag == "br":
            self.text(" ")
        elif tag not in _VOID_TAGS and not attributes.endswith(_SELF_CLOSING):
            self._start_inline(tag, attributes)

    def end(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_text()
            self._in_link = False
            while self._open_tags[tag] and self._close() != tag:
                pass
            return
        if tag == "a":
            self._in_link = False
        if self._inline and tag == self._inline[-1].tag:
            self._inline[-1].depth -= 1
            if not self._inline[-1].depth:
                self._end_inline_furniture()

    def end_text(self) -> None:
        if self._pieces:
            if text := _collapse_whitespace(self._pieces):
                node = self._add(f" {text}")
                link_len = (
                    len(_collapse_whitespace(self._linked)) if self._linked else 0
                )
                node.text, node.prose, node.link_characters, node.links = (
                    text,
                    len(text) - link_len,
                    link_len,
                    self._links,
                )
            self._pieces, self._linked = [], []
        self._links = 0
        if self._muted:
            self._muted, self._inline[-1].first = False, len(self.nodes)

    def _start_inline(self, tag: str, attributes: str) -> None:
        if not self._muted and (
            tag in BOILERPLATE_TAGS or _classify_tag(tag, attributes)[1]
        ):
            self._inline.append(_InlineBoilerplate(tag, self._open))
            self._muted = True
            return
        if self._inline and tag == self._inline[-1].tag:
            self._inline[-1].depth += 1
        if tag == "a":
            self._in_link, self._links = "href" in attributes.lower(), self._links + 1

    def _end_inline_furniture(self) -> None:
        """Drop nested blocks unless they contain the main content. Nesting is only confirmed by the end tag."""
        element, self._muted = self._inline.pop(), False
        if element.first and _CONTENT_TAGS.isdisjoint(
            node.tag for node in self.nodes[element.first :]
        ):
            self.end_text()
            while self._open is not element.block:
                self._close()
            del self.nodes[element.first :]

    def _start_block(self, tag: str, role: str, is_boilerplate: bool) -> None:
        self.end_text()
        while self._open.tag == "p" or self._open.tag in _IMPLIED_ENDS.get(tag, ()):
            self._close()
        is_boilerplate |= tag in BOILERPLATE_TAGS
        if self._open_tags["article"]:
            # Keep an article's header, which contains its title. Treat a nested article as a user comment.
            is_boilerplate = (
                tag == "article"
                or is_boilerplate
                and "header" not in (tag, *role.split())
            )
        if not role and tag in ("div", "td"):
            # Anonymous containers can only be distinguished by sibling position.
            self._siblings[self._open] += 1
            role = self._siblings[self._open]
        self._open = self._add(f"{tag} {role}")
        self._open.tag, self._open.furniture = tag, is_boilerplate
        self._open_tags[tag] += 1

    def _add(self, name: str) -> Node:
        node = Node(
            xxhash.xxh3_64_intdigest(name.encode(), self._open.token) >> 1,
            len(self.nodes),
            self._open,
        )
        self.nodes.append(node)
        return node

    def _close(self) -> str:
        closed, self._open = self._open, self._open.parent
        self._open_tags[closed.tag] -= 1
        while self._inline and self._inline[-1].block is closed:
            self._inline.pop()
        return closed.tag


def parse_page(source: str) -> list[Node]:
    """Return a page's nodes in document order, root first, skipping scripts, styles and comments.

    Character references are decoded. Whitespace within a block, including ``<br>``, collapses to one space.
    """
    parser = _PageParser()
    parts = _MARKUP.split(source)
    parser.text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_text()
    _unmark_content_wrappers(parser.nodes)
    _aggregate_prose_lengths(parser.nodes)
    return parser.nodes


def _unmark_content_wrappers(nodes: list[Node]) -> None:
    """Clear the boilerplate flag on content wrappers, even a form or an element with class "has-sidebar".

    A content wrapper contains the main element, an article with a title, or a title and most of the text.
    """
    prose_lengths = [node.prose for node in nodes]
    has_title = [node.tag == "h1" for node in nodes]
    wraps_content = [False] * len(nodes)
    for node in reversed(nodes[1:]):
        idx, parent_idx = node.place, node.parent.place
        prose_lengths[parent_idx] += prose_lengths[idx] * (node.tag != "h1")
        has_title[parent_idx] |= has_title[idx]
        wraps_content[parent_idx] |= (
            wraps_content[idx]
            or node.tag == "main"
            or (node.tag == "article" and has_title[idx])
        )
    for node in nodes:
        if node.tag in CONTAINERS and (
            wraps_content[node.place]
            or has_title[node.place]
            and 2 * prose_lengths[node.place] > prose_lengths[0]
        ):
            node.furniture = False


def _aggregate_prose_lengths(nodes: list[Node]) -> None:
    """Aggregate text and link counts bottom-up, flagging link-dense nodes as boilerplate regardless of name."""
    for node in reversed(nodes[1:]):
        node.furniture |= node.links >= 3 and 4 * node.prose < node.link_characters
        if not node.furniture:
            node.parent.prose += node.prose
            node.parent.link_characters += node.link_characters
            node.parent.links += node.links
