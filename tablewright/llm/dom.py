"""Parse HTML into a tree of block elements, tolerating malformed markup as a browser does."""

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

from tablewright.llm.batches import BoundedCache
from tablewright.llm.hints import HEADING_TAGS, is_unwanted_inline

TEXT_TAG = "#text"
# Elements that start a new text block; all other elements are treated as inline.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Inline elements that can contain an advert.
INLINE_TAGS = frozenset("a b em font i ins small span strong".split())
# Open elements that a start tag implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Elements that never contain body text. An unclosed script or style consumes the rest of the page.
RAW_TEXT_TAGS = ("script", "style")
IGNORED_TAGS = frozenset(
    [
        *RAW_TEXT_TAGS,
        *"audio button canvas iframe noscript select svg template textarea title video".split(),
    ]
)
MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)"
    r"""(?P<attributes>(?:=\s*"[^"]*+"|=\s*'[^']*+'|=|[^>=]++)*+)>?)""",
    re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
HINT_ATTRIBUTE_PATTERN = re.compile("class|hidden|style", re.IGNORECASE)
# Classes with these prefixes describe a page's topic, so they vary across pages of one template.
TAXONOMY_PREFIXES = ("category-", "tag-", "topic-")


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a text leaf whose checksum is stored in `digest`.

    `label` is the key used to match nodes across pages: the tag, followed by the id (prefixed
    with '#'), the classes and the role.
    """

    tag: str
    label: str
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    digest: int = 0
    unlinked_length: int = 0

    @classmethod
    def from_skeleton(cls, skeleton: list) -> "Node":
        """Rebuild a tree from the output of `skeleton`. Leaf text is not restored."""
        stack = []
        for label, digest, unlinked_length, num_children in reversed(skeleton):
            children = [stack.pop() for _ in range(num_children)]
            stack.append(
                cls(
                    label.partition(" ")[0],
                    label,
                    children,
                    "",
                    digest,
                    unlinked_length,
                )
            )
        return stack[0]

    def skeleton(self) -> list:
        """Flatten the tree, without its text, into a list that serialises to JSON at any depth."""
        return [
            [n.label, n.digest, n.unlinked_length, len(n.children)] for n in self.walk()
        ]

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            if node.children:
                stack += node.children[::-1]


def parse(page: str) -> Node:
    """Parse a page into a tree whose leaves hold unescaped, whitespace-normalised text."""
    builder = _TreeBuilder()
    position = 0
    unclosed_tags = set()
    while markup := MARKUP_PATTERN.search(page, position):
        builder.add_text(page[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag not in IGNORED_TAGS:
            builder.add_tag(tag, bool(markup["closing"]), markup["attributes"])
        elif not (
            markup["closing"]
            or markup["attributes"].endswith("/")
            or tag in unclosed_tags
        ):
            if end_tag := re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(
                page, position
            ):
                position = end_tag.end()
            elif tag in RAW_TEXT_TAGS:
                position = len(page)
            else:
                unclosed_tags.add(tag)
    builder.add_text(page[position:])
    builder.end_block()
    return builder.open[0]


class _TreeBuilder:
    def __init__(self):
        self.open = [Node("body", "body")]
        self.depths = defaultdict(list)
        self.parts = []
        self.unlinked = 0
        self.in_link = False
        # Open tags of the inline element being skipped, and the depth of its enclosing block.
        self.muting, self.muted_depth = [], 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self.muting:
            self.parts.append(_unescape_html(raw_text))
            self.unlinked += 0 if self.in_link else len(self.parts[-1].strip())

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                leaf = Node(
                    TEXT_TAG,
                    TEXT_TAG,
                    [],
                    text,
                    zlib.crc32(text.encode()),
                    self.unlinked,
                )
                self.open[-1].children.append(leaf)
            self.parts, self.unlinked = [], 0

    def add_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag in BLOCK_TAGS and is_closing:
            self._close(tag)
        elif tag in BLOCK_TAGS:
            self._start(
                Node(
                    tag,
                    (
                        " ".join((tag, *_get_element_names(attributes)))
                        if attributes
                        else tag
                    ),
                )
            )
        elif tag in ("br", "hr"):
            self.parts.append(" ")
        elif tag in INLINE_TAGS:
            self._pass_inline(tag, is_closing, attributes)

    def _pass_inline(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag == "a":
            self.in_link = not is_closing and "href" in attributes.lower()
        if self.muting and tag == self.muting[0]:
            self.muting[-1:] = [] if is_closing else [tag, tag]
        elif (
            not self.muting
            and HINT_ATTRIBUTE_PATTERN.search(attributes)
            and not attributes.endswith("/")
        ):
            if is_unwanted_inline(_get_element_names(attributes)):
                self.muting, self.muted_depth = [tag], len(self.open)

    def _start(self, node: Node) -> None:
        self.end_block()
        tags_to_close = IMPLIED_END_TAGS.get(node.tag, ())
        while (
            (tag := self.open[-1].tag) == "p"
            or tag in HEADING_TAGS
            or tag in tags_to_close
        ):
            self._leave(len(self.open) - 1)
        self.open[-1].children.append(node)
        self.depths[node.tag].append(len(self.open))
        self.open.append(node)

    def _close(self, tag: str) -> None:
        """Close an element. Unmatched end tags are ignored, except `</p>` (an empty paragraph)."""
        if self.depths[tag] or tag == "p":
            self.end_block()
        if self.depths[tag]:
            self._leave(self.depths[tag][-1])

    def _leave(self, depth: int) -> None:
        while len(self.open) > depth:
            self.depths[self.open.pop().tag].pop()
        if depth < self.muted_depth:
            self.muting = []


def _unescape_html(raw_text: str) -> str:
    try:
        return html.unescape(raw_text)
    except ValueError:
        # A character reference with thousands of digits is invalid and exceeds `int`'s digit limit.
        return html.unescape(re.sub(r"&#\d{100,};?", "�", raw_text))


def _get_element_names(attributes: str) -> tuple[str, ...]:
    """Return id, class and role names, caching short attribute strings as they recur across pages."""
    return (
        ELEMENT_NAMES_CACHE[attributes]
        if len(attributes) < 200
        else _parse_element_names(attributes)
    )


def _parse_element_names(attributes: str) -> tuple[str, ...]:
    values = {
        name: value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    # Keep digits that distinguish classes ("col1"). In ids or on their own, they are just counters.
    class_and_role_tokens = (
        f"{values.get('class', '')} {values.get('role', '')}".split()
    )
    names = {
        "-".join(re.findall("(?<![0-9])[0-9]*+[a-z][a-z0-9]*", token))
        for token in class_and_role_tokens
    }
    id_words = re.findall(
        r"(?<![a-z0-9])([a-z]+)[0-9]*(?![a-z0-9])", values.get("id", "")
    )
    names.add("#" + "-".join(id_words))
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        names.add("hidden")
    return tuple(
        sorted(
            name for name in names - {"", "#"} if not name.startswith(TAXONOMY_PREFIXES)
        )
    )


ELEMENT_NAMES_CACHE = BoundedCache(_parse_element_names, limit=10_000)
