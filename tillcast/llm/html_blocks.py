"""Parse a web page into text blocks, each with its position in the element tree."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# HTML tag names, grouped by their role in text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = (
    HEADINGS
    | set("section p pre blockquote figure figcaption ul ol li dl dt dd".split())
    | set("table caption thead tbody tfoot tr td th".split())
)
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog".split())
BLOCK_TAGS = (
    TEXT_TAGS
    | BOILERPLATE_TAGS
    | set(
        "html body main article header div address center details fieldset br hr".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
SKIPPED_TAGS = frozenset("template svg canvas object audio video select button".split())

_MARKUP = re.compile(
    r"""
    <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{8})0*+([0-9]*+);?")
_CODE_POINT_DIGITS = 7


@dataclass(eq=False, slots=True)
class Element:
    """A node in the element tree.

    ``container`` is the id of the nearest block-level element, itself included, that is not in
    ``TEXT_TAGS``. ``level`` counts all elements on the path from the root, and ``depth`` counts only
    the block-level ones.
    """

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    container: int
    in_link: bool = False
    unseen: bool = False
    block_tag: str = ""
    depth: int = 0
    level: int = 0


@dataclass(frozen=True, slots=True)
class Block:
    """A run of text between block-level tags, ``distance`` tree edges from the previous block.

    ``element`` is the outermost element that directly contains any of the text.
    """

    text: str
    link_share: float
    element: Element
    distance: int


def _normalize_char_reference(reference: re.Match) -> str:
    """Strip leading zeros from a numeric character reference, or return U+FFFD if still too long.

    This avoids Python's limit on the number of digits when parsing an integer.
    """
    return (
        f"&#{reference[1] or 0};"
        if len(reference[1]) <= _CODE_POINT_DIGITS
        else "\ufffd"
    )


class _PageBuilder:
    """Tracks open elements and completed blocks as tags and text are parsed in document order."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.current = Element("", {}, None, container=0)
        self.open_tags = Counter()
        self.n_elements = 0
        self.texts: list[str] = []
        self.link_chars = 0
        self.owner: Element | None = None
        self.last_depth = self.least_depth = 0

    def add_text(self, text: str) -> None:
        if not text or self.current.unseen:
            return
        if "&" in text:
            text = html.unescape(_LONG_REFERENCE.sub(_normalize_char_reference, text))
        self.texts.append(text)
        self.link_chars += len(text) * self.current.in_link
        if (
            self.owner is None or self.current.level < self.owner.level
        ) and text.strip():
            self.owner = self.current

    def end_block(self) -> None:
        if self.owner:
            raw_text = "".join(self.texts)
            depth = self.owner.depth
            distance = self.last_depth + depth - 2 * min(self.least_depth, depth)
            text = " ".join(raw_text.split())
            self.blocks.append(
                Block(text, self.link_chars / len(raw_text), self.owner, distance)
            )
            self.last_depth = self.least_depth = depth
        self.texts, self.link_chars, self.owner = [], 0, None

    def open(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.end_block()
            if tag != "br":
                self.close("p")
        if tag == "a" or (
            tag in ("li", "dt", "dd", "td", "th") and self.current.block_tag == tag
        ):
            self.close(tag)
        if tag in VOID_TAGS or (
            raw_attrs.endswith("/") and tag != "a" and not is_block
        ):
            return
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attrs)
        }
        hidden = "hidden" in attributes or _INVISIBLE.search(
            attributes.get("style", "")
        )
        parent = self.current
        self.n_elements += 1
        self.open_tags[tag] += 1
        self.current = Element(
            tag,
            attributes,
            parent,
            container=(
                self.n_elements
                if is_block and tag not in TEXT_TAGS
                else parent.container
            ),
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            unseen=parent.unseen or tag in SKIPPED_TAGS or bool(hidden),
            block_tag=tag if is_block else parent.block_tag,
            depth=parent.depth + is_block,
            level=parent.level + 1,
        )

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        while self.open_tags[tag]:
            closed, self.current = self.current, self.current.parent
            self.open_tags[closed.tag] -= 1
            if closed.tag in BLOCK_TAGS:
                self.end_block()
                self.least_depth = min(self.least_depth, self.current.depth)
            if closed.tag == tag:
                return


def parse_blocks(page: str) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed.

    Tolerates malformed HTML: unclosed elements end with their parent, and unmatched end tags are
    ignored.
    """
    builder, pos = _PageBuilder(), 0
    for markup in _MARKUP.finditer(page):
        builder.add_text(page[pos : markup.start()])
        pos = markup.end()
        if markup["closing"]:
            builder.close(markup["tag"].lower())
        elif markup["tag"]:
            builder.open(markup["tag"].lower(), markup["attributes"])
    builder.add_text(page[pos:])
    builder.end_block()
    return builder.blocks
