"""Score text blocks as content or boilerplate from the tags and attributes of their ancestors.

A hint is a score from 0 to 1, not a final label. It decays with each container between the element
and the block. Boilerplate hints are also discounted when removing the element would leave no
article: a form or "sidebar wrapper" that contains all of the page's prose scores close to zero.
"""

import re
from dataclasses import dataclass

import numpy as np

from tillcast.llm.html_blocks import BOILERPLATE_TAGS, HEADINGS, Block, Element

# Words in a class, id or role that indicate boilerplate or main content.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar "
    "navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead footer "
    "contentinfo copyright sidebar aside complementary widget comment comments reply replies "
    "cookie cookies consent notice popup modal dialog newsletter subscribe signup login".split()
)
HEADER_WORDS = frozenset("header head".split())
CONTENT_WORDS = frozenset("article content main post entry story".split())
# Words that indicate boilerplate on some pages and article content on others.
AMBIGUOUS_WORDS = frozenset(
    "discussion related recommended share sharing social search legal side foot alert".split()
)
# Words that only identify the element as a generic container.
CONTAINER_WORDS = frozenset(
    "area block box container list section slot wrap wrapper".split()
)

_DECAY = 0.9
_AMBIGUOUS_WEIGHT = 0.5
# A boilerplate hint gets full confidence if the rest of the page has this many characters of
# prose, or a tenth as many marked up as content.
_ARTICLE_CHARS = 200
_MARKED_WEIGHT = 10
_PROSE_WORDS = 10

# Classes like ``has-sidebar`` or ``tag-social`` describe the page, not the element.
_PAGE_CLASS = re.compile(r"(?:has|with|no|layout|tag|category)[-_]")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


@dataclass(eq=False, slots=True)
class _Node:
    """An element containing text, with its own hints, later combined with inherited ones."""

    element: Element | None
    parent: "_Node | None"
    content: float = 0.0
    furniture: float = 0.0
    has_heading: bool = False
    prose: float = 0.0
    prose_unless_furniture: float = 0.0
    prose_elsewhere: float = 0.0


def _element_hints(element: Element, in_content: bool) -> tuple[float, float]:
    """Return the content and boilerplate scores from an element's own tag and attributes."""
    tag = element.tag
    if tag in ("html", "body"):
        return 0.0, 0.0
    # A header inside the content contains the headline, so it is not boilerplate.
    boilerplate_words = (
        BOILERPLATE_WORDS if in_content else BOILERPLATE_WORDS | HEADER_WORDS
    )
    content_matches = int(tag in CONTENT_WORDS)
    last_word_score = 0.0
    any_word_score = 0.0
    for attribute in element.attributes.keys() & {"class", "id", "role", "itemprop"}:
        for name in element.attributes[attribute].split():
            words = (
                []
                if _PAGE_CLASS.match(name)
                else map(str.lower, _NAME_WORD.findall(name))
            )
            words = [word for word in words if word not in CONTAINER_WORDS]
            scores = [
                (
                    1.0
                    if w in boilerplate_words
                    else _AMBIGUOUS_WEIGHT * (w in AMBIGUOUS_WORDS)
                )
                for w in words
            ]
            if not any(scores):
                content_matches += not CONTENT_WORDS.isdisjoint(words)
            elif attribute == "id" and (tag == "section" or tag in HEADINGS):
                # These IDs are usually link anchors generated from a title.
                last_word_score = max(last_word_score, scores[-1] ** 2)
            else:
                # The last word identifies the element: ``user-comments`` vs. ``comments-open``.
                last_word_score = max(last_word_score, scores[-1])
                any_word_score = max(any_word_score, *scores)
    tag_score = float(tag in BOILERPLATE_TAGS or (tag == "header" and not in_content))
    return min(1.0, content_matches), max(
        tag_score, last_word_score, any_word_score * _AMBIGUOUS_WEIGHT**content_matches
    )


def _build_tree(blocks: list[Block]) -> dict[Element | None, _Node]:
    """Build nodes for the blocks' ancestors, parents first, each counting only its direct prose."""
    nodes = {None: _Node(None, None)}
    for block in blocks:
        unvisited, element = [], block.element
        while element not in nodes:
            unvisited.append(element)
            element = element.parent
        for element in reversed(unvisited):
            parent = nodes[element.parent]
            content_score, boilerplate_score = _element_hints(
                element, parent.content > 0
            )
            content_score = max(content_score, parent.content * _decay_factor(element))
            nodes[element] = _Node(element, parent, content_score, boilerplate_score)
        node = nodes[block.element]
        weight = (
            _MARKED_WEIGHT if node.content else block.text.count(" ") >= _PROSE_WORDS
        )
        node.prose += weight * len(block.text) * (1 - block.link_share)
        node.prose_unless_furniture = node.prose
        node.has_heading |= block.element.block_tag in HEADINGS
    return nodes


def _decay_factor(element: Element) -> float:
    return (
        _DECAY
        if element.parent and element.container != element.parent.container
        else 1.0
    )


def _boilerplate_confidence(node: _Node) -> float:
    """Return the confidence in a boilerplate hint, given the prose inside and outside the node."""
    if node.element.tag in BOILERPLATE_TAGS and node.element.tag != "form":
        return 1.0
    removal_cost = (
        node.prose * (_MARKED_WEIGHT if node.has_heading else 1) / _ARTICLE_CHARS
    )
    return min(
        1.0, max(node.prose_elsewhere / _ARTICLE_CHARS, 1 / (1 + removal_cost**2))
    )


def compute_block_hints(blocks: list[Block]) -> tuple[np.ndarray, np.ndarray]:
    """Return the content scores and the boilerplate scores for the blocks of a page."""
    nodes = _build_tree(blocks)
    _, *element_nodes = nodes.values()
    for node in reversed(element_nodes):
        node.parent.prose += node.prose
        node.parent.prose_unless_furniture += (
            1 - node.furniture
        ) * node.prose_unless_furniture
        node.parent.has_heading |= node.has_heading
    for node in element_nodes:
        parent, element = node.parent, node.element
        parent_prose = parent.prose_unless_furniture
        sibling_prose = (
            parent_prose - (1 - node.furniture) * node.prose_unless_furniture
        )
        node.prose_elsewhere = parent.prose_elsewhere + sibling_prose
        is_main = "main" in (element.tag, element.attributes.get("role"))
        own_score = node.furniture and node.furniture * _boilerplate_confidence(node)
        node.furniture = (
            0.0
            if is_main
            else max(own_score, parent.furniture * _decay_factor(element))
        )
    block_nodes = [nodes[block.element] for block in blocks]
    return np.array([n.content for n in block_nodes]), np.array(
        [n.furniture for n in block_nodes]
    )
