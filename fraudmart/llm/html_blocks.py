"""Split an HTML page into leaf text blocks and extract features from their ancestors and text.

Tags are matched by a single regex that runs in linear time on any input. The standard library's
parser takes quadratic time on unterminated tags and raises on unknown declarations.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape
from typing import NamedTuple

_MARKUP_RE = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |!--(?:-?>|.*?(?:--!?>|\Z))
    |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_HINT_ATTRIBUTE_RE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*+=\s*+("[^"]*|'[^']*|\S*)""", re.IGNORECASE
)
_ATTRIBUTE_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_RE = re.compile(
    r"""display\s*+:\s*+none|(?:^|["'])\s++hidden(?![\w-])""", re.IGNORECASE
)
# Character references far outside the Unicode range, which may exceed Python's int conversion limit.
_OVERLONG_CHARREF_RE = re.compile(r"&#[0-9]{100,};?")

# Elements whose content is never rendered as text, mapped to the regex matching their end tag.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noscript script style svg template textarea title".split()
}
# Block tags open and close a block; break tags only split the current one.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol
    option p pre section select summary table td th tr ul""".split()
)
_BREAK_TAGS = frozenset("body head hr html".split())
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "li": ("p", "li"),
    "option": ("option",),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    **dict.fromkeys(("button", "label", "select"), ()),
}
# Elements that wrap whole sections of content rather than single paragraphs, lists or tables.
_CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section".split()
)
# Common keywords in class, id and role attributes, by role, from lowest to highest priority.
ROLE_KEYWORDS = {
    "content": "article body content entry main post prose story text",
    "header": "head header masthead top topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail related share side sidebar social widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adsbygoogle advert advertisement adverts banner promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion disqus replies reply respond responses thread",
}
_KEYWORD_TO_ROLE = {
    keyword: role
    for role, keywords in ROLE_KEYWORDS.items()
    for keyword in keywords.split()
}
_TAG_ROLES = {
    "article": "content",
    "main": "content",
    "header": "header",
    "menu": "menu",
    "nav": "menu",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    **dict.fromkeys(("button", "form", "label", "select"), "form"),
}
_BOILERPLATE_ROLES = frozenset({*ROLE_KEYWORDS, "hidden"} - {"content", "header"})


class Element:
    """A block-level element, including the tags and roles inherited from its ancestors.

    Elements are numbered in document order, so an element's subtree spans ``number`` to ``last``.
    """

    def __init__(self, number: int, tag: str, attributes: str, parent: Element | None):
        self.number = number
        self.last = float("inf")
        self.tag = tag
        self.parent = parent
        self.tags = parent.tags if parent else frozenset()
        self.roles = parent.roles if parent else frozenset()
        self.nearest_role = parent.nearest_role if parent else "none"
        if not parent or tag in _CONTAINER_TAGS:
            self.container = self
        else:
            # A table cell with nested blocks is a layout column, so treat it as a container.
            self.container = parent if parent.tag == "td" else parent.container
        if tag not in self.tags:
            self.tags |= {tag}
        if role := _infer_role(tag, attributes):
            self.roles = self.roles | {role}
            self.nearest_role = role
        self.is_furniture = not self.roles.isdisjoint(_BOILERPLATE_ROLES)

    def holds(self, other: Element) -> bool:
        return self.number <= other.number <= self.last


class Block(NamedTuple):
    """The text between two block-level tags, with its link density (fraction of text in links)."""

    text: str
    link_share: float
    element: Element


def _infer_role(tag: str, attributes: str) -> str | None:
    if not attributes:
        return _TAG_ROLES.get(tag)
    if _HIDDEN_RE.search(attributes):
        return "hidden"
    words = _ATTRIBUTE_WORD_RE.findall(" ".join(_HINT_ATTRIBUTE_RE.findall(attributes)))
    candidate_roles = {
        _TAG_ROLES.get(tag),
        *(_KEYWORD_TO_ROLE.get(word.lower()) for word in words),
    }
    return next(
        (role for role in reversed(ROLE_KEYWORDS) if role in candidate_roles), None
    )


def _unescape_text(text: str) -> str:
    return unescape(_OVERLONG_CHARREF_RE.sub("\ufffd", text))


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_closing, tag, attributes)`` for each tag."""
    position = 0
    while match := _MARKUP_RE.search(html, position):
        closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        yield html[position : match.start()], bool(closing_slash), tag, attributes
        position = match.end()
        if (
            tag in _SKIPPED_TAG_END_PATTERNS
            and not closing_slash
            and not attributes.endswith("/")
        ):
            position = _SKIPPED_TAG_END_PATTERNS[tag].search(html, position).end()
    yield html[position:], True, "html", ""


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    current, open_tag_counts, element_count = Element(0, "body", "", None), Counter(), 0
    blocks = []
    text_parts = []
    link_chars = 0
    link_parent = None

    def close_current() -> Element:
        current.last = element_count
        open_tag_counts[current.tag] -= 1
        return current.parent

    for text, is_closing, tag, attributes in _tokenize_html(html):
        if text:
            text_parts.append(_unescape_text(text) if "&" in text else text)
            # An unclosed link ends with its parent element.
            if link_parent and link_parent.last > element_count:
                link_chars += len(text_parts[-1].strip())
        if tag == "a":
            link_parent = None if is_closing else current
        elif tag == "br":
            text_parts.append(" ")
        elif text_parts and (tag in _BLOCK_TAGS or tag in _BREAK_TAGS):
            if text := " ".join("".join(text_parts).split()):
                blocks.append(Block(text, min(link_chars / len(text), 1), current))
            text_parts, link_chars = [], 0
        if tag in _BLOCK_TAGS and not is_closing:
            while current.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ("p",)):
                current = close_current()
            element_count += 1
            open_tag_counts[tag] += 1
            current = Element(element_count, tag, attributes, current)
        elif is_closing and open_tag_counts.get(tag):
            while current.tag != tag:
                current = close_current()
            current = close_current()
    return blocks


def extract_block_features(blocks: Sequence[Block]) -> list[list[str]]:
    """Return the active feature names for each block. All features are language-independent."""
    if not blocks:
        return []
    body, headline, story = _find_landmarks(blocks)
    page_markers = {
        marker for block in blocks for marker in _get_content_markers(block.element)
    }
    features = []
    for text, link_density, element in blocks:
        role = element.nearest_role
        in_main_container = element.container in (body, story)
        in_story = story and story.holds(element)
        after_headline = headline and element.number > headline.number
        features.append(
            [
                f"tag={element.tag}",
                *(f"under={tag}" for tag in element.tags),
                *(f"role={role_name}" for role_name in element.roles),
                *(
                    f"outside={marker}"
                    for marker in page_markers.difference(_get_content_markers(element))
                ),
                f"nearest={role},article={'article' in element.tags}",
                f"furniture={element.is_furniture},direct={in_main_container}",
                f"body={body.holds(element)},story={in_story},direct={in_main_container}",
                f"bare={element.container is element},hinted={role == 'content'},direct={in_main_container}",
                f"headline={element is headline},past={after_headline}",
                f"words={min(text.count(' ').bit_length(), 6)}",
                f"links={int(link_density * 3.9)},direct={in_main_container}",
                f"sentence={text[-1] in '.!?…。'}",
                f"copyright={'©' in text}",
            ]
        )
    return features


def _find_landmarks(
    blocks: Sequence[Block],
) -> tuple[Element, Element | None, Element | None]:
    """Return the container with the most non-link text, the headline and its story container."""
    non_link_chars: Counter[Element] = Counter()
    for text, link_density, element in blocks:
        non_link_chars[element.container] += len(text) * (1 - link_density)
    body = max(
        non_link_chars,
        key=lambda el: (
            non_link_chars[el] > 0 and not el.is_furniture,
            non_link_chars[el],
        ),
    )
    headings = [block.element for block in blocks if block.element.tag == "h1"]
    headline = next(
        (heading for heading in reversed(headings) if heading.number <= body.last), None
    )
    story = headline and headline.container
    # A header or headline-only wrapper does not contain the story, so use the enclosing container.
    if (
        story
        and story.parent
        and (story.last == headline.number or story.nearest_role == "header")
    ):
        story = story.parent.container
    return body, headline, story


def _get_content_markers(element: Element) -> frozenset[str]:
    """Return the tags and roles that explicitly mark an element as content."""
    if element.is_furniture:
        return frozenset()
    return (element.tags & {"article", "main"}) | (element.roles & {"content"})


def get_transition_types(blocks: Sequence[Block]) -> list[int]:
    """Return each block's transition type from the previous block.

    0 means same roles and container, 1 same roles but a different container, and 2 different roles.
    """
    elements = [block.element for block in blocks]
    return [
        (
            2
            if current.roles != previous.roles
            else int(current.container is not previous.container)
        )
        for previous, current in zip(elements[:1] + elements, elements)
    ]
