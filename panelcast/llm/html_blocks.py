"""Parse an HTML page into text blocks, each annotated with its enclosing containers.

Real-world pages have unclosed tags and stray end tags, so the parser never raises on malformed markup.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from html import unescape
from typing import NamedTuple

import xxhash

# HTML element categories.
CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section table td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address blockquote caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li menu
    ol p pre summary th tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
DOCUMENT_TAGS = frozenset("body head html".split())
IMPLICITLY_CLOSED_SIBLINGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Signals for boilerplate and main content: tag names, and words in the class, id and role attributes.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select svg template video".split()
)
DISCUSSION_WORDS = frozenset("comment comments disqus replies reply".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored".split()
)
# These indicate boilerplate in any class name. The remaining BOILERPLATE_WORDS only do so in names made up entirely
# of boilerplate and layout words, since names like "related-work" and "binary-search" are article sections.
STRONG_BOILERPLATE_WORDS = (
    DISCUSSION_WORDS
    | ADVERT_WORDS
    | frozenset(
        "breadcrumb breadcrumbs gdpr masthead nav navbar newsletter pagination popup toolbar".split()
    )
)
BOILERPLATE_WORDS = STRONG_BOILERPLATE_WORDS | frozenset(
    """alert banner complementary consent contentinfo cookie cookies dialog footer header menu modal navigation notice
    related search share sharing sidebar signup social subscribe widget""".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
LAYOUT_WORDS = CONTENT_WORDS | frozenset(
    """area articles bar block body bottom box buttons container form global icons inner item items left links list
    media page panel posts primary right secondary section site stories text tools top wrap wrapper""".split()
)

_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RELEVANT_ATTRIBUTE_RE = re.compile("class|hidden|id|role|style", re.IGNORECASE)
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_STATE_CLASS_RE = re.compile(
    r"(?:^|[-_])(?:category|has|is|no|tag|with|without)[-_]|[-_](?:allowed|closed|disabled|enabled|free|off|on|open)$"
)
_WORD_CHAR_RE = re.compile(r"\w")
_LETTERS_RE = re.compile("[a-z]+")
_DIGITS_RE = re.compile("[0-9]+")


def checksum(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


class Path:
    """A sequence of nested containers from the page root, stored as a node in the page's path trie."""

    def __init__(self, parent: Path | None = None, step: str = ""):
        self.parent = parent
        self.step = step
        self.children = {}
        self.depth = parent.depth + 1 if parent else 0
        self.checksum = checksum(f"{parent.checksum} {step}") if parent else 0
        self.tag = step.partition(".")[0]
        self.in_article = self.tag == "article" or bool(parent and parent.in_article)
        self.names_content = False

    def child(self, step: str) -> Path:
        if step not in self.children:
            self.children[step] = Path(self, step)
        return self.children[step]

    def find(self, steps: Iterable[str]) -> Path | None:
        """Return the descendant reached by following ``steps``, or None if the page has no such path."""
        return reduce(lambda path, step: path and path.children.get(step), steps, self)

    def outwards(self) -> Iterator[Path]:
        path = self
        while path:
            yield path
            path = path.parent

    def steps(self) -> list[str]:
        return [path.step for path in self.outwards()][-2::-1]

    def subtree(self) -> set[Path]:
        paths = [self]
        for path in paths:
            paths.extend(path.children.values())
        return set(paths)


class Element(NamedTuple):
    """An open HTML element. ``path`` is its container path, and the ``*_depth`` fields are depths along that path.

    ``furniture_depth`` is the depth of the nearest boilerplate element. ``doubt_depth`` is the depth of the nearest
    ambiguous container: a form, or one whose name only hints at boilerplate. ``first_block`` is the index of the
    first block in the innermost container.
    """

    tag: str
    path: Path
    block_tag: str = ""
    first_block: int = 0
    content_depth: int = 0
    furniture_depth: int = 0
    doubt_depth: int = 0
    form_depth: int = 0
    in_discussion: bool = False
    in_link: bool = False


class Block(NamedTuple):
    element: Element
    text: str
    link_chars: int
    has_own_words: bool


def parse_blocks(html: str) -> tuple[list[Block], Path]:
    """Return the non-empty blocks in document order and the root of the path trie, which includes empty containers."""
    blocks, root = [], Path()
    stack, open_tags = [Element("", root)], Counter()
    block_stack, buffer, position = [stack[0]], [], 0

    def add_text(text: str) -> None:
        if stack[-1].furniture_depth == block_stack[-1].furniture_depth:
            buffer.append((unescape(text), stack[-1].in_link))

    def flush_block() -> None:
        if buffer and (text := " ".join("".join(part for part, _ in buffer).split())):
            link_chars = sum(len(part.strip()) for part, in_link in buffer if in_link)
            has_non_link_text = not link_chars or any(
                _WORD_CHAR_RE.search(part) for part, in_link in buffer if not in_link
            )
            blocks.append(Block(block_stack[-1], text, link_chars, has_non_link_text))
        buffer.clear()

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            element = stack.pop()
            open_tags[element.tag] -= 1
            if element.tag in BLOCK_TAGS:
                flush_block()
                block_stack.pop()
            if element.tag == tag:
                return

    for match in _MARKUP_RE.finditer(html):
        if match.start() > position:
            add_text(html[position : match.start()])
        position, tag = match.end(), (match["tag"] or "").lower()
        if not tag or tag in DOCUMENT_TAGS:
            continue
        if tag in BLOCK_TAGS:
            flush_block()
        if tag == "br":
            add_text(" ")
        elif match["end"]:
            close_tag(tag)
        else:
            enclosing_tag = stack[-1].block_tag
            if tag in BLOCK_TAGS and enclosing_tag in (
                "p",
                *IMPLICITLY_CLOSED_SIBLINGS.get(tag, ()),
            ):
                close_tag(enclosing_tag)
            if tag not in VOID_TAGS and not (
                tag == "svg" and match["attributes"].endswith("/")
            ):
                stack.append(
                    _open_element(stack[-1], tag, match["attributes"], len(blocks))
                )
                open_tags[tag] += 1
                if tag in BLOCK_TAGS:
                    block_stack.append(stack[-1])
    add_text(html[position:])
    flush_block()
    return blocks, root


def _open_element(
    parent: Element, tag: str, attribute_text: str, n_blocks: int
) -> Element:
    """Build the element for a start tag, normalizing its path step to remove page-specific details.

    A leading header in an article contains the headline, so it is not boilerplate. On inline elements, only ad-related
    class, id and role names count as boilerplate markers.
    """
    classes, element_id, role, is_hidden = [], "", "", False
    if attribute_text and _RELEVANT_ATTRIBUTE_RE.search(attribute_text):
        attributes = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE_RE.findall(attribute_text.lower())
        }
        classes = [
            name
            for name in attributes.get("class", "").split()
            if not _STATE_CLASS_RE.search(name)
        ]
        # Ignore heading and paragraph ids, which are usually slugs of the element's text.
        element_id = (
            attributes.get("id", "")
            if tag in CONTAINER_TAGS or tag in ("ol", "ul")
            else ""
        )
        role = attributes.get("role", "")
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
        )
    markers, hints, content_words = _classify_name_tokens(classes, [element_id, role])

    path = parent.path
    updates = {"tag": tag}
    depth = parent.path.depth + 1
    markers = (markers if tag in BLOCK_TAGS else markers & ADVERT_WORDS) | (
        BOILERPLATE_TAGS & {tag}
    )
    is_article_header = (
        markers == {"header"} and parent.first_block == n_blocks and path.in_article
    )
    if is_boilerplate := is_hidden or bool(markers) and not is_article_header:
        updates |= {
            "furniture_depth": depth,
            "in_discussion": parent.in_discussion or bool(markers & DISCUSSION_WORDS),
        }
    if tag in CONTAINER_TAGS:
        path = path.child(
            ".".join(
                [
                    tag,
                    *sorted(
                        {
                            _DIGITS_RE.sub("#", name)
                            for name in classes or element_id.split()
                        }
                    ),
                ]
            )
        )
        updates |= {"path": path, "first_block": n_blocks}
        if tag == "form":
            updates["form_depth"] = depth
        if hints or tag == "form":
            updates["doubt_depth"] = depth
        if (
            (content_words or tag in CONTENT_WORDS)
            and not is_boilerplate
            and not parent.in_discussion
        ):
            updates["content_depth"], path.names_content = depth, True
    if tag in BLOCK_TAGS:
        updates["block_tag"] = tag
    return parent._replace(**updates, in_link=parent.in_link or tag == "a")


def _classify_name_tokens(
    classes: list[str], other_names: list[str]
) -> tuple[set[str], set[str], set[str]]:
    """Return the boilerplate markers, weaker boilerplate hints and content words in an element's names.

    An explicit content class, such as "post", downgrades all markers except discussion words to hints.
    """
    markers = set()
    all_tokens = set()
    is_content = False
    for name in filter(None, [*classes, *other_names]):
        tokens = set(_LETTERS_RE.findall(name))
        all_tokens |= tokens
        is_content |= name in classes and name in CONTENT_WORDS
        if (
            tokens - BOILERPLATE_WORDS <= LAYOUT_WORDS
            or name in classes
            and tokens & STRONG_BOILERPLATE_WORDS
        ):
            markers |= tokens & BOILERPLATE_WORDS
    if is_content:
        markers &= DISCUSSION_WORDS
    return markers, all_tokens & BOILERPLATE_WORDS - markers, all_tokens & CONTENT_WORDS
