"""Parse possibly malformed HTML into text blocks annotated with their tag paths."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by how they affect text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
SKIPPED_TAGS = set(
    """audio button canvas datalist iframe label noframes noscript object script select style svg
    template textarea title video""".split()
)
# Class names (exact match) that mark an inline element as unrelated to the surrounding text.
PROMO_CLASSES = {"ad", "ads", "advert", "advertisement", "share", "sponsored"}
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifiers such as "has-sidebar" or "tag-ads" do not describe the element's own role.
_MODIFIER = re.compile(r"\b(?:has|with|without|no|is|category|tag)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_TRUNCATED_MARKUP = re.compile(r"<(?:[a-zA-Z/!?]|$)")


@dataclass(eq=False)
class TagPath:
    """A group of block elements that share the same sequence of tags and names from the root.

    ``names`` holds the tokens of the last element's class, id and role attributes. Inline elements
    are excluded from paths, so formatting tags never split a path, even when left unclosed.
    """

    parent: TagPath | None
    tag: str
    names: frozenset[str]
    elements: int = 0


@dataclass(frozen=True)
class Block:
    path: TagPath
    text: str
    link_chars: int


def parse_blocks(html: str) -> tuple[list[Block], list[TagPath]]:
    """Return the non-empty text blocks in document order, and all tag paths with parents before children."""
    parser = _BlockParser()
    # Treat marked sections as comments, as browsers do. HTMLParser would raise on an unknown one.
    parser.feed(html.removeprefix("\ufeff").replace("<![", "<!-["))
    if not _TRUNCATED_MARKUP.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks, list(parser.paths.values())


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.paths: dict[tuple, TagPath] = {(): TagPath(None, "body", frozenset(), 1)}
        # One (tag, path, capture_text) entry per open element.
        self._stack = [("", self.paths[()], True)]
        self._open: Counter[str] = Counter()
        self._path = self.paths[()]
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = self._after_story = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        capture_text = self._stack[-1][2]
        if tag in BLOCK_TAGS:
            if capture_text:
                self.end_block()
            while self._stack[-1][0] == "p" or self._stack[-1][
                0
            ] in IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._pop()
        elif tag == "br" and capture_text:
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a":
            self._in_link = "href" in attributes
        is_hidden = (
            tag in SKIPPED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        if tag in ("span", "ins"):
            is_hidden = is_hidden or not PROMO_CLASSES.isdisjoint(
                (attributes.get("class") or "").split()
            )
        elif tag == "h1" and self._open["article"]:
            self._after_story = True
        if tag not in VOID_TAGS and (tag in BLOCK_TAGS or is_hidden or self._open[tag]):
            _, parent_path, capture_text = self._stack[-1]
            path = (
                self._step(parent_path, tag, attributes)
                if tag in BLOCK_TAGS
                else parent_path
            )
            self._stack.append((tag, path, capture_text and not is_hidden))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass
        if tag in BLOCK_TAGS and self._stack[-1][2]:
            self.end_block()
        if tag in BLOCK_TAGS or tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        _, path, capture_text = self._stack[-1]
        if capture_text:
            self._path = path
            self._parts.append(data)
            self._link_chars += len(data.strip()) * self._in_link
            self._after_break &= data.isspace()

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(Block(self._path, text, self._link_chars))
        self._parts, self._link_chars = [], 0

    def _pop(self) -> str:
        tag = self._stack.pop()[0]
        self._open[tag] -= 1
        return tag

    def _step(
        self, parent: TagPath, tag: str, attributes: dict[str, str | None]
    ) -> TagPath:
        raw_names = (
            " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
            if attributes
            else ""
        )
        names = frozenset(
            token.lower() for token in _NAME_WORD.findall(_MODIFIER.sub("", raw_names))
        )
        # Unnamed top-level layout divs can only be distinguished by position.
        discriminator = (
            len(self.paths)
            if tag == "div" and not names and parent.parent is None
            else None
        )
        if tag == "article":
            # Articles after the one containing the headline are comments or teasers.
            discriminator = self._after_story
        if (path := self.paths.get((parent, tag, names, discriminator))) is None:
            path = self.paths[parent, tag, names, discriminator] = TagPath(
                parent, tag, names
            )
        path.elements += 1
        return path
