"""Segment a web page into leaf text blocks, with features derived from their ancestors and text."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# HTML elements grouped by how text extraction handles them.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
RAW_TEXT_TAGS = frozenset("iframe script style textarea title".split())
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in tag names, classes, ids and roles that commonly identify each page section.
SECTION_KEYWORDS = {
    "content": "article body content entry main post story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags toolbar",
    "header": "header masthead topbar",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads advert advertisement adverts banner promo sponsor sponsored",
    "form": "form login newsletter search share sharing signup social subscribe",
    "comments": "comment comments discussion feedback replies reply respond responses",
}

# Phrases that identify notices, adverts, forms and comments even when the markup does not.
BOILERPLATE_PHRASES = (
    "advertisement|all rights reserved|cookies|log in|newsletter|posted by|privacy policy|read more|reply|share this"
    "|sign in|sign up|sponsored|subscribe|terms of|wrote:"
).split("|")

# As in browsers, elements nested deeper than this become siblings. Their text is kept.
MAX_DEPTH = 256

# As in browsers, unterminated markup extends to the end of the page. This prevents a match from failing after a long
# scan, which is what makes the standard library's parser take quadratic time on malformed pages.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?"""
    r"""|[!?/][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)\s*(?:=\s*("[^"]*"?|'[^']*'?|\S*))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}

_SECTION_BY_KEYWORD = {
    keyword: section
    for section, keywords in SECTION_KEYWORDS.items()
    for keyword in keywords.split()
}
# A class such as "has-sidebar" describes what an element contains, not what it is.
_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAMING_ATTRIBUTES = ("class", "id", "role")
_NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """The text between two block boundaries, with its feature names."""

    text: str
    features: list[str]


@dataclass(eq=False)
class _BlockElement:
    """A block-level element, with its enclosing page sections and the index range of its leaves."""

    parent: _BlockElement | None
    parts: frozenset[str]
    first: int
    end: float = math.inf

    def holds(self, leaf_index: int) -> bool:
        return self.first <= leaf_index < self.end


class _Context(NamedTuple):
    """Parser state inherited by the text inside an open element."""

    box: _BlockElement
    tag: str = ""
    block: str = "body"
    block_depth: int = 0
    tags: frozenset[str] = frozenset()
    parts: frozenset[str] = frozenset()
    nearest_part: str = "none"
    is_link: bool = False
    is_unread: bool = False

    def enter(
        self, tag: str, attributes: dict[str, str], depth: int, n_leaves: int
    ) -> _Context:
        is_root, tokens, is_hidden = tag in ("html", "body"), [tag], False
        if attributes.keys() - {"href"}:
            tokens += _NAME.findall(
                _MODIFIER.sub(
                    "", " ".join(attributes.get(key, "") for key in _NAMING_ATTRIBUTES)
                )
            )
            is_hidden = "hidden" in attributes or bool(
                _HIDDEN_STYLE.search(attributes.get("style", ""))
            )
        sections = (
            set()
            if is_root
            else {_SECTION_BY_KEYWORD.get(token.lower()) for token in tokens} - {None}
        )
        sections = sections - {"content"} or sections
        is_block = tag in BLOCK_TAGS
        return _Context(
            (
                _BlockElement(self.box, self.parts | sections, n_leaves)
                if is_block
                else self.box
            ),
            tag,
            tag if is_block else self.block,
            depth if is_block else self.block_depth,
            self.tags | {tag} if is_block and not is_root else self.tags,
            self.parts | sections,
            min(sections, default=self.nearest_part),
            self.is_link or (tag == "a" and "href" in attributes),
            self.is_unread or tag in IGNORED_TAGS or (is_hidden and not is_root),
        )


class _Leaf(NamedTuple):
    """A block's text, its link density, and the context of its longest text run."""

    text: str
    link_share: float
    context: _Context

    @property
    def container(self) -> _BlockElement:
        return self.context.box.parent or self.context.box

    @property
    def prose(self) -> float:
        """Prose score: the non-link character count, weighted up in content sections and down in other sections."""
        weight = (
            0.1 if self.context.parts - {"content"} else 3 if self.context.parts else 1
        )
        return len(self.text) * (1 - self.link_share) * weight


class _Page:
    """An HTML page parsed into its ``title`` and ``leaves``."""

    def __init__(self, html: str) -> None:
        self.title = ""
        self.leaves: list[_Leaf] = []
        self._open = [_Context(_BlockElement(None, frozenset(), 0))]
        self._n_open = Counter()
        self._runs: list[tuple[str, _Context]] = []

        offset = 0
        while markup := _MARKUP.search(html, offset):
            self._add_text(html[offset : markup.start()])
            offset = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["end"]:
                self._end(tag)
            elif tag:
                self._start(
                    tag,
                    {
                        name.lower(): value
                        for name, value in _ATTRIBUTE.findall(markup["attributes"])
                    },
                )
                if tag in IGNORED_TAGS and markup["attributes"].endswith("/"):
                    self._end(tag)
                elif tag in RAW_TEXT_TAGS:
                    offset = _RAW_TEXT_END[tag].search(html, offset).start()
                    if tag == "title" and not self.title:
                        self.title = " ".join(
                            unescape(html[markup.end() : offset]).split()
                        )
        self._add_text(html[offset:])
        self._end_block()

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCK_TAGS:
            while self._ends_by_implication(tag):
                self._close_from(self._open[-1].block_depth)
            if not self._open[-1].is_unread:
                self._end_block()
        elif tag == "br":
            self._add_text(" ")
        if tag not in VOID_TAGS:
            if len(self._open) > MAX_DEPTH:
                self._close_from(MAX_DEPTH)
            self._open.append(
                self._open[-1].enter(tag, attributes, len(self._open), len(self.leaves))
            )
            self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if self._n_open[tag]:
            depth = len(self._open) - 1
            while self._open[depth].tag != tag:
                depth -= 1
            self._close_from(depth)
        elif tag == "p" and not self._open[-1].is_unread:
            self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].is_unread:
            self._runs.append((unescape(text), self._open[-1]))

    def _ends_by_implication(self, tag: str) -> bool:
        context = self._open[-1]
        in_ignored_inline = (
            context.is_unread and not self._open[context.block_depth].is_unread
        )
        return not in_ignored_inline and (
            context.block == "p" or context.block in IMPLIED_END_TAGS.get(tag, ())
        )

    def _close_from(self, depth: int) -> None:
        if self._open[-1].block_depth >= depth and not self._open[depth].is_unread:
            self._end_block()
        while len(self._open) > depth:
            closed = self._open.pop()
            self._n_open[closed.tag] -= 1
            if closed.tag in BLOCK_TAGS:
                closed.box.end = len(self.leaves)

    def _end_block(self) -> None:
        """Flush the buffered text runs into a leaf, unless they contain only whitespace."""
        runs, self._runs = self._runs, []
        if text := " ".join("".join(run for run, _ in runs).split()):
            n_link_chars = sum(
                len(run.strip()) for run, context in runs if context.is_link
            )
            _, context = max(runs, key=lambda entry: len(entry[0].strip()))
            self.leaves.append(_Leaf(text, min(n_link_chars / len(text), 1.0), context))


def _find_heading_container(leaves: list[_Leaf], heading_index: int) -> _BlockElement:
    """Return the innermost element outside a header section that contains both the heading and the next leaf."""
    element = leaves[heading_index].context.box
    while element.parent and (
        not element.holds(heading_index + 1) or "header" in element.parts
    ):
        element = element.parent
    return element


def _find_headline_section(
    leaves: list[_Leaf], title: str
) -> tuple[range, _BlockElement | None]:
    """Return the leaf range from the headline to the end of its container, and that container.

    Prefers a heading that matches the page title, then the highest-level heading with the most prose under it.
    Returns the full range and None if there is no headline.
    """
    cumulative_prose = [0.0, *accumulate(leaf.prose for leaf in leaves)]
    candidates = []
    for index, (text, _, context) in enumerate(leaves):
        if context.block in ("h1", "h2"):
            container = _find_heading_container(leaves, index)
            leaf_range = range(index, min(container.end, len(leaves)))
            matches_title = 2 * len(text) >= len(title) and text in title
            outside_boilerplate = context.parts <= {"content"} or context.parts == {
                "content",
                "header",
            }
            prose_score = cumulative_prose[leaf_range.stop] - cumulative_prose[index]
            if (
                matches_title
                or (context.block == "h1" and outside_boilerplate)
                or 2 * prose_score > cumulative_prose[-1]
            ):
                rank_key = (
                    matches_title,
                    outside_boilerplate,
                    "article" in context.tags,
                    context.block == "h1",
                    prose_score,
                )
                candidates.append((rank_key, leaf_range, container))
    return (
        max(candidates, key=lambda candidate: candidate[0])[1:]
        if candidates
        else (range(len(leaves)), None)
    )


def _find_main_content_leaf(leaves: list[_Leaf]) -> _Leaf:
    """Return the top-scoring leaf of the container whose direct children have the highest total prose score."""
    container_scores = Counter()
    for leaf in leaves:
        container_scores[leaf.container] += leaf.prose
    return max(leaves, key=lambda leaf: (container_scores[leaf.container], leaf.prose))


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return the page's visible blocks in order, with character references decoded and whitespace collapsed."""
    # Python refuses to parse integers with thousands of digits, so replace overlong character references with U+FFFD.
    page = _Page(re.sub(r"&#\d{100,};?", "\ufffd", html or ""))
    if not (leaves := page.leaves):
        return []

    headline_range, headline_container = _find_headline_section(leaves, page.title)
    main_leaf = _find_main_content_leaf(
        leaves[headline_range.start : headline_range.stop]
    )
    main_container = main_leaf.container
    # A form or "sidebar-layout" that encloses the headline and its text is a layout wrapper, not boilerplate.
    wrapper_sections = (
        headline_container.parts - {"content"} if headline_container else frozenset()
    )

    link_density_sums = Counter()
    leaf_counts = Counter()
    for leaf in leaves:
        for element in (leaf.container, leaf.container.parent):
            link_density_sums[element] += leaf.link_share
            leaf_counts[element] += 1

    blocks = []
    for index, leaf in enumerate(leaves):
        text, context, sections = (
            leaf.text,
            leaf.context,
            leaf.context.parts - wrapper_sections,
        )
        flags = {
            "bias": True,
            "first": index == 0,
            "last": index == len(leaves) - 1,
            "other-part": bool(sections - {"content"}),
            "beside-content": "content" in main_leaf.context.parts - sections,
            "beside-article": "article" in main_leaf.context.tags - context.tags,
            "like-core": context.tags == main_leaf.context.tags
            and context.parts == main_leaf.context.parts,
            "other-article": "article" in context.tags - main_leaf.context.tags,
            "opens-box": context.box.parent is not main_container
            and leaf.container.first == index,
            "beside-fullest": not main_container.holds(index),
            "child-of-fullest": leaf.container is main_container,
            "headline": bool(headline_container) and index == headline_range.start,
            "before-headed": index < headline_range.start,
            "after-headed": index >= headline_range.stop,
            "beside-unheaded": not headline_container
            and not main_container.holds(index),
            "article-header": "article" in context.tags
            and sections == {"content", "header"},
            "phrase": len(text) < 300
            and any(map(text.lower().__contains__, BOILERPLATE_PHRASES)),
            "sentence": text[-1] in ".!?。",
            "copyright": "©" in text,
        }
        features = [
            f"block:{context.block}",
            f"nearest:{'none' if context.nearest_part in wrapper_sections else context.nearest_part}",
            f"length:{min(len(text).bit_length() // 2, 4)}",
            f"links:{round(leaf.link_share * 3)}",
            f"box-links:{round(3 * link_density_sums[leaf.container] / leaf_counts[leaf.container])}",
            *(f"ancestor:{tag}" for tag in sorted(context.tags - wrapper_sections)),
            *(
                f"own-ancestor:{tag}"
                for tag in sorted(context.tags - main_leaf.context.tags)
            ),
            *(f"part:{section}" for section in sorted(sections)),
            *(name for name, is_set in flags.items() if is_set),
        ]
        blocks.append(Block(text, features))
    return blocks
