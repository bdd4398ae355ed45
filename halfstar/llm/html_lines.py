"""Parse an HTML page into text lines annotated with markup metadata. Runs on executors and accepts any input."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from html import unescape
from itertools import accumulate

# HTML element categories. Any other element causes a line break but is not a container.
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
_CONTAINER_TAGS = set(
    "article aside center div footer form header main nav section td".split()
)
_IMPLICITLY_CLOSED_TAGS = set("dd dt li option p td th tr".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
# Tags, and keywords in a class, id or role, that sites commonly use to mark the boilerplate around an article.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_AD_AND_COMMENT_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts comment comments replies reply sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_AND_COMMENT_KEYWORDS | set(
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related search share sharing "
    "sidebar signup social subscribe toolbar widget".split()
)
# Layout keywords only describe a container's position or shape. Modifier keywords make a name describe the content.
_LAYOUT_KEYWORDS = set(
    "area article articles bar block bottom box buttons container entry form global inline item left links list main "
    "page panel post posts primary right secondary section site slot stories top wrap wrapper".split()
)
_MODIFIER_KEYWORDS = set("category has is no tag topic with without".split())
# A header whose name contains one of these keywords belongs to the article.
_ARTICLE_KEYWORDS = set("article entry post section story".split())

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, repr=False)
class Element:
    """A block element that spans ``lines[start:stop]`` of the page."""

    tag: str
    parent: Element | None
    start: int
    stop: int = 0
    # Hash of the tags and classes on the path from the root, so elements with the same path share a value.
    style: int = 0
    marks: frozenset[str] = frozenset()
    is_unseen: bool = False
    # Whether a partial name match, as in "related-work" or "has-sidebar", flags this element or a small ancestor as
    # possible boilerplate.
    is_suspect: bool = False
    # Set after parsing: the nearest container, the enclosing article, and the boilerplate labels for its text.
    box: Element | None = None
    article: Element | None = None
    furniture: frozenset[str] = frozenset()

    def ancestry(self) -> Iterator[Element]:
        """Yield this element, then its ancestors from innermost to outermost."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(eq=False)
class Line:
    """The text between two block boundaries, with character references decoded and whitespace collapsed."""

    number: int
    text: str
    element: Element
    is_links: bool

    @cached_property
    def is_furniture(self) -> bool:
        """Whether the markup labels this line as boilerplate. A heading in an article's own header is content."""
        is_article_heading = self.element.article and self.element.tag in _HEADING_TAGS
        return bool(
            self.element.furniture - ({"header"} if is_article_heading else set())
        )


def extract_visible_lines(html: str) -> list[Line]:
    """Return the visible lines of a page in document order."""
    parser, position = _HtmlLineParser(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        closing_slash, name, attributes = markup.groups("")
        tag = name.lower()
        if closing_slash:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            if not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(html[position:])
    return parser.finish()


def _detect_boilerplate_names(
    classes: str, role: str, element_id: str, in_prose: bool
) -> tuple[set[str], bool]:
    """Return the boilerplate labels that a class, role or id declares, and whether any name at least partly matches.

    In prose, ids are often generated from headings, so an id counts there only if it clearly indicates comments or ads.
    """
    labels, is_suspect = set(), False
    for name, is_id in (
        *((name, False) for name in f"{classes} {role}".split()),
        (element_id, True),
    ):
        words = [
            word.lower()
            for word in _NAME_TOKEN_PATTERN.findall(name)
            if not word.isdigit()
        ]
        matched_keywords = _BOILERPLATE_KEYWORDS.intersection(words) - (
            {"header"} if _ARTICLE_KEYWORDS.intersection(words) else set()
        )
        if not matched_keywords or words[0] in _MODIFIER_KEYWORDS:
            continue
        is_suspect = True
        if matched_keywords.union(_LAYOUT_KEYWORDS).issuperset(words):
            labels |= (
                matched_keywords & _AD_AND_COMMENT_KEYWORDS
                if is_id and in_prose
                else matched_keywords
            )
        elif not is_id:
            labels |= _AD_AND_COMMENT_KEYWORDS & {words[0], words[-1]}
    return labels, is_suspect


class _HtmlLineParser:
    """Tracks the stack of open elements, tolerating unclosed and unmatched tags."""

    def __init__(self) -> None:
        self.elements = [Element("", None, 0)]
        self.stack = self.elements.copy()
        self.open_tags: Counter[str] = Counter()
        self.lines: list[Line] = []
        self.pieces: list[str] = []
        self.in_link, self.linked = False, 0

    def add_text(self, raw_text: str) -> None:
        if not self.stack[-1].is_unseen:
            self.pieces.append(
                unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self.linked += len(self.pieces[-1].strip()) if self.in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        labels = _BOILERPLATE_TAGS & {tag}
        is_hidden = tag in _NON_TEXT_TAGS
        is_suspect = False
        if attrs and tag not in ("html", "body", "main"):
            in_prose = tag in _HEADING_TAGS or self.open_tags["article"] > 0
            attr_labels, is_suspect = _detect_boilerplate_names(
                *(attrs.get(name, "") for name in ("class", "role", "id")), in_prose
            )
            labels |= attr_labels
            is_hidden |= "hidden" in attrs or bool(
                _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
            )
        if tag == "a":
            self.in_link = "href" in attrs
        # Push an inline element only if it is boilerplate or hidden, or if its end tag could close one that is.
        if tag in _INLINE_TAGS and (
            tag in _VOID_TAGS or not (labels or is_hidden or self.open_tags[tag])
        ):
            return
        top_tag = self.stack[-1].tag
        if (
            top_tag == tag in _IMPLICITLY_CLOSED_TAGS
            or top_tag == "p"
            and (tag in _CONTAINER_TAGS or tag in _HEADING_TAGS)
        ):
            self.close(top_tag)
        parent = self.stack[-1]
        is_hidden |= parent.is_unseen
        if not is_hidden:
            self._end_line()
        if tag not in _VOID_TAGS and not attributes.endswith("/"):
            path_hash = hash((parent.style, tag, attrs.get("class")))
            self.stack.append(
                Element(
                    tag,
                    parent,
                    len(self.lines),
                    0,
                    path_hash,
                    frozenset(labels),
                    is_hidden,
                    is_suspect,
                )
            )
            self.elements.append(self.stack[-1])
            self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if (
            not self.open_tags[tag]
            and tag not in _INLINE_TAGS
            and not self.stack[-1].is_unseen
        ):
            self._end_line()
        target_depth = self.open_tags[tag] - 1
        while self.open_tags[tag] > target_depth >= 0:
            self._pop()
            self.in_link &= tag not in _CONTAINER_TAGS

    def finish(self) -> list[Line]:
        while self.stack:
            self._pop()
        length_cumsum, h1_cumsum = [0], [0]
        for line in self.lines:
            length_cumsum.append(length_cumsum[-1] + len(line.text))
            h1_cumsum.append(h1_cumsum[-1] + (line.element.tag == "h1"))
        self.elements[0].box = self.elements[0]
        for element in self.elements[1:]:
            parent = element.parent
            start = element.start
            stop = element.stop
            # A form or a "with-sidebar" layout that wraps the headline and most of the page is not boilerplate.
            is_wrapper = (
                h1_cumsum[stop] > h1_cumsum[start]
                and 2 * (length_cumsum[stop] - length_cumsum[start]) > length_cumsum[-1]
            )
            is_exempt = is_wrapper and (
                element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
            )
            element.furniture = (
                parent.furniture if is_exempt else parent.furniture | element.marks
            )
            element.box = element if element.tag in _CONTAINER_TAGS else parent.box
            element.article = parent.article or (
                element if element.tag == "article" else None
            )
        prose_cumsum = [
            0,
            *accumulate(
                len(line.text) * (not line.is_furniture and not line.is_links)
                for line in self.lines
            ),
        ]
        for element in self.elements[1:]:
            start, stop = element.start, element.stop
            has_main_content = (
                h1_cumsum[stop] > h1_cumsum[start]
                or 2 * (prose_cumsum[stop] - prose_cumsum[start]) > prose_cumsum[-1]
            )
            element.is_suspect = (
                element.parent.is_suspect or element.is_suspect and not has_main_content
            )
        return self.lines

    def _pop(self) -> None:
        if not self.stack[-1].is_unseen:
            self._end_line()
        element = self.stack.pop()
        element.stop = len(self.lines)
        self.open_tags[element.tag] -= 1

    def _end_line(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.lines.append(
                Line(len(self.lines), text, self.stack[-1], 2 * self.linked > len(text))
            )
        self.pieces, self.linked = [], 0
