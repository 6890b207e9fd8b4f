"""Convert an HTML page into weighted lines of text for the line-block distribution.

The markup determines where lines break, which text is boilerplate, which lines get a higher weight, and where blank
lines are inserted to separate sections. Unclosed and unmatched tags are tolerated, and the running time is linear in
the length of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# HTML tag names, grouped by their effect on the extracted text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set("article body center div main td".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = set("blockquote dd li p pre".split())
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer header iframe menu nav noscript object select svg template video".split()
)
_OTHER_BLOCK_TAGS = set(
    "address aside blockquote br caption dd details dl dt fieldset figcaption figure footer form header hgroup hr li "
    "nav ol p pre section summary table th tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _HEADING_TAGS | _OTHER_BLOCK_TAGS
_CELLS, _TERMS = {"td", "th"}, {"dd", "dt"}
_IMPLIED_END_TAGS = {
    "dd": _TERMS,
    "dt": _TERMS,
    "li": {"li"},
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}
# Keywords in a class, id, role or itemprop attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer gdpr header login masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo recommended related replies reply share sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
# Headings of comment or related-article sections, in English, German, French and Spanish, with an optional count.
_BOILERPLATE_HEADING = re.compile(
    r"(?:[0-9]+ )?(?:(?:reader |user )?comments?|replies|leave a (?:comment|reply)|related (?:articles|posts|stories)"
    r"|(?:leser)?kommentare|ähnliche artikel|commentaires|articles similaires|comentarios|artículos relacionados)"
    r"(?: \([0-9]+\))?:?",
    re.IGNORECASE,
)

_MARKUP = re.compile(
    r"""<!(?=--).*?(?:--!?>|\Z)
      | <(script|style|textarea|title)(?=[\s/>])(?!(?:[^<>]*["'\s])?/>).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | <(?P<closes>/)?(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# A trailing slash in an unquoted attribute value is part of the value.
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])[^\s"'=]*+(?<=/)\Z""")
_HIDDEN_STYLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Class names that are false positives for the boilerplate keywords, such as "has-sidebar" or "article-header".
_NON_BOILERPLATE_NAME = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|\b(?:article|entry|post|story)[-_]+header",
    re.I,
)
# Eight digits already exceed the Unicode range, and Python rejects integer strings with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_BREAK = None
# Minimum weight for a line to count as a paragraph without paragraph markup.
_PARAGRAPH_WEIGHT = 80
# Cumulative weight multipliers for the main article and for the <article> or <main> element containing its headline.
_LEAD_FACTOR, _MARK_FACTOR = 3, 8
# Minimum length for the paragraphs under a headline to count as an article rather than a tagline or summary.
_MIN_ARTICLE_CHARS = 400


class Line(NamedTuple):
    text: str
    weight: int


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: _Element | None
    is_suspect: bool = False
    is_hidden: bool = False
    in_article: bool = False
    in_link: bool = False
    heading: _Element | None = None
    names: str = ""
    is_furniture: bool = False
    is_main: bool = False
    in_main: bool = False
    in_prose: bool = False
    part: _Element | None = None
    outermost: _Element | None = None
    number: int = 0
    last_inside: int = 0
    holds_headline: bool = False
    holds_article: bool = False
    n_chars: int = 0
    n_lines: int = 0
    line_chars: int = 0
    section: _Element | None = None

    def contains(self, other: _Element) -> bool:
        return self is other or self.number < other.number <= self.last_inside


@dataclass(slots=True)
class _ArticleCandidate:
    """Lines ``first`` to ``last`` inclusive. ``opener`` contains the first line and ``lead`` the first paragraph."""

    opener: _Element
    first: int
    last: int
    lead: _Element | None = None
    weight: int = 0


def extract_visible_lines(page: str, gap: int) -> list[Line]:
    """Return the visible lines in order, with ``gap`` blank lines between sections.

    Headings stay attached to the content that follows. Link text outside an ``<article>`` has zero weight. The main
    article is boosted, as is its enclosing ``<article>`` or ``<main>``. All its sections get the same boost and no
    blank lines between them, so only an actual drop in text density can split it.
    """
    elements, fragments = _parse_html(_LONG_CHAR_REFERENCE.sub(r"&#\1", page))
    _hide_boilerplate(elements)
    blocks = _drop_boilerplate_sections(_blocks(fragments))
    _assign_sections(elements, blocks)
    article = _select_main_article(_find_article_candidates(blocks))
    lines = []
    article_range = range(article.first, article.last + 1) if article else ()
    for i, (line, element) in enumerate(blocks):
        n_in_article = (i - 1 in article_range) + (i in article_range)
        if (
            i
            and n_in_article < 2
            and _is_section_boundary(
                blocks[i - 1][1], element, at_story_edge=n_in_article == 1
            )
        ):
            lines += [Line("", 0)] * gap
        lines.append(
            Line(line.text, line.weight * _get_weight_multiplier(i, element, article))
        )
    return lines


def _parse_html(page: str) -> tuple[list[_Element], list[tuple[str, _Element] | None]]:
    """Return all elements in document order, and the ``(text, element)`` fragments delimited by ``_BREAK`` markers."""
    root = _Element("body", None)
    elements = [root]
    stack = [root]
    open_counts = Counter()
    fragments = []
    position = 0

    def add_text(text: str) -> None:
        fragments.append((text, stack[-1]))
        stack[-1].n_chars += len(text.strip())

    def close_element(name: str) -> None:
        remaining = open_counts[name] - 1
        while remaining >= 0 and open_counts[name] > remaining:
            closed = stack.pop()
            open_counts[closed.name] -= 1
            closed.is_hidden |= closed.is_furniture and closed.name == name

    for tag in _MARKUP.finditer(page):
        if tag.start() > position:
            add_text(page[position : tag.start()])
        position = tag.end()
        name = (tag["name"] or "").lower()
        if name in _BLOCK_TAGS:
            fragments.append(_BREAK)
        if tag["closes"]:
            close_element(name)
        elif (
            name
            and name not in _VOID_TAGS
            and not _SELF_CLOSING.search(tag["attributes"])
        ):
            if name in _BLOCK_TAGS:
                close_element("p")
            while stack[-1].name in _IMPLIED_END_TAGS.get(name, ()):
                close_element(stack[-1].name)
            elements.append(_create_element(name, tag["attributes"], stack[-1]))
            stack.append(elements[-1])
            open_counts[name] += 1
    add_text(page[position:])
    for index in range(len(elements) - 1, 0, -1):
        element = elements[index]
        element.number = index
        element.parent.last_inside = max(
            element.parent.last_inside, element.last_inside, index
        )
    return elements, [*fragments, _BREAK]


def _create_element(name: str, attribute_text: str, parent: _Element) -> _Element:
    """Create an element and classify it by its tag, attributes and parent.

    An article's own header counts as content, but a nested article is most likely a reader comment. A boilerplate tag
    is only flagged as suspect until its end tag is seen, because an unclosed one may contain the rest of the page.
    """
    is_boilerplate = name in _BOILERPLATE_TAGS and not (
        parent.in_article and name == "header"
    )
    is_suspect = (
        is_boilerplate or name == "form" or (parent.in_article and name == "article")
    )
    is_hidden, is_main, names = False, name == "main", ""
    if attribute_text and name not in ("html", "body", "main"):
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attribute_text)
        }
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        is_main = attributes.get("role") == "main"
        if names := " ".join(
            attributes[key]
            for key in ("class", "id", "role", "itemprop")
            if key in attributes
        ):
            keywords = {
                word.lower()
                for word in _NAME_WORD.findall(_NON_BOILERPLATE_NAME.sub("", names))
            } & _BOILERPLATE_KEYWORDS
            is_suspect |= (
                bool(keywords - {"header"} if parent.in_article else keywords)
                and name not in _HEADING_TAGS
            )
    in_article = parent.in_article or name == "article"
    in_link = parent.in_link or name == "a"
    element = _Element(
        name,
        parent,
        is_suspect,
        is_hidden,
        in_article,
        in_link,
        None,
        names,
        is_boilerplate,
        is_main,
    )
    element.heading = element if name in _HEADING_TAGS else parent.heading
    element.in_main = is_main or parent.in_main
    element.part = (
        element if name == "article" or (is_main and not in_article) else parent.part
    )
    element.in_prose = name in _PROSE_TAGS or parent.in_prose
    element.outermost = parent.outermost or (
        element if name in _CONTAINER_TAGS and name != "body" else None
    )
    return element


def _hide_boilerplate(elements: list[_Element]) -> None:
    """Hide forms and other suspect elements, unless they wrap the main content or a headline and most of the text."""
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.n_chars += element.n_chars
        if not element.is_hidden:
            parent.holds_headline |= element.holds_headline or element.name == "h1"
            is_article_with_headline = (
                element.name == "article" and element.holds_headline
            )
            parent.holds_article |= (
                element.holds_article or element.is_main or is_article_with_headline
            )
    for element in elements[1:]:
        is_wrapper = element.holds_article or (
            element.holds_headline and 2 * element.n_chars > elements[0].n_chars
        )
        element.is_hidden |= element.parent.is_hidden or (
            element.is_suspect and not is_wrapper
        )


def _blocks(
    fragments: list[tuple[str, _Element] | None],
) -> list[tuple[Line, _Element]]:
    """Join the visible text between consecutive breaks into lines, each paired with the element it starts in."""
    blocks, parts = [], []
    for fragment in fragments:
        if fragment is not _BREAK:
            if not fragment[1].is_hidden:
                parts.append((html.unescape(fragment[0]), fragment[1]))
        elif parts:
            if text := " ".join("".join(part for part, _ in parts).split()):
                n_link_chars = sum(
                    len(part) + 1
                    for part, element in parts
                    if element.in_link and not element.in_article
                )
                first_element = next(element for part, element in parts if part.strip())
                blocks.append(
                    (Line(text, max(0, len(text) - n_link_chars)), first_element)
                )
            parts = []
    return blocks


def _drop_boilerplate_sections(
    blocks: list[tuple[Line, _Element]],
) -> list[tuple[Line, _Element]]:
    """Drop sections that start with a boilerplate subheading such as "3 comments".

    A section extends to the end of the subheading's parent or to the next heading of the same or a higher level.
    """
    content_blocks, boilerplate_heading = [], None
    for line, element in blocks:
        heading = element.heading
        if boilerplate_heading and (
            not boilerplate_heading.parent.contains(element)
            or (heading and heading.name <= boilerplate_heading.name)
        ):
            boilerplate_heading = None
        if (
            not boilerplate_heading
            and heading
            and heading.name != "h1"
            and _BOILERPLATE_HEADING.fullmatch(line.text)
        ):
            boilerplate_heading = heading
        if not boilerplate_heading:
            content_blocks.append((line, element))
    return content_blocks


def _assign_sections(
    elements: list[_Element], blocks: list[tuple[Line, _Element]]
) -> None:
    """Assign each element to a section: a multi-line container, unless its enclosing section has a higher weight.

    Siblings with the same class as the highest-weight section are merged into it, to handle articles that are split
    across containers, for example around an ad.
    """
    for line, element in blocks:
        element.n_lines += 1
        element.line_chars += line.weight
    for element in reversed(elements[1:]):
        if element.name in _CONTAINER_TAGS and element.n_lines > 1:
            element.section = element
        else:
            element.parent.n_lines += element.n_lines
            element.parent.line_chars += element.line_chars
    root = elements[0]
    root.section = root
    largest_section = max(
        (element for element in elements if element.section),
        key=lambda section: section.line_chars,
    )
    for element in elements[1:]:
        parent_section = element.parent.section
        if (
            largest_section.names
            and element.parent is largest_section.parent
            and element.names == largest_section.names
        ):
            element.section = largest_section
        elif element.section is None or (
            parent_section.name != "body"
            and element.line_chars < parent_section.line_chars
        ):
            element.section = parent_section


def _find_article_candidates(
    blocks: list[tuple[Line, _Element]],
) -> list[_ArticleCandidate]:
    """Find candidate articles, each spanning from a headline to the last paragraph that continues it.

    A candidate stays within its ``<article>`` or ``<main>`` element, if it has one. On a page without a headline, the
    first paragraph of each such element starts a candidate instead.
    """
    has_headline = any(_is_headline(element) for _, element in blocks)
    candidates, latest_by_part = [], {}
    for i, (line, element) in enumerate(blocks):
        is_headline = _is_headline(element)
        is_paragraph = _is_paragraph(line, element)
        if not is_headline and not is_paragraph:
            continue
        candidate = latest_by_part.get(element.part)
        if not candidate or not _continues_article(candidate, element):
            if has_headline and not is_headline:
                continue
            candidate = latest_by_part[element.part] = _ArticleCandidate(element, i, i)
            candidates.append(candidate)
        candidate.last, candidate.weight = i, candidate.weight + line.weight
        if not candidate.lead and is_paragraph and line.weight >= _PARAGRAPH_WEIGHT:
            candidate.lead = element
    return candidates


def _is_paragraph(line: Line, element: _Element) -> bool:
    """Return whether a line is prose rather than a heading, mostly links, or bare text outside any section."""
    if element.heading or 2 * line.weight < len(line.text):
        return False
    is_long = line.weight >= _PARAGRAPH_WEIGHT
    return (
        element.in_article
        or element.in_prose
        or (is_long and element.section.name != "body")
    )


def _continues_article(article: _ArticleCandidate, element: _Element) -> bool:
    """Return whether a paragraph or headline in the same ``part`` continues the article.

    A headline that follows only a tagline starts a new article. If one top-level container holds both a headline and
    a full article, a later one with no class, id, role or itemprop is treated as reader comments and excluded.
    """
    if article.weight < _MIN_ARTICLE_CHARS:
        return element.in_article or not _is_headline(element)
    article_container = article.opener.outermost
    container = element.outermost
    is_enclosed = (
        article_container
        and not element.part
        and article.lead
        and article.lead.outermost is article_container
    )
    return (
        not (is_enclosed and _is_headline(article.opener))
        or container is article_container
        or bool(container and container.names)
    )


def _is_headline(element: _Element) -> bool:
    return element.heading is not None and element.heading.name == "h1"


def _select_main_article(
    candidates: list[_ArticleCandidate],
) -> _ArticleCandidate | None:
    """Return the highest-weight candidate, preferring those inside ``<main>``.

    A short candidate outside ``<article>`` or ``<main>`` is skipped as the site's tagline if it precedes one inside.
    """
    last_semantic_start = max(
        (candidate.first for candidate in candidates if candidate.opener.part),
        default=0,
    )
    eligible = (
        c
        for c in candidates
        if c.opener.part
        or c.weight >= _MIN_ARTICLE_CHARS
        or c.first >= last_semantic_start
    )

    def rank(candidate: _ArticleCandidate) -> tuple[bool, int]:
        return candidate.opener.in_main, candidate.weight * (
            _LEAD_FACTOR if candidate.opener.part else 1
        )

    return max(eligible, key=rank, default=None)


def _get_weight_multiplier(
    line_index: int, element: _Element, article: _ArticleCandidate | None
) -> int:
    """Return the weight multiplier for a line.

    When there is a clear main article, other articles are treated as teasers or comments and are not boosted.
    """
    if article is None:
        return _LEAD_FACTOR if element.part else 1
    part = article.opener.part
    has_clear_article = (
        _is_headline(article.opener)
        if article.opener.in_article
        else article.weight >= _MIN_ARTICLE_CHARS
    )
    is_article_line = article.first <= line_index <= article.last or (
        element.part and not has_clear_article
    )
    in_headline_part = part and part.holds_headline and part.contains(element)
    return (_LEAD_FACTOR if is_article_line else 1) * (
        _MARK_FACTOR if in_headline_part else 1
    )


def _is_section_boundary(
    previous: _Element, element: _Element, at_story_edge: bool
) -> bool:
    """Return whether a section ends between two lines.

    An ``<article>`` is a single section. Entering or leaving an ``<article>`` or ``<main>`` ends the current section.
    """
    if previous.part is not element.part:
        return (
            not previous.heading or previous.in_article or element.heading is not None
        )
    if previous.heading or element.in_article:
        return False
    if previous.section is not element.section:
        return True
    return (
        at_story_edge
        and element.section.name == "body"
        and previous.outermost is not element.outermost
    )
