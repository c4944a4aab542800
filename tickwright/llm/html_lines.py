"""Extract the visible text lines of an HTML page and classify them using the markup."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, chain
from typing import NamedTuple

# Line labels: boilerplate (FURNITURE), unclassified, or prose inside an <article> element.
FURNITURE, UNLABELLED, PROSE = range(3)

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPH_TAGS = _HEADINGS | {"p"}
_PROSE_TAGS = _HEADINGS | {
    "article",
    "p",
    "li",
    "dt",
    "dd",
    "td",
    "th",
    "pre",
    "blockquote",
}
_FURNITURE_TAGS = {"nav", "menu", "header", "footer", "aside", "form", "dialog"}
_BLOCK_TAGS = {
    *_PROSE_TAGS,
    *_FURNITURE_TAGS,
    *"html body main section div center address hgroup details summary fieldset legend".split(),
    *"ul ol dl table caption thead tbody tfoot tr figure figcaption br hr".split(),
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNSEEN_TAGS = set(
    "template svg canvas object video audio button select datalist".split()
)
_ENDED_BY_A_SIBLING = {"li", "dt", "dd", "td", "th"}

# Class, id and role keywords for boilerplate: menus, sidebars, notices, ads, forms and comments.
_FURNITURE_WORDS = set("""
    nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar
    header masthead banner footer contentinfo copyright sidebar complementary related recommended
    notice alert cookie cookies consent gdpr disclaimer popup modal dialog
    ad ads advert adverts advertisement advertising sponsor sponsored promo
    search login signup subscribe newsletter share sharing social comment comments reply replies
    """.split())

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+>?
             (?P<content>.*?)(?:</(?P=raw)\s*+>|\Z)
           | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
# Match groups of a sentinel <br>, appended to flush the last line of a page.
_LAST_MARKUP = _MARKUP.match("<br>").groups()
_ATTRIBUTE = re.compile(r"""([\w:-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Attributes read by `_classify_attributes`. A tag without any is treated as having no attributes.
_TELLING_ATTRIBUTE = re.compile("class|id|role|hidden|style")
# A name such as "has-sidebar" or "content-with-ads" describes a wrapper, not boilerplate.
_WRAPPER_SUFFIX = re.compile(
    r"(?<![a-z])(?:has|with|without|no|and|tag|category)[-_]\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_WORD_CHARACTER = re.compile(r"\w")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Page(NamedTuple):
    """A page's title and ordered lines, with one ``labels`` and one ``closeness`` byte per line.

    ``closeness`` counts the ancestors a line shares with the headline, or is 0 without a headline.
    """

    title: str
    lines: list[str]
    labels: bytes
    closeness: bytes


class _Element(NamedTuple):
    """An open element and the state inherited from its ancestors."""

    tag: str = ""
    block: str = ""
    furniture: str = ""
    unseen: bool = False
    in_article: bool = False
    in_main: bool = False


class _Line(NamedTuple):
    """A text line, the element open at its end, and the depth shared with the previous line."""

    text: str
    element: _Element
    shared_depth: int
    only_links: bool


def parse_page(source: str) -> Page:
    """Parse possibly malformed HTML into one unescaped, whitespace-normalized line per block."""
    parser = _PageParser()
    lines = list(parser.lines(_OVERLONG_REFERENCE.sub("\ufffd", source)))
    content = [line for line in lines if not line.element.furniture]
    article = [line for line in content if line.element.in_article]
    # An article with no headline and a small share of the text is just a teaser for another page.
    has_article = any(line.element.block == "h1" for line in article) or (
        3 * sum(len(line.text) for line in article)
        > sum(len(line.text) for line in content)
    )
    has_main = any(line.element.in_main for line in content)

    def classify_line(line: _Line) -> int:
        elem = line.element
        if elem.furniture or not (
            elem.in_article if has_article else elem.in_main or not has_main
        ):
            return FURNITURE
        if has_article and elem.block in _PROSE_TAGS:
            return PROSE
        return (
            FURNITURE
            if line.only_links and elem.block not in _PARAGRAPH_TAGS
            else UNLABELLED
        )

    texts = [line.text for line in lines]
    return Page(
        parser.title,
        texts,
        bytes(map(classify_line, lines)),
        _compute_headline_proximity(lines),
    )


def _compute_headline_proximity(lines: list[_Line]) -> bytes:
    elements = enumerate(line.element for line in lines)
    h1_indices = [
        i for i, element in elements if element.block == "h1" and not element.furniture
    ]
    if not h1_indices:
        return bytes(len(lines))
    headline_idx = max(h1_indices, key=lambda i: len(lines[i].text))
    depths = [line.shared_depth for line in lines]
    _, *before = accumulate(depths[headline_idx:0:-1], min, initial=255)
    return bytes(
        [*before[::-1], *accumulate(depths[headline_idx + 1 :], min, initial=255)]
    )


class _PageParser:
    """Tracks open elements, tolerating missing and unmatched end tags as browsers do."""

    def __init__(self) -> None:
        self.title = ""
        self._stack = [_Element()]
        self._open = defaultdict(int)
        self._shared_depth = 0
        self._children: dict[tuple[_Element, str, str], _Element] = {}

    def lines(self, source: str) -> Iterator[_Line]:
        """Yield the visible lines in document order."""
        fragments, only_links = [], True
        for text, raw_tag, content, slash, tag, attributes in _tokenize_html(source):
            if text and not self._stack[-1].unseen:
                fragments.append(html.unescape(text))
                if only_links and not self._open["a"]:
                    only_links = not _WORD_CHARACTER.search(fragments[-1])
            if tag:
                tag = tag.lower()
                if fragments and tag in _BLOCK_TAGS:
                    if line := _normalize_whitespace("".join(fragments)):
                        only_links = only_links and bool(_WORD_CHARACTER.search(line))
                        yield _Line(
                            line, self._stack[-1], self._shared_depth, only_links
                        )
                        self._shared_depth = len(self._stack)
                    fragments, only_links = [], True
                if slash:
                    self._close(tag)
                elif tag not in _VOID_TAGS:
                    self._follow(tag, attributes)
            elif raw_tag and raw_tag.lower() == "title":
                self.title = self.title or content

    def _follow(self, tag: str, attributes: str) -> None:
        """Open an element, caching its state per page because siblings are often identical."""
        block = self._stack[-1].block
        is_block = tag in _BLOCK_TAGS
        if (block == "p" and is_block) or (block == tag and tag in _ENDED_BY_A_SIBLING):
            self._close(block)
        if is_block or not attributes.endswith("/"):
            has_relevant_attrs = attributes and _TELLING_ATTRIBUTE.search(
                attributes.lower()
            )
            cache_key = self._stack[-1], tag, attributes if has_relevant_attrs else ""
            if not (child := self._children.get(cache_key)):
                child = self._children[cache_key] = _child(*cache_key)
            self._stack.append(child)
            self._open[tag] += 1

    def _close(self, tag: str) -> None:
        while self._open.get(tag):
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break
        if len(self._stack) < self._shared_depth:
            self._shared_depth = len(self._stack)


def _tokenize_html(source: str) -> Iterator[tuple[str | None, ...]]:
    """Return each (possibly empty) text run with the match groups of the markup after it."""
    parts = chain(_MARKUP.split(source), _LAST_MARKUP)
    return zip(*[parts] * (1 + _MARKUP.groups), strict=True)


def _normalize_whitespace(text: str) -> str:
    """Trim the text and collapse whitespace to single spaces.

    Most lines take the fast path, which relies on space being the only printable whitespace.
    """
    text = text.strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def _classify_attributes(attributes: str) -> tuple[bool, bool, bool]:
    """Return ``(has_boilerplate_name, has_main_role, is_hidden)`` for an element's attributes."""
    if not attributes:
        return False, False, False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = {
        word.lower() for word in _NAME_WORD.findall(_WRAPPER_SUFFIX.sub("", names))
    }
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        not words.isdisjoint(_FURNITURE_WORDS),
        values.get("role") == "main",
        is_hidden,
    )


def _child(parent: _Element, tag: str, attributes: str) -> _Element:
    has_boilerplate_name, has_main_role, is_hidden = _classify_attributes(attributes)
    has_boilerplate_name = has_boilerplate_name and tag not in ("html", "body", "h1")
    is_block = tag in _BLOCK_TAGS
    is_main = tag == "main" or has_main_role

    boilerplate_tag = parent.furniture or (
        tag if tag in _FURNITURE_TAGS or (has_boilerplate_name and is_block) else ""
    )
    is_article_in_form = tag == "article" and boilerplate_tag == "form"
    is_article_heading = (
        tag in _HEADINGS and boilerplate_tag == "header" and parent.in_article
    )
    return _Element(
        tag,
        block=tag if is_block else parent.block,
        furniture=(
            ""
            if is_main or is_article_in_form or is_article_heading
            else boilerplate_tag
        ),
        unseen=parent.unseen
        or is_hidden
        or tag in _UNSEEN_TAGS
        or (has_boilerplate_name and not is_block),
        in_article=parent.in_article or tag == "article",
        in_main=parent.in_main or is_main,
    )
