"""Strip HTML markup, producing one line per text block and blank lines at container boundaries."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav section table".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | frozenset(
        """address blockquote caption center dd details dialog dl dt fieldset figcaption figure hgroup hr li
    menu ol p pre summary td th tr ul""".split()
    )
)
# Tags and class, id or role keywords that identify boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adv advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus footer gdpr header masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies reply share sharing
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Names containing one of these words describe the surrounding layout, e.g. "has-sidebar".
_LAYOUT_KEYWORDS = frozenset("has no with without category tag".split())
_NON_BOILERPLATE_TAGS = frozenset(("html", "body"))
# Start tags that implicitly close an open element whose end tag is optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr"), "a": ("a",)}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_SELF_CLOSING = re.compile(r"""(?:^|["'\s])/$""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """A text block, or a blank line marking the start or end of a container."""

    text: str = ""
    link_chars: int = 0
    heading: str = ""
    """Tag name of the enclosing heading, if any."""

    style: int = 0
    """Checksum of the enclosing tags and classes, shared by paragraphs in the same body of text."""

    standing: int = 0
    """Content priority: 2 inside an article, 1 elsewhere in the main content, and 0 otherwise."""

    is_article_edge: bool = False


class _Element(NamedTuple):
    name: str = ""
    is_furniture: bool = False
    is_link: bool = False
    heading: str = ""
    style: int = 0
    standing: int = 0


def extract_lines(page: str, trust_wrappers: bool = False) -> list[Line]:
    """Extract a page's lines, excluding boilerplate. Tolerates unclosed and unmatched tags.

    ``trust_wrappers`` keeps forms and articles nested in boilerplate, for pages that wrap their content this way.
    """
    lines: list[Line] = []
    stack, open_tag_counts = [_Element()], Counter()
    fragments: list[tuple[str, _Element]] = []
    after_break = False

    def flush_line() -> None:
        if text := " ".join("".join(part for part, _ in fragments).split()):
            first_element = next(element for part, element in fragments if part.strip())
            link_chars = sum(
                len(" ".join(part.split()))
                for part, element in fragments
                if element.is_link
            )
            lines.append(
                Line(
                    text,
                    link_chars,
                    first_element.heading,
                    first_element.style,
                    first_element.standing,
                )
            )
        fragments.clear()

    def close_element(name: str) -> _Element:
        while True:
            open_tag_counts[(element := stack.pop()).name] -= 1
            if element.name == name:
                return element

    for text, is_end_tag, name, attributes in _tokenize_html(page):
        if text and not stack[-1].is_furniture:
            fragments.append(
                (html.unescape(_OVERLONG_NUMERIC_ENTITY.sub(r"&#\1", text)), stack[-1])
            )
        is_consecutive_break = name == "br" and after_break and not text.strip()
        after_break = name == "br"
        if name in _BLOCK_TAGS or is_consecutive_break:
            flush_line()
        elif after_break:
            fragments.append((" ", stack[-1]))

        parent = current = stack[-1]
        if is_end_tag and open_tag_counts[name]:
            current, parent = close_element(name), stack[-1]
        elif name and not is_end_tag:
            if name in _BLOCK_TAGS and open_tag_counts["p"]:
                close_element("p")
            while stack[-1].name in _IMPLIED_END_TAGS.get(name, ()):
                close_element(stack[-1].name)
            if name not in _VOID_TAGS and not _SELF_CLOSING.search(attributes):
                parent = stack[-1]
                current = _create_element(
                    name, attributes, stack[-1], len(lines), trust_wrappers
                )
                stack.append(current)
                open_tag_counts[name] += 1
        if name in _CONTAINER_TAGS and not current.is_furniture:
            lines.append(
                Line(
                    standing=parent.standing,
                    is_article_edge=parent.standing < current.standing == 2,
                )
            )
    flush_line()
    return lines


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, name, attributes)`` for each tag."""
    pos = 0
    while match := _MARKUP.search(page, pos):
        text = page[pos : match.start()]
        pos = match.end()
        name = (match[2] or "").lower()
        if name in _RAW_TEXT_TAGS and not match[1]:
            name, pos = "", (
                pos
                if match[3].endswith("/")
                else _RAW_TEXT_END_PATTERNS[name].search(page, pos).end()
            )
        yield text, bool(match[1]), name, match[3] or ""
    yield page[pos:], False, "", ""


def _create_element(
    name: str, attributes: str, parent: _Element, line_no: int, trust_wrappers: bool
) -> _Element:
    attr_values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    boilerplate_markers = {name} & _BOILERPLATE_TAGS
    for label in " ".join(
        attr_values.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = [word.lower() for word in _NAME_WORD.findall(label)]
        if name not in _NON_BOILERPLATE_TAGS and _LAYOUT_KEYWORDS.isdisjoint(words):
            boilerplate_markers |= _BOILERPLATE_KEYWORDS.intersection(words)
    if parent.standing == 2 or name in _HEADING_TAGS:
        boilerplate_markers.discard("header")
    is_article = name == "article" or attr_values.get("itemprop") == "articleBody"
    is_main = name == "main" or attr_values.get("role") == "main"
    is_trusted = is_main or is_article and trust_wrappers
    is_boilerplate = parent.is_furniture or bool(
        boilerplate_markers - {"form"} if trust_wrappers else boilerplate_markers
    )
    is_hidden = "hidden" in attr_values or bool(
        _HIDDEN_STYLE.search(attr_values.get("style", ""))
    )
    # Use the line number so that separate articles get different checksums even with identical markup.
    style_key = f"{name} {line_no if is_article else attr_values.get('class')}"
    return _Element(
        name,
        is_furniture=is_hidden or is_boilerplate and not is_trusted,
        is_link=parent.is_link or name == "a" and "href" in attr_values,
        heading=name if name in _HEADING_TAGS else parent.heading,
        style=zlib.crc32(style_key.encode(), parent.style),
        standing=max(2 if is_article else int(is_main), parent.standing),
    )
