"""Strip HTML markup, preserving the page layout as text lines separated by empty lines."""

import re
from collections import Counter
from collections.abc import Container
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML elements and roles, grouped by how they affect text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = set("article center div main section td".split())
BLOCK_TAGS = HEADING_TAGS | set(
    "address aside blockquote br caption dd details dl dt figcaption figure footer form header hr "
    "li nav ol p pre summary table th tr ul".split()
)
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form iframe menu nav noscript object script select "
    "style svg template textarea title video".split()
)
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
IMPLICITLY_CLOSED_TAGS = set("dd dt li td th".split())
# Class and id tokens that commonly identify the boilerplate around an article.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)

# Classes such as "has-sidebar" or "tag-social" describe the content; they do not mark boilerplate.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class TextBlock(NamedTuple):
    """A block of text with its non-link character count (``prose``) and container (``box``)."""

    text: str = ""
    prose: int = 0
    box: object = None
    in_article: bool = False
    heading: bool = False


class _Element(NamedTuple):
    tag: str = ""
    block: str = ""
    number: int = 0
    box: object = None
    first_line: int = 0
    hidden: bool = False
    in_article: bool = False


def parse_text_blocks(html: str, gap: int) -> list[TextBlock]:
    """Return a page's blocks in order, with ``gap`` empty lines at each block container boundary.

    Elements marked up as boilerplate, such as menus and adverts, are dropped. If no prose remains,
    the page is parsed again with the forms and containers around the headline exempted.
    Sibling containers with the same class count as one, as does everything inside an article.
    """
    html = _OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
    parser = _Stripper().read(html)
    if parser.wrappers and not any(line.prose for line in parser.lines):
        parser = _Stripper(exempt=parser.wrappers).read(html)
    lines = []
    for index, line in enumerate(parser.lines):
        lines += [TextBlock()] * gap * (index in parser.edges) + [line]
    return lines


class _Stripper(HTMLParser):
    def __init__(self, exempt: Container[int] = ()):
        super().__init__()
        self._exempt = exempt
        self.wrappers: set[int] | None = None
        self.lines: list[TextBlock] = []
        self.edges: set[int] = set()
        self._open = [_Element()]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked = self._elements = self._last_block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._elements += 1
        if is_block := tag in BLOCK_TAGS or tag in CONTAINER_TAGS:
            self._end_line()
            if tag != "br":
                self.handle_endtag("p")
            if tag in IMPLICITLY_CLOSED_TAGS and self._open[-1].block == tag:
                self.handle_endtag(tag)
            self._last_block = self._elements
        if tag in VOID_TAGS:
            return
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        container = parent.box
        if tag in CONTAINER_TAGS and not self._open_tags["article"]:
            group_key = attributes.get("class") or (
                tag if tag == "section" else self._elements
            )
            container = (parent.number, group_key)
        hidden = tag not in ("html", "body", "main") and (
            parent.hidden
            or self._elements not in self._exempt
            and self._is_furniture(tag, attributes)
        )
        if tag == "h1" and self.wrappers is None:
            self.wrappers = {
                ancestor.number
                for ancestor in self._open
                if ancestor.tag in ("form", *CONTAINER_TAGS)
            }
        block = tag if is_block else parent.block
        in_article = parent.in_article or tag in ("article", "main")
        self._open.append(
            _Element(
                tag,
                block,
                self._elements,
                container,
                len(self.lines),
                hidden,
                in_article,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag in CONTAINER_TAGS:
            self._end_line()
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if (
                element.tag in CONTAINER_TAGS
                and not element.hidden
                and self._last_block > element.number
            ):
                self.edges |= {element.first_line, len(self.lines)}
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.hidden:
            self._parts.append(data)
            if self._open_tags["a"] and element.block not in HEADING_TAGS:
                self._linked += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def read(self, html: str) -> "_Stripper":
        self.feed(html)
        self.close()
        self._end_line()
        return self

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        class_and_id = _MODIFIER_CLASS_PATTERN.sub(
            "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(class_and_id)}
        return (
            tag in BOILERPLATE_TAGS
            or ("header" in tokens | {tag} and not self._open[-1].in_article)
            or (tag == "article" and self._open_tags["article"] > 0)
            or not BOILERPLATE_NAMES.isdisjoint(tokens)
            or attributes.get("role") in BOILERPLATE_ROLES
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1]
            prose_length = len(text) - self._linked
            # In link-heavy blocks such as menus, the text between links does not count as prose.
            prose_length = prose_length if 2 * prose_length > self._linked else 0
            is_heading = element.block in HEADING_TAGS
            self.lines.append(
                TextBlock(
                    text, prose_length, element.box, element.in_article, is_heading
                )
            )
        self._parts, self._linked = [], 0
