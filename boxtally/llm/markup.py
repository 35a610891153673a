"""Parse the visible text of an HTML page into blocks annotated with markup metadata."""

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

# Elements grouped by HTML parsing and rendering behavior.
VOID_ELEMENTS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
RAW_TEXT_ELEMENTS = {"iframe", "noscript", "script", "style", "textarea", "title"}
IGNORED_ELEMENTS = {
    "audio",
    "button",
    "canvas",
    "datalist",
    "object",
    "select",
    "svg",
    "template",
    "video",
}
HEADING_ELEMENTS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_ELEMENTS = HEADING_ELEMENTS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
# Headlines, quotations and code listings, which are article content even if they also appear on other pages.
CITED_ELEMENTS = {"blockquote", "h1", "pre"}
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Elements, ARIA roles, and class or id keywords that indicate boilerplate.
BOILERPLATE_ELEMENTS = {"aside", "dialog", "footer", "menu", "nav"}
BOILERPLATE_ROLES = {
    "alert",
    "banner",
    "complementary",
    "contentinfo",
    "dialog",
    "form",
    "menu",
    "navigation",
    "search",
}
BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    masthead menu nav navbar navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe""".split()
)
# Classes such as "has-sidebar", and any class on a page or heading, describe the surrounding layout, not the element.
LAYOUT_KEYWORDS = {"category", "content", "has", "layout", "no", "tag", "with"}
KEYWORD_EXEMPT_ELEMENTS = {"html", "body", *HEADING_ELEMENTS}

TOKEN_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in RAW_TEXT_ELEMENTS
}
# Cap decimal references at 8 digits: that is already outside Unicode, and more can exceed Python's int parsing limit.
NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")

# Page zones. A form can wrap a whole page and an article header holds the headline; otherwise both are boilerplate.
PLAIN = "plain"
MAIN = "main"
ARTICLE = "article"
CHROME = "chrome"
FORM = "form"
ARTICLE_HEAD = "article head"


class Block(NamedTuple):
    """A text block with its DOM path hash, its page zone, and whether it is mostly links.

    ``style`` is like ``path`` but also hashes CSS classes. ``is_cited`` is true inside ``CITED_ELEMENTS``.
    """

    text: str
    path: int
    zone: str
    is_links: bool
    style: int
    is_cited: bool


class _Element(NamedTuple):
    name: str
    block_depth: int
    path: int
    zone: str
    in_link: bool
    unread: bool
    style: int
    is_cited: bool


def parse_blocks(html: str) -> list[Block]:
    """Return the text blocks in document order, with character references decoded and whitespace collapsed.

    Accepts any string: unclosed elements are closed according to HTML rules, and unmatched end tags are ignored.
    """
    parser, position = _BlockParser(), 0
    while token := TOKEN_PATTERN.search(html, position):
        if token.start() > position:
            parser.text(html[position : token.start()])
        position = token.end()
        is_end_tag, name, attributes = token.groups()
        if not name:
            continue
        name = name.lower()
        if is_end_tag:
            parser.close(name)
        elif name in RAW_TEXT_ELEMENTS and not attributes.endswith("/"):
            position = RAW_TEXT_END_PATTERNS[name].search(html, position).start()
        else:
            parser.open(name, attributes)
    parser.text(html[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self.stack = [_Element("", 0, 0, PLAIN, False, False, 0, False)]
        self.open_names: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_length = 0

    def text(self, raw: str) -> None:
        element = self.stack[-1]
        if not element.unread:
            self.pieces.append(
                unescape(NUMERIC_CHARREF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            if element.in_link:
                self.link_length += len(self.pieces[-1].strip())

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                block = self.stack[self.stack[-1].block_depth]
                is_links = 2 * self.link_length > len(text)
                self.blocks.append(
                    Block(
                        text,
                        block.path,
                        block.zone,
                        is_links,
                        block.style,
                        block.is_cited,
                    )
                )
            self.pieces, self.link_length = [], 0

    def open(self, name: str, attributes: str) -> None:
        is_block = name in BLOCK_ELEMENTS
        if is_block:
            self.end_block()
            while (
                enclosing_tag := self.stack[self.stack[-1].block_depth].name
            ) == "p" or enclosing_tag in IMPLIED_END_TAGS.get(name, ()):
                self.close(enclosing_tag)
        if name == "br":
            self.text(" ")
        if name in VOID_ELEMENTS or (
            attributes.endswith("/") and name != "a" and not is_block
        ):
            return

        parent = self.stack[-1]
        declared_zone, is_hidden, classes = (
            _parse_attributes(name, attributes)
            if attributes and name != "a"
            else (None, False, "")
        )
        is_ignored = (
            parent.unread
            or is_hidden
            or name in IGNORED_ELEMENTS
            or (declared_zone == CHROME and not is_block)
        )
        if is_block:
            path_tag = b"p" if name in HEADING_ELEMENTS else name.encode()
            depth = len(self.stack)
            path = zlib.crc32(path_tag, parent.path)
            zone = self._zone(name, declared_zone, parent)
            style = zlib.crc32(path_tag + b"." + classes.encode(), parent.style)
        else:
            depth = parent.block_depth
            path = parent.path
            zone = parent.zone
            style = parent.style
        in_link = parent.in_link or name == "a"
        is_cited = parent.is_cited or name in CITED_ELEMENTS
        self.stack.append(
            _Element(name, depth, path, zone, in_link, is_ignored, style, is_cited)
        )
        self.open_names[name] += 1

    def _zone(self, name: str, declared_zone: str | None, parent: _Element) -> str:
        if declared_zone == ARTICLE:
            return ARTICLE
        if name == "main" or declared_zone == MAIN:
            return ARTICLE if name == "article" or parent.zone == ARTICLE else MAIN
        if name == "header" or declared_zone == ARTICLE_HEAD:
            return (
                ARTICLE_HEAD if parent.zone in (MAIN, ARTICLE, ARTICLE_HEAD) else CHROME
            )
        if name in BOILERPLATE_ELEMENTS or declared_zone == CHROME:
            return CHROME
        if name == "form":
            return FORM if parent.zone == PLAIN else CHROME
        if name == "h1" and parent.zone == ARTICLE_HEAD:
            return ARTICLE
        return (
            ARTICLE
            if name == "article" and parent.zone in (PLAIN, MAIN, FORM)
            else parent.zone
        )

    def close(self, name: str) -> None:
        """Close the innermost element with this name. An inline end tag never closes its enclosing block."""
        is_block = name in BLOCK_ELEMENTS
        if is_block:
            self.end_block()
        while self.open_names[name] and (
            is_block
            or name in IGNORED_ELEMENTS
            or self.stack[-1].name not in BLOCK_ELEMENTS
        ):
            closed_tag = self.stack.pop().name
            self.open_names[closed_tag] -= 1
            if closed_tag == name:
                return


def _parse_attributes(name: str, attributes: str) -> tuple[str | None, bool, str]:
    """Return the zone declared by an element's attributes (if any), whether it is hidden, and its CSS classes."""
    values = {
        key: "".join(groups)
        for key, *groups in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    classes = values.get("class", "")
    if values.get("itemprop") == "articlebody":
        return ARTICLE, is_hidden, classes
    if values.get("role") == "main":
        return MAIN, is_hidden, classes
    labels = [
        re.split(r"[\W\d_]+", label)
        for label in f"{classes} {values.get('id', '')}".split()
    ]
    keywords = {
        word
        for label in labels
        if label[0] not in LAYOUT_KEYWORDS and name not in KEYWORD_EXEMPT_ELEMENTS
        for word in label
    }
    if values.get("role") in BOILERPLATE_ROLES or keywords & BOILERPLATE_KEYWORDS:
        return CHROME, is_hidden, classes
    return ARTICLE_HEAD if "header" in keywords else None, is_hidden, classes
