"""Parse an HTML page into layout containers and text blocks, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | <[!?][^>]*+>?
      | <(?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    """,
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_WHITE_SPACE = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")

# HTML elements grouped by layout role. All other elements are treated as inline.
_CONTAINERS = frozenset("html body div section article main center td".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCKS = _HEADINGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd table caption thead tbody tfoot tr th "
    "figure figcaption details summary hgroup".split()
)
_BOILERPLATE_BLOCKS = frozenset("nav menu header footer aside form dialog".split())
_BOILERPLATE_INLINE = frozenset(
    "button select noscript template iframe object svg canvas audio video".split()
)
_BLOCKS = _CONTAINERS | _TEXT_BLOCKS | _BOILERPLATE_BLOCKS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)"
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo|cookies?|consent|gdpr|notice|alert|popup|modal"
    r"|dialog|nav|navbar|navigation|menu|breadcrumbs?|masthead|header|footer|contentinfo|sidebar"
    r"|aside|complementary|related|share|social|newsletter|subscribe|comments?|commentlist|replies)"
    r"(?![a-z])"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def token(parent: int, name: str) -> int:
    """Hash `name`, using the `parent` token as the seed."""
    return xxhash.xxh3_64_intdigest(name, seed=parent) >> 1


class Container(NamedTuple):
    """A layout element. Its `token` is stable across pages with the same layout.

    Attributes:
        kind: A token shared by siblings with the same tag, class, id and role.
        path: Like `kind`, but also shared across sibling parents of the same kind.
    """

    token: int
    parent: int
    kind: int
    tag: str
    path: int = 0


class Block(NamedTuple):
    """The text between two block boundaries, with the token of its nearest enclosing container."""

    container: int
    tag: str
    text: str
    link_chars: int

    @property
    def place(self) -> int:
        return token(self.container, f"<{self.tag}>")

    @property
    def token(self) -> int:
        return token(self.place, self.text)

    @property
    def weight(self) -> int:
        return max(len(self.text) - self.link_chars, 0)


class _OpenElement(NamedTuple):
    tag: str
    block_tag: str
    container: int
    # ID of the nearest enclosing boilerplate element, or 0 if there is none.
    furniture: int


@dataclass
class _OutlineParser:
    containers: list[Container] = field(
        default_factory=lambda: [Container(0, -1, 0, "")]
    )
    blocks: list[tuple[Block, int]] = field(default_factory=list)
    stack: list[_OpenElement] = field(
        default_factory=lambda: [_OpenElement("", "", 0, 0)]
    )
    open_tags: Counter = field(default_factory=Counter)
    siblings: Counter = field(default_factory=Counter)
    paths: dict[int, int] = field(default_factory=lambda: {0: 0})
    # `around` maps each boilerplate ID to its parent ID; `wrappers` holds IDs that wrap the article.
    around: list[int] = field(default_factory=lambda: [0])
    wrappers: set[int] = field(default_factory=lambda: {0})
    run: list[str] = field(default_factory=list)
    link_chars: int = 0

    def text(self, raw_text: str) -> None:
        if raw_text and self.stack[-1].block_tag != "inline":
            self.run.append(html.unescape(raw_text))
            self.link_chars += len(self.run[-1].strip()) if self.open_tags["a"] else 0

    def flush(self) -> None:
        if self.run:
            top = next(
                element
                for element in reversed(self.stack)
                if element.block_tag != "inline"
            )
            if text := _WHITE_SPACE.sub(" ", "".join(self.run)).strip():
                block = Block(top.container, top.block_tag, text, self.link_chars)
                self.blocks.append((block, top.furniture))
            self.run, self.link_chars = [], 0

    def end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.flush()
        while self.open_tags[tag]:
            if self.stack[-1].tag in _BLOCKS:
                self.flush()
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCKS:
            self.flush()
            if self.open_tags["p"]:
                self.end("p")
            if self.stack[-1].tag in _IMPLIED_END_TAGS.get(tag, "").split():
                self.end(self.stack[-1].tag)
        elif tag == "a":
            self.end("a")
        if tag in ("br", "hr"):
            self.text(" ")
        if tag not in _VOID_TAGS and (tag == "a" or not raw_attrs.endswith("/")):
            self.stack.append(self._element(tag, raw_attrs))
            self.open_tags[tag] += 1

    def _element(self, tag: str, raw_attrs: str) -> _OpenElement:
        _, block_tag, container, boilerplate_id = self.stack[-1]
        attrs = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs.lower())
        }
        names = (
            " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
            if attrs
            else ""
        )
        role = attrs["role"] if attrs.get("role") in ("main", "article") else tag
        in_article = self.open_tags["article"]
        in_main = self.open_tags["main"]
        is_boilerplate = role not in ("html", "body", "main") and (
            tag in _BOILERPLATE_BLOCKS
            or tag in _BOILERPLATE_INLINE
            or (tag == "article" and in_article)
            or "hidden" in attrs
            or _BOILERPLATE_NAME.search(names)
            or _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        if role == "main" or (tag == "h1" and (in_article or in_main)):
            content_ancestors = (
                element for element in self.stack if element.tag in ("article", "main")
            )
            self._unwrap(next(content_ancestors, self.stack[-1]).furniture)
            boilerplate_id = 0
        elif is_boilerplate:
            self.around.append(boilerplate_id)
            boilerplate_id = len(self.around) - 1
        if block_tag != "inline":
            block_tag = (
                tag if tag in _BLOCKS else "inline" if is_boilerplate else block_tag
            )
        if tag in _CONTAINERS:
            signature = f"{role} {re.sub('[0-9]+', '', names).strip()}"
            kind = token(container, signature)
            path = token(self.paths[container], signature)
            self.siblings[kind] += 1
            parent = container
            container = token(kind, str(self.siblings[kind]))
            self.paths[container] = path
            self.containers.append(Container(container, parent, kind, role, path))
        return _OpenElement(tag, block_tag, container, boilerplate_id)

    def _unwrap(self, boilerplate_id: int) -> None:
        while boilerplate_id not in self.wrappers:
            self.wrappers.add(boilerplate_id)
            boilerplate_id = self.around[boilerplate_id]


def parse_outline(page: str | None) -> tuple[list[Container], list[Block]]:
    """Return a page's containers and its non-boilerplate text blocks in document order.

    Boilerplate covers hidden elements, scripts, styles, and elements whose tag, class, id or role
    marks them as a menu, header, footer, sidebar, notice, ad, form or comment. HTML entities are
    decoded and whitespace is collapsed.
    """
    page = page or ""
    parser = _OutlineParser()
    offset = 0
    for match in _MARKUP.finditer(page):
        parser.text(page[offset : match.start()])
        offset = match.end()
        if match["end"]:
            parser.end(match["tag"].lower())
        elif match["tag"]:
            parser.start(match["tag"].lower(), match["rest"])
    parser.text(page[offset:])
    parser.flush()
    blocks = [
        block
        for block, boilerplate_id in parser.blocks
        if boilerplate_id in parser.wrappers
    ]
    return parser.containers, blocks
