"""Parse possibly malformed HTML into a tree, flagging elements that the markup identifies as hidden or boilerplate."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

from kerbside.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Block containers, paragraph-level elements, and void elements (which have no end tag).
CONTAINER_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl fieldset figure footer form header hgroup "
    "li main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_PARAGRAPH_TAGS = frozenset(
    "caption dt figcaption h1 h2 h3 h4 h5 h6 legend p pre summary".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_BLOCK_BOUNDARY_TAGS = CONTAINER_TAGS | _PARAGRAPH_TAGS | {"br", "hr"}
# Start tag -> (open elements it implicitly closes, parent tags that prevent this if opened more recently).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Elements whose content is not rendered as text, and elements whose tag indicates boilerplate.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Keywords in a class, id or role that indicate boilerplate. A header is boilerplate only outside the article.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disqus footer masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Values that indicate boilerplate only as a role, and section ids that do so on an exact match.
_BOILERPLATE_ROLES = frozenset("alert alertdialog menubar search toolbar".split())
_BOILERPLATE_SECTIONS = frozenset("comments replies respond sidebar".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "tag-social" or "comments-open" describe an element's topic or state rather than its purpose.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with)[-_]\S*|comments[-_](?:closed|open)(?!\S))"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """An element, or a text node if ``tag`` is empty. Nodes are indexed in document order, with the body at 0."""

    tag: str
    parent: int
    text: str = ""
    block: int = 0
    in_link: bool = False
    is_unseen: bool = False
    is_furniture: bool = False
    is_main: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", 0)]
        self.open_nodes = [0]
        self.block = 0
        # Track the depths of open elements by tag to avoid scanning the stack.
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.container_depths = [0]

    def _depth(self, *tags: str) -> int:
        return max(
            (self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0
        )

    def _close(self, depth: int, scope_depth: int = 0) -> None:
        while scope_depth < depth < len(self.open_nodes):
            tag = self.nodes[self.open_nodes.pop()].tag
            self.depths[tag].pop()
            self.block += tag in _BLOCK_BOUNDARY_TAGS
            if tag in CONTAINER_TAGS:
                self.container_depths.pop()

    def _is_furniture(self, tag: str, attributes: dict[str, str | None]) -> bool:
        is_boilerplate_section = (
            tag == "section" and attributes.get("id") in _BOILERPLATE_SECTIONS
        )
        if is_boilerplate_section or attributes.get("role") in _BOILERPLATE_ROLES:
            return True
        tokens = set()
        if attributes and not self._depth("pre", "code"):
            # Ignore the id of headings and sections, since it is usually generated from the title.
            keys = (
                ("class", "role")
                if tag == "section" or tag[1:].isdigit()
                else ("class", "role", "id")
            )
            attr_text = _DESCRIPTIVE_CLASS_PATTERN.sub(
                "", " ".join(attributes.get(key) or "" for key in keys)
            )
            tokens = set(map(str.lower, _NAME_TOKEN_PATTERN.findall(attr_text)))
        is_page_header = (tag == "header" or "header" in tokens) and not self._depth(
            "article", "main"
        )
        return (
            tag in _BOILERPLATE_TAGS
            or is_page_header
            or not tokens.isdisjoint(_BOILERPLATE_KEYWORDS)
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_BOUNDARY_TAGS:
            self.block += 1
            if tag != "br":
                self._close(
                    self._depth("p"),
                    self._depth("button", "noscript", "object", "template"),
                )
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            self._close(
                self._depth(*tags_to_close),
                self._depth(*scope_tags) if scope_tags else self.container_depths[-1],
            )
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = dict(attrs)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        is_invisible = tag in _NON_CONTENT_TAGS or is_hidden
        node = Node(
            tag,
            self.open_nodes[-1],
            is_unseen=is_invisible,
            is_furniture=self._is_furniture(tag, attributes),
        )
        node.is_main = "main" in (tag, attributes.get("role"))
        self.depths[tag].append(len(self.open_nodes))
        if tag in CONTAINER_TAGS:
            self.container_depths.append(len(self.open_nodes))
        self.open_nodes.append(len(self.nodes))
        self.nodes.append(node)

    def handle_endtag(self, tag: str) -> None:
        self.block += tag in _BLOCK_BOUNDARY_TAGS
        is_formatting = tag not in _BLOCK_BOUNDARY_TAGS and tag not in _NON_CONTENT_TAGS
        self._close(self._depth(tag), self.container_depths[-1] if is_formatting else 0)

    def handle_data(self, data: str) -> None:
        self.nodes.append(
            Node(
                "",
                self.open_nodes[-1],
                data,
                self.block,
                in_link=bool(self.depths["a"]),
            )
        )


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, so each node follows its parent and each subtree is contiguous."""
    builder = _TreeBuilder()
    # Browsers read marked sections as comments and oversized character references as U+FFFD; HTMLParser may fail on both.
    html = _OVERSIZED_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html).replace(
        "<![", "<! ["
    )
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    builder.close()
    return builder.nodes
