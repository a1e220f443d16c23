"""Parse HTML into a DOM tree with the counts needed for text density. Malformed markup is repaired as in browsers."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags, grouped by behaviour.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup hr legend li menu ol p pre "
        "summary table tbody tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Start tag -> (open tags that it implicitly closes, scope boundary tags that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "article": ({"button"}, CONTAINER_TAGS),
    "main": ({"button"}, CONTAINER_TAGS),
}
# As in browsers, deeper elements become siblings. This bounds the work per tag without losing any text.
_MAX_DEPTH = 256
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python refuses to parse integers with thousands of digits. Truncating is safe, as eight already exceed Unicode.
_DECIMAL_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Node:
    """An element, or a text node if `tag` is empty. Counts are aggregated over all descendants."""

    tag: str
    parent: "Node | None" = None
    text: str = ""
    style_class: str = ""
    labels: str = ""
    children: list["Node"] = field(default_factory=list)
    unread: bool = False
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    links: int = 0
    has_headline: bool = False
    has_main: bool = False
    has_nav: bool = False


def parse_page(html: str) -> list[Node]:
    """Parse `html` and return its visible content nodes in document order, starting with the body."""
    # Browsers treat a marked section as a comment, whereas some HTMLParser versions raise an error.
    html = _DECIMAL_REFERENCE.sub(r"&#\1", html.replace("<![", "<!-["))
    # Normalize comment terminators that not every HTMLParser version recognizes.
    html = (
        html.replace("<!-->", "<!---->")
        .replace("<!--->", "<!---->")
        .replace("--!>", "-->")
    )
    builder = _TreeBuilder()
    # The trailing space flushes the final text. Calling close() would also emit an unfinished tag or comment as text.
    builder.feed(f"{html} ")
    for node in reversed(builder.nodes[1:]):
        parent, is_link = node.parent, node.tag == "a"
        if is_link:
            node.link_chars = node.chars
        node.has_headline |= node.tag == "h1" and node.chars > 0
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + bool(node.tag)
        parent.links += node.links + is_link
        parent.has_headline |= node.has_headline
        parent.has_main |= node.has_main or node.tag == "main"
        parent.has_nav |= node.has_nav or node.tag == "nav"
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body")]
        self._open = self.nodes[:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end({"p"}, BLOCK_TAGS)
        if tag in _IMPLICIT_CLOSE_RULES:
            self._end(*_IMPLICIT_CLOSE_RULES[tag])
        attr_map = {name: value or "" for name, value in attrs}
        hidden = (
            "hidden" in attr_map
            or "style" in attr_map
            and bool(_HIDDEN_STYLE.search(attr_map["style"]))
        )
        labels = (
            " ".join(
                attr_map[name] for name in ("class", "id", "role") if name in attr_map
            )
            if attr_map
            else ""
        )
        node = Node(
            tag,
            style_class=attr_map.get("class", ""),
            labels=labels,
            unread=hidden or tag in _NON_CONTENT_TAGS,
        )
        del self._open[_MAX_DEPTH:]
        self._add(node)
        if tag not in _VOID_TAGS:
            self._open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        self._end({tag}, ())

    def handle_endtag(self, tag: str) -> None:
        # </p> and </br> separate the surrounding words even without a matching start tag.
        if not self._end(
            HEADING_TAGS if tag in HEADING_TAGS else {tag}, ()
        ) and tag in ("p", "br"):
            self.handle_startendtag(tag, [])

    def handle_data(self, data: str) -> None:
        self._add(Node("", text=data, chars=len(data.strip())))

    def _add(self, node: Node) -> None:
        node.parent = self._open[-1]
        node.unread |= node.parent.unread
        if not node.unread:
            node.parent.children.append(node)
            self.nodes.append(node)

    def _end(self, tags, boundary_tags) -> bool:
        """Close the innermost open element in `tags` and its descendants, unless a boundary tag is reached first."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].tag
            if tag in tags:
                del self._open[depth:]
            if tag in tags or tag in boundary_tags:
                return tag in tags
        return False
