"""Extract the main text of web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

Main content has many characters per tag and little link text. The node with the highest sum of child densities
is taken to contain the article. The minimum density on the path from the body to that node is the threshold
that other nodes must meet to be included.

Density cannot distinguish a plain-text advert or a long comment from a paragraph, so elements marked up as
boilerplate contribute to the page's densities but are never selected. For the same reason, if the best candidate
has no title, an `article` element that contains the headline and is not a teaser takes precedence.
"""

import math
import re
from collections.abc import Collection, Iterator, Sequence
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from tripstrata.llm.batches import map_texts, sanitize_text
from tripstrata.llm.page_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Node,
    parse_page,
)

# Tags, and keywords in a class, id or role, that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_HEADER_WORDS = frozenset("banner header masthead".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar social sponsor "
    "sponsored subscribe widget".split()
)
# Modifier and taxonomy classes, which do not describe the element's own role: "has-sidebar", "tag-social".
_QUALIFIER = re.compile(r"(?:\b(?:has|no|with|without)|(?<!\S)(?:category|tag))[-_]\S+")
_LABEL_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_ARTICLE_TAGS = ("article", "main")
_LONGEST_BYLINE = 60
_LONGEST_FORM_TEXT = 400
_FEWEST_MENU_LINKS = 5
# Maximum blocks in a teaser: the element itself, its headline and its summary.
_TEASER_BLOCKS = 3
_LIST_TAGS = CONTAINER_TAGS - {"td"} | {"ul", "ol", "dl", "table"}


def extract_main_text(
    pages: DataFrame, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the `keep` columns and the article `text` extracted from each row's full `html`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. Null, empty and boilerplate-only pages produce an empty string. Unclosed and deeply nested elements are
    parsed in full. Unterminated tags and comments are treated as markup, as in browsers, and references outside
    the Unicode range become U+FFFD. Ties in density sum go to the first subtree. Rows are processed
    independently, including duplicates.
    """

    def extract(batch: pa.Array) -> list[list[str]]:
        return [[main_text(html) for html in batch.to_pylist()]]

    return map_texts(pages.select(*keep, sanitize_text("html")), extract, "text string")


def main_text(html: str) -> str:
    nodes = parse_page(html)
    body = nodes[0]
    densities = {
        node: composite_density(node, body) for node in _remove_boilerplate(nodes)
    }
    density_sums = {
        node: _density_sum(node, densities) for node in densities if node.tag
    }
    candidates = {
        node: density_sums[node] for node in _exclude_comment_threads(density_sums)
    }
    best_candidate = _find_article_root(max(candidates, key=candidates.get), candidates)
    article = max(
        _find_headlined_candidates(best_candidate, candidates, densities),
        key=candidates.get,
        default=best_candidate,
    )
    threshold = min(densities[node] for node in _self_and_ancestors(article))
    dense_nodes = (node for node in candidates if densities[node] >= threshold)
    article_nodes = [
        node
        for node in dense_nodes
        if node is article
        or _is_continuation(article, node, density_sums)
        or _is_full_article(node, densities)
    ]
    selected = {
        *article_nodes,
        *(
            []
            if article.has_headline
            else _find_preceding_headline(article_nodes[0], candidates)
        ),
    }
    roots = [
        node
        for node in candidates
        if node in selected and selected.isdisjoint(_self_and_ancestors(node.parent))
    ]
    blocks = (
        " ".join(block.split())
        for root in roots
        for block in _extract_text_blocks(root, densities, threshold)
    )
    return "\n\n".join(filter(None, blocks))


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, scaled by a log factor that penalizes link text and link tags."""
    if not node.chars:
        return 0.0
    chars, tags = node.chars, max(node.tags, 1)
    node_link_term = chars / max(chars - node.link_chars, 1) * node.link_chars
    page_link_term = max(body.link_chars, 1) / body.chars * chars
    inverse_link_ratio = chars / max(node.link_chars, 1) * tags / max(node.links, 1)
    return (
        chars
        / tags
        * math.log(
            inverse_link_ratio, math.log(node_link_term + page_link_term + math.e)
        )
    )


def _remove_boilerplate(nodes: list[Node]) -> Iterator[Node]:
    """Yield nodes in document order, skipping boilerplate subtrees."""
    body, *descendants = nodes
    in_article = {body: False}
    yield body
    for node in descendants:
        if node.parent in in_article and not (
            node.tag and _is_boilerplate(node, body, in_article[node.parent])
        ):
            in_article[node] = in_article[node.parent] or node.tag in _ARTICLE_TAGS
            yield node


def _is_boilerplate(node: Node, body: Node, in_article: bool) -> bool:
    # Heading ids are generated from the heading text, and classes within inline text only affect styling.
    if (
        node.tag in HEADING_TAGS
        or node.tag not in BLOCK_TAGS
        and node.parent.tag not in CONTAINER_TAGS
    ):
        return False
    labels = (
        _QUALIFIER.sub("", node.labels)
        if node.link_chars < _count_non_link_chars(node)
        else node.labels
    )
    words = {word.lower() for word in _LABEL_WORD.findall(labels)}
    if node.tag in _BOILERPLATE_TAGS:
        return True
    if node.has_main:
        return False
    if node.tag == "header" or not words.isdisjoint(_HEADER_WORDS):
        is_page_header = (
            node.parent is body
            or node.parent.has_nav
            and node.parent.chars == body.chars
        )
        return not (
            in_article
            and "banner" not in words
            or node.has_headline
            and not is_page_header
        )
    # A form wrapping the whole page, or a layout with a class such as "sidebar-left", is not itself boilerplate.
    wraps_page = (
        node.has_nav
        or node.chars == body.chars
        and _count_non_link_chars(node) > _LONGEST_FORM_TEXT
    )
    is_form = node.tag == "form" and not wraps_page
    return not node.has_headline and (
        is_form or not words.isdisjoint(_BOILERPLATE_WORDS)
    )


def _density_sum(node: Node, densities: dict[Node, float]) -> float:
    """Sum the densities of a node's children. Purely inline content counts as one child, regardless of markup."""
    if any(
        child.tag in BLOCK_TAGS or child.tag == "br" or child not in densities
        for child in node.children
    ):
        return sum(densities.get(child, 0.0) for child in node.children)
    return densities[node]


def _exclude_comment_threads(elements: Collection[Node]) -> list[Node]:
    """Return the article candidates: all elements outside comment threads."""
    thread_nodes, seen_content = set(), False
    for node in elements:
        if node.parent in thread_nodes or seen_content and _is_comment_thread(node):
            thread_nodes.add(node)
        seen_content |= node.tag in ("p", "h1")
    return [node for node in elements if node not in thread_nodes]


def _is_comment_thread(node: Node) -> bool:
    """Detect an unlabelled comment thread: a series of posts, each with a byline and a text block."""

    def is_post(child: Node) -> bool:
        byline, *rest = [part for part in child.children if part.chars] or [child]
        is_byline = byline.chars <= _LONGEST_BYLINE and byline.tag not in (
            "h1",
            "h2",
            "h3",
        )
        return is_byline and any(part.tag in BLOCK_TAGS for part in rest)

    posts = [
        child
        for child in node.children
        if child.chars and child.tag not in HEADING_TAGS
    ]
    return len(posts) > 1 and not node.has_headline and all(map(is_post, posts))


def _find_article_root(densest: Node, density_sums: dict[Node, float]) -> Node:
    """Find the article's root element, searching up or down from the densest subtree.

    A long list or quotation can score higher than its enclosing article, and a very short article can score
    lower than its enclosing page.
    """
    if enclosing_articles := [
        node for node in _self_and_ancestors(densest) if node.tag == "article"
    ]:
        return enclosing_articles[-1]
    container = next(
        node for node in _self_and_ancestors(densest) if node.tag in CONTAINER_TAGS
    )
    has_paragraphs = any(child.tag == "p" for child in container.children)

    def is_article(node: Node) -> bool:
        has_most_text = 2 * _count_non_link_chars(node) > _count_non_link_chars(
            container
        )
        if node.tag in _ARTICLE_TAGS:
            return has_most_text or node.tag == "main" and node.has_headline
        has_adjacent_menu = container.links - node.links >= _FEWEST_MENU_LINKS
        has_text = any(
            child.chars and not child.has_headline for child in node.children
        )
        return (
            node.has_headline
            and has_text
            and not has_paragraphs
            and (has_most_text or has_adjacent_menu)
        )

    matches = [
        node
        for node in _self_and_descendants(container, density_sums)
        if node.tag in CONTAINER_TAGS and is_article(node)
    ]
    return next(
        (node for node in matches if node.tag == "article"),
        matches[-1] if matches else container,
    )


def _find_headlined_candidates(
    best_candidate: Node, density_sums: dict[Node, float], densities: dict[Node, float]
) -> list[Node]:
    """Return `article` elements with a headline as alternatives when the best candidate has no h1 or h2.

    Such a candidate may be a notice or comments. Teaser-length articles qualify only if it is also teaser-length.
    """
    if best_candidate.tag == "article":
        return []
    candidate_nodes = (
        node
        for root in [
            best_candidate,
            *_find_preceding_headline(best_candidate, density_sums),
        ]
        for node in _self_and_descendants(root, density_sums)
    )
    if any(
        node.tag in ("h1", "h2") and node.chars and not _in_article(node)
        for node in candidate_nodes
    ):
        return []
    titled_articles = [
        node
        for node in density_sums
        if node.tag == "article"
        and node.has_headline
        and not _starts_with_link(node, density_sums)
    ]
    is_short = (
        bool(titled_articles)
        and _count_paragraphs(best_candidate, densities, HEADING_TAGS | {"article"})
        <= 1
    )
    return [
        node
        for node in titled_articles
        if is_short or _is_full_article(node, densities)
    ]


def _is_full_article(node: Node, densities: dict[Node, float]) -> bool:
    """Return whether a node is an `article` element with a headline, no leading link and more text than a teaser."""
    is_titled = node.tag == "article" and node.has_headline
    return (
        is_titled
        and not _starts_with_link(node, densities)
        and _count_paragraphs(node, densities, HEADING_TAGS) > 1
    )


def _count_paragraphs(
    root: Node, densities: dict[Node, float], ignored_tags: Collection[str]
) -> int:
    """Count the text blocks under `root` that are longer than a byline."""
    subtree_densities = {
        node: densities[node]
        for node in _self_and_descendants(root, densities)
        if node.tag not in ignored_tags
    }
    return sum(
        len(block.strip()) > _LONGEST_BYLINE
        for block in _extract_text_blocks(root, subtree_densities, math.inf)
    )


def _is_continuation(
    article: Node, candidate: Node, density_sums: dict[Node, float]
) -> bool:
    """Return whether a node continues the article: same structure, plus a shared class or comparable density sum."""
    if not _has_same_structure(article, candidate):
        return False
    signals = (
        bool(article.style_class),
        2 * density_sums[candidate] >= density_sums[article],
    )
    if article.tag == "article":
        return not _starts_with_link(candidate, density_sums) and (
            signals[1] or not candidate.has_headline
        )
    # An article with its own headline is usually complete, so require both signals.
    return article.tag == "section" or (all if article.has_headline else any)(signals)


def _has_same_structure(left: Node, right: Node) -> bool:
    """Return whether two nodes and their ancestors match by tag and class. Outermost articles always match."""
    if left.tag == right.tag == "article":
        return not (_in_article(left.parent) or _in_article(right.parent))
    return all(
        (a.tag, a.style_class) == (b.tag, b.style_class)
        for a, b in zip(_self_and_ancestors(left), _self_and_ancestors(right))
    )


def _starts_with_link(article: Node, density_sums: dict[Node, float]) -> bool:
    """Return whether an element starts with a link, such as a teaser's headline or a comment's author."""
    elements = [
        node for node in _self_and_descendants(article, density_sums) if node.chars
    ]
    headings = (
        node
        for node in elements
        if node.tag == "h1" or node.tag in HEADING_TAGS and not article.has_headline
    )
    leading_node = next(headings, None) or next(
        (child for child in article.children if child.chars), article
    )
    return not _count_non_link_chars(leading_node) or any(
        node.tag == "a" for node in _self_and_ancestors(leading_node)
    )


def _find_preceding_headline(
    article: Node, density_sums: dict[Node, float]
) -> list[Node]:
    """Return the nearest preceding headline and any intervening paragraphs for an article without a headline.

    A headline inside an `article` element applies only to later `article` elements, and its entire enclosing
    article is returned.
    """
    if article.has_headline or not article.parent:
        return []
    if article.tag == "article":
        preceding_nodes = takewhile(lambda node: node is not article, density_sums)
        titled_articles = [
            node
            for node in preceding_nodes
            if node.has_headline and _has_same_structure(article, node)
        ]
        if titled_articles := [
            node
            for node in titled_articles
            if not _starts_with_link(node, density_sums)
        ]:
            return titled_articles[-1:]
    siblings = article.parent.children[: article.parent.children.index(article)]
    candidates = [
        node for node in siblings if node in density_sums and node.tag != "article"
    ]
    heading_indices = [
        index
        for index, node in enumerate(candidates)
        if node.has_headline or node.tag in HEADING_TAGS
    ]
    if not heading_indices or not _count_non_link_chars(
        candidates[heading_indices[-1]]
    ):
        return []
    return [
        candidates[heading_indices[-1]],
        *(node for node in candidates[heading_indices[-1] :] if node.tag == "p"),
    ]


def _extract_text_blocks(
    root: Node, densities: dict[Node, float], threshold: float
) -> Iterator[str]:
    """Yield the text between block boundaries, skipping boilerplate and link lists below the density threshold."""
    stack = [None, *reversed(_remove_trailing_boilerplate(root.children, densities))]
    fragments = []
    after_break = False
    while stack:
        node = stack.pop()
        if node is None or node.tag in BLOCK_TAGS or node.tag == "br" and after_break:
            yield "".join(fragments)
            fragments = []
        if node not in densities:
            continue
        if densities[node] < threshold and _is_link_list(node):
            continue
        fragments.append(" " if node.tag == "br" else node.text)
        after_break = node.tag == "br" or after_break and not (node.text and node.chars)
        if node.tag in BLOCK_TAGS:
            stack.append(None)
        stack.extend(reversed(node.children))


def _remove_trailing_boilerplate(
    nodes: list[Node], densities: dict[Node, float]
) -> list[Node]:
    """Drop comments and teasers that follow the last paragraph inside the article's root element."""

    def is_teaser_or_comments(node: Node) -> bool:
        if has_heading and node.tag == "article" and node.has_headline:
            return (
                sum(
                    part.tag in BLOCK_TAGS or part.tag == "br"
                    for part in _self_and_descendants(node, densities)
                )
                <= _TEASER_BLOCKS
            )
        return node.tag in CONTAINER_TAGS and _is_comment_thread(node)

    end = max(
        (index for index, node in enumerate(nodes) if node.tag == "p"),
        default=len(nodes),
    )
    has_heading = any(
        node.tag in HEADING_TAGS or node.has_headline for node in nodes[:end]
    )
    return nodes[:end] + [
        node for node in nodes[end:] if not is_teaser_or_comments(node)
    ]


def _is_link_list(node: Node) -> bool:
    return (
        node.tag in _LIST_TAGS
        and node.links > 1
        and node.link_chars > _count_non_link_chars(node)
    )


def _self_and_ancestors(node: Node | None) -> Iterator[Node]:
    """Yield a node and its ancestors, up to the body."""
    while node:
        yield node
        node = node.parent


def _self_and_descendants(root: Node, elements: Collection[Node]) -> Iterator[Node]:
    """Yield `root` and its descendants in document order, traversing only children in `elements`."""
    stack = [root]
    while stack:
        yield (node := stack.pop())
        stack.extend(child for child in reversed(node.children) if child in elements)


def _in_article(node: Node) -> bool:
    return any(ancestor.tag == "article" for ancestor in _self_and_ancestors(node))


def _count_non_link_chars(node: Node) -> int:
    return node.chars - node.link_chars
