"""Extract the article from a page's DOM tree using markup hints and page-specific text lengths."""

import re
from collections import defaultdict
from collections.abc import Callable, Container, Iterator, Mapping
from itertools import islice, takewhile

from tablewright.llm.dom import TEXT_TAG, Node
from tablewright.llm.hints import COMMENTS, HEADING_TAGS, HINT_CACHE, STRONG, WEAK

# Ranks above every hint level: the element can neither be nor contain the article.
DEFINITE_BOILERPLATE = COMMENTS + 1
# Matches comment section headings in English, French, German or Spanish. "Responses" and "Replies"
# are ordinary headings unless they include a count or a reader/user prefix.
COMMENTS_HEADING_PATTERN = re.compile(
    r"(?!(replies|responses)\W*$)(\d+ )?(readers?['’]? |user )?"
    r"(comments?|replies|responses|commentaires?|kommentare?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
# Tags that can wrap an article, and tags that make up its content.
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
PROSE_TAGS = HEADING_TAGS | {TEXT_TAG, "blockquote", "p", "pre"}
SUBHEADING_TAGS = HEADING_TAGS - {"h1"}
# A complete article needs a headline, two more blocks and this share of the page-specific text.
ARTICLE_BLOCKS, ARTICLE_SHARE = 3, 0.2


def sum_subtrees(root: Node, value_fn: Callable[[Node], int]) -> dict[Node, int]:
    """Map each node to the sum of `value_fn` over the node and its descendants."""
    totals = {}
    for node in reversed(list(root.walk())):
        totals[node] = sum(map(totals.get, node.children), value_fn(node))
    return totals


def text_lengths(root: Node, excluded: Container[Node] = ()) -> dict[Node, int]:
    """Map each node to its subtree's non-link text length, ignoring the `excluded` leaves."""
    return sum_subtrees(
        root, lambda node: 0 if node in excluded else node.unlinked_length
    )


def find_boilerplate_candidates(root: Node) -> dict[Node, int]:
    """Map each possible boilerplate element to its hint level or `DEFINITE_BOILERPLATE`."""
    candidates, stack = {}, [(root, False)]
    while stack:
        node, in_article = stack.pop()
        candidates.update(
            dict.fromkeys(_find_comment_sections(node), DEFINITE_BOILERPLATE)
        )
        for child in node.children:
            if child.children and child not in candidates:
                if hint := HINT_CACHE[child.label, in_article]:
                    candidates[child] = (
                        hint
                        if hint == WEAK or child.tag in CONTAINER_TAGS
                        else DEFINITE_BOILERPLATE
                    )
                if candidates.get(child) != DEFINITE_BOILERPLATE:
                    stack.append(
                        (child, in_article or child.tag in ("article", "main"))
                    )
    if containers := [
        node for node, hint in candidates.items() if hint in (STRONG, COMMENTS)
    ]:
        main_tag_counts = _count_tags_by_subtree(root, "h1", "main")
        block_counts = sum_subtrees(root, lambda node: node.unlinked_length > 0)
        for node in containers:
            has_content = block_counts[node] > 1 or node.tag in ("article", "form")
            if not (
                main_tag_counts[node] or (has_content and candidates[node] == STRONG)
            ):
                candidates[node] = DEFINITE_BOILERPLATE
    return candidates


def _find_comment_sections(node: Node) -> Iterator[Node]:
    """Yield a comments heading and its items, or all children of a div that starts with one.

    A heading without a count is treated as article content if more prose follows its items.
    """
    for index, heading in enumerate(node.children):
        if heading.tag in SUBHEADING_TAGS and heading.children:
            if title := COMMENTS_HEADING_PATTERN.fullmatch(heading.children[0].text):
                next_siblings = islice(node.children, index + 1, None)
                items = list(
                    takewhile(lambda item: item.tag not in PROSE_TAGS, next_siblings)
                )
                if index == 0 and node.tag == "div":
                    yield from node.children
                elif items and (
                    items[-1] is node.children[-1] or re.search(r"\d", title[0])
                ):
                    yield from (heading, *items)


def remove_boilerplate(
    root: Node,
    candidates: Mapping[Node, int],
    constant_leaves: Container[Node] = (),
    recurring_nodes: Container[Node] = (),
) -> None:
    """Remove boilerplate `candidates` in place, unless their text suggests they are content.

    `constant_leaves` and `recurring_nodes` come from comparing pages of the same host. An element
    is kept if the page-specific text shows that it wraps the article. One with a weak hint is also
    kept if it is mostly page-specific prose and either has a heading or is not in the template.
    """
    _remove_nodes(
        root,
        {node for node, hint in candidates.items() if hint == DEFINITE_BOILERPLATE},
    )
    ambiguous = {
        node: hint for node, hint in candidates.items() if hint != DEFINITE_BOILERPLATE
    }
    if not ambiguous:
        return
    content_lengths = text_lengths(root, constant_leaves)
    total_lengths = sum_subtrees(root, lambda node: len(node.text))

    def is_article_content(node: Node) -> bool:
        has_heading = any(child.tag in HEADING_TAGS for child in node.children[:1])
        is_prose = 2 * content_lengths[node] > total_lengths[node] and (
            has_heading or node not in recurring_nodes
        )
        return node.tag in HEADING_TAGS or is_prose

    weak_candidates = (
        node
        for node, hint in ambiguous.items()
        if hint == WEAK and node in content_lengths
    )
    content_nodes = {
        *filter(is_article_content, weak_candidates),
        *_find_content_wrappers(root, ambiguous, content_lengths),
    }
    _remove_nodes(root, ambiguous.keys() - content_nodes)


def _find_content_wrappers(
    root: Node, ambiguous: Mapping[Node, int], content_lengths: Mapping[Node, int]
) -> Iterator[Node]:
    """Yield nested ambiguous elements whose content exceeds all unambiguous text around them.

    An element with no stronger article markup than that text must be several times longer.
    """
    nested = defaultdict(list)
    owned_nodes = defaultdict(list)
    stack = [(root, root)]
    while stack:
        node, wrapper = stack.pop()
        if node in ambiguous:
            nested[wrapper].append(node)
            wrapper = node
        owned_nodes[wrapper].append(node)
        stack += ((child, wrapper) for child in node.children)
    main_tag_counts = _count_tags_by_subtree(root, "h1", "main")
    title_tag_counts = _count_tags_by_subtree(root, "article", "form", *HEADING_TAGS)
    surrounding_length, has_title, wrapper = 0, False, root

    def score_candidate(node: Node) -> float:
        is_likely = (
            ambiguous[node] == WEAK
            or main_tag_counts[node]
            or (title_tag_counts[node] and not has_title)
        )
        return content_lengths[node] * (1 if is_likely else ARTICLE_SHARE)

    while nested[wrapper]:
        surrounding_length += content_lengths[wrapper] - sum(
            map(content_lengths.get, nested[wrapper])
        )
        has_title |= any(
            content_lengths[n] and n.tag in ("article", *HEADING_TAGS)
            for n in owned_nodes[wrapper]
        )
        wrapper = max(nested[wrapper], key=score_candidate)
        if score_candidate(wrapper) <= surrounding_length:
            return
        yield wrapper


def _remove_nodes(root: Node, to_remove: Container[Node]) -> None:
    for node in root.walk():
        if node.children:
            node.children = [child for child in node.children if child not in to_remove]


def find_main_container(root: Node, weights: Mapping[Node, float]) -> Node:
    """Return the main `<article>`, falling back to the deepest container of the whole article.

    `weights` maps each node to the length of the page-specific text in its subtree.
    """
    region = max(_find_by_tags(root, "main"), key=weights.get, default=root)
    if articles := list(_find_by_tags(region, "article")):
        article = max(articles, key=weights.get)
        min_share = 0.5 if articles[1:] else ARTICLE_SHARE
        if weights[article] >= min_share * weights[region] or any(
            _find_by_tags(article, "h1")
        ):
            return article
    headings = filter(weights.get, _find_by_tags(region, "h1", "h2"))
    headline = min(headings, key=lambda heading: heading.tag, default=None)
    headline_counts = sum_subtrees(region, lambda node: node is headline)
    block_counts = sum_subtrees(
        region, lambda node: node.tag == TEXT_TAG and weights[node] > 0
    )
    while child := _find_article_child(region, weights, headline_counts, block_counts):
        region = child
    return region


def _find_article_child(
    region: Node,
    weights: Mapping[Node, float],
    headline_counts: Mapping[Node, int],
    block_counts: Mapping[Node, int],
) -> Node | None:
    """Return the child that contains the whole article, or None if no single child does."""

    def is_whole_article(node: Node) -> bool:
        has_enough_text = weights[node] >= ARTICLE_SHARE * weights[region]
        return (
            has_enough_text
            and block_counts[node] >= ARTICLE_BLOCKS
            and headline_counts[node] > 0
        )

    containers = [child for child in region.children if child.tag in CONTAINER_TAGS]
    best = max(
        containers,
        key=lambda node: (is_whole_article(node), weights[node]),
        default=None,
    )
    if best is None or not (
        is_whole_article(best) or 2 * weights[best] > weights[region]
    ):
        return None
    siblings = [
        sibling
        for sibling in region.children
        if sibling is not best and weights[sibling]
    ]
    shares_label = any(sibling.label == best.label for sibling in siblings)
    has_sibling_section = any(
        sibling.tag == best.tag == "section" for sibling in siblings
    )
    if headline_counts[best]:
        spans_siblings = has_sibling_section or (
            shares_label and best.label != best.tag
        )
    else:
        spans_siblings = (
            has_sibling_section
            or shares_label
            or any(node.tag in PROSE_TAGS or headline_counts[node] for node in siblings)
        )
    return None if spans_siblings else best


def extract_content_leaves(
    container: Node, constant_leaves: Container[Node] = ()
) -> list[Node]:
    """Return a container's page-specific text leaves and the constant subheadings above them.

    Unless the container is an `<article>`, standalone links are dropped as navigation.
    """
    parent_tags = {
        child: node.tag for node in container.walk() for child in node.children
    }
    leaves = [
        leaf
        for leaf in _find_by_tags(container, TEXT_TAG)
        if container.tag == "article"
        or parent_tags[leaf] in PROSE_TAGS
        or 4 * leaf.unlinked_length > len(leaf.text)
    ]
    content_leaves = []
    for leaf, next_leaf in zip(leaves, [*leaves[1:], *leaves[-1:]]):
        is_section_heading = (
            content_leaves
            and parent_tags[leaf] in SUBHEADING_TAGS
            and next_leaf not in constant_leaves
        )
        if leaf not in constant_leaves or is_section_heading:
            content_leaves.append(leaf)
    return content_leaves


def _count_tags_by_subtree(root: Node, *tags: str) -> dict[Node, int]:
    return sum_subtrees(root, lambda node: node.tag in tags)


def _find_by_tags(root: Node, *tags: str) -> Iterator[Node]:
    return (node for node in root.walk() if node.tag in tags)
