"""Boilerplate hints derived from an element's tag, id, class and role.

These are only heuristics: "related-work" can name a section of the article, and a form can wrap
the whole article. `articles` weighs them against the location of the page's non-template text.
"""

import re
from collections.abc import Iterable

from tablewright.llm.batches import BoundedCache

# Hint levels: none; ambiguous (may be article content); likely boilerplate; user comments.
NONE, WEAK, STRONG, COMMENTS = range(4)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in an id, class or role that suggest boilerplate. TOPIC_WORDS can also be article topics.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts promo sponsored".split()
)
COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
PAGE_WORDS = frozenset(
    "aside banner breadcrumb breadcrumbs complementary contentinfo cookie foot footer gdpr header "
    "hidden masthead menu modal nav navigation newsletter pager pagination popup sidebar signup "
    "sponsor subscribe toolbar topbar widget".split()
)
TOPIC_WORDS = frozenset(
    "advertising alert consent cookies copyright notice related share sharing social".split()
)
# A keyword may have a position prefix, a component suffix or a number, as in "topnav",
# "commentList2" and "share-buttons".
POSITION_PREFIX_PATTERN = (
    "bottom|global|left|main|page|primary|reader|right|side|site|top|user"
)
COMPONENT_SUFFIX_PATTERN = (
    "area|articles|banner|bar|block|box|buttons|container|form|icons|links|list|notice|panel|posts|"
    "section|slot|stories|unit|wrap|wrapper"
)
BOILERPLATE_WORD_PATTERN = "|".join(
    sorted(ADVERT_WORDS | COMMENT_WORDS | PAGE_WORDS | TOPIC_WORDS)
)
LAYOUT_WORD_PATTERN = re.compile(
    rf"(?:{POSITION_PREFIX_PATTERN})??({BOILERPLATE_WORD_PATTERN})?(?:{COMPONENT_SUFFIX_PATTERN})?\d{{0,3}}"
)
# Names exempt from hints: page-level modifiers such as "has-sidebar", and article headers.
QUALIFIED_NAME_PATTERN = re.compile(
    "(?:has|no|with|without)-|#?(?:article|entry|post|story)-header"
)


def _compute_element_hint(element: tuple[str, bool]) -> int:
    label, in_article = element
    tag, *names = label.split()
    if tag in BOILERPLATE_TAGS and not (tag == "header" and in_article):
        return STRONG
    return max(
        (_compute_name_hint(tag, name, in_article) for name in names), default=NONE
    )


def _compute_name_hint(tag: str, name: str, in_article: bool) -> int:
    keywords, has_other_words = _match_boilerplate_words(name)
    if QUALIFIED_NAME_PATTERN.match(name) or not (
        keywords - {"header"} if in_article else keywords
    ):
        return NONE
    is_anchor = tag == "section" and name.startswith("#")
    num_topic_signals = has_other_words + is_anchor + (keywords <= TOPIC_WORDS)
    if num_topic_signals > 1 or (tag in HEADING_TAGS and name != "hidden"):
        return WEAK
    return COMMENTS if keywords & COMMENT_WORDS else STRONG


def _match_boilerplate_words(name: str) -> tuple[set[str], bool]:
    """Return the boilerplate keywords in a name, and whether it also has non-layout words."""
    matches = [
        LAYOUT_WORD_PATTERN.fullmatch(word) for word in name.lstrip("#").split("-")
    ]
    return {match[1] for match in matches if match and match[1]}, not all(matches)


def is_unwanted_inline(names: Iterable[str]) -> bool:
    """Return whether an inline element's names mark it as an advert or as hidden."""
    unqualified_names = (
        name for name in names if not QUALIFIED_NAME_PATTERN.match(name)
    )
    return any(
        name == "hidden" or _match_boilerplate_words(name)[0] & ADVERT_WORDS
        for name in unqualified_names
    )


# Hints keyed by (element label, whether the element is inside a declared article).
HINT_CACHE = BoundedCache(_compute_element_hint, limit=10_000)
