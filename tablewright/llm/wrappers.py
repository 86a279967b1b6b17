"""Extract the main text of web pages using per-host wrapper induction.

One page per host serves as the template tree that the others are aligned with. Aggregating these
alignments shows which nodes are constant, and therefore template text, and how much variable text
each slot holds. The article is the slot with the most variable text. Menus, adverts and comments
also vary, so boilerplate hints from the markup are weighed against these statistics after the full
trees are aligned.

A page's route is the path of containers leading to its likely article, based on its structure
alone. Pages whose route is missing from the host's template tree use a different template. Each
such route gets an additional wrapper, induced in the same way from the pages that share it.
"""

import json
from collections.abc import Container, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.llm.articles import (
    DEFINITE_BOILERPLATE,
    find_main_container,
    remove_boilerplate,
    extract_content_leaves,
    find_boilerplate_candidates,
    text_lengths,
)
from tablewright.llm.batches import (
    BoundedCache,
    as_text,
    map_text_batches,
    to_python_list,
)
from tablewright.llm.dom import Node, parse
from tablewright.llm.hints import HEADING_TAGS
from tablewright.llm.rows import pack_row
from tablewright.llm.tree_matching import TemplateTree, align
from tablewright.llm.urls import url_host
from tablewright.operators.joins import lookup_join
from tablewright.runtime.storage import materialise

# The only strings in a skeleton are its node labels.
LABEL_PATTERN = '"[^"]*"'

# Skip a page as a near-duplicate if at most this fraction of its text differs from the template.
PAGE_VARIATION_THRESHOLD = 0.2
CONSTANT_TEXT_THRESHOLD = 0.8
# Minimum number of matching pages for text to count as template: by default, inside an <article>
# element, and when the pages could be revisions of the same article.
MIN_WITNESSES = 2
ARTICLE_WITNESSES = 4
REVISION_WITNESSES = 8
WRAPPER_CACHE_SIZE = 200
PAGE_STRUCTURE_TYPE = pa.struct(
    {"skeleton": pa.string(), "route": pa.string(), "content": pa.int64()}
)
OBSERVATION_TYPE = pa.struct(
    {"node": pa.int32(), "equal": pa.bool_(), "varying": pa.int64()}
)


def extract_main_text(
    pages: DataFrame, url: str = "url", html: str = "html", output: str = "text"
) -> DataFrame:
    """Add each page's article text as `output`, dropping `html` and any existing `output` column.

    Text blocks are joined in document order with a single space, with character references decoded
    and whitespace collapsed. Null or empty HTML yields an empty string. Malformed HTML is parsed on
    a best-effort basis, with no length or depth limit. A page that has no host, or is the only page
    on its host, is extracted from its own structure alone. Ties between slots go to the first.
    Duplicate pages get identical text and never cause their article to be classified as template.
    Empty input returns no rows.

    Templates are learnt from page skeletons, which contain no text. The HTML itself is shuffled at
    most once, when there are too many hosts to broadcast their wrappers, and a host of any size is
    distributed across many tasks.
    """
    documents = pages.select(
        pack_row(pages, [html, output]),
        F.nullif(url_host(named(url)), F.lit("")).alias("host"),
        as_text(html).alias("html"),
    )
    skeletons = _extract_skeletons(documents)
    wrappers, join_key = induce_wrappers(skeletons)
    if join_key == "template":
        route = map_text_batches(_find_route_batch, "html", "string")
        documents = documents.withColumn("template", _template_key(route))
    extract_udf = F.arrow_udf(_extract_text_batch, "string")
    return lookup_join(documents, wrappers, join_key, how="left").select(
        "row.*", extract_udf("html", "wrappers").alias(output)
    )


def induce_wrappers(skeletons: DataFrame) -> tuple[DataFrame, str]:
    """Return a lookup table with `wrappers` as a JSON list, and the name of its join key.

    The key is `host` if one template tree covers each host. Otherwise it is `template`, and each
    list holds the host's wrapper followed by the route-specific wrapper, if any.
    """
    outlines = _select_template_trees(skeletons, "host")
    host_wrappers = _build_wrappers(skeletons, outlines, "host")
    templates = skeletons.select("host", "route", "template").distinct()
    lacks_route = F.arrow_udf(_lacks_route_batch, "boolean")("outline", "route")
    unmatched_templates = materialise(
        lookup_join(templates, outlines, "host").filter(lacks_route).select("template")
    )

    def to_json_array(*columns: str) -> Column:
        return F.concat(F.lit("["), F.concat_ws(",", *columns), F.lit("]")).alias(
            "wrappers"
        )

    if unmatched_templates.isEmpty():
        return (
            materialise(host_wrappers.select("host", to_json_array("wrapper"))),
            "host",
        )
    unmatched_pages = materialise(
        lookup_join(skeletons, unmatched_templates, "template")
    )
    route_wrappers = _build_wrappers(
        unmatched_pages, _select_template_trees(unmatched_pages, "template"), "template"
    )
    combined = lookup_join(
        templates, materialise(host_wrappers), "host", how="left"
    ).join(route_wrappers.withColumnRenamed("wrapper", "own"), "template", "left")
    return (
        materialise(combined.select("template", to_json_array("wrapper", "own"))),
        "template",
    )


def _extract_skeletons(pages: DataFrame) -> DataFrame:
    """Return the `host`, `route`, `skeleton` and `template` of pages with a host and markup.

    Pages that differ only in boilerplate are deduplicated so that they count as one observation.
    """
    valid_pages = pages.filter("host IS NOT NULL AND contains(html, '<')")
    structure = map_text_batches(
        _extract_structure_batch,
        "html",
        "skeleton string, route string, content bigint",
    )
    structures = valid_pages.select("host", structure.alias("shape")).select(
        "host", "shape.*"
    )
    deduplicated = structures.groupBy("host", "route", "content").agg(
        F.min("skeleton").alias("skeleton")
    )
    return materialise(
        deduplicated.withColumn("template", _template_key(F.col("route")))
    )


def _template_key(route: Column) -> Column:
    return F.concat("host", F.md5(route))


def _build_wrappers(skeletons: DataFrame, outlines: DataFrame, key: str) -> DataFrame:
    """Build one `wrapper` per `key`: a JSON pair of the template tree and its per-node slots.

    Each slot records how many pages contain the node (`pages`), how many match the template's text
    (`equal`), and the mean length of the variable text in its subtree (`varying`).
    """
    observe_udf = F.arrow_udf(
        _observe_nodes_batch, "array<struct<node int, equal boolean, varying bigint>>"
    )
    joined = lookup_join(skeletons.select(key, "skeleton"), outlines, key)
    observations = joined.select(key, F.inline(observe_udf("skeleton", "outline")))
    node_stats = observations.groupBy(key, "node").agg(
        F.count("*").alias("pages"),
        F.count_if("equal").alias("equal"),
        (F.sum("varying") / F.count("*")).alias("varying"),
    )
    slot = F.struct("node", "pages", "equal", "varying")
    slots = node_stats.groupBy(key).agg(F.to_json(F.collect_list(slot)).alias("slots"))
    wrapper_sql = "concat('[', outline, ',', slots, ']') AS wrapper"
    return outlines.join(slots, key).selectExpr(key, wrapper_sql)


def _select_template_trees(skeletons: DataFrame, key: str) -> DataFrame:
    """Select the smallest skeleton with the most common label set as each `key`'s `outline`."""
    labels = F.array_distinct(F.regexp_extract_all("skeleton", F.lit(LABEL_PATTERN), 0))
    layouts = skeletons.groupBy(
        key, F.xxhash64(F.sort_array(labels)).alias("layout")
    ).agg(
        F.count("*").alias("pages"),
        F.expr("min((octet_length(skeleton), skeleton)).skeleton AS skeleton"),
    )
    most_common = F.expr("max_by(skeleton, (pages, layout)) AS outline")
    return materialise(layouts.groupBy(key).agg(most_common))


def _extract_structure_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [_extract_structure(parse(page)) for page in to_python_list(pages)],
        PAGE_STRUCTURE_TYPE,
    )


def _extract_structure(root: Node) -> tuple[str, str, int]:
    """Return the skeleton, route and content checksum, giving definite boilerplate zero length."""
    boilerplate_hints = find_boilerplate_candidates(root)
    for element in (
        node for node, hint in boilerplate_hints.items() if hint == DEFINITE_BOILERPLATE
    ):
        for node in element.walk():
            node.unlinked_length = 0
    skeleton = root.skeleton()
    checksum = sum(digest for _, digest, length, _ in skeleton if length)
    return (
        json.dumps(skeleton, separators=(",", ":")),
        _find_route(root, boilerplate_hints),
        checksum,
    )


def _find_route_batch(pages: pa.Array) -> pa.Array:
    roots = map(parse, to_python_list(pages))
    return pa.array(
        [_find_route(root, find_boilerplate_candidates(root)) for root in roots],
        pa.string(),
    )


def _find_route(root: Node, boilerplate_hints: Mapping[Node, int]) -> str:
    """Return the JSON label path to the likely article, or to the longest block of a flat page."""
    remove_boilerplate(root, boilerplate_hints)
    lengths = text_lengths(root)
    node = find_main_container(root, lengths)
    labels = []
    if node is root:
        node = max(root.children, key=lengths.get, default=root)
    parents = {child: parent for parent in lengths for child in parent.children}
    while node is not root:
        labels.append(node.label)
        node = parents[node]
    return json.dumps(labels[::-1])


def _parse_skeleton(skeleton: str) -> Node:
    return Node.from_skeleton(json.loads(skeleton))


def _lacks_route_batch(outlines: pa.Array, routes: pa.Array) -> pa.Array:
    pairs = zip(
        map(_parse_skeleton, to_python_list(outlines)),
        map(json.loads, to_python_list(routes)),
    )
    return pa.array(
        [not TemplateTree(root).has_route(route) for root, route in pairs], pa.bool_()
    )


def _observe_nodes_batch(skeletons: pa.Array, outlines: pa.Array) -> pa.Array:
    tree_cache = BoundedCache(
        lambda outline: TemplateTree(_parse_skeleton(outline)), WRAPPER_CACHE_SIZE
    )
    pairs = zip(to_python_list(skeletons), to_python_list(outlines))
    observations = (
        _observe_nodes(_parse_skeleton(skeleton), tree_cache[outline])
        for skeleton, outline in pairs
    )
    return pa.array(observations, pa.list_(OBSERVATION_TYPE))


def _extract_text_batch(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    wrapper_cache = BoundedCache(_parse_wrappers, WRAPPER_CACHE_SIZE)
    pairs = zip(to_python_list(pages), to_python_list(wrappers))
    return pa.array(
        [
            _extract_text(parse(page), wrapper_cache[wrappers_json])
            for page, wrappers_json in pairs
        ],
        pa.string(),
    )


def _parse_wrappers(wrappers: str | None) -> list[tuple[TemplateTree, dict[int, dict]]]:
    return [
        (
            TemplateTree(Node.from_skeleton(skeleton)),
            {slot["node"]: slot for slot in slots},
        )
        for skeleton, slots in json.loads(wrappers or "[]")
    ]


def _observe_nodes(
    root: Node, template_tree: TemplateTree
) -> list[tuple[int, bool, int]]:
    """Return (node id, text match, variable length) per aligned node; skip near-duplicate pages."""
    alignment = align(template_tree, root)
    variable_lengths = text_lengths(
        root, {node for node, (_, is_equal) in alignment.items() if is_equal}
    )
    if variable_lengths[root] <= PAGE_VARIATION_THRESHOLD * sum(
        node.unlinked_length for node in variable_lengths
    ):
        return []
    return [
        (node_id, is_equal, variable_lengths[node])
        for node, (node_id, is_equal) in alignment.items()
    ]


def _extract_text(
    root: Node, wrappers: Sequence[tuple[TemplateTree, Mapping[int, dict]]]
) -> str:
    mean_lengths, match_counts = {}, {}
    for template_tree, slots in wrappers:
        for node, (node_id, is_equal) in align(template_tree, root).items():
            if (slot := slots.get(node_id)) and slot["pages"] >= MIN_WITNESSES:
                mean_lengths[node] = slot["varying"]
                if (
                    is_equal
                    and slot["equal"] >= CONSTANT_TEXT_THRESHOLD * slot["pages"]
                ):
                    match_counts[node] = max(slot["equal"], match_counts.get(node, 0))

    def filter_matches(min_count: int) -> dict[Node, int]:
        return {
            leaf: count for leaf, count in match_counts.items() if count >= min_count
        }

    remove_boilerplate(
        root, find_boilerplate_candidates(root), match_counts, mean_lengths
    )
    if filter_matches(REVISION_WITNESSES) != match_counts and _may_be_revision(
        root, match_counts
    ):
        mean_lengths, match_counts = {}, filter_matches(REVISION_WITNESSES)
    page_lengths = text_lengths(root, match_counts)
    article = find_main_container(
        root,
        page_lengths
        | {n: length for n, length in mean_lengths.items() if page_lengths.get(n)},
    )
    constant_nodes = (
        filter_matches(ARTICLE_WITNESSES) if article.tag == "article" else match_counts
    )
    return " ".join(
        leaf.text for leaf in extract_content_leaves(article, constant_nodes)
    )


def _may_be_revision(root: Node, shared_nodes: Container[Node]) -> bool:
    """Return whether the page could be a revision of an article on other pages.

    This holds if the likely article shares its headline and much, but not all, of its text, or if
    the page has no variable text at all.
    """
    total_lengths = text_lengths(root)
    variable_lengths = text_lengths(root, shared_nodes)
    article = find_main_container(root, total_lengths)
    headings = (node for node in article.walk() if node.tag in HEADING_TAGS)
    headline = min(headings, key=lambda heading: heading.tag, default=None)
    is_revised = 0 < 3 * variable_lengths[article] < 2 * total_lengths[
        article
    ] and not variable_lengths.get(headline)
    return is_revised or not variable_lengths[root]
