"""Tests for main-text extraction on sample pages and synthetic sites."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest

from tablewright.llm import queries, tree_matching
from tablewright.llm.dom import Node, parse
from tablewright.llm.tree_matching import TemplateTree, align
from tablewright.llm.wrappers import extract_main_text
from tests.support import data_dir, rows

SEMANTIC_TEMPLATE = """<!DOCTYPE html><title>Site</title><style>p {{}}</style><body class="has-sidebar">
<div id="cookie-notice">We use cookies.</div><header><h1>The Site</h1><nav><a href=/>Home</a></nav>
</header><form><div class="page with-sidebar"><main><article><header><h1>{title}</h1></header>{body}
<div class="ad">Buy {n}</div><script>let end = "</p>";</script><footer>Tags {n}</footer></article>
<section id="comments"><article><p>{chatter}</p></article></section></main>
<aside>Popular {n}</aside></div></form>
<form><label>Search {n}</label></form><footer>Legal</footer>"""
NON_SEMANTIC_TEMPLATE = """<div class="a"><div><a href="/{n}">Story {n}</a> <a href="/">Home</a></div></div>
<div class="b"><p>{motto}</p></div><div class="c"><div class="d"><h2>{title}</h2>{body}
<p>Tell your friends about us.</p></div><div class="e">Seen {n} times</div></div><p>{motto}</p>"""


def make_site_pages(template, num_pages):
    """Yield (page HTML, expected article text) pairs with varying article lengths."""
    for n in range(num_pages):
        lines = [
            f"Sentence {m} of story {n}, told at some length." * 4
            for m in range(1 + n % 4)
        ]
        body = "".join(f"<p>{line}</p>" for line in lines)
        noise = {
            "chatter": f"Reader {n} says so. " * 90,
            "motto": "All the news, always. " * 12,
        }
        page = template.format(n=n, title=f"Title {n}", body=body, **noise)
        yield page, " ".join([f"Title {n}", *lines])


@pytest.fixture
def extract(frame):
    def extract_texts(pages, url="http://one.example/"):
        records = [(page_id, url, page) for page_id, page in enumerate(pages)]
        pages_df = frame("id int, url string, html string", records).repartition(3)
        return [row[-1] for row in rows(extract_main_text(pages_df))]

    return extract_texts


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<P>a<b>b</B>c<br>d<p>e &amp;amp;\n&#x41;&nbsp;&lt;p&gt;",
            ["abc d", "e &amp; A <p>"],
        ),
        ("<ul><li>a<li>b</ul>1 < 2<!-- <p>x --> > 0", ["a", "b", "1 < 2 > 0"]),
        (
            """<p title="a>b" x='>'>text</i></div><svg/> more<script>never closed""",
            ["text more"],
        ),
        ("<button>x</button><video><p>cut off <a hre", ["cut off"]),
        ("<div>" * 5000 + "deep &#" + "9" * 5000 + ";", ["deep \ufffd"]),
    ],
    ids=["inline", "implied ends", "attributes", "cut off", "absurd"],
)
def test_parse_tolerates_malformed_html(page, blocks):
    assert [node.text for node in parse(page).walk() if node.text] == blocks


def test_tree_matching_preserves_order_and_prefers_equal_text():
    template_tree = TemplateTree(
        parse("<h2>a</h2><p>b</p><p>end</p><div><p>c</p></div>")
    )
    page = parse("<div>moved</div><h2>x</h2><p>y</p><p>z</p><p>end</p>")
    leaves = {
        node.text: equal
        for node, (_, equal) in align(template_tree, page).items()
        if node.text
    }
    assert leaves == {"x": False, "y": False, "end": True}


def test_skeleton_omits_text_and_preserves_alignment():
    first, second = (
        parse(page) for page, _ in make_site_pages(NON_SEMANTIC_TEMPLATE, 2)
    )
    template_tree = TemplateTree(first)
    skeleton = second.skeleton()
    alignments = (
        align(template_tree, root).values()
        for root in (second, Node.from_skeleton(skeleton))
    )
    page_alignment, skeleton_alignment = map(list, alignments)
    assert page_alignment == skeleton_alignment and any(
        equal for _, equal in page_alignment
    )
    assert "Sentence" not in str(skeleton)


@pytest.mark.parametrize("count", [1, 9])
def test_removes_boilerplate_with_semantic_markup(extract, count):
    pages, articles = zip(*make_site_pages(SEMANTIC_TEMPLATE, count))
    assert extract(pages) == list(articles)


def test_learns_non_semantic_template_from_host(extract, either_plan):
    pages, articles = zip(*make_site_pages(NON_SEMANTIC_TEMPLATE, 9))
    assert extract([*pages, "<p>Not found</p>"]) == [*articles, "Not found"]
    fallback_texts = extract(pages[:1]) + extract(pages[:2], url=None)
    assert all("Tell your friends" in text for text in fallback_texts)


@pytest.mark.parametrize(
    "around", ["{}", "<div id=page>{}</div>"], ids=["bare", "wrapped"]
)
def test_learns_multiple_templates_per_host(extract, either_plan, around):
    blog = (
        "<section class=blog><h1>{title}</h1>{body}<p>Thanks for reading.</p></section>"
    )
    shop = "<div class=shop><h1>{title}</h1><p>Prices may change.</p>{body}</div>"
    counts = {NON_SEMANTIC_TEMPLATE: 9, blog: 5, shop: 3}
    sites = (
        make_site_pages(around.format(template), count)
        for template, count in counts.items()
    )
    pages, articles = zip(*(page for site_pages in sites for page in site_pages))
    quote_page = around.format(blog).format(
        title="Odd", body="<blockquote>One quote.</blockquote>"
    )
    assert extract([*pages, quote_page]) == [*articles, "Odd One quote."]


def test_removes_site_wide_notice_but_keeps_frequent_line(extract):
    stories = [f"Story {n} in its own words. " * 5 for n in range(12)]
    lines = ["Often said." if n % 2 == 0 else f"Line {n}." for n in range(12)]
    pages = [
        f"<article><p>{a}<p>{b}<div>Follow us.</div>" for a, b in zip(lines, stories)
    ]
    assert extract(pages) == [
        f"{line} {story.strip()}" for line, story in zip(lines, stories)
    ]


@pytest.mark.parametrize(
    "page",
    [
        "<div><h1>Title</h1><p>{a}</p><p>{b}</p></div><div><p>{talk}</p><p>{talk}</p></div>",
        "<div class='with-sidebar'><div><h2>Title</h2><p>{a}<p>{b}</div><div>Also</div></div>",
        "<ul><li><a href=/>Home</a> | <li><a href=/b>Blog</a></ul><h1>Title</h1><p>{a}<p>{b}",
        "<section><h1>Title</h1><p>{a}</p></section><section><p>{b}</p></section>",
        "<table><tr><td>Sponsors<td><h1>Title</h1>{a}<br>{b}<tr><td>Imprint</table>",
        "<div><h1>Title</h1></div><div><p>{a}</p><p>{b}</p></div>",
    ],
    ids=["comments", "wrapper", "menu", "sections", "table", "split"],
)
def test_single_page_extraction_uses_dom_structure(extract, page):
    parts = {
        "a": "The first part. " * 9 + "End.",
        "b": "The second.",
        "talk": "I say so. " * 12,
    }
    assert extract([page.format(**parts)]) == [f"Title {parts['a']} {parts['b']}"]


PAGES_WITH_UNUSUAL_NAMES = {
    "run together": "<div id=topNav>Home</div><article>{story}<div class=adSlot2>Buy</div>"
    "<ol class=commentlist><li>{talk}</ol></article>",
    "numbered": "<div class=c1>Weather</div><div class=c2>{story}</div><div class=c3>Quiz</div>",
    "hashed": "<article><h1>Title</h1><div class=f3ad91 id=x7ad2><p>{a}<p>{b}</div></article>",
    "misleading": "<div class=has-comments>{story}</div><div id=comments><p>{talk}<p>{talk}</div>",
    "no paragraphs": "<div class=a><h1>Title</h1><div>{a}</div><div>{b}</div></div>"
    "<div class=b><div>{talk}</div><div>{talk}</div></div>",
    "headed list": "<div>{story}<h3>2 Comments</h3><div><p>{talk}</div><div><p>{talk}</div></div>",
    "headed box": "<article>{story}<div><h2>Kommentare (1)</h2><p>{talk}</div></article>",
}


def test_removes_boilerplate_with_unusual_classes_and_ids(extract):
    parts = {
        "a": "The first part. " * 9 + "End.",
        "b": "The second.",
        "talk": "I say so. " * 12,
    }
    story = "<h1>Title</h1><p>{a}</p><p>{b}</p>".format(**parts)
    pages = [
        page.format(story=story, **parts) for page in PAGES_WITH_UNUSUAL_NAMES.values()
    ]
    actual = dict(zip(PAGES_WITH_UNUSUAL_NAMES, extract(pages, url=None)))
    assert actual == dict.fromkeys(
        PAGES_WITH_UNUSUAL_NAMES, "Title {a} {b}".format(**parts)
    )


def test_preserves_article_section_titled_comments(extract):
    page = "<article><h1>Syntax</h1><section><h2>Comments</h2><p>They start with #.</section>"
    assert extract([page]) == ["Syntax Comments They start with #."]


def test_duplicate_articles_are_not_treated_as_boilerplate(extract):
    story = "One story that was published again and again. " * 10
    pages = [f"<div><p>{story}</p><p>Edition {n // 3}</p></div>" for n in range(9)]
    assert extract(pages) == [f"{story}Edition {n // 3}" for n in range(9)]


PAGES_WITH_MISLEADING_MARKUP = {
    "subject class": "<article class='post category-social'><h2>{title}</h2><p>{a}<p>{b}</article>",
    "page-wide form": "<form><div><h2>{title}</h2><p>{a}<p>{b}</div><aside>Ad {n}</aside></form>",
    "widget": "<div class=widget><p>{title}<p>{a}<p>{b}</div><div class=widget><p>One<p>Two</div>",
    "section anchor": "<article><h1>{title}</h1><p>{a}<section id=related-work>"
    "<h2>Related work</h2><p>{b}</section></article>",
    "heading anchor": "<div><h1>{title}</h1><p>{a}<h2 id=social-impact>Impact</h2><p>{b}</div>",
    "responses": "<article><h1>{title}</h1><h2>Responses</h2><ul><li>{a}</ul><p>{b}</article>",
    "comments": "<article><h1>{title}</h1><h2>Comments</h2><ul><li>{a}</ul><p>{b}</article>",
}


@pytest.mark.parametrize("count", [1, 9])
def test_preserves_content_with_misleading_markup(frame, count):
    records, expected = [], []
    for host, template in enumerate(PAGES_WITH_MISLEADING_MARKUP.values()):
        for n in range(count):
            parts = {
                "title": f"Title {n}",
                "a": f"Part one of {n}. " * 6,
                "b": f"Part two of {n}.",
            }
            page = template.format(n=n, **parts)
            records.append(
                (len(records), f"http://{host}/", f"<nav>Home</nav>{page}<footer>Legal")
            )
            article_html = re.sub("<aside>.*</aside>|<p>One<p>Two", "", page)
            expected.append(" ".join(re.sub("<[^>]*>", " ", article_html).split()))
    result_df = extract_main_text(frame("id int, url string, html string", records))
    assert [row[-1] for row in rows(result_df)] == expected


@pytest.mark.parametrize("revisions", [2, 5])
def test_preserves_text_shared_across_article_revisions(extract, revisions):
    shared = ["Title", *(f"Shared paragraph {n} of the story." for n in range(6))]
    texts = [
        shared + [f"Update {m} of issue {n}." for m in range(4 * n)]
        for n in range(revisions)
    ]
    pages = [
        f"<div><h1>{title}</h1><p>{'<p>'.join(lines)}</div>" for title, *lines in texts
    ]
    assert extract(pages * 3) == [" ".join(lines) for lines in texts] * 3


def test_ambiguous_content_blocks_require_host_template(extract):
    template = "<div class=k1><h1>About</h1><p>{motto}<p>{motto}<p>{motto}</div>"
    pages, articles = zip(
        *make_site_pages(template + "<div class=k2><h2>{title}</h2>{body}</div>", 5)
    )
    assert extract(pages) == list(articles)
    assert all(text.startswith("About") for text in extract(pages, url=None))


def test_removes_inline_ads(extract):
    page = (
        "<article><p>One <span class=advert>Buy <span>this</span> now</span>two"
        "<ins class=adsbygoogle>Sale</ins>.<p><a class=ad href=/x>Never closed<p>"
        "<span class=comment># code</span></p><ins class=adsbygoogle><div>Sale</div></ins>End"
    )
    assert extract([page]) == ["One two. # code End"]


def test_handles_deeply_nested_pages(extract):
    pages, articles = zip(
        *make_site_pages(
            "<div>" * 5000 + f"<nav>Menu {{n}}</nav>{NON_SEMANTIC_TEMPLATE}", 3
        )
    )
    assert extract(pages) == list(articles)


def test_tree_matching_skips_siblings_with_different_labels(monkeypatch):
    pages = (
        "".join(f"<p class=c{n}>{word} {n}" for n in range(2000)) for word in ("a", "b")
    )
    first, second = map(parse, (next(pages), "<h1>Title</h1>" + next(pages)))
    calls, match = [], tree_matching._Matcher._match
    monkeypatch.setattr(
        tree_matching._Matcher, "_match", lambda *a: calls.append(a) or match(*a)
    )
    assert len(align(TemplateTree(first), second)) == 4001 and len(calls) <= 2001


def test_long_pages_are_not_truncated(extract):
    articles = [[f"Paragraph {m} of {n}." for m in range(20_000)] for n in range(2)]
    pages = ["<article><p>" + "<p>".join(lines) for lines in articles]
    assert extract(pages) == [" ".join(lines) for lines in articles]


@pytest.mark.parametrize(("tag", "copies"), [("div", 1), ("article", 9)])
def test_preserves_start_and_end_of_long_page_and_duplicates(extract, tag, copies):
    lines = [f"Paragraph {n} of a long story." for n in range(40)]
    page = f"<{tag}><h1>Title</h1><p>{'<p>'.join(lines)}</{tag}>"
    assert extract([page] * copies) == [" ".join(["Title", *lines])] * copies


def reference_tree_matching(left, right):
    """Compute the simple tree matching weight with naive dynamic programming."""
    if left.label != right.label:
        return 0
    row = [0] * (len(left.children) + 1)
    for right_child in right.children:
        prev_row, row = row, [0]
        for n, left_child in enumerate(left.children):
            row.append(
                max(
                    row[n],
                    prev_row[n + 1],
                    prev_row[n] + reference_tree_matching(left_child, right_child),
                )
            )
    return 1 + bool(left.text and left.text == right.text) + row[-1]


@pytest.mark.parametrize("length", [6, 30, 200])
def test_align_finds_maximum_weight_matching(length):
    rng = random.Random(length)
    blocks = [
        "<p>{}</p>",
        "<h2>{}</h2>",
        "<div><p>{}<p>{}</div>",
        "<div>{}<ul><li>{}</ul></div>",
    ]

    def make_random_page():
        sampled = rng.choices(blocks, k=rng.randint(length // 2, length))
        return parse(
            "".join(block.format(*rng.choices(range(length), k=2)) for block in sampled)
        )

    for left, right in ((make_random_page(), make_random_page()) for _ in range(15)):
        weight = sum(
            1 + equal for _, equal in align(TemplateTree(left), right).values()
        )
        assert weight == reference_tree_matching(left, right)


def test_handles_nulls_column_name_collisions_and_empty_input(frame):
    schema = "url string, html string, text int, host int"
    pages = [
        (None, None),
        ("http://a/", ""),
        ("http://a/", "bare  text"),
        *[(None, "<p>x")] * 2,
    ]
    result_df = extract_main_text(frame(schema, [(*page, 1, 2) for page in pages]))
    assert result_df.columns == ["url", "host", "text"]
    assert [row[1:] for row in rows(result_df)] == [
        (2, t) for t in ("", "x", "x", "", "bare text")
    ]
    assert extract_main_text(frame(schema)).collect() == []


def test_page_articles_returns_exact_article_text(spark, either_plan):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{data_dir('sf0.1')}/pages.parquet").to_pylist()
    assert rows(queries.page_articles(spark, data_dir("sf0.1"))) == sorted(
        map(build_expected_row, pages)
    )
