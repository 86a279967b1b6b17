"""Tests for URL parsing, rules and exact Bloom-filtered blocklist lookups, on synthetic URLs."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewright.llm import queries
from tablewright.llm.bloom import KEYS_PER_BLOCK, probe, with_membership
from tablewright.llm.urls import Rule, canonical_url, classify_urls, url_host, url_path
from tests.support import data_dir, rows

RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
]


def test_parses_host_and_path(on_texts):
    expected = {
        None: ("", ""),
        "": ("", ""),
        "example.com/a": ("", ""),
        "HTTP://ÉX.Example.COM:80/A/b?x=/y#z": ("Éx.example.com:80", "/A/b"),
        "://h?next=http://other/p": ("h", ""),
        "a://h#/p": ("h", ""),
        "a:///p\nq": ("", "/p\nq"),
        "a://h/" + "p/" * 100_000: ("h", "/" + "p/" * 100_000),
    }
    host_and_path = F.struct(url_host(F.col("text")), url_path(F.col("text")))
    assert on_texts(host_and_path, expected) == list(expected.values())


def test_equivalent_urls_have_same_canonical_url(on_texts):
    equivalent_urls = [
        "https://example.org/a/b?x=1&y=2",
        "HTTP://user:pw@WWW.Example.org.:80//a/./b/?y=2&utm_source=feed&x=1&#top",
    ]
    other_urls = [
        "http://example.org:8080/A?referrer=1",
        "http://example.org/",
        "nonsense",
        None,
    ]
    assert on_texts(canonical_url(F.col("text")), equivalent_urls + other_urls) == [
        *["example.org/a/b?x=1&y=2"] * 2,
        *["example.org:8080/A?referrer=1", "example.org", None, None],
    ]


def test_longest_matching_rule_applies_with_blocklist_fallback(frame, either_plan):
    expected = {
        "http://a.example.com/en/1": ("example.com/en/", "block"),
        "http://m.www.example.com/en/1": ("www.example.com/en/", "allow"),
        "http://notexample.com/en/1": ("com/", "allow"),
        "http://listed.com/x": ("com/", "allow"),
        "http://listed.com": (None, "block"),
        "http://net/es/": ("net/es/", "block"),
        "http://a.net/es": (None, "allow"),
        "https://www.listed.org/x/#top": (None, "block"),
        "http://listed.org/y": (None, "allow"),
        None: (None, "allow"),
    }
    blocklist = [
        "http://listed.com/",
        "http://listed.com/x",
        *["http://listed.org/x"] * 2,
        None,
        "?",
    ]
    pages_df = frame(
        "url string, verdict int, row int", [(url, 0, 7) for url in [*expected] * 2]
    )
    classified = classify_urls(
        pages_df, frame("url string", zip(blocklist)), RULES
    ).collect()
    assert {row.url: (row.rule, row.verdict) for row in classified} == expected
    assert [row.row for row in classified] == [7] * 2 * len(expected)


def test_tied_rules_block_and_empty_inputs_are_supported(frame):
    page_df = frame("url string", [("http://a.b/cd",)])
    empty_df = frame("url string")
    tied_rules = [Rule("allow", "a.b"), Rule("block", "b", "/cd")]
    assert classify_urls(page_df, empty_df, tied_rules).first().verdict == "block"
    assert classify_urls(page_df, empty_df).first().verdict == "allow"
    assert classify_urls(empty_df, page_df).collect() == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(210_000).select("id", F.col("id").cast("string").alias("key"))
    probed_df = probe(
        keys_df, keys_df.filter("id < 10000").select("key"), 10_000 // KEYS_PER_BLOCK
    )
    counts = dict(
        probed_df.filter("possible").groupBy(F.col("id") < 10_000).count().collect()
    )
    assert counts[True] == 10_000 and counts[False] < 400


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_join_removes_false_positives_with_skewed_key(spark, partitioned, max_blocks):
    keys_df = spark.range(9000).selectExpr("id", "string(if(id % 3 = 0, 7, id)) AS url")
    members_df = spark.range(0, 9000, 7).selectExpr("string(id)")
    result_df = with_membership(keys_df, "url", members_df, "listed", max_blocks).drop(
        "url"
    )
    assert rows(result_df) == [(n, n % 3 == 0 or n % 7 == 0) for n in range(9000)]


def test_url_verdicts_matches_python_reference(spark, tmp_path):
    pages = pq.read_table(
        f"{data_dir('sf0.1')}/pages.parquet", columns=["page_id", "url"]
    )
    blocklist = set(pages["url"].to_pylist()[::7])
    pq.write_table(pa.table({"url": list(blocklist)}), tmp_path / "listed.parquet")

    def build_expected_row(page_id, url):
        host, path = re.match("([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
        matches = [
            (rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        fallback = None, "block" if url in blocklist else "allow"
        return (
            page_id,
            host.lower(),
            path,
            *max(matches, key=lambda r: len(r[0]), default=fallback),
        )

    result_df = queries.url_verdicts(
        spark, data_dir("sf0.1"), f"{tmp_path}/listed.parquet"
    )
    assert rows(result_df.drop("listed")) == sorted(
        build_expected_row(**page) for page in pages.to_pylist()
    )
    assert queries.url_verdicts(spark, data_dir("sf0.001")).filter("listed").isEmpty()
