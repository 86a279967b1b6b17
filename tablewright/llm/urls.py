"""URL classification using host and path rules and a block list of any size."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.llm.bloom import MAX_BLOCKS, with_membership
from tablewright.llm.rows import pack_row

# Captures the host, path and query between the first "://" and the fragment.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Credentials, "www.", a trailing dot and default ports do not affect which site a URL refers to.
HOST_STRIP_PATTERN = r"^(.*@)?(www\.)?|\.?(:80|:443)?\z"
# Query parameters used only for referral tracking.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w*|fbclid|gclid|msclkid|ref)(=|$)"
OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "canonical_url", "listed")


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text between the first `://` and the path; empty if absent."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, credentials, `www.`, default ports, fragment, tracking parameters, duplicate
    and trailing slashes, and `/.` segments. The remaining query parameters are sorted.
    """
    host = F.regexp_replace(url_host(url), HOST_STRIP_PATTERN, "")
    path = F.regexp_replace(url_path(url), r"/\.?(?=/|\z)", "")
    params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Iterable[Rule] = (),
    url: str = "url",
    max_filter_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `canonical_url` and `listed` columns to `pages`.

    The longest matching rule (host plus path) applies, and block takes precedence over allow on
    ties. If no rule matches, a page is blocked if and only if its canonical URL matches that of a
    `block_list` entry. `url` names the URL column in both DataFrames.

    A URL that is null or has no `://` gets an empty host and path and is allowed. Duplicate pages
    are preserved, null and duplicate block list entries have no effect, and either input may be
    empty. Columns of `pages` are preserved unless an output column has the same name.
    """
    url_column = named(url).cast("string")
    parsed_df = pages.select(
        pack_row(pages, OUTPUT_COLUMNS),
        url_host(url_column).alias("host"),
        url_path(url_column).alias("path"),
        canonical_url(url_column).alias("canonical_url"),
    )
    blocked_urls_df = block_list.select(canonical_url(url_column))
    flagged_df = with_membership(
        parsed_df, "canonical_url", blocked_urls_df, "listed", max_filter_blocks
    )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict == "allow")
    )
    fallback = _decision_struct(
        F.lit(None), F.when(F.col("listed"), "block").otherwise("allow")
    )
    decision = F.coalesce(*map(_evaluate_rule, sorted_rules), fallback)
    return flagged_df.withColumn("decision", decision).select(
        "row.*", "host", "path", "decision.*", "canonical_url", "listed"
    )


def _evaluate_rule(rule: Rule) -> Column:
    host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
    decision = _decision_struct(F.lit(rule.host + rule.path), F.lit(rule.verdict))
    return F.when(host_matches & F.col("path").startswith(rule.path), decision)


def _decision_struct(rule: Column, verdict: Column) -> Column:
    return F.struct(rule.cast("string").alias("rule"), verdict.alias("verdict"))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS_PATTERN, group), F.lit(""))
