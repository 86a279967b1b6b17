"""PII detection and masking: regex rules for fixed formats, a span tagger for everything else."""

import hmac
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.llm.batches import as_column, map_text_batches, to_python_list
from tablewright.llm.crf import SpanTagger

SPANS_SCHEMA = "array<struct<kind string, start int, end int, by_rule boolean>>"
SPAN_TYPES = (pa.string(), pa.int32(), pa.int32(), pa.bool_())
PSEUDONYM_DIGITS = 16
# PII kinds that are normalised by stripping whitespace and punctuation before hashing.
NUMBER_KINDS = ("card", "phone", "local_phone", "id_number")


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points and `end` is exclusive."""

    kind: str
    start: int
    end: int
    by_rule: bool


class Rule(NamedTuple):
    """A regex rule that accepts the leftmost matches of `pattern` that pass `valid`.

    Rejected matches are not retried. `screen` is a cheaper prefilter pattern that must match every
    text containing a valid match.
    """

    kind: str
    pattern: str
    screen: str
    valid: Callable[[str], bool] = bool


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15


# (*SKIP) skips a whole run that cannot start a match; retrying within it would take quadratic time.
RULES = (
    Rule(
        "email", r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"
    ),
    Rule(
        "ip",
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        r"\.[0-9]+\.[0-9]+\.[0-9]",
        _is_ip_address,
    ),
    Rule("card", "[0-9](?:[ -]?[0-9]++)++", "(?:[0-9][ -]?){14}", _is_card),
    Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _is_phone),
)


def personal_spans(text: Column | str, tagger: SpanTagger) -> Column:
    """Return every PII `Span` in the full text, ordered by start offset and then by `RULES` order.

    Rule matches are always kept, even if they overlap. Tagger spans are added unless a rule match
    already covers them. Null or empty text yields no spans, duplicate rows yield identical spans,
    and an empty DataFrame stays empty. Reads no other column and requires no shuffle.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _detect_spans(texts, tagger),
            pa.list_(pa.struct(zip(Span._fields, SPAN_TYPES))),
        )

    return map_text_batches(detect_batch, text, SPANS_SCHEMA)


def mask_personal_data(
    text: Column | str, tagger: SpanTagger, key: bytes | None = None
) -> Column:
    """Replace each group of overlapping spans with a placeholder such as `[EMAIL]`, preserving nulls.

    With a secret `key`, the placeholder includes a pseudonym, as in `[EMAIL:3fa9...]`: an HMAC of
    the group's first span. Pseudonyms are deterministic across documents and runs, require no
    shuffle, and cannot be checked against a guessed value without the key. Hashing ignores case and
    any punctuation within a number.
    """
    if key is not None and not key:
        raise ValueError("A key for pseudonyms must not be empty")

    def mask_batch(texts: pa.Array) -> pa.Array:
        text_spans = zip(to_python_list(texts), _detect_spans(texts, tagger))
        return pa.array(
            ["".join(_iter_masked_segments(*pair, key)) for pair in text_spans],
            pa.string(),
        )

    return F.when(
        as_column(text).isNotNull(), map_text_batches(mask_batch, text, "string")
    )


def _detect_spans(texts: pa.Array, tagger: SpanTagger) -> list[list[Span]]:
    rule_spans, tagger_spans = ([[] for _ in range(len(texts))] for _ in range(2))
    for kind, pattern, prefilter, is_valid in RULES:
        for row in np.flatnonzero(pc.match_substring_regex(texts, prefilter)):
            matches = regex.finditer(pattern, texts[row].as_py())
            rule_spans[row] += [
                Span(kind, *m.span(), True) for m in matches if is_valid(m[0])
            ]
    for row, *span in tagger.find(texts):
        tagger_spans[row].append(Span(*span, False))
    return list(map(_merge_spans, rule_spans, tagger_spans))


def _merge_spans(by_rules: list[Span], tagged: list[Span]) -> list[Span]:
    by_rules.sort(key=lambda span: span.start)
    running_max_ends = list(accumulate((span.end for span in by_rules), max))

    def is_uncovered(span: Span) -> bool:
        index = bisect_left(running_max_ends, span.end)
        return index == len(by_rules) or by_rules[index].start > span.start

    return sorted(
        [*by_rules, *filter(is_uncovered, tagged)], key=lambda span: span.start
    )


def _build_placeholder(kind: str, value: str, key: bytes | None) -> str:
    if key is None:
        return f"[{kind.upper()}]"
    normalised = (
        "".join(filter(str.isalnum, value))
        if kind in NUMBER_KINDS
        else " ".join(value.split())
    )
    digest = hmac.digest(key, f"{kind}:{normalised.casefold()}".encode(), "sha256")
    return f"[{kind.upper()}:{digest.hex()[:PSEUDONYM_DIGITS]}]"


def _iter_masked_segments(
    text: str, spans: list[Span], key: bytes | None
) -> Iterator[str]:
    position = 0
    for span in spans:
        if span.start >= position:
            yield text[position : span.start]
            yield _build_placeholder(span.kind, text[span.start : span.end], key)
        position = max(position, span.end)
    yield text[position:]
