"""Detect and redact credentials using regex rules and a string randomness model."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.llm.batches import as_column, map_text_batches, to_python_list
from tablewright.llm.randomness import ALPHABET, RandomnessModel

RANDOM_KIND = "random"
# Classify a string as random at a likelihood ratio of about 3,000:1 or higher.
MIN_LOG_RATIO = 8.0
PLACEHOLDER = "[REDACTED]"


class Detector(NamedTuple):
    """A rule for leftmost matches of `pattern` whose `secret` group is at least `min_length` long.

    `screen` is a cheaper prefilter pattern that matches every text containing such a match.
    """

    kind: str
    pattern: str
    min_length: int
    screen: str


# Values assigned to credential names, cloud access key ids, long hexadecimal strings, and
# candidates for the Markov models to classify.
KEY_NAME_PATTERN = "(?i)(?:password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = KEY_NAME_PATTERN + r"""["']? *[:=]"""
DETECTORS = (
    Detector(
        "assign",
        ASSIGNMENT_PATTERN + r""" *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        6,
        ASSIGNMENT_PATTERN,
    ),
    Detector("access", "(?P<secret>AKIA[A-Z0-9]+)", 20, "AKIA"),
    Detector("hex", "(?P<secret>[0-9a-f]{24,})", 24, "[0-9a-f]{24}"),
    Detector(
        RANDOM_KIND, f"(?P<secret>[{ALPHABET}]{{20,}})", 20, f"[{ALPHABET}]{{20}}"
    ),
)


class Span(NamedTuple):
    """A match as code point offsets, `end` exclusive; the secret value begins at `secret_start`."""

    kind: str
    start: int
    end: int
    secret_start: int
    log_ratio: float


SPANS_SCHEMA = (
    "array<struct<kind string, start int, end int, secret_start int, log_ratio double>>"
)
SPAN_TYPES = (pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.float64())


def secret_spans(
    text: Column | str, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> Column:
    """Return every `Span` in the full text, sorted by start offset and then by `DETECTORS` order.

    Rule matches are always kept and annotated with the model's score; the model adds spans of kind
    'random'. Spans of different kinds may overlap. Null or empty text has no spans, and duplicate
    rows have identical spans. No other column is read or changed, there is no shuffle, and an
    empty table stays empty.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        arrow_type = pa.list_(pa.struct(zip(Span._fields, SPAN_TYPES)))
        return pa.array(_detect_spans(texts, model, min_log_ratio), arrow_type)

    return map_text_batches(scan_batch, text, SPANS_SCHEMA)


def redact_secrets(
    text: Column | str,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    placeholder: str = PLACEHOLDER,
) -> Column:
    """Replace each group of overlapping secrets with one `placeholder`, preserving nulls."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(
            to_python_list(texts), _detect_spans(texts, model, min_log_ratio)
        )
        return pa.array(
            [
                placeholder.join(_split_around_secrets(*pair))
                for pair in texts_with_spans
            ],
            pa.string(),
        )

    return F.when(
        as_column(text).isNotNull(), map_text_batches(redact_batch, text, "string")
    )


def _detect_spans(
    texts: pa.Array, model: RandomnessModel, min_log_ratio: float
) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, pattern, min_length, prefilter in DETECTORS:
        for row in np.flatnonzero(pc.match_substring_regex(texts, prefilter)):
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                if len(match["secret"]) < min_length:
                    continue
                log_ratio = model.log_ratio(match["secret"])
                if kind != RANDOM_KIND or log_ratio >= min_log_ratio:
                    spans_by_row[row].append(
                        Span(kind, *match.span(), match.start("secret"), log_ratio)
                    )
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _split_around_secrets(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the text segments before, between and after the secrets."""
    position = None
    for start, end in sorted((span.secret_start, span.end) for span in spans):
        if position is None or start > position:
            yield text[position:start]
        position = max(position or 0, end)
    yield text[position:]
