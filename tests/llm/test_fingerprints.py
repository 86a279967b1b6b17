"""Test signature similarity estimates against exact weighted Jaccard similarity."""

from collections import Counter

import numpy as np
import pytest

from tablewright.llm.fingerprints import similarity, text_signature, weighted_signature
from tests.llm.odd_texts import EDGE_CASE_TEXTS


def jaccard(first: str, second: str) -> float:
    a, b = (Counter(text.lower().split()) for text in (first, second))
    return (a & b).total() / (a | b).total()


def test_collision_rate_approximates_weighted_jaccard(frame, documents):
    texts = [doc["text"] for doc in documents[:80]]
    pairs = [
        (a, a[: len(a) * (n % 5) // 4] + texts[n - 1][:200])
        for n, a in enumerate(texts)
    ]
    signatures_df = frame("a string, b string", pairs).select(
        "a",
        "b",
        text_signature("a", 1024).alias("x"),
        text_signature("b", 1024).alias("y"),
    )
    estimates = signatures_df.select("a", "b", similarity("x", "y")).collect()
    errors = np.array([estimate - jaccard(a, b) for a, b, estimate in estimates])
    assert (
        abs(errors.mean()) < 0.006
        and errors.std() < 0.018
        and np.abs(errors).max() < 0.065
    )


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ({"a": 1.0}, {"a": 4.0}, 0.25),
        ({"a": 0.03, "b": 0.5}, {"a": 0.3, "b": 0.25, "c": 0.2}, 0.28),
        ({"a": 1e6, "b": 1e6}, {"a": 9e5}, 0.45),
        ({"a": 2.0}, {"b": 2.0}, 0.0),
        (
            {"a": 2.0, "b": None, "c": -1.0, "d": float("nan"), "e": 0.0},
            {"a": 2.0},
            1.0,
        ),
        (None, {}, 1.0),
    ],
)
def test_similarity_with_real_valued_weights(frame, first, second, expected):
    weights_df = frame(
        "a map<string, double>, b map<string, double>", [(first, second)]
    )
    signatures_df = weights_df.select(
        *(weighted_signature(name, 4096).alias(name) for name in "ab")
    )
    assert signatures_df.select(similarity("a", "b")).first()[0] == pytest.approx(
        expected, abs=0.025
    )


def test_signature_is_independent_of_other_rows(on_texts, documents):
    baseline = on_texts(text_signature("text"), EDGE_CASE_TEXTS)
    other_texts = [doc["text"] for doc in documents[:50]]
    assert (
        on_texts(text_signature("text"), other_texts + EDGE_CASE_TEXTS)[50:] == baseline
    )
    assert baseline[:4] == [bytes(128)] * 4 and baseline[5] == baseline[6]
    assert len(set(map(bytes, baseline))) == len(EDGE_CASE_TEXTS) - 4


def test_signature_does_not_truncate_long_text(on_texts):
    prefix = "the same opening words " * 5000
    first, second = on_texts(
        text_signature("text"), [prefix + "x " * 9000, prefix + "y " * 9000]
    )
    assert first != second


def test_handles_null_signatures_empty_input_and_column_name_collision(frame):
    docs_df = frame("text string, signature int, other binary", [(None, 1, None)])
    signatures_df = docs_df.withColumn("signature", text_signature("text"))
    result_df = signatures_df.select(
        similarity("signature", "signature"), similarity("signature", "other")
    )
    assert result_df.first() == (1.0, None)
    assert frame("text string").select(text_signature("text")).collect() == []
