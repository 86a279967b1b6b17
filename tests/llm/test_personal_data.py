"""Test rule- and tagger-based PII detection. All names, addresses and numbers are synthetic."""

import hashlib
import hmac
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import chains, queries
from tablewright.llm.crf import fit_tagger
from tablewright.llm.personal_data import mask_personal_data, personal_spans
from tablewright.llm.personal_examples import generate_training_examples
from tests.llm.odd_texts import EDGE_CASE_TEXTS
from tests.support import data_dir, rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MASKING_CASES = {
    "Yesterday Dr. Éloise Marchand saw the patient.": "Yesterday Dr. [NAME] saw the patient.",
    "Hello, my name is Tom Quill and I like tea.": "Hello, my name is [NAME] and I like tea.",
    "They rent 221 Harbour Street for the summer.": "They rent [ADDRESS] for the summer.",
    "She was born on 4 July 1976 in a village.": "She was born on [BIRTH_DATE] in a village.",
    "Please ring (555) 010-4477 after six.": "Please ring [LOCAL_PHONE] after six.",
    "His SSN: 000-12-3456 was leaked.": "His SSN: [ID_NUMBER] was leaked.",
    "Ask tquill at example dot org for more.": "Ask [SPELT_EMAIL] for more.",
    "😀 Mail 10.0.0.1@example.org or +1 (555) 010-4477.": "😀 Mail [EMAIL] or [PHONE].",
    "Paid by 4111 1111 1111 1111 today.": "Paid by [CARD] today.",
}
NON_PII_TEXTS = [
    "The United Nations met in New York on 4 July 1976.",
    "Licensed under the Example Public License, Version 2.0.",
    "Order 4111111111111112 of 12,500 parts ships at noon; see pages 120-134.",
    "Meet me at the station at nine.",
]


def plain_spans(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_digits = "".join(
            str(d * (1 + position % 2)) for position, d in enumerate(digits[::-1])
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (k, m)
        for k, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text or "")
    ]
    return sorted(
        ((k, *m.span()) for k, m in matches if is_valid(k, m[0])),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_training_examples(spark))


def test_rule_based_spans_match_regex_reference(on_texts, tagger):
    parts = [
        "a",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "é",
        "_",
        "0",
        "1.",
        "255.",
        "256",
        "4111",
        "b.c",
    ]
    parts += ["4111 1111 1111 1111", "+1 555 010 4477", "0001.2.3.4", "x@y.z", "٣"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(4000)
    ] + EDGE_CASE_TEXTS
    actual = on_texts(personal_spans("text", tagger), texts)
    expected = list(map(plain_spans, texts))
    assert [
        [span[:3] for span in spans if span.by_rule] for spans in actual
    ] == expected
    assert {kind for spans in expected for kind, *_ in spans} == set(PATTERNS)


def test_masks_pii_and_preserves_non_pii_text(on_texts, tagger):
    unchanged = [*NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    actual = on_texts(mask_personal_data("text", tagger), [*MASKING_CASES, *unchanged])
    assert actual == [*MASKING_CASES.values(), *unchanged]


def test_equivalent_values_share_pseudonym_for_same_key(on_texts, tagger):
    # The HMAC keys are dummy values for this test.
    def make_pseudonym(key, kind, value):
        digest = hmac.new(key, f"{kind}:{value}".encode(), "sha256").hexdigest()
        return f"[{kind.upper()}:{digest[:16]}]"

    texts = [
        "x@y.z or X@Y.z or w@y.z",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "",
        None,
    ]
    for key in (b"one key", b"another"):
        first, second = (
            make_pseudonym(key, "email", value) for value in ("x@y.z", "w@y.z")
        )
        card = make_pseudonym(key, "card", "4111111111111111")
        actual = on_texts(mask_personal_data("text", tagger, key), texts)
        assert actual == [f"{first} or {first} or {second}", card, card, "", None]
    with pytest.raises(ValueError, match="must not be empty"):
        mask_personal_data("text", tagger, b"")


def test_held_out_accuracy_and_segmented_decoding_equivalence(
    spark, tagger, monkeypatch
):
    held_out = generate_training_examples(spark, 1000, seed=7).collect()
    texts = pa.array([row.text for row in held_out])
    expected = {
        (index, *span) for index, row in enumerate(held_out) for span in row.spans
    }
    predicted = set(tagger.find(texts))
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))
    monkeypatch.setattr(
        chains, "surely_outside", lambda scores, _: np.zeros(len(scores), bool)
    )
    assert set(tagger.find(texts)) == predicted


def test_detects_pii_at_end_of_long_text(on_texts, tagger):
    suffix = " write to x@y.z or Mrs. Ada Quill at 1.2.3.4"
    texts = [
        prefix + suffix for prefix in ("so on " * 300_000, "a" * 10**6, "7" * 10**6)
    ]
    for spans in on_texts(personal_spans("text", tagger), texts):
        assert [span.kind for span in spans] == ["email", "name", "ip"]


def test_masking_handles_empty_input_and_column_name_collisions(frame, tagger):
    for records in ([], [("x@y.z", 1, 2)] * 2):
        df = frame("text string, found int, spans int", records)
        masked_df = df.withColumn("text", mask_personal_data("text", tagger))
        assert rows(masked_df) == [("[EMAIL]", 1, 2)] * len(records)


def test_personal_findings_query_matches_reference_for_all_documents(spark, documents):
    def build_expected_row(doc):
        spans = plain_spans(doc["text"])
        formatted_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )

    result_df = queries.personal_findings(spark, data_dir("sf0.01"))
    assert rows(result_df) == sorted(map(build_expected_row, documents))
