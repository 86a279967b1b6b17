"""Test that all column functions treat null as an empty string and tolerate invalid UTF-8."""

import pytest

from tablewright.llm.bpe import BytePairCodec
from tablewright.llm.fingerprints import text_signature
from tablewright.llm.simhash import simhash
from tablewright.llm.text_statistics import text_statistics
from tablewright.llm.word_pieces import token_counts

FUNCTIONS = [
    BytePairCodec({bytes([byte]): byte for byte in range(256)}).round_trip,
    text_signature,
    simhash,
    text_statistics,
    lambda text: token_counts(text, ["a"]),
]


@pytest.mark.parametrize(
    ("odd", "plain"), [("string(NULL)", "''"), ("string(unhex('61FF'))", "'a\ufffd'")]
)
def test_handles_null_or_invalid_utf8_in_single_row_batch(spark, odd, plain):
    df = spark.range(1).selectExpr(f"{odd} AS odd", f"{plain} AS `plain.text`")
    results = (df.select(*(f(name) for f in FUNCTIONS)).first() for name in df.columns)
    assert next(results) == next(results)
