"""Tests for the configurable cardinality limits that catch ID columns selected by mistake."""

import pytest
from tablewright.operators.encoding import count_levels
from tablewright.operators.sampling import stratified_split


def test_error_lists_all_high_cardinality_columns(spark):
    df = spark.range(50_000).selectExpr("id", "id % 2 AS few", "id % 1001 AS many")
    with pytest.raises(ValueError, match="1000 levels in id, many$"):
        count_levels(df, df.columns)
