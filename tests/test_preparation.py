"""Cleaning, encoding, sampling and fitted preprocessing."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.ml.preprocessing import fit_preprocessor
from tablewright.operators import cleaning, encoding, sampling
from tests.support import rows

NAN = math.nan


def test_strip_text_trims_column_names_and_values(frame):
    result = cleaning.strip_text(
        frame("` a.b ` string, `n\t` int", [(" x\ny ", 1), ("\t", None)])
    )
    assert (result.columns, rows(result)) == (["a.b", "n"], [(None, None), ("x\ny", 1)])


def test_fill_median_interpolates_and_skips_all_null_and_string_columns(frame):
    data = [
        (1.0, 1, 1, None, "a"),
        (2.0, 2, 3, NAN, "b"),
        (NAN, None, None, None, None),
    ]
    df = cleaning.nans_to_null(
        frame("x double, half int, whole int, none double, t string", data)
    )
    filled = cleaning.fill_median(df, df.columns)
    assert rows(filled.filter("t IS NULL")) == [(1.5, 1.5, 2, None, None)]
    assert dict(filled.dtypes)["whole"] == "int"


def test_fill_mode_breaks_numeric_ties_in_numeric_order(frame):
    df = frame(
        "n int, t string, none int", [(10, "b", None), (9, "B", None), (None,) * 3]
    )
    assert rows(cleaning.fill_mode(df, df.columns)).count((9, "B", None)) == 2


def test_remove_outliers_handles_threshold_and_missing_values(frame):
    data = [(0.0, 0.1)] * 9 + [(10.0, 0.1), (NAN, 0.1)]
    df = frame("x double, constant double", data).coalesce(1)
    assert cleaning.remove_outliers(df, df.columns, limit=3.001).count() == 11
    assert cleaning.remove_outliers(df, df.columns, limit=2.999).count() == 10
    boundary_df = frame("x double", [(-1.0,), (1.0,), (None,)])
    assert cleaning.remove_outliers(boundary_df, ["x"], limit=1).count() == 3
    assert (
        cleaning.remove_outliers(boundary_df, ["x"], limit=1, strict=True).count() == 0
    )


def test_get_dummies_is_case_sensitive(frame):
    df = frame("id int, foot string", [(1, "L"), (2, "R"), (3, "r"), (4, None)])
    encoded = encoding.get_dummies(df, ["foot"], drop_first=True)
    assert encoded.columns == ["id", "foot_R", "foot_r"]
    assert rows(encoded) == [(1, 0, 0), (2, 1, 0), (3, 0, 1), (4, 0, 0)]
    assert encoding.deduplicate_column_names(encoded).columns == [
        "id",
        "foot_R",
        "foot_r#2",
    ]


def test_get_dummies_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="More than 1000 levels in id"):
        encoding.get_dummies(spark.range(1001), ["id"])


def test_label_encoding_treats_null_as_nan_string(frame):
    data = [(["z", "nan", None, ""][i % 4], str(i)) for i in range(13)]
    df = frame("few string, many string", data)
    codes = encoding.fit_label_codes(df)
    codebook = encoding.build_codebook(encoding.apply_label_codes(df, codes), codes)
    assert rows(codebook) == [
        ("few", "", 0, 3),
        ("few", "nan", 1, 6),
        ("few", "z", 2, 4),
    ]


@pytest.mark.parametrize(
    ("size", "test_rows"), [(0, 0), (1, 1), (15, 3), (16, 4), (5003, 1001)]
)
def test_holdout_sizes_are_exact(spark, size, test_rows):
    split = sampling.holdout_split(spark.range(size), "id")
    assert split.filter("is_test").count() == test_rows
    assert set(rows(split.select("n_train", "n_test"))) <= {
        (size - test_rows, test_rows)
    }


def test_sample_is_exact_when_cutoff_needs_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(sampling, "BITS_PER_PASS", 3)
    expected = spark.range(5000).orderBy(sampling.draw("id", 42)).limit(1234)
    assert rows(sampling.sample_exact(spark.range(5000), "id", 1234)) == rows(expected)


def test_sample_is_uniform_and_depends_on_seed_not_partitioning(spark):
    df = spark.range(40_000)
    sample = rows(sampling.sample_exact(df, "id"))
    assert sample == rows(
        sampling.sample_exact(df.orderBy(F.desc("id")).repartition(5), "id")
    )
    assert sample != rows(sampling.sample_exact(df, "id", seed=1))
    bin_fractions = np.bincount(np.ravel(sample) // 4000) / 10_000
    assert (
        bin_fractions.sum() == pytest.approx(1)
        and np.abs(bin_fractions - 0.1).max() < 0.02
    )


def test_training_set_can_be_sampled_with_split_seed(spark):
    train = sampling.holdout_split(spark.range(50_000), "id").filter("NOT is_test")
    sample = sampling.collect_sample(
        train.withColumn("at", sampling.draw("id", 42)), "id", 99, 40_000
    )
    assert sample.num_rows == 99 and max(sample["at"].to_pylist()) > 0


def test_stratified_split_allocates_quotas_by_largest_remainder(frame):
    labels = [0] * 7 + [1] * 7 + [None] * 2
    split = sampling.stratified_split(
        frame("id bigint, y int", enumerate(labels)), "id", "y", 0.3
    )
    result = split.groupBy("y", "class_test_rows").agg(F.count_if("is_test"))
    assert rows(result) == [(None, 1, 1), (0, 2, 2), (1, 2, 2)]


@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=8), st.integers(0, 100))
def test_quotas_sum_to_target_and_are_proportional_within_one_row(sizes, percent):
    quotas = sampling.proportional_quotas(dict(enumerate(sizes)), percent / 100)
    target = -(-sum(sizes) * percent // 100)
    assert sum(quotas.values()) == target
    assert all(
        abs(quotas[c] * sum(sizes) - target * n) < sum(sizes)
        for c, n in enumerate(sizes)
    )


def test_group_split_assigns_each_group_to_one_split(spark):
    df = spark.range(900).selectExpr("concat('m', IF(id < 300, 0, id % 50)) AS match")
    assignments = rows(sampling.group_split(df, "match").distinct())
    assert (len(assignments), sum(is_test for _, is_test in assignments)) == (50, 10)


def test_preprocessor_is_fitted_on_training_data_only(frame):
    schema = "x double, none double, port string, code double"
    train = frame(
        schema, [(1.0, NAN, "b", 1.0), (5.0, None, "a", 2.0), (NAN, None, None, None)]
    )
    preprocessor = fit_preprocessor(train, ["x", "none"], ["port"], coded=["code"])
    assert preprocessor.names == ["x", "port_a", "port_b", "code_1.5", "code_2.0"]

    test_df = frame(schema, [(None, 9.0, None, None), (7.0, 9.0, "unseen", 8.0)])
    scaled_0, scaled_1 = -math.sqrt(0.5), math.sqrt(2)
    expected = [
        [0, 1, 0, scaled_1, scaled_0],
        [4 / np.std([1, 3, 5]), 0, 0, scaled_0, scaled_0],
    ]
    actual = [row.features for row in preprocessor.transform(test_df).collect()]
    np.testing.assert_allclose(actual, expected)
