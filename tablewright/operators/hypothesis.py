"""Two-sample comparisons: group means and Student's t-tests."""

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import as_nullable_double
from tablewright.functions.student import two_sided_p_value
from tablewright.runtime.frames import local_frame

TEST_RESULT_SCHEMA = (
    "n_a bigint, n_b bigint, mean_a double, mean_b double, "
    "t_stat double, dof bigint, p_value double, significant boolean"
)
# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-300


def compare_group_means(df: DataFrame, in_group_a: Column, value: str) -> DataFrame:
    """Return one row with the count and mean of `value` for `in_group_a` (a) and the rest (b)."""
    return _split_samples(df, in_group_a, value).agg(*_sample_aggregates())


def paired_t_test(df: DataFrame, a: str, b: str, alpha: float = 0.05) -> DataFrame:
    """Run a paired t-test on columns `a` and `b`, ignoring rows where either is missing."""
    pairs = df.select(
        as_nullable_double(a).alias("a"), as_nullable_double(b).alias("b")
    ).dropna()
    sum_squares = _sum_squared_deviations(F.col("a") - F.col("b"))
    stats = pairs.agg(*_sample_aggregates(), sum_squares.alias("squares")).first()
    return _build_test_result(df.sparkSession, stats, stats.n_a - 1, stats.n_a, alpha)


def independent_t_test(
    df: DataFrame, in_group_a: Column, value: str, alpha: float = 0.05
) -> DataFrame:
    """Run a pooled-variance t-test on `value` between rows matching `in_group_a` and the rest."""
    sum_squares = _sum_squared_deviations(F.col("a")) + _sum_squared_deviations(
        F.col("b")
    )
    stats = (
        _split_samples(df, in_group_a, value)
        .agg(*_sample_aggregates(), sum_squares.alias("squares"))
        .first()
    )
    total_n = stats.n_a + stats.n_b
    effective_n = stats.n_a * stats.n_b / max(total_n, 1)
    return _build_test_result(df.sparkSession, stats, total_n - 2, effective_n, alpha)


def _split_samples(df: DataFrame, in_group_a: Column, value: str) -> DataFrame:
    return df.select(
        F.when(in_group_a, as_nullable_double(value)).alias("a"),
        F.when(in_group_a, None).otherwise(as_nullable_double(value)).alias("b"),
    )


def _sample_aggregates() -> list[Column]:
    return [
        F.count("a").alias("n_a"),
        F.count("b").alias("n_b"),
        F.avg("a").alias("mean_a"),
        F.avg("b").alias("mean_b"),
    ]


def _sum_squared_deviations(value: Column) -> Column:
    """Sum the squared deviations from the mean; exactly 0 for a constant or empty sample."""
    return F.when(
        F.min(value) < F.max(value), F.var_pop(value) * F.count(value)
    ).otherwise(0.0)


def _build_test_result(
    spark: SparkSession, stats: Row, dof: int, effective_n: float, alpha: float
) -> DataFrame:
    """Compute the two-sided t-test of a - b; t and p are null for an empty sample or no variance."""
    n_a, n_b, mean_a, mean_b, sum_squares = stats
    t_stat = p_value = None
    if effective_n > 0 and dof >= 1 and sum_squares > 0:
        t_stat = (mean_a - mean_b) / math.sqrt(sum_squares / dof / effective_n)
        p_value = two_sided_p_value(t_stat, dof)
        p_value = p_value if p_value >= MIN_P_VALUE else 0.0
    significant = p_value is not None and p_value < alpha
    result = (n_a, n_b, mean_a, mean_b, t_stat, dof, p_value, significant)
    return local_frame(spark, [result], TEST_RESULT_SCHEMA)
