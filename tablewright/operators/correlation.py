"""Pearson correlations and trend lines, computed on pairwise complete observations."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import as_nullable_double, measure_sql
from tablewright.operators.cells import stack
from tablewright.operators.quantiles import summarise_columns
from tablewright.runtime.frames import local_frame

# Detect constant columns with min = max, because rounding error can make their stddev non-zero.
PEARSON_R_SQL = """
    CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN NULL
         WHEN bool_and(x = y) THEN 1D
         ELSE greatest(-1D, least(1D, covar_pop(x, y) / stddev_pop(x) / stddev_pop(y))) END"""


def pair_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute (`column_a`, `column_b`, `n`, `r`) for each column pair in a single pass.

    `r` is null if there are fewer than two complete rows or either column is constant.
    """
    slot_by_pair = {}
    lookup_rows = [
        (slot_by_pair.setdefault(tuple(sorted(pair)), len(slot_by_pair)), *pair)
        for pair in pairs
    ]
    long_df = stack(
        df,
        (
            f"struct({measure_sql(a)} AS x, {measure_sql(b)} AS y)"
            for a, b in slot_by_pair
        ),
    )
    correlations = (
        long_df.select("slot", "value.*")
        .dropna()
        .groupBy("slot")
        .agg(F.count("*").alias("n"), F.expr(PEARSON_R_SQL).alias("r"))
    )
    slot_lookup = local_frame(
        df.sparkSession, lookup_rows, "slot int, column_a string, column_b string"
    )
    return slot_lookup.join(correlations, "slot", "left").drop("slot").fillna(0, ["n"])


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return correlations for all ordered pairs of `columns`, computing symmetric pairs once."""
    return pair_correlations(df, list(product(columns, repeat=2)))


def target_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Return each feature's correlation with the target as (`feature`, `n`, `r`)."""
    correlations = pair_correlations(df, [(feature, target) for feature in features])
    return correlations.select(F.col("column_a").alias("feature"), "n", "r")


def level_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Return (`feature`, `level`, `r`) for each level of numerically coded categorical features.

    `r` is the correlation between the level's 0/1 indicator and the target. It is derived from
    the level's row count and target mean, so no indicator columns are built and there is no
    cardinality limit.
    """
    target_stats = summarise_columns(df, [target]).get(target)
    expressions = [
        f"struct({measure_sql(f)} AS level, {measure_sql(target)} AS y)"
        for f in features
    ]
    level_stats = (
        stack(df, expressions)
        .select("slot", "value.*")
        .dropna(subset="level")
        .groupBy("slot", "level")
        .agg(F.count("y").alias("size"), F.avg("y").alias("mean"))
    )
    r = F.lit(None).cast("double")
    if target_stats and target_stats.deviation:
        odds = F.try_divide("size", target_stats.n - F.col("size"))
        r = (F.col("mean") - target_stats.mean) / target_stats.deviation * F.sqrt(odds)
    feature = F.get(F.lit(list(features)), "slot")
    return level_stats.select(feature.alias("feature"), "level", r.alias("r"))


def linear_trend(df: DataFrame, x: str, y: str, num_points: int = 100) -> DataFrame:
    """Evaluate the least-squares fit of `y` on `x` at evenly spaced points; empty if `x` is constant."""
    fit_df = (
        df.select(as_nullable_double(x).alias("x"), as_nullable_double(y).alias("y"))
        .dropna()
        .agg(
            F.min("x").alias("low"),
            F.max("x").alias("high"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
        )
        .filter("low < high")
    )
    x_value = F.col("low") + F.col("point") * (F.col("high") - F.col("low")) / (
        num_points - 1
    )
    return fit_df.withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    ).select(
        "point",
        x_value.alias(x),
        (F.col("intercept") + F.col("slope") * x_value).alias(y),
        "slope",
        "intercept",
    )
