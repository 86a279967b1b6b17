"""Column profiling. Each function takes tables keyed by name and profiles them in one plan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegralType, NumericType, StringType

from tablewright.functions.columns import (
    FLOATING_TYPES,
    categorical_columns,
    numeric_columns,
    quoted,
    text_columns,
)
from tablewright.functions.numbers import measure_sql
from tablewright.operators.cells import ColumnSet, Tables, text_sql
from tablewright.operators.joins import union_labelled
from tablewright.operators.quantiles import quantile, rank_values
from tablewright.runtime.frames import local_frame

PROFILE_QUANTILES = {"q10": 0.1, "q25": 0.25, "median": 0.5, "q75": 0.75, "q90": 0.9}
MAX_ENCODABLE_LEVELS = 12

# Bytes per value for fixed-width types narrower than 8 bytes.
NARROW_TYPE_BYTES = {
    "boolean": 1,
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "float": 4,
    "date": 4,
}
# 2^14 registers give a standard error of 0.8%, and exact counts at low cardinality.
DISTINCT_SKETCH_BITS = 14


def table_overview(tables: Tables) -> DataFrame:
    """Return the row and column count of each table."""
    shapes = {
        name: df.agg(
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    }
    return union_labelled(shapes, "table_name")


def column_inventory(tables: Tables) -> DataFrame:
    """Return each column's position, type, table shape, null/NaN count and logical byte size."""

    def build_stats_sql(df: DataFrame, name: str) -> str:
        dtype = df.schema[name].dataType
        count_sql = f"count({measure_sql(name) if isinstance(dtype, FLOATING_TYPES) else quoted(name)})"
        if isinstance(dtype, (StringType, BinaryType)):
            size_sql = f"coalesce(sum(octet_length({quoted(name)})), 0)"
        else:
            size_sql = f"count(1) * {NARROW_TYPE_BYTES.get(dtype.simpleString(), 8)}"
        return f"""struct(
            {df.columns.index(name) + 1} AS ordinal, '{dtype.simpleString()}' AS data_type,
            count(1) AS row_count, {len(df.columns)} AS column_count,
            {count_sql} AS filled, count(1) - {count_sql} AS missing, {size_sql} AS data_bytes)"""

    columns = ColumnSet(tables, lambda df: df.columns)
    return columns.label(
        columns.typed_cells(build_stats_sql).select("slot", "value.*"), "inner"
    )


def numeric_profile(
    tables: Tables, quantiles: Mapping[str, float] = PROFILE_QUANTILES
) -> DataFrame:
    """Profile numeric columns: missing values, range, mean, sample variance and exact quantiles."""
    columns = ColumnSet(tables, numeric_columns)
    ranked = rank_values(
        columns.cells(measure_sql),
        "value",
        ["slot"],
        cells=F.count("*"),
        amount=F.sum("value"),
    )
    mean = F.try_divide("total_amount", "total_copies")
    sum_squares = F.sum(F.col("copies") * (F.col("value") - mean) ** 2)
    variance = F.try_divide(
        F.when(F.min("value") == F.max("value"), 0.0).otherwise(sum_squares),
        F.sum("copies") - 1,
    )
    missing_count = F.sum("cells") - F.sum("copies")
    stats = ranked.groupBy("slot").agg(
        F.sum("copies").alias("n"),
        missing_count.alias("missing"),
        (missing_count / F.sum("cells")).alias("missing_ratio"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max(mean).alias("mean"),
        variance.alias("variance"),
        F.sqrt(variance).alias("std_dev"),
        *(quantile("value", q).alias(name) for name, q in quantiles.items()),
    )
    return columns.label(stats).fillna(0, ["n", "missing"])


def categorical_profile(tables: Tables) -> DataFrame:
    """Profile string/boolean columns: missing and exact distinct counts, mode (smallest on ties)."""
    columns = ColumnSet(tables, categorical_columns)
    counts = (
        columns.cells(text_sql)
        .groupBy("slot", "value")
        .agg(F.count("*").alias("copies"))
    )
    is_not_null = F.col("value").isNotNull()
    missing_count = F.sum(F.when(is_not_null, 0).otherwise(F.col("copies")))
    mode = F.min(
        F.when(is_not_null, F.struct((-F.col("copies")).alias("negated"), "value"))
    )
    stats = counts.groupBy("slot").agg(
        missing_count.alias("missing"),
        (missing_count / F.sum("copies")).alias("missing_ratio"),
        F.count("value").alias("distinct_values"),
        mode["value"].alias("mode_value"),
        (-mode["negated"]).alias("mode_count"),
    )
    return columns.label(stats).fillna(0, ["missing", "distinct_values", "mode_count"])


def feature_roles(
    tables: Tables,
    max_levels: int = MAX_ENCODABLE_LEVELS,
    categories: DataFrame | None = None,
) -> DataFrame:
    """Return each column's exact distinct count and inferred feature role.

    Numeric columns are 'binary' if they contain only 0 and 1, otherwise 'numeric'. String and
    boolean columns with at most `max_levels` distinct values are 'encodable'. The rest are 'other'.
    Pass a precomputed `categorical_profile` as `categories` to reuse its distinct counts.
    """

    def build_value_sql(df: DataFrame, name: str) -> str:
        dtype = df.schema[name].dataType
        int_sql = "NULL"
        double_sql = "NULL"
        string_sql = "NULL"
        if isinstance(dtype, IntegralType):
            int_sql = quoted(name)
        elif isinstance(dtype, NumericType):
            double_sql = measure_sql(name)
        elif categories is None or name not in categorical_columns(df):
            string_sql = quoted(name)
        return f"struct(bigint({int_sql}) AS whole, double({double_sql}) AS real, string({string_sql}) AS text)"

    columns = ColumnSet(tables, lambda df: df.columns)
    values = (
        columns.typed_cells(build_value_sql)
        .select("slot", "value.*")
        .dropna(thresh=2)
        .distinct()
    )
    stats = values.groupBy("slot").agg(
        F.count("*").alias("distinct_values"),
        F.count_if(~F.coalesce("real", "whole").isin(0, 1)).alias("beyond_binary"),
    )
    column_types = local_frame(
        stats.sparkSession,
        [
            (slot, name in numeric_columns(df), name in categorical_columns(df))
            for df, slots in columns.by_table()
            for slot, name in slots.items()
        ],
        "slot int, is_number boolean, is_category boolean",
    )
    role = (
        F.when(F.col("is_number") & (F.col("beyond_binary") == 0), "binary")
        .when(F.col("is_number"), "numeric")
        .when(
            F.col("is_category") & (F.col("distinct_values") <= max_levels), "encodable"
        )
        .otherwise("other")
    )
    profile = columns.label(column_types.join(stats, "slot", "left"), "inner")
    keys = ["table_name", "column_name"]
    if categories is not None:
        precomputed = categories.select(*keys, F.col("distinct_values").alias("levels"))
        n_distinct = F.coalesce("levels", "distinct_values")
        profile = profile.join(precomputed, keys, "left").withColumn(
            "distinct_values", n_distinct
        )
    return profile.fillna(0).select(*keys, "distinct_values", role.alias("role"))


def approx_quantile_profile(
    tables: Tables,
    percents: Sequence[int] = (10, 25, 50, 75, 90),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of each numeric column, accurate to within `rank_error` * n ranks.

    Only one sketch per column and task is shuffled.
    """
    columns = ColumnSet(tables, numeric_columns)
    estimates = F.percentile_approx(
        "value", [p / 100 for p in percents], round(2 / rank_error)
    )
    stats = (
        columns.cells(measure_sql)
        .groupBy("slot")
        .agg(F.count("value").alias("n"), estimates.alias("estimates"))
    )
    return (
        columns.label(stats)
        .fillna(0, ["n"])
        .select("*", F.posexplode(F.lit(list(percents))).alias("position", "percent"))
        .withColumn("estimate", F.get("estimates", "position"))
        .select("table_name", "column_name", "percent", "n", "estimate")
    )


def approx_distinct_profile(tables: Tables) -> DataFrame:
    """Return each string column's exact non-null count and HyperLogLog distinct estimate."""
    columns = ColumnSet(tables, text_columns)
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    sketch = F.hll_sketch_agg(F.xxhash64("value"), DISTINCT_SKETCH_BITS)
    stats = (
        columns.cells(text_sql)
        .dropna()
        .groupBy("slot")
        .agg(
            F.count("*").alias("filled"),
            F.least(F.hll_sketch_estimate(sketch), F.count("*")).alias(
                "distinct_estimate"
            ),
        )
    )
    return columns.label(stats).fillna(0)
