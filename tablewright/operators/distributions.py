"""Aggregations for histograms, box plots and scatter plots over full tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablewright.functions.columns import named, numeric_columns
from tablewright.functions.numbers import bin_index, as_nullable_double, measure_sql
from tablewright.operators.cells import ColumnSet, Tables
from tablewright.operators.joins import join_on_groups
from tablewright.operators.quantiles import quantile, rank_values
from tablewright.runtime.frames import local_frame, union_all
from tablewright.runtime.sizing import num_blocks_for

# Integer columns with fewer distinct values than this get one bin per integer.
MAX_UNIT_BIN_LEVELS = 20
BINS_PER_TASK = 10_000_000
AXES_SCHEMA = "slot int, low double, high double, unit boolean, bins bigint"
WHISKER_IQR_MULTIPLIER = 1.5


def histograms(tables: Tables, bins: int = 30) -> DataFrame:
    """Compute a histogram per numeric column, including empty bins and ignoring missing values.

    Each column gets `bins` equal-width bins from its minimum to its maximum, padded by 0.5 on
    each side if it is constant. Low-cardinality integer columns get unit-width bins instead.
    """
    columns = ColumnSet(tables, numeric_columns)
    cells = columns.cells(measure_sql).dropna()
    ranges = cells.groupBy("slot").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.approx_count_distinct("value", 0.1).alias("levels"),
    )

    def build_axis(stats: Row) -> tuple:
        table, column = columns.entries[stats.slot]
        if _has_few_integers(tables[table], column, stats):
            return (
                stats.slot,
                stats.low,
                stats.high + 1,
                True,
                int(stats.high - stats.low) + 1,
            )
        margin = 0.5 if stats.low == stats.high else 0.0
        return stats.slot, stats.low - margin, stats.high + margin, False, bins

    spark = cells.sparkSession
    axis_rows = list(map(build_axis, ranges.collect()))
    axes = F.broadcast(local_frame(spark, axis_rows, AXES_SCHEMA))
    value, low = F.col("value"), F.col("low")
    bin_id = F.when(F.col("unit"), (value - low).cast("bigint"))
    bin_id = bin_id.otherwise(bin_index(value, low, F.col("high"), F.lit(bins)))
    # Safe to broadcast: non-empty bins are bounded by either the distinct count or `bins`.
    bin_counts = cells.join(axes, "slot").groupBy("slot", bin_id.alias("bin")).count()

    all_bins = _generate_bins(spark, {slot: size for slot, *_, size in axis_rows})
    with_counts = all_bins.join(F.broadcast(bin_counts), ["slot", "bin"], "left")
    with_edges = with_counts.join(axes, "slot").selectExpr(
        "slot",
        "bin",
        "low + IF(unit, bin, bin * (high - low) / bins) AS lower_edge",
        "low + IF(unit, bin + 1, (bin + 1) * (high - low) / bins) AS upper_edge",
        "coalesce(count, 0) AS row_count",
    )
    return columns.label(with_edges, "inner")


def _generate_bins(spark: SparkSession, sizes: Mapping[int, int]) -> DataFrame:
    """Generate one row per (`slot`, `bin`), scaling partitions with the number of bins."""
    bin_type = "int" if max(sizes.values(), default=0) <= 2**31 else "bigint"

    def generate_for_size(size: int) -> DataFrame:
        slots = F.lit([slot for slot in sizes if sizes[slot] == size]).cast(
            "array<int>"
        )
        bin_ids = spark.range(size, numPartitions=num_blocks_for(size, BINS_PER_TASK))
        return bin_ids.select(
            F.explode(slots).alias("slot"), F.col("id").cast(bin_type).alias("bin")
        )

    return union_all(map(generate_for_size, {0, *sizes.values()}))


def _has_few_integers(df: DataFrame, column: str, stats: Row) -> bool:
    """Check for a low-cardinality integer column; count exactly only if `stats` is inconclusive."""
    if not isinstance(df.schema[column].dataType, IntegralType):
        return False
    if stats.high - stats.low + 1 < MAX_UNIT_BIN_LEVELS:
        return True
    if stats.levels > 2 * MAX_UNIT_BIN_LEVELS:
        return False
    return df.select(named(column)).dropna().distinct().count() < MAX_UNIT_BIN_LEVELS


def boxplot_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact quartiles, whiskers (within 1.5 IQR) and the outlier count per group."""
    values = df.select(*by, as_nullable_double(value).alias("_value")).dropna(
        subset="_value"
    )
    ranked = rank_values(values, "_value", by)
    quartiles = ranked.groupBy(*by).agg(
        F.sum("copies").alias("n"),
        quantile("_value", 0.25).alias("q1"),
        quantile("_value", 0.5).alias("median"),
        quantile("_value", 0.75).alias("q3"),
    )
    margin = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = F.col("_value").between(F.col("q1") - margin, F.col("q3") + margin)
    return (
        join_on_groups(ranked.select(*by, "_value", "copies"), quartiles, by)
        .groupBy(*by, "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(is_inlier, F.col("_value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("_value"))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("copies"))).alias("outliers"),
        )
    )


def scatter_density(
    df: DataFrame, x: str, y: str, hue: str | None = None, grid: int = 100
) -> DataFrame:
    """Count complete rows per `hue` in `grid` x `grid` shared bins spanning the data range."""
    group_cols = [named(hue)] if hue else []
    points = df.select(
        *group_cols,
        as_nullable_double(x).alias("_x"),
        as_nullable_double(y).alias("_y"),
    ).dropna()
    x_min, x_max, y_min, y_max = map(
        F.lit, points.agg(F.min("_x"), F.max("_x"), F.min("_y"), F.max("_y")).first()
    )
    return points.groupBy(
        *group_cols,
        bin_index(F.col("_x"), x_min, x_max, F.lit(grid)).alias("x_cell"),
        bin_index(F.col("_y"), y_min, y_max, F.lit(grid)).alias("y_cell"),
    ).agg(F.count("*").alias("row_count"))
