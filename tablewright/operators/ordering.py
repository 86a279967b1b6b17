"""Top-k, global row numbers and running counts that avoid a full single-partition sort."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import named, text_columns
from tablewright.functions.strings import truncate_text
from tablewright.operators.joins import join_on_groups
from tablewright.runtime.frames import local_frame
from tablewright.runtime.sizing import (
    num_blocks_for,
    is_broadcastable,
    shuffle_partitions,
)
from tablewright.runtime.storage import materialise

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
ROW_BITS = 33
VALUES_PER_RANGE = 5_000_000
SHORT_REPORT_ROWS = 1000


def ascending(*names: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [named(name).asc_nulls_last() for name in names]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the first `k` rows in `order`, prepending a 1-based row number as `place`.

    Each task keeps only its top `k`, so the window never processes more than `k` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(row_number.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number as `place`.

    Spark also applies the limit before the shuffle, so even a large group shuffles at most
    `k` rows per task.
    """
    # Put a hash first so that the sort can separate groups without comparing long keys.
    hashed = df.withColumn("_group_hash", F.xxhash64(*map(named, by)))
    row_number = F.row_number().over(
        Window.partitionBy("_group_hash", *map(named, by)).orderBy(*order)
    )
    return (
        hashed.withColumn("place", row_number)
        .filter(F.col("place") <= k)
        .drop("_group_hash")
    )


def preview_rows(
    df: DataFrame, order: Sequence[Column], rows: int = 50, width: int = 200
) -> DataFrame:
    """Return the first rows in `order`, truncating long strings for display."""
    truncated = {name: truncate_text(named(name), width) for name in text_columns(df)}
    return top_k(df, order, rows).withColumns(truncated)


def with_position(
    df: DataFrame, order: Sequence[Column], name: str = "place"
) -> DataFrame:
    """Prepend a global 1-based row number following `order`; ties get consecutive numbers.

    Sorts with one range shuffle, then offsets each partition by the preceding row count. The
    source partition ID is the last range key, so a large set of ties spans many partitions.
    """
    partitioned = materialise(
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order, "_source")
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id())
    ).withColumn("_range", F.shiftright("_row", ROW_BITS))
    sizes = sorted(partitioned.groupBy("_range").count().collect())
    starts = accumulate((size for _, size in sizes), initial=1)
    offsets = local_frame(
        df.sparkSession,
        [
            (range_id, start - (range_id << ROW_BITS))
            for (range_id, _), start in zip(sizes, starts)
        ],
        "_range bigint, _shift bigint",
    )
    position = F.col("_row") + F.col("_shift")
    return partitioned.join(F.broadcast(offsets), "_range").select(
        position.alias(name), *map(named, df.columns)
    )


def rank_report(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rank a typically small report in a single pass, falling back to `with_position` if large."""
    top_df = top_k(df, order, SHORT_REPORT_ROWS + 1).withColumn(
        "place", F.expr("bigint(place)")
    )
    arrow_table = top_df.toArrow()
    if arrow_table.num_rows > SHORT_REPORT_ROWS:
        return with_position(df, order)
    return df.sparkSession.createDataFrame(arrow_table, top_df.schema)


def cumulative_counts(
    df: DataFrame,
    value: str,
    aggs: Mapping[str, Column],
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Return one row per group and distinct numeric `value`, with running sums in value order.

    Each aggregate in `aggs` yields `<name>` for the value itself, `running_<name>` up to and
    including it, and `total_<name>` for the whole group. Equal values are pre-aggregated before
    the shuffle, then split into range buckets that are summed in parallel, so no task processes
    a whole group. Small grouped inputs skip bucketing and process each group in one task.
    """
    counts = df.groupBy(*by, value).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    if by and is_broadcastable(df):
        return _add_running_totals(counts, by, value, aggs, descending)

    bucketed = _with_range_bucket(materialise(counts), value)
    keys = [*by, "_range"]
    subtotals = bucketed.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in aggs))
    offsets = _add_running_totals(subtotals, by, "_range", aggs, descending).select(
        *keys,
        *(f"total_{name}" for name in aggs),
        *(F.expr(f"running_{name} - {name}").alias(f"_before_{name}") for name in aggs),
    )
    partial_sums = _add_running_totals(bucketed, keys, value, aggs, descending)
    partial_sums = partial_sums.drop(*(f"total_{name}" for name in aggs))
    return (
        join_on_groups(partial_sums, materialise(offsets), keys)
        .withColumns(
            {f"running_{n}": F.expr(f"running_{n} + _before_{n}") for n in aggs}
        )
        .drop("_range", *(f"_before_{name}" for name in aggs))
    )


def _add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    sort_key: str,
    names: Sequence[str],
    descending: bool,
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(
        F.desc(sort_key) if descending else F.asc(sort_key)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *(F.sum(name).over(running_window).alias(f"running_{name}") for name in names),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in names),
    )


def _with_range_bucket(counts: DataFrame, value: str) -> DataFrame:
    """Add `_range`, a bucket ID that increases with `value`; each bucket has a bounded size."""
    n_buckets = max(
        num_blocks_for(counts.count(), VALUES_PER_RANGE),
        shuffle_partitions(counts.sparkSession),
        2,
    )
    bounds = counts.approxQuantile(
        value, [i / n_buckets for i in range(1, n_buckets)], 0.25 / n_buckets
    )
    splits = sorted({-math.inf, 0.0, *bounds, math.inf})
    bucketed = Bucketizer(splits=splits, inputCol=value, outputCol="_range").transform(
        counts
    )
    return bucketed.withColumn("_range", F.col("_range").cast("int"))
