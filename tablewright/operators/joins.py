"""Joins and unions that handle data skew."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tablewright.functions.columns import named, row_hash
from tablewright.runtime.frames import local_frame, union_all
from tablewright.runtime.sizing import is_broadcastable, shuffle_partitions

# Fraction of rows sampled to detect hot keys; the join itself processes every row.
SKEW_SAMPLE_SHARE = 0.01
# Keys with fewer sampled rows are too small to matter, regardless of their share of the sample.
MIN_HOT_SAMPLES = 5
COPIES_PER_TASK = 100_000
PART_COUNTS = [
    StructField(name, IntegerType()) for name in ("_left_parts", "_right_parts")
]


def skew_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str | None = None,
    how: str = "inner",
    source: DataFrame | None = None,
    right_may_be_hot: bool = True,
) -> DataFrame:
    """Run an inner or left equi-join, salting hot keys on either side to spread them over tasks.

    A key too large for one shuffle partition is split into salt buckets, and its rows on the
    other side are replicated for each bucket. Falls back to a plain join if no key is hot.
    Null keys never match. If `right_key` is omitted, both sides use `left_key` and it appears
    once. If `left` is expensive to compute, pass the table its key comes from as `source`.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A balanced join is 'inner' or 'left', not {how!r}")
    right_join_key = right_key or "_partner_key"
    right_df = right.withColumnRenamed(right_key or left_key, right_join_key)
    join_condition = named(left_key) == named(right_join_key)
    plain_join = left.join(right_df, join_condition, how).drop("_partner_key")
    if is_broadcastable(right_df) or (how == "inner" and is_broadcastable(left)):
        return plain_join

    right_df = right_df.filter(named(right_join_key).isNotNull())
    left_hot_keys = find_hot_keys(left if source is None else source, left_key)
    right_hot_keys = find_hot_keys(right_df, right_join_key) if right_may_be_hot else []
    if not left_hot_keys and not right_hot_keys:
        return plain_join

    hot_keys = local_frame(
        left.sparkSession,
        [(key, n_salts, 1) for key, n_salts in left_hot_keys]
        + [(key, 1, n_salts) for key, n_salts in right_hot_keys],
        StructType(
            [StructField("_hot_key", left.schema[left_key].dataType), *PART_COUNTS]
        ),
    )
    if left_hot_keys and right_hot_keys:
        # Merge the two lists in Spark, because its key equality semantics differ from Python's.
        hot_keys = (
            hot_keys.groupBy("_hot_key")
            .max("_left_parts", "_right_parts")
            .toDF(*hot_keys.columns)
        )
    joined = _add_salt(
        left, left_key, hot_keys, "_left", "_right", bool(left_hot_keys)
    ).join(
        _add_salt(
            right_df, right_join_key, hot_keys, "_right", "_left", bool(right_hot_keys)
        ),
        join_condition
        & F.expr("_left_part = _right_meets AND _right_part = _left_meets"),
        how,
    )
    # Drop unmatched replicas: a left row is only replicated if its key exists on the right.
    filtered = joined.filter("NOT _left_repeated OR _right_part IS NOT NULL")
    return filtered.select(*map(named, left.columns + right_df.columns)).drop(
        "_partner_key"
    )


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str | None = None,
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Run `skew_join` without skew detection on `right`, a lookup table with few rows per key."""
    return skew_join(
        left, right, left_key, right_key, how, source, right_may_be_hot=False
    )


def find_hot_keys(df: DataFrame, key: str) -> list[tuple[object, int]]:
    """Estimate the shuffle partitions each hot key needs. Partitions always outnumber hot keys."""
    n_partitions = shuffle_partitions(df.sparkSession)
    sampled = df.select(named(key).alias("key")).sample(SKEW_SAMPLE_SHARE, seed=0)
    top_counts = (
        sampled.rollup("key")
        .agg(F.count("*").alias("rows"), F.grouping("key").alias("is_total"))
        .orderBy(F.desc("is_total"), F.desc("rows"))
        .take(n_partitions)
    )
    candidates = (row for row in top_counts[1:] if row.rows >= MIN_HOT_SAMPLES)
    loads = (
        (value, n_partitions * count / top_counts[0].rows)
        for value, count, _ in candidates
    )
    return [(value, math.ceil(load)) for value, load in loads if load > 1]


def _add_salt(
    df: DataFrame,
    key: str,
    hot_keys: DataFrame,
    side: str,
    other_side: str,
    has_hot_keys: bool,
) -> DataFrame:
    """Assign each row a salt for `side` and replicate it for each salt of its key on `other_side`.

    The salt is derived from row position, so duplicate rows are spread out too. Rows are first
    sorted by content hash, so that salts stay deterministic across task retries.
    """
    annotated = df.join(
        F.broadcast(hot_keys), named(key).eqNullSafe(F.col("_hot_key")), "left"
    )
    n_salts = F.coalesce(f"{side}_parts", F.lit(1))
    salt_hash = F.lit(0)
    if has_hot_keys:
        annotated = annotated.sortWithinPartitions(F.when(n_salts > 1, row_hash(df)))
        salt_hash = F.xxhash64(F.monotonically_increasing_id())
    # Compute the salt in a separate projection, so that all replicas of a row share it.
    return annotated.withColumn(
        f"{side}_part", F.pmod(salt_hash, n_salts).cast("int")
    ).select(
        *map(named, df.columns),
        f"{side}_part",
        F.expr(
            f"explode(sequence(0, coalesce({other_side}_parts, 1) - 1)) AS {side}_meets"
        ),
        F.expr(f"coalesce({other_side}_parts, 1) > 1 AS {side}_repeated"),
    )


def join_on_groups(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join per-group aggregates onto `left` using null-safe key equality.

    If `keys` is empty, `right` is a single-row global aggregate and is added as literal columns.
    """
    if not keys:
        aggregates = zip(right.schema, right.first())
        return left.withColumns(
            {f.name: F.lit(value).cast(f.dataType) for f, value in aggregates}
        )
    aliases = {key: f"_group_{index}" for index, key in enumerate(keys)}
    join_condition = [
        named(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_condition).drop(
        *aliases.values()
    )


def union_labelled(
    frames: Mapping[object, DataFrame], label: str = "label"
) -> DataFrame:
    """Union the DataFrames, prepending a `label` column that holds each one's key in `frames`."""
    return union_all(
        df.select(F.lit(key).alias(label), "*") for key, df in frames.items()
    )


def repeat_rows(df: DataFrame, copies: str) -> DataFrame:
    """Replicate each row by its count in the `copies` column, splitting large counts over tasks."""
    offsets = F.sequence(F.lit(0), F.col(copies) - 1, F.lit(COPIES_PER_TASK))
    chunk_size = F.least(F.col(copies) - F.col("_start"), F.lit(COPIES_PER_TASK)).cast(
        "int"
    )
    chunks = df.filter(F.col(copies) > 0).withColumn("_start", F.explode(offsets))
    return (
        chunks.repartition(
            shuffle_partitions(df.sparkSession), *map(named, chunks.columns)
        )
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), chunk_size)))
        .drop(copies, "_start", "_copy")
    )
