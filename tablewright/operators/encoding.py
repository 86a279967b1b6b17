"""One-hot and label encoding of categorical columns. Levels are compared and sorted as strings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named, quoted, text_columns
from tablewright.functions.numbers import indicator
from tablewright.operators.cells import stack, text_sql
from tablewright.operators.profiling import (
    MAX_ENCODABLE_LEVELS,
    approx_distinct_profile,
)
from tablewright.runtime.frames import local_frame

# Each level becomes a column, so this limit guards against encoding an ID column by mistake.
MAX_FLAG_LEVELS = 1000
NULL_LEVEL = "nan"


def count_levels(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_FLAG_LEVELS
) -> dict[str, dict[str, int]]:
    """Count rows per non-null level of each column, with levels cast to strings and sorted.

    Raises ValueError if a column has more than `max_levels` levels. The limit also bounds how
    many levels are collected and sorted on the driver; any excess is only counted.
    """
    if not columns:
        return {}
    counts_df = (
        stack(df, map(text_sql, columns)).dropna().groupBy("slot", "value").count()
    )
    counts = {name: {} for name in columns}
    for slot, level, row_count in sorted(counts_df.take(len(columns) * max_levels + 1)):
        counts[columns[slot]][level] = row_count
    if any(len(levels) > max_levels for levels in counts.values()):
        cardinalities = sorted(counts_df.groupBy("slot").count().collect())
        over_limit = (
            columns[slot] for slot, n_levels in cardinalities if n_levels > max_levels
        )
        raise ValueError(f"More than {max_levels} levels in {', '.join(over_limit)}")
    return counts


def get_dummies(
    df: DataFrame,
    columns: Sequence[str],
    drop_first: bool = False,
    max_levels: int = MAX_FLAG_LEVELS,
) -> DataFrame:
    """Replace each column with one-hot `<column>_<level>` indicators; null encodes as all zeros.

    Raises ValueError if a column has more than `max_levels` levels, as that is likely a mistake.
    """
    dummies = [
        indicator(F.expr(text_sql(name)) == level).alias(f"{name}_{level}")
        for name, levels in count_levels(df, columns, max_levels).items()
        for level in list(levels)[int(drop_first) :]
    ]
    return df.select(
        *(named(name) for name in df.columns if name not in columns), *dummies
    )


def deduplicate_column_names(df: DataFrame) -> DataFrame:
    """Add a suffix to case-insensitive duplicate column names, which are ambiguous in Spark."""
    seen, names = set(), []
    for name in df.columns:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}#{suffix}"
        seen.add(candidate.lower())
        names.append(candidate)
    return df.toDF(*names)


def fit_label_codes(
    df: DataFrame, max_levels: int = MAX_ENCODABLE_LEVELS
) -> dict[str, list[str]]:
    """Return sorted levels for each string column with at most `max_levels` non-null levels.

    Null maps to the level 'nan'. An approximate distinct count first excludes high-cardinality
    columns, so that identifiers and free text are never shuffled.
    """
    if not text_columns(df):
        return {}
    estimates = approx_distinct_profile({"input": df}).collect()
    eligible = {
        row.column_name
        for row in estimates
        if row.distinct_estimate <= 2 * max_levels + 2
    }
    candidates = [name for name in df.columns if name in eligible]
    if not candidates:
        return {}
    levels_by_column = {name: set() for name in candidates}
    cells = stack(df, map(text_sql, candidates))
    for slot, level in cells.distinct().collect():
        levels_by_column[candidates[slot]].add(level)
    return {
        name: sorted({NULL_LEVEL if level is None else level for level in levels})
        for name, levels in levels_by_column.items()
        if levels and len(levels - {None}) <= max_levels
    }


def apply_label_codes(df: DataFrame, codes: Mapping[str, Sequence[str]]) -> DataFrame:
    """Encode each column in `codes` as its zero-based level index; unseen levels map to -1."""
    return df.withColumns(
        {
            name: (
                F.array_position(
                    F.lit(list(levels)), F.coalesce(named(name), F.lit(NULL_LEVEL))
                )
                - 1
            ).cast("int")
            for name, levels in codes.items()
        }
    )


def build_codebook(encoded: DataFrame, codes: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return (`column_name`, `level`, `code`, `row_count`) for each level present in `encoded`."""
    codebook = local_frame(
        encoded.sparkSession,
        [
            (slot, name, level, code)
            for slot, (name, levels) in enumerate(codes.items())
            for code, level in enumerate(levels)
        ],
        "slot int, column_name string, level string, code int",
    )
    cells = (
        stack(encoded, map(quoted, codes)).toDF("slot", "code") if codes else codebook
    )
    counts = cells.groupBy("slot", "code").agg(F.count("*").alias("row_count"))
    return codebook.join(counts, ["slot", "code"]).select(
        "column_name", "level", "code", "row_count"
    )
