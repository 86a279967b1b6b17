"""Data cleaning: type casting, whitespace trimming, missing values and outliers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablewright.functions.columns import (
    FLOATING_TYPES,
    columns_of_type,
    named,
    numeric_columns,
    quoted,
    text_columns,
)
from tablewright.functions.dates import parse_date_text
from tablewright.functions.numbers import (
    as_nullable_double,
    nan_to_null,
    parse_decimal,
    parse_integer,
)
from tablewright.functions.strings import WHITE_SPACE, strip_to_null
from tablewright.operators.cells import stack, text_sql
from tablewright.operators.ordering import top_k_per_group
from tablewright.operators.quantiles import summarise_columns

TEXT_PARSERS = {
    "int": parse_integer,
    "double": parse_decimal,
    "date": parse_date_text,
    "timestamp_ntz": parse_date_text,
}
# String columns whose names contain one of these substrings are treated as dates.
DATE_NAME_HINTS = ("date", "dob")


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {c: nan_to_null(named(c)) for c in columns_of_type(df, *FLOATING_TYPES)}
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given SQL types. Invalid values become null; no rows are dropped."""
    string_columns = text_columns(df)

    def cast_column(name: str, dtype: str) -> Column:
        parser = TEXT_PARSERS.get(dtype) if name in string_columns else None
        return (parser(named(name)) if parser else named(name)).try_cast(dtype)

    current_types = dict(df.dtypes)
    return df.withColumns(
        {
            c: cast_column(c, dtype)
            for c, dtype in types.items()
            if current_types[c] != dtype
        }
    )


def find_date_columns(df: DataFrame) -> list[str]:
    """Return the string columns whose names contain one of `DATE_NAME_HINTS`."""
    return [
        c
        for c in text_columns(df)
        if any(hint in c.lower() for hint in DATE_NAME_HINTS)
    ]


def normalise_values(df: DataFrame) -> DataFrame:
    """Replace NaN with null and parse string columns with date-like names as timestamps."""
    return cast_columns(
        nans_to_null(df), dict.fromkeys(find_date_columns(df), "timestamp_ntz")
    )


def strip_text(df: DataFrame) -> DataFrame:
    """Trim whitespace from column names and string values; empty strings become null."""
    renamed = df.toDF(*(name.strip(WHITE_SPACE) for name in df.columns))
    return renamed.withColumns(
        {name: strip_to_null(named(name)) for name in text_columns(renamed)}
    )


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of `columns` (default: all columns)."""
    float_columns = columns_of_type(df, *FLOATING_TYPES)
    for name in df.columns if columns is None else columns:
        df = df.filter(
            (
                as_nullable_double(name) if name in float_columns else named(name)
            ).isNotNull()
        )
    return df


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values with the exact median, skipping non-numeric and all-null columns.

    An integer column is widened to double only if it has missing values and a fractional median.
    """
    numeric = [name for name in columns if name in numeric_columns(df)]
    integer_columns = columns_of_type(df, IntegralType)

    def impute(name: str, median: float) -> Column:
        if name in integer_columns and median.is_integer():
            return F.coalesce(named(name), F.lit(median).cast(df.schema[name].dataType))
        return F.coalesce(as_nullable_double(name), F.lit(median))

    summaries = summarise_columns(df, numeric, medians=True)
    return df.withColumns(
        {c: impute(c, s.median) for c, s in summaries.items() if s.missing}
    )


def column_modes(
    df: DataFrame, columns: Sequence[str], weight_column: str | None = None
) -> dict[str, object]:
    """Return each column's mode, taking the smallest value on ties. All-null columns are omitted.

    `weight_column` optionally names a column of per-row frequency weights.
    """
    if not columns:
        return {}
    weight_sql = quoted(weight_column) if weight_column else "1"
    expressions = (
        f"struct({text_sql(name)} AS value, {weight_sql} AS copies)" for name in columns
    )
    long_df = stack(nans_to_null(df), expressions).select("slot", "value.*")
    counts = (
        long_df.dropna().groupBy("slot", "value").agg(F.sum("copies").alias("count"))
    )
    typed_columns = {
        f"_typed_{slot}": F.when(F.col("slot") == slot, F.col("value")).cast(
            df.schema[c].dataType
        )
        for slot, c in enumerate(columns)
    }
    sort_order = [F.desc("count"), *map(F.col, typed_columns)]
    modes = top_k_per_group(counts.withColumns(typed_columns), ["slot"], sort_order, 1)
    return {
        columns[row.slot]: row[f"_typed_{row.slot}"] for row in sorted(modes.collect())
    }


def fill_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values with each column's mode; all-null columns stay null."""
    modes = column_modes(df, columns)
    return nans_to_null(df).withColumns(
        {
            name: F.coalesce(named(name), F.lit(mode).cast(df.schema[name].dataType))
            for name, mode in modes.items()
        }
    )


def remove_outliers(
    df: DataFrame,
    columns: Sequence[str],
    limit: float = 3.0,
    strict: bool = False,
    score: str | None = None,
) -> DataFrame:
    """Keep rows within `limit` population standard deviations of the mean in all `columns`.

    Statistics are computed before any rows are removed. Rows with a missing value or a value
    exactly at the limit are kept unless `strict` is set. `score` optionally names an output
    column for each row's maximum absolute z-score.
    """
    z_scores = [
        F.abs(as_nullable_double(name) - summary.mean) / (summary.deviation or 1.0)
        for name, summary in summarise_columns(df, columns).items()
    ]
    max_z_score = F.array_max(F.array(F.lit(0.0), *z_scores))
    if strict:
        inliers = drop_missing(df, columns).filter(max_z_score < limit)
    else:
        inliers = df.filter(max_z_score <= limit)
    return inliers.withColumn(score, max_z_score) if score else inliers
